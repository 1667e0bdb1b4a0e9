"""Updated spectra and whitened vectors against an eigendecomposition of all vectors at once."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from treeblend.llm.whitening import Spectrum, whitened_vectors, whole_numbers


@pytest.mark.parametrize("kind", ["spread", "few directions", "repeated", "equal variances"])
def test_spectrum_after_updates(kind):
    rng = np.random.default_rng(4)
    rows = {
        "spread": rng.integers(-90, 90, (300, 12)) * np.arange(1, 13), "few directions": rng.integers(-9, 9, (200, 3)) @ rng.integers(-9, 9, (3, 12)),
        "repeated": np.repeat(rng.integers(-9, 9, (4, 12)), 30, axis=0), "equal variances": np.vstack([np.eye(12), -np.eye(12)]).astype(int) * 7,
    }[kind]
    whole, halves = Spectrum(12), [Spectrum(12), Spectrum(12)]
    for k, row in enumerate(rows):
        halves[k % 2].add(1, row, np.zeros((1, 12)))
    for half in halves:
        whole.add(half.n, half.sums, half.factor())
    far = rows - rows.mean(axis=0)
    products = far.T @ far
    assert np.abs(whole.factor().T @ whole.factor() - products).max() < 1e-10 * np.abs(products).max()
    assert np.abs(whole.vectors.T @ whole.vectors - np.eye(12)).max() < 1e-10
    assert np.allclose(whole.values, np.linalg.eigvalsh(products), atol=1e-10 * np.abs(products).max())


def test_whitened_vectors_equal_a_decomposition_at_once(spark):
    rng = np.random.default_rng(5)
    rows = (rng.standard_normal((400, 20)) @ rng.standard_normal((20, 20))).tolist()
    odd = [None, [], [None] * 20, [float("nan")] * 20, [float("inf")] + [0.0] * 19, [1.0, 2.0], [1e300] * 20]
    table = spark.createDataFrame([*enumerate(rows + rows[:50] + odd), (None, rows[0])], "vec_id long, embedding array<double>").withColumn("n", F.lit(1))
    found = whitened_vectors(table.select("*", whole_numbers("embedding").alias("vector")).repartition(40), 16).toPandas()
    x = np.floor(64 * np.array(rows)).astype(int)
    far = len(x) * x - x.sum(axis=0)
    values, vectors = np.linalg.eigh(far.T @ far / len(x) ** 3)
    want = np.abs(far / len(x) @ vectors[:, :-17:-1] / np.sqrt(values[:-17:-1]))
    assert len(found) == 451 * 16 and set(found["n"]) == {400} and found["identity_error"].max() < 1e-10
    first = found[found["vec_id"] < 400].sort_values(["vec_id", "component"])
    assert np.abs(np.abs(first["whitened"].to_numpy().reshape(400, 16)) - want).max() < 1e-9
    assert [int(d) for d in first["deviation"][::16]] == (far**2).sum(axis=1).tolist()
    assert np.allclose(first["explained"][:16], values[:-17:-1] / values.sum(), rtol=1e-9)


def test_vectors_without_variance(spark):
    table = spark.createDataFrame([(1, [5, 7]), (2, [5, 7]), (3, None)], "vec_id long, vector array<long>")
    assert whitened_vectors(table, 16).count() == whitened_vectors(table.limit(0), 16).count() == 0
    line = spark.createDataFrame([(k, [k * 10**15, 3]) for k in range(4)], "vec_id long, vector array<long>")
    found = whitened_vectors(line, 16).orderBy("vec_id").collect()
    assert [int(r["deviation"]) for r in found] == [(4 * k * 10**15 - 6 * 10**15) ** 2 for k in range(4)]
