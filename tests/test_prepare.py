"""Keyed draws, the split, maxima, scaling and learner sampling against Python."""

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from treeblend.functions.draws import keyed_uniform
from treeblend.operators import prepare as P
from treeblend.operators import sampling as SM
from treeblend.sources import storage


def u(*parts):
    text = ":".join(str(p) for p in parts)
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) / 2**32


# Made-up examples, including unusable rows the cleaner must drop.
ROWS = [
    ("r1", 1.0, [1.0, -2.0, 0.0]),
    ("r2", -3.0, [4.0, -1.0, 0.0]),
    ("r3", 2.0, [2.0, -5.0, 0.0]),
    ("r4", None, [1.0, 1.0, 1.0]),
    ("r5", float("nan"), [1.0, 1.0, 1.0]),
    ("r6", 1.0, [1.0, None, 1.0]),
    ("r7", 1.0, [1.0, 1.0]),
    ("r8", 0.0, [0.5, -4.0, 0.0]),
]


def examples(spark):
    return spark.createDataFrame(ROWS, "row_id string, label double, features array<double>")


def test_keyed_uniform_is_md5_prefix(spark):
    df = spark.createDataFrame([("a",), ("b",)], "row_id string")
    got = {r.row_id: r.u for r in df.select("row_id", keyed_uniform(42, "split", "row_id").alias("u")).collect()}
    assert got == {"a": u(42, "split", "a"), "b": u(42, "split", "b")}


def test_draws_do_not_depend_on_partitioning(spark):
    df = spark.range(200).selectExpr("cast(id as string) as row_id")
    one = df.coalesce(1).select("row_id", keyed_uniform(7, "x", "row_id").alias("u"))
    many = df.repartition(7).select("row_id", keyed_uniform(7, "x", "row_id").alias("u"))
    assert sorted(one.collect()) == sorted(many.collect())


def test_prepare_split_maxima_and_scaling(spark):
    rows, scales = P.prepare(examples(spark), seed=42, test_ratio=0.3, width=3)
    got = {r.row_id: r for r in rows.collect()}
    clean = [r for r in ROWS if r[1] is not None and not math.isnan(r[1]) and len(r[2]) == 3 and None not in r[2]]
    assert set(got) == {r[0] for r in clean}
    train = [r for r in clean if u(42, "split", r[0]) > 0.3]
    want = [max(r[2][j] for r in train) for j in range(3)]
    assert scales == want
    for row_id, label, feats in clean:
        assert got[row_id].is_test == (u(42, "split", row_id) <= 0.3)
        assert got[row_id].label == label
        expected = [v if want[j] == 0 else v / want[j] for j, v in enumerate(feats)]
        assert got[row_id].features == pytest.approx(expected)


def test_empty_training_set_is_an_error(spark):
    with pytest.raises(ValueError):
        P.prepare(examples(spark), seed=42, test_ratio=1.0, width=3)


def test_replicate_signed(spark):
    clean = P.clean_examples(examples(spark), 3)
    out = SM.replicate_signed(clean, 3, seed=42).collect()
    assert len(out) == 4 * 3
    for r in out:
        flip = r.learner_id > 0 and u(42, "flip", r.row_id, r.learner_id) < 0.5
        assert r.target == (-r.label if flip else r.label)
    with pytest.raises(ValueError):
        SM.replicate_signed(clean, 0)


def test_assign_shards_and_learner_stats(spark):
    clean = P.clean_examples(examples(spark), 3)
    shards = {r.row_id: r.learner_id for r in SM.assign_shards(clean, 4, seed=42).collect()}
    assert shards == {rid: math.floor(u(42, "shard", rid) * 4) for rid in ("r1", "r2", "r3", "r8")}
    stats = SM.learner_stats(SM.replicate_signed(clean, 2, seed=42)).filter(F.col("feature_idx") == 2).collect()
    assert {(r.learner_id, r.value, r.rows) for r in stats} == {(0, 0.0, 4), (1, 0.0, 4)}


def test_split_round_trip(spark, scratch):
    # Made-up rows: a repeated row_id, a null label, and no test rows at all in the second write.
    rows = spark.createDataFrame(
        [("a", 1.0, [1.0], False), ("a", 1.0, [1.0], False), ("b", None, [2.0], True), ("c", 3.0, None, False)],
        "row_id string, label double, features array<double>, is_test boolean",
    )
    storage.save_split(rows, f"{scratch}/one")
    train = sorted(storage.load_split(spark, f"{scratch}/one", False).collect())
    test = storage.load_split(spark, f"{scratch}/one", True).collect()
    assert [tuple(r) for r in train] == [("a", 1.0, [1.0]), ("a", 1.0, [1.0]), ("c", 3.0, None)]
    assert [tuple(r) for r in test] == [("b", None, [2.0])]
    storage.save_split(rows.filter(~F.col("is_test")), f"{scratch}/two")
    assert storage.load_split(spark, f"{scratch}/two", True).count() == 0
    assert storage.load_split(spark, f"{scratch}/two", False).count() == 3
