import numpy as np
import pytest

from treeblend.operators import sampling as SM
from treeblend.operators import trees as T
from treeblend.plans import ensemble as E


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.standard_normal(3000), rng.integers(0, 3, 3000), np.full(3000, 2.0)])
    y = x[:, 0] * x[:, 1] + rng.standard_normal(3000)
    data = [(f"r{k % 2900}", bool(k % 10 == 0), float(y[k]), x[k].tolist()) for k in range(3000)]
    return spark.createDataFrame(data, "row_id string, is_test boolean, label double, features array<double>").repartition(5).cache()


@pytest.mark.parametrize("params", [T.TreeParams(max_depth=4), T.TreeParams(max_depth=3, min_samples_leaf=40, min_samples_split=300), T.TreeParams(max_depth=1), T.TreeParams(max_depth=0)])
def test_shared_trees_equal_trees_grown_on_copies(rows, params, monkeypatch):
    copied = E.fit_ensemble(rows, 35, params, width=3)
    monkeypatch.setattr(T, "SUBTREE_VALUES", 0)
    monkeypatch.setattr(SM, "replicate_signed", None)
    shared = E.fit_ensemble(rows, 35, params, width=3)
    one, other = ([tuple(r) for r in e.nodes.orderBy("learner_id", "node_id").collect()] for e in (copied, shared))
    assert [r[:4] + r[5:7] + r[8:] for r in one] == [r[:4] + r[5:7] + r[8:] for r in other]
    assert np.allclose([(r[4] or 0, r[7]) for r in one], [(r[4] or 0, r[7]) for r in other])
    assert np.allclose(copied.gram.G, shared.gram.G) and np.allclose(copied.gram.b, shared.gram.b)
    assert shared.test_matrix.count() == 300


def test_train_ensemble_needs_no_copies_for_each_learner(spark, scratch, monkeypatch):
    monkeypatch.setattr(T, "SUBTREE_VALUES", 0)
    monkeypatch.setattr(SM, "replicate_signed", None)
    data = [(f"r{k}", float(k % 13), [float(k * j % 17) for j in range(1, 9)]) for k in range(400)]
    spark.createDataFrame(data, "row_id string, label double, features array<double>").write.parquet(f"{scratch}/examples.parquet")
    found = E.train_ensemble(spark, scratch).orderBy("learner_id").collect()
    assert [r["learner_id"] for r in found] == list(range(8)) and all(r["num_leaves"] > 1 for r in found)
