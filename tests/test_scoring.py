"""Packed-tree scoring against a plain Python walk of hand-made trees."""

import pytest
from pyspark.sql import functions as F

from treeblend.functions.trees import prefix_sums
from treeblend.operators import scoring as S
from treeblend.sources import storage

NODES = [
    # model, learner, node, depth, feature, threshold, left, right, value, n
    ("m1", 0, 0, 0, 0, 0.5, 10, 20, 1.0, 4),
    ("m1", 0, 10, 1, None, None, None, None, -1.0, 2),
    ("m1", 0, 20, 1, 1, 2.0, 30, 40, 3.0, 2),
    ("m1", 0, 30, 2, None, None, None, None, 2.5, 1),
    ("m1", 0, 40, 2, None, None, None, None, 3.5, 1),
    ("m1", 1, 0, 0, None, None, None, None, 0.25, 4),
    ("m2", 0, 0, 0, 1, 1.0, 1, 2, 0.0, 4),
    ("m2", 0, 1, 1, None, None, None, None, 5.0, 2),
    ("m2", 0, 2, 1, None, None, None, None, 7.0, 2),
]
WEIGHTS = [("m1", 0, 2.0), ("m1", 1, -1.0), ("m2", 0, 0.5)]
SCALES = [("m1", 0, 2.0), ("m1", 1, 0.0), ("m2", 0, 1.0), ("m2", 1, 4.0)]
# Made-up rows; the first and last sit exactly on thresholds after scaling.
ROWS = [("a", 1.0, [1.0, 2.0]), ("b", 0.0, [0.4, 9.0]), ("c", None, [3.0, 1.5]), ("d", 2.0, [5.0, 4.0])]


def walk(model, x):
    by_key = {(r[1], r[2]): r for r in NODES if r[0] == model}
    scales = {r[1]: r[2] for r in SCALES if r[0] == model}
    xs = [v / scales[j] if scales.get(j) else v for j, v in enumerate(x)]
    outs = {}
    for learner in sorted({k[0] for k in by_key}):
        node = by_key[(learner, 0)]
        while node[6] is not None:
            node = by_key[(learner, node[6])] if xs[node[4]] <= node[5] else by_key[(learner, node[7])]
        outs[learner] = node[8]
    return outs


def tables(spark):
    nodes = spark.createDataFrame(NODES, storage.NODES_SCHEMA)
    weights = spark.createDataFrame(WEIGHTS, storage.WEIGHTS_SCHEMA)
    scales = spark.createDataFrame(SCALES, storage.SCALES_SCHEMA)
    rows = spark.createDataFrame(ROWS, "row_id string, label double, features array<double>")
    return nodes, weights, scales, rows


def test_score_with_models(spark):
    nodes, weights, scales, rows = tables(spark)
    packed = S.pack_models(["m1", "m2"], nodes, scales, weights, width=2)
    got = {(r.row_id, r.model_id): r.prediction for r in S.score_with_models(rows, packed).collect()}
    w = {(m, i): v for m, i, v in WEIGHTS}
    for row_id, _, x in ROWS:
        for model in ("m1", "m2"):
            want = sum(w[(model, i)] * out for i, out in walk(model, x).items())
            assert got[(row_id, model)] == pytest.approx(want)


def test_prediction_matrix_and_leaves(spark):
    nodes, _, scales, rows = tables(spark)
    packed = S.pack_models(["m1"], nodes, scales, None, width=2)
    got = {r.row_id: r.preds for r in S.prediction_matrix(rows, packed).collect()}
    for row_id, _, x in ROWS:
        outs = walk("m1", x)
        assert got[row_id] == [outs[0], outs[1]]
    hits = S.leaf_hits(rows, packed, keep=("row_id",)).collect()
    assert len(hits) == 8
    assert all(h.node_id in (10, 30, 40, 0) for h in hits)


def test_batch_walk_equals_expressions(spark):
    nodes, weights, scales, rows = tables(spark)
    # Made-up odd rows: null features, a NaN value, and values on thresholds.
    odd = spark.createDataFrame(
        [("n", 1.0, None), ("nan", 1.0, [float("nan"), 1.0]), ("tie", 1.0, [1.0, 1.0])],
        "row_id string, label double, features array<double>",
    )
    rows = rows.unionByName(odd)
    packed = S.pack_models(["m1", "m2"], nodes, scales, weights, width=2)
    batch = {(r.row_id, r.model_id): r.prediction for r in S.score_with_models(rows, packed).collect()}
    expr = {(r.row_id, r.model_id): r.prediction for r in S.score_by_expressions(rows, packed, 2).collect()}
    assert batch == expr
    assert batch[("n", "m1")] is not None
    first = S.pack_models(["m1"], nodes, scales, None, width=2)
    assert {r.row_id: r.preds for r in S.prediction_matrix(rows, first).collect()} == {
        r.row_id: r.preds for r in S.matrix_by_expressions(rows, first).collect()
    }
    one = {r.row_id: r.prediction for r in S.predict_one(rows, packed).collect()}
    assert one == {k[0]: v for k, v in batch.items() if k[1] == "m1"}


def test_models_too_large_to_pack_score_the_same(spark, monkeypatch):
    nodes, weights, scales, rows = tables(spark)
    # Made-up odd rows and a tree that lacks a child.
    odd = [("n", 1.0, None), ("nan", 1.0, [float("nan"), 1.0]), ("tie", 1.0, [1.0, 1.0]), ("tie", 2.0, [1.0, 1.0]), (None, None, [None, 9.0])]
    rows = rows.unionByName(spark.createDataFrame(odd, "row_id string, label double, features array<double>"))
    lacking = spark.createDataFrame([("m2", 1, 0, 0, 0, 0.5, 1, 2, 4.0, 2), ("m2", 1, 2, 1, None, None, None, None, 6.0, 1)], storage.NODES_SCHEMA)
    nodes, weights = nodes.unionByName(lacking), weights.unionByName(spark.createDataFrame([("m2", 1, 0.3)], storage.WEIGHTS_SCHEMA))

    def results():
        scored = S.score_saved(rows, ["m1", "m2"], nodes, scales, weights, width=2)
        matrix = S.matrix_of_saved(rows, "m2", nodes, scales, width=2)
        both = S.matrices_of_saved(rows, ["m1", "m2"], nodes, scales, width=2)
        return scored.columns, *(sorted(map(str, df.collect())) for df in (scored, matrix, both))

    packed = results()
    assert len(packed[1]) == 18
    monkeypatch.setattr(S, "MAX_PACKED_NODES", 3)
    assert results() == packed


def test_packing_refuses_oversized_models(spark, monkeypatch):
    nodes, weights, scales, _ = tables(spark)
    monkeypatch.setattr(S, "MAX_PACKED_NODES", 3)
    with pytest.raises(ValueError):
        S.pack_models(["m1"], nodes, scales, weights, width=2)


def test_prefix_sums(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.5],)], "v array<double>")
    assert df.select(prefix_sums(F.col("v")).alias("p")).first().p == [1.0, 3.0, 6.5]
