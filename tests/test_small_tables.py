"""Single steps on small made-up tables with known answers."""

import hashlib

import pytest

from treeblend.operators import sampling
from treeblend.plans import models as M
from treeblend.sources import storage


def test_examples_are_stored_and_read_back_unchanged(spark, scratch):
    rows = [("a", 1.5, [1.0, -0.0]), ("b", None, []), (None, float("inf"), None), ("a", 1.5, [None, 2.0])]
    saved = spark.createDataFrame(rows, storage.EXAMPLES_SCHEMA)
    storage.save_examples(saved.select("features", "label", "row_id"), f"{scratch}/examples")
    found = storage.load_examples(spark, f"{scratch}/examples")
    assert found.schema == saved.schema and sorted(map(str, found.collect())) == sorted(map(str, saved.collect()))


def test_a_prefix_keeps_the_first_trees(spark):
    matrix = spark.createDataFrame([("a", 1.0, [3.0, 1.0, 2.0])], storage.MATRIX_SCHEMA)
    assert M.take_prefix_of(matrix, 2, 3).first()["preds"] == [3.0, 1.0]
    assert M.take_prefix_of(matrix, 3, 3).first()["preds"] == [3.0, 1.0, 2.0]
    for k in (0, 4):
        with pytest.raises(ValueError):
            M.take_prefix_of(matrix, k, 3)


def test_half_mse_leaves_out_rows_without_label(spark):
    scored = spark.createDataFrame([(1.0, 3.0), (2.0, 2.0), (None, 9.0)], "label double, prediction double")
    assert tuple(M.half_mse_of(scored).first()) == (2, 1.0)
    assert tuple(M.half_mse_of(scored.where("label is null")).first()) == (0, None)


def test_learner_stats_count_rows_and_sum_targets(spark):
    rows = [(0, 1.0, [5.0, 7.0]), (0, -3.0, [5.0, 8.0]), (1, 4.0, [5.0, 7.0])]
    found = sampling.learner_stats(spark.createDataFrame(rows, "learner_id int, target double, features array<double>"))
    assert {(r["learner_id"], r["feature_idx"], r["value"]): (r["rows"], r["target_sum"]) for r in found.collect()} == {
        (0, 0, 5.0): (2, -2.0), (0, 1, 7.0): (1, 1.0), (0, 1, 8.0): (1, -3.0), (1, 0, 5.0): (1, 4.0), (1, 1, 7.0): (1, 4.0),
    }


def test_every_node_is_paired_with_the_weight_of_its_tree(spark, scratch):
    # The first node is stored twice; tree 1 has no weight.
    nodes = [("m", 0, 1, 1, None, None, None, None, 2.0, 3), ("m", 0, 0, 0, 4, 0.5, 1, 2, 1.0, 5), ("m", 0, 0, 0, 4, 0.5, 1, 2, 1.0, 5), ("m", 1, 0, 0, None, None, None, None, 7.0, 5)]
    spark.createDataFrame(nodes, storage.NODES_SCHEMA).write.parquet(f"{scratch}/tree_nodes.parquet")
    spark.createDataFrame([("m", 0, -0.5)], storage.WEIGHTS_SCHEMA).write.parquet(f"{scratch}/blend_weights.parquet")
    found = M.ensemble_table(spark, scratch).collect()
    assert [(r["learner_id"], r["node_id"], r["value"], r["weight"]) for r in found] == [(0, 0, 1.0, -0.5), (0, 1, 2.0, -0.5), (1, 0, 7.0, None)]
