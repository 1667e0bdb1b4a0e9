"""Stored matrices, stored models, trees with a missing child, and rebuilt business dates."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from treeblend.functions.trees import tree_output
from treeblend.operators.forest import tree_outputs
from treeblend.sources import storage


def test_row_sent_to_a_missing_child_stays_at_its_node(spark):
    # Two trees side by side; the first has only a left child.
    model = {
        "roots": np.array([0, 2]), "left": np.array([1, -1, -1]), "right": np.array([-1, -1, -1]), "feat": np.array([0, 0, 0]),
        "thr": np.array([1.0, 0.0, 0.0]), "value": np.array([5.0, 6.0, 99.0]), "steps": 1,
    }
    assert tree_outputs(model, np.array([[0.5], [2.0]])).tolist() == [[6.0, 99.0], [5.0, 99.0]]
    rows = spark.createDataFrame([([0.5],), ([2.0],)], "x array<double>")
    tree = F.struct(
        F.array(F.lit(1), F.lit(-1)).alias("left"), F.array(F.lit(-1), F.lit(-1)).alias("right"), F.array(F.lit(0), F.lit(0)).alias("feat"),
        F.array(F.lit(1.0), F.lit(0.0)).alias("thr"), F.array(F.lit(5.0), F.lit(6.0)).alias("value"), F.lit(1).alias("steps"),
    )
    assert [r[0] for r in rows.select(tree_output(tree, F.col("x"))).collect()] == [6.0, 5.0]


def test_matrix_with_a_row_of_the_wrong_width_is_refused(spark, scratch):
    rows = spark.createDataFrame([("a", 1.0, [1.0, 2.0]), ("b", 2.0, [1.0])], "row_id string, label double, preds array<double>")
    storage.save_matrix(rows.where("row_id = 'a'"), f"{scratch}/good")
    assert storage.load_matrix(spark, f"{scratch}/good", 2).count() == 1
    storage.save_matrix(rows, f"{scratch}/bad")
    with pytest.raises(ValueError, match="wrong width: b"):
        storage.load_matrix(spark, f"{scratch}/bad", 2)


def test_model_with_a_missing_weight_is_refused(spark, scratch):
    scales = spark.createDataFrame([("m", 0, 1.0)], "model_id string, feature_idx int, max_value double")
    nodes = spark.createDataFrame(
        [("m", k, 0, 0, None, None, None, None, 1.0, 3) for k in range(2)],
        "model_id string, learner_id int, node_id long, depth int, feature_idx int, threshold double, left_id long, right_id long, value double, n long",
    )
    weights = spark.createDataFrame([("m", 0, 1.0)], "model_id string, learner_id int, weight double")
    registry = spark.createDataFrame([("m", 2)], "model_id string, num_learners int")
    storage.save_model(scales, nodes, weights, scratch)
    with pytest.raises(ValueError, match="failed validation"):
        storage.load_models(spark, scratch, registry)


def lines(spark, rows):
    values = [(f"landing/s/2026/03/0{day}/batch-1.csv", 1, text, dt.datetime(2026, 4, landed)) for day, text, landed in rows]
    return spark.createDataFrame(values, "file_name string, line_no long, value string, landed_at timestamp")
