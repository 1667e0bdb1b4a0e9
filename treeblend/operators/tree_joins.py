"""Sending rows down trees of any size, one join per level.

A level's nodes meet the rows that stand at them. Small levels are broadcast by
Spark's own size check and large ones are shuffled, so no tree has to fit in
memory. Each level starts from stored rows, and rows that reach a leaf leave.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeblend.functions.values import scaled
from treeblend.session import Workspace

NODE = ["model_id", "learner_id", "node_id"]


def outputs_by_joins(rows: DataFrame, nodes: DataFrame, scales: DataFrame, width: int, features: str = "features") -> DataFrame:
    """``rows`` once per model of ``nodes``, with model_id and ``outputs``: (learner_id, value) of every tree, in order.

    A row goes right where its feature is missing, and stays at a node whose child
    is missing. Nodes must state their true depth.
    """
    space = Workspace(rows.sparkSession, "tree-joins")
    keyed = space.store(rows.withColumn("row_key", F.monotonically_increasing_id()), "rows")
    levels = space.store_parts(nodes.select(*NODE, "depth", "feature_idx", "threshold", "left_id", "right_id", "value"), "depth", "nodes")
    largest = F.map_from_entries(F.collect_list(F.struct("feature_idx", "max_value")))
    divisors = scales.groupBy("model_id").agg(largest.alias("largest"))
    trees = nodes.select("model_id", "learner_id").distinct().join(divisors, "model_id", "left")
    # One entry per tree; a literal array sends every row to all of them without a join.
    entries = [
        F.struct(F.lit(t["model_id"]).alias("model_id"), F.lit(t["learner_id"]).alias("learner_id"),
                 F.array(*[F.lit(float((t["largest"] or {}).get(j) or 0.0)) for j in range(width)]).alias("scales"))
        for t in trees.collect()
    ]
    start = keyed.select("row_key", F.col(features).cast("array<double>").alias("x"), F.explode(F.array(*entries)).alias("tree"))
    moving = start.select(
        "row_key", "tree.model_id", "tree.learner_id", F.lit(0).cast("long").alias("node_id"), scaled(F.col("x"), F.col("tree.scales")).alias("x"),
        F.lit(None).cast("double").alias("reached"),
    )
    placed = []
    for _, level in sorted(levels, key=lambda part: part[0]):
        met = moving.join(level, NODE, "left")
        goes_left = F.get("x", F.col("feature_idx")) <= F.col("threshold")
        moved = met.select(
            "row_key", "model_id", "learner_id", F.when(goes_left, F.col("left_id")).otherwise(F.col("right_id")).alias("node_id"), "x",
            F.coalesce("value", "reached").alias("reached"),
        ).withColumn("done", F.col("node_id").isNull())
        done, going_on = space.store_split(moved, "done", "rows")
        placed.append(done)
        moving = going_on
    ended = reduce(DataFrame.unionByName, [*placed, moving]).groupBy("row_key", "model_id").agg(
        F.array_sort(F.collect_list(F.struct("learner_id", F.col("reached").alias("value")))).alias("outputs")
    )
    return keyed.join(ended, "row_key").drop("row_key")
