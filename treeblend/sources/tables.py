"""Loading the stored tables.

Every table lives as ``<folder>/<name>.parquet``. Model tables may hold exact
copies of a row; the loaders return each keyed row once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_lines")


def examples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "examples")


def models(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "models")


def tree_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tree_nodes").dropDuplicates(["model_id", "learner_id", "node_id"])


def blend_weights(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "blend_weights").dropDuplicates(["model_id", "learner_id"])


def feature_scales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feature_scales").dropDuplicates(["model_id", "feature_idx"])


class ModelTables:
    """The four model tables of a folder, deduplicated on their keys."""

    def __init__(self, spark: SparkSession, folder: str):
        self.models = models(spark, folder)
        self.nodes = tree_nodes(spark, folder)
        self.weights = blend_weights(spark, folder)
        self.scales = feature_scales(spark, folder)
