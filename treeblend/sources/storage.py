"""Parquet storage of datasets, prediction matrices and models.

Datasets and matrices are folders of Parquet files read back with a declared
schema. A model is three tables under one folder: ``scales/``, ``nodes/`` and
``weights/``, all keyed by model_id, so any number of models share a folder
and loading one model is a partition-pruned read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EXAMPLES_SCHEMA = "row_id string, label double, features array<double>"
MATRIX_SCHEMA = "row_id string, label double, preds array<double>"
SCALES_SCHEMA = "model_id string, feature_idx int, max_value double"
NODES_SCHEMA = (
    "model_id string, learner_id int, node_id bigint, depth int, feature_idx int, threshold double, "
    "left_id bigint, right_id bigint, value double, n bigint"
)
WEIGHTS_SCHEMA = "model_id string, learner_id int, weight double"


def _cols(schema: str) -> list[str]:
    return [part.strip().split(" ")[0] for part in schema.split(",")]


def save_examples(df: DataFrame, path: str) -> None:
    df.select(*_cols(EXAMPLES_SCHEMA)).write.mode("overwrite").parquet(path)


def load_examples(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EXAMPLES_SCHEMA).parquet(path)


def save_split(rows: DataFrame, path: str) -> None:
    """Write tagged rows (with ``is_test``) in one pass, partitioned by is_test.

    Train and test rows come out of the same job, so the input is read and
    tagged once rather than once per set.
    """
    rows.select(*_cols(EXAMPLES_SCHEMA), "is_test").write.mode("overwrite").partitionBy("is_test").parquet(path)


def load_split(spark: SparkSession, path: str, is_test: bool) -> DataFrame:
    """The test (or train) rows written by ``save_split``; a pruned read of one partition."""
    stored = spark.read.schema(f"{EXAMPLES_SCHEMA}, is_test boolean").parquet(path)
    return stored.filter(F.col("is_test") == F.lit(is_test)).select(*_cols(EXAMPLES_SCHEMA))


def load_tagged(spark: SparkSession, path: str) -> DataFrame:
    """All rows written by ``save_split``, with ``is_test``."""
    return spark.read.schema(f"{EXAMPLES_SCHEMA}, is_test boolean").parquet(path)


def save_matrix(df: DataFrame, path: str) -> None:
    df.select(*_cols(MATRIX_SCHEMA)).write.mode("overwrite").parquet(path)


def load_matrix(spark: SparkSession, path: str, num_trees: int) -> DataFrame:
    """The stored matrix; refused when any row's width is not ``num_trees``."""
    matrix = spark.read.schema(MATRIX_SCHEMA).parquet(path)
    wrong = matrix.filter(~F.coalesce(F.size("preds") == F.lit(num_trees), F.lit(False))).select("row_id").first()
    if wrong:
        raise ValueError(f"prediction row of the wrong width: {wrong['row_id']}")
    return matrix


def save_model(scales: DataFrame, nodes: DataFrame, weights: DataFrame, path: str) -> None:
    """Write the three model tables, partitioned by model_id."""
    base = path.rstrip("/")
    for name, df, schema in (
        ("scales", scales, SCALES_SCHEMA),
        ("nodes", nodes, NODES_SCHEMA),
        ("weights", weights, WEIGHTS_SCHEMA),
    ):
        df.select(*_cols(schema)).write.mode("overwrite").partitionBy("model_id").parquet(f"{base}/{name}")


class StoredModels:
    """The three model tables of a folder, read with declared schemas."""

    def __init__(self, spark: SparkSession, path: str):
        base = path.rstrip("/")
        self.scales = spark.read.schema(SCALES_SCHEMA).parquet(f"{base}/scales")
        self.nodes = spark.read.schema(NODES_SCHEMA).parquet(f"{base}/nodes")
        self.weights = spark.read.schema(WEIGHTS_SCHEMA).parquet(f"{base}/weights")


def model_problems(stored: StoredModels, registry: DataFrame | None = None) -> DataFrame:
    """Per model_id, counts of what makes a stored model unusable (zero rows when sound).

    Missing children are found with an anti-join of child ids against node
    ids; weight counts are compared with the registry's num_learners.
    """
    nodes = stored.nodes
    ids = nodes.select("model_id", "learner_id", F.col("node_id").alias("child_id"))
    children = nodes.select(
        "model_id", "learner_id", F.explode(F.array("left_id", "right_id")).alias("child_id")
    ).filter(F.col("child_id").isNotNull())
    missing = children.join(ids, ["model_id", "learner_id", "child_id"], "left_anti").groupBy("model_id").agg(
        F.count(F.lit(1)).alias("missing_children")
    )
    problems = missing.select("model_id", "missing_children", F.lit(None).cast("bigint").alias("weight_count"))
    if registry is not None:
        counts = stored.weights.groupBy("model_id").agg(F.count_distinct("learner_id").alias("weight_count"))
        wrong = (
            registry.select("model_id", "num_learners")
            .join(counts, "model_id", "left")
            .filter(F.coalesce(F.col("weight_count"), F.lit(0)) != F.col("num_learners"))
            .select("model_id", F.lit(None).cast("bigint").alias("missing_children"), F.coalesce("weight_count", F.lit(0)).cast("bigint").alias("weight_count"))
        )
        problems = problems.unionByName(wrong)
    return problems


def load_models(spark: SparkSession, path: str, registry: DataFrame | None = None) -> StoredModels:
    """Read stored models and refuse them when any model is unsound."""
    stored = StoredModels(spark, path)
    bad = model_problems(stored, registry).collect()
    if bad:
        raise ValueError(f"stored models failed validation: {[r.asDict() for r in bad]}")
    return stored
