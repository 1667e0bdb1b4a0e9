"""Quality reports over the examples table: copies, conflicts, defects, cardinality.

All reports are single grouped aggregates. Spark normalises floating-point
grouping keys (0.0 and -0.0 group together, every NaN groups with every other
NaN), including inside arrays, so grouping on ``features`` compares vectors
element by element. Partial aggregation runs before the shuffle, so one
vector or defect holding a large share of rows costs one combined record per
map task, not one per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeblend.functions import values as V
from treeblend.sources import tables

NUM_FEATURES = 8


def duplicate_groups(examples: DataFrame) -> DataFrame:
    """Groups of two or more rows with equal label and features under different ids."""
    usable = examples.where(
        F.col("label").isNotNull()
        & F.col("features").isNotNull()
        & F.coalesce(F.forall("features", lambda v: v.isNotNull()), F.lit(False))
    )
    return (
        usable.groupBy("label", "features")
        .agg(F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("first_row_id", "copies", "label")
    )


def duplicate_examples(spark: SparkSession, folder: str) -> DataFrame:
    """One row per group of copied examples: smallest id, group size and label."""
    return duplicate_groups(tables.examples(spark, folder))


def label_conflicts(examples: DataFrame, width: int = NUM_FEATURES) -> DataFrame:
    """Clean feature vectors recorded with two or more distinct labels."""
    clean = examples.where(V.clean_example(F.col("label"), F.col("features"), width))
    return (
        clean.groupBy("features")
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("label").alias("labels"),
            F.min("label").alias("label_min"),
            F.max("label").alias("label_max"),
        )
        .where(F.col("labels") >= 2)
        .select("first_row_id", "rows", "labels", "label_min", "label_max")
    )


def conflicting_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Feature vectors that no model can fit exactly, because their labels disagree."""
    return label_conflicts(tables.examples(spark, folder))


def defect_of(label, features, width: int = NUM_FEATURES):
    """The first defect of an example, or 'clean'."""
    has_null = F.exists(features, lambda v: v.isNull())
    return (
        F.when(label.isNull(), F.lit("null_label"))
        .when(~V.is_finite(label), F.lit("nonfinite_label"))
        .when(~F.coalesce(F.size(features) == F.lit(width), F.lit(False)), F.lit("wrong_width"))
        .when(has_null, F.lit("null_feature"))
        .when(~V.all_finite(features), F.lit("nonfinite_feature"))
        .otherwise(F.lit("clean"))
    )


def defect_counts(examples: DataFrame, width: int = NUM_FEATURES) -> DataFrame:
    """Rows per first defect, with the smallest row id showing it."""
    return (
        examples.select("row_id", defect_of(F.col("label"), F.col("features"), width).alias("defect"))
        .groupBy("defect")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("row_id").alias("example_row_id"))
    )


def examples_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count examples by the first defect that keeps them out of training."""
    return defect_counts(tables.examples(spark, folder))


def vector_key(features):
    """A hashable form of a feature array in which a null element differs from
    any number and from a missing element, so arrays that differ only in where
    their nulls sit, or in length, never share a key."""
    return F.transform(features, lambda v: F.struct(v.isNull().alias("missing"), F.coalesce(v, F.lit(0.0)).alias("v")))


def cardinality(examples: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog++ estimates of distinct vectors and labels.

    The sketch has a fixed size per task whatever the data volume, so the
    estimate costs one pass and a tiny merge; ``rsd`` is the relative
    standard deviation asked of each estimate.
    """
    return examples.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(vector_key(F.col("features")), rsd).alias("distinct_vectors"),
        F.approx_count_distinct("label", rsd).alias("distinct_labels"),
    )


def distinct_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how many distinct feature vectors and labels the examples hold."""
    return cardinality(tables.examples(spark, folder))


# Reference SQL (DuckDB) over the examples view for the exact reports.
DUPLICATE_EXAMPLES_SQL = """
SELECT min(row_id) AS first_row_id, count(*) AS copies, any_value(label) AS label
FROM examples
WHERE label IS NOT NULL AND features IS NOT NULL
  AND len(list_filter(features, lambda x: x IS NULL)) = 0
GROUP BY label, features
HAVING count(*) >= 2
"""

CONFLICTING_LABELS_SQL = """
SELECT min(row_id) AS first_row_id, count(*) AS rows, count(DISTINCT label) AS labels,
       min(label) AS label_min, max(label) AS label_max
FROM examples
WHERE label IS NOT NULL AND isfinite(label) AND len(features) = 8
  AND len(list_filter(features, lambda x: x IS NULL OR NOT isfinite(x))) = 0
GROUP BY features
HAVING count(DISTINCT label) >= 2
"""

EXAMPLES_QUALITY_SQL = """
SELECT defect, count(*) AS rows, min(row_id) AS example_row_id
FROM (
  SELECT row_id,
    CASE
      WHEN label IS NULL THEN 'null_label'
      WHEN NOT isfinite(label) THEN 'nonfinite_label'
      WHEN features IS NULL OR len(features) <> 8 THEN 'wrong_width'
      WHEN len(list_filter(features, lambda x: x IS NULL)) > 0 THEN 'null_feature'
      WHEN len(list_filter(features, lambda x: NOT isfinite(x))) > 0 THEN 'nonfinite_feature'
      ELSE 'clean'
    END AS defect
  FROM examples
)
GROUP BY defect
"""
