"""Preparing examples: cleaning, the keyed train/test split and scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeblend.functions.draws import keyed_uniform
from treeblend.functions.values import clean_example, clean_features, scaled, scales_literal

NUM_FEATURES = 8


def clean_examples(examples: DataFrame, width: int = NUM_FEATURES) -> DataFrame:
    """Rows with a finite label and exactly ``width`` finite, non-null features."""
    return examples.filter(clean_example(F.col("label"), F.col("features"), width))


def scorable_examples(examples: DataFrame, width: int = NUM_FEATURES) -> DataFrame:
    """Rows whose features can be scored; the label may be null."""
    return examples.filter(clean_features(F.col("features"), width))


def split_draw(seed, row_id: str = "row_id"):
    return keyed_uniform(seed, "split", row_id)


def tag_split(examples: DataFrame, seed=42, test_ratio: float = 0.1) -> DataFrame:
    """Adds ``is_test``: u('split', row_id) <= test_ratio."""
    return examples.withColumn("is_test", split_draw(seed) <= F.lit(float(test_ratio)))


def training_rows(examples: DataFrame, seed=42, test_ratio: float = 0.1) -> DataFrame:
    return examples.filter(split_draw(seed) > F.lit(float(test_ratio)))


def feature_max(train: DataFrame, width: int = NUM_FEATURES) -> DataFrame:
    """Element-wise signed maximum of the features: one row per feature_idx.

    One aggregate with a column per feature, partially aggregated per task.
    """
    maxima = train.agg(*[F.max(F.col("features")[j]).alias(f"m{j}") for j in range(width)])
    arr = F.array(*[F.col(f"m{j}") for j in range(width)])
    return maxima.select(F.posexplode(arr).alias("feature_idx", "max_value")).select(
        F.col("feature_idx").cast("int"), "max_value"
    )


def collect_scales(maxima: DataFrame, width: int = NUM_FEATURES) -> list[float]:
    """The maxima as a list (``width`` numbers); an empty training set is an error."""
    rows = {r["feature_idx"]: r["max_value"] for r in maxima.collect()}
    values = [rows.get(j) for j in range(width)]
    if any(v is None for v in values):
        raise ValueError("no training rows: the feature maxima are undefined")
    return [float(v) for v in values]


def scale_features(examples: DataFrame, scales: list[float]) -> DataFrame:
    """Divide feature j by scales[j] (unchanged where it is 0); labels untouched."""
    return examples.withColumn("features", scaled(F.col("features"), scales_literal(scales)))


def prepare(examples: DataFrame, seed=42, test_ratio: float = 0.1, width: int = NUM_FEATURES, normalize: bool = True):
    """Clean, split and scale examples.

    Returns (rows with row_id, is_test, label, features; the scales list).
    Test rows never influence the scales.
    """
    tagged = tag_split(clean_examples(examples, width), seed, test_ratio).select(
        "row_id", "is_test", "label", "features"
    )
    if not normalize:
        return tagged, [0.0] * width
    scales = collect_scales(feature_max(tagged.filter(~F.col("is_test")), width), width)
    return scale_features(tagged, scales), scales


def scales_frame(spark, scales: list[float]) -> DataFrame:
    """The scales as a table, one row per feature_idx."""
    return spark.createDataFrame(
        [(j, float(v)) for j, v in enumerate(scales)], "feature_idx int, max_value double"
    )
