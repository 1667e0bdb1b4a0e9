"""Landed lines: choosing the current delivery, validating and parsing.

A line is identified by (file_name, line_no). Files may be delivered again;
the delivery with the latest ``landed_at`` is the truth, ties going to the
greatest value in binary string order, so exact repeats count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeblend.functions import lines as L

LINE_KEY = ["file_name", "line_no"]


def current_lines(raw: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): its chosen delivery.

    A hash aggregate on the line key with map-side partial aggregation, so even
    a file holding a large share of all lines spreads over many tasks.
    """
    chosen = raw.groupBy(*LINE_KEY).agg(F.max(F.struct("landed_at", "value")).alias("cur"))
    return chosen.select(*LINE_KEY, F.col("cur.landed_at").alias("landed_at"), F.col("cur.value").alias("value"))


def with_checks(lines: DataFrame, width: int = L.LINE_WIDTH) -> DataFrame:
    """Adds ``fields`` (trimmed text fields) and ``reason`` (null for good lines)."""
    fields = L.trimmed_fields(F.col("file_name"), F.col("value"))
    return lines.withColumn("fields", fields).withColumn("reason", L.bad_reason(F.col("value"), F.col("fields"), width))


def parse_numeric(raw: DataFrame) -> DataFrame:
    """Every input row with ``values``: the fields as doubles, or null for unclean lines."""
    fields = L.trimmed_fields(F.col("file_name"), F.col("value"))
    return raw.select("file_name", "line_no", "landed_at", L.parsed_values(fields).alias("values"))


def good_line_values(lines: DataFrame, width: int = L.LINE_WIDTH) -> DataFrame:
    """Good chosen lines as ``row_id`` plus the full value vector."""
    checked = with_checks(lines, width).filter(F.col("reason").isNull())
    row_id = F.concat_ws("#", F.col("file_name"), F.col("line_no").cast("string"))
    values = F.transform(F.col("fields"), lambda f: f.try_cast("double"))
    return checked.select(row_id.alias("row_id"), "file_name", "line_no", "landed_at", values.alias("values"))


def good_examples(lines: DataFrame, width: int = L.LINE_WIDTH) -> DataFrame:
    """Good chosen lines as examples: field 0 is the label, the rest are features."""
    vals = good_line_values(lines, width)
    return vals.select(
        "row_id",
        "file_name",
        "line_no",
        "landed_at",
        F.col("values")[0].alias("label"),
        F.slice("values", 2, width - 1).alias("features"),
    )


def quarantine(lines: DataFrame, width: int = L.LINE_WIDTH) -> DataFrame:
    """Bad chosen lines with the first reason they fail."""
    checked = with_checks(lines, width).filter(F.col("reason").isNotNull())
    return checked.select("file_name", "line_no", "landed_at", "value", "reason")


def extract_label(values: DataFrame, label_index: int = 0, width: int = L.LINE_WIDTH) -> DataFrame:
    """Split value vectors into the label at ``label_index`` and the other fields.

    A negative index counts from the end (-1 is the last field).
    """
    if not -width <= label_index < width:
        raise ValueError(f"label_index {label_index} outside {-width}..{width - 1}")
    idx = label_index % width
    features = F.filter(F.col("values"), lambda v, i: i != F.lit(idx))
    return values.select("row_id", F.col("values")[idx].alias("label"), features.alias("features"))
