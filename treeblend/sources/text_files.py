"""Numeric text files without headers or keys: one example per line.

Lines have no identity of their own, so each gets one from its text: the MD5 of
the line and its number among identical lines. The ids, and every random choice
keyed on them, stay the same however the lines are ordered or spread over files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeblend.functions.lines import parsed_values, trimmed
from treeblend.session import Workspace

SEPARATORS = {"c": ",", "t": "\t"}
REPEATS_AT_ONCE = 10_000


def read_numeric_text(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """(row_id, values) for every line of the text files under ``path``.

    ``separator`` is 'c' for commas or 't' for tabs. Spaces and carriage returns
    around a field do not count. Every line must have the same number of fields,
    each a finite decimal number; the first one that does not is reported.

    Lines are parsed once for all their repeats, and these are numbered from counts,
    so a line that fills much of the input is never gathered in one place.
    """
    if separator not in SEPARATORS:
        raise ValueError(f"separator {separator!r} is not one of {sorted(SEPARATORS)}")
    fields = F.transform(F.split("value", SEPARATORS[separator], -1), trimmed)
    counted = spark.read.text(path).groupBy("value").agg(F.count("*").alias("copies"))
    lines = Workspace(spark, "text-lines").store(counted.select("value", "copies", F.size(fields).alias("width"), parsed_values(fields).alias("values")), "lines")
    width = lines.agg(F.min("width").alias("least"), F.max("width").alias("most")).first()
    if width["least"] != width["most"]:
        short = lines.where(F.col("width") == width["least"]).first()
        raise ValueError(f"lines have {width['least']} to {width['most']} fields, for example {short['value'][:200]!r}")
    if bad := lines.where("values is null").first():
        raise ValueError(f"not a line of finite numbers: {bad['value'][:200]!r}")
    last = F.col("copies") - 1
    parts = lines.withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), last, F.lit(REPEATS_AT_ONCE).cast("long"))))
    copy = F.explode(F.sequence("first", F.least(last, F.col("first") + REPEATS_AT_ONCE - 1)))
    numbered = parts.hint("rebalance").select(F.md5("value").alias("line"), "values", copy.alias("copy"))
    return numbered.select(F.concat_ws("-", "line", F.col("copy").cast("string")).alias("row_id"), "values")
