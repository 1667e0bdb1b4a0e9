"""Results maintained over the landed-lines stream.

Each job runs the restartable ingestion (``streaming.ingest``) into the folder
``out`` and computes its result from the current lines recorded there. Called
again with the same ``out``, a job takes in only what has landed since, so a
stopped run is resumed by repeating the call; the result equals what one
uninterrupted run would give. Without ``out`` it starts in a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeblend.functions import lines as L
from treeblend.operators import lines as OL
from treeblend.plans import models as M
from treeblend.session import scratch_path
from treeblend.sources import tables
from treeblend.streaming.ingest import LineIngestion
from treeblend.streaming.matrix import IncrementalMatrix


def ingested(spark: SparkSession, folder: str, out: str | None = None) -> LineIngestion:
    return LineIngestion(spark, folder, out or scratch_path(spark, "ingest")).run()


def ingest_raw_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Good current lines as examples, with bad lines written to a quarantine table."""
    examples = ingested(spark, folder, out).publish()
    return examples.select("row_id", "file_name", "line_no", "landed_at", "label", "features")


def streaming_feature_max(spark: SparkSession, folder: str, width: int = 8, out: str | None = None) -> DataFrame:
    """Signed maximum of each feature and the count of good current lines."""
    good = OL.good_examples(ingested(spark, folder, out).current())
    agg = good.agg(F.count(F.lit(1)).alias("rows"), *[F.max(F.col("features")[j]).alias(f"m{j}") for j in range(width)])
    return agg.select(
        F.posexplode(F.array(*[F.col(f"m{j}") for j in range(width)])).alias("feature_idx", "max_value"), "rows"
    ).select(F.col("feature_idx").cast("int"), "max_value", F.col("rows").cast("bigint"))


def streaming_daily_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Good current lines and label sums per source and business day."""
    good = OL.good_examples(ingested(spark, folder, out).current())
    day = F.coalesce(L.business_date_of(F.col("file_name")), F.to_date("landed_at"))
    return good.groupBy(L.source_of(F.col("file_name")).alias("source"), day.alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("label").alias("label_sum")
    )


def streaming_quarantine_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Bad current lines per source and first failing reason."""
    bad = OL.quarantine(ingested(spark, folder, out).current())
    return bad.groupBy(L.source_of(F.col("file_name")).alias("source"), "reason").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("file_name").alias("files")
    )


def _latest_models(spark: SparkSession, folder: str):
    latest = M.latest_versions(tables.models(spark, folder)).select("model_name", "model_id").orderBy("model_name").collect()
    names = [r["model_name"] for r in latest]
    ids = [r["model_id"] for r in latest]
    return names, ids


def _scored_current(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Good current lines scored by the newest model of each name."""
    names, ids = _latest_models(spark, folder)
    good = OL.good_examples(ingested(spark, folder, out).current())
    scored = M.scored_by(spark, folder, good, ids)
    name_of = spark.createDataFrame(list(zip(ids, names)), "model_id string, model_name string")
    return scored.join(F.broadcast(name_of), "model_id")


def stream_score_raw_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One score per current good line and model family, from its latest content."""
    return _scored_current(spark, folder, out).select("row_id", "model_name", "model_id", "landed_at", "prediction")


def streaming_model_loss(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Error of each family's newest model on current good lines, per source."""
    scored = _scored_current(spark, folder, out).withColumn("source", L.source_of(F.col("file_name")))
    err = F.col("label") - F.col("prediction")
    return scored.groupBy("model_name", "source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.pow(err, 2) / 2.0).alias("half_mse"),
        F.max(F.abs(err)).alias("max_abs_error"),
    )


def incremental_prediction_matrix(
    spark: SparkSession, folder: str, model_name: str = "price-blend", out: str | None = None
) -> DataFrame:
    """The newest ``model_name``'s prediction matrix over good current lines, merged batch by batch."""
    model_id = M.latest_model_id(spark, folder, model_name)
    packed = M.bundle_for(spark, folder, [model_id], with_weights=False)
    return IncrementalMatrix(spark, folder, packed, out or scratch_path(spark, "matrix-stream")).run().matrix()
