"""A stored prediction matrix kept current as landed lines arrive.

The matrix is a Parquet table keyed by (file_name, line_no) and partitioned
by ``bucket``, a hash of that key. Besides row_id, label and the trees'
outputs (``preds``) it keeps the chosen delivery (landed_at, value), so a
later micro-batch can tell whether its delivery wins. A line whose chosen
delivery is bad stays as a row with null preds, so an older good delivery
arriving late cannot bring it back.

Each micro-batch:

1. picks the best delivery per line within the batch;
2. reads only the buckets the batch touches (partition pruning);
3. keeps the stored row where it wins or ties, and scores only the lines
   whose new delivery wins;
4. writes the merged buckets to a staging folder, then replaces exactly those
   buckets in the matrix with a dynamic partition overwrite.

Replaying a batch after a failure finds its deliveries already stored, where
ties go to the stored row, so nothing is rescored or doubled. The stream's
progress lives in its checkpoint folder; a restarted run reads only new
files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeblend.operators import lines as OL
from treeblend.operators import scoring as SC
from treeblend.streaming.ingest import _is_directory, landed_stream

LINE_KEY = ["file_name", "line_no"]
STATE_SCHEMA = (
    "file_name string, line_no bigint, landed_at timestamp, value string, "
    "row_id string, label double, preds array<double>, bucket int"
)
STATE_COLUMNS = ["file_name", "line_no", "landed_at", "value", "row_id", "label", "preds", "bucket"]


def line_bucket(buckets: int):
    return F.pmod(F.xxhash64(*LINE_KEY), F.lit(buckets)).cast("int")


def _delete(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


class IncrementalMatrix:
    """Keeps ``out``/matrix current with the lines landing in ``folder``.

    ``packed`` is one packed model (``operators.scoring.pack_models``) whose
    trees fill ``preds``. ``buckets`` sets how finely the matrix is split; a
    batch rewrites only the buckets it touches, so more buckets mean less
    rewriting per batch on a large matrix.
    """

    def __init__(self, spark: SparkSession, folder: str, packed: DataFrame, out: str, buckets: int = 64, files_per_trigger: int | None = None):
        self.spark = spark
        self.folder = folder
        self.packed = packed.cache()
        self.out = out.rstrip("/")
        self.buckets = buckets
        self.files_per_trigger = files_per_trigger

    @property
    def matrix_path(self) -> str:
        return f"{self.out}/matrix"

    def _stored(self, touched: list[int]) -> DataFrame:
        if not _is_directory(self.spark, self.matrix_path):
            return self.spark.createDataFrame([], STATE_SCHEMA)
        stored = self.spark.read.schema(STATE_SCHEMA).parquet(self.matrix_path)
        return stored.where(F.col("bucket").isin(touched))

    def _scored(self, lines: DataFrame) -> DataFrame:
        """Chosen deliveries with row_id, label and preds; null preds for bad lines."""
        good = OL.good_examples(lines)
        scored = SC.prediction_matrix(good.select(*LINE_KEY, "row_id", "label", "features"), self.packed)
        return lines.join(scored.select(*LINE_KEY, "row_id", "label", "preds"), LINE_KEY, "left").withColumn(
            "row_id", F.coalesce("row_id", F.concat_ws("#", "file_name", F.col("line_no").cast("string")))
        )

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        incoming = OL.current_lines(batch).withColumn("bucket", line_bucket(self.buckets)).persist()
        touched = [r["bucket"] for r in incoming.select("bucket").distinct().collect()]
        if not touched:
            incoming.unpersist()
            return
        stored = self._stored(touched)
        # Ties go to the stored row (kept = 1), so a replayed batch changes nothing.
        offers = stored.select(*LINE_KEY, "landed_at", "value", F.lit(1).alias("kept")).unionByName(
            incoming.select(*LINE_KEY, "landed_at", "value", F.lit(0).alias("kept"))
        )
        best = offers.groupBy(*LINE_KEY).agg(F.max(F.struct("landed_at", "value", "kept")).alias("best"))
        winners = best.where(F.col("best.kept") == 0).select(
            *LINE_KEY, F.col("best.landed_at").alias("landed_at"), F.col("best.value").alias("value")
        )
        changed = self._scored(winners).withColumn("bucket", line_bucket(self.buckets))
        kept = stored.join(winners.select(*LINE_KEY), LINE_KEY, "left_anti")
        merged = kept.select(*STATE_COLUMNS).unionByName(changed.select(*STATE_COLUMNS))
        staging = f"{self.out}/staging/batch_id={batch_id}"
        merged.write.mode("overwrite").partitionBy("bucket").parquet(staging)
        staged = self.spark.read.schema(STATE_SCHEMA).parquet(staging)
        staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(
            self.matrix_path
        )
        _delete(self.spark, staging)
        incoming.unpersist()

    def run(self) -> "IncrementalMatrix":
        """Merge every landed file not yet seen, then stop."""
        stream = landed_stream(self.spark, self.folder, files_per_trigger=self.files_per_trigger)
        query = (
            stream.writeStream.foreachBatch(self.merge_batch)
            .option("checkpointLocation", f"{self.out}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return self

    def matrix(self) -> DataFrame:
        """One row per good chosen line: row_id, label, preds."""
        stored = self.spark.read.schema(STATE_SCHEMA).parquet(self.matrix_path)
        return stored.where(F.col("preds").isNotNull()).select("row_id", "label", "preds")
