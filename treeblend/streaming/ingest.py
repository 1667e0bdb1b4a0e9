"""Restartable ingestion of landed lines with Structured Streaming.

The stream reads the landed-lines table as files arrive. Each micro-batch
keeps, per (file_name, line_no), its best delivery in that batch (latest
landed_at, then greatest value) and writes it to ``<log>/batch_id=<id>``,
overwriting that folder. Choosing the best delivery is a maximum, which is
idempotent and order-free, so:

* a batch replayed after a failure rewrites the same folder (no doubles);
* the current line is the maximum over every batch folder, whichever batch
  brought which delivery, and late or redelivered lines simply win or lose.

Progress lives in the query's checkpoint folder; a restarted query picks up
only files it has not seen. No state store is needed: the upsert log is the
state, and compacting it is a plain partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from treeblend.operators import lines as OL
from treeblend.sources import tables


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def landed_stream(spark: SparkSession, folder: str, name: str = "raw_lines", files_per_trigger: int | None = None) -> DataFrame:
    """The landed-lines table of ``folder`` as a streaming DataFrame.

    The table may be a folder of Parquet files or a single Parquet file; a
    single file is streamed from its folder with a file-name filter.
    """
    schema = tables.read_table(spark, folder, name).schema
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def run_upsert(stream: DataFrame, log_path: str, checkpoint_path: str) -> None:
    """Process every available landed file into the upsert log, then stop."""
    base = log_path.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        OL.current_lines(batch).write.mode("overwrite").parquet(f"{base}/batch_id={batch_id}")

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_from_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The current delivery of every line recorded in the upsert log."""
    log = spark.read.parquet(log_path).select("file_name", "line_no", "value", "landed_at")
    return OL.current_lines(log)


class LineIngestion:
    """An ingestion of one folder's landed lines into ``out``.

    ``out`` holds ``log/`` (the upsert log), ``checkpoint/`` (stream
    progress), and after ``publish`` ``examples/`` and ``quarantine/``.
    Calling ``run`` again after a stop resumes where the last run ended.
    """

    def __init__(self, spark: SparkSession, folder: str, out: str, files_per_trigger: int | None = None):
        self.spark = spark
        self.folder = folder
        self.out = out.rstrip("/")
        self.files_per_trigger = files_per_trigger

    @property
    def log_path(self) -> str:
        return f"{self.out}/log"

    def run(self) -> "LineIngestion":
        stream = landed_stream(self.spark, self.folder, files_per_trigger=self.files_per_trigger)
        run_upsert(stream, self.log_path, f"{self.out}/checkpoint")
        return self

    def current(self) -> DataFrame:
        return current_from_log(self.spark, self.log_path)

    def publish(self) -> DataFrame:
        """Write examples/ (good lines keyed by row_id) and quarantine/ and return the examples."""
        current = self.current()
        OL.quarantine(current).write.mode("overwrite").parquet(f"{self.out}/quarantine")
        OL.good_examples(current).write.mode("overwrite").parquet(f"{self.out}/examples")
        return self.spark.read.parquet(f"{self.out}/examples")
