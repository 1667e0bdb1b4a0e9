"""Session helpers: recommended settings and the checkpoint folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs rely on: adaptive execution for skew and partition sizing,
# UTC session time so dates derived from timestamps do not depend on the host.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, memory: str = "8g", checkpoint: str | None = None
) -> SparkSession:
    """A local session with the recommended settings, for tests and timing runs.

    ``checkpoint`` becomes ``spark.checkpoint.dir`` when given.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName("treeblend")
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint:
        builder = builder.config("spark.checkpoint.dir", checkpoint)
    builder = builder.config("spark.driver.memory", memory)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir``. Only a local-mode session
    without one gets a fresh folder of its own; on a cluster an unset setting
    is an error, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        configured = tempfile.mkdtemp(prefix="treeblend-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder for job outputs."""
    base = checkpoint_dir(spark)
    suffix = os.urandom(6).hex()
    return f"{base.rstrip('/')}/{name}-{suffix}"


def materialize(df, name: str):
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    Cuts the lineage like a reliable checkpoint, but computes the plan once
    and gives later plans size statistics from the files, not from
    estimates carried across iterations.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


class Workspace:
    """The tables one job stores on its way, in a new folder under the checkpoint folder.

    ``store`` writes a table and reads it back; ``discard`` deletes the stored
    tables that later steps no longer read. Only folders this object made are
    ever deleted.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = scratch_path(spark, name)
        self.written = 0
        self.tables: list[tuple[DataFrame, str]] = []

    def store(self, df: DataFrame, name: str) -> DataFrame:
        self.written += 1
        path = f"{self.folder}/{self.written}-{name}"
        df.write.option("compression", "zstd").parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self.tables.append((stored, path))
        return stored

    def store_split(self, df: DataFrame, flag: str, name: str) -> tuple[DataFrame, DataFrame]:
        """Stores ``df`` in one pass; its rows with a true and with a false ``flag`` come back as two tables."""
        self.written += 1
        path = f"{self.folder}/{self.written}-{name}"
        df.write.partitionBy(flag).parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        chosen, other = stored.where(F.col(flag)).drop(flag), stored.where(~F.col(flag)).drop(flag)
        self.tables += [(chosen, f"{path}/{flag}=true"), (other, f"{path}/{flag}=false")]
        return chosen, other

    def store_parts(self, df: DataFrame, column: str, name: str) -> list[tuple]:
        """Stores ``df`` in one pass, one folder for each value of ``column``; returns (value, rows) of each."""
        self.written += 1
        path = f"{self.folder}/{self.written}-{name}"
        df.write.partitionBy(column).parquet(path)
        values = [r[0] for r in self.spark.read.parquet(path).select(column).distinct().collect()]
        schema = df.drop(column).schema
        parts = [(v, self.spark.read.schema(schema).parquet(f"{path}/{column}={v}")) for v in values]
        self.tables += [(part, f"{path}/{column}={v}") for v, part in parts]
        return parts

    def discard(self, *stored: DataFrame) -> None:
        jvm = self.spark.sparkContext._jvm
        for path in [path for table, path in self.tables if any(table is df for df in stored)]:
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
        self.tables = [(table, path) for table, path in self.tables if not any(table is df for df in stored)]

    def clear(self) -> None:
        """Deletes every table stored so far."""
        self.discard(*[table for table, _ in self.tables])
