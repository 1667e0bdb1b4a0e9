"""WARC archives and an audit that finds where two replicas of one differ.

Records are hashed, hashes of the records in a range of offsets make the hash of
that range, and sixteen ranges make the next wider one, up to one root for each
file. Replicas with equal roots are equal; where roots differ, only the children
of differing ranges are compared, down to the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from treeblend.session import Workspace

VERSION = "WARC/1.0\r\n"
RECORD_END = "\r\n\r\n"
RANGE_BITS = 16
FAN_BITS = 4


def write_warc(pages: DataFrame, path: str, replicas: dict[str, Column]) -> list[str]:
    """Writes ``pages`` (page_id, url) as gzipped WARC files and returns each replica's folder under ``path``.

    ``replicas`` gives the payload that each replica holds. One pass writes them
    all, so files of one name hold the same pages in the same order, those of one
    task as they are stored, and no page is shuffled. A null url or payload is
    written empty; without pages the folders hold no records.
    """
    folders = [f"{path}/replica={name}" for name in replicas]
    for folder in folders:
        pages.sparkSession.createDataFrame([], "value string").write.text(folder)
    bodies = F.array(*(F.struct(F.lit(name).alias("replica"), F.coalesce(body, F.lit("")).alias("body")) for name, body in replicas.items()))
    placed = pages.select("page_id", "url", F.monotonically_increasing_id().alias("place"), bodies.alias("bodies"))
    record = F.concat(
        F.lit(VERSION + "WARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length("r.body").cast("string"), F.lit("\r\n\r\n"), F.col("r.body"),
    )
    copies = placed.select("page_id", "url", "place", F.explode("bodies").alias("r")).sortWithinPartitions("r.replica", "place")
    writer = copies.select("r.replica", record.alias("value")).write.mode("append").partitionBy("replica")
    writer.option("lineSep", RECORD_END).option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(path)
    return folders


def warc_records(spark: SparkSession, path: str) -> DataFrame:
    """(file, offset, size, record_id, digest) of every record of the archive under ``path``.

    Records are told apart by the line that begins the next one. A payload that
    holds such a line counts as two records, in every replica alike, so all bytes
    are covered. Offsets count the bytes of the records before. Files of replicas
    are matched by name.
    """
    lines = spark.read.option("lineSep", RECORD_END + VERSION).text(path)
    place = F.struct(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"))
    value = F.col("value")
    records = lines.select(
        F.col("_metadata.file_name").alias("file"), place.alias("place"), (F.octet_length(value) + len(RECORD_END + VERSION)).alias("size"),
        F.regexp_extract(value, r"WARC-Record-ID: <([^>\r\n]*)>", 1).alias("record_id"), F.sha2(value.cast("binary"), 256).alias("digest"),
    )
    before = Window.partitionBy("file").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return records.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"), "size", "record_id", "digest")


def hash_tree(records: DataFrame, space: Workspace) -> list[DataFrame]:
    """Levels of (file, node, digest), from the records' ranges up to one root for each file."""
    level = space.store(node_hashes(records, F.shiftright("offset", RANGE_BITS), "offset"), "ranges")
    levels = [level]
    while level.where("node > 0").limit(1).count():
        level = space.store(node_hashes(level, F.shiftright("node", FAN_BITS), "node"), "ranges")
        levels.append(level)
    return levels


def node_hashes(children: DataFrame, node: Column, order: str) -> DataFrame:
    """Hashes the children of each node in order; a node has a fixed span, so its children are few."""
    inside = F.transform(F.array_sort(F.collect_list(F.struct(order, "digest"))), lambda c: F.concat_ws(":", c[order].cast("string"), c["digest"]))
    return children.groupBy("file", node.cast("long").alias("node")).agg(F.sha2(F.array_join(inside, ","), 256).alias("digest"))


def fixity_audit(spark: SparkSession, first: str, second: str) -> DataFrame:
    """(file, offset, first_record, second_record, first_digest, second_digest) for each record that differs between replicas.

    A record that one replica lacks at an offset has nulls on that side; equal
    replicas give no rows. Below the roots, only ranges under a difference are read.
    """
    space = Workspace(spark, "fixity")
    records = [space.store(warc_records(spark, path), "records") for path in (first, second)]
    trees = [hash_tree(r, space) for r in records]
    height = max(len(t) for t in trees)
    differing = None
    for depth in reversed(range(height)):
        sides = [tree[min(depth, len(tree) - 1)] for tree in trees]
        if differing is not None:
            parents = differing.withColumnRenamed("node", "parent")
            sides = [s.withColumn("parent", F.shiftright("node", FAN_BITS)).join(parents, ["file", "parent"], "left_semi").drop("parent") for s in sides]
        a, b = (side.withColumnRenamed("digest", name) for side, name in zip(sides, ("first_digest", "second_digest")))
        unequal = ~F.col("first_digest").eqNullSafe(F.col("second_digest"))
        differing = space.store(a.join(b, ["file", "node"], "full").where(unequal).select("file", "node"), "differing")
    parts = [
        r.withColumn("node", F.shiftright("offset", RANGE_BITS)).join(differing, ["file", "node"], "left_semi")
        .select("file", "offset", F.col("record_id").alias(f"{name}_record"), F.col("digest").alias(f"{name}_digest"))
        for r, name in zip(records, ("first", "second"))
    ]
    return parts[0].join(parts[1], ["file", "offset"], "full").where(~F.col("first_digest").eqNullSafe(F.col("second_digest"))).select(
        "file", "offset", "first_record", "second_record", "first_digest", "second_digest"
    )
