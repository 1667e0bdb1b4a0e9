"""Mixes sources of documents to target weights by weighted fair queueing, with DataFrame functions only.

Each source is a queue of shuffled documents. A document's virtual finish time is
the words of its source up to its end, divided by the source's target. Taken in
order of finish time, all sources advance in proportion to their targets, and the
mix ends where the total is reached. A queue that runs out starts again, a set
number of times.

No source and no stretch of the mix is ever summed in one task: words are added up
in parts, about as many as a part has words, and only the parts' sums meet in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from treeblend.session import Workspace
from treeblend.sources.tables import read_table

SEED = 42
MOST_PASSES = 3
SEPARATORS = " \t\n\x0b\x0c\r"


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document goes into a mix as large as all documents, with sources weighing 1, 2, 3, 1, 2, 3 and so on."""
    return words_taken(read_table(spark, folder, "documents"), "(source_no - 1) % 3 + 1")


def words_taken(docs: DataFrame, weight: str) -> DataFrame:
    """(doc_id, size, source_size, target, taken, source) for each row of ``docs``; taken counts repeated words again."""
    space = Workspace(docs.sparkSession, "source-mix")
    queued = queued_documents(docs, weight, space)
    taken = mix(queued).groupBy("source_no", "upto").agg(F.sum("words").alias("taken"))
    return queued.join(taken, ["source_no", "upto"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source"
    )


def word_count(text: Column) -> Column:
    """The number of words in a text, which white space parts; 0 for null."""
    marks = F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "x")
    return F.coalesce(F.length(F.translate(marks, SEPARATORS, "")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weight: str) -> DataFrame:
    """(source, source_no, source_size, target, total): how many words of each source the mix should hold.

    Sources are numbered from 1 by name, null last, and ``weight``, an expression, may use that
    number. They share the size of all documents by weight. No target exceeds
    MOST_PASSES times its source; what is cut off goes to the others by weight.
    """
    everything = Window.partitionBy()
    by_name, by_level = everything.orderBy(F.col("source").asc_nulls_last()), everything.orderBy("full_at", "source_no")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("source_no", F.row_number().over(by_name))
    sources = sources.withColumn("weight", F.expr(weight).cast("double")).withColumn("most", MOST_PASSES * F.col("source_size"))
    sources = sources.withColumn("total", F.sum("source_size").over(everything)).withColumn("full_at", F.col("most") / F.col("weight"))
    # Words per unit of weight, if just the sources that are full earlier get less than their share.
    full = F.coalesce(F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = (F.col("total") - full) / F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    levels = sources.withColumn("level", F.when(level <= F.col("full_at"), level)).withColumn("level", F.max("level").over(everything))
    target = F.least(F.col("most").cast("double"), F.col("level") * F.col("weight"))
    return levels.select("source", "source_no", "source_size", target.alias("target"), "total")


def queued_documents(docs: DataFrame, weight: str, space: Workspace) -> DataFrame:
    """Every row of ``docs`` (doc_id, text, source) with its size, its source's figures and ``upto``.

    upto counts the words of the source's shuffled documents up to the end of this
    one, so it tells apart all documents of a source; it is null for documents
    without words, which never queue. Rows with equal ids stay separate documents.
    """
    sized = space.store(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64(F.lit(SEED), "doc_id", "text").alias("draw")), "sizes"
    )
    targets = space.store(source_targets(sized, weight), "targets")
    parts = F.ceil(F.sqrt("source_size"))
    dealt = sized.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    dealt = dealt.withColumn("part", F.when(parts > 1, F.pmod("draw", parts)).otherwise(0))
    words = before("part", dealt.groupBy("source_no", "part").agg(F.sum("size").alias("words")), "source_no")
    inside = F.sum("size").over(Window.partitionBy("source_no", "part").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0))
    placed = dealt.withColumn("inside", inside).join(words, ["source_no", "part"])
    upto = F.when(F.col("size") > 0, F.col("words_before") + F.col("inside"))
    queued = space.store(placed.select("doc_id", "source", "size", "source_no", "source_size", "target", "total", upto.alias("upto")), "queues")
    space.discard(sized, targets)
    return queued


def before(order: str, sums: DataFrame, *group: str) -> DataFrame:
    """``sums`` with the words of all earlier parts in place of each part's own."""
    earlier = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return sums.select(*group, order, F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("words_before"))


def mix(queued: DataFrame) -> DataFrame:
    """The mix in order of ``begins``: which document, in which pass over its source, and how many of its words.

    begins counts the words of the mix before this document. The last document is
    cut where the total is reached.
    """
    again = queued.where("upto is not null and target > 0").withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(MOST_PASSES - 1))))
    finish = (F.col("upto") + F.col("pass") * F.col("source_size")) / F.col("target")
    timed = again.withColumn("finish", finish).withColumn("stretch", F.floor(F.col("finish") * F.ceil(F.sqrt("total"))))
    stretches = before("stretch", timed.groupBy("stretch").agg(F.sum("size").alias("words")))
    in_order = Window.partitionBy("stretch").orderBy("finish", "source_no", "pass", "upto").rowsBetween(Window.unboundedPreceding, 0)
    begins = F.col("words_before") + F.sum("size").over(in_order) - F.col("size")
    ordered = timed.join(stretches, "stretch").where("words_before < total").withColumn("begins", begins).where("begins < total")
    return ordered.select("doc_id", "source_no", "upto", "pass", "begins", F.least("size", F.col("total") - F.col("begins")).alias("words"))
