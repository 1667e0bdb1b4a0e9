"""Connected components of a table of links, by large-star and small-star rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeblend.session import Workspace


def connected_components(links: DataFrame, workspace: Workspace) -> DataFrame:
    """(id, component) for every id in ``links``; component is the smallest id reachable.

    ``links`` has two long columns, in any order and direction; rows with a null
    or with two equal ids link nothing. Each round hangs every vertex under a
    smaller neighbour and flattens the trees, so the number of rounds grows with
    the logarithm of a component's size. A hub's links are never gathered in one
    place: its minimum is a partial aggregate, and the joins can be split.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    pairs = workspace.store(
        links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links"
    )
    before = fingerprint(pairs)
    while True:
        pairs, last = workspace.store(small_star(large_star(pairs)), "links"), pairs
        workspace.discard(last)
        now = fingerprint(pairs)
        if now == before:
            roots = pairs.select(F.col("low").alias("id")).distinct()
            return pairs.select(F.col("high").alias("id"), F.col("low").alias("component")).unionByName(
                roots.select("id", F.col("id").alias("component"))
            )
        before = now


def large_star(pairs: DataFrame) -> DataFrame:
    """Hangs each vertex's larger neighbours under the smallest vertex it knows, itself included."""
    both = pairs.select(F.explode(F.array(F.struct(F.col("high").alias("u"), F.col("low").alias("v")),
                                          F.struct(F.col("low").alias("u"), F.col("high").alias("v")))).alias("e")).select("e.*")
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("high"), F.col("m").alias("low")).distinct()


def small_star(pairs: DataFrame) -> DataFrame:
    """Hangs each vertex and its smaller neighbours under the smallest of them."""
    least = pairs.groupBy("high").agg(F.min("low").alias("m"))
    moved = pairs.join(least, "high").where("low != m").select(F.col("low").alias("high"), F.col("m").alias("low"))
    return least.select("high", F.col("m").alias("low")).unionByName(moved).distinct()


def fingerprint(pairs: DataFrame) -> tuple:
    row = pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    return tuple(row)
