"""Secrets in texts: certain ones by their form, weak ones by what stands near them.

Some credentials have several parts: an access identifier, a secret and an
endpoint. A part that proves nothing alone, such as ``user=bob`` or a short
``pwd: x7``, is reported only where parts that complete it stand in the same
scope. Parts are found text by text; scopes and parts meet in an interval join.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treeblend.session import Workspace
from treeblend.sources.tables import read_table

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ["assign", "access", "hex", "identifier", "weak", "endpoint"]
IDENTIFIER = re.compile(r"""\b(?i:user(?:name)?|login|account|client_?id|access_?key(?:_?id)?)["']?\x20*[:=]\x20*["']?([\w.@+-]{2,})""", re.ASCII)
WEAK = re.compile(r"""\b(?i:pass|pwd|pw|key|auth|credential|password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]{4,})""", re.ASCII)
ENDPOINT = re.compile(r"""\b(?i:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp|ftp|s3)://[^\s"'<>]+|\b(?i:host|endpoint|server)["']?\x20*[:=]\x20*["']?[\w.:-]{4,}""", re.ASCII)
REACH = 200


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Finds single and multipart secrets in every document."""
    return secret_spans(read_table(spark, folder, "documents"))


def secret_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans) for each row of ``docs``, which has doc_id and text.

    Spans are ``kind:start:end`` in code points, ordered by start, then kind, and
    joined by commas; base_sha256 is the hash of those of the first three kinds. A
    null text counts as empty. Identifiers, weak secrets and endpoints are listed
    only where a secret and an identifier or endpoint share a scope: the 200
    characters around a secret.
    """
    space = Workspace(docs.sparkSession, "credentials")
    numbered = docs.select("doc_id", "text").mapInArrow(found_parts, "doc_id long, parts array<struct<kind:int,start:long,end:long>>")
    stored = space.store(numbered.withColumn("row", F.monotonically_increasing_id()), "parts")
    parts = stored.where("exists(parts, p -> p.kind >= 3)").select("row", F.explode("parts").alias("p")).select("row", "p.*")
    linked = linked_parts(parts).groupBy("row").agg(F.collect_set(F.struct("kind", "start", "end")).alias("linked"))
    base = F.filter("parts", lambda p: p["kind"] < 3)
    spans = F.concat(base, F.coalesce("linked", F.array().cast("array<struct<kind:int,start:long,end:long>>")))
    return stored.join(linked, "row", "left").select(
        "doc_id",
        *(F.size(F.filter("parts", of_kind(k))).cast("long").alias(f"n_{KINDS[k]}") for k in range(3)),
        F.sha2(written(base), 256).alias("base_sha256"),
        written(spans).alias("spans"),
    )


def of_kind(kind: int) -> Callable[[Column], Column]:
    """A filter for parts of one kind. A second parameter would receive the part's position, so there is only one."""
    return lambda part: part["kind"] == kind


def written(parts) -> Column:
    names = F.array(*(F.lit(k) for k in KINDS))
    ordered = F.array_sort(F.transform(parts, lambda p: F.struct(p["start"], p["kind"], p["end"])))
    return F.array_join(F.transform(ordered, lambda p: F.concat_ws(":", names[p["kind"]], p["start"].cast("string"), p["end"].cast("string"))), ",")


def linked_parts(parts: DataFrame) -> DataFrame:
    """The weak parts that a secret's scope completes.

    Scopes and parts are dealt to cells as wide as a scope's reach, so a part
    meets only the scopes that begin or end near it, however long its text is.
    """
    secret = F.col("kind").isin(0, 1, 2, 4)
    scopes = parts.where(secret).select(
        "row", F.col("kind").alias("of"), F.col("start").alias("at"), (F.col("start") - REACH).alias("low"), (F.col("end") + REACH).alias("high")
    )
    cells = F.explode(F.sequence(F.floor(F.col("low") / REACH), F.floor(F.col("high") / REACH)))
    placed = parts.withColumn("cell", F.floor(F.col("start") / REACH))
    within = scopes.withColumn("cell", cells).join(placed, ["row", "cell"]).where("start >= low and end <= high")
    scope = ["row", "of", "at", "high"]
    complete = within.groupBy(scope).agg(F.max(F.col("kind").isin(3, 5).cast("int")).alias("complete"), F.collect_set(F.struct("kind", "start", "end")).alias("inside"))
    return complete.where("complete = 1").select("row", F.explode("inside").alias("p")).select("row", "p.*").where("kind >= 3").distinct()


def found_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        found = [[{"kind": k, "start": a, "end": b} for k, a, b in text_parts(text or "")] for text in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "parts"])


def text_parts(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of everything that may be part of a credential.

    Certain kinds come first; a weak part that repeats or overlaps a certain one is left out.
    """
    parts = [(0, *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    parts += [(1, *m.span()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    parts += [(2, *m.span()) for m in HEX.finditer(text)]
    starts = sorted(a for _, a, _ in parts)
    ends = sorted(b for _, _, b in parts)
    loose = "=" in text or ":" in text
    for kind, pattern in ((3, IDENTIFIER), (4, WEAK), (5, ENDPOINT)) if loose else ():
        for m in pattern.finditer(text):
            # As many certain parts begin before its end as end at or before its start: none overlaps it.
            if bisect_left(starts, m.end()) == bisect_left(ends, m.start() + 1):
                parts.append((kind, *m.span()))
    return parts
