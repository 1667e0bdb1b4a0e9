"""Ranked search for many items at once, over short lists as sums and long lists by skipping.

Documents are indexed in shards: for each term that any item asks for, the
documents of the shard that hold it. An item's rare terms are added up first, into
one accumulator for each document. These sums then act as a single further list.
Blocks of documents are visited with this list and the long ones side by side, and
a block is skipped where the highest scores of all lists together cannot reach the
item's best documents so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from treeblend.llm.shingles import word_hashes
from treeblend.session import Workspace
from treeblend.sources.tables import read_table

BLOCK_CHARS = 16_000_000
SHARD_TERMS = 1 << 21
SLICE_BYTES = 1 << 23
VISIT_DOCS = 128
LONG_SHARE = 8
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LAST_ID = np.iinfo(np.int64).max
SHARDS = "doc_ids binary, sizes binary, terms binary, ends binary, docs binary, counts binary"
HITS = "item int, doc_id long, score long"


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), 10)


def best_documents(docs: DataFrame, items: DataFrame, most: int) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``most`` best rows of ``docs`` for each row of ``items``, best first.

    Terms are runs of letters, digits and characters outside ASCII; A-Z count as
    a-z. A document scores for each term of the item that it holds, more for rare
    terms, for repeated ones and in short documents (BM25 in whole numbers).
    Documents without any of them are not returned, so an item without terms, or a
    null one, has no rows. Equal scores go by doc_id, null last. Equal rows of
    ``items`` are searched once; rows of ``docs`` always count one by one.

    The documents are read once for every 16 million characters of items, so what
    is sent to the executors at a time has a fixed size.
    """
    spark = docs.sparkSession
    asked = items.select("item_id", "text").where("text != ''").distinct()
    blocks = int(asked.agg(F.ceil(F.sum(F.length("text")) / BLOCK_CHARS)).first()[0] or 0)
    found = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        part = asked.where(F.expr(f"pmod(xxhash64(item_id, text), {blocks}) = {block}")).toPandas()
        space = Workspace(spark, "ranked-search")
        hits = space.store(searched(docs, Items(part["text"].tolist()), most, space), "hits")
        space.discard(*[table for table, _ in space.tables if table is not hits])
        names = spark.createDataFrame([(k, None if v != v else int(v)) for k, v in enumerate(part["item_id"])], "item int, item_id long")
        found = found.union(hits.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    return found


class Items:
    """The terms of a block of items: which ones each item has, and how often."""

    def __init__(self, texts: list[str]):
        hashes, bounds = word_hashes(pa.array(texts, pa.string()), SEPARATORS)
        self.terms, places = np.unique(hashes, return_inverse=True)
        self.parts = [np.unique(places[a:b], return_counts=True) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def searched(docs: DataFrame, items: Items, most: int, space: Workspace) -> DataFrame:
    """(item, rank, doc_id, score) for items by their number in ``items``."""
    shared = docs.sparkSession.sparkContext.broadcast(items)
    shards = space.store(docs.select("doc_id", "text").mapInArrow(lambda b: indexed(b, shared.value), SHARDS), "shards")
    # At most one row for each term, beside the number of documents with terms (-1) and of all terms (-2).
    counts = shards.mapInArrow(lambda b: holders(b, shared.value), "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    counts = dict(zip(counts["term"].tolist(), counts["n"].tolist()))
    n_docs, n_terms = counts.get(-1, 0), counts.get(-2, 0)
    held = [counts.get(k, 0) for k in range(len(items.terms))]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held], np.int64)
    scales = docs.sparkSession.sparkContext.broadcast((weights, n_docs, n_terms))
    best = shards.mapInArrow(lambda b: ranked(b, shared.value, *scales.value, most), HITS)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return best.withColumn("rank", rank).where(F.col("rank") <= most)


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about SLICE_BYTES of text; a longer text makes a longer part."""
    upto = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
    cuts = [0, *(np.flatnonzero(np.diff(upto // SLICE_BYTES)) + 1).tolist(), batch.num_rows]
    for begin, end in zip(cuts[:-1], cuts[1:]):
        yield batch.slice(begin, end - begin)


def indexed(batches: Iterator[pa.RecordBatch], items: Items) -> Iterator[pa.RecordBatch]:
    """Shards of at least SHARD_TERMS terms, but for the last one of a task."""
    ids, sizes, keys, counts, n_docs, n_terms = [], [], [], [], 0, 0
    for batch in batches:
        for part in slices(batch):
            hashes, bounds = word_hashes(part.column(1), SEPARATORS)
            ids.append(part.column(0).fill_null(LAST_ID).to_numpy())
            sizes.append(np.diff(bounds))
            if len(items.terms):
                places = np.minimum(np.searchsorted(items.terms, hashes), len(items.terms) - 1)
                asked = np.flatnonzero(items.terms[places] == hashes)
                doc = np.searchsorted(bounds, asked, side="right") - 1 + n_docs
                key, count = np.unique(places[asked] << 32 | doc, return_counts=True)
                keys.append(key)
                counts.append(count)
            n_docs, n_terms = n_docs + part.num_rows, n_terms + len(hashes)
            if n_terms >= SHARD_TERMS:
                yield shard(ids, sizes, keys, counts)
                ids, sizes, keys, counts, n_docs, n_terms = [], [], [], [], 0, 0
    if n_docs:
        yield shard(ids, sizes, keys, counts)


def shard(ids: list[np.ndarray], sizes: list[np.ndarray], keys: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
    """One row: the documents' ids and sizes, and for each term the documents that hold it and how often."""
    key, count = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (keys, counts))
    order = np.argsort(key)
    key, count = key[order], count[order]
    terms, begins = np.unique(key >> 32, return_index=True)
    columns = {
        "doc_ids": np.concatenate(ids).astype(np.int64), "sizes": np.concatenate(sizes).astype(np.int64), "terms": terms.astype(np.int32),
        "ends": np.append(begins[1:], len(key))[: len(terms)].astype(np.int64), "docs": (key & 0xFFFFFFFF).astype(np.int32), "counts": count.astype(np.int32),
    }
    return pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in columns.values()], list(columns))


class Shard:
    def __init__(self, row: dict[str, bytes]):
        kinds = {"doc_ids": np.int64, "sizes": np.int64, "terms": np.int32, "ends": np.int64, "docs": np.int32, "counts": np.int32}
        self.doc_ids, self.sizes, self.terms, self.ends, self.docs, self.counts = (np.frombuffer(row[name], kind) for name, kind in kinds.items())
        self.begins = np.concatenate([[0], self.ends[:-1]]).astype(np.int64)


def shards_of(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield Shard(batch.slice(k, 1).to_pylist()[0])


def holders(batches: Iterator[pa.RecordBatch], items: Items) -> Iterator[pa.RecordBatch]:
    """How many documents of this task hold each term."""
    held, n_docs, n_terms = np.zeros(len(items.terms), np.int64), 0, 0
    for part in shards_of(batches):
        held[part.terms] += part.ends - part.begins
        n_docs, n_terms = n_docs + int(np.count_nonzero(part.sizes)), n_terms + int(part.sizes.sum())
    used = np.flatnonzero(held)
    yield pa.RecordBatch.from_arrays([pa.array([*used.tolist(), -1, -2], pa.int32()), pa.array([*held[used].tolist(), n_docs, n_terms], pa.int64())], ["term", "n"])


def ranked(batches: Iterator[pa.RecordBatch], items: Items, weights: np.ndarray, n_docs: int, n_terms: int, most: int) -> Iterator[pa.RecordBatch]:
    """The best documents of this task for each item."""
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items.parts)
    for part in shards_of(batches):
        lists = ScoredLists(part, weights, n_docs, n_terms)
        for k, (terms, repeats) in enumerate(items.parts):
            best[k] = lists.improved(terms, repeats, *best[k], most)
    columns = [np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])] + [np.concatenate([b[i] for b in best]) if best else [] for i in (0, 1)]
    ids = pa.array(columns[1], pa.int64(), mask=np.asarray(columns[1]) == LAST_ID)
    yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), ids, pa.array(columns[2], pa.int64())], ["item", "doc_id", "score"])


class ScoredLists:
    """A shard's lists with the score that each term gives each document.

    Lists of at least one document in LONG_SHARE are long. They are kept as rows of
    a table, with the highest score in every block of VISIT_DOCS documents.
    """

    def __init__(self, part: Shard, weights: np.ndarray, n_docs: int, n_terms: int):
        self.part = part
        damping = 25 + 75 * part.sizes * n_docs // max(1, n_terms)
        counts = part.counts.astype(np.int64)
        lengths = part.ends - part.begins
        self.scores = np.repeat(weights[part.terms], lengths) * (1_000_000_000 * counts // (1000 * counts + 8 * damping[part.docs]))
        self.place = np.full(len(weights), -1)
        self.place[part.terms] = np.arange(len(part.terms))
        self.blocks = -(-len(part.doc_ids) // VISIT_DOCS)
        long = np.flatnonzero(lengths * LONG_SHARE >= len(part.doc_ids))
        self.row = np.full(len(part.terms), -1)
        self.row[long] = np.arange(len(long))
        self.table = np.zeros((len(long), self.blocks * VISIT_DOCS), np.int64)
        for row, k in enumerate(long.tolist()):
            span = slice(part.begins[k], part.ends[k])
            self.table[row, part.docs[span]] = self.scores[span]
        self.highest = self.table.reshape(len(long), self.blocks, VISIT_DOCS).max(axis=2)

    def improved(self, terms: np.ndarray, repeats: np.ndarray, ids: np.ndarray, scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """The item's best documents, given its best ones from other shards."""
        place = self.place[terms]
        place, repeats = place[place >= 0], repeats[place >= 0]
        if not len(place):
            return ids, scores
        row = self.row[place]
        sums = np.zeros(self.blocks * VISIT_DOCS, np.int64)
        for k, times in zip(place[row < 0].tolist(), repeats[row < 0].tolist()):
            span = slice(self.part.begins[k], self.part.ends[k])
            sums[self.part.docs[span]] += times * self.scores[span]
        long, times = row[row >= 0], repeats[row >= 0]
        sums = sums.reshape(self.blocks, VISIT_DOCS)
        bounds = sums.max(axis=1) + times @ self.highest[long]
        table = self.table.reshape(-1, self.blocks, VISIT_DOCS)
        # The most promising blocks come first, so that the rest can be skipped.
        order = np.argsort(-bounds, kind="stable")
        at, step = 0, 1
        while at < len(order):
            visited = order[at : at + step]
            visited = visited[bounds[visited] >= max(1, scores[-1] if len(scores) == most else 1)]
            if not len(visited):
                break
            total = sums[visited]
            for k, n in zip(long.tolist(), times.tolist()):
                total = total + n * table[k, visited]
            total = total.ravel()
            good = np.flatnonzero(total >= max(1, scores[-1] if len(scores) == most else 1))
            docs = (visited[:, None] * VISIT_DOCS + np.arange(VISIT_DOCS)).ravel()[good]
            ids, scores = np.concatenate([ids, self.part.doc_ids[docs]]), np.concatenate([scores, total[good]])
            kept = np.lexsort([ids, -scores])[:most]
            ids, scores = ids[kept], scores[kept]
            at, step = at + step, step * 2
        return ids, scores
