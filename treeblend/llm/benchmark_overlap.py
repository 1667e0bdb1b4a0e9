"""Documents that contain benchmark passages, by counting shared character q-grams.

The q-gram lemma: a passage of m characters and a copy of it with at most k edits
share at least m - q + 1 - k * q of their q-grams, all within k diagonals of the
alignment. So shared q-grams are counted in overlapping bands of diagonals, bands
below the bound are dropped, and what is left is verified by a banded alignment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeblend.sources.tables import read_table

Q = 10
EDIT_SHARE = 0.06
LEAST_CHARS = 40
PROBE_CHARS = 400
BLOCK_CHARS = 2_000_000
GROUP_CHARS = 1 << 18
FILTER_BITS = 22
CELL = 64
BASE = 0x9E3779B97F4A7C15
FOUND = "doc_id long, item_id long, edits int, match_start long, match_end long"
BORDERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage found in the documents."""
    return contained_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark passage."""
    leaks = contained_passages(docs, benchmark).select(F.col("doc_id").alias("leak_id")).distinct()
    return docs.join(leaks, docs["doc_id"] == leaks["leak_id"], "left_anti")


def contained_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, edits, match_start, match_end) for each benchmark item found in a row of ``docs``.

    Texts are compared as lower-case words joined by single spaces; positions
    count the UTF-8 bytes of that form. An item is found where at most 6% of its bytes are
    edited. An item over 400 bytes is searched as overlapping passages of 400,
    so part of it is enough. Items under 40 bytes are too common to tell a
    leak and match nothing, as do null texts. The best match of each item is kept.

    The documents are scanned once for every two million characters of benchmark
    text, so what is sent to the executors at a time has a fixed size.
    """
    spark = docs.sparkSession
    sized = benchmark.where("text is not null and item_id is not null").select("item_id", "text", F.length("text").alias("chars"))
    blocks = int(sized.agg(F.ceil(F.sum("chars") / BLOCK_CHARS)).first()[0] or 0)
    found = spark.createDataFrame([], FOUND)
    for block in range(blocks):
        items = sized.where(F.expr(f"pmod(xxhash64(item_id, text), {blocks}) = {block}")).select("item_id", "text").toPandas()
        probes = spark.sparkContext.broadcast(Probes(items["item_id"].tolist(), items["text"].tolist()))
        found = found.union(docs.select("doc_id", "text").mapInArrow(lambda b, p=probes: matches(b, p.value), FOUND))
    return found


def plain(text: str | None) -> bytes:
    """Lower-case words joined by single spaces, in UTF-8; ASCII characters other than letters and digits part words."""
    return b" ".join((text or "").lower().encode("utf-8", "surrogatepass").translate(BORDERS).split())


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the Q bytes from each position on; the last Q - 1 positions have none."""
    sums = np.zeros(max(0, len(data) - Q + 1), np.uint64)
    wide = data.astype(np.uint64) + np.uint64(1)
    for k in range(Q):
        sums *= np.uint64(BASE)
        sums += wide[k : k + len(sums)]
    return sums ^ (sums >> np.uint64(29))


class Probes:
    """Benchmark passages with an index from q-gram to where it occurs in them."""

    def __init__(self, items: list[int], texts: list[str]):
        self.items, self.passages = [], []
        for item, text in zip(items, texts):
            data = plain(text)
            step = PROBE_CHARS // 2
            starts = range(0, max(1, len(data) - step), step) if len(data) > PROBE_CHARS else [0]
            for at in starts:
                if len(data) >= LEAST_CHARS:
                    self.items.append(item)
                    self.passages.append(data[at : at + PROBE_CHARS])
        lengths = np.array([len(p) for p in self.passages], np.int64)
        self.edits = (lengths * EDIT_SHARE).astype(np.int64)
        self.bounds = lengths - Q + 1 - self.edits * Q
        covered = (lengths + self.edits - 1) // CELL + 2
        self.cells = int(covered.max(initial=1))
        self.cell_bound = int((-(-self.bounds // covered)).min(initial=1))
        grams = [gram_hashes(np.frombuffer(p, np.uint8)) for p in self.passages] or [np.zeros(0, np.uint64)]
        hashes = np.concatenate(grams)
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.passage = np.repeat(np.arange(len(lengths)), [len(g) for g in grams][: len(lengths)])[order]
        self.position = np.concatenate([np.arange(len(g)) for g in grams])[order]
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.hashes >> np.uint64(64 - FILTER_BITS)] = True


def matches(batches: Iterator[pa.RecordBatch], probes: Probes) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "item_id", "edits", "match_start", "match_end"]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
    for batch in batches:
        rows: list[tuple] = []
        docs, texts, at = batch.column(0).to_pylist(), batch.column(1).to_pylist(), 0
        while at < len(docs) and len(probes.hashes):
            stop, size = at, 0
            while stop < len(docs) and (stop == at or size + len(texts[stop] or "") <= GROUP_CHARS):
                size += len(texts[stop] or "")
                stop += 1
            parts = [plain(t) for t in texts[at:stop]]
            ends = np.cumsum([len(p) + 1 for p in parts])
            data = b"\n".join(parts)
            for k, passage, edits, begin, end in aligned(data, ends, probes):
                start = int(ends[k]) - len(parts[k]) - 1
                rows.append((docs[at + k], probes.items[passage], edits, begin - start, end - start))
            at = stop
        best: dict[tuple, tuple] = {}
        for row in rows:
            if row[:2] not in best or row[2:] < best[row[:2]][2:]:
                best[row[:2]] = row
        columns = zip(*best.values()) if best else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names)


def aligned(data: bytes, ends: np.ndarray, probes: Probes) -> Iterator[tuple[int, int, int, int, int]]:
    """(text, passage, edits, begin, end) of each verified region of joined texts."""
    hashes = gram_hashes(np.frombuffer(data, np.uint8))
    at = in_dense_cells(np.flatnonzero(probes.filter[hashes >> np.uint64(64 - FILTER_BITS)]), len(data), probes)
    low, high = np.searchsorted(probes.hashes, hashes[at]), np.searchsorted(probes.hashes, hashes[at], side="right")
    counts = high - low
    hit = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    place, passage = np.repeat(at, counts), probes.passage[hit]
    # Bands are 2k + 2 diagonals wide and start every k + 1, so k diagonals either way always share one.
    width = probes.edits[passage] + 1
    diagonal = place - probes.position[hit] + PROBE_CHARS
    band = diagonal // width
    text = np.searchsorted(ends, place, side="right")
    keys = np.column_stack([np.tile(text, 2), np.tile(passage, 2), np.concatenate([band, band - 1])])
    order = np.lexsort(keys.T)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)])) if len(keys) else np.zeros(0, int)
    sizes = np.diff(np.concatenate([first, [len(keys)]]))
    done = set()
    for (k, p, b), size in zip(keys[first].tolist(), sizes.tolist()):
        if size < probes.bounds[p] or (k, p) in done:
            continue
        edits = int(probes.edits[p])
        begin = b * (edits + 1) - PROBE_CHARS
        low_end = int(ends[k - 1]) if k else 0
        found = banded_edits(probes.passages[p], data, begin, begin + 2 * edits + 1, low_end, int(ends[k]) - 1, edits)
        if found:
            if not found[0]:
                done.add((k, p))
            yield k, p, *found


def in_dense_cells(at: np.ndarray, size: int, probes: Probes) -> np.ndarray:
    """Keeps the q-grams near a cell so full of them that a match may lie there.

    A match covers few cells and holds at least its bound of q-grams, so one of
    its cells holds an even share of them.
    """
    counts = np.bincount(at // CELL, minlength=size // CELL + 1)
    near = np.concatenate([[0], np.cumsum(counts >= probes.cell_bound)])
    cells = np.arange(len(counts))
    around = near[np.minimum(cells + probes.cells, len(counts))] > near[np.maximum(cells - probes.cells + 1, 0)]
    return at[around[at // CELL]]


def banded_edits(passage: bytes, data: bytes, first: int, last: int, low: int, high: int, most: int) -> tuple[int, int, int] | None:
    """The fewest edits that turn the passage into a part of data[low:high], or None above ``most``.

    The part may begin on diagonals ``first`` to ``last``, and an alignment strays
    at most ``most`` diagonals further. Returns (edits, begin, end).
    """
    exact = data.find(passage, max(low, first), min(high, last + len(passage)))
    if exact >= 0:
        return 0, exact, exact + len(passage)
    first, last = first - most, last + most
    width, far = last - first + 1, most + 1
    ends = np.arange(first, last + 1)
    cost = np.where((ends >= low) & (ends <= high), 0, far)
    begins = ends.copy()
    text = np.frombuffer(data, np.uint8)
    steps = np.arange(width)
    for i, letter in enumerate(passage):
        at = ends + i
        inside = (at >= low) & (at < high)
        same = np.zeros(width, bool)
        same[inside] = text[at[inside]] == letter
        replaced = np.where(inside, cost + ~same, far)
        dropped = np.concatenate([cost[1:] + 1, [far]])
        new = np.minimum(replaced, dropped)
        new_begins = np.where(replaced <= dropped, begins, np.concatenate([begins[1:], begins[-1:]]))
        # Characters only in the text: the cheapest cell to the left, one edit for each step.
        reach = np.minimum.accumulate((new - steps) * width + steps)
        source = reach % width
        cost, begins = np.minimum(reach // width + steps, far), new_begins[source]
        if cost.min() > most:
            return None
    k = int(cost.argmin())
    return int(cost[k]), int(begins[k]), int(ends[k]) + len(passage)
