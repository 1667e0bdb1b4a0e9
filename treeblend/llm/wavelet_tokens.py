"""Token ids stored as wavelet matrices, one per shard of documents.

A wavelet matrix keeps the ids as one bit-plane per bit, most significant first;
after each plane the ids are regrouped, those with a 0 before those with a 1.
With counts of ones kept per 512 bits, the planes answer which token stands at a
position, how often a token occurs before it and where it occurs, without
unpacking the shard. Shards are rows of a Parquet table, so any Spark file system
holds them, and a lost task rewrites only its own file.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from treeblend.llm.piece_prefixes import tokenizer_file
from treeblend.session import scratch_path
from treeblend.sources.tables import read_table

BITS = 16
RANK_BITS = 512
SHARD_TOKENS = 1 << 20
END = 0
WORDS_AT_ONCE = 250
# A space before other white space, or at the end, belongs to a longer run of white space.
SPACE_RUN = r" ([\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]|$)"
SHARDS = (
    "shard long, doc_ids array<long>, ends array<long>, n_tokens long, "
    "zeros array<long>, planes array<binary>, ranks array<binary>"
)


class WaveletMatrix:
    """Bit-planes of 16-bit token ids with rank and select."""

    def __init__(self, size: int, zeros: list[int], planes: list[bytes], ranks: list[bytes]):
        self.size, self.zeros = size, zeros
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ranks = [np.frombuffer(r, np.uint32) for r in ranks]

    @classmethod
    def of(cls, tokens: np.ndarray) -> WaveletMatrix:
        zeros, planes, ranks = [], [], []
        for bit in reversed(range(BITS)):
            ones = (tokens & np.uint16(1 << bit)).astype(bool)
            packed = np.packbits(ones)
            padded = np.concatenate([packed, np.zeros(-len(packed) % (RANK_BITS // 8), np.uint8)])
            counts = np.bitwise_count(padded.view(np.uint64)).reshape(-1, RANK_BITS // 64).sum(axis=1, dtype=np.uint32)
            planes.append(packed.tobytes())
            ranks.append(np.concatenate([[0], np.cumsum(counts)]).astype(np.uint32).tobytes())
            low = tokens.take(np.flatnonzero(~ones))
            zeros.append(len(low))
            tokens = np.concatenate([low, tokens.take(np.flatnonzero(ones))])
        return cls(len(tokens), zeros, planes, ranks)

    def tokens(self) -> np.ndarray:
        """All ids, unpacked from the last plane to the first."""
        found = np.zeros(self.size, np.uint16)
        for level in reversed(range(BITS)):
            ones = np.unpackbits(self.planes[level], count=self.size).view(bool)
            above = np.empty_like(found)
            above[np.flatnonzero(~ones)] = found[: self.zeros[level]]
            above[np.flatnonzero(ones)] = found[self.zeros[level] :] | np.uint16(1 << (BITS - 1 - level))
            found = above
        return found

    def ones_before(self, level: int, at: int) -> int:
        block = at // RANK_BITS
        bits = np.unpackbits(self.planes[level][block * RANK_BITS // 8 : at // 8 + 1])[: at - block * RANK_BITS]
        return int(self.ranks[level][block]) + int(bits.sum())

    def access(self, at: int) -> int:
        """The id at a position."""
        token = 0
        for level in range(BITS):
            before = self.ones_before(level, at)
            one = self.planes[level][at // 8] >> (7 - at % 8) & 1
            token = token << 1 | int(one)
            at = self.zeros[level] + before if one else at - before
        return token

    def span(self, token: int, at: int) -> tuple[int, int]:
        """Where the ids equal to ``token`` before position ``at`` stand after the last plane."""
        begin, end = 0, at
        for level in range(BITS):
            a, b = self.ones_before(level, begin), self.ones_before(level, end)
            one = token >> (BITS - 1 - level) & 1
            begin, end = (self.zeros[level] + a, self.zeros[level] + b) if one else (begin - a, end - b)
        return begin, end

    def count(self, token: int, at: int | None = None) -> int:
        """How often the id occurs before position ``at``, or at all."""
        begin, end = self.span(token, self.size if at is None else at)
        return end - begin

    def locate(self, token: int, k: int) -> int:
        """The position of the id's k-th occurrence, from 0."""
        begin, end = self.span(token, self.size)
        if not 0 <= k < end - begin:
            raise IndexError(f"token {token} occurs {end - begin} times")
        at = begin + k
        for level in reversed(range(BITS)):
            one = token >> (BITS - 1 - level) & 1
            at = self.select(level, one, at - self.zeros[level] if one else at)
        return at

    def select(self, level: int, one: int, k: int) -> int:
        """The position of the k-th bit of that value, from 0."""
        ranks = self.ranks[level].astype(np.int64)
        before = ranks if one else np.arange(len(ranks)) * RANK_BITS - ranks
        block = int(np.searchsorted(before, k, side="right")) - 1
        bits = np.unpackbits(self.planes[level][block * RANK_BITS // 8 : (block + 1) * RANK_BITS // 8])
        return block * RANK_BITS + int(np.flatnonzero(bits == one)[k - int(before[block])])


def token_ids_read_back(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents' token ids as wavelet shards and reports what the files hold."""
    path = scratch_path(spark, "token-shards")
    write_token_shards(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), path)
    return token_positions(spark, path)


def write_token_shards(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Encodes ``docs`` (doc_id, text) and writes shards of documents in ascending doc_id order.

    Each document's ids end with id 0; a null or empty text has only that one. A
    shard closes at the first document that brings it to a million ids, so a
    longer document fills one alone. Rows with equal ids stay documents of their
    own, in any order, and those with a null id come first.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(lambda b: packed_shards(b, tokenizer), SHARDS).write.parquet(path)


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every stored document; start counts the ids of all documents before it."""
    shards = spark.read.schema(SHARDS).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("shard_start"))
    read = shards.mapInArrow(document_sums, "shard long, doc_id long, offset long, n_tokens long, ids_crc32 long")
    return read.join(starts, "shard").select(
        "doc_id", (F.col("shard_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )


def packed_shards(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    docs, lengths, parts, total = [], [], [], 0
    # Partitions hold ascending ranges of documents, so these numbers put all shards in order.
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for at in range(0, batch.num_rows, 4096):
            part = batch.slice(at, 4096)
            ids, ends = shared_encoder(tokenizer).encode(part.column(1))
            names, bounds, begin = part.column(0).to_pylist(), ends.tolist(), 0
            ids = np.insert(ids, ends[1:], END)
            for k, name in enumerate(names):
                docs.append(name)
                lengths.append(bounds[k + 1] - bounds[k] + 1)
                total += lengths[-1]
                if total >= SHARD_TOKENS:
                    stop = bounds[k + 1] + k + 1
                    yield shard(number, docs, lengths, [*parts, ids[begin:stop]])
                    number += 1
                    docs, lengths, parts, total, begin = [], [], [], 0, stop
            parts.append(ids[begin:])
    if docs:
        yield shard(number, docs, lengths, parts)


def shard(number: int, docs: list[int], lengths: list[int], parts: list[np.ndarray]) -> pa.RecordBatch:
    matrix = WaveletMatrix.of(np.concatenate(parts))
    row = {
        "shard": number, "doc_ids": docs, "ends": np.cumsum(lengths).tolist(), "n_tokens": matrix.size, "zeros": matrix.zeros,
        "planes": [p.tobytes() for p in matrix.planes], "ranks": [r.tobytes() for r in matrix.ranks],
    }
    binaries = pa.list_(pa.binary())
    kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.list_(pa.int64()), binaries, binaries]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], list(row))


def document_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1).to_pylist()[0]
            ids = WaveletMatrix(row["n_tokens"], row["zeros"], row["planes"], row["ranks"]).tokens().astype("<u4")
            ends = row["ends"]
            starts = [0, *ends[:-1]]
            columns = [
                [row["shard"]] * len(ends), row["doc_ids"], starts, [b - a for a, b in zip(starts, ends)],
                [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)],
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["shard", "doc_id", "offset", "n_tokens", "ids_crc32"])


@cache
def shared_encoder(tokenizer: str) -> WordEncoder:
    """One encoder per worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(Tokenizer.from_file(tokenizer))


class WordEncoder:
    """Encodes many texts by their distinct words.

    The splitter never joins a word to the space after it, so distinct words, each
    with the space before it, can be encoded side by side in long strings; the lengths
    of the tokens tell whose they are. Texts with other white space next to a space,
    or that name a special token, are encoded whole.
    """

    def __init__(self, model: Tokenizer):
        self.model = model
        self.sizes = np.array([len(model.id_to_token(i) or "") for i in range(model.get_vocab_size())], np.int64)
        special = ["".join(f"\\x{{{ord(c):x}}}" for c in token.content) for token in model.get_added_tokens_decoder().values()]
        self.whole = "|".join(["^ ", SPACE_RUN, *special])

    def ids_of(self, texts: list[str]) -> list[np.ndarray]:
        # One text at a time: what the library keeps beside the ids is many times their size.
        return [np.array(self.model.encode_batch_fast([t], add_special_tokens=False)[0].ids, np.uint16) for t in texts]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids begin and the last one's end."""
        texts = texts.cast(pa.large_string()).fill_null("")
        odd = pc.match_substring_regex(texts, self.whole)
        pieces = pc.split_pattern(pc.if_else(odd, "", texts), " ")
        offsets = np.asarray(pieces.offsets)
        coded = pieces.flatten().dictionary_encode()
        words, codes = coded.dictionary.cast(pa.string()), coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        # The first word of a text has no space before it; these are encoded one by one.
        begins = offsets[:-1] - offsets[0]
        first, place = np.unique(codes[begins], return_inverse=True)
        codes[begins] = len(words) + place
        spaced = pc.if_else(pc.equal(words, ""), "", pc.binary_join_element_wise("", words, " "))
        borders = np.append(np.arange(0, len(words), WORDS_AT_ONCE), len(words))
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(borders, pa.int32()), spaced), "").to_pylist()
        parts, heads = self.ids_of(joined), self.ids_of(words.take(pa.array(first)).to_pylist())
        known = np.concatenate([*parts, *heads, np.zeros(0, np.uint16)])
        count = sum(map(len, parts))
        ends = np.searchsorted(np.cumsum(self.sizes[known[:count]]), np.cumsum(pc.binary_length(spaced).to_numpy()), side="right")
        lengths = np.concatenate([np.diff(ends, prepend=0), np.fromiter(map(len, heads), np.int64, len(heads))]).astype(np.int64)
        starts, sizes = np.cumsum(lengths) - lengths, lengths[codes]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        ids = known[np.repeat(starts[codes] - upto[:-1], sizes) + np.arange(upto[-1])]
        bounds = upto[np.append(begins, len(codes))]
        whole = np.flatnonzero(odd.to_numpy(zero_copy_only=False)).tolist()
        if not whole:
            return ids, bounds
        found = [ids[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        for k, part in zip(whole, self.ids_of([texts[k].as_py() for k in whole])):
            found[k] = part
        return np.concatenate(found), np.concatenate([[0], np.cumsum(list(map(len, found)))])
