"""SentencePiece byte-pair encoding from a table of each prefix's last token.

In a merge-type vocabulary a text's encoding is the one sequence in which every
two neighbouring tokens would also stay apart on their own. So each prefix of a
text has exactly one possible last token: among the vocabulary entries that end
there, the one that is compatible with the last token of the prefix before it.
An automaton finds the entries, a remembered pair test picks the right one, and
the ids are read backwards from the end.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from treeblend.llm.chunks import ChunkEncoder
from treeblend.sources.tables import read_table

SPACE = "▁"
KNOWN_PAIRS = 200_000
ROWS_AT_ONCE = 2048
DIGESTS = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_and_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every document and decodes it again, as digests for comparing runs."""
    return piece_digests(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def piece_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) for each row of ``docs``; a null text counts as empty."""
    return docs.select("doc_id", "text").mapInArrow(lambda b: digests(b, model_file), DIGESTS)


def piece_ids(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids, decoded_sha256) for each row of ``docs``; a null or empty text has no ids.

    The digest is that of the text that the ids decode to.
    """
    return docs.select("doc_id", "text").mapInArrow(lambda b: id_lists(b, model_file), "doc_id long, ids array<int>, decoded_sha256 string")


def encoded(batches: Iterator[pa.RecordBatch], model_file: str) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, pa.Array]]:
    """Parts of the batches: doc_ids, the ids of all texts, where each text's begin and the last one's end, and digests of what they decode to."""
    model = shared_model(model_file)
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            ids, ends = shared_encoder(model_file).encode(part.column(1))
            bounds = ends.tolist()
            texts = (model.decode(ids[a:b].tolist()) if a < b else "" for a, b in zip(bounds[:-1], bounds[1:]))
            yield part.column(0), ids, ends, pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts], pa.string())


def id_lists(batches: Iterator[pa.RecordBatch], model_file: str) -> Iterator[pa.RecordBatch]:
    for docs, ids, ends, decoded in encoded(batches, model_file):
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
        yield pa.RecordBatch.from_arrays([docs, lists, decoded], ["doc_id", "ids", "decoded_sha256"])


def digests(batches: Iterator[pa.RecordBatch], model_file: str) -> Iterator[pa.RecordBatch]:
    for docs, ids, ends, decoded in encoded(batches, model_file):
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids).cast(pa.string()))
        hashes = [hashlib.sha256(x.encode()).hexdigest() for x in pc.binary_join(lists, ",").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [docs, pa.array(np.diff(ends), pa.int64()), pa.array(hashes, pa.string()), decoded], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
        )


@cache
def shared_model(model_file: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


@cache
def shared_encoder(model_file: str) -> ChunkEncoder:
    """One encoder per worker process; texts with runs of spaces are encoded whole."""
    table = PrefixTable(shared_model(model_file))

    def encode(text: str) -> list[int]:
        return table.encode((SPACE + text).replace(" ", SPACE)) if text else []

    def encode_chunks(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, ends = [], []
        for c in chunks:
            ids += encode(c.removeprefix(" "))
            ends.append(len(ids))
        return np.array(ids, np.uint16), np.diff(np.array(ends, np.int64), prepend=0)

    return ChunkEncoder(encode_chunks, encode, whole=f"^ |  | $|{SPACE}")


class PrefixTable:
    """Encodes strings in which spaces are already written as the vocabulary writes them."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i) for i in range(model.get_piece_size())]
        self.pieces = [model.id_to_piece(i) for i in range(len(special))]
        self.scores = {p: model.get_score(i) for i, p in enumerate(self.pieces) if not special[i]}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.apart: dict[int, bool] = {}
        self.joins: dict[int, tuple[list[float], list[str], list[str]]] = {}
        self.automaton = ahocorasick.Automaton()
        for i, piece in enumerate(self.pieces):
            if not special[i] and (joins := self.history(piece)):
                self.joins[i] = joins
                self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()

    def history(self, piece: str) -> tuple[list[float], list[str], list[str]] | None:
        """How the piece forms: the score of each join, and its first and last part before each join and at the end.

        The best-scored neighbours are joined, the leftmost first, until none are
        left. None if that does not end in the piece itself.
        """
        parts, scores = list(piece), []
        firsts, lasts = [parts[0]], [parts[-1]]
        while best := max(((self.scores[a + b], -k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores), default=None):
            k = -best[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            scores.append(best[0])
            firsts.append(parts[0])
            lasts.append(parts[-1])
        return (scores, firsts, lasts) if len(parts) == 1 else None

    def compatible(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their joint text is encoded.

        Both form side by side; they fail to if, at some moment, joining the last
        part of one with the first part of the other is the best join there is.
        """
        (scores_a, _, lasts), (scores_b, firsts, _) = self.joins[left], self.joins[right]
        i = j = 0
        apart = True
        while True:
            next_a = scores_a[i] if i < len(scores_a) else None
            next_b = scores_b[j] if j < len(scores_b) else None
            across = self.scores.get(lasts[i] + firsts[j])
            if across is not None and (next_a is None or across > next_a) and (next_b is None or across >= next_b):
                apart = False
                break
            if next_a is None and next_b is None:
                break
            if next_b is None or (next_a is not None and next_a >= next_b):
                i += 1
            else:
                j += 1
        if len(self.apart) > KNOWN_PAIRS:
            self.apart.clear()
        self.apart[left << 32 | right] = apart
        return apart

    def encode(self, text: str) -> list[int]:
        """Token ids; a character outside the vocabulary becomes its UTF-8 bytes and parts what surrounds it."""
        last = [-1] * len(text)
        apart, compatible = self.apart, self.compatible
        for end, (length, token) in self.automaton.iter(text):
            if last[end] < 0:
                before = end - length
                if before < 0 or (left := last[before]) < 0:
                    last[end] = token
                    continue
                fits = apart.get(left << 32 | token)
                if compatible(left, token) if fits is None else fits:
                    last[end] = token
        ids, at = [], len(text) - 1
        while at >= 0:
            token = last[at]
            if token < 0:
                ids += [self.byte_ids[b] for b in reversed(text[at].encode())]
                at -= 1
            else:
                ids.append(token)
                at -= len(self.pieces[token])
        ids.reverse()
        return ids
