"""Token ids of many texts from the ids of their distinct chunks.

A chunk is a word with the space before it. Where a tokenizer never joins
characters across the border between a word and a following space, the ids of a
text are those of its chunks, so each distinct chunk is encoded once per worker.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

KNOWN_CHUNKS = 150_000


class ChunkEncoder:
    """Remembers the ids of chunks, until there are more than KNOWN_CHUNKS of them.

    ``encode_chunks`` maps a list of distinct strings to their ids, one after the
    other, and the number of ids of each; ``encode_text`` encodes one whole text
    whose white space needs its context.
    """

    def __init__(self, encode_chunks: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], encode_text: Callable[[str], np.ndarray], whole: str):
        self.encode_chunks, self.encode_text, self.whole = encode_chunks, encode_text, whole
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.lengths = np.zeros(1024, np.int64)
        self.starts = np.zeros(1024, np.int64)
        self.ids = np.zeros(4096, np.uint16)
        self.used = 0

    def learn(self, chunks: list[str]) -> None:
        ids, lengths = self.encode_chunks(chunks)
        first, total = len(self.known), int(lengths.sum())
        while first + len(chunks) > len(self.lengths):
            self.lengths, self.starts = (np.concatenate([x, np.zeros_like(x)]) for x in (self.lengths, self.starts))
        while self.used + total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.lengths[first : first + len(chunks)] = lengths
        self.starts[first : first + len(chunks)] = self.used + np.cumsum(lengths) - lengths
        self.ids[self.used : self.used + total] = ids
        self.used += total
        self.known.update(zip(chunks, range(first, first + len(chunks))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids begin and the last one's end."""
        texts = texts.cast(pa.large_string()).fill_null("")
        odd = pc.match_substring_regex(texts, self.whole)
        plain = pc.if_else(odd, "", texts)
        pieces = pc.split_pattern(plain, " ")
        offsets = np.asarray(pieces.offsets)
        coded = pieces.flatten().dictionary_encode()
        words, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False)
        # The first piece of a text has no space before it; it gets codes of its own.
        begins = offsets[:-1] - offsets[0]
        heads, codes = codes[begins], codes.astype(np.int64)
        distinct, place = np.unique(heads, return_inverse=True) if len(heads) else (heads, heads)
        codes[begins] = len(words) + place
        chunks = [" " + w for w in words] + [words[k] for k in distinct.tolist()]
        if len(self.known) > KNOWN_CHUNKS:
            self.forget()
        places = list(map(self.known.get, chunks))
        if None in places:
            self.learn(list(dict.fromkeys(c for c, place in zip(chunks, places) if place is None)))
            places = list(map(self.known.get, chunks))
        table = np.array(places, np.int64)
        ids, ends = self.gathered(table[codes] if len(codes) else codes, np.concatenate([begins, [len(codes)]]))
        whole = np.flatnonzero(odd.to_numpy(zero_copy_only=False))
        if not len(whole):
            return ids, ends
        parts = [ids[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
        for k in whole.tolist():
            parts[k] = np.asarray(self.encode_text(texts[k].as_py()), np.uint16)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])

    def gathered(self, rows: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = self.lengths[rows]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        at = np.repeat(self.starts[rows] - ends[:-1], lengths) + np.arange(ends[-1])
        return self.ids[at], ends[bounds]
