"""Hashes of word shingles, computed on the bytes of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
MULTIPLIER = 0x9E3779B97F4A7C15 | 1
SEPARATORS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def byte_values() -> np.ndarray:
    """A random 64-bit value for each byte, the same for A-Z as for a-z."""
    values = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    return values


def powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base % 2**64, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def power_tables(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, which cancel where a word begins."""
    return powers(MULTIPLIER, count), powers(pow(MULTIPLIER, -1, 2**64), count)


VALUES = byte_values()
UP, DOWN = power_tables(BLOCK_BYTES + 1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of each value over the whole value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text begins and the last one ends."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None or not data.size:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8), ends


def blocks(data: np.ndarray, ends: np.ndarray, separators: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about BLOCK_BYTES bytes that never cut a word; a longer word makes a longer range."""
    at, last = int(ends[0]), int(ends[-1])
    while at < last:
        stop, reach = min(at + BLOCK_BYTES, last), at
        while stop < last:
            cuts = ends[(ends > reach) & (ends <= stop)]
            gaps = np.flatnonzero(separators[data[reach:stop]])
            if len(cuts) or len(gaps):
                stop = max(int(cuts[-1]) if len(cuts) else 0, reach + int(gaps[-1]) + 1 if len(gaps) else 0)
                break
            reach, stop = stop, min(stop + BLOCK_BYTES, last)
        yield at, stop
        at = stop


def word_hashes(texts: pa.Array, separators: np.ndarray = SEPARATORS) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of every text, and where each text's words begin.

    Words are runs of bytes that are not ``separators`` (space and the controls
    0x09 to 0x0D), with A-Z as a-z.
    """
    data, ends = text_bytes(texts)
    found, starts = [], []
    first = np.zeros(len(data) + 1, bool)
    first[ends[ends <= len(data)]] = True
    for at, stop in blocks(data, ends, separators):
        part = data[at:stop]
        up, down = (UP, DOWN) if stop - at <= BLOCK_BYTES else power_tables(stop - at + 1)
        word = ~separators[part]
        begins = word & (first[at:stop] | np.concatenate([[True], ~word[:-1]]))
        finishes = word & np.concatenate([~word[1:] | first[at + 1 : stop], [True]])
        begin, finish = np.flatnonzero(begins), np.flatnonzero(finishes)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(VALUES[part] * up[: len(part)], dtype=np.uint64)])
        found.append(mixed((sums[finish + 1] - sums[begin]) * down[begin]))
        starts.append(begin + at)
    if not found:
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    return np.concatenate(found), np.searchsorted(np.concatenate(starts), ends)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has its whole sequence as one shingle; one without
    words, or null, has none.
    """
    words, bounds = word_hashes(texts)
    runs = words.copy()
    for k in range(1, size):
        runs[: max(0, len(words) - k)] = mixed(runs[: max(0, len(words) - k)] * np.uint64(MULTIPLIER) + words[k:])
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - begin >= size:
            yield np.unique(runs[begin : end - size + 1])
        elif end > begin:
            whole = words[begin : begin + 1]
            for k in range(begin + 1, end):
                whole = mixed(whole * np.uint64(MULTIPLIER) + words[k : k + 1])
            yield mixed(whole + np.uint64(end - begin))
        else:
            yield words[:0]
