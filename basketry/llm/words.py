"""Splitting columns of text into hashed words, a whole Arrow batch at a time.

Operators that compare texts by their words need no word strings, only equal
numbers for equal words.  ``hashed_words`` finds the words of a batch on its
UTF-8 bytes and gives each a 64-bit hash with array operations, so that no
Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at a time; the work arrays take about 40 times as much.
CHUNK_BYTES = 1 << 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

# Anything but ASCII white space is part of a word.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

# Digits, lower-case letters (texts are lower-cased first) and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[ord("0"):ord("9") + 1] = True
ALPHANUMERIC[ord("a"):ord("z") + 1] = True
ALPHANUMERIC[0x80:] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers evenly (the splitmix64 finalizer); one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def random_odd(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers."""
    steps = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(steps + np.uint64(seed)) | np.uint64(1)


@dataclass
class Words:
    """The words of a batch of texts, in order.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``starts`` and
    ``ends`` are byte offsets within ``data``, the lower-cased bytes of all texts.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and where each begins; null is an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(texts) == 0 or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def hashed_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Find and hash the words of every text, A-Z lower-cased first."""
    raw, offsets = text_bytes(texts)
    data = _LOWER[raw]
    if len(data) == 0:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64), data, offsets)
    inside = word_bytes[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(begins)
    ends = np.flatnonzero(stops) + 1
    first = np.searchsorted(starts, offsets)
    return Words(_hash_spans(data, starts, ends), starts, ends, first, data, offsets)


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Multilinear hash of each span: its bytes times fixed random multipliers, summed."""
    out = np.empty(len(starts), np.uint64)
    lengths = ends - starts
    multipliers = random_odd(int(lengths.max(initial=1)), seed=1)
    total = np.concatenate(([0], np.cumsum(lengths)))
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(total, total[i] + CHUNK_BYTES, side="right")) - 1)
        size = lengths[i:j]
        begin = total[i:j] - total[i]
        place = np.arange(total[j] - total[i]) - np.repeat(begin, size)
        value = data[np.repeat(starts[i:j], size) + place].astype(np.uint64) + np.uint64(1)
        out[i:j] = np.add.reduceat(value * multipliers[place], begin)
        i = j
    return mix(out + lengths.astype(np.uint64))


def hashed_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, by its first word.

    Runs may cross from one text into the next; callers keep those they need.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, size, np.uint64)
    for k, multiplier in enumerate(random_odd(size, seed=2)):
        out += hashes[k:k + n] * multiplier
    return mix(out)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts and where each text's begin.

    A text of fewer than ``size`` words, but not none, has its whole word
    sequence as one shingle.
    """
    counts = words.counts()
    number = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate(([0], np.cumsum(number)))
    out = np.empty(first[-1], np.uint64)
    at = np.repeat(words.first[:-1] - first[:-1], number) + np.arange(first[-1])
    every = hashed_windows(words.hashes, size)
    long = np.repeat(counts >= size, number)
    out[long] = every[at[long]]
    for short in range(1, size):
        rows = np.flatnonzero(counts == short)
        if len(rows):
            out[first[rows]] = hashed_windows(words.hashes, short)[words.first[rows]]
    return out, first


def slices(batch: pa.RecordBatch, column: str, limit: int = 4 * CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of each part take about ``limit`` bytes, one row at least."""
    if batch.num_rows == 0:
        return
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(size, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
