"""Vectorised word, line and n-gram hashing over Arrow text columns.

Tasks that compare texts by words would spend their time in Python loops or in
per-element SQL lambdas. Here a block of whole texts is one byte array. A
running polynomial sum over it gives the hash of any byte range (a word, a
line, the first bytes of a word) with one subtraction, so every text costs a
few passes of numpy over its bytes. Texts are never cut: a block holds whole
texts, at least one.

Words are the longest runs of bytes other than the ASCII white space
0x20 and 0x09 to 0x0D. Other bytes, UTF-8 sequences included, belong to words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

BLOCK_BYTES = 1 << 18
BATCH_BYTES = 4 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)

_bytes = np.arange(256)
SPACE = (_bytes == 0x20) | ((_bytes >= 0x09) & (_bytes <= 0x0D))
#: One random 64-bit value for each byte; the same in every process.
_VALUES = np.random.RandomState(20240901).randint(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_LOWER = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes)
VALUES_AS_WRITTEN = _VALUES
VALUES_LOWER = _VALUES[_LOWER]


def bound_batches(spark: SparkSession) -> None:
    """Let Arrow batches hold at most 4 MB, so that long texts cannot fill a worker."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection), so that their order and low bits look random."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class _Powers:
    """Powers of the multiplier and of its inverse, grown to the longest block seen."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, BLOCK_BYTES)
            for name, factor in (("up", _MULTIPLIER), ("down", _INVERSE)):
                table = np.full(size, factor, np.uint64)
                table[0] = 1
                setattr(cls, name, np.multiply.accumulate(table))
        return cls.up, cls.down


class Block:
    """A block of whole texts: ``data`` holds their bytes, ``offsets`` where each begins."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, values: np.ndarray = VALUES_LOWER):
        self.data, self.offsets, self.n = data, offsets.astype(np.int64), len(offsets) - 1
        up, self._down = _Powers.upto(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * up[:len(data)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range; equal text in any place has an equal hash."""
        raw = (self._sums[ends] - self._sums[starts]) * self._down[starts]
        return mix(raw + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each run of bytes marked in ``inside``; runs end with their text."""
        if not len(inside):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(inside))]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        first[edges] = inside[edges]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        last[edges - 1] = inside[edges - 1]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and for each text the index of its first word."""
        starts, ends = self.runs(~SPACE[self.data])
        return starts, ends, np.searchsorted(starts, self.offsets)

    def count(self, marked: np.ndarray) -> np.ndarray:
        """How many marked bytes each text has."""
        return self.within(np.flatnonzero(marked))

    def within(self, places: np.ndarray) -> np.ndarray:
        """How many of the sorted byte positions lie in each text."""
        return np.diff(np.searchsorted(places, self.offsets))


def blocks(texts: pa.Array, values: np.ndarray = VALUES_LOWER) -> Iterator[tuple[int, Block]]:
    """Cut a string column into blocks of whole texts; yields the first row's index and the block.

    Null texts are read as empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, at, data = texts.buffers()
    offsets = np.frombuffer(at, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        part = offsets[row:end + 1]
        yield row, Block(data[part[0]:part[-1]], part - part[0], values)
        row = end


def windows(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` consecutive words inside a text.

    ``first`` holds each text's first word index (and the end). Returns the
    hashes in order and each text's first window index (and the end).
    """
    counts = np.maximum(np.diff(first) - size + 1, 0)
    if len(words) < size:
        return np.zeros(0, np.uint64), np.zeros(len(first), np.int64)
    sums = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        sums = sums * np.uint64(_MULTIPLIER) + words[k:len(words) - size + 1 + k]
    begins = np.zeros(len(words) + 1, np.int64)
    np.add.at(begins, first[:-1][counts > 0], 1)
    np.add.at(begins, (first[:-1] + counts)[counts > 0], -1)
    return mix(sums[np.cumsum(begins)[:len(sums)] > 0]), np.concatenate([[0], np.cumsum(counts)])
