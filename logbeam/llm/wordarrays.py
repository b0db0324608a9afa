"""Words of whole text columns as numpy arrays.

Tasks that look at every word of every document work on Arrow's own UTF-8
buffers: a word is a pair of byte positions and a 64-bit hash, so no Python
object is made for it. Texts are handled in blocks of bounded size; a text
longer than a block forms a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_table(keep) -> np.ndarray:
    return np.array([bool(keep(b)) for b in range(256)])


# Byte classes. Bytes from 0x80 on belong to characters outside ASCII.
NOT_SPACE = _byte_table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
ALPHANUMERIC = _byte_table(lambda b: 0x30 <= b <= 0x39 or 0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A or b >= 0x80)
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)
_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _GOLDEN)
_CODES_LOWER = _CODES[LOWER]

_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the hash base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)

        def table(base: int) -> np.ndarray:
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            return np.multiply.accumulate(steps)

        _powers = table(_BASE), table(pow(_BASE, -1, 1 << 64))
    return _powers


class SpanHasher:
    """64-bit hashes of spans ``codes[start:end]``; equal spans hash alike wherever they lie."""

    def __init__(self, codes: np.ndarray):
        power, self._inverse = _power_tables(len(codes) + 1)
        self._total = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * power[: len(codes)], out=self._total[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._total[ends] - self._total[starts]) * self._inverse[starts] + (ends - starts).astype(np.uint64) * _GOLDEN)


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return SpanHasher(codes)(starts, ends)


@dataclass(frozen=True)
class Words:
    """Words in text order; those of text ``d`` are ``first[d]:first[d + 1]``. ``hasher`` hashes parts of words."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    hasher: SpanHasher

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @cached_property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, n: int, whole_if_shorter: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``n`` words inside one text.

        With ``whole_if_shorter`` a text of fewer words, but not none, gives one run of them all.
        """
        last = np.repeat(self.first[1:], self.counts)
        at = np.arange(len(self.starts))
        ends = at + n
        keep = ends <= last
        if whole_if_shorter:
            short = (at == np.repeat(self.first[:-1], self.counts)) & ~keep
            ends = np.where(short, last, ends)
            keep |= short
        at = at[keep]
        return at, span_hashes(self.hashes, at, ends[keep])


@dataclass(frozen=True)
class Block:
    """Some texts of a column: their bytes, and where each begins and the last ends."""

    row: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def text_bytes(self, i: int) -> bytes:
        return self.data[self.bounds[i] : self.bounds[i + 1]].tobytes()

    def codes(self, lower: bool = False) -> np.ndarray:
        return (_CODES_LOWER if lower else _CODES)[self.data]

    def words(self, kind: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
        """Runs of bytes of the class ``kind``; ``lower`` hashes A-Z as a-z."""
        inside = np.zeros(len(self.data) + 1, bool)
        inside[:-1] = kind[self.data]
        before = np.zeros(len(self.data) + 1, bool)
        before[1:] = inside[:-1]
        cut = self.bounds[1:-1]
        starts_here, ends_here = inside & ~before, before & ~inside
        starts_here[cut] = inside[cut]
        ends_here[cut] = before[cut]
        starts, ends = np.flatnonzero(starts_here), np.flatnonzero(ends_here)
        hasher = SpanHasher(self.codes(lower))
        return Words(starts, ends, np.searchsorted(starts, self.bounds), hasher(starts, ends), hasher)

    def count(self, kind: np.ndarray) -> np.ndarray:
        """How many bytes of the class ``kind`` each text has."""
        return np.diff(np.searchsorted(np.flatnonzero(kind[self.data]), self.bounds))


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of an Arrow string column in order; null counts as empty."""
    # Arrow keeps the memory of earlier batches, which adds up beside the executor's heap.
    pa.default_memory_pool().release_unused()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32, len(column) + 1, column.offset * (8 if wide else 4)).astype(np.int64) if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        end = min(end, len(column))
        yield Block(row, raw[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row])
        row = end
