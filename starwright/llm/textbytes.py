"""Vectorised work on the UTF-8 bytes of many texts at once.

A column of texts arrives in a task as one Arrow array.  :func:`blocks` cuts it
into runs of whole texts of about a megabyte, whose bytes are one numpy array.
Words are byte ranges there, and :class:`Prefix` hashes any set of byte ranges
in a few array operations, however long the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
BLOCK_TEXTS = 256

#: Bytes that are summed at once.
TABLE = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, true for the bytes in the inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for lo, hi in ranges:
        table[lo:hi + 1] = True
    return table


@dataclass
class Block:
    """Some consecutive texts: ``data`` joined bytes, text ``i`` at ``offsets[i]:offsets[i+1]``."""

    first: int
    offsets: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, starts: np.ndarray) -> np.ndarray:
        """Bounds into sorted byte positions: those of text ``i`` are ``[b[i], b[i+1])``."""
        return np.searchsorted(starts, self.offsets)


def blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES,
           max_texts: int = BLOCK_TEXTS) -> Iterator[Block]:
    """Whole texts in order; a text longer than ``max_bytes`` is a block of its own. NULL is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if len(texts) == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1]
    values = texts.buffers()[2]
    data = np.frombuffer(values, dtype=np.uint8) if values else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), first + max_texts, len(texts))
        yield Block(first, offsets[first:last + 1] - offsets[first],
                    data[offsets[first]:offsets[last]])
        first = last


def runs(block: Block, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every longest run of true flags that stays inside one text."""
    n = len(member)
    if n == 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    before = np.empty(n, dtype=bool)
    before[0], before[1:] = False, member[:-1]
    after = np.empty(n, dtype=bool)
    after[-1], after[:-1] = False, member[1:]
    edges = block.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < n)]
    before[edges] = False
    after[edges - 1] = False
    return np.flatnonzero(member & ~before), np.flatnonzero(member & ~after) + 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in rising order; for long arrays much faster than ``np.unique``."""
    values = np.sort(values)
    new = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


class Hasher:
    """Hashes byte ranges of texts of any length, with tables of a fixed size."""

    def __init__(self) -> None:
        steps = np.full((2, TABLE), [[_BASE], [_INVERSE]], dtype=np.uint64)
        steps[:, 0] = 1
        self._powers, self._inverses = np.cumprod(steps, axis=1)

    def prefix(self, data: np.ndarray) -> np.ndarray:
        """Prefix sums from which :meth:`ranges` reads the hash of any range: eight bytes for each byte."""
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        for lo in range(0, len(data), TABLE):
            part = data[lo:lo + TABLE]
            sums[lo + 1:lo + 1 + len(part)] = self._sums(part, lo, sums[lo])
        return sums

    def _sums(self, part: np.ndarray, at: int, before: np.uint64) -> np.ndarray:
        terms = (part.astype(np.uint64) + np.uint64(1)) * self._powers[:len(part)]
        return np.cumsum(terms, out=terms) * np.uint64(pow(_BASE, at, 1 << 64)) + before

    def ranges(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One 64-bit hash for each range; equal bytes give equal hashes."""
        return self._hashes(sums[ends] - sums[starts], starts)

    def _hashes(self, terms: np.ndarray, starts: np.ndarray) -> np.ndarray:
        terms *= self._inverses[starts % TABLE]
        last = int(starts.max(initial=0)) // TABLE
        if last:
            terms *= np.array([pow(_INVERSE, i * TABLE, 1 << 64) for i in range(last + 1)],
                              dtype=np.uint64)[starts // TABLE]
        return mix(terms)

    def words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The same hashes for ranges in rising order, with sums for only a part of the data at a time."""
        if len(data) < TABLE:
            return self.ranges(self.prefix(data), starts, ends)
        terms, before = np.zeros(len(starts), dtype=np.uint64), np.uint64(0)
        for lo in range(0, len(data) + 1, TABLE):
            sums = np.append(before, self._sums(data[lo:lo + TABLE], lo, before))
            for sign, points in ((-1, starts), (1, ends)):
                first, last = np.searchsorted(points, [lo, lo + TABLE])
                terms[first:last] += sums[points[first:last] - lo] * np.int64(sign).astype(np.uint64)
            before = sums[-1]
        return self._hashes(terms, starts)


def chain(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive values, in order."""
    count = max(0, len(hashes) - n + 1)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(n):
        total = total * np.uint64(0xD6E8FEB86659FD93) + hashes[i:i + count]
    return mix(total)
