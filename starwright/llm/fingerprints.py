"""Document fingerprints by locally consistent parsing.

A text is cut into short phrases, each phrase becomes one name, and the sequence of names is
cut again.  Where a phrase starts depends only on a few neighbours: deterministic coin tossing
compares each name with the one before it and keeps the place and the value of their lowest
different bit.  After a few turns the labels are small numbers that differ from their
neighbours, and each local peak starts a phrase.  So a passage that two documents share is cut
in the same way in both, except at its ends, wherever it stands.

A fingerprint holds the least hashes of a text's distinct phrase names.  The names are a
sample that depends on the phrases alone, so two fingerprints show how much of the texts agrees.

Equal texts have equal fingerprints.  NULL counts as the empty text, whose fingerprint is
empty and like no other one.  A text of any length is parsed in pieces of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright.llm.textbytes import Block, blocks, distinct, mix

#: Times that a text is cut: phrases of six bytes on average.
LEVELS = 2
#: Phrase names of a fingerprint, each of 32 bits.
KEPT = 64
#: Bytes of a long text that are parsed at once, and how far the parse looks beyond them.
PIECE = 1 << 20
AROUND = 1 << 10
#: Turns of coin tossing that bring 64-bit names down to labels below six.
TURNS = 4


def _labels(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Small labels that differ between neighbours, given that the names do."""
    labels = names
    for _ in range(TURNS):
        before = np.append(labels[:1], labels[:-1])
        before[first] = ~labels[first]
        differ = labels ^ before
        bit = np.bitwise_count((differ & -differ) - differ.dtype.type(1))
        # From the first turn on, a label fits a byte.
        labels = bit * np.uint8(2) + (labels >> bit & differ.dtype.type(1)).astype(np.uint8)
    return labels.astype(np.int8)


def cut(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The name and the start of each phrase; ``first`` marks where a text begins."""
    # A run of equal names is one name, so that neighbours differ.
    new = first.copy()
    new[1:] |= names[1:] != names[:-1]
    starts = np.flatnonzero(new)
    length = np.diff(starts, append=len(names)).astype(np.uint64)
    names, first = names[starts], first[starts]
    names = np.where(length > 1, mix(names + mix(length)), names)
    labels = _labels(names, first)
    before, after = np.append(labels[:1], labels[:-1]), np.append(labels[1:], labels[-1:])
    before[first] = -1
    after[np.flatnonzero(first)[1:] - 1] = after[-1:] = -1
    heads = np.flatnonzero(first | (labels > before) & (labels > after))
    place = np.arange(len(names)) - np.repeat(heads, np.diff(heads, append=len(names)))
    return mix(np.add.reduceat(mix(names ^ mix(place.astype(np.uint64))), heads)), starts[heads]


def phrases(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names and first bytes of the phrases of some texts, given as joined bytes and their bounds."""
    names, at = mix(data.astype(np.uint64) + np.uint64(1)), np.arange(len(data))
    begins = offsets[:-1][np.diff(offsets) > 0]
    for _ in range(LEVELS):
        first = np.zeros(len(names), dtype=bool)
        first[np.searchsorted(at, begins)] = True
        names, heads = cut(names, first)
        at = at[heads]
    return names, at


def _hashes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """A 32-bit hash of each phrase, and the number of its text in the block."""
    found = []
    for lo in range(0, len(block.data), PIECE) if len(block) == 1 else [0] if len(block.data) else []:
        hi = min(lo + PIECE, len(block.data)) if len(block) == 1 else len(block.data)
        left, right = max(lo - AROUND, 0), min(hi + AROUND, len(block.data))
        names, at = phrases(block.data[left:right],
                            np.array([0, right - left]) if len(block) == 1 else block.offsets)
        inside = (at >= lo - left) & (at < hi - left)
        text = np.searchsorted(block.offsets, at[inside] + left, "right") - 1
        found.append(distinct(text.astype(np.uint64) << np.uint64(32) | names[inside] >> np.uint64(32)))
    keys = found[0] if len(found) == 1 else distinct(np.concatenate([*found, np.zeros(0, dtype=np.uint64)]))
    return keys.astype(np.uint32), (keys >> np.uint64(32)).astype(np.int64)


def fingerprint(text: Column) -> Column:
    """The least phrase hashes of a text in rising order, eight hexadecimal digits each."""

    @F.arrow_udf("string")
    def printed(texts: pa.Array) -> pa.Array:
        out = []
        for block in blocks(texts):
            hashes, owner = _hashes(block)
            bounds = np.searchsorted(owner, np.arange(len(block) + 1))
            packed = hashes.astype(">u4")
            out += [packed[lo:min(hi, lo + KEPT)].tobytes().hex() for lo, hi in zip(bounds, bounds[1:])]
        return pa.array(out, pa.string())

    return printed(text)


def likeness(left: Column, right: Column) -> Column:
    """The estimated share of phrases that two texts have in common, from their fingerprints.

    It is 1 for equal texts and about two thirds when a third of a text is replaced.  The least
    hashes of both together are a sample of all phrases; those in both fingerprints are shared.
    """

    @F.arrow_udf("double")
    def shares(lefts: pa.Array, rights: pa.Array) -> pa.Array:
        out = []
        for one, other in zip(lefts.to_pylist(), rights.to_pylist()):
            if one == other:
                out.append(1.0)
                continue
            one, other = ({p[i:i + 8] for i in range(0, len(p), 8)} for p in (one, other))
            sample = sorted(one | other)[:KEPT] if max(len(one), len(other)) == KEPT else one | other
            shared = len((one & other).intersection(sample))
            out.append(2 * shared / (len(sample) + shared))
        return pa.array(out, pa.float64())

    return shares(F.coalesce(left, F.lit("")), F.coalesce(right, F.lit("")))
