"""Long repeated passages, found by common-prefix intervals of suffix arrays.

Every string of ``MINIMUM`` bytes names one of its inner 32-byte pieces, the one with the
least hash, as its anchor.  Equal strings name equal anchors, so all occurrences of a string
meet when text segments are dealt out by anchor.  Segments whose anchor is unique drop out.
Segments that are equal byte for byte need no further look: all but the first repeat.  The
different segments around one anchor go into a suffix array.  A scan of its
common prefixes with a stack yields the tree of intervals, and each interval whose
occurrences are preceded by different bytes is a maximal repeat, given with all of them.
Of each repeat, the first occurrence in the corpus stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.tables import read
from starwright.llm.textbytes import Block, Hasher, blocks

MINIMUM = 100
ANCHOR = 32
#: A segment holds all strings with one anchor, so it is never longer than this.
SEGMENT = 2 * MINIMUM - ANCHOR
#: Suffixes that are sorted together, unless a single string has more occurrences.
SORTED_AT_ONCE = 100_000

_PARTS = "bucket long, anchors binary, segments binary, docs binary, starts binary, lengths binary"
_SPANS = "doc_id long, start long, length long, anchor long, differs boolean"


def segments(block: Block, hasher: Hasher) -> tuple[np.ndarray, ...]:
    """Anchor hash, segment hash, text number, start and length of all segments of a block."""
    data, offsets = block.data, block.offsets
    places = len(data) - MINIMUM + 1
    if places <= 0:
        return tuple(np.zeros(0, dtype=t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    sums = hasher.prefix(data)
    at = np.arange(len(data) - ANCHOR + 1)
    pieces = hasher.ranges(sums, at, at + ANCHOR)
    # The least hash of all pieces of each string; its place breaks ties and comes along.
    least = (pieces & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    span, width = MINIMUM - ANCHOR + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[:places], least[span - width:span - width + places])
    anchor = (least[:places] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    # Strings that reach into the next text are none.
    text = np.repeat(np.arange(len(block)), np.diff(offsets))[:places]
    valid = np.arange(places) + MINIMUM <= offsets[text + 1]
    begin = valid.copy()
    begin[1:] &= (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | ~valid[:-1]
    end = valid.copy()
    end[:-1] &= begin[1:] | ~valid[1:]
    first, last = np.flatnonzero(begin), np.flatnonzero(end) + MINIMUM
    return (pieces[anchor[first]], hasher.ranges(sums, first, last), text[first],
            first - offsets[text[first]], last - first)


def _first_of_each(anchors, parts, docs, starts) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal segments together, earliest first, and where each group begins."""
    order = np.lexsort((starts, docs, parts, anchors))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (anchors[order][1:] != anchors[order][:-1]) | (parts[order][1:] != parts[order][:-1])
    return order, new


def _planes(values: np.ndarray) -> bytes:
    """64-bit numbers byte by byte: all lowest bytes first.  Small numbers then compress well."""
    return values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    """The numbers of :func:`_planes`."""
    return np.frombuffer(planes, np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()


def _dealt(n_buckets: int):
    """Segments packed by bucket.  Copies within a batch of documents are settled at once."""
    names = [c.split()[0] for c in _PARTS.split(", ")]

    def packed(batches):
        hasher = Hasher()
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            found = [(a, s, ids[block.first + t], start, length) for block in blocks(batch.column("text"))
                     for a, s, t, start, length in [segments(block, hasher)]]
            if not found:
                continue
            columns = [np.concatenate(c) for c in zip(*found)]
            order, new = _first_of_each(*columns[:4])
            columns = [c[order] for c in columns]
            group = np.cumsum(new) - 1
            firsts = np.flatnonzero(new)
            # A row that repeats id and text is no earlier occurrence of itself.
            later = ((columns[2] != columns[2][firsts][group]) | (columns[3] != columns[3][firsts][group])) \
                if len(order) else new
            rows = []
            for keep, settled in ((new, False), (later, True)):
                anchors, parts, docs, starts, lengths = (c[keep] for c in columns)
                bucket = (anchors % np.uint64(n_buckets)).astype(np.int64)
                if settled:
                    bucket = docs % n_buckets
                by = np.lexsort((starts, docs, bucket))
                edges = np.flatnonzero(np.diff(bucket[by], prepend=-1))
                for lo, hi in zip(edges, np.append(edges[1:], len(by))):
                    own = by[lo:hi]
                    rows.append((int(bucket[own[0]]), b"" if settled else anchors[own].tobytes(),
                                 b"" if settled else parts[own].tobytes(), _planes(np.diff(docs[own], prepend=0)),
                                 _planes(starts[own]), _planes(lengths[own])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.binary() if i else pa.int64()) for i, c in enumerate(zip(*rows))]
                if rows else [pa.array([], pa.binary() if i else pa.int64()) for i in range(6)], names)

    return packed


def _spans(docs, starts, lengths, anchors, differs) -> pa.Table:
    return pa.table({"doc_id": pa.array(docs, pa.int64()), "start": pa.array(starts, pa.int64()),
                     "length": pa.array(lengths, pa.int64()),
                     "anchor": pa.array(anchors.view(np.int64), pa.int64()),
                     "differs": pa.array(differs, pa.bool_())})


def _compare(table: pa.Table) -> pa.Table:
    """Repeated segments of a bucket, and those that differ from others at the same anchor."""
    settled, fresh = [], []
    for row in table.to_pylist():
        columns = [_numbers(row[name]) for name in ("docs", "starts", "lengths")]
        columns[0] = np.cumsum(columns[0])
        if row["anchors"]:
            fresh.append([np.frombuffer(row["anchors"], np.uint64), np.frombuffer(row["segments"], np.uint64),
                          *columns])
        else:
            settled.append(columns)
    out = []
    if settled:
        docs, starts, lengths = (np.concatenate(c) for c in zip(*settled))
        out.append(_spans(docs, starts, lengths, np.zeros(len(docs), np.uint64), np.zeros(len(docs), bool)))
    if fresh:
        columns = [np.concatenate(c) for c in zip(*fresh)]
        order, new = _first_of_each(*columns[:4])
        anchors, _, docs, starts, lengths = (c[order] for c in columns)
        firsts = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        later = (docs != docs[firsts][group]) | (starts != starts[firsts][group])
        own = anchors[firsts]
        same = np.append(own[1:] == own[:-1], False)
        shared = firsts[same | np.append(False, same[:-1])]
        keep = np.append(np.flatnonzero(later), shared)
        out.append(_spans(docs[keep], starts[keep], lengths[keep], anchors[keep],
                          np.arange(len(keep)) >= later.sum()))
    return pa.concat_tables(out)


def intervals(prefixes: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """The tree of common-prefix intervals ``(length, first, last)`` of a suffix array.

    ``prefixes[i]`` is the common prefix of suffixes ``i - 1`` and ``i``.  Inner intervals come
    before those around them; ones shorter than ``least`` are left out.
    """
    stack: list[tuple[int, int]] = []
    for i, length in enumerate([*prefixes[1:], 0], 1):
        begin = i - 1
        while stack and stack[-1][0] > length:
            height, begin = stack.pop()
            yield height, begin, i - 1
        if length >= least and (not stack or stack[-1][0] < length):
            stack.append((length, begin))


def maximal_repeats(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray,
                    least: int = MINIMUM) -> Iterator[tuple[int, np.ndarray]]:
    """Length and all occurrences (numbers of suffixes) of the maximal repeats of some suffixes.

    Suffix ``i`` is ``data[starts[i]:ends[i]]``; ``before[i]`` is the byte before it, or -1
    where that is not known, which counts as different from all others.
    """
    if not len(starts):
        return
    width = int((ends - starts).max())
    padded = np.append(data, np.zeros(width, dtype=np.uint8))
    rows = np.lib.stride_tricks.sliding_window_view(padded, width)[starts]
    rows[np.arange(width) >= (ends - starts)[:, None]] = 0
    order = np.argsort(rows.view(f"S{width}").ravel(), kind="stable")
    rows = rows[order]
    differ = np.ones((len(rows), width + 1), dtype=bool)
    differ[1:, :width] = rows[1:] != rows[:-1]
    size = (ends - starts)[order]
    common = differ.argmax(axis=1)
    common[1:] = np.minimum(common[1:], np.minimum(size[1:], size[:-1]))
    common[0] = 0
    left = before[order]
    changes = np.cumsum(np.append(False, (left[1:] != left[:-1]) | (left[1:] < 0)))
    # Runs of suffixes with a long enough common prefix; a run with one byte before all has no
    # maximal repeat.
    edges = np.append(np.flatnonzero(common < least), len(order))
    for lo, hi in zip(edges, edges[1:]):
        if hi - lo > 1 and changes[hi - 1] > changes[lo]:
            for length, first, last in intervals(common[lo:hi].tolist(), least):
                if changes[lo + last] > changes[lo + first]:
                    yield length, order[lo + first:lo + last + 1]


def _united(docs: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """The same bytes as spans that neither overlap nor touch within a document."""
    order = np.lexsort((starts, docs))
    docs, starts, ends = docs[order], starts[order], (starts + lengths)[order]
    shift = np.cumsum(np.diff(docs, prepend=docs[0]) != 0) * (int(ends.max()) + 1)
    reach = np.maximum.accumulate(ends + shift)
    first = np.flatnonzero(np.append(True, (starts + shift)[1:] > reach[:-1]))
    last = np.append(first[1:], len(docs)) - 1
    return docs[first], starts[first], (reach - shift)[last] - starts[first]


def _suffix_repeats(table: pa.Table) -> pa.Table:
    """Later occurrences of the maximal repeats among the different segments of a bucket."""
    docs, begins = (table.column(c).to_numpy() for c in ("doc_id", "start"))
    texts = table.column("segment").to_pylist()
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    size = np.fromiter(map(len, texts), np.int64, len(texts))
    offset = np.cumsum(size) - size
    count = size - MINIMUM + 1
    owner = np.repeat(np.arange(len(size)), count)
    inner = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    starts = offset[owner] + inner
    hasher = Hasher()
    keys = hasher.words(data, starts, starts + MINIMUM)
    # Strings that occur once are in no interval; equal strings are sorted together.
    order = np.argsort(keys, kind="stable")
    group = np.flatnonzero(np.diff(keys[order].view(np.int64), prepend=~keys[order][:1].view(np.int64)))
    number = np.diff(np.append(group, len(order)))
    group, number = group[number > 1], number[number > 1]
    found: list[tuple] = []
    lot = np.cumsum(number) // SORTED_AT_ONCE
    for part in np.unique(lot):
        at = np.concatenate([order[g:g + n] for g, n in zip(group[lot == part], number[lot == part])])
        before = np.where(inner[at] > 0, data[starts[at] - 1].astype(np.int64), -1)
        for length, members in maximal_repeats(data, starts[at], offset[owner[at]] + size[owner[at]], before):
            who = owner[at[members]]
            place = begins[who] + inner[at[members]]
            first = np.lexsort((place, docs[who]))[0]
            later = (docs[who] != docs[who][first]) | (place != place[first])
            found.append((docs[who][later], place[later], np.full(later.sum(), length)))
    docs, starts, lengths = (_united(*(np.concatenate(c) for c in zip(*found))) if found
                             else (np.zeros(0, np.int64),) * 3)
    return pa.table({"doc_id": pa.array(docs, pa.int64()), "start": pa.array(starts, pa.int64()),
                     "length": pa.array(lengths, pa.int64())})


def _segment_texts(batches):
    """The bytes of the wanted segments of each document."""
    for batch in batches:
        rows = []
        for doc, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "wanted"))):
            raw = (text or "").encode()
            rows += [(w["anchor"], doc, w["start"], raw[w["start"]:w["start"] + w["length"]]) for w in wanted]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.binary() if i == 3 else pa.int64()) for i, c in
             enumerate(zip(*rows) if rows else [[]] * 4)], ["anchor", "doc_id", "start", "segment"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``length`` in bytes of passages that occur earlier in the corpus.

    Spans may overlap; together they cover exactly the bytes of all strings of ``MINIMUM``
    bytes that also start earlier, in the order of ``doc_id`` and place.  Rows without an id
    are left out.  Rows that repeat an id should repeat its text, and do not repeat each other.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    n_buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = (docs.mapInArrow(_dealt(n_buckets), _PARTS).groupBy("bucket")
             .applyInArrow(_compare, _SPANS).checkpoint())
    wanted = (found.where("differs").groupBy("doc_id")
              .agg(F.collect_list(F.struct("start", "length", "anchor")).alias("wanted")))
    repeats = (docs.join(wanted, "doc_id").select("doc_id", "text", "wanted")
               .mapInArrow(_segment_texts, "anchor long, doc_id long, start long, segment binary")
               .withColumn("bucket", F.pmod("anchor", F.lit(n_buckets))).groupBy("bucket")
               .applyInArrow(_suffix_repeats, "doc_id long, start long, length long"))
    return found.where("NOT differs").select("doc_id", "start", "length").unionAll(repeats)


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, own in zip(texts.to_pylist(), spans):
        data = np.frombuffer((text or "").encode(), dtype=np.uint8)
        change = np.zeros(len(data) + 1, dtype=np.int64)
        if own.is_valid:
            packed = own.values.to_numpy(zero_copy_only=False)
            start = np.minimum(packed >> 32, len(data))
            np.add.at(change, start, 1)
            np.add.at(change, np.minimum(start + (packed & 0xFFFFFFFF), len(data)), -1)
        gone = np.cumsum(change[:-1]) > 0
        out.append({"n_bytes": len(data), "n_removed": int(gone.sum()),
                    "n_spans": int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)),
                    "kept_sha256": hashlib.sha256(data[~gone].tobytes()).hexdigest()})
    return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                                    ("n_spans", pa.int64()), ("kept_sha256", pa.string())]))


def remove_from(docs: DataFrame) -> DataFrame:
    """What is left of each text without its later repeats: sizes, spans and a digest."""
    spans = (repeated_spans(docs).groupBy("doc_id")
             .agg(F.collect_list(F.shiftleft("start", 32) + F.col("length")).alias("spans")))
    cut = F.arrow_udf(_cut, "struct<n_bytes:long, n_removed:long, n_spans:long, kept_sha256:string>")
    return (docs.select("doc_id", "text").join(spans, "doc_id", "left")
            .select("doc_id", cut("text", "spans").alias("c")).select("doc_id", "c.*"))


def remove_repeats(spark: SparkSession, src_dir: str) -> DataFrame:
    """Every document's size, the bytes removed as repeats, and a digest of what remains."""
    return remove_from(read(spark, src_dir, "documents"))
