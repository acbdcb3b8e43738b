"""Benchmark passages in documents, by a prefix-filtered join of word windows.

A window is a run of words of a benchmark item.  Its shingles (two neighbouring words, or the
only word) are ordered by how rarely they occur in the documents.  As a window must be found
whole, its rarest shingle alone is the necessary prefix: only places that hold it are candidates,
and documents and windows are joined on it.  The shingle's position in the window then fixes
where the window would begin.  There must be room for its length in the document, and its words
are compared with those at that place.

Neither side passes through the driver.  Tasks only share bit tables of a fixed greatest size,
which tell most shingles of the documents apart from those of the benchmark.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.tables import read
from starwright.llm.textbytes import LOWER, Block, Hasher, blocks, byte_set, chain, runs
from starwright.session import shared_dir

#: Digits, letters and everything outside ASCII.
WORD_BYTES = byte_set((48, 57), (97, 122), (128, 255))
WINDOW_WORDS = 10
#: Rows of windows that leave a task at a time.
WINDOW_ROWS = 10_000
#: A bit table has at least 2^20 and at most 2^28 bits (32 MB), and comes in pieces of 2^15.
LEAST_BITS, MOST_BITS, PIECE_BITS = 20, 28, 15

_PLACE = pa.struct([("shingle", pa.int64()), ("at", pa.int64()), ("before", pa.int32()), ("words", pa.string())])
_SCAN = "struct<n_words:long, places:array<struct<shingle:long, at:long, before:int, words:string>>>"


def _words(block: Block, hasher: Hasher):
    data = LOWER[block.data]
    starts, ends = runs(block, WORD_BYTES[data])
    return data, starts, ends, hasher.words(data, starts, ends), block.per_text(starts)


def _pairs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """At each word, the shingle of it and the next word; a text's last word stands alone."""
    after = np.append(words[1:], np.uint64(0))
    ends = bounds[1:][np.diff(bounds) > 0] - 1
    after[ends] = 0
    return chain(np.stack([words, after], axis=1).ravel(), 2)[::2] if len(words) else words


def item_windows(items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """The different windows of each item: ``item_id``, ``window``, ``length`` and its ``shingles``.

    An item of fewer than ``size`` words is one window; one without words has none.
    """
    def cut(batches):
        hasher = Hasher()
        for batch in batches:
            ids = batch.column("item_id").to_pylist()
            for block in blocks(batch.column("text")):
                data, starts, ends, words, bounds = _words(block, hasher)
                pairs, raw = _pairs(words, bounds).view(np.int64), data.tobytes()
                text = np.repeat(np.arange(len(block)), np.diff(bounds))
                begins = np.flatnonzero((np.arange(len(words)) + size <= bounds[text + 1])
                                        | (np.arange(len(words)) == bounds[text]))
                for part in range(0, len(begins), WINDOW_ROWS):
                    rows = []
                    for lo in begins[part:part + WINDOW_ROWS].tolist():
                        hi = min(lo + size, int(bounds[text[lo] + 1]))
                        own = pairs[lo:hi - 1] if hi - lo > 1 else words[lo:hi].view(np.int64)
                        rows.append((ids[block.first + text[lo]], raw[starts[lo]:ends[hi - 1]] if hi - lo == 1 else
                                     b" ".join(raw[starts[j]:ends[j]] for j in range(lo, hi)), hi - lo, own.tolist()))
                    columns = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(next(columns), pa.int64()), pa.array([w.decode() for w in next(columns)], pa.string()),
                         pa.array(next(columns), pa.int32()), pa.array(next(columns), pa.list_(pa.int64()))],
                        ["item_id", "window", "length", "shingles"])

    return (items.select("item_id", "text").mapInArrow(cut, "item_id long, window string, length int, shingles array<long>")
            .dropDuplicates(["item_id", "window"]))


def _slots(shingles: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of each shingle in a table of ``2^bits`` bits: its first and its last ones."""
    return ((shingles >> np.uint64(64 - bits)).astype(np.int64),
            (shingles & np.uint64((1 << bits) - 1)).astype(np.int64))


def bit_table(shingles: DataFrame) -> np.ndarray:
    """A bit table of the column ``shingle``, put together from pieces that Spark fills.

    It has about 32 bits for each shingle as long as it stays below its greatest size.  Beyond
    that, more shingles of the documents pass it, which the joins after it drop.
    """
    n = shingles.count()
    bits = min(max(int(32 * n).bit_length(), LEAST_BITS), MOST_BITS)
    slots = F.explode(F.array(F.shiftrightunsigned("shingle", 64 - bits),
                              F.col("shingle").bitwiseAND(F.lit((1 << bits) - 1))))
    pieces = (shingles.select(slots.alias("slot"))
              .groupBy(F.shiftright("slot", PIECE_BITS).alias("piece"))
              .agg(F.bitmap_construct_agg(F.col("slot").bitwiseAND(F.lit((1 << PIECE_BITS) - 1))).alias("bits")))
    table = np.zeros((1 << bits) // 8, dtype=np.uint8)
    size = (1 << PIECE_BITS) // 8
    for row in pieces.toLocalIterator():
        table[row["piece"] * size:(row["piece"] + 1) * size] = np.frombuffer(bytes(row["bits"]), np.uint8)
    return table


def _members(table: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Positions of the shingles that may be in the table; all that are in it are among them."""
    likely = np.arange(len(shingles))
    for slot in _slots(shingles, (len(table) * 8).bit_length() - 1):
        slot = slot[likely]
        likely = likely[(table[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1]
    return likely


def shingle_counts(docs: DataFrame, table) -> DataFrame:
    """How often each ``shingle`` that passes the broadcast bit table occurs in all documents: ``n``."""
    def count(batches):
        hasher = Hasher()
        for batch in batches:
            for block in blocks(batch.column("text")):
                *_, words, bounds = _words(block, hasher)
                grams = np.concatenate([_pairs(words, bounds), words])
                found, n = np.unique(grams[_members(table.value, grams)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["shingle", "n"])

    return docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))


def with_prefix(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """The windows with their rarest ``shingle`` and its ``offset``; of equally rare ones, the first."""
    spread = windows.select("item_id", "window", "length", F.posexplode("shingles").alias("offset", "shingle"))
    return (spread.join(counts, "shingle", "left").groupBy("item_id", "window", "length")
            .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "shingle")).alias("rarest"))
            .where("rarest.n > 0").select("item_id", "window", "length", "rarest.offset", "rarest.shingle"))


def _scan(text: Column, table, size: int) -> Column:
    """Word count of each text, and its places that may hold a prefix, with the words around them."""

    @F.arrow_udf(_SCAN)
    def scan(texts: pa.Array) -> pa.Array:
        hasher, n_words, sizes = Hasher(), [], []
        shingles, ats, befores, contexts = [], [], [], []
        for block in blocks(texts):
            data, starts, ends, words, bounds = _words(block, hasher)
            pairs, raw = _pairs(words, bounds), data.tobytes()
            places = []
            for grams, before, after in ((pairs, size - 2, size), (words, 0, 1)):
                at = _members(table.value, grams)
                text = np.searchsorted(bounds, at, "right") - 1
                lo, hi = np.maximum(at - before, bounds[text]), np.minimum(at + after, bounds[text + 1])
                places.append(np.stack([text, at, lo, hi, grams[at].view(np.int64)]))
            places = np.concatenate(places, axis=1)
            text, at, lo, hi, shingle = places[:, np.argsort(places[0], kind="stable")]
            shingles.append(shingle)
            ats.append(at - bounds[text])
            befores.append(at - lo)
            contexts += [b" ".join([raw[starts[j]:ends[j]] for j in range(a, b)]).decode()
                         for a, b in zip(lo.tolist(), hi.tolist())]
            n_words.append(np.diff(bounds))
            sizes.append(np.bincount(text, minlength=len(block)))

        def joined(parts: list[np.ndarray]) -> np.ndarray:
            return np.concatenate(parts) if parts else np.zeros(0, np.int64)

        values = pa.StructArray.from_arrays(
            [pa.array(joined(shingles), pa.int64()), pa.array(joined(ats), pa.int64()),
             pa.array(joined(befores).astype(np.int32)), pa.array(contexts, pa.string())], fields=list(_PLACE))
        offsets = pa.array(np.append(0, np.cumsum(joined(sizes))).astype(np.int32))
        return pa.StructArray.from_arrays([pa.array(joined(n_words), pa.int64()),
                                           pa.ListArray.from_arrays(offsets, values)], ["n_words", "places"])

    return scan(text)


def _merged(spans: Column) -> Column:
    """The union of word ranges as a flat list: start, end, start, end, ..."""

    @F.arrow_udf("array<long>")
    def merge(texts: pa.Array) -> pa.Array:
        rows = []
        for spans in texts.to_pylist():
            out: list[int] = []
            for start, end in sorted((span["start"], span["end"]) for span in spans):
                if out and start <= out[-1]:
                    out[-1] = max(out[-1], end)
                else:
                    out += [start, end]
            rows.append(out)
        return pa.array(rows, pa.list_(pa.int64()))

    return merge(spans)


def text_key(text: Column) -> Column:
    """What tells texts apart when matches are joined back; a NULL text is as an empty one."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``text_key``, ``n_words``, ``spans`` and ``items``.

    ``spans`` are the word ranges that lie in windows of the benchmark, as start, end, start,
    end, and ``items`` the sorted ids of the items found.  Equal texts get equal matches, also
    where an id is NULL or repeated.  ``benchmark`` has ``item_id`` and ``text``; rows with a
    NULL in either match nothing.  A NULL text has no words.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    windows = item_windows(items, size).checkpoint()
    wanted = spark.sparkContext.broadcast(bit_table(windows.select(F.explode("shingles").alias("shingle")).distinct()))
    prefixed = with_prefix(windows, shingle_counts(docs, wanted)).checkpoint()
    prefixes = spark.sparkContext.broadcast(bit_table(prefixed.select("shingle").distinct()))
    scanned = (docs.select("doc_id", text_key(F.col("text")).alias("text_key"),
                           _scan(F.col("text"), prefixes, size).alias("scan"))
               .select("doc_id", "text_key", "scan.*").checkpoint())
    begin = F.col("before") - F.col("offset")
    there = F.array_join(F.slice(F.split("words", " "), begin + 1, F.col("length")), " ")
    found = (scanned.select("text_key", F.inline("places")).join(prefixed, "shingle")
             .where((begin >= 0) & (F.when(begin >= 0, there) == F.col("window")))
             .withColumn("start", F.col("at") - F.col("offset"))
             .groupBy("text_key").agg(
                 F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end"))).alias("spans"),
                 F.array_sort(F.collect_set("item_id")).alias("items"))
             .select("text_key", _merged(F.col("spans")).alias("spans"), "items"))
    none = F.array().cast("array<long>")
    return scanned.drop("places").join(found, "text_key", "left").select(
        "doc_id", "text_key", "n_words", F.coalesce("spans", none).alias("spans"), F.coalesce("items", none).alias("items"))


def items_digest(items: Column) -> Column:
    """SHA-256 of the item ids, sorted as text and joined by commas."""
    return F.sha2(F.array_join(F.array_sort(F.transform(items, lambda i: i.cast("string"))), ","), 256)


def find_contamination(spark: SparkSession, src_dir: str) -> DataFrame:
    """Every document with the number of words that lie in benchmark passages, and the items."""
    found = benchmark_matches(read(spark, src_dir, "documents"), read(spark, src_dir, "benchmark"))
    # Starts stand at even places and count negative.
    hit = F.aggregate(F.transform("spans", lambda word, i: F.when(i % 2 == 0, -word).otherwise(word)),
                      F.lit(0).cast("long"), lambda total, word: total + word)
    return (found.withColumn("n_hit", hit)
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    items_digest(F.col("items")).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated"), "spans"))
