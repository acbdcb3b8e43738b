"""Near-duplicate groups by one-permutation hashing, banded buckets and star edges.

Each document is the set of its distinct shingles of a few words.  Documents with the same set
are one class from the start.  One hash of every shingle fills all bins of a signature; an
empty bin copies a bin drawn from a random order of its own (optimal densification), so
that short texts get full signatures too.  Bands of the signature are bucket keys.  Every
class is compared with one hub only, so the candidate pairs grow with the number of classes
and not with the square of a bucket.  A pair links when the full shingle sets are similar
enough.  That joins most of each group.  The classes of buckets that still hold several
components then meet on their rarest shingles, which finds every similar pair among them:
first with one hub for each shingle, then with all classes that are still apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.components import connected_components
from starwright.llm.tables import NOT_SPACE, read
from starwright.llm.textbytes import LOWER, Block, Hasher, blocks, chain, distinct, mix, runs

#: Words of a shingle unless the caller asks for another length.
SHINGLE_WORDS = 4
#: Similarity from which documents link, in percent.
SIMILARITY = 80
BINS = 128
BAND_BINS = 4
#: Shingle hashes keep this many bits; the rest tells the documents of a block apart.
_BITS = 56
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Shingles are counted by this many of their lowest bits to tell common ones from rare ones.
_SLOT_BITS = 20
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _bin_orders() -> np.ndarray:
    """For each bin, a random order of all bins in which it looks for a filled one."""
    order = np.random.default_rng(20240229)
    return np.array([order.permutation(BINS) for _ in range(BINS)])


def shingles(block: Block, hasher: Hasher, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and the bounds of each text in them.

    A text with fewer than ``length`` words has one shingle, its whole sequence; one without
    words has none.
    """
    data = LOWER[block.data]
    starts, ends = runs(block, NOT_SPACE[data])
    words = hasher.words(data, starts, ends)
    bounds = block.per_text(starts)
    count = np.diff(bounds)
    text = np.repeat(np.arange(len(block), dtype=np.uint64), count)
    grams = chain(words, length)
    whole = np.arange(len(grams)) + length <= np.repeat(bounds[1:], count)[:len(grams)]
    keys = [(text[:len(grams)][whole] << np.uint64(_BITS)) | (grams[whole] >> np.uint64(64 - _BITS))]
    for i in np.flatnonzero((count > 0) & (count < length)):
        own = chain(words[bounds[i]:bounds[i + 1]], int(count[i])) ^ np.uint64(count[i])
        keys.append((own >> np.uint64(64 - _BITS)) | np.uint64(i << _BITS))
    keys = distinct(np.concatenate(keys))
    parts = np.searchsorted(keys, np.arange(len(block) + 1, dtype=np.uint64) << np.uint64(_BITS)) \
        if len(block) < 1 << (64 - _BITS) else np.append(
            np.searchsorted(keys, np.arange(len(block), dtype=np.uint64) << np.uint64(_BITS)), len(keys))
    return keys & np.uint64((1 << _BITS) - 1), parts


def signatures(hashes: np.ndarray, parts: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """One row of ``BINS`` values for each text, all filled unless the text has no shingle."""
    n = len(parts) - 1
    spots = np.repeat(np.arange(n), np.diff(parts)) * BINS + (
        hashes >> np.uint64(_BITS - 7)).astype(np.int64)
    # Hashes are sorted within a text, so the first of a bin is its least.
    first = np.flatnonzero(np.diff(spots, prepend=-1))
    table = np.full(n * BINS, _EMPTY)
    table[spots[first]] = hashes[first]
    table = table.reshape(n, BINS)
    filled = table != _EMPTY
    rows, cols = np.nonzero(~filled & filled.any(axis=1)[:, None])
    for step in range(BINS):
        if not len(rows):
            break
        donor = orders[cols, step]
        ready = filled[rows, donor]
        table[rows[ready], cols[ready]] = table[rows[ready], donor[ready]]
        rows, cols = rows[~ready], cols[~ready]
    return table


def _sketches(batches, length):
    """Shingle count, set identity and band keys of each document."""
    hasher, orders = Hasher(), _bin_orders()
    number = np.arange(BINS // BAND_BINS, dtype=np.uint64)
    for batch in batches:
        counts, ids, bands = [], [], []
        for block in blocks(batch.column("text")):
            hashes, parts = shingles(block, hasher, length)
            table = signatures(hashes, parts, orders)
            keys = np.zeros((len(block), len(number)), dtype=np.uint64)
            for i in range(BAND_BINS):
                keys = mix(keys * np.uint64(31) + table[:, i::BAND_BINS])
            counts.append(np.diff(parts))
            sums = [np.append(np.uint64(0), np.cumsum(mix(hashes + np.uint64(salt)))) for salt in (1, 2)]
            ids.append(np.stack([s[parts[1:]] - s[parts[:-1]] for s in sums], axis=1))
            bands.append(mix(keys + number))
        if counts:
            ids = np.concatenate(ids).view(np.int64)
            flat = pa.array(np.concatenate(bands).view(np.int64).ravel())
            at = pa.array(np.arange(len(ids) + 1, dtype=np.int32) * len(number))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate(counts), pa.int64()),
                 pa.array(ids[:, 0]), pa.array(ids[:, 1]), pa.ListArray.from_arrays(at, flat)],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def _sets(batches, length):
    """The full shingle set of each document, as packed sorted 64-bit hashes."""
    hasher = Hasher()
    for batch in batches:
        packed = []
        for block in blocks(batch.column("text")):
            hashes, parts = shingles(block, hasher, length)
            packed += [hashes[lo:hi].tobytes() for lo, hi in zip(parts, parts[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(packed, pa.binary())],
                                         ["doc_id", "shingles"])


def _confirmed(batches):
    """The pairs whose full sets are similar enough."""
    for batch in batches:
        keep = []
        for left, right in zip(batch.column("left"), batch.column("right")):
            left = np.frombuffer(left.as_buffer(), dtype=np.uint64)
            right = np.frombuffer(right.as_buffer(), dtype=np.uint64)
            both = np.concatenate([left, right])
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            keep.append(100 * shared >= SIMILARITY * (len(both) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _slot_counts(batches):
    """How many sets hold a shingle of each slot."""
    counts = np.zeros(1 << _SLOT_BITS, dtype=np.int64)
    for batch in batches:
        for packed in batch.column("shingles"):
            slots = np.frombuffer(packed.as_buffer(), dtype=np.uint64) & np.uint64(len(counts) - 1)
            np.add.at(counts, slots.astype(np.int64), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])


def _rarest(common):
    """The rarest shingles of each set with their places ``at`` in an order that all sets share.

    Two sets that are similar enough have one of these in common.  Shingles that no other set
    has are left out, but count for the places.
    """
    def rows(batches):
        for batch in batches:
            picked, places, sizes = [], [], []
            for packed in batch.column("shingles"):
                hashes = np.frombuffer(packed.as_buffer(), dtype=np.uint64)
                seen = common.value[(hashes & np.uint64(len(common.value) - 1)).astype(np.int64)]
                first = np.lexsort((hashes, seen))[:(100 - SIMILARITY) * len(hashes) // 100 + 1]
                held = np.flatnonzero(seen[first] > 1)
                picked.append(hashes[first[held]])
                places.append(held)
                sizes.append(len(hashes))
            if not picked:
                continue
            owner = np.repeat(np.arange(len(picked)), [len(p) for p in picked])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(picked).view(np.int64)), batch.column("doc_id").take(pa.array(owner)),
                 pa.array(np.array(sizes)[owner]), pa.array(np.concatenate(places))],
                ["shingle", "node", "n", "at"])
    return rows


@contextmanager
def shuffles_removed_after_use(spark: SparkSession) -> Iterator[None]:
    """Removes the shuffle files of each query built and run here as soon as it has ended.

    Otherwise they stay until the driver collects garbage, so many passes fill the disks.
    Only for queries that run once, such as checkpoints.
    """
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


def near_groups(docs: DataFrame, length: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each document with an id.

    Only ``doc_id`` and ``text`` are read; rows that repeat an id should repeat its text.
    A document without words is a component of its own.  Shingles have ``length`` words.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    sketches = docs.mapInArrow(
        lambda batches: _sketches(batches, length),
        "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>").checkpoint()
    classes = (sketches.where("n_shingles > 0").groupBy("set_a", "set_b")
               .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")))
    with shuffles_removed_after_use(docs.sparkSession):
        stars = _merged(docs, classes, length)
    groups = classes.select("set_a", "set_b", "node")
    groups = (groups.withColumn("component", F.col("node")) if stars is None
              else groups.join(stars, "node", "left"))
    groups = groups.select("set_a", "set_b", F.coalesce("component", "node").alias("component"))
    return (sketches.select("doc_id", "n_shingles", "set_a", "set_b")
            .join(groups, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") == 0, F.col("doc_id"))
                    .otherwise(F.col("component")).alias("component_id")))


def _merged(docs: DataFrame, classes: DataFrame, length: int) -> DataFrame | None:
    """``node`` and ``component`` of the classes that link with another; None if none does."""
    spread = classes.select("node", F.explode("bands").alias("band"))
    hubs = (spread.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("hub"))
            .where("n > 1").drop("n"))
    buckets = spread.join(hubs, "band").checkpoint()
    sets = (docs.join(buckets.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")
            .mapInArrow(lambda batches: _sets(batches, length), "doc_id long, shingles binary").checkpoint())
    stars = _joined(None, _linked(_hub_pairs(buckets), sets))
    rows = _rare_rows(_with_component(buckets, stars), sets)
    for pairs in (_pairs_with_hubs, _pairs_apart):
        stars = _joined(stars, _linked(pairs(_with_component(rows, stars)), sets))
    return stars


def _joined(stars: DataFrame | None, links: DataFrame) -> DataFrame | None:
    """The components after some more links between classes."""
    links = links.checkpoint()
    if links.isEmpty():
        return stars
    return connected_components(links if stars is None else links.unionAll(stars.toDF("a", "b")))


def _with_component(rows: DataFrame, stars: DataFrame | None) -> DataFrame:
    if stars is None:
        return rows.withColumn("component", F.col("node"))
    return rows.join(stars, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _hub_pairs(buckets: DataFrame) -> DataFrame:
    """Each class with the hub that shares most buckets with it; a bucket's hub is its least class."""
    shared = buckets.where("node <> hub").groupBy("node", "hub").agg(F.count(F.lit(1)).alias("shared"))
    return shared.groupBy(F.col("node").alias("a")).agg(F.max_by("hub", F.struct("shared", -F.col("hub"))).alias("b"))


def _rare_rows(buckets: DataFrame, sets: DataFrame) -> DataFrame:
    """The rarest shingles of each class in a bucket that holds several components.

    A pair that is similar enough shares one of the rarest shingles of both.  ``early`` are those
    by which a class finds the larger sets, which are still fewer.
    """
    mixed = (buckets.groupBy("band").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
             .where("lo < hi").select("band"))
    unsettled = buckets.join(mixed, "band", "left_semi").select(F.col("node").alias("doc_id")).distinct()
    common = np.zeros(1 << _SLOT_BITS, dtype=np.int64)
    counted = (sets.mapInArrow(_slot_counts, "slot long, n long")
               .groupBy("slot").agg(F.sum("n").alias("n")).toArrow())
    common[counted.column("slot").to_numpy()] = counted.column("n").to_numpy()
    return (sets.join(unsettled, "doc_id")
            .mapInArrow(_rarest(sets.sparkSession.sparkContext.broadcast(common)),
                        "shingle long, node long, n long, at long")
            .withColumn("early", F.expr(f"{100 + SIMILARITY} * at <= {100 - SIMILARITY} * n")).checkpoint())


#: Whether two sets can be similar enough if the first shingle that they share has these places.
_FITS = (f"component <> to AND (early OR early_b) "
         f"AND {100 + SIMILARITY} * least(n - at, n_b - at_b) >= {SIMILARITY} * (n + n_b)")


def _pairs_with_hubs(rows: DataFrame) -> DataFrame:
    """Each class with one hub for each of its rarest shingles, where they can be similar enough."""
    hub = F.min_by(F.struct("node", "component", "n", "at", "early"), F.struct("at", "node"))
    hubs = rows.groupBy("shingle").agg(hub.alias("hub")).select("shingle", F.col("hub.node").alias("b"), *(
        F.col(f"hub.{name}").alias(new) for name, new in
        (("component", "to"), ("n", "n_b"), ("at", "at_b"), ("early", "early_b"))))
    return rows.join(hubs, "shingle").where(_FITS).select(F.col("node").alias("a"), "b").distinct()


def _pairs_apart(rows: DataFrame) -> DataFrame:
    """All pairs of classes in different components that can be similar enough.

    Within a shingle, the classes of its largest component meet only those of the others.
    """
    largest = (rows.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("k"), F.max("early").alias("early"))
               .groupBy("shingle").agg(F.max_by("component", F.struct("k", "component")).alias("largest"),
                                       F.count(F.lit(1)).alias("components"), F.max("early").alias("early"))
               .where("components > 1 AND early").select("shingle", "largest"))
    rows = rows.join(largest, "shingle").checkpoint()
    others = rows.where("component <> largest").select(
        "shingle", *(F.col(name).alias(new) for name, new in
                     (("node", "b"), ("component", "to"), ("n", "n_b"), ("at", "at_b"), ("early", "early_b"))))
    once = F.expr(f"(component = largest OR node < b) AND {_FITS}")
    return rows.join(others, (rows["shingle"] == others["shingle"]) & once).select(
        F.col("node").alias("a"), "b").distinct()


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a`` and ``b`` whose sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")
            .mapInArrow(_confirmed, "a long, b long"))


def deduplicate_near(spark: SparkSession, src_dir: str) -> DataFrame:
    """Every document with its near-duplicate component; the least id of a component stays."""
    return near_groups(read(spark, src_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id",
        (F.col("doc_id") == F.col("component_id")).alias("kept"))
