"""Exact deduplication against a minimal perfect hash of the digests that repeat.

The digests held by more than one document form the history.  They are dealt into
buckets, and each bucket gets a minimal perfect hash: a function that sends its ``n``
digests to the slots ``0 .. n-1`` without gaps.  A slot holds the full digest and the
locator of the winning document, so a lookup compares all bytes and a text outside the
history cannot pass for a member.  Texts that are not in the history stand alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.tables import read
from starwright.llm.textbytes import mix

#: Digests of one bucket, on average: about 50 bytes each.
BUCKET_DIGESTS = 4096
DIGEST = 32


def perfect_hash(keys: np.ndarray) -> list[np.ndarray]:
    """Bit maps of a minimal perfect hash of distinct 64-bit keys, level by level.

    A level has a bit for each key that reached it.  Keys alone on their bit stay there,
    the others go on to the next level.
    """
    levels = []
    while len(keys):
        spots = _spots(keys, len(levels), len(keys))
        alone = np.bincount(spots, minlength=len(keys)) == 1
        levels.append(alone)
        keys = keys[~alone[spots]]
    return levels


def slots(keys: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """The slot of each key, or -1 where no level takes it (then it is no member)."""
    found = np.full(len(keys), -1, dtype=np.int64)
    left, below = np.arange(len(keys)), 0
    for number, taken in enumerate(levels):
        spots = _spots(keys[left], number, len(taken))
        here = taken[spots]
        found[left[here]] = below + np.cumsum(taken)[spots[here]] - 1
        left, below = left[~here], below + int(taken.sum())
    return found


def _spots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    step = np.uint64((0x9E3779B97F4A7C15 * (level + 1)) & 0xFFFFFFFFFFFFFFFF)
    return (mix(keys ^ step) % np.uint64(size)).astype(np.int64)


def _digests(column) -> np.ndarray:
    """The digests of an Arrow column as an (n, 32) byte array."""
    joined = b"".join(column.to_pylist())
    return np.frombuffer(joined, dtype=np.uint8).reshape(-1, DIGEST)


def _keys(digests: np.ndarray) -> np.ndarray:
    return digests[:, 8:16].copy().view(np.uint64).ravel()


def _build(table: pa.Table) -> pa.Table:
    """One index row for a bucket: its level sizes and bits, and the slots in order."""
    digests = _digests(table.column("digest"))
    levels = perfect_hash(_keys(digests))
    order = np.argsort(slots(_keys(digests), levels))
    return pa.table({
        "bucket": table.column("bucket").slice(0, 1),
        "spread": [max(table.column("spread").to_pylist())],
        "sizes": [[len(level) for level in levels]],
        "bits": [np.packbits(np.concatenate(levels)).tobytes()],
        "digests": [digests[order].tobytes()],
        "keep_ids": pa.array([table.column("keep_id").take(pa.array(order)).to_pylist()],
                             pa.list_(pa.int64())),
        "group_sizes": pa.array([table.column("group_size").take(pa.array(order)).to_pylist()],
                                pa.list_(pa.int64())),
    }, schema=pa.schema([("bucket", pa.int64()), ("spread", pa.int64()),
                         ("sizes", pa.list_(pa.int64())), ("bits", pa.binary()),
                         ("digests", pa.binary()), ("keep_ids", pa.list_(pa.int64())),
                         ("group_sizes", pa.list_(pa.int64()))]))


def _look_up(docs: pa.Table, index: pa.Table) -> pa.Table:
    """Winner and group size of each document of a bucket; NULL for nonmembers."""
    keep, size = [None] * len(docs), [None] * len(docs)
    if len(index) and len(docs):
        row = index.slice(0, 1).to_pylist()[0]
        bits = np.unpackbits(np.frombuffer(row["bits"], dtype=np.uint8)).astype(bool)
        ends = np.cumsum(row["sizes"])
        levels = [bits[end - n:end] for end, n in zip(ends, row["sizes"])]
        held = np.frombuffer(row["digests"], dtype=np.uint8).reshape(-1, DIGEST)
        digests = _digests(docs.column("digest"))
        at = slots(_keys(digests), levels)
        member = (at >= 0) & (held[at] == digests).all(axis=1)
        for i in np.flatnonzero(member):
            keep[i], size[i] = row["keep_ids"][at[i]], row["group_sizes"][at[i]]
    return pa.table({"doc_id": docs.column("doc_id").cast(pa.int64()),
                     "digest": docs.column("digest").cast(pa.binary()),
                     "keep_id": pa.array(keep, pa.int64()), "group_size": pa.array(size, pa.int64())})


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8, as 32 bytes; NULL counts as the empty text."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def exact_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest``, ``keep_id`` and ``group_size`` for every row of ``docs``.

    Of identical texts the row with the largest ``doc_id`` stays.  Rows that repeat both id
    and text share the winner and count towards the group.  Only ``doc_id`` and ``text`` are
    read.  A digest with very many copies is spread over several tasks; at most a few such
    digests per bucket can exist, so their list is small enough to broadcast.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       text_digest(F.col("text")).alias("digest")).checkpoint()
    winners = (rows.groupBy("digest")
               .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
               .where("group_size > 1").checkpoint())
    total, repeated = rows.count(), winners.count()
    n_buckets = max(repeated // BUCKET_DIGESTS,
                    4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    share = max(total // (2 * n_buckets), 16)
    bucket = F.pmod(F.xxhash64("digest"), F.lit(n_buckets))
    spread = F.ceil(F.col("group_size") / share).cast("long")
    # At most 2 * n_buckets digests can have that many copies.
    hot = winners.where(F.col("group_size") > share).select(
        F.col("digest").alias("hot_digest"), spread.alias("hot_spread"))
    index = (winners.withColumns({"bucket": bucket, "spread": spread})
             .groupBy("bucket").applyInArrow(
                 _build, "bucket long, spread long, sizes array<long>, bits binary, "
                         "digests binary, keep_ids array<long>, group_sizes array<long>")
             .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("spread") - 1))))
    asked = (rows.join(F.broadcast(hot), F.col("digest") == F.col("hot_digest"), "left")
             .select("doc_id", "digest", bucket.alias("bucket"),
                     F.pmod(F.xxhash64("doc_id", F.lit(3)),
                            F.coalesce("hot_spread", F.lit(1))).alias("part")))
    found = (asked.groupBy("bucket", "part").cogroup(index.groupBy("bucket", "part"))
             .applyInArrow(_look_up, "doc_id long, digest binary, keep_id long, group_size long"))
    # The history holds every repeated digest, so a nonmember is the only one of its group.
    return found.select("doc_id", "digest",
                        F.when(F.col("group_size").isNull(), F.col("doc_id"))
                        .otherwise(F.col("keep_id")).alias("keep_id"),
                        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"))


def deduplicate_exact(spark: SparkSession, src_dir: str) -> DataFrame:
    """Every document with the id of the copy that stays and the number of copies."""
    return exact_groups(read(spark, src_dir, "documents")).select(
        "doc_id", "keep_id", "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
