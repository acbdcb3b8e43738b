"""Reading the text tables and splitting off rows for model fitting."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.textbytes import LOWER, Hasher, blocks, byte_set, chain, runs

#: Everything but white space.
NOT_SPACE = byte_set((0, 8), (14, 31), (33, 255))


def read(spark: SparkSession, src_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{src_dir}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """A stable fold number of a document, from the CRC-32 of its id as text; 0 for a NULL id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0))


def copy_key(text: Column) -> Column:
    """The least hash among a text's four-word runs, which near copies mostly share."""

    @F.arrow_udf("long")
    def least(texts: pa.Array) -> pa.Array:
        hasher, out = Hasher(), []
        for block in blocks(texts):
            data = LOWER[block.data]
            starts, ends = runs(block, NOT_SPACE[data])
            hashes, bounds = hasher.words(data, starts, ends), block.per_text(starts)
            for lo, hi in zip(bounds, bounds[1:]):
                grams = chain(hashes[lo:hi], min(4, max(hi - lo, 1)))
                out.append(int(grams.min().astype(np.int64)) if len(grams) else 0)
        return pa.array(out, pa.int64())

    return least(text)


def training_rows(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """``text``, ``label`` and ``doc_id`` of at most ``limit`` labelled documents, picked by hash.

    ``limit`` bounds the broadcast ids, and so what the fit costs at any corpus size.
    Rows without an id or a label are left out, and most copies of a text with the same label,
    since their words would count as independent evidence.  The copy with the least id stays,
    so that each run learns from the same rows.
    """
    picked = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", F.col(label).alias("label"))
              .orderBy(F.xxhash64("doc_id", F.lit(7)), "doc_id").limit(limit))
    return (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
            .select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "label")
            .withColumn("copy", copy_key(F.col("text"))).groupBy("copy", "label")
            .agg(F.min_by(F.struct("doc_id", "text"), F.struct("doc_id", "text")).alias("kept"))
            .select("kept.*", "label"))
