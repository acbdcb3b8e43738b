"""Cleaning a text corpus and packing it for training, stage by stage.

Each stage takes ``(spark, docs, src_dir)`` and returns a DataFrame, which :func:`run`
writes to Parquet and reads again for the next one.  All but the last keep the columns of
``docs``.  Decisions go by ``doc_id``; a row without an id is only dropped for its text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.decontamination import benchmark_matches, text_key
from starwright.llm.exact import exact_groups
from starwright.llm.near import near_groups
from starwright.llm.packing import pack, vocabulary
from starwright.llm.tables import read
from starwright.llm.toxicity import THRESHOLD, fit_on_corpus, toxicity
from starwright.session import new_work_folder


#: Words of the shingles by which near copies are compared.
NEAR_COPY_WORDS = 5


def drop_toxic(spark: SparkSession, docs: DataFrame, src_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    model = fit_on_corpus(spark, docs, src_dir)
    return docs.where(toxicity(F.col("text"), model)["score"] < THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, src_dir: str) -> DataFrame:
    """Of identical texts, the document with the largest id."""
    dropped = exact_groups(docs).where("doc_id <> keep_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, src_dir: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the least id."""
    dropped = near_groups(docs, NEAR_COPY_WORDS).where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, src_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    found = benchmark_matches(docs, read(spark, src_dir, "benchmark")).where(F.size("spans") > 0)
    hit = found.select(F.col("text_key").alias("hit_key")).distinct()
    return docs.join(hit, text_key(docs["text"]) == hit["hit_key"], "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, src_dir: str) -> DataFrame:
    """The remaining documents as pieces of training sequences."""
    return pack(docs, vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, src_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    docs = read(spark, src_dir, "documents")
    for name, stage in STAGES:
        folder = new_work_folder(spark, f"corpus-{name}")
        stage(spark, docs, src_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
