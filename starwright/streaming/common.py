"""Helpers shared by the streaming jobs: batch-versioned tables and query runs."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starwright.sources.warehouse import CODEC


def run_until_drained(query_builder, checkpoint: str):
    """Start a query that processes everything available, then wait for it."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def batch_versions(spark: SparkSession, path: str) -> list[int]:
    """Batch ids written below ``path`` as ``batch=<id>`` folders, ascending."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    out = []
    for status in fs.listStatus(hadoop_path):
        match = re.fullmatch(r"batch=(\d+)", status.getPath().getName())
        if match and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(match.group(1)))
    return sorted(out)


def read_version(spark: SparkSession, path: str, schema: T.StructType,
                 before: int | None = None) -> DataFrame | None:
    """The newest complete ``batch=<id>`` snapshot (older than ``before`` if given)."""
    versions = [v for v in batch_versions(spark, path) if before is None or v < before]
    if not versions:
        return None
    return spark.read.schema(schema).parquet(f"{path}/batch={versions[-1]}")


def write_version(df: DataFrame, path: str, batch_id: int) -> None:
    """Write the snapshot of ``batch_id``; a replayed batch replaces it."""
    df.write.mode("overwrite").option("compression", CODEC).parquet(f"{path}/batch={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All complete per-batch outputs below ``path``, with their ``batch`` id."""
    versions = batch_versions(spark, path)
    full = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    if not versions:
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).option("basePath", path).parquet(
        *[f"{path}/batch={v}" for v in versions])
    return df.select(*[F.col(f.name) for f in full.fields])
