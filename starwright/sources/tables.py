"""Readers for the operational source tables.

Each source table is one Parquet dataset named ``<table>.parquet`` in a
source folder.  Tables are read with their declared schema, so Parquet
predicate pushdown and column pruning apply to every extract.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starwright.sources.schemas import SOURCE_SCHEMAS


def source_path(src_dir: str, table: str) -> str:
    return f"{src_dir.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, src_dir: str, table: str) -> DataFrame:
    """One source table with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[table]).parquet(source_path(src_dir, table))


#: Bytes of files that one micro-batch takes in.  A batch also reads reference tables and
#: earlier results, so it is limited by size: a table in many small files has few batches.
BATCH_BYTES = 2 << 30


def read_source_stream(spark: SparkSession, src_dir: str, table: str,
                       batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A source table read as a file stream, in micro-batches of about ``batch_bytes``.

    The pattern matches the table's file or folder, so rows of files that
    arrive later under the same name pattern are picked up by later triggers.
    """
    return (spark.readStream.schema(SOURCE_SCHEMAS[table]).option("maxBytesPerTrigger", batch_bytes)
            .parquet(f"{src_dir.rstrip('/')}/{table}.parque[t]"))


@dataclass
class SourceTables:
    """The ten operational tables a load reads, as DataFrames."""

    address: DataFrame
    shop_customer: DataFrame
    customer_address: DataFrame
    product: DataFrame
    product_category: DataFrame
    product_model: DataFrame
    product_description: DataFrame
    model_description: DataFrame
    order_header: DataFrame
    order_detail: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, src_dir: str) -> "SourceTables":
        return cls(**{name: read_source(spark, src_dir, name) for name in SOURCE_SCHEMAS})

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, *,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int | None = None,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read a source table (or a parenthesised query) from a relational database.

    With a numeric ``partition_column`` and its bounds the read is split into
    ``partitions`` parallel range queries; filters on the result are pushed
    into the database's WHERE clause.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table_or_query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", partitions or 8))
    return reader.load()
