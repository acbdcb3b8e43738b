"""Continuous staging of order lines modified inside an extract window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starwright.sources.extracts import stage_order_detail
from starwright.sources.schemas import STAGING_SCHEMAS
from starwright.streaming.common import run_until_drained


def stream_stage_order_detail(spark: SparkSession, lines: DataFrame, sink: str,
                              checkpoint: str, since: dt.datetime,
                              until: dt.datetime) -> DataFrame:
    """Append lines with ``since < modified_date <= until`` from a stream to ``sink``.

    The Parquet file sink records committed batches in its own log, so a
    restart with the same checkpoint neither repeats nor loses rows.
    Returns the staged rows read back from the sink.
    """
    staged = stage_order_detail(lines, since, until)
    run_until_drained(staged.writeStream.format("parquet").option("path", sink)
                      .outputMode("append"), checkpoint)
    return spark.read.schema(STAGING_SCHEMAS["stg_order_detail"]).parquet(sink)
