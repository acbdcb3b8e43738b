"""Relational building blocks used by the loads, checks and reports.

Everything here is a ``DataFrame -> DataFrame`` function over column names.
None of them moves a whole key group into one task: latest-version picks
use partial aggregation, and numbering uses range buckets with a prefix sum
of bucket sizes instead of an unpartitioned window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starwright.session import shared_dir

_BUCKET = "_sw_bucket"
_LOCAL = "_sw_local"
_START = "_sw_start"


def latest_versions(df: DataFrame, keys: Sequence[str],
                    order_col: str = "modified_date") -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Rows that tie on the key and ``order_col`` are copies of each other, so
    any of them is the answer.  ``max_by`` aggregates partially on the map
    side, so a key with very many versions is combined before the shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    picked = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order_col))
    return (df.groupBy(*keys).agg(picked.alias("_sw_latest"))
            .select(*keys, *[F.col(f"_sw_latest.{c}").alias(c) for c in others])
            .select(*df.columns))


#: Rows that a task sorts or groups at once where a whole key must be in one partition.
ROWS_PER_TASK = 500_000


def gathered(df: DataFrame, key: str, rows: int) -> DataFrame:
    """``df`` with all rows of a ``key`` in one partition; ``rows`` is the size of the largest table there.

    AQE merges the partitions of a table that fits one task.  A larger one gets a fixed number
    of them that follows its rows, so that the memory of a task does not grow with the table.
    Tables gathered by the same key and ``rows`` join without another shuffle.  So does a table
    that meets others: it never has fewer partitions than Spark gives to them.
    """
    n = 1 + rows // ROWS_PER_TASK
    if n == 1:
        return df.repartition(key)
    return df.repartition(max(n, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), key)


_AMOUNT, _SHORT_AMOUNT = T.DecimalType(19, 4), T.DecimalType(18, 4)
_LONG_AMOUNTS = "_sw_long_amounts"


def packed(df: DataFrame) -> DataFrame:
    """``df`` with amounts of 18 digits, to be shuffled and sorted; :func:`unpacked` restores them.

    Spark keeps such a decimal in 8 bytes, and one of 19 digits in 24.  Rows with an amount that
    needs the 19th digit carry their amounts as they are in one more column.
    """
    amounts = [f.name for f in df.schema.fields if f.dataType == _AMOUNT]
    if not amounts:
        return df
    too_long = F.lit(False)
    for c in amounts:
        too_long |= F.col(c).isNotNull() & F.col(c).try_cast(_SHORT_AMOUNT).isNull()
    return df.select(*(F.col(c).try_cast(_SHORT_AMOUNT).alias(c) if c in amounts else c for c in df.columns),
                     F.when(too_long, F.struct(*amounts)).alias(_LONG_AMOUNTS))


def unpacked(df: DataFrame) -> DataFrame:
    """The rows that were given to :func:`packed`."""
    if _LONG_AMOUNTS not in df.columns:
        return df
    amounts = df.schema[_LONG_AMOUNTS].dataType.names
    return df.select(*(F.coalesce(F.col(f"{_LONG_AMOUNTS}.{c}"), F.col(c).cast(_AMOUNT)).alias(c) if c in amounts
                       else c for c in df.columns if c != _LONG_AMOUNTS))


def global_row_number(df: DataFrame, order_cols: Sequence[str], out: str,
                      offset: int = 0, buckets: int | None = None) -> DataFrame:
    """Gap-free numbering ``offset + 1, offset + 2, ...`` in ``order_cols`` order.

    Rows are range-partitioned on the order columns and sorted within each
    bucket; a row's number is its position inside the bucket plus the total
    size of all earlier buckets.  Only the per-bucket sizes (one row per
    bucket) are combined in a single place, so the work scales with the
    cluster.  The order columns should be unique; ties are numbered in an
    arbitrary order.

    Spark draws range bounds from a sample, and anew for each run of a plan.
    The ranged rows are therefore checkpointed, so that sizes and positions
    come from the same buckets and everything upstream runs once.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = [F.col(c).asc_nulls_first() for c in order_cols]
    ranged = (df.repartitionByRange(n, *ordered).sortWithinPartitions(*ordered)
              .withColumn(_BUCKET, F.spark_partition_id())
              .withColumn(_LOCAL, F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), 33))
              .checkpoint())
    sizes = ranged.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("_sw_size"))
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(_BUCKET, F.coalesce(F.sum("_sw_size").over(before),
                                              F.lit(0)).alias(_START))
    # One row per bucket: a bounded, broadcast-safe side.
    return (ranged.join(F.broadcast(starts), _BUCKET)
            .withColumn(out, (F.col(_START) + F.col(_LOCAL) + F.lit(offset + 1)).cast("long"))
            .drop(_BUCKET, _LOCAL, _START))


def rank_within_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                      out: str) -> DataFrame:
    """Number rows 1, 2, ... without gaps inside each group, in ``order_cols`` order.

    NULL group values form one group.  Computed from one global numbering
    over (group, order) minus each group's first number, so a group holding
    a large share of the rows is still spread over many tasks.
    """
    numbered = global_row_number(df, [*group_cols, *order_cols], "_sw_pos")
    renamed = [f"_sw_g{i}" for i in range(len(group_cols))]
    firsts = numbered.groupBy(*[F.col(c).alias(r) for c, r in zip(group_cols, renamed)]).agg(
        F.min("_sw_pos").alias("_sw_first"))
    cond = None
    for c, r in zip(group_cols, renamed):
        eq = F.col(c).eqNullSafe(F.col(r))
        cond = eq if cond is None else cond & eq
    joined = numbered.join(firsts, cond, "inner")
    return joined.select(
        *df.columns,
        (F.col("_sw_pos") - F.col("_sw_first") + F.lit(1)).cast("int").alias(out))


def as_of_join(df: DataFrame, history: DataFrame, key: str, time: str, history_time: str,
               values: Sequence[str], out: str) -> DataFrame:
    """Add the state that ``history`` had for each row's ``key`` at the row's ``time``.

    ``out`` is a struct of ``values`` from the history row with the greatest ``history_time``
    at or before ``time``, or NULL if there is none.  History rows of one key and time are copies.

    Both sides are sorted together by key and time over range buckets, so a key that holds a
    large share of the rows is spread over many tasks.  Within a bucket each row takes the last
    state before it.  Only the first key of a bucket can have begun in an earlier one, so at most
    one state for each bucket is carried over.
    """
    shared_dir(df.sparkSession)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    states = (history.where(F.col(key).isNotNull() & F.col(history_time).isNotNull())
              .select(F.col(key).alias("_sw_key"), F.col(history_time).alias("_sw_time"),
                      F.struct(*values).alias("_sw_state")))
    rows = df.select(F.col(key).alias("_sw_key"), F.col(time).alias("_sw_time"),
                     F.struct(*df.columns).alias("_sw_row"))
    is_row = F.col("_sw_row").isNotNull()
    # Range bounds are drawn anew for each run of a plan, so the buckets are fixed here.
    ranged = (states.unionByName(rows, allowMissingColumns=True)
              .repartitionByRange(n, "_sw_key", "_sw_time", is_row, F.xxhash64("_sw_row"))
              .withColumn(_BUCKET, F.spark_partition_id()).checkpoint())
    ends = ranged.groupBy("_sw_key", _BUCKET).agg(
        F.max_by("_sw_state", F.when(~is_row, F.col("_sw_time"))).alias("_sw_end"))
    earlier = Window.partitionBy("_sw_key").orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = (ends.select("_sw_key", _BUCKET, F.last("_sw_end", True).over(earlier).alias("_sw_carried"))
               .where("_sw_carried IS NOT NULL"))
    before = (Window.partitionBy(_BUCKET, "_sw_key").orderBy("_sw_time", is_row)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (ranged.withColumn("_sw_state", F.last("_sw_state", True).over(before)).where(is_row)
            .join(F.broadcast(carried), ["_sw_key", _BUCKET], "left")
            .select("_sw_row.*", F.coalesce("_sw_state", "_sw_carried").alias(out)))


def top_n(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows in ``order``; each task keeps only its own top ``n``."""
    return df.orderBy(*order).limit(n)


def semi_join(df: DataFrame, other: DataFrame, on: Sequence[str] | Column) -> DataFrame:
    """Rows of ``df`` with at least one match in ``other`` (EXISTS / IN)."""
    return df.join(other, on, "left_semi")


def conditional_split(df: DataFrame, routes: Sequence[tuple[str, Column]],
                      default: str, out: str = "route") -> DataFrame:
    """Label each row with the first route whose condition holds, else ``default``.

    Filter on the label to take one output; evaluate the label once (persist
    or write) when several outputs are consumed.
    """
    label = None
    for name, cond in routes:
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    label = F.lit(default) if label is None else label.otherwise(F.lit(default))
    return df.withColumn(out, label)


def differs_null_as_default(new: Column, old: Column, default: Column) -> Column:
    """True when the values differ after reading NULL as ``default`` on both sides."""
    return F.coalesce(new, default) != F.coalesce(old, default)


def not_broadcast(dim: DataFrame) -> DataFrame:
    """``dim`` for a join that shuffles both sides, whatever Spark makes of its size.

    Spark estimates a table from its compressed files.  A few columns of a million members look
    like a few megabytes there, but fill hundreds in the memory of the driver and each executor.
    """
    return dim.hint("merge")


def lookup(df: DataFrame, ref: DataFrame, left_key: str, ref_key: str,
           value: str, out: str, unique: bool = False) -> DataFrame:
    """Left equi-lookup of one value; a miss leaves ``out`` NULL.

    The reference is first reduced to one row per key (its smallest value),
    so duplicate reference keys never multiply the looked-up rows.  With
    ``unique`` its keys are known not to repeat, and it is joined as it is: only
    then can AQE split a key that holds a large share of ``df``.
    """
    reduced = ref.select(F.col(ref_key).alias("_sw_lk"), F.col(value).alias(out))
    if not unique:
        reduced = reduced.groupBy("_sw_lk").agg(F.min(out).alias(out))
    return (df.join(reduced, F.col(left_key) == F.col("_sw_lk"), "left")
            .drop("_sw_lk"))


def lookup_date_key(df: DataFrame, ts_col: str, calendar: DataFrame, out: str) -> DataFrame:
    """Calendar key of the day whose midnight equals ``ts_col`` exactly.

    A time of day, or a day outside the calendar, finds no key.  The
    calendar has one row per day of a fixed range, so broadcasting it is
    bounded by the range, not by the data.
    """
    days = calendar.select(
        F.col("full_date_alternate_key").cast("timestamp_ntz").alias("_sw_midnight"),
        F.col("date_key").alias(out))
    return (df.join(F.broadcast(days), F.col(ts_col) == F.col("_sw_midnight"), "left")
            .drop("_sw_midnight"))


def expand_rows(df: DataFrame, n: int, cap_col: str, out: str = "n") -> DataFrame:
    """Repeat each row for ``1..min(n, cap)``; a cap below 1 yields no rows."""
    upper = F.least(F.lit(n), F.col(cap_col))
    return (df.where(upper >= 1)
            .withColumn(out, F.explode(F.sequence(F.lit(1), upper.cast("int")))))


def assign_round_robin(df: DataFrame, order_cols: Sequence[str], pool: DataFrame,
                       pool_order_cols: Sequence[str], pool_cols: Sequence[str]) -> DataFrame:
    """Spread rows over a ranked pool: row ``n`` gets pool member ``(n - 1) % size + 1``.

    Both sides are numbered with :func:`global_row_number` and matched by an
    equi-join on the computed rank, so no pair of rows is ever enumerated.
    """
    size = pool.count()
    if size == 0:
        return df.limit(0).select(*df.columns, *[F.lit(None).alias(c) for c in pool_cols])
    rows = global_row_number(df, order_cols, "_sw_n")
    ranked = global_row_number(pool.select(*pool_order_cols, *[c for c in pool_cols
                                                                if c not in pool_order_cols]),
                               pool_order_cols, "_sw_rank")
    rows = rows.withColumn("_sw_rank", F.pmod(F.col("_sw_n") - F.lit(1), F.lit(size)) + F.lit(1))
    return rows.join(ranked.select("_sw_rank", *pool_cols), "_sw_rank").drop("_sw_rank", "_sw_n")


def load_window(df: DataFrame, ts_col: str, lo, hi) -> DataFrame:
    """Rows with ``lo < ts <= hi`` (half open, not ``between``)."""
    return df.where((F.col(ts_col) > F.lit(lo)) & (F.col(ts_col) <= F.lit(hi)))
