"""Window operators for series: positions, period change, least-squares trend, running counts.

All windows are partitioned by the series key, so each series is sorted in its
own task; a series is one (tool, group) line of a report and stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import ensure_checkpoint_dir


def nth_qualifying(key: Sequence[str], order: Sequence[Column], predicate: Column) -> Column:
    """Number qualifying rows 1, 2, 3 within the key in ``order``; other rows get NULL."""
    w = Window.partitionBy(*key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = F.sum(F.when(predicate, F.lit(1)).otherwise(F.lit(0))).over(w)
    return F.when(predicate, running).cast("int")


def any_in_partition(key: Sequence[str], predicate: Column) -> Column:
    """True on every row of a key where some row satisfies ``predicate``."""
    w = Window.partitionBy(*key)
    return F.max(F.coalesce(predicate, F.lit(False)).cast("int")).over(w) == 1


def fixed_grain_label(df: DataFrame, keys: Sequence[str], type_col: str, initial: str, subsequent: str,
                      out: str) -> DataFrame:
    """Label every row of a group ``subsequent`` if any row's type differs from ``initial``, else ``initial``.

    A type that is present but different (a ``No Deployment`` label included)
    makes the group subsequent; a NULL type does not. The groups are
    per-entity-and-period slices of dimension-sized rows, so a window over the
    keys holds one entity's rows at a time.
    """
    other = F.when(F.col(type_col) != F.lit(initial), F.lit(1)).otherwise(F.lit(0))
    flag = F.max(other).over(Window.partitionBy(*keys))
    return df.withColumn(out, F.when(flag == 1, F.lit(subsequent)).otherwise(F.lit(initial)))


def series_position(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Add a 1-based ``idx`` and an ``is_last`` flag per series."""
    w = Window.partitionBy(*keys).orderBy(order)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return df.withColumn("idx", F.row_number().over(w).cast("int")).withColumn("is_last", F.col("idx") == n)


def period_change(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str = "change") -> DataFrame:
    """``(v - prev) / abs(prev)`` against the previous row, NULL values read as 0.

    NULL on the first row of a series or when the previous value is 0.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    v = F.coalesce(F.col(value), F.lit(0)).cast("double")
    prev = F.lag(v).over(w)
    return df.withColumn(out, F.when(prev != 0, (v - prev) / F.abs(prev)))


def linear_trend(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Least-squares ``slope``, ``intercept`` and ``fitted`` of ``y`` on ``x`` over each whole series."""
    w = Window.partitionBy(*keys)
    yy, xx = F.col(y).cast("double"), F.col(x).cast("double")
    return (df.withColumn("slope", F.regr_slope(yy, xx).over(w))
              .withColumn("intercept", F.regr_intercept(yy, xx).over(w))
              .withColumn("fitted", F.col("intercept") + F.col("slope") * xx))


def trend_variance(df: DataFrame, keys: Sequence[str], order: str, actual: str, fitted: str,
                   n: int = 4, out: str = "variance") -> DataFrame:
    """Trailing mean of ``actual - fitted`` over ``n`` rows, over the absolute mean fitted value.

    Early frames are shorter; NULL when the series' mean fitted value is 0.
    """
    trailing = Window.partitionBy(*keys).orderBy(order).rowsBetween(-(n - 1), Window.currentRow)
    whole = Window.partitionBy(*keys)
    resid = F.avg(F.col(actual).cast("double") - F.col(fitted)).over(trailing)
    mean_fit = F.abs(F.avg(F.col(fitted)).over(whole))
    return df.withColumn(out, F.when(mean_fit != 0, resid / mean_fit))


def running_total(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str) -> DataFrame:
    """Cumulative sum of ``value`` in ``order`` within ``keys`` (no keys: one series)."""
    w = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(F.col(value)).over(w))


def share_of_total(df: DataFrame, part: Sequence[str], value: str, out: str, digits: int = 2) -> DataFrame:
    """``100 * value / sum(value)`` over the part, rounded."""
    tot = F.sum(F.col(value)).over(Window.partitionBy(*part))
    return df.withColumn(out, F.round(F.lit(100.0) * F.col(value) / tot, digits))


def global_sequence(df: DataFrame, order: Sequence[Column], out: str = "seq",
                    partitions: int | None = None, seed: int = 17) -> DataFrame:
    """Number all rows 1..N in one global order without a single-task window.

    The rows are range-partitioned on the full sort key plus a seeded random
    tie-breaker and sorted within each partition, so neither a hot first key
    nor a large group of identical rows lands in one task; rows equal in every
    key still get consecutive numbers (in an arbitrary order among
    themselves). A row's number is its position inside its partition plus the
    row count of all earlier partitions; that offset table has one row per
    partition, so it is bounded by the partition count and broadcast.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*order, F.col("_tie")]
    ranged = (df.withColumn("_tie", F.rand(seed)).repartitionByRange(n, *keys).sortWithinPartitions(*keys)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))))
    # Both uses below must see the same partitions; Spark would draw new range boundaries for each.
    ensure_checkpoint_dir(spark)
    ranged = ranged.checkpoint()
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offs_w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(offs_w), F.lit(0)).alias("_off"))
    return (ranged.join(F.broadcast(offsets), "_pid")
                  .withColumn(out, (F.col("_off") + F.col("_local") + 1).cast("bigint"))
                  .drop("_pid", "_local", "_off", "_tie"))
