"""Gapless numbers within groups of any size, without putting a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import staged

ROWS_PER_BIN = 4_000


def number_within(rows: DataFrame, group: str, identity: list[Column], number: str, n_rows: int, order: Column | None = None) -> DataFrame:
    """Add ``number``: 0, 1, ... within each value of ``group`` (NULL is a value too), in pseudo-random order or by ``order``.

    Without ``order``, rows are ordered by a hash of ``identity``. Each group is cut into bins by the leading bits of that hash; rows
    are numbered within their bin and shifted by the rows of the group's earlier bins. The number of bins follows
    ``n_rows``, so a window partition stays small however large a group is. With ``order``, the bins are ranges of it
    instead, stored once so that their bounds can't change between the two uses; ``identity`` decides between equal values.
    """
    if order is None:
        bits = max(0, (max(n_rows, 1) // ROWS_PER_BIN).bit_length())
        key = F.xxhash64(F.lit("order"), *identity)
        rows = rows.withColumns({"_key": key, "_bin": F.shiftrightunsigned(key, 64 - bits) if bits else F.lit(0).cast("long")})
    else:
        rows = staged(rows.withColumn("_key", order).repartitionByRange(F.col("_key"), *identity).withColumn("_bin", F.spark_partition_id()))
    rows = rows.withColumn("_group", F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")))
    sizes = rows.groupBy("_group", "_bin").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_group").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_group", "_bin", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_group", "_bin").orderBy("_key", *identity)
    return (rows.withColumn("_rank", F.row_number().over(within) - 1)
            .join(starts, ["_group", "_bin"])
            .withColumn(number, F.col("_start") + F.col("_rank"))
            .drop("_group", "_bin", "_key", "_rank", "_start"))
