"""Exact distinct counts from bitmaps of numbered entities.

Entities get gapless numbers, and each combination of attributes that a report filters by keeps one bit per entity.
Any mix of filters is then counted by joining the bitmaps of the combinations that pass, without reading the rows again.
A bitmap covers ``BITS`` entities and takes 4 KB, so a row of the table stays small however many entities there are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .windows import global_sequence

BITS = 32_768


def numbered(df: DataFrame, entity: str, out: str = "entity_no") -> DataFrame:
    """Each distinct non-NULL ``entity`` with a number from 1 on."""
    return global_sequence(df.where(F.col(entity).isNotNull()).select(entity).distinct(), [F.col(entity)], out)


def entity_bitmaps(rows: DataFrame, cells: Sequence[str], number: str = "entity_no") -> DataFrame:
    """One bitmap per combination of ``cells`` and block of ``BITS`` entity numbers."""
    return rows.groupBy(*cells, F.bitmap_bucket_number(F.col(number)).alias("block")) \
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position(F.col(number))).alias("bitmap"))


def count_entities(bitmaps: DataFrame, by: Sequence[str], measures: Mapping[str, Column]) -> DataFrame:
    """Distinct entities of the cells that pass each measure's condition, per group of ``by`` columns."""
    nothing = F.lit(b"")
    joined = bitmaps.groupBy(*by, "block").agg(*[F.bitmap_or_agg(F.when(passes, F.col("bitmap")).otherwise(nothing)).alias(name) for name, passes in measures.items()])
    return joined.groupBy(*by).agg(*[F.sum(F.bitmap_count(F.col(name))).cast("bigint").alias(name) for name in measures])
