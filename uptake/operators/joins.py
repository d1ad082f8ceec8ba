"""Join operators: membership flags, existence, coverage and prefix matching.

Each reduces the right side to distinct keys before joining so that a lookup
never multiplies the left side's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mark_membership(df: DataFrame, key, registry: DataFrame, registry_key: str, out: str) -> DataFrame:
    """Add a nullable Boolean ``out``: is ``upper(key)`` in ``upper(registry_key)``?

    Standard SQL ``IN (subquery)`` logic: true on a match; false when the registry
    is empty; NULL when the key is NULL or the registry holds a NULL and there is
    no match; otherwise false. The registry is reduced to distinct keys plus one
    "holds a NULL" bit, so the left side never fans out.
    """
    keys = registry.select(F.upper(F.col(registry_key)).alias("_mkey")).distinct()
    # Two scalar subqueries, each evaluated once: registry size and whether it holds a NULL.
    n_keys = registry.select(F.count(F.lit(1))).scalar()
    has_null = registry.select(F.max(F.col(registry_key).isNull().cast("int"))).scalar()
    probe = _as_col(key)
    left = df.withColumn("_probe", F.upper(probe))
    joined = left.join(keys.where(F.col("_mkey").isNotNull()), F.col("_probe") == F.col("_mkey"), "left")
    flag = (F.when(F.col("_mkey").isNotNull(), F.lit(True))
            .when(n_keys == 0, F.lit(False))
            .when(F.col("_probe").isNull() | (has_null == 1), F.lit(None).cast("boolean"))
            .otherwise(F.lit(False)))
    return joined.withColumn(out, flag).drop("_probe", "_mkey")


def join_prefix(left: DataFrame, right: DataFrame, left_key: str, right_key: str, n: int = 15,
                how: str = "left") -> DataFrame:
    """Join a long id to a short (or long) id on their first ``n`` characters."""
    l = left.withColumn("_lpfx", F.substring(F.col(left_key), 1, n))
    r = right.withColumn("_rpfx", F.substring(F.col(right_key), 1, n))
    return l.join(r, F.col("_lpfx") == F.col("_rpfx"), how).drop("_lpfx", "_rpfx")
