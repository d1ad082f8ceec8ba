"""Aggregation operators shared by the reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import ensure_checkpoint_dir

RANGES_PER_E = 200  # value ranges each time that a value grows e-fold


def entity_flags(df: DataFrame, key: Sequence[str] | str, predicates: Mapping[str, Column]) -> DataFrame:
    """One row per entity with a 0/1 "any row matches" flag per predicate.

    A single aggregation on the entity key replaces one distinct count per
    predicate, which would otherwise plan an ``Expand`` per count.
    """
    keys = [key] if isinstance(key, str) else list(key)
    aggs = [F.max(F.when(p, F.lit(1)).otherwise(F.lit(0))).alias(name) for name, p in predicates.items()]
    return df.groupBy(*keys).agg(*aggs)


def segment_counts(flags: DataFrame, segments: Sequence[tuple[str, str]], counts: Sequence[str],
                   label: str = "market_segment", groups: DataFrame | None = None, through: str | None = None) -> DataFrame:
    """Sum 0/1 flags per overlapping segment; a segment with no members still gets a row of zeros.

    With ``groups`` (a row per group, its columns also in ``flags``) that holds for each group, say for every day. If groups
    are days, ``through`` may name the column with the last day on which a row of ``flags`` counts, after its first.

    ``segments`` pairs a segment label with the 0/1 membership column in ``flags``.
    The entity table is expanded to one row per (entity, segment) it belongs to by
    an ``inline`` of a literal array (no join), then summed per segment; the
    segment list is outer-joined back so empty segments appear with zeros.
    """
    seg_structs = F.array(*[
        F.struct(F.lit(name).alias(label), F.col(member).alias("_member"), F.lit(i).alias("_order"))
        for i, (name, member) in enumerate(segments)
    ])
    by = [] if groups is None else groups.columns
    spans = [through] if through else []
    exploded = flags.select(*by, *spans, F.inline(seg_structs), *[F.col(c) for c in counts]) \
                    .where(F.col("_member") == 1)
    sums = [F.sum(F.col(c)).cast("bigint").alias(c) for c in counts]
    summed = exploded.groupBy(*by, *spans, label).agg(*sums)
    if through:  # only the few sums are repeated for every day
        summed = summed.withColumn(by[0], F.explode(F.sequence(by[0], through))).groupBy(*by, label).agg(*sums)
    names = F.array(*[F.struct(F.lit(n).alias(label), F.lit(i).alias("_order")) for i, (n, _) in enumerate(segments)])
    wanted = (flags.sparkSession.range(1) if groups is None else groups).select(*by, F.inline(names))
    out = wanted.join(summed, [*by, label], "left")
    return out.select(*by, label, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
                      "_order").orderBy(*by, "_order").drop("_order")


def resolve_status(df: DataFrame, keys: Sequence[str], status: str, preferred: str,
                   otherwise: str, *also: Column) -> DataFrame:
    """The preferred value wins if any row has it; else ``otherwise`` if any status is set; else NULL.

    ``also`` are further aggregates of the same groups.
    """
    return df.groupBy(*keys).agg(
        F.when(F.bool_or(F.col(status) == F.lit(preferred)), F.lit(preferred))
         .when(F.count(F.col(status)) > 0, F.lit(otherwise))
         .alias(status),
        *also)


def period_rollup(snapshots: DataFrame, keys: Sequence[str], denominators: Sequence[str],
                  numerators: Sequence[str]) -> DataFrame:
    """AVG of denominators and MAX of numerators over the days present."""
    return snapshots.groupBy(*keys).agg(
        *[F.avg(F.col(c)).alias(c) for c in denominators],
        *[F.max(F.col(c)).alias(c) for c in numerators],
    )


def safe_ratio(num, den, scale: float = 1.0, digits: int | None = None) -> Column:
    """``scale * num / den`` with NULL on a zero or NULL denominator, optionally rounded."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    r = F.try_divide(n.cast("double") * F.lit(scale), d.cast("double"))
    r = F.when(d.cast("double") != 0, r)
    return F.round(r, digits) if digits is not None else r


def exact_percentiles(df: DataFrame, keys: Sequence[str], outputs: Mapping[str, tuple[str, float]]) -> DataFrame:
    """Exact percentiles with linear interpolation between the closest ranks, per group of ``keys``.

    ``outputs`` maps each result column to (measure column, fraction). The
    result matches Spark's ``percentile``: NULL values are ignored, the
    position is ``(n - 1) * p``, and a group with no values gets NULL. One row
    per group present in ``df`` (a NULL key is a group of its own).

    ``percentile`` merges a map of every distinct value of a group inside one task, which a hot group with many distinct
    values cannot afford. Here the wanted ranks are selected in two steps. Rows are counted per (group, measure,
    value), so a hot group is spread by value. The counts of value ranges, each half a percent wide, tell which
    range holds a wanted rank; only the values of those ranges are then sorted, each range on its own.
    """
    keys = list(keys)
    measures = list(dict.fromkeys(m for m, _ in outputs.values()))
    fractions = list(dict.fromkeys(p for _, p in outputs.values()))
    long = df.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(m).alias("_m"), F.col(m).cast("double").alias("_v")) for m in measures])))
    # The logarithm never falls when the value rises, so neither does the range.
    value_range = F.floor(F.signum("_v") * F.log1p(F.abs("_v")) * RANGES_PER_E)
    ensure_checkpoint_dir(df.sparkSession)
    counted = long.groupBy(*keys, "_m", "_v").agg(F.count(F.lit(1)).alias("_c")).withColumn("_range", value_range).checkpoint()

    def running(rows: DataFrame, part: Sequence[str], order: str, count: Column, before: Column) -> DataFrame:
        """Add the ranks ``_start`` (included) and ``_end`` (excluded) that each row's values take."""
        upto = Window.partitionBy(*part).orderBy(F.col(order).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return rows.withColumn("_end", before + F.sum(count).over(upto)).withColumn("_start", F.col("_end") - count)

    def covers(rank: Column) -> Column:
        return (F.col("_start") <= rank) & (rank < F.col("_end"))

    def ranks(p: float) -> tuple[Column, Column, Column]:
        at = (F.col("_n") - F.lit(1)).cast("double") * F.lit(p)
        return at, F.floor(at), F.ceil(at)

    sizes = counted.groupBy(*keys, "_m", "_range").agg(F.sum(F.when(F.col("_v").isNotNull(), F.col("_c")).otherwise(0)).alias("_size"))
    sizes = running(sizes, [*keys, "_m"], "_range", F.col("_size"), F.lit(0)).withColumn("_n", F.sum("_size").over(Window.partitionBy(*keys, "_m")))
    holds = F.col("_range").isNull()  # keeps groups without values
    for p in fractions:
        holds = holds | covers(ranks(p)[1]) | covers(ranks(p)[2])
    chosen = sizes.where(holds).select(*[F.col(k).alias(f"_{k}") for k in (*keys, "_m", "_range")], F.col("_start").alias("_before"), "_n")
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in (*keys, "_m", "_range")])
    few = counted.join(chosen, same).drop(*[f"_{k}" for k in (*keys, "_m", "_range")])
    ranked = running(few, [*keys, "_m", "_range"], "_v", F.when(F.col("_v").isNotNull(), F.col("_c")).otherwise(0), F.col("_before"))
    aggs = []
    for out, (m, p) in outputs.items():
        this, (at, low, high) = F.col("_m") == F.lit(m), ranks(p)
        aggs += [F.max(F.when(this & covers(low), F.col("_v"))).alias(f"{out}__lo"),
                 F.max(F.when(this & covers(high), F.col("_v"))).alias(f"{out}__hi"),
                 F.max(F.when(this, at)).alias(f"{out}__pos")]
    picked = ranked.groupBy(*keys).agg(*aggs)
    cols = []
    for out in outputs:
        lo, hi, pos = F.col(f"{out}__lo"), F.col(f"{out}__hi"), F.col(f"{out}__pos")
        lower, higher = F.floor(pos), F.ceil(pos)
        cols.append(F.when((higher == lower) | (lo == hi), lo)
                     .otherwise((higher - pos) * lo + (pos - lower) * hi).alias(out))
    return picked.select(*keys, *cols)
