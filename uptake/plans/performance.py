"""Monthly run-time rollups of implementation types, their enrichment and per-unit statistics.

The run log is heavily skewed by type. Every aggregate here is partially
aggregated before its shuffle. Sums, counts and maxima are trivially so; the
exact percentiles count each distinct value per type and month on every
executor and rank the distinct values with a streaming window, so a hot type
never holds its values in one in-memory map.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from ..functions.periods import ReportingWindow, add_months, as_date, day_of, month_start
from ..operators.aggregates import exact_percentiles

KEYS = ["implementation_type_name", "month", "tools", "environment"]
MEASURES = [("transformation_time", "trans_time", "transformation_time"),
            ("ws_time", "ws_time", "ws_time"),
            ("total_time", "total_time", "total_time")]

MONTHLY_COLUMNS = [
    "implementation_type_name", "month", "tools", "environment", "count",
    "avg_transformation_time", "max_trans_time", "p90_trans_time", "p95_trans_time",
    "avg_ws_time", "max_ws_time", "p90_ws_time", "p95_ws_time",
    "avg_total_time", "max_total_time", "p90_total_time", "p95_total_time",
    "sum_instance_count", "max_instance_count", "p90_instance_count", "p95_instance_count",
]

# Stored layout of the performance table: the monthly columns, catalog attributes and
# per-unit statistics, partitioned by month.
STORED_COLUMNS = [
    "implementation_type_name", "module", "tools", "environment", "composite_type", "count",
    "avg_transformation_time", "max_trans_time", "p90_trans_time", "p95_trans_time",
    "avg_ws_time", "max_ws_time", "p90_ws_time", "p95_ws_time",
    "avg_total_time", "max_total_time", "p90_total_time", "p95_total_time",
    "sum_instance_count", "max_instance_count", "p90_instance_count", "p95_instance_count",
    "mean_trans", "std_trans", "mean_ws", "std_ws", "mean_total", "std_total", "month",
]


def monthly_runs(runs: DataFrame, lo=date(2023, 1, 1), through: date | None = None) -> DataFrame:
    """Runs whose day partition is from ``lo`` to ``through`` (no bound: NULL), with their month and grouping columns."""
    lo = as_date(lo)
    if through is not None:
        runs = runs.where(F.col("wd_event_date") <= F.lit(str(through)))
    return (runs.where(F.col("wd_event_date") >= F.lit(str(lo)))
                .where(day_of("wd_event_date") >= F.lit(lo))
                .select(F.col("implementation_type_name"), month_start(day_of("wd_event_date")).alias("month"),
                        F.col("client_id").alias("tools"), F.col("wd_env_type").alias("environment"),
                        "transformation_time", "ws_time", "total_time", "instance_count"))


def performance_monthly(runs: DataFrame, lo=date(2023, 1, 1), through: date | None = None) -> DataFrame:
    """Counts, averages and maxima per type, month, tool and environment; p90/p95 per type and month.

    The percentiles pool all tools and environments of a type and month and are
    attached by an inner join on type and month, so rows without a type drop out.
    """
    r = monthly_runs(runs, lo, through)
    stats = r.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("transformation_time").alias("avg_transformation_time"),
        F.max("transformation_time").alias("max_trans_time"),
        F.avg("ws_time").alias("avg_ws_time"), F.max("ws_time").alias("max_ws_time"),
        F.avg("total_time").alias("avg_total_time"), F.max("total_time").alias("max_total_time"),
        F.sum("instance_count").alias("sum_instance_count"), F.max("instance_count").alias("max_instance_count"),
    )
    pct = exact_percentiles(r, ["implementation_type_name", "month"], {
        f"p{round(p * 100)}_{short}": (measure, p)
        for measure, short in (("transformation_time", "trans_time"), ("ws_time", "ws_time"),
                               ("total_time", "total_time"), ("instance_count", "instance_count"))
        for p in (0.9, 0.95)})
    return stats.join(pct, ["implementation_type_name", "month"]).select(*MONTHLY_COLUMNS)


def performance_enriched(monthly: DataFrame, type_catalog: DataFrame, composite_catalog: DataFrame) -> DataFrame:
    """Monthly rows with the catalog module (exact name match) and a composite-type flag."""
    modules = type_catalog.select(F.col("implementation_type").alias("implementation_type_name"), "module")
    composites = composite_catalog.select(F.col("composite_type").alias("implementation_type_name")) \
        .distinct().withColumn("composite_type", F.lit(True))
    out = monthly.join(modules, "implementation_type_name", "left") \
                 .join(composites, "implementation_type_name", "left") \
                 .withColumn("composite_type", F.coalesce(F.col("composite_type"), F.lit(False)))
    return out.select(*MONTHLY_COLUMNS, "module", "composite_type")


def per_unit_stats(monthly: DataFrame) -> DataFrame:
    """Per-unit times (``avg * count / units``, NULL for zero units) and each type's mean and sample deviation.

    The window is partitioned by type over the monthly rollup, which has one row
    per type, month, tool and environment, never over raw runs.
    """
    w = Window.partitionBy("implementation_type_name")
    out = monthly
    for avg_col, short, name in (("avg_transformation_time", "trans", None), ("avg_ws_time", "ws", None),
                                 ("avg_total_time", "total", None)):
        units = F.col("sum_instance_count")
        unit = F.when(units != 0, F.col(avg_col) * F.col("count") / units.cast("double"))
        out = out.withColumn(f"unit_{short}", unit)
        out = out.withColumn(f"mean_{short}", F.avg(f"unit_{short}").over(w)) \
                 .withColumn(f"std_{short}", F.stddev_samp(f"unit_{short}").over(w))
    return out


def run_per_unit_stats(monthly: DataFrame) -> DataFrame:
    """The per-unit statistics of every monthly row, keyed like the rollup."""
    return per_unit_stats(monthly).select(*KEYS, "unit_trans", "unit_ws", "unit_total", "mean_trans", "std_trans",
                                          "mean_ws", "std_ws", "mean_total", "std_total")


def approx_run_time_quantiles(runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p95 of total run time per type and month (rank error 1/accuracy)."""
    r = runs.where(F.col("implementation_type_name").isNotNull()) \
            .select("implementation_type_name", month_start(day_of("wd_event_date")).alias("month"), "total_time")
    q = F.percentile_approx("total_time", [0.5, 0.9, 0.95], accuracy)
    agg = r.groupBy("implementation_type_name", "month").agg(F.count(F.lit(1)).alias("runs"), q.alias("_q"))
    return agg.select("implementation_type_name", "month", "runs",
                      F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90"),
                      F.col("_q")[2].cast("bigint").alias("p95"))


def incremental_start(stored: DataFrame, as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """First month to reread: one month before the latest stored month when that is after the floor, else the floor.

    The floor is the first day of the month ``retention_months`` before ``as_of``.
    Returns one row (``latest_stored``, ``floor``, ``start_month``), computed by
    one aggregate over the stored month column.
    """
    floor = ReportingWindow.of(as_of).month(rules.retention_months)
    latest = stored.agg(F.max("month").alias("latest_stored"))
    start = F.when(F.col("latest_stored") > F.lit(floor), F.add_months(F.col("latest_stored"), -1)) \
             .otherwise(F.lit(floor))
    return latest.select("latest_stored", F.lit(floor).alias("floor"), start.alias("start_month"))


def refreshed_rows(runs: DataFrame, type_catalog: DataFrame, composite_catalog: DataFrame, start: date) -> DataFrame:
    """Stored-layout rows for every month from ``start``: rollup, catalog attributes and per-unit statistics."""
    monthly = performance_monthly(runs, start)
    enriched = performance_enriched(monthly, type_catalog, composite_catalog)
    return per_unit_stats(enriched).select(*STORED_COLUMNS)


def retention_floor(as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> date:
    return add_months(as_date(as_of).replace(day=1), -rules.retention_months)


TYPE_STATS = ["mean_trans", "std_trans", "mean_ws", "std_ws", "mean_total", "std_total"]


def performance_table(runs: DataFrame, lo: date, through: date) -> DataFrame:
    """Monthly statistics and each type's per-unit mean and deviation, from the runs of ``[lo, through]`` alone."""
    return per_unit_stats(performance_monthly(runs, lo, through)).select(*MONTHLY_COLUMNS, *TYPE_STATS)


def compare_months(refreshed: DataFrame, full: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Per month, how a refreshed performance table differs from a full recomputation.

    Rows pair on their key, NULLs included. A differing monthly column or a row without a partner flags the month;
    differing type statistics only count, since a refresh computes them from fewer months. One shuffle by key pairs
    both sides.
    """
    def side(df, name):
        return df.select(*KEYS, F.lit(name).alias("_side"), F.struct(*[c for c in df.columns if c not in KEYS]).alias("_row"))

    pairs = side(refreshed, "refreshed").unionByName(side(full, "full")).groupBy(*KEYS).agg(
        *[F.max(F.when(F.col("_side") == F.lit(s), F.col("_row"))).alias(s) for s in ("refreshed", "full")])

    def differs(column):
        a, b = F.col(f"refreshed.{column}"), F.col(f"full.{column}")
        gap = F.abs(a.cast("double") - b.cast("double"))
        far = (gap > tolerance) & (gap > tolerance * F.greatest(F.abs(a.cast("double")), F.abs(b.cast("double"))))
        return (a.isNull() != b.isNull()) | F.coalesce(far, F.lit(False))

    def any_differs(columns):
        return F.exists(F.array(*[differs(c) for c in columns]), lambda x: x)

    paired = F.col("refreshed").isNotNull() & F.col("full").isNotNull()
    out = pairs.groupBy("month").agg(
        F.count("refreshed").alias("refreshed_rows"), F.count("full").alias("full_rows"), F.count_if(~paired).alias("unpaired_rows"),
        F.count_if(paired & any_differs([c for c in MONTHLY_COLUMNS if c not in KEYS])).alias("monthly_diffs"),
        F.count_if(paired & any_differs(TYPE_STATS)).alias("type_diffs"))
    return out.withColumn("differs", (F.col("unpaired_rows") > 0) | (F.col("monthly_diffs") > 0))
