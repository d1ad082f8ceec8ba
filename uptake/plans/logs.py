"""Log-table reports: validation, union, repeats, daily and monthly volumes, coverage.

Each function takes input DataFrames and returns a DataFrame; nothing here
writes. Group keys are low-cardinality (tool, day, month, user type), so every
aggregation is a partial (map-side) aggregate followed by one small shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_NOW, MATERIALIZED_SCOPE, PUSH_EVENT
from ..functions.periods import add_months, day_of, half_month_end, month_start
from ..functions.text import tenant_key
from ..operators.windows import (global_sequence, linear_trend, period_change, running_total,
                                 series_position, trend_variance)
from ..sources.tables import scan_window

TRACKER_COLUMNS = ["time", "tenant", "user_type", "change_tracker_wid", "wd_event_date"]


def validation_reason(now: datetime = DEFAULT_NOW):
    """Reason a change-tracker row is quarantined (first failing check wins); NULL when valid."""
    wd = F.col("wd_event_date")
    valid_day = wd.rlike(r"^\d{4}-\d{2}-\d{2}$") & day_of(wd).isNotNull()
    return (F.when(F.col("time").isNull(), F.lit("null_time"))
             .when(F.col("time") > F.lit(now).cast("timestamp_ntz"), F.lit("future_time"))
             .when(~F.coalesce(valid_day, F.lit(False)), F.lit("bad_partition"))
             .when(~F.coalesce(F.col("change_tracker_wid").rlike(r"\A[0-9a-f]{32}\z"), F.lit(False)),
                   F.lit("bad_wid"))
             .when(F.col("tenant").isNull() | (F.trim(F.col("tenant")) == F.lit("")), F.lit("no_tenant")))


def tracker_events_validated(tracker: DataFrame, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Every change-tracker row with the reason it fails validation (NULL for valid rows)."""
    return tracker.select(*TRACKER_COLUMNS, validation_reason(now).alias("reason"))


def tool_event_union(tracker: DataFrame, compare: DataFrame) -> DataFrame:
    """Both tool logs as one table: a tool tag and the other tool's instance column padded with NULL."""
    ct = tracker.select(F.lit("CT").alias("tool"), "time", "tenant", "user_type", "change_tracker_wid",
                        F.lit(None).cast("string").alias("tenant_compare_scope_wid"), "wd_event_date")
    tc = compare.select(F.lit("TC").alias("tool"), "time", "tenant", "user_type",
                        F.lit(None).cast("string").alias("change_tracker_wid"), "tenant_compare_scope_wid",
                        "wd_event_date")
    return ct.unionByName(tc)


def tool_event_dedup(tracker: DataFrame) -> DataFrame:
    """Distinct change-tracker rows (NULLs equal) with the number of copies of each."""
    return tracker.groupBy(*TRACKER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def _tool_runs(df: DataFrame, tool: str, instance: str) -> DataFrame:
    return df.select(F.lit(tool).alias("tool"), "time", "tenant", F.col(instance).alias("instance"),
                     "wd_event_date", "user_type")


def daily_tool_runs(tracker: DataFrame, compare: DataFrame, lo: date = date(2024, 7, 1),
                    hi: date = date(2025, 1, 1)) -> DataFrame:
    """Runs, distinct instances and distinct tenants per tool and day partition in ``[lo, hi)``."""
    logs = _tool_runs(scan_window(tracker, lo, hi, check_time=True), "CT", "change_tracker_wid") \
        .unionByName(_tool_runs(scan_window(compare, lo, hi, check_time=True), "TC", "tenant_compare_scope_wid"))
    return logs.groupBy("tool", "wd_event_date").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_distinct("instance").alias("instances"),
        F.count_distinct(tenant_key("tenant")).alias("tenants"),
    )


def late_partition_rows(logs: dict[str, DataFrame]) -> DataFrame:
    """Per log and month of event time: rows, rows stored in a later day partition, largest delay in days."""
    parts = []
    for name, df in logs.items():
        delay = F.datediff(day_of("wd_event_date"), F.col("time").cast("date"))
        parts.append(df.where(F.col("time").isNotNull())
                       .select(F.lit(name).alias("log"), month_start("time").alias("month"),
                               delay.alias("_delay")))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.groupBy("log", "month").agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(F.col("_delay") > 0, F.lit(1))).alias("late"),
        F.coalesce(F.max(F.when(F.col("_delay") > 0, F.col("_delay"))), F.lit(0)).cast("int")
         .alias("max_delay_days"),
    )


def log_coverage_summary(logs: dict[str, DataFrame]) -> DataFrame:
    """Row count and first and last partition day per log table (one small aggregate each)."""
    parts = [df.agg(F.lit(name).alias("source"), F.count(F.lit(1)).alias("rows"),
                    F.min(day_of("wd_event_date")).alias("first_day"),
                    F.max(day_of("wd_event_date")).alias("last_day"))
             for name, df in logs.items()]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u


def migration_backfill_extract(migrations: DataFrame, lo: date = date(2023, 1, 1), hi: date = date(2025, 1, 1),
                               now: datetime = DEFAULT_NOW) -> DataFrame:
    """Migration rows of ``[lo, hi)`` whose three times are present and not in the future, with a month slice."""
    cutoff = F.lit(now).cast("timestamp_ntz")
    ok = F.lit(True)
    for c in ("time", "time_start", "time_end"):
        ok = ok & F.col(c).isNotNull() & (F.col(c) <= cutoff)
    return scan_window(migrations, lo, hi).where(ok).withColumn("slice", month_start(day_of("wd_event_date")))


SLICE_MONTHS = {"yearly": 12, "half-yearly": 6, "quarterly": 3, "monthly": 1}


def slice_starts(lo: date, hi: date, grain: str) -> list[date]:
    """First days of the slices of ``[lo, hi)``, where ``lo`` is the first day of a month.

    ``weekly`` slices take 7 days and start anew with every month; ``grain`` may also be a key of ``SLICE_MONTHS``.
    """
    starts, month = [], lo
    while month < hi:
        starts += [month] if grain != "weekly" else [d for d in (month + timedelta(days=k) for k in range(0, 29, 7)) if d.month == month.month and d < hi]
        month = add_months(month, SLICE_MONTHS.get(grain, 1))
    return starts


def sliced_log(log: DataFrame, lo: date, hi: date, grain: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """The log's rows of ``[lo, hi)`` with their ``slice_start`` and whether all their times are ``plausible``: present and not after ``now``."""
    day = day_of("wd_event_date")
    if grain == "weekly":
        start = F.date_add(F.trunc(day, "MM"), (7 * F.floor((F.dayofmonth(day) - 1) / 7)).cast("int"))
    else:
        step, months = SLICE_MONTHS[grain], (F.year(day) - lo.year) * 12 + F.month(day) - lo.month
        start = F.add_months(F.lit(lo), (months - months % step).cast("int"))
    ok = F.lit(True)
    for c in ("time", "time_start", "time_end"):
        if c in log.columns:
            ok = ok & F.coalesce(F.col(c) <= F.lit(now).cast("timestamp_ntz"), F.lit(False))
    return scan_window(log, lo, hi).where((day >= F.lit(lo)) & (day < F.lit(hi))).withColumns({"slice_start": start, "plausible": ok})


def slice_contents(source: str, sliced: DataFrame, stored: Mapping[date, int], starts: list[date], hi: date) -> DataFrame:
    """Every slice of a log with the number of rows that are ``stored``, and of those that were left out."""
    slices = sliced.sparkSession.createDataFrame([(a, b, stored.get(a, 0)) for a, b in zip(starts, [*starts[1:], hi])], "slice_start date, slice_end date, kept_rows long")
    dropped = sliced.where(~F.col("plausible")).groupBy("slice_start").agg(F.count(F.lit(1)).alias("dropped_rows"))
    return slices.join(dropped, "slice_start", "left").select(
        F.lit(source).alias("source"), "slice_start", "slice_end", "kept_rows", F.coalesce("dropped_rows", F.lit(0)).cast("bigint").alias("dropped_rows"))


SCOPE_EXTRACT_COLUMNS = ["wd_event_date", "wd_env", "tenant_name", "user_type", "scope_id",
                         "scope_external_id", "scope_selection_type", "time"]


def scope_log_extract(scopes: DataFrame, lo: date, hi: date) -> DataFrame:
    """The scope log's reporting columns for partitions in ``[lo, hi)``, rows unchanged."""
    return scan_window(scopes, lo, hi).select(*SCOPE_EXTRACT_COLUMNS)


def scope_selection_mix(scopes: DataFrame) -> DataFrame:
    """Distinct scopes per month, environment and selection type, split by user type, with distinct tenants."""
    ext = F.col("scope_external_id")
    return scopes.groupBy(month_start(day_of("wd_event_date")).alias("month"), "wd_env",
                          "scope_selection_type").agg(
        F.count_distinct(ext).alias("scopes"),
        F.count_distinct(F.when(F.col("user_type") == "Customer", ext)).alias("customer_scopes"),
        F.count_distinct(F.when(F.col("user_type") == "Implementer", ext)).alias("implementer_scopes"),
        F.count_distinct(tenant_key("tenant_name")).alias("tenants"),
    )


def scope_input_type_mix(scope_inputs: DataFrame) -> DataFrame:
    """Distinct scopes, distinct inputs and bridge rows per month and input type."""
    return scope_inputs.groupBy(month_start(day_of("wd_event_date")).alias("month"), "input_type").agg(
        F.count_distinct("scope_external_id").alias("scopes"),
        F.count_distinct("input_id").alias("inputs"),
        F.count(F.lit(1)).alias("rows"),
    )


def pushes(migrations: DataFrame, materialized_only: bool = False) -> DataFrame:
    """Scope pushes: ``push_migration`` events (optionally of materialized scopes only)."""
    cond = F.col("event_type") == F.lit(PUSH_EVENT)
    if materialized_only:
        cond = cond & (F.col("source_object_type") == F.lit(MATERIALIZED_SCOPE))
    return migrations.where(cond)


def push_migration_volume(migrations: DataFrame) -> DataFrame:
    """Distinct push events, migrations and billing ids per half-month period and user type."""
    p = pushes(migrations).where(F.col("time").isNotNull())
    return p.groupBy(half_month_end("time").alias("period"), "user_type").agg(
        F.count_distinct("event_id").alias("events"),
        F.count_distinct("migration_id").alias("migrations"),
        F.count_distinct("cc_billing_id").alias("billing_ids"),
    )


def cumulative_adopters(migrations: DataFrame) -> DataFrame:
    """New and running count of billing ids by the half-month of their first materialized-scope push.

    The log is reduced to one first push per billing id, then to one row per
    period, before the running sum, so the only ordered window runs over the
    periods (a few dozen rows), never over the log.
    """
    p = pushes(migrations, materialized_only=True) \
        .where(F.col("cc_billing_id").isNotNull() & F.col("time").isNotNull())
    first = p.groupBy("cc_billing_id").agg(F.min("time").alias("_first"))
    per_period = first.groupBy(half_month_end("_first").alias("period")) \
                      .agg(F.count(F.lit(1)).alias("new_adopters"))
    return running_total(per_period, [], "period", "new_adopters", "cumulative_adopters") \
        .withColumn("cumulative_adopters", F.col("cumulative_adopters").cast("bigint"))


def _monthly_tenants(tracker: DataFrame, compare: DataFrame) -> DataFrame:
    ct = tracker.select(F.lit("CT").alias("tool"), "time", "tenant")
    tc = compare.select(F.lit("TC").alias("tool"), "time", "tenant")
    return ct.unionByName(tc).where(F.col("time").isNotNull()) \
             .select("tool", month_start("time").alias("month"), tenant_key("tenant").alias("tkey"))


def monthly_adopter_trend(tracker: DataFrame, compare: DataFrame) -> DataFrame:
    """Monthly distinct tenants per tool with change, least-squares trend and trailing variance.

    Missing (tool, month) cells of observed months are filled with 0 before the
    series windows, which are partitioned by tool.
    """
    events = _monthly_tenants(tracker, compare)
    counts = events.groupBy("tool", "month").agg(F.count_distinct("tkey").alias("value"))
    # Every observed month once per tool: the tool list is fixed, so an explode replaces a join.
    grid = events.select("month").distinct() \
                 .select(F.explode(F.array(F.lit("CT"), F.lit("TC"))).alias("tool"), "month")
    series = grid.join(counts, ["tool", "month"], "left") \
                 .withColumn("value", F.coalesce(F.col("value"), F.lit(0)).cast("bigint"))
    series = series_position(series, ["tool"], "month")
    series = period_change(series, ["tool"], "month", "value")
    series = linear_trend(series, ["tool"], "idx", "value")
    series = trend_variance(series, ["tool"], "month", "value", "fitted")
    return series.select("tool", "month", "value", "idx", "is_last", "change", "slope", "intercept", "fitted",
                         "variance")


def approx_monthly_adopters(tracker: DataFrame, compare: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct tenants per tool and month (HyperLogLog++, relative error ``rsd``)."""
    events = _monthly_tenants(tracker, compare)
    return events.groupBy("tool", "month").agg(F.approx_count_distinct("tkey", rsd).alias("tenants"))


def load_request_sequence(load_requests: DataFrame) -> DataFrame:
    """Every load request numbered 1..N by time, customer, correlation id and the other columns."""
    cols = ["time", "customer", "correlation_id", "originator", "implementation_type",
            "implementation_component", "wd_event_date"]
    order = [F.col(c).asc_nulls_last() for c in cols]
    return global_sequence(load_requests.select(*cols), order).select("seq", *cols)
