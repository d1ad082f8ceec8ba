"""One function per report, taking ``(spark, source_dir)``.

Each loads the input tables it needs from ``source_dir`` (Parquet datasets
named after the tables), runs the report with its default parameters and
returns the result as a DataFrame. Jobs that also keep a stored table (catalog
refreshes, extracts, snapshots, registries, streams) write it under the shared
folder named by ``spark.checkpoint.dir`` and return what they stored.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .plans import accounts as acc
from .plans import activity as act
from .plans import adoption as adp
from .plans import builds as bld
from .plans import catalogs as cat
from .plans import deployments as dep
from .plans import entitlements as ent
from .plans import fact as fct
from .plans import integrity
from .plans import load_requests as lrq
from .plans import usage as usg
from .plans import logs, measures
from .plans import penetration as pen
from .plans import performance as perf
from .plans import registry as reg
from .plans import snapshot_history as history
from .sources import sinks
from .sources.slices import SliceTable
from .sources.store import table_location
from .sources.tables import Tables, scan_window, table_path
from .streaming import jobs as streams
from .functions.periods import ReportingWindow, as_date, business_date
from .config import DEFAULT_AS_OF

REGISTRY_RUN_AT = datetime(2024, 12, 20, 23, 0, 0)
LOG_TABLES = ["tracker_events", "compare_events", "scopes", "scope_inputs", "migrations", "builds",
              "load_requests", "runs"]


# ---------------------------------------------------------------- log reports

def tracker_events_validated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the change-tracker log; store valid rows by day and quarantine the rest with a reason."""
    t = Tables(spark, source_dir)
    checked = logs.tracker_events_validated(t.tracker_events)
    valid_path = table_location(spark, source_dir, "tracker_events_valid")
    quarantine_path = table_location(spark, source_dir, "tracker_events_quarantine")
    sinks.overwrite_table(checked.where(F.col("reason").isNull()).drop("reason"), valid_path, ["wd_event_date"])
    sinks.overwrite_table(checked.where(F.col("reason").isNotNull()), quarantine_path)
    # The stored copies hold exactly these rows; returning the plan avoids listing every day folder again.
    return checked


def tool_event_union(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return logs.tool_event_union(t.tracker_events, t.compare_events)


def tool_event_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    return logs.tool_event_dedup(Tables(spark, source_dir).tracker_events)


def daily_tool_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return logs.daily_tool_runs(t.tracker_events, t.compare_events)


def late_partition_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return logs.late_partition_rows({n: t[n] for n in ["tracker_events", "compare_events", "scopes", "migrations"]})


def log_coverage_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return logs.log_coverage_summary({n: t[n] for n in LOG_TABLES})


def migration_backfill_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the cleaned migration log of the backfill range, partitioned by month slice."""
    extract = logs.migration_backfill_extract(Tables(spark, source_dir).migrations)
    path = table_location(spark, source_dir, "migration_backfill")
    sinks.overwrite_table(extract, path, ["slice"])
    return spark.read.parquet(path).select(*extract.columns)


def log_backfill(spark: SparkSession, source_dir: str, lo: date = date(2023, 1, 1), hi: date = date(2025, 1, 1), grain: str = "weekly",
                 slices_at_once: int = 120) -> DataFrame:
    """Export the rows with plausible times of every log in slices of ``[lo, hi)``, and list what each slice holds.

    Finished slices are in a ledger, so a run that was stopped goes on where it was: it writes ``slices_at_once`` slices of
    a log, then records them.
    """
    t = Tables(spark, source_dir)
    starts = logs.slice_starts(lo, hi, grain)
    counts = []
    for name in LOG_TABLES:
        sliced = logs.sliced_log(t[name], lo, hi, grain)
        table = SliceTable(spark, table_location(spark, source_dir, f"log_backfill/{grain}-{lo}-{hi}/{name}"), "slice_start")
        missing = sorted(set(starts) - table.slices().keys())
        for at in range(0, len(missing), slices_at_once):
            batch = missing[at:at + slices_at_once]
            ends = [*starts[1:], hi]
            rows = scan_window(sliced, batch[0], ends[starts.index(batch[-1])]).where(F.col("plausible") & F.col("slice_start").isin(batch))
            table.publish(rows.drop("plausible"), batch)
        counts.append(logs.slice_contents(name, sliced, table.slices(), starts, hi))
    return reduce(DataFrame.unionByName, counts)


def scope_log_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export 24 months of the scope log's reporting columns as a headed CSV folder."""
    w = ReportingWindow.of(DEFAULT_AS_OF)
    extract = logs.scope_log_extract(Tables(spark, source_dir).scopes, w.month(24), w.as_of)
    sinks.write_csv(extract, table_location(spark, source_dir, "scope_log_extract_csv"))
    return extract


def scope_selection_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return logs.scope_selection_mix(Tables(spark, source_dir).scopes)


def scope_input_type_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return logs.scope_input_type_mix(Tables(spark, source_dir).scope_inputs)


def push_migration_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return logs.push_migration_volume(Tables(spark, source_dir).migrations)


def cumulative_adopters(spark: SparkSession, source_dir: str) -> DataFrame:
    return logs.cumulative_adopters(Tables(spark, source_dir).migrations)


def monthly_adopter_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return logs.monthly_adopter_trend(t.tracker_events, t.compare_events)


def approx_monthly_adopters(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return logs.approx_monthly_adopters(t.tracker_events, t.compare_events)


def load_request_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    return logs.load_request_sequence(Tables(spark, source_dir).load_requests)


# ------------------------------------------------------- accounts and tenants

def billing_id_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return acc.billing_id_reconcile(t.accounts, t.tenants)


def new_build_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return acc.new_build_customers(t.builds, t.accounts)


def tenant_event_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return acc.tenant_event_resolution(t.tracker_events, t.tenants)


def tenant_details_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    return acc.tenant_details_extract(Tables(spark, source_dir).tenants)


def account_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    return acc.account_attributes(Tables(spark, source_dir).accounts)


def deployment_product_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    return dep.deployment_product_areas(Tables(spark, source_dir).deployments)


def tenant_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return acc.tenant_name_conflicts(Tables(spark, source_dir).tenants)


def account_prefix_match(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return acc.account_prefix_match(t.deployments, t.accounts)


def go_partner_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return acc.go_partner_accounts(t.deployments, t.accounts)


def segment_account_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return acc.segment_account_counts(t.accounts, t.deployments)


# ---------------------------------------------------------------- deployments

def deployment_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return dep.deployment_cohorts(Tables(spark, source_dir).deployments).select(
        "sf_deployment_id", "customer_sf_account_id", "window", "qualifies_as_active", "is_excluded_scope")


def recent_deployments(spark: SparkSession, source_dir: str) -> DataFrame:
    return dep.recent_deployments(Tables(spark, source_dir).deployments).select(
        "sf_deployment_id", "customer_sf_account_id", "type", "phase", "product_area")


def deployment_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    return dep.deployment_sequence(Tables(spark, source_dir).deployments)


def latest_deployment_combo(spark: SparkSession, source_dir: str) -> DataFrame:
    return dep.latest_deployment_combo(Tables(spark, source_dir).deployments)


def deployment_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return dep.deployment_bucket(t.accounts, t.deployments)


def active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return dep.active_customers(t.accounts, t.tenants, t.deployments)


# --------------------------------------------------------------------- builds

def build_status_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    return bld.build_status_resolution(Tables(spark, source_dir).builds)


def recipe_build_events(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return bld.recipe_build_events(t.builds, t.accounts)


def recipe_build_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return bld.recipe_build_customers(Tables(spark, source_dir).builds)


def recipe_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct tag lists per foundation recipe; exports the groups and their builds (by date) as CSV."""
    builds = Tables(spark, source_dir).builds
    groups = bld.recipe_tags(builds)
    sinks.write_csv(groups.withColumn("recipe_tags", F.to_json("recipe_tags")),
                    table_location(spark, source_dir, "recipe_tags_csv"))
    exported = bld.foundation_builds(builds).withColumn("recipe_execution_tags", F.to_json("recipe_execution_tags"))
    sinks.write_csv(exported, table_location(spark, source_dir, "recipe_builds_csv"),
                    sort_by=["wd_event_date", F.col("time").asc_nulls_last()])
    return groups


# ------------------------------------------------------------------- catalogs

def catalog_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return cat.catalog_records(Tables(spark, source_dir).type_payloads)


def _refresh(spark: SparkSession, source_dir: str, name: str, build) -> DataFrame:
    path = table_location(spark, source_dir, name)
    return sinks.refresh_or_fallback(spark, lambda: build(Tables(spark, source_dir).type_payloads), path)


def type_catalog_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild and store the type catalog; serve the stored one when the payloads cannot be read."""
    return _refresh(spark, source_dir, "type_catalog", cat.type_catalog)


def composite_catalog_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild and store the composite catalog; serve the stored one when the payloads cannot be read."""
    return _refresh(spark, source_dir, "composite_catalog", cat.composite_catalog)


def component_catalog_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild and store the component catalog; serve the stored one when the payloads cannot be read."""
    return _refresh(spark, source_dir, "component_catalog", cat.component_catalog)


# ---------------------------------------------------------------- performance

def performance_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return perf.performance_monthly(Tables(spark, source_dir).runs)


def performance_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return perf.performance_enriched(perf.performance_monthly(t.runs), cat.type_catalog(t.type_payloads),
                                     cat.composite_catalog(t.type_payloads))


def run_per_unit_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return perf.run_per_unit_stats(perf.performance_monthly(Tables(spark, source_dir).runs))


def approx_run_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return perf.approx_run_time_quantiles(Tables(spark, source_dir).runs)


# ----------------------------------------------------------------- attribution

def _activity(t: Tables) -> DataFrame:
    return act.tool_activity(t.tracker_events, t.compare_events, t.scopes, t.scope_inputs, t.migrations)


def tool_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return _activity(Tables(spark, source_dir))


def adhoc_scopes(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return act.adhoc_scopes(t.scopes, t.scope_inputs)


def uncovered_migrations(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return act.uncovered_migrations(t.migrations, t.scope_inputs, t.tracker_events, t.compare_events, t.scopes)


def first_migration_period(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return act.first_migration_period(_activity(t), t.tenants)


def _registry(spark: SparkSession, source_dir: str) -> DataFrame | None:
    """The registry of programme (GO) accounts, if ``source_dir`` holds one; without it no account is marked."""
    return Tables(spark, source_dir).programme_registry if sinks.exists(spark, table_path(source_dir, "programme_registry")) else None


def activity_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return act.activity_report(t.tracker_events, t.compare_events, t.scopes, t.scope_inputs, t.migrations,
                               t.tenants, t.accounts, t.deployments, _registry(spark, source_dir))


def activity_per_tool(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return act.activity_report(t.tracker_events, t.compare_events, t.scopes, t.scope_inputs, t.migrations,
                               t.tenants, t.accounts, t.deployments, _registry(spark, source_dir), by_tool=True)


def migration_tool_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return act.migration_tool_usage(t.migrations, t.scope_inputs, t.scopes, t.accounts)


def qualifying_tenants(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return act.qualifying_tenants(t.migrations, t.scopes, t.scope_inputs, t.tenants, t.deployments)


# ---------------------------------------------------------------- penetration

def _penetration_rows(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pen.penetration_rows(t.tracker_events, t.compare_events, t.scopes, t.scope_inputs, t.migrations, t.builds,
                                t.tenants, t.accounts, t.deployments, as_of)


def penetration_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return _penetration_rows(Tables(spark, source_dir))


def penetration_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    return measures.penetration_measures(_penetration_rows(Tables(spark, source_dir)), _registry(spark, source_dir))


def snapshot_table(spark: SparkSession, source_dir: str) -> SliceTable:
    """The stored daily snapshots of one input dataset."""
    return SliceTable(spark, table_location(spark, source_dir, "penetration_snapshots"), "snapshot_date")


def log_use_table(spark: SparkSession, source_dir: str) -> SliceTable:
    """What the snapshots need of each day of logs, one slice a day."""
    return SliceTable(spark, table_location(spark, source_dir, "log_uses"), "log_day")


def _log_uses(t: Tables, keep, by: str | None = None) -> DataFrame:
    """The reduced rows of the part of each log that ``keep`` selects."""
    return history.log_uses(*[keep(log) for log in (t.tracker_events, t.compare_events, t.scopes, t.scope_inputs, t.migrations, t.builds)], by=by)


def stored_log_uses(spark: SparkSession, source_dir: str, first: date, last: date, reread: int = 0) -> DataFrame:
    """The reduced logs of the days from ``first`` to ``last``; only days not reduced before are read from the logs.

    A day's rows are taken to be complete once the day is over. If a log is filled later, ``reread`` tells how many of the
    latest days to reduce again.
    """
    table = log_use_table(spark, source_dir)
    days = [first + timedelta(days=i) for i in range((last - first).days + 1)]
    done = table.slices().keys() - set(days[len(days) - reread:])
    if missing := [d for d in days if d not in done]:
        uses = _log_uses(Tables(spark, source_dir), lambda log: log.where(F.col("wd_event_date").isin([str(d) for d in missing])), by="log_day")
        table.publish(uses, slices=missing)
    return table.read(first=first, last=last)


def store_snapshot(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, computed_at=None, reread: int = 0) -> DataFrame:
    """Compute one day's snapshot and replace that day in the stored table, once it is known to be complete.

    Reruns are idempotent and other days are untouched. An incomplete snapshot raises, and readers never see it. From the
    second day on one day of logs is read; see ``stored_log_uses`` for ``reread``.
    """
    day = as_date(as_of)
    uses = stored_log_uses(spark, source_dir, ReportingWindow.of(day).month(6), day - timedelta(days=1), reread)
    return _store_snapshots(snapshot_table(spark, source_dir), source_dir, [day], uses, computed_at)


def _store_snapshots(table: SliceTable, source_dir: str, days: list[date], uses: DataFrame | None = None, computed_at: datetime | None = None) -> DataFrame:
    """Store the snapshots of ``days`` in one run, from ``uses`` or else from one read of the logs."""
    spark, t = table.spark, Tables(table.spark, source_dir)
    first, last = min(days), max(days)
    if uses is None:
        uses = _log_uses(t, lambda log: scan_window(log, ReportingWindow.of(first).month(6), last))
    wanted = spark.range(1).select(F.explode(F.array(*[F.lit(d) for d in days])).alias("snapshot_date"))
    rows = history.penetration_rows_between(uses, t.tenants, t.accounts, t.deployments, first, last)
    counts = pen.penetration_snapshot(rows, _registry(spark, source_dir), days=wanted)
    snapshots = pen.stored_form(counts, computed_at or datetime.now().replace(microsecond=0))
    return table.publish(snapshots, check=pen.require_complete)


def snapshot_backfill(spark: SparkSession, source_dir: str, first: date | None = None, last: date = DEFAULT_AS_OF,
                      computed_at: datetime | None = None) -> DataFrame:
    """Store the snapshot of every day from ``first`` to ``last`` in one run, and return those days as stored.

    ``first`` defaults to the start of the sixth month before ``last``, as far back as the reports look. The logs are
    read once for the whole range. Days stored before are replaced, others stay.
    """
    first = first or ReportingWindow.of(last).month(6)
    table = snapshot_table(spark, source_dir)
    _store_snapshots(table, source_dir, [first + timedelta(days=i) for i in range((last - first).days + 1)], computed_at=computed_at)
    return table.read(first=first, last=last)


def snapshot_coverage(spark: SparkSession, source_dir: str, first: date = date(2024, 12, 1), now: datetime = datetime(2024, 12, 21, 5, 30)) -> DataFrame:
    """Store the snapshots still missing from ``first`` up to the business day at ``now`` (UTC), then report which days each segment has."""
    last = spark.range(1).select(business_date(F.lit(now.isoformat(" ")))).first()[0]
    table = snapshot_table(spark, source_dir)
    if missing := sorted({first + timedelta(days=i) for i in range((last - first).days + 1)} - table.slices().keys()):
        _store_snapshots(table, source_dir, missing)
    return pen.snapshot_coverage(table.read(first=first, last=last), first, last)


def penetration_snapshot_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily six-segment snapshot as of the default day, stored idempotently and validated."""
    return store_snapshot(spark, source_dir)


# ----------------------------------------------------------------------- fact

def _attributed(t: Tables) -> DataFrame:
    return fct.attributed_events(t.tracker_events, t.compare_events, t.scopes, t.scope_inputs, t.migrations,
                                 t.builds, t.tenants)


def attributed_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return _attributed(Tables(spark, source_dir))


def unified_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The unified fact over attributed events checkpointed once in the shared folder.

    The fact reads the events twice (its account universe and the event rows),
    so they are materialised rather than recomputed from the logs.
    """
    t = Tables(spark, source_dir)
    sinks.ensure_checkpoint_dir(spark)
    events = _attributed(t).checkpoint(eager=True)
    return fct.unified_fact(events, t.accounts, t.tenants, t.deployments, _registry(spark, source_dir))


def usage_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trend of the events that belong to an account, against the customers active at the reporting cut."""
    t = Tables(spark, source_dir)
    events = _attributed(t).where(F.col("customer_sf_account_id").isNotNull())
    return fct.usage_trend(events, dep.active_customers(t.accounts, t.tenants, t.deployments, ReportingWindow.of(DEFAULT_AS_OF).cut))


# --------------------------------------------------------- usage and requests

def load_request_share(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return lrq.load_request_share(t.load_requests, cat.type_catalog(t.type_payloads),
                                  cat.component_catalog(t.type_payloads))


def load_request_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return lrq.load_request_usage(t.load_requests, t.tenants, t.accounts, t.deployments,
                                  cat.type_catalog(t.type_payloads), cat.component_catalog(t.type_payloads),
                                  _registry(spark, source_dir))


def recipe_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return usg.recipe_usage(t.deployments, t.accounts, t.tenants, t.builds, _registry(spark, source_dir))


def partner_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return usg.partner_usage(t.tracker_events, t.compare_events, t.scopes, t.scope_inputs, t.migrations,
                             t.deployments, t.accounts, t.tenants, _registry(spark, source_dir))


# ------------------------------------------------------ performance refresh

def _performance(spark: SparkSession, source_dir: str) -> SliceTable:
    return SliceTable(spark, table_location(spark, source_dir, "performance"), "month")


def _stored_months(table: SliceTable) -> DataFrame:
    """The months of a stored table that have rows, from its ledger."""
    return table.spark.createDataFrame([(month,) for month, n in table.slices().items() if n], "month date")


def performance_incremental_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first month the next refresh rereads, and how many run rows that is."""
    runs = Tables(spark, source_dir).runs
    start = perf.incremental_start(_stored_months(_performance(spark, source_dir)))
    months = perf.monthly_runs(runs, perf.retention_floor()).groupBy("month").agg(F.count(F.lit(1)).alias("_n"))
    reread = months.join(start, F.col("month") >= F.col("start_month")).agg(F.sum("_n").alias("runs_to_read"))
    return start.join(reread, how="left").select(
        "latest_stored", "floor", "start_month",
        F.coalesce(F.col("runs_to_read"), F.lit(0)).cast("bigint").alias("runs_to_read"))


def performance_refresh(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Incrementally refresh the stored monthly performance table and keep 24 months.

    Months from the start month on are recomputed (with module, composite flag and per-unit statistics) and replace every
    stored month from there, present in the new rows or not; months before the retention floor are dropped. Other
    months aren't written again. Nothing changes when the reread yields no rows.
    """
    table = _performance(spark, source_dir)
    start = perf.incremental_start(_stored_months(table), as_of).first()["start_month"]
    fresh = perf.refreshed_rows(Tables(spark, source_dir).runs, type_catalog_refresh(spark, source_dir),
                                composite_catalog_refresh(spark, source_dir), start)
    sinks.ensure_checkpoint_dir(spark)
    _replace_months(table, fresh.checkpoint(eager=True), start, perf.retention_floor(as_of))
    return table.read(fresh.schema)


def _replace_months(table: SliceTable, fresh: DataFrame, start: date, floor: date) -> None:
    """Put ``fresh`` in place of all stored months from ``start`` on, unless it is empty, and drop those before ``floor``."""
    stored = table.slices()
    if not fresh.isEmpty():
        table.publish(fresh.where(F.col("month") >= F.lit(floor)), [m for m in stored if m >= start])
    table.drop([m for m in stored if m < floor])


def performance_refresh_check(spark: SparkSession, source_dir: str, stored_on: date = date(2024, 9, 10), as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Does an incremental refresh give the table that a full recomputation gives? One row per month.

    Stores the table as of ``stored_on``, refreshes that copy as of ``as_of``, and compares it with a table computed
    from all runs of the retention period.
    """
    runs = Tables(spark, source_dir).runs
    table = SliceTable(spark, table_location(spark, source_dir, f"performance_refresh_check/{uuid.uuid4().hex}"), "month")
    table.publish(perf.performance_table(runs, perf.retention_floor(stored_on), stored_on))
    floor = perf.retention_floor(as_of)
    start = perf.incremental_start(_stored_months(table), as_of).first()["start_month"]
    fresh = perf.performance_table(runs, start, as_of).checkpoint()
    _replace_months(table, fresh, start, floor)
    return perf.compare_months(table.read(fresh.schema), perf.performance_table(runs, floor, as_of))


# ------------------------------------------------------------------ streaming

def _stream_paths(spark: SparkSession, source_dir: str, name: str) -> tuple[str, str]:
    return table_location(spark, source_dir, name), table_location(spark, source_dir, f"{name}_checkpoint")


def stream_tool_usage_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the streamed daily runs and instances up to date, then return them."""
    out, ckpt = _stream_paths(spark, source_dir, "stream_tool_usage")
    streams.run_tool_usage_counts(spark, table_path(source_dir, "tracker_events"), out, ckpt)
    return streams.tool_usage_counts(spark, out)


def stream_migration_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the streamed, deduplicated migration table up to date, then return it."""
    out, ckpt = _stream_paths(spark, source_dir, "stream_migrations")
    streams.run_migration_dedup(spark, table_path(source_dir, "migrations"), out, ckpt)
    return streams.migration_dedup(spark, out)


def stream_first_seen_tenants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the streamed first-seen tenant table up to date, then return it."""
    out, ckpt = _stream_paths(spark, source_dir, "stream_first_seen")
    streams.run_first_seen_tenants(spark, table_path(source_dir, "tracker_events"), out, ckpt)
    return streams.first_seen_tenants(spark, out)


# ----------------------------------------------- entitlements and programmes

def entitled_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return ent.entitled_customers(t.entitlements, t.deployment_versions, t.accounts)


def customer_deployments(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return ent.customer_deployments(t.deployment_versions, t.accounts)


def blended_penetration(spark: SparkSession, source_dir: str) -> DataFrame:
    return ent.blended_penetration(entitled_customers(spark, source_dir), migration_tool_usage(spark, source_dir))


def programme_registry_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add accounts that either warehouse's opportunities newly name to a stored copy of the registry; returns the copy."""
    t = Tables(spark, source_dir)
    path = table_location(spark, source_dir, "programme_registry")
    if not sinks.exists(spark, path):
        sinks.overwrite_table(t.programme_registry, path)
    primary, secondary = (reg.programme_accounts(t.opportunities.where(F.col("warehouse") == w)) for w in ("primary", "secondary"))
    reg.append_new_ids(primary, secondary, path, REGISTRY_RUN_AT)
    return spark.read.schema(reg.REGISTRY_SCHEMA).parquet(path)


def programme_registry_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return reg.registry_summary(t.programme_registry, t.accounts, t.opportunities)


# --------------------------------------------------- adoption and data quality

def adoption_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return adp.adoption_retention(t.tracker_events, t.compare_events, t.tenants)


def idle_entitled_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return adp.idle_entitled_accounts(t.entitlements, t.accounts, t.tenants, t.tracker_events, t.compare_events)


def scope_migration_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return adp.scope_migration_funnel(t.scopes, t.scope_inputs, t.migrations)


def deployment_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return dep.deployment_status_history(Tables(spark, source_dir).deployment_versions)


def recipe_build_deployments(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return bld.recipe_build_deployments(t.builds, t.accounts, t.deployments, t.programme_registry)


def reference_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    return integrity.reference_integrity(Tables(spark, source_dir))
