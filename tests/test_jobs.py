"""Jobs that store tables: fallback, idempotent replacement, incremental refresh, append-only registry."""

from __future__ import annotations

import os
import shutil
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from uptake import entrypoints as ep
from uptake.plans import performance as perf
from uptake.plans import registry as reg
from uptake.sources import sinks
from uptake.sources.tables import Tables


@pytest.fixture()
def source(sf0001, scratch_dir):
    """A private copy of the smallest tables, so the jobs get a store of their own."""
    dst = os.path.join(scratch_dir, "src")
    shutil.copytree(sf0001, dst)
    return dst


def test_catalog_refresh_falls_back_to_stored_copy(spark, source, scratch_dir):
    path = os.path.join(scratch_dir, "type_catalog")
    fresh = sinks.refresh_or_fallback(spark, lambda: ep.cat.type_catalog(Tables(spark, source).type_payloads), path)
    stored_rows = sorted(fresh.collect())

    def broken():
        raise OSError("payload unreadable")  # stands in for a failed fetch

    served = sinks.refresh_or_fallback(spark, broken, path)
    assert sorted(served.collect()) == stored_rows
    with pytest.raises(RuntimeError):
        sinks.refresh_or_fallback(spark, broken, os.path.join(scratch_dir, "never_stored"))


def test_snapshot_day_is_replaced_not_duplicated(spark, source):
    stamp = datetime(2024, 12, 20, 23, 0)
    ep.store_snapshot(spark, source, date(2024, 12, 19), computed_at=stamp)
    ep.store_snapshot(spark, source, date(2024, 12, 20), computed_at=stamp)
    again = ep.store_snapshot(spark, source, date(2024, 12, 20), computed_at=stamp)
    stored = ep.snapshot_table(spark, source).read()
    per_day = {r[0]: r[1] for r in stored.groupBy("snapshot_date").count().collect()}
    assert per_day == {date(2024, 12, 19): 6, date(2024, 12, 20): 6}
    assert again.count() == 6


def test_snapshot_invariants(spark, source):
    day = ep.store_snapshot(spark, source, date(2024, 12, 20), computed_at=datetime(2024, 12, 20, 23, 0))
    rows = {r["market_segment"]: r for r in day.collect()}
    assert set(rows) == {"All", "Launch/Express", "LE", "ME", "GO Partners", "GO Customers"}
    for name, r in rows.items():
        for used, migrated in (("activity_initial_tool_usage", "activity_initial_migrated"),
                               ("activity_customer_all", "activity_customer_all_migrated")):
            assert r[migrated] <= r[used]
        for c in ("active_customer_count", "activity_customer_all", "activity_initial_tool_usage"):
            assert r[c] <= rows["All"][c]


def test_performance_refresh_is_stable_and_keeps_retention(spark, source):
    key = ["implementation_type_name", "month", "tools", "environment", "count"]
    first = sorted(ep.performance_refresh(spark, source).select(*key).collect(), key=repr)
    months = {r["month"] for r in first}
    assert months and min(months) >= perf.retention_floor()
    second = sorted(ep.performance_refresh(spark, source).select(*key).collect(), key=repr)
    assert first == second
    start = ep.performance_incremental_scan(spark, source).first()
    latest = max(months)
    assert start["latest_stored"] == latest
    previous = date(latest.year - (latest.month == 1), (latest.month - 2) % 12 + 1, 1)
    assert start["start_month"] == max(previous, perf.retention_floor())


def test_registry_appends_each_id_once(spark, scratch_dir):
    path = os.path.join(scratch_dir, "registry")
    # Made-up account ids for the test.
    primary = spark.createDataFrame([("001ABCDEFGHIJKLMNO",), ("001SHORT",), (None,)], "account_id string")
    secondary = spark.createDataFrame([("001abcdefghijklmno",), ("002ABCDEFGHIJKLMN",)], "account_id string")
    now = datetime(2024, 12, 20, 23, 0)
    assert reg.append_new_ids(primary, secondary, path, now) == 2
    rows = {r["account_id"]: r["source"] for r in spark.read.parquet(path).collect()}
    assert rows == {"001ABCDEFGHIJKLMNO": "both", "002ABCDEFGHIJKLMN": "secondary"}
    assert reg.append_new_ids(primary, secondary, path, now) == 0
    assert spark.read.parquet(path).count() == 2


def test_validated_rows_split_exactly(spark, source):
    checked = ep.tracker_events_validated(spark, source)
    total = Tables(spark, source).tracker_events.count()
    assert checked.count() == total
    valid = spark.read.parquet(os.path.join(ep.table_location(spark, source, "tracker_events_valid")))
    rejected = spark.read.parquet(ep.table_location(spark, source, "tracker_events_quarantine"))
    assert valid.count() + rejected.count() == total
    assert rejected.where(F.col("reason").isNull()).count() == 0
