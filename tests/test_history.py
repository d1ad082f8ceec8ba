"""Snapshots of many days in one run, and the incremental performance refresh against a full one."""

from __future__ import annotations

import shutil
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from uptake import entrypoints as ep
from uptake.plans import penetration as pen
from uptake.plans import snapshot_history as history
from uptake.sources import sinks
from uptake.sources.schemas import SCHEMAS
from uptake.sources.tables import Tables

from .oracle import assert_matches


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_backfilled_days_equal_the_daily_job(spark, request, which, scratch_dir):
    source, stamp = f"{scratch_dir}/src", datetime(2024, 12, 20, 23)
    shutil.copytree(request.getfixturevalue(which), source)
    stored = ep.snapshot_backfill(spark, source, date(2024, 9, 28), date(2024, 12, 20), stamp)
    assert stored.count() == 84 * 6
    for day in (date(2024, 9, 30), date(2024, 10, 1), date(2024, 11, 16), date(2024, 12, 20)):
        alone = pen.snapshot_day(ep._penetration_rows(Tables(spark, source), day), day, stamp, ep._registry(spark, source))
        of_range = stored.where(F.col("snapshot_date") == F.lit(day)).select(*alone.columns)
        assert sorted(of_range.collect()) == sorted(alone.collect())


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_each_new_day_reads_one_day_of_logs(spark, request, which, scratch_dir):
    """Days in a row over the end of a month, against the job that reads six months of logs for a day."""
    source, stamp = f"{scratch_dir}/src", datetime(2024, 12, 20, 23)
    shutil.copytree(request.getfixturevalue(which), source)
    folders = lambda: {day: entry.folder for day, entry in ep.log_use_table(spark, source).entries().items()}
    ep.stored_log_uses(spark, source, date(2024, 4, 1), date(2024, 10, 30))
    for day in (date(2024, 11, 1), date(2024, 11, 2)):
        if day.day == 1:
            ep.stored_log_uses(spark, source, date(2024, 10, 31), date(2024, 10, 31))
        before = folders()
        rolled = ep.store_snapshot(spark, source, day, stamp)
        assert folders().keys() - before.keys() == ({date(2024, 11, 1)} if day.day == 2 else set()) and before.items() <= folders().items()
        alone = pen.snapshot_day(ep._penetration_rows(Tables(spark, source), day), day, stamp, ep._registry(spark, source))
        assert sorted(rolled.select(*alone.columns).collect()) == sorted(alone.collect())
    before = folders()
    ep.stored_log_uses(spark, source, date(2024, 10, 1), date(2024, 11, 1), reread=2)
    assert {day for day, folder in folders().items() if folder != before[day]} == {date(2024, 10, 31), date(2024, 11, 1)}


USES = "kind string, user_type string, owner string, instance string, scope string, month date, since date"


def _history_of_one_account(spark):
    """The rows of 84 days for an account that starts to use a tool on one of them."""
    tables = {
        "tenants": [("t1", "a1", "b1", "One", "one", "Production", "Active", datetime(2020, 1, 1), None)],
        "accounts": [("a1", "b1", "One", "ME", "Mid Market", None, None, None, date(2021, 1, 1))],
        "deployments": [("d1", "a1", "Subsequent Deployment", "Phase 2", "Active", "Payroll", None, date(2024, 8, 5), None)],
    }
    tables = {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in tables.items()}
    uses = spark.createDataFrame([("CT", "Customer", "one", "i1", None, date(2024, 12, 1), date(2024, 12, 10))], USES)
    return history.penetration_rows_between(uses, **tables, first=date(2024, 9, 28), last=date(2024, 12, 20))


def test_days_without_a_change_share_their_rows(spark):
    found = _history_of_one_account(spark).groupBy("snapshot_date", "through").agg(F.sort_array(F.collect_list("src"))).collect()
    assert sorted(map(tuple, found)) == [(date(2024, 9, 28), date(2024, 12, 9), ["B", "C"]), (date(2024, 12, 10), date(2024, 12, 20), ["A", "B", "C"])]


def test_history_broadcasts_no_table(spark, capsys):
    _history_of_one_account(spark).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_missing_snapshot_is_reported_as_incomplete(spark, sf0001, scratch_dir):
    source = f"{scratch_dir}/src"
    shutil.copytree(sf0001, source)
    stored = ep.snapshot_backfill(spark, source, date(2024, 12, 18), date(2024, 12, 19))
    rows = pen.snapshot_validation(stored, date(2024, 12, 20)).collect()
    assert len(rows) == 6 * len(pen.DRIFT_METRICS)
    assert {(r.complete, r.value, r.flagged) for r in rows} == {(False, None, None)}
    assert all(r.complete for r in pen.snapshot_validation(stored, date(2024, 12, 19)).collect())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_refresh_check_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_matches(ep.performance_refresh_check(spark, root), root, "performance_refresh_check")


def test_failed_store_keeps_the_last_copy(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    for n in (3, 2, 4):
        sinks.replace_table(spark.range(n), path)
        assert sinks.read_newest(spark, path).count() == n
    with pytest.raises(Exception, match="made up"):
        sinks.replace_table(spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("made up"))).otherwise(F.col("id")).cast("long").alias("id")), path)
    assert sinks.read_newest(spark, path).count() == 4
