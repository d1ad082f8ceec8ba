"""Slice tables: what readers see while slices are written, checked, replaced and dropped."""

from __future__ import annotations

import shutil
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from uptake import entrypoints as ep
from uptake.functions.periods import business_date
from uptake.plans import logs
from uptake.sources.slices import SliceTable
from uptake.sources.tables import Tables

from .oracle import assert_matches

D1, D2, D3 = (date(2024, 3, d) for d in (1, 2, 3))


def rows(spark, data, columns="day date, n int"):
    return spark.createDataFrame(data, columns)


def content(table, **kwargs):
    return sorted(map(tuple, table.read(**kwargs).collect()), key=repr)


def test_slices_are_replaced_one_by_one(spark, scratch_dir):
    table = SliceTable(spark, scratch_dir, "day")
    assert content(table) == [] and table.slices() == {}
    table.publish(rows(spark, [(D1, 1), (D2, 2), (D2, 2)]))
    table.publish(rows(spark, [(D2, 3)]), slices=[D2, D3])
    assert content(table) == [(D1, 1), (D2, 3)] and table.slices() == {D1: 1, D2: 1, D3: 0}
    assert content(table, first=D2) == [(D2, 3)] and content(table, last=D1) == [(D1, 1)]
    table.publish(rows(spark, []), slices=[D1])
    table.drop([D2])
    assert content(table) == [] and table.slices() == {D1: 0, D3: 0}


def test_rows_that_fail_their_check_stay_unseen(spark, scratch_dir):
    table = SliceTable(spark, scratch_dir, "day")
    table.publish(rows(spark, [(D1, 1), (D2, 2)]))

    def check(written):
        if written.where("n > 9").count():
            raise RuntimeError("too large")

    with pytest.raises(RuntimeError, match="too large"):
        table.publish(rows(spark, [(D1, 5), (D2, 10)]), check=check)
    with pytest.raises(Exception):  # a task fails in the middle of a write
        table.publish(rows(spark, [(D1, 5), (D2, 0)]).withColumn("n", F.expr("if(n = 0, raise_error('lost'), n)").cast("int")))
    assert content(table) == [(D1, 1), (D2, 2)]
    table.publish(rows(spark, [(D1, 5)]), check=check)
    assert content(table) == [(D1, 5), (D2, 2)]


def test_older_layouts_are_adapted(spark, scratch_dir):
    table = SliceTable(spark, scratch_dir, "day")
    table.publish(rows(spark, [(D1, 1)]))
    table.publish(rows(spark, [(D2, 2**40, "x")], "day date, n long, note string"))
    wanted = T.StructType.fromDDL("note string, n long, day date")
    assert content(table, wanted=wanted) == [("x", 2**40, D2), (None, 1, D1)]
    with pytest.raises(ValueError, match="n is bigint, not int"):
        table.read(T.StructType.fromDDL("day date, n int"))
    with pytest.raises(ValueError, match="belong to no slice"):
        table.publish(rows(spark, [(None, 1)]))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_log_backfill_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_matches(ep.log_backfill(spark, root), root, "log_backfill")


def test_stopped_backfill_goes_on(spark, sf0001, scratch_dir, monkeypatch):
    source = f"{scratch_dir}/src"
    shutil.copytree(sf0001, source)
    publish, written = SliceTable.publish, []

    def stops_after_five(self, rows, slices=(), check=None):
        if len(written) == 5:
            raise InterruptedError
        written.append((self.path, tuple(slices)))
        return publish(self, rows, slices, check)

    run = lambda: ep.log_backfill(spark, source, grain="half-yearly", slices_at_once=1)
    monkeypatch.setattr(SliceTable, "publish", stops_after_five)
    with pytest.raises(InterruptedError):
        run()
    monkeypatch.setattr(SliceTable, "publish", lambda self, rows, slices=(), check=None: written.append((self.path, tuple(slices))) or publish(self, rows, slices, check))
    first = sorted(run().collect())
    assert len(written) == len(set(written)) == 8 * 4
    assert sorted(run().collect()) == first and len(written) == 32
    stored = SliceTable(spark, ep.table_location(spark, source, "log_backfill/half-yearly-2023-01-01-2025-01-01/scope_inputs"), "slice_start").read()
    assert sorted(stored.drop("slice_start").collect(), key=repr) == sorted(Tables(spark, source).scope_inputs.where("wd_event_date < '2025'").collect(), key=repr)


def test_slice_starts():
    assert logs.slice_starts(date(2023, 1, 1), date(2024, 2, 1), "half-yearly") == [date(2023, 1, 1), date(2023, 7, 1), date(2024, 1, 1)]
    weekly = logs.slice_starts(date(2023, 2, 1), date(2023, 3, 10), "weekly")
    assert weekly == [date(2023, 2, d) for d in (1, 8, 15, 22)] + [date(2023, 3, d) for d in (1, 8)]


def test_business_date_ignores_the_session_zone(spark):
    """Around 22:00 in Los Angeles, in winter, in summer and on both days on which clocks change."""
    cases = {"2024-12-21 05:30:00": "2024-12-19", "2024-12-21 06:00:00": "2024-12-20", "2024-07-01 04:59:59": "2024-06-29", "2024-07-01 05:00:00": "2024-06-30",
             "2024-03-11 04:59:59": "2024-03-09", "2024-03-11 05:00:00": "2024-03-10", "2024-11-04 05:59:59": "2024-11-02", "2024-11-04 06:00:00": "2024-11-03"}
    df = spark.createDataFrame(list(cases.items()), "utc string, day string")
    for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            assert df.where(business_date("utc") != F.col("day").cast("date")).count() == 0
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_coverage_stores_only_missing_days(spark, sf0001, scratch_dir):
    source = f"{scratch_dir}/src"
    shutil.copytree(sf0001, source)
    ep.store_snapshot(spark, source, date(2024, 12, 5), datetime(2001, 1, 1))
    first = sorted(ep.snapshot_coverage(spark, source).collect())
    assert {tuple(r)[1:] for r in first} == {(19, date(2024, 12, 1), date(2024, 12, 19), 0)} and len(first) == 6
    assert sorted(ep.snapshot_coverage(spark, source).collect()) == first
    stamps = ep.snapshot_table(spark, source).read().where("computed_at < '2002-01-01'").select("snapshot_date").distinct().collect()
    assert [r[0] for r in stamps] == [date(2024, 12, 5)]
