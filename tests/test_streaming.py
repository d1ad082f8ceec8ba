"""Streaming jobs: a stop and restart over two arrivals equals the batch result over everything."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from uptake.sources.tables import Tables
from uptake.streaming import jobs

from .oracle import normalise


def _split(spark, root, table, scratch):
    """Write the table as two arrival files: rows before and after a cut day."""
    df = Tables(spark, root)[table]
    src = os.path.join(scratch, "in")
    early = df.where(F.col("wd_event_date") < "2024-01-01")
    late = df.where((F.col("wd_event_date") >= "2024-01-01") | F.col("wd_event_date").isNull())
    early.coalesce(1).write.parquet(os.path.join(scratch, "early"))
    late.coalesce(1).write.parquet(os.path.join(scratch, "late"))
    os.makedirs(src)
    return src, [os.path.join(scratch, p) for p in ("early", "late")]


def _arrive(folder, src, n):
    part = [f for f in os.listdir(folder) if f.endswith(".parquet")][0]
    os.link(os.path.join(folder, part), os.path.join(src, f"part-{n}.parquet"))


def _rows(df):
    return normalise([tuple(r) for r in df.collect()], df.columns, 6)


def test_tool_usage_counts_survive_restart(spark, sf001, scratch_dir):
    src, folders = _split(spark, sf001, "tracker_events", scratch_dir)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    _arrive(folders[0], src, 0)
    jobs.run_tool_usage_counts(spark, src, out, ckpt)
    _arrive(folders[1], src, 1)
    jobs.run_tool_usage_counts(spark, src, out, ckpt)
    jobs.run_tool_usage_counts(spark, src, out, ckpt)  # nothing new: must not double count
    got = jobs.tool_usage_counts(spark, out)
    whole = Tables(spark, sf001).tracker_events.groupBy("wd_event_date", "user_type").agg(
        F.count(F.lit(1)).alias("runs"), F.count_distinct("change_tracker_wid").alias("instances"))
    assert _rows(got) == _rows(whole.select(*got.columns))


def test_migration_dedup_writes_each_event_once(spark, sf001, scratch_dir):
    src, folders = _split(spark, sf001, "migrations", scratch_dir)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    _arrive(folders[0], src, 0)
    jobs.run_migration_dedup(spark, src, out, ckpt)
    _arrive(folders[1], src, 1)
    jobs.run_migration_dedup(spark, src, out, ckpt)
    got = jobs.migration_dedup(spark, out)
    ids = Tables(spark, sf001).migrations.select("event_id").distinct().count()
    assert got.count() == ids
    assert got.select("event_id").distinct().count() == ids


def test_first_seen_tenants_append_each_key_once(spark, sf001, scratch_dir):
    src, folders = _split(spark, sf001, "tracker_events", scratch_dir)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    _arrive(folders[0], src, 0)
    jobs.run_first_seen_tenants(spark, src, out, ckpt)
    _arrive(folders[1], src, 1)
    jobs.run_first_seen_tenants(spark, src, out, ckpt)
    got = jobs.first_seen_tenants(spark, out)
    key = F.lower(F.trim("tenant"))
    whole = Tables(spark, sf001).tracker_events.where(key.isNotNull() & (key != "")) \
        .groupBy(key.alias("tenant_key")).agg(F.min("time").alias("first_seen"))
    assert got.count() == got.select("tenant_key").distinct().count()
    assert _rows(got) == _rows(whole)
