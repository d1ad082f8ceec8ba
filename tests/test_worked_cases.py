"""Composed reports on small made-up rows with results worked out by hand."""

from __future__ import annotations

import os
from datetime import date, datetime

from pyspark.sql import functions as F

from uptake.operators.windows import global_sequence
from uptake.plans import entitlements, fact, logs, registry
from uptake.plans import penetration as pen
from uptake.sources.schemas import SCHEMAS
from uptake.streaming import jobs

AS_OF = date(2024, 12, 20)


def test_active_customer_with_live_deployment_counts_in_both_denominators(spark):
    none, real = ("No Deployment",) * 4, ("Initial Deployment", "Launch", "People", "Unknown")
    later = ("Subsequent Deployment", "Unknown", "Finance", "Unknown")
    # (section, account, deployment attributes, account is an active customer, account has a deployment)
    rows = [("B", "a1", real, 1, 1), ("C", "a1", real, 1, 1), ("C", "a2", later, 0, 1), ("B", "a3", none, 1, 0), ("A", "a4", none, 0, 0)]
    schema = "src string, sf_account_id string, deployment_type string, deployment_phase string, deployment_product_area string, deployment_partner string, any_active_cust int, any_active_deploy int"
    df = spark.createDataFrame([(s, a, *d, c, n) for s, a, d, c, n in rows], schema)
    for c in ("user_type", "tool_type", "tool_group", "customer_status", "enterprise_size_group", "segment"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    got = {r["market_segment"]: r.asDict() for r in pen.penetration_snapshot(df).collect()}
    counts = [got["All"][c] for c in pen.DENOMINATORS]
    assert counts == [2, 2, 1, 1]
    assert sum(v for k, v in got["All"].items() if k != "market_segment") == sum(counts)


def test_excluded_deployments_take_no_number_and_missing_phases_stay(spark):
    deployments = spark.createDataFrame([
        ("d1", "a1", "Subsequent Deployment", "Pilot", "Active", "People", None, date(2024, 7, 1), None),
        ("d2", "a1", "Subsequent Deployment", None, "Active", "People", "", date(2024, 8, 1), None),
        ("d3", "a2", "Subsequent Deployment", "Pilot", "Active", "People", None, date(2024, 8, 1), None),
        ("d4", "a3", "Initial Deployment", None, "Complete", None, None, date(2024, 2, 1), None)], SCHEMAS["deployments"])
    accounts = spark.createDataFrame([(a, None, a, None, "Enterprise", None, None, None, None) for a in ("a1", "a2", "a3")], SCHEMAS["accounts"])
    events = spark.createDataFrame([], "customer_sf_account_id string")
    base = fact.deployment_base(events, accounts, spark.createDataFrame([], SCHEMAS["tenants"]), deployments, AS_OF)
    got = {(r.sf_account_id, r.sf_deployment_id): (r.nth_active_deployment, r.has_active_deployment, r.deployment_phase) for r in base.collect()}
    assert got == {("a1", "d2"): (1, True, "Unknown"), ("a2", None): (0, False, None), ("a3", "d4"): (1, True, "Unknown")}


def test_sequence_stays_dense_when_columns_are_no_sort_key(spark, scratch_dir):
    rows = spark.range(25_000).select("id", (F.col("id") % 50).alias("time"))
    global_sequence(rows, [F.col("time")]).write.parquet(os.path.join(scratch_dir, "out"))
    out = spark.read.parquet(os.path.join(scratch_dir, "out"))
    r = out.agg(F.count_distinct("seq"), F.min("seq"), F.max("seq"), F.count_distinct("id")).first()
    assert tuple(r) == (25_000, 1, 25_000, 25_000)


def test_first_seen_improves_in_later_batches(spark, scratch_dir):
    src, out, ckpt = (os.path.join(scratch_dir, p) for p in ("in", "out", "ckpt"))
    batches = [[("t1", None), ("t2", datetime(2024, 3, 1)), ("t3", None)], [("T1 ", datetime(2024, 5, 1)), ("t2", datetime(2024, 1, 1))], [("t1", datetime(2024, 6, 1))]]
    for rows in batches:
        spark.createDataFrame([(time, tenant, None, "w", "2024-01-01") for tenant, time in rows], SCHEMAS["tracker_events"]).write.mode("append").parquet(src)
        jobs.run_first_seen_tenants(spark, src, out, ckpt)
    got = {r.tenant_key: r.first_seen for r in jobs.first_seen_tenants(spark, out).collect()}
    assert got == {"t1": datetime(2024, 5, 1), "t2": datetime(2024, 1, 1), "t3": None}


def test_instance_id_with_a_final_line_break_is_rejected(spark):
    rows = spark.createDataFrame([(datetime(2024, 1, 1), "t", None, "a" * 32 + end, "2024-01-01") for end in ("", "\n")], SCHEMAS["tracker_events"])
    assert sorted(str(r.reason) for r in logs.tracker_events_validated(rows).collect()) == ["None", "bad_wid"]


def test_registry_summary_counts_each_row_once(spark):
    day = lambda d: (datetime(2024, 1, d), date(2024, 1, d))
    rows = spark.createDataFrame([("A1", "both", *day(3)), ("a2 ", "both", *day(1)), ("zz", None, *day(2))], registry.REGISTRY_SCHEMA)
    accounts = spark.createDataFrame([("a1", *[None] * 8), ("A2", *[None] * 8)], SCHEMAS["accounts"])
    opportunities = spark.createDataFrame([("o1", " A1", "big go", "primary"), ("o2", "a1", "GO", "secondary"), ("o3", "a2", "other", "primary")], SCHEMAS["opportunities"])
    got = {tuple(r) for r in registry.registry_summary(rows, accounts, opportunities).collect()}
    assert got == {("both", 2, date(2024, 1, 1), date(2024, 1, 3), 2, 1), (None, 1, date(2024, 1, 2), date(2024, 1, 2), 0, 0)}


def test_entitled_customers_keep_every_product_area(spark):
    areas = ";".join(f"area {i}" for i in range(12))
    live = spark.createDataFrame([("e1", "001000000000001AAA", "pre", "Deployed", date(2024, 1, 1)), ("e2", "001000000000001AAA", "pre", "In Progress", date(2024, 1, 1))], SCHEMAS["entitlements"])
    versions = spark.createDataFrame([("v1", "d1", "001000000000001", None, None, "Active", None, areas, date(2024, 1, 1), None, "Y"), ("v2", "d1", "001000000000001", None, None, "Active", None, "old", date(2023, 1, 1), None, "N")], SCHEMAS["deployment_versions"])
    accounts = spark.createDataFrame([("001000000000001AAA", None, "One", *[None] * 6)], SCHEMAS["accounts"])
    got = entitlements.entitled_customers(live, versions, accounts).collect()
    assert sorted(r.product_area for r in got) == sorted(f"area {i}" for i in range(12))
    assert {r.long_account_id for r in got} == {"001000000000001AAA"}
    assert entitlements.customer_deployments(versions, accounts).count() == 12
