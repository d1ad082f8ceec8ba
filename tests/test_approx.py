"""Approximate reports against exact computations within their stated tolerances."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from uptake.functions.periods import day_of, month_start
from uptake.plans import logs, performance
from uptake.sources.tables import Tables


def test_approx_monthly_adopters_within_five_percent(spark, sf001):
    t = Tables(spark, sf001)
    approx = logs.approx_monthly_adopters(t.tracker_events, t.compare_events)
    exact = logs._monthly_tenants(t.tracker_events, t.compare_events).groupBy("tool", "month") \
        .agg(F.count_distinct("tkey").alias("exact"))
    joined = approx.join(exact, ["tool", "month"], "full").collect()
    assert joined
    for r in joined:
        assert r["tenants"] is not None and r["exact"] is not None
        assert abs(r["tenants"] - r["exact"]) <= 0.05 * r["exact"]


def test_approx_quantiles_rank_within_one_percent(spark, sf001):
    runs = Tables(spark, sf001).runs
    got = performance.approx_run_time_quantiles(runs)
    base = runs.where(F.col("implementation_type_name").isNotNull()).select(
        "implementation_type_name", month_start(day_of("wd_event_date")).alias("month"), "total_time")
    keys = ["implementation_type_name", "month"]
    w = Window.partitionBy(*keys)
    ranked = base.where(F.col("total_time").isNotNull()).withColumn("n", F.count(F.lit(1)).over(w))
    for q, col in ((0.5, "p50"), (0.9, "p90"), (0.95, "p95")):
        # Ranks of the reported value: the positions of rows below and at it.
        lo_hi = ranked.join(got.select(*keys, col), keys).groupBy(*keys, col, "n").agg(
            F.sum((F.col("total_time") < F.col(col)).cast("int")).alias("below"),
            F.sum((F.col("total_time") <= F.col(col)).cast("int")).alias("upto"))
        for r in lo_hi.collect():
            target, tol = q * r["n"], 0.01 * r["n"] + 1
            assert r["below"] - tol <= target <= r["upto"] + tol
