"""Hand-worked cases for the operators and expressions, on small rows built here (odd rows included)."""

from __future__ import annotations

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from uptake.functions.periods import ReportingWindow, half_month_end
from uptake.functions.text import param_filter, strip_marker
from uptake.operators.aggregates import exact_percentiles, segment_counts
from uptake.operators.joins import mark_membership
from uptake.operators.windows import (fixed_grain_label, global_sequence, linear_trend, nth_qualifying,
                                      period_change, series_position)
from uptake.plans.entitlements import explode_delimited
from uptake.plans.performance import performance_monthly
from uptake.sources.external import lower_case_columns, read_external


def test_half_month_end(spark):
    df = spark.createDataFrame([(date(2024, 2, 15),), (date(2024, 2, 16),), (date(2023, 2, 16),), (None,)], "d date")
    got = [r[0] for r in df.select(half_month_end("d")).collect()]
    assert got == [date(2024, 2, 15), date(2024, 2, 29), date(2023, 2, 28), None]


def test_reporting_window():
    early, late = ReportingWindow.of(date(2024, 8, 15)), ReportingWindow.of(date(2024, 8, 16))
    assert (early.month(6), early.cut) == (date(2024, 2, 1), date(2024, 8, 1))
    assert (late.month(6), late.cut) == (date(2024, 2, 1), date(2024, 8, 16))
    assert ReportingWindow.of(date(2024, 12, 20)).shifted_cut() == date(2024, 6, 16)


def test_strip_marker(spark):
    df = spark.createDataFrame([("Job +TG-TG",), ("+TG",), ("Job ",), ("A -TG B -TG",), ("X +TG -TG+TG",), (None,)],
                               "s string")
    got = [r[0] for r in df.select(strip_marker("s")).collect()]
    assert got == ["Job", "+TG", "Job ", "A  B", "X +TG", None]


def test_mark_membership_is_nullable(spark):
    keys = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    reg = spark.createDataFrame([("A",)], "account_id string")
    got = {r["k"]: r["m"] for r in mark_membership(keys, "k", reg, "account_id", "m").collect()}
    assert got == {"a": True, "b": False, None: None}
    with_null = spark.createDataFrame([("A",), (None,)], "account_id string")
    got = {r["k"]: r["m"] for r in mark_membership(keys, "k", with_null, "account_id", "m").collect()}
    assert got == {"a": True, "b": None, None: None}
    empty = spark.createDataFrame([], "account_id string")
    got = {r["k"]: r["m"] for r in mark_membership(keys, "k", empty, "account_id", "m").collect()}
    assert got == {"a": False, "b": False, None: False}


def test_nth_qualifying(spark):
    df = spark.createDataFrame([("x", 1, True), ("x", 2, False), ("x", 3, True), ("y", 1, False)], "k string, o int, q boolean")
    got = sorted(df.select("k", "o", nth_qualifying(["k"], [F.col("o")], F.col("q")).alias("n")).collect())
    assert [r["n"] for r in got] == [1, None, 2, None]


def test_period_change(spark):
    df = spark.createDataFrame([("t", 1, 10), ("t", 2, 15), ("t", 3, 0), ("t", 4, 5)], "k string, o int, v int")
    got = [r["change"] for r in period_change(df, ["k"], "o", "v").orderBy("o").collect()]
    assert got == [None, 0.5, -1.0, None]


def test_linear_trend(spark):
    df = spark.createDataFrame([("t", i + 1, v) for i, v in enumerate([2, 4, 0, 8, 10])], "k string, o int, v int")
    r = linear_trend(series_position(df, ["k"], "o"), ["k"], "idx", "v").first()
    assert abs(r["slope"] - 2.0) < 1e-9 and abs(r["intercept"] - (-1.2)) < 1e-9


def test_percentiles_interpolate(spark):
    rows = [(None, "T", "c", "P", 1, 1, v, 1, "2024-01-05") for v in (1, 2, 3, 10)]
    runs = spark.createDataFrame(rows, "time timestamp_ntz, implementation_type_name string, client_id string, "
                                       "wd_env_type string, transformation_time bigint, ws_time bigint, "
                                       "total_time bigint, instance_count bigint, wd_event_date string")
    r = performance_monthly(runs).first()
    assert abs(r["p90_total_time"] - 7.9) < 1e-9 and abs(r["p95_total_time"] - 8.95) < 1e-9


def test_explode_delimited(spark):
    eleven = ";".join(f"t{i}" for i in range(11))
    df = spark.createDataFrame([(1, "a; b;;"), (2, ""), (3, None), (4, eleven)], "id int, areas string")
    got = explode_delimited(df, "areas").groupBy("id").agg(F.count("*").alias("n"),
                                                           F.collect_list("product_area").alias("v"))
    got = {r["id"]: (r["n"], r["v"]) for r in got.collect()}
    assert got[1] == (2, ["a", "b"]) and 2 not in got and got[3] == (1, []) and got[4] == (11, [f"t{i}" for i in range(11)])


def test_global_sequence_is_dense_and_ordered(spark):
    rows = [(i % 7, f"c{i % 3}") for i in range(200)] + [(None, "z"), (None, None)]
    df = spark.createDataFrame(rows, "t int, c string")
    order = [F.col("t").asc_nulls_last(), F.col("c").asc_nulls_last()]
    got = global_sequence(df, order, partitions=5).orderBy("seq").collect()
    assert [r["seq"] for r in got] == list(range(1, len(rows) + 1))
    keys = [(r["t"] is None, r["t"] or 0, r["c"] is None, r["c"] or "") for r in got]
    assert keys == sorted(keys)


def test_global_sequence_with_a_hot_group_of_identical_rows(spark):
    # Half of the rows are copies of one row; they must still number densely after the others that sort first.
    rows = [(1, "a")] * 300 + [(0, f"k{i}") for i in range(150)] + [(2, f"k{i}") for i in range(150)]
    df = spark.createDataFrame(rows, "t int, c string")
    got = global_sequence(df, [F.col("t"), F.col("c")], partitions=6).orderBy("seq").collect()
    assert [r["seq"] for r in got] == list(range(1, len(rows) + 1))
    assert [(r["t"], r["c"]) for r in got] == sorted(rows)
    hot = [r["seq"] for r in got if (r["t"], r["c"]) == (1, "a")]
    assert hot == list(range(151, 451))


def test_exact_percentiles_match_spark_percentile(spark):
    rng = random.Random(7)
    rows = [("four", 1, 5), ("four", 2, None), ("four", 3, 5), ("four", 10, None),
            ("nulls", None, None), ("one", 42, 0), (None, 3, 1), (None, 8, 1)]
    rows += [("hot", rng.choice([1, 2, 2, 3, 1000]), rng.randint(0, 50)) for _ in range(2000)]
    rows += [(f"g{i % 9}", rng.randint(-5, 5), rng.choice([None, rng.randint(0, 3)])) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, a bigint, b bigint")
    outputs = {"a90": ("a", 0.9), "a95": ("a", 0.95), "b90": ("b", 0.9), "b50": ("b", 0.5)}
    got = {r["k"]: r for r in exact_percentiles(df, ["k"], outputs).collect()}
    want = {r["k"]: r for r in df.groupBy("k").agg(
        *[F.percentile(m, p).alias(out) for out, (m, p) in outputs.items()]).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        for out in outputs:
            assert got[k][out] == pytest.approx(w[out]) if w[out] is not None else got[k][out] is None, (k, out)
    assert got["four"]["a90"] == pytest.approx(7.9)


def test_fixed_grain_label(spark):
    rows = [("a", 1, "Initial Deployment"), ("a", 1, "No Deployment"), ("a", 2, "Initial Deployment"),
            ("a", 2, None), ("b", 1, None), (None, 1, "Subsequent Deployment"), (None, 1, "Initial Deployment")]
    df = spark.createDataFrame(rows, "k string, p int, t string")
    got = {(r["k"], r["p"], r["t"]): r["label"] for r in
           fixed_grain_label(df, ["k", "p"], "t", "Initial Deployment", "Subsequent Deployment", "label").collect()}
    assert got[("a", 1, "Initial Deployment")] == "Subsequent Deployment"
    assert got[("a", 2, None)] == "Initial Deployment"
    assert got[("b", 1, None)] == "Initial Deployment"
    assert got[(None, 1, "Initial Deployment")] == "Subsequent Deployment"


def test_param_filter(spark):
    df = spark.createDataFrame([("Customer",), ("Implementer",), (None,)], "u string")
    assert df.where(param_filter("u", "all")).count() == 3
    assert [r[0] for r in df.where(param_filter("u", "Customer")).collect()] == ["Customer"]
    seg = spark.createDataFrame([("All",), ("LE",)], "s string")
    assert [r[0] for r in seg.where(param_filter("s", "All", all_disables=False)).collect()] == ["All"]


def test_lower_case_columns(spark):
    df = spark.createDataFrame([(1, "x")], "ACCOUNT_ID int, Package_Name string")
    assert lower_case_columns(df).columns == ["account_id", "package_name"]


def test_partitioned_external_read_needs_bounds(spark):
    with pytest.raises(ValueError):
        read_external(spark, "jdbc:none://unused", "SELECT 1", partition_column="id", num_partitions=4)


def test_segment_counts_of_spans_cover_each_of_their_days(spark):
    d = lambda n: date(2024, 2, n)
    flags = spark.createDataFrame([(d(27), d(29), 1, 1), (d(28), d(28), 1, 0), (d(29), d(29), 0, 1)], "day date, through date, member int, used int")
    days = spark.createDataFrame([(d(26),), (d(28),), (d(29),)], "day date")
    counts = segment_counts(flags, [("All", "member")], ["member", "used"], groups=days, through="through")
    assert [tuple(r) for r in counts.collect()] == [(d(26), "All", 0, 0), (d(28), "All", 2, 1), (d(29), "All", 1, 1)]
