"""Row-level penetration measures: hand-worked rows, and sets of accounts counted in Python."""

from __future__ import annotations

import random

from uptake import entrypoints as ep
from uptake.operators.bitmaps import BITS, count_entities, entity_bitmaps, numbered
from uptake.plans import measures
from uptake.sources.tables import Tables
from pyspark.sql import functions as F

COLUMNS = ["src", "sf_account_id", "user_type", "tool_type", "tool_group", "customer_status", "enterprise_size_group", "segment",
           "deployment_type", "deployment_phase", "deployment_product_area", "deployment_partner"]
INIT, SUBS, NONE = "Initial Deployment", "Subsequent Deployment", "No Deployment"
#: Made-up rows. a5 has an active deployment only in a phase that doesn't count, a6 none at all; a7 is in the excluded segment.
ROWS = [
    ("A", "a1", "Implementer", "Change Tracker", "CT_TC_AS", "Migrated", "LE", "Enterprise", INIT, "Launch Express", "HCM", "Go Partner Inc"),
    ("A", "a1", "Implementer", "Change Tracker", "CT_TC_AS", "Migrated", "LE", "Enterprise", INIT, "Launch Express", "HCM", "Go Partner Inc"),
    ("C", "a1", None, None, None, None, "LE", "Enterprise", INIT, "Launch Express", "HCM", "Go Partner Inc"),
    ("A", "a2", "Implementer", "Tenant Compare", "CT_TC_AS", "Created Only", "ME", None, SUBS, "Phase 2", "HCM", None),
    ("A", "a2", "Customer", "Adhoc Scope", "CT_TC_AS", "Migrated", "ME", None, SUBS, "Phase 2", "HCM", None),
    ("B", "a2", None, None, None, None, "ME", None, SUBS, "Phase 2", "HCM", None),
    ("C", "a2", None, None, None, None, "ME", None, SUBS, "Phase 2", "HCM", None),
    ("B", "a3", None, None, None, None, "LE", None, NONE, NONE, NONE, NONE),
    ("A", "a3", "Implementer", "Foundation Recipe", "FR_MR", "Migrated", "LE", None, NONE, NONE, NONE, NONE),
    ("C", "a5", None, None, None, None, "LE", None, INIT, "Pilot", "HCM", None),
    ("A", "a5", "Implementer", "Change Tracker", "CT_TC_AS", "Migrated", "LE", None, INIT, "Pilot", "HCM", None),
    ("A", "a6", "Customer", "Change Tracker", "CT_TC_AS", "Created Only", "LE", None, NONE, NONE, NONE, NONE),
    ("C", "a7", None, None, None, None, "LE", "Public Sector", INIT, None, "HCM", None),
    ("A", "a7", "Implementer", "Migration Recipe", "FR_MR", "Migrated", "LE", "Public Sector", INIT, None, "HCM", None),
    ("A", None, "Implementer", "Adhoc Scope", "CT_TC_AS", "Migrated", "ME", None, INIT, "express", "HCM", None),
]


def with_flags(spark, rows):
    of = {src: {r[1] for r in rows if r[0] == src} for src in "ABC"}
    return spark.createDataFrame([(*r, int(r[1] in of["B"]), int(r[1] in of["C"])) for r in rows],
                                 ", ".join(f"{c} string" for c in COLUMNS) + ", any_active_cust int, any_active_deploy int")


def test_hand_worked_measures(spark):
    found = measures.penetration_measures(with_flags(spark, ROWS), spark.createDataFrame([("A3",), (None,)], "account_id string"))
    got = {(r.market, r.tool_group_scope, r.tool_scope): r for r in found.collect()}
    assert {k[0] for k in got} == {"All", "LE", "ME", "Launch/Express", "GO Partners", "GO"} and len(got) == 48
    counts = lambda *key: [got[key][c] for c in measures.DENOMINATORS + [n for n, _ in measures.NUMERATORS]]
    # customers a2 a3; deployments a1 a2 a7, initial a1 a7, phase x a2; implementers a1 | a1, a2 | none; customers a2 a6 | a2
    assert counts("All", "All", "All") == [2, 3, 2, 1, 1, 1, 1, 0, 2, 1]
    assert counts("All", "CT_TC_AS", "Tenant Compare") == [2, 3, 2, 1, 0, 0, 1, 0, 0, 0]
    assert counts("All", "FR_MR", "All") == [2, 3, 2, 1, 0, 0, 0, 0, 0, 0]
    assert counts("LE", "CT_TC_AS", "Change Tracker") == [1, 2, 2, 0, 1, 1, 0, 0, 1, 0]
    assert counts("GO", "All", "All") == [1, 0, 0, 0, 0, 0, 0, 0, 0, 0]
    row = got["All", "All", "All"]
    assert (row.initial_used_pct, row.customer_used_pct, row.phase_x_migrated_pct, row.deployments_target, row.customers_target) == (50.0, 100.0, 0.0, 2, 2)
    assert got["GO", "All", "All"].initial_used_pct is None


def test_measures_equal_sets_of_accounts(spark, sf001):
    """The 22 counts per tool, all tools and the groups, over the rows of the tables."""
    rows = ep._penetration_rows(Tables(spark, sf001))
    data = [r.asDict() for r in rows.collect() if r.sf_account_id is not None]
    got = {(r.tool_group_scope, r.tool_scope): r for r in measures.penetration_measures(rows).where("market = 'ME'").collect()}
    me = [r for r in data if r["enterprise_size_group"] == "ME"]
    real = [r for r in me if r["deployment_phase"] not in ("Pilot", NONE) and r["deployment_product_area"] != NONE]
    many = lambda rows: len({r["sf_account_id"] for r in rows})
    for (group, tool), row in got.items():
        uses = lambda r: r["src"] == "A" and (group == "All" or (r["tool_group"] == group if tool == "All" else r["tool_type"] == tool))
        assert row.customers == many(r for r in me if r["any_active_cust"])
        for name, kind in (("initial", INIT), ("phase_x", SUBS)):
            staged = [r for r in real if r["deployment_type"] == kind]
            used = [r for r in staged if uses(r) and r["user_type"] == "Implementer" and r["segment"] != "Public Sector"]
            assert row[f"{name}_deployments"] == many(r for r in staged if r["any_active_deploy"])
            assert (row[f"{name}_used"], row[f"{name}_migrated"]) == (many(used), many(r for r in used if r["customer_status"] == "Migrated"))
        by_customer = [r for r in me if uses(r) and r["user_type"] == "Customer"]
        assert (row.customer_used, row.customer_migrated) == (many(by_customer), many(r for r in by_customer if r["customer_status"] == "Migrated"))


def test_bitmaps_count_any_mix_of_filters(spark):
    """More entities than one bitmap holds, NULL entities and repeated rows."""
    rng = random.Random(3)
    rows = [(f"e{rng.randrange(2 * BITS)}", rng.choice("xy"), rng.choice([None, 1, 2])) for _ in range(3 * BITS)] + [(None, "x", 1)]
    df = spark.createDataFrame(rows, "entity string, a string, b int")
    bitmaps = entity_bitmaps(df.join(numbered(df, "entity"), "entity"), ["a", "b"])
    got = {r.a: (r.every, r.second, r.none) for r in count_entities(bitmaps, ["a"], {"every": F.lit(True), "second": F.col("b") == 2, "none": F.lit(False)}).collect()}
    many = lambda a, b: len({r[0] for r in rows if r[0] and r[1] == a and (b is None or r[2] == b)})
    assert got == {a: (many(a, None), many(a, 2), 0) for a in "xy"}
