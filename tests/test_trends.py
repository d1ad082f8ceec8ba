"""Usage trend and recipe usage against brute-force computations over small rows built here."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import pytest

from uptake import entrypoints as ep
from uptake.plans import fact as fct

FACT_SCHEMA = ("tool_category string, biweekly_period date, migration_biweekly_period date, "
               "tool_instance_id string, customer_sf_account_id string, migration_id string, "
               "created_by string, migrated_by string, is_active_customer boolean")
D1, D2, D3, D4 = date(2024, 7, 15), date(2024, 7, 31), date(2024, 8, 15), date(2024, 8, 31)

# Made-up fact rows for the test: repeated rows, NULL ids and periods, ad hoc scopes shown
# with the change tracker, a denominator row without a tool, a migration dated later than its use.
FACT_ROWS = [
    ("Change Tracker", D1, D2, "i1", "a1", "m1", "Customer", "Customer", True),
    ("Change Tracker", D1, D2, "i1", "a1", "m1", "Customer", "Customer", False),
    ("Adhoc Scope", D1, None, "s1", "a2", None, "Implementer", None, True),
    ("Change Tracker", D2, D2, "i2", "a2", "m2", "Implementer", "Customer", False),
    ("Change Tracker", D3, None, None, "a3", None, "Customer", None, True),
    ("Tenant Compare", D1, D4, "t1", "a1", "m3", "Customer", "Implementer", False),
    ("Tenant Compare", D3, None, "t2", None, None, "Implementer", None, True),
    ("Tenant Compare", None, D3, "t3", "a4", "m4", None, "Customer", False),
    ("Foundation Recipe", D2, D2, "f1", "a5", "m5", "Implementer", "Implementer", True),
    ("Foundation Recipe", D4, D4, "f2", "a5", "m6", "Implementer", "Implementer", False),
    ("Foundation Recipe", D4, D4, "f3", "a6", None, "Customer", None, True),
    (None, D4, None, None, "a7", None, None, None, False),
]


def brute_usage_trend(rows, user_type):
    keep_all = user_type.upper() == "ALL"
    use = defaultdict(lambda: {"inst": set(), "acct": set(), "mig": set()})
    for tool_cat, period, mig_period, inst, acct, mig, created, migrated, _ in rows:
        if tool_cat is None:
            continue
        tool = "Change Tracker" if tool_cat == "Adhoc Scope" else tool_cat
        if period is not None and (keep_all or created == user_type):
            cell = use[(tool, period)]
            if inst is not None:
                cell["inst"].add(inst)
            if acct is not None:
                cell["acct"].add(acct)
        if mig_period is not None and (keep_all or migrated == user_type) and mig is not None:
            use[(tool, mig_period)]["mig"].add(mig)
    active = len({r[4] for r in rows if r[8]} - {None})
    observed = [k for k, c in use.items() if any(c.values())]
    periods = sorted({p for _, p in observed})
    tools = {t for t, _ in observed}
    out = {}
    for tool in tools:
        series = []
        for p in periods:
            c = use.get((tool, p))
            usage, adoption = (len(c["inst"]), len(c["acct"])) if c else (0, 0)
            migrations = len(c["mig"]) if c else 0
            series.append({"tool": tool, "period": p, "usage_volume": usage, "adoption_volume": adoption,
                           "migration_volume": migrations,
                           "adoption_rate": adoption / active})
        n = len(series)
        for i, row in enumerate(series):
            row["idx"], row["is_last"] = i + 1, i + 1 == n
        for measure, prefix in (("usage_volume", "usage"), ("adoption_volume", "adoption")):
            xs = [r["idx"] for r in series]
            ys = [r[measure] for r in series]
            mx, my = sum(xs) / n, sum(ys) / n
            sxx = sum((x - mx) ** 2 for x in xs)
            slope = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sxx if sxx else None
            intercept = my - slope * mx if slope is not None else None
            fitted = [intercept + slope * x if slope is not None else None for x in xs]
            mean_fit = abs(sum(fitted) / n) if slope is not None else None
            for i, row in enumerate(series):
                row[f"{prefix}_slope"], row[f"{prefix}_intercept"] = slope, intercept
                row[f"{prefix}_fitted"] = fitted[i]
                if slope is None or not mean_fit:
                    row[f"{prefix}_variance"] = None
                else:
                    window = range(max(0, i - 3), i + 1)
                    resid = sum(ys[j] - fitted[j] for j in window) / len(window)
                    row[f"{prefix}_variance"] = resid / mean_fit
            out.update({(tool, r["period"]): r for r in series})
    return out


@pytest.mark.parametrize("user_type", ["All", "all", "Customer", "Implementer"])
def test_usage_trend_matches_brute_force(spark, user_type):
    fact = spark.createDataFrame(FACT_ROWS, FACT_SCHEMA)
    customers = fact.where("is_active_customer").select(fact["customer_sf_account_id"].alias("sf_account_id"))
    got = {(r["tool"], r["period"]): r.asDict() for r in fct.usage_trend(fact, customers, user_type).collect()}
    want = brute_usage_trend(FACT_ROWS, user_type)
    assert set(got) == set(want)
    for key, w in want.items():
        for col, v in w.items():
            assert got[key][col] == (pytest.approx(v) if isinstance(v, float) else v), (key, col)


def test_recipe_usage_share_and_stage_label(spark, sf001):
    rows = [r.asDict() for r in ep.recipe_usage(spark, sf001).collect()]
    assert rows
    accounts, used = defaultdict(set), defaultdict(set)
    types = defaultdict(set)
    for r in rows:
        accounts[(r["recipe"], r["completion_month"])].add(r["sf_account_id"])
        if r["used_recipe"]:
            used[(r["recipe"], r["completion_month"])].add(r["sf_account_id"])
        types[(r["sf_account_id"], r["completion_month"])].add(r["deployment_type"])
    for r in rows:
        key = (r["recipe"], r["completion_month"])
        assert r["usage_share_pct"] == pytest.approx(round(100.0 * len(used[key]) / len(accounts[key]), 2))
        kinds = types[(r["sf_account_id"], r["completion_month"])]
        later = any(t is not None and t != "Initial Deployment" for t in kinds)
        assert r["account_deployment_label"] == ("Subsequent Deployment" if later else "Initial Deployment")
