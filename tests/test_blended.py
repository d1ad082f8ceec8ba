"""Blended penetration against a brute-force count over small rows built here."""

from __future__ import annotations

import pytest

from uptake.plans.entitlements import blended_penetration

# Made-up rows for the test: repeated entitlements, a NULL long id, accounts entitled without
# tool use and tool users without entitlement, an account using several tools.
ENTITLED = [("a1",), ("a1",), ("a2",), ("a3",), (None,)]
TOOLS = [("a1", "Change Tracker"), ("a1", "Tenant Compare"), ("a4", "Change Tracker"), ("a5", "Adhoc Scope"),
         ("a2", "Adhoc Scope"), ("a6", "Other Input")]


def brute_force(entitled, tools):
    ent = {a for (a,) in entitled if a is not None}
    users = {}
    for a, t in tools:
        users.setdefault(t, set()).add(a)
    any_user = set().union(*users.values()) if users else set()
    n = len(ent | any_user)
    out = {"Any tool": (len(any_user), len(ent), n)}
    for t, accts in users.items():
        out[t] = (len(accts), len(accts & ent), n)
    return {k: (*v, round(100.0 * v[0] / n, 2)) for k, v in out.items()}


def test_blended_penetration_matches_brute_force(spark):
    entitled = spark.createDataFrame(ENTITLED, "long_account_id string")
    tools = spark.createDataFrame(TOOLS, "sf_account_id string, tool_type string")
    got = {r["tool_type"]: (r["tool_accounts"], r["entitled_accounts"], r["accounts"], r["penetration_pct"])
           for r in blended_penetration(entitled, tools).collect()}
    want = brute_force(ENTITLED, TOOLS)
    assert set(got) == set(want)
    for k, w in want.items():
        assert got[k][:3] == w[:3], k
        assert got[k][3] == pytest.approx(w[3]), k
