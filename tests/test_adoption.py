"""Adoption, funnel, history and integrity reports against their SQL statements, and on small made-up rows."""

from __future__ import annotations

from datetime import date

import pytest

from uptake import entrypoints as ep
from uptake.plans import adoption, deployments

from .oracle import assert_matches

REPORTS = [ep.adoption_retention, ep.deployment_status_history, ep.idle_entitled_accounts, ep.recipe_build_deployments,
           ep.reference_integrity, ep.scope_migration_funnel]


@pytest.mark.parametrize("report", REPORTS, ids=lambda r: r.__name__)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, report, which):
    root = request.getfixturevalue(which)
    assert_matches(report(spark, root), root, report.__name__)


def test_retention_counts_quiet_months(spark):
    """Made-up uses: one account comes in January and March, another in January only."""
    log = "tenant string, user_type string, wd_event_date string"
    uses = spark.createDataFrame([("A ", "Customer", "2024-01-05"), ("a", "Customer", "2024-03-31"), ("b", "Implementer", "2024-01-31"),
                                  ("b", "Internal", "2024-02-01"), ("b", "Customer", "2024-04-01")], log)
    tenants = spark.createDataFrame([("a", "1"), ("B", "2"), ("b", None)], "tenant_name string, sf_account_id string")
    rows = adoption.adoption_retention(uses, uses.limit(0), tenants, date(2024, 4, 9)).orderBy("months_since").collect()
    assert [tuple(r) for r in rows] == [(date(2024, 1, 1), 0, 2, 2, 1.0), (date(2024, 1, 1), 1, 2, 0, 0.0), (date(2024, 1, 1), 2, 2, 1, 0.5)]


def test_status_history_notices_gaps_and_changes(spark):
    """Made-up versions: active in January, gone in February, back in March, complete in April."""
    schema = "version_id string, deployment_id string, customer_id string, deployment_type string, overall_status string, effective_start_date date, effective_end_date date"
    versions = spark.createDataFrame([
        ("1", "d", "c", None, "Active", date(2022, 12, 5), date(2023, 2, 28)), ("2", "d", "c", None, "Active", date(2023, 3, 1), None),
        ("3", "d", None, None, "Complete", date(2023, 4, 30), None)], schema)
    rows = deployments.deployment_status_history(versions, date(2023, 1, 1), date(2023, 4, 1)).orderBy("month_end").collect()
    assert [tuple(r) for r in rows] == [(date(2023, 1, 31), "Active", None, 1, 1, 0), (date(2023, 3, 31), "Active", None, 1, 1, 1),
                                        (date(2023, 4, 30), "Complete", None, 1, 0, 1)]
