"""Catalog flattening and performance rollups against their SQL statements."""

from __future__ import annotations

import pytest

from uptake.plans import catalogs, performance
from uptake.sources.tables import Tables

from .oracle import assert_matches


def _enriched(t):
    monthly = performance.performance_monthly(t.runs)
    return performance.performance_enriched(monthly, catalogs.type_catalog(t.type_payloads),
                                            catalogs.composite_catalog(t.type_payloads))


CASES = {
    "catalog_records": lambda t: catalogs.catalog_records(t.type_payloads),
    "type_catalog_refresh": lambda t: catalogs.type_catalog(t.type_payloads),
    "composite_catalog_refresh": lambda t: catalogs.composite_catalog(t.type_payloads),
    "component_catalog_refresh": lambda t: catalogs.component_catalog(t.type_payloads),
    "performance_monthly": lambda t: performance.performance_monthly(t.runs),
    "performance_enriched": _enriched,
    "run_per_unit_stats": lambda t: performance.run_per_unit_stats(performance.performance_monthly(t.runs)),
}


def test_load_request_share_matches_sql(spark, sf001, odd):
    from uptake.plans import load_requests

    for root in (sf001, odd):
        t = Tables(spark, root)
        df = load_requests.load_request_share(t.load_requests, catalogs.type_catalog(t.type_payloads),
                                              catalogs.component_catalog(t.type_payloads))
        assert_matches(df, root, "load_request_share")
