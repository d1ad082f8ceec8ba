"""Log reports against their SQL statements, on the sf0.01 tables and the odd-rows copy."""

from __future__ import annotations

import pytest

from uptake.plans import logs
from uptake.sources.tables import Tables

from .oracle import assert_matches

LOG_NAMES = ["tracker_events", "compare_events", "scopes", "scope_inputs", "migrations", "builds",
             "load_requests", "runs"]

CASES = {
    "tracker_events_validated": lambda t: logs.tracker_events_validated(t.tracker_events),
    "tool_event_union": lambda t: logs.tool_event_union(t.tracker_events, t.compare_events),
    "tool_event_dedup": lambda t: logs.tool_event_dedup(t.tracker_events),
    "daily_tool_runs": lambda t: logs.daily_tool_runs(t.tracker_events, t.compare_events),
    "late_partition_rows": lambda t: logs.late_partition_rows(
        {n: t[n] for n in ["tracker_events", "compare_events", "scopes", "migrations"]}),
    "log_coverage_summary": lambda t: logs.log_coverage_summary({n: t[n] for n in LOG_NAMES}),
    "migration_backfill_extract": lambda t: logs.migration_backfill_extract(t.migrations),
    "scope_log_extract": lambda t: logs.scope_log_extract(t.scopes, "2022-12-01", "2024-12-20"),
    "scope_selection_mix": lambda t: logs.scope_selection_mix(t.scopes),
    "scope_input_type_mix": lambda t: logs.scope_input_type_mix(t.scope_inputs),
    "push_migration_volume": lambda t: logs.push_migration_volume(t.migrations),
    "cumulative_adopters": lambda t: logs.cumulative_adopters(t.migrations),
    "monthly_adopter_trend": lambda t: logs.monthly_adopter_trend(t.tracker_events, t.compare_events),
    "load_request_sequence": lambda t: logs.load_request_sequence(t.load_requests),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_log_report_matches_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    assert_matches(CASES[name](Tables(spark, root)), root, name)
