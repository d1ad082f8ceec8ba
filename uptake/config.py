"""Business rules as frozen configuration.

Every list that decides which accounts, deployments or events count lives
here, so that a report can be rerun with other rules without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime

# Default as-of day of the reports, and the "now" used to reject future times.
DEFAULT_AS_OF = date(2024, 12, 20)
DEFAULT_NOW = datetime(2025, 1, 8, 0, 0, 0)

USER_TYPES = ("Customer", "Implementer")

PUSH_EVENT = "push_migration"
MATERIALIZED_SCOPE = "Materialized Scope"

CT_INPUT = "Change Tracker Scope"
TC_INPUT = "Tenant Compare Scope"

FOUNDATION_BUILD = "Foundation Tenant Build"
MIGRATION_RECIPE = "Migration Recipe"
COMPLETED = "Completed"

INITIAL = "Initial Deployment"
LAUNCH_EXPRESS = "Launch Express"


@dataclass(frozen=True)
class Rules:
    """Exclusion lists, keywords and targets shared by the reports."""

    # Account segments that never count as customers.
    excluded_segments: tuple[str, ...] = ("Internal", "Demo", "Test")
    # Phases that make a deployment unusable for the customer denominator.
    excluded_phases: tuple[str, ...] = (
        "Cancelled", "On Hold", "Data Conversion Only", "Internal Build", "Advisory",
    )
    # The longer phase list used when flagging deployments as excluded scope.
    excluded_scope_phases: tuple[str, ...] = (
        "Cancelled", "On Hold", "Data Conversion Only", "Internal Build", "Advisory", "Pilot",
    )
    # Product areas that never count.
    excluded_products: tuple[str, ...] = ("Internal Tools", "Training Only")
    # Keywords that mark a priming partner as a programme partner.
    partner_keywords: tuple[str, ...] = ("GO",)
    # The segment left out of implementer numerators in the snapshot.
    implementer_excluded_segment: str = "Public Sector"
    # Phases (beyond the customer list) that do not count as real deployments in the snapshot.
    snapshot_extra_phases: tuple[str, ...] = ("Pilot",)
    # Migration-recipe phases counted by the recipe usage report.
    migration_recipe_phases: tuple[str, ...] = ("Phase 2", "Phase 3")
    # Deployment start lower bound of the partner report.
    partner_deployment_floor: date = date(2023, 1, 1)
    # Share of the denominator that is the adoption target.
    target_share: float = 0.8
    # Months of history kept in the performance table.
    retention_months: int = 24
    # Tenant types that count as real customer environments.
    customer_tenant_types: tuple[str, ...] = ("Production", "Sandbox", "Sandbox-Preview")
    # Relative day-over-day move that the snapshot check flags.
    drift_threshold: float = 0.2
    # Programme-id format: 15 to 18 letters or digits.
    account_id_pattern: str = r"^[A-Za-z0-9]{15,18}$"
    extra: dict = field(default_factory=dict)


DEFAULT_RULES = Rules()

# Market segments of the daily snapshot, in report order.
SNAPSHOT_SEGMENTS = ("All", "Launch/Express", "LE", "ME", "GO Partners", "GO Customers")

# Metrics of the adoption trend: (order, section, name, tool family, numerator kind, target percent).
TREND_METRICS = (
    (1, "Initial", "FR/MR", "fr_mr", "migrated", 75.0),
    (2, "Initial", "CT", "ct", "used", 95.0),
    (3, "Initial", "TC", "tc", "used", 95.0),
    (4, "Phase X", "FR/MR", "fr_mr", "migrated", 20.0),
    (5, "Phase X", "CT", "ct", "used", 95.0),
    (6, "Phase X", "TC", "tc", "used", 95.0),
    (7, "Customer", "CT_TC_AS", "ct_tc_as", "used", 95.0),
)

# Markers that tag catalog descriptors, in the order they are looked for.
DESCRIPTOR_MARKERS = ("+TG-TG", "-TG+TG", "+TG", "-TG")
