"""Row-level penetration measures: distinct accounts per market and tool, from the penetration rows.

Rows are reduced to bitmaps of accounts per combination of the few attributes that the measures test, and every
measure is counted from those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_RULES, INITIAL, Rules
from ..functions.text import contains_any
from ..operators.aggregates import safe_ratio
from ..operators.bitmaps import count_entities, entity_bitmaps, numbered
from ..operators.joins import mark_membership
from ..sources.sinks import ensure_checkpoint_dir
from .penetration import SUBSEQUENT, real_deployment

# (tool group, tool) of the reported rows; "All" means any.
SCOPES = [("All", "All"), ("CT_TC_AS", "All"), ("FR_MR", "All"),
          ("CT_TC_AS", "Change Tracker"), ("CT_TC_AS", "Tenant Compare"), ("CT_TC_AS", "Adhoc Scope"),
          ("FR_MR", "Foundation Recipe"), ("FR_MR", "Migration Recipe")]
DENOMINATORS = ["customers", "deployments", "initial_deployments", "phase_x_deployments"]
# Numerator and the denominator that it is a share of.
NUMERATORS = [(f"{who}_{what}", whole) for who, whole in (("initial", "initial_deployments"), ("phase_x", "phase_x_deployments"), ("customer", "customers"))
              for what in ("used", "migrated")]


def markets(rules: Rules) -> dict[str, Column]:
    """Whether a row belongs to each market; ``_go`` marks accounts of the programme registry."""
    phase = F.upper(F.coalesce(F.col("deployment_phase"), F.lit("")))
    return {"All": F.lit(True), "LE": F.col("enterprise_size_group") == F.lit("LE"), "ME": F.col("enterprise_size_group") == F.lit("ME"),
            "Launch/Express": phase.contains("LAUNCH") | phase.contains("EXPRESS"),
            "GO Partners": contains_any("deployment_partner", rules.partner_keywords), "GO": F.col("_go")}


def account_cells(rows: DataFrame, registry: DataFrame | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Account bitmaps per market and combination of the attributes that measures filter by.

    ``stage`` is the deployment type as ``initial``, ``phase_x`` or NULL, ``real`` tells whether the row has a deployment of a
    counted phase and product, and ``counted_segment`` whether its segment counts for implementers.
    """
    if registry is None:
        registry = rows.sparkSession.createDataFrame([], "account_id string")
    marked = mark_membership(rows.where(F.col("sf_account_id").isNotNull()), "sf_account_id", registry, "account_id", "_go")
    member = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in markets(rules).items()]))
    stage = F.when(F.col("deployment_type") == F.lit(INITIAL), F.lit("initial")).when(F.col("deployment_type") == F.lit(SUBSEQUENT), F.lit("phase_x"))
    cells = {
        "activity": F.col("src") == F.lit("A"), "customer": F.col("any_active_cust") == 1, "deployment": F.col("any_active_deploy") == 1,
        "user_type": F.col("user_type"), "tool_group": F.col("tool_group"), "tool_type": F.col("tool_type"),
        "migrated": F.coalesce(F.col("customer_status") == F.lit("Migrated"), F.lit(False)), "stage": stage, "real": real_deployment(rules),
        "counted_segment": F.coalesce(F.col("segment") != F.lit(rules.implementer_excluded_segment), F.lit(True))}
    ensure_checkpoint_dir(rows.sparkSession)
    found = marked.select("sf_account_id", *[c.alias(name) for name, c in cells.items()], F.explode(member).alias("market")).distinct().checkpoint()
    return entity_bitmaps(found.join(numbered(found, "sf_account_id"), "sf_account_id"), ["market", *cells])


def _measures(group: str, tool: str) -> dict[str, Column]:
    """The conditions on cells behind every measure of a tool scope."""
    c = F.col
    used = c("activity") if group == "All" else c("activity") & (c("tool_group") == F.lit(group) if tool == "All" else c("tool_type") == F.lit(tool))
    implementer = used & c("real") & c("counted_segment") & (c("user_type") == F.lit("Implementer"))
    by_customer = used & (c("user_type") == F.lit("Customer"))
    deployed = c("deployment") & c("real")
    out = {"customers": c("customer"), "deployments": deployed}
    out |= {f"{s}_deployments": deployed & (c("stage") == F.lit(s)) for s in ("initial", "phase_x")}
    for name, test in (("initial", implementer & (c("stage") == F.lit("initial"))), ("phase_x", implementer & (c("stage") == F.lit("phase_x"))), ("customer", by_customer)):
        out |= {f"{name}_used": test, f"{name}_migrated": test & c("migrated")}
    return out


def penetration_measures(rows: DataFrame, registry: DataFrame | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct accounts, percentages and targets per market, tool group and tool.

    A row per market that has any account and per tool scope. ``customers`` counts active customers; ``deployments``,
    ``initial_deployments`` and ``phase_x_deployments`` count accounts with an active deployment that have a row with a
    deployment (of that type) in a counted phase and product. ``*_used`` and ``*_migrated`` count accounts that used the tool, or
    migrated with it: implementers by deployment type, under the same filters and without the excluded segment, and
    customers under none. Recipes are only ever counted as migrated. Denominators don't depend on the tool.

    Markets are tested per row, unlike in the daily snapshot. Rows without an account aren't counted.
    """
    columns = [*DENOMINATORS, *[n for n, _ in NUMERATORS]]
    each = {f"{i}_{name}": F.coalesce(test, F.lit(False)) for i, scope in enumerate(SCOPES) for name, test in _measures(*scope).items()}
    wide = count_entities(account_cells(rows, registry, rules), ["market"], each)
    out = wide.select("market", F.inline(F.array(*[
        F.struct(F.lit(group).alias("tool_group_scope"), F.lit(tool).alias("tool_scope"), *[F.col(f"{i}_{c}").alias(c) for c in columns])
        for i, (group, tool) in enumerate(SCOPES)])))
    shares = {f"{n}_pct": safe_ratio(n, whole, 100.0, 2) for n, whole in NUMERATORS}
    targets = {f"{d}_target": F.round(F.lit(rules.target_share) * F.col(d)).cast("bigint") for d in DENOMINATORS}
    return out.withColumns(shares | targets)
