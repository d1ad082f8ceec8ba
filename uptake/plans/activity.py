"""Tool activity and its attribution to migrations.

A tool run (change tracker, tenant compare) feeds scopes through the bridge
table; pushing a scope is a migration. Ad hoc scopes have no tool input and
count as a tool of their own. Every join here first reduces both sides to
distinct keys (pushed scopes, migrated instances, distinct activity cells), so
a hot tenant or instance never multiplies rows across a join.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import (CT_INPUT, DEFAULT_AS_OF, DEFAULT_RULES, MATERIALIZED_SCOPE, PUSH_EVENT, TC_INPUT,
                      USER_TYPES, Rules)
from ..functions.periods import ReportingWindow, as_date, half_month_end
from ..functions.text import fill_label, tenant_key
from ..operators.joins import mark_membership
from ..sources.tables import scan_window
from .deployments import deployment_cohorts

ACTIVITY_COLUMNS = ["tool", "period", "user_type", "tenant", "instance", "migrated"]


def pushed_scopes(migrations: DataFrame, lo, hi) -> DataFrame:
    """Distinct scope ids pushed by a windowed ``push_migration`` event with an event id."""
    return (scan_window(migrations, lo, hi)
            .where((F.col("event_type") == F.lit(PUSH_EVENT)) & F.col("event_id").isNotNull())
            .select(F.col("source_object_id").alias("scope_external_id")).distinct())


def tool_activity(tracker: DataFrame, compare: DataFrame, scopes: DataFrame, scope_inputs: DataFrame,
                  migrations: DataFrame, as_of=DEFAULT_AS_OF, through_day: bool = False) -> DataFrame:
    """One row per tool, half-month period, user type, tenant and instance, with a migrated flag.

    Window ``[M(6), cut)`` on the day partition, and on event time for the tool
    logs and scopes; with ``through_day`` it ends at the as-of day instead (the
    daily snapshot's window). See ``tool_activity_between``.
    """
    w = ReportingWindow.of(as_of)
    return tool_activity_between(tracker, compare, scopes, scope_inputs, migrations, w.month(6),
                                 w.as_of if through_day else w.cut)


def tool_activity_between(tracker: DataFrame, compare: DataFrame, scopes: DataFrame, scope_inputs: DataFrame,
                          migrations: DataFrame, lo, hi) -> DataFrame:
    """Tool activity cells of ``[lo, hi)`` with a migrated flag.

    Ad hoc scopes are windowed scopes with no windowed bridge row. A
    change-tracker or tenant-compare instance is migrated when it feeds
    (through a windowed bridge row) a pushed scope; an ad hoc scope when it is
    itself pushed. Only customer and implementer use counts.
    """
    users = F.col("user_type").isin(*USER_TYPES)
    bridge = scan_window(scope_inputs, lo, hi)

    def events(df, tool, tenant, instance):
        return (scan_window(df, lo, hi, check_time=True).where(users)
                .select(F.lit(tool).alias("tool"), half_month_end("time").alias("period"), "user_type",
                        F.col(tenant).alias("tenant"), F.col(instance).alias("instance")))

    adhoc = scan_window(scopes, lo, hi, check_time=True) \
        .join(bridge.select("scope_external_id").distinct(), "scope_external_id", "left_anti")
    cells = (events(tracker, "CT", "tenant", "change_tracker_wid")
             .unionByName(events(compare, "TC", "tenant", "tenant_compare_scope_wid"))
             .unionByName(events(adhoc, "AS", "tenant_name", "scope_external_id"))
             .distinct())

    pushed = pushed_scopes(migrations, lo, hi)
    fed = bridge.join(pushed, "scope_external_id", "left_semi") \
                .select(F.lit("input").alias("_kind"), F.col("input_id").alias("_key"))
    self_pushed = pushed.select(F.lit("scope").alias("_kind"), F.col("scope_external_id").alias("_key"))
    migrated = fed.unionByName(self_pushed).where(F.col("_key").isNotNull()).distinct() \
                  .withColumn("migrated", F.lit(True))
    kind = F.when(F.col("tool") == F.lit("AS"), F.lit("scope")).otherwise(F.lit("input"))
    out = cells.withColumn("_cell_kind", kind) \
               .join(migrated, (F.col("_cell_kind") == F.col("_kind")) & (F.col("instance") == F.col("_key")), "left")
    return out.select("tool", "period", "user_type", "tenant", "instance",
                      F.coalesce(F.col("migrated"), F.lit(False)).alias("migrated"))


def adhoc_scopes(scopes: DataFrame, scope_inputs: DataFrame) -> DataFrame:
    """Scopes no tool input feeds (bridge rows with a NULL input do not count), with first time and tenant.

    On ties of the first time the smallest tenant name wins.
    """
    fed = scope_inputs.where(F.col("input_id").isNotNull()).select("scope_external_id").distinct()
    s = scopes.join(fed, "scope_external_id", "left_anti")
    order = F.struct(F.col("time").isNull(), F.col("time"), F.col("tenant_name").isNull(), F.col("tenant_name"))
    agg = s.groupBy("scope_external_id").agg(F.min("time").alias("first_time"),
                                             F.min_by("tenant_name", order).alias("_tenant"))
    return agg.select("scope_external_id", "first_time",
                      F.when(F.col("first_time").isNotNull(), F.col("_tenant")).alias("tenant_name"))


def uncovered_migrations(migrations: DataFrame, scope_inputs: DataFrame, tracker: DataFrame, compare: DataFrame,
                         scopes: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Windowed materialized-scope pushes that no windowed tool event or ad hoc scope covers.

    The tool is inferred from the scope's bridge rows: CT, else TC, else AS.
    """
    w = ReportingWindow.of(as_of)
    lo, hi = w.month(6), w.cut
    pushes = scan_window(migrations, lo, hi, check_time=True).where(
        (F.col("event_type") == F.lit(PUSH_EVENT)) & (F.col("source_object_type") == F.lit(MATERIALIZED_SCOPE)))
    wids = (scan_window(tracker, lo, hi, check_time=True).select(F.col("change_tracker_wid").alias("input_id"))
            .unionByName(scan_window(compare, lo, hi, check_time=True)
                         .select(F.col("tenant_compare_scope_wid").alias("input_id")))
            .distinct())
    fed_by_event = scope_inputs.where(F.col("input_id").isNotNull()).join(wids, "input_id", "left_semi") \
                               .select("scope_external_id")
    windowed_bridge = scan_window(scope_inputs, lo, hi).select("scope_external_id").distinct()
    adhoc = scan_window(scopes, lo, hi, check_time=True).select("scope_external_id") \
        .join(windowed_bridge, "scope_external_id", "left_anti")
    covered = fed_by_event.unionByName(adhoc).distinct()
    open_pushes = pushes.join(covered, pushes["source_object_id"] == covered["scope_external_id"], "left_anti")
    kinds = scope_inputs.groupBy("scope_external_id").agg(
        F.bool_or(F.col("input_type") == F.lit(CT_INPUT)).alias("_ct"),
        F.bool_or(F.col("input_type") == F.lit(TC_INPUT)).alias("_tc"))
    tool = F.when(F.coalesce(F.col("_ct"), F.lit(False)), F.lit("CT")) \
            .when(F.coalesce(F.col("_tc"), F.lit(False)), F.lit("TC")).otherwise(F.lit("AS"))
    out = open_pushes.join(kinds, open_pushes["source_object_id"] == kinds["scope_external_id"], "left")
    return out.select("event_id", "migration_id", "cc_tenant", tool.alias("tool")).distinct()


def tenant_billing(tenants: DataFrame) -> DataFrame:
    """Distinct (lower-cased tenant name, billing id) pairs of tenants with a billing id, plus the account."""
    return (tenants.where(F.col("billing_id").isNotNull())
                   .select(F.lower("tenant_name").alias("_tkey"), "billing_id",
                           F.col("sf_account_id"), F.col("tenant_type"))
                   .distinct())


def first_migration_period(activity: DataFrame, tenants: DataFrame, by_tool: bool = False) -> DataFrame:
    """First active and first migrated half-month per billing id and user type (and tool), with status.

    Activity is first reduced per lower-cased tenant (two minima, which are
    decomposable), then mapped to billing ids and reduced again.
    """
    extra = ["tool"] if by_tool else []
    per_tenant = activity.groupBy(F.lower("tenant").alias("_tkey"), "user_type", *extra).agg(
        F.min("period").alias("first_period"),
        F.min(F.when(F.col("migrated"), F.col("period"))).alias("first_migrated_period"))
    names = tenants.where(F.col("billing_id").isNotNull()) \
                   .select(F.lower("tenant_name").alias("_tkey"), "billing_id").distinct()
    per_billing = per_tenant.join(names, "_tkey").groupBy("billing_id", "user_type", *extra).agg(
        F.min("first_period").alias("first_period"), F.min("first_migrated_period").alias("first_migrated_period"))
    status = F.when(F.col("first_migrated_period").isNotNull(), F.lit("Migrated")).otherwise(F.lit("Created Only"))
    return per_billing.select("billing_id", "user_type", *extra, "first_period", "first_migrated_period",
                              status.alias("status"),
                              F.coalesce("first_migrated_period", "first_period").alias("report_period"))


def customer_activity(activity: DataFrame, tenants: DataFrame, by_tool: bool = False) -> DataFrame:
    """The periods and status of :func:`first_migration_period`, with each account and tenant type behind them.

    The activity is read once: a customer's first periods are minima over the rows of its tenants.
    """
    extra = ["tool"] if by_tool else []
    per_tenant = activity.groupBy(F.lower("tenant").alias("_tkey"), "user_type", *extra).agg(
        F.min("period").alias("_first"), F.min(F.when(F.col("migrated"), F.col("period"))).alias("_migrated"))
    customer = Window.partitionBy("billing_id", "user_type", *extra)
    found = per_tenant.join(tenant_billing(tenants), "_tkey").select(
        "billing_id", "user_type", *extra, "sf_account_id", F.col("tenant_type").alias("tenant_env_type"),
        F.min("_first").over(customer).alias("first_created_period"), F.min("_migrated").over(customer).alias("first_migrated_period"))
    status = F.when(F.col("first_migrated_period").isNotNull(), F.lit("Migrated")).otherwise(F.lit("Created Only"))
    return found.distinct().withColumns({"customer_status": status, "biweekly_period": F.coalesce("first_migrated_period", "first_created_period")})


def latest_cohort_combos(deployments: DataFrame, as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Latest start per account and deployment attribute combination, over the cohort-windowed deployments."""
    cohorts = deployment_cohorts(deployments, as_of, rules, keep_missing_phase=True)
    return cohorts.groupBy("customer_sf_account_id", "product_area", "priming_partner_name", "type", "phase") \
                  .agg(F.max("deployment_start_date").alias("latest_deployment_start"))


def activity_report(tracker: DataFrame, compare: DataFrame, scopes: DataFrame, scope_inputs: DataFrame,
                    migrations: DataFrame, tenants: DataFrame, accounts: DataFrame, deployments: DataFrame,
                    registry: DataFrame | None = None, as_of=DEFAULT_AS_OF, by_tool: bool = False,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each billing id and user type (and tool) at one half-month period, Migrated or Created Only.

    The period is the first migrated half-month if the customer ever migrated in
    the window, else the first active one. The row is repeated for every distinct
    combination of the customer's account, tenant type and windowed deployment
    attributes; distinct counts over it give customers per period and dimension.
    """
    activity = tool_activity(tracker, compare, scopes, scope_inputs, migrations, as_of)
    extra = ["tool"] if by_tool else []
    used = customer_activity(activity, tenants, by_tool)
    phase_x = deployments.where(F.col("type") != F.lit("Initial Deployment")) \
        .select(F.col("customer_sf_account_id").alias("sf_account_id")).distinct() \
        .withColumn("_phase_x", F.lit(True))
    combos = latest_cohort_combos(deployments, as_of, rules).withColumnRenamed("customer_sf_account_id",
                                                                                "sf_account_id") \
        .withColumn("_deployed", F.lit(True))
    # A missing attribute of a deployment is Unknown; without any deployment it says so.
    deployed = lambda c: F.when(F.col("_deployed"), fill_label(c, "Unknown", blank_is_null=True)) \
        .otherwise(F.lit("No Deployment"))
    acc = accounts.select("sf_account_id", "account_name", "enterprise_size_group", "segment", "industry",
                          "super_industry", "segment_size_l1")
    used = (used.join(acc, "sf_account_id", "left").join(phase_x, "sf_account_id", "left")
                .join(combos, "sf_account_id", "left"))
    out = used.select(
        "biweekly_period", "billing_id", "user_type", *extra, "customer_status", "first_created_period", "first_migrated_period",
        "sf_account_id", fill_label("account_name", "Unknown").alias("account_name"), "tenant_env_type",
        fill_label("enterprise_size_group", "Unknown").alias("enterprise_size_group"),
        F.when(F.col("_phase_x"), F.lit("Phase X Deployment")).otherwise(F.lit("Initial Deployment"))
         .alias("deployment_bucket"),
        fill_label("segment", "Unknown").alias("segment"),
        fill_label("industry", "Unknown").alias("industry"),
        fill_label("super_industry", "Unknown").alias("super_industry"),
        fill_label("segment_size_l1", "Unknown").alias("segment_size_l1"),
        deployed("product_area").alias("deployment_product_area"),
        deployed("priming_partner_name").alias("deployment_partner"),
        deployed("type").alias("deployment_type"),
        deployed("phase").alias("deployment_phase"),
    ).distinct()
    if registry is None:
        registry = accounts.sparkSession.createDataFrame([], "account_id string")
    out = mark_membership(out, "sf_account_id", registry, "account_id", "go_customer")
    return out.select("biweekly_period", "billing_id", "user_type", *extra, "customer_status", "first_created_period", "first_migrated_period",
                      "sf_account_id", "go_customer", "account_name", "tenant_env_type", "enterprise_size_group",
                      "deployment_bucket", "segment", "industry", "super_industry", "segment_size_l1",
                      "deployment_product_area", "deployment_partner", "deployment_type", "deployment_phase")


ADHOC_SELECTIONS = ("Manual Selection Type", "Union Selection Type")


def migration_tool_usage(migrations: DataFrame, scope_inputs: DataFrame, scopes: DataFrame, accounts: DataFrame,
                         as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct (account, tool) behind customer-run materialized-scope pushes in ``[M(12), M(0))``.

    Each bridge input type of the pushed scope names a tool; a scope that is
    missing or was selected by hand (Manual, Union or no selection type) also
    names the ad hoc tool, so a Union scope counts under both.
    """
    w = ReportingWindow.of(as_of)
    lo, hi = w.month(12), w.month(0)
    pushes = (scan_window(migrations, lo, hi)
              .where((F.col("event_type") == F.lit(PUSH_EVENT)) & (F.col("user_type") == F.lit("Customer"))
                     & (F.col("source_object_type") == F.lit(MATERIALIZED_SCOPE))
                     & F.col("cc_billing_id").isNotNull())
              .select("cc_billing_id", F.col("source_object_id").alias("scope_external_id")).distinct())
    input_tool = (F.when(F.col("input_type") == F.lit(CT_INPUT), F.lit("Change Tracker"))
                   .when(F.col("input_type") == F.lit(TC_INPUT), F.lit("Tenant Compare"))
                   .otherwise(F.col("input_type")))
    bridge_tools = scan_window(scope_inputs, lo, hi).where(F.col("input_type").isNotNull()) \
        .select("scope_external_id", input_tool.alias("tool_type")).distinct()
    by_bridge = pushes.join(bridge_tools, "scope_external_id").select("cc_billing_id", "tool_type")
    manual = F.col("scope_selection_type").isNull() | F.col("scope_selection_type").isin(*ADHOC_SELECTIONS)
    scope_kind = scan_window(scopes, lo, hi).groupBy("scope_external_id") \
        .agg(F.bool_or(manual).alias("_manual"))
    by_adhoc = pushes.join(scope_kind, "scope_external_id", "left") \
        .where(F.col("_manual").isNull() | F.col("_manual")) \
        .select("cc_billing_id", F.lit("Adhoc Scope").alias("tool_type"))
    tools = by_bridge.unionByName(by_adhoc).distinct()
    acc = accounts.where(F.col("sf_account_id").isNotNull() & F.col("billing_id").isNotNull()) \
                  .select("sf_account_id", F.col("billing_id").alias("cc_billing_id"))
    return tools.join(acc, "cc_billing_id").select("sf_account_id", "tool_type").distinct()


def qualifying_tenants(migrations: DataFrame, scopes: DataFrame, scope_inputs: DataFrame, tenants: DataFrame,
                       deployments: DataFrame, as_of=DEFAULT_AS_OF, days: int = 180,
                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Tenants whose scopes were migrated from a tool input in the last ``days`` days, with an active deployment."""
    since = as_date(as_of) - timedelta(days=days)
    recent = migrations.where(F.col("time") >= F.lit(since).cast("timestamp_ntz")) \
        .select(F.col("source_object_id").alias("scope_external_id")).distinct()
    fed = scope_inputs.where(F.col("input_type").isNotNull()).select("scope_external_id").distinct()
    named = scopes.where(F.col("tenant_name").isNotNull()).select("scope_external_id", "tenant_name")
    keys = recent.join(fed, "scope_external_id", "left_semi").join(named, "scope_external_id") \
                 .select(tenant_key("tenant_name").alias("_tkey")).distinct()
    live = deployments.where(F.col("overall_status") == F.lit("Active")) \
        .select(F.col("customer_sf_account_id").alias("sf_account_id")).distinct()
    recs = tenants.where(F.col("tenant_type").isin(*rules.customer_tenant_types)) \
        .select(tenant_key("tenant_name").alias("_tkey"), "tenant_name", "sf_account_id")
    return recs.join(keys, "_tkey", "left_semi").join(live, "sf_account_id", "left_semi") \
               .select("tenant_name", "sf_account_id").distinct()
