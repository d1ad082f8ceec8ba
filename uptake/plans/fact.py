"""The fanned-out dashboard fact: account x deployment x event x migration rows plus denominator rows.

Only distinct counts are meaningful on this fact; the fan-out is the result.
Attribution reduces the bridge and the pushes to distinct (instance, migration)
links before meeting the events, and the deployment base is one row per
account and deployment, so the only large join is events x base on the account
key. One account can hold a large share of the events, so its events are spread
over ``SALTS`` tasks and the base, a dimension, is repeated for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import (CT_INPUT, DEFAULT_AS_OF, DEFAULT_RULES, FOUNDATION_BUILD, MATERIALIZED_SCOPE,
                      MIGRATION_RECIPE, PUSH_EVENT, TC_INPUT, USER_TYPES, Rules)
from ..functions.periods import ReportingWindow, day_of, half_month_end
from ..functions.text import fill_label, param_filter
from ..operators.joins import mark_membership
from ..operators.windows import (any_in_partition, linear_trend, nth_qualifying, series_position,
                                 trend_variance)
from ..sources.tables import scan_window
from .builds import build_instance_id
from .deployments import active_customers, deployment_cohorts

EVENT_COLUMNS = ["customer_sf_account_id", "billing_id", "biweekly_period", "interaction_exact_date",
                 "tool_category", "tool_instance_id", "migration_id", "migration_biweekly_period", "migrated_by",
                 "interaction_status", "build_status", "created_by"]


def _windowed_pushes(migrations: DataFrame, lo, hi) -> DataFrame:
    return (scan_window(migrations, lo, hi, check_time=True)
            .where((F.col("event_type") == F.lit(PUSH_EVENT))
                   & (F.col("source_object_type") == F.lit(MATERIALIZED_SCOPE)))
            .select("event_id", "migration_id", "source_object_id", F.col("time").alias("_mtime"),
                    F.col("user_type").alias("migrated_by"), "cc_tenant"))


def attributed_events(tracker: DataFrame, compare: DataFrame, scopes: DataFrame, scope_inputs: DataFrame,
                      migrations: DataFrame, builds: DataFrame, tenants: DataFrame,
                      as_of=DEFAULT_AS_OF) -> DataFrame:
    """Event x migration rows of five tools in ``[M(6), cut)``, plus pushes no windowed event covers.

    A change-tracker or tenant-compare event links through the all-time bridge
    to the scopes it fed; each windowed push of such a scope gives one
    ``Migrated`` row (links deduplicated), otherwise the event gives one
    ``Created`` row. Ad hoc scopes (no windowed bridge row with an input) link
    directly. A push whose scope no windowed event covers gives a row with no
    period or creator, its own tenant and a tool inferred from the bridge.
    Recipe builds give ``Built`` rows bucketed by their day partition.
    """
    w = ReportingWindow.of(as_of)
    lo, hi = w.month(6), w.cut
    pushes = _windowed_pushes(migrations, lo, hi)
    bridge = scope_inputs.where(F.col("input_id").isNotNull()) \
                         .select("input_id", F.col("scope_external_id").alias("source_object_id"), "input_type")
    links = bridge.select("input_id", "source_object_id").distinct() \
                  .join(pushes.select("source_object_id", "migration_id", "_mtime", "migrated_by").distinct(),
                        "source_object_id") \
                  .select(F.col("input_id").alias("instance"), "migration_id", "_mtime", "migrated_by").distinct()
    users = F.col("user_type").isin(*USER_TYPES)

    def tool_events(df, category, instance, tenant="tenant"):
        return (scan_window(df, lo, hi, check_time=True).where(users)
                .select(F.lit(category).alias("tool_category"), F.col(instance).alias("instance"),
                        F.col(tenant).alias("tenant"), "time", F.col("user_type").alias("created_by")))

    windowed_fed = scan_window(scope_inputs, lo, hi).where(F.col("input_id").isNotNull()) \
        .select("scope_external_id").distinct()
    adhoc_scopes = scan_window(scopes, lo, hi, check_time=True).join(windowed_fed, "scope_external_id", "left_anti")
    ct_tc = tool_events(tracker, "Change Tracker", "change_tracker_wid") \
        .unionByName(tool_events(compare, "Tenant Compare", "tenant_compare_scope_wid"))
    adhoc = tool_events(adhoc_scopes, "Adhoc Scope", "scope_external_id", "tenant_name")
    adhoc_links = pushes.select(F.col("source_object_id").alias("instance"), "migration_id", "_mtime",
                                "migrated_by")
    linked = ct_tc.join(links, "instance", "left").unionByName(adhoc.join(adhoc_links, "instance", "left"))
    events = linked.select(
        "tenant", half_month_end("time").alias("biweekly_period"), F.col("time").alias("interaction_exact_date"),
        "tool_category", F.col("instance").alias("tool_instance_id"), "migration_id",
        half_month_end("_mtime").alias("migration_biweekly_period"), "migrated_by",
        F.when(F.col("migration_id").isNotNull(), F.lit("Migrated")).otherwise(F.lit("Created"))
         .alias("interaction_status"),
        F.lit(None).cast("string").alias("build_status"), "created_by")
    # Pushes whose scope no windowed tool event (or windowed ad hoc scope) covers.
    covered = ct_tc.select("instance").distinct().join(bridge, F.col("instance") == F.col("input_id")) \
                   .select("source_object_id") \
                   .unionByName(adhoc.select(F.col("instance").alias("source_object_id"))).distinct()
    kinds = bridge.groupBy("source_object_id").agg(
        F.bool_or(F.col("input_type") == F.lit(CT_INPUT)).alias("_ct"),
        F.bool_or(F.col("input_type") == F.lit(TC_INPUT)).alias("_tc"),
        F.min(F.when(F.col("input_type") == F.lit(CT_INPUT), F.col("input_id"))).alias("_ct_input"),
        F.min(F.when(F.col("input_type") == F.lit(TC_INPUT), F.col("input_id"))).alias("_tc_input"))
    inferred = F.when(F.coalesce("_ct", F.lit(False)), F.lit("Change Tracker")) \
                .when(F.coalesce("_tc", F.lit(False)), F.lit("Tenant Compare")).otherwise(F.lit("Adhoc Scope"))
    orphans = pushes.join(covered, "source_object_id", "left_anti").join(kinds, "source_object_id", "left") \
        .select(F.col("cc_tenant").alias("tenant"), F.lit(None).cast("date").alias("biweekly_period"),
                F.lit(None).cast("timestamp_ntz").alias("interaction_exact_date"),
                inferred.alias("tool_category"),
                F.coalesce("_ct_input", "_tc_input", "source_object_id").alias("tool_instance_id"),
                "migration_id", half_month_end("_mtime").alias("migration_biweekly_period"), "migrated_by",
                F.lit("Migrated").alias("interaction_status"), F.lit(None).cast("string").alias("build_status"),
                F.lit(None).cast("string").alias("created_by")).distinct()
    names = tenants.where(F.col("billing_id").isNotNull()) \
                   .select(F.lower("tenant_name").alias("_tkey"), "billing_id",
                           F.col("sf_account_id").alias("customer_sf_account_id")).distinct()
    resolved = events.unionByName(orphans).withColumn("_tkey", F.lower("tenant")).join(names, "_tkey") \
                     .select(*EVENT_COLUMNS)
    # Recipe builds, resolved by billing id.
    owners = tenants.where(F.col("billing_id").isNotNull()) \
                    .select("billing_id", F.col("sf_account_id").alias("customer_sf_account_id")).distinct()
    category = F.when(F.col("build_type") == F.lit(FOUNDATION_BUILD), F.lit("Foundation Recipe")) \
                .otherwise(F.lit("Migration Recipe"))
    built = (scan_window(builds, lo, hi)
             .where(F.col("build_type").isin(FOUNDATION_BUILD, MIGRATION_RECIPE))
             .select(F.col("customer_billing_id").alias("billing_id"),
                     half_month_end(day_of("wd_event_date")).alias("biweekly_period"),
                     F.col("time").alias("interaction_exact_date"), category.alias("tool_category"),
                     build_instance_id().alias("tool_instance_id"),
                     F.lit(None).cast("string").alias("migration_id"),
                     F.lit(None).cast("date").alias("migration_biweekly_period"),
                     F.lit(None).cast("string").alias("migrated_by"), F.lit("Built").alias("interaction_status"),
                     "build_status", F.lit("Implementer").alias("created_by"))
             .join(owners, "billing_id"))
    return resolved.unionByName(built.select(*EVENT_COLUMNS))


SALTS = 16  # tasks that share the events of one account

FACT_COLUMNS = [
    "biweekly_period", "customer_sf_account_id", "go_customer", "billing_id", "account_name", "is_active_customer",
    "has_active_deployment", "nth_active_deployment", "sf_deployment_id", "deployment_start_date",
    "deployment_phase", "deployment_product_area", "deployment_partner", "deployment_type",
    "deployment_overall_status", "qualifies_as_active", "is_excluded_scope", "tool_category", "tool_group",
    "tool_instance_id", "migration_id", "migration_biweekly_period", "migrated_by", "interaction_status",
    "interaction_exact_date", "build_status", "created_by", "enterprise_size_group", "segment", "industry",
    "super_industry", "segment_size_l1",
]


def deployment_base(events: DataFrame, accounts: DataFrame, tenants: DataFrame, deployments: DataFrame,
                    as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per account of the universe and windowed, non-excluded-segment deployment.

    The universe is accounts with events, active customers and accounts with
    windowed deployments. Qualifying deployments are numbered by start date and
    id; an account with no non-excluded deployment gets a placeholder numbered 0.
    """
    w = ReportingWindow.of(as_of)
    cohorts = deployment_cohorts(deployments, as_of, rules, keep_missing_phase=True)
    attrs = accounts.select("sf_account_id", "billing_id", "account_name", "enterprise_size_group", "segment",
                            "industry", "super_industry", "segment_size_l1")
    active = active_customers(accounts, tenants, deployments, w.cut, rules) \
        .select("sf_account_id", F.lit(True).alias("is_active_customer"))
    windowed = cohorts.withColumnRenamed("customer_sf_account_id", "sf_account_id") \
        .join(attrs.select("sf_account_id", "segment"), "sf_account_id", "left") \
        .where(F.col("segment").isNull() | ~F.col("segment").isin(*rules.excluded_segments)).drop("segment")
    key = ["sf_account_id"]
    order = [F.col("deployment_start_date").asc_nulls_last(), F.col("sf_deployment_id")]
    counts = F.col("qualifies_as_active") & ~F.col("is_excluded_scope")
    label = lambda c: fill_label(c, "Unknown", blank_is_null=True)
    numbered = windowed.select(
        "sf_account_id", "sf_deployment_id", "deployment_start_date",
        label("phase").alias("deployment_phase"), label("product_area").alias("deployment_product_area"),
        label("priming_partner_name").alias("deployment_partner"), label("type").alias("deployment_type"),
        F.col("overall_status").alias("deployment_overall_status"), "qualifies_as_active", "is_excluded_scope",
        nth_qualifying(key, order, counts).alias("nth_active_deployment"),
        any_in_partition(key, counts).alias("has_active_deployment"))
    universe = (events.select(F.col("customer_sf_account_id").alias("sf_account_id"))
                .unionByName(active.select("sf_account_id"))
                .unionByName(numbered.select("sf_account_id")).where(F.col("sf_account_id").isNotNull()).distinct())
    real = numbered.where(~F.col("is_excluded_scope"))
    placeholders = universe.join(real.select("sf_account_id").distinct(), "sf_account_id", "left_anti") \
        .select("sf_account_id", F.lit(0).alias("nth_active_deployment"))
    flags = numbered.groupBy("sf_account_id").agg(F.bool_or("has_active_deployment").alias("_has"))
    base = real.unionByName(placeholders, allowMissingColumns=True) \
        .drop("has_active_deployment").join(flags, "sf_account_id", "left") \
        .withColumn("has_active_deployment", F.coalesce("_has", F.lit(False))).drop("_has")
    return (base.join(active, "sf_account_id", "left")
                .withColumn("is_active_customer", F.coalesce("is_active_customer", F.lit(False)))
                .join(attrs, "sf_account_id", "left"))


def unified_fact(events: DataFrame, accounts: DataFrame, tenants: DataFrame, deployments: DataFrame,
                 registry: DataFrame | None = None, as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Event rows (base x the account's events) and denominator rows (dated at the cut, no event columns)."""
    w = ReportingWindow.of(as_of)
    base = deployment_base(events, accounts, tenants, deployments, as_of, rules)
    if registry is None:
        registry = accounts.sparkSession.createDataFrame([], "account_id string")
    base = mark_membership(base, "sf_account_id", registry, "account_id", "go_customer")
    ev = events.withColumnRenamed("customer_sf_account_id", "sf_account_id") \
               .withColumnRenamed("billing_id", "_event_billing") \
               .withColumn("_salt", F.pmod(F.hash("tool_instance_id", "migration_id", "interaction_exact_date"), F.lit(SALTS)))
    salted = base.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    event_rows = salted.join(ev, ["sf_account_id", "_salt"]).withColumn(
        "billing_id", F.coalesce("_event_billing", "billing_id")).drop("_event_billing", "_salt")
    denominators = base.where(F.col("is_active_customer") | F.col("has_active_deployment")) \
                       .withColumn("biweekly_period", F.lit(w.cut))
    rows = event_rows.unionByName(denominators, allowMissingColumns=True)
    group = F.when(F.col("tool_category").isin("Change Tracker", "Tenant Compare", "Adhoc Scope"),
                   F.lit("CT_TC_AS")) \
             .when(F.col("tool_category").isin("Foundation Recipe", "Migration Recipe"), F.lit("FR_MR"))
    rows = rows.withColumn("tool_group", group).withColumnRenamed("sf_account_id", "customer_sf_account_id")
    return rows.select(*FACT_COLUMNS)


def usage_trend(events: DataFrame, customers: DataFrame, user_type: str = "All") -> DataFrame:
    """Usage (distinct instances), adoption (distinct accounts) and migrations per period and displayed tool.

    Counts come straight from the attributed events: joining deployments would
    repeat them without changing a distinct count. Ad hoc scopes are shown with
    the change tracker; events without a tool are left out. Each tool's series
    covers every observed period (0 when idle) and gets a position, a
    least-squares line and trailing variance for usage and adoption. The
    adoption rate divides the accounts with use by the active ``customers``.

    ``user_type`` narrows use to instances created by that user type and
    migrations to those migrated by it; ``All`` (any case) keeps everyone.
    """
    ev = events.where(F.col("tool_category").isNotNull())
    tool = F.when(F.col("tool_category") == F.lit("Adhoc Scope"), F.lit("Change Tracker")) \
            .otherwise(F.col("tool_category"))
    # One pass over the events: each row is seen once at its own period (use)
    # and once at its migration's period (migration volume).
    views = F.array(
        F.struct(F.lit("use").alias("_view"), F.col("biweekly_period").alias("period")),
        F.struct(F.lit("migration").alias("_view"), F.col("migration_biweekly_period").alias("period")))
    use = F.col("_view") == F.lit("use")
    ev = ev.select(tool.alias("tool"), "tool_instance_id", "customer_sf_account_id", "migration_id",
                   "created_by", "migrated_by", F.inline(views)).where(F.col("period").isNotNull())
    ev = ev.where(F.when(use, param_filter("created_by", user_type))
                   .otherwise(param_filter("migrated_by", user_type)))
    counts = ev.groupBy("tool", "period").agg(
        F.count_distinct(F.when(use, F.col("tool_instance_id"))).alias("usage_volume"),
        F.count_distinct(F.when(use, F.col("customer_sf_account_id"))).alias("adoption_volume"),
        F.count_distinct(F.when(~use & F.col("migration_id").isNotNull(), F.col("migration_id")))
         .alias("migration_volume"))
    # Observed periods and tools come from the small aggregate, not another pass over the events.
    observed = counts.where((F.col("usage_volume") > 0) | (F.col("adoption_volume") > 0) | (F.col("migration_volume") > 0))
    periods = observed.select("period").distinct()
    tools = observed.select("tool").distinct()
    # Every observed period once per observed tool; the tool list is fixed, so an explode replaces a join.
    grid = periods.select("period", F.explode(F.array(*[F.lit(t) for t in
                          ("Change Tracker", "Tenant Compare", "Foundation Recipe", "Migration Recipe")]))
                          .alias("tool")).join(tools, "tool", "left_semi")
    s = grid.join(counts, ["tool", "period"], "left")
    s = s.select("tool", "period", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                     for c in ("usage_volume", "adoption_volume", "migration_volume")])
    active = customers.agg(F.count_distinct("sf_account_id")).scalar()
    s = s.withColumn("adoption_rate", F.col("adoption_volume") / F.nullif(active, F.lit(0)))
    s = series_position(s, ["tool"], "period")
    out = s
    for measure in ("usage_volume", "adoption_volume"):
        prefix = measure.split("_")[0]
        out = linear_trend(out, ["tool"], "idx", measure) \
            .withColumnRenamed("slope", f"{prefix}_slope").withColumnRenamed("intercept", f"{prefix}_intercept") \
            .withColumnRenamed("fitted", f"{prefix}_fitted")
        out = trend_variance(out, ["tool"], "period", measure, f"{prefix}_fitted", out=f"{prefix}_variance")
    return out
