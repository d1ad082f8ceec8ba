"""Recipe usage by completed deployments and tool use by implementation partner."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import (COMPLETED, DEFAULT_AS_OF, DEFAULT_RULES, FOUNDATION_BUILD, INITIAL, MIGRATION_RECIPE,
                      Rules)
from ..functions.periods import ReportingWindow, month_start
from ..functions.text import fill_label
from ..operators.aggregates import entity_flags
from ..operators.joins import mark_membership
from ..operators.windows import fixed_grain_label
from .activity import tool_activity_between


def recipe_usage(deployments: DataFrame, accounts: DataFrame, tenants: DataFrame, builds: DataFrame,
                 registry: DataFrame | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Completed deployments flagged if their account ever completed the recipe, with usage share per month.

    One row per recipe (foundation, migration) and eligible deployment: Active or
    Complete with a completion date, an allowed product and account segment.
    Foundation recipes exclude the scope phases; migration recipes take only the
    listed phases; NULL phases drop from both. The flag follows the account's
    billing ids (from the tenant map) to a Completed build of that recipe in the
    raw build log. ``usage_share_pct`` is the share of the month's accounts that
    used the recipe. ``account_deployment_label`` marks an account's month
    ``Subsequent Deployment`` when any of its deployments there is not an
    initial one, so a dashboard can filter whole accounts by deployment stage.
    """
    acc = accounts.select("sf_account_id", "account_name", "segment")
    base = (deployments.where(F.col("overall_status").isin("Active", "Complete")
                              & F.col("deployment_completion_date").isNotNull()
                              & ~F.coalesce(F.col("product_area").isin(*rules.excluded_products), F.lit(False))
                              & F.col("phase").isNotNull())
            .withColumnRenamed("customer_sf_account_id", "sf_account_id")
            .join(acc, "sf_account_id")
            .where(F.col("segment").isNotNull() & ~F.col("segment").isin(*rules.excluded_segments)))
    foundation = base.where(~F.col("phase").isin(*rules.excluded_scope_phases)) \
                     .withColumn("recipe", F.lit("Foundation Recipe")).withColumn("_build", F.lit(FOUNDATION_BUILD))
    migration = base.where(F.col("phase").isin(*rules.migration_recipe_phases)) \
                    .withColumn("recipe", F.lit("Migration Recipe")).withColumn("_build", F.lit(MIGRATION_RECIPE))
    eligible = foundation.unionByName(migration)
    billing = tenants.where(F.col("billing_id").isNotNull()).select("sf_account_id", "billing_id").distinct()
    completed = builds.where(F.col("build_status") == F.lit(COMPLETED)) \
                      .select(F.col("customer_billing_id").alias("billing_id"), F.col("build_type").alias("_build")) \
                      .distinct()
    used = billing.join(completed, "billing_id").select("sf_account_id", "_build").distinct() \
                  .withColumn("used_recipe", F.lit(True))
    rows = eligible.join(used, ["sf_account_id", "_build"], "left") \
                   .withColumn("used_recipe", F.coalesce("used_recipe", F.lit(False))) \
                   .withColumn("completion_month", month_start("deployment_completion_date"))
    share = rows.groupBy("recipe", "completion_month").agg(
        F.round(F.lit(100.0) * F.count_distinct(F.when(F.col("used_recipe"), F.col("sf_account_id")))
                / F.count_distinct("sf_account_id"), 2).alias("usage_share_pct"))
    rows = rows.join(share, ["recipe", "completion_month"], "left")
    if registry is None:
        registry = accounts.sparkSession.createDataFrame([], "account_id string")
    rows = mark_membership(rows, "sf_account_id", registry, "account_id", "go_customer")
    rows = fixed_grain_label(rows, ["sf_account_id", "completion_month"], "type", INITIAL,
                             "Subsequent Deployment", "account_deployment_label")
    return rows.select("recipe", "sf_deployment_id", "sf_account_id", "account_name", "segment",
                       F.col("type").alias("deployment_type"), F.col("phase").alias("deployment_phase"),
                       F.col("product_area").alias("deployment_product_area"), "deployment_completion_date",
                       "completion_month", "used_recipe", "usage_share_pct", "go_customer",
                       "account_deployment_label")


PARTNER_TOOLS = {"CT": "Change Tracker", "TC": "Tenant Compare", "AS": "Manual Scope"}


def partner_usage(tracker: DataFrame, compare: DataFrame, scopes: DataFrame, scope_inputs: DataFrame,
                  migrations: DataFrame, deployments: DataFrame, accounts: DataFrame, tenants: DataFrame,
                  registry: DataFrame | None = None, as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Partner x account x tool with created and migrated 0/1 flags over ``[M(12), M(0))``.

    Partners are those of the account's active deployments started after the
    configured floor (blank as ``Unknown Partner``). Activity is per account, so
    each partner of an account is credited with all of it; an idle account gets
    one ``No Activity`` row.
    """
    w = ReportingWindow.of(as_of)
    pairs = (deployments.where((F.col("overall_status") == F.lit("Active"))
                               & (F.col("deployment_start_date") > F.lit(rules.partner_deployment_floor)))
             .select(F.col("customer_sf_account_id").alias("sf_account_id"),
                     fill_label(F.trim("priming_partner_name"), "Unknown Partner", blank_is_null=True)
                     .alias("partner"))
             .where(F.col("sf_account_id").isNotNull()).distinct())
    cells = tool_activity_between(tracker, compare, scopes, scope_inputs, migrations, w.month(12), w.month(0))
    names = tenants.select(F.lower("tenant_name").alias("_tkey"), "sf_account_id").distinct()
    per_account = entity_flags(cells.withColumn("_tkey", F.lower("tenant")).join(names, "_tkey"),
                               ["sf_account_id", "tool"], {"created": F.lit(True), "migrated": F.col("migrated")})
    label = F.lit(None).cast("string")
    for code, name in PARTNER_TOOLS.items():
        label = F.when(F.col("tool") == F.lit(code), F.lit(name)).otherwise(label)
    activity = per_account.select("sf_account_id", label.alias("tool"), "created", "migrated")
    rows = pairs.join(activity, "sf_account_id", "left").select(
        "partner", "sf_account_id", F.coalesce("tool", F.lit("No Activity")).alias("tool"),
        F.coalesce("created", F.lit(0)).alias("created"), F.coalesce("migrated", F.lit(0)).alias("migrated"))
    rows = rows.join(accounts.select("sf_account_id", "account_name"), "sf_account_id", "left")
    if registry is None:
        registry = accounts.sparkSession.createDataFrame([], "account_id string")
    rows = mark_membership(rows, "sf_account_id", registry, "account_id", "go_customer")
    return rows.select("partner", "sf_account_id", "account_name", "tool", "created", "migrated", "go_customer")
