"""Recipe builds: windowed build events, customers per period, status per customer, tag lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import COMPLETED, DEFAULT_AS_OF, FOUNDATION_BUILD, MIGRATION_RECIPE
from ..functions.periods import ReportingWindow, day_of, half_month_end, month_start
from ..functions.text import fill_label, synthetic_id, timestamp_text
from ..operators.aggregates import resolve_status
from ..operators.joins import mark_membership
from ..sources.tables import scan_window
from .deployments import recent_deployments

RECIPE_TYPES = (FOUNDATION_BUILD, MIGRATION_RECIPE)


def windowed_recipe_builds(builds: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Foundation and migration recipe builds whose day partition lies in ``[M(6), cut)``."""
    w = ReportingWindow.of(as_of)
    return scan_window(builds, w.month(6), w.cut).where(
        F.col("build_type").isin(*RECIPE_TYPES) & day_of("wd_event_date").isNotNull())


def build_instance_id() -> F.Column:
    """Foundation builds: billing id, recipe and time joined by ``_``; migration recipes: the recipe name."""
    return F.when(F.col("build_type") == F.lit(FOUNDATION_BUILD),
                  synthetic_id("customer_billing_id", "recipe_name", timestamp_text("time"))) \
            .otherwise(F.col("recipe_name"))


def recipe_build_events(builds: DataFrame, accounts: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Windowed recipe builds with their account, half-month period and build instance id."""
    b = windowed_recipe_builds(builds, as_of)
    acc = accounts.select("sf_account_id", "billing_id")
    joined = b.join(acc, b["customer_billing_id"] == acc["billing_id"])
    category = F.when(F.col("build_type") == F.lit(FOUNDATION_BUILD), F.lit("Foundation Recipe")) \
                .otherwise(F.lit("Migration Recipe"))
    return joined.select("sf_account_id", acc["billing_id"], half_month_end(day_of("wd_event_date")).alias("period"),
                         "time", category.alias("tool_category"), build_instance_id().alias("tool_instance_id"),
                         "build_status")


def recipe_build_deployments(builds: DataFrame, accounts: DataFrame, deployments: DataFrame, registry: DataFrame,
                             as_of=DEFAULT_AS_OF) -> DataFrame:
    """Windowed recipe builds with their account's attributes and recent deployments, a row per build and deployment.

    Accounts are flagged against the registry before they meet the builds.
    """
    recent = recent_deployments(deployments, ReportingWindow.of(as_of).month(6))
    recent = recent.select(F.col("customer_sf_account_id").alias("sf_account_id"), "sf_deployment_id", "product_area",
                           "priming_partner_name", "phase", "type", month_start("deployment_start_date").alias("deployment_month"))
    acc = mark_membership(accounts, "sf_account_id", registry, "account_id", "go_customer").select(
        F.col("billing_id").alias("customer_billing_id"), "sf_account_id", "go_customer", "account_name",
        *[fill_label(c, "Unknown").alias(c) for c in ("enterprise_size_group", "segment", "super_industry")])
    recipe = F.when(F.col("build_type") == F.lit(FOUNDATION_BUILD), "Foundation").otherwise("Migration")
    day = day_of("wd_event_date")
    return (windowed_recipe_builds(builds, as_of).join(acc, "customer_billing_id").join(recent, "sf_account_id", "left")
            .select(recipe.alias("recipe_type"), "customer_billing_id", day.alias("wd_event_date"), half_month_end(day).alias("period"),
                    "build_status", "sf_account_id", "go_customer", "account_name", "enterprise_size_group", "segment", "super_industry",
                    fill_label("product_area", "No Deployment").alias("deployment_product_area"),
                    fill_label("priming_partner_name", "No Deployment").alias("deployment_partner"),
                    fill_label("phase", "No Deployment").alias("deployment_phase"), fill_label("type", "No Deployment").alias("deployment_type"),
                    "sf_deployment_id", "deployment_month"))


def recipe_build_customers(builds: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct building and completing customers and build rows per recipe tool and half-month."""
    b = windowed_recipe_builds(builds, as_of)
    tool = F.when(F.col("build_type") == F.lit(FOUNDATION_BUILD), F.lit("FR")).otherwise(F.lit("MR"))
    billing = F.col("customer_billing_id")
    return b.groupBy(tool.alias("tool"), half_month_end(day_of("wd_event_date")).alias("period")).agg(
        F.count_distinct(billing).alias("customers"),
        F.count_distinct(F.when(F.col("build_status") == F.lit(COMPLETED), billing)).alias("completed_customers"),
        F.count(F.lit(1)).alias("builds"),
    )


def build_status_resolution(builds: DataFrame) -> DataFrame:
    """One status per billing id and recipe type: Completed, else Not Completed, NULL if no status is known."""
    b = builds.where(F.col("customer_billing_id").isNotNull() & F.col("build_type").isin(*RECIPE_TYPES))
    keys = ["customer_billing_id", "build_type"]
    return resolve_status(b, keys, "build_status", COMPLETED, "Not Completed", F.max("time").alias("last_build")) \
        .withColumnRenamed("build_status", "status")


def foundation_builds(builds: DataFrame) -> DataFrame:
    return builds.where(F.col("wd_event_date").isNotNull() & (F.col("build_type") == F.lit(FOUNDATION_BUILD)))


def recipe_tags(builds: DataFrame) -> DataFrame:
    """Distinct execution-tag lists per foundation recipe, target tenant and billing id.

    A NULL list and an empty list are distinct values, so each list is wrapped in
    a struct before ``collect_set`` (which would otherwise skip the NULL).
    """
    b = foundation_builds(builds)
    keys = ["recipe_name", "target_tenant", "customer_billing_id"]
    collected = F.array_sort(F.collect_set(F.struct(F.col("recipe_execution_tags").alias("t"))))
    return b.groupBy(*keys).agg(F.transform(collected, lambda s: s["t"]).alias("recipe_tags"))
