"""Account and tenant lookups: billing-id reconciliation, tenant resolution, segment counts.

Logs are reduced to one row per key before they meet a dimension, so a hot
tenant (one production tenant can hold a tenth of a log) is counted by partial
aggregation on every executor instead of being joined row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_RULES, LAUNCH_EXPRESS, Rules
from ..functions.text import contains_any, tenant_key, upper_key
from ..operators.aggregates import entity_flags, segment_counts
from ..operators.joins import join_prefix


def _spellings(df: DataFrame, col: str, alias: str) -> DataFrame:
    key = upper_key(col)
    return (df.where(key.isNotNull())
              .groupBy(key.alias("_key"))
              .agg(F.max(F.trim(F.col(col))).alias(alias)))


def billing_id_reconcile(accounts: DataFrame, tenants: DataFrame) -> DataFrame:
    """Each billing id labelled ``both``, ``accounts_only`` or ``tenants_only``; the account spelling wins."""
    primary = _spellings(accounts, "billing_id", "_p")
    secondary = _spellings(tenants, "billing_id", "_s")
    both = primary.join(secondary, "_key", "full")
    source = (F.when(F.col("_p").isNotNull() & F.col("_s").isNotNull(), F.lit("both"))
               .when(F.col("_p").isNotNull(), F.lit("accounts_only"))
               .otherwise(F.lit("tenants_only")))
    return both.select(F.coalesce("_p", "_s").alias("billing_id"), source.alias("source"))


def new_build_customers(builds: DataFrame, accounts: DataFrame) -> DataFrame:
    """Billing ids that build tenants but are unknown to the account table, with first build and build count."""
    key = upper_key("customer_billing_id")
    per_key = (builds.where(key.isNotNull())
                     .groupBy(key.alias("billing_id"))
                     .agg(F.min("time").alias("first_build"), F.count(F.lit(1)).alias("builds")))
    known = accounts.select(upper_key("billing_id").alias("billing_id")).where(F.col("billing_id").isNotNull())
    return per_key.join(known.distinct(), "billing_id", "left_anti")


def tenant_event_resolution(tracker: DataFrame, tenants: DataFrame) -> DataFrame:
    """Change-tracker run counts per lower-cased tenant name and each billing id that name resolves to."""
    runs = (tracker.where(F.col("tenant").isNotNull())
                   .groupBy(F.lower("tenant").alias("tenant_key"))
                   .agg(F.count(F.lit(1)).alias("runs")))
    names = (tenants.where(F.col("billing_id").isNotNull())
                    .select(F.lower("tenant_name").alias("tenant_key"), "billing_id").distinct())
    return runs.join(names, "tenant_key").select("tenant_key", "billing_id", "runs")


def tenant_details_extract(tenants: DataFrame) -> DataFrame:
    """Distinct tenant lookup rows (account, billing id, name, type, prefix) with a non-blank billing id."""
    return (tenants.where(F.trim("billing_id") != F.lit(""))
                   .select("sf_account_id", "billing_id", "tenant_name", "tenant_type", "tenant_prefix")
                   .distinct())


def account_attributes(accounts: DataFrame) -> DataFrame:
    """Distinct account attribute rows for dashboard joins; a missing attribute reads ``Unknown``.

    Accounts with a NULL or blank id are left out.
    """
    attrs = ["enterprise_size_group", "segment", "super_industry", "industry"]
    return (accounts.where(F.trim("sf_account_id") != F.lit(""))
                    .select("sf_account_id", *[F.coalesce(F.col(c), F.lit("Unknown")).alias(c) for c in attrs])
                    .distinct())


def tenant_name_conflicts(tenants: DataFrame) -> DataFrame:
    """Tenant names held by two or more records, with record and account counts and their statuses."""
    return (tenants.groupBy(tenant_key("tenant_name").alias("tenant_key"))
                   .agg(F.count(F.lit(1)).alias("records"),
                        F.count_distinct("sf_account_id").alias("accounts"),
                        F.array_sort(F.collect_set("status")).alias("statuses"))
                   .where(F.col("records") >= 2))


def account_prefix_match(deployments: DataFrame, accounts: DataFrame, n: int = 15) -> DataFrame:
    """Every deployment with the account whose id shares its first ``n`` characters (NULL when none)."""
    acc = accounts.select("sf_account_id", "account_name")
    dep = deployments.select("sf_deployment_id", "customer_sf_account_id")
    return join_prefix(dep, acc, "customer_sf_account_id", "sf_account_id", n) \
        .select("sf_deployment_id", "sf_account_id", "account_name")


def go_partner_accounts(deployments: DataFrame, accounts: DataFrame,
                        keywords: Sequence[str] = DEFAULT_RULES.partner_keywords) -> DataFrame:
    """Distinct (account, partner) pairs where the priming partner's name contains a programme keyword."""
    matched = deployments.where(contains_any("priming_partner_name", keywords)) \
        .select(F.col("customer_sf_account_id").alias("sf_account_id"),
                F.trim("priming_partner_name").alias("partner"))
    known = accounts.select("sf_account_id")
    return matched.join(known, "sf_account_id", "left_semi").distinct()


def account_segment_flags(accounts: DataFrame, deployments: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per account with 0/1 membership of the account-level market segments."""
    dep_flags = entity_flags(
        deployments.withColumnRenamed("customer_sf_account_id", "sf_account_id"), "sf_account_id", {
            "launch_express": F.col("phase") == F.lit(LAUNCH_EXPRESS),
            "go_partner": contains_any("priming_partner_name", rules.partner_keywords),
            "has_active": F.col("overall_status") == F.lit("Active"),
        })
    acc = accounts.select("sf_account_id", "enterprise_size_group").join(dep_flags, "sf_account_id", "left")
    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    return acc.select(
        "sf_account_id",
        F.lit(1).alias("seg_all"),
        (F.col("enterprise_size_group") == "LE").cast("int").alias("seg_le"),
        (F.col("enterprise_size_group") == "ME").cast("int").alias("seg_me"),
        z("launch_express").alias("seg_launch"),
        z("go_partner").alias("seg_go_partner"),
        F.lit(1).alias("accounts"),
        z("has_active").alias("with_active_deployment"),
    ).fillna(0, ["seg_le", "seg_me"])


def segment_account_counts(accounts: DataFrame, deployments: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Account counts per overlapping market segment; empty segments get a row of zeros."""
    flags = account_segment_flags(accounts, deployments, rules)
    segments = [("All", "seg_all"), ("LE", "seg_le"), ("ME", "seg_me"),
                ("Launch/Express", "seg_launch"), ("GO Partners", "seg_go_partner")]
    return segment_counts(flags, segments, ["accounts", "with_active_deployment"])
