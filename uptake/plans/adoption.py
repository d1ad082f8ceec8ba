"""How accounts take up the tools: retention of new accounts, idle entitled accounts, and the way of scopes to a push."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF, PUSH_EVENT, USER_TYPES
from ..functions.periods import ReportingWindow, as_date, day_of, month_start
from ..functions.text import tenant_key


def _tenant_accounts(tenants: DataFrame) -> DataFrame:
    """Distinct (tenant key, account) pairs; a name may belong to several accounts."""
    return tenants.where(F.col("sf_account_id").isNotNull()).select(tenant_key("tenant_name").alias("_tkey"), "sf_account_id").distinct()


def adoption_retention(tracker: DataFrame, compare: DataFrame, tenants: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of each monthly cohort of new accounts that uses a tool in every later month before the as-of month.

    Uses are reduced to distinct tenants and months before they are resolved to accounts. An account's months and a
    cohort's counts are collected, which the calendar bounds.
    """
    w = ReportingWindow.of(as_of)
    uses = tracker.select("tenant", "user_type", "wd_event_date").unionByName(compare.select("tenant", "user_type", "wd_event_date"))
    months = (uses.where(F.col("user_type").isin(*USER_TYPES) & (F.col("wd_event_date") < F.lit(str(w.month(0)))))
              .select(tenant_key("tenant").alias("_tkey"), month_start(day_of("wd_event_date")).alias("month")).distinct())
    since = F.months_between("month", "cohort").cast("int")
    active = (months.join(_tenant_accounts(tenants), "_tkey").groupBy("sf_account_id")
              .agg(F.min("month").alias("cohort"), F.collect_set("month").alias("months"))
              .select("cohort", F.explode("months").alias("month"))
              .groupBy("cohort", since.alias("since")).agg(F.count(F.lit(1)).alias("n")))
    cohorts = active.groupBy("cohort").agg(F.map_from_entries(F.collect_list(F.struct("since", "n"))).alias("counts"))
    last = F.months_between(F.lit(w.month(1)), "cohort").cast("int")
    rows = cohorts.select("cohort", "counts", F.explode(F.sequence(F.lit(0), last)).alias("months_since"))
    return rows.select("cohort", "months_since", F.col("counts")[F.lit(0)].alias("cohort_size"),
                       F.coalesce(F.col("counts")[F.col("months_since")], F.lit(0)).alias("active_accounts")) \
        .withColumn("retention", F.col("active_accounts") / F.col("cohort_size"))


def idle_entitled_accounts(entitlements: DataFrame, accounts: DataFrame, tenants: DataFrame, tracker: DataFrame, compare: DataFrame,
                           as_of=DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Accounts with a live entitlement and no tool use in the last ``days`` days, or none at all."""
    d = as_date(as_of)
    live = (entitlements.where((F.col("deployment_status") == "Deployed") & F.col("customer_tenant_prefix").isNotNull()
                               & (F.col("initial_go_live_date") <= F.lit(d)) & F.col("account_id").isNotNull())
            .groupBy("account_id").agg(F.min("initial_go_live_date").alias("go_live_date")))
    uses = tracker.select("tenant", "wd_event_date").unionByName(compare.select("tenant", "wd_event_date"))
    per_tenant = uses.where(F.col("wd_event_date") <= F.lit(str(d))).groupBy(tenant_key("tenant").alias("_tkey")).agg(F.max("wd_event_date").alias("day"))
    last = (per_tenant.join(_tenant_accounts(tenants), "_tkey").groupBy(F.col("sf_account_id").alias("account_id"))
            .agg(day_of(F.max("day")).alias("last_use_date")))
    names = accounts.select(F.col("sf_account_id").alias("account_id"), "account_name")
    idle = F.date_diff(F.lit(d), "last_use_date")
    return (live.join(last, "account_id", "left").where(F.col("last_use_date").isNull() | (idle > days))
            .join(names, "account_id", "left")
            .select("account_id", "account_name", "go_live_date", "last_use_date", idle.alias("idle_days")))


def scope_migration_funnel(scopes: DataFrame, scope_inputs: DataFrame, migrations: DataFrame) -> DataFrame:
    """Scopes checked, pushed and rolled back per month of creation and tool, with the median days to the first push.

    Each table is reduced to one row per scope first. The median runs over whole days, so its buffer stays small.
    """
    created = scopes.groupBy("scope_external_id").agg(day_of(F.min("wd_event_date")).alias("created"))
    names = lambda text: F.bool_or(F.lower("input_type").contains(text))
    fed = scope_inputs.where(F.col("input_id").isNotNull()).groupBy("scope_external_id").agg(
        names("change tracker").alias("tracker"), names("tenant compare").alias("compare"))
    had = lambda *kinds: F.bool_or(F.col("event_type").isin(*kinds))
    events = migrations.groupBy(F.col("source_object_id").alias("scope_external_id")).agg(
        had("validate_migration", "preview_migration").alias("checked"), had("rollback_migration").alias("rolled_back"),
        day_of(F.min(F.when(F.col("event_type") == PUSH_EVENT, F.col("wd_event_date")))).alias("first_push"))
    tool = F.when(F.col("tracker"), "Change Tracker").when(F.col("compare"), "Tenant Compare").otherwise("Adhoc Scope")
    rows = created.join(fed, "scope_external_id", "left").join(events, "scope_external_id", "left")
    return rows.groupBy(month_start("created").alias("month"), tool.alias("tool")).agg(
        F.count(F.lit(1)).alias("scopes"), F.count_if("checked").alias("checked"), F.count("first_push").alias("pushed"),
        F.count_if("rolled_back").alias("rolled_back"), (F.count("first_push") / F.count(F.lit(1))).alias("push_rate"),
        F.median(F.date_diff("first_push", "created")).alias("median_push_days"))
