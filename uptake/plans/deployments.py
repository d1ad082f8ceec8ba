"""Deployment eligibility: reporting cohorts, recent deployments, sequences, buckets, active customers.

Deployments and accounts are dimensions; every report here is one scan of
each plus aggregations or windows keyed by account.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF, DEFAULT_RULES, INITIAL, LAUNCH_EXPRESS, Rules
from ..functions.periods import ReportingWindow, add_months, as_date
from ..operators.windows import any_in_partition, nth_qualifying

ACTIVE_OR_COMPLETE = ("Active", "Complete")


def _between(c, lo: date, hi: date):
    return (F.col(c) >= F.lit(lo)) & (F.col(c) <= F.lit(hi))


def excluded_scope(rules: Rules = DEFAULT_RULES):
    """A listed phase or product area; false when both are NULL."""
    return (F.coalesce(F.col("phase").isin(*rules.excluded_scope_phases), F.lit(False))
            | F.coalesce(F.col("product_area").isin(*rules.excluded_products), F.lit(False)))


def deployment_cohorts(deployments: DataFrame, as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES,
                       snapshot: bool = False, keep_missing_phase: bool = False) -> DataFrame:
    """Deployments in the standard or the shifted window, with qualification and exclusion flags.

    Standard: non-initial or Launch Express deployments started in ``[M(6), cut]``.
    Shifted: other initial deployments started in ``[M(12), cut - 6 months]``,
    since initial projects take longer to show use. The two are disjoint, so one
    scan with an OR of both serves them. The daily snapshot uses its own bounds:
    standard ``[M(6), d]`` and Active only, shifted ``[M(12), M(6)]``. With
    ``keep_missing_phase`` an initial deployment without a phase counts as shifted.
    """
    w = ReportingWindow.of(as_of)
    typ, phase = F.col("type"), F.col("phase")
    standard = (typ != F.lit(INITIAL)) | (phase == F.lit(LAUNCH_EXPRESS))
    shifted = (typ == F.lit(INITIAL)) & F.coalesce(phase != F.lit(LAUNCH_EXPRESS), F.lit(keep_missing_phase))
    status_ok = F.col("overall_status").isin(*ACTIVE_OR_COMPLETE)
    if snapshot:
        std_bounds, shift_bounds = (w.month(6), w.as_of), (w.month(12), w.month(6))
        standard = standard & (F.col("overall_status") == F.lit("Active"))
    else:
        std_bounds, shift_bounds = (w.month(6), w.cut), (w.month(12), w.shifted_cut())
    in_std = F.coalesce(standard & _between("deployment_start_date", *std_bounds), F.lit(False))
    in_shift = F.coalesce(shifted & _between("deployment_start_date", *shift_bounds), F.lit(False))
    windowed = deployments.where(status_ok & (in_std | in_shift))
    window = F.when(in_std, F.lit("standard")).otherwise(F.lit("shifted"))
    return windowed.select(
        "*",
        window.alias("window"),
        F.when(in_std, F.col("overall_status") == F.lit("Active")).otherwise(F.lit(True)).alias("qualifies_as_active"),
        excluded_scope(rules).alias("is_excluded_scope"),
    )


def recent_deployments(deployments: DataFrame, lo=date(2024, 6, 1)) -> DataFrame:
    """Active deployments started since ``lo``, or active/complete ones completed since ``lo``; no upper bound."""
    lo = as_date(lo)
    started = (F.col("overall_status") == F.lit("Active")) & (F.col("deployment_start_date") >= F.lit(lo))
    completed = F.col("overall_status").isin(*ACTIVE_OR_COMPLETE) & (F.col("deployment_completion_date") >= F.lit(lo))
    return deployments.where(F.coalesce(started, F.lit(False)) | F.coalesce(completed, F.lit(False)))


def deployment_sequence(deployments: DataFrame) -> DataFrame:
    """Qualifying deployments numbered per account by start date and id; an any-qualifying flag on all rows."""
    key = ["customer_sf_account_id"]
    qualifies = F.col("overall_status").isin(*ACTIVE_OR_COMPLETE)
    order = [F.col("deployment_start_date").asc_nulls_last(), F.col("sf_deployment_id").asc()]
    return (deployments.where(F.col("customer_sf_account_id").isNotNull())
            .select("sf_deployment_id", "customer_sf_account_id",
                    nth_qualifying(key, order, F.coalesce(qualifies, F.lit(False))).alias("seq"),
                    any_in_partition(key, qualifies).alias("account_has_qualifying")))


def latest_deployment_combo(deployments: DataFrame) -> DataFrame:
    """Latest start date and deployment count per account and attribute combination."""
    keys = ["customer_sf_account_id", "type", "phase", "product_area", "priming_partner_name"]
    return deployments.groupBy(*keys).agg(F.max("deployment_start_date").alias("latest_start"),
                                          F.count(F.lit(1)).alias("deployments"))


def account_buckets(deployments: DataFrame) -> DataFrame:
    """Per account id with deployments: count and whether any is non-initial (NULL type counts as non-initial)."""
    non_initial = F.when(F.col("type") == F.lit(INITIAL), F.lit(0)).otherwise(F.lit(1))
    return (deployments.groupBy(F.col("customer_sf_account_id").alias("sf_account_id"))
                       .agg(F.count(F.lit(1)).alias("deployments"), F.max(non_initial).alias("_non_initial")))


def deployment_bucket(accounts: DataFrame, deployments: DataFrame) -> DataFrame:
    """Each account as ``Phase X`` (ever non-initial), ``Initial`` or ``No Deployment``, with its count."""
    per = account_buckets(deployments)
    joined = accounts.select("sf_account_id").join(per, "sf_account_id", "left")
    bucket = (F.when(F.col("deployments").isNull(), F.lit("No Deployment"))
               .when(F.col("_non_initial") == 1, F.lit("Phase X"))
               .otherwise(F.lit("Initial")))
    return joined.select("sf_account_id", bucket.alias("bucket"),
                         F.coalesce(F.col("deployments"), F.lit(0)).cast("bigint").alias("deployments"))


def production_tenants(tenants: DataFrame) -> DataFrame:
    """Active production tenants with a prefix, whatever their dates."""
    return tenants.where((F.col("tenant_type") == F.lit("Production")) & (F.col("status") == F.lit("Active"))
                         & F.col("tenant_prefix").isNotNull())


def live_production_tenants(tenants: DataFrame, day) -> DataFrame:
    """Active production tenants with a prefix, valid on ``day`` (timestamps compared with its midnight)."""
    midnight = F.lit(as_date(day)).cast("timestamp_ntz")
    return production_tenants(tenants).where(
        (F.col("tenant_start_date") <= midnight)
        & (F.col("tenant_expire_date").isNull() | (F.col("tenant_expire_date") >= midnight)))


def eligible_accounts(accounts: DataFrame, deployments: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Accounts with a go-live date, an allowed segment, and no deployment at all or at least one usable one.

    Usable means Active or Complete, with an allowed phase and product, whatever its start date.
    """
    usable = (F.col("overall_status").isin(*ACTIVE_OR_COMPLETE)
              & F.col("phase").isNotNull() & ~F.col("phase").isin(*rules.excluded_phases)
              & F.col("product_area").isNotNull() & ~F.col("product_area").isin(*rules.excluded_products))
    history = (deployments.groupBy(F.col("customer_sf_account_id").alias("sf_account_id"))
                          .agg(F.max(F.coalesce(usable, F.lit(False)).cast("int")).alias("_usable")))
    acc = accounts.where(F.col("assumed_enterprise_go_live_date").isNotNull() & F.col("segment").isNotNull()
                         & ~F.col("segment").isin(*rules.excluded_segments))
    return (acc.join(history, "sf_account_id", "left")
               .where(F.col("_usable").isNull() | (F.col("_usable") == 1))
               .select("sf_account_id", "segment", "enterprise_size_group"))


def active_customers(accounts: DataFrame, tenants: DataFrame, deployments: DataFrame, as_of=DEFAULT_AS_OF,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Accounts in the customer denominator on ``as_of``: eligible ones with a live production tenant."""
    live = live_production_tenants(tenants, as_of).select("sf_account_id")
    return eligible_accounts(accounts, deployments, rules).join(live, "sf_account_id", "left_semi")


def deployment_product_areas(deployments: DataFrame, trim_blank: bool = True) -> DataFrame:
    """Distinct (deployment, product area) lookup rows, the area kept as ``old_product_area``.

    NULL and empty areas are left out; with ``trim_blank`` an all-space area
    counts as empty too.
    """
    area = F.trim("product_area") if trim_blank else F.col("product_area")
    return (deployments.where(area != F.lit(""))
                       .select("sf_deployment_id", F.col("product_area").alias("old_product_area"))
                       .distinct())


def deployment_status_history(versions: DataFrame, first: date = date(2023, 1, 1), last: date = date(2024, 12, 1)) -> DataFrame:
    """Deployments and accounts per status and type at every month end from ``first``'s month to ``last``'s.

    Of several versions in force the latest start counts, then the greatest version id. ``entered`` counts deployments
    that were not in force at the month end before, or had another status. Versions are dealt out by deployment once,
    which serves the choice of the version as well as the look back.
    """
    months = (last.year - first.year) * 12 + last.month - first.month
    ends = [add_months(first.replace(day=1), k) - timedelta(days=1) for k in range(months + 2)]
    holds = lambda m: (F.col("effective_start_date") <= m) & (F.col("effective_end_date").isNull() | (F.col("effective_end_date") > m))
    latest = F.max_by(F.struct("overall_status", "deployment_type", "customer_id"), F.struct("effective_start_date", "version_id"))
    in_force = (versions.repartition("deployment_id")
                .withColumn("month_end", F.explode(F.filter(F.array(*[F.lit(m) for m in ends]), holds)))
                .groupBy("deployment_id", "month_end").agg(latest.alias("version")).select("deployment_id", "month_end", "version.*"))
    before = Window.partitionBy("deployment_id").orderBy("month_end")
    stayed = ((F.lag("month_end").over(before) == F.last_day(F.add_months("month_end", -1)))
              & F.lag("overall_status").over(before).eqNullSafe(F.col("overall_status")))
    return (in_force.withColumn("entered", ~F.coalesce(stayed, F.lit(False))).where(F.col("month_end") > F.lit(ends[0]))
            .groupBy("month_end", "overall_status", "deployment_type")
            .agg(F.count(F.lit(1)).alias("deployments"), F.count_distinct("customer_id").alias("accounts"), F.count_if("entered").alias("entered")))
