"""Market penetration: row sections, the daily 6 x 40 snapshot, KPIs, monthly trend and snapshot checks.

``penetration_rows`` tags three sections in one union: A (tool activity and
recipe builds, one row per billing id, user type and tool), B (active
customers) and C (windowed deployments). Account-wide flags are spread with a
window partitioned by account, and the snapshot then reduces to one row per
account with 0/1 flags (one aggregation on the same key, so the window and the
aggregate share one shuffle) before summing per overlapping segment. The 40
counts are generated from one metric table rather than written out.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import (COMPLETED, DEFAULT_AS_OF, DEFAULT_RULES, FOUNDATION_BUILD, INITIAL, MIGRATION_RECIPE,
                      SNAPSHOT_SEGMENTS, TREND_METRICS, Rules)
from ..functions.periods import ReportingWindow, as_date, day_of, half_month_end
from ..functions.text import contains_any, fill_label
from ..operators.aggregates import entity_flags, period_rollup, resolve_status, safe_ratio, segment_counts
from ..operators.joins import mark_membership
from ..operators.windows import period_change
from ..sources.tables import scan_window
from .activity import customer_activity, tool_activity
from .deployments import active_customers, deployment_cohorts

SUBSEQUENT = "Subsequent Deployment"
TOOL_NAMES = {"CT": "Change Tracker", "TC": "Tenant Compare", "AS": "Adhoc Scope",
              "FR": "Foundation Recipe", "MR": "Migration Recipe"}
ROW_COLUMNS = ["src", "sf_account_id", "billing_id", "user_type", "tool_type", "tool_group", "customer_status",
               "enterprise_size_group", "segment", "deployment_type", "deployment_phase", "deployment_product_area",
               "deployment_partner", "snapshot_date"]
# Further columns of the rows of a single day.
USE_DETAILS = ["biweekly_period", "build_status", "first_created_period", "first_migrated_period", "tenant_env_type"]
ACCOUNT_DETAILS = ["account_name", "industry", "super_industry", "segment_size_l1"]


def tool_name(c: Column) -> Column:
    out = F.lit(None).cast("string")
    for code, name in reversed(TOOL_NAMES.items()):
        out = F.when(c == F.lit(code), F.lit(name)).otherwise(out)
    return out


def tool_group(c: Column) -> Column:
    """Recipes are one group of tools, all others the other one; NULL without a tool."""
    return F.when(c.isin("FR", "MR"), F.lit("FR_MR")).when(c.isNotNull(), F.lit("CT_TC_AS"))


def recipe_code() -> Column:
    """Tool code of a recipe build; NULL for other builds."""
    return F.when(F.col("build_type") == F.lit(FOUNDATION_BUILD), F.lit("FR")) \
            .when(F.col("build_type") == F.lit(MIGRATION_RECIPE), F.lit("MR"))


def deployment_attrs(deployments: DataFrame, with_status: bool = False, days: Sequence[str] = ("snapshot_date",)) -> DataFrame:
    """Attributes of real deployments, with the columns that say on which ``days``; a missing one is Unknown, which tells it from an account without deployment."""
    label = lambda c: fill_label(c, "Unknown", blank_is_null=True)
    return deployments.select(*days, F.col("customer_sf_account_id").alias("sf_account_id"),
                              label("type").alias("deployment_type"), label("phase").alias("deployment_phase"),
                              label("product_area").alias("deployment_product_area"),
                              label("priming_partner_name").alias("deployment_partner"),
                      *([label("overall_status").alias("deployment_overall_status")] if with_status else [])).distinct()


def sections(used: DataFrame, dep_attrs: DataFrame, customers: DataFrame, tenants: DataFrame, accounts: DataFrame,
             rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Activity (A), active-customer (B) and active-deployment (C) rows of each day with account-wide flags.

    If ``used`` has the columns of ``USE_DETAILS``, rows carry them and more about the account: a customer or deployment row
    is dated with its day, and its tenant type says what it stands for.
    """
    key = ["snapshot_date", "sf_account_id"]
    deployed = [c for c in dep_attrs.columns if c.startswith("deployment_")]
    details = USE_DETAILS if set(USE_DETAILS) <= set(used.columns) else []
    about = ["enterprise_size_group", "segment", *(ACCOUNT_DETAILS if details else [])]
    owners = tenants.where(F.col("billing_id").isNotNull()).select("billing_id", "sf_account_id").distinct()
    attrs = accounts.select("sf_account_id", *about)
    a = used.join(owners, "billing_id", "left").join(attrs, "sf_account_id", "left").join(dep_attrs, key, "left").select(
        F.lit("A").alias("src"), *key, "billing_id", "user_type",
        tool_name(F.col("_code")).alias("tool_type"),
        tool_group(F.col("_code")).alias("tool_group"),
        "customer_status", *about, *deployed, *details)
    dated = lambda kind: [F.col("snapshot_date").alias("biweekly_period"), F.lit(kind).alias("tenant_env_type")] if details else []
    b = customers.select(*key).join(attrs, "sf_account_id", "left").join(dep_attrs, key, "left") \
        .select(F.lit("B").alias("src"), *key, *about, *deployed, *dated("Production"))
    # Deployments outside the excluded segments (a NULL segment stays).
    c = dep_attrs.join(attrs, "sf_account_id", "left") \
        .where(F.col("segment").isNull() | ~F.col("segment").isin(*rules.excluded_segments)) \
        .select(F.lit("C").alias("src"), *key, *about, *deployed, *dated("N/A - Deployment"))
    rows = a.unionByName(b, allowMissingColumns=True).unionByName(c, allowMissingColumns=True)
    labelled = rows.withColumns({name: fill_label(name, "No Deployment") for name in deployed})
    # Rows without an account share no flags; their billing ids keep them from meeting in one task.
    acct = Window.partitionBy(*key, F.when(F.col("sf_account_id").isNull(), F.col("billing_id")))
    flags = {"any_activity": "A", "any_active_cust": "B", "any_active_deploy": "C"}
    columns = [*ROW_COLUMNS, *[c for c in labelled.columns if c not in ROW_COLUMNS]]
    return labelled.select(*columns, *[F.max((F.col("src") == src).cast("int")).over(acct).alias(name) for name, src in flags.items()])


def penetration_rows(tracker: DataFrame, compare: DataFrame, scopes: DataFrame, scope_inputs: DataFrame,
                     migrations: DataFrame, builds: DataFrame, tenants: DataFrame, accounts: DataFrame,
                     deployments: DataFrame, as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The sections of one day: tool activity and recipe builds in ``[M(6), d)``, customers and deployments as of ``d``."""
    d = as_date(as_of)
    w = ReportingWindow.of(d)
    activity = tool_activity(tracker, compare, scopes, scope_inputs, migrations, d, through_day=True)
    tools = customer_activity(activity, tenants, by_tool=True).withColumnRenamed("tool", "_code").drop("sf_account_id")
    recipes = (scan_window(builds, w.month(6), d).where(recipe_code().isNotNull() & F.col("customer_billing_id").isNotNull())
               .withColumns({"_code": recipe_code(), "billing_id": F.col("customer_billing_id")}))
    first_built = F.min(half_month_end(day_of("wd_event_date"))).alias("biweekly_period")
    built = resolve_status(recipes, ["billing_id", "_code"], "build_status", COMPLETED, "Not Completed", first_built).withColumns({
        "user_type": F.lit("Implementer"), "customer_status": F.lit("Migrated"), "tenant_env_type": F.lit("N/A - Build"),
        "first_created_period": F.col("biweekly_period"), "first_migrated_period": F.col("biweekly_period")})
    windowed = deployment_cohorts(deployments, d, rules, snapshot=True, keep_missing_phase=True) \
        .where(~F.col("is_excluded_scope"))
    on_day = lambda df: df.withColumn("snapshot_date", F.lit(d))
    return sections(on_day(tools.unionByName(built, allowMissingColumns=True).distinct()), deployment_attrs(on_day(windowed), with_status=True),
                    on_day(active_customers(accounts, tenants, deployments, d, rules)), tenants, accounts, rules)


# ------------------------------------------------------------------ snapshot

def real_deployment(rules: Rules = DEFAULT_RULES) -> Column:
    """Does the row have a deployment, of a phase that counts?"""
    return (~F.coalesce(F.col("deployment_phase"), F.lit("")).isin(*rules.snapshot_extra_phases, "No Deployment")
            & (F.coalesce(F.col("deployment_product_area"), F.lit("")) != F.lit("No Deployment")))


def snapshot_predicates(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Atomic row tests of the snapshot, computed once per row as Boolean columns."""
    phase = F.coalesce(F.col("deployment_phase"), F.lit(""))
    return {
        "_a": F.col("src") == F.lit("A"),
        "_b": F.col("src") == F.lit("B"),
        "_deploys": F.col("any_active_deploy") == 1,
        "_real": real_deployment(rules),
        "_impl": F.coalesce(F.col("user_type") == F.lit("Implementer"), F.lit(False))
        & (F.coalesce(F.col("segment"), F.lit("")) != F.lit(rules.implementer_excluded_segment)),
        "_cust": F.coalesce(F.col("user_type") == F.lit("Customer"), F.lit(False)),
        "_mig": F.coalesce(F.col("customer_status") == F.lit("Migrated"), F.lit(False)),
        "_init": F.coalesce(F.col("deployment_type") == F.lit(INITIAL), F.lit(False)),
        "_subs": F.coalesce(F.col("deployment_type") == F.lit(SUBSEQUENT), F.lit(False)),
        "_ct_tc_as": F.coalesce(F.col("tool_group") == F.lit("CT_TC_AS"), F.lit(False)),
        "_fr_mr": F.coalesce(F.col("tool_group") == F.lit("FR_MR"), F.lit(False)),
        **{f"_t_{code.lower()}": F.coalesce(F.col("tool_type") == F.lit(name), F.lit(False))
           for code, name in TOOL_NAMES.items()},
        "seg_all": F.lit(True),
        "seg_launch": F.upper(phase).contains("LAUNCH") | F.upper(phase).contains("EXPRESS"),
        "seg_le": F.coalesce(F.col("enterprise_size_group") == F.lit("LE"), F.lit(False)),
        "seg_me": F.coalesce(F.col("enterprise_size_group") == F.lit("ME"), F.lit(False)),
        "seg_go_partner": contains_any("deployment_partner", rules.partner_keywords),
    }


def snapshot_metrics() -> list[tuple[str, Column]]:
    """The 40 snapshot counts as (column name, row predicate over the atomic tests), in stored order."""
    c = F.col
    implementer = c("_a") & c("_impl") & c("_real")
    customer = c("_a") & c("_cust")
    metrics: list[tuple[str, Column]] = [
        ("active_customer_count", c("_b")),
        ("active_deployment_count_all", c("_deploys") & c("_real")),
        ("active_deployment_count_initial", c("_deploys") & c("_real") & c("_init")),
        ("active_deployment_count_phase_x", c("_deploys") & c("_real") & c("_subs")),
    ]
    # (name fragment, tool test, whether "used" counts exist, customer count names)
    families = [
        ("", F.lit(True), True, ("activity_customer_all", "activity_customer_all_migrated")),
        ("ct_tc_", c("_ct_tc_as"), True, ("activity_customer_ct_tc", "activity_customer_ct_tc_migrated")),
        ("fr_mr_", c("_fr_mr"), False, None),
        ("ct_", c("_t_ct"), True, ("activity_customer_ct", "activity_customer_ct_migrated")),
        ("tc_", c("_t_tc"), True, ("activity_customer_tc", "activity_customer_tc_migrated")),
        ("as_", c("_t_as"), True, ("activity_customer_as", "activity_customer_as_migrated")),
    ]
    for frag, tool, used, cust in families:
        for stage, dep in (("initial", c("_init")), ("phase_x", c("_subs"))):
            if used:
                metrics.append((f"activity_{stage}_{frag}tool_usage", implementer & tool & dep))
            metrics.append((f"activity_{stage}_{frag}migrated", implementer & tool & dep & c("_mig")))
        if cust:
            metrics.append((cust[0], customer & tool))
            metrics.append((cust[1], customer & tool & c("_mig")))
    for frag, tool in (("fr_", c("_t_fr")), ("mr_", c("_t_mr"))):
        for stage, dep in (("initial", c("_init")), ("phase_x", c("_subs"))):
            metrics.append((f"activity_{stage}_{frag}migrated", implementer & tool & dep & c("_mig")))
    return metrics


def penetration_snapshot(rows: DataFrame, registry: DataFrame | None = None,
                         rules: Rules = DEFAULT_RULES, days: DataFrame | None = None) -> DataFrame:
    """Six overlapping market segments x 40 distinct-account counts for the rows' day, or for each of ``days``.

    With ``days``, a row stands for every day from ``snapshot_date`` through ``through``; those of an account don't overlap.

    Deployment rows (C) of accounts that are active customers (B) are dropped
    after the account-wide flags were set; an account belongs to a segment if
    any of its rows matches. Rows without an account count as one account.
    """
    by = [] if days is None else ["snapshot_date", "through"]
    kept = rows.where(~((F.col("src") == F.lit("C")) & (F.col("any_active_cust") == 1)))
    atoms = snapshot_predicates(rules)
    tests = kept.select(*by, "sf_account_id", *[p.alias(n) for n, p in atoms.items()])
    metrics = snapshot_metrics()
    segment_preds = {n: F.col(n) for n in atoms if n.startswith("seg_")}
    flags = entity_flags(tests, [*by, "sf_account_id"], {**segment_preds, **dict(metrics)})
    if registry is None:
        registry = rows.sparkSession.createDataFrame([], "account_id string")
    flags = mark_membership(flags, "sf_account_id", registry, "account_id", "_go") \
        .withColumn("seg_go_customer", F.coalesce(F.col("_go"), F.lit(False)).cast("int"))
    segments = list(zip(SNAPSHOT_SEGMENTS, ["seg_all", "seg_launch", "seg_le", "seg_me", "seg_go_partner",
                                            "seg_go_customer"]))
    return segment_counts(flags, segments, [m for m, _ in metrics], groups=days, through=None if days is None else "through")


def stored_form(snapshot: DataFrame, computed_at: datetime) -> DataFrame:
    """Daily snapshots as they are stored: counts plus comment, window start, compute time and day."""
    day = F.col("snapshot_date")
    return snapshot.select(
        *[c for c in snapshot.columns if c != "snapshot_date"], F.lit("rolling 6-month window").alias("comments"),
        F.add_months(F.trunc(day, "MM"), -5).alias("window_start"),
        F.lit(computed_at).cast("timestamp").alias("computed_at"), day)


def snapshot_day(rows: DataFrame, as_of, computed_at: datetime, registry: DataFrame | None = None,
                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The stored form of one day's snapshot."""
    return stored_form(penetration_snapshot(rows, registry, rules).withColumn("snapshot_date", F.lit(as_date(as_of))), computed_at)


def require_complete(snapshots: DataFrame) -> None:
    """Raise unless every day has exactly one row of each segment."""
    days = snapshots.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_set("market_segment")).alias("segments"))
    expected = F.array(*[F.lit(s) for s in sorted(SNAPSHOT_SEGMENTS)])
    wrong = days.where((F.col("n") != len(SNAPSHOT_SEGMENTS)) | (F.col("segments") != expected)).agg(F.count(F.lit(1)), F.min("snapshot_date")).first()
    if wrong[0]:
        raise RuntimeError(f"{wrong[0]} incomplete snapshots, the first of {wrong[1]}")


# ------------------------------------------------------- reports on snapshots

DENOMINATORS = ["active_customer_count", "active_deployment_count_all", "active_deployment_count_initial",
                "active_deployment_count_phase_x"]
# KPI numerators and the denominator each is a share of: all tools, the group of change tools, single tools and recipes.
KPI_NUMERATORS = [
    ("activity_initial_tool_usage", "active_deployment_count_initial"),
    ("activity_initial_migrated", "active_deployment_count_initial"),
    ("activity_phase_x_tool_usage", "active_deployment_count_phase_x"),
    ("activity_phase_x_migrated", "active_deployment_count_phase_x"),
    ("activity_initial_ct_tc_tool_usage", "active_deployment_count_initial"),
    ("activity_initial_ct_tc_migrated", "active_deployment_count_initial"),
    ("activity_phase_x_ct_tc_tool_usage", "active_deployment_count_phase_x"),
    ("activity_phase_x_ct_tc_migrated", "active_deployment_count_phase_x"),
    ("activity_initial_ct_tool_usage", "active_deployment_count_initial"),
    ("activity_initial_tc_tool_usage", "active_deployment_count_initial"),
    ("activity_initial_as_tool_usage", "active_deployment_count_initial"),
    ("activity_initial_fr_mr_migrated", "active_deployment_count_initial"),
    ("activity_phase_x_ct_tool_usage", "active_deployment_count_phase_x"),
    ("activity_phase_x_tc_tool_usage", "active_deployment_count_phase_x"),
    ("activity_phase_x_as_tool_usage", "active_deployment_count_phase_x"),
    ("activity_phase_x_fr_mr_migrated", "active_deployment_count_phase_x"),
    ("activity_customer_ct", "active_customer_count"),
    ("activity_customer_tc", "active_customer_count"),
    ("activity_customer_as", "active_customer_count"),
    ("activity_customer_ct_tc", "active_customer_count"),
    ("activity_customer_ct_tc_migrated", "active_customer_count"),
]


def kpi_period(as_of) -> tuple[date, date]:
    """The last reporting period: the previous month until the 15th, else the first half of this month."""
    w = ReportingWindow.of(as_of)
    return (w.month(1), w.month(0)) if w.as_of.day <= 15 else (w.month(0), w.cut)


def penetration_kpis(snapshots: DataFrame, as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per segment over the last period: averaged denominators, maximum numerators, percentages, targets.

    A percentage is ``100 * max(numerator) / avg(denominator)``, not a mean of daily ratios.
    """
    lo, hi = kpi_period(as_of)
    period = snapshots.where((F.col("snapshot_date") >= F.lit(lo)) & (F.col("snapshot_date") < F.lit(hi)))
    rolled = period_rollup(period, ["market_segment"], DENOMINATORS, [n for n, _ in KPI_NUMERATORS])
    pct = [safe_ratio(n, d, 100.0, 2).alias(f"{n}_pct") for n, d in KPI_NUMERATORS]
    targets = [F.round(F.lit(rules.target_share) * F.col(d)).cast("bigint").alias(f"target_{name}")
               for name, d in (("initial", "active_deployment_count_initial"),
                               ("phase_x", "active_deployment_count_phase_x"),
                               ("customer", "active_customer_count"))]
    return rolled.select(F.lit(lo).alias("period_start"), F.lit(hi).alias("period_end"), "*", *pct, *targets)


def adoption_trend(snapshots: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Month x segment x seven adoption metrics with target and month-over-month change.

    Months ``[M(6), M(0))``; per month the denominator is averaged and the
    numerator maximised over the days present, then the metric table is
    unpivoted with one ``inline`` and the change taken against the previous month.
    """
    w = ReportingWindow.of(as_of)
    s = snapshots.where((F.col("snapshot_date") >= F.lit(w.month(6))) & (F.col("snapshot_date") < F.lit(w.month(0))))
    s = s.withColumn("month", F.trunc("snapshot_date", "MM"))
    specs = []
    for order, section, name, family, kind, target in TREND_METRICS:
        if section == "Customer":
            num, den = "activity_customer_ct_tc", "active_customer_count"
        else:
            stage = "initial" if section == "Initial" else "phase_x"
            num = f"activity_{stage}_{family}_{'migrated' if kind == 'migrated' else 'tool_usage'}"
            den = f"active_deployment_count_{stage}"
        specs.append((order, section, name, target, num, den))
    nums = sorted({sp[4] for sp in specs})
    dens = sorted({sp[5] for sp in specs})
    monthly = period_rollup(s, ["month", "market_segment"], dens, nums)
    structs = F.array(*[F.struct(F.lit(o).alias("metric_order"), F.lit(sec).alias("section"),
                                 F.lit(nm).alias("metric"), F.lit(t).alias("target_pct"),
                                 F.col(num).cast("double").alias("numerator"),
                                 F.col(den).cast("double").alias("denominator"))
                        for o, sec, nm, t, num, den in specs])
    long = monthly.select("month", "market_segment", F.inline(structs))
    long = long.withColumn("pct", safe_ratio("numerator", "denominator", 100.0))
    long = period_change(long, ["market_segment", "metric_order"], "month", "pct")
    return long.withColumn("change_up", F.when(F.col("change") >= 0, F.col("change"))) \
               .withColumn("change_down", F.when(F.col("change") < 0, F.abs(F.col("change"))))


def snapshot_coverage(snapshots: DataFrame, first: date, last: date) -> DataFrame:
    """Per segment the stored days from ``first`` to ``last``: how many, the first and last one, and how many are missing."""
    found = snapshots.where(F.col("snapshot_date").between(F.lit(first), F.lit(last))).groupBy("market_segment").agg(
        F.count(F.lit(1)).alias("total_days"), F.min("snapshot_date").alias("first_date"), F.max("snapshot_date").alias("last_date"),
        F.count_distinct("snapshot_date").alias("_days"))
    missing = F.lit((last - first).days + 1).cast("bigint") - F.col("_days")
    return found.withColumn("missing_days", missing).drop("_days")


DRIFT_METRICS = ["active_customer_count", "active_deployment_count_all", "activity_initial_tool_usage",
                 "activity_initial_migrated"]


def snapshot_validation(snapshots: DataFrame, as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Completeness of a stored day and its day-over-day moves per segment and metric.

    Complete when the day has exactly the six expected segments, one row each.
    A move is flagged above the threshold, or when the previous value is 0
    (its percentage is then NULL). The previous day is joined by date, not by
    row order, so a missing day yields no comparison rather than a wrong one.
    """
    d = as_date(as_of)
    day = snapshots.where(F.col("snapshot_date") == F.lit(d))
    prev = snapshots.where(F.col("snapshot_date") == F.date_sub(F.lit(d), 1))
    expected = F.array(*[F.lit(s) for s in SNAPSHOT_SEGMENTS])
    check = day.agg(F.count(F.lit(1)).alias("_rows"), F.collect_set("market_segment").alias("_segs"))
    complete = check.select(((F.col("_rows") == len(SNAPSHOT_SEGMENTS))
                             & (F.size(F.array_except(expected, F.col("_segs"))) == 0)
                             & (F.size(F.array_except(F.col("_segs"), expected)) == 0)).alias("c")).scalar()

    def longform(df, value):
        return df.select("market_segment", F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias(value)) for m in DRIFT_METRICS
        ])).alias("_m")).select("market_segment", "_m.metric", f"_m.{value}")

    # Every expected segment and metric gets a row, so that a missing day shows as incomplete.
    wanted = snapshots.sparkSession.createDataFrame([(s, m) for s in SNAPSHOT_SEGMENTS for m in DRIFT_METRICS], "market_segment string, metric string")
    cur = wanted.join(longform(day, "value"), ["market_segment", "metric"], "full")
    old = longform(prev, "prev_value")
    joined = cur.join(old, ["market_segment", "metric"], "left")
    change = F.when(F.col("prev_value") != 0,
                    F.round(F.lit(100.0) * (F.col("value") - F.col("prev_value")) / F.col("prev_value"), 2))
    flagged = F.when(F.col("prev_value").isNull() | F.col("value").isNull(), F.lit(None).cast("boolean")) \
               .when(F.col("prev_value") == 0, F.lit(True)) \
               .otherwise(F.abs(F.col("value") - F.col("prev_value")) > F.lit(rules.drift_threshold) * F.col("prev_value"))
    return joined.select(F.lit(d).alias("snapshot_date"), "market_segment", "metric", "value", "prev_value",
                         change.alias("change_pct"), flagged.alias("flagged"), complete.alias("complete"))
