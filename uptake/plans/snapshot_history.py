"""Penetration rows for every day of a range, from one read of the logs.

All days of a month look back to the same first day, so within a month a log row counts from the day after it was
logged until the month ends. Rows are therefore reduced to the first day from which they count, per key and month. What
is known of an account changes on few days, and only for the periods between them its rows are repeated. The reduced rows of a day of logs never change afterwards, so they can be
stored: a new day's snapshot then needs one day of logs.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_RULES, INITIAL, LAUNCH_EXPRESS, PUSH_EVENT, USER_TYPES, Rules
from ..functions.periods import add_months, day_of
from ..functions.text import fill_label
from .deployments import ACTIVE_OR_COMPLETE, eligible_accounts, excluded_scope, production_tenants
from .penetration import deployment_attrs, recipe_code, tool_group, tool_name

#: What tells log uses apart; those that a kind of use lacks are NULL.
USE_KEYS = ["kind", "user_type", "owner", "instance", "scope"]


def _inside(df: DataFrame, since: Column, until: Column, first: date, last: date) -> DataFrame:
    """Rows with the part of their days that lies inside the range, as ``since`` and ``until``; none where either is NULL."""
    df = df.where(since.isNotNull() & until.isNotNull())
    return df.withColumns({"since": F.greatest(since, F.lit(first)), "until": F.least(until, F.lit(last))}).where(F.col("since") <= F.col("until"))


def log_uses(tracker: DataFrame, compare: DataFrame, scopes: DataFrame, scope_inputs: DataFrame, migrations: DataFrame,
             builds: DataFrame, by: str | None = None) -> DataFrame:
    """The logs reduced to what the snapshots need: each key once per month in which it was logged.

    ``kind`` is a tool or recipe code, ``feed`` (an input instance feeds a scope) or ``push`` (a scope was pushed). A row
    counts from the day ``since`` on, as long as a report looks back to ``month``. With ``by``, a name for the day on which
    rows were logged, keys are reduced within each such day.
    """
    def reduced(log: DataFrame, kind, check_time: bool = False, **keys) -> DataFrame:
        day = day_of("wd_event_date")
        logged = [day, F.col("time").cast("date") if check_time else day]
        known = day.isNotNull() & (F.col("time").isNotNull() if check_time else F.lit(True))
        values = [F.col(c) if isinstance(c, str) else c for c in (keys.get(k, F.lit(None).cast("string")) for k in USE_KEYS[1:])]
        return log.where(known).select(kind.alias("kind"), *[v.alias(k) for k, v in zip(USE_KEYS[1:], values)], F.trunc(F.least(*logged), "MM").alias("month"),
                                       F.date_add(F.greatest(*logged), 1).alias("since"), *([day.alias(by)] if by else []))

    users = F.col("user_type").isin(*USER_TYPES)
    pushes = migrations.where((F.col("event_type") == F.lit(PUSH_EVENT)) & F.col("event_id").isNotNull())
    recipes = builds.where(recipe_code().isNotNull() & F.col("customer_billing_id").isNotNull())
    parts = [
        reduced(tracker.where(users), F.lit("CT"), True, user_type="user_type", owner=F.lower("tenant"), instance="change_tracker_wid"),
        reduced(compare.where(users), F.lit("TC"), True, user_type="user_type", owner=F.lower("tenant"), instance="tenant_compare_scope_wid"),
        reduced(scopes.where(users), F.lit("AS"), True, user_type="user_type", owner=F.lower("tenant_name"), instance="scope_external_id"),
        reduced(scope_inputs, F.lit("feed"), instance="input_id", scope="scope_external_id"),
        reduced(pushes, F.lit("push"), scope="source_object_id"),
        reduced(recipes, recipe_code(), owner="customer_billing_id"),
    ]
    return reduce(DataFrame.unionByName, parts).groupBy(*USE_KEYS, "month", *([by] if by else [])).agg(F.min("since").alias("since"))


def _counting(uses: DataFrame, first: date, last: date) -> DataFrame:
    """Log uses once per month of the range that they count in, with the first day (``since``) from which they do."""
    months = [first.replace(day=1)]
    while add_months(months[-1], 1) <= last:
        months.append(add_months(months[-1], 1))
    counts = lambda m: (F.col("month") >= F.add_months(m, -6)) & (F.col("since") <= F.last_day(m))
    return uses.withColumn("_of", F.explode(F.filter(F.array(*[F.lit(m) for m in months]), counts))) \
               .select(*USE_KEYS, F.col("_of").alias("month"), F.greatest("_of", "since").alias("since"))


def tool_use_spans(uses: DataFrame, tenants: DataFrame, first: date, last: date) -> DataFrame:
    """Days on which each billing id and user type had used a tool in the six months before, and since when it had migrated."""
    counting = _counting(uses, first, last)
    of_kind = lambda *kinds: counting.where(F.col("kind").isin(*kinds))
    bridge = of_kind("feed").groupBy("scope", "instance", "month").agg(F.min("since").alias("since"))
    pushed = of_kind("push").groupBy("scope", "month").agg(F.min("since").alias("migrated"))
    fed = bridge.join(pushed, ["scope", "month"]) \
        .groupBy("instance", "month").agg(F.min(F.greatest("since", "migrated")).alias("migrated"))

    def events(*kinds):
        return of_kind(*kinds).groupBy("kind", "user_type", "owner", "instance", "month").agg(F.min("since").alias("since"))

    tools = events("CT", "TC").join(fed, ["instance", "month"], "left").withColumn("until", F.last_day("month"))
    # A scope is ad hoc until the first day on which a tool input feeds it.
    covered = bridge.groupBy(F.col("scope").alias("instance"), "month").agg(F.date_sub(F.min("since"), 1).alias("until"))
    adhoc = events("AS").join(covered, ["instance", "month"], "left") \
        .join(pushed.withColumnRenamed("scope", "instance"), ["instance", "month"], "left") \
        .withColumn("until", F.coalesce("until", F.last_day("month"))).where(F.col("since") <= F.col("until"))
    migrated = F.when(F.col("migrated").isNotNull(), F.greatest("since", "migrated"))
    cells = tools.unionByName(adhoc).groupBy(F.col("kind").alias("_code"), "user_type", F.col("owner").alias("_tkey"), "month", "until") \
        .agg(F.min("since").alias("since"), F.min(F.when(migrated <= F.col("until"), migrated)).alias("migrated"))
    names = tenants.where(F.col("billing_id").isNotNull()).select(F.lower("tenant_name").alias("_tkey"), "billing_id").distinct()
    return _inside(cells.join(names, "_tkey"), F.col("since"), F.col("until"), first, last) \
        .select("billing_id", "user_type", "_code", "since", "until", "migrated")


def build_spans(uses: DataFrame, first: date, last: date) -> DataFrame:
    """Days on which each billing id had built with a recipe in the six months before."""
    cells = _counting(uses, first, last).where(F.col("kind").isin("FR", "MR")) \
        .groupBy(F.col("owner").alias("billing_id"), F.col("kind").alias("_code"), "month").agg(F.min("since").alias("since"))
    return _inside(cells, F.col("since"), F.last_day("month"), first, last) \
        .select("billing_id", F.lit("Implementer").alias("user_type"), "_code", "since", "until", F.col("since").alias("migrated"))


def deployment_spans(deployments: DataFrame, first: date, last: date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Deployments with the days on which they are in the snapshot's window, without excluded phases and products.

    Initial ones, Launch Express aside, count from the sixth to the twelfth month after their start; others that are
    active count for the first six.
    """
    start = F.col("deployment_start_date")
    later = (F.col("type") != F.lit(INITIAL)) | (F.col("phase") == F.lit(LAUNCH_EXPRESS))
    next_month = F.when(start == F.trunc(start, "MM"), start).otherwise(F.date_add(F.last_day(start), 1))
    counted = F.when(later, F.col("overall_status") == F.lit("Active")).otherwise(F.col("type") == F.lit(INITIAL))
    kept = deployments.where(F.col("overall_status").isin(*ACTIVE_OR_COMPLETE) & counted & ~excluded_scope(rules))
    since = F.when(later, start).otherwise(F.add_months(next_month, 6))
    until = F.last_day(F.add_months(start, F.when(later, F.lit(6)).otherwise(F.lit(12))))
    return _inside(kept, since, until, first, last)


def customer_spans(accounts: DataFrame, tenants: DataFrame, deployments: DataFrame, first: date, last: date,
                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Accounts in the customer denominator with the days at whose midnight a production tenant of theirs is alive."""
    start = F.col("tenant_start_date")
    since = F.when(start == start.cast("date").cast("timestamp_ntz"), start.cast("date")).otherwise(F.date_add(start.cast("date"), 1))
    until = F.coalesce(F.col("tenant_expire_date").cast("date"), F.lit(last))
    live = _inside(production_tenants(tenants), since, until, first, last).select("sf_account_id", "since", "until").distinct()
    return eligible_accounts(accounts, deployments, rules).select("sf_account_id").join(live, "sf_account_id")


def penetration_rows_between(uses: DataFrame, tenants: DataFrame, accounts: DataFrame, deployments: DataFrame,
                             first: date, last: date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """What ``penetration_rows`` has for the snapshots of every day from ``first`` to ``last``, both included.

    Little changes about an account from one day to the next. A row therefore stands for all days from ``snapshot_date``
    through ``through``, between two changes of its account. A tool may have a row of either status, as for several billing
    ids. ``uses`` holds the ``log_uses`` of the logs from six months before ``first``'s month up to the day before ``last``.
    """
    about = accounts.select("sf_account_id", F.struct("enterprise_size_group", "segment").alias("about")).where(F.col("sf_account_id").isNotNull())
    # The files of these tables are far smaller than their rows, so Spark would take them to fit into a broadcast.
    uses, tenants, accounts, deployments = (df.hint("merge") for df in (uses, tenants, accounts, deployments))
    owners = tenants.where(F.col("billing_id").isNotNull()).select("billing_id", "sf_account_id").distinct()
    used = tool_use_spans(uses, tenants, first, last).unionByName(build_spans(uses, first, last)).join(owners, "billing_id", "left")
    deployed = deployment_attrs(deployment_spans(deployments, first, last, rules), days=("since", "until"))
    customers = customer_spans(accounts, tenants, deployments, first, last, rules).withColumn("customer", F.lit(True))
    facts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [used, deployed, customers, about])

    # Rows without an account have nothing to do with each other; what else they hold keeps them from meeting in one task.
    no_account = F.col("sf_account_id").isNull()
    facts = facts.withColumn("_alone", F.when(no_account, F.struct("billing_id", "deployment_partner")))
    account = Window.partitionBy("sf_account_id", "_alone")
    changes = F.flatten(F.collect_set(F.array("since", F.date_add("until", 1), "migrated")).over(account))
    every_day = F.sequence(F.lit(first), F.lit(last + timedelta(days=1)))
    facts = facts.withColumns({"_changes": changes, "_about": F.collect_set("about").over(account)}) \
                 .where(F.col("since").isNotNull()) \
                 .withColumn("_changes", F.when(no_account, every_day).otherwise(F.sort_array(F.array_distinct(F.array_compact("_changes")))))
    periods = F.transform("_changes", lambda day, i: F.struct(day.alias("snapshot_date"), F.date_sub(F.get("_changes", i + 1), 1).alias("through")))
    names = [c for c in deployed.columns if c.startswith("deployment_")]
    status = F.when(F.col("migrated") <= F.col("snapshot_date"), F.lit("Migrated")).otherwise(F.lit("Created Only"))
    states = facts.select("*", F.inline(F.filter(periods, lambda p: p["snapshot_date"].between(F.col("since"), F.col("until"))))) \
        .groupBy("sf_account_id", "_alone", "snapshot_date", "through").agg(
            F.first("_about").alias("_about"), F.count("customer").alias("_customer"),
            F.collect_set(F.when(F.col("_code").isNotNull(), F.struct("user_type", "_code", status.alias("customer_status")))).alias("_used"),
            F.collect_set(F.when(F.col(names[0]).isNotNull(), F.struct(*names))).alias("_deployed"))

    # Deployments count outside the excluded segments (a NULL segment stays).
    counts = lambda about: F.coalesce(~about["segment"].isin(*rules.excluded_segments), F.lit(True))
    deploys = (F.size("_deployed") > 0) & ((F.size("_about") == 0) | F.exists("_about", counts))
    source = lambda src, holds: F.when(holds, F.array(F.struct(F.lit(src).alias("src"), *[F.lit(None).cast("string").alias(c) for c in ("user_type", "_code", "customer_status")]))) \
        .otherwise(F.array())
    return (states.withColumns({"any_active_cust": (F.col("_customer") > 0).cast("int"), "any_active_deploy": deploys.cast("int")})
            .withColumn("_of", F.explode_outer("_about")).withColumn("_to", F.explode_outer("_deployed"))
            .select("snapshot_date", "through", "sf_account_id", "_of.*", *[fill_label(F.col("_to")[c], "No Deployment").alias(c) for c in names],
                    "any_active_cust", "any_active_deploy", F.inline(F.concat(
                        F.transform("_used", lambda u: F.struct(F.lit("A").alias("src"), u["user_type"].alias("user_type"), u["_code"].alias("_code"), u["customer_status"].alias("customer_status"))),
                        source("B", F.col("any_active_cust") == 1), source("C", F.col("_to").isNotNull() & counts(F.col("_of"))))))
            .withColumns({"tool_type": tool_name(F.col("_code")), "tool_group": tool_group(F.col("_code"))}).drop("_code"))
