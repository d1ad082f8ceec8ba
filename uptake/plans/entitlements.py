"""Entitled customers, current deployments by product area, and the blended penetration over both warehouses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.aggregates import safe_ratio
from ..operators.joins import join_prefix


def explode_delimited(df: DataFrame, col: str, sep: str = ";", out: str = "product_area") -> DataFrame:
    """One row per trimmed, non-empty token of a delimited list.

    A NULL list gives one row with a NULL token; an empty list gives none.
    """
    tokens = F.split(F.col(col), F.lit(sep))
    exploded = df.select("*", F.posexplode_outer(tokens).alias("_pos", "_tok"))
    tok = F.regexp_replace(F.col("_tok"), r"^\s+|\s+$", "")
    kept = exploded.where(F.col(col).isNull() | (tok != F.lit("")))
    return kept.withColumn(out, F.when(F.col(col).isNotNull(), tok)) \
               .withColumn("area_position", (F.col("_pos") + 1).cast("int")).drop("_pos", "_tok")


def current_versions(versions: DataFrame) -> DataFrame:
    """The current version of each deployment (``current_flag = 'Y'``)."""
    return versions.where(F.col("current_flag") == F.lit("Y"))


def entitled_customers(entitlements: DataFrame, versions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Deployed entitlements with a tenant prefix and go-live date x current deployments x product area.

    Deployment versions carry the 15-character account id, entitlements and
    accounts the 18-character one; they match on the first 15 characters.
    """
    live = entitlements.where((F.col("deployment_status") == F.lit("Deployed"))
                              & F.col("customer_tenant_prefix").isNotNull()
                              & F.col("initial_go_live_date").isNotNull())
    deps = explode_delimited(current_versions(versions).withColumnRenamed("product_area", "areas"), "areas")
    joined = join_prefix(live, deps, "account_id", "customer_id")
    acc = accounts.select(F.col("sf_account_id").alias("long_account_id"), "account_name")
    return join_prefix(joined, acc, "account_id", "long_account_id").select(
        "account_id", "long_account_id", "account_name", "customer_tenant_prefix", "initial_go_live_date",
        "deployment_id", "deployment_type", "deployment_phase", "overall_status", "product_area",
        "area_position").distinct()


def customer_deployments(versions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Current deployments x product area, with the 18-character account id when it is known (any status)."""
    deps = explode_delimited(current_versions(versions).withColumnRenamed("product_area", "areas"), "areas")
    acc = accounts.select(F.col("sf_account_id").alias("long_account_id"), "account_name")
    return join_prefix(deps, acc, "customer_id", "long_account_id").select(
        "customer_id", "long_account_id", "account_name", "deployment_id", "deployment_partner_name",
        "deployment_type", "deployment_phase", "overall_status", "product_area",
        "area_position")


def blended_penetration(entitled: DataFrame, tool_accounts: DataFrame) -> DataFrame:
    """Share of accounts that are entitled or used a tool, that used a tool: overall and per tool.

    The two results come from different warehouses and are blended on the
    18-character account id (a full outer join in effect: every account of
    either side counts once). ``Any tool`` reports the accounts with any tool
    and all entitled accounts; each tool row the accounts using that tool and
    how many of them are entitled.

    Both inputs are read once: their rows are tagged and unioned, a window per
    account (a handful of rows each: its tools and its entitlement) spreads
    the account's entitled and any-tool flags, and one aggregation counts the
    overall and per-tool cells. The denominator comes from the overall cell
    through a window over the few result rows.
    """
    ent = entitled.where(F.col("long_account_id").isNotNull()) \
                  .select(F.col("long_account_id").alias("sf_account_id"), F.lit(None).cast("string")
                          .alias("tool_type"), F.lit(1).alias("_ent"), F.lit(0).alias("_tool"))
    used = tool_accounts.where(F.col("sf_account_id").isNotNull()) \
                        .select("sf_account_id", "tool_type", F.lit(0).alias("_ent"), F.lit(1).alias("_tool"))
    acct = Window.partitionBy("sf_account_id")
    tagged = ent.unionByName(used).select(
        "sf_account_id", "tool_type", "_tool",
        F.max("_ent").over(acct).alias("entitled"), F.max("_tool").over(acct).alias("any_tool"))
    cells = tagged.select("sf_account_id", "entitled", F.inline(F.array(
        F.struct(F.lit(True).alias("_overall"), F.lit(None).cast("string").alias("_tool_type"),
                 F.col("any_tool").alias("_has"), F.lit(True).alias("_keep")),
        F.struct(F.lit(False).alias("_overall"), F.col("tool_type").alias("_tool_type"), F.lit(1).alias("_has"),
                 (F.col("_tool") == 1).alias("_keep"))))).where("_keep").drop("_keep").distinct()
    counts = cells.groupBy("_overall", "_tool_type").agg(
        F.sum("_has").cast("bigint").alias("tool_accounts"),
        F.sum("entitled").cast("bigint").alias("entitled_accounts"),
        F.count(F.lit(1)).alias("_accounts"))
    n = F.max(F.when(F.col("_overall"), F.col("_accounts"))).over(Window.partitionBy())
    return counts.select(
        F.when(F.col("_overall"), F.lit("Any tool")).otherwise(F.col("_tool_type")).alias("tool_type"),
        "tool_accounts", "entitled_accounts", n.alias("accounts"),
        safe_ratio("tool_accounts", n, 100.0, 2).alias("penetration_pct"))
