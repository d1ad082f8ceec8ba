"""Load requests: which are migrateable, their monthly share by originator, and their deployment context.

A request is migrateable through the type catalog, or through the component
catalog when its type says nothing. Both catalogs are small lookups derived
from the catalog payloads; joining them to the request log keeps every
matching catalog row (the catalog's own duplicates fan out, by design).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from ..functions.periods import ReportingWindow, month_start
from ..operators.joins import mark_membership
from ..operators.windows import global_sequence, share_of_total
from ..sources.tables import scan_window
from .deployments import recent_deployments


def _norm(c: str):
    return F.lower(F.trim(F.col(c)))


def with_migrateability(requests: DataFrame, type_catalog: DataFrame, component_catalog: DataFrame) -> DataFrame:
    """Requests with their type's and component's migrateable behaviour and a ``migrateable`` flag."""
    types = type_catalog.select(_norm("implementation_type").alias("_tk"),
                                F.col("migrateable").alias("type_migrateable"))
    comps = component_catalog.select(_norm("component_name").alias("_ck"),
                                     F.col("migrateable").alias("component_migrateable"))
    r = requests.withColumn("_tk", _norm("implementation_type")).withColumn("_ck", _norm("implementation_component"))
    r = r.join(types, "_tk", "left").join(comps, "_ck", "left").drop("_tk", "_ck")
    t = F.nullif(F.lower(F.trim("type_migrateable")), F.lit(""))
    c = F.lower(F.trim("component_migrateable"))
    flag = F.when(t.isNotNull(), t == F.lit("migrateable")).otherwise(F.coalesce(c == F.lit("migrateable"),
                                                                                 F.lit(False)))
    return r.withColumn("migrateable", F.coalesce(flag, F.lit(False)))


def load_request_share(load_requests: DataFrame, type_catalog: DataFrame, component_catalog: DataFrame,
                       as_of=DEFAULT_AS_OF) -> DataFrame:
    """Migrateable requests per month (of event time) and originator in ``[M(12), M(0))``, with monthly share."""
    w = ReportingWindow.of(as_of)
    r = with_migrateability(scan_window(load_requests, w.month(12), w.month(0)), type_catalog, component_catalog)
    counts = r.where(F.col("migrateable")).groupBy(month_start("time").alias("month"), "originator") \
              .agg(F.count(F.lit(1)).alias("requests"))
    return share_of_total(counts, ["month"], "requests", "share_pct")


def load_request_usage(load_requests: DataFrame, tenants: DataFrame, accounts: DataFrame, deployments: DataFrame,
                       type_catalog: DataFrame, component_catalog: DataFrame, registry: DataFrame | None = None,
                       as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Migrateable requests of ``[M(12), M(0))`` numbered globally, with account and recent deployments.

    The tenant match is exact (case-sensitive) and outer, so unmatched requests
    stay; each request is repeated for every recent deployment of its account.
    Request numbers are assigned after the catalog joins, ordered by time,
    customer and correlation id with the other columns as tie-breakers.
    """
    w = ReportingWindow.of(as_of)
    r = with_migrateability(scan_window(load_requests, w.month(12), w.month(0)), type_catalog, component_catalog) \
        .where(F.col("migrateable")).drop("migrateable")
    order_cols = ["time", "customer", "correlation_id", "originator", "implementation_type",
                  "implementation_component", "wd_event_date", "type_migrateable", "component_migrateable"]
    r = global_sequence(r, [F.col(c).asc_nulls_last() for c in order_cols], out="request_id")
    tmap = tenants.select(F.col("tenant_name").alias("customer"), "billing_id", "sf_account_id").distinct()
    acc = accounts.select("sf_account_id", "account_name")
    deps = recent_deployments(deployments, w.month(6)).select(
        F.col("customer_sf_account_id").alias("sf_account_id"), "sf_deployment_id",
        F.col("type").alias("deployment_type"), F.col("phase").alias("deployment_phase"),
        F.col("product_area").alias("deployment_product_area"))
    if registry is None:
        registry = accounts.sparkSession.createDataFrame([], "account_id string")
    # Dimensions meet first, so requests are shuffled once, by tenant, and those of unknown tenants don't gather under a NULL account.
    known = tmap.join(acc, "sf_account_id", "left").join(deps, "sf_account_id", "left")
    known = mark_membership(known, "sf_account_id", registry, "account_id", "go_customer")
    nobody = registry.select(F.count(F.lit(1))).scalar() == 0
    out = r.join(known, "customer", "left").withColumn("go_customer", F.when(nobody, F.lit(False)).otherwise(F.col("go_customer")))
    return out.select("request_id", month_start("time").alias("month"), "time", "customer", "correlation_id",
                      "originator", "implementation_type", "implementation_component", "type_migrateable",
                      "component_migrateable", "billing_id", "sf_account_id", "account_name", "go_customer",
                      "sf_deployment_id", "deployment_type", "deployment_phase", "deployment_product_area")
