"""References between the tables: how many are missing or lead nowhere."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import tenant_key

# What is referred to, and the columns that refer to it.
REFERENCES = {
    "account": ["tenants.sf_account_id", "deployments.customer_sf_account_id"],
    "billing id": ["tenants.billing_id", "migrations.cc_billing_id", "builds.customer_billing_id"],
    "tenant": ["tracker_events.tenant", "compare_events.tenant", "scopes.tenant_name", "load_requests.customer"],
    "scope": ["scope_inputs.scope_external_id", "migrations.source_object_id"],
    "tool run": ["scope_inputs.input_id"],
}
TARGETS = {
    "account": ["accounts.sf_account_id"],
    "billing id": ["accounts.billing_id"],
    "tenant": ["tenants.tenant_name"],
    "scope": ["scopes.scope_external_id"],
    "tool run": ["tracker_events.change_tracker_wid", "compare_events.tenant_compare_scope_wid"],
}


def _values(tables: Mapping[str, DataFrame], columns: Mapping[str, list[str]]) -> DataFrame:
    """(target, reference, value) of all listed columns; a blank value is NULL, tenant names are compared as keys."""
    def of(target: str, reference: str) -> DataFrame:
        table, column = reference.split(".")
        value: Column = tenant_key(column) if target == "tenant" else F.col(column)
        return tables[table].select(F.lit(target).alias("target"), F.lit(reference).alias("reference"),
                                    F.when(F.trim(column) != "", value).alias("value"))
    return reduce(DataFrame.unionByName, [of(t, r) for t, refs in columns.items() for r in refs])


def reference_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Missing, matched and dangling values per referring column; every reference has a row, also of an empty table.

    Values are counted before they meet the targets, so a hot tenant travels as one row per task.
    """
    used = _values(tables, REFERENCES).groupBy("target", "reference", "value").agg(F.count(F.lit(1)).alias("n"))
    held = _values(tables, TARGETS).where(F.col("value").isNotNull()).select("target", "value").distinct()
    judged = used.join(held.withColumn("known", F.lit(True)), ["target", "value"], "left")
    missing, known = F.col("value").isNull(), F.col("known").isNotNull()
    total = lambda test: F.sum(F.when(test, F.col("n")).otherwise(0))
    counts = judged.groupBy("reference").agg(
        F.sum("n").alias("row_count"), total(missing).alias("missing"), total(known).alias("matched"),
        total(~missing & ~known).alias("dangling"), F.count_if(~missing & ~known).alias("dangling_values"))
    names = F.array(*[F.lit(r) for refs in REFERENCES.values() for r in refs])
    every = used.sparkSession.range(1).select(F.explode(names).alias("reference"))
    return every.join(counts, "reference", "left").na.fill(0)
