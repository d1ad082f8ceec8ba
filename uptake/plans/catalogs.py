"""Implementation-type catalogs flattened from nested payload records.

The payload table is small and fixed, but every step is still a DataFrame
transform (``posexplode``, ``explode``, ``min_by``), so nothing is collected
to the driver and the same code serves a payload table of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_marker

COMPONENTS = "implementationComponentsForImplementationType"


def catalog_record_rows(payloads: DataFrame) -> DataFrame:
    """One row per element of each payload's ``data`` array, with its payload id and 0-based position."""
    return payloads.select("payload_id", F.posexplode("data").alias("pos", "rec"))


def _size0(c):
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c))


def catalog_records(payloads: DataFrame) -> DataFrame:
    """Payload records flattened to their scalar fields, uncleaned, with component and member counts."""
    r = F.col("rec")
    return catalog_record_rows(payloads).select(
        "payload_id", F.col("pos").cast("int").alias("pos"),
        r["implementationType"]["descriptor"].alias("descriptor"),
        r["moduleName"].alias("module"),
        r["OX20Enabled"].alias("ox_enabled"),
        r["migrateableBehavior"]["descriptor"].alias("migrateable"),
        r["composite"].alias("composite"),
        r["implementationTypeIsEndOfLifeForVersion"].alias("end_of_life"),
        _size0(r[COMPONENTS]).cast("int").alias("components"),
        (_size0(r["specificTypes"]) + _size0(r["relatedNon_PrimaryTypes"])).cast("int").alias("members"),
    )


def live_records(payloads: DataFrame, composite: bool) -> DataFrame:
    """Records that are not end-of-life and are (or are not) composite; NULL in either flag excludes."""
    r = F.col("rec")
    return catalog_record_rows(payloads).where(
        (r["implementationTypeIsEndOfLifeForVersion"] == F.lit(False)) & (r["composite"] == F.lit(composite)))


def type_catalog(payloads: DataFrame) -> DataFrame:
    """One row per cleaned type name of live, non-composite records; the earliest record supplies the rest."""
    r = F.col("rec")
    recs = live_records(payloads, composite=False).select(
        "payload_id", "pos",
        strip_marker(r["implementationType"]["descriptor"]).alias("implementation_type"),
        F.coalesce(F.replace(r["moduleName"], F.lit(" *"), F.lit("")), F.lit("")).alias("module"),
        F.coalesce(r["OX20Enabled"], F.lit(False)).alias("ox_enabled"),
        F.coalesce(r["migrateableBehavior"]["descriptor"], F.lit("")).alias("migrateable"),
    )
    first = recs.groupBy("implementation_type").agg(
        F.min_by(F.struct("module", "ox_enabled", "migrateable"), F.struct("payload_id", "pos")).alias("_f"))
    return first.select("implementation_type", "_f.module", "_f.ox_enabled", "_f.migrateable")


def composite_catalog(payloads: DataFrame) -> DataFrame:
    """Cleaned member type names of live composite records, one row per array element (duplicates kept)."""
    r = F.col("rec")
    members = F.concat(F.coalesce(r["relatedNon_PrimaryTypes"], F.array()),
                       F.coalesce(r["specificTypes"], F.array()))
    return live_records(payloads, composite=True) \
        .select(F.explode(members).alias("m")) \
        .select(strip_marker(F.col("m")["descriptor"]).alias("composite_type"))


def component_catalog(payloads: DataFrame) -> DataFrame:
    """One row per cleaned component name; ``Migrateable`` if any live non-composite parent says so.

    Otherwise the smallest behaviour string among its parents ('' when a parent has none).
    """
    r = F.col("rec")
    pairs = live_records(payloads, composite=False).select(
        F.explode(F.coalesce(r[COMPONENTS], F.array())).alias("c"),
        F.coalesce(r["migrateableBehavior"]["descriptor"], F.lit("")).alias("behaviour"))
    named = pairs.select(strip_marker(F.col("c")["descriptor"]).alias("component_name"), "behaviour")
    return named.groupBy("component_name").agg(
        F.when(F.bool_or(F.col("behaviour") == F.lit("Migrateable")), F.lit("Migrateable"))
         .otherwise(F.min("behaviour")).alias("migrateable"))
