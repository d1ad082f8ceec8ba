"""The append-only programme registry of account ids from two opportunity sources."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_RULES, Rules
from ..functions.text import contains_any, upper_key


def programme_accounts(opportunities: DataFrame, keywords: Sequence[str] = DEFAULT_RULES.partner_keywords,
                       exact: Sequence[str] | None = None) -> DataFrame:
    """Distinct account ids whose selected package contains a keyword (or, if ``exact`` is given, equals one)."""
    pkg = F.col("selected_package")
    cond = pkg.isin(*exact) if exact else contains_any(pkg, keywords)
    return opportunities.where(cond & F.col("account_id").isNotNull()).select("account_id").distinct()


def _spelled(ids: DataFrame, alias: str) -> DataFrame:
    """One row per upper-cased trimmed id; the last spelling (largest trimmed value) wins."""
    key = upper_key("account_id")
    return ids.where(key.isNotNull()).groupBy(key.alias("_key")).agg(F.max(F.trim("account_id")).alias(alias))


def registry_candidates(primary: DataFrame, secondary: DataFrame | None = None) -> DataFrame:
    """Programme ids tagged ``both``, ``primary`` or ``secondary``; the primary's spelling wins."""
    p = _spelled(primary, "_p")
    if secondary is None:
        return p.select("_key", F.col("_p").alias("account_id"), F.lit("primary").alias("source"))
    s = _spelled(secondary, "_s")
    both = p.join(s, "_key", "full")
    source = F.when(F.col("_p").isNotNull() & F.col("_s").isNotNull(), F.lit("both")) \
              .when(F.col("_p").isNotNull(), F.lit("primary")).otherwise(F.lit("secondary"))
    return both.select("_key", F.coalesce("_p", "_s").alias("account_id"), source.alias("source"))


def split_valid(candidates: DataFrame, rules: Rules = DEFAULT_RULES) -> tuple[DataFrame, DataFrame]:
    """Ids of 15-18 letters or digits, and the rejects."""
    ok = F.col("account_id").rlike(rules.account_id_pattern)
    return candidates.where(ok), candidates.where(~ok)


def new_registry_rows(primary: DataFrame, secondary: DataFrame | None, existing: DataFrame | None,
                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Valid candidate ids not yet in the registry (compared upper-cased and trimmed)."""
    valid, _ = split_valid(registry_candidates(primary, secondary), rules)
    if existing is not None:
        known = existing.select(upper_key("account_id").alias("_key")).distinct()
        valid = valid.join(known, "_key", "left_anti")
    return valid.select("account_id", "source")


REGISTRY_SCHEMA = "account_id string, source string, first_seen_at timestamp_ntz, snapshot_date date"


def stamped(rows: DataFrame, now: datetime) -> DataFrame:
    return rows.select("account_id", "source", F.lit(now).cast("timestamp_ntz").alias("first_seen_at"),
                       F.lit(now.date()).alias("snapshot_date"))


def append_new_ids(primary: DataFrame, secondary: DataFrame | None, path: str, now: datetime,
                   rules: Rules = DEFAULT_RULES) -> int:
    """Append the new valid programme ids to the registry at ``path`` with first-seen stamps.

    The new rows are counted once before writing; nothing is written when there
    are none, so a rerun with the same sources leaves the registry unchanged.
    Returns the number of ids appended.
    """
    from ..sources.sinks import append_rows, exists

    spark = primary.sparkSession
    existing = spark.read.schema(REGISTRY_SCHEMA).parquet(path) if exists(spark, path) else None
    rows = stamped(new_registry_rows(primary, secondary, existing, rules), now)
    from ..sources.sinks import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    rows = rows.checkpoint(eager=True)
    n = rows.count()
    if n:
        append_rows(rows, path)
    return n


def registry_summary(registry: DataFrame, accounts: DataFrame, opportunities: DataFrame, keyword: str = "GO") -> DataFrame:
    """Per source: registered ids, first and last day, how many are known accounts and how many an opportunity still names."""
    rows = registry.select("source", "snapshot_date", upper_key("account_id").alias("_key"))
    for name, ids in (("_known", accounts.select(upper_key("sf_account_id").alias("_key"))),
                      ("_named", programme_accounts(opportunities, [keyword]).select(upper_key("account_id").alias("_key")))):
        rows = rows.join(ids.where(F.col("_key").isNotNull()).distinct().withColumn(name, F.lit(1)), "_key", "left")
    return rows.groupBy("source").agg(
        F.count(F.lit(1)).alias("row_count"), F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"), F.count("_known").alias("known_accounts"),
        F.count("_named").alias("still_named"))
