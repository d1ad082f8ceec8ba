"""Structured Streaming versions of the log jobs.

Each job reads a log dataset as a file stream with its declared schema,
checkpoints to a folder the caller names (on a cluster: under the shared
folder), and runs with ``availableNow`` so one call processes everything that
has arrived and stops; a later call resumes from the checkpoint. State lives in
the RocksDB state store, so it can exceed executor memory.

* ``tool_usage_counts``: runs and distinct instances per day and user type.
  The stateful part is a count per (day, user type, instance); each
  micro-batch appends its updated counts with the batch id, and the result is
  the latest count per key rolled up. A replayed batch rewrites identical rows,
  so reading is exactly-once even though the append is not.
* ``migration_dedup``: one row per event id, via stateful ``dropDuplicates``
  into a Parquet file sink (whose commit log makes the append exactly-once).
  No watermark, so no event is dropped for arriving late.
* ``first_seen_tenants``: each micro-batch appends only keys absent from the
  first-seen table, so a replay after a failure cannot append a key twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.schemas import SCHEMAS
from ..sources.sinks import exists

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_source(spark: SparkSession, path: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """A log dataset as a file stream with its declared schema.

    ``path`` may be a folder of Parquet files or a single file (read through a
    glob that matches only it, since file streams list folders).
    """
    if os.path.isfile(path):
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def _use_rocksdb(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def run_tool_usage_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                          files_per_trigger: int | None = None) -> None:
    """Maintain per-(day, user type, instance) run counts; append each batch's updates to ``out``."""
    _use_rocksdb(spark)
    events = stream_source(spark, source, "tracker_events", files_per_trigger)
    counts = events.groupBy("wd_event_date", "user_type", "change_tracker_wid").agg(F.count(F.lit(1)).alias("runs"))

    def append_updates(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(out)

    q = (counts.writeStream.outputMode("update").foreachBatch(append_updates)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def tool_usage_counts(spark: SparkSession, out: str) -> DataFrame:
    """Runs and distinct instances per day and user type from the appended per-instance counts."""
    log = spark.read.schema("wd_event_date string, user_type string, change_tracker_wid string, runs bigint, "
                            "batch_id bigint").parquet(out)
    latest = log.groupBy("wd_event_date", "user_type", "change_tracker_wid") \
                .agg(F.max_by("runs", "batch_id").alias("runs"))
    return latest.groupBy("wd_event_date", "user_type").agg(
        F.sum("runs").cast("bigint").alias("runs"), F.count(F.lit(1)).alias("instances"))


MIGRATION_COLUMNS = ["event_id", "migration_id", "event_type", "source_object_id", "user_type", "time",
                     "wd_event_date"]


def run_migration_dedup(spark: SparkSession, source: str, out: str, checkpoint: str,
                        files_per_trigger: int | None = None) -> None:
    """Append each event id once to the Parquet table at ``out``."""
    _use_rocksdb(spark)
    events = stream_source(spark, source, "migrations", files_per_trigger).select(*MIGRATION_COLUMNS)
    q = (events.dropDuplicates(["event_id"]).writeStream.outputMode("append").format("parquet")
         .option("path", out).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def migration_dedup(spark: SparkSession, out: str) -> DataFrame:
    """The deduplicated migration events written so far (read through the sink's commit log)."""
    return spark.read.parquet(out).select(*MIGRATION_COLUMNS)


def run_first_seen_tenants(spark: SparkSession, source: str, out: str, checkpoint: str,
                           files_per_trigger: int | None = None) -> None:
    """Append each new tenant key once, with its earliest time in the batch that first shows it.

    An earlier time (or the first one, after rows without a time) in a later batch is appended as a correction;
    :func:`first_seen_tenants` takes the smallest.
    """
    events = stream_source(spark, source, "tracker_events", files_per_trigger)
    key = F.lower(F.trim(F.col("tenant")))
    keyed = events.where(key.isNotNull() & (key != F.lit(""))).select(key.alias("tenant_key"), "time")

    def append_new(batch: DataFrame, batch_id: int) -> None:
        firsts = batch.groupBy("tenant_key").agg(F.min("time").alias("first_seen"))
        if exists(spark, out):
            known = first_seen_tenants(spark, out).select("tenant_key", F.col("first_seen").alias("_before"), F.lit(True).alias("_known"))
            earlier = F.col("first_seen") < F.coalesce("_before", F.lit("9999-12-31").cast("timestamp_ntz"))
            firsts = firsts.join(known, "tenant_key", "left").where(F.col("_known").isNull() | earlier).select("tenant_key", "first_seen")
        firsts.write.mode("append").parquet(out)

    q = (keyed.writeStream.foreachBatch(append_new).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def first_seen_tenants(spark: SparkSession, out: str) -> DataFrame:
    """One row per tenant key with its smallest time so far; NULL while no row had one."""
    log = spark.read.schema("tenant_key string, first_seen timestamp_ntz").parquet(out)
    return log.groupBy("tenant_key").agg(F.min("first_seen").alias("first_seen"))
