"""Intermediate tables in the cluster's shared folder, which cut lineage and outlive any executor."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import shared_folder


def staging_path(df_or_spark) -> str:
    """A new path in the shared folder; nothing else uses it."""
    spark = getattr(df_or_spark, "sparkSession", df_or_spark)
    return f"{shared_folder(spark)}/uptake-llm/{uuid.uuid4().hex}"


def qualified(spark: SparkSession, folder: str) -> str:
    """``folder`` as a URI: without a scheme it lies in the cluster's default file system, not on each machine's disk."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back."""
    path = staging_path(df)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def returning_memory(batches: Iterator) -> Iterator:
    """The Arrow batches or arrays of a task; after each, Arrow gives freed memory back to the system.

    Spark keeps Python workers for later tasks, whose memory would otherwise add to what earlier steps left behind.
    """
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()


def small_side(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast of a staged table only if it has at most ``max_rows`` rows; else leave the join to Spark."""
    return F.broadcast(df) if df.count() <= max_rows else df
