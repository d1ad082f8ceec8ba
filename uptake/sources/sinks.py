"""Writing results: lookup overwrite, partition replacement, appends, CSV exports.

Transforms never write; these functions take a finished DataFrame and a
destination path. Tables are path-based Parquet datasets, so no metastore is
needed. Partition replacement uses Spark's dynamic partition overwrite, set on
the writer for path writes, so partitions absent from the new rows are kept.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

log = logging.getLogger(__name__)


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for materialised state, from ``spark.checkpoint.dir``.

    Raises when the session names none, since a machine-local folder would not
    survive the loss of an executor on a cluster.
    """
    conf = spark.sparkContext.getConf()
    folder = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name a folder shared by the cluster")
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder if the context has no checkpoint dir yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(shared_folder(spark), "rdd"))


def exists(spark: SparkSession, path: str) -> bool:
    """Does a Parquet dataset exist at ``path``? (Reads only its schema.)"""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def _clustered(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Cluster rows by the partition columns so each output partition gets few files.

    A rebalance (not a plain repartition) lets adaptive execution split a hot
    partition value across several tasks instead of writing it in one.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace a whole table (a lookup) with ``df``."""
    w = _clustered(df, partition_by).write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; others stay as they are."""
    (_clustered(df, partition_by).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    w = _clustered(df, partition_by).write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_csv(df: DataFrame, path: str, sort_by: Sequence | None = None) -> None:
    """Export with a header row to a folder of CSV part files (sorted globally when asked)."""
    if sort_by:
        df = df.orderBy(*sort_by)
    df.write.mode("overwrite").option("header", True).csv(path)


def replace_table(df: DataFrame, path: str) -> None:
    """Replace a small stored table while its last complete copy stays readable.

    Two copies take turns: rows go to the older one and carry a higher generation, so a write that fails leaves the
    newer copy untouched. An empty ``df`` stores nothing. Read the table with :func:`read_newest`.
    """
    spark = df.sparkSession
    newest = spark.read.parquet(path).agg(F.max("_generation")).first()[0] if exists(spark, path) else 0
    copy = df.withColumns({"_generation": F.lit(newest + 1), "_copy": F.lit((newest + 1) % 2)})
    overwrite_partitions(copy, path, ["_copy"])


def read_newest(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete copy of a table stored by :func:`replace_table`."""
    copies = spark.read.parquet(path)
    newest = copies.agg(F.max("_generation")).first()[0]
    return copies.where((F.col("_copy") == newest % 2) & (F.col("_generation") == newest)).drop("_generation", "_copy")


def refresh_or_fallback(spark: SparkSession, load: Callable[[], DataFrame], path: str) -> DataFrame:
    """Use and store fresh data; keep using it if storing fails; serve the stored copy if loading fails.

    The fresh frame is checkpointed to the shared folder before it is stored, so a bad source fails here. Raises only
    when both the fresh load and the stored copy fail.
    """
    try:
        ensure_checkpoint_dir(spark)
        fresh = load().checkpoint(eager=True)
    except Exception as load_error:  # the source is unreadable or malformed
        try:
            return read_newest(spark, path)
        except Exception as stored_error:
            raise RuntimeError(f"fresh load failed ({load_error}); stored copy failed ({stored_error})") \
                from stored_error
    try:
        replace_table(fresh, path)
    except Exception as error:
        log.warning("could not store %s: %s", path, error)
    return fresh
