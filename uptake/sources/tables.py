"""Loading the input tables from a folder of Parquet datasets."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``: ``<root>/<name>.parquet`` (a file or a partitioned folder)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema.

    The dataset may be a single file or a folder partitioned by ``wd_event_date``;
    either way the declared schema fixes every column's type.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazily loaded input tables of one data folder, by attribute or item name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]


def scan_window(log: DataFrame, lo, hi, check_time: bool = False, time_col: str = "time",
                day_col: str = "wd_event_date") -> DataFrame:
    """Half-open ``[lo, hi)`` range on the text day partition, optionally repeated on event time.

    The bounds are literals so that partition pruning and Parquet filter pushdown
    apply. Event time does not imply the partition (rows can land days late), so
    when ``check_time`` is set both predicates are kept.
    """
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(day_col) >= F.lit(str(lo)))
    if hi is not None:
        cond = cond & (F.col(day_col) < F.lit(str(hi)))
    if check_time:
        if lo is not None:
            cond = cond & (F.col(time_col) >= F.lit(str(lo)).cast("timestamp_ntz"))
        if hi is not None:
            cond = cond & (F.col(time_col) < F.lit(str(hi)).cast("timestamp_ntz"))
    return log.where(cond)
