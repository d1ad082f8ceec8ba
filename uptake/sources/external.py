"""Query results from another warehouse, read over JDBC.

The reports sometimes need a lookup that lives in another warehouse (the
programme accounts, for instance). It is read as one Spark source, with the
column names lower-cased so the result joins like the landed tables. A large
result should name a numeric or date ``partition_column`` with bounds: Spark
then opens ``num_partitions`` connections, each reading one slice, instead of
pulling everything through a single task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def lower_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its lower-case name (warehouses differ in the case they return)."""
    return df.toDF(*[c.lower() for c in df.columns])


def read_external(spark: SparkSession, url: str, query: str, properties: Mapping[str, str] | None = None,
                  partition_column: str | None = None, lower_bound=None, upper_bound=None,
                  num_partitions: int | None = None, fetch_size: int = 10000) -> DataFrame:
    """The result of ``query`` on the warehouse at ``url``, with lower-case column names.

    ``properties`` carries the driver class and credentials as the cluster
    supplies them. With ``partition_column`` the query is wrapped as a
    subquery and split into ``num_partitions`` range slices between the
    bounds (rows outside them land in the first or last slice, none is lost).
    """
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", str(fetch_size))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("dbtable", f"({query}) AS external_query")
                        .option("partitionColumn", partition_column)
                        .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                        .option("numPartitions", str(num_partitions)))
    else:
        reader = reader.option("query", query)
    return lower_case_columns(reader.load())
