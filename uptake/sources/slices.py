"""Stored tables that are written slice by slice (a day, a month), and read only as far as they are published.

Each write of a slice goes to a folder of its own. A ledger beside the data lists which folder holds a slice's current
rows, how many there are, and their columns. A slice changes for readers when its ledger entry is written, after the new
rows were checked: until then, and whenever a write or a check fails, they see the old rows. What the ledger lacks is
what a stopped run still has to do.

One job at a time may write to a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from datetime import date
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE = "_write"
LEDGER = "slice date, version long, folder string, rows long, layout string"
#: Casts that keep every value of a column stored earlier.
WIDENED = {("int", "bigint"), ("int", "double"), ("float", "double"), ("smallint", "int"), ("smallint", "bigint"), ("date", "timestamp_ntz"), ("void", "string")}


def adapted(df: DataFrame, wanted: T.StructType, table: str) -> DataFrame:
    """``df`` with the ``wanted`` columns: those it lacks are NULL, narrower numbers are widened; raises if a type doesn't fit."""
    stored = {f.name: f.dataType for f in df.schema}
    columns, wrong = [], []
    for field in wanted:
        kind = stored.get(field.name)
        if kind is None:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif kind == field.dataType or (kind.simpleString(), field.dataType.simpleString()) in WIDENED:
            columns.append(F.col(field.name).cast(field.dataType))
        else:
            wrong.append(f"{field.name} is {kind.simpleString()}, not {field.dataType.simpleString()}")
    if wrong:
        raise ValueError(f"{table} was stored with another layout: {', '.join(wrong)}")
    return df.select(*columns)


class SliceTable:
    """A table at ``path`` whose rows belong to slices by the date in ``slice_col``."""

    def __init__(self, spark: SparkSession, path: str, slice_col: str):
        self.spark, self.path, self.slice_col = spark, path, slice_col
        self.data, self.ledger = f"{path}/data", f"{path}/ledger"
        self._entries: dict[date, Row] | None = None

    def entries(self) -> dict[date, Row]:
        """The ledger's current entry of every slice; one that was dropped has no folder. Read once, as there is one row per slice."""
        if self._entries is None:
            found = self._parquet([self.ledger], LEDGER)
            newest = [] if found is None else found.groupBy("slice").agg(F.max_by(F.struct(*found.columns), "version")).collect()
            self._entries = {slice_: entry for slice_, entry in newest}
        return self._entries

    def slices(self) -> dict[date, int]:
        """The number of rows of every published slice, empty ones included."""
        return {s: e.rows for s, e in self.entries().items() if e.folder is not None}

    def _parquet(self, paths: list[str], schema: str | T.StructType) -> DataFrame | None:
        """The files at ``paths``, or None if there are none."""
        try:
            return self.spark.read.schema(schema).option("basePath", self.data if paths[0] != self.ledger else self.ledger).parquet(*paths)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def read(self, wanted: T.StructType | None = None, first: date | None = None, last: date | None = None) -> DataFrame:
        """The published rows, of the slices from ``first`` to ``last`` if given.

        With ``wanted``, rows stored with other columns are adapted to it. Only folders of published slices are listed.
        """
        chosen = [e for s, e in sorted(self.entries().items()) if e.rows and (first is None or s >= first) and (last is None or s <= last)]
        parts = []
        for layout in dict.fromkeys(r.layout for r in chosen):
            stored = T.StructType.fromDDL(layout)
            rows = self._parquet([f"{self.data}/{self.slice_col}={e.slice}/{WRITE}={e.folder}" for e in chosen if e.layout == layout], stored).select(*stored.names)
            parts.append(rows if wanted is None else adapted(rows, wanted, self.path))
        if not parts:
            return self.spark.createDataFrame([], wanted or T.StructType([T.StructField(self.slice_col, T.DateType())]))
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)

    def publish(self, rows: DataFrame, slices: Iterable[date] = (), check: Callable[[DataFrame], None] | None = None) -> DataFrame:
        """Write ``rows``, let ``check`` look at what was written, then make it the current content of its slices.

        ``slices`` names further ones that the rows cover: if there are no rows of theirs, they are published as empty.
        ``check`` raises to keep the new rows out. Returns the written rows.
        """
        folder = uuid.uuid4().hex
        rows.withColumn(WRITE, F.lit(folder)).hint("rebalance", self.slice_col).write.mode("append").partitionBy(self.slice_col, WRITE).parquet(self.data)
        written = self._parquet([f"{self.data}/*/{WRITE}={folder}"], rows.schema)
        written = self.spark.createDataFrame([], rows.schema) if written is None else written.select(*rows.columns)
        if check:
            check(written)
        counts = {r[0]: r[1] for r in written.groupBy(self.slice_col).count().collect()}
        if None in counts:
            raise ValueError(f"rows without a {self.slice_col} belong to no slice")
        layout = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        self._enter([(s, folder, counts.get(s, 0), layout) for s in sorted({*counts, *slices})])
        return written

    def drop(self, slices: Iterable[date]) -> None:
        """Take slices out of the table."""
        self._enter([(s, None, 0, None) for s in sorted(slices)])

    def _enter(self, entries: list[tuple]) -> None:
        if entries:
            version = max((e.version for e in self.entries().values()), default=0) + 1
            new = [Row(slice=s, version=version, folder=folder, rows=n, layout=layout) for s, folder, n, layout in entries]
            self.spark.createDataFrame(new, LEDGER).coalesce(1).write.mode("append").parquet(self.ledger)  # one file, so all entries appear together
            self._entries = self.entries() | {e.slice: e for e in new}
