"""Compare a Spark result with the same report written as DuckDB SQL over the same Parquet files."""

from __future__ import annotations

import math
import os
from decimal import Decimal
from importlib import resources

import duckdb

from uptake.sources.schemas import SCHEMAS

SQL_PACKAGE = "uptake.plans.sql"


def sql_text(name: str) -> str:
    return resources.files(SQL_PACKAGE).joinpath(f"{name}.sql").read_text()


def duck_result(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in SCHEMAS:
        path = os.path.join(root, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, columns, digits: int, set_columns=()) -> list[tuple]:
    out = []
    for rec in rows:
        row = []
        for col, v in zip(columns, rec):
            nv = _norm(v, digits)
            if col in set_columns and nv is not None:
                nv = tuple(sorted(nv, key=repr))
            row.append(nv)
        out.append(tuple(row))
    return sorted(out, key=repr)


def assert_matches(spark_df, root: str, name: str, digits: int = 6, set_columns: tuple[str, ...] = ()) -> None:
    """Spark output equals the DuckDB oracle as a bag of rows (floats rounded, set columns sorted)."""
    cols = list(spark_df.columns)
    srows = normalise([tuple(r) for r in spark_df.collect()], cols, digits, set_columns)
    dcols, drows = duck_result(root, sql_text(name))
    assert dcols == cols, f"columns differ: spark {cols} vs sql {dcols}"
    drows = normalise(drows, dcols, digits, set_columns)
    assert len(srows) == len(drows), f"{name}: {len(srows)} spark rows vs {len(drows)} sql rows"
    for a, b in zip(srows, drows):
        assert a == b, f"{name}: first differing rows\n spark {a}\n sql   {b}"
