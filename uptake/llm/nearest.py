"""Exact top-k search by inner product as a Voronoi join.

Pivots cut the space into cells. Queries are grouped by cell; summaries of the cells bound how low a query's k-th best
score can be and how high a vector can score against a group, so a vector only travels to groups that may need it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .staging import staged

QUERIES_PER_GROUP = 128
MAX_PIVOTS = 512
ROWS_PER_PART = 4096


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of doubles; missing trailing components count as zero."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lengths), width))
    out[np.repeat(np.arange(len(lengths)), lengths), np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered rows; beyond 2**53 in Python integers, held within 64 bits."""
    if not queries.size or not vectors.size:
        return np.zeros((len(queries), len(vectors)), dtype=np.int64)
    if np.abs(queries).max() * np.abs(vectors).max() * queries.shape[1] < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    whole = [np.array([[int(v) for v in row] for row in x], dtype=object) for x in (queries, vectors)]
    return np.clip(whole[0] @ whole[1].T, 1 - 2**63, 2**63 - 1).astype(np.int64)


def top_products(vectors: DataFrame, k: int, is_query, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` highest inner products of each query row with all other rows, exactly.

    ``vectors`` holds whole-numbered components as doubles; ``is_query`` is a condition on its id column, which should
    be unique (rows that share a query's id are not its candidates). Rows whose id or vector is NULL, or whose vector
    holds a NULL or non-finite component, take no part; a shorter vector counts as padded with zeros. Equal scores go
    by smaller id. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; fewer rows if there are fewer than k.

    At most ``MAX_PIVOTS`` pivots are drawn as a sample; every row is searched.
    """
    bad = F.exists("vector", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = (vectors.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & F.col("vector").isNotNull()).where(~bad).withColumn("asks", is_query(F.col("id"))))
    rows = staged(rows)
    size = rows.agg(F.count(F.lit(1)), F.count(F.when(F.col("asks"), 1)), F.max(F.size("vector"))).first()
    n, n_queries, width = size[0], size[1] or 0, size[2] or 1
    n_pivots = int(min(MAX_PIVOTS, max(1, n_queries // QUERIES_PER_GROUP)))
    seeds = rows.where("asks").orderBy(F.xxhash64(F.lit("pivot"), "id"), "id").limit(n_pivots).select("vector").collect()
    pivots = np.zeros((max(1, len(seeds)), width))
    for i, r in enumerate(seeds):
        pivots[i, :len(r[0])] = r[0]

    def nearest(batches):
        for b in batches:
            x = _matrix(b.column(1), width)
            gaps = (pivots * pivots).sum(1) - 2 * x @ pivots.T
            cell = gaps.argmin(1)
            far = np.linalg.norm(x - pivots[cell], axis=1)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(cell.astype(np.int32)), pa.array(far)], names=["id", "vector", "asks", "cell", "far"])

    celled = staged(rows.mapInArrow(nearest, "id long, vector array<double>, asks boolean, cell int, far double"))

    # Per cell: how far its queries reach from the pivot, and its k + 1 vectors nearest to the pivot.
    reach = {r[0]: r[1] for r in celled.where("asks").groupBy("cell").agg(F.max("far")).collect()}
    bins = celled.withColumn("bin", F.pmod(F.xxhash64("id"), F.lit(max(1, n // ROWS_PER_PART))))
    for by in (["cell", "bin"], ["cell"]):  # in two steps, so that a large cell isn't ranked in one task
        first = F.row_number().over(Window.partitionBy(*by).orderBy("far", "id"))
        bins = bins.withColumn("place", first).where(F.col("place") <= k + 1)
    close = [r[0] for r in bins.select("vector").collect()]
    anchors = np.zeros((len(close), width))
    for i, v in enumerate(close):
        anchors[i, :len(v)] = v

    # A query q = p + e with |e| <= reach scores at least p.x - reach |x| with an anchor x, and at most p.x + reach |x|
    # with any x. The (k + 1)-th highest lower bound (one anchor may be the query itself) is what a vector must reach.
    floor = np.full(len(pivots), -np.inf)
    for cell, r in reach.items():
        low = np.sort(anchors @ pivots[cell] - r * np.linalg.norm(anchors, axis=1))
        if len(low) > k:
            floor[cell] = low[-k - 1]
    groups = np.array(sorted(reach), dtype=np.int64)
    radius = np.array([reach[g] for g in groups])
    parts = max(1, -(-n // ROWS_PER_PART))

    def replicate(batches):
        for b in batches:
            x = _matrix(b.column(1), width)
            high = x @ pivots[groups].T + np.linalg.norm(x, axis=1)[:, None] * radius
            slack = 1e-9 * (1 + np.abs(high))
            row, group = np.nonzero(high + slack >= floor[groups])
            for at in range(0, len(row), 10_000):
                some = pa.array(row[at:at + 10_000])
                yield pa.RecordBatch.from_arrays([pa.array(groups[group[at:at + 10_000]].astype(np.int32)), b.column(0).take(some), b.column(1).take(some)], names=["cell", "id", "vector"])

    data = (celled.select("id", "vector").mapInArrow(replicate, "cell int, id long, vector array<double>")
            .withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")))
    # Queries of a cell form blocks of bounded size; every block meets every part of the vectors sent to its cell.
    in_cell = celled.where("asks").groupBy("cell").count().withColumn("blocks", F.ceil(F.col("count") / (8 * QUERIES_PER_GROUP)).cast("int")).drop("count")
    asked = (celled.where("asks").join(F.broadcast(in_cell), "cell")
             .withColumn("block", F.pmod(F.xxhash64(F.lit("block"), "id"), F.col("blocks")).cast("int"))
             .select("cell", "block", "id", "vector", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")))
    data = data.join(F.broadcast(in_cell), "cell").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")

    def solve(queries: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(found):
            found = found.sort_values("id", kind="stable")
            ids, x = found["id"].to_numpy(), _matrix(pa.array(found["vector"]), width)
            for at in range(0, len(queries), 256):
                q_ids = queries["id"].to_numpy()[at:at + 256]
                scores = products(_matrix(pa.array(queries["vector"].iloc[at:at + 256]), width), x)
                for q, s in zip(q_ids, scores):
                    other = np.flatnonzero(ids != q)
                    if len(other) > k:  # everything down to the k-th score, so that ties are settled by id
                        least = np.partition(s[other], len(other) - k)[len(other) - k]
                        other = other[s[other] >= least]
                    best = other[np.argsort(-s[other], kind="stable")[:k]]
                    out.append(pd.DataFrame({"query_id": q, "vec_id": ids[best], "score": s[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    by = ["cell", "block", "part"]
    local = asked.groupBy(*by).cogroup(data.groupBy(*by)).applyInPandas(solve, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return local.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
