"""Interleaving sources by target weights with proportionate-fair (Pfair) scheduling."""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .numbering import number_within

BLOCK_ROWS = 16
MIN_SLOTS = 1024


def quotas(weights: Mapping[str | None, float]) -> dict[str | None, int]:
    """Blocks per cycle for each source: the weights rounded to whole slots by largest remainder, at least one each."""
    if any(not w > 0 for w in weights.values()):
        raise ValueError("every weight must be above zero")
    slots = max(MIN_SLOTS, 1 << (8 * len(weights) - 1).bit_length()) if weights else 0
    total, spare = sum(weights.values()), slots - len(weights)
    shares = {s: w / total * spare for s, w in weights.items()}
    out = {s: 1 + int(x) for s, x in shares.items()}
    by_remainder = sorted(shares, key=lambda s: (int(shares[s]) - shares[s], str(s)))
    for s in by_remainder[:slots - sum(out.values())]:
        out[s] += 1
    return out


def pfair_cycle(quota: Mapping[str | None, int]) -> list[tuple[str | None, int]]:
    """One cycle of the schedule: (source, number of its block) for every slot.

    Block i of a source with p of Q slots is released at floor(i Q / p) and due at ceil((i + 1) Q / p). Of the released
    blocks the one due first runs. The weights fill the cycle, so no block is late, and after every slot each source
    is less than one block from its exact share.
    """
    slots = sum(quota.values())
    coming = sorted((i * slots // p, -(-(i + 1) * slots // p), n, i) for n, p in enumerate(quota.values()) for i in range(p))
    names, ready, out, at = list(quota), [], [], 0
    for slot in range(slots):
        while at < len(coming) and coming[at][0] <= slot:
            heapq.heappush(ready, coming[at][1:])
            at += 1
        _, n, i = heapq.heappop(ready)
        out.append((names[n], i))
    return out


def tempered_weights(docs: DataFrame, source_col: str, exponent: float) -> dict[str | None, float]:
    """Target weights: each source's number of rows to the power ``exponent`` (1: as they are, 0: all alike).

    One number per source comes to the driver; sources are a catalogue, not data.
    """
    return {r[0]: float(r[1]) ** exponent for r in docs.groupBy(f"`{source_col}`").count().collect()}


def interleaved(docs: DataFrame, weights: Mapping[str | None, float], id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """Give every row a ``position`` so that reading in that order mixes the sources by ``weights``.

    Returns ``row`` (all input columns), ``source``, ``block`` (its number within the source) and ``position``. Each
    source is shuffled by a hash of the row's id and cut into blocks of ``BLOCK_ROWS``; block order follows
    :func:`pfair_cycle`, repeated. No row is dropped or repeated: when a source runs out, its later slots stay unused
    (gaps in ``position``) and the others keep their proportions. NULL is a source of its own. Sources without a
    weight come after all others, by hash. Rows with equal ids get different positions. An empty table stays empty.
    """
    spark, quota = docs.sparkSession, quotas(weights)
    slots = max(1, sum(quota.values()))
    cycle = [(s is None, s, quota[s], i, slot) for slot, (s, i) in enumerate(pfair_cycle(quota))]
    plan = spark.createDataFrame(cycle, "no_source boolean, name string, quota int, block_in_cycle int, slot int")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(f"`{source_col}`").cast("string").alias("source"))
    n_rows = rows.count()
    identity = [F.col("row")[id_col], F.when(F.col("row")[id_col].isNull(), F.hash("row"))]
    rows = number_within(rows, "source", identity, "number", n_rows)
    named = (F.col("name").eqNullSafe(F.col("source"))) & (F.col("no_source") == F.col("source").isNull())
    rows = rows.withColumn("block", F.floor(F.col("number") / BLOCK_ROWS))
    rows = rows.join(F.broadcast(plan.select("no_source", "name", "quota").distinct()), named, "left").drop("name", "no_source")
    rows = rows.withColumn("place", F.pmod("block", F.coalesce("quota", F.lit(1))))
    rows = rows.join(F.broadcast(plan.drop("quota")), named & (F.col("place") == F.col("block_in_cycle")), "left")
    turn = F.floor(F.col("block") / F.col("quota")) * slots + F.col("slot")
    after_all = F.lit(n_rows).cast("long") * slots + F.col("block")
    return rows.select("row", "source", "block", (F.coalesce(turn, after_all) * BLOCK_ROWS + F.pmod("number", F.lit(BLOCK_ROWS))).alias("position"))
