"""Even shards from a consistent-hash ring with virtual nodes and bounded loads."""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VIRTUAL_NODES = 64
POINT_BITS = 16  # the ring has 65,536 points


def ring(spark, shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """(point, shard) of all virtual nodes, clockwise. Points depend on shard and node number only."""
    nodes = spark.range(shards).select(F.col("id").alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(virtual_nodes - 1))).alias("node"))
    point = F.shiftrightunsigned(F.xxhash64(F.lit("node"), "shard", "node"), 64 - POINT_BITS)
    return sorted((r[0], r[1]) for r in nodes.select(point, "shard").collect())


def overflow_plan(arcs: list[int], owners: list[int], room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Where the keys of every arc go: (arc, first rank, end rank, shard, slot of the first).

    ``arcs`` has the number of keys on each arc, ``owners`` the shard at its clockwise end and ``room`` what each shard
    takes. An arc's first keys stay with its owner while that has room; the others continue clockwise to the next
    virtual node whose shard has room. The work depends on the number of virtual nodes, not of keys.
    """
    room, used, plan = list(room), [0] * len(room), []

    def take(arc: int, first: int, end: int, shard: int) -> int:
        n = min(end - first, room[shard])
        if n:
            plan.append((arc, first, first + n, shard, used[shard]))
            room[shard] -= n
            used[shard] += n
        return first + n

    over = {}
    for arc, n in enumerate(arcs):
        stay = take(arc, 0, n, owners[arc])
        if stay < n:
            over[arc] = stay
    moving: deque[tuple[int, int, int]] = deque()
    for lap in range(2):
        for arc, shard in enumerate(owners):
            while moving and room[shard]:
                source, first, end = moving.popleft()
                first = take(source, first, end, shard)
                if first < end:
                    moving.appendleft((source, first, end))
            if not lap and arc in over:
                moving.append((arc, over[arc], arcs[arc]))
    return plan


def sharded(rows: DataFrame, key: Column, shards: int, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """Add ``shard`` and ``slot`` (from 0 without gaps in each shard) to ``rows``; shard sizes differ by one row at most.

    A key belongs to the first virtual node clockwise from its hash. Each shard takes its even part of all rows; keys
    that find their shard full continue clockwise, so that a changed number of shards moves few rows. Counts per arc
    are all that reaches the driver. ``key`` should tell rows apart; rows with a NULL or repeated key share an arc and
    are dealt on like others. An empty table stays empty. ``rows`` must not have columns named ``shard``, ``slot`` or ``_*``.
    """
    nodes = ring(rows.sparkSession, shards, virtual_nodes)
    arcs, arc = [], 0
    for point in range(1 << POINT_BITS):
        while arc < len(nodes) and nodes[arc][0] < point:
            arc += 1
        arcs.append((point, arc % len(nodes)))
    arcs = F.broadcast(rows.sparkSession.createDataFrame(arcs, "_point long, _arc int"))
    hashed = F.xxhash64(F.lit("key"), key)
    placed = rows.withColumns({"_hash": hashed, "_point": F.shiftrightunsigned(hashed, 64 - POINT_BITS)}).join(arcs, "_point").drop("_point")
    counts = {r[0]: r[1] for r in placed.groupBy("_arc").count().collect()}
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    plan = overflow_plan([counts.get(a, 0) for a in range(len(nodes))], [s for _, s in nodes], room)
    moves = F.broadcast(rows.sparkSession.createDataFrame(plan, "_to_arc int, _first long, _end long, shard int, _slot long"))
    rank = F.row_number().over(Window.partitionBy("_arc").orderBy("_hash", key)) - 1
    here = (F.col("_arc") == F.col("_to_arc")) & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_end"))
    return (placed.withColumn("_rank", rank).join(moves, here)
            .withColumn("slot", F.col("_slot") + F.col("_rank") - F.col("_first"))
            .drop("_hash", "_arc", "_rank", "_to_arc", "_first", "_end", "_slot"))
