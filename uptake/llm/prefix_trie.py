"""The prefix trie of conversations: which ones start alike, where they part, and what sharing their common turns saves.

A turn is coded as 24 bytes: half of the SHA-256 of its role and text, and its number of words. A conversation becomes the
string of its codes. Equal strings are merged first, so a conversation that many copies repeat is one entry. The strings
are then sorted into range shards. Each shard numbers its codes (a dictionary), inserts its strings into a ternary search
tree, middle one first so that the tree stays balanced, and sums up the nodes in one backward pass.

Only nodes on the path to a neighbour's nearest string can be in two shards. Those strings join a shard as ghosts: they
tell which nodes an earlier shard has counted already and which ones go on in the next, so that the shards' parts of a
boundary node add up to its figures.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import small_side, staged

CODE = 24
TURNS_PER_SHARD = 250_000
IDS_PER_PIECE = 8_192
BROADCAST_ROWS = 500_000
NOTHING = hashlib.sha256().hexdigest()
_NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
          "ends_sha256 string, node string, parent string, shared boolean")


def turn_code(role: Column, text: Column) -> Column:
    """24 bytes that stand for a turn; NULL counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32)
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.unhex(F.concat(digest, F.lpad(F.hex(words), 16, "0")))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
    """(conversation, its codes end to end) from rows sorted by conversation; a NULL code adds nothing."""
    at, codes = None, []
    for b in batches:
        for conv, code in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
            if conv != at:
                if at is not None:
                    yield at, b"".join(codes)
                at, codes = conv, []
            if code is not None:
                codes.append(code)
    if at is not None:
        yield at, b"".join(codes)


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _strings(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, codes) for every conversation, those without turns included."""
    schema = pa.schema([("conv_id", pa.int64()), ("codes", pa.binary())])

    def join_up(batches):
        return _in_batches(_runs(batches), schema)

    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), turn_code(F.col("role"), F.col("text")).alias("code"), "turn")
    if conversations is not None:
        nothing = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.lit(None).cast("binary"), F.lit(None).cast(turns.schema["turn"].dataType))
        rows = rows.union(nothing)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "code")
    return staged(rows.select("conv_id", "code").mapInArrow(join_up, "conv_id long, codes binary"))


def _members(strings: DataFrame) -> DataFrame:
    """Equal strings as one or more pieces: (codes, conv_id (smallest), n, ids (ascending, joined by commas))."""
    schema = pa.schema([("codes", pa.binary()), ("conv_id", pa.int64()), ("n", pa.int64()), ("ids", pa.string())])

    def pieces(batches):
        def rows():
            at, ids = None, []
            for b in batches:
                for codes, conv in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                    if codes != at or len(ids) == IDS_PER_PIECE:
                        if ids:
                            yield at, ids[0], len(ids), ",".join(map(str, ids))
                        at, ids = codes, []
                    ids.append(conv)
            if ids:
                yield at, ids[0], len(ids), ",".join(map(str, ids))
        return _in_batches(rows(), schema)

    rows = strings.select("codes", "conv_id").repartitionByRange("codes", "conv_id").sortWithinPartitions("codes", "conv_id")
    return staged(rows.mapInArrow(pieces, "codes binary, conv_id long, n long, ids string"))


def _merged(pieces: pd.DataFrame) -> list[tuple[bytes, int, int, str | None]]:
    """(codes, smallest conversation, number, hash of all ids) per string, in order of codes."""
    out, at, total = [], None, None
    for codes, conv, n, ids in pieces.sort_values(["codes", "conv_id"], kind="stable")[["codes", "conv_id", "n", "ids"]].itertuples(index=False):
        if codes == at:
            total.update(b"," + ids.encode())
            out[-1][2] += n
        else:
            at, total = codes, hashlib.sha256(ids.encode())
            out.append([codes, conv, n, total])
    return [(codes, conv, n, total.hexdigest()) for codes, conv, n, total in out]


class TernaryTree:
    """A ternary search tree over strings of whole numbers; its nodes are the nodes of the trie.

    Node 0 is the root, the empty string. ``less`` and ``more`` lead to siblings, ``down`` to the tree of the next turn, and
    ``parent`` to the trie node one turn shorter. A node comes after its parent, so a backward pass sees children first.
    """

    def __init__(self):
        self.code, self.less, self.more, self.down, self.parent, self.depth = [-1], [0], [0], [0], [0], [0]

    def path(self, codes: list[int]) -> list[int]:
        """The nodes of a string from the root on, added where they are missing."""
        code, less, more, down = self.code, self.less, self.more, self.down
        above, out = 0, [0]
        for c in codes:
            links, from_, at = down, above, down[above]
            while at and code[at] != c:
                links, from_ = (less, at) if c < code[at] else (more, at)
                at = links[at]
            if not at:
                at = links[from_] = len(code)
                code.append(c)
                self.parent.append(above)
                self.depth.append(len(out))
                for x in (less, more, down):
                    x.append(0)
            out.append(at)
            above = at
        return out


def middle_first(n: int) -> Iterator[int]:
    """0 to n - 1, the middle one of every range before its halves."""
    open_ = [(0, n)]
    while open_:
        a, b = open_.pop()
        if a < b:
            m = (a + b) // 2
            yield m
            open_ += [(m + 1, b), (a, m)]


def shard_nodes(strings: list[tuple[bytes, int, int, str | None]], before: bytes | None, after: bytes | None) -> Iterator[tuple]:
    """A shard's part of every node, from its distinct strings and the nearest strings of its neighbours."""
    ghosts = [g for g in (before, after) if g is not None]
    every = np.frombuffer(b"".join([s[0] for s in strings] + ghosts), dtype=f"V{CODE}")
    distinct, numbers = np.unique(every, return_inverse=True)
    words = np.frombuffer(distinct.tobytes(), ">u8").reshape(-1, CODE // 8)[:, -1].tolist()
    ends = np.cumsum([len(s[0]) // CODE for s in strings] + [len(g) // CODE for g in ghosts])
    coded = [x.tolist() for x in np.split(numbers, ends[:-1])]

    tree, ends_at = TernaryTree(), {}
    for i in middle_first(len(strings)):
        ends_at[tree.path(coded[i])[-1]] = i
    n_own = len(tree.code)
    ghost_paths = [tree.path(coded[len(strings) + i]) for i in range(len(ghosts))]
    seen = set(ghost_paths[0]) if before is not None else set()
    shared = {v for path in ghost_paths for v in path}
    size = len(tree.code)
    members, smallest, children, leaves, saved, has_more = [0] * size, [None] * size, [0] * size, [0] * size, [0] * size, [False] * size
    for v in range(n_own, size):
        has_more[tree.parent[v]] = True
    for v in range(n_own - 1, -1, -1):
        if v in ends_at:
            _, conv, n, _ = strings[ends_at[v]]
            members[v] += n
            smallest[v] = conv if smallest[v] is None else min(conv, smallest[v])
        if not has_more[v]:
            leaves[v] = 1
        if v:
            here = words[tree.code[v]]
            saved[v] += (members[v] - (v not in seen)) * here
            up = tree.parent[v]
            has_more[up] = True
            members[up] += members[v]
            smallest[up] = smallest[v] if smallest[up] is None else min(smallest[v], smallest[up])
            children[up] += v not in seen
            leaves[up] += leaves[v]
            saved[up] += saved[v]

    names = {}  # of nodes that other shards may have too
    for path, codes in zip(ghost_paths, ghosts):
        name = hashlib.sha256()
        for depth, v in enumerate(path):
            name.update(codes[CODE * (depth - 1):CODE * depth] if depth else b"")
            names[v] = f"{depth}:{name.hexdigest()}"
    for v in range(n_own):
        up = tree.parent[v]
        yield (smallest[v], tree.depth[v], None if not v or up in shared else smallest[up], members[v], children[v], leaves[v], saved[v],
               strings[ends_at[v]][3] if v in ends_at else None, names.get(v), names.get(up) if v else None, v in shared)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the prefix trie of conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; further columns don't matter. A conversation is the sequence of
    its turns by ``turn`` (NULL first; equal numbers in a fixed order by content), each being its role and text (NULL: empty).
    ``conversations`` may name further ones (``conv_id``) that have no turns. Rows without a ``conv_id`` take no part, and
    repeated rows are turns of their own. Without any conversation there are no nodes.

    A node stands for all conversations that start with the same turns; the root, at depth 0, for all. Returns per node
    ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id`` (that of the node one turn shorter), ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes without children in its subtree, itself included), ``saved_tokens`` (words that sharing saves: those
    of a node's last turn for every member but one, summed over the subtree) and ``ends_sha256`` (SHA-256 of the ids of
    conversations that end here, ascending and joined by commas). Words are runs of non-white-space characters.
    """
    pieces = _members(_strings(turns, conversations))
    shards = 1 + (pieces.agg(F.sum(F.octet_length("codes"))).first()[0] or 0) // (CODE * TURNS_PER_SHARD)
    rows = staged(pieces.repartitionByRange(shards, "codes").withColumn("shard", F.spark_partition_id()).withColumn("side", F.lit(0)))
    in_order = Window.orderBy("shard")  # one row per shard
    edges = rows.groupBy("shard").agg(F.min("codes").alias("first"), F.max("codes").alias("last"))
    edges = edges.select("shard", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after"))
    nothing = [F.lit(None).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("n"), F.lit(None).cast("string").alias("ids"), "shard"]
    for column, side in (("before", -1), ("after", 1)):
        rows = rows.union(edges.where(F.col(column).isNotNull()).select(F.col(column).alias("codes"), *nothing, F.lit(side).alias("side")))

    names = [c.split()[0] for c in _NODES.split(", ")]
    whole = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]

    def build(shard: pa.Table) -> pa.Table:
        found = shard.to_pandas()
        ghost = {side: codes for side, codes in found.loc[found["side"] != 0, ["side", "codes"]].itertuples(index=False)}
        nodes = list(shard_nodes(_merged(found[found["side"] == 0]), ghost.get(-1), ghost.get(1)))
        types = [pa.int64()] * len(whole) + [pa.string()] * 3 + [pa.bool_()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*nodes), types)], names=names)

    nodes = staged(rows.groupBy("shard").applyInArrow(build, _NODES))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = staged(nodes.where("shared").groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), *sums,
                                                              F.max("ends_sha256").alias("ends_sha256"), F.min("parent").alias("parent")))
    above = small_side(merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above")), BROADCAST_ROWS)
    every = nodes.where("NOT shared").select(*whole, "ends_sha256", "parent").unionByName(merged.drop("node").withColumn("parent_conv_id", F.lit(None).cast("long")))
    return (every.join(above, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
            .select(*whole, F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256")))
