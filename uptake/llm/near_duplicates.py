"""Groups of near-copies among whole texts: MinHash bands propose pairs, odd sketches sift them, full sets confirm.

Each distinct shingle set is one node. MinHash minima give its band keys. Its smallest hashes (bottom-k MinHash samples)
are folded into a parity bitmap, an odd sketch: a sample flips one bit, so the XOR of two bitmaps only holds what differs,
and its population count estimates a high similarity far more precisely than shared bands do. Sets of up to
``SAMPLES`` shingles are sampled whole, so that hardly a pair below the wanted similarity passes.

Links are found in three passes, so that a large group of near-copies never becomes all of its pairs:

1. Each node is compared with one hub, that of the band buckets it shares most often. A bucket's hub is its node with the
   most company over all buckets: copies of one text resemble that text more than each other. Confirmed links form
   components.
2. In buckets that hold several components, one node is compared with those of the other components. Confirmed links
   merge components. This repeats, with other nodes, until a complete search has few pairs left to find.
3. Buckets that still hold several components are searched completely: nodes outside the bucket's largest component
   meet all its other nodes, the sketches are compared inside the join, and what passes is confirmed on full sets.
   Pairs within one component need no further link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .shingles import mix, shingle_sets
from .staging import returning_memory, small_side, staged

BANDS, ROWS = 36, 5  # a pair at similarity 0.8 shares no band with probability 6e-7
SAMPLES, SKETCH_BITS = 512, 1024
WORTH_A_ROUND = 0.1
BROADCAST_ROWS = 500_000  # node numbers of 8 bytes each

_FACTORS = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """One minimum per hash function over a text's shingles."""
    best = np.full(len(_FACTORS), 2**64 - 1, dtype=np.uint64)
    for i in range(0, len(shingles), 2048):
        np.minimum(best, (shingles[i:i + 2048] * _FACTORS[:, None]).min(axis=1), out=best)
    return best


def band_keys(samples: np.ndarray) -> np.ndarray:
    """A key per band for each row of samples; equal keys mean equal samples in the same band."""
    bands = samples.reshape(len(samples), BANDS, ROWS)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for k in range(ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, k])
    return key.view(np.int64)


def odd_sketches(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Parity bitmaps of each text's smallest fingerprints (they are sorted), as 64-bit words per row."""
    n, taken = len(bounds) - 1, np.minimum(np.diff(bounds), SAMPLES)
    text = np.repeat(np.arange(n), taken)
    at = np.arange(len(text)) - np.repeat(np.cumsum(taken) - taken, taken) + np.repeat(bounds[:-1], taken)
    bit = (mix(shingles[at] + np.uint64(1)) % np.uint64(SKETCH_BITS)).astype(np.int64)
    flips = np.bincount(bit + text * SKETCH_BITS, minlength=n * SKETCH_BITS)
    return np.packbits((flips & 1).astype(np.uint8).reshape(n, SKETCH_BITS), axis=1).view(np.int64)


def most_differing_bits(a: Column, b: Column, percent: int) -> Column:
    """Differing bits that two sets of sizes ``a`` and ``b`` can show if they are similar enough; -1 if they can't be.

    Five standard deviations above what is expected at exactly ``percent``, for sampling and for samples on one bit.
    """
    shared = (a + b) * percent / (100.0 + percent)
    of_a, of_b = F.least(a, F.lit(SAMPLES)), F.least(b, F.lit(SAMPLES))
    part = F.least(of_a / a, of_b / b)
    common = shared * part
    spread = F.when(part < 1, F.sqrt(common * F.greatest(F.lit(0.0), 1 - common / F.least(of_a, of_b)) + 1)).otherwise(0.0)
    differ = of_a + of_b - 2 * common + 10 * spread
    folded = SKETCH_BITS / 2 * (1 - F.pow(F.lit(1 - 2 / SKETCH_BITS), differ)) + 5 * differ * (2 / SKETCH_BITS) ** 0.5
    return F.when(F.least(a, b) * 100 >= F.greatest(a, b) * percent, F.least(differ, folded) + 1e-6).otherwise(-1.0)


def _lists(values: np.ndarray) -> pa.Array:
    """A list column from the rows of a matrix."""
    bounds = pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1])
    return pa.ListArray.from_arrays(bounds, pa.array(values.ravel()))


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _sign(docs: DataFrame, text_col: str, size: int) -> DataFrame:
    """Number the rows and add set fingerprint, band keys and sketch; NULL and blank texts have none."""
    place = docs.columns.index(text_col)

    def sign(batches):
        for b in _slices(returning_memory(batches)):
            shingles, bounds = shingle_sets(b.column(0).field(place), size)
            counts = np.diff(bounds)
            full = counts > 0
            samples = np.array([min_hashes(shingles[x:y]) for x, y in zip(bounds[:-1], bounds[1:])], dtype=np.uint64).reshape(-1, len(_FACTORS))
            keys = []
            for values in (shingles, mix(shingles ^ np.uint64(0x5851F42D4C957F2D))):
                sums = np.append(np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64))
                keys.append(pa.array((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64), mask=~full))
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(1), pa.array(counts), *keys, _lists(band_keys(samples)), _lists(odd_sketches(shingles, bounds))],
                names=["row", "node", "n_shingles", "set_a", "set_b", "bands", "sketch"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.monotonically_increasing_id().alias("node"))
    longs = T.ArrayType(T.LongType())
    schema = T.StructType([*rows.schema.fields, *[T.StructField(c, T.LongType()) for c in ("n_shingles", "set_a", "set_b")],
                           T.StructField("bands", longs), T.StructField("sketch", longs)])
    return staged(rows.mapInArrow(sign, schema))


def _look_alike(a: str, b: str, percent: int) -> Column:
    """Do two sketches (structs of size and bits) allow the wanted similarity?"""
    words = range(SKETCH_BITS // 64)
    differ = reduce(lambda x, y: x + y, [F.bit_count(F.col(a).bits[i].bitwiseXOR(F.col(b).bits[i])) for i in words])
    return differ <= most_differing_bits(F.col(a).size, F.col(b).size, percent)


def _confirmed(pairs: DataFrame, signed: DataFrame, text_col: str, size: int, percent: int) -> DataFrame:
    """The staged pairs (a, b) whose full shingle sets overlap in at least ``percent`` of their union."""
    def sets(batches):
        for b in _slices(returning_memory(batches), 200):
            shingles, bounds = shingle_sets(b.column(1), size)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(shingles.view(np.int64)))], names=["node", "shingles"])

    needed = staged(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    texts = signed.select("node", F.col("row")[text_col].alias("text")).join(small_side(needed, BROADCAST_ROWS), "node", "left_semi")
    full = staged(texts.mapInArrow(sets, "node long, shingles array<long>"))
    both = (pairs.join(full.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(full.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b"))
    common = F.size(F.array_intersect("of_a", "of_b")).cast("long")
    return staged(both.select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b")).alias("sizes"))
                  .where(100 * F.col("common") >= percent * (F.col("sizes") - F.col("common"))).select("a", "b"))


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); the root is the smallest node that it reaches.

    Every round points each node at its smallest neighbour, follows that pointer once more and contracts the links.
    """
    links, roots = links.where("a <> b"), None
    while True:
        both = links.select("a", "b").union(links.select("b", "a"))
        up = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("up"))
        up = staged(up)
        further = up.select(F.col("node").alias("up"), F.col("up").alias("top"))
        step = staged(up.join(further, "up", "left").select("node", F.coalesce("top", "up").alias("root")))
        if roots is None:
            roots = step
        else:
            roots = staged(roots.join(step.select(F.col("node").alias("root"), F.col("root").alias("top")), "root", "left")
                           .select("node", F.coalesce("top", "root").alias("root")))
        of_a, of_b = (step.select(F.col("node").alias(c), F.col("root").alias(f"root_{c}")) for c in "ab")
        links = staged(links.join(of_a, "a").join(of_b, "b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).where("a <> b").distinct())
        if links.isEmpty():
            return roots


def _mixed(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """The buckets that hold several components, with the component of every node; a node without links is one of its own.

    Components only ever merge, so a bucket that is left out here needs no further look.
    """
    bucket = Window.partitionBy("band")
    placed = buckets.select("band", "node").join(roots, "node", "left").select("band", "node", F.coalesce("root", "node").alias("root"))
    return staged(placed.withColumn("mixed", F.min("root").over(bucket) != F.max("root").over(bucket)).where("mixed").drop("mixed"))


def _merge_components(buckets: DataFrame, roots: DataFrame, tried: DataFrame, sketches: DataFrame, signed: DataFrame, text_col: str, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Link the components of each bucket through one of its nodes; returns the roots and all pairs tried.

    A round compares one node of every mixed bucket, chosen by hash, with the bucket's nodes in other components, so it has fewer
    pairs than the buckets have nodes. The share of them that look alike tells how many pairs a complete search would find.
    Another round, with other nodes, follows while that number is above ``WORTH_A_ROUND`` of the nodes in all buckets and at
    least that share of the pairs that look alike are linked; further rounds would hardly merge the others. What the rounds
    miss is left to the complete search.
    """
    few = WORTH_A_ROUND * buckets.count()
    mixed = _mixed(buckets, roots)
    for turn in count():
        chance = F.xxhash64("node", F.lit(turn))
        speakers = mixed.groupBy("band").agg(F.min_by("node", chance).alias("speaker"), F.min_by("root", chance).alias("of_speaker"), F.count(F.lit(1)).alias("n"))
        pairs = (mixed.join(speakers, "band").where(F.col("root") != F.col("of_speaker"))
                 .groupBy(F.least("node", "speaker").alias("a"), F.greatest("node", "speaker").alias("b")).agg(F.sum("n").alias("n")).join(tried, ["a", "b"], "left_anti"))
        pairs = staged(pairs.join(sketches.select(F.col("node").alias("a"), F.col("sketch").alias("of_a")), "a")
                       .join(sketches.select(F.col("node").alias("b"), F.col("sketch").alias("of_b")), "b")
                       .where(_look_alike("of_a", "of_b", percent)).select("a", "b", "n"))
        # Each pair of a bucket's nodes is met by chance, in two of n rounds, and so stands for n / 2 pairs.
        expected = (pairs.agg(F.sum("n")).first()[0] or 0) / 2
        if not expected:
            return roots, tried
        pairs = pairs.select("a", "b")
        tried = tried.union(pairs)
        links = _confirmed(pairs, signed, text_col, size, percent)
        linked = links.count()
        if not linked:
            return roots, tried
        roots = connected(links.union(roots.select(F.col("root").alias("a"), F.col("node").alias("b"))))
        if expected <= few or linked < WORTH_A_ROUND * pairs.count():
            return roots, tried
        mixed = _mixed(mixed, roots)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``docs`` by near-equal text.

    Texts are linked when their sets of ``shingle_words``-word shingles share at least ``percent`` of their union;
    groups are the connected components. Returns one row per input row: ``row`` (all input columns, whatever their
    names), ``n_shingles``, ``component_id`` (smallest id of the group) and ``kept`` (true for one row of each group:
    the smallest id, where ids repeat only one of their rows, rows without an id last).

    NULL, empty and blank texts have no shingles and stay on their own; their ``component_id`` is their own id.
    An empty table gives an empty result. Texts are read whole, whatever their length.
    """
    signed = _sign(docs, text_col, shingle_words)
    groups = signed.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("node").alias("first"))
    nodes = signed.join(groups.select(F.col("first").alias("node")), "node", "left_semi")
    banded = nodes.select("node", F.explode("bands").alias("band"))
    buckets = staged(banded.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("band"))).where("n > 1"))
    sketches = signed.select("node", F.struct(F.col("n_shingles").alias("size"), F.col("sketch").alias("bits")).alias("sketch"))

    company = buckets.groupBy("node").agg(F.sum("n").alias("company"))
    centres = buckets.join(company, "node").groupBy("band").agg(F.max(F.struct("company", "node"))["node"].alias("hub"))
    hubs = (buckets.join(centres, "band").where("node <> hub").groupBy("node", "hub").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("node").agg(F.max(F.struct("n", "hub"))["hub"].alias("hub")))
    first = staged(hubs.join(sketches, "node").withColumnRenamed("sketch", "of_a")
                   .join(sketches.select(F.col("node").alias("hub"), F.col("sketch").alias("of_b")), "hub")
                   .where(_look_alike("of_a", "of_b", percent)).select(F.least("hub", "node").alias("a"), F.greatest("hub", "node").alias("b")).distinct())
    links = _confirmed(first, signed, text_col, shingle_words, percent)
    roots, tried = _merge_components(buckets, connected(links), first, sketches, signed, text_col, shingle_words, percent)

    mixed = _mixed(buckets, roots)
    parts = mixed.groupBy("band", "root").agg(F.count(F.lit(1)).alias("n"))
    largest = parts.groupBy("band").agg(F.max(F.struct("n", "root"))["root"].alias("main"))
    open_ = staged(mixed.join(largest, "band").join(sketches, "node"))
    outside = open_.where("root <> main").select("band", F.col("node").alias("a"), F.col("root").alias("root_a"), F.col("sketch").alias("of_a"))
    inside = open_.select("band", F.col("node").alias("b"), F.col("root").alias("root_b"), F.col("sketch").alias("of_b"), (F.col("root") == F.col("main")).alias("in_main"))
    rest = (outside.join(inside, (outside.band == inside.band) & (F.col("root_a") != F.col("root_b"))
                         & (F.col("in_main") | (F.col("a") < F.col("b"))) & _look_alike("of_a", "of_b", percent))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    rest = staged(rest.join(tried, ["a", "b"], "left_anti"))
    if not rest.isEmpty():
        more = _confirmed(rest, signed, text_col, shingle_words, percent)
        if not more.isEmpty():
            roots = connected(more.union(roots.select(F.col("root").alias("a"), F.col("node").alias("b"))))

    rows = signed.select("node", F.col("row")[id_col].alias("id"), "set_a", "set_b")
    found = (rows.join(groups, ["set_a", "set_b"], "left").select("node", "id", F.coalesce("first", "node").alias("first"))
             .join(roots.select(F.col("node").alias("first"), "root"), "first", "left")
             .select("node", "id", F.coalesce("root", "first").alias("root")))
    found = staged(found)
    best = found.groupBy("root").agg(F.min("id").alias("component_id"), F.min(F.struct(F.col("id").isNull(), "id", "node"))["node"].alias("stays"))
    decided = found.join(best, "root").select("node", "component_id", (F.col("node") == F.col("stays")).alias("kept"))
    return signed.select("node", "row", "n_shingles").join(decided, "node").drop("node")
