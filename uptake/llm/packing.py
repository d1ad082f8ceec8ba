"""Packing documents into padded batches with length buckets of least padding."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .numbering import number_within
from .shingles import word_counts
from .staging import staged

EXACT_LENGTHS = 256  # longer ones share a bin up to a multiple of 1/128 of their power of two
BUCKETS = 16
TOKENS_PER_BATCH = 65_536


@F.arrow_udf(returnType=T.LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """Words of each text, 0 for NULL."""
    return pa.array(word_counts(texts))


def rounded_up(length: Column) -> Column:
    """The histogram bin of a length; above ``EXACT_LENGTHS`` it is at most 1/128 longer."""
    step = F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(length, F.lit(1)))) - 7)
    return F.when(length <= EXACT_LENGTHS, length).otherwise((F.ceil(length / step) * step).cast("long"))


def bucket_bounds(lengths: np.ndarray, counts: np.ndarray, totals: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` length buckets with the least padding, by dynamic programming.

    ``lengths`` are the longest real lengths of the histogram's bins, ascending, with the number of texts and the sum of
    their lengths for each. A bucket pads all its texts to its upper bound.
    """
    n = len(lengths)
    if not n:
        return []
    count, total = (np.concatenate([[0.0], np.cumsum(x, dtype=float)]) for x in (counts, totals))
    best = lengths * count[1:] - total[1:]  # one bucket over the first i + 1 lengths
    cuts = []
    for _ in range(min(buckets, n) - 1):
        before = np.concatenate([[0.0], best[:-1]])  # the best for all lengths below j
        fresh, cut = best.copy(), np.zeros(n, dtype=int)
        for i in range(n):
            cost = before[:i + 1] + lengths[i] * (count[i + 1] - count[:i + 1]) - (total[i + 1] - total[:i + 1])
            cut[i] = int(np.argmin(cost))
            fresh[i] = cost[cut[i]]
        best = fresh
        cuts.append(cut)
    bounds, end = [], n
    for cut in reversed(cuts):
        if not end:
            break
        bounds.append(int(lengths[end - 1]))
        end = cut[end - 1]
    if end:
        bounds.append(int(lengths[end - 1]))
    return bounds[::-1]


def packed(docs: DataFrame, length: Column, id_col: str = "doc_id", buckets: int = BUCKETS, tokens_per_batch: int = TOKENS_PER_BATCH, order: Column | None = None) -> DataFrame:
    """Assign every document to a batch of documents of similar length.

    ``length`` gives a document's tokens (NULL: 0). The histogram of all lengths decides the bucket bounds; it has a few
    thousand bins at most, since long lengths share bins, and a bound is the longest length in its bucket. Within a
    bucket, documents fill batches by ``order``, or in pseudo-random order without it, each with as many rows as fit ``tokens_per_batch`` after padding, and one at least: a document
    longer than that has a batch of its own and stays whole.

    Returns ``id``, ``n_tokens``, ``padded_length`` (the bucket's bound), ``batch`` (from 0 within its bucket) and ``slot``
    (row in the batch). Repeated ids get a slot each; an empty table gives an empty result.
    """
    rows = staged(docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(length, F.lit(0)).cast("long").alias("n_tokens"),
                              *[] if order is None else [order.alias("place")]))  # texts are read once
    histogram = rows.groupBy(rounded_up(F.col("n_tokens")).alias("bin")).agg(F.max("n_tokens"), F.count(F.lit(1)), F.sum("n_tokens")).orderBy("bin").collect()
    columns = [np.array([r[i] for r in histogram], dtype=np.int64) for i in (1, 2, 3)]
    bounds = bucket_bounds(*columns, buckets)
    padded = F.lit(bounds[-1] if bounds else 0).cast("long")
    for bound in reversed(bounds[:-1]):
        padded = F.when(F.col("n_tokens") <= bound, F.lit(bound).cast("long")).otherwise(padded)
    rows = number_within(rows.withColumn("padded_length", padded), "padded_length", [F.col("id"), F.col("n_tokens")], "number", int(columns[1].sum()),
                         None if order is None else F.col("place"))
    per_batch = F.greatest(F.floor(F.lit(tokens_per_batch) / F.greatest("padded_length", F.lit(1))), F.lit(1)).cast("long")
    return rows.select("id", "n_tokens", "padded_length", F.floor(F.col("number") / per_batch).alias("batch"), F.pmod("number", per_batch).alias("slot"))
