"""Groups of equal texts by a tree merge of digest runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import staged

RUNS, FAN_IN = 64, 8


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "largest", carry: list[str] | None = None) -> DataFrame:
    """Group the rows of ``docs`` by equal text (NULL counts as empty) and keep one row of each group.

    Rows start in ``RUNS`` runs of (SHA-256, length in bytes). Every level merges ``FAN_IN`` runs into one and retains
    one candidate and a count per digest, so even a text that makes up most of the table reaches the last level as a
    few rows. Digests count as equal only with the same length.

    Returns one row per input row: ``row`` (the columns named in ``carry``, by default all), ``keep_id`` (id of the row
    that stays: the ``largest`` or ``smallest`` of the group; rows without an id stay only if no other does),
    ``group_size``, ``kept`` (true for exactly one row of a group, also where ids repeat) and ``text_sha256``.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError("keep must be 'largest' or 'smallest'")
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = staged(docs.select(
        F.struct(*[F.col(f"`{c}`") for c in carry or docs.columns]).alias("row"), F.col(f"`{id_col}`").alias("id"),
        F.sha2(text, 256).alias("text_sha256"), F.octet_length(text).alias("n_bytes"), F.monotonically_increasing_id().alias("n")))
    pick = F.max if keep == "largest" else F.min
    has_id = F.col("id").isNotNull() if keep == "largest" else F.col("id").isNull()
    runs = rows.select("text_sha256", "n_bytes", F.pmod("n", F.lit(RUNS)).alias("run"), F.struct(has_id.alias("has_id"), "id", "n").alias("stays"), F.lit(1).cast("long").alias("size"))
    left = RUNS
    while left > 1:
        left = -(-left // FAN_IN)
        runs = (runs.withColumn("run", F.floor(F.col("run") / FAN_IN))
                .groupBy("run", "text_sha256", "n_bytes").agg(pick("stays").alias("stays"), F.sum("size").alias("size")))
    merged = runs.select("text_sha256", "n_bytes", F.col("stays.id").alias("keep_id"), F.col("stays.n").alias("keep_n"), F.col("size").alias("group_size"))
    return (rows.join(merged, ["text_sha256", "n_bytes"])
            .select("row", "keep_id", "group_size", (F.col("n") == F.col("keep_n")).alias("kept"), "text_sha256"))
