"""A training corpus from the documents table: filter, deduplicate, mix and pack.

In every stage a NULL text counts as empty, texts are read whole, repeated rows are rows of their own, and an empty table
gives an empty result. Rows may have any further columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.llm import mixing, packing, token_files, toxicity
from uptake.llm.exact_duplicates import exact_duplicates
from uptake.llm.near_duplicates import near_duplicates
from uptake.llm.queries import TEMPERATURE, TOKENIZER, TOXIC_FROM, toxicity_model
from uptake.llm.staging import staged

POSITION = "mixed_position"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject. Empty texts are scored like others."""
    model = toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.scored(docs, model).where(F.col("score") < TOXIC_FROM).select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text: that with the smallest doc_id, rows without one last. Empty texts are equal."""
    return exact_duplicates(docs, keep="smallest").where("kept").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies: that with the smallest doc_id. Texts without words have no copies."""
    return near_duplicates(docs, shingle_words=2).where("kept").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with the position in which reading them mixes their sources by target weights; NULL is a source too.

    Packing reads them in that order, so they aren't sorted here. An input column named like the position gives way to it.
    """
    weights = mixing.tempered_weights(docs, "source", TEMPERATURE)
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c != POSITION]
    return mixing.interleaved(docs, weights).select(*kept, F.col("position").alias(POSITION))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The batch and slot of every document; batches fill in the mixed order."""
    length = token_files.token_count(F.col("text"), token_files.default_tokenizer(TOKENIZER))
    return packing.packed(docs, length, order=F.col(POSITION)).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written to the shared folder and read by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
