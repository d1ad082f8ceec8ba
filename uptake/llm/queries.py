"""The operators over the document tables of a folder: one function of (spark, source_dir) per job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import exact_duplicates as exact
from . import filter_audit, mixing, nearest, packing, page_text, sharding, token_counts, token_files, toxicity
from . import near_duplicates as near
from .staging import staging_path

TEMPERATURE = 0.5  # target weight of a source: its rows to this power
TOXIC_FROM = 0.7
SHARDS = 40
TOKENIZER = "word_bpe_49k.json"
END_ID = 2
TOKEN_LIMIT = 2048


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose two-word shingles agree in 80 percent or more."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return near.near_duplicates(docs, shingle_words=2).select(F.col("row.doc_id").alias("doc_id"), "n_shingles", "component_id", "kept")


def length_packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Padded batches of documents, their length counted in tokens."""
    docs = _table(spark, source_dir, "documents")
    return packing.packed(docs, token_files.token_count(F.col("text"), token_files.default_tokenizer(TOKENIZER))).withColumnRenamed("id", "doc_id")


def article_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_text.page_texts(_table(spark, source_dir, "pages"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reading positions that mix the sources by the square root of their size."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "source")
    mixed = mixing.interleaved(docs, mixing.tempered_weights(docs, "source", TEMPERATURE))
    return mixed.select(F.col("row.doc_id").alias("doc_id"), "source", "block", "position")


def ring_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents in 40 shards whose sizes differ by one row at most."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"))
    return sharding.sharded(docs, F.col("doc_id"), SHARDS).withColumn("grown_shard", F.lit(None).cast("int"))


def token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids of all documents, written to bit-plane files and read back."""
    docs, folder = _table(spark, source_dir, "documents"), staging_path(spark)
    files = token_files.write_token_files(docs, folder, token_files.default_tokenizer(TOKENIZER), END_ID)
    return token_files.read_token_files(spark, folder, files)


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxicity_model(docs: DataFrame, labels: DataFrame):
    """A model learned from the labelled documents that aren't held out for measuring."""
    labels = labels.select(F.col("doc_id").alias("id"), "toxic").where(~_held_out(F.col("id")))
    return toxicity.learn(docs.select(F.col("doc_id").alias("id"), "text"), labels)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labels."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    found = toxicity.scored(docs, toxicity_model(docs, _table(spark, source_dir, "labels")))
    doc_id = F.col("row.doc_id")
    return found.select(doc_id.alias("doc_id"), F.coalesce(_held_out(doc_id), F.lit(False)).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents with the same text; the largest doc_id stays."""
    found = exact.exact_duplicates(_table(spark, source_dir, "documents"), carry=["doc_id"])
    return found.select(F.col("row.doc_id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others, on components in steps of 1/256."""
    vectors = _table(spark, source_dir, "embeddings").select("vec_id", F.transform("embedding", lambda x: F.when(
        F.isnan(x) | (F.abs(x) == float("inf")), x.cast("double")).otherwise(F.floor(x.cast("double") * 256).cast("double"))).alias("embedding"))
    return nearest.top_products(vectors, 5, lambda vec_id: vec_id % 50 == 0)


def token_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the limit of 2,048 tokens."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    found = token_counts.with_token_counts(docs, token_files.default_tokenizer(TOKENIZER))
    return found.select("row.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def filter_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five quality filters remove of each language, in every order of the filters."""
    text = F.coalesce("text", F.lit(""))
    fails = {letter: fails.alias(letter) for letter, fails in filter_audit.text_filters(text).items()}
    docs = _table(spark, source_dir, "documents").select("doc_id", "lang", *fails.values(), F.unhex(F.sha2(text, 256)).alias("digest"))
    labels = _table(spark, source_dir, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    return filter_audit.filter_interactions(docs.join(labels, "doc_id", "left"), F.col("lang"), {letter: F.col(letter) for letter in fails},
                                            F.col("quality") == 1, F.col("toxic") == 1, ("E", F.col("digest"), F.col("doc_id")))
