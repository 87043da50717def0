"""The operators applied to whole tables: each function takes (spark, folder with ``<table>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from habitmart.llm import divergence, html_text, language, licences, mixing, ngram_join, packing, sharding, top_scores, toxicity, vector_links

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
TOXIC_FROM = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or granted in each document, and sentences on licences that no rule knows."""
    return licences.scan_licences(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each page from its text, markup, address and host."""
    pages = html_text.extract_main_text(_table(spark, folder, "pages"), "html", "text")
    host = F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    # The page's first html tag, wherever it begins; comments before it may hold others.
    tag = F.regexp_extract(F.regexp_replace("html", r"(?s)<!--.*?-->", ""), r"(?i)<html(?=[\s>])[^>]*", 0)
    declared = F.regexp_extract(tag, r"""(?i)\slang\s*=\s*["']?([a-z]{2,3})""", 1)
    evidence = pages.select(
        "page_id", "url", "text", F.nullif(declared, F.lit("")).alias("declared"), F.nullif(host, F.lit("")).alias("host")
    ).select("*", F.regexp_extract("host", r"([^.]+)$", 1).alias("suffix"), F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1).alias("domain"))
    found = language.identify(evidence, "text", "declared", "suffix", "host", "domain")
    return found.select("page_id", "url", "language", "probability", "text_language", "declared")


def document_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Each document's shard and place in it; shards are runs of doc_id of nearly equal size."""
    text = F.coalesce("text", F.lit(""))
    sized = _table(spark, folder, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.shard_by_bytes(sized, "size", ["doc_id", "text_crc32"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links between embeddings of one label, and the components that they make."""
    found = vector_links.near_duplicate_vectors(_table(spark, folder, "embeddings"), "vec_id", "embedding", "label")
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share at least 80 % of their five-word sequences."""
    return ngram_join.near_duplicates(_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of weighted sources takes from each document."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    pages = html_text.extract_main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def held_out(key: Column) -> Column:
    """Keys that no model is fitted on."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Fitted without the labels that are held out."""
    return toxicity.fit(documents, labels.where(~held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic; a third of the labels stays unseen for testing."""
    documents, labels = (_table(spark, folder, name) for name in ("documents", "labels"))
    scored = toxicity.score(documents.select("doc_id", "text"), toxicity_model(documents, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, by inner product, of every fiftieth embedding among all others."""
    return top_scores.top_scores(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, "vec_id", "embedding")


def packed_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """The place of each piece of each document in training sequences of at most 4,096 tokens."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)
    return packing.pack_documents(_table(spark, folder, "documents"), vocabulary).withColumn("piece", F.col("piece").cast("int"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the wording of each source differs from that of its language and of the other sources."""
    return divergence.source_divergence(_table(spark, folder, "documents"))
