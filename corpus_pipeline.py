"""From raw documents to token ids for training, in stages that can each be looked at.

Toxic documents go first, then those without a clear language; one document of each group
of near-duplicates stays; sources are mixed by weight; what is left becomes token ids.  Each
stage takes (spark, documents, folder with the other tables) and returns the documents that
it keeps, in the columns it was given; the last one returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitmart.llm import byte_bpe, language, mixing, ngram_join, queries, toxicity
from habitmart.llm.tables import written

#: A document stays if one language is at least so likely.
LEAST_LANGUAGE_PROBABILITY = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity limit."""
    model = queries.toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score(docs, model, name="_score").where(F.col("_score") < queries.TOXIC_FROM).drop("_score")


def keep_clear_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in a language that the evidence is clear about.

    Documents without any letters go.  A missing or wrong ``lang`` is no reason to; if no
    document has one, there is nothing to tell languages by and all others stay.
    """
    others = [c for c in docs.columns if c != "text"]
    evidence = docs.select(F.struct(*others).alias("row"), "text", F.col("lang").alias("declared"), F.col("source").alias("host"))
    found = language.identify(evidence, "text", declared="declared", host="host", keep_text=True)
    clear = found.where(F.col("has_letters") & (F.col("language").isNull() | (F.col("probability") >= LEAST_LANGUAGE_PROBABILITY)))
    return clear.select(*[F.col(c if c == "text" else f"row.`{c}`").alias(c) for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word sequences."""
    return ngram_join.keep_first(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: not at all, once or twice."""
    mixed = mixing.mix_sources(docs)
    return mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY)
    return byte_bpe.encode(docs.select("doc_id", "lang", "source", "text"), vocabulary).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_clear_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("source_mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
