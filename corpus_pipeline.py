"""Turns raw documents into a mixed, tokenised training corpus.

Each stage takes all that the one before it kept.  Toxic documents go first, then all
but one of each group of near-duplicates, then passages that repeat from document to
document; what is left is mixed to the sources' target weights and encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailpipe.llm import bpe, minhash, mixing, suffixes, toxicity
from tailpipe.sources.workdir import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity tagger, fitted to the labelled ones among them, does not reject."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return toxicity.without_toxic(docs, toxicity.train(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return minhash.without_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document without the passages of 50 bytes or more that an earlier one has."""
    return suffixes.with_repeats_removed(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The words that a mix of the sources by target weight takes of every document."""
    return mixing.mixed(docs)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their token ids, and as text what those ids decode to."""
    tokens = bpe.encode_and_decode(docs, bpe.read_ranks())
    n_tokens = (F.octet_length("token_ids") / 4).cast("long")
    return tokens.withColumn("text", F.col("decoded").cast("string")).withColumn("n_tokens", n_tokens).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table; each one's result is written to the session's shared folder."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
