"""Token totals by source, language and tokenizer version, kept up to date by batches of changes.

A change inserts a document, deletes one or revises its token count.  A batch is summed
into signed differences, which are all that is stored, so a commit costs as much as its
batch and totals are the sum of the differences.  Committing a batch again changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailpipe.llm.bpe import _codec
from tailpipe.sources.fs import Files

KEYS = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"


def token_counts(docs: DataFrame, ranks: bytes, tokenizer: str) -> DataFrame:
    """(doc_id, source, lang, tokenizer, n_tokens) for every row of ``docs``; a null text has 0 tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks)
        for batch in batches:
            sizes = [len(codec.encode(text.as_py() or "")) for text in batch.column("text")]
            kept = batch.select(["doc_id", "source", "lang"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sizes, pa.int64())], ["doc_id", "source", "lang", "n_tokens"])

    counted = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("lang").cast("string"), "text")
    return counted.mapInArrow(run, "doc_id long, source string, lang string, n_tokens long").select(
        "doc_id", "source", "lang", F.lit(tokenizer).alias("tokenizer"), "n_tokens"
    )


def differences(changes: DataFrame) -> DataFrame:
    """Signed differences of the totals that ``changes`` make.

    ``changes`` has source, lang, tokenizer, change ('insert', 'delete' or 'revise'), n_tokens and,
    for revisions, old_tokens.  Null keys are a group of their own; null counts are 0.
    """
    sign = F.when(F.col("change") == "insert", 1).when(F.col("change") == "delete", -1).when(F.col("change") == "revise", 0)
    known = F.when(sign.isNull(), F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce("change", F.lit("null"))))).otherwise(sign)
    now, before = F.coalesce("n_tokens", F.lit(0)), F.coalesce("old_tokens", F.lit(0))
    tokens = F.when(F.col("change") == "revise", now - before).otherwise(known * now)
    return changes.groupBy(*KEYS).agg(F.sum(known).cast("long").alias("documents"), F.sum(tokens).cast("long").alias("tokens"))


def _committed(spark: SparkSession, store: str) -> dict[str, str]:
    """The folder of each committed batch: of its finished attempts, the one whose name comes first."""
    files = Files(spark, store)
    done = sorted(path.rsplit("/", 1)[0] for path in files.glob(f"{store}/batch-*/*/_SUCCESS"))
    return {path.rsplit("/", 2)[1]: path for path in reversed(done)}


def commit(store: str, batch: str, changes: DataFrame) -> bool:
    """Adds a batch of changes to the totals in ``store``; False if that batch is there already.

    An attempt counts once all of it is written, and if several finish only one of them does.
    """
    spark = changes.sparkSession
    if f"batch-{batch}" in _committed(spark, store):
        return False
    differences(changes).write.parquet(f"{store}/batch-{batch}/{uuid.uuid4().hex}")
    return True


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version over all committed batches; empty groups are left out."""
    paths = list(_committed(spark, store).values())
    stored = spark.read.schema(TOTALS).parquet(*paths) if paths else spark.createDataFrame([], TOTALS)
    summed = stored.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return summed.where("documents != 0 OR tokens != 0")
