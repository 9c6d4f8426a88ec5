"""Selects documents that read like a target set, by importance resampling.

Two generative models of hashed words and word pairs are counted, one over documents
labelled as good and one over all documents.  A document's weight is the log of the ratio of
its probabilities under the two.  Adding independent Gumbel noise and taking the k largest
draws k documents without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailpipe.llm.words import Texts, blocks, mix, words
from tailpipe.sources.workdir import shared_dir

BUCKETS = 1 << 14
#: The target model is counted over at most so many good documents.
SAMPLE_DOCUMENTS = 8_192
#: Added to every count, so that no bucket is impossible.
PRIOR = 1.0
#: Rows sorted in one task to settle which of nearly equal keys are in.
LAST_ROWS = 10_000


def grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word and pair of neighbouring words, and each one's document."""
    w = words(texts, lower=True)
    document = np.repeat(np.arange(len(texts)), np.diff(w.bounds))
    pairs = mix(w.names[:-1], w.names[1:])
    inside = document[1:] == document[:-1]
    names = np.concatenate([w.names, pairs[inside]])
    return (mix(names, np.uint64(1)) >> np.uint64(50)).astype(np.int64), np.concatenate([document, document[1:][inside]])


def models(docs: DataFrame, good: DataFrame) -> np.ndarray:
    """Log of target over raw probability for every bucket; ``good`` has the doc_ids of the target set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            target = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for block in blocks(batch.column(0)):
                bucket, document = grams(block)
                totals[0] += np.bincount(bucket, minlength=BUCKETS)
                totals[1] += np.bincount(bucket[target[block.first + document]], minlength=BUCKETS)
        some = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(totals[0, some]), pa.array(totals[1, some])], ["bucket", "raw", "target"])

    sample = good.where("doc_id IS NOT NULL").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    marked = docs.join(F.broadcast(sample.withColumn("good", F.lit(True))), "doc_id", "left")
    counts = marked.select("text", F.col("good").isNotNull()).mapInArrow(count, "bucket long, raw long, target long")
    # one row for each bucket at most
    table = counts.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow()
    both = np.full((2, BUCKETS), PRIOR)
    both[:, table["bucket"].to_numpy()] += np.stack([table["target"].to_numpy(), table["raw"].to_numpy()])
    both /= both.sum(1, keepdims=True)
    return np.log(both[0]) - np.log(both[1])


def weights(docs: DataFrame, ratio: np.ndarray) -> DataFrame:
    """(doc_id, weight) for every row; a null or empty text weighs 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                bucket, document = grams(block)
                weight = np.bincount(document, ratio[bucket], len(block))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, len(block)), pa.array(weight)], ["doc_id", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, weight double")


def largest(rows: DataFrame, count: int, key: str) -> DataFrame:
    """The ``count`` rows with the largest ``key``, ties by doc_id; ``rows`` should be stored, as it is read several times.

    Counts rows by ranges of the key to narrow down where the last of them lies, so no task sorts all rows.
    """
    low, high = rows.agg(F.min(key), F.max(key)).first()
    if low is None or count <= 0:
        return rows.limit(0)
    value, taken, high = F.col(key), 0, np.nextafter(high, np.inf)
    while True:
        edges = np.unique(np.linspace(low, high, 257))
        part = F.width_bucket(value, F.lit(float(low)), F.lit(float(high)), F.lit(256))
        inside = rows.where((value >= float(low)) & (value < float(high)))
        if len(edges) < 257 or inside.count() <= LAST_ROWS:
            break
        sums = inside.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.min(key).alias("least"), F.max(key).alias("most"))
        for row in sorted(sums.collect(), reverse=True):
            if taken + row["n"] >= count:
                low, high = row["least"], np.nextafter(row["most"], np.inf)
                break
            taken += row["n"]
    return rows.where(value >= float(high)).union(inside.orderBy(F.desc(key), "doc_id").limit(count - taken))


def resample(docs: DataFrame, good: DataFrame, share: float, seed: int = 17) -> DataFrame:
    """A share of ``docs`` drawn towards the documents in ``good``: doc_id, weight and the noisy key it was drawn by.

    The same input and seed draw the same documents.  Rows that share a doc_id are drawn each by its own text.
    """
    shared_dir(docs.sparkSession)
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    keys = weights(docs, models(docs.select("doc_id", "text"), good)).withColumn("key", F.col("weight") - F.log(-F.log(uniform))).checkpoint()
    return largest(keys, round(share * keys.count()), "key")


def good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents drawn towards those labelled good, as many as the labels say are good."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where("quality IS NOT NULL")
    share = labels.agg(F.avg("quality")).first()[0] or 0.0
    return resample(docs, labels.where("quality = 1").select("doc_id"), share)
