"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Documents whose sets of word shingles are equal are one class from the start.
One document of each class gets a MinHash signature, and documents that agree on
all rows of a band are candidates.  Candidates that hang together meet in one task, where
pairs that share a band are compared a batch of signature rows at a time: a pair is dropped as soon as the posterior
probability that it is similar enough falls below a chosen miss probability.
Survivors are confirmed on their full sets, except where both documents are known
to be connected already, so that large groups of copies cost little.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailpipe.llm.components import components
from tailpipe.llm.own_ids import own_ids
from tailpipe.llm.words import Texts, blocks, mix, windows, words
from tailpipe.sources.workdir import shared_dir

SHINGLE_WORDS, THRESHOLD = 5, 80
BAND_ROWS, BATCH_ROWS = 6, 32
#: Chance of missing a pair just at the threshold, for the bands and again for the pruning.
MISS = 1e-6
#: One task compares at most so many documents and shingles of a group; larger groups are split into blocks.
GROUP_DOCUMENTS, GROUP_SHINGLES = 4_000, 2_000_000


def shingle_sets(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle names of each document, sorted, end to end, and where each document's begin.

    A document with fewer words than ``length`` has its whole sequence as one shingle.
    """
    w = words(texts, lower=True)
    names = windows(w.names, length)
    sets = []
    for first, last in zip(w.bounds[:-1].tolist(), w.bounds[1:].tolist()):
        if last - first >= length:
            part = names[first : last - length + 1]
        elif last > first:
            whole = np.full(1, last - first, np.uint64)
            for name in w.names[first:last]:
                whole = mix(whole, name)
            part = whole
        else:
            part = names[:0]
        sets.append(np.unique(part))
    return (np.concatenate(sets) if sets else names[:0]), np.cumsum([0, *map(len, sets)])


def signatures(names: np.ndarray, bounds: np.ndarray, rows: int) -> np.ndarray:
    """MinHash values of every set, one column per set; empty sets get the largest value."""
    out = np.full((rows, len(bounds) - 1), 0xFFFFFFFF, np.uint32)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        low = (names ^ (names >> np.uint64(32))).astype(np.uint32)
        draws = np.random.default_rng(20_011).integers(0, 1 << 32, (rows, 2), np.uint32)
        starts = bounds[full]
        for row, (add, times) in enumerate(draws):
            out[row, full] = np.minimum.reduceat((low ^ add) * (times | np.uint32(1)), starts)
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One row for each set with a key for every band of its signature."""
    keys = np.empty((signature.shape[1], len(signature) // BAND_ROWS), np.uint64)
    for band in range(keys.shape[1]):
        key = np.full(len(keys), band, np.uint64)
        for row in signature[band * BAND_ROWS : (band + 1) * BAND_ROWS].astype(np.uint64):
            key = mix(key, row)
        keys[:, band] = key
    return keys


def bands_for(threshold: int) -> int:
    """Bands needed to miss a pair at the threshold with probability MISS."""
    return math.ceil(math.log(MISS) / math.log1p(-((threshold / 100) ** BAND_ROWS)))


def least_agreement(rows: int, threshold: int) -> int:
    """Fewest equal rows out of ``rows`` at which the pair may be similar with probability over MISS.

    With every similarity equally likely beforehand, the posterior probability of at
    least t after m of n equal rows is that of at most m successes in n + 1 trials of chance t.
    """
    t, total = threshold / 100, 0.0
    for m in range(rows + 1):
        total += math.comb(rows + 1, m) * t**m * (1 - t) ** (rows + 1 - m)
        if total > MISS:
            return m
    return rows


def _features(docs: DataFrame, length: int, threshold: int) -> DataFrame:
    bands = bands_for(threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            for part in blocks(texts):
                names, bounds = shingle_sets(part, length)
                keys = band_keys(signatures(names, bounds, bands * BAND_ROWS)).view(np.int64)
                sets = [hashlib.blake2b(names[a:b], digest_size=16).digest() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(part.first, len(part)),
                        pa.array(np.diff(bounds), pa.int64()),
                        pa.array(sets, pa.binary()),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1) * bands, pa.int32()), pa.array(keys.ravel())),
                    ],
                    ["doc_id", "n_shingles", "shingle_set", "bands"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, shingle_set binary, bands array<long>"
    )


def linked(sets: list[np.ndarray], threshold: int, side: np.ndarray | None = None) -> np.ndarray:
    """A label for each set, equal where links connect them; with ``side``, only links between the two sides count.

    Only sets that share a band are compared, and in full only those whose signatures leave it likely enough.
    """
    count = len(sets)
    label, sizes = np.arange(count), np.array([len(s) for s in sets])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    names = np.concatenate(sets)
    rows = bands_for(threshold) * BAND_ROWS
    signature = signatures(names, bounds, rows)
    keys, signature = band_keys(signature), np.ascontiguousarray(signature.astype(np.uint16).T)
    shingles, names = np.unique(names, return_inverse=True)
    mine = np.zeros(len(shingles), bool)
    steps = [*range(BATCH_ROWS, rows, BATCH_ROWS), rows]
    least = [least_agreement(n, threshold) for n in steps]
    for i in range(count - 1):
        other = i + 1 + np.flatnonzero(label[i + 1 :] != label[i])
        if side is not None:
            other = other[side[other] != side[i]]
        other = other[100 * np.minimum(sizes[other], sizes[i]) >= threshold * np.maximum(sizes[other], sizes[i])]
        other = other[(keys[other] == keys[i]).any(1)]
        equal, done = np.zeros(len(other), np.int64), 0
        for step, enough in zip(steps, least):
            if not len(other):
                break
            equal += (signature[other, done:step] == signature[i, done:step]).sum(1)
            keep = equal >= enough
            other, equal, done = other[keep], equal[keep], step
        if not len(other):
            continue
        mine[names[bounds[i] : bounds[i + 1]]] = True
        first = int(other[0])
        common = np.add.reduceat(mine[names[bounds[first] :]], bounds[first:-1] - bounds[first], dtype=np.int64)[other - first]
        mine[names[bounds[i] : bounds[i + 1]]] = False
        found = other[100 * common >= threshold * (sizes[other] + sizes[i] - common)]
        if len(found):
            joined = np.isin(label, np.append(label[found], label[i]))
            label[joined] = label[joined].min()
    return label


def _confirmed(docs: DataFrame, groups: DataFrame, length: int, threshold: int) -> DataFrame:
    """Links between the documents of each group, as few as connect what is connected; ``groups``: id, component, n_shingles."""

    parts = F.ceil(F.greatest(F.count("*") / GROUP_DOCUMENTS, F.sum("n_shingles") / GROUP_SHINGLES))
    split = groups.groupBy("component").agg(parts.cast("int").alias("parts"))
    block = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    dealt = (
        groups.join(split, "component")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("id", "component", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )

    def compare(table: pa.Table) -> pa.Table:
        ids, side = table["doc_id"].to_numpy(), table["block"].to_numpy()
        sets = []
        for part in blocks(table["text"].combine_chunks()):
            names, bounds = shingle_sets(part, length)
            sets += [names[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        full = np.flatnonzero([len(s) > 0 for s in sets])
        ids, side = ids[full], side[full]
        label = linked([sets[i] for i in full], threshold, side if side.min() < side.max() else None)
        return pa.table({"a": ids, "b": ids[label]})

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return (
        texts.join(dealt.withColumnRenamed("id", "doc_id"), "doc_id")
        .groupBy("component", "low", "high")
        .applyInArrow(compare, "a long, b long")
        .where("a != b")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: int = THRESHOLD) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Documents are linked when their sets of lower-cased word shingles have a Jaccard
    similarity of at least ``threshold`` percent; component_id is the smallest doc_id
    that links reach, and kept marks that document.  A text that is null or has no words
    has an empty set and links with nothing.  Rows that share a doc_id count as one document
    with several texts; rows without a doc_id are left out.  Other columns play no part.
    """
    shared_dir(docs.sparkSession)
    docs = docs.where("doc_id IS NOT NULL")
    found = _features(docs, shingle_words, threshold).checkpoint()
    full = found.where("n_shingles > 0")
    classes = full.groupBy("shingle_set").agg(F.min("doc_id").alias("first"))
    members = full.select("doc_id", "n_shingles", "shingle_set", "bands").join(classes, "shingle_set")
    keys = members.where("doc_id = first").select("doc_id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    candidates = components(keys.join(shared.select("key", "least"), "key").select("doc_id", "least"))
    sized = candidates.join(full.groupBy(F.col("doc_id").alias("id")).agg(F.max("n_shingles").alias("n_shingles")), "id")
    copies = members.where("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    linked_ids = components(_confirmed(docs, sized, shingle_words, threshold).union(copies))
    component = F.coalesce("component", "doc_id")
    return found.join(linked_ids.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: int = THRESHOLD) -> DataFrame:
    """The document with the smallest doc_id of every near-duplicate group, all columns as they are.

    Every row is a document of its own, also where doc_ids repeat or are null; null comes last.
    """
    own = own_ids(docs)
    found = near_duplicates(own.select(F.col("id").alias("doc_id"), "row.text"), shingle_words, threshold)
    repeats = found.where(~F.col("kept")).select(F.col("doc_id").alias("id"))
    return own.join(repeats, "id", "left_anti").select(*(F.col("row")[c].alias(c) for c in docs.columns))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, similarity of 85 percent or more."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"), 3, 85)
