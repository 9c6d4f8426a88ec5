"""Toxic spans and document scores from a linear-chain conditional random field.

Each word is tagged clean or toxic.  A word's score for the toxic tag is the sum of
the weights of its features, which are its whole self and its beginnings, in lower
case; a word without a known feature is clean.  Neighbouring tags have weights of their
own.  Labels are given for documents, not words, so the field is fitted to them through
its marginals: in a document labelled clean every word is clean, and in one labelled toxic
at least one word is not.  The score of a document is the probability of that.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailpipe.llm.words import LOWER, Texts, blocks, mix, words
from tailpipe.sources.workdir import shared_dir

#: The field is fitted on at most so many labelled documents of either label.
SAMPLE_DOCUMENTS = 4_096
#: Lengths, in bytes, of the beginnings of a word that are features.
BEGINNINGS = range(3, 15)
#: A feature must be commoner in toxic documents by so many standard errors; at most so many are kept.
LEAST_DEVIATIONS, MOST_FEATURES = 4.0, 4_096
STEPS, RATE, PENALTY = 100, 0.3, 2e-4
FLAG_SCORE = 0.7


def features(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each kind of feature: the words that have it, its names, and (for all kinds alike) each word's document."""
    lower = Texts(LOWER[texts.data], texts.bounds, texts.first)
    w = words(lower)
    document = np.repeat(np.arange(len(texts)), np.diff(w.bounds))
    padded = np.zeros(len(lower.data) + 16, np.uint8)
    padded[: len(lower.data)] = lower.data
    eight = np.ndarray(len(lower.data) + 8, "<u8", padded, strides=(1,))
    first, second, size = eight[w.starts], eight[w.starts + np.minimum(8, w.ends - w.starts)], w.ends - w.starts
    yield np.arange(len(size)), w.names, document
    for length in BEGINNINGS:
        has = np.flatnonzero(size >= length)
        if length <= 8:
            name = first[has] & np.uint64((1 << 8 * length) - 1)
        else:
            name = mix(first[has], second[has] & np.uint64((1 << 8 * (length - 8)) - 1))
        yield has, mix(name, np.uint64(length)), document


@dataclass
class Chains:
    """The words of each document that have known features, in order; documents without any have none."""

    word: np.ndarray  # index of the word in its block
    document: np.ndarray
    touches: np.ndarray  # whether the word before it in the text is the one before it here
    at: np.ndarray  # pairs of a position here and a feature it has
    feature: np.ndarray


@dataclass
class Field:
    names: np.ndarray  # features, sorted
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    enter: float = -1.0  # weight of a toxic word after a clean one, of a clean one after a toxic one, of two toxic ones
    leave: float = 0.0
    stay: float = 0.0

    def __post_init__(self) -> None:
        self.may = np.zeros(1 << 16, bool)
        self.may[self.names >> np.uint64(48)] = True

    def chains(self, texts: Texts) -> Chains:
        at, feature, document = [], [], np.zeros(0, np.int64)
        for has, names, document in features(texts):
            maybe = np.flatnonzero(self.may[names >> np.uint64(48)])
            if len(maybe) and len(self.names):
                place = np.minimum(np.searchsorted(self.names, names[maybe]), len(self.names) - 1)
                known = self.names[place] == names[maybe]
                at.append(has[maybe[known]])
                feature.append(place[known])
        pairs = np.concatenate(at) if at else np.zeros(0, np.int64)
        word, position = np.unique(pairs, return_inverse=True)
        own = document[word]
        touches = np.zeros(len(word), bool)
        touches[1:] = (np.diff(word) == 1) & (own[1:] == own[:-1])
        return Chains(word, own, touches, position, np.concatenate(feature) if feature else np.zeros(0, np.int64))

    def expectations(self, chains: Chains, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log of 1 / P(every word is clean) for each document; each word's toxic marginal; expected entries, exits and stays.

        A word without a known feature is clean, so runs of words with features are independent of each other.
        """
        if not len(chains.word):
            return np.zeros(count), np.zeros(0), np.zeros((count, 3))
        scores = np.bincount(chains.at, self.weights[chains.feature], len(chains.word))
        enter, leave, stay = np.exp([self.enter, self.leave, self.stay])
        toxic = np.exp(np.clip(scores, -30, 30))
        first = np.flatnonzero(~chains.touches)
        sizes = np.diff(np.append(first, len(toxic)))
        order = np.argsort(-sizes, kind="stable")
        first, sizes = first[order], sizes[order]
        active = np.searchsorted(-sizes, -np.arange(sizes[0]), "left")
        clean_in, toxic_in = np.ones(len(toxic)), np.zeros(len(toxic))
        total = np.zeros(len(first))
        for step, runs in enumerate(active):
            t = first[:runs] + step
            was_clean, was_toxic = (clean_in[t - 1], toxic_in[t - 1]) if step else (1.0, 0.0)
            c, x = was_clean + leave * was_toxic, toxic[t] * (enter * was_clean + stay * was_toxic)
            clean_in[t], toxic_in[t] = c / (c + x), x / (c + x)
            total[:runs] += np.log(c + x)
        last = first + sizes - 1
        total += np.log(clean_in[last] + leave * toxic_in[last])
        marginal, moves = np.zeros(len(toxic)), np.zeros((len(first), 3))
        clean_out, toxic_out = np.ones(len(first)), np.full(len(first), leave)
        for step in range(len(active) - 1, -1, -1):
            runs = active[step]
            t = first[:runs] + step
            c0, x0 = (clean_in[t - 1], toxic_in[t - 1]) if step else (np.ones(runs), np.zeros(runs))
            clean, into = clean_out[:runs], toxic[t] * toxic_out[:runs]
            paths = np.stack([c0 * clean, c0 * enter * into, x0 * leave * clean, x0 * stay * into])
            paths /= paths.sum(0)
            marginal[t] = paths[1] + paths[3]
            moves[:runs] += paths[1:].T
            ends = sizes[:runs] == step + 1
            moves[:runs, 1] += marginal[t] * ends
            c, x = clean + enter * into, leave * clean + stay * into
            clean_out[:runs], toxic_out[:runs] = c / (c + x), x / (c + x)
        owner = chains.document[first]
        return (
            np.bincount(owner, total, count),
            marginal,
            np.stack([np.bincount(owner, moves[:, k], count) for k in range(3)], 1),
        )


def _once_per_document(names: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((document, names))
    names, document = names[order], document[order]
    new = np.ones(len(names), bool)
    new[1:] = (names[1:] != names[:-1]) | (document[1:] != document[:-1])
    return names[new], document[new]


def telling_features(texts: list[Texts], toxic: np.ndarray) -> np.ndarray:
    """Names of the features that are clearly commoner in toxic documents than in others, sorted."""
    by_label: tuple[list[np.ndarray], list[np.ndarray]] = ([], [])
    for block in texts:
        for has, names, document in features(block):
            names, owner = _once_per_document(names, document[has])
            label = toxic[block.first + owner]
            by_label[0].append(names[~label])
            by_label[1].append(names[label])
    good, bad = max(int((~toxic).sum()), 1), max(int(toxic.sum()), 1)
    names, in_bad = np.unique(np.concatenate(by_label[1]), return_counts=True)
    others = np.sort(np.concatenate(by_label[0]))
    in_good = np.searchsorted(others, names, "right") - np.searchsorted(others, names, "left")
    share = (in_bad + in_good + 1) / (bad + good + 2)
    deviations = (in_bad / bad - in_good / good) / np.sqrt(share * (1 - share) * (1 / bad + 1 / good))
    best = np.argsort(-deviations, kind="stable")[:MOST_FEATURES]
    return np.sort(names[best[deviations[best] >= LEAST_DEVIATIONS]])


def fit(column: pa.ChunkedArray | pa.Array, toxic: np.ndarray, weight: np.ndarray) -> Field:
    """Fits a field to documents labelled as a whole by gradient ascent on the likelihood of the labels."""
    texts, first = [], 0
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        for block in blocks(chunk):
            texts.append(Texts(block.data, block.bounds, first + block.first))
        first += len(chunk)
    if not toxic.any():
        return Field(np.zeros(0, np.uint64))
    model = Field(telling_features(texts, toxic))
    parts = [model.chains(block) for block in texts]
    firsts = np.cumsum([0, *(len(c.word) for c in parts)])
    chains = Chains(
        np.concatenate([c.word for c in parts]),
        np.concatenate([c.document + block.first for c, block in zip(parts, texts)]),
        np.concatenate([c.touches for c in parts]),
        np.concatenate([c.at + n for c, n in zip(parts, firsts)]),
        np.concatenate([c.feature for c in parts]),
    )
    values = np.concatenate([np.full(len(model.names), -1.0), [model.enter, model.leave, model.stay]])
    mean, square = np.zeros(len(values)), np.zeros(len(values))
    for step in range(1, STEPS + 1):
        model.weights, (model.enter, model.leave, model.stay) = values[:-3], values[-3:].tolist()
        total, marginal, moves = model.expectations(chains, len(toxic))
        # d log P(label): a clean document wants fewer toxic words than expected, a toxic one more if it may have none
        pull = weight * np.where(toxic, 1 / np.expm1(np.maximum(total, 1e-9)), -1.0)
        slope = np.bincount(chains.feature, (marginal * pull[chains.document])[chains.at], len(model.names))
        slope = np.concatenate([slope, pull @ moves]) / weight.sum() - PENALTY * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values = values + RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    model.weights, (model.enter, model.leave, model.stay) = values[:-3], values[-3:].tolist()
    return model


def train(docs: DataFrame, labels: DataFrame) -> Field:
    """A field fitted to ``docs`` (doc_id, text) as ``labels`` (doc_id, toxic 0 or 1) marks them.

    Takes all labelled documents up to SAMPLE_DOCUMENTS of either label, else so many in
    an order given by a hash of the id; the two labels keep the weight of their true shares.
    Unlabelled documents and null labels are left out.  Without toxic documents every score is 0.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    shares = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    order = [F.xxhash64("doc_id"), "doc_id"]
    sample = known.where("toxic = 1").orderBy(*order).limit(SAMPLE_DOCUMENTS).union(known.where("toxic = 0").orderBy(*order).limit(SAMPLE_DOCUMENTS))
    weights = {label: max(1.0, count / SAMPLE_DOCUMENTS) for label, count in shares.items()}

    def learn(table: pa.Table) -> pa.Table:
        toxic = table["toxic"].to_numpy() == 1
        model = fit(table["text"], toxic, np.where(toxic, weights.get(1, 1.0), weights.get(0, 1.0)))
        return pa.table({"model": pa.array([pickle.dumps(model)], pa.binary())})

    # the sample has at most twice SAMPLE_DOCUMENTS ids, so it is broadcast, and its texts fit in one task
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic", F.lit(0).alias("sample"))
    rows = texts.groupBy("sample").applyInArrow(learn, "model binary").collect()
    return pickle.loads(rows[0]["model"]) if rows else Field(np.zeros(0, np.uint64))


def score(docs: DataFrame, model: Field) -> DataFrame:
    """(doc_id, score, spans) for every row of ``docs`` (doc_id, text).

    ``score`` is the probability that any word is toxic, and ``spans`` holds the byte offsets
    (start, end) of runs of words that are more likely toxic than not.  A null or empty text
    scores 0 and has no spans; repeated rows are scored alike.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                chains = model.chains(block)
                total, marginal, _ = model.expectations(chains, len(block))
                bad = marginal > 0.5
                opens = bad & ~(chains.touches & np.append(False, bad[:-1]))
                closes = bad & ~np.append((chains.touches[1:] & bad[1:]), False)
                w = words(block)
                own = chains.document[opens]
                spans = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(own, np.arange(len(block) + 1)), pa.int32()),
                    pa.StructArray.from_arrays(
                        [
                            pa.array(w.starts[chains.word[opens]] - block.bounds[own], pa.int64()),
                            pa.array(w.ends[chains.word[closes]] - block.bounds[own], pa.int64()),
                        ],
                        ["start", "end"],
                    ),
                )
                ids = batch.column(0).slice(block.first, len(block))
                yield pa.RecordBatch.from_arrays([ids, pa.array(-np.expm1(-total)), spans], ["doc_id", "score", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, score double, spans array<struct<start: long, end: long>>"
    )


def without_toxic(docs: DataFrame, model: Field, limit: float = FLAG_SCORE) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``limit``, all columns as they are."""
    column = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(column)):
                total, _, _ = model.expectations(model.chains(block), len(block))
                yield batch.slice(block.first, len(block)).filter(pa.array(-np.expm1(-total) < limit))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is set aside to test the scores on."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled documents that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out())
    return score(docs, train(docs, labels)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= FLAG_SCORE).cast("int").alias("predicted"), "spans"
    )
