"""Scores how likely texts are, by a language model fitted to part of them.

Texts become byte-level BPE ids once, stored in chunks of many documents.  Every Spark task
trains a copy of the attention model on its chunks; after each round the copies are averaged in
proportion to what they have read, and over all rounds every window of the training texts is used once.
To compare with, texts are also scored by how often training texts have each of their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailpipe.llm import attention
from tailpipe.llm.bpe import Codec, read_ranks
from tailpipe.llm.packed import ranges_of
from tailpipe.llm.words import mix
from tailpipe.sources.workdir import run_dir

#: Bytes of text in a chunk; a longer document is one of its own.
CHUNK_BYTES = 2 << 20
#: Words handled at once within a chunk; bounds the working memory of every task.
BLOCK_WORDS = 1 << 16
#: Ids that are learnt from together, unless a single chunk has more.
LEARN_TOKENS = 4 << 20
#: Ids whose words are counted by one task, about.
RANGE_TOKENS = 8 << 20
ROUNDS = 4
#: Share of the ids that the attention model tells apart one by one; the others are grouped by frequency.
SINGLE = attention.TOKENS * 7 // 8
#: Models are averaged in so many groups first.
MERGE_GROUPS = 64


class Vocabulary:
    """Ids of a rank file, and one more that ends a text."""

    def __init__(self, rank_file: bytes):
        self.encoding = Codec(rank_file).encoding
        self.end = self.encoding.n_vocab
        self.size = self.end + 1
        self.kind = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        first = [self.encoding.decode_single_token_bytes(i)[:1] == b" " for i in range(self.end)]
        #: Ids that begin a word, or end a text.
        self.begins = np.array([*first, True])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and how many each has.  Texts are lower-cased words with one space before each, and an end."""
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
        words, text = split.flatten(), np.repeat(np.arange(len(texts)), split.value_lengths().to_numpy())
        some = pc.not_equal(words, "")
        words, text = words.filter(some).dictionary_encode(), text[some.to_numpy(zero_copy_only=False)]
        each = [self._encode_each(words.dictionary.slice(at, BLOCK_WORDS).to_pylist()) for at in range(0, len(words.dictionary), BLOCK_WORDS)]
        # the end of every text goes in as one more word
        ids, lengths = (np.concatenate(parts) for parts in zip(*each, (np.array([self.end], self.kind), np.array([1]))))
        counts = np.bincount(text, minlength=len(texts))
        order = np.insert(words.indices.to_numpy(), np.cumsum(counts), len(lengths) - 1)
        begins = np.cumsum(lengths) - lengths

        def spread(some: np.ndarray) -> np.ndarray:
            taken = lengths[some]
            ends = np.cumsum(taken)
            return ids[np.arange(ends[-1]) + np.repeat(begins[some] - (ends - taken), taken)]

        found = [spread(order[at : at + BLOCK_WORDS]) for at in range(0, len(order), BLOCK_WORDS)]
        last = np.cumsum(counts + 1) - 1
        return np.concatenate([ids[:0], *found]), np.diff(np.cumsum(lengths[order])[last], prepend=0)

    def _encode_each(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every word after a space, one after the other, and how many each has."""
        joined = " ".join(words)
        ids = self.encoding.encode_to_numpy(" " + joined)
        begins = np.flatnonzero(self.begins[ids])
        if len(begins) == len(words) and " ".join(joined.split()) == joined:
            return ids.astype(self.kind), np.diff(begins, append=len(ids))
        # white space beyond ASCII inside words can join with the space between them
        each = [self.encoding.encode_ordinary(" " + word) for word in words]
        return np.concatenate([np.array(x, self.kind) for x in each]), np.array([len(x) for x in each])


@lru_cache(maxsize=2)
def vocabulary(rank_file: bytes) -> Vocabulary:
    # every task that works on ids comes by here first
    attention.keep_memory()
    return Vocabulary(rank_file)


CHUNKS = "chunk long, doc_ids array<long>, learns array<boolean>, sizes array<long>, ids binary"


def encoded(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Rows of CHUNKS from (doc_id, learns, text): the ids of many documents one after the other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, number = vocabulary(ranks), TaskContext.get().partitionId() << 33
        for batch in batches:
            ends, at = np.cumsum(pc.binary_length(batch.column(2)).fill_null(0).to_numpy().astype(np.int64)), 0
            while at < len(batch):
                to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + CHUNK_BYTES, "right")))
                part = batch.slice(at, to - at)
                ids, sizes = known.encode(part.column(2))
                yield pa.RecordBatch.from_pydict({
                    "chunk": pa.array([number]), "doc_ids": pa.array([part.column(0).to_pylist()], pa.list_(pa.int64())),
                    "learns": pa.array([part.column(1).to_pylist()], pa.list_(pa.bool_())),
                    "sizes": pa.array([sizes], pa.list_(pa.int64())), "ids": pa.array([ids.tobytes()], pa.binary()),
                })
                number, at = number + 1, to

    return docs.select("doc_id", "learns", "text").mapInArrow(run, CHUNKS)


class Chunk:
    """The documents of one row of CHUNKS."""

    def __init__(self, row: dict, known: Vocabulary):
        self.number, self.doc_ids, self.learns = row["chunk"], row["doc_ids"], np.array(row["learns"], bool)
        self.bounds = np.append(0, np.cumsum(row["sizes"])).astype(np.int64)
        self.ids = np.frombuffer(row["ids"], known.kind)
        self.known = known

    def learning(self) -> tuple[np.ndarray, np.ndarray]:
        """Ids and bounds of the training texts."""
        sizes = np.diff(self.bounds)
        return self.ids[np.repeat(self.learns, sizes)], np.append(0, np.cumsum(sizes[self.learns]))

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Where every word begins, an end of text counted as one, and its name: a 64-bit hash of its ids."""
        begins = np.flatnonzero(self.known.begins[self.ids])
        bounds = np.append(begins, len(self.ids))

        def names(of: np.ndarray) -> np.ndarray:
            """Names of the words between the bounds ``of``."""
            ids, starts = self.ids[of[0] : of[-1]].astype(np.uint64), of[:-1] - of[0]
            place = np.arange(len(ids)) - np.repeat(starts, np.diff(of))
            hashed = mix(mix(ids, place.astype(np.uint64)), np.uint64(1))
            return mix(np.add.reduceat(hashed, starts), np.uint64(2))

        return begins, np.concatenate([names(bounds[at : at + BLOCK_WORDS + 1]) for at in range(0, len(begins), BLOCK_WORDS)])


def chunks_in(batches: Iterator[pa.RecordBatch], known: Vocabulary) -> Iterator[Chunk]:
    for batch in batches:
        for i in range(len(batch)):
            yield Chunk({name: batch.column(name)[i].as_py() for name in batch.schema.names}, known)


def training_texts(chunks: Iterator[Chunk]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and bounds of the training texts, those of many chunks together."""
    parts, held = [], 0
    joined = lambda: (np.concatenate([ids for ids, _ in parts]), np.append(0, np.cumsum(np.concatenate([np.diff(bounds) for _, bounds in parts]))))
    for chunk in chunks:
        part = chunk.learning()
        if parts and held + len(part[0]) > LEARN_TOKENS:
            yield joined()
            parts, held = [], 0
        parts.append(part)
        held += len(part[0])
    if parts:
        yield joined()


def id_counts(chunks: DataFrame, ranks: bytes) -> np.ndarray:
    """How often training texts have every id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(ranks)
        counts = np.zeros(known.size, np.int64)
        for chunk in chunks_in(batches, known):
            counts += np.bincount(chunk.learning()[0], minlength=known.size)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["id", "times"])

    # one row for each id at most
    table = chunks.mapInArrow(run, "id long, times long").groupBy("id").agg(F.sum("times").alias("times")).toArrow()
    counts = np.zeros(vocabulary(ranks).size, np.int64)
    counts[table["id"].to_numpy()] = table["times"].to_numpy()
    return counts


class Classes:
    """What the attention model knows of every id: frequent ones have a class of their own, the others share some."""

    def __init__(self, counts: np.ndarray):
        weights = counts + 1
        order = np.argsort(-counts, kind="stable")
        single, rest = order[:SINGLE], order[SINGLE:]
        self.of = np.zeros(len(counts), np.int16)
        self.of[single] = np.arange(len(single))
        upto, shared = np.cumsum(weights[rest]), attention.TOKENS - SINGLE
        if len(rest):
            self.of[rest] = SINGLE + np.minimum((upto - 1) * shared // upto[-1], shared - 1)
        sizes = np.bincount(self.of, weights, attention.TOKENS)
        self.shares = np.maximum(sizes, 0.5) / np.maximum(sizes, 0.5).sum()
        #: Natural log of an id's share of its class.
        self.within = np.log(weights / sizes[self.of])


def train(chunks: DataFrame, ranks: bytes, classes: Classes, rounds: int = ROUNDS) -> attention.Model:
    """The attention model after every window of the training texts was used once."""
    model = attention.new_model(classes.shares)
    for number in range(rounds):
        begun, rate = attention.pack(model), attention.LEARNING_RATE * (1 - 0.8 * number / rounds)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, trainer, read = vocabulary(ranks), attention.Trainer(attention.unpack(begun), rate), 0
            for ids, bounds in training_texts(chunks_in(batches, known)):
                trainer.learn(classes.of[ids], bounds, number, rounds)
                read += len(ids)
            if read:
                yield pa.RecordBatch.from_pydict({"read": pa.array([float(read)]), "model": pa.array([attention.pack(trainer.model)], pa.list_(pa.float32()))})

        mean = lambda column: Summarizer.mean(column, F.col("read")).alias("model")
        copies = chunks.mapInArrow(run, "read double, model array<float>").select("read", array_to_vector("model").alias("model"))
        groups = copies.groupBy(F.spark_partition_id() % MERGE_GROUPS).agg(mean(F.col("model")), F.sum("read").alias("read"))
        merged = groups.withColumn("all", F.lit(True)).groupBy("all").agg(mean(F.col("model"))).first()
        if merged:
            model = attention.unpack(merged["model"].toArray())
    return model


def word_counts(chunks: DataFrame, ranks: bytes, ranges: int) -> DataFrame:
    """(chunk, range, counts, total, distinct): how often training texts have the words of every chunk, in the order of their names.

    ``total`` and ``distinct`` add up to the number of words and of different words in training texts.
    """

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks_in(batches, vocabulary(ranks)):
            begins, names = chunk.words()
            learns = np.repeat(chunk.learns, np.diff(np.searchsorted(begins, chunk.bounds)))
            distinct, which = np.unique(names, return_inverse=True)
            counts = np.bincount(which, learns, len(distinct)).astype("<u4")
            at = np.searchsorted(ranges_of(distinct, ranges), np.arange(ranges + 1))
            full = np.flatnonzero(np.diff(at))
            yield pa.RecordBatch.from_pydict({
                "range": pa.array(full.astype(np.int64)), "chunk": pa.array([chunk.number] * len(full), pa.int64()),
                "names": pa.array([distinct[at[i] : at[i + 1]].tobytes() for i in full], pa.binary()),
                "times": pa.array([counts[at[i] : at[i + 1]].tobytes() for i in full], pa.binary()),
            })

    def counted(table: pa.Table) -> pa.Table:
        parts = table["names"].to_pylist()
        distinct, which = np.unique(np.frombuffer(b"".join(parts), np.uint64), return_inverse=True)
        totals = np.bincount(which, np.frombuffer(b"".join(table["times"].to_pylist()), "<u4"), len(distinct)).astype(np.int64)
        answers, ends = totals[which], np.cumsum([len(part) // 8 for part in parts])
        once = np.arange(len(parts)) == 0
        return pa.table({
            "chunk": table["chunk"], "range": table["range"],
            "counts": pa.array([a.tobytes() for a in np.split(answers, ends[:-1])], pa.binary()),
            "total": pa.array(np.where(once, totals.sum(), 0)), "distinct": pa.array(np.where(once, np.count_nonzero(totals), 0)),
        })

    names = chunks.mapInArrow(named, "range long, chunk long, names binary, times binary")
    return names.groupBy("range").applyInArrow(counted, "chunk long, range long, counts binary, total long, distinct long")


SCORES = "doc_id long, learns boolean, n_tokens long, n_known long, frequencies double, score double"


def scored(chunks: DataFrame, counts: DataFrame, ranks: bytes, classes: Classes, model: attention.Model) -> DataFrame:
    """Rows of SCORES for every document; ``frequencies`` adds up log10(count + 1) over its words."""
    packed = attention.pack(model)

    def run(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        (chunk,) = chunks_in(chunk.to_batches(), vocabulary(ranks))
        begins, names = chunk.words()
        times = np.frombuffer(b"".join(answers.sort_by("range")["counts"].to_pylist()), np.int64)[np.unique(names, return_inverse=True)[1]]
        given = classes.within[chunk.ids]
        given += attention.log_probabilities(attention.unpack(packed), classes.of[chunk.ids], chunk.bounds)
        text = np.searchsorted(begins, chunk.bounds[:-1])
        sums = lambda values: np.add.reduceat(values, text)
        return pa.table({
            "doc_id": pa.array(chunk.doc_ids, pa.int64()), "learns": pa.array(chunk.learns), "n_tokens": pa.array(np.diff(text, append=len(begins))),
            "n_known": sums((times > 0).astype(np.int64)), "frequencies": sums(np.log10(times + 1.0)), "score": np.add.reduceat(given, chunk.bounds[:-1]) / np.log(10),
        })

    return chunks.groupBy("chunk").cogroup(counts.groupBy("chunk")).applyInArrow(run, SCORES)


def score(docs: DataFrame, learns: Column, ranks: bytes) -> DataFrame:
    """Fits a language model to the rows of ``docs`` (doc_id, text) where ``learns`` holds, and scores all rows.

    A text is its words, A-Z lower-cased, and an end that counts as one more.  Returns doc_id,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens that training texts have), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed frequencies of words) and ``score`` (log10 probability by the model).

    A null text is empty and still has its end.  Repeated rows are scored and learnt from each; null
    ids stay null.  If ``learns`` is null the row is held out.  Without training texts all counts are 0 and
    every id is equally likely.  Other columns are ignored; an empty table gives no rows.  Words are told apart by
    64-bit hashes.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "language-model")
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(learns, F.lit(False)).alias("learns"), F.col("text").cast("string"))
    encoded(texts, ranks).write.option("compression", "zstd").parquet(f"{folder}/ids")
    chunks = spark.read.parquet(f"{folder}/ids")
    size = chunks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    word_counts(chunks, ranks, size // RANGE_TOKENS + 1).write.option("compression", "zstd").parquet(f"{folder}/words")
    counts = spark.read.parquet(f"{folder}/words")
    total, distinct = (x or 0 for x in counts.agg(F.sum("total"), F.sum("distinct")).first())
    classes = Classes(id_counts(chunks, ranks))
    rows = scored(chunks, counts.drop("total", "distinct"), ranks, classes, train(chunks, ranks, classes))
    base = F.col("frequencies") - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))
    return rows.select("doc_id", (~F.col("learns")).alias("held_out"), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; one in seven is held out of training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return score(docs, F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 != 2, read_ranks())
