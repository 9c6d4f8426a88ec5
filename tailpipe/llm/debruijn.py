"""Removal of word sequences that repeat anywhere, found as paths of a De Bruijn graph.

Every run of 35 words is an edge, from its first words to its last.

1. Most edges occur once and need not be looked at.  Of the runs of 12 words inside an
   edge, the one with the smallest hash is its landmark; edges over a landmark that
   occurs once leave the graph.
2. The edges left are joined by name across documents.  Each place of a repeated edge is
   linked to another place that has it, the closest one in the order of chunks.
3. Consecutive edges whose links lead to consecutive places are compacted into one path,
   known by its coordinates in both texts.
4. The words at one end of a path are sent to the other and compared with those there.
   Only words that are really the same are removed, whatever their hashes say.

Documents are dealt to chunks of a fixed size.  A passage found in very many documents costs
each chunk that has it one name and one link, and no chunk is asked for it by all the others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailpipe.llm.packed import CHUNK_BITS, PACKED, SCRAMBLE, packed_names, ranges_of, repeated_names, runs
from tailpipe.llm.words import Texts, Words, blocks, inside, spaced, windows, words
from tailpipe.sources.workdir import shared_dir

EDGE_WORDS, LANDMARK_WORDS = 35, 12
#: Text of one chunk of documents, and text whose edges one task sorts.
CHUNK_BYTES, RANGE_BYTES = 4 << 20, 16 << 20
_PLACE = np.uint64((1 << 28) - 1)


def landmarks(w: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of all short runs; the edges that lie in one document, by first word; the landmark of each, by first word."""
    names = windows(w.names, LANDMARK_WORDS)
    count = len(w.names) - length + 1
    if count <= 0:
        return names, np.zeros(0, np.int64), np.zeros(0, np.int64)
    # the low bits hold the place, so that the first of equal names wins
    least = (names * SCRAMBLE & ~_PLACE) | np.arange(len(names), dtype=np.uint64)
    width, size = length - LANDMARK_WORDS + 1, 1
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < width:
        least = np.minimum(least[:count], least[width - size :])
    edges = np.flatnonzero(inside(w.bounds, length, count))
    return names, edges, (least[edges] & _PLACE).astype(np.int64)


def _in_order(table: pa.Table) -> pa.Table:
    """The documents of a chunk in an order of their own, so that a word has the same number in every step."""
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _whole(table: pa.Table) -> Texts:
    return next(blocks(table["text"].combine_chunks(), 1 << 40))


def _landmark_names(docs: DataFrame, length: int, ranges: int) -> DataFrame:
    """Names of the landmarks of every chunk, by range; twice where the chunk has them more than once."""

    def run(table: pa.Table) -> pa.Table:
        w = words(_whole(table))
        names, _, place = landmarks(w, length)
        found, counts = np.unique(names[np.unique(place)] >> CHUNK_BITS << CHUNK_BITS, return_counts=True)
        found = np.repeat(found, np.minimum(counts, 2))
        return pa.Table.from_batches([packed_names(found, np.full(len(found), table["chunk"][0].as_py(), np.int32), ranges)])

    return docs.groupBy("chunk").applyInArrow(run, PACKED)


def _known(names: np.ndarray, table: pa.Table) -> np.ndarray:
    """Which of ``names`` are in the packed names of ``table``."""
    known = np.sort(np.frombuffer(b"".join(table["names"].to_pylist()), np.uint64))
    if not len(known):
        return np.zeros(len(names), bool)
    return known[np.minimum(np.searchsorted(known, names), len(known) - 1)] == names


def _table(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.Table:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _edges(docs: DataFrame, repeated: DataFrame, length: int, ranges: int) -> DataFrame:
    """Names of the edges over repeated landmarks, by range, with their first places in the chunk.

    An edge that the chunk has more than once needs no link to another chunk: its places are
    linked here, each to the one before it, and its first place is given as its complement.
    """

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        rows: list[tuple] = []
        if left.num_rows and right.num_rows:
            chunk = left["chunk"][0].as_py()
            w = words(_whole(_in_order(left)))
            names, edges, landmark = landmarks(w, length)
            places = edges[_known(names >> CHUNK_BITS, right)[landmark]].astype(np.int32)
            names = windows(w.names, length)[places]
            order = np.argsort(names, kind="stable")
            names, places = names[order], places[order]
            same = names[1:] == names[:-1]
            first, again = np.append(True, ~same)[: len(names)], np.append(same, False)[: len(names)]
            local = np.flatnonzero(~first | again)
            if len(local):
                others = places[np.where(first[local], local + 1, local - 1)]
                rows.append((chunk, chunk % ranges, None, places[local].tobytes(), others.tobytes()))
            names, places = names[first], np.where(again, ~places, places)[first]
            for part, a, b in runs(ranges_of(names, ranges)):
                rows.append((chunk, part, names[a:b].tobytes(), places[a:b].tobytes(), None))
        return _table(rows, ["chunk", "range", "names", "places", "others"], [pa.int32(), pa.int32(), *[pa.binary()] * 3])

    edges = "chunk int, range int, names binary, places binary, others binary"
    return docs.groupBy("chunk").cogroup(repeated.groupBy("chunk")).applyInArrow(run, edges)


def _links(edges: DataFrame) -> DataFrame:
    """For every chunk, its places that others are linked to, with the chunks and places of the latter."""

    def run(table: pa.Table) -> pa.Table:
        rows, inner = [], table.filter(pc.is_valid(table["others"]))
        for chunk, places, others in zip(*(inner[c].to_pylist() for c in ("chunk", "places", "others"))):
            rows.append((chunk, others, np.full(len(others) // 4, chunk, np.int32).tobytes(), places))
        table = table.filter(pc.is_valid(table["names"])).sort_by("chunk")
        names, places = (np.frombuffer(b"".join(table[c].to_pylist()), k) for c, k in (("names", np.uint64), ("places", np.int32)))
        chunks = np.repeat(table["chunk"].to_numpy(), pc.binary_length(table["names"]).to_numpy() // 8)
        order = np.argsort(names, kind="stable")
        names, places, chunks = names[order], places[order], chunks[order]
        first = np.append(True, names[1:] != names[:-1])[: len(names)]
        last = np.append(first[1:], True)[: len(names)]
        mine = np.flatnonzero((places >= 0) & ~(first & last))
        other = np.where(first[mine], mine + 1, mine - 1)
        places = np.where(places < 0, ~places, places)
        order = np.argsort(chunks[other], kind="stable")
        mine, other = mine[order], other[order]
        for chunk, a, b in runs(chunks[other]):
            rows.append((chunk, places[other[a:b]].tobytes(), chunks[mine[a:b]].tobytes(), places[mine[a:b]].tobytes()))
        return _table(rows, ["chunk", "places", "to_chunks", "to_places"], [pa.int32(), *[pa.binary()] * 3])

    return edges.groupBy("range").applyInArrow(run, "chunk int, places binary, to_chunks binary, to_places binary")


def _paths(docs: DataFrame, links: DataFrame, length: int) -> DataFrame:
    """Links compacted into paths: chunk and first word of the one end, and the words found at the other."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        rows: list[tuple] = []
        if left.num_rows and right.num_rows:
            text = spaced(_whole(_in_order(left)))
            places, chunks, to = (np.frombuffer(b"".join(right[c].to_pylist()), np.int32) for c in ("places", "to_chunks", "to_places"))
            order = np.lexsort((to, chunks))
            places, chunks, to = places[order], chunks[order], to[order]
            goes_on = (np.diff(places) == 1) & (np.diff(to) == 1) & (np.diff(chunks) == 0)
            begins = np.flatnonzero(np.append(True, ~goes_on))
            sizes = np.diff(np.append(begins, len(to))) + length - 1
            for chunk, first, place, size in zip(*(x.tolist() for x in (chunks[begins], to[begins], places[begins], sizes))):
                rows.append((chunk, first, size, text.span(place, place + size)))
        return _table(rows, ["chunk", "first", "size", "words"], [pa.int32(), pa.int32(), pa.int32(), pa.binary()])

    return docs.groupBy("chunk").cogroup(links.groupBy("chunk")).applyInArrow(run, "chunk int, first int, size int, words binary")


def _kept(docs: DataFrame, paths: DataFrame) -> DataFrame:
    """The documents without the words of all paths that have the same words at both ends."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        rows: list[tuple] = []
        if left.num_rows:
            left = _in_order(left)
            text = spaced(_whole(left))
            change = np.zeros(len(text.begins), np.int64)
            for first, size, found in zip(*(right[c].to_pylist() for c in ("first", "size", "words"))):
                if text.span(first, first + size) == found:
                    change[first] += 1
                    change[first + size] -= 1
            stays = np.cumsum(change)[:-1] == 0
            letters = np.repeat(stays, np.diff(text.begins))
            for doc_id, a, b in zip(left["doc_id"].to_pylist(), text.bounds[:-1].tolist(), text.bounds[1:].tolist()):
                own = slice(text.begins[a], text.begins[b])
                rows.append((doc_id, b - a, int((~stays[a:b]).sum()), text.text[own][letters[own]].tobytes()[:-1]))
        return _table(rows, ["doc_id", "n_words", "n_removed", "kept"], [pa.int64(), pa.int64(), pa.int64(), pa.binary()])

    return docs.groupBy("chunk").cogroup(paths.groupBy("chunk")).applyInArrow(run, "doc_id long, n_words long, n_removed long, kept binary")


def without_repeated_words(docs: DataFrame, length: int = EDGE_WORDS) -> DataFrame:
    """Every document without the words covered by a run of ``length`` words that also starts anywhere else.

    ``docs`` has doc_id and text.  One row per row: doc_id, n_words, n_removed and kept, the words left
    joined by single spaces, as bytes.  Runs may repeat within a document and overlap, and are judged on the
    texts as given; repeated rows are repeats of each other.  A null or empty text has no words.
    """
    if length <= LANDMARK_WORDS:
        raise ValueError(f"length must be over {LANDMARK_WORDS}")
    shared_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, ranges = 1 + int(size / CHUNK_BYTES), 1 + size // RANGE_BYTES
    docs = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).cast("int"))
    repeated = repeated_names(_landmark_names(docs, length, ranges))
    links = _links(_edges(docs, repeated, length, ranges))
    return _kept(docs, _paths(docs, links, length))


def documents_without_repeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from every document because 35 or more in a row repeat somewhere."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return without_repeated_words(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
