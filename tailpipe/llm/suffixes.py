"""Removal of byte strings that repeat from earlier documents, by distributed prefix doubling.

A suffix array sorts all positions of the text by what follows them.  To find strings
of a given length that repeat, only that many bytes matter, and most positions need not
be sorted at all:

1. Every string of the threshold length contains an anchor, the 20-byte string in it
   with the smallest hash, so equal strings have equal anchors.  Names of anchors are
   doubled up from single bytes, and Spark brings equal names together.  An anchor that
   is unique ends there: nothing around it repeats.
2. Around the others, names are doubled on up to the threshold length and sorted again
   together with the documents they come from.  That gives the first document of each string.
   Around an anchor found in very many documents, each string is sorted by its own name,
   so that no range has to take all that surrounds it.
3. Every document drops the bytes covered by strings that an earlier one has.

Names travel packed in binary columns, by ranges of names one way and by chunks of
documents back, so a string found in very many documents costs one name per chunk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailpipe.llm.packed import CHUNK_BITS, FREQUENT, PACKED, SCRAMBLE, packed_names, ranges_of, repeated_names, runs
from tailpipe.llm.words import blocks, mix, windows
from tailpipe.sources.workdir import shared_dir

LENGTH = 50
ANCHOR = 20
#: Text of one chunk of documents, and text whose names are sorted at once.
CHUNK_BYTES, RANGE_BYTES = 3 << 20, 3 << 20
#: Anchors that occur more often have the strings around them spread over all ranges.
OFTEN = 5_000
#: Text whose anchors are packed together.
BATCH_BYTES = 6 << 20
#: Never part of UTF-8; stands between documents so that no string crosses them.
GAP = 0xFF
#: Positions handled at once.
PIECE = 1 << 15
_PLACE = np.uint64(0xFFFFF)


def _joined(texts: list[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts with ``length`` gap bytes before and after each, and where each begins."""
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = length + np.concatenate([[0], np.cumsum(sizes + length)[:-1]]).astype(np.int64)
    data = np.full(int(sizes.sum()) + length * (len(texts) + 1), GAP, np.uint8)
    for text, start in zip(texts, starts):
        data[start : start + len(text)] = text
    return data, starts


@dataclass
class Anchors:
    position: np.ndarray
    names: np.ndarray
    around: np.ndarray  # a name for all that the strings containing the anchor can cover


def anchors(data: np.ndarray, length: int) -> Anchors:
    """The anchors of all strings of ``length`` bytes without a gap; ``data`` begins and ends with ``length`` gap bytes.

    Works on parts that fit a core's cache.  Parts overlap, so each string lies in one of them.
    """
    found: list[Anchors] = []
    reach, span, width = length - ANCHOR, 2 * length - ANCHOR, length - ANCHOR + 1
    for begin in range(reach, max(len(data) - length - reach, reach + 1), PIECE):
        part = data[begin - reach : begin + PIECE + span]
        if len(part) < span + width:
            part = np.append(part, np.full(span + width - len(part), GAP, np.uint8))
        every = windows(part.astype(np.uint64), ANCHOR)
        around = _longer(every, ANCHOR, span)
        names = every[reach : reach + PIECE + width - 1]
        # the low bits hold the position, so that the first of equal names wins
        least = (names * SCRAMBLE & ~_PLACE) | np.arange(len(names), dtype=np.uint64)
        size = 1
        while size * 2 <= width:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if size < width:
            least = np.minimum(least[: len(names) - width + 1], least[width - size :])
        gaps = np.concatenate([[0], np.cumsum(part[reach:] == GAP)])
        whole = gaps[length : length + len(least)] == gaps[: len(gaps) - length][: len(least)]
        chosen = np.zeros(len(names), bool)
        chosen[(least[: len(whole)][whole] & _PLACE).astype(np.int64)] = True
        position = np.flatnonzero(chosen)
        found.append(Anchors(position + begin, names[position], around[position]))
    position, first = np.unique(np.concatenate([a.position for a in found]), return_index=True)
    return Anchors(position, np.concatenate([a.names for a in found])[first], np.concatenate([a.around for a in found])[first])


def _longer(names: np.ndarray, size: int, length: int) -> np.ndarray:
    """Names of ``length`` bytes from those of ``size`` bytes."""
    while size * 2 <= length:
        names = mix(names[:-size], names[size:])
        size *= 2
    return mix(names[: len(names) - length + size], names[length - size :]) if size < length else names


def _anchor_names(docs: DataFrame, length: int, ranges: int) -> DataFrame:
    """Names of all anchors with their chunks, by range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk = batch.column(0).to_numpy()
            for block in blocks(batch.column(1), BATCH_BYTES):
                texts = [block.data[a:b] for a, b in zip(block.bounds[:-1], block.bounds[1:])]
                data, starts = _joined(texts, length)
                found = anchors(data, length)
                owner = np.searchsorted(starts, found.position, "right") - 1 + block.first
                yield packed_names(found.names, chunk[owner], ranges)

    return docs.select("chunk", "text").mapInArrow(run, PACKED)


class Chunk:
    """The documents of one chunk in order of their ids, with their anchors and the text around each."""

    def __init__(self, table: pa.Table, length: int):
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.ids = table["doc_id"].to_numpy()
        self.texts = [
            block.data[a:b]
            for block in blocks(table["text"].combine_chunks(), 1 << 40)
            for a, b in zip(block.bounds[:-1], block.bounds[1:])
        ]
        self.data, self.starts = _joined(self.texts, length)
        self.length, self.reach = length, length - ANCHOR
        self.anchors = anchors(self.data, length)
        self.owner = self.ids[np.searchsorted(self.starts, self.anchors.position, "right") - 1]

    def text_around(self, which: np.ndarray) -> np.ndarray:
        """One row of bytes for each anchor: all that strings containing it can cover."""
        return self.data[self.anchors.position[which, None] + np.arange(-self.reach, self.length)]


def _row_windows(rows: np.ndarray, length: int) -> np.ndarray:
    """Names of the strings of ``length`` bytes within each row."""
    names = np.zeros(rows.size, np.uint64)
    found = windows(rows.astype(np.uint64).ravel(), length)
    names[: len(found)] = found
    return names.reshape(rows.shape)[:, : rows.shape[1] - length + 1].copy()


def _strings(rows: np.ndarray, length: int) -> np.ndarray:
    """Names of the strings of ``length`` bytes in each row of text around an anchor; 0 for one over a gap.

    A string over a gap belongs to no document; the anchor never holds a gap.
    """
    reach, width = length - ANCHOR, length - ANCHOR + 1
    names, gap, offset = _row_windows(rows, length), rows == GAP, np.arange(width)
    before = np.where(gap[:, :reach].any(1), reach - np.argmax(gap[:, :reach][:, ::-1], 1), 0)
    after = np.where(gap[:, length:].any(1), np.argmax(gap[:, length:], 1) + 1, width)
    names[(offset < before[:, None]) | (offset >= after[:, None])] = 0
    return names


def _first_and_last(names: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every different name but 0, in order, with the least of its ``first`` and the largest of its ``last``."""
    order = np.argsort(names)
    order = order[np.searchsorted(names[order], 1) :]
    names = names[order]
    at = np.flatnonzero(np.append(True, names[1:] != names[:-1])[: len(names)])
    if not len(at):
        return names, first[:0], last[:0]
    return names[at], np.minimum.reduceat(first[order], at), np.maximum.reduceat(last[order], at)


def _surroundings(docs: DataFrame, repeated: DataFrame, length: int, ranges: int) -> DataFrame:
    """The bytes around every repeated anchor, once for each chunk and different surroundings.

    For frequent anchors the names of the strings in them instead, once for each chunk, with
    the first and the last document among those whose surroundings are new in the chunk.
    """

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        rows: list[tuple] = []
        if left.num_rows and right.num_rows:
            chunk = Chunk(left, length)
            known = np.frombuffer(b"".join(right["names"].to_pylist()), np.uint64)
            known = known[np.argsort(known & ~FREQUENT)]
            frequent, known = known >= FREQUENT, known & ~FREQUENT
            names = chunk.anchors.names >> CHUNK_BITS
            at = np.minimum(np.searchsorted(known, names), len(known) - 1)
            alive = np.flatnonzero(known[at] == names)
            # anchors come in the order of documents, so the first of equal surroundings is the earliest
            context, first = np.unique(chunk.anchors.around[alive], return_index=True)
            spread = frequent[at[alive[first]]]
            which = alive[first][spread]
            parts = [(np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 2)]
            for begin in range(0, len(which), 1_024):
                some = which[begin : begin + 1_024]
                owner = np.repeat(chunk.owner[some], length - ANCHOR + 1)
                parts.append(_first_and_last(_strings(chunk.text_around(some), length).ravel(), owner, owner))
            strings = _first_and_last(*map(np.concatenate, zip(*parts)))
            for value, a, b in runs(ranges_of(strings[0], ranges)):
                rows.append((left["chunk"][0].as_py(), value, None, None, None, *(s[a:b].tobytes() for s in strings)))
            context, which = context[~spread], alive[first][~spread]
            part = ranges_of(chunk.anchors.names[which], ranges)
            order = np.argsort(part, kind="stable")
            for value, a, b in runs(part[order]):
                own = order[a:b]
                text = chunk.text_around(which[own]).tobytes()
                packed = pa.compress(text, codec="zstd", asbytes=True)
                rows.append((left["chunk"][0].as_py(), value, context[own].tobytes(), chunk.owner[which[own]].tobytes(), packed, None, None, None))
        kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 6]
        columns = list(zip(*rows)) or [()] * 8
        names = ["chunk", "range", "contexts", "owners", "text", "strings", "first", "last"]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return (
        docs.groupBy("chunk")
        .cogroup(repeated.groupBy("chunk"))
        .applyInArrow(run, "chunk int, range int, contexts binary, owners binary, text binary, strings binary, first binary, last binary")
    )


def _repeats(surroundings: DataFrame, length: int) -> DataFrame:
    """For each chunk and surroundings, a bit for every string in them that an earlier document has.

    For each chunk and string around a frequent anchor, the first document that has it, if others may follow.
    """
    width = length - ANCHOR + 1
    span = length - ANCHOR + length

    def spread(table: pa.Table) -> list[tuple]:
        if not table.num_rows:
            return []
        names, first, last = (np.frombuffer(b"".join(table[c].to_pylist()), k) for c, k in (("strings", np.uint64), ("first", np.int64), ("last", np.int64)))
        every, earliest, _ = _first_and_last(names, first, last)
        earliest = earliest[np.searchsorted(every, names)]
        rows, ends = [], np.cumsum([len(s) // 8 for s in table["strings"].to_pylist()])
        for chunk, begin, end in zip(table["chunk"].to_pylist(), [0, *ends[:-1].tolist()], ends.tolist()):
            some = begin + np.flatnonzero(earliest[begin:end] < last[begin:end])
            if len(some):
                rows.append((chunk, None, None, names[some].tobytes(), earliest[some].tobytes()))
        return rows

    def run(table: pa.Table) -> pa.Table:
        found = spread(table.filter(pc.is_valid(table["strings"])))
        table = table.filter(pc.is_valid(table["contexts"]))
        found += around(table) if table.num_rows else []
        columns = list(zip(*found)) or [()] * 5
        kinds = [pa.int32(), *[pa.binary()] * 4]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["chunk", "contexts", "bits", "strings", "first"])

    def around(table: pa.Table) -> list[tuple]:
        names, owners, sizes = [], [], []
        for own, packed in zip(table["owners"].to_pylist(), table["text"].to_pylist()):
            ids = np.frombuffer(own, np.int64)
            text = np.frombuffer(pa.decompress(packed, len(ids) * span, "zstd"), np.uint8).reshape(-1, span)
            for begin in range(0, len(ids), 1_024):
                names.append(_strings(text[begin : begin + 1_024], length))
            owners.append(ids)
            sizes.append(len(ids))
        owner = np.concatenate(owners)
        flat = np.concatenate(names).ravel()
        order = np.argsort(flat)
        ordered = flat[order]
        new = np.append(True, ordered[1:] != ordered[:-1])
        who = owner[order // width]
        earliest = np.minimum.reduceat(who, np.flatnonzero(new))[np.cumsum(new) - 1]
        repeats = np.zeros(len(flat), bool)
        repeats[order] = (earliest < who) & (ordered != 0)
        bits = np.packbits(repeats.reshape(-1, width), axis=1)
        ends = np.cumsum(sizes)
        rows = []
        for chunk, contexts, begin, end in zip(table["chunk"].to_pylist(), table["contexts"].to_pylist(), ends - sizes, ends):
            some = bits[begin:end].any(1)
            if some.any():
                rows.append((chunk, np.frombuffer(contexts, np.uint64)[some].tobytes(), bits[begin:end][some].tobytes(), None, None))
        return rows

    return surroundings.groupBy("range").applyInArrow(run, "chunk int, contexts binary, bits binary, strings binary, first binary")


def _copies(chunk: Chunk) -> np.ndarray:
    """For every row its number, from 1, among those that share its doc_id, in order of the texts' digests."""
    copies = np.ones(len(chunk.ids), np.int32)
    ids, at, counts = np.unique(chunk.ids, return_inverse=True, return_counts=True)
    rows = np.flatnonzero(counts[at] > 1).tolist()
    seen = dict.fromkeys(at[rows].tolist(), 0)
    for row in sorted(rows, key=lambda row: hashlib.md5(chunk.texts[row].tobytes()).hexdigest()):
        seen[at[row]] += 1
        copies[row] = seen[at[row]]
    return copies


def _kept(docs: DataFrame, repeats: DataFrame, length: int) -> DataFrame:
    width = length - ANCHOR + 1

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows:
            return pa.table([pa.array([], k) for k in (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())], names)
        chunk = Chunk(left, length)
        context, position = chunk.anchors.around, chunk.anchors.position
        _, first, at = np.unique(context, return_index=True, return_inverse=True)
        earlier = chunk.owner[first][at] < chunk.owner
        bits = np.zeros((len(context), width), bool)
        spread = right.filter(pc.is_valid(right["strings"]))
        right = right.filter(pc.is_valid(right["contexts"]))
        if right.num_rows:
            known = np.frombuffer(b"".join(right["contexts"].to_pylist()), np.uint64)
            marks = np.frombuffer(b"".join(right["bits"].to_pylist()), np.uint8).reshape(len(known), -1)
            order = np.argsort(known)
            at = np.minimum(np.searchsorted(known[order], context), len(known) - 1)
            hit = np.flatnonzero(known[order][at] == context)
            bits[hit] = np.unpackbits(marks[order[at[hit]]], axis=1)[:, :width].astype(bool)
        bits[earlier] = True
        begins = np.zeros(len(chunk.data), bool)
        for offset in range(width):
            begins[position[bits[:, offset]] - chunk.reach + offset] = True
        if spread.num_rows:
            known = np.frombuffer(b"".join(spread["strings"].to_pylist()), np.uint64)
            first = np.frombuffer(b"".join(spread["first"].to_pylist()), np.int64)
            order = np.argsort(known)
            known, first = known[order], first[order]
            for begin in range(0, len(chunk.data) - length + 1, PIECE):
                every = windows(chunk.data[begin : begin + PIECE + length - 1].astype(np.uint64), length)
                at = np.minimum(np.searchsorted(known, every), len(known) - 1)
                hit = np.flatnonzero(known[at] == every)
                owner = chunk.ids[np.maximum(np.searchsorted(chunk.starts, hit + begin, "right") - 1, 0)]
                begins[begin + hit[first[at[hit]] < owner]] = True
        # surroundings shared as a whole may hold gaps; strings over a gap are no strings
        gaps = np.cumsum(chunk.data == GAP, dtype=np.int32)
        begins[1 : -length + 1] &= gaps[length:] == gaps[:-length]
        gone = np.cumsum(begins, dtype=np.int32)
        gone[length:] -= gone[:-length].copy()
        gone = gone > 0
        rows = []
        for doc_id, copy, text, start in zip(chunk.ids.tolist(), _copies(chunk), chunk.texts, chunk.starts):
            own = gone[start : start + len(text)]
            spans = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum())
            rows.append((doc_id, copy, len(text), int(own.sum()), spans, text[~own].tobytes()))
        return pa.table([pa.array(c) for c in zip(*rows)], names)

    names = ["doc_id", "copy", "n_bytes", "n_removed", "n_spans", "kept"]
    return (
        docs.groupBy("chunk")
        .cogroup(repeats.groupBy("chunk"))
        .applyInArrow(run, "doc_id long, copy int, n_bytes long, n_removed long, n_spans long, kept binary")
    )


def without_repeats(docs: DataFrame, length: int = LENGTH, often: int = OFTEN) -> DataFrame:
    """Every document without the bytes covered by a ``length``-byte string that also starts in an earlier one.

    ``docs`` has doc_id and text; the order of documents is that of doc_id.  One row per
    row: doc_id, n_bytes, n_removed, n_spans (runs removed) and kept, the bytes left.  A null text is empty.
    Overlaps count, and strings are judged on the texts as given.  Rows that share a doc_id
    are as one document, in which nothing repeats; ``copy`` numbers them from 1 by the MD5 digest of
    their texts.  Rows without a doc_id are left out.  ``often`` changes only how the work is spread.
    """
    if length <= ANCHOR:
        raise ValueError(f"length must be over {ANCHOR}")
    shared_dir(docs.sparkSession)
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, ranges = 1 + int(size / CHUNK_BYTES), 1 + size // RANGE_BYTES
    docs = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).cast("int"))
    repeated = repeated_names(_anchor_names(docs, length, ranges), often)
    return _kept(docs, _repeats(_surroundings(docs, repeated, length, ranges), length), length)


def with_repeats_removed(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The columns of ``docs`` with what :func:`without_repeats` keeps as text, and n_chars, if there, to match.

    Every row stays, one without a doc_id as it is.  Where a removed run ends inside a
    character, the rest of it becomes a replacement character.
    """
    kept = without_repeats(docs.select("doc_id", "text"), length)
    kept = kept.select("doc_id", "copy", F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
    made = {"doc_id": F.col("_row.doc_id"), "text": F.col("text")}
    if "n_chars" in docs.columns:
        made["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    rest = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.md5(F.coalesce("text", F.lit(""))).alias("digest"),
        F.struct(*(c for c in docs.columns if c not in ("text", "n_chars"))).alias("_row"),
    )
    numbered = rest.withColumn("copy", F.row_number().over(Window.partitionBy("doc_id").orderBy("digest"))).drop("digest")
    changed = numbered.join(kept, ["doc_id", "copy"]).select(*(made.get(c, F.col("_row")[c]).alias(c) for c in docs.columns))
    return changed.union(docs.where("doc_id IS NULL"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes removed from every document because 50 or more in a row repeat an earlier document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
