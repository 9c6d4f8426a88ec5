"""Byte-level BPE encoding and decoding of whole documents by tree reduction.

A text is halved until its parts are short, the parts are encoded on their own,
and neighbours are joined going back up.  Only tokens near a join can differ
from those of the whole text, so a join encodes a window around the boundary
again and widens it until both its edges are places where every match of the
split pattern must end: a white-space character after one that is not.  No
match crosses such a place and none looks back over it, so the tokens outside
the window are final.  Decoding is the concatenation of the tokens' bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

#: How a text is split before merging; matches are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 8192
WINDOW_CHARS = 64
#: Rows in each batch handed back to Spark; with whole texts inside, batches must stay small.
BATCH_BYTES = 2 << 20


class Codec:
    """Encodes and decodes with one vocabulary of byte strings and their merge ranks."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)

    def encode(self, text: str, leaf: int = LEAF_CHARS, window: int = WINDOW_CHARS) -> np.ndarray:
        """Token ids of ``text`` as 32-bit unsigned integers."""
        if len(text) <= max(leaf, 1):
            return np.array(self.encoding.encode_ordinary(text), "<u4")
        middle = len(text) // 2
        left, right = text[:middle], text[middle:]
        return self.join(left, self.encode(left, leaf, window), right, self.encode(right, leaf, window), window)

    def join(self, left: str, left_ids: np.ndarray, right: str, right_ids: np.ndarray, window: int = WINDOW_CHARS) -> np.ndarray:
        """Ids of ``left + right`` from the ids of each."""
        start, end = last_break(left, window), first_break(right, window)
        again = self.encoding.encode_ordinary(left[start:] + right[:end])
        head = left_ids[: self._tokens_in(left_ids, len(left[:start].encode()))]
        tail = right_ids[self._tokens_in(right_ids, len(right[:end].encode())) :]
        return np.concatenate([head, np.array(again, "<u4"), tail])

    def _tokens_in(self, ids: np.ndarray, size: int) -> int:
        return int(np.searchsorted(np.cumsum(self.lengths[ids]), size, "right")) if size else 0

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        return self.encoding.decode_bytes(ids.tolist())


def _is_break(text: str, at: int) -> bool:
    return text[at] in " \t\n\r" and not text[at - 1].isspace()


def last_break(text: str, window: int) -> int:
    """Start of the shortest doubling of ``window`` at the end of ``text`` that holds a sure break; 0 if none does."""
    to = len(text)
    while to > 0:
        start = max(len(text) - window, 0)
        for at in range(max(start, 1), to):
            if _is_break(text, at):
                return at
        to, window = start, window * 2
    return 0


def first_break(text: str, window: int) -> int:
    """End of the shortest doubling of ``window`` at the start of ``text`` that holds a sure break; its length if none does."""
    done = 1
    while done < len(text):
        end = min(window, len(text))
        for at in range(end - 1, done - 1, -1):
            if _is_break(text, at):
                return at
        done, window = max(end, 1), window * 2
    return len(text)


@lru_cache(maxsize=4)
def _codec(rank_file: bytes) -> Codec:
    return Codec(rank_file)


def read_ranks(tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The rank file of a vocabulary; the folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _mapped(df: DataFrame, column: str, into: list[str], one) -> DataFrame:
    """``df`` with ``column`` replaced by the binary columns ``into``, which ``one`` makes of each value."""
    others = [c for c in df.columns if c not in (column, *into)]
    schema = StructType([*(df.schema[c] for c in others), *(StructField(c, BinaryType()) for c in into)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, values = batch.select(others), batch.column(column)
            made: list[tuple[bytes, ...]] = []
            size = since = 0
            for i in range(len(values)):
                made.append(one(values[i].as_py()))
                size += sum(map(len, made[-1]))
                if size >= BATCH_BYTES or i + 1 == len(values):
                    part = kept.slice(since, len(made))
                    yield pa.RecordBatch.from_arrays([*part.columns, *(pa.array(c, pa.binary()) for c in zip(*made))], [*others, *into])
                    made, size, since = [], 0, i + 1

    return df.select(*others, column).mapInArrow(run, schema)


def encode(docs: DataFrame, ranks: bytes, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Replaces the ``text`` column by ``into``: the ids as little-endian unsigned 32-bit integers.

    Null and empty texts get no ids.  Every row is kept, repeated ones too; other
    columns pass through, except one already named ``into``, which is replaced.
    """
    return _mapped(docs, text, [into], lambda value: (_codec(ranks).encode(value or "").tobytes(),))


def decode(docs: DataFrame, ranks: bytes, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Replaces the ``ids`` column of :func:`encode` by ``into``: the bytes of the text; null ids give none."""
    return _mapped(docs, ids, [into], lambda value: (_codec(ranks).decode(np.frombuffer(value or b"", "<u4")),))


def encode_and_decode(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """As :func:`encode` and then :func:`decode`, with both token_ids and decoded, in one pass and one Python worker a task."""

    def both(value: str | None) -> tuple[bytes, bytes]:
        ids = _codec(ranks).encode(value or "")
        return ids.tobytes(), _codec(ranks).decode(ids)

    return _mapped(docs, text, ["token_ids", "decoded"], both)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    ranks = read_ranks()
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return encode_and_decode(docs, ranks).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
