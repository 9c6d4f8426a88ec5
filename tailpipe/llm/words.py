"""Words and fixed-length windows of text as numpy arrays, a batch of documents at a time."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; bounds the working memory of every task.
BLOCK_BYTES = 2 << 20
#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_S32, _S29 = np.uint64(32), np.uint64(29)


def mix(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """An order-sensitive 64-bit hash of two 64-bit names."""
    h = a * _M1
    h ^= h >> _S32
    h += b
    h *= _M2
    h ^= h >> _S29
    return h


@dataclass
class Texts:
    """Consecutive documents as one byte array; document i is data[bounds[i]:bounds[i + 1]]."""

    data: np.ndarray
    bounds: np.ndarray
    first: int  # index of the first document within the batch

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """Words of a block of documents; those of document i are [bounds[i], bounds[i + 1])."""

    names: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def blocks(column: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[Texts]:
    """The texts of a string or binary column, in blocks of whole documents; null counts as empty.

    A document longer than ``limit`` is a block of its own.
    """
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        yield from _chunk_blocks(chunk, limit)


def _chunk_blocks(chunk: pa.Array, limit: int) -> Iterator[Texts]:
    if not len(chunk):
        return
    large = pa.types.is_large_string(chunk.type) or pa.types.is_large_binary(chunk.type)
    if chunk.null_count:
        chunk = chunk.fill_null("" if "string" in str(chunk.type) else b"")
    kind = np.int64 if large else np.int32
    ends = np.frombuffer(chunk.buffers()[1], kind)[chunk.offset : chunk.offset + len(chunk) + 1].astype(np.int64)
    raw = chunk.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(chunk):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, "right")) - 1)
        yield Texts(data[ends[at] : ends[to]], ends[at : to + 1] - ends[at], at)
        at = to


def _places(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where every maximal run of bytes that are not white space begins and ends; none crosses ``bounds``."""
    n = len(data)
    white = np.ones(n + 1, bool)
    white[1:] = WHITE_SPACE[data]
    inner = bounds[(bounds > 0) & (bounds < n)]
    begins = white[:-1].copy()
    begins[inner] = True
    begins &= ~white[1:]
    finishes = np.ones(n, bool)
    finishes[:-1] = white[2:]
    finishes[inner - 1] = True
    finishes &= ~white[1:]
    return np.flatnonzero(begins), np.flatnonzero(finishes) + 1


def words(texts: Texts, lower: bool = False) -> Words:
    """Maximal runs of bytes that are not white space, each named by a 64-bit hash of its bytes."""
    data = LOWER[texts.data] if lower else texts.data
    starts, ends = _places(data, texts.bounds)
    return Words(_names(data, starts, ends - starts), starts, ends, np.searchsorted(starts, texts.bounds))


@dataclass
class Spaced:
    """The words of a block of documents, each followed by one space; word i begins at begins[i].

    The words of document i are [bounds[i], bounds[i + 1]).
    """

    text: np.ndarray
    begins: np.ndarray
    bounds: np.ndarray

    def span(self, first: int, last: int) -> bytes:
        """Words from ``first`` up to but not including ``last``, joined by single spaces."""
        return self.text[self.begins[first] : self.begins[last] - 1].tobytes()


def spaced(texts: Texts) -> Spaced:
    """The words themselves, without the white space that was between them."""
    starts, ends = _places(texts.data, texts.bounds)
    letters, sizes = texts.data[~WHITE_SPACE[texts.data]], ends - starts
    text = np.full(len(letters) + len(sizes), 0x20, np.uint8)
    text[np.arange(len(letters)) + np.repeat(np.arange(len(sizes)), sizes)] = letters
    return Spaced(text, np.concatenate([[0], np.cumsum(sizes + 1)]).astype(np.int64), np.searchsorted(starts, texts.bounds))


def _names(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hashes eight bytes of every word at a time."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[: len(data)] = data
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    names = lengths.astype(np.uint64)
    rest, at, open_ = lengths, starts, None
    while len(at):
        part = eight[at]
        short = np.minimum(rest, 8).astype(np.uint64) * np.uint64(8)
        part &= np.where(short == 64, ~np.uint64(0), (np.uint64(1) << (short & np.uint64(63))) - np.uint64(1))
        if open_ is None:
            names = mix(names, part)
            open_ = np.flatnonzero(rest > 8)
        else:
            names[open_] = mix(names[open_], part)
            open_ = open_[rest > 8]
        more = rest > 8
        at, rest = at[more] + 8, rest[more] - 8
    return names


def windows(names: np.ndarray, length: int) -> np.ndarray:
    """Name of the ``length`` symbols from each position on, by doubling; shorter than ``names`` by length - 1."""
    if len(names) < length:
        return names[:0]
    size, now = 1, names
    while size * 2 <= length:
        now = mix(now[:-size], now[size:])
        size *= 2
    if size < length:
        now = mix(now[: len(names) - length + 1], now[length - size :])
    return now


def inside(bounds: np.ndarray, length: int, count: int) -> np.ndarray:
    """Whether each of the first ``count`` windows of ``length`` symbols ends in the sequence it starts in."""
    sizes = np.diff(bounds)
    last = np.repeat(bounds[1:], sizes)[:count]
    return np.arange(length, count + length) <= last
