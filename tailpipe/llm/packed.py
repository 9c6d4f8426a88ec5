"""Hash names packed in binary columns, to bring equal ones together with few rows.

Names go to ranges, each sorted by one task, and the answers go back to chunks of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Low bits of a packed name that hold those of its chunk's number; the others are kept once for many names.
CHUNK_BITS = np.uint64(16)
CHUNK_MASK = np.uint64(0xFFFF)
#: Multiplying by it gives an order unrelated to the names, so that names chosen as least in it still fill all ranges evenly.
SCRAMBLE = np.uint64(0xD6E8FEB86659FD93)


def ranges_of(names: np.ndarray, count: int) -> np.ndarray:
    """The range, out of ``count`` even ones, that each name falls into."""
    return ((names >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)


def runs(sorted_parts: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(value, begin, end) of every run of equal values."""
    at = np.concatenate([[0], np.flatnonzero(np.diff(sorted_parts)) + 1, [len(sorted_parts)]])
    for begin, end in zip(at[:-1].tolist(), at[1:].tolist()):
        if end > begin:
            yield int(sorted_parts[begin]), begin, end


#: Set in a name that occurs very often; names without their chunk leave the high bits free.
FREQUENT = np.uint64(1 << 63)


PACKED = "range int, high int, names binary"


def packed_names(names: np.ndarray, chunk: np.ndarray, ranges: int) -> pa.RecordBatch:
    """Rows of PACKED for names and the number of the chunk that each is in."""
    low, high = (names & ~CHUNK_MASK) | (chunk.astype(np.uint64) & CHUNK_MASK), chunk >> int(CHUNK_BITS)
    rows = []
    for value in np.unique(high).tolist():
        some = np.sort(low[high == value])
        rows += [(part, value, some[a:b].tobytes()) for part, a, b in runs(ranges_of(some, ranges))]
    columns = list(zip(*rows)) or [()] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int32(), pa.int32(), pa.binary()))], ["range", "high", "names"])


def repeated_names(names: DataFrame, often: int | None = None) -> DataFrame:
    """For every chunk, its anchor names that occur more than once anywhere, with FREQUENT set if more than ``often`` times."""

    def run(table: pa.Table) -> pa.Table:
        parts = table["names"].to_pylist()
        packed, high = np.frombuffer(b"".join(parts), np.uint64), table["high"].to_numpy().astype(np.int64)
        if high.any():
            high = np.repeat(high, [len(part) // 8 for part in parts])
            order = np.lexsort((high, packed))
            packed, high = packed[order], high[order]
        else:
            packed, high = np.sort(packed), np.zeros(1, np.int64)
        name = packed >> CHUNK_BITS
        times = np.diff(np.concatenate([[0], np.flatnonzero(name[1:] != name[:-1]) + 1, [len(name)]]))
        times = np.repeat(times, times)
        new = packed[1:] != packed[:-1]
        if len(high) > 1:
            new |= high[1:] != high[:-1]
        once = (times > 1) & np.append(True, new)[: len(packed)]
        packed, times = packed[once], times[once]
        chunk = (packed & CHUNK_MASK).astype(np.int64) + ((high[once] if len(high) > 1 else high) << int(CHUNK_BITS))
        order = np.argsort(chunk, kind="stable")
        packed, rows = packed[order] >> CHUNK_BITS, list(runs(chunk[order]))
        if often is not None:
            packed[times[order] > often] |= FREQUENT
        return pa.table(
            {
                "chunk": pa.array([c for c, _, _ in rows], pa.int32()),
                "names": pa.array([packed[a:b].tobytes() for _, a, b in rows], pa.binary()),
            }
        )

    return names.groupBy("range").applyInArrow(run, "chunk int, names binary")
