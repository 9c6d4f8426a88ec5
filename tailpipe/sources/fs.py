"""Small file-system helpers over Hadoop's FileSystem API.

Going through the session's Hadoop configuration makes the same code work on
local disk, HDFS or an object store, as Spark's own readers and writers do.
Each call crosses from Python to the JVM, so :class:`Files` resolves the
file system and the ``Path`` class once and reuses them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import Callable, Iterable, TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")
R = TypeVar("R")


class Files:
    """File operations on the file system holding ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, p: str):
        return self._Path(p)

    def exists(self, p: str) -> bool:
        return bool(self._fs.exists(self._Path(p)))

    def list_names(self, p: str) -> list[str]:
        """Names of the entries directly inside ``p`` (empty if it is absent)."""
        hp = self._Path(p)
        if not self._fs.exists(hp):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(hp)]

    def glob(self, pattern: str) -> list[str]:
        found = self._fs.globStatus(self._Path(pattern))
        return [] if found is None else [s.getPath().toString() for s in found]

    def mkdirs(self, p: str) -> None:
        self._fs.mkdirs(self._Path(p))

    def rename(self, src: str, dst: str) -> None:
        """Move ``src`` to the new name ``dst``; raise if the move fails."""
        d = self._Path(dst)
        if self._fs.exists(d) or not self._fs.rename(self._Path(src), d):
            raise OSError(f"could not move {src} to {dst}")

    def delete(self, p: str) -> None:
        """Remove ``p`` recursively.  Callers only remove what they created."""
        self._fs.delete(self._Path(p), True)

    def write_text(self, p: str, text: str) -> None:
        """Create ``p`` holding ``text``; fails if it already exists."""
        out = self._fs.create(self._Path(p), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def set_modified(self, p: str, millis: int) -> None:
        """Set ``p``'s modification time (milliseconds since the epoch)."""
        self._fs.setTimes(self._Path(p), millis, -1)

    def modified(self, p: str) -> int:
        """``p``'s modification time (milliseconds since the epoch)."""
        return int(self._fs.getFileStatus(self._Path(p)).getModificationTime())

    def read_text(self, p: str) -> str:
        stream = self._fs.open(self._Path(p))
        try:
            data = self._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
        finally:
            stream.close()
        return bytes(data).decode("utf-8")


def parallel(fn: Callable[[T], R], items: Iterable[T], workers: int = 16) -> list[R]:
    """Apply ``fn`` to ``items`` on a few threads, for metadata calls that
    each wait on the file system; results keep the input order."""
    items = list(items)
    if len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=min(workers, len(items))) as pool:
        return list(pool.map(fn, items))


def exists(spark: SparkSession, path: str) -> bool:
    return Files(spark, path).exists(path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    return Files(spark, path).list_names(path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    return Files(spark, pattern).glob(pattern)


def mkdirs(spark: SparkSession, path: str) -> None:
    Files(spark, path).mkdirs(path)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    Files(spark, src).rename(src, dst)


def delete(spark: SparkSession, path: str) -> None:
    Files(spark, path).delete(path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    Files(spark, path).write_text(path, text)


def read_text(spark: SparkSession, path: str) -> str:
    return Files(spark, path).read_text(path)
