"""Monthly trip files named ``{fleet}_tripdata_{YYYY}-{MM}.parquet``.

Months are expanded from a range, every expected file is checked against one
listing of the folder (a missing month is an error that names the file), and
files are read grouped by schema: one scan per distinct schema rather than one
per file, with fleet and month parsed from each row's file name by Spark.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailpipe.sources import fs

FILE_NAME = re.compile(r"^(?P<fleet>.+)_tripdata_(?P<year>\d{4})-(?P<month>\d{2})\.parquet$")
FILE_NAME_SQL = r"^(.+)_tripdata_(\d{4})-(\d{2})\.parquet$"


class MissingMonthFilesError(FileNotFoundError):
    """Months in the requested range have no file."""


def file_name(fleet: str, year: int, month: int) -> str:
    return f"{fleet}_tripdata_{year:04d}-{month:02d}.parquet"


def parse_month(text: str) -> tuple[int, int]:
    """'2015-01' -> (2015, 1)."""
    y, m = text.split("-")
    return int(y), int(m)


def month_range(start: str, end: str) -> list[tuple[int, int]]:
    """Every (year, month) from ``start`` to ``end`` inclusive ('YYYY-MM')."""
    (y0, m0), (y1, m1) = parse_month(start), parse_month(end)
    first, last = y0 * 12 + m0 - 1, y1 * 12 + m1 - 1
    return [(i // 12, i % 12 + 1) for i in range(first, last + 1)]


def expected_files(fleets: Sequence[str], start: str, end: str) -> list[tuple[str, int, int, str]]:
    return [(f, y, m, file_name(f, y, m)) for f in fleets for y, m in month_range(start, end)]


def check_delivered(spark: SparkSession, folder: str, wanted: Iterable[tuple[str, int, int, str]]) -> None:
    """Raise :class:`MissingMonthFilesError` naming every expected file absent from ``folder``."""
    present = set(fs.list_names(spark, folder))
    missing = [name for *_, name in wanted if name not in present]
    if missing:
        raise MissingMonthFilesError(f"missing month files in {folder}: {', '.join(missing)}")


def with_file_month(df: DataFrame) -> DataFrame:
    """Add fleet, source_year and source_month parsed from each row's file name."""
    name = F.col("_metadata.file_name")
    return df.withColumns(
        {
            "fleet": F.regexp_extract(name, FILE_NAME_SQL, 1),
            "source_year": F.regexp_extract(name, FILE_NAME_SQL, 2).cast("bigint"),
            "source_month": F.regexp_extract(name, FILE_NAME_SQL, 3).cast("bigint"),
        }
    )


def read_grouped_by_schema(spark: SparkSession, paths: Sequence[str]) -> list[DataFrame]:
    """One DataFrame per distinct file schema, each with its file's fleet and month."""
    return [df for _, df in group_by_schema(spark, paths)]


def group_by_schema(spark: SparkSession, paths: Sequence[str]) -> list[tuple[list[str], DataFrame]]:
    """The files grouped by schema, each group with one scan of its files.

    Only Parquet footers are read on the driver to find the schemas (a
    metadata read per file, no rows); the rows are read by the returned scans.
    """
    groups: dict[str, list[str]] = defaultdict(list)
    for p, schema in zip(paths, fs.parallel(lambda p: footer_schema(spark, p), paths)):
        groups[schema].append(p)
    out = []
    for ps in groups.values():
        schema = spark.read.parquet(ps[0]).schema
        out.append((ps, with_file_month(spark.read.schema(schema).parquet(*ps))))
    return out


def footer_schema(spark: SparkSession, path: str) -> str:
    """The Parquet schema stored in a file's footer, as text."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(
        jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(hpath, conf)
    )
    try:
        return reader.getFooter().getFileMetaData().getSchema().toString()
    finally:
        reader.close()


def scan_months(
    spark: SparkSession, folder: str, fleet: str, start: str = "2015-01", end: str = "2024-12"
) -> DataFrame:
    """Every row of one fleet's files for months ``start`` to ``end``, with the
    file's own columns unchanged plus fleet, source_year and source_month.

    Files outside the range are not read.  All files of one fleet must share a
    schema; use :func:`read_grouped_by_schema` with conforming for drifting files.
    """
    wanted = expected_files([fleet], start, end)
    check_delivered(spark, folder, wanted)
    paths = [f"{folder.rstrip('/')}/{name}" for *_, name in wanted]
    parts = read_grouped_by_schema(spark, paths)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out
