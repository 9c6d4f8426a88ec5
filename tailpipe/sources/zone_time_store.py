"""Trips stored so that reads of one pickup zone, of a span of time, or of both open few files.

The files form a grid: time is cut into bands with equally many trips, and every band into files
by zone, a busy zone's by time once more.  With n files, one zone or one moment lies in about the
square root of n of them, and both together in one or two.  An index of what each file holds lets
a read open only those.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailpipe.functions.trip import duration_seconds

TRIPS_PER_FILE = 1_000_000
LEAST_FILES = 144
#: Relative error of the bands' borders.
BAND_ERROR = 0.001


def write(trips: DataFrame, root: str, trips_per_file: int = TRIPS_PER_FILE, least_files: int = LEAST_FILES) -> None:
    """Store ``trips``, best read from a stored table since they are read three times, and their index under ``root``."""
    files = max(least_files, math.ceil(trips.count() / trips_per_file))
    bands = math.isqrt(files)
    seconds = duration_seconds(F.lit("1970-01-01").cast("timestamp_ntz"), "pickup_ts")
    borders = trips.select(seconds.alias("at")).approxQuantile("at", [i / bands for i in range(1, bands)], BAND_ERROR)
    band = sum(((seconds >= border).cast("int") for border in borders), F.lit(0))
    laid_out = trips.withColumn("_band", band).repartitionByRange(files, "_band", "pu_location_id", "pickup_ts")
    laid_out.sortWithinPartitions("_band", "pu_location_id", "pickup_ts").drop("_band").write.parquet(f"{root}/trips")
    held = trips.sparkSession.read.parquet(f"{root}/trips").groupBy(F.col("_metadata.file_name").alias("file"))
    ranges = [f(c).alias(f"{name}_{c}") for c in ("pu_location_id", "pickup_ts") for name, f in (("first", F.min), ("last", F.max))]
    held.agg(F.count("*").alias("n_trips"), *ranges).coalesce(1).write.parquet(f"{root}/index")


def _condition(first: str, last: str, zone: int | None, start: dt.datetime | None, end: dt.datetime | None) -> F.Column:
    """Whether zones and pickup times between two columns meet a zone and a span of time, the end left out."""
    column = lambda side, name: F.col(f"{side}{name}")
    met = F.lit(True)
    if zone is not None:
        met &= (column(first, "pu_location_id") <= zone) & (column(last, "pu_location_id") >= zone)
    if start is not None:
        met &= column(last, "pickup_ts") >= F.lit(start).cast("timestamp_ntz")
    if end is not None:
        met &= column(first, "pickup_ts") < F.lit(end).cast("timestamp_ntz")
    return met


def read(spark: SparkSession, root: str, zone: int | None = None, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """The stored trips picked up in ``zone``, from ``start`` on and before ``end``, as far as given."""
    table = spark.read.parquet(f"{root}/trips")
    if zone is None and start is None and end is None:
        return table
    # names of files that may hold such trips
    names = [row["file"] for row in spark.read.parquet(f"{root}/index").where(_condition("first_", "last_", zone, start, end)).select("file").collect()]
    found = spark.read.schema(table.schema).parquet(*[f"{root}/trips/{name}" for name in names]) if names else table.limit(0)
    return found.where(_condition("", "", zone, start, end))


def opened_share(spark: SparkSession, root: str, zone: int | None = None, start: dt.datetime | None = None, end: dt.datetime | None = None) -> float:
    """The share of all stored trips in the files that such a read opens."""
    opened = F.sum(F.when(_condition("first_", "last_", zone, start, end), F.col("n_trips")).otherwise(0))
    return spark.read.parquet(f"{root}/index").agg(opened / F.sum("n_trips")).first()[0] or 0.0
