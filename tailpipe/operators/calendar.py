"""Dense calendars for time series that must show periods without trips.

The grids come from the requested span and fleet list, never from the data,
so their size is fixed by the parameters (3,653 days or 120 months per fleet
for 2015-2024).  Trip totals are aggregated first and then left-joined onto
the grid on equal keys; no row of trips is paired with another.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def fleet_column(fleets: Sequence[str]) -> F.Column:
    return F.explode(F.array(*[F.lit(f) for f in fleets])).alias("fleet")


def fleet_frame(spark: SparkSession, fleets: Sequence[str]) -> DataFrame:
    """One row per requested fleet."""
    return spark.range(1).select(fleet_column(fleets))


def for_every_fleet(counts: DataFrame, fleets: Sequence[str]) -> DataFrame:
    """``counts``, one row per fleet, with a row for each requested fleet: its numbers
    are 0 where ``counts`` has no such fleet."""
    return fleet_frame(counts.sparkSession, fleets).join(counts, "fleet", "left").na.fill(0)


def month_grid(spark: SparkSession, first_year: int, last_year: int, fleets: Sequence[str] | None = None) -> DataFrame:
    """``(fleet?, pickup_year, month_of_year)`` for every month of the span."""
    n = (last_year - first_year + 1) * 12
    grid = spark.range(n).select(
        (F.lit(first_year) + F.floor(F.col("id") / 12)).cast("bigint").alias("pickup_year"),
        (F.col("id") % 12 + 1).cast("bigint").alias("month_of_year"),
    )
    if fleets is not None:
        grid = grid.select(fleet_column(fleets), "pickup_year", "month_of_year")
    return grid


def date_grid(spark: SparkSession, start: dt.date, end: dt.date, fleets: Sequence[str] | None = None) -> DataFrame:
    """``(fleet?, pickup_date)`` for every date from ``start`` to ``end`` inclusive."""
    n = (end - start).days + 1
    grid = spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("pickup_date"))
    if fleets is not None:
        grid = grid.select(fleet_column(fleets), "pickup_date")
    return grid


def in_years(ts: str, first_year: int, last_year: int) -> F.Column:
    """Pickup within [first_year-01-01, (last_year+1)-01-01), as a range on the
    raw timestamp so Parquet can skip row groups."""
    lo = F.lit(f"{first_year:04d}-01-01 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{last_year + 1:04d}-01-01 00:00:00").cast("timestamp_ntz")
    return (F.col(ts) >= lo) & (F.col(ts) < hi)
