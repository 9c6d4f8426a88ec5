"""Attach each trip's emission factor and derive CO2, speed and calendar columns.

A trip's factor is every lookup row whose ``vehicle_type`` is the fleet name
followed by ``_taxi``.  No match keeps the trip with a null factor; n matches
repeat it n times, exactly as a left join would.

The lookup is first reduced to one row per fleet it can serve, holding the
list of matching factors.  That side has at most one row per requested fleet,
a bound known before the job runs, so it is broadcast without a size check and
the trips never shuffle for the join.  Exploding the list then repeats a trip
once per matching factor row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailpipe.functions import trip as X
from tailpipe.schema import DEFAULT_FLEETS


def vehicle_type_of(fleet: str | F.Column = "fleet") -> F.Column:
    c = F.col(fleet) if isinstance(fleet, str) else fleet
    return F.concat(c, F.lit("_taxi"))


def fleet_factor_lookup(factors: DataFrame, fleets: Sequence[str] = DEFAULT_FLEETS) -> DataFrame:
    """One row per fleet vehicle type present in ``factors``, listing every
    matching grams-per-mile value (repeats kept, nulls kept)."""
    types = [f"{f}_taxi" for f in fleets]
    return (
        factors.where(F.col("vehicle_type").isin(types))
        .groupBy(F.col("vehicle_type").alias("_lookup_type"))
        .agg(F.collect_list(F.struct(F.col("co2_grams_per_mile").cast("bigint").alias("g"))).alias("_factors"))
    )


def with_factor(trips: DataFrame, factors: DataFrame, fleets: Sequence[str] = DEFAULT_FLEETS) -> DataFrame:
    """``trips`` plus ``co2_grams_per_mile``: one row per matching factor row,
    or one row with null when the fleet has none.  Trips of a fleet outside
    ``fleets`` get a null factor."""
    lookup = F.broadcast(fleet_factor_lookup(factors, fleets))
    joined = trips.join(lookup, vehicle_type_of("fleet") == F.col("_lookup_type"), "left")
    return joined.select(
        *[F.col(c) for c in trips.columns],
        F.explode_outer("_factors").alias("_factor"),
    ).select(*trips.columns, F.col("_factor.g").alias("co2_grams_per_mile"))


def derive_trip_columns(df: DataFrame, keep_factor: bool = False) -> DataFrame:
    """Append trip_co2_kgs, avg_mph and the pickup calendar columns."""
    secs = X.duration_seconds()
    out = df.select(
        *[c for c in df.columns if c != "co2_grams_per_mile"],
        *(["co2_grams_per_mile"] if keep_factor else []),
        X.trip_co2_kgs().alias("trip_co2_kgs"),
        X.avg_mph("trip_distance", secs).alias("avg_mph"),
        X.hour_of_day().alias("hour_of_day"),
        X.day_of_week().alias("day_of_week"),
        X.week_of_year().alias("week_of_year"),
        X.month_of_year().alias("month_of_year"),
    )
    return out


def enrich(trips: DataFrame, factors: DataFrame, fleets: Sequence[str] = DEFAULT_FLEETS, keep_factor: bool = False) -> DataFrame:
    """Clean trips with their CO2, average speed and calendar columns.

    No lookup column is output unless ``keep_factor``.
    """
    return derive_trip_columns(with_factor(trips, factors, fleets), keep_factor=keep_factor)
