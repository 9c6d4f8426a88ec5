"""Single steps of the cleaning and enrichment stages as jobs of their own.

Each applies one operation to the trip tables so it can be inspected and
tested alone: one plausibility rule, the factor lookup, the before/after
reconciliation, the key-duplicate count, the per-row duration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailpipe.functions.rules import default_rules
from tailpipe.functions.trip import duration_seconds
from tailpipe.operators.calendar import for_every_fleet
from tailpipe.operators.cleaning import clean
from tailpipe.operators.enrich import with_factor
from tailpipe.plans.cleaning import key_counts, reconcile
from tailpipe.plans.common import clean_trip_rows, raw_trips, with_trip_stages
from tailpipe.schema import DEFAULT_FLEETS
from tailpipe.sources.tables import read_factors


def _keep_one(spark: SparkSession, tables_dir: str, rule: str) -> DataFrame:
    chosen = next(r for r in default_rules() if r.name == rule)
    return raw_trips(spark, tables_dir).where(chosen.keep())


def drop_zero_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows without a passenger count of exactly 0 (null counts stay)."""
    return _keep_one(spark, tables_dir, "zero_passengers")


def drop_zero_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows without a distance of exactly 0 (null distances stay)."""
    return _keep_one(spark, tables_dir, "zero_distance")


def drop_long_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows of at most 100 miles (null stays, NaN goes)."""
    return _keep_one(spark, tables_dir, "over_100_miles")


def drop_long_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows lasting at most one day (86400.5 s goes; null stays)."""
    return _keep_one(spark, tables_dir, "over_1_day")


def lookup_emission_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips with their fleet's grams of CO2 per mile: one row per
    matching lookup row, or one row with null when none matches."""
    return with_factor(clean_trip_rows(spark, tables_dir), read_factors(spark, tables_dir))


def clean_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows before and after cleaning and rows removed, per fleet."""
    raw = raw_trips(spark, tables_dir)
    return for_every_fleet(reconcile(raw, clean(raw)), DEFAULT_FLEETS)


def duplicate_key_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows per fleet beyond the first of each trip key (nulls equal)."""
    per_fleet = (
        key_counts(clean_trip_rows(spark, tables_dir))
        .groupBy("fleet")
        .agg((F.sum("n_rows") - F.count(F.lit(1))).cast("bigint").alias("key_duplicates"))
    )
    return for_every_fleet(per_fleet, DEFAULT_FLEETS)


def trip_duration_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row's signed, fractional wall-clock duration in seconds."""
    return raw_trips(spark, tables_dir).select(
        "fleet", "source_file", "pickup_ts", "dropoff_ts", duration_seconds().alias("duration_seconds")
    )


# Reference SQL for the jobs above, over views yellow_trips, green_trips and
# emission_factors.
_DURATION = "((epoch_us(dropoff_ts) - epoch_us(pickup_ts)) / 1e6)"
DROP_ZERO_PASSENGERS_SQL = with_trip_stages("SELECT * FROM raw_trips WHERE NOT coalesce(passenger_count = 0, false)")
DROP_ZERO_DISTANCE_SQL = with_trip_stages("SELECT * FROM raw_trips WHERE NOT coalesce(trip_distance = 0, false)")
DROP_LONG_DISTANCE_SQL = with_trip_stages("SELECT * FROM raw_trips WHERE NOT coalesce(trip_distance > 100, false)")
DROP_LONG_DURATION_SQL = with_trip_stages(
    f"SELECT * FROM raw_trips WHERE NOT coalesce({_DURATION} > 86400, false)"
)
LOOKUP_EMISSION_FACTOR_SQL = with_trip_stages(
    """SELECT c.*, v.co2_grams_per_mile::BIGINT AS co2_grams_per_mile FROM clean_trips c
LEFT JOIN emission_factors v ON v.vehicle_type = c.fleet || '_taxi'"""
)
CLEAN_RECONCILIATION_SQL = with_trip_stages(
    """SELECT r.fleet, r.n::BIGINT AS rows_before, coalesce(c.n, 0)::BIGINT AS rows_after,
       (r.n - coalesce(c.n, 0))::BIGINT AS rows_removed
FROM (SELECT fleet, count(*) AS n FROM raw_trips GROUP BY fleet) r
LEFT JOIN (SELECT fleet, count(*) AS n FROM clean_trips GROUP BY fleet) c USING (fleet)"""
)
DUPLICATE_KEY_COUNT_SQL = with_trip_stages(
    """SELECT fleet, (count(*) - count(DISTINCT (passenger_count, trip_distance, pickup_ts, dropoff_ts)))::BIGINT
       AS key_duplicates
FROM clean_trips GROUP BY fleet"""
)
TRIP_DURATION_SECONDS_SQL = with_trip_stages(
    f"SELECT fleet, source_file, pickup_ts, dropoff_ts, {_DURATION} AS duration_seconds FROM raw_trips"
)
