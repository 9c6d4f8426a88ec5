"""The three trip stages over a tables folder, as lazy DataFrames.

raw (every delivered row) -> clean (distinct plausible rows) -> enriched
(factor, CO2, speed and calendar columns).  Reports build on these; nothing
here runs a job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tailpipe.operators.cleaning import clean
from tailpipe.operators.enrich import enrich
from tailpipe.schema import DEFAULT_FLEETS
from tailpipe.sources.tables import read_factors, read_trips


def raw_trips(spark: SparkSession, tables_dir: str, fleets: Sequence[str] = DEFAULT_FLEETS) -> DataFrame:
    return read_trips(spark, tables_dir, fleets)


def clean_trip_rows(spark: SparkSession, tables_dir: str, fleets: Sequence[str] = DEFAULT_FLEETS) -> DataFrame:
    return clean(read_trips(spark, tables_dir, fleets))


def enriched_trip_rows(
    spark: SparkSession, tables_dir: str, fleets: Sequence[str] = DEFAULT_FLEETS, keep_factor: bool = False
) -> DataFrame:
    return enrich(clean_trip_rows(spark, tables_dir, fleets), read_factors(spark, tables_dir), fleets, keep_factor)


# Reference SQL (DuckDB dialect) for the three stages over views named
# yellow_trips, green_trips and emission_factors.  Tests compare the Spark
# stages and reports with queries built on these.
RAW_TRIPS_SQL = """
SELECT 'yellow' AS fleet, vendor_id, tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
       CAST(passenger_count AS BIGINT) AS passenger_count, trip_distance, ratecode_id, store_and_fwd_flag,
       pu_location_id, do_location_id, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
       CAST(NULL AS DOUBLE) AS ehail_fee, CAST(NULL AS BIGINT) AS trip_type, source_file
FROM yellow_trips
UNION ALL
SELECT 'green' AS fleet, vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime,
       CAST(round(passenger_count) AS BIGINT), trip_distance, ratecode_id, store_and_fwd_flag,
       pu_location_id, do_location_id, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, congestion_surcharge, CAST(NULL AS DOUBLE),
       ehail_fee, trip_type, source_file
FROM green_trips
"""

TRIP_DURATION_SQL = "((epoch_us(dropoff_ts) - epoch_us(pickup_ts)) / 1e6)"

CLEAN_TRIPS_SQL = f"""
SELECT DISTINCT * EXCLUDE (source_file) FROM raw_trips
WHERE NOT coalesce(passenger_count = 0, false)
  AND NOT coalesce(trip_distance = 0, false)
  AND NOT coalesce(trip_distance > 100, false)
  AND NOT coalesce({TRIP_DURATION_SQL} > 86400, false)
"""

ENRICHED_TRIPS_SQL = f"""
SELECT c.*,
       c.trip_distance * v.co2_grams_per_mile / 1000.0 AS trip_co2_kgs,
       CASE WHEN {TRIP_DURATION_SQL} = 0 THEN c.trip_distance * 'inf'::DOUBLE
            ELSE c.trip_distance / ({TRIP_DURATION_SQL} / 3600.0) END AS avg_mph,
       CAST(hour(c.pickup_ts) AS BIGINT) AS hour_of_day,
       CAST(dayofweek(c.pickup_ts) AS BIGINT) AS day_of_week,
       CAST(week(c.pickup_ts) AS BIGINT) AS week_of_year,
       CAST(month(c.pickup_ts) AS BIGINT) AS month_of_year
FROM clean_trips c
LEFT JOIN emission_factors v ON v.vehicle_type = c.fleet || '_taxi'
"""


def with_trip_stages(body: str) -> str:
    """Prefix a DuckDB query with the raw_trips, clean_trips and enriched_trips CTEs."""
    return (
        f"WITH raw_trips AS ({RAW_TRIPS_SQL}), clean_trips AS ({CLEAN_TRIPS_SQL}), "
        f"enriched_trips AS ({ENRICHED_TRIPS_SQL})\n{body}"
    )
