"""Column layouts shared by every stage.

A trip row has one layout for all fleets.  Each fleet's monthly files name the
meter timestamps with their own prefix (``tpep_`` for yellow, ``lpep_`` for
green) and order their columns differently; loading maps them onto the common
names below.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Fleets handled by default and the prefix of their meter timestamp columns.
FLEET_TIMESTAMP_PREFIX = {"yellow": "tpep", "green": "lpep"}
DEFAULT_FLEETS = ("yellow", "green")

# Common trip columns, in output order, after the leading ``fleet`` column.
TRIP_COLUMNS: list[tuple[str, T.DataType]] = [
    ("vendor_id", T.LongType()),
    ("pickup_ts", T.TimestampNTZType()),
    ("dropoff_ts", T.TimestampNTZType()),
    ("passenger_count", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("ratecode_id", T.LongType()),
    ("store_and_fwd_flag", T.StringType()),
    ("pu_location_id", T.LongType()),
    ("do_location_id", T.LongType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
    ("ehail_fee", T.DoubleType()),
    ("trip_type", T.LongType()),
]

TRIP_COLUMN_NAMES = [name for name, _ in TRIP_COLUMNS]

# A trip's identity for near-duplicate checks: the metered facts without charges.
TRIP_KEY = ("passenger_count", "trip_distance", "pickup_ts", "dropoff_ts")

# Columns appended by enrichment, in output order.
ENRICHED_COLUMNS: list[tuple[str, T.DataType]] = [
    ("trip_co2_kgs", T.DoubleType()),
    ("avg_mph", T.DoubleType()),
    ("hour_of_day", T.LongType()),
    ("day_of_week", T.LongType()),
    ("week_of_year", T.LongType()),
    ("month_of_year", T.LongType()),
]

# Provenance of a raw row: the monthly file it arrived in.
SOURCE_FILE = "source_file"
SOURCE_MONTH_COLUMNS = ("source_year", "source_month")


def trip_struct(with_fleet: bool = True, extra: list[tuple[str, T.DataType]] | None = None) -> T.StructType:
    """StructType of a normalized trip row, optionally with trailing columns."""
    fields = [T.StructField("fleet", T.StringType(), True)] if with_fleet else []
    fields += [T.StructField(n, t, True) for n, t in TRIP_COLUMNS]
    fields += [T.StructField(n, t, True) for n, t in (extra or [])]
    return T.StructType(fields)


RAW_TABLE_STRUCT = trip_struct(extra=[("source_year", T.LongType()), ("source_month", T.LongType())])
NORMALIZED_STRUCT = trip_struct(extra=[(SOURCE_FILE, T.StringType())])
CLEAN_STRUCT = trip_struct()
ENRICHED_STRUCT = trip_struct(extra=ENRICHED_COLUMNS)

FACTOR_STRUCT = T.StructType(
    [
        T.StructField("vehicle_type", T.StringType(), True),
        T.StructField("fuel_type", T.StringType(), True),
        T.StructField("mpg_city", T.LongType(), True),
        T.StructField("mpg_highway", T.LongType(), True),
        T.StructField("co2_grams_per_mile", T.LongType(), True),
        T.StructField("vehicle_year_avg", T.LongType(), True),
    ]
)


def fleet_file_columns(fleet: str) -> dict[str, str]:
    """Map a fleet file's own timestamp column names to the common names."""
    prefix = FLEET_TIMESTAMP_PREFIX.get(fleet)
    if prefix is None:
        return {}
    return {f"{prefix}_pickup_datetime": "pickup_ts", f"{prefix}_dropoff_datetime": "dropoff_ts"}
