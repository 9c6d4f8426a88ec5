"""Data-quality jobs over the raw trip rows, per fleet and per monthly file.

Scorecards per file group by ``(fleet, source_file)``: a few hundred groups,
reached after a map-side partial aggregation, so the shuffle carries one row
per task and file.  Checks that compare whole rows (repeats within or across
files) group by every column once and then summarise those groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tailpipe.functions.rules import default_rules
from tailpipe.functions.trip import duration_seconds, month_of_year, pickup_year
from tailpipe.operators.calendar import in_years, month_grid
from tailpipe.operators.cleaning import content_columns
from tailpipe.operators.quantiles import quantiles_of_counts, value_counts
from tailpipe.plans.common import clean_trip_rows, raw_trips, with_trip_stages
from tailpipe.schema import DEFAULT_FLEETS, SOURCE_FILE, TRIP_COLUMN_NAMES
from tailpipe.sources.tables import read_fleet_table

# Monthly file names: {fleet}_tripdata_{YYYY}-{MM}.parquet
FILE_NAME_PATTERN = r"^(.*)_tripdata_(\d{4})-(\d{2})\.parquet$"


def file_fleet(name: F.Column) -> F.Column:
    return F.regexp_extract(name, FILE_NAME_PATTERN, 1)


def file_year(name: F.Column) -> F.Column:
    return F.regexp_extract(name, FILE_NAME_PATTERN, 2).cast("bigint")


def file_month(name: F.Column) -> F.Column:
    return F.regexp_extract(name, FILE_NAME_PATTERN, 3).cast("bigint")


def distance_profile(raw: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group: rows, null distances, mean, exact median and sample deviation
    of trip_distance (NaN counts as a value and sorts above every number)."""
    # the trips are read once, to count their distances; all figures come from the counts
    counts = value_counts(raw, by, "trip_distance")
    n, held = F.sum(F.when(F.col("v").isNotNull(), F.col("c"))), F.col("v") * F.col("c")
    basic = counts.groupBy("key").agg(
        F.sum("c").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("c"))), F.lit(0)).alias("n_null_distance"),
        n.alias("n"),
        (F.sum(held) / n).alias("avg_distance"),
    )
    off = F.col("v") - F.col("avg_distance")
    spread = counts.join(basic, "key").groupBy("key").agg(F.sum(off * off * F.col("c")).alias("squares"))
    median = quantiles_of_counts(counts, [0.5], ["median_distance"])
    deviation = F.when(F.col("n") > 1, F.sqrt(F.col("squares") / (F.col("n") - 1)))
    figures = basic.join(spread, "key").select("key.*", "n_rows", "n_null_distance", "avg_distance", deviation.alias("stddev_distance"))
    return figures.join(median, list(by), "left")


def distance_profile_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distance profile of every monthly file."""
    p = distance_profile(raw_trips(spark, tables_dir), ["fleet", SOURCE_FILE])
    return p.select("fleet", SOURCE_FILE, "n_rows", "n_null_distance", "avg_distance", "median_distance",
                    "stddev_distance")


def quality_by_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monthly file: rows, rows breaking each rule, null timestamps and
    rows repeating another row of the same file.

    Rows are grouped once by all their columns (file included); every count
    is then a weighted sum over those groups, since each test depends only on
    the row's own values.
    """
    rules = default_rules()
    raw = raw_trips(spark, tables_dir)
    groups = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_c"))
    c = F.col("_c")
    return groups.groupBy("fleet", SOURCE_FILE).agg(
        F.sum(c).cast("bigint").alias("n_rows"),
        *[F.sum(c * r.fires().cast("bigint")).cast("bigint").alias(r.name) for r in rules],
        F.sum(c * F.col("pickup_ts").isNull().cast("bigint")).cast("bigint").alias("null_pickup"),
        F.sum(c * F.col("dropoff_ts").isNull().cast("bigint")).cast("bigint").alias("null_dropoff"),
        (F.sum(c) - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
    )


def late_rows_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monthly file, rows picked up before or after the file's own month."""
    raw = raw_trips(spark, tables_dir)
    name = F.col(SOURCE_FILE)
    file_ym = file_year(name) * 12 + file_month(name)
    pickup_ym = pickup_year() * 12 + month_of_year()
    return raw.groupBy("fleet", SOURCE_FILE).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(pickup_ym < file_ym).cast("bigint").alias("n_earlier"),
        F.count_if(pickup_ym > file_ym).cast("bigint").alias("n_later"),
        F.count_if(F.col("pickup_ts").isNull()).cast("bigint").alias("n_null_pickup"),
    )


def out_of_span_pickups(spark: SparkSession, tables_dir: str, first_year: int = 2015, last_year: int = 2024) -> DataFrame:
    """Raw rows picked up before or after the span: clock faults that the
    plausibility rules do not catch."""
    raw = raw_trips(spark, tables_dir)
    return raw.where(F.col("pickup_ts").isNotNull() & ~in_years("pickup_ts", first_year, last_year)).select(
        "fleet", SOURCE_FILE, "pickup_ts", "dropoff_ts", "trip_distance", "passenger_count"
    )


def cross_file_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows delivered in two or more monthly files, one row per repeated row."""
    raw = raw_trips(spark, tables_dir)
    content = content_columns(raw)
    name = F.col(SOURCE_FILE)
    return (
        raw.groupBy(*content)
        .agg(F.min(name).alias("first_file"), F.max(name).alias("last_file"),
             F.size(F.collect_set(name)).alias("n_files"), F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("first_file") != F.col("last_file"))
        .select("fleet", "pickup_ts", "dropoff_ts", "trip_distance", "total_amount", "first_file", "last_file",
                F.col("n_files").cast("bigint"), F.col("n_rows").cast("bigint"))
    )


def late_row_dedupe_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monthly file: its distinct rows, and how many of them the file of the month
    before, or any earlier file of the fleet, has delivered already.

    It shows what a dedupe across files removes that a dedupe of each file keeps.  Rows are
    grouped once by content; a group holds at most one entry per monthly file.
    """
    raw = raw_trips(spark, tables_dir)
    name = F.col(SOURCE_FILE)
    month = F.col("month")
    copies = raw.groupBy(*content_columns(raw)).agg(
        F.collect_set(file_year(name) * 12 + file_month(name) - 1).alias("months")
    )
    per_file = copies.select("fleet", "months", F.explode("months").alias("month")).groupBy("fleet", "month").agg(
        F.count(F.lit(1)).alias("kept_per_file"),
        F.count_if(F.array_contains("months", month - 1)).alias("removed_adjacent"),
        F.count_if(F.array_min("months") < month).alias("removed_full"),
    )
    return per_file.select(
        "fleet", F.floor(month / 12).alias("source_year"), (month % 12 + 1).alias("source_month"),
        "kept_per_file", "removed_adjacent", "removed_full",
    )


def missing_months(
    spark: SparkSession, tables_dir: str, first_year: int = 2015, last_year: int = 2024,
    fleets: Sequence[str] = DEFAULT_FLEETS,
) -> DataFrame:
    """Fleet months of the span for which no monthly file delivered a row."""
    raw = raw_trips(spark, tables_dir, fleets)
    name = F.col(SOURCE_FILE)
    delivered = (
        raw.select("fleet", name).distinct()
        .where(file_fleet(name) == F.col("fleet"))
        .select("fleet", file_year(name).alias("source_year"), file_month(name).alias("source_month"))
    )
    grid = month_grid(spark, first_year, last_year, fleets).withColumnsRenamed(
        {"pickup_year": "source_year", "month_of_year": "source_month"}
    )
    return grid.join(delivered, ["fleet", "source_year", "source_month"], "left_anti")


def raw_null_profile(spark: SparkSession, tables_dir: str, fleets: Sequence[str] = DEFAULT_FLEETS) -> DataFrame:
    """Nulls and NaNs in every column of each raw trip table as stored.

    One aggregation per table computes every column's counts in a single scan;
    the one-row result is then unpivoted to one row per column.
    """
    frames = []
    for fleet in fleets:
        df = read_fleet_table(spark, tables_dir, fleet)
        table = f"{fleet}_trips"
        aggs = [F.count(F.lit(1)).alias("_n")]
        for f in df.schema.fields:
            c = F.col(f"`{f.name}`")
            aggs.append(F.count_if(c.isNull()).alias(f"n_null_{f.name}"))
            if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
                aggs.append(F.count_if(F.isnan(c)).alias(f"n_nan_{f.name}"))
            else:
                aggs.append(F.lit(0).cast("bigint").alias(f"n_nan_{f.name}"))
        one = df.agg(*aggs)
        rows = F.array(*[
            F.struct(F.lit(f.name).alias("column_name"), F.col(f"`n_null_{f.name}`").alias("n_null"),
                     F.col(f"`n_nan_{f.name}`").alias("n_nan"))
            for f in df.schema.fields
        ])
        frames.append(one.select(F.lit(table).alias("table_name"), F.inline(rows), F.col("_n").alias("n_rows")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("table_name", "column_name", F.col("n_rows").cast("bigint"), F.col("n_null").cast("bigint"),
                      F.col("n_nan").cast("bigint"))


def distance_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips per fleet and one-mile distance band (floor of the distance)."""
    return (
        clean_trip_rows(spark, tables_dir)
        .groupBy("fleet", F.floor("trip_distance").cast("bigint").alias("bin_low"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_trips"))
    )


def duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips per fleet and one-minute duration band."""
    return (
        clean_trip_rows(spark, tables_dir)
        .groupBy("fleet", F.floor(duration_seconds() / 60).cast("bigint").alias("minute_low"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_trips"))
    )


# Reference SQL for the jobs above, over views yellow_trips, green_trips and
# emission_factors.
_DURATION = "((epoch_us(dropoff_ts) - epoch_us(pickup_ts)) / 1e6)"
DISTANCE_PROFILE_BY_FILE_SQL = with_trip_stages(
    """SELECT fleet, source_file, count(*)::BIGINT AS n_rows, count_if(trip_distance IS NULL)::BIGINT AS n_null_distance,
       avg(trip_distance) AS avg_distance, median(trip_distance) AS median_distance,
       stddev_samp(trip_distance) AS stddev_distance
FROM raw_trips GROUP BY ALL"""
)
QUALITY_BY_SOURCE_FILE_SQL = with_trip_stages(
    f"""SELECT fleet, source_file, count(*)::BIGINT AS n_rows,
       count_if(passenger_count = 0)::BIGINT AS zero_passengers, count_if(trip_distance = 0)::BIGINT AS zero_distance,
       count_if(trip_distance > 100)::BIGINT AS over_100_miles, count_if({_DURATION} > 86400)::BIGINT AS over_1_day,
       count_if(pickup_ts IS NULL)::BIGINT AS null_pickup, count_if(dropoff_ts IS NULL)::BIGINT AS null_dropoff,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_trips r2 WHERE r2.fleet = r.fleet
                                          AND r2.source_file = r.source_file)))::BIGINT AS repeated_rows
FROM raw_trips r GROUP BY fleet, source_file"""
)
LATE_ROWS_BY_FILE_SQL = with_trip_stages(
    """SELECT fleet, source_file, count(*)::BIGINT AS n_rows,
       count_if(year(pickup_ts) * 12 + month(pickup_ts) <
                regexp_extract(source_file, '(\\d{4})-(\\d{2})', 1)::INT * 12
                + regexp_extract(source_file, '(\\d{4})-(\\d{2})', 2)::INT)::BIGINT AS n_earlier,
       count_if(year(pickup_ts) * 12 + month(pickup_ts) >
                regexp_extract(source_file, '(\\d{4})-(\\d{2})', 1)::INT * 12
                + regexp_extract(source_file, '(\\d{4})-(\\d{2})', 2)::INT)::BIGINT AS n_later,
       count_if(pickup_ts IS NULL)::BIGINT AS n_null_pickup
FROM raw_trips GROUP BY ALL"""
)
OUT_OF_SPAN_PICKUPS_SQL = with_trip_stages(
    """SELECT fleet, source_file, pickup_ts, dropoff_ts, trip_distance, passenger_count FROM raw_trips
WHERE pickup_ts < TIMESTAMP '2015-01-01 00:00:00' OR pickup_ts >= TIMESTAMP '2025-01-01 00:00:00'"""
)
CROSS_FILE_DUPLICATES_SQL = with_trip_stages(
    f"""SELECT fleet, pickup_ts, dropoff_ts, trip_distance, total_amount, first_file, last_file, n_files, n_rows
FROM (SELECT fleet, {", ".join(TRIP_COLUMN_NAMES)}, min(source_file) AS first_file, max(source_file) AS last_file,
             count(DISTINCT source_file)::BIGINT AS n_files, count(*)::BIGINT AS n_rows
      FROM raw_trips GROUP BY fleet, {", ".join(TRIP_COLUMN_NAMES)})
WHERE n_files >= 2"""
)
MISSING_MONTHS_SQL = """
SELECT f.fleet, y.y::BIGINT AS source_year, m.m::BIGINT AS source_month
FROM (VALUES ('yellow'), ('green')) f(fleet), range(2015, 2025) y(y), range(1, 13) m(m)
WHERE f.fleet || '_tripdata_' || y.y || '-' || lpad(m.m::VARCHAR, 2, '0') || '.parquet' NOT IN (
  SELECT source_file FROM yellow_trips WHERE f.fleet = 'yellow'
  UNION ALL SELECT source_file FROM green_trips WHERE f.fleet = 'green')
"""
DISTANCE_HISTOGRAM_SQL = with_trip_stages(
    "SELECT fleet, floor(trip_distance)::BIGINT AS bin_low, count(*)::BIGINT AS n_trips FROM clean_trips GROUP BY ALL"
)
DURATION_HISTOGRAM_SQL = with_trip_stages(
    f"SELECT fleet, floor({_DURATION} / 60)::BIGINT AS minute_low, count(*)::BIGINT AS n_trips "
    f"FROM clean_trips GROUP BY ALL"
)


def _null_profile_sql(table: str, columns: list[tuple[str, bool]]) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*)::BIGINT AS n_rows, "
        f"count_if({name} IS NULL)::BIGINT AS n_null, "
        + (f"coalesce(count_if(isnan({name})), 0)::BIGINT" if floating else "0::BIGINT")
        + f" AS n_nan FROM {table}"
        for name, floating in columns
    ]
    return "\nUNION ALL ".join(parts)


_YELLOW_FILE_COLUMNS = [
    ("vendor_id", False), ("tpep_pickup_datetime", False), ("tpep_dropoff_datetime", False),
    ("passenger_count", False), ("trip_distance", True), ("ratecode_id", False), ("store_and_fwd_flag", False),
    ("pu_location_id", False), ("do_location_id", False), ("payment_type", False), ("fare_amount", True),
    ("extra", True), ("mta_tax", True), ("tip_amount", True), ("tolls_amount", True),
    ("improvement_surcharge", True), ("total_amount", True), ("congestion_surcharge", True), ("airport_fee", True),
    ("source_file", False),
]
_GREEN_FILE_COLUMNS = [
    ("vendor_id", False), ("lpep_pickup_datetime", False), ("lpep_dropoff_datetime", False),
    ("store_and_fwd_flag", False), ("ratecode_id", False), ("pu_location_id", False), ("do_location_id", False),
    ("passenger_count", True), ("trip_distance", True), ("fare_amount", True), ("extra", True), ("mta_tax", True),
    ("tip_amount", True), ("tolls_amount", True), ("ehail_fee", True), ("improvement_surcharge", True),
    ("total_amount", True), ("payment_type", False), ("trip_type", False), ("congestion_surcharge", True),
    ("source_file", False),
]
RAW_NULL_PROFILE_SQL = (
    _null_profile_sql("yellow_trips", _YELLOW_FILE_COLUMNS)
    + "\nUNION ALL "
    + _null_profile_sql("green_trips", _GREEN_FILE_COLUMNS)
)
LATE_ROW_DEDUPE_GAIN_SQL = with_trip_stages(
    """, copies AS (
  SELECT DISTINCT fleet, regexp_extract(source_file, '[0-9]{4}-[0-9]{2}') AS ym,
         row(*COLUMNS(* EXCLUDE (source_file))) AS content FROM raw_trips
), seen AS (
  SELECT fleet, CAST(ym[1:4] AS BIGINT) AS y, CAST(ym[6:7] AS BIGINT) AS m,
         lag(ym) OVER (PARTITION BY content ORDER BY ym) AS before FROM copies
)
SELECT fleet, y AS source_year, m AS source_month, count(*)::BIGINT AS kept_per_file,
       count(*) FILTER (before = strftime(make_date(y, m, 1) - INTERVAL 1 MONTH, '%Y-%m'))::BIGINT AS removed_adjacent,
       count(before)::BIGINT AS removed_full
FROM seen GROUP BY ALL"""
)
