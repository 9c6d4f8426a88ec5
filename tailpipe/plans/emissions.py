"""Jobs of the enrichment stage and the emission reports built on it.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
All reports are aggregations of the enriched trips; each scans the trips once
and shuffles only its grouped partial results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailpipe.functions.trip import is_finite, is_infinite, month_label, pickup_year
from tailpipe.operators.buckets import bucket_stats, co2_order, co2_stats, extremes, rank_buckets, top_rows
from tailpipe.operators.calendar import fleet_column, fleet_frame, in_years
from tailpipe.operators.enrich import enrich
from tailpipe.plans.common import clean_trip_rows, enriched_trip_rows, with_trip_stages
from tailpipe.schema import DEFAULT_FLEETS, ENRICHED_STRUCT
from tailpipe.sources.tables import read_factors
from tailpipe.sources.workdir import run_dir


def write_enriched_stage(clean: DataFrame, factors: DataFrame, path: str) -> DataFrame:
    """Write the enriched trips of ``clean`` to ``path`` and return them read back."""
    enrich(clean, factors).write.mode("errorifexists").parquet(path)
    return clean.sparkSession.read.parquet(path)


def enrich_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips with factor-based CO2, average speed and pickup calendar
    columns, written as the enriched table."""
    return write_enriched_stage(
        clean_trip_rows(spark, tables_dir), read_factors(spark, tables_dir), run_dir(spark, "enrich_trips")
    )


def emission_factor_coverage(spark: SparkSession, tables_dir: str, fleets: Sequence[str] = DEFAULT_FLEETS) -> DataFrame:
    """How many lookup rows match each fleet's vehicle type and the factors they give."""
    factors = read_factors(spark, tables_dir)
    types = fleet_frame(spark, fleets).withColumn("vehicle_type", F.concat("fleet", F.lit("_taxi")))
    per_type = factors.groupBy("vehicle_type").agg(
        F.count(F.lit(1)).alias("matches"),
        F.min("co2_grams_per_mile").alias("min_factor"),
        F.max("co2_grams_per_mile").alias("max_factor"),
    )
    return types.join(per_type, "vehicle_type", "left").select(
        "fleet", "vehicle_type", F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
        F.col("min_factor").cast("bigint"), F.col("max_factor").cast("bigint"),
    )


def _avg_by(spark: SparkSession, tables_dir: str, column: str) -> DataFrame:
    stats = co2_stats(enriched_trip_rows(spark, tables_dir), ["fleet", column])
    return stats.select("fleet", column, "avg_co2", F.col("n_trips").cast("bigint"))


def avg_co2_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean CO2 per trip by pickup hour 0-23, per fleet, years pooled."""
    return _avg_by(spark, tables_dir, "hour_of_day")


def avg_co2_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean CO2 per trip by pickup weekday (0 Sunday), per fleet, years pooled."""
    return _avg_by(spark, tables_dir, "day_of_week")


def avg_co2_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean CO2 per trip by ISO pickup week, per fleet, years pooled."""
    return _avg_by(spark, tables_dir, "week_of_year")


def avg_co2_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean CO2 per trip by pickup month, per fleet, years pooled."""
    return _avg_by(spark, tables_dir, "month_of_year")


def total_co2_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total CO2 by pickup month of year, per fleet, years pooled."""
    return (
        enriched_trip_rows(spark, tables_dir)
        .groupBy("fleet", "month_of_year")
        .agg(F.sum("trip_co2_kgs").alias("total_co2"))
    )


def ranked_co2_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hour, weekday, week and month bucket ranked by falling mean CO2."""
    return rank_buckets(bucket_stats(enriched_trip_rows(spark, tables_dir)))


def emissions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heaviest and lightest hour, weekday, ISO week and month per fleet by
    mean CO2 per trip, years pooled: 16 rows for two fleets."""
    return extremes(bucket_stats(enriched_trip_rows(spark, tables_dir)))


def extremes_by_year(spark: SparkSession, tables_dir: str, first_year: int = 2015, last_year: int = 2024) -> DataFrame:
    """As the emissions report, separately for each pickup year of the span."""
    e = enriched_trip_rows(spark, tables_dir).where(in_years("pickup_ts", first_year, last_year))
    e = e.withColumn("pickup_year", pickup_year())
    return extremes(bucket_stats(e, by=("fleet", "pickup_year")), by=("fleet", "pickup_year"))


ENRICHED_OUTPUT_COLUMNS = [f.name for f in ENRICHED_STRUCT.fields]


def top_emitting_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched trip with the most CO2 per fleet; among equal CO2 the
    earliest pickup, null pickups last."""
    return top_trip(enriched_trip_rows(spark, tables_dir))


def top_trip(enriched: DataFrame) -> DataFrame:
    """The trip of ``enriched`` with the most CO2 per fleet; any of those tied on CO2 and pickup."""
    e = enriched.where(F.col("trip_co2_kgs").isNotNull())
    return top_rows(e, 1, co2_order()).select(*ENRICHED_OUTPUT_COLUMNS)


def top_stored_trip(stored: DataFrame) -> DataFrame:
    """As :func:`top_trip`, for a stored table: it is read twice, so that only trips with their fleet's most CO2 are ordered."""
    # one row for each fleet
    most = stored.groupBy(F.col("fleet").alias("_fleet")).agg(F.max("trip_co2_kgs").alias("_most"))
    same = F.col("fleet").eqNullSafe(F.col("_fleet")) & (F.col("trip_co2_kgs") == F.col("_most"))
    return top_trip(stored.join(F.broadcast(most), same, "left_semi"))


def top_k_emitting_trips(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` trips with the most CO2 per fleet, ranked from 1."""
    e = enriched_trip_rows(spark, tables_dir).where(F.col("trip_co2_kgs").isNotNull())
    # Rows tied on CO2 and pickup are interchangeable; ordering them by the
    # other reported columns makes the ranking repeatable.
    ties = [F.asc_nulls_last(c) for c in ("dropoff_ts", "passenger_count", "trip_distance", "pu_location_id",
                                          "do_location_id")]
    return top_rows(e, k, co2_order() + ties).select(
        "fleet", "rank", "trip_co2_kgs", "pickup_ts", "dropoff_ts", "passenger_count", "trip_distance",
        "pu_location_id", "do_location_id",
    )


def monthly_series(enriched: DataFrame, fleets: Sequence[str] = ("yellow", "green")) -> DataFrame:
    """Both fleets' CO2 per month of year side by side, in millions of kg, with
    a three-letter month label and a position in calendar order (null month
    last).  The pivot has one row per month, so ordering it is trivial."""
    per_month = enriched.groupBy("month_of_year").pivot("fleet", list(fleets)).agg(F.sum("trip_co2_kgs"))
    w = Window.orderBy(F.asc_nulls_last("month_of_year"))
    return per_month.select(
        F.row_number().over(w).cast("bigint").alias("position"),
        "month_of_year",
        month_label("month_of_year", short=True).alias("month_label"),
        *[(F.col(f) / F.lit(1e6)).alias(f"{f}_co2_million_kgs") for f in fleets],
    )


def monthly_co2_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly CO2 of both fleets side by side, years pooled, ready to chart."""
    return monthly_series(enriched_trip_rows(spark, tables_dir))


def reports_from_stored_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every emission report from one stored table of enriched trips.

    The trips are cleaned and enriched once.  The reports read only the columns they need
    of the stored table; each is written beside it.  Returned: CO2 per fleet and hour,
    weekday, week and month.
    """
    root = run_dir(spark, "stored_reports")
    stored = write_enriched_stage(
        clean_trip_rows(spark, tables_dir), read_factors(spark, tables_dir), f"{root}/enriched_trips"
    )
    bucket_stats(stored).write.parquet(f"{root}/co2_buckets")
    buckets = spark.read.parquet(f"{root}/co2_buckets")
    extremes(buckets).write.parquet(f"{root}/emissions_report")
    top_stored_trip(stored).write.parquet(f"{root}/top_emitting_trip")
    monthly_series(stored).write.parquet(f"{root}/monthly_co2_series")
    return buckets


def _stats_by(spark: SparkSession, tables_dir: str, keys: list) -> DataFrame:
    s = co2_stats(enriched_trip_rows(spark, tables_dir), keys)
    return s.withColumn("n_trips", F.col("n_trips").cast("bigint"))


def co2_by_year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CO2 totals and means per fleet, pickup year and month, any year."""
    return _stats_by(spark, tables_dir, ["fleet", pickup_year().alias("pickup_year"), "month_of_year"])


def co2_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CO2 totals and means per fleet and pickup year, any year."""
    return _stats_by(spark, tables_dir, ["fleet", pickup_year().alias("pickup_year")])


def co2_hour_weekday_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly heat map: CO2 per fleet, weekday and pickup hour."""
    return _stats_by(spark, tables_dir, ["fleet", "day_of_week", "hour_of_day"])


def co2_by_pickup_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CO2 totals and means per fleet and pickup zone.  A zone holding a large
    share of trips is collapsed by the map-side partial aggregation, so it
    costs one row per task in the shuffle."""
    return _stats_by(spark, tables_dir, ["fleet", "pu_location_id"])


def zone_pair_co2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CO2 totals per fleet and pickup-dropoff zone pair."""
    return _stats_by(spark, tables_dir, ["fleet", "pu_location_id", "do_location_id"]).drop("avg_co2")


def co2_by_passenger_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CO2 per trip and per passenger for each fleet and passenger count."""
    s = _stats_by(spark, tables_dir, ["fleet", "passenger_count"])
    pc = F.col("passenger_count")
    return s.withColumn(
        "co2_per_passenger",
        F.when(pc.isNotNull() & (pc != 0), F.col("avg_co2") / pc.cast("double")),
    )


def top_zones_by_co2(spark: SparkSession, tables_dir: str, k: int = 5, first_year: int = 2015, last_year: int = 2024) -> DataFrame:
    """The ``k`` pickup zones with the most CO2 per fleet and year; ties go to
    the lower zone.

    Totals are summed as decimal(38,12): each CO2 value has far fewer than 12
    decimals, so the sum is exact and the same in any order.  Zones whose
    totals are equal then tie exactly and the lower zone wins, instead of the
    order of a floating-point sum deciding.
    """
    e = enriched_trip_rows(spark, tables_dir).where(in_years("pickup_ts", first_year, last_year))
    per_zone = (
        e.groupBy("fleet", pickup_year().alias("pickup_year"), "pu_location_id")
        .agg(F.sum(F.col("trip_co2_kgs").cast("decimal(38,12)")).alias("exact_co2"),
             F.count(F.lit(1)).cast("bigint").alias("n_trips"))
        .where(F.col("exact_co2").isNotNull())
    )
    ranked = top_rows(per_zone, k, [F.desc("exact_co2"), F.asc("pu_location_id")], by=("fleet", "pickup_year"))
    return ranked.select("fleet", "pickup_year", "rank", "pu_location_id",
                         F.col("exact_co2").cast("double").alias("total_co2"), "n_trips")


def fleet_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per fleet: trips, CO2 total and mean, mean distance, mean finite
    speed and counts of missing or non-finite values."""
    e = enriched_trip_rows(spark, tables_dir)
    mph = F.col("avg_mph")
    return e.groupBy("fleet").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sum("trip_co2_kgs").alias("total_co2"),
        F.avg("trip_co2_kgs").alias("avg_co2"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg(F.when(is_finite(mph), mph)).alias("avg_finite_mph"),
        F.count_if(F.coalesce(~is_finite(mph), F.lit(False))).alias("n_nonfinite_mph"),
        F.count_if(mph.isNull()).alias("n_null_mph"),
        F.count_if(F.col("trip_co2_kgs").isNull()).alias("n_null_co2"),
    )


def speed_band(mph: F.Column) -> F.Column:
    """'[a,b)' five-mph bands for 0 <= mph < 100, '>=100', '<0', 'infinite'
    for +-inf and 'none' for null or NaN."""
    low = (F.floor(mph / 5) * 5).cast("bigint")
    return (
        F.when(mph.isNull() | F.isnan(mph), F.lit("none"))
        .when(is_infinite(mph), F.lit("infinite"))
        .when(mph < 0, F.lit("<0"))
        .when(mph >= 100, F.lit(">=100"))
        .otherwise(F.concat(F.lit("["), low.cast("string"), F.lit(","), (low + 5).cast("string"), F.lit(")")))
    )


def speed_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched trips per fleet and average-speed band."""
    return (
        enriched_trip_rows(spark, tables_dir)
        .groupBy("fleet", speed_band(F.col("avg_mph")).alias("band"))
        .agg(F.count(F.lit(1)).alias("n_trips"))
    )


def implausible_speed_trips(spark: SparkSession, tables_dir: str, limit_mph: float = 80.0) -> DataFrame:
    """Enriched trips whose average speed is infinite, NaN or above the limit."""
    from tailpipe.functions.trip import duration_seconds

    mph = F.col("avg_mph")
    flag = (
        F.when(is_infinite(mph), F.lit("infinite"))
        .when(F.isnan(mph), F.lit("nan"))
        .when(mph > F.lit(limit_mph), F.lit("over_limit"))
    )
    e = enriched_trip_rows(spark, tables_dir)
    return e.select(
        "fleet", "pickup_ts", "dropoff_ts", "trip_distance",
        duration_seconds().alias("duration_seconds"),
        F.when(is_finite(mph), mph).alias("avg_mph"),
        flag.alias("speed_flag"),
        "pu_location_id", "do_location_id",
    ).where(F.col("speed_flag").isNotNull())


def enrichment_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fleet, enriched rows whose derived columns are missing or non-finite."""
    e = enriched_trip_rows(spark, tables_dir, keep_factor=True)
    mph = F.col("avg_mph")
    return e.groupBy("fleet").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("co2_grams_per_mile").isNull()).alias("null_factor"),
        F.count_if(F.col("trip_co2_kgs").isNull()).alias("null_co2"),
        F.count_if(F.col("trip_distance").isNull()).alias("null_distance"),
        F.count_if(F.coalesce(~is_finite(mph), F.lit(False))).alias("nonfinite_mph"),
        F.count_if(mph.isNull()).alias("null_mph"),
        F.count_if(F.col("pickup_ts").isNull()).alias("null_pickup"),
    )


def factor_what_if(spark: SparkSession, tables_dir: str, fleets: Sequence[str] = DEFAULT_FLEETS) -> DataFrame:
    """Total CO2 of each fleet's clean trips under every lookup row's factor.

    The fleet's distance total is aggregated once and then scaled by each
    factor, so the trips are scanned once however many vehicle types the
    lookup holds.  The lookup is paired with the requested fleets by an
    equi-join on fleet, duplicated lookup rows giving duplicated output rows.
    """
    totals = (
        clean_trip_rows(spark, tables_dir, fleets)
        .where(F.col("trip_distance").isNotNull())
        .groupBy("fleet")
        .agg(F.sum("trip_distance").alias("miles"), F.count(F.lit(1)).alias("n"))
    )
    per_fleet_factors = read_factors(spark, tables_dir).select(
        fleet_column(fleets), "vehicle_type", "fuel_type", "co2_grams_per_mile"
    )
    return per_fleet_factors.join(totals, "fleet", "left").select(
        "fleet", "vehicle_type", "fuel_type", "co2_grams_per_mile",
        F.when(F.col("n") > 0, F.col("miles") * F.col("co2_grams_per_mile") / F.lit(1000.0)).alias("total_co2_kgs"),
    )


def zone_hour_co2_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and total CO2 per trip for each fleet, pickup zone and pickup hour,
    years pooled: which zones make the heaviest hours heavy.  Null zones or
    hours form their own groups."""
    return _stats_by(spark, tables_dir, ["fleet", "pu_location_id", "hour_of_day"])


def airport_trip_share(spark: SparkSession, tables_dir: str, first_year: int = 2015, last_year: int = 2024) -> DataFrame:
    """Per fleet and pickup year of the span: trips and CO2 of airport-rate
    trips (rate code 2) and their share of the fleet's CO2 that year (null when
    the year's CO2 is 0 or null)."""
    e = enriched_trip_rows(spark, tables_dir).where(in_years("pickup_ts", first_year, last_year))
    airport = F.col("ratecode_id") == 2
    per_year = e.groupBy("fleet", pickup_year().alias("pickup_year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_trips"),
        F.count_if(airport).cast("bigint").alias("n_airport_trips"),
        F.sum("trip_co2_kgs").alias("total_co2"),
        F.sum(F.when(airport, F.col("trip_co2_kgs"))).alias("airport_co2"),
    )
    return per_year.withColumn(
        "airport_co2_share",
        F.when(F.col("total_co2") != 0, F.coalesce("airport_co2", F.lit(0.0)) / F.col("total_co2")),
    )


# Reference SQL for the jobs above, over views yellow_trips, green_trips and
# emission_factors.
ENRICH_TRIPS_SQL = with_trip_stages("SELECT * FROM enriched_trips")


def _avg_by_sql(column: str) -> str:
    return with_trip_stages(
        f"SELECT fleet, {column}, avg(trip_co2_kgs) AS avg_co2, count(*)::BIGINT AS n_trips "
        f"FROM enriched_trips GROUP BY fleet, {column}"
    )


AVG_CO2_BY_HOUR_SQL = _avg_by_sql("hour_of_day")
AVG_CO2_BY_WEEKDAY_SQL = _avg_by_sql("day_of_week")
AVG_CO2_BY_WEEK_SQL = _avg_by_sql("week_of_year")
AVG_CO2_BY_MONTH_SQL = _avg_by_sql("month_of_year")
TOTAL_CO2_BY_MONTH_SQL = with_trip_stages(
    "SELECT fleet, month_of_year, sum(trip_co2_kgs) AS total_co2 FROM enriched_trips GROUP BY ALL"
)
EMISSION_FACTOR_COVERAGE_SQL = """
SELECT f.fleet, f.fleet || '_taxi' AS vehicle_type, count(e.vehicle_type)::BIGINT AS matches,
       min(e.co2_grams_per_mile)::BIGINT AS min_factor, max(e.co2_grams_per_mile)::BIGINT AS max_factor
FROM (VALUES ('yellow'), ('green')) f(fleet)
LEFT JOIN emission_factors e ON e.vehicle_type = f.fleet || '_taxi'
GROUP BY f.fleet
"""
_BUCKETS_SQL = """, buckets AS (
  SELECT fleet, 'hour' AS grain, hour_of_day AS bucket, avg(trip_co2_kgs) AS avg_co2 FROM enriched_trips GROUP BY ALL
  UNION ALL SELECT fleet, 'weekday', day_of_week, avg(trip_co2_kgs) FROM enriched_trips GROUP BY ALL
  UNION ALL SELECT fleet, 'week', week_of_year, avg(trip_co2_kgs) FROM enriched_trips GROUP BY ALL
  UNION ALL SELECT fleet, 'month', month_of_year, avg(trip_co2_kgs) FROM enriched_trips GROUP BY ALL
)"""
RANKED_CO2_BUCKETS_SQL = with_trip_stages(
    _BUCKETS_SQL
    + """
SELECT fleet, grain, row_number() OVER (PARTITION BY fleet, grain
         ORDER BY avg_co2 DESC NULLS LAST, bucket ASC NULLS LAST)::BIGINT AS position, bucket, avg_co2
FROM buckets"""
)
EMISSIONS_REPORT_SQL = with_trip_stages(
    _BUCKETS_SQL
    + """, valid AS (SELECT * FROM buckets WHERE bucket IS NOT NULL AND avg_co2 IS NOT NULL),
picked AS (
  SELECT fleet, grain, 'heaviest' AS extreme, arg_min(bucket, (-avg_co2, bucket)) AS bucket FROM valid GROUP BY ALL
  UNION ALL
  SELECT fleet, grain, 'lightest', arg_min(bucket, (avg_co2, bucket)) FROM valid GROUP BY ALL
)
SELECT p.fleet, p.grain, p.extreme, p.bucket,
       CASE p.grain WHEN 'weekday' THEN ['Sunday','Monday','Tuesday','Wednesday','Thursday','Friday','Saturday'][p.bucket + 1]
                    WHEN 'month' THEN ['January','February','March','April','May','June','July','August','September',
                                       'October','November','December'][p.bucket] END AS label,
       v.avg_co2
FROM picked p JOIN valid v USING (fleet, grain, bucket)"""
)
TOP_K_EMITTING_TRIPS_SQL = with_trip_stages(
    """SELECT * FROM (
  SELECT fleet, row_number() OVER (PARTITION BY fleet ORDER BY trip_co2_kgs DESC, pickup_ts ASC NULLS LAST,
           dropoff_ts ASC NULLS LAST, passenger_count ASC NULLS LAST, trip_distance ASC NULLS LAST,
           pu_location_id ASC NULLS LAST, do_location_id ASC NULLS LAST)::BIGINT
         AS rank, trip_co2_kgs, pickup_ts, dropoff_ts, passenger_count, trip_distance, pu_location_id, do_location_id
  FROM enriched_trips WHERE trip_co2_kgs IS NOT NULL) WHERE rank <= 10"""
)
MONTHLY_CO2_SERIES_SQL = with_trip_stages(
    """SELECT row_number() OVER (ORDER BY month_of_year ASC NULLS LAST)::BIGINT AS position, month_of_year,
       ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][month_of_year] AS month_label,
       sum(trip_co2_kgs) FILTER (WHERE fleet = 'yellow') / 1e6 AS yellow_co2_million_kgs,
       sum(trip_co2_kgs) FILTER (WHERE fleet = 'green') / 1e6 AS green_co2_million_kgs
FROM enriched_trips GROUP BY month_of_year"""
)


def _stats_sql(keys: str, with_avg: bool = True) -> str:
    avg = ", avg(trip_co2_kgs) AS avg_co2" if with_avg else ""
    return with_trip_stages(
        f"SELECT {keys}, count(*)::BIGINT AS n_trips, sum(trip_co2_kgs) AS total_co2{avg} "
        f"FROM enriched_trips GROUP BY ALL"
    )


CO2_BY_YEAR_MONTH_SQL = _stats_sql("fleet, year(pickup_ts)::BIGINT AS pickup_year, month_of_year")
CO2_BY_YEAR_SQL = _stats_sql("fleet, year(pickup_ts)::BIGINT AS pickup_year")
CO2_HOUR_WEEKDAY_MATRIX_SQL = _stats_sql("fleet, day_of_week, hour_of_day")
CO2_BY_PICKUP_ZONE_SQL = _stats_sql("fleet, pu_location_id")
ZONE_PAIR_CO2_SQL = _stats_sql("fleet, pu_location_id, do_location_id", with_avg=False)
CO2_BY_PASSENGER_COUNT_SQL = with_trip_stages(
    """SELECT fleet, passenger_count, count(*)::BIGINT AS n_trips, sum(trip_co2_kgs) AS total_co2,
       avg(trip_co2_kgs) AS avg_co2,
       CASE WHEN passenger_count <> 0 THEN avg(trip_co2_kgs) / passenger_count END AS co2_per_passenger
FROM enriched_trips GROUP BY fleet, passenger_count"""
)
TOP_ZONES_BY_CO2_SQL = with_trip_stages(
    """SELECT * FROM (
  SELECT fleet, pickup_year, row_number() OVER (PARTITION BY fleet, pickup_year
           ORDER BY total_co2 DESC, pu_location_id)::BIGINT AS rank, pu_location_id, total_co2, n_trips
  FROM (SELECT fleet, year(pickup_ts)::BIGINT AS pickup_year, pu_location_id,
               sum(trip_co2_kgs::DECIMAL(38,12))::DOUBLE AS total_co2, count(*)::BIGINT AS n_trips
        FROM enriched_trips WHERE year(pickup_ts) BETWEEN 2015 AND 2024 GROUP BY ALL)
  WHERE total_co2 IS NOT NULL) WHERE rank <= 5"""
)
FLEET_SUMMARY_SQL = with_trip_stages(
    """SELECT fleet, count(*)::BIGINT AS n_trips, sum(trip_co2_kgs) AS total_co2, avg(trip_co2_kgs) AS avg_co2,
       avg(trip_distance) AS avg_distance, avg(avg_mph) FILTER (WHERE isfinite(avg_mph)) AS avg_finite_mph,
       count_if(NOT isfinite(avg_mph))::BIGINT AS n_nonfinite_mph, count_if(avg_mph IS NULL)::BIGINT AS n_null_mph,
       count_if(trip_co2_kgs IS NULL)::BIGINT AS n_null_co2
FROM enriched_trips GROUP BY fleet"""
)
SPEED_DISTRIBUTION_SQL = with_trip_stages(
    """SELECT fleet, CASE WHEN avg_mph IS NULL OR isnan(avg_mph) THEN 'none'
                     WHEN isinf(avg_mph) THEN 'infinite'
                     WHEN avg_mph < 0 THEN '<0' WHEN avg_mph >= 100 THEN '>=100'
                     ELSE '[' || (floor(avg_mph / 5) * 5)::BIGINT || ',' || ((floor(avg_mph / 5) * 5)::BIGINT + 5) || ')'
                END AS band, count(*)::BIGINT AS n_trips
FROM enriched_trips GROUP BY ALL"""
)
IMPLAUSIBLE_SPEED_TRIPS_SQL = with_trip_stages(
    """SELECT fleet, pickup_ts, dropoff_ts, trip_distance, (epoch_us(dropoff_ts) - epoch_us(pickup_ts)) / 1e6
       AS duration_seconds, CASE WHEN isfinite(avg_mph) THEN avg_mph END AS avg_mph,
       CASE WHEN isinf(avg_mph) THEN 'infinite' WHEN isnan(avg_mph) THEN 'nan' ELSE 'over_limit' END AS speed_flag,
       pu_location_id, do_location_id
FROM enriched_trips WHERE isinf(avg_mph) OR isnan(avg_mph) OR avg_mph > 80"""
)
ENRICHMENT_AUDIT_SQL = with_trip_stages(
    """SELECT fleet, count(*)::BIGINT AS n_rows, count_if(fleet || '_taxi' NOT IN (SELECT vehicle_type FROM emission_factors))::BIGINT
       AS null_factor, count_if(trip_co2_kgs IS NULL)::BIGINT AS null_co2,
       count_if(trip_distance IS NULL)::BIGINT AS null_distance,
       count_if(NOT isfinite(avg_mph))::BIGINT AS nonfinite_mph, count_if(avg_mph IS NULL)::BIGINT AS null_mph,
       count_if(pickup_ts IS NULL)::BIGINT AS null_pickup
FROM enriched_trips GROUP BY fleet"""
)
FACTOR_WHAT_IF_SQL = with_trip_stages(
    """SELECT f.fleet, e.vehicle_type, e.fuel_type, e.co2_grams_per_mile::BIGINT AS co2_grams_per_mile,
       (SELECT sum(c.trip_distance * e.co2_grams_per_mile / 1000.0) FROM clean_trips c
        WHERE c.fleet = f.fleet AND c.trip_distance IS NOT NULL) AS total_co2_kgs
FROM (VALUES ('yellow'), ('green')) f(fleet), emission_factors e"""
)
EXTREMES_BY_YEAR_SQL = with_trip_stages(
    """, b AS (
  SELECT fleet, year(pickup_ts)::BIGINT AS pickup_year, 'hour' AS grain, hour_of_day AS bucket,
         avg(trip_co2_kgs) AS avg_co2 FROM enriched_trips WHERE year(pickup_ts) BETWEEN 2015 AND 2024 GROUP BY ALL
  UNION ALL SELECT fleet, year(pickup_ts), 'weekday', day_of_week, avg(trip_co2_kgs) FROM enriched_trips
            WHERE year(pickup_ts) BETWEEN 2015 AND 2024 GROUP BY ALL
  UNION ALL SELECT fleet, year(pickup_ts), 'week', week_of_year, avg(trip_co2_kgs) FROM enriched_trips
            WHERE year(pickup_ts) BETWEEN 2015 AND 2024 GROUP BY ALL
  UNION ALL SELECT fleet, year(pickup_ts), 'month', month_of_year, avg(trip_co2_kgs) FROM enriched_trips
            WHERE year(pickup_ts) BETWEEN 2015 AND 2024 GROUP BY ALL
), valid AS (SELECT * FROM b WHERE bucket IS NOT NULL AND avg_co2 IS NOT NULL),
picked AS (
  SELECT fleet, pickup_year, grain, 'heaviest' AS extreme, arg_min(bucket, (-avg_co2, bucket)) AS bucket
  FROM valid GROUP BY ALL
  UNION ALL
  SELECT fleet, pickup_year, grain, 'lightest', arg_min(bucket, (avg_co2, bucket)) FROM valid GROUP BY ALL
)
SELECT p.fleet, p.pickup_year, p.grain, p.extreme, p.bucket,
       CASE p.grain WHEN 'weekday' THEN ['Sunday','Monday','Tuesday','Wednesday','Thursday','Friday','Saturday'][p.bucket + 1]
                    WHEN 'month' THEN ['January','February','March','April','May','June','July','August','September',
                                       'October','November','December'][p.bucket] END AS label,
       v.avg_co2
FROM picked p JOIN valid v USING (fleet, pickup_year, grain, bucket)"""
)
ZONE_HOUR_CO2_PROFILE_SQL = _stats_sql("fleet, pu_location_id, hour_of_day")
AIRPORT_TRIP_SHARE_SQL = with_trip_stages(
    """SELECT fleet, year(pickup_ts)::BIGINT AS pickup_year, count(*)::BIGINT AS n_trips,
       count_if(ratecode_id = 2)::BIGINT AS n_airport_trips, sum(trip_co2_kgs) AS total_co2,
       sum(trip_co2_kgs) FILTER (WHERE ratecode_id = 2) AS airport_co2,
       CASE WHEN sum(trip_co2_kgs) <> 0
            THEN coalesce(sum(trip_co2_kgs) FILTER (WHERE ratecode_id = 2), 0) / sum(trip_co2_kgs) END
         AS airport_co2_share
FROM enriched_trips WHERE year(pickup_ts) BETWEEN 2015 AND 2024 GROUP BY ALL"""
)
TOP_EMITTING_TRIP_SQL = with_trip_stages(
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY fleet ORDER BY trip_co2_kgs DESC, "
    "pickup_ts ASC NULLS LAST, "
    + ", ".join(f"{c} ASC NULLS LAST" for c in ENRICHED_OUTPUT_COLUMNS if c not in ("fleet", "trip_co2_kgs", "pickup_ts"))
    + ") AS rn FROM enriched_trips WHERE trip_co2_kgs IS NOT NULL) WHERE rn = 1"
)
REPORTS_FROM_STORED_TRIPS_SQL = with_trip_stages(
    """SELECT fleet, grain, bucket, count(*)::BIGINT AS n_trips, sum(trip_co2_kgs) AS total_co2, avg(trip_co2_kgs) AS avg_co2
FROM (SELECT fleet, 'hour' AS grain, hour_of_day AS bucket, trip_co2_kgs FROM enriched_trips
      UNION ALL SELECT fleet, 'weekday', day_of_week, trip_co2_kgs FROM enriched_trips
      UNION ALL SELECT fleet, 'week', week_of_year, trip_co2_kgs FROM enriched_trips
      UNION ALL SELECT fleet, 'month', month_of_year, trip_co2_kgs FROM enriched_trips) GROUP BY ALL"""
)
