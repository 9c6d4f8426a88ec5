"""CO2 inventories that book emissions where the plain monthly totals do not:
in the hours a trip was under way, and for trips whose distance was not recorded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailpipe.functions.rules import default_rules
from tailpipe.functions.trip import month_of_year, pickup_year
from tailpipe.operators.cleaning import clean
from tailpipe.operators.enrich import vehicle_type_of
from tailpipe.operators.quantiles import exact_quantiles
from tailpipe.plans.common import TRIP_DURATION_SQL, enriched_trip_rows, raw_trips, with_trip_stages
from tailpipe.schema import DEFAULT_FLEETS
from tailpipe.sources.tables import read_factors
from tailpipe.sources.workdir import shared_dir

HOUR = 3_600_000_000
_DISTANCE_RULES = ("zero_distance", "over_100_miles")


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _microseconds(ts: str) -> Column:
    """Wall-clock microseconds since 1970, exact."""
    return ((F.col(ts) - _epoch()).cast("interval second").cast("decimal(18,6)") * 1_000_000).cast("bigint")


def _hour_number(microseconds: Column) -> Column:
    return ((microseconds - F.pmod(microseconds, F.lit(HOUR))) / HOUR).cast("bigint")


def hourly_inventory(enriched: DataFrame) -> DataFrame:
    """Trips under way and CO2 emitted per fleet and clock hour.

    A trip's CO2 spreads evenly from pickup to dropoff.  One without a later dropoff
    belongs to its pickup's hour; one without a pickup is left out.  Clean trips last a
    day at most, so a trip becomes 25 rows at most, summed per task before the shuffle.
    """
    start, end = F.col("start"), F.col("end")
    spans = (
        enriched.where(F.col("pickup_ts").isNotNull())
        .select("fleet", "trip_co2_kgs", _microseconds("pickup_ts").alias("start"), _microseconds("dropoff_ts").alias("end"))
        .withColumn("end", F.greatest("start", "end"))
        .withColumn("hour", F.explode(F.sequence(_hour_number(start), _hour_number(F.greatest(start, end - 1)))))
    )
    inside = F.least(end, (F.col("hour") + 1) * HOUR) - F.greatest(start, F.col("hour") * HOUR)
    share = F.when(end > start, inside / (end - start)).otherwise(1.0)
    totals = spans.groupBy("fleet", "hour").agg(F.count("*").alias("n_trips"), F.sum(F.col("trip_co2_kgs") * share).alias("co2_kgs"))
    hour_start = _epoch() + F.make_dt_interval(hours=F.col("hour").cast("int"))
    return totals.select("fleet", hour_start.alias("hour_start"), "n_trips", "co2_kgs")


def hourly_co2_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CO2 of every clock hour per fleet, from the trips under way in it."""
    return hourly_inventory(enriched_trip_rows(spark, tables_dir))


def co2_with_repaired_distances(spark: SparkSession, tables_dir: str, fleets: Sequence[str] = DEFAULT_FLEETS) -> DataFrame:
    """Monthly CO2 per fleet, with trips of missing or implausible distance counted at a typical one.

    That is the exact median of the good distances between the same zones, or of the
    whole fleet where there are none.  The distinct trips are needed for medians and totals,
    so the few columns used are checkpointed once instead of deduplicating all trips again.
    """
    shared_dir(spark)
    rules = {rule.name: rule for rule in default_rules()}
    bad = F.col("trip_distance").isNull()
    for name in _DISTANCE_RULES:
        bad = bad | rules[name].fires()
    month = ["fleet", "pickup_year", "month_of_year"]
    # one struct, so that null zones match each other in the joins below
    zones = F.struct("fleet", "pu_location_id", "do_location_id").alias("zones")
    trips = (
        clean(raw_trips(spark, tables_dir, fleets), [rule for name, rule in rules.items() if name not in _DISTANCE_RULES])
        .select("fleet", zones, pickup_year().alias("pickup_year"), month_of_year().alias("month_of_year"), "trip_distance", bad.alias("bad"))
        .checkpoint()
    )
    good = trips.where("NOT bad")
    grams = read_factors(spark, tables_dir).groupBy("vehicle_type").agg(F.sum("co2_grams_per_mile").alias("grams"))

    def with_grams(df: DataFrame) -> DataFrame:
        return df.join(grams, vehicle_type_of("fleet") == F.col("vehicle_type"), "left")

    recorded = with_grams(good).groupBy(*month).agg(
        F.count("*").alias("n_good"), F.sum(F.col("trip_distance") * F.col("grams") / 1000.0).alias("good_co2")
    )
    repairs = trips.where("bad").groupBy("zones", *month).agg(F.count("*").alias("n"))
    asked = good.join(repairs.select("zones").distinct(), "zones", "left_semi")
    between = exact_quantiles(asked, ["zones"], "trip_distance", [0.5], ["zone_median"], None)
    overall = exact_quantiles(good, ["fleet"], "trip_distance", [0.5], ["fleet_median"], None)
    typical = repairs.join(between, "zones", "left").join(overall, "fleet", "left")
    miles = F.coalesce("zone_median", "fleet_median") * F.col("n")
    repaired = with_grams(typical).groupBy(*month).agg(
        F.sum("n").alias("n_repaired"), F.sum(miles * F.col("grams") / 1000.0).alias("repaired_co2")
    )
    return (
        recorded.unionByName(repaired, allowMissingColumns=True)
        .groupBy(*month)
        .agg(
            F.coalesce(F.sum("n_good"), F.lit(0)).alias("n_good"),
            F.coalesce(F.sum("n_repaired"), F.lit(0)).alias("n_repaired"),
            F.sum("good_co2").alias("good_co2"),
            F.sum("repaired_co2").alias("repaired_co2"),
        )
    )


# Reference SQL (DuckDB) for the jobs above, over the trip and factor tables.
HOURLY_CO2_INVENTORY_SQL = with_trip_stages(
    """, spans AS (
  SELECT fleet, trip_co2_kgs AS co2, pickup_ts AS s, CASE WHEN dropoff_ts > pickup_ts THEN dropoff_ts ELSE pickup_ts END AS e
  FROM enriched_trips WHERE pickup_ts IS NOT NULL),
hours AS (
  SELECT *, unnest(generate_series(date_trunc('hour', s), date_trunc('hour', greatest(s, e - INTERVAL 1 MICROSECOND)),
                                   INTERVAL 1 HOUR)) AS hour_start FROM spans)
SELECT fleet, hour_start, count(*)::BIGINT AS n_trips,
       sum(co2 * CASE WHEN e = s THEN 1.0 ELSE
         (epoch_us(least(e, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(s, hour_start)))::DOUBLE
         / (epoch_us(e) - epoch_us(s)) END) AS co2_kgs
FROM hours GROUP BY ALL"""
)
CO2_WITH_REPAIRED_DISTANCES_SQL = with_trip_stages(
    f""", kept AS (
  SELECT *, trip_distance IS NULL OR trip_distance = 0 OR trip_distance > 100 AS bad
  FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM raw_trips)
  WHERE NOT coalesce(passenger_count = 0, false) AND NOT coalesce({TRIP_DURATION_SQL} > 86400, false)),
between_zones AS (
  SELECT fleet, pu_location_id AS pu, do_location_id AS dropoff, median(trip_distance) AS m FROM kept WHERE NOT bad GROUP BY ALL),
overall AS (SELECT fleet, median(trip_distance) AS m FROM kept WHERE NOT bad GROUP BY ALL),
co2 AS (
  SELECT k.fleet, pickup_ts, bad,
         CASE WHEN bad THEN coalesce(z.m, o.m) ELSE trip_distance END
           * (SELECT sum(co2_grams_per_mile) FROM emission_factors WHERE vehicle_type = k.fleet || '_taxi') / 1000.0 AS kgs
  FROM kept k LEFT JOIN overall o ON o.fleet = k.fleet
  LEFT JOIN between_zones z ON z.fleet = k.fleet AND z.pu IS NOT DISTINCT FROM k.pu_location_id
                           AND z.dropoff IS NOT DISTINCT FROM k.do_location_id)
SELECT fleet, year(pickup_ts)::BIGINT AS pickup_year, month(pickup_ts)::BIGINT AS month_of_year,
       count_if(NOT bad)::BIGINT AS n_good, count_if(bad)::BIGINT AS n_repaired,
       sum(kgs) FILTER (NOT bad) AS good_co2, sum(kgs) FILTER (bad) AS repaired_co2
FROM co2 GROUP BY ALL"""
)
