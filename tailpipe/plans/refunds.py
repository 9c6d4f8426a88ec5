"""Monthly totals in which refunds cancel the trips they refund.

Refunds are settled apart from the monthly files, as rows that repeat a trip with its
charges negated.  Added to the trips as they are, they would count the trip's distance,
and so its CO2, a second time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailpipe.functions.trip import month_of_year, pickup_year
from tailpipe.operators.cleaning import clean
from tailpipe.operators.enrich import vehicle_type_of
from tailpipe.operators.normalize import normalize_fleet_table, union_fleets
from tailpipe.plans.common import CLEAN_TRIPS_SQL, RAW_TRIPS_SQL, raw_trips
from tailpipe.schema import DEFAULT_FLEETS, TRIP_KEY
from tailpipe.sources.tables import read_factors, read_table


def refund_adjusted_totals(spark: SparkSession, tables_dir: str, fleets: Sequence[str] = DEFAULT_FLEETS) -> DataFrame:
    """Trips, fares and CO2 per fleet and pickup month, without the refunds and trips that cancel out.

    A refund cancels one trip with the same key and exactly its charges.  Such trips and
    refunds are alike in all that is reported, so they are counted, not matched row by row.
    """
    refunds = union_fleets(normalize_fleet_table(read_table(spark, tables_dir, f"{f}_refunds"), f) for f in fleets)
    return settled_totals(clean(raw_trips(spark, tables_dir, fleets).unionByName(refunds)), read_factors(spark, tables_dir))


def settled_totals(rows: DataFrame, factors: DataFrame) -> DataFrame:
    """The totals of clean trips and refunds; a refund and its trip share the month, so any set of whole months will do."""
    is_refund = F.coalesce(F.col("total_amount") < 0, F.lit(False))
    sign = F.when(is_refund, -1).otherwise(1)
    alike = rows.groupBy("fleet", *TRIP_KEY, (F.col("fare_amount") * sign).alias("fare"), (F.col("total_amount") * sign).alias("total")).agg(
        F.count_if(is_refund).alias("refunds"), F.count_if(~is_refund).alias("trips")
    )
    grams = factors.groupBy("vehicle_type").agg(F.sum("co2_grams_per_mile").alias("grams"))
    charged = F.col("fare").isNotNull() & F.col("total").isNotNull()
    counted = (
        alike.join(grams, vehicle_type_of("fleet") == F.col("vehicle_type"), "left")
        .withColumn("co2", F.col("trip_distance") * F.col("grams") / 1000.0)
        .withColumn("pairs", F.when(charged, F.least("trips", "refunds")).otherwise(0))
        .withColumn("left", F.col("trips") + F.col("refunds") - 2 * F.col("pairs"))
        .withColumn("balance", F.when(F.col("left") > 0, F.col("trips") - F.col("refunds")))
    )
    return counted.groupBy("fleet", pickup_year().alias("pickup_year"), month_of_year().alias("month_of_year")).agg(
        F.sum("left").alias("n_trips"),
        F.sum("pairs").alias("n_pairs"),
        F.sum(F.col("fare") * F.col("balance")).alias("total_fare"),
        F.sum(F.col("total") * F.col("balance")).alias("total_charged"),
        F.sum(F.when(F.col("left") > 0, F.col("co2") * F.col("left"))).alias("total_co2"),
        F.sum(F.when(F.col("pairs") > 0, F.col("co2") * F.col("pairs"))).alias("cancelled_co2"),
    )


# Reference SQL (DuckDB) over the trip, refund and factor tables: refunds and trips are
# numbered among their like and joined on the number.
_TRIPS_AND_REFUNDS_SQL = RAW_TRIPS_SQL.replace(
    "FROM yellow_trips", "FROM (FROM yellow_trips UNION ALL FROM yellow_refunds)"
).replace("FROM green_trips", "FROM (FROM green_trips UNION ALL FROM green_refunds)")
REFUND_ADJUSTED_TOTALS_SQL = f"""
WITH raw_trips AS ({_TRIPS_AND_REFUNDS_SQL}), clean_trips AS MATERIALIZED ({CLEAN_TRIPS_SQL}),
numbered AS MATERIALIZED (
  SELECT *, coalesce(total_amount < 0, false) AS refund,
         trip_distance * (SELECT sum(co2_grams_per_mile) FROM emission_factors WHERE vehicle_type = fleet || '_taxi')
           / 1000.0 AS co2,
         row_number() OVER (PARTITION BY fleet, passenger_count, trip_distance, pickup_ts, dropoff_ts, fare_amount,
                            total_amount) AS i,
         row_number() OVER () AS id
  FROM clean_trips),
pairs AS MATERIALIZED (
  SELECT t.id AS trip, r.id AS refund FROM numbered t JOIN numbered r
    ON t.fleet = r.fleet AND t.passenger_count IS NOT DISTINCT FROM r.passenger_count
   AND t.trip_distance IS NOT DISTINCT FROM r.trip_distance AND t.pickup_ts IS NOT DISTINCT FROM r.pickup_ts
   AND t.dropoff_ts IS NOT DISTINCT FROM r.dropoff_ts AND t.fare_amount = -r.fare_amount
   AND t.total_amount = -r.total_amount AND t.i = r.i
  WHERE r.refund AND NOT t.refund),
marked AS (
  SELECT *, id IN (SELECT trip FROM pairs) AS cancelled,
         id IN (SELECT trip FROM pairs) OR id IN (SELECT refund FROM pairs) AS paired FROM numbered)
SELECT fleet, year(pickup_ts)::BIGINT AS pickup_year, month(pickup_ts)::BIGINT AS month_of_year,
       count_if(NOT paired)::BIGINT AS n_trips, count_if(cancelled)::BIGINT AS n_pairs,
       sum(fare_amount) FILTER (NOT paired) AS total_fare, sum(total_amount) FILTER (NOT paired) AS total_charged,
       sum(co2) FILTER (NOT paired) AS total_co2, sum(co2) FILTER (cancelled) AS cancelled_co2
FROM marked GROUP BY ALL"""
