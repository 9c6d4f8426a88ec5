"""Trips in relation to each other in time: how many are under way at once, and which look like one ride."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailpipe.plans.common import clean_trip_rows, with_trip_stages
from tailpipe.schema import DEFAULT_FLEETS


def peak_under_way(trips: DataFrame) -> DataFrame:
    """The largest number of trips under way at one moment of every date, per fleet, and when it was first reached.

    Beginnings and ends of trips are added up per moment, then running totals are made in two steps: over
    the hours of a fleet, and inside every hour from what was under way when it began.  So no task
    has more than an hour of one fleet's moments, or one row for each of its hours.
    """
    under_way = trips.where("dropoff_ts > pickup_ts")
    midnight = lambda ts: F.col(ts).cast("date").cast("timestamp_ntz")
    moment = lambda ts, change: F.struct(ts.alias("at"), F.lit(change).alias("change"))
    # midnights add nothing, but let a date begin with the trips already under way
    moments = F.array(
        moment(F.col("pickup_ts"), 1), moment(F.col("dropoff_ts"), -1), moment(midnight("pickup_ts"), 0), moment(midnight("dropoff_ts"), 0)
    )
    changes = under_way.select("fleet", F.inline(moments)).groupBy("fleet", "at").agg(F.sum("change").alias("change"))
    changes = changes.withColumn("hour", F.date_trunc("hour", "at").cast("timestamp_ntz"))
    earlier = Window.partitionBy("fleet").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = changes.groupBy("fleet", "hour").agg(F.sum("change").alias("change"))
    begun = hours.select("fleet", "hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("begun"))
    within = Window.partitionBy("fleet", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = changes.withColumn("within", F.sum("change").over(within)).join(begun, ["fleet", "hour"])
    level = F.struct((-F.col("begun") - F.col("within")).alias("less"), F.col("at"))
    peaks = running.groupBy("fleet", F.col("at").cast("date").alias("trip_date")).agg(F.min(level).alias("peak"))
    return peaks.select("fleet", "trip_date", (-F.col("peak.less")).alias("peak_trips"), F.col("peak.at").alias("peak_start")).where("peak_trips > 0")


def peak_trips_under_way(spark: SparkSession, tables_dir: str, fleets: Sequence[str] = DEFAULT_FLEETS) -> DataFrame:
    """How many vehicles each fleet needed on every date: its clean trips under way at the busiest moment."""
    return peak_under_way(clean_trip_rows(spark, tables_dir, fleets))


def near_repeats(trips: DataFrame, seconds: int = 60, miles: float = 0.1) -> DataFrame:
    """Trips that others of their fleet and pickup zone nearly equal in pickup, dropoff and distance, with ``n_near``, their number.

    Trips are dealt once into blocks of pickup, dropoff and distance, sixty times as wide as the tolerance;
    the few at a block's edge go to the next block too, only to be counted there.  In a block, each is compared with
    those picked up at most ``seconds`` before or after it, among which trips equal in all three
    stand as one.  A trip with a null in any of them is near none.
    """
    key = ["fleet", "pu_location_id", "pickup_ts", "dropoff_ts", "trip_distance"]
    step = {"pickup_ts": seconds, "dropoff_ts": seconds, "trip_distance": miles}
    place = {c: _seconds(c) if c != "trip_distance" else F.col(c) for c in step}
    block = lambda c, off: F.floor((place[c] + off * 1.001 * step[c]) / (60 * step[c]))
    dealt = trips.dropna(subset=key)
    for c in step:
        dealt = dealt.withColumn(f"_block_{c}", F.explode(F.sequence(block(c, -1), block(c, 1))))
    own = [F.col(f"_block_{c}") == block(c, 0) for c in step]
    micros = {f"_{c}": (_seconds(c) * 1_000_000).cast("long") for c in ("pickup_ts", "dropoff_ts")}
    blocks = ["fleet", "pu_location_id", *[f"_block_{c}" for c in step]]
    dealt = dealt.withColumns({"_own": own[0] & own[1] & own[2], **micros}).repartition(*blocks)

    equal = Window.partitionBy(*blocks, "_pickup_ts", "_dropoff_ts", "trip_distance").orderBy("_own")
    whole = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counted = dealt.withColumns({"_n": F.count("*").over(whole), "_i": F.row_number().over(equal)})
    around = Window.partitionBy(*blocks).orderBy("_pickup_ts").rangeBetween(-seconds * 1_000_000, seconds * 1_000_000)
    point = F.struct(F.col("_dropoff_ts").alias("at"), F.col("trip_distance").alias("miles"), F.col("_n").alias("n"))
    close = lambda p: (F.abs(p["at"] - F.col("_dropoff_ts")) <= seconds * 1_000_000) & (F.abs(p["miles"] - F.col("trip_distance")) <= miles)
    near = F.aggregate(
        F.collect_list(F.when(F.col("_i") == 1, point)).over(around), F.lit(-1).cast("long"), lambda n, p: n + F.when(close(p), p["n"]).otherwise(0)
    )
    return counted.withColumn("n_near", near).where("_own AND n_near > 0").select(*trips.columns, "n_near")


def _seconds(ts: str) -> Column:
    """Wall-clock seconds since 1970, exact to the microsecond."""
    return (F.col(ts) - F.lit("1970-01-01").cast("timestamp_ntz")).cast("interval second").cast("decimal(18,6)")


# Reference SQL (DuckDB): every moment at which a number of trips can be highest, counted on its own.
PEAK_TRIPS_UNDER_WAY_SQL = with_trip_stages(
    """, trips AS MATERIALIZED (SELECT fleet, pickup_ts AS a, dropoff_ts AS b FROM clean_trips WHERE dropoff_ts > pickup_ts),
dates AS (SELECT DISTINCT fleet, unnest([a::DATE, (b - INTERVAL 1 MICROSECOND)::DATE]) AS d FROM trips),
moments AS (SELECT DISTINCT fleet, a AS t FROM trips UNION SELECT fleet, d::TIMESTAMP FROM dates),
changes AS (SELECT fleet, a AS t, 1 AS n FROM trips UNION ALL SELECT fleet, b, -1 FROM trips UNION ALL SELECT fleet, t, 0 FROM moments),
levels AS (SELECT fleet, t, sum(sum(n)) OVER (PARTITION BY fleet ORDER BY t) AS n FROM changes GROUP BY fleet, t)
SELECT fleet, t::DATE AS trip_date, max(n)::BIGINT AS peak_trips, arg_min(t, (-n, t)) AS peak_start
FROM levels SEMI JOIN moments USING (fleet, t) GROUP BY ALL"""
).replace(")\n, trips", "),\ntrips")
#: Goes after a WITH that defines ``trips``.
NEAR_REPEATS_SQL = """
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS i FROM trips),
near AS (SELECT a.i, count(*) AS n_near FROM numbered a JOIN numbered b
  ON a.fleet = b.fleet AND a.pu_location_id = b.pu_location_id AND a.i <> b.i
  AND abs(epoch_us(a.pickup_ts) - epoch_us(b.pickup_ts)) <= 60000000 AND abs(epoch_us(a.dropoff_ts) - epoch_us(b.dropoff_ts)) <= 60000000
  AND abs(a.trip_distance - b.trip_distance) <= 0.1
  GROUP BY a.i)
SELECT * EXCLUDE (i) FROM numbered JOIN near USING (i)"""
