"""Calendar time series of CO2: daily, rolling, monthly, year over year, and a forecast.

Trips are aggregated to one row per fleet and period first (a partial
aggregation before a small shuffle); the dense calendar grid and every window
function then work on those few thousand rows, never on trips.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailpipe.functions.trip import pickup_year
from tailpipe.operators.calendar import date_grid, in_years, month_grid
from tailpipe.plans.common import enriched_trip_rows, with_trip_stages
from tailpipe.schema import DEFAULT_FLEETS


def daily_co2_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and CO2 per fleet and pickup date (wall clock), any year; null
    pickups form one null-date row."""
    return (
        enriched_trip_rows(spark, tables_dir)
        .groupBy("fleet", F.to_date("pickup_ts").alias("pickup_date"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_trips"), F.sum("trip_co2_kgs").alias("total_co2"))
    )


def monthly_totals(e: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Sum of non-null CO2 per fleet, pickup year and month inside the span."""
    return (
        e.where(in_years("pickup_ts", first_year, last_year))
        .groupBy("fleet", pickup_year().alias("pickup_year"), "month_of_year")
        .agg(F.sum("trip_co2_kgs").alias("co2"))
    )


def dense_monthly_totals(
    spark: SparkSession, tables_dir: str, first_year: int, last_year: int, fleets: Sequence[str] = DEFAULT_FLEETS
) -> DataFrame:
    """``(fleet, pickup_year, month_of_year, co2)`` for every month of the
    span, 0 where a fleet had no CO2."""
    totals = monthly_totals(enriched_trip_rows(spark, tables_dir, fleets), first_year, last_year)
    grid = month_grid(spark, first_year, last_year, fleets)
    return grid.join(totals, ["fleet", "pickup_year", "month_of_year"], "left").select(
        "fleet", "pickup_year", "month_of_year", F.coalesce("co2", F.lit(0.0)).alias("co2")
    )


def rolling_7day_co2(
    spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2015, 1, 1), end: dt.date = dt.date(2024, 12, 31),
    fleets: Sequence[str] = DEFAULT_FLEETS,
) -> DataFrame:
    """Daily CO2 per fleet for every date of the span with its trailing
    seven-day total (dates before ``start`` count 0)."""
    e = enriched_trip_rows(spark, tables_dir, fleets).where(in_years("pickup_ts", start.year, end.year))
    daily = e.groupBy("fleet", F.to_date("pickup_ts").alias("pickup_date")).agg(F.sum("trip_co2_kgs").alias("co2"))
    dense = date_grid(spark, start, end, fleets).join(daily, ["fleet", "pickup_date"], "left").select(
        "fleet", "pickup_date", F.coalesce("co2", F.lit(0.0)).alias("day_co2")
    )
    w = Window.partitionBy("fleet").orderBy("pickup_date").rowsBetween(-6, 0)
    return dense.where((F.col("pickup_date") >= F.lit(start)) & (F.col("pickup_date") <= F.lit(end))).select(
        "fleet", "pickup_date", "day_co2", F.sum("day_co2").over(w).alias("rolling_7day_co2")
    )


def yoy_monthly_co2_change(spark: SparkSession, tables_dir: str, first_year: int = 2016, last_year: int = 2024) -> DataFrame:
    """Each fleet's monthly CO2 against the same month a year earlier."""
    dense = dense_monthly_totals(spark, tables_dir, first_year - 1, last_year)
    w = Window.partitionBy("fleet", "month_of_year").orderBy("pickup_year")
    prior = F.lag("co2").over(w)
    return (
        dense.select("fleet", "pickup_year", "month_of_year", F.col("co2").alias("total_co2"),
                     prior.alias("prior_total_co2"))
        .where(F.col("pickup_year") >= first_year)
        .withColumn(
            "change_ratio",
            F.when(F.col("prior_total_co2") != 0,
                   (F.col("total_co2") - F.col("prior_total_co2")) / F.col("prior_total_co2")),
        )
    )


def cumulative_co2_by_year(spark: SparkSession, tables_dir: str, first_year: int = 2015, last_year: int = 2024) -> DataFrame:
    """Monthly CO2 per fleet with its running total from January of the same year."""
    dense = dense_monthly_totals(spark, tables_dir, first_year, last_year)
    w = Window.partitionBy("fleet", "pickup_year").orderBy("month_of_year").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return dense.select(
        "fleet", "pickup_year", "month_of_year", F.col("co2").alias("month_co2"), F.sum("co2").over(w).alias("ytd_co2")
    )


def fleet_share_by_month(spark: SparkSession, tables_dir: str, first_year: int = 2015, last_year: int = 2024) -> DataFrame:
    """Both fleets' CO2 per month of the span and yellow's share of their sum."""
    dense = dense_monthly_totals(spark, tables_dir, first_year, last_year, ("yellow", "green"))
    wide = dense.groupBy("pickup_year", "month_of_year").pivot("fleet", ["yellow", "green"]).agg(F.sum("co2"))
    both = F.col("yellow") + F.col("green")
    return wide.select(
        "pickup_year", "month_of_year", F.col("yellow").alias("yellow_co2"), F.col("green").alias("green_co2"),
        F.when(both != 0, F.col("yellow") / both).alias("yellow_share"),
    )


def monthly_co2_forecast(
    spark: SparkSession, tables_dir: str, first_year: int = 2015, last_year: int = 2024
) -> DataFrame:
    """Monthly CO2 per fleet for the year after the span.

    Method (seasonal index times trend level): each month's seasonal index is
    its mean share of the year's total over the years with CO2; the next
    year's total continues the least-squares line through the span's
    annual totals, floored at zero.  Output: fleet,
    forecast_year, month_of_year, seasonal_index, annual_forecast and
    forecast_co2 (annual_forecast times the index).
    """
    dense = dense_monthly_totals(spark, tables_dir, first_year, last_year)
    yearly = dense.groupBy("fleet", "pickup_year").agg(F.sum("co2").alias("year_co2"))
    shares = (
        dense.join(yearly, ["fleet", "pickup_year"])
        .where(F.col("year_co2") > 0)
        .groupBy("fleet", "month_of_year")
        .agg(F.avg(F.col("co2") / F.col("year_co2")).alias("share"))
    )
    norm = Window.partitionBy("fleet")
    index = shares.select("fleet", "month_of_year", (F.col("share") / F.sum("share").over(norm)).alias("seasonal_index"))
    y = F.col("year_co2")
    x = F.col("pickup_year").cast("double")
    trend = yearly.groupBy("fleet").agg(
        F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"), F.avg(y).alias("mean_co2")
    )
    nxt = float(last_year + 1)
    level = trend.select(
        "fleet",
        F.greatest(
            F.coalesce(F.col("intercept") + F.col("slope") * F.lit(nxt), F.col("mean_co2")), F.lit(0.0)
        ).alias("annual_forecast"),
    )
    return index.join(level, "fleet").select(
        "fleet", F.lit(last_year + 1).cast("bigint").alias("forecast_year"), "month_of_year", "seasonal_index",
        "annual_forecast", (F.col("annual_forecast") * F.col("seasonal_index")).alias("forecast_co2"),
    )


# Reference SQL for the jobs above, over views yellow_trips, green_trips and
# emission_factors.
DAILY_CO2_TOTALS_SQL = with_trip_stages(
    """SELECT fleet, CAST(pickup_ts AS DATE) AS pickup_date, count(*)::BIGINT AS n_trips, sum(trip_co2_kgs) AS total_co2
FROM enriched_trips GROUP BY ALL"""
)
_DENSE_MONTHS_SQL = """, grid AS (
  SELECT f.fleet, y.y AS pickup_year, m.m AS month_of_year
  FROM (VALUES ('yellow'), ('green')) f(fleet), range(2014, 2025) y(y), range(1, 13) m(m)
), totals AS (
  SELECT fleet, year(pickup_ts) AS y, month(pickup_ts) AS m, sum(trip_co2_kgs) AS co2
  FROM enriched_trips WHERE pickup_ts IS NOT NULL GROUP BY ALL
), dense AS (
  SELECT g.fleet, g.pickup_year::BIGINT AS pickup_year, g.month_of_year::BIGINT AS month_of_year,
         coalesce(t.co2, 0.0) AS co2
  FROM grid g LEFT JOIN totals t ON t.fleet = g.fleet AND t.y = g.pickup_year AND t.m = g.month_of_year
)"""
YOY_MONTHLY_CO2_CHANGE_SQL = with_trip_stages(
    _DENSE_MONTHS_SQL
    + """
SELECT a.fleet, a.pickup_year, a.month_of_year, a.co2 AS total_co2, b.co2 AS prior_total_co2,
       CASE WHEN b.co2 <> 0 THEN (a.co2 - b.co2) / b.co2 END AS change_ratio
FROM dense a JOIN dense b ON a.fleet = b.fleet AND a.month_of_year = b.month_of_year
  AND b.pickup_year = a.pickup_year - 1
WHERE a.pickup_year BETWEEN 2016 AND 2024"""
)
CUMULATIVE_CO2_BY_YEAR_SQL = with_trip_stages(
    _DENSE_MONTHS_SQL
    + """
SELECT fleet, pickup_year, month_of_year, co2 AS month_co2,
       sum(co2) OVER (PARTITION BY fleet, pickup_year ORDER BY month_of_year) AS ytd_co2
FROM dense WHERE pickup_year BETWEEN 2015 AND 2024"""
)
FLEET_SHARE_BY_MONTH_SQL = with_trip_stages(
    _DENSE_MONTHS_SQL
    + """
SELECT pickup_year, month_of_year, sum(co2) FILTER (WHERE fleet = 'yellow') AS yellow_co2,
       sum(co2) FILTER (WHERE fleet = 'green') AS green_co2,
       CASE WHEN sum(co2) <> 0 THEN sum(co2) FILTER (WHERE fleet = 'yellow') / sum(co2) END AS yellow_share
FROM dense WHERE pickup_year BETWEEN 2015 AND 2024 GROUP BY ALL"""
)
ROLLING_7DAY_CO2_SQL = with_trip_stages(
    """, days AS (
  SELECT f.fleet, CAST(d.d AS DATE) AS pickup_date
  FROM (VALUES ('yellow'), ('green')) f(fleet), range(DATE '2015-01-01', DATE '2025-01-01', INTERVAL 1 DAY) d(d)
), daily AS (
  SELECT fleet, CAST(pickup_ts AS DATE) AS pickup_date, sum(trip_co2_kgs) AS co2 FROM enriched_trips
  WHERE pickup_ts IS NOT NULL GROUP BY ALL
), dense AS (
  SELECT d.fleet, d.pickup_date, coalesce(x.co2, 0.0) AS day_co2 FROM days d LEFT JOIN daily x USING (fleet, pickup_date)
)
SELECT fleet, pickup_date, day_co2,
       sum(day_co2) OVER (PARTITION BY fleet ORDER BY pickup_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
         AS rolling_7day_co2
FROM dense"""
)
