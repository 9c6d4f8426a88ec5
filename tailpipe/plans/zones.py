"""CO2 of pickup zones over time: subtotals, spells of service, lasting changes, and totals fitted to another source's."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailpipe.functions.trip import duration_seconds, pickup_year
from tailpipe.operators.calendar import in_years
from tailpipe.plans.common import clean_trip_rows, enriched_trip_rows, with_trip_stages
from tailpipe.plans.emissions import write_enriched_stage
from tailpipe.sources import zone_time_store
from tailpipe.sources.tables import read_factors
from tailpipe.sources.workdir import run_dir

log = logging.getLogger(__name__)

DRILLDOWN = ("fleet", "pickup_year", "month_of_year", "pu_location_id")


def drilldown(enriched: DataFrame, by: Sequence[str] = DRILLDOWN) -> DataFrame:
    """Trips and CO2 for every subset of ``by``, from single groups up to the grand total.

    ``grouped_by`` names the subset, as a null may be a value or stand for all of them.  Trips are
    added up once, by all of ``by``; subtotals come from those sums.
    """
    finest = enriched.groupBy(*by).agg(F.count("*").alias("n_trips"), F.sum("trip_co2_kgs").alias("total_co2"))
    name = F.concat_ws(",", *[F.when(F.grouping(c) == 0, c) for c in by])
    cube = finest.cube(*by).agg(name.alias("grouped_by"), F.sum("n_trips").alias("n_trips"), F.sum("total_co2").alias("total_co2"))
    # the grand total of no trips is left out, as other groups without trips are
    return cube.where("n_trips > 0").select("grouped_by", *by, "n_trips", "total_co2")


def co2_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every subtotal of trips and CO2 by fleet, pickup year, month and zone."""
    return drilldown(enriched_trip_rows(spark, tables_dir).withColumn("pickup_year", pickup_year().cast("bigint")))


def service_spells(enriched: DataFrame, hours: int = 24) -> DataFrame:
    """Spells in which a zone is never longer than ``hours`` without a pickup, and the quiet time after each.

    Trips are added up by hour first: those of one hour are always in one spell, so a busy zone has no
    more rows than hours.
    """
    zone = ["fleet", "pu_location_id"]
    by_hour = enriched.where("pickup_ts IS NOT NULL").groupBy(*zone, F.date_trunc("hour", "pickup_ts").alias("hour")).agg(
        F.min("pickup_ts").alias("first"), F.max("pickup_ts").alias("last"), F.count("*").alias("n_trips"), F.sum("trip_co2_kgs").alias("co2")
    )
    in_order = Window.partitionBy(*zone).orderBy("first")
    pause = duration_seconds(F.lag("last").over(in_order), "first")
    begins = F.coalesce(pause > hours * 3600, F.lit(True)).cast("int")
    spells = by_hour.withColumn("begins", begins).withColumn("spell", F.sum("begins").over(in_order)).groupBy(*zone, "spell").agg(
        F.min("first").alias("spell_start"), F.max("last").alias("spell_end"), F.sum("n_trips").alias("n_trips"), F.sum("co2").alias("total_co2")
    )
    after = F.lead("spell_start").over(Window.partitionBy(*zone).orderBy("spell"))
    return spells.select(*zone, "spell_start", "spell_end", "n_trips", "total_co2", (duration_seconds("spell_end", after) / 3600).alias("quiet_hours"))


def zone_service_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spells of steady service of every pickup zone, and the gaps between them."""
    return service_spells(enriched_trip_rows(spark, tables_dir))


def best_breaks(series: np.ndarray, penalty: float) -> tuple[list[int], float | None]:
    """Where to cut a series so that squared deviations from the parts' means, as a share of those without a cut, plus
    ``penalty`` per cut are least; and that cost, None for a series of equal values."""
    n, values = len(series), series - series.mean()
    whole = float((values**2).sum())
    if series.max() == series.min() or whole == 0:
        return [], None
    sums, squares = (np.append(0, np.cumsum(x)) for x in (values, values**2))
    least, begun = np.full(n + 1, -penalty), np.zeros(n + 1, int)
    for end in range(1, n + 1):
        starts = np.arange(end)
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - starts)
        costs = least[:end] + penalty + np.maximum(spread, 0) / whole
        begun[end] = int(costs.argmin())
        least[end] = costs[begun[end]]
    breaks, at = [], int(begun[n])
    while at:
        breaks.append(at)
        at = int(begun[at])
    return breaks[::-1], float(least[n])


def level_breaks(enriched: DataFrame, first_year: int = 2015, last_year: int = 2024, penalty: float = 0.1) -> DataFrame:
    """Months in which a zone's monthly CO2 moved to a new level, the levels, and the cost of the cuts.

    The best cuts of all possible ones are found by dynamic programming over a zone's months, whose
    number the years fix.  Months without CO2 count as 0.
    """
    months = (last_year - first_year + 1) * 12
    month = (F.year("pickup_ts") - first_year) * 12 + F.month("pickup_ts") - 1
    totals = enriched.where(in_years("pickup_ts", first_year, last_year)).groupBy("fleet", "pu_location_id", month.alias("month"))
    totals = totals.agg(F.coalesce(F.sum("trip_co2_kgs"), F.lit(0.0)).alias("co2"))
    zones = totals.groupBy("fleet", "pu_location_id").agg(F.map_from_entries(F.collect_list(F.struct("month", "co2"))).alias("held"))
    each = F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda m: F.coalesce(F.try_element_at("held", m), F.lit(0.0)))
    dates = [dt.date(first_year + m // 12, m % 12 + 1, 1) for m in range(months)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut, levels, costs = [], [], []
            for series in map(np.array, batch.column(2).to_pylist()):
                breaks, cost = best_breaks(series, penalty)
                cut.append([dates[m] for m in breaks])
                levels.append([float(part.mean()) for part in np.split(series, breaks)])
                costs.append(cost)
            columns = [pa.array(cut, pa.list_(pa.date32())), pa.array(levels, pa.list_(pa.float64())), pa.array(costs, pa.float64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["fleet", "pu_location_id", "break_months", "levels", "cost"])

    series = zones.select("fleet", "pu_location_id", each.alias("series"))
    return series.mapInArrow(run, "fleet string, pu_location_id long, break_months array<date>, levels array<double>, cost double")


def zone_co2_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lasting changes in the monthly CO2 of every fleet's pickup zones."""
    return level_breaks(enriched_trip_rows(spark, tables_dir))


class UnreachableTotalsError(ValueError):
    """No positive factors make the zone pairs add up to the given totals."""


def fit_to_totals(pairs: DataFrame, pickups: DataFrame, dropoffs: DataFrame, tolerance: float = 1e-8, most_rounds: int = 100_000) -> DataFrame:
    """``pairs`` (fleet, pu_location_id, do_location_id, total_co2) with ``fitted_co2``, which adds up to the given totals.

    ``pickups`` and ``dropoffs`` have a ``wanted`` total for every zone.  Rows and columns are scaled in turn
    (iterative proportional fitting) until both fit.  Pairs are sums over all trips: a fleet has no more of them than pairs of
    zones, which one task holds.  Totals that are missing, not positive or cannot be met raise an error.
    """
    both = pairs.join(pickups.withColumnRenamed("wanted", "wanted_from"), ["fleet", "pu_location_id"], "full")
    both = both.join(dropoffs.withColumnRenamed("wanted", "wanted_to"), ["fleet", "do_location_id"], "full")

    def fit(fleet: pd.DataFrame) -> pd.DataFrame:
        if fleet.isna().any(axis=None) or not (fleet[["total_co2", "wanted_from", "wanted_to"]] > 0).all(axis=None):
            raise UnreachableTotalsError(f"{fleet['fleet'].iloc[0]}: pairs or totals are missing or not positive")
        rows, columns = (fleet[c].astype("category").cat.codes.to_numpy() for c in ("pu_location_id", "do_location_id"))
        wanted_from, wanted_to = (fleet.groupby(c)[w].first().to_numpy() for c, w in (("pu_location_id", "wanted_from"), ("do_location_id", "wanted_to")))
        value, off = fleet["total_co2"].to_numpy(), np.inf
        for _ in range(most_rounds):
            value = value * (wanted_to / np.bincount(columns, value))[columns]
            off = np.abs(np.bincount(rows, value) / wanted_from - 1).max()
            value = value * (wanted_from / np.bincount(rows, value))[rows]
            if off <= tolerance:
                return fleet.assign(fitted_co2=value)[["fleet", "pu_location_id", "do_location_id", "total_co2", "fitted_co2"]]
        raise UnreachableTotalsError(f"{fleet['fleet'].iloc[0]}: totals are still {off:.2g} off")

    schema = "fleet string, pu_location_id long, do_location_id long, total_co2 double, fitted_co2 double"
    return both.groupBy("fleet").applyInPandas(fit, schema)


def store_trips_by_zone_and_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched trips, stored for reads of single zones and times.

    The share of them that a read of the busiest zone in its busiest month opens is logged and stored beside them.
    """
    root = run_dir(spark, "trips_by_zone_and_time")
    zone_time_store.write(write_enriched_stage(clean_trip_rows(spark, tables_dir), read_factors(spark, tables_dir), f"{root}/enriched"), root)
    stored = zone_time_store.read(spark, root)
    month = F.date_trunc("month", "pickup_ts").cast("timestamp_ntz").alias("month")
    busiest = stored.where("pickup_ts IS NOT NULL").groupBy("pu_location_id", month).count().orderBy(F.desc("count"), "pu_location_id", "month").first()
    if busiest:
        zone, start, n_trips = busiest
        end = (start + dt.timedelta(days=32)).replace(day=1)
        share = zone_time_store.opened_share(spark, root, zone, start, end)
        log.info("%d trips of zone %d in %s: %.2f %% of the stored trips are opened", n_trips, zone, start.date(), 100 * share)
        spark.createDataFrame([(zone, start, n_trips, share)], "pu_location_id long, month timestamp_ntz, n_trips long, opened_share double").write.parquet(f"{root}/opened_share")
    return stored


# Reference SQL (DuckDB) over the trip and factor tables.
CO2_DRILLDOWN_SQL = with_trip_stages(
    """SELECT concat_ws(',', CASE WHEN grouping(fleet) = 0 THEN 'fleet' END, CASE WHEN grouping(pickup_year) = 0 THEN 'pickup_year' END,
       CASE WHEN grouping(month_of_year) = 0 THEN 'month_of_year' END, CASE WHEN grouping(pu_location_id) = 0 THEN 'pu_location_id' END) AS grouped_by,
       fleet, pickup_year, month_of_year, pu_location_id, count(*) AS n_trips, sum(trip_co2_kgs) AS total_co2
FROM (SELECT *, year(pickup_ts)::BIGINT AS pickup_year FROM enriched_trips) GROUP BY CUBE (fleet, pickup_year, month_of_year, pu_location_id)"""
)
ZONE_SERVICE_SPELLS_SQL = with_trip_stages(
    """SELECT fleet, pu_location_id, min(pickup_ts) AS spell_start, max(pickup_ts) AS spell_end, count(*) AS n_trips, sum(trip_co2_kgs) AS total_co2,
       (epoch_us(lead(min(pickup_ts)) OVER (PARTITION BY fleet, pu_location_id ORDER BY spell)) - epoch_us(max(pickup_ts))) / 3.6e9 AS quiet_hours
FROM (SELECT *, sum(begins) OVER (PARTITION BY fleet, pu_location_id ORDER BY pickup_ts) AS spell FROM (
  SELECT *, (pickup_ts - lag(pickup_ts) OVER (PARTITION BY fleet, pu_location_id ORDER BY pickup_ts) > INTERVAL 24 HOUR)::INT AS begins
  FROM enriched_trips WHERE pickup_ts IS NOT NULL))
GROUP BY fleet, pu_location_id, spell"""
).replace("sum(begins)", "sum(coalesce(begins, 0))")
