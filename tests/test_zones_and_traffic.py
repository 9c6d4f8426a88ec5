"""Zone and traffic jobs against exhaustive search, stated errors and the laws they promise.

Every row that is not read from the stored tables is made up for the test.
"""

import datetime as dt
import itertools
import random

import duckdb
import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tailpipe.plans import summaries, traffic, zones
from tailpipe.plans.common import clean_trip_rows, enriched_trip_rows, with_trip_stages
from tailpipe.sources import zone_time_store
from tests.helpers import duck_views, same_rows


def cost_of(series, breaks, penalty):
    parts = np.split(series, breaks)
    return sum(((p - p.mean()) ** 2).sum() for p in parts) / ((series - series.mean()) ** 2).sum() + penalty * len(breaks)


def test_breaks_are_the_best_of_all():
    rng = np.random.default_rng(4)
    for _ in range(40):
        series = np.repeat(rng.integers(0, 5, 3), 3) + rng.normal(0, 0.5, 9)
        every = [list(b) for n in range(9) for b in itertools.combinations(range(1, 9), n)]
        breaks, cost = zones.best_breaks(series, 0.1)
        assert cost == pytest.approx(min(cost_of(series, b, 0.1) for b in every))
        assert cost_of(series, breaks, 0.1) == pytest.approx(cost)
    assert zones.best_breaks(np.full(5, 2.5), 0.1) == ([], None)


def test_break_months(spark):
    rows = [("yellow", 7, dt.datetime(2015 + m // 12, m % 12 + 1, 2), 1.0 if m < 30 else 9.0) for m in range(60)]
    rows += [("yellow", 8, dt.datetime(2016, 1, 1), None), ("yellow", 9, None, 3.0)]
    trips = spark.createDataFrame(rows, "fleet string, pu_location_id long, pickup_ts timestamp_ntz, trip_co2_kgs double")
    found = {r.pu_location_id: r for r in zones.level_breaks(trips, last_year=2019).collect()}
    assert found[7].break_months == [dt.date(2017, 7, 1)] and found[7].levels == [1.0, 9.0]
    assert found[7].cost == pytest.approx(0.1)
    assert found[8].break_months == [] and found[8].levels == [0.0] and found[8].cost is None
    assert set(found) == {7, 8}


PAIRS = "fleet string, pu_location_id long, do_location_id long, total_co2 double"


def test_pairs_fitted_to_totals(spark):
    pairs = spark.createDataFrame([("yellow", a, b, float(1 + a * b)) for a in range(4) for b in range(3)], PAIRS)
    totals = lambda zone, values: spark.createDataFrame([("yellow", i, v) for i, v in enumerate(values)], f"fleet string, {zone} long, wanted double")
    fit = lambda a, b: zones.fit_to_totals(pairs, totals("pu_location_id", a), totals("do_location_id", b), most_rounds=1000).toPandas()
    found = fit([10.0, 20.0, 30.0, 40.0], [50.0, 25.0, 25.0])
    assert found.groupby("pu_location_id").fitted_co2.sum().tolist() == pytest.approx([10, 20, 30, 40])
    assert found.groupby("do_location_id").fitted_co2.sum().tolist() == pytest.approx([50, 25, 25])
    # the factors of rows and columns: every 2 x 2 ratio stays as it was
    table = lambda c: found.pivot(index="pu_location_id", columns="do_location_id", values=c).to_numpy()
    odds = lambda t: t[1:, 1:] * t[0, 0] / (t[1:, :1] * t[:1, 1:])
    assert odds(table("fitted_co2")) == pytest.approx(odds(table("total_co2")))
    for wrong in ([10.0, 20.0, 30.0, 41.0], [10.0, 20.0, 70.0], [0.0, 20.0, 40.0, 40.0]):
        with pytest.raises(PythonException, match="UnreachableTotalsError"):
            fit(wrong, [50.0, 25.0, 25.0])


def test_near_repeats(spark, sf01):
    rng, rows = random.Random(1), []
    for _ in range(400):
        at = dt.datetime(2020, 2, 29, 23, 55) + dt.timedelta(seconds=rng.choice([0, 60, 61, 120.5, 300]), microseconds=rng.randrange(2))
        rows.append((rng.choice(["yellow", "green"]), rng.choice([1, 1, None]), at, at + dt.timedelta(seconds=rng.choice([300, 360, 420])),
                     rng.choice([1.0, 1.1, 1.2, 1.25, None]), 1))
    rows += [("yellow", 142, rows[0][2], rows[0][3], 1.0, 1)] * 500
    trips = spark.createDataFrame(rows, "fleet string, pu_location_id long, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, trip_distance double, vendor_id long")
    con = duckdb.connect()
    duck_views(con, sf01)
    con.register("made", trips.toPandas())
    expected = con.execute("WITH trips AS (SELECT * REPLACE (pu_location_id::BIGINT AS pu_location_id, if(isnan(trip_distance), NULL, trip_distance) AS trip_distance) FROM made)," + traffic.NEAR_REPEATS_SQL)
    ok, detail = same_rows(traffic.near_repeats(trips).collect(), expected.fetchall())
    assert ok, detail
    stored = con.execute(with_trip_stages(", trips AS MATERIALIZED (FROM clean_trips)," + traffic.NEAR_REPEATS_SQL).replace(")\n, trips", "),\ntrips"))
    ok, detail = same_rows(traffic.near_repeats(clean_trip_rows(spark, sf01)).collect(), stored.fetchall())
    assert ok, detail


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_trailing_years_keep_their_stated_errors(spark, data_dir, name):
    con = duckdb.connect()
    duck_views(con, f"{data_dir}/{name}")
    months = con.execute(with_trip_stages(""", m AS MATERIALIZED (SELECT *, regexp_extract(source_file, '_(\\d{4})-', 1)::INT * 12
        + regexp_extract(source_file, '-(\\d{2})[.]', 1)::INT - 1 AS m FROM raw_trips),
        ends AS (SELECT unnest(range(2015 * 12 + 11, 2025 * 12)) AS e),
        kept AS (SELECT fleet, e, count(DISTINCT (passenger_count, trip_distance, pickup_ts, dropoff_ts)) AS n FROM m JOIN ends ON m BETWEEN e - 11 AND e
          WHERE NOT coalesce(passenger_count = 0 OR trip_distance = 0 OR trip_distance > 100 OR epoch_us(dropoff_ts) - epoch_us(pickup_ts) > 86400000000, false)
          GROUP BY ALL)
        SELECT fleet, e // 12, e % 12 + 1, count(*), any_value(n), list(trip_distance) FILTER (trip_distance IS NOT NULL)
        FROM m JOIN ends ON m BETWEEN e - 11 AND e LEFT JOIN kept USING (fleet, e) GROUP BY fleet, e""").replace(")\n, m AS", "),\nm AS")).fetchall()
    found = {tuple(r[:3]): r for r in summaries.trailing_year_profile(spark, f"{data_dir}/{name}").collect()}
    assert set(found) == {row[:3] for row in months}
    for *key, n_rows, keys, distances in months:
        row, values = found[tuple(key)], np.array(distances)
        assert row.n_rows == n_rows and abs(row.approx_keys - keys) <= 0.05 * keys
        median = row.approx_median_distance
        assert (values < median).sum() <= 0.51 * len(values) and (values <= median).sum() >= 0.49 * len(values)


def test_reads_of_one_zone_and_time_open_little(spark, sf01, scratch):
    enriched_trip_rows(spark, sf01).write.parquet(f"{scratch}/trips")
    trips = spark.read.parquet(f"{scratch}/trips")
    zone_time_store.write(trips, f"{scratch}/store")
    month = dt.datetime(2017, 3, 1), dt.datetime(2017, 4, 1)
    spans = [(142, None, None), (None, *month), (142, *month), (74, month[0], None), (None, None, month[0]), (999, None, None), (None, None, None)]
    for zone, start, end in spans:
        wanted = trips.where((F.lit(zone is None) | (F.col("pu_location_id") == (zone or 0)))
                             & (F.lit(start is None) | (F.col("pickup_ts") >= F.lit(start or month[0]).cast("timestamp_ntz")))
                             & (F.lit(end is None) | (F.col("pickup_ts") < F.lit(end or month[0]).cast("timestamp_ntz"))))
        ok, detail = same_rows(zone_time_store.read(spark, f"{scratch}/store", zone, start, end).collect(), wanted.collect())
        assert ok, (zone, start, end, detail)
    share = lambda *span: zone_time_store.opened_share(spark, f"{scratch}/store", *span)
    assert share(142) < 0.35 and share(None, *month) < 0.2 and share(142, *month) < 0.04


def test_near_repeats_deal_trips_once(spark, sf01):
    plan = traffic.near_repeats(clean_trip_rows(spark, sf01))._jdf.queryExecution().executedPlan().toString()
    # once to remove repeats, once to compare
    assert plan.count("Exchange hashpartitioning") == 2 and "Join" not in plan
