"""Jobs without reference SQL, checked against brute force in Python."""

import math
from collections import defaultdict

import numpy as np

from tailpipe.plans import emissions, timeseries
from tailpipe.plans.common import enriched_trip_rows


def test_top_emitting_trip_is_the_maximum_with_earliest_pickup(spark, sf01):
    rows = enriched_trip_rows(spark, sf01).select("fleet", "trip_co2_kgs", "pickup_ts").collect()
    best = {}
    for r in rows:
        if r.trip_co2_kgs is None:
            continue
        key = (-r.trip_co2_kgs, r.pickup_ts is None, r.pickup_ts)
        if r.fleet not in best or key < best[r.fleet]:
            best[r.fleet] = key
    got = {r.fleet: (-r.trip_co2_kgs, r.pickup_ts is None, r.pickup_ts)
           for r in emissions.top_emitting_trip(spark, sf01).collect()}
    assert got == best


def test_forecast_follows_its_method(spark, sf01):
    got = {(r.fleet, r.month_of_year): r for r in timeseries.monthly_co2_forecast(spark, sf01).collect()}
    monthly = defaultdict(float)
    for r in enriched_trip_rows(spark, sf01).select("fleet", "pickup_ts", "trip_co2_kgs").collect():
        if r.pickup_ts is not None and 2015 <= r.pickup_ts.year <= 2024 and r.trip_co2_kgs is not None:
            monthly[(r.fleet, r.pickup_ts.year, r.pickup_ts.month)] += r.trip_co2_kgs
    for fleet in ("yellow", "green"):
        years = {y: sum(monthly[(fleet, y, m)] for m in range(1, 13)) for y in range(2015, 2025)}
        shares = [np.mean([monthly[(fleet, y, m)] / years[y] for y in years if years[y] > 0]) for m in range(1, 13)]
        index = np.array(shares) / sum(shares)
        slope, intercept = np.polyfit(np.array(list(years), dtype=float), np.array(list(years.values())), 1)
        level = max(intercept + slope * 2025.0, 0.0)
        for m in range(1, 13):
            r = got[(fleet, m)]
            assert r.forecast_year == 2025
            assert math.isclose(r.seasonal_index, index[m - 1], rel_tol=1e-9)
            assert math.isclose(r.forecast_co2, level * index[m - 1], rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(sum(got[(fleet, m)].seasonal_index for m in range(1, 13)), 1.0, rel_tol=1e-12)
