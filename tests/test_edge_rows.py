"""Exact answers for hand-made trips at every rule boundary and calendar edge.

Every trip below is made up for the test.  All are yellow trips, so the
factor is 380 g per mile.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T_

from tailpipe.operators.buckets import bucket_stats, co2_order, extremes, top_rows
from tailpipe.operators.cleaning import clean, dedupe_rows, quarantine
from tailpipe.functions.trip import duration_seconds
from tailpipe.operators.enrich import enrich
from tailpipe.schema import CLEAN_STRUCT, FACTOR_STRUCT

T = dt.datetime
NAN = float("nan")
# id, pickup, dropoff, passengers, miles
EDGE = [
    (1, T(2024, 1, 7, 8), T(2024, 1, 7, 8, 30), 1, 10.0),
    (1, T(2024, 1, 7, 8), T(2024, 1, 7, 8, 30), 1, 10.0),
    (2, T(2024, 1, 7, 8), T(2024, 1, 7, 8, 30), 1, 10.0),
    (3, T(2024, 2, 1, 9), T(2024, 2, 1, 9, 30), 0, 5.0),
    (4, T(2024, 2, 29, 23, 45), T(2024, 3, 1, 0, 15), None, 5.0),
    (5, T(2024, 3, 1, 10), T(2024, 3, 1, 10, 30), 1, 0.0),
    (6, T(2024, 4, 6, 12), T(2024, 4, 6, 14), 2, 100.0),
    (7, T(2024, 4, 6, 12), T(2024, 4, 6, 14), 2, 100.01),
    (8, T(2024, 5, 1), T(2024, 5, 2), 1, 24.0),
    (9, T(2024, 5, 1), T(2024, 5, 2, 0, 0, 0, 500000), 1, 24.0),
    (10, T(2021, 1, 3, 23), T(2021, 1, 3, 23), 1, 2.0),
    (11, T(2024, 12, 30, 6), T(2024, 12, 30, 5, 30), 1, 3.0),
    (12, T(2024, 7, 4, 15), T(2024, 7, 4, 15, 30), 1, -1.0),
    (13, T(2024, 8, 1, 16), T(2024, 8, 1, 16, 30), 1, None),
    (14, None, T(2024, 9, 1, 10), 1, 4.0),
    (15, T(2024, 3, 10, 1, 30), T(2024, 3, 10, 3, 30), 1, 20.0),
    (16, T(2024, 10, 1, 11), T(2024, 10, 1, 11, 30), 1, NAN),
]
# id -> kg, mph, hour, weekday, week, month
EXPECTED = {
    1: (3.8, 20.0, 8, 0, 1, 1),
    2: (3.8, 20.0, 8, 0, 1, 1),
    4: (1.9, 10.0, 23, 4, 9, 2),
    6: (38.0, 50.0, 12, 6, 14, 4),
    8: (9.12, 1.0, 0, 3, 18, 5),
    10: (0.76, math.inf, 23, 0, 53, 1),
    11: (1.14, -6.0, 6, 1, 1, 12),
    12: (-0.38, -2.0, 15, 4, 27, 7),
    13: (None, None, 16, 4, 31, 8),
    14: (1.52, None, None, None, None, None),
    15: (7.6, 10.0, 1, 0, 10, 3),
}


@pytest.fixture(scope="module")
def raw(spark):
    cols = [f.name for f in CLEAN_STRUCT.fields]
    rows = []
    for tid, pu, do, pax, miles in EDGE:
        values = dict.fromkeys(cols)
        values.update(fleet="yellow", vendor_id=2, pickup_ts=pu, dropoff_ts=do, passenger_count=pax,
                      trip_distance=miles, pu_location_id=1, do_location_id=2, payment_type=1, fare_amount=10.0,
                      extra=0.0, mta_tax=0.5, tip_amount=0.0, tolls_amount=0.0, improvement_surcharge=0.3,
                      total_amount=10.8)
        rows.append(tuple(values[c] for c in cols) + (tid,))
    schema = T_.StructType([*CLEAN_STRUCT.fields, T_.StructField("trip_id", T_.LongType())])
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def factors(spark):
    return spark.createDataFrame(
        [("yellow_taxi", "gasoline", 25, 32, 380, 2018), ("green_taxi", "gasoline", 28, 36, 350, 2019),
         ("shuttle", "diesel", 10, 12, 500, 2015)],
        FACTOR_STRUCT,
    )


def test_counts(raw):
    assert raw.count() == 17
    assert raw.distinct().count() == 16
    assert sorted(r.trip_id for r in clean(raw).collect()) == sorted(EXPECTED)


def test_derived_columns(raw, factors):
    got = {r.trip_id: r for r in enrich(clean(raw), factors).collect()}
    assert set(got) == set(EXPECTED)
    for tid, (kg, mph, hour, dow, week, month) in EXPECTED.items():
        r = got[tid]
        assert (r.trip_co2_kgs is None) == (kg is None) and (kg is None or math.isclose(r.trip_co2_kgs, kg)), tid
        assert (r.avg_mph is None) == (mph is None) and (mph is None or math.isclose(r.avg_mph, mph)), tid
        assert (r.hour_of_day, r.day_of_week, r.week_of_year, r.month_of_year) == (hour, dow, week, month), tid


def test_session_time_zone_changes_nothing(spark, raw, factors):
    # A pickup at 02:15 on 2024-03-10 does not exist on New York clocks.
    gap = spark.createDataFrame(
        [(T(2024, 3, 10, 2, 15), T(2024, 3, 10, 2, 45))], "pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz"
    ).select(duration_seconds().alias("d"))

    def snapshot():
        rows = enrich(clean(raw), factors).collect()
        return sorted((tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in r) for r in rows),
                      key=repr), gap.first().d

    old = spark.conf.get("spark.sql.session.timeZone")
    before = snapshot()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after
    assert after[1] == 1800.0


def test_totals_top_trip_and_extremes(raw, factors):
    e = enrich(clean(raw), factors)
    assert math.isclose(e.agg(F.sum("trip_co2_kgs")).first()[0], 67.26)
    top = top_rows(e.where(F.col("trip_co2_kgs").isNotNull()), 1, co2_order()).first()
    assert top.trip_id == 6
    got = {(r.grain, r.extreme): r.bucket for r in extremes(bucket_stats(e)).collect()}
    assert got == {
        ("hour", "heaviest"): 12, ("hour", "lightest"): 15,
        ("weekday", "heaviest"): 6, ("weekday", "lightest"): 4,
        ("week", "heaviest"): 14, ("week", "lightest"): 27,
        ("month", "heaviest"): 4, ("month", "lightest"): 7,
    }


def test_quarantine_reasons(raw):
    got = {r.trip_id: (r.reason, r.n_rules) for r in quarantine(raw).collect()}
    assert got == {
        3: ("zero_passengers", 1), 5: ("zero_distance", 1), 7: ("over_100_miles", 1),
        9: ("over_1_day", 1), 16: ("over_100_miles", 1),
    }


def test_factor_multiplicity(spark, raw, factors):
    c = clean(raw)
    doubled = factors.unionByName(factors.where(F.col("vehicle_type") == "yellow_taxi"))
    assert enrich(c, doubled).count() == 2 * c.count()
    missing = factors.where(F.col("vehicle_type") != "yellow_taxi")
    out = enrich(c, missing)
    assert out.count() == c.count()
    assert out.where(F.col("trip_co2_kgs").isNotNull()).count() == 0


def test_repeats_are_compared_only_once_dealt_out(spark):
    rows = [("yellow", i, x) for i in range(50) for x in (0.0, -0.0, float("nan"), None)] * 3
    found = dedupe_rows(spark.createDataFrame(rows, "fleet string, vendor_id long, tip_amount double").repartition(7))
    assert found.count() == 150
    plan = found._jdf.queryExecution().executedPlan().toString()
    # plans are printed from the result down to the input
    assert plan.rindex("HashAggregate") < plan.index("Exchange hashpartitioning")
