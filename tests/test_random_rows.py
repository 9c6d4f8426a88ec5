"""Cleaning laws on generated rows full of odd values.

Every row here is generated for the test: nulls, NaN, negative zero, zero,
boundary distances and durations, and repeated rows.
"""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tailpipe.operators.cleaning import clean, dedupe_rows, quarantine
from tailpipe.schema import NORMALIZED_STRUCT

BASE = dt.datetime(2024, 3, 9, 23, 0)
distances = st.sampled_from([None, 0.0, -0.0, 100.0, 100.01, float("nan"), -3.5, 2.25, 17.0])
passengers = st.sampled_from([None, 0, 1, 2, 9])
seconds = st.sampled_from([None, 0.0, -300.0, 86400.0, 86400.5, 1200.25])
fares = st.sampled_from([0.0, -0.0, 12.5, float("nan")])
row = st.tuples(st.sampled_from(["yellow", "green"]), distances, passengers, seconds, fares,
                st.sampled_from(["f_2024-03.parquet", "f_2024-04.parquet"]))


def _make(spark, rows):
    cols = [f.name for f in NORMALIZED_STRUCT.fields]
    out = []
    for fleet, d, p, secs, fare, src in rows:
        values = dict.fromkeys(cols)
        values.update(fleet=fleet, pickup_ts=BASE, dropoff_ts=None if secs is None else BASE + dt.timedelta(seconds=secs),
                      trip_distance=d, passenger_count=p, fare_amount=fare, source_file=src)
        out.append(tuple(values[c] for c in cols))
    return spark.createDataFrame(out, NORMALIZED_STRUCT)


def _key(r):
    return tuple("nan" if isinstance(x, float) and math.isnan(x) else (0.0 if x == 0 and isinstance(x, float) else x)
                 for x in r)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25))
def test_clean_and_quarantine_split_the_distinct_rows(spark, rows):
    raw = _make(spark, rows + rows[:3])
    c = sorted(map(_key, clean(raw).collect()), key=repr)
    q = sorted(map(_key, quarantine(raw).drop("reason", "n_rules").collect()), key=repr)
    d = sorted(map(_key, dedupe_rows(raw).collect()), key=repr)
    assert sorted(c + q, key=repr) == d
    assert sorted(map(_key, clean(clean(raw)).collect()), key=repr) == c
    expected_clean = set()
    for fleet, dist, pax, secs, fare, _ in rows:
        rejected = (pax == 0) or (dist is not None and (dist == 0 or math.isnan(dist) or dist > 100)) or (
            secs is not None and secs > 86400)
        if not rejected:
            expected_clean.add(_key((fleet, dist, pax, secs, fare)))
    got = {_key((r.fleet, r.trip_distance, r.passenger_count,
                 None if r.dropoff_ts is None else (r.dropoff_ts - r.pickup_ts).total_seconds(), r.fare_amount))
           for r in clean(raw).collect()}
    assert got == expected_clean
    assert len(c) == len(got)
