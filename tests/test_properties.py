"""Laws of the operators, checked against brute force on the test tables and
on small made-up inputs with odd values."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tailpipe.operators.cleaning import clean, dedupe_rows, quarantine
from tailpipe.operators.quantiles import exact_quantiles
from tailpipe.plans import cleaning, emissions
from tailpipe.plans.common import clean_trip_rows, enriched_trip_rows, raw_trips


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_cleaning_is_idempotent_and_partitions_distinct_rows(spark, sf01):
    raw = raw_trips(spark, sf01)
    c = clean(raw)
    assert _rows(clean(c)) == _rows(c)
    distinct = dedupe_rows(raw)
    q = quarantine(raw).drop("reason", "n_rules")
    assert c.count() + q.count() == distinct.count()
    assert c.intersect(q).count() == 0


def test_reconciliation_and_totals_add_up(spark, sf01):
    audit = {r.fleet: r for r in cleaning.clean_audit(spark, sf01).collect()}
    for r in audit.values():
        assert r.rows_before == r.rows_after + r.rows_removed
    dups = cleaning.duplicate_trip_keys(spark, sf01).groupBy("fleet").agg(F.sum(F.col("n_rows") - 1)).collect()
    assert {r[0]: r[1] for r in dups} == {f: r.key_duplicates for f, r in audit.items() if r.key_duplicates}
    by_month = emissions.total_co2_by_month(spark, sf01).groupBy("fleet").agg(F.sum("total_co2")).collect()
    total = enriched_trip_rows(spark, sf01).groupBy("fleet").agg(F.sum("trip_co2_kgs")).collect()
    assert {r[0]: round(r[1], 4) for r in by_month} == {r[0]: round(r[1], 4) for r in total}


def test_partitioning_changes_nothing(spark, sf01):
    c = clean_trip_rows(spark, sf01)
    assert _rows(c) == _rows(clean(raw_trips(spark, sf01).repartition(3)))


def _numpy_quantile(values, q):
    v = np.sort(np.array(values, dtype=float))
    pos = (len(v) - 1) * q
    lo, hi = math.floor(pos), math.ceil(pos)
    frac = pos - lo
    return v[lo] if frac == 0 or v[lo] == v[hi] else v[lo] + (v[hi] - v[lo]) * frac


@pytest.fixture(params=[1, 4, 64])
def ranges(spark, request):
    """The number of ranges that a sort deals its rows over."""
    changed = {"spark.sql.shuffle.partitions": request.param, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    yield request.param
    for name, value in before.items():
        spark.conf.set(name, value)


def test_exact_quantiles_match_brute_force(spark, ranges):
    rng = random.Random(ranges)
    rows = []
    for g, n in ((None, 5), ("a", 1), ("b", 2), ("c", 997), ("d", 3000)):
        for _ in range(n):
            # Heavy repeats, negatives and a hot value, as trip distances have.
            x = rng.choice([rng.uniform(-5, 300), round(rng.uniform(0, 20), 2), 17.0, 17.0, 0.0])
            rows.append((g, x))
    rows += [("d", None), ("e", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    qs = [0.0, 0.25, 0.5, 0.9, 0.99, 1.0]
    got = {r.g: r for r in exact_quantiles(df, ["g"], "x", qs).collect()}
    assert set(got) == {None, "a", "b", "c", "d"}
    for g in got:
        values = [x for gg, x in rows if gg == g and x is not None]
        assert got[g].n_values == len(values)
        for i, q in enumerate(qs):
            assert math.isclose(got[g][f"q{q}"], _numpy_quantile(values, q), rel_tol=1e-12, abs_tol=1e-12)


def test_exact_median_puts_nan_last(spark, ranges):
    df = spark.createDataFrame([("a", 1.0), ("a", float("nan")), ("a", 3.0), ("a", float("nan"))], "g string, x double")
    r = exact_quantiles(df, ["g"], "x", [0.0, 0.5, 1.0]).first()
    assert r["q0.0"] == 1.0 and math.isnan(r["q0.5"]) and math.isnan(r["q1.0"])
