"""Reports over tables in which a fleet has no trips, and over equal means."""

import pytest

from tailpipe.operators.buckets import bucket_stats, extremes, rank_buckets
from tailpipe.plans import steps


@pytest.fixture(scope="module")
def without_green(spark, data_dir, tmp_path_factory):
    """The smallest test tables with every green trip taken out."""
    out = str(tmp_path_factory.mktemp("tables"))
    for name in ("yellow_trips", "green_trips", "emission_factors"):
        table = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        (table.limit(0) if name == "green_trips" else table).write.parquet(f"{out}/{name}.parquet")
    return out


def test_equal_means_give_the_lower_bucket_in_any_order(spark):
    values = [0.1, 0.2, 0.3]
    rows = [("yellow", 5, v) for v in values] + [("yellow", 3, v) for v in reversed(values)]
    rows += [("yellow", 7, 0.2), ("yellow", 8, None)]
    for order in (rows, rows[::-1]):
        df = spark.createDataFrame(order, "fleet string, hour_of_day bigint, trip_co2_kgs double").coalesce(1)
        stats = bucket_stats(df, grains={"hour": "hour_of_day"})
        assert {r.extreme: r.bucket for r in extremes(stats).collect()} == {"heaviest": 3, "lightest": 3}
        assert [r.bucket for r in rank_buckets(stats).orderBy("position").collect()] == [3, 5, 7, 8]


def test_a_value_that_is_not_a_number_shows_in_its_bucket(spark):
    df = spark.createDataFrame([("yellow", 1, float("inf")), ("yellow", 1, 2.0), ("yellow", 2, 3.0)],
                               "fleet string, hour_of_day bigint, trip_co2_kgs double")
    got = {r.bucket: (r.n_trips, r.total_co2, r.avg_co2) for r in bucket_stats(df, grains={"hour": "hour_of_day"}).collect()}
    assert got == {1: (2, float("inf"), float("inf")), 2: (1, 3.0, 3.0)}
