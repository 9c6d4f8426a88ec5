"""Monthly-file loading: schema drift, missing months, commits and reruns.

Every trip row here is made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tailpipe.sources import fs
from tailpipe.sources.monthly_files import scan_months


def _write_file(spark, folder, name, rows, schema):
    tmp = f"{folder}/_w_{name}"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(tmp)
    part = [n for n in fs.list_names(spark, tmp) if n.endswith(".parquet")][0]
    fs.rename(spark, f"{tmp}/{part}", f"{folder}/{name}")


YELLOW = ("vendor_id bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
          "passenger_count bigint, trip_distance double, fare_amount double")
GREEN = ("lpep_dropoff_datetime timestamp_ntz, vendor_id bigint, lpep_pickup_datetime timestamp_ntz, "
         "passenger_count double, trip_distance double, fare_amount double, trip_type bigint")


def _trip(month, day, miles, pax=1):
    pu = dt.datetime(2024, month, day, 8)
    return pu, pu + dt.timedelta(minutes=20), pax, miles


@pytest.fixture()
def landing(spark, scratch):
    folder = f"{scratch}/landing"
    fs.mkdirs(spark, folder)
    for m in (1, 2, 3):
        ys = [(2, *_trip(m, 5, 1.5), 9.0), (1, *_trip(m, 6, 2.5), 12.0)]
        _write_file(spark, folder, f"yellow_tripdata_2024-{m:02d}.parquet",
                    [(v, pu, do, p, d, f) for v, pu, do, p, d, f in ys], YELLOW)
        gs = [(do, 2, pu, float(p) + 0.5, d, 7.0, 1) for pu, do, p, d in [_trip(m, 7, 3.0)]]
        _write_file(spark, folder, f"green_tripdata_2024-{m:02d}.parquet", gs, GREEN)
    # A late pickup delivered in the next month's file.
    _write_file(spark, folder, "yellow_tripdata_2024-04.parquet",
                [(2, *_trip(3, 31, 4.0), 15.0)], YELLOW)
    _write_file(spark, folder, "green_tripdata_2024-04.parquet", [], GREEN)
    return folder


def test_scan_month_range_reads_only_the_range(spark, landing):
    df = scan_months(spark, landing, "yellow", "2024-02", "2024-03")
    assert df.count() == 4
    assert df.columns[-3:] == ["fleet", "source_year", "source_month"]
    assert {r.source_month for r in df.collect()} == {2, 3}


def test_fractional_counts_round_and_nan_becomes_null(spark):
    from tailpipe.operators.normalize import conform

    # Made-up green rows: half counts, a negative half, NaN and an absurd value.
    df = spark.createDataFrame([(1.5,), (-2.5,), (float("nan"),), (1e30,), (None,)], "passenger_count double")
    got = [r.passenger_count for r in conform(df, "green").collect()]
    assert got == [2, -3, None, None, None]


def test_work_folders_come_from_the_session_checkpoint_dir(spark):
    from tailpipe.sources.workdir import run_dir, shared_dir

    base = shared_dir(spark)
    assert base == spark.sparkContext.getCheckpointDir()
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(base) and b.startswith(base)


def test_top_stored_trip_orders_only_the_heaviest(spark):
    from tailpipe.plans.emissions import top_stored_trip, top_trip
    from tailpipe.schema import ENRICHED_STRUCT

    nan, at = float("nan"), _trip(1, 5, 1.0)[0]
    # made-up trips: ties, a value that is not a number, and a fleet without CO2
    rows = [("yellow", 1, None, 2.0), ("yellow", 2, at, 2.0), ("yellow", 3, at, 1.0), ("green", 4, at, nan), ("green", 5, at, 9.0), ("red", 6, at, None)]
    made = spark.createDataFrame(rows, "fleet string, vendor_id long, pickup_ts timestamp_ntz, trip_co2_kgs double")
    trips = made.select(*[F.col(f.name) if f.name in made.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in ENRICHED_STRUCT.fields])
    assert sorted(r.vendor_id for r in top_stored_trip(trips).collect()) == sorted(r.vendor_id for r in top_trip(trips).collect()) == [2, 4]
