"""Streaming jobs agree with their batch counterparts and restart cleanly.

Every file here is split from the test tables.
"""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tailpipe.plans.cleaning import rule_violation_counts
from tailpipe.sources import fs
from tailpipe.sources.tables import read_factors
from tailpipe.streaming import jobs


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def months(spark, data_dir, tmp_path_factory):
    """Monthly files of 2015 split from the sf0.01 tables, in a staging folder."""
    out = str(tmp_path_factory.mktemp("months"))
    tables = f"{data_dir}/sf0.01"
    for fleet in ("yellow", "green"):
        df = spark.read.parquet(f"{tables}/{fleet}_trips.parquet").where(F.col("source_file").contains("_2015-"))
        stage = f"{out}/_stage_{fleet}"
        df.repartition("source_file").write.partitionBy("source_file").parquet(stage)
        for part in fs.list_names(spark, stage):
            if part.startswith("source_file="):
                f = [n for n in fs.list_names(spark, f"{stage}/{part}") if n.endswith(".parquet")][0]
                fs.rename(spark, f"{stage}/{part}/{f}", f"{out}/{part.split('=', 1)[1]}")
    return out


def _land(spark, months, landing, names):
    fs.mkdirs(spark, landing)
    for n in names:
        fs.rename(spark, f"{months}/{n}", f"{landing}/{n}")


def test_stream_schema_is_the_union_of_landed_files(spark, tmp_path):
    # Made-up files: the later one adds a column, as real monthly files did.
    landing = f"{tmp_path}/landing"
    for name, rows, schema in (
        ("yellow_tripdata_2018-12.parquet", [(1, 2.0)], "vendor_id bigint, trip_distance double"),
        ("yellow_tripdata_2019-01.parquet", [(2, 3.0, 2.5)],
         "vendor_id bigint, trip_distance double, congestion_surcharge double"),
    ):
        stage = f"{tmp_path}/{name}.d"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(stage)
        part = [n for n in fs.list_names(spark, stage) if n.endswith(".parquet")][0]
        fs.mkdirs(spark, landing)
        fs.rename(spark, f"{stage}/{part}", f"{landing}/{name}")
    schema = jobs.fleet_file_schema(spark, landing, "yellow")
    assert [f.name for f in schema.fields] == ["vendor_id", "trip_distance", "congestion_surcharge"]
    out = jobs.load_new_months(spark, landing, f"{tmp_path}/raw", f"{tmp_path}/ckpt", fleets=("yellow",))
    got = {r.vendor_id: r.congestion_surcharge for r in out.collect()}
    assert got == {1: None, 2: 2.5}


def _land_made_up(spark, landing, name, rows, schema):
    """A monthly file made up for the test."""
    stage = f"{landing}_{name}.d"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(stage)
    part = [n for n in fs.list_names(spark, stage) if n.endswith(".parquet")][0]
    fs.mkdirs(spark, landing)
    fs.rename(spark, f"{stage}/{part}", f"{landing}/{name}")


def test_new_months_load_whatever_lands_first_and_changes_type(spark, tmp_path):
    landing = f"{tmp_path}/landing"

    def load():
        return jobs.load_new_months(spark, landing, f"{tmp_path}/raw", f"{tmp_path}/ckpt")

    _land_made_up(spark, landing, "green_tripdata_2018-11.parquet", [(1, 2)], "vendor_id bigint, passenger_count bigint")
    assert [(r.fleet, r.passenger_count) for r in load().collect()] == [("green", 2)]
    _land_made_up(spark, landing, "green_tripdata_2018-12.parquet", [(2, 3.0, 1.5)],
                  "vendor_id bigint, passenger_count double, congestion_surcharge double")
    _land_made_up(spark, landing, "yellow_tripdata_2018-12.parquet", [(3,)], "vendor_id bigint")
    load()
    got = sorted((r.vendor_id, r.fleet, r.passenger_count, r.congestion_surcharge) for r in load().collect())
    assert got == [(1, "green", 2, None), (2, "green", 3, 1.5), (3, "yellow", None, None)]


def test_one_fleet_ahead_does_not_make_the_other_late(spark, data_dir, tmp_path):
    landing = f"{tmp_path}/landing"
    columns = "{0}_pickup_datetime timestamp_ntz, {0}_dropoff_datetime timestamp_ntz, trip_distance double"
    for month in range(1, 7):
        day = dt.datetime(2019, month, 10, 8)
        trip = [(day, day + dt.timedelta(minutes=10), 2.0)]
        _land_made_up(spark, landing, f"yellow_tripdata_2019-{month:02}.parquet", trip, columns.format("tpep"))
        if month in (1, 6):
            _land_made_up(spark, landing, f"green_tripdata_2019-{month:02}.parquet", trip, columns.format("lpep"))
    out = jobs.daily_co2_with_watermark(spark, landing, read_factors(spark, f"{data_dir}/sf0.01"), f"{tmp_path}/out",
                                        f"{tmp_path}/ckpt", files_per_batch=1)
    months = {(r.fleet, r.pickup_date.month) for r in out.collect()}
    assert months == {("green", 1), *(("yellow", m) for m in range(1, 6))}


def test_rows_set_aside_by_the_daily_stream_keep_a_reason(spark, data_dir, tmp_path):
    landing, minutes = f"{tmp_path}/landing", dt.timedelta(minutes=10)
    columns = "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, trip_distance double"
    fault = dt.datetime(2035, 1, 1)
    for day in (5, 12, 25):
        at = dt.datetime(2019, day // 5, day, 8)
        rows = [(at, at + minutes, 2.0)] + ([(fault, fault + minutes, 1.0), (None, at, 3.0), (None, at, 0.0)] if day == 5 else [])
        _land_made_up(spark, landing, f"yellow_tripdata_2019-{day // 5:02}.parquet", rows, columns)
    out = jobs.daily_co2_with_watermark(spark, landing, read_factors(spark, f"{data_dir}/sf0.01"), f"{tmp_path}/out", f"{tmp_path}/ckpt",
                                        fleets=("yellow",), files_per_batch=1, set_aside_dir=f"{tmp_path}/aside")
    apart = {(r.pickup_ts, r.trip_distance, r.reason) for r in spark.read.parquet(f"{tmp_path}/aside/yellow").collect()}
    assert apart == {(fault, 1.0, "outside_file_month"), (None, 3.0, "no_pickup")}
    # the last day is not closed yet
    assert sorted((r.pickup_date.day, r.n_trips) for r in out.collect()) == [(5, 1), (12, 1)]


def test_refunds_and_trips_in_any_order(spark, tmp_path):
    """The trips and refunds are made up for the test."""
    from tailpipe.streaming.refunds import refund_adjusted_totals

    def row(minute, fare, sign=1):
        at = None if minute is None else dt.datetime(2020, 1, 31, 23, 50) + dt.timedelta(minutes=minute)
        return {"vendor_id": 1, "tpep_pickup_datetime": at, "tpep_dropoff_datetime": at and at + dt.timedelta(minutes=5), "passenger_count": 1,
                "trip_distance": 2.0, "fare_amount": sign * fare, "total_amount": sign * (fare + 1.0)}

    def land(folder, month, rows):
        types = [("vendor_id", pa.int64()), ("tpep_pickup_datetime", pa.timestamp("us")), ("tpep_dropoff_datetime", pa.timestamp("us")),
                 ("passenger_count", pa.int64()), ("trip_distance", pa.float64()), ("fare_amount", pa.float64()), ("total_amount", pa.float64())]
        (tmp_path / folder).mkdir(exist_ok=True)
        pq.write_table(pa.Table.from_pylist(rows, pa.schema(types)), tmp_path / folder / f"yellow_tripdata_{month}.parquet")

    factors = spark.createDataFrame([("yellow_taxi", 500)], "vehicle_type string, co2_grams_per_mile long")
    run = lambda: {
        r.month_of_year: tuple(r)[3:]
        for r in refund_adjusted_totals(spark, f"{tmp_path}/trips", f"{tmp_path}/refunds", factors, f"{tmp_path}/totals", f"{tmp_path}/checkpoint", ["yellow"], 1).collect()
    }
    land("refunds", "2020-01", [row(1, 10.0, -1), row(None, 7.0, -1)])
    land("trips", "2020-01", [row(2, 20.0), row(3, 30.0), row(None, 7.0)])
    assert run() == {1: (3, 0, 40.0, 41.0, 3.0, None), None: (0, 1, None, None, None, 1.0)}
    # the refunded trip comes a month late, with one that was there before
    land("trips", "2020-02", [row(1, 10.0), row(2, 20.0), row(15, 5.0)])
    totals = {1: (2, 1, 50.0, 52.0, 2.0, 1.0), 2: (1, 0, 5.0, 6.0, 1.0, None), None: (0, 1, None, None, None, 1.0)}
    assert run() == totals
    assert run() == totals
    # rows are kept by month in storage, not in the stream's state
    assert not fs.exists(spark, f"{tmp_path}/checkpoint/state")
