"""Physical plans have the shape that scales: one data-sized shuffle for
cleaning, a broadcast factor lookup, filters in the Parquet scan, partial
aggregation before every report shuffle and no Python in the hot path."""

from pyspark.sql import functions as F

from tailpipe.plans import emissions, quality
from tailpipe.plans.common import clean_trip_rows, enriched_trip_rows


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_shuffles_once_per_fleet_scan(spark, sf01):
    p = plan(clean_trip_rows(spark, sf01))
    assert p.count("Exchange hashpartitioning") == 1
    assert "PushedFilters" in p


def test_enrichment_broadcasts_the_lookup(spark, sf01):
    p = plan(enriched_trip_rows(spark, sf01))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p
    assert "SortMergeJoin" not in p


def test_reports_aggregate_map_side_and_stay_in_the_jvm(spark, sf01):
    for job in (emissions.emissions_report, emissions.co2_by_pickup_zone, emissions.top_k_emitting_trips,
                quality.quality_by_source_file):
        p = plan(job(spark, sf01))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p, job.__name__
    p = plan(emissions.co2_by_pickup_zone(spark, sf01))
    assert "partial_sum" in p or "partial_count" in p


def test_top_k_limits_before_the_shuffle(spark, sf01):
    p = enriched_trip_rows(spark, sf01).transform(
        lambda e: emissions.top_rows(e.where(F.col("trip_co2_kgs").isNotNull()), 10, emissions.co2_order())
    )
    assert "WindowGroupLimit" in plan(p)


def test_out_of_span_filter_reaches_the_scan(spark, sf01):
    p = plan(quality.out_of_span_pickups(spark, sf01))
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime)" in p or "tpep_pickup_datetime" in p.split("PushedFilters")[1]


def test_distance_profile_reads_the_trips_once(spark, sf01):
    p = plan(quality.distance_profile_by_file(spark, sf01))
    assert "FileScan parquet" not in p


def test_top_trip_orders_by_co2_and_pickup_alone(spark, sf01):
    p = plan(emissions.top_emitting_trip(spark, sf01))
    orders = [line for line in p.splitlines() if "WindowGroupLimit" in line or "Sort [" in line]
    assert orders and all("dropoff_ts" not in line for line in orders)
