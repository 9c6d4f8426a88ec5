"""Monthly totals kept right while trips and the refunds that cancel them stream in, in any order.

A refund repeats its trip's pickup time, so the totals of a month follow from the rows picked up in it.
The rows of every batch are stored by fleet and pickup month, and the totals of the months they fall into
are made again from all rows stored for these; a refund may come before its trip or years after it.  Rows
stored more than once count once, so a batch that is repeated after a stop changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailpipe.functions.rules import default_rules, keep_condition
from tailpipe.plans.refunds import settled_totals
from tailpipe.schema import DEFAULT_FLEETS, TRIP_COLUMN_NAMES, TRIP_KEY
from tailpipe.sources import stage_store
from tailpipe.sources.month_store import pickup_month
from tailpipe.streaming.jobs import _dedupe_key_values, _run, trip_stream

#: What is kept of a row; ``row`` tells apart those that differ in other columns.
KEPT = (*TRIP_KEY, "fare_amount", "total_amount", "row")
STORED = (
    "passenger_count long, trip_distance double, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, fare_amount double, "
    "total_amount double, row long, batch string, fleet string, month int"
)


def refund_adjusted_totals(
    spark: SparkSession, trip_dir: str, refund_dir: str, factors: DataFrame, table_root: str, checkpoint: str,
    fleets: Sequence[str] = DEFAULT_FLEETS, files_per_batch: int = 12,
) -> DataFrame:
    """Trips, fares and CO2 per fleet and pickup month without trips and refunds that cancel out.

    Monthly files of trips and of refunds land in two folders.  The totals are a new version of the table at
    ``table_root`` after every batch; the rows they are made from are kept in its folder ``rows``.
    """
    rows = trip_stream(spark, trip_dir, fleets, files_per_batch).unionByName(trip_stream(spark, refund_dir, fleets, files_per_batch))
    rows = _dedupe_key_values(rows.where(keep_condition(default_rules())).select("fleet", *TRIP_COLUMN_NAMES))
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in TRIP_COLUMN_NAMES])
    rows = rows.withColumns({"row": F.xxhash64(nulls, *TRIP_COLUMN_NAMES), "month": pickup_month()}).select("fleet", "month", *KEPT)
    stored = f"{table_root.rstrip('/')}/rows"

    def add(batch: DataFrame, number: int) -> None:
        session, name = batch.sparkSession, f"{number}-{uuid.uuid4().hex[:12]}"
        batch.write.partitionBy("fleet", "month").parquet(f"{stored}/batch={name}")
        held = session.read.schema(STORED).parquet(stored)
        part = F.concat_ws("/", "fleet", "month")
        # one for each fleet and month
        touched = [row[0] for row in held.where(F.col("batch") == name).select(part).distinct().collect()]
        totals = settled_totals(held.where(part.isin(touched)).select("fleet", *KEPT).distinct(), factors).withColumn("month", _month())
        if stage_store.is_committed(session, table_root):
            totals = totals.unionByName(stage_store.read_current(session, table_root).where(~part.isin(touched)))
        stage_store.write_version(totals.coalesce(1), table_root)

    _run(rows.writeStream.foreachBatch(add), checkpoint)
    return stage_store.read_current(spark, table_root).drop("month")


def _month() -> F.Column:
    """The pickup month of a row of totals, as trips are stored by it."""
    return F.coalesce(F.col("pickup_year") * 100 + F.col("month_of_year"), F.lit(0)).cast("int")
