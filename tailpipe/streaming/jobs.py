"""Structured Streaming jobs over a folder where monthly trip files land.

Each fleet's files are read by a file stream source (its own schema, picked by
file-name glob), normalised to the common trip layout and, where the job
needs it, united into one stream.  Every query keeps its progress in a
checkpoint folder and runs with ``availableNow``: it processes everything
that has landed, in bounded micro-batches, and stops; running it again later
picks up only what landed since.

State grows only where the job's meaning requires it: streaming cleaning
remembers every distinct row it has emitted (a later copy must never be
emitted again), and the running aggregates keep one row per group.  On a
cluster, a RocksDB state store keeps that state on local disk instead of the
executor heap.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tailpipe.functions.rules import default_rules, keep_condition
from tailpipe.functions.trip import event_time, pickup_year
from tailpipe.operators.cleaning import rule_violation_counts
from tailpipe.operators.enrich import enrich
from tailpipe.operators.normalize import SchemaMismatchError, conform, union_fleets
from tailpipe.plans.cleaning import with_every_rule
from tailpipe.schema import DEFAULT_FLEETS, SOURCE_FILE, TRIP_COLUMN_NAMES, trip_struct
from tailpipe.sources import fs, raw_store, stage_store
from tailpipe.sources.monthly_files import FILE_NAME_SQL, group_by_schema

log = logging.getLogger(__name__)


def fleet_file_schema(spark: SparkSession, landing_dir: str, fleet: str) -> T.StructType:
    """Union of the columns of every file of ``fleet`` landed so far.

    Monthly files gain columns over the years, so the stream reads the union
    (a file without a column reads it as null).  Files are grouped by their
    footers, so only one schema per distinct layout is resolved.  Names are
    compared ignoring case; the same column with two types is an error, as a
    stream reads every file with one schema.  A fleet of which nothing has landed yet
    has the common trip columns.
    """
    names = sorted(n for n in fs.list_names(spark, landing_dir) if n.startswith(f"{fleet}_tripdata_"))
    if not names:
        return trip_struct(with_fleet=False)
    paths = [f"{landing_dir.rstrip('/')}/{n}" for n in names]
    fields: dict[str, T.StructField] = {}
    for group, _ in group_by_schema(spark, paths):
        for f in spark.read.parquet(group[0]).schema.fields:
            seen = fields.get(f.name.lower())
            if seen is None:
                fields[f.name.lower()] = f
            elif seen.dataType != f.dataType:
                raise SchemaMismatchError(
                    f"{fleet} files disagree on {f.name}: {seen.dataType.simpleString()} and "
                    f"{f.dataType.simpleString()}; load them with the batch loader, which conforms each file"
                )
    return T.StructType(list(fields.values()))


def fleet_stream(
    spark: SparkSession, landing_dir: str, fleet: str, schema: T.StructType | None = None, files_per_batch: int = 12
) -> DataFrame:
    """One fleet's landed files as a stream in the common layout, with the
    delivering file's name as ``source_file``."""
    schema = schema or fleet_file_schema(spark, landing_dir, fleet)
    raw = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("pathGlobFilter", f"{fleet}_tripdata_*.parquet")
        .parquet(landing_dir)
        .withColumn(SOURCE_FILE, F.col("_metadata.file_name"))
    )
    return conform(raw, fleet, passthrough=(SOURCE_FILE,))


def trip_stream(spark: SparkSession, landing_dir: str, fleets: Sequence[str] = DEFAULT_FLEETS,
                files_per_batch: int = 12) -> DataFrame:
    """All fleets' landed rows as one stream in the common layout."""
    streams = [fleet_stream(spark, landing_dir, f, files_per_batch=files_per_batch) for f in fleets]
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def _dedupe_key_values(df: DataFrame) -> DataFrame:
    """Make equal doubles bitwise equal (-0.0 as 0.0, one NaN), as a batch
    distinct treats them, so streaming state compares rows the same way."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DoubleType):
            c = F.when(F.isnan(c), F.lit(float("nan"))).otherwise(c + F.lit(0.0)).alias(f.name)
        cols.append(c)
    return df.select(*cols)


def streaming_clean(trips: DataFrame) -> DataFrame:
    """Distinct plausible rows of a trip stream: each distinct row (all columns
    but provenance) is emitted the first time it arrives, never again."""
    kept = trips.where(keep_condition(default_rules())).select("fleet", *TRIP_COLUMN_NAMES)
    return _dedupe_key_values(kept).dropDuplicates()


def _run(query_builder, checkpoint: str):
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def load_new_months(
    spark: SparkSession, landing_dir: str, raw_root: str, checkpoint_root: str,
    fleets: Sequence[str] = DEFAULT_FLEETS, files_per_batch: int = 12,
) -> DataFrame:
    """Append every newly landed month file to the raw table exactly once.

    Only the names of the files are streamed; their rows are read as a batch load
    reads them, so files may differ in columns, order and numeric types.  The
    checkpoint records which files were processed.  Each micro-batch commits its
    fleet-months through the raw table's markers; a batch replayed after a stop
    commits the same months again with the same rows, so no file is doubled or
    skipped.  Returns the raw table read back.
    """
    def commit_batch(batch: DataFrame, epoch_id: int) -> None:
        paths = [r.path for r in batch.collect()]  # at most files_per_batch names
        if paths:
            rows = raw_store.conform_month_files(batch.sparkSession, paths)
            months = [raw_store.file_month(p) for p in paths]
            raw_store.write_partitions(batch.sparkSession, rows, raw_root, months, replace=True)

    for fleet in fleets:
        names = (
            spark.readStream.format("binaryFile")
            .schema("path string, modificationTime timestamp, length bigint, content binary")
            .option("maxFilesPerTrigger", files_per_batch)
            .option("pathGlobFilter", f"{fleet}_tripdata_*.parquet")
            .load(landing_dir)
            .select("path")  # the files' contents are not read
        )
        _run(names.writeStream.foreachBatch(commit_batch), f"{checkpoint_root.rstrip('/')}/{fleet}")
    return raw_store.read_raw(spark, raw_root)


def clean_stream_to(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str, fleets: Sequence[str] = DEFAULT_FLEETS,
    files_per_batch: int = 12,
) -> DataFrame:
    """Stream clean trips into a Parquet folder (append only, exactly once
    through the file sink's log) and return the folder read back."""
    clean = streaming_clean(trip_stream(spark, landing_dir, fleets, files_per_batch))
    _run(clean.writeStream.format("parquet").option("path", out_dir).outputMode("append"), checkpoint)
    return spark.read.parquet(out_dir)


def _complete_to_versions(agg: DataFrame, table_root: str, checkpoint: str) -> DataFrame:
    """Run a complete-mode aggregate, writing each epoch's full result as the
    next version of ``table_root``; return the latest version."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        stage_store.write_version(batch, table_root)

    _run(agg.writeStream.outputMode("complete").foreachBatch(write), checkpoint)
    return stage_store.read_current(agg.sparkSession, table_root)


def monthly_co2_totals(
    spark: SparkSession, landing_dir: str, factors: DataFrame, table_root: str, checkpoint: str,
    fleets: Sequence[str] = DEFAULT_FLEETS, files_per_batch: int = 12,
) -> DataFrame:
    """Running CO2 totals and means per fleet, pickup year and month over
    streamed trips, cleaned (repeats across batches included) and enriched."""
    enriched = enrich(streaming_clean(trip_stream(spark, landing_dir, fleets, files_per_batch)), factors, fleets)
    agg = enriched.groupBy("fleet", pickup_year().alias("pickup_year"), "month_of_year").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_trips"),
        F.sum("trip_co2_kgs").alias("total_co2"),
        F.avg("trip_co2_kgs").alias("avg_co2"),
    )
    return _complete_to_versions(agg, table_root, checkpoint)


def hourly_co2_windows(
    spark: SparkSession, landing_dir: str, factors: DataFrame, table_root: str, checkpoint: str,
    fleets: Sequence[str] = DEFAULT_FLEETS, files_per_batch: int = 12,
) -> DataFrame:
    """CO2 per fleet in one-hour pickup windows over streamed clean trips; no
    row is dropped as late and null pickups belong to no window."""
    enriched = enrich(streaming_clean(trip_stream(spark, landing_dir, fleets, files_per_batch)), factors, fleets)
    agg = (
        enriched.where(F.col("pickup_ts").isNotNull())
        .groupBy("fleet", F.window("pickup_ts", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_trips"), F.sum("trip_co2_kgs").alias("total_co2"))
        .select("fleet", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "n_trips", "total_co2")
    )
    return _complete_to_versions(agg, table_root, checkpoint)


def rule_violations(
    spark: SparkSession, landing_dir: str, table_root: str, checkpoint: str,
    fleets: Sequence[str] = DEFAULT_FLEETS, files_per_batch: int = 12,
) -> DataFrame:
    """Running counts of raw rows breaking each plausibility rule, for every fleet and rule."""
    counts = rule_violation_counts(trip_stream(spark, landing_dir, fleets, files_per_batch))
    return with_every_rule(_complete_to_versions(counts, table_root, checkpoint), fleets)


def daily_co2_with_watermark(
    spark: SparkSession, landing_dir: str, factors: DataFrame, out_dir: str, checkpoint: str,
    lateness: str = "2 days", fleets: Sequence[str] = DEFAULT_FLEETS, files_per_batch: int = 12,
    set_aside_dir: str | None = None,
) -> DataFrame:
    """Daily CO2 per fleet, each day emitted once the watermark (latest pickup
    seen minus ``lateness``) has passed its end; rows arriving later than that
    are dropped.  Copies of a row arriving within the allowance count once.

    A single clock fault (a pickup decades ahead) would carry the watermark
    past every real day and drop all later rows, so only rows picked up within
    their delivering file's month, widened by ``lateness`` on both sides, take
    part.  The other plausible rows go to ``set_aside_dir``, if given, each with its
    ``reason``: no_pickup or outside_file_month.  How many rows came too late is logged.

    Each fleet has a stream and watermark of its own: files of one fleet that land
    ahead of the other's do not make the other's late.

    Output (append only): fleet, pickup_date, n_trips, total_co2.
    """
    for fleet in fleets:
        daily = _daily_co2(fleet_stream(spark, landing_dir, fleet, files_per_batch=files_per_batch), factors, fleet, lateness)
        sink = daily.writeStream.format("parquet").option("path", f"{out_dir}/{fleet}").outputMode("append")
        query = _run(sink, f"{checkpoint}/{fleet}")
        late = sum(int(state["numRowsDroppedByWatermark"]) for progress in query.recentProgress for state in progress["stateOperators"])
        log.info("%s: %d rows came after their day was closed", fleet, late)
        if set_aside_dir:
            kept = fleet_stream(spark, landing_dir, fleet, files_per_batch=files_per_batch).where(keep_condition(default_rules()))
            reason = F.when(F.col("pickup_ts").isNull(), "no_pickup").when(~_in_file_month(lateness), "outside_file_month")
            apart = kept.withColumn("reason", reason).where("reason IS NOT NULL")
            _run(apart.writeStream.format("parquet").option("path", f"{set_aside_dir}/{fleet}").outputMode("append"), f"{checkpoint}/{fleet}_set_aside")
    return union_fleets(spark.read.schema(daily.schema).parquet(f"{out_dir}/{fleet}") for fleet in fleets)


def _in_file_month(lateness: str) -> Column:
    """Whether a row was picked up in its file's month, widened by ``lateness`` on both sides."""
    name = F.col(SOURCE_FILE)
    year = F.regexp_extract(name, FILE_NAME_SQL, 2).cast("int")
    month = F.regexp_extract(name, FILE_NAME_SQL, 3).cast("int")
    month_start = F.make_timestamp_ntz(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    next_month = F.make_timestamp_ntz(year + F.floor(month / 12).cast("int"), month % 12 + 1, F.lit(1), F.lit(0),
                                      F.lit(0), F.lit(0))
    allowance = F.expr(f"INTERVAL {lateness}")
    return (F.col("pickup_ts") >= month_start - allowance) & (F.col("pickup_ts") < next_month + allowance)


def _daily_co2(trips: DataFrame, factors: DataFrame, fleet: str, lateness: str) -> DataFrame:
    """Days of one fleet's trip stream, each complete once the watermark has passed it."""
    kept = trips.where(keep_condition(default_rules()) & F.col("pickup_ts").isNotNull() & _in_file_month(lateness)).select(
        "fleet", *TRIP_COLUMN_NAMES
    )
    timed = _dedupe_key_values(kept).withColumn("event_ts", event_time("pickup_ts")).withWatermark(
        "event_ts", lateness
    )
    deduped = timed.dropDuplicatesWithinWatermark(["fleet", *TRIP_COLUMN_NAMES])
    enriched = enrich(deduped, factors, [fleet], keep_factor=False)
    return (
        enriched.groupBy("fleet", F.window("event_ts", "1 day").alias("w"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_trips"), F.sum("trip_co2_kgs").alias("total_co2"))
        .select(
            "fleet",
            F.date_from_unix_date((F.unix_seconds(F.col("w.start")) / 86400).cast("int")).alias("pickup_date"),
            "n_trips", "total_co2",
        )
    )
