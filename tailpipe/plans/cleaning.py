"""Jobs of the cleaning stage over a tables folder.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
Jobs that persist a stage write it under the session's shared folder and
return what they read back.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailpipe.functions.rules import default_rules
from tailpipe.functions.trip import month_of_year, pickup_year
from tailpipe.operators.calendar import fleet_frame, for_every_fleet
from tailpipe.operators.cleaning import (
    clean,
    dedupe_rows,
    quarantine,
    reject_implausible,
    rule_violation_counts as violation_counts,
)
from tailpipe.operators.enrich import fleet_factor_lookup, vehicle_type_of
from tailpipe.plans.common import clean_trip_rows, raw_trips, with_trip_stages
from tailpipe.schema import DEFAULT_FLEETS, TRIP_KEY
from tailpipe.sources.tables import read_factors
from tailpipe.sources.workdir import run_dir

log = logging.getLogger(__name__)


def normalize_fleet_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both fleets' raw rows in one layout: common timestamp names, a fleet
    column, bigint passengers; every row and ``source_file`` kept."""
    return raw_trips(spark, tables_dir)


def dedupe_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct trip row per fleet, across all monthly files; no
    plausibility rule applied."""
    return dedupe_rows(raw_trips(spark, tables_dir))


def reject_implausible_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that pass the four plausibility rules; repeats and
    ``source_file`` kept."""
    return reject_implausible(raw_trips(spark, tables_dir))


def reconcile(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Rows before, after and removed per fleet (repeats count as removed)."""
    before = raw.groupBy("fleet").agg(F.count(F.lit(1)).alias("rows_before"))
    after = cleaned.groupBy("fleet").agg(F.count(F.lit(1)).alias("rows_after"))
    return (
        before.join(after, "fleet", "full")
        .select(
            "fleet",
            F.coalesce("rows_before", F.lit(0)).cast("bigint").alias("rows_before"),
            F.coalesce("rows_after", F.lit(0)).cast("bigint").alias("rows_after"),
        )
        .withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))
    )


def write_clean_stage(raw: DataFrame, path: str) -> DataFrame:
    """Write the clean trips of ``raw`` to ``path``; return the table read back
    after logging rows before, after and removed per fleet."""
    clean(raw).write.mode("errorifexists").parquet(path)
    written = raw.sparkSession.read.parquet(path)
    for row in reconcile(raw, written).collect():
        log.info("cleaned %s: before %d, after %d, removed %d", row.fleet, row.rows_before, row.rows_after, row.rows_removed)
    return written


def clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct plausible trips of both fleets, written as the clean table."""
    return write_clean_stage(raw_trips(spark, tables_dir), run_dir(spark, "clean_trips"))


def quarantine_rejected_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rows a rule rejects, with the first rule and the number of
    rules that fire; written beside the clean table."""
    root = run_dir(spark, "cleaning")
    raw = raw_trips(spark, tables_dir)
    write_clean_stage(raw, f"{root}/clean_trips")
    quarantine(raw).write.mode("errorifexists").parquet(f"{root}/quarantined_trips")
    return spark.read.parquet(f"{root}/quarantined_trips")


def rule_violation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows breaking each rule, per fleet and rule (8 rows, an empty fleet's zeros included)."""
    return with_every_rule(violation_counts(raw_trips(spark, tables_dir)))


def with_every_rule(counts: DataFrame, fleets: Sequence[str] = DEFAULT_FLEETS) -> DataFrame:
    """Violation counts with a row for every fleet and rule, 0 where nothing was counted."""
    rules = F.explode(F.array(*[F.lit(r.name) for r in default_rules()])).alias("rule")
    grid = fleet_frame(counts.sparkSession, fleets).select("fleet", rules)
    return grid.join(counts, ["fleet", "rule"], "left").select(
        "fleet", "rule", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")
    )


def key_counts(cleaned: DataFrame) -> DataFrame:
    """Clean rows per trip key (nulls equal, NaN equal)."""
    return cleaned.groupBy("fleet", *TRIP_KEY).agg(F.count(F.lit(1)).alias("n_rows"))


def distinct_trip_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (passengers, distance, pickup, dropoff) of clean trips with
    how many clean rows share each."""
    return key_counts(clean_trip_rows(spark, tables_dir))


def duplicate_trip_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip keys shared by several clean rows, with how many distinct fares
    those rows carry."""
    return (
        clean_trip_rows(spark, tables_dir)
        .groupBy("fleet", *TRIP_KEY)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("fare_amount").alias("n_fares"))
        .where(F.col("n_rows") > 1)
        .select("fleet", *TRIP_KEY, "n_rows", F.col("n_fares").cast("bigint"))
    )


class CleaningAuditError(AssertionError):
    """Clean trips still break a plausibility rule."""


def audit_clean(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Per fleet: rows before/after/removed, rows still breaking each rule and
    key duplicates.

    The rule tests read only the trip key columns, so every count comes from
    one aggregation over the per-key counts: the clean rows are grouped by key
    once, then by fleet.
    """
    rules = default_rules()
    keys = key_counts(cleaned)
    per_fleet = keys.groupBy("fleet").agg(
        F.sum("n_rows").alias("rows_after"),
        *[F.sum(F.col("n_rows") * r.fires().cast("bigint")).alias(r.name) for r in rules],
        F.count(F.lit(1)).alias("n_keys"),
    )
    counts = reconcile(raw, cleaned).drop("rows_after")
    return counts.join(per_fleet, "fleet", "left").select(
        "fleet",
        "rows_before",
        F.coalesce("rows_after", F.lit(0)).cast("bigint").alias("rows_after"),
        "rows_removed",
        *[F.coalesce(r.name, F.lit(0)).cast("bigint").alias(r.name) for r in rules],
        F.coalesce(F.col("rows_after") - F.col("n_keys"), F.lit(0)).cast("bigint").alias("key_duplicates"),
    )


def clean_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of cleaning per fleet; raises :class:`CleaningAuditError` when a
    clean row still breaks a rule.  Key duplicates are information only."""
    raw = raw_trips(spark, tables_dir)
    audit = for_every_fleet(audit_clean(raw, clean(raw)), DEFAULT_FLEETS)
    rows = audit.collect()
    rule_names = [r.name for r in default_rules()]
    broken = [(r.fleet, n, r[n]) for r in rows for n in rule_names if r[n]]
    if broken:
        raise CleaningAuditError(f"clean trips still break rules: {broken}")
    return spark.createDataFrame(rows, audit.schema)


def stage_row_counts(spark: SparkSession, tables_dir: str, fleets: Sequence[str] = DEFAULT_FLEETS) -> DataFrame:
    """Rows per fleet in the raw, clean and enriched stages, plus the lookup's rows.

    Enrichment repeats each clean trip once per matching factor row (at least
    once), so the enriched count is the clean count times that multiplicity,
    with no second pass over the trips.
    """
    raw = raw_trips(spark, tables_dir, fleets)
    factors = read_factors(spark, tables_dir)
    grid = fleet_frame(spark, fleets)
    raw_n = raw.groupBy("fleet").agg(F.count(F.lit(1)).alias("raw"))
    clean_n = clean(raw).groupBy("fleet").agg(F.count(F.lit(1)).alias("clean"))
    matches = fleet_factor_lookup(factors, fleets).select(
        F.col("_lookup_type"), F.size("_factors").alias("matches")
    )
    per_fleet = (
        grid.join(raw_n, "fleet", "left")
        .join(clean_n, "fleet", "left")
        .join(matches, vehicle_type_of("fleet") == F.col("_lookup_type"), "left")
        .select(
            "fleet",
            F.coalesce("raw", F.lit(0)).alias("raw"),
            F.coalesce("clean", F.lit(0)).alias("clean"),
            (F.coalesce("clean", F.lit(0)) * F.greatest(F.coalesce("matches", F.lit(0)), F.lit(1))).alias("enriched"),
        )
    )
    stages = per_fleet.select(
        "fleet",
        F.inline(F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).cast("bigint").alias("n_rows"))
                           for s in ("raw", "clean", "enriched")])),
    ).select("stage", "fleet", "n_rows")
    lookup = factors.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(
        F.lit("factors").alias("stage"), F.lit(None).cast("string").alias("fleet"), "n_rows"
    )
    return stages.unionByName(lookup)


def trip_counts_by_year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and clean rows per fleet and pickup year-month (null pickups as one
    null row), to show where cleaning removes rows."""
    raw = raw_trips(spark, tables_dir)
    keys = ["fleet", pickup_year().alias("pickup_year"), month_of_year().alias("month_of_year")]
    raw_n = raw.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_raw"))
    clean_n = clean(raw).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_clean")).withColumnsRenamed(
        {"fleet": "c_fleet", "pickup_year": "c_year", "month_of_year": "c_month"}
    )
    cond = (
        (F.col("fleet") == F.col("c_fleet"))
        & F.col("pickup_year").eqNullSafe(F.col("c_year"))
        & F.col("month_of_year").eqNullSafe(F.col("c_month"))
    )
    return raw_n.join(clean_n, cond, "left").select(
        "fleet", "pickup_year", "month_of_year",
        F.col("n_raw").cast("bigint"), F.coalesce("n_clean", F.lit(0)).cast("bigint").alias("n_clean"),
    )


# Reference SQL for the jobs above, over views yellow_trips, green_trips and
# emission_factors.
NORMALIZE_FLEET_COLUMNS_SQL = with_trip_stages("SELECT * FROM raw_trips")
DEDUPE_TRIP_ROWS_SQL = with_trip_stages("SELECT DISTINCT * EXCLUDE (source_file) FROM raw_trips")
REJECT_IMPLAUSIBLE_TRIPS_SQL = with_trip_stages(
    """SELECT * FROM raw_trips
WHERE NOT coalesce(passenger_count = 0, false) AND NOT coalesce(trip_distance = 0, false)
  AND NOT coalesce(trip_distance > 100, false)
  AND NOT coalesce((epoch_us(dropoff_ts) - epoch_us(pickup_ts)) / 1e6 > 86400, false)"""
)
CLEAN_TRIPS_SQL = with_trip_stages("SELECT * FROM clean_trips")
QUARANTINE_REJECTED_TRIPS_SQL = with_trip_stages(
    """, flags AS (
  SELECT DISTINCT * EXCLUDE (source_file) FROM raw_trips
), tested AS (
  SELECT *, coalesce(passenger_count = 0, false) AS r1, coalesce(trip_distance = 0, false) AS r2,
         coalesce(trip_distance > 100, false) AS r3,
         coalesce((epoch_us(dropoff_ts) - epoch_us(pickup_ts)) / 1e6 > 86400, false) AS r4
  FROM flags
)
SELECT * EXCLUDE (r1, r2, r3, r4),
       CASE WHEN r1 THEN 'zero_passengers' WHEN r2 THEN 'zero_distance'
            WHEN r3 THEN 'over_100_miles' ELSE 'over_1_day' END AS reason,
       CAST(r1::INT + r2::INT + r3::INT + r4::INT AS BIGINT) AS n_rules
FROM tested WHERE r1 OR r2 OR r3 OR r4"""
)
RULE_VIOLATION_COUNTS_SQL = with_trip_stages(
    """SELECT fleet, rule, CAST(sum(hit) AS BIGINT) AS violations FROM (
  SELECT fleet, 'zero_passengers' AS rule, coalesce(passenger_count = 0, false)::INT AS hit FROM raw_trips
  UNION ALL SELECT fleet, 'zero_distance', coalesce(trip_distance = 0, false)::INT FROM raw_trips
  UNION ALL SELECT fleet, 'over_100_miles', coalesce(trip_distance > 100, false)::INT FROM raw_trips
  UNION ALL SELECT fleet, 'over_1_day',
         coalesce((epoch_us(dropoff_ts) - epoch_us(pickup_ts)) / 1e6 > 86400, false)::INT FROM raw_trips
) GROUP BY fleet, rule"""
)
DISTINCT_TRIP_KEYS_SQL = with_trip_stages(
    """SELECT fleet, passenger_count, trip_distance, pickup_ts, dropoff_ts, count(*)::BIGINT AS n_rows
FROM clean_trips GROUP BY ALL"""
)
DUPLICATE_TRIP_KEYS_SQL = with_trip_stages(
    """SELECT fleet, passenger_count, trip_distance, pickup_ts, dropoff_ts, count(*)::BIGINT AS n_rows,
       count(DISTINCT fare_amount)::BIGINT AS n_fares
FROM clean_trips GROUP BY fleet, passenger_count, trip_distance, pickup_ts, dropoff_ts HAVING count(*) > 1"""
)
CLEAN_AUDIT_SQL = with_trip_stages(
    """, before AS (SELECT fleet, count(*) AS n FROM raw_trips GROUP BY fleet),
after AS (
  SELECT fleet, count(*) AS n,
         count_if(passenger_count = 0) AS zp, count_if(trip_distance = 0) AS zd,
         count_if(trip_distance > 100) AS o100,
         count_if((epoch_us(dropoff_ts) - epoch_us(pickup_ts)) / 1e6 > 86400) AS o1d
  FROM clean_trips GROUP BY fleet),
keys AS (SELECT fleet, count(*) AS n FROM (SELECT DISTINCT fleet, passenger_count, trip_distance, pickup_ts,
         dropoff_ts FROM clean_trips) GROUP BY fleet)
SELECT b.fleet, b.n::BIGINT AS rows_before, coalesce(a.n, 0)::BIGINT AS rows_after,
       (b.n - coalesce(a.n, 0))::BIGINT AS rows_removed, coalesce(a.zp, 0)::BIGINT AS zero_passengers,
       coalesce(a.zd, 0)::BIGINT AS zero_distance, coalesce(a.o100, 0)::BIGINT AS over_100_miles,
       coalesce(a.o1d, 0)::BIGINT AS over_1_day, coalesce(a.n - k.n, 0)::BIGINT AS key_duplicates
FROM before b LEFT JOIN after a USING (fleet) LEFT JOIN keys k USING (fleet)"""
)
TRIP_COUNTS_BY_YEAR_MONTH_SQL = with_trip_stages(
    """, r AS (SELECT fleet, year(pickup_ts)::BIGINT AS y, month(pickup_ts)::BIGINT AS m, count(*) AS n
           FROM raw_trips GROUP BY ALL),
c AS (SELECT fleet, year(pickup_ts)::BIGINT AS y, month(pickup_ts)::BIGINT AS m, count(*) AS n
      FROM clean_trips GROUP BY ALL)
SELECT r.fleet, r.y AS pickup_year, r.m AS month_of_year, r.n::BIGINT AS n_raw, coalesce(c.n, 0)::BIGINT AS n_clean
FROM r LEFT JOIN c ON r.fleet = c.fleet AND r.y IS NOT DISTINCT FROM c.y AND r.m IS NOT DISTINCT FROM c.m"""
)
STAGE_ROW_COUNTS_SQL = with_trip_stages(
    """SELECT 'raw' AS stage, f.fleet, (SELECT count(*) FROM raw_trips r WHERE r.fleet = f.fleet)::BIGINT AS n_rows
FROM (VALUES ('yellow'), ('green')) f(fleet)
UNION ALL SELECT 'clean', f.fleet, (SELECT count(*) FROM clean_trips c WHERE c.fleet = f.fleet)::BIGINT
FROM (VALUES ('yellow'), ('green')) f(fleet)
UNION ALL SELECT 'enriched', f.fleet, (SELECT count(*) FROM enriched_trips e WHERE e.fleet = f.fleet)::BIGINT
FROM (VALUES ('yellow'), ('green')) f(fleet)
UNION ALL SELECT 'factors', NULL, (SELECT count(*) FROM emission_factors)::BIGINT"""
)
