"""Read the stacked trip tables and the emission-factor lookup.

A tables folder holds ``yellow_trips.parquet``, ``green_trips.parquet`` (each
fleet's monthly files stacked, with the delivering file in ``source_file``) and
``emission_factors.parquet``.  Reads are lazy: Catalyst prunes columns and
pushes filters into the Parquet scan for whatever the caller selects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tailpipe.operators.normalize import normalize_fleet_table, union_fleets
from tailpipe.schema import DEFAULT_FLEETS, FACTOR_STRUCT


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_fleet_table(spark: SparkSession, tables_dir: str, fleet: str) -> DataFrame:
    """A fleet's trip table exactly as stored."""
    return read_table(spark, tables_dir, f"{fleet}_trips")


def read_trips(spark: SparkSession, tables_dir: str, fleets: Sequence[str] = DEFAULT_FLEETS) -> DataFrame:
    """Every raw trip row of ``fleets`` in the common layout, ``source_file`` kept."""
    return union_fleets(normalize_fleet_table(read_fleet_table(spark, tables_dir, f), f) for f in fleets)


def read_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The emission-factor lookup with its integer columns as bigint."""
    df = read_table(spark, tables_dir, "emission_factors")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in FACTOR_STRUCT.fields])
