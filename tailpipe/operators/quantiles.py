"""Exact quantiles per group without gathering a group into one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer, and a fleet is a group of billions of trips.  Here the distinct values are
counted, so a value held by a third of the rows becomes one row per task before the
shuffle, and Spark deals them in order over tasks of even size.  The totals of those
ranges tell which of them hold the wanted ranks, and only these are ordered value by
value.  The ranges follow the session's shuffle settings, as any sort's do.

The q-quantile of n values is the value at zero-based position (n - 1) * q,
interpolated linearly between neighbours; NaN sorts above every number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailpipe.sources.workdir import shared_dir


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    quantiles: Sequence[float],
    names: Sequence[str] | None = None,
    count_name: str | None = "n_values",
) -> DataFrame:
    """One row per group with non-null values: ``by``, optionally the count of
    values, and one column per quantile (named ``names``)."""
    names = names or [f"q{q}" for q in quantiles]
    return quantiles_of_counts(value_counts(df.where(F.col(value).isNotNull()), by, value), quantiles, names, count_name)


def value_counts(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """(key, v, c, range), stored: how often each group has each value, a null too, dealt in order over ranges."""
    shared_dir(df.sparkSession)
    # A group is one struct, so that null keys match each other in later joins.
    return (
        df.groupBy(F.struct(*by).alias("key"), F.col(value).cast("double").alias("v"))
        .agg(F.count(F.lit(1)).alias("c"))
        .repartitionByRange("key", "v")
        .withColumn("range", F.spark_partition_id())
        .checkpoint()
    )


def quantiles_of_counts(
    counts: DataFrame, quantiles: Sequence[float], names: Sequence[str], count_name: str | None = None
) -> DataFrame:
    """The quantiles of values counted by :func:`value_counts`, nulls left out; a row per group with values."""
    counts = counts.where("v IS NOT NULL")

    earlier = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy("key", "range").agg(F.sum("c").alias("held")).select(
        "key", "range", "held",
        F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"),
        F.sum("held").over(Window.partitionBy("key")).alias("n"),
    )

    positions = [(F.col("n") - 1) * F.lit(float(q)) for q in quantiles]
    ranks = F.array_distinct(F.array(*[end(p) for p in positions for end in (F.floor, F.ceil)]))
    wanted = ranges.withColumn("rank", F.explode(ranks)).where(
        (F.col("rank") >= F.col("before")) & (F.col("rank") < F.col("before") + F.col("held"))
    )

    in_order = Window.partitionBy("key", "range").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = counts.join(wanted.select("key", "range").distinct(), ["key", "range"], "left_semi").withColumn(
        "upto", F.sum("c").over(in_order)
    )
    end = F.col("before") + F.col("upto")
    found = running.join(wanted, ["key", "range"]).where((F.col("rank") < end) & (F.col("rank") >= end - F.col("c")))
    # Two values per quantile and group.
    at_rank = found.groupBy("key", "n").agg(F.map_from_entries(F.collect_list(F.struct("rank", "v"))).alias("at"))

    def interpolated(position: F.Column) -> F.Column:
        low, high = F.col("at")[F.floor(position)], F.col("at")[F.ceil(position)]
        return F.when(low == high, low).otherwise(low + (high - low) * (position - F.floor(position)))

    count = [F.col("n").cast("bigint").alias(count_name)] if count_name else []
    return at_rank.select("key.*", *count, *[interpolated(p).alias(name) for p, name in zip(positions, names)])
