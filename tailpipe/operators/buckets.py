"""Group statistics of CO2 and the reports built on them.

Bucket statistics for several calendar grains come from one aggregation by all
grains together, which leaves a few thousand partial sums per fleet; only those
are unpivoted into (grain, bucket) pairs and added up.  The sums are decimals, so
they are the same in any row order and equal means compare as equal.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailpipe.functions.trip import month_label, weekday_label

# Report grain name -> enriched calendar column it buckets by.
CALENDAR_GRAINS: dict[str, str] = {
    "hour": "hour_of_day",
    "weekday": "day_of_week",
    "week": "week_of_year",
    "month": "month_of_year",
}


def co2_stats(df: DataFrame, by: Sequence[str | Column], co2: str = "trip_co2_kgs") -> DataFrame:
    """Per group: n_trips (rows, null CO2 included), total_co2 and avg_co2
    over non-null CO2 (null when the group has none)."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sum(co2).alias("total_co2"),
        F.avg(co2).alias("avg_co2"),
    )


def bucket_stats(
    df: DataFrame,
    by: Sequence[str] = ("fleet",),
    grains: Mapping[str, str] = CALENDAR_GRAINS,
    co2: str = "trip_co2_kgs",
) -> DataFrame:
    """``(*by, grain, bucket, n_trips, total_co2, avg_co2)`` for every grain at once.

    CO2 values are added to 12 decimals.  A bucket holding a value that no decimal
    can state (NaN, infinite) gets the floating-point sum and mean instead.
    """
    value, exact = F.col(co2), F.col(co2).try_cast("decimal(28,12)")
    together = df.groupBy(*by, *grains.values()).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(value).alias("_values"),
        F.sum(exact).alias("_exact"),
        F.sum(F.when(exact.isNull(), value)).alias("_other"),
    )
    pairs = F.array(
        *[F.struct(F.lit(g).alias("grain"), F.col(c).cast("bigint").alias("bucket")) for g, c in grains.items()]
    )
    sums = (
        together.select(*by, "_rows", "_values", "_exact", "_other", F.inline(pairs))
        .groupBy(*by, "grain", "bucket")
        .agg(*[F.sum(c).alias(c) for c in ("_rows", "_values", "_exact", "_other")])
    )
    values = F.when(F.col("_values") > 0, F.col("_values"))
    total = F.col("_exact").cast("double")
    mixed = F.coalesce(total, F.lit(0.0)) + F.col("_other")
    return sums.select(
        *by, "grain", "bucket", F.col("_rows").alias("n_trips"),
        F.coalesce(mixed, total).alias("total_co2"),
        F.coalesce(mixed / values, (F.col("_exact") / values).cast("double")).alias("avg_co2"),
    )


def bucket_label(grain: Column, bucket: Column) -> Column:
    """Weekday or month name for those grains, null for others."""
    return (
        F.when(grain == "weekday", weekday_label(bucket))
        .when(grain == "month", month_label(bucket))
        .otherwise(F.lit(None).cast("string"))
    )


def extremes(stats: DataFrame, by: Sequence[str] = ("fleet",)) -> DataFrame:
    """Heaviest and lightest bucket by avg_co2 per ``(*by, grain)``.

    Null buckets and null means are skipped; ties go to the lower bucket.  The
    choice is a ``min_by`` over a (mean, bucket) ordering, an ordinary
    aggregate with partial aggregation rather than a sort.
    """
    valid = stats.where(F.col("bucket").isNotNull() & F.col("avg_co2").isNotNull())
    pick = F.struct("bucket", "avg_co2")
    agg = valid.groupBy(*by, "grain").agg(
        F.min_by(pick, F.struct(-F.col("avg_co2"), F.col("bucket"))).alias("heaviest"),
        F.min_by(pick, F.struct(F.col("avg_co2"), F.col("bucket"))).alias("lightest"),
    )
    rows = agg.select(
        *by,
        "grain",
        F.inline(
            F.array(
                F.struct(F.lit("heaviest").alias("extreme"), F.col("heaviest.bucket").alias("bucket"),
                         F.col("heaviest.avg_co2").alias("avg_co2")),
                F.struct(F.lit("lightest").alias("extreme"), F.col("lightest.bucket").alias("bucket"),
                         F.col("lightest.avg_co2").alias("avg_co2")),
            )
        ),
    )
    return rows.select(
        *by, "grain", "extreme", "bucket", bucket_label(F.col("grain"), F.col("bucket")).alias("label"), "avg_co2"
    )


def rank_buckets(stats: DataFrame, by: Sequence[str] = ("fleet",)) -> DataFrame:
    """Position of each bucket within ``(*by, grain)`` by falling mean, null
    means last, then rising bucket, null bucket last.  The input holds at most
    a few hundred rows per fleet, so the window is cheap."""
    w = Window.partitionBy(*by, "grain").orderBy(
        F.desc_nulls_last("avg_co2"), F.asc_nulls_last("bucket")
    )
    return stats.select(*by, "grain", F.row_number().over(w).cast("bigint").alias("position"), "bucket", "avg_co2")


def top_rows(
    df: DataFrame,
    k: int,
    order: Sequence[Column],
    by: Sequence[str] = ("fleet",),
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1.

    Spark plans ``row_number() <= k`` as a WindowGroupLimit: each task keeps
    only its own top ``k`` per group before the shuffle, so the exchange moves
    ``k`` rows per task and group, not the group's rows.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k).withColumn(
        rank_col, F.col(rank_col).cast("bigint")
    )


def co2_order(co2: str = "trip_co2_kgs", tie: str = "pickup_ts") -> list[Column]:
    """Most CO2 first; among equals the earliest pickup, null pickups last."""
    return [F.desc(co2), F.asc_nulls_last(tie)]
