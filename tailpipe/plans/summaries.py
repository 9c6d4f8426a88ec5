"""Small stored summaries of monthly files, which answer questions about any span of months.

A summary holds a sketch of the trip keys and one of the distances.  Sketches of several months merge
into that of all of them, so no trip is read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailpipe.functions.rules import default_rules, keep_condition
from tailpipe.plans.common import raw_trips
from tailpipe.plans.quality import file_month, file_year
from tailpipe.schema import DEFAULT_FLEETS, SOURCE_FILE, TRIP_KEY
from tailpipe.sources.workdir import run_dir

#: Logarithm of the size of the key sketch; its standard error is below 1 %.
KEY_SKETCH_BITS = 14
#: Size of the distance sketch; its rank error is about 0.3 %.
DISTANCE_SKETCH_SIZE = 1000


def summarize_files(raw: DataFrame) -> DataFrame:
    """One row per fleet and monthly file: row counts, and sketches of clean trip keys and of distances.

    NaN distances rank above all others: the sketch, which would leave them out, holds them as infinite.
    """
    distance = F.col("trip_distance")
    # nulls leave a hash as it is, so which values are null goes in as well
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in TRIP_KEY])
    key = F.when(keep_condition(default_rules()), F.xxhash64(nulls, *TRIP_KEY))
    name = F.col(SOURCE_FILE)
    return raw.groupBy("fleet", file_year(name).alias("source_year"), file_month(name).alias("source_month")).agg(
        F.count("*").alias("n_rows"),
        F.count(distance).alias("n_distances"),
        F.count_if(F.isnan(distance)).alias("n_nan"),
        F.hll_sketch_agg(key, F.lit(KEY_SKETCH_BITS)).alias("keys"),
        F.kll_sketch_agg_double(F.when(F.isnan(distance), float("inf")).otherwise(distance), F.lit(DISTANCE_SKETCH_SIZE)).alias("distances"),
    )


def trailing_profile(summaries: DataFrame, months: int = 12, first: tuple[int, int] = (2015, 12), last: tuple[int, int] = (2024, 12)) -> DataFrame:
    """Rows, distinct clean trip keys and median distance of the ``months`` months up to each month from ``first`` to ``last``.

    Every summary goes into the spans it belongs to.  Spans without rows are left out.
    """
    number = lambda year, month: year * 12 + month - 1
    own = number(F.col("source_year"), F.col("source_month"))
    ends = F.explode(F.sequence(F.greatest(own, F.lit(number(*first))), F.least(own + months - 1, F.lit(number(*last)))))
    inside = (own <= number(*last)) & (own + months - 1 >= number(*first))
    spans = summaries.where(inside).withColumn("end", ends).groupBy("fleet", "end").agg(
        *[F.sum(c).alias(c) for c in ("n_rows", "n_distances", "n_nan")],
        F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("approx_keys"),
        F.kll_merge_agg_double("distances").alias("distances"),
    )
    median = F.when(F.col("n_nan") * 2 > F.col("n_distances"), float("nan")).otherwise(F.kll_sketch_get_quantile_double("distances", F.lit(0.5)))
    return spans.select(
        "fleet", F.floor(F.col("end") / 12).alias("source_year"), (F.col("end") % 12 + 1).cast("bigint").alias("source_month"),
        "n_rows", "approx_keys",
        F.when(F.col("n_distances") > 0, median).alias("approx_median_distance"),
    )


def trailing_year_profile(spark: SparkSession, tables_dir: str, fleets: Sequence[str] = DEFAULT_FLEETS) -> DataFrame:
    """Summaries of all monthly files, stored, and from them a profile of every twelve months."""
    path = f"{run_dir(spark, 'trailing_year')}/month_summaries"
    summarize_files(raw_trips(spark, tables_dir, fleets)).write.parquet(path)
    return trailing_profile(spark.read.parquet(path))
