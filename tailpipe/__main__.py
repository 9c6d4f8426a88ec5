"""Run the end-to-end refresh as a batch job.

    spark-submit tailpipe/__main__.py --landing s3://bucket/landing \\
        --factors s3://bucket/emission_factors.csv --out s3://bucket/warehouse

or ``python -m tailpipe ...`` with PySpark installed.  Loads every month file
of the span that has no commit yet, rebuilds the factor, clean, enriched and
report tables under ``--out`` and prints one summary row per fleet.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tailpipe", description=__doc__.split("\n\n")[0])
    parser.add_argument("--landing", required=True, help="folder of {fleet}_tripdata_{YYYY}-{MM}.parquet files")
    parser.add_argument("--factors", required=True, help="emission factor CSV with a header")
    parser.add_argument("--out", required=True, help="folder for the raw, stage and report tables")
    parser.add_argument("--fleets", default="yellow,green", help="comma-separated fleets")
    parser.add_argument("--start", default="2015-01", help="first month, YYYY-MM")
    parser.add_argument("--end", default="2024-12", help="last month, YYYY-MM")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    from tailpipe.plans.loading import refresh

    spark = SparkSession.builder.appName("tailpipe-refresh").getOrCreate()
    summary = refresh(spark, args.landing, args.factors, args.out, tuple(args.fleets.split(",")), args.start, args.end)
    summary.show(truncate=False)


if __name__ == "__main__":
    main()
