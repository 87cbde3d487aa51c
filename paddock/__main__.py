"""Command line: run one job over a folder of tables and write its result.

    spark-submit --py-files paddock.zip paddock/__main__.py trade-series \
        --tables /data/tables --output /data/out/series
    python -m paddock region-centroids --tables /data/tables --output /data/out/regions
    python -m paddock trade-run --files /data/extracts --tables /data/tables --output /data/out/run

The session comes from ``spark-submit`` (or local defaults when run with Python).
Output is replaced if it exists.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from paddock.plans import counties, extracts, regions, trade, trade_files


def _parquet(job: Callable[[SparkSession, str], DataFrame]):
    def run(spark: SparkSession, tables: str, output: str) -> None:
        job(spark, tables).write.mode("overwrite").parquet(output)

    return run


JOBS = {
    "trade-series": lambda spark, tables, output: trade.trade_series(spark, tables, output),
    "series-from-extracts": lambda spark, tables, output: extracts.trade_series_from_extracts(spark, tables, output),
    "extract-ingest": lambda spark, tables, output: extracts.trade_extract_ingest(spark, tables, output),
    "county-inventory": _parquet(counties.county_inventory),
    "state-weighted-centroids": _parquet(counties.state_weighted_centroids),
    "region-centroids": lambda spark, tables, output: regions.region_centroids(spark, tables, output),
    "latest-inventory": lambda spark, tables, output: counties.merge_latest_inventory(
        spark, output, counties.revision_records(counties.inventory_responses(spark, tables))
    ),
}


# Jobs that start from text files; the tables give the files' manifest and the lookup.
FILE_JOBS = {
    "trade-run": lambda spark, files, tables, output: trade_files.run_from_files(
        spark, files, extracts.extract_manifest(spark, tables), trade.commodity_lookup(spark, tables), output
    ),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="paddock", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(JOBS | FILE_JOBS))
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", required=True, help="folder to write the result to")
    parser.add_argument("--files", help="folder holding the CSV files of a job that starts from them")
    args = parser.parse_args(argv)
    if (args.job in FILE_JOBS) != bool(args.files):
        parser.error(f"--files goes with {', '.join(FILE_JOBS)} only, which needs it")
    spark = SparkSession.builder.appName(f"paddock {args.job}").getOrCreate()
    if args.files:
        FILE_JOBS[args.job](spark, args.files, args.tables, args.output)
    else:
        JOBS[args.job](spark, args.tables, args.output)


if __name__ == "__main__":
    main()
