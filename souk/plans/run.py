"""The whole batch job: extract, profile, transform, write metric files, publish.

Run it from the command line::

    python -m souk.plans.run --data-dir exports/ --out outputs/ [--database mart] [--format csv|parquet] [--date-layout dd/MM/yyyy]

``--data-dir`` holds the nine exports (``customers.csv``, ``orders.csv``,
``translation.csv``, ... or ``<table>.parquet`` files); metric CSV files and
the source profile go to ``--out``; the eight results are published as
warehouse tables in ``--database`` (the current database by default).
"""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk import tables as t
from souk.operators import profiling
from souk.operators.cleaning import parse_date_columns
from souk.plans import publish
from souk.plans.transform import FACT_ORDER_ITEMS, METRIC_NAMES, build_results
from souk.session import build_session, cut_lineage
from souk.sources.extract import extract_sources
from souk.sources.warehouse import replace_table

log = logging.getLogger(__name__)

PROFILE_FOLDER = "profile_dataset"


def load_parquet_exports(spark: SparkSession, folder: str, names: Iterable[str] = t.ALL_TABLES) -> dict[str, DataFrame]:
    """The exports of a folder of ``<table>.parquet`` files; absent files are skipped."""
    tables = {}
    for name in names:
        path = os.path.join(folder, f"{name}.parquet")
        try:
            tables[name] = spark.read.parquet(path)
        except Exception as error:  # a missing or unreadable source is reported and skipped
            log.warning("skipping %s: %s", name, error)
    return tables


def etl_run(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    output_dir: str,
    database: str | None = None,
) -> DataFrame:
    """Profile the exports, build the eight results, write and publish them.

    Returns one row per result: table_name, n_rows, csv_written (metrics
    only, when non-empty) and published (when non-empty). Reruns replace
    every output, so they leave the same files and tables.
    """
    t.require_tables(tables)
    non_empty = {name: df for name, df in tables.items() if not df.isEmpty()}
    profile = profiling.profile_dataset(non_empty)
    profile.write.mode("overwrite").parquet(os.path.join(output_dir, PROFILE_FOLDER))

    fact_target = publish.qualified(publish.table_name_for(FACT_ORDER_ITEMS), database)
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    failures: dict[str, Exception] = {}

    def publish_fact(fact: DataFrame) -> DataFrame:
        # The published table is the one copy the metrics read; if it cannot
        # be written, a checkpoint serves them and the failure is raised later.
        if tables[t.ORDER_ITEMS].isEmpty():
            return cut_lineage(fact)
        try:
            replace_table(fact, fact_target)
        except Exception as error:  # every write is tried before failing
            log.error("could not publish %s: %s", fact_target, error)
            failures[FACT_ORDER_ITEMS] = error
            return cut_lineage(fact)
        return spark.read.table(fact_target)

    results = build_results(tables, share_fact=publish_fact)
    try:
        csv_report = publish.write_metric_csvs(spark, results, output_dir)
    except publish.PublishError as error:
        failures.update(error.failures)
        csv_report = None
    rest = {name: df for name, df in results.items() if name != FACT_ORDER_ITEMS}
    try:
        table_report = publish.publish_tables(spark, rest, database)
    except publish.PublishError as error:
        failures.update(error.failures)
        table_report = None
    if failures:
        raise publish.PublishError(failures)

    written = {r["table_name"]: r["written"] for r in csv_report.collect()}
    statuses = {r["table_name"]: (r["n_rows"], r["status"]) for r in table_report.collect()}
    fact_rows = spark.read.table(fact_target).count() if not results[FACT_ORDER_ITEMS].isEmpty() else 0
    statuses[publish.table_name_for(FACT_ORDER_ITEMS)] = (fact_rows, publish.PUBLISHED if fact_rows else publish.SKIPPED)
    rows = []
    for name in results:
        n_rows, status = statuses[publish.table_name_for(name)]
        rows.append((name, n_rows, bool(written.get(name, False)) if name in METRIC_NAMES else False, status == publish.PUBLISHED))
    return spark.createDataFrame(rows, "table_name string, n_rows bigint, csv_written boolean, published boolean")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Marketplace exports to star schema, metrics and profiles")
    parser.add_argument("--data-dir", required=True, help="folder of the nine exports")
    parser.add_argument("--out", required=True, help="folder for metric CSV files and the profile")
    parser.add_argument("--database", default=None, help="warehouse database for the results")
    parser.add_argument("--format", choices=("csv", "parquet"), default="csv", help="format of the exports")
    parser.add_argument("--date-layout", default=None, help="pattern of the dates, such as dd/MM/yyyy, if they aren't ISO dates")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(levelname)-8s %(message)s")
    spark = build_session("souk-etl")
    if args.format == "csv":
        tables, manifest = extract_sources(spark, args.data_dir)
        manifest.show(truncate=False)
    else:
        tables = load_parquet_exports(spark, args.data_dir)
    if args.date_layout:
        tables = {name: parse_date_columns(df, args.date_layout) for name, df in tables.items()}
    report = etl_run(spark, tables, args.out, args.database)
    report.orderBy(F.col("table_name")).show(truncate=False)


if __name__ == "__main__":
    main()
