"""Publishing results: metric CSV files and warehouse tables, and reading them back.

Every write replaces the earlier output of the same name, so a rerun after
a stop leaves complete, undoubled outputs. An empty result is not written
and the earlier output stays. Every write is tried; failures are raised
together at the end.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.operators.quality import reconcile
from souk.plans.transform import METRIC_NAMES, metric_order
from souk.sources.csv import write_csv_export
from souk.sources.warehouse import replace_table

log = logging.getLogger(__name__)

PUBLISHED = "published"
SKIPPED = "skipped"


class PublishError(RuntimeError):
    """One or more writes failed; ``failures`` maps each name to its error."""

    def __init__(self, failures: Mapping[str, Exception]):
        self.failures = dict(failures)
        super().__init__("failed to write: " + ", ".join(f"{k} ({v})" for k, v in self.failures.items()))


def table_name_for(result_name: str) -> str:
    """Warehouse name of a result: lower case, '-' turned into '_'."""
    return result_name.lower().replace("-", "_")


def qualified(name: str, database: str | None) -> str:
    return f"{database}.{name}" if database else name


def write_metric_csvs(
    spark: SparkSession,
    results: Mapping[str, DataFrame],
    output_dir: str,
    names=METRIC_NAMES,
) -> DataFrame:
    """Write each non-empty metric as one CSV file (a folder ``<name>.csv``).

    Returns one row per metric: table_name, n_rows, written.
    """
    report, failures = [], {}
    for name in names:
        if name not in results:
            continue
        df = results[name]
        try:
            n_rows = df.count()
            if n_rows > 0:
                write_csv_export(df, os.path.join(output_dir, f"{name}.csv"), single_file=True, sort_by=metric_order(name))
            report.append((name, n_rows, n_rows > 0))
        except Exception as error:  # every metric is tried before failing
            log.error("could not write %s: %s", name, error)
            failures[name] = error
    if failures:
        raise PublishError(failures)
    return spark.createDataFrame(report, "table_name string, n_rows bigint, written boolean")


def publish_tables(
    spark: SparkSession,
    results: Mapping[str, DataFrame],
    database: str | None = None,
) -> DataFrame:
    """Replace a warehouse table per non-empty result.

    Returns one row per result: table_name (the published name), n_rows
    and status ('published' or 'skipped').
    """
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    report, failures = [], {}
    for name, df in results.items():
        target = table_name_for(name)
        try:
            if df.isEmpty():
                report.append((target, 0, SKIPPED))
                continue
            replace_table(df, qualified(target, database))
            # Counted from the written table, so the result is not computed twice.
            report.append((target, spark.read.table(qualified(target, database)).count(), PUBLISHED))
        except Exception as error:  # every table is tried before failing
            log.error("could not publish %s: %s", target, error)
            failures[target] = error
    if failures:
        raise PublishError(failures)
    return spark.createDataFrame(report, "table_name string, n_rows bigint, status string")


def reconcile_tables(
    spark: SparkSession,
    results: Mapping[str, DataFrame],
    database: str | None = None,
) -> DataFrame:
    """Read each published table back and compare it with its result.

    Columns: table_name, n_expected, n_written, n_missing, n_extra.
    """
    parts = []
    for name, df in results.items():
        target = table_name_for(name)
        # A result that was always empty has no table; it then counts as one without rows.
        exists = spark.catalog.tableExists(qualified(target, database))
        written = spark.read.table(qualified(target, database)) if exists else df.limit(0)
        parts.append(reconcile(df, written).select(F.lit(target).alias("table_name"), "*"))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


QUARANTINE_PREFIX = "quarantine_"


def write_quarantine(spark: SparkSession, rejects: DataFrame, name: str, database: str | None = None) -> DataFrame:
    """Replace the quarantine table ``quarantine_<name>`` with ``rejects`` and return it as written.

    Unlike results, a quarantine is written even when empty: it states the
    rejects of the latest run, so an older list must not survive.
    """
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    target = qualified(QUARANTINE_PREFIX + table_name_for(name), database)
    replace_table(rejects, target)
    return spark.read.table(target)
