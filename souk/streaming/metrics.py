"""Metrics kept up to date while export records arrive.

Each job reads one export as a file stream. No watermark is set: a record
of an old month still updates its month, and nothing is dropped for
lateness. The checkpoint folder records progress, so a restart resumes
where it stopped without losing or doubling records.

* Orders and reviews need no join: a running aggregate in Spark's state
  store (one small row per month) is kept, and after every micro-batch the
  complete aggregate replaces the result table.
* Items must be joined with the large, fixed orders table once for each
  micro-batch. The batch's partial sums are kept under its batch id and the
  result table is re-totalled from them.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from souk.functions.amounts import exact_sum
from souk.functions.dates import elapsed_days, month_bucket
from souk.operators import star
from souk.operators.cleaning import parse_date_columns
from souk.operators.metrics import DELIVERED_TS, PURCHASE_TS, REVIEW_CREATED, REVIEW_SCORE
from souk.session import checkpoint_dir
from souk.sources.warehouse import replace_table


def stream_table(spark: SparkSession, source_dir: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet folder as a stream; ``files_per_batch`` limits the new files of a micro-batch, if given."""
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**limit).parquet(source_dir)


def checkpoint_location(spark: SparkSession, name: str) -> str:
    """Default progress folder of stream ``name``, inside the session's checkpoint folder."""
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; pass a checkpoint location explicitly")
    return os.path.join(base, "streams", name)


def revenue_partials(
    batch: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    translation: DataFrame | None,
    by: str,
) -> DataFrame:
    """Revenue of one batch of items, per purchase month (``by='month'``) or category (``by='category'``)."""
    fact = star.fact_order_items(batch, orders, products, translation)
    if by == "month":
        return (
            fact.where(F.col(PURCHASE_TS).isNotNull())
            .groupBy(month_bucket(F.col(PURCHASE_TS)).alias("year_month"))
            .agg(exact_sum(F.col("total_price")).alias("revenue"))
        )
    return (
        fact.where(F.col("category").isNotNull())
        .groupBy(F.col("category").alias("product_category"))
        .agg(exact_sum(F.col("total_price")).alias("revenue"))
    )


def start_revenue_stream(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    translation: DataFrame | None,
    by: str,
    result_table: str,
    checkpoint: str | None = None,
    partials_dir: str | None = None,
    reshape: Callable[[DataFrame], DataFrame] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``result_table`` equal to the revenue of every item that has arrived.

    Each micro-batch of items is joined with the fixed tables, reduced to
    one partial sum per month or category and written to ``partials_dir``
    under its batch id; a replayed batch replaces its own partials, so no
    item counts twice. The result table is then replaced by the totals of
    all partials (a few rows per batch), reshaped by ``reshape`` if given.
    ``checkpoint`` defaults to a folder named after the result table inside
    the session's checkpoint folder.
    """
    spark = items.sparkSession
    checkpoint = checkpoint or checkpoint_location(spark, result_table)
    partials_path = partials_dir or os.path.join(checkpoint, "partials")
    key = "year_month" if by == "month" else "product_category"

    def process(batch: DataFrame, batch_id: int) -> None:
        partial = revenue_partials(batch, orders, products, translation, by).withColumn(
            "batch_id", F.lit(batch_id).cast("long")
        )
        (
            partial.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(partials_path)
        )
        # The schema is stated, so a folder holding only empty batches reads as empty.
        totals = (
            spark.read.schema(partial.schema)
            .parquet(partials_path)
            .groupBy(key)
            .agg(F.sum("revenue").cast("double").alias("revenue"))
        )
        result = reshape(totals) if reshape else totals
        replace_table(result, result_table)

    writer = items.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def delivery_days_by_month(orders: DataFrame) -> DataFrame:
    """Running mean of non-negative delivery days per purchase month of a stream of orders."""
    typed = parse_date_columns(orders.select(PURCHASE_TS, DELIVERED_TS))
    days = elapsed_days(F.col(PURCHASE_TS), F.col(DELIVERED_TS))
    return (
        typed.select(month_bucket(F.col(PURCHASE_TS)).alias("year_month"), days.alias("delivery_days"))
        .where(F.col("delivery_days") >= 0)
        .groupBy("year_month")
        .agg(F.avg("delivery_days").alias("avg_delivery_days"))
    )


def review_score_by_month(reviews: DataFrame) -> DataFrame:
    """Running mean review score per creation month of a stream of reviews."""
    typed = parse_date_columns(reviews.select(REVIEW_SCORE, REVIEW_CREATED))
    return (
        typed.where(F.col(REVIEW_SCORE).isNotNull() & F.col(REVIEW_CREATED).isNotNull())
        .groupBy(month_bucket(F.col(REVIEW_CREATED)).alias("year_month"))
        .agg(F.avg(F.col(REVIEW_SCORE).cast("double")).alias("avg_review_score"))
    )


def top_k(k: int = 10) -> Callable[[DataFrame], DataFrame]:
    """Batch step that keeps the ``k`` largest revenues, ties by category name."""

    def keep(batch: DataFrame) -> DataFrame:
        return batch.orderBy(F.desc("revenue"), F.asc("product_category")).limit(k)

    return keep


def replace_table_each_batch(table: str, reshape: Callable[[DataFrame], DataFrame] | None = None):
    """``foreachBatch`` function that replaces ``table`` with the batch's complete result."""

    def write(batch: DataFrame, batch_id: int) -> None:
        result = reshape(batch) if reshape else batch
        replace_table(result, table)

    return write


def start_result_stream(
    aggregate: DataFrame,
    result_table: str,
    checkpoint: str | None = None,
    reshape: Callable[[DataFrame], DataFrame] | None = None,
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start keeping ``result_table`` equal to the complete ``aggregate``.

    ``available_now`` processes what has arrived and stops; otherwise the
    stream keeps running with the default trigger. ``checkpoint`` defaults
    to a folder named after the result table inside the session's
    checkpoint folder.
    """
    checkpoint = checkpoint or checkpoint_location(aggregate.sparkSession, result_table)
    writer = (
        aggregate.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(replace_table_each_batch(result_table, reshape))
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_completion(query: StreamingQuery) -> None:
    """Wait until an available-now stream has processed all arrived records."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
