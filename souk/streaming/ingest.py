"""Landing item export files that arrive over time in a typed table.

New CSV files in a landing folder are read as a file stream with a schema
declared up front (no inference on a stream), typed, and appended to a
Parquet table by Spark's file sink. The sink's commit log and the stream's
checkpoint make every record land exactly once: a file seen before is never
read again, and a batch cut short by a stop is redone on restart without
leaving a partial copy behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from souk.functions.dates import parse_timestamp
from souk.sources.csv import READ_OPTIONS, null_tokens_to_null

# Columns of an item export file, with the types they land as.
ITEM_FILE_SCHEMA = T.StructType(
    [
        T.StructField("index", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("order_item_id", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("seller_id", T.StringType()),
        T.StructField("shipping_limit_date", T.TimestampNTZType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("freight_value", T.DoubleType()),
    ]
)


def _landed(field: T.StructField):
    text = null_tokens_to_null(F.col(field.name))
    if isinstance(field.dataType, T.TimestampNTZType):
        return parse_timestamp(text).alias(field.name)
    if isinstance(field.dataType, T.StringType):
        return text.alias(field.name)
    return text.try_cast(field.dataType).alias(field.name)


def item_file_stream(spark: SparkSession, landing_dir: str, schema: T.StructType = ITEM_FILE_SCHEMA, files_per_batch: int | None = None) -> DataFrame:
    """New CSV files of ``landing_dir`` as a typed stream.

    Fields are read as text under the declared column names, missing-value
    tokens become NULL and each field is cast to its declared type.
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    options = {k: v for k, v in READ_OPTIONS.items() if k != "inferSchema"}
    raw = (
        spark.readStream.schema(as_text)
        .options(**options)
        .options(**({"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}))
        .csv(landing_dir)
    )
    return raw.select([_landed(f) for f in schema.fields])


def start_item_ingest(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint: str,
    schema: T.StructType = ITEM_FILE_SCHEMA,
    available_now: bool = True,
) -> StreamingQuery:
    """Start appending the records of new files in ``landing_dir`` to the Parquet table at ``table_dir``."""
    writer = (
        item_file_stream(spark, landing_dir, schema)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(table_dir)


def landed_items(spark: SparkSession, table_dir: str) -> DataFrame:
    """The landed table; only files committed by the sink are read."""
    return spark.read.parquet(table_dir)
