"""Intermediate results in the folder that the cluster shares.

A result that several later steps read is written once, as a Parquet table
under the session's checkpoint folder. A lost executor then costs a read of
that table, not a recomputation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.session import ensure_checkpoint_dir

ID_WORDS = 1 << 20
"""Most rows that :func:`mostly_ids` broadcasts; each stands for 64 buckets."""


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new path in the shared folder; nothing else uses it."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` computed once and read back from the shared folder."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mostly_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` is among those of ``ids``, and a few others, without a shuffle of ``df``.

    Rows outside the hash buckets of ``ids`` are left out. The buckets are
    broadcast as bits: 2**20 numbers at most, whatever the size of ``ids``.
    """
    hashed = F.xxhash64(F.col(key))
    word, bit = F.pmod(hashed, F.lit(ID_WORDS)).cast("int"), F.shiftrightunsigned(hashed, 58).cast("int")
    single = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    buckets = ids.select(word.alias("_word"), single.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    return df.join(F.broadcast(buckets), (word == F.col("_word")) & (F.getbit("_bits", bit) == 1), "left_semi")


def only_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` is among those of ``ids``; few others are shuffled, as their texts may be long."""
    return mostly_ids(df, ids, key).join(ids.select(key), key, "left_semi")
