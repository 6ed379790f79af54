"""Prepares a corpus for training: from raw documents to token files.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the tables,
and returns the documents it keeps. :func:`run` writes what a stage returns to
the shared folder before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm import jobs
from souk.llm.decontamination import find_contamination
from souk.llm.mixing import mix_sources
from souk.llm.quality import clean_documents
from souk.llm.scratch import scratch_path, written
from souk.llm.similarity_join import link_similar
from souk.llm.token_files import read_token_files, write_token_files


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without their failed lines."""
    return clean_documents(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id.

    Rows without an id are kept, as are missing and empty texts. Of equal rows
    that repeat an id, one is kept; if its rows have different texts, an id goes
    only with all of them.
    """
    stands = F.max(F.col("doc_id") == F.col("component_id"))
    copies = link_similar(docs).groupBy("doc_id").agg(stands.alias("stands")).where("not stands").select("doc_id")
    unnamed = docs.where("doc_id is null")
    return docs.where("doc_id is not null").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).unionByName(unnamed).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = find_contamination(docs, jobs.read(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix of sources takes it; rows that repeat an id share one count."""
    copies = (
        mix_sources(docs).where("taken > 0").groupBy("doc_id").agg(F.max(F.col("taken") / F.col("size")).cast("int").alias("__copies"))
    )
    return (
        docs.withColumnRenamed("doc_id", "__id")
        .join(copies, F.col("__id").eqNullSafe(F.col("doc_id")))
        .drop("doc_id")
        .withColumnRenamed("__id", "doc_id")
        .withColumn("__copies", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
        .select(*docs.columns)
    )


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Writes the token files; returns each document's place in them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER)
    manifest = write_token_files(docs, scratch_path(spark, "tokens"), tokenizer, jobs.END_ID)
    return read_token_files(manifest).drop("ids")


STAGES = [
    ("quality rules", keep_good_text),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources to target weights", mix_to_weights),
    ("token-ID output", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = jobs.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
