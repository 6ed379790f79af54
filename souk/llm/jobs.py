"""The operators applied to the tables of a folder, one function for each job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.compressed_minhash import group_near_copies
from souk.llm.decontamination import find_contamination
from souk.llm.importance import resample
from souk.llm.line_chunks import remove_repeated_passages
from souk.llm.mixing import mix_sources
from souk.llm.periodic_runs import find_runs
from souk.llm.pseudonyms import pseudonymize
from souk.llm.quality import assess_quality
from souk.llm.scratch import scratch_path
from souk.llm.similarity_join import link_similar
from souk.llm.token_files import read_token_files, write_token_files
from souk.llm.warc import read_records, write_archives

TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives and read back by their index."""
    index = write_archives(read(spark, folder, "pages"), scratch_path(spark, "warc"))
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with pseudonyms for personal data, keyed by ``PSEUDONYM_KEY`` of the environment.

    Without that variable a random key serves this one result, and its
    pseudonyms can't be linked to those of another run.
    """
    return pseudonymize(read(spark, folder, "documents"), os.environ.get("PSEUDONYM_KEY", "").encode() or os.urandom(32))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that an earlier document has."""
    return remove_repeated_passages(read(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, by shingles of four words at 85% similarity."""
    return link_similar(read(spark, folder, "documents"), width=4, percent=85)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to and whether it stands for it, by shingles of five words at 85% similarity."""
    return group_near_copies(read(spark, folder, "documents"), width=5, percent=85)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of the sources takes from each document."""
    return mix_sources(read(spark, folder, "documents")).drop("source")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the place and the similarity."""
    return find_contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the token files, and a checksum of its ids read back from them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    manifest = write_token_files(read(spark, folder, "documents"), scratch_path(spark, "tokens"), tokenizer, END_ID)
    return read_token_files(manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The counts behind the quality rules and the verdict on each document."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return assess_quality(read(spark, folder, "documents")).select(*columns)


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """All documents weighed by their likeness to the benchmark, with the ranks of the twentieth that a weighted draw takes."""
    return resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the run with most repetitions, and digests of all runs and of the text without them.

    Of runs with equally many repetitions, the first counts.
    """
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    best = F.aggregate(F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))), F.get("runs", F.lit(0)), lambda a, b: F.when(more(b, a), b).otherwise(a))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return find_runs(docs).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.inline_outer(F.when(F.size("runs") > 0, F.array(best))),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select("doc_id", "n_runs", "start", "length", "period", F.floor(1000 * F.col("length") / F.col("period")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
