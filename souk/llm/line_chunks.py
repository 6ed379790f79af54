"""Removes passages that other documents have too, by content-defined chunks of lines.

A rolling hash over the hashes of two lines decides where chunks end, so a
passage is cut alike wherever it stands. Of chunks that occur more than once
anywhere, the first stays. All others go once their bytes have been compared
with those of the first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.batches import small_batches
from souk.llm.scratch import only_ids, written

MASK = (1 << 64) - 1
ROLL = 0x9E3779B97F4A7C15
LONG_LINE = 50
"""Words from which a line is a passage, and a chunk, of its own."""

CHUNKS = "doc_id long, at int, chunk binary"


def chunks(text: str) -> list[tuple[int, int]]:
    """Where the chunks of a text begin and end; line breaks belong to the line before them."""
    found, start, at, before = [], 0, 0, 0
    for line in re.findall(r"[^\n]*\n|[^\n]+", text):
        end = at + len(line)
        if line.count(" ") >= LONG_LINE - 1:
            if at > start:
                found.append((start, at))
            found.append((at, end))
            start, before = end, 0
        else:
            now = xxhash.xxh3_64_intdigest(line.rstrip("\n"))
            rolled = (before * ROLL + now) & MASK
            if before and rolled >> 32 & 1:
                found.append((start, end))
                start, now = end, 0
            before = now
        at = end
    if at > start:
        found.append((start, at))
    return found


def _counts(chunk: str) -> bool:
    """Whether a chunk is long enough to be a passage: two lines with text, or one long line."""
    return sum(1 for line in chunk.split("\n") if line.strip()) > 1 or chunk.count(" ") >= LONG_LINE - 1


def _name(chunk: str) -> bytes:
    return xxhash.xxh3_128_digest(chunk.rstrip("\n"))


def _chunk_rows(docs: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            ids, places, names = [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                for start, end in chunks(text or ""):
                    if _counts(text[start:end]):
                        ids.append(doc_id)
                        places.append(start)
                        names.append(_name(text[start:end]))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(places, pa.int32()), pa.array(names, pa.binary())], ["doc_id", "at", "chunk"])

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(cut, CHUNKS)


def _first_texts(texts: DataFrame) -> DataFrame:
    """The bytes of first chunks, from ``(text, firsts)``."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            rows = []
            for text, firsts in zip(batch.column("text").to_pylist(), batch.column("firsts").to_pylist(), strict=True):
                ends = dict(chunks(text or ""))
                for first in firsts:
                    chunk = text[first["at"] : ends[first["at"]]] if first["at"] in ends else ""
                    if _name(chunk) == first["chunk"]:
                        rows.append({"chunk": first["chunk"], "first_text": chunk.rstrip("\n")})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("chunk", pa.binary()), ("first_text", pa.string())]))

    return texts.select("text", "firsts").mapInArrow(take, "chunk binary, first_text string").dropDuplicates(["chunk"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, text, n_removed)`` for every row of ``docs``.

    A passage is a chunk with at least two lines of text, or a single line of
    50 words or more. The first one, by ``doc_id`` and place, stays; so of
    equal documents, the one with the smallest id keeps its text. Missing texts
    stay missing. Rows without a ``doc_id`` are left as they are. Repeated rows
    of one id share their place, so they stay alike. An empty table gives an
    empty result. Other columns are ignored.
    """
    rows = written(_chunk_rows(docs), "chunks")
    place = F.struct("doc_id", "at")
    repeated = written(
        rows.groupBy("chunk").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last").select("chunk", "first"), "repeated"
    )
    firsts = repeated.groupBy(F.col("first.doc_id").alias("doc_id")).agg(F.collect_list(F.struct(F.col("first.at").alias("at"), "chunk")).alias("firsts"))
    texts = docs.select("doc_id", "text")
    first_texts = written(_first_texts(only_ids(texts, firsts, "doc_id").join(firsts, "doc_id")), "passages")
    extra = (
        rows.join(repeated, "chunk")
        .where(place != F.col("first"))
        .join(first_texts, "chunk")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("at", "first_text")).alias("extra"))
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            out, removed = [], []
            for text, extra in zip(batch.column("text").to_pylist(), batch.column("extra").to_pylist(), strict=True):
                n = 0
                if text and extra:
                    gone = {x["at"]: x["first_text"] for x in extra}
                    kept = [text[a:b] for a, b in chunks(text) if gone.get(a) != text[a:b].rstrip("\n")]
                    n = len(chunks(text)) - len(kept)
                    text = "".join(kept)
                out.append(text)
                removed.append(n)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(out, pa.string()), pa.array(removed, pa.int64())], ["doc_id", "text", "n_removed"])

    return texts.join(extra, "doc_id", "left").select("doc_id", "text", "extra").mapInArrow(remove, "doc_id long, text string, n_removed long")
