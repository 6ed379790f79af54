"""Token ids in binary files, with document boundaries in Elias-Fano code.

A file holds the ids of its documents in a row (16 or 32 bits each,
little-endian), then two ascending sequences: where each document ends, and
how far its ``doc_id`` lies above the file's smallest one. A JSON footer says
where the parts begin; its own length closes the file.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.llm.batches import small_batches
from souk.llm.elias_fano import EliasFano
from souk.llm.files import new_file, open_store
from souk.llm.scratch import written
from souk.llm.tokenizing import word_encoder

FILE_IDS = 1 << 25
"""Ids after which a task begins its next file."""

READ_DOCS = 2048
"""Documents that are read at once."""

READ_IDS = 1 << 23
"""About how many ids one task reads."""

MANIFEST = "part int, number int, folder string, file string, n_docs long, n_ids long"


class _Writer:
    """One file: ids go out as they come, boundaries wait in memory for the end."""

    def __init__(self, folder: str, width: int):
        self.name, self.out = new_file(folder, ".tokens")
        self.width, self.n_ids, self.ends, self.doc_ids = width, 0, [], []

    def add(self, doc_ids: list, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.out.write(ids.astype(f"<u{self.width}").tobytes())
        self.ends.append(self.n_ids + np.cumsum(lengths))
        self.doc_ids += doc_ids
        self.n_ids += len(ids)

    def close(self) -> None:
        named = [i for i in self.doc_ids if i is not None]
        least = named[0] if named else 0
        ends = EliasFano.encode(np.concatenate(self.ends))
        ids = EliasFano.encode(np.array([i - least for i in named], np.uint64))
        at = self.n_ids * self.width
        footer = {"width": self.width, "ends": at, "doc_ids": at + len(ends), "footer": at + len(ends) + len(ids), "least_id": least, "unnamed": len(self.doc_ids) - len(named)}
        tail = json.dumps(footer).encode()
        self.out.write(ends + ids + tail + len(tail).to_bytes(4, "little"))
        self.out.close()


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, folder: str, name: str):
        store, path = open_store(folder)
        self.file = store.open_input_file(f"{path}/{name}")
        size = self.file.size()
        length = int.from_bytes(self.file.read_at(4, size - 4), "little")
        self.about = json.loads(self.file.read_at(length, size - 4 - length))
        self.ends = EliasFano(self._part("ends", "doc_ids"))
        self.doc_ids = EliasFano(self._part("doc_ids", "footer"))

    def _part(self, begin: str, end: str) -> bytes:
        return self.file.read_at(self.about[end] - self.about[begin], self.about[begin])

    def __len__(self) -> int:
        return self.ends.n

    def bounds(self, i: int) -> tuple[int, int]:
        """Where document ``i`` begins and ends among the file's ids."""
        return (self.ends[i - 1] if i else 0), self.ends[i]

    def ids(self, begin: int, end: int) -> np.ndarray:
        width = self.about["width"]
        return np.frombuffer(self.file.read_at((end - begin) * width, begin * width), f"<u{width}").astype("<u4")

    def names(self) -> list[int | None]:
        """The ``doc_id`` of every document in order."""
        return [None] * self.about["unnamed"] + [self.about["least_id"] + i for i in self.doc_ids.all().tolist()]


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Writes the ids of all texts in ascending order of ``doc_id``; returns the manifest.

    Each text is followed by ``end_id``; a missing or empty text is that alone.
    Rows without a ``doc_id`` come first. Rows that repeat an id stay, ordered
    by their text's hash. An empty table writes no file and gives an empty
    manifest. Other columns are ignored. ``tokenizer_file`` must be readable
    on every executor, and its vocabulary must drop white space.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file, end_id)
        width = 2 if encoder.largest_id < 1 << 16 else 4
        part, done, writer = TaskContext.get().partitionId(), [], None

        def close() -> None:
            writer.close()
            done.append({"part": part, "number": len(done), "folder": folder, "file": writer.name, "n_docs": len(writer.doc_ids), "n_ids": writer.n_ids})

        for batch in small_batches(batches, "text"):
            writer = writer or _Writer(folder, width)
            writer.add(batch.column("doc_id").to_pylist(), *encoder.encode(batch.column("text")))
            if writer.n_ids >= FILE_IDS:
                close()
                writer = None
        if writer:
            close()
        schema = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("folder", pa.string()), ("file", pa.string()), ("n_docs", pa.int64()), ("n_ids", pa.int64())])
        yield pa.RecordBatch.from_pylist(done, schema)

    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    return written(ordered.mapInArrow(write, MANIFEST), "manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document in the files of a manifest.

    ``start`` counts the ids of all documents before it, and ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("first", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))
    n_tasks = 1 + (manifest.agg(F.sum("n_ids")).first()[0] or 0) // READ_IDS
    ranges = files.withColumn("doc", F.explode(F.sequence(F.lit(0), F.col("n_docs") - 1, F.lit(READ_DOCS))))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["file"] != name:
                    name, file = row["file"], TokenFile(row["folder"], row["file"])
                    names, ends = file.names(), file.ends.all().astype(np.int64)
                first, last = row["doc"], min(row["doc"] + READ_DOCS, len(file))
                while first < last:
                    begin = file.bounds(first)[0]
                    stop = max(first + 1, min(last, int(np.searchsorted(ends, begin + (1 << 20), "right"))))
                    ids, upto = file.ids(begin, int(ends[stop - 1])), ends[first:stop] - begin
                    offsets = np.concatenate([[0], upto])
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(names[first:stop], pa.int64()),
                            pa.array(row["first"] + begin + offsets[:-1], pa.int64()),
                            pa.array(np.diff(offsets), pa.int64()),
                            pa.Array.from_buffers(pa.binary(), stop - first, [None, pa.py_buffer((offsets * 4).astype(np.int32)), pa.py_buffer(ids)]),
                        ],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )
                    first = stop

    return (
        ranges.select("folder", "file", "doc", "first")
        .repartitionByRange(n_tasks, "first", "doc")
        .sortWithinPartitions("first", "doc")
        .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
    )
