"""Tables of shingle sets, each named by a hash of all it holds."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.word_hashes import shingle_sets


def set_name(shingles: np.ndarray) -> int | None:
    """A 64-bit name for a set; none for the empty set."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True) if len(shingles) else None


def id_lists(arrays: list[np.ndarray]) -> pa.Array:
    """Arrays of 64-bit numbers as one column of lists."""
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([*arrays, np.zeros(0, np.int64)]))


def whole_sets(texts: DataFrame, width: int) -> DataFrame:
    """``(node, shingles)`` of ``(node, text)``, without texts that belong to another node."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(n, s) for n, s in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), width), strict=True) if set_name(s) == n]
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in found], pa.int64()), id_lists([s for _, s in found])], ["node", "shingles"])

    return texts.select("node", "text").mapInArrow(build, "node long, shingles array<long>")


def with_component_ids(profiles: DataFrame, components: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``profiles``, from the component of its node.

    ``component_id`` is the smallest ``doc_id`` in the component. Rows without
    a node keep their own id.
    """
    ids = profiles.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("least_id"))
    placed = ids.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = placed.groupBy("component").agg(F.min("least_id").alias("component_id"))
    by_node = placed.join(smallest, "component").select("node", "component_id")
    return profiles.join(by_node, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )
