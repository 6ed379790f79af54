"""The weighted draw against a plain version. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from souk.llm.feature_buckets import shifted, text_features
from souk.llm.importance import resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score string, rank string"


def features(text: str | None, n_buckets: int) -> tuple[int, list[int]]:
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i : i + k]).encode()) % n_buckets for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def plain_draw(rows, target, percent, n_buckets=10_000, seed=42):
    counted = [(i, *features(t, n_buckets)) for i, t in rows]
    s, t = Counter(b for r in counted for b in r[2]), Counter(b for x in target for b in features(x, n_buckets)[1])
    n_s, n_t = s.total() + n_buckets, t.total() + n_buckets
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t)))
    out = []
    for i, n, found in counted:
        weight = sum(map(gain, found))
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        score = None if i is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out.append([i, len(found), weight, score, n])
    eligible = sorted((r for r in out if r[4] >= 20 and r[0] is not None), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: k for k, r in enumerate(eligible[: len(eligible) * percent // 100], 1)}
    return sorted(((*r[:4], ranks.get(r[0])) for r in out), key=str)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="abZ9 é-ß\n", max_size=40), st.just("x" * 200 + " y"))))
def test_buckets_are_checksums_of_the_features(texts):
    got = []
    for _, n_words, n_features, buckets in text_features(pa.array(texts, pa.string()), 97):
        got += [(int(n), sorted(b.tolist())) for n, b in zip(n_words, np.split(buckets, np.cumsum(n_features)[:-1]), strict=True)]
    assert got == [(n, sorted(b)) for n, b in (features(t, 97) for t in texts)]


def test_checksums_combine():
    a, b = b"some words", b"more of them " * 30
    assert int(shifted(np.array([zlib.crc32(a)], np.uint32), np.array([len(b)]))[0]) ^ zlib.crc32(b) == zlib.crc32(a + b)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdé1", k=rng.randint(1, 3)))
    texts = [" ".join(word() for _ in range(rng.randint(10, 60))) for _ in range(400)]
    texts += [None, "", " .,- ", "short", "Zed " * 5000, texts[0], texts[1].upper()]
    return list(enumerate(texts))


@pytest.mark.parametrize("percent", [0, 5, 100])
def test_draw_equals_plain_version(spark, rows, percent):
    target = [rows[3][1], "ab cd é1", None]
    docs = spark.createDataFrame([(i, t, "mine", None) for i, t in rows], SCHEMA).repartition(7)
    got = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=percent)
    assert sorted(map(tuple, got.collect()), key=str) == plain_draw(rows, target, percent)


def test_odd_tables(spark, rows):
    target = spark.createDataFrame([("ab cd",)], "text string")
    empty = spark.createDataFrame([], SCHEMA)
    assert resample(empty, target).count() == 0
    docs = spark.createDataFrame([(1, rows[0][1] * 3), (1, rows[0][1] * 3), (None, rows[0][1] * 3)], "doc_id long, text string")
    got = resample(docs, target.limit(0), percent=100).collect()
    assert sorted(r.rank for r in got if r.doc_id) == [1, 2] and [r.rank for r in got if r.doc_id is None] == [None]
