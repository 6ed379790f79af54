"""Repetitions against a version that tries every period. All texts are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from souk.llm.jobs import summarize_runs
from souk.llm.periodic_runs import find_runs, runs_in
from souk.llm.wavelet import WaveletTree


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                length = i - start + q
                if length >= max(24, 3 * q):
                    found.setdefault((start, length), q)
                start = i + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


piece = st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=30), st.integers(1, 9))
text = st.lists(piece, max_size=5).map(lambda pieces: [w for part, times in pieces for w in part * times])


@settings(max_examples=150, deadline=None)
@given(st.lists(text, min_size=1, max_size=4))
def test_runs_equal_those_of_every_period_tried(texts):
    bounds = np.cumsum([0, *map(len, texts)])
    got = runs_in(np.array([w for t in texts for w in t], np.int64), bounds)
    assert [tuple(r) for r in got.tolist()] == [(i, *run) for i, t in enumerate(texts) for run in plain_runs(t)]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 40), min_size=1), st.data())
def test_wavelet_tree_finds_successors(values, data):
    low = data.draw(st.integers(0, len(values)))
    high, value = data.draw(st.integers(low, len(values))), data.draw(st.integers(0, 70))
    want = min((v for v in values[low:high] if v >= value), default=-1)
    assert WaveletTree(np.array(values)).successor(np.array([low]), np.array([high]), np.array([value])).tolist() == [want]


@pytest.fixture(scope="module")
def rows():
    line = "Free offer, click here now!"
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n ", "one", f"\t{line}\n" * 40, " ".join(words), " ".join(words * 3), " ".join([*words[:50], *words[60:75] * 4, *words[80:90]])]
    texts += ["ha " * 23, "ha " * 24, "Ha ha " * 12, "a b " * 200_000, " ".join(words[:9] * 3 + words[100:110] * 3)]
    return [*enumerate(texts), (4, texts[4]), (None, texts[9])]


def test_texts_keep_the_first_period_of_each_run(spark, rows):
    docs = spark.createDataFrame([(i, t, "mine") for i, t in rows], "doc_id long, text string, runs string")
    got = find_runs(docs).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    for r in got:
        words = (texts[r.doc_id] or "").split()
        assert r.n_words == len(words)
        if len(words) < 10_000:
            runs = plain_runs(words)
            dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
            assert [tuple(x) for x in r.runs] == runs
            assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        else:
            assert [tuple(x) for x in r.runs] == [(0, 400_000, 2)] and r.collapsed == "a b"
    assert find_runs(docs.limit(0)).count() == 0


def test_summary_names_the_most_repeated_run(spark, rows):
    got = {r.doc_id: r for r in summarize_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert tuple(got[12])[1:6] == (2, 0, 27, 9, 3000) and tuple(got[5])[1:6] == (0, None, None, None, None)
    assert got[4].exponent_milli == 40_000
