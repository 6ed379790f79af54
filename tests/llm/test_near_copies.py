"""Groups of near copies against all pairs compared. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from pathlib import Path

import numpy as np
import pytest

from souk.llm.compressed_minhash import estimated_similarity, group_near_copies, registers
from souk.llm.near_groups import links_within
from souk.llm.scratch import mostly_ids, only_ids
from souk.llm.similarity_join import link_similar


def shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def components(sets: dict[int, frozenset], percent: int) -> dict[int, int]:
    label = {i: i for i in sets}
    find = lambda i: i if label[i] == i else find(label[i])
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b) and find(i) != find(j):
                low, high = sorted((find(i), find(j)))
                label[high] = low
    return {i: find(i) for i in sets}


def changed(words: list[str], n: int, rng: random.Random) -> list[str]:
    """``words`` with ``n`` of them replaced, often by a word that other copies get as well."""
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.choice([rng.randrange(4), rng.randrange(10**6)])}"
    return words


@pytest.fixture(scope="module")
def rows():
    """Large groups whose members differ from a text that itself is missing, two groups that resemble each other, and odd texts."""
    rng = random.Random(4)
    prose = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    base, other, passage = prose(150), prose(90), prose(60)
    texts = [changed(base, rng.choice([1, 1, 2, 2, 3, 4, 5]), rng) for _ in range(250)]
    second = changed(base, 4, rng)
    texts += [changed(second, rng.choice([0, 1, 2]), rng) for _ in range(60)]
    texts += [other[: rng.randrange(70, 90)] + prose(rng.randrange(8)) for _ in range(60)]
    texts += [prose(rng.randrange(60, 200)) + passage + prose(20) for _ in range(80)]
    texts += [prose(n) for n in (1, 2, 4, 5, 6, 9, 10, 11, 12)] + [prose(4000)]
    texts += [changed(texts[-1], 30, rng), changed(texts[-1], 90, rng), [*texts[-3][:8], "x"]]
    joined = [" ".join(t) for t in texts]
    joined += [None, "", "\t \n", joined[0].upper(), joined[-4], "one", "ONE"]
    ids = rng.sample(range(10_000), len(joined))
    return list(zip(ids, joined, strict=True))


@pytest.mark.parametrize(("operator", "width", "percent"), [(group_near_copies, 5, 85), (link_similar, 4, 85), (group_near_copies, 5, 80), (link_similar, 5, 80)])
def test_groups_equal_those_of_all_pairs(spark, rows, operator, width, percent):
    sets = {i: shingles(t, width) for i, t in rows}
    want = components(sets, percent)
    docs = spark.createDataFrame([(i, t, "mine") for i, t in rows], "doc_id long, text string, node string")
    got = operator(docs, width, percent).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), want[i]) for i, s in sets.items()}
    if "kept" in got[0]:
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_rows_that_repeat_or_lack_an_id(spark, rows):
    text = rows[0][1]
    docs = spark.createDataFrame([(5, text), (5, text), (None, text), (3, text + " end"), (None, "alone here"), (None, None)], "doc_id long, text string")
    got = sorted((tuple(r) for r in group_near_copies(docs).collect()), key=str)
    n = len(shingles(text, 5))
    assert got == sorted([(5, n, 3, False)] * 2 + [(None, n, 3, False), (3, n + 1, 3, True), (None, 1, None, True), (None, 0, None, True)], key=str)
    assert group_near_copies(docs.limit(0)).count() == 0


@pytest.mark.parametrize("n", [6, 40, 1000, 100_000])
@pytest.mark.parametrize("similarity", [0.0, 0.5, 0.9])
def test_registers_estimate_the_similarity(n, similarity):
    rng = np.random.default_rng(n)
    found = []
    for _ in range(30):
        both = rng.integers(-(2**63), 2**63 - 1, int(2 * n / (1 + similarity)))
        shared = int(round(len(both) * similarity))
        half = (len(both) - shared) // 2
        a, b = np.sort(both[: shared + half]), np.sort(np.concatenate([both[:shared], both[shared + half :]]))
        rows = registers([a, b])
        found.append(float(estimated_similarity(rows[:1], rows[1:], np.array([len(a)]), np.array([len(b)]))[0]) - shared / len(both))
    assert abs(np.mean(found)) < (0.1 if n == 6 else 0.05)


def test_links_hold_in_families_of_unlike_sets(spark):
    """A family may be any collection of sets, even one without a common core."""
    rng = random.Random(8)
    sets = {i: frozenset(rng.sample(range(60), rng.randint(5, 40))) for i in range(150)}
    sets |= {i: frozenset(list(sets[i - 150])[1:]) for i in range(150, 200)}
    rows = [(i % 2, i, len(s), 0, sorted(s)) for i, s in sets.items()]
    links = links_within(spark.createDataFrame(rows, "family long, node long, n int, alone int, shingles array<long>"), 80).collect()
    assert all(100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) for a, b in links)
    for family in (0, 1):
        own = {i: s for i, s in sets.items() if i % 2 == family}
        label = {i: i for i in own}
        for _ in own:
            for a, b in links:
                if a in own:
                    label[a] = label[b] = min(label[a], label[b])
        assert label == components(own, 80)


def test_a_join_stores_less_than_its_texts(spark, tmp_path, monkeypatch):
    """Each text shares a passage with another one, which isn't enough for a link; whole sets of shingles would take more room than the texts."""
    rng = random.Random(12)
    prose = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passages = [prose(500) for _ in range(30)]
    texts = [" ".join(passages[i % 30] + prose(500)) for i in range(60)]
    monkeypatch.setattr("souk.llm.scratch.ensure_checkpoint_dir", lambda _: str(tmp_path))
    got = link_similar(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), 4, 85).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(i, 997, i) for i in range(60)}
    assert sum(f.stat().st_size for f in Path(tmp_path).rglob("*.parquet")) < sum(map(len, texts)) / 2


def test_rows_chosen_by_id(spark):
    rows = spark.createDataFrame([(i, str(i)) for i in [*range(5000), 7, None]], "doc_id long, text string")
    ids = spark.createDataFrame([(i,) for i in [*range(0, 9000, 7), 7, None]], "doc_id long")
    want = sorted([*range(0, 5000, 7), 7])
    assert sorted(r.doc_id for r in only_ids(rows, ids, "doc_id").collect()) == want
    nearly = mostly_ids(rows, ids, "doc_id").where("doc_id is not null")
    assert nearly.join(ids, "doc_id", "left_semi").count() == len(want)
    assert nearly.count() < len(want) + 10
