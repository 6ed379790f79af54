"""Each stage of the corpus pipeline, and the rules it rests on. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from souk.llm.quality import clean_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeinorst", k=rng.randint(2, 8))) for _ in range(n)]
    return "\n".join(" ".join(words[i : i + 12]) + "." for i in range(0, n, 12))


def table(spark, texts, schema=SCHEMA):
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), "mine") for i, t in texts], schema)


def test_quality_keeps_ordinary_short_lines_and_own_columns(spark):
    text = "\n".join(["# Results", "Sales rose 5%.", "It cost $5.", "AT&T said no.", "* green apples", prose(1, 120)])
    got = corpus_pipeline.keep_good_text(spark, table(spark, [(1, text), (2, "too short"), (3, None)]), "").collect()
    assert [tuple(r) for r in got] == [(1, text, "en", "web", len(text), "mine")]
    line = "$$ ## ** buy ** ## $$ now"
    assert clean_documents(table(spark, [(1, f"{line}\n{text}")])).first().text == text


def test_one_document_of_each_group_stays(spark):
    a, b = prose(2, 100), prose(3, 100)
    rows = [(1, a), (2, a), (2, b), (3, a + " end"), (4, None), (5, ""), (5, ""), (None, a)]
    got = corpus_pipeline.keep_one_of_similar(spark, table(spark, rows), "")
    assert got.columns == table(spark, []).columns
    assert sorted(((r.doc_id, r.text) for r in got.collect()), key=str) == sorted([(1, a), (2, a), (2, b), (4, None), (5, ""), (None, a)], key=str)


def test_documents_with_a_benchmark_item_go(spark, scratch_dir):
    folder, item = f"{scratch_dir}/benchmark_only", prose(4, 60)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = [(1, f"{prose(5, 80)} {item}"), (2, prose(6, 200)), (3, None)]
    assert {r.doc_id for r in corpus_pipeline.drop_contaminated(spark, table(spark, rows), folder).collect()} == {2, 3}


def test_mix_repeats_documents_up_to_its_target(spark):
    rows = [(i, prose(i, 40 + i), "en", "ab"[i % 2], 0, "mine") for i in range(60)]
    docs = spark.createDataFrame(rows, SCHEMA)
    size = lambda r: len(r.text.split())
    got = corpus_pipeline.mix_to_weights(spark, docs, "").collect()
    total = sum(len(r[1].split()) for r in rows)
    assert abs(sum(map(size, got)) - 1.5 * total) <= 2 * 100 and {r.doc_id for r in got} <= set(range(60))


def test_tokens_equal_the_tokenizers_own(spark):
    """Lower-casing turns a dotted capital I into two characters, of which the second belongs to what follows."""
    tokenizers = pytest.importorskip("tokenizers")
    rng = random.Random(7)
    texts = ["KENDİSİ. İ, İ.İ! x̂."] + ["".join(rng.choices("aİıIéß.,!?%$ ́Ж漢1_-'", k=30)) for _ in range(300)]
    encode = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).encode
    got = {r.doc_id: r.n_tokens for r in corpus_pipeline.write_tokens(spark, table(spark, enumerate(texts)), "").collect()}
    assert got == {i: len(encode(t, add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}
