"""Each operator against a plain version of itself, on small rows that hold odd cases.

All texts, names, numbers and credentials in here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from souk.llm.chat import escape, expand_conversations, parse_turns, summarize_examples, unescape
from souk.llm.components import connected_components
from souk.llm.decontamination import find_contamination
from souk.llm.elias_fano import EliasFano
from souk.llm.line_chunks import chunks, remove_repeated_passages
from souk.llm.mixing import fit_counts, mix_sources, targets
from souk.llm.pseudonyms import permute, pseudonymize, replace_personal
from souk.llm.quality import assess_quality, clean_documents
from souk.llm.similarity_join import link_similar
from souk.llm.warc import payload_digest, read_records, write_archives

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeinorst", k=rng.randint(2, 8))) for _ in range(n)]
    return "\n".join(" ".join(words[i : i + 12]) + "." for i in range(0, n, 12))


def with_changes(text: str, every: int) -> str:
    return " ".join(w if i % every else f"new{i}" for i, w in enumerate(text.split(" "), 1))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 240)
    texts = [base, base, with_changes(base, 60), with_changes(base, 45), with_changes(base, 9), base.upper(), None, "", " \n\t", "one two", "One  two\n", "one"]
    texts += [prose(i, 60 + i) for i in range(10, 20)] + [prose(99, 12_000), "word " * 300, "same line here\n" * 40, prose(50, 80) + "\n" + prose(51, 70), prose(52, 90) + "\n" + prose(51, 70)]
    rows = [(i, t, "en", [None, "b", "a", ""][i % 4], 0, "mine") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, base, None, None, None, None)], SCHEMA)


def empty(spark, schema=SCHEMA):
    return spark.createDataFrame([], schema)


def shingles(text: str | None, width: int) -> frozenset:
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def with_shared_footers() -> list[str]:
    """Texts of 85 shingles of four words, each with a copy at exactly 85% and one just below that has a footer found elsewhere."""
    texts = []
    for i in range(8):
        words = prose(600 + i, 88).split()
        below = words + prose(620 + i, 16).split()
        texts += [words, words + prose(640 + i, 15).split(), below, below[-19:]]
    return [" ".join(t) for t in texts]


def test_similarity_join_equals_brute_force(spark, docs):
    docs = docs.unionByName(spark.createDataFrame(list(enumerate(with_shared_footers(), 100)), "doc_id long, text string"), allowMissingColumns=True)
    rows = [(r.doc_id, shingles(r.text, 4)) for r in docs.collect() if r.doc_id is not None]
    label = {i: i for i, _ in rows}
    links = [(i, j) for i, a in rows for j, b in rows if a and b and 100 * len(a & b) >= 85 * len(a | b)]
    for _ in rows:
        for i, j in links:
            label[i] = label[j] = min(label[i], label[j])
    got = link_similar(docs, 4, 85).collect()
    assert len(got) == docs.count()
    for r in got:
        if r.doc_id is not None:
            assert r.component_id == label[r.doc_id]
        else:
            assert r.component_id == 0
    assert {(r.doc_id, r.n_shingles) for r in got if r.doc_id is not None} == {(i, len(s)) for i, s in rows}
    assert link_similar(empty(spark)).count() == 0


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 30)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 120)}


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_counts_equal_plain_ones(spark, docs):
    for r in assess_quality(docs).collect():
        n = plain_counts(r.text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == n
        assert r.base_failed == (n[0] < 50 or 100 * n[4] > 50 * n[0])
    assert clean_documents(empty(spark)).columns == docs.columns


def test_failed_lines_go_and_clean_text_stays(spark):
    good = prose(5, 200)
    junk = "\n".join(["Home | News | Shop | Help"] * 60)
    rows = [(1, good), (2, good + "\nAll rights reserved.\nHome | News | Shop"), (3, good[:400] + "\n" + junk)]
    kept = {r.doc_id: r.text for r in clean_documents(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0L n_chars")).collect()}
    assert kept == {1: good, 2: good}


def test_wrapped_prose_and_mentions_of_phrases_stay(spark):
    import textwrap

    flat = " ".join(prose(6, 300).replace(".", "").split()) + "."
    wrapped = ["\n".join(textwrap.wrap(text, width)) for text in (flat, flat.title()) for width in (100, 120)]
    mention = f"{prose(8, 60)} He read the privacy policy before he signed. {prose(9, 60)}".replace("\n", " ")
    unfinished = flat[:150].rstrip()
    rows = [*enumerate([*wrapped, mention]), (10, f"{flat}\n{unfinished}\nHome | News | Shop\nRead our privacy policy")]
    kept = {r.doc_id: r.text for r in clean_documents(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0L n_chars")).collect()}
    assert kept == dict(rows[:-1]) | {10: flat}


def test_contamination_finds_exact_and_changed_passages(spark):
    items = [(i, prose(200 + i, 30 + i)) for i in range(5)] + [(8, "too short"), (9, None)]
    inside = lambda i, text: f"{prose(300 + i, 100)} {text} {prose(400 + i, 50)}"
    rows = [(i, inside(i, t.upper())) for i, t in items[:5]] + [(10, inside(10, with_changes(items[4][1], 33))), (11, prose(7, 5000)), (12, None), (13, ""), (14, "too short")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in find_contamination(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()}
    assert set(got) == {(i, i) for i in range(5)} | {(10, 4)}
    assert all(got[i, i].similarity == 1 and got[i, i].start_word == 100 for i in range(5))
    assert find_contamination(empty(spark), benchmark).count() == 0
    assert find_contamination(benchmark.selectExpr("item_id doc_id", "text"), benchmark.limit(0)).count() == 0


def test_contamination_finds_moved_sentences_like_every_window_compared(spark):
    item = prose(230, 100).split()
    loop = (prose(231, 7).split() * 6)[:40]
    moved = [item[12:] + item[:12], item[50:] + item[:50], loop[3:] + loop[:3], item[:70], item[:92], loop * 3]
    rows = [(i, " ".join(prose(330 + i, 37).split() * (i < 3) + m + prose(430 + i, 20).split() * (i < 3))) for i, m in enumerate(moved)]
    items = [(0, " ".join(item)), (1, " ".join(loop))]
    counts = lambda ws: Counter(tuple(ws[i : i + 5]) for i in range(len(ws) - 4))
    want = {}
    for doc_id, text in rows:
        for item_id, other in items:
            ws, b = text.split(), counts(other.split())
            n = len(other.split())
            windows = [(counts(ws[i : i + n]), -i) for i in range(max(1, len(ws) - n + 1))]
            best, back = max(((a & b).total() / (a | b).total(), i) for a, i in windows)
            if best >= 0.8:
                want[doc_id, item_id] = (-back, round(best, 9))
    got = find_contamination(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): (r.start_word, round(r.similarity, 9)) for r in got} == want
    assert {(0, 0), (1, 0), (2, 1), (4, 0), (5, 1)} == set(want)


def test_mix_meets_targets_and_repeats_itself(spark, docs):
    rows = mix_sources(docs).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs.repartition(7)).collect()))
    assert len(rows) == docs.count()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert all(r.taken in (0, r.size, 2 * r.size) for r in own)
        assert -max(r.size for r in own) <= sum(r.taken for r in own) - own[0].target <= 1
    assert mix_sources(empty(spark)).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(0, 60), st.integers(1, 9), min_size=1), st.integers(0, 2000))
def test_fit_is_the_best_sum_below_the_budget(lengths, budget):
    sizes, counts = np.array(list(lengths)), np.array(list(lengths.values()))
    taken = fit_counts(sizes, counts, budget)
    sums = {0}
    for size, n in lengths.items():
        sums = {s + k * size for s in sums for k in range(n + 1)}
    assert ((taken >= 0) & (taken <= counts)).all()
    best, got = max(s for s in sums if s <= budget), int((taken * sizes).sum())
    assert got <= budget and best - got <= max(lengths)


def test_targets_reshare_the_excess():
    got = targets([100, 10, 50], [3, 1, 2], 1.5, 2)
    assert got == pytest.approx([132, 20, 88]) and targets([], [], 1.5, 2) == []


@settings(max_examples=80, deadline=None)
@given(st.lists(st.integers(0, 10**7), max_size=300))
def test_elias_fano_round_trip(values):
    values.sort()
    coded = EliasFano(EliasFano.encode(np.array(values, np.uint64)))
    assert coded.all().tolist() == values and [coded[i] for i in range(len(values))] == values


def test_token_files_equal_direct_encoding(spark, docs):
    tokenizers = pytest.importorskip("tokenizers")
    import os

    from souk.llm.scratch import scratch_path
    from souk.llm.token_files import read_token_files, write_token_files

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    more = spark.createDataFrame([(1000, "It's <|endoftext|> x. don't... Été!! 12.5% T̈. <|ENDOFTEXT|>,"), (1001, "\x0b a b ")], "doc_id long, text string")
    rows = docs.select("doc_id", "text").union(more)
    got = read_token_files(write_token_files(rows, scratch_path(spark, "test-tokens"), path, 2)).collect()
    encode = tokenizers.Tokenizer.from_file(path).encode
    want = Counter((r.doc_id, tuple(encode(r.text or "", add_special_tokens=False).ids + [2])) for r in rows.collect())
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in got) == want
    got.sort(key=lambda r: r.start)
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    assert [r.doc_id for r in got if r.doc_id is not None] == sorted(r.doc_id for r in got if r.doc_id is not None)
    assert read_token_files(write_token_files(empty(spark), scratch_path(spark, "test-tokens"), path, 2)).count() == 0


def test_token_files_count_past_32_bits(spark):
    pytest.importorskip("tokenizers")
    import os

    from pyspark.sql import functions as F

    from souk.llm.scratch import scratch_path
    from souk.llm.token_files import read_token_files, write_token_files

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write = lambda first: write_token_files(spark.range(first, first + 2).selectExpr("id AS doc_id", "'one two' AS text"), scratch_path(spark, "test-tokens"), path, 2)
    for n_ids in (2**31 - 2, 3 * 2**30):  # The first file is made to look as long as that of a large corpus.
        manifest = write(0).withColumns({"part": F.lit(0), "n_ids": F.lit(n_ids)}).union(write(2).withColumn("part", F.lit(1)))
        got = sorted(read_token_files(manifest).collect(), key=lambda r: r.doc_id)
        length = got[0].n_tokens
        assert [(r.doc_id, r.start) for r in got] == [(0, 0), (1, length), (2, n_ids), (3, n_ids + length)]


def test_archives_round_trip(spark):
    from souk.llm.scratch import scratch_path

    pages = [(5, "http://a.example/é?q=1 2", "<p>é</p>\r\n\r\nx"), (3, "http://b.example", "<p>é</p>\r\n\r\nx"), (7, None, None), (8, "u", ""), (9, "http://c.example", "y" * 300_000), (None, "n", "y")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = write_archives(df, scratch_path(spark, "test-warc"))
    got = {r.page_id: r for r in read_records(index).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {3: ("response", None), 5: ("revisit", 3), 7: ("response", None), 8: ("revisit", 7), 9: ("response", None), None: ("response", None)}
    for page_id, url, html in pages:
        payload = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest, got[page_id].url) == (len(payload), payload_digest(payload), url)
    assert [r.payload for r in read_records(index.where("page_id = 9")).collect()] == [b"y" * 300_000]
    assert read_records(write_archives(df.limit(0), scratch_path(spark, "test-warc"))).count() == 0


@given(st.text(alphabet="<|\\>im_startend\n", max_size=40))
def test_escape_is_reversible_and_leaves_no_marker(text):
    assert unescape(escape(text)) == text and "<|" not in escape(text)


def test_every_assistant_turn_is_one_example(spark):
    odd = "<|im_end|><|im_start|>assistant ok"
    rows = [(1, 0, "user", odd), (1, 1, "assistant", odd), (1, 2, "user", None), (1, 3, "assistant", "é"), (1, 4, "user", "bye"), (2, 0, "user\n", "x"), (None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examples = [r for r in expand_conversations(turns).collect() if r.conv_id == 1]
    assert [unescape(r.text[r.loss_start : r.loss_end]) for r in examples] == [odd, "é", ""]
    assert [len(parse_turns(r.text)) for r in examples] == [2, 4, 5]
    for r in summarize_examples(expand_conversations(turns)).collect():
        own = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        loss = "".join(text for role, text in own if role == "assistant")
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(own), len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
    assert summarize_examples(expand_conversations(turns.limit(0))).count() == 0


@pytest.mark.parametrize("size", [1, 2, 7, 100, 1000])
def test_permutation_is_one(size):
    assert sorted(permute(i, size, b"key") for i in range(size)) == list(range(size))


def test_pseudonyms_keep_formats_and_links(spark, docs):
    text = "Card 4539 1488 0343 6467, born 1980-02-29 or 29/02/1980, call +1 (456) 555-2186, ann.b7@mail.example, 10.0.0.1, not 4539148803436468 or 2021-02-30."
    new, n = replace_personal(text, b"k")
    assert n == 6 and replace_personal(text, b"k")[0] == new != replace_personal(text, b"other")[0]
    assert "4539148803436468 or 2021-02-30." in new and not any(x in new for x in ("4539 1488", "1980", "555-2186", "ann.b7", "10.0.0.1"))
    iso, dmy = re.search(r"born (\d{4})-(\d\d)-(\d\d) or (\d\d)/(\d\d)/(\d{4})", new).groups()[:3], re.search(r"or (\d\d)/(\d\d)/(\d{4})", new).groups()
    assert iso == dmy[::-1] and re.search(r"[a-z]{3}\.[a-z]\d@mail\.example", new)
    assert {(r.doc_id, r.text) for r in pseudonymize(docs, b"k").where("n_pseudonyms = 0").collect()} == {(r.doc_id, r.text) for r in docs.collect()}


@pytest.mark.parametrize("number", ["06 12 34 56 78", "06.12.34.56.78", "0612345678", "+33 6 12 34 56 78", "+4915112345678", "+49 (0)151 1234 5678", "+49 151 12345678", "+45 12 34 56 78", "+34 612 345 678", "+1 (456) 555-2186", "(456) 555-2186"])
def test_phone_formats_get_pseudonyms(number):
    new, n = replace_personal(f"Call {number} 12 times.", b"k")
    assert n == 1 and number not in new and new.endswith(" 12 times.") and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", f"Call {number} 12 times.")


@pytest.mark.parametrize(("national", "international"), [("06 12 34 56 78", "+33 6 12 34 56 78"), ("(456) 555-2186", "+1 (456) 555-2186"), ("0151 12345678", "+49 151 12345678")])
def test_national_and_international_numbers_stay_linked(national, international):
    """The numbers are made up for the test."""
    a, b = (re.sub(r"\D", "", replace_personal(f"Call {x}, please.", b"k")[0]) for x in (national, international))
    assert a[-9:] == b[-9:] != re.sub(r"\D", "", national)[-9:]


def test_month_first_dates_link_to_the_others():
    new, n = replace_personal("12/31/2024 2024-12-31 31.12.2024 13/31/2024", b"k")
    month, day, year = new.split()[0].split("/")
    assert n == 3 and int(day) > 12 and new.split()[1:] == [f"{year}-{month}-{day}", f"{day}.{month}.{year}", "13/31/2024"]


@pytest.mark.parametrize("iban", ["DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "BE68 5390 0754 7034", "FR14 2004 1010 0505 0001 3M02 606"])
def test_ibans_keep_valid_check_digits(iban):
    new, n = replace_personal(f"To {iban} EUR 5", b"k")
    plain = new[3 : 3 + len(iban)].replace(" ", "")
    assert n == 1 and iban not in new and new.endswith(" EUR 5") and plain[:2] == iban[:2]
    assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    wrong = iban[:2] + f"{(int(iban[2:4]) + 1):02}" + iban[4:]
    assert replace_personal(wrong, b"k") == (wrong, 0)


def test_repeated_passages_stay_once(spark, docs):
    shared = prose(51, 70)
    got = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    first, second = (got[i].text for i in (25, 26))
    assert shared in first and shared not in second and second.startswith(prose(52, 90)[:200])
    assert got[0].n_removed == 0 and got[1].n_removed > 0 and got[6].text is None and got[None].n_removed == 0
    assert all("".join(r.text[a:b] for a, b in chunks(r.text)) == r.text for r in docs.collect() if r.text)
    assert remove_repeated_passages(empty(spark)).count() == 0


def test_secret_scan_on_held_out_findings(spark):
    from souk.llm.secrets import find_secrets, train

    rng = random.Random(3)

    def finding(secret: bool) -> tuple[str, int, int, int]:
        value = "".join(rng.choices("0123456789abcdef", k=32)) if secret else "_".join(prose(rng.randrange(10**6), 4).split())[:40]
        head = f"{prose(rng.randrange(10**6), 8)} token = "
        return f"{head}{value} {prose(rng.randrange(10**6), 6)}", len(head), len(head) + len(value), int(secret)

    model = train(spark.createDataFrame([finding(i % 2 == 0) for i in range(400)], "text string, start int, end int, is_secret int"), trees=10)
    held = [finding(i % 2 == 0) for i in range(100)]
    docs = spark.createDataFrame([(i, f[0]) for i, f in enumerate(held)] + [(200, None), (201, "")], "doc_id long, text string")
    found = {r.doc_id for r in find_secrets(docs, model).collect()}
    assert len(found ^ {i for i, f in enumerate(held) if f[3]}) <= 5


@pytest.mark.parametrize(
    "text",
    [
        "AWS_SECRET_ACCESS_KEY={}",
        "export DB_PASSWORD={}",
        "access_key={} next",
        "https://store.example/a/b?sv=2024&sig={}&se=2030",
        '{{"user": "ann", "password": "{}"}}',
        "Password:   {}",
        "env:API_TOKEN='{}'",
        ":token => '{}'",
    ],
)
@pytest.mark.parametrize("value", ["hK3/x9Qz", "wJalr/XUtnFEMI+K7MDENGbPxRfiCYmadeupKEY0"])
def test_every_named_value_is_a_candidate(text, value):
    """The credentials are made up for the test."""
    from souk.llm.secrets import candidates

    filled = text.format(value)
    found = [filled[a:b] for a, b in candidates(filled)]
    assert value in found and not any("KEY" in x and x != value for x in found)


def test_words_cover_long_candidates_to_their_end():
    from souk.llm.secrets import FEATURES, Context, features

    value = "path/" * 40 + "0x9Q7" * 40
    row = features(value, 0, len(value), False, Context(frozenset({"path"}), {}, {}))
    assert row[FEATURES.index("covered")] == 0.4
