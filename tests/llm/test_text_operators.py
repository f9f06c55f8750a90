"""Operators on documents against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import re
from itertools import combinations
from random import Random
from time import monotonic

import pytest

from plaudit.llm import decontamination, language, licenses, near_duplicates, repeats

SCHEMA = "doc_id long, text string, lang string, n_words string"


@pytest.fixture(scope="module")
def rows():
    """Random made-up prose with exact copies, near copies, shared passages, nulls, empty and very short texts."""
    random = Random(5)
    vocabulary = [a + b for a in "ba ko ti mu ré".split() for b in "n s ll x".split()]
    texts = [" ".join(random.choices(vocabulary, k=random.randint(1, 120))) for _ in range(40)]
    passage = " ".join(random.choices(vocabulary, k=30))
    texts += [t + "\n" + passage for t in texts[:6]] + texts[6:12]
    for text in texts[12:20]:
        words = text.split(" ")
        words[len(words) // 2] = "changed"
        texts.append(" ".join(words))
    texts += [None, "", " \n ", "one", "one two", "ban " * 3000, texts[3].upper()]
    return [(i, t, None if i % 9 == 0 else "en", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def runs(tokens, n):
    return [tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)]


@pytest.mark.parametrize("range_bytes", [24 << 20, 20])
def test_cut_repeated_text(docs, rows, monkeypatch, range_bytes):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(repeats, "RANGE_BYTES", range_bytes)
    got = {r.doc_id: r for r in repeats.cut_repeated_text(docs, single_spaces=True).collect()}
    first = {}
    for i, text, *_ in rows:
        for run in runs(words(text), 13):
            first.setdefault(run, i)
    for i, text, *_ in rows:
        tokens = words(text)
        gone = set()
        for k, run in enumerate(runs(tokens, 13)):
            if first[run] < i:
                gone |= set(range(k, k + 13))
        kept = " ".join(t for k, t in enumerate(tokens) if k not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].text) == (len(tokens), len(gone), None if text is None else kept)


def test_clean_texts_keep_their_layout(spark):
    docs = spark.createDataFrame([(1, " a\n\n b  c ")], "doc_id long, text string")
    assert repeats.cut_repeated_text(docs).first().text == " a\n\n b  c "


@pytest.mark.parametrize("cluster", [2_000_000, 50])
def test_near_duplicates(docs, rows, monkeypatch, cluster):
    monkeypatch.setattr(near_duplicates, "CLUSTER_SHINGLES", cluster)
    got = {r.doc_id: r for r in near_duplicates.group_near_duplicates(docs, shingle=3, percent=85).collect()}
    sets = {}
    for i, text, *_ in rows:
        tokens = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = set(runs(tokens, min(3, len(tokens)))) if tokens else set()
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("size", [32 << 20, 200])
def test_benchmark_text(spark, docs, rows, monkeypatch, size):
    monkeypatch.setattr(decontamination, "BENCHMARK_BYTES", size)
    items = [(1, rows[40][1][-150:]), (2, rows[1][1]), (3, "one two"), (4, None), (5, ""), (6, "ban " * 40 + "end"), (7, "ban " * 14)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.find_benchmark_text(docs, benchmark).collect()}

    def tokens(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())

    windows = {}
    for item, text in items:
        for run in runs(tokens(text), min(13, len(tokens(text)))) if tokens(text) else []:
            windows.setdefault(run, set()).add(item)
    for i, text, *_ in rows:
        hit, found = set(), set()
        for n in {len(w) for w in windows}:
            for k, run in enumerate(runs(tokens(text), n)):
                if run in windows:
                    hit |= set(range(k, k + n))
                    found |= windows[run]
        assert (got[i].n_words, got[i].n_hit, sorted(got[i]["items"])) == (len(tokens(text)), len(hit), sorted(found))


def test_benchmark_text_that_repeats_itself(spark):
    """A million equal words against ten thousand take as long as any other text."""
    docs = spark.createDataFrame([(1, "0 " * 1_000_000 + "end")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "0 " * 10_000)], "item_id long, text string")
    begin = monotonic()
    found = decontamination.find_benchmark_text(docs, benchmark).first()
    assert (found.n_hit, found["items"], found.spans) == (1_000_000, [1], [(0, 1_000_000)]) and monotonic() - begin < 30


@pytest.mark.parametrize("seed", range(3))
def test_benchmark_text_of_few_words(spark, seed):
    """Random made-up texts of two words share passages in every way."""
    random = Random(seed)
    texts = ["".join(random.choices(["a ", "b "], [9, 1], k=random.randint(0, 90))) for _ in range(60)]
    items = ["".join(random.choices(["a ", "b "], [9, 1], k=random.randint(1, 40))) for _ in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for r in decontamination.find_benchmark_text(docs, benchmark).collect():
        tokens, hit, found = r.text.split(), set(), set()
        for item, text in enumerate(items):
            known = runs(text.split(), min(13, len(text.split())))
            for k, run in enumerate(runs(tokens, len(known[0]))):
                if run in known:
                    hit |= set(range(k, k + len(run)))
                    found.add(item)
        assert (r.n_hit, sorted(r["items"])) == (len(hit), sorted(found))
        assert hit == {k for s in r.spans for k in range(s.first, s.end)}


def test_licenses(spark):
    texts = [
        "x All Rights\nReserved. all rights reserved",
        "Released under the MIT license",
        "general public notice",
        None,
        "",
        "under CC BY",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert [got[i].n_base for i in range(6)] == [2, 0, 0, 0, 0, 1]
    assert (got[0].first_word, got[0].last_word, got[0].base_labels) == (1, 4, ["reserved"])
    assert got[1].labels == ["mit"] and got[1].spans[0].coverage == 1 and not got[2].labels


def test_language(spark):
    english = "the cat and the dog went to the old house with their friends "
    german = "der hund und die katze gingen mit ihren freunden in das alte haus "
    taught = spark.createDataFrame([(english * 5, "en"), (german * 5, "de"), (None, "en"), ("x", None)], "text string, lang string")
    model = language.train(taught)
    texts = [("their dog went with the cat",), ("das haus und der hund",), (None,), ("",), ("12 !",)]
    got = language.identify_language(spark.createDataFrame(texts, "text string").coalesce(1), model).collect()
    assert [r.lang_pred for r in got] == ["en", "de", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in got)
    nothing = language.train(taught.limit(0))
    assert {r.lang_pred for r in language.identify_language(spark.createDataFrame(texts, "text string"), nothing).collect()} == {"und"}


def test_learning_from_a_sample(spark):
    """A bound on a language's texts leaves smaller languages whole, and its own texts are still known."""
    english = [(f"the cat number {i} and the dog went to the old house with their friends", "en") for i in range(2000)]
    taught = spark.createDataFrame([*english, ("der hund und die katze gingen in das alte haus", "de")], "text string, lang string")
    texts = spark.createDataFrame([("their dog went with the cat",), ("das haus und der hund",), (None,), ("12",)], "text string")
    model = language.train(taught, texts=50)
    assert [r.lang_pred for r in language.identify_language(texts.coalesce(1), model).collect()] == ["en", "de", "und", "und"]
    assert language.keep_known_languages(texts, model).count() == 2


def test_small_languages_beside_large_ones(spark):
    """Twenty languages of made-up noise with 65,536 frequent runs each leave small ones their own; a model in parts gives equal results."""
    noise = "array_join(transform(sequence(1, 10000), i -> md5(concat(id, '-', i))), '')"
    large = spark.range(20).selectExpr(f"translate({noise}, '0123456789', 'ghijklmnop') AS text", "concat('x', id) AS lang")
    taught = large.unionByName(spark.createDataFrame([("το σπίτι και η θάλασσα", "el"), ("дом и море", "ru")], "text string, lang string"))
    texts = spark.createDataFrame([("η θάλασσα",), ("море",), (None,)], "text string").coalesce(1)
    found = language.identify_language(texts, language.train(taught)).collect()
    assert [r.lang_pred for r in found] == ["el", "ru", "und"]
    assert str(found) == str(language.identify_language(texts, language.train(taught, part_grams=500_000)).collect())


def test_empty_tables(docs):
    none = docs.limit(0)
    assert repeats.cut_repeated_text(none).count() == 0
    assert near_duplicates.group_near_duplicates(none).count() == 0
    assert decontamination.find_benchmark_text(none, none.selectExpr("doc_id AS item_id", "text")).count() == 0
