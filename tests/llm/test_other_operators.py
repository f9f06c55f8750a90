"""Packing, chat formatting, search, token files and URLs on small made-up rows."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plaudit.llm import chat, packing, search, token_files, urls


def test_packing(spark):
    texts = ["word " * n for n in (1, 5, 70, 3000)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.cut_into_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = packing.pack(pieces).collect()
    assert Counter(r.doc_id for r in rows) == {0: 1, 1: 1, 2: 1, 3: 2, 4: 1, 5: 1}
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert len(sequences) == 2 and max(sequences.values()) <= 2048
    assert packing.pack(pieces.limit(0)).count() == 0


@given(st.dictionaries(st.integers(1, 64), st.integers(1, 300), max_size=12))
def test_packing_places_every_piece(histogram):
    placed = Counter()
    for configuration, n in packing.solve(histogram, 64, rounds=20):
        assert sum(configuration) <= 64
        for length in configuration:
            placed[length] += n
    assert placed == histogram


@pytest.mark.parametrize("times", [1, 100])
def test_packing_is_done_by_the_program(monkeypatch, times):
    """Of made-up lengths, few and many of each, most go into gapless configurations, and sequences are no more than with best fit alone."""
    lengths = np.minimum(np.random.default_rng(4).lognormal(5.5, 1.2, 8000).astype(int) + 1, 2047)
    histogram = {length: times * n for length, n in Counter(lengths.tolist()).items()}
    best_fit, rest = packing._best_fit, []
    monkeypatch.setattr(packing, "_best_fit", lambda left, size: rest.append(left.sum()) or best_fit(left, size))
    sequences = sum(n for _, n in packing.solve(histogram, 2048))
    alone = sum(n for _, n in best_fit(np.bincount(lengths, minlength=2049) * times, 2048))
    assert sum(rest) < 0.4 * len(lengths) * times and sequences <= alone


# Made-up turns from pieces that the template itself uses.
_PIECES = st.lists(st.sampled_from(["### ", "</turn>", "\\", "\n", "user:", "é", "a"])).map("".join)


@given(st.lists(st.builds(chat.Turn, _PIECES, _PIECES), max_size=4))
def test_chat_round_trip(turns):
    formatted = chat.render(turns)
    assert chat.parse(formatted) == turns


def test_search(spark):
    random = np.random.default_rng(3)
    vectors = [(i, (random.normal(size=8) * (1 + i % 7)).tolist()) for i in range(300)]
    vectors += [(400 + i, vectors[0][1]) for i in range(20)] + [(500, None), (501, [None] * 8), (502, [float("nan")] * 8)]
    got = search.top_products(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"), "vec_id % 50 = 0").collect()
    usable = {i: np.floor(256 * np.array(v)) for i, v in vectors if i < 500}
    expected = []
    for q in [i for i in usable if i % 50 == 0]:
        best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:5]
        expected += [(q, k, i, -s) for k, (s, i) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in got) == sorted(expected)


def test_token_files(spark, tmp_path):
    tokens = [5, 6, 0, 0, 7, 8, 9, 1, 2, 0, 3]
    np.array(tokens, "<u2").tofile(tmp_path / "a.bin")
    np.array([4, 0], "<u2").tofile(tmp_path / "b.bin")
    (tmp_path / "c.bin").touch()
    for block in (4, 6, 1 << 20):
        rows = token_files.document_token_counts(spark, f"file:{tmp_path}", dtype="<u2", block_bytes=block).collect()
        got = sorted((r.file[-5], r.doc, r.start, r.n_tokens, r.closed) for r in rows)
        assert got == [("a", 0, 0, 2, True), ("a", 1, 3, 0, True), ("a", 2, 4, 5, True), ("a", 3, 10, 1, False), ("b", 0, 0, 1, True)]


def test_written_token_files(spark, tmp_path):
    texts = [("two words",), (None,), ("",), ("word " * 50,)]
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(spark.createDataFrame(texts, "text string").coalesce(1), str(tmp_path), tokenizer, dtype="<u2")
    rows = token_files.document_token_counts(spark, f"file:{tmp_path}", dtype="<u2").orderBy("doc").collect()
    encode = Tokenizer.from_file(tokenizer).encode
    assert [r.n_tokens for r in rows] == [len(encode(t or "", add_special_tokens=False).ids) for t, in texts]


def test_urls(spark):
    addresses = ["http://A.free.net/x", "https://example.net/en/1?q", "http://cheappills.org/", "http://garden.org/fr/", None, "no address"]
    pages = spark.createDataFrame([(i, u, "cheap garden news pills") for i, u in enumerate(addresses)], "page_id long, url string, html string")
    rules = [("block", "net/"), ("allow", "example.net/en/")]
    got = {r.page_id: r for r in urls.filter_urls(pages, rules, urls.train(pages)).collect()}
    assert (got[0].host, got[0].path, got[0].rule, got[0].verdict) == ("a.free.net", "/x", "net/", "block")
    assert (got[1].rule, got[1].verdict) == ("example.net/en/", "allow")
    assert got[2].words[:2] == ["cheap", "pills"] and got[2].verdict == "block"
    assert [got[i].verdict for i in (3, 4, 5)] == ["allow"] * 3 and got[4].host == got[5].path == ""


def test_urls_know_rare_words(spark):
    """A host that is one rare word stays whole beside 210,000 more frequent ones and is not split into a telling word."""
    pages = spark.range(70).selectExpr(
        "concat('http://', if(id = 0, 'middlesex', 'garden'), '.example/') AS url",
        "concat_ws(' ', transform(sequence(id * 3000, id * 3000 + 2999), i -> concat('a', i, ' a', i)), 'middle sex', if(id = 0, 'middlesex', '')) AS html",
    )
    got = {r.host: r.words for r in urls.filter_urls(pages, [], urls.train(pages)).collect()}
    assert got["middlesex.example"][0] == "middlesex"
