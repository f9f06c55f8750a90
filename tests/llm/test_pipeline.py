"""The corpus pipeline on a small made-up corpus in which every stage has something to do."""

from __future__ import annotations

from random import Random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up prose: 0-39 clean, then near copies, a repeated passage, benchmark text, and texts without a language."""
    random = Random(8)
    words = [a + b + c for a in "ba ko ti mu re".split() for b in "n s l".split() for c in "a e o ir".split()]

    def prose(n):
        return " ".join(random.choices(words, k=n))

    texts = {i: prose(120) for i in range(40)}
    passage, item = prose(60), prose(30)
    texts |= {100 + i: texts[i] + " more" for i in range(5)} | {105: texts[5]}
    texts |= {200: prose(100) + "\n" + passage, 201: prose(100) + "\n" + passage + "\n" + prose(20)}
    texts |= {300: prose(50) + " " + item, 400: None, 401: "", 402: "12 34 ... 56"}
    rows = [(i, t, None if i % 7 == 0 else "xx", "made up", None if t is None else len(t)) for i, t in texts.items()]
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_every_stage(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {r.doc_id: r.text for r in docs.collect()}
    gone = {"language": {400, 401, 402}, "near duplicates": {100, 101, 102, 103, 104, 105}, "repeated passages": set(), "benchmarks": {300}}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        rows = {r.doc_id: r for r in docs.collect()}
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert left.keys() - rows.keys() == gone[name], name
        changed = {i for i, r in rows.items() if r.text != left[i]}
        assert changed == ({201} if name == "repeated passages" else set()), name
        assert all(r.n_chars == len(r.text) for r in rows.values())
        left = {i: r.text for i, r in rows.items()}
    assert 119 <= len(left[201].split()) <= 121


def test_whole_run(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in rows} == {*range(40), 200, 201}
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 2048


def test_empty_corpus(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
