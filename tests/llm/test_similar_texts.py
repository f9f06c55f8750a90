"""The similarity join against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import re
from itertools import combinations
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from plaudit.llm import similar_texts

SCHEMA = "doc_id long, text string, component_id string"


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def edited(random, text, changes):
    """`text` with some words changed, dropped or added near the end, where fewest shingles change, or anywhere."""
    words = text.split(" ")
    for _ in range(changes):
        at = random.choice([0, len(words) - 1, random.randrange(len(words))])
        words[at : at + random.randint(0, 1)] = random.choice([[], ["new"], [f"n{random.random()}"]])
        words = words or ["one"]
    return " ".join(words)


@pytest.mark.parametrize("percent", [60, 85, 95])
@pytest.mark.parametrize("tile", [2_000_000, 60])
def test_similar_texts(spark, monkeypatch, percent, tile):
    monkeypatch.setattr(similar_texts, "TILE_SHINGLES", tile)
    random = Random(percent)
    vocabulary = [a + b for a in "ba ko ti mu ré".split() for b in "n s ll x".split()]
    texts = [" ".join(random.choices(vocabulary, k=k)) for k in [*range(1, 40), *range(40, 400, 24)]]
    for text in texts[5:]:
        texts += [edited(random, text, 1 + len(text) // 200) for _ in range(3)]
    passage = " ".join(random.choices(vocabulary, k=25))
    texts += [passage + " " + " ".join(random.choices(vocabulary, k=8)) for _ in range(30)]
    texts += [None, "", " \n ", "one", "ONE", "one two", "ban " * 3000, texts[9].upper(), texts[9], texts[50] + "\n"]
    docs = spark.createDataFrame([(3 * i, t, "clash") for i, t in enumerate(texts)], SCHEMA).repartition(6)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts.join_similar_texts(docs, percent=percent).collect()}

    sets = {3 * i: shingles(t, 4) for i, t in enumerate(texts)}
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    assert len(set(group.values())) < len(group) - 20
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_empty_table(spark):
    assert similar_texts.join_similar_texts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_texts_and_sets_are_not_written(spark, tmp_path):
    random = Random(1)
    texts = [" ".join(f"w{random.randrange(10**6)}" for _ in range(3000)) for _ in range(100)]
    docs = spark.createDataFrame([(i, t + tail, "") for i, t in enumerate(texts) for tail in ("", " more")], SCHEMA)
    docs = docs.withColumn("doc_id", F.monotonically_increasing_id())
    docs.write.parquet(f"{tmp_path}/docs")
    folder = Path(re.sub("^file:", "", spark.sparkContext.getCheckpointDir()))
    size = lambda: sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())
    before = size()
    found = similar_texts.join_similar_texts(spark.read.parquet(f"{tmp_path}/docs"))
    assert found.select("component_id").distinct().count() == 100
    assert size() - before < 2 * sum(map(len, texts)) / 4
