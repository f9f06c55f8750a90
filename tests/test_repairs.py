"""Repairs, backfill, backtest and alias mentions against plain Python over all rows."""

from __future__ import annotations

import json
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from plaudit.operators import drops, scoring
from plaudit.plans import detection, ingest, inputs, repairs
from plaudit.plans import scoring as scoring_plans
from plaudit.settings import DetectorSettings
from plaudit.sources import stores
from plaudit.sources.topic import MESSAGE_SCHEMA

TABLES = ["sf0.001", "odd"]


@pytest.mark.parametrize("tables", TABLES)
def test_alias_mentions(spark, data_root, tables):
    folder = f"{data_root}/{tables}"

    def plain(text):
        return re.sub("[ \t\r\n]+", " ", text.lower())

    aliases = {(r.product_code, plain(a).strip(" ")) for r in inputs.catalog(spark, folder).collect() for a in r.aliases if a and plain(a).strip(" ")}
    patterns = {a: re.compile(rf"(?<![^\W_]){re.escape(a)}(?![^\W_])") for _, a in aliases}
    counts = defaultdict(lambda: [0, 0])
    named = defaultdict(lambda: [0, 0])
    for r in inputs.decoded(spark, folder).select("product", "body").collect():
        found = {a for a, p in patterns.items() if p.search(plain(r.body))}
        products = {p for p, a in aliases if a in found}
        for p, a in aliases:
            if a in found:
                counts[p, a][0] += 1
                counts[p, a][1] += p == r.product
        for p in products:
            named[p][0] += 1
            named[p][1] += len(products) > 1
    got = {tuple(r) for r in repairs.product_alias_mentions(spark, folder).collect()}
    assert got == {(p, a, *counts[p, a], *named[p]) for p, a in aliases}


def test_backtest(spark, sf001):
    """Each setting summarises the alerts that the detector raises under it alone."""
    tried = [(60, 15, 20), (30, 15, 15), (30, 30, 30)]
    got = detection.detector_backtest(spark, sf001, tried).collect()
    scores = inputs.scores(spark, sf001)
    products = {r.product for r in scores.select("product").distinct().collect()}
    assert len(got) == len(tried) * len(products)
    expected = set()
    for b, w, t in tried:
        alerts = defaultdict(list)
        for r in drops.detect_drops(scores, DetectorSettings(baseline=b, window=w, threshold=str(t))).collect():
            alerts[r.product].append(r)
        for p in products:
            a = alerts[p]
            idle = sum(r.trigger == "idle" for r in a)
            expected.add((b, w, t, p, len(a), idle, min((r.alert_time for r in a), default=None), max((r.drop_percentage for r in a), default=None)))
    assert {tuple(r) for r in got} == expected and any(r.alerts for r in got)


#: Made-up faults of a message and whether they can be repaired.
FAULTS = [
    ({"extra": 1}, True),
    ({"extra": {"id": [1]}, "sentiment": " negative\n"}, True),
    ({"product": "\t{lower} "}, True),
    ({"product": "no such product"}, False),
    ({"body": None}, False),
    ({"id": "7"}, False),
    ({"sentiment": "NEGATIVE!"}, False),
    ({"timestamp": 1.5}, False),
]


def test_repaired_messages(spark, sf0001):
    catalog = inputs.catalog(spark, sf0001)
    code = catalog.agg(F.min("product_code")).first()[0]
    good = {"id": 7, "product": code, "sentiment": "POSITIVE", "body": "é \"x\"\n", "timestamp": 1000}
    values = [json.dumps(good | {k: v.replace("{lower}", code.lower()) if isinstance(v, str) else v for k, v in f.items()}) for f, _ in FAULTS]
    values += [None, "", "[]", "{", json.dumps(good)[:-1] + ',"id":8,"x":1}', json.dumps(good)[:-1] + ',"x":1,"x":2}']
    rejects = spark.createDataFrame([(i, 0, None, v) for i, v in enumerate(values)], MESSAGE_SCHEMA)
    got = {r.msg_offset: r for r in repairs.repair_messages(rejects, catalog).collect()}
    assert sorted(got) == [i for i, (_, ok) in enumerate(FAULTS) if ok] + [len(values) - 1]
    assert {(r.id, r.product, r.body) for r in got.values()} == {(7, code, good["body"])}
    assert got[1].sentiment == "NEGATIVE"


@pytest.mark.parametrize("tables", TABLES)
def test_reject_repair(spark, data_root, tables, tmp_path):
    folder = f"{data_root}/{tables}"
    got = repairs.reject_repair_job(spark, folder, str(tmp_path)).collect()
    rejects = ingest.reject_quarantine(spark, folder)
    assert sorted((r.msg_partition, r.msg_offset) for r in got) == sorted((r.msg_partition, r.msg_offset) for r in rejects.select("msg_partition", "msg_offset").collect())
    repaired = repairs.repair_messages(rejects, inputs.catalog(spark, folder))
    together = inputs.decoded(spark, folder).unionByName(repaired)
    last = {}
    for r in together.select("id", "msg_time", "msg_partition", "msg_offset").collect():
        last[r.id] = max(last.get(r.id, ()), tuple(r)[1:])
    for r in got:
        assert (r.outcome == "rejected") == (r.id is None)
        if r.id is not None:
            assert (r.outcome == "stored") == (last[r.id][1:] == (r.msg_partition, r.msg_offset))
    stored = stores.StoredTables(spark, str(tmp_path)).read("reviews")
    expected = stores.upsert_reviews(inputs.read(spark, folder, "review_store"), together)
    assert stored.exceptAll(expected).count() == expected.exceptAll(stored).count() == 0
    again = repairs.reject_repair_job(spark, folder, str(tmp_path)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == sum(r.outcome == "rejected" for r in got)


@pytest.mark.parametrize("tables", TABLES)
def test_backfill(spark, data_root, tables, tmp_path):
    folder = f"{data_root}/{tables}"
    catalog = inputs.catalog(spark, folder)
    reviews = {r.id: r for r in ingest.upsert_reviews(spark, folder).collect()}
    analysis = {r.id: tuple(r) for r in scoring_plans.upsert_analysis(spark, folder).collect()}
    due = [r for i, r in reviews.items() if i not in analysis or analysis[i][3] != r.body]
    rows = spark.createDataFrame([(0, i, r.id, r.body) for i, r in enumerate(due)], "msg_partition int, msg_offset long, id long, body string")
    for a in scoring.keyword_stand_in_scoring(rows, catalog).where("product is not null").collect():
        r = reviews[a.id]
        weight = round((3 if r.verified_purchase else 1) * (10 + r.reviewer_reputation) * 5) / 100
        analysis[a.id] = (a.id, a.product, a.sentiment_score, r.body, weight, r.timestamp)
    sent = spark.sparkContext.accumulator(0)
    make = scoring.keyword_model_factory(catalog)

    def counting():
        model = make()

        def call(prompt):
            sent.add(len(json.loads(prompt[prompt.index("\n") + 1 :])))
            return model(prompt)

        return call

    for _ in range(2):
        got = repairs.analysis_backfill_job(spark, folder, counting, str(tmp_path))
        assert sorted(tuple(r) for r in got.collect()) == sorted(analysis.values())
        assert sent.value == len(due)
