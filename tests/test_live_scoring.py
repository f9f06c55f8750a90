"""Live scoring asks a model once for every review, also when batches fail, repeat or arrive out of order."""

from __future__ import annotations

import json
import os
import shutil
from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from plaudit.operators import scoring
from plaudit.plans import inputs
from plaudit.plans import scoring as scoring_plans
from plaudit.sources.topic import MESSAGE_SCHEMA
from plaudit.streaming import live, seen


def expected_items(spark, tables):
    """Per window, the answered messages in arrival order with their window's first text of that id."""
    stand_in = scoring_plans.inputs.decoded(spark, tables)
    answers = {(r.msg_partition, r.msg_offset): r for r in scoring.keyword_stand_in_scoring(stand_in, inputs.catalog(spark, tables)).collect()}
    windows = defaultdict(list)
    for r in stand_in.withColumn("w", scoring.window_start_of(F.col("msg_time"), 30)).collect():
        windows[r.w].append(r)
    rows = []
    for window, messages in windows.items():
        messages.sort(key=lambda r: (r.msg_time, r.msg_partition, r.msg_offset))
        first = {}
        for r in messages:
            first.setdefault(r.id, r)
        answered = [(r.id, answers[r.msg_partition, r.msg_offset]) for r in messages if answers[r.msg_partition, r.msg_offset].product]
        for k, (i, a) in enumerate(answered):
            weight = round((3 if first[i].verified_purchase else 1) * (10 + first[i].reviewer_reputation) * 5) / 100
            rows.append((window, k, i, a.product, a.sentiment_score, first[i].body, first[i].timestamp, weight))
    return sorted(rows)


def model_that_counts(catalog, folder):
    """The keyword model, noting every request it gets."""
    make = scoring.keyword_model_factory(catalog)

    def build():
        model = make()

        def call(prompt):
            with open(os.path.join(folder, "calls"), "a") as out:
                out.write(f"{crc32(prompt.encode())}\n")
            return model(prompt)

        return call

    return build


def calls(folder):
    path = os.path.join(folder, "calls")
    return Counter(open(path).read().split()) if os.path.exists(path) else Counter()


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_items_of_every_window(spark, data_root, tables, tmp_path):
    got = live.live_scoring_job(spark, f"{data_root}/{tables}", root=str(tmp_path))
    assert sorted(tuple(r) for r in got.collect()) == expected_items(spark, f"{data_root}/{tables}")


def test_answers_have_ids_of_their_own(spark, sf0001, tmp_path):
    live.live_scoring_job(spark, sf0001, root=str(tmp_path))
    log = spark.read.parquet(f"{tmp_path}/out/analysed_log")
    assert log.count() == log.select("answer_id", "item_pos").distinct().count()
    assert log.groupBy("answer_id").agg(F.count_distinct("window_start").alias("n")).where("n > 1").count() == 0


def test_late_messages_of_a_scored_window(spark, sf0001, tmp_path):
    """A message that comes after its window was scored is sent alone; its answer follows the others."""
    catalog = inputs.catalog(spark, sf0001)
    scorer = live.LiveScoring(spark, str(tmp_path), catalog, scoring.keyword_model_factory(catalog))
    first = inputs.decoded(spark, sf0001).orderBy("msg_time").first()
    value = spark.read.parquet(f"{sf0001}/review_messages.parquet").where(f"msg_offset = {first.msg_offset} and msg_partition = {first.msg_partition}").first().msg_value
    alias = catalog.selectExpr("explode(aliases) AS alias").where("alias != ''").first().alias
    review = json.loads(value) | {"body": f"{alias} great"}

    def batch(*offsets):
        rows = [(o, 0, first.msg_time, json.dumps(review | {"id": o})) for o in offsets]
        return spark.createDataFrame(rows, MESSAGE_SCHEMA)

    scorer.handle(batch(1, 2), 0)
    scorer.close()
    scorer.handle(batch(2, 3, 3), 1)
    scorer.close()
    assert [(r.item_pos, r.id) for r in scorer.analysed_items().orderBy("item_pos").collect()] == [(0, 1), (1, 2), (2, 3)]


def test_read_offsets_stay_small(spark, tmp_path, monkeypatch):
    """Batches of offsets in any order, with copies: each comes through once, and ranges merge."""
    monkeypatch.setattr(seen, "BLOCK_BITS", 4)
    messages = seen.SeenMessages(spark, str(tmp_path))
    got = []
    for k, offsets in enumerate([[*range(0, 40), 5, 5], [60, 62, 3, 39, 41], [*range(40, 64), 63]]):
        batch = spark.createDataFrame([(o, p, None, "v") for o in offsets for p in (0, 1)], MESSAGE_SCHEMA)
        for _ in range(2):
            rows = [(r.msg_partition, r.msg_offset) for r in messages.new_messages(batch, k).collect()]
            messages.release()
        got += rows
    assert sorted(got) == [(p, o) for p in (0, 1) for o in range(64)]
    assert sorted(tuple(r) for r in messages.ranges().collect()) == [(p, b, 16 * b, 16 * b + 15) for p in (0, 1) for b in range(4)]


def test_requests_of_many_blocks_are_built_once(spark, sf0001, tmp_path, monkeypatch):
    one = live.live_scoring_job(spark, sf0001).collect()
    monkeypatch.setattr(live, "STORED_REQUESTS", 8)
    many = live.live_scoring_job(spark, sf0001, root=f"{tmp_path}/live").collect()
    assert sorted(one) == sorted(many)
    stored = spark.read.parquet(f"{tmp_path}/live/requests")
    assert stored.select("block").distinct().count() > 1
    assert stored.count() == spark.read.parquet(f"{tmp_path}/live/answers").where("step % 2 = 0").count()
