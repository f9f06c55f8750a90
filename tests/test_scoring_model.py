"""The live scoring path with the offline keyword model, end to end."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from plaudit.operators import scoring
from plaudit.plans import inputs, scoring as scoring_plans


def test_model_answers_round_trip(spark, sf001):
    decoded = inputs.decoded(spark, sf001)
    catalog = inputs.catalog(spark, sf001)
    answers = scoring_plans.score_reviews(spark, sf001).select(
        (F.unix_seconds("window_start") * 1000 + F.col("request_pos")).alias("answer_id"),
        "window_start", "answered_at", "call_error", "envelope",
    )
    assert answers.where("call_error IS NOT NULL").count() == 0
    requests = scoring.split_requests(decoded)
    assert requests.where(f"reviews_sent > {scoring.ScoringSettings().max_rows_per_request}").count() == 0
    assert requests.agg(F.sum("reviews_sent")).first()[0] == decoded.count()

    parsed = scoring.parse_answers(answers, catalog)
    assert parsed.where("NOT usable").count() == 0
    joined = scoring.join_originals(scoring.explode_items(parsed), decoded)
    assert joined.where("NOT matched").count() == 0

    stand_in = scoring.keyword_stand_in_scoring(decoded, catalog).join(
        decoded.select("msg_partition", "msg_offset", "msg_time"), ["msg_partition", "msg_offset"]
    )
    first = (
        stand_in.withColumn("window_start", scoring.window_start_of(F.col("msg_time"), 30))
        .groupBy("window_start", "id")
        .agg(F.min_by(F.struct("product", "sentiment_score"), F.struct("msg_time", "msg_partition", "msg_offset"))
             .alias("m"))
    )
    expected_by_message = stand_in.where("product IS NOT NULL").select("id", "product", "sentiment_score")
    got = joined.select("id", "product", "sentiment_score")
    assert got.exceptAll(expected_by_message.join(got.select("id").distinct(), "id")).count() == 0
    assert first.where("m.product IS NULL").count() + joined.select("window_start", "id").distinct().count() >= \
        first.count()


def test_large_catalog_path_gives_the_same_items(spark, data_root, monkeypatch):
    tables = f"{data_root}/odd"
    answers, catalog = inputs.answers(spark, tables), inputs.catalog(spark, tables)
    inline = scoring.explode_items(scoring.parse_answers(answers, catalog))
    monkeypatch.setattr(scoring, "MAX_INLINE_CODES", 0)
    joined = scoring.explode_items(scoring.parse_answers(answers, catalog))
    assert inline.count() == joined.count() > 0
    assert inline.exceptAll(joined).count() == 0


def test_many_long_prompts_take_little_memory(spark):
    requests = spark.range(4000, numPartitions=1).select(
        F.timestamp_seconds("id").alias("window_start"), F.lit(0).alias("request_pos"), F.lit(1).alias("reviews_sent"),
        F.repeat(F.lpad(F.col("id").cast("string"), 10, "0"), 10_000).alias("prompt"),
    )
    # A model that answers with its process's memory in MB.
    def model():
        return lambda prompt: str(int(Path("/proc/self/statm").read_text().split()[1]) * 4096 >> 20)

    used = [int(r.envelope) for r in scoring.score_reviews(requests, model).select("envelope").collect()]
    assert len(used) == 4000
    assert max(used) < 400, max(used)
