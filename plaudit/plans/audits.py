"""Audits of what scoring costs, of who sends the same reviews again, and of drop alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plaudit.functions import json_rules as J
from plaudit.functions import utc_day
from plaudit.operators import drops, scoring
from plaudit.operators.running import running_totals
from plaudit.plans import inputs
from plaudit.plans.ingest import DECODED_REVIEWS_SQL
from plaudit.plans.scoring import PARSED_ITEMS_SQL
from plaudit.session import materialize


def _tokens(kind: str) -> Column:
    """An integer token count of the answer's envelope, 0 when there is none."""
    envelope, path = J.parse(F.col("envelope")), f"$.usage.{kind}"
    return F.coalesce(F.when(J.is_integer(J.field(envelope, path)), J.field_as(envelope, path, "bigint")), F.lit(0))


def scoring_token_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of the scoring window: tokens used, tokens spent on answers that
    scored nothing, scored items and tokens per item."""
    kinds = ["input_tokens", "output_tokens"]
    answers = inputs.answers(spark, tables_dir).select("*", *[_tokens(k).alias(k) for k in kinds])
    parsed = scoring.parse_answers(answers, inputs.catalog(spark, tables_dir), keep=kinds)
    items = F.when(F.col("usable"), F.size("items")).otherwise(0)
    used = F.col("input_tokens") + F.col("output_tokens")
    days = parsed.groupBy(utc_day(F.col("window_start")).alias("day")).agg(
        *[F.sum(k).alias(k) for k in kinds],
        F.sum(F.when(items == 0, used).otherwise(0)).alias("wasted_tokens"),
        F.sum(items).cast("long").alias("scored_items"),
    )
    per_item = F.when(F.col("scored_items") > 0, used.cast("double") / F.col("scored_items"))
    return days.select("*", per_item.alias("tokens_per_item"))


def reviewer_repeat_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reviewer reputation band and UTC arrival day: messages, and how many of them
    repeat the previous version of their review unchanged or edit it.

    The stored row of an id comes before its messages. Texts are compared by digest, so
    they are not shuffled; copies, deduplication and versions share one shuffle by id.
    """
    arrival = ["msg_time", "msg_partition", "msg_offset"]
    fields = ["product", "sentiment", "reviewer_reputation", "verified_purchase", "timestamp"]
    version = F.struct(*fields, F.sha2("body", 256).alias("body")).alias("version")
    messages = inputs.decoded(spark, tables_dir, collapse_copies=False).select("id", *arrival, version)
    stored = inputs.read(spark, tables_dir, "review_store").select("id", version)
    versions = messages.unionByName(stored, allowMissingColumns=True).repartition("id").dropDuplicates(["id", *arrival])
    earlier = F.lag("version").over(Window.partitionBy("id").orderBy(*arrival))
    sent = versions.select("*", earlier.alias("earlier")).where(F.col("msg_time").isNotNull())
    reputation = F.col("version.reviewer_reputation")
    band = (
        F.when(reputation.between(0, 3), "low").when(reputation.between(4, 6), "mid")
        .when(reputation.between(7, 10), "high").otherwise("out")
    )
    counts = sent.groupBy(band.alias("band"), utc_day(F.col("msg_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("version") == F.col("earlier")).alias("resent"),
        F.count_if(F.col("version") != F.col("earlier")).alias("edited"),
    )
    return counts.select("*", ((F.col("resent") + F.col("edited")) / F.col("messages")).alias("repeat_share"))


def alert_sentiment_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop alert: the share of reviews declared NEGATIVE by their senders in the
    alert's window and before it. A higher share in the window confirms the alert; else
    the scoring model may be wrong.

    Running counts at the window's two ends give both shares, so no window is expanded.
    """
    analysed = materialize(inputs.scores(spark, tables_dir))
    alerts = drops.detect_alerts(analysed)
    ends = alerts.select("product", "alert_seq", F.explode(F.array(*[
        F.struct(F.element_at("window_answer_ids", at).alias("answer_id"), F.element_at("window_item_pos", at).alias("item_pos"))
        for at in (1, -1)
    ])).alias("end")).select("product", "alert_seq", "end.*")
    declared = analysed.select(
        *scoring.ORDER_KEY, "product", (F.col("declared_sentiment") == "NEGATIVE").cast("long").alias("negative")
    )
    counts = running_totals(declared, "product", scoring.ORDER_KEY, {"negatives": F.col("negative")})
    found = ends.join(counts, ["product", "answer_id", "item_pos"]).groupBy("product", "alert_seq").agg(
        (F.min("position") - 1).alias("earlier"),
        F.min(F.col("negatives") - F.col("negative")).alias("earlier_negatives"),
        F.max("position").alias("seen"),
        F.max("negatives").alias("seen_negatives"),
    )
    shares = found.select(
        "product",
        "alert_seq",
        ((F.col("seen_negatives") - F.col("earlier_negatives")) / (F.col("seen") - F.col("earlier"))).alias("window_negative_share"),
        (F.col("earlier_negatives") / F.col("earlier")).alias("earlier_negative_share"),
    )
    return shares.withColumn("confirmed", F.col("window_negative_share") > F.col("earlier_negative_share"))


# Reference SQL (DuckDB): tokens per day of the scoring window.
TOKEN_SPEND_SQL = f"""
WITH items AS (SELECT answer_id, count(*) AS n FROM ({PARSED_ITEMS_SQL}) GROUP BY answer_id),
calls AS (
  SELECT window_start, answer_id, CASE WHEN json_valid(envelope) THEN CAST(envelope AS JSON) END AS e FROM scoring_answers),
used AS (
  SELECT CAST(window_start AS DATE) AS day, COALESCE(n, 0) AS n,
         CASE WHEN json_type(e, '$.usage.input_tokens') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(e, '$.usage.input_tokens') AS BIGINT) ELSE 0 END AS i,
         CASE WHEN json_type(e, '$.usage.output_tokens') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(e, '$.usage.output_tokens') AS BIGINT) ELSE 0 END AS o
  FROM calls LEFT JOIN items USING (answer_id))
SELECT day, CAST(sum(i) AS BIGINT) AS input_tokens, CAST(sum(o) AS BIGINT) AS output_tokens,
       CAST(sum(CASE WHEN n = 0 THEN i + o ELSE 0 END) AS BIGINT) AS wasted_tokens,
       CAST(sum(n) AS BIGINT) AS scored_items,
       CASE WHEN sum(n) > 0 THEN CAST(sum(i + o) AS DOUBLE) / sum(n) END AS tokens_per_item
FROM used GROUP BY day
"""

# Reference SQL (DuckDB): messages that repeat or edit an earlier version of their review.
REPEAT_ACTIVITY_SQL = f"""
WITH versions AS (
  SELECT id, 1 AS sent, msg_time, msg_partition, msg_offset, reviewer_reputation AS r,
         (product, sentiment, body, reviewer_reputation, verified_purchase, timestamp) AS version
  FROM ({DECODED_REVIEWS_SQL})
  UNION ALL
  SELECT id, 0, NULL, NULL, NULL, NULL,
         (product, sentiment, body, reviewer_reputation, verified_purchase, timestamp)
  FROM review_store),
compared AS (
  SELECT *, lag(version) OVER w AS earlier, lag(sent) OVER w IS NOT NULL AS again
  FROM versions WINDOW w AS (PARTITION BY id ORDER BY sent, msg_time, msg_partition, msg_offset))
SELECT CASE WHEN r BETWEEN 0 AND 3 THEN 'low' WHEN r BETWEEN 4 AND 6 THEN 'mid'
            WHEN r BETWEEN 7 AND 10 THEN 'high' ELSE 'out' END AS band,
       CAST(msg_time AS DATE) AS day, count(*) AS messages,
       count(*) FILTER (again AND version = earlier) AS resent,
       count(*) FILTER (again AND version <> earlier) AS edited,
       count(*) FILTER (again) / count(*) AS repeat_share
FROM compared WHERE sent = 1 GROUP BY ALL
"""
