"""Jobs over the scoring path: windows, requests, answers, the analysed log and the
stored analysis table, with the reports and audits that read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plaudit.functions import utc_day
from plaudit.operators import reports, scoring
from plaudit.plans import inputs
from plaudit.plans.ingest import DECODED_REVIEWS_SQL, STORED_REVIEWS_SQL, merged_reviews
from plaudit.session import fresh_folder, materialize, written
from plaudit.sources import stores


def batch_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded reviews grouped into 30-second arrival windows."""
    return scoring.batch_reviews(inputs.decoded_fields(spark, tables_dir, "msg_time", "id"))


def build_requests(spark: SparkSession, tables_dir: str, template: str = scoring.DEFAULT_TEMPLATE) -> DataFrame:
    """The scoring request (JSON payload and prompt) of every window."""
    return scoring.build_requests(inputs.decoded(spark, tables_dir), template)


def score_reviews(spark: SparkSession, tables_dir: str, template: str = scoring.DEFAULT_TEMPLATE) -> DataFrame:
    """Score every window's reviews with the offline keyword model, at most 40 per call."""
    requests = scoring.split_requests(inputs.decoded(spark, tables_dir), template)
    factory = scoring.keyword_model_factory(inputs.catalog(spark, tables_dir), template)
    return scoring.score_reviews(requests, factory)


def parse_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per scored item of every usable recorded answer."""
    return scoring.explode_items(inputs.parsed_answers(spark, tables_dir)).select(
        "answer_id", "window_start", "answered_at", "item_pos", "id", "product", "sentiment_score"
    )


def join_originals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed item joined back to the first review of its window with its id."""
    return inputs.joined_items(spark, tables_dir).select(
        "answer_id", "item_pos", "id", "product", "sentiment_score", "matched", "body", "timestamp", "weight"
    )


def analysed_review_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the matched, weighted model items as the log every downstream job reads,
    the unmatched ones beside it as rejects, and read the log back."""
    return scoring.analysed_review_log(written(inputs.joined_items(spark, tables_dir), "analysed-log", "matched"))


def scoring_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write unusable answers and items that match no review of their window to a
    rejects table and read it back."""
    parsed = materialize(inputs.parsed_answers(spark, tables_dir))
    items = scoring.explode_items(parsed)
    joined = scoring.join_originals(items, inputs.decoded(spark, tables_dir))
    return written(scoring.scoring_rejects(parsed, joined), "scoring-rejects")


def scoring_loss_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window: what was sent to the model and what came back usable."""
    parsed = materialize(inputs.parsed_answers(spark, tables_dir))
    decoded = materialize(inputs.decoded(spark, tables_dir, collapse_copies=False).drop("body"))
    joined = scoring.join_originals(scoring.explode_items(parsed), decoded, with_body=False)
    return scoring.scoring_loss_audit(decoded, parsed, joined)


def merged_analysis(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The stored analysis table (computed, not written): last analysed row per id, all
    columns or ``id`` and the named ones without the texts."""
    if columns:
        return stores.upsert_analysis(inputs.scores(spark, tables_dir), ["id", *columns])
    return stores.upsert_analysis(inputs.analysed(spark, tables_dir))


def upsert_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the analysed log into an empty stored analysis table through the batch
    sink and read it back."""
    tables = stores.StoredTables(spark, fresh_folder(spark, "stored"))
    tables.init("review_analysis")
    log = inputs.analysed(spark, tables_dir).select(*stores.ANALYSIS_CHANGE_COLUMNS)
    tables.write_batch("review_analysis", log, 0)
    return tables.read("review_analysis")


def review_feed(spark: SparkSession, tables_dir: str, products=None) -> DataFrame:
    return reports.review_feed(merged_analysis(spark, tables_dir), products)


def _top_reviews(spark: SparkSession, tables_dir: str, report, products) -> DataFrame:
    """A report of the top reviews, ranked without texts; only those shown are then looked up."""
    ranked = merged_analysis(spark, tables_dir, "product", "sentiment_score", "weight", "timestamp", "window_start")
    return report(ranked, products, lambda top: inputs.with_texts(spark, tables_dir, top))


def best_reviews(spark: SparkSession, tables_dir: str, products=None) -> DataFrame:
    return _top_reviews(spark, tables_dir, reports.best_reviews, products)


def worst_reviews(spark: SparkSession, tables_dir: str, products=None) -> DataFrame:
    return _top_reviews(spark, tables_dir, reports.worst_reviews, products)


def highest_weight_reviews(spark: SparkSession, tables_dir: str, products=None) -> DataFrame:
    return _top_reviews(spark, tables_dir, reports.highest_weight_reviews, products)


def lowest_weight_reviews(spark: SparkSession, tables_dir: str, products=None) -> DataFrame:
    return _top_reviews(spark, tables_dir, reports.lowest_weight_reviews, products)


def raw_scores(spark: SparkSession, tables_dir: str, products=None) -> DataFrame:
    return reports.raw_scores(merged_analysis(spark, tables_dir, "product", "sentiment_score", "timestamp"), products)


def rolling_average(spark: SparkSession, tables_dir: str, products=None) -> DataFrame:
    return reports.rolling_average(merged_analysis(spark, tables_dir, "product", "sentiment_score", "timestamp"), products)


def weighted_vs_unweighted(spark: SparkSession, tables_dir: str, products=None) -> DataFrame:
    return reports.weighted_vs_unweighted(merged_analysis(spark, tables_dir, "product", "sentiment_score", "weight"), products)


def reputation_vs_score(spark: SparkSession, tables_dir: str, products=None) -> DataFrame:
    reviews = merged_reviews(spark, tables_dir, "reviewer_reputation")
    return reports.reputation_vs_score(reviews, merged_analysis(spark, tables_dir, "product", "sentiment_score"), products)


def reputation_score_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean model score per declared reviewer reputation."""
    return reports.reputation_score_profile(reputation_vs_score(spark, tables_dir))


def declared_vs_inferred_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per declared product: analysed rows and how many the model gave the same product."""
    rows = inputs.scores(spark, tables_dir)
    n = F.count(F.lit(1))
    agree = F.sum(F.when(F.col("product") == F.col("declared_product"), 1).otherwise(0)).cast("long")
    return rows.groupBy(F.col("declared_product")).agg(n.alias("scored"), agree.alias("agreeing")).select(
        "declared_product", "scored", "agreeing", (F.col("agreeing") / F.col("scored")).alias("agreement_share")
    )


def daily_product_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per inferred product and UTC day of the review time: count and mean scores."""
    rows = inputs.scores(spark, tables_dir)
    n = F.count(F.lit(1))
    sc = F.sum(F.col("sentiment_score").cast("long") * F.col("weight_cents"))
    c = F.sum("weight_cents")
    return rows.groupBy("product", utc_day(F.col("timestamp")).alias("day")).agg(
        n.alias("reviews"),
        (F.sum(F.col("sentiment_score").cast("long")).cast("double") / n).alias("average_score"),
        F.when(c != 0, sc.cast("double") / c.cast("double")).alias("weighted_score"),
    )


def score_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per inferred product: row count and approximate score quartiles."""
    rows = inputs.scores(spark, tables_dir)
    q = F.percentile_approx("sentiment_score", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("product").agg(F.count(F.lit(1)).alias("scored"), q.alias("_q")).select(
        "product",
        "scored",
        F.col("_q")[0].cast("int").alias("q25"),
        F.col("_q")[1].cast("int").alias("q50"),
        F.col("_q")[2].cast("int").alias("q75"),
    )


def sentiment_score_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared sentiment against bands of the model's score, with shares per sentiment."""
    rows = inputs.scores(spark, tables_dir)
    s = F.col("sentiment_score")
    band = (
        F.when(s.between(1, 33), "low").when(s.between(34, 66), "mid").when(s.between(67, 100), "high").otherwise("out")
    )
    counts = rows.groupBy(F.col("declared_sentiment").alias("sentiment"), band.alias("band")).agg(
        F.count(F.lit(1)).alias("reviews")
    )
    total = F.sum("reviews").over(Window.partitionBy("sentiment"))
    return counts.select("sentiment", "band", "reviews", (F.col("reviews") / total).alias("share"))


def _floor_div_sql(x: str, y: str) -> str:
    """DuckDB text for ``floor(x / y)`` on HUGEINT with ``y > 0``."""
    return f"((({x}) - ((({x}) % ({y})) + ({y})) % ({y})) // ({y}))"


def round2_ratio_sql(num: str, den: str) -> str:
    """DuckDB text for ``round2(num / den)`` on integers, exact; null when ``den`` is 0."""
    n = f"(CASE WHEN ({den}) < 0 THEN -CAST({num} AS HUGEINT) ELSE CAST({num} AS HUGEINT) END)"
    d = f"abs(CAST({den} AS HUGEINT))"
    k = _floor_div_sql(f"200 * {n} + {d}", f"2 * {d}")
    return f"(CASE WHEN ({den}) = 0 THEN NULL ELSE CAST({k} AS DOUBLE) / 100 END)"


# Reference SQL (DuckDB): items of usable recorded answers.
PARSED_ITEMS_SQL = r"""
WITH a AS (
  SELECT answer_id, window_start, answered_at,
         CASE WHEN json_valid(envelope) THEN CAST(envelope AS JSON) END AS env
  FROM scoring_answers),
t AS (
  SELECT *, CASE WHEN json_type(env) = 'OBJECT' AND json_type(env, '$.content') = 'ARRAY'
                  AND json_type(env, '$.content[0].text') = 'VARCHAR'
             THEN json_extract_string(env, '$.content[0].text') END AS txt
  FROM a),
arr AS (
  SELECT answer_id, window_start, answered_at,
         CASE WHEN json_valid(txt) AND json_type(CAST(txt AS JSON)) = 'ARRAY'
              THEN json_extract(CAST(txt AS JSON), '$[*]') END AS items
  FROM t),
exploded AS (
  SELECT answer_id, window_start, answered_at,
         unnest(items) AS item, generate_subscripts(items, 1) - 1 AS item_pos
  FROM arr WHERE items IS NOT NULL),
checked AS (
  SELECT *,
    json_type(item) = 'OBJECT'
    AND list_sort(json_keys(item)) = ['id', 'product', 'sentimentScore']
    AND json_type(item, '$.id') IN ('BIGINT', 'UBIGINT')
    AND TRY_CAST(json_extract(item, '$.id') AS BIGINT) IS NOT NULL
    AND json_type(item, '$.product') = 'VARCHAR'
    AND json_extract_string(item, '$.product') IN (SELECT product_code FROM product_catalog)
    AND json_type(item, '$.sentimentScore') IN ('BIGINT', 'UBIGINT')
    AND TRY_CAST(json_extract(item, '$.sentimentScore') AS INTEGER) IS NOT NULL AS ok
  FROM exploded),
usable AS (SELECT answer_id FROM checked GROUP BY answer_id HAVING bool_and(COALESCE(ok, false)))
SELECT c.answer_id, c.window_start, c.answered_at, CAST(c.item_pos AS INTEGER) AS item_pos,
       TRY_CAST(json_extract(c.item, '$.id') AS BIGINT) AS id,
       json_extract_string(c.item, '$.product') AS product,
       TRY_CAST(json_extract(c.item, '$.sentimentScore') AS INTEGER) AS sentiment_score
FROM checked c SEMI JOIN usable u USING (answer_id)
"""

# Reference SQL (DuckDB): every parsed item joined to the first message of its
# window with its id, with the credibility weight.
JOINED_ITEMS_SQL = f"""
WITH decoded AS ({DECODED_REVIEWS_SQL}),
firsts AS (
  SELECT to_timestamp(CAST(floor(epoch_ms(msg_time) / 30000) AS BIGINT) * 30) AS window_start,
         id, body, timestamp, product AS declared_product, sentiment AS declared_sentiment,
         CAST(floor((CASE WHEN verified_purchase THEN 1.5 ELSE 0.5 END)
                    * (1 + 0.1 * CAST(reviewer_reputation AS DECIMAL(18, 0))) * 100 + 0.5) AS BIGINT) AS weight_cents,
         row_number() OVER (PARTITION BY to_timestamp(CAST(floor(epoch_ms(msg_time) / 30000) AS BIGINT) * 30), id
                            ORDER BY msg_time, msg_partition, msg_offset) AS rn
  FROM decoded),
items AS ({PARSED_ITEMS_SQL})
SELECT i.answer_id, i.window_start, i.answered_at, i.item_pos, i.id, i.product, i.sentiment_score,
       f.id IS NOT NULL AS matched, f.body, f.timestamp,
       CASE WHEN f.id IS NULL THEN 1.0 ELSE CAST(f.weight_cents AS DOUBLE) / 100 END AS weight,
       COALESCE(f.weight_cents, 100) AS weight_cents,
       f.declared_product, f.declared_sentiment
FROM items i LEFT JOIN (SELECT * FROM firsts WHERE rn = 1) f
  ON f.window_start = i.window_start AND f.id = i.id
"""

# Reference SQL (DuckDB): the join-back in its reported shape.
JOIN_BACK_SQL = f"""
SELECT answer_id, item_pos, id, product, sentiment_score, matched, body, timestamp, weight
FROM ({JOINED_ITEMS_SQL})
"""

# Reference SQL (DuckDB): the analysed log.
ANALYSED_LOG_SQL = f"""
SELECT window_start, answered_at, answer_id, item_pos, id, product, sentiment_score, body, timestamp, weight
FROM ({JOINED_ITEMS_SQL}) WHERE matched
"""

# Reference SQL (DuckDB): the stored analysis table, last analysed row per id.
STORED_ANALYSIS_SQL = f"""
SELECT id, product, sentiment_score, body, weight, timestamp
FROM ({JOINED_ITEMS_SQL}) WHERE matched
QUALIFY row_number() OVER (PARTITION BY id ORDER BY window_start DESC, answer_id DESC, item_pos DESC) = 1
"""


def _stored_analysis_report(select: str, tail: str = "") -> str:
    return f"WITH stored AS ({STORED_ANALYSIS_SQL}) SELECT {select} FROM stored {tail}"


_WEIGHT_2DP = "CAST(round(CAST(weight AS DECIMAL(18, 6)), 2) AS DOUBLE) AS weight"

# Reference SQL (DuckDB): analysed reviews, newest id first, with a 150-character preview.
REVIEW_FEED_SQL = _stored_analysis_report(
    f"id, product, sentiment_score, {_WEIGHT_2DP}, substring(body, 1, 150) AS body_preview, timestamp",
    "ORDER BY id DESC",
)

# Reference SQL (DuckDB): the 15 highest-scored analysed reviews.
BEST_REVIEWS_SQL = _stored_analysis_report(
    f"id, product, sentiment_score, {_WEIGHT_2DP}, body, timestamp", "ORDER BY sentiment_score DESC, id LIMIT 15"
)

# Reference SQL (DuckDB): the 15 lowest-scored analysed reviews.
WORST_REVIEWS_SQL = _stored_analysis_report(
    f"id, product, sentiment_score, {_WEIGHT_2DP}, body, timestamp", "ORDER BY sentiment_score, id LIMIT 15"
)

# Reference SQL (DuckDB): the 15 analysed reviews with the highest weight.
HIGHEST_WEIGHT_SQL = _stored_analysis_report(
    f"id, product, sentiment_score, {_WEIGHT_2DP}, substring(body, 1, 120) AS body_preview, timestamp",
    "ORDER BY stored.weight DESC, id LIMIT 15",
)

# Reference SQL (DuckDB): the 15 analysed reviews with the lowest weight.
LOWEST_WEIGHT_SQL = _stored_analysis_report(
    f"id, product, sentiment_score, {_WEIGHT_2DP}, substring(body, 1, 120) AS body_preview, timestamp",
    "ORDER BY stored.weight, id LIMIT 15",
)

# Reference SQL (DuckDB): every analysed score at its review time.
RAW_SCORES_SQL = _stored_analysis_report("id, timestamp AS time, sentiment_score, product", "ORDER BY id")

# Reference SQL (DuckDB): mean of each product's last 15 scores in (timestamp, id) order.
ROLLING_AVERAGE_SQL = _stored_analysis_report(
    "id, timestamp AS time, product, avg(sentiment_score) OVER (PARTITION BY product ORDER BY timestamp, id "
    "ROWS BETWEEN 14 PRECEDING AND CURRENT ROW) AS rolling_average"
)

# Reference SQL (DuckDB): plain and weighted mean per product at one decimal.
WEIGHTED_VS_UNWEIGHTED_SQL = f"""
WITH stored AS ({STORED_ANALYSIS_SQL}),
sums AS (
  SELECT product, sum(CAST(sentiment_score AS HUGEINT)) AS s, count(*) AS n,
         sum(CAST(sentiment_score AS HUGEINT) * CAST(round(weight * 100) AS HUGEINT)) AS sc,
         sum(CAST(round(weight * 100) AS HUGEINT)) AS c
  FROM stored GROUP BY product)
SELECT product,
       CAST(round(CAST(s AS DECIMAL(38, 10)) / n, 1) AS DOUBLE) AS average_score,
       CASE WHEN c = 0 THEN NULL ELSE CAST(round(CAST(sc AS DECIMAL(38, 10)) / c, 1) AS DOUBLE) END AS weighted_score
FROM sums ORDER BY product
"""

# Reference SQL (DuckDB): stored reviews joined to the stored analysis on id.
REPUTATION_VS_SCORE_SQL = f"""
WITH stored AS ({STORED_ANALYSIS_SQL}), reviews AS ({STORED_REVIEWS_SQL})
SELECT a.id, r.reviewer_reputation, a.sentiment_score, a.product
FROM reviews r JOIN stored a USING (id)
"""

# Reference SQL (DuckDB): mean model score per declared reputation.
REPUTATION_PROFILE_SQL = f"""
SELECT reviewer_reputation, count(*) AS reviews, avg(sentiment_score) AS average_score
FROM ({REPUTATION_VS_SCORE_SQL}) GROUP BY reviewer_reputation
"""

# Reference SQL (DuckDB): model agreement with the declared product.
DECLARED_VS_INFERRED_SQL = f"""
SELECT declared_product, count(*) AS scored,
       sum(CASE WHEN product = declared_product THEN 1 ELSE 0 END) AS agreeing,
       sum(CASE WHEN product = declared_product THEN 1 ELSE 0 END) / count(*) AS agreement_share
FROM ({JOINED_ITEMS_SQL}) WHERE matched GROUP BY declared_product
"""

# Reference SQL (DuckDB): per product and review day, count and mean scores.
DAILY_SENTIMENT_SQL = f"""
SELECT product, CAST(timestamp AS DATE) AS day, count(*) AS reviews, avg(sentiment_score) AS average_score,
       CASE WHEN sum(weight_cents) = 0 THEN NULL
            ELSE CAST(sum(CAST(sentiment_score AS HUGEINT) * weight_cents) AS DOUBLE) / sum(weight_cents) END
         AS weighted_score
FROM ({JOINED_ITEMS_SQL}) WHERE matched GROUP BY product, CAST(timestamp AS DATE)
"""


def scoring_latency(spark: SparkSession, tables_dir: str, window_seconds: int = 30, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of the window: model calls, failed calls, and how long answers
    took after their window closed (approximate median and tail, exact maximum)."""
    answers = inputs.answers(spark, tables_dir)
    latency = F.unix_millis("answered_at") - F.unix_millis("window_start") - window_seconds * 1000
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        answers.select(utc_day(F.col("window_start")).alias("day"), latency.alias("latency_ms"),
                       F.col("call_error").isNotNull().alias("failed"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("answers"),
            F.sum(F.col("failed").cast("long")).alias("failed_calls"),
            q.alias("_q"),
            F.max("latency_ms").alias("max_ms"),
        )
        .select(
            "day", "answers", "failed_calls",
            F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"), F.col("_q")[2].alias("p99_ms"), "max_ms",
        )
    )

# Reference SQL (DuckDB): declared sentiment against bands of the model's score.
CALIBRATION_SQL = f"""
WITH banded AS (
  SELECT declared_sentiment AS sentiment,
         CASE WHEN sentiment_score BETWEEN 1 AND 33 THEN 'low'
              WHEN sentiment_score BETWEEN 34 AND 66 THEN 'mid'
              WHEN sentiment_score BETWEEN 67 AND 100 THEN 'high' ELSE 'out' END AS band
  FROM ({JOINED_ITEMS_SQL}) WHERE matched),
counts AS (SELECT sentiment, band, count(*) AS reviews FROM banded GROUP BY sentiment, band)
SELECT sentiment, band, reviews, reviews / sum(reviews) OVER (PARTITION BY sentiment) AS share FROM counts
"""

# Reference SQL (DuckDB): unusable answers and unmatched items.
SCORING_REJECTS_SQL = f"""
WITH items AS ({PARSED_ITEMS_SQL}), j AS ({JOINED_ITEMS_SQL})
SELECT answer_id, window_start, 'answer' AS kind, CAST(NULL AS INTEGER) AS item_pos, CAST(NULL AS BIGINT) AS id
FROM scoring_answers WHERE answer_id NOT IN (SELECT answer_id FROM items)
UNION ALL
SELECT answer_id, window_start, 'item' AS kind, item_pos, id FROM j WHERE NOT matched
"""

# Reference SQL (DuckDB): per window, what was sent to the model and what came back.
SCORING_LOSS_SQL = f"""
WITH decoded AS ({DECODED_REVIEWS_SQL}),
items AS ({PARSED_ITEMS_SQL}),
j AS ({JOINED_ITEMS_SQL}),
parts AS (
  SELECT to_timestamp(CAST(floor(epoch_ms(msg_time) / 30000) AS BIGINT) * 30) AS window_start,
         count(DISTINCT id) AS sent_ids, 0 AS answers, 0 AS failed_answers, 0 AS scored_ids,
         0 AS invented_items, 0 AS repeated_items
  FROM decoded GROUP BY 1
  UNION ALL
  SELECT window_start, 0, count(*), sum(CASE WHEN answer_id NOT IN (SELECT answer_id FROM items) THEN 1 ELSE 0 END),
         0, 0, 0
  FROM scoring_answers GROUP BY 1
  UNION ALL
  SELECT window_start, 0, 0, 0, count(DISTINCT id), 0, 0 FROM j WHERE matched GROUP BY 1
  UNION ALL
  SELECT window_start, 0, 0, 0, 0, sum(CASE WHEN NOT matched THEN 1 ELSE 0 END), 0 FROM j GROUP BY 1
  UNION ALL
  SELECT window_start, 0, 0, 0, 0, 0, sum(n - 1)
  FROM (SELECT window_start, answer_id, id, count(*) AS n FROM items GROUP BY ALL) GROUP BY 1)
SELECT window_start, sum(sent_ids) AS sent_ids, sum(answers) AS answers, sum(failed_answers) AS failed_answers,
       sum(scored_ids) AS scored_ids, sum(sent_ids) - sum(scored_ids) AS omitted_ids,
       sum(invented_items) AS invented_items, sum(repeated_items) AS repeated_items
FROM parts GROUP BY window_start
"""
