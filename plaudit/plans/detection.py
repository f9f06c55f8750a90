"""Jobs over running scores and drop alerts, with the reports that read them."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.operators import drops, ranking, reports, summaries
from plaudit.operators.keywords import KeywordSummaryModel
from plaudit.plans import inputs
from plaudit.plans.scoring import JOINED_ITEMS_SQL, round2_ratio_sql
from plaudit.session import fresh_folder, materialize
from plaudit.settings import DetectorSettings
from plaudit.sources import stores


#: Baseline sizes, window sizes and thresholds that a backtest tries by default, each with each.
BACKTEST_SETTINGS = tuple(product((30, 60), (15, 30), (15, 20, 30)))


def product_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One running-score snapshot per analysed review."""
    return ranking.product_ranking(inputs.scores(spark, tables_dir))


def append_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every snapshot to an empty stored ranking table through the batch
    sink, replay the same batch (which adds nothing) and read the table back."""
    tables = stores.StoredTables(spark, fresh_folder(spark, "stored"))
    tables.init("product_ranking")
    rows = product_ranking(spark, tables_dir)
    tables.write_batch("product_ranking", rows, 0)
    tables.write_batch("product_ranking", rows, 0)
    return tables.read("product_ranking")


def product_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_health(ranking.product_ranking(inputs.scores(spark, tables_dir), latest_only=True))


def product_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_leaderboard(ranking.product_ranking(inputs.scores(spark, tables_dir), latest_only=True))


def weighted_score_trend(spark: SparkSession, tables_dir: str, products=None) -> DataFrame:
    return reports.weighted_score_trend(product_ranking(spark, tables_dir), products)


def initial_baseline(spark: SparkSession, tables_dir: str, settings: DetectorSettings = DetectorSettings()) -> DataFrame:
    return drops.initial_baseline(inputs.scores(spark, tables_dir), settings)


def recent_window(spark: SparkSession, tables_dir: str, settings: DetectorSettings = DetectorSettings()) -> DataFrame:
    return drops.recent_window(inputs.analysed(spark, tables_dir), settings)


def drop_percentage(spark: SparkSession, tables_dir: str, settings: DetectorSettings = DetectorSettings()) -> DataFrame:
    return drops.drop_percentage(inputs.scores(spark, tables_dir), settings)


def severity(spark: SparkSession, tables_dir: str, settings: DetectorSettings = DetectorSettings()) -> DataFrame:
    return drops.severity_of_drops(drop_percentage(spark, tables_dir, settings), settings)


def detect_drops(spark: SparkSession, tables_dir: str, settings: DetectorSettings = DetectorSettings()) -> DataFrame:
    """Every drop alert of every product, with trigger and alert time."""
    return drops.detect_drops(inputs.scores(spark, tables_dir), settings)


def detector_backtest(spark: SparkSession, tables_dir: str, settings: Sequence[tuple[int, int, int]] = BACKTEST_SETTINGS) -> DataFrame:
    """The detector over the whole history under several settings, each a baseline size, window size and threshold."""
    candidates = [DetectorSettings(baseline=b, window=w, threshold=str(t)) for b, w, t in settings]
    return drops.backtest(inputs.scores(spark, tables_dir), candidates)


def idle_recheck(spark: SparkSession, tables_dir: str, settings: DetectorSettings = DetectorSettings()) -> DataFrame:
    """The alerts raised by idle re-checks."""
    return detect_drops(spark, tables_dir, settings).where(F.col("trigger") == "idle")


def _trace(spark: SparkSession, tables_dir: str, settings: DetectorSettings) -> DataFrame:
    return drops.detector_trace(inputs.scores(spark, tables_dir), settings)


def adaptive_baseline(spark: SparkSession, tables_dir: str, settings: DetectorSettings = DetectorSettings()) -> DataFrame:
    """Per event: the action and the baseline's size and weighted mean after it."""
    return _trace(spark, tables_dir, settings).select(
        "product", "event_seq", "kind", "action", "baseline_reviews", "baseline_average"
    )


def alert_cooldown(spark: SparkSession, tables_dir: str, settings: DetectorSettings = DetectorSettings()) -> DataFrame:
    """Per event: the action and the cooldown left after it."""
    return _trace(spark, tables_dir, settings).select("product", "event_seq", "kind", "action", "cooldown")


def alert_window_bodies(spark: SparkSession, tables_dir: str, settings: DetectorSettings = DetectorSettings()) -> DataFrame:
    """Per alert and window position, the analysed row (with its body) that was in the window."""
    analysed = materialize(inputs.analysed(spark, tables_dir))
    return drops.alert_window_rows(drops.detect_alerts(analysed, settings), analysed)


def summarized_alerts(spark: SparkSession, tables_dir: str, settings: DetectorSettings = DetectorSettings(),
                      make_model=KeywordSummaryModel) -> DataFrame:
    """Alerts with their complaint summaries (offline keyword summary model by default).

    The analysed log feeds both the detector and the window lookup, and the
    alerts feed both the summaries and the output, so each is computed once.
    """
    analysed = materialize(inputs.analysed(spark, tables_dir))
    alerts = materialize(drops.detect_alerts(analysed, settings))
    texts = summaries.summarize_alerts(drops.alert_window_texts(alerts, analysed), make_model)
    reported = alerts.select(*drops.ALERT_COLUMNS[:-1], F.timestamp_micros("alert_time_us").alias("alert_time"))
    return reported.join(texts, ["product", "alert_seq"], "left").select(
        *drops.ALERT_COLUMNS, F.coalesce("summary", F.lit(None).cast("string")).alias("summary")
    )


def summarize_alerts(spark: SparkSession, tables_dir: str, settings: DetectorSettings = DetectorSettings()) -> DataFrame:
    """One complaint summary per alert, each building on the product's previous one."""
    analysed = materialize(inputs.analysed(spark, tables_dir))
    alerts = materialize(drops.detect_alerts(analysed, settings))
    return summaries.summarize_alerts(drops.alert_window_texts(alerts, analysed), KeywordSummaryModel)


def alert_frequency(spark: SparkSession, tables_dir: str, settings: DetectorSettings = DetectorSettings()) -> DataFrame:
    """Per product and severity: alerts, idle-raised alerts, first and last alert time."""
    alerts = detect_drops(spark, tables_dir, settings)
    return alerts.groupBy("product", "severity").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.sum(F.when(F.col("trigger") == "idle", 1).otherwise(0)).cast("long").alias("idle_alerts"),
        F.min("alert_time").alias("first_alert"),
        F.max("alert_time").alias("last_alert"),
    )


def merged_alerts(spark: SparkSession, tables_dir: str, settings: DetectorSettings = DetectorSettings()) -> DataFrame:
    """The stored alerts after this month's alerts (computed, not written)."""
    return stores.upsert_alerts(inputs.read(spark, tables_dir, "alert_store"), summarized_alerts(spark, tables_dir, settings))


def merged_alert_values(spark: SparkSession, tables_dir: str, settings: DetectorSettings = DetectorSettings()) -> DataFrame:
    """The merged alerts for reports that show no summary, without asking the summary model."""
    alerts = detect_drops(spark, tables_dir, settings).withColumn("summary", F.lit(None).cast("string"))
    return stores.upsert_alerts(inputs.read(spark, tables_dir, "alert_store"), alerts).drop("summary")


def upsert_alerts(spark: SparkSession, tables_dir: str, settings: DetectorSettings = DetectorSettings()) -> DataFrame:
    """Merge the month's alerts into a stored alerts table seeded from the alert
    store, through the batch sink, and read it back."""
    tables = stores.StoredTables(spark, fresh_folder(spark, "stored"))
    tables.init("product_alerts", seed=inputs.read(spark, tables_dir, "alert_store"))
    alerts = summarized_alerts(spark, tables_dir, settings).select(
        "product",
        "previous_average",
        "current_average",
        "drop_percentage",
        "severity",
        "summary",
        F.col("alert_time").alias("timestamp"),
        "alert_seq",
    )
    tables.write_batch("product_alerts", alerts, 0)
    return tables.read("product_alerts")


def active_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.active_alerts(merged_alert_values(spark, tables_dir))


def alert_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.alert_log(merged_alerts(spark, tables_dir))


def alert_before_after(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.alert_before_after(merged_alert_values(spark, tables_dir))


def drop_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.drop_ranking(merged_alert_values(spark, tables_dir))


def alert_annotations(spark: SparkSession, tables_dir: str, products=None) -> DataFrame:
    return reports.alert_annotations(merged_alerts(spark, tables_dir), products)


# Reference SQL (DuckDB): running per-product scores in processing order.
RUNNING_SCORES_SQL = f"""
WITH a AS (SELECT * FROM ({JOINED_ITEMS_SQL}) WHERE matched),
r AS (
  SELECT product, timestamp,
         count(*) OVER w AS total_reviews,
         sum(sentiment_score) OVER w AS sum_score,
         sum(weight_cents) OVER w AS sum_cents,
         sum(CAST(sentiment_score AS HUGEINT) * weight_cents) OVER w AS sum_sc
  FROM a
  WINDOW w AS (PARTITION BY product ORDER BY window_start, answer_id, item_pos
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT product, CAST(total_reviews AS BIGINT) AS total_reviews, CAST(sum_score AS BIGINT) AS sum_score,
       CAST(sum_cents AS DOUBLE) / 100 AS sum_weight,
       {round2_ratio_sql("sum_score", "total_reviews")} AS average_score,
       {round2_ratio_sql("sum_sc", "sum_cents")} AS smart_weighted_score,
       timestamp
FROM r
"""

# Reference SQL (DuckDB): the leaderboard from each product's latest snapshots.
LEADERBOARD_SQL = f"""
WITH r AS ({RUNNING_SCORES_SQL})
SELECT product, total_reviews,
       CAST(round(CAST(average_score AS DECIMAL(18, 6)), 1) AS DOUBLE) AS average_score,
       CAST(round(CAST(smart_weighted_score AS DECIMAL(18, 6)), 1) AS DOUBLE) AS smart_weighted_score,
       sum_score,
       CAST(round(CAST(sum_weight AS DECIMAL(18, 6)), 1) AS DOUBLE) AS sum_weight
FROM r WHERE (product, timestamp) IN (SELECT (product, max(timestamp)) FROM r GROUP BY product)
"""

# Reference SQL (DuckDB): each product's latest weighted score.
PRODUCT_HEALTH_SQL = f"""
WITH r AS ({RUNNING_SCORES_SQL})
SELECT product, smart_weighted_score
FROM r WHERE (product, timestamp) IN (SELECT (product, max(timestamp)) FROM r GROUP BY product)
"""


def alert_summary_history(spark: SparkSession, tables_dir: str,
                          settings: DetectorSettings = DetectorSettings()) -> DataFrame:
    """Every alert of the month with the summary it received, in alert order per
    product, to audit how complaint summaries build on each other."""
    return summarized_alerts(spark, tables_dir, settings).select(
        "product", "alert_seq", "alert_time", "trigger", "severity", "drop_percentage", "summary"
    )

# Reference SQL (DuckDB): each product's initial baseline over its first 60 analysed rows.
INITIAL_BASELINE_SQL = f"""
WITH a AS (
  SELECT *, row_number() OVER (PARTITION BY product ORDER BY window_start, answer_id, item_pos) AS n
  FROM ({JOINED_ITEMS_SQL}) WHERE matched)
SELECT product, count(*) AS baseline_reviews,
       CASE WHEN sum(weight_cents) = 0 THEN NULL
            ELSE CAST(sum(CAST(sentiment_score AS HUGEINT) * weight_cents) AS DOUBLE) / sum(weight_cents) END
         AS baseline_average
FROM a WHERE n <= 60 GROUP BY product
"""

# Reference SQL (DuckDB): every full window of 15 rows after the first 60, per product.
RECENT_WINDOW_SQL = f"""
WITH a AS (
  SELECT *, row_number() OVER (PARTITION BY product ORDER BY window_start, answer_id, item_pos) AS n
  FROM ({JOINED_ITEMS_SQL}) WHERE matched),
w AS (
  SELECT product, n, id,
         sum(CAST(sentiment_score AS HUGEINT) * weight_cents) OVER win AS wsc,
         sum(weight_cents) OVER win AS wc,
         list(body) OVER win AS bodies
  FROM a
  WINDOW win AS (PARTITION BY product ORDER BY n ROWS BETWEEN 14 PRECEDING AND CURRENT ROW))
SELECT product, CAST(n AS BIGINT) AS review_pos, id,
       CASE WHEN wc = 0 THEN NULL ELSE CAST(wsc AS DOUBLE) / wc END AS current_average, bodies, wsc, wc
FROM w WHERE n >= 75
"""

# Reference SQL (DuckDB): drop of each full window against the initial baseline.
DROP_PERCENTAGE_SQL = f"""
WITH w AS ({RECENT_WINDOW_SQL}),
a AS (
  SELECT *, row_number() OVER (PARTITION BY product ORDER BY window_start, answer_id, item_pos) AS n
  FROM ({JOINED_ITEMS_SQL}) WHERE matched),
b AS (
  SELECT product, count(*) AS cnt, sum(CAST(sentiment_score AS HUGEINT) * weight_cents) AS bsc,
         sum(CAST(weight_cents AS HUGEINT)) AS bc
  FROM a WHERE n <= 60 GROUP BY product HAVING count(*) = 60),
d AS (
  SELECT w.product, w.review_pos,
         CASE WHEN b.bc = 0 OR w.wc = 0 OR b.bsc = 0 THEN NULL
              ELSE {round2_ratio_sql("100 * (CAST(w.wc AS HUGEINT) * b.bsc - w.wsc * b.bc)", "CAST(w.wc AS HUGEINT) * b.bsc")}
         END AS drop_percentage
  FROM w JOIN b USING (product))
SELECT product, review_pos, drop_percentage, COALESCE(drop_percentage >= 20, false) AS reaches FROM d
"""

# Reference SQL (DuckDB): severity of each drop.
SEVERITY_SQL = f"""
SELECT product, review_pos, drop_percentage,
       CASE WHEN drop_percentage IS NULL THEN NULL WHEN drop_percentage >= 50 THEN 'CRITICAL'
            WHEN drop_percentage >= 40 THEN 'HIGH' WHEN drop_percentage >= 20 THEN 'MEDIUM' ELSE 'LOW' END AS severity
FROM ({DROP_PERCENTAGE_SQL})
"""

# Reference SQL (DuckDB): the full windows in their reported shape.
RECENT_WINDOW_REPORT_SQL = f"""
SELECT product, review_pos, id, current_average, bodies FROM ({RECENT_WINDOW_SQL})
"""
