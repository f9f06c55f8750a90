"""Queries against reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

import reference as R
from plaudit.plans import audits, detection, ingest, scoring

CASES = [
    ("decode_reviews", ingest.decode_reviews, ingest.DECODED_REVIEWS_SQL, None),
    ("reject_quarantine", ingest.reject_quarantine, ingest.REJECTED_MESSAGES_SQL,
     ["msg_partition", "msg_offset", "msg_time", "msg_value"]),
    ("review_weight", ingest.review_weight, ingest.MESSAGE_WEIGHTS_SQL, None),
    ("upsert_reviews", ingest.upsert_reviews, ingest.STORED_REVIEWS_SQL, None),
    ("total_reviews", ingest.total_reviews, ingest.STORED_REVIEW_COUNT_SQL, None),
    ("sentiment_ratio", ingest.sentiment_ratio, ingest.SENTIMENT_COUNTS_SQL, None),
    ("sentiment_breakdown", ingest.sentiment_breakdown, ingest.SENTIMENT_BY_PRODUCT_SQL, None),
    ("parse_responses", scoring.parse_responses, scoring.PARSED_ITEMS_SQL, None),
    ("analysed_review_log", scoring.analysed_review_log, scoring.ANALYSED_LOG_SQL, None),
    ("scoring_rejects", scoring.scoring_rejects, scoring.SCORING_REJECTS_SQL, None),
    ("scoring_loss_audit", scoring.scoring_loss_audit, scoring.SCORING_LOSS_SQL, None),
    ("upsert_analysis", scoring.upsert_analysis, scoring.STORED_ANALYSIS_SQL, None),
    ("review_feed", scoring.review_feed, scoring.REVIEW_FEED_SQL, None),
    ("best_reviews", scoring.best_reviews, scoring.BEST_REVIEWS_SQL, None),
    ("worst_reviews", scoring.worst_reviews, scoring.WORST_REVIEWS_SQL, None),
    ("highest_weight_reviews", scoring.highest_weight_reviews, scoring.HIGHEST_WEIGHT_SQL, None),
    ("lowest_weight_reviews", scoring.lowest_weight_reviews, scoring.LOWEST_WEIGHT_SQL, None),
    ("raw_scores", scoring.raw_scores, scoring.RAW_SCORES_SQL, None),
    ("rolling_average", scoring.rolling_average, scoring.ROLLING_AVERAGE_SQL, None),
    ("weighted_vs_unweighted", scoring.weighted_vs_unweighted, scoring.WEIGHTED_VS_UNWEIGHTED_SQL, None),
    ("reputation_vs_score", scoring.reputation_vs_score, scoring.REPUTATION_VS_SCORE_SQL, None),
    ("reputation_score_profile", scoring.reputation_score_profile, scoring.REPUTATION_PROFILE_SQL, None),
    ("declared_vs_inferred_products", scoring.declared_vs_inferred_products, scoring.DECLARED_VS_INFERRED_SQL, None),
    ("daily_product_sentiment", scoring.daily_product_sentiment, scoring.DAILY_SENTIMENT_SQL, None),
    ("product_weight_profile", ingest.product_weight_profile, ingest.WEIGHT_PROFILE_SQL, None),
    ("duplicate_review_audit", ingest.duplicate_review_audit, ingest.DUPLICATE_DELIVERIES_SQL, None),
    ("sentiment_score_calibration", scoring.sentiment_score_calibration, scoring.CALIBRATION_SQL, None),
    ("initial_baseline", detection.initial_baseline, detection.INITIAL_BASELINE_SQL, None),
    ("recent_window", detection.recent_window, detection.RECENT_WINDOW_SQL,
     ["product", "review_pos", "id", "current_average", "bodies"]),
    ("drop_percentage", detection.drop_percentage, detection.DROP_PERCENTAGE_SQL, None),
    ("severity", detection.severity, detection.SEVERITY_SQL, None),
    ("product_ranking", detection.product_ranking, detection.RUNNING_SCORES_SQL, None),
    ("product_leaderboard", detection.product_leaderboard, detection.LEADERBOARD_SQL, None),
    ("product_health", detection.product_health, detection.PRODUCT_HEALTH_SQL, None),
    ("scoring_token_spend", audits.scoring_token_spend, audits.TOKEN_SPEND_SQL, None),
    ("reviewer_repeat_activity", audits.reviewer_repeat_activity, audits.REPEAT_ACTIVITY_SQL, None),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql,columns", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, data_root, folder, name, query, sql, columns):
    tables = f"{data_root}/{folder}"
    df = query(spark, tables)
    cols = columns or df.columns
    actual = R.spark_rows(df, cols)
    expected = R.rows(R.run_sql(tables, sql), cols)
    assert R.diff(actual, expected, rel=1e-12) == []
