"""Values, order and product filters of the dashboard reports on small tables."""

from __future__ import annotations

import re
from datetime import datetime

import pytest

from plaudit.operators import reports
from plaudit.plans import scoring

DAY = [datetime(2026, 3, d) for d in range(1, 10)]


@pytest.fixture(scope="module")
def alerts(spark):
    """Made-up stored alerts; 2.25 and 30.05 show which way a half is rounded."""
    return spark.createDataFrame(
        [
            ("A", 80.25, 2.25, 30.05, "MEDIUM", "slow", DAY[0], DAY[3]),
            ("B", 70.0, 30.04, 57.09, "CRITICAL", "bugs", DAY[1], DAY[2]),
            ("C", 60.55, 40.0, 30.05, "MEDIUM", "lag", DAY[2], DAY[3]),
        ],
        "product string, previous_average double, current_average double, drop_percentage double, severity string, "
        "summary string, first_detected timestamp, timestamp timestamp",
    )


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_alert_log_is_newest_first(alerts):
    assert _rows(reports.alert_log(alerts)) == [
        ("A", "MEDIUM", 80.3, 2.3, 30.1, "slow", DAY[3]),
        ("C", "MEDIUM", 60.6, 40.0, 30.1, "lag", DAY[3]),
        ("B", "CRITICAL", 70.0, 30.0, 57.1, "bugs", DAY[2]),
    ]


def test_largest_drop_comes_first(alerts):
    assert _rows(reports.alert_before_after(alerts)) == [("B", 70.0, 30.0), ("A", 80.3, 2.3), ("C", 60.6, 40.0)]
    assert _rows(reports.drop_ranking(alerts)) == [("B", 57.1), ("A", 30.1), ("C", 30.1)]


def test_annotations_mark_the_first_detection(alerts):
    assert _rows(reports.alert_annotations(alerts, ["B"])) == [(DAY[1], "B -57.1% | bugs", "CRITICAL")]
    assert reports.alert_annotations(alerts, []).count() == 0
    assert reports.active_alerts(alerts).first().alert_count == 3


@pytest.fixture(scope="module")
def analysis(spark):
    """Made-up analysed reviews: 20 of A with rising scores in pairs, one of AB."""
    rows = [(i, "A", i // 2, i / 4, f"text {i}", DAY[i % 9]) for i in range(20)] + [(99, "AB", 50, 9.0, "x" * 200, DAY[0])]
    return spark.createDataFrame(
        rows, "id long, product string, sentiment_score int, weight double, body string, timestamp timestamp"
    )


def test_best_and_worst_reviews_break_ties_by_id(analysis):
    best = [r.id for r in reports.best_reviews(analysis).collect()]
    assert best == [99, 18, 19, 16, 17, 14, 15, 12, 13, 10, 11, 8, 9, 6, 7]
    assert [r.id for r in reports.worst_reviews(analysis).collect()] == list(range(15))
    assert [r.id for r in reports.highest_weight_reviews(analysis, ["A"]).collect()] == list(range(19, 4, -1))
    assert [r.id for r in reports.lowest_weight_reviews(analysis).collect()] == list(range(15))


def test_top_reports_add_texts_to_the_picked_rows_only(analysis):
    picked = []

    def add_texts(top):
        picked.append(top.count())
        return top.join(analysis.select("id", "body"), "id")

    for report in (reports.best_reviews, reports.worst_reviews, reports.highest_weight_reviews, reports.lowest_weight_reviews):
        assert report(analysis.drop("body"), None, add_texts).collect() == report(analysis).collect()
    assert picked == [15] * 4


def test_top_reviews_are_ranked_without_texts(spark, sf0001, capsys):
    """No exchange before the limit carries a body."""
    ranked = scoring.merged_analysis(spark, sf0001, "product", "sentiment_score", "weight", "timestamp", "window_start")
    ranked.explain("formatted")
    moved = re.findall(r"\) Exchange *\n(Input.*)\n(Arguments: hashpartitioning.*)", capsys.readouterr().out)
    assert len(moved) >= 2 and not any("body" in columns for columns, _ in moved)


def test_product_filter_is_exact(analysis):
    feed = reports.review_feed(analysis, ["AB"]).collect()
    assert [(r.id, r.body_preview) for r in feed] == [(99, "x" * 150)]
    assert [r.id for r in reports.review_feed(analysis).collect()] == [99, *range(19, -1, -1)]
