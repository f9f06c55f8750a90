"""Audits and detector parts against brute-force computations in plain Python."""

from __future__ import annotations

import json
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from plaudit.operators import drops
from plaudit.plans import audits, detection, ingest, inputs, scoring


@pytest.fixture(scope="module")
def decoded_rows(spark, sf001):
    decoded = inputs.decoded(spark, sf001).select(
        "*", F.unix_millis("msg_time").alias("msg_ms"), F.unix_millis("timestamp").alias("ts_ms")
    )
    return [r.asDict() for r in decoded.collect()]


@pytest.fixture(scope="module")
def analysed_rows(spark, sf001):
    rows = [r.asDict() for r in inputs.analysed(spark, sf001).collect()]
    by_product = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["window_start"], r["answer_id"], r["item_pos"])):
        by_product[r["product"]].append(r)
    return by_product


def _rank_ok(values, q, estimate):
    n = len(values)
    below = sum(v < estimate for v in values)
    at_most = sum(v <= estimate for v in values)
    return below <= q * n + 0.01 * n and at_most >= q * n - 0.01 * n


def test_distinct_ids_within_five_percent(spark, sf001, decoded_rows):
    exact = defaultdict(set)
    count = defaultdict(int)
    for r in decoded_rows:
        key = (r["product"], r["msg_ms"] // 86_400_000)
        exact[key].add(r["id"])
        count[key] += 1
    for row in ingest.approx_distinct_reviews(spark, sf001).collect():
        key = (row.product, (row.day - __import__("datetime").date(1970, 1, 1)).days)
        assert row.messages == count[key]
        assert row.distinct_ids <= row.messages
        assert abs(row.distinct_ids - len(exact[key])) <= 0.05 * len(exact[key])


def test_arrival_lag_quantiles(spark, sf001, decoded_rows):
    lags = defaultdict(list)
    for r in decoded_rows:
        lags[r["product"]].append(r["msg_ms"] - r["ts_ms"])
    for row in ingest.arrival_lag_quantiles(spark, sf001).collect():
        values = lags[row.product]
        assert row.messages == len(values)
        assert row.late_share == sum(v > 60_000 for v in values) / len(values)
        for q, est in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert _rank_ok(values, q, est)


def test_score_quantiles(spark, sf001, analysed_rows):
    for row in scoring.score_quantiles(spark, sf001).collect():
        values = [r["sentiment_score"] for r in analysed_rows[row.product]]
        assert row.scored == len(values)
        for q, est in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert _rank_ok(values, q, est)


def test_duplicate_audit(spark, sf001, decoded_rows):
    by_id = defaultdict(list)
    for r in decoded_rows:
        by_id[r["id"]].append(r)
    expected = {}
    for i, rs in by_id.items():
        if len(rs) > 1:
            versions = {(r["product"], r["sentiment"], r["body"], r["reviewer_reputation"], r["verified_purchase"],
                         r["timestamp"]) for r in rs}
            expected[i] = (len(rs), len(versions), min(r["msg_time"] for r in rs), max(r["msg_time"] for r in rs))
    got = {r.id: (r.deliveries, r.versions, r.first_arrival, r.last_arrival)
           for r in ingest.duplicate_review_audit(spark, sf001).collect()}
    assert got == expected


def test_batches_and_requests(spark, sf001, decoded_rows):
    batches = {r.window_start: r for r in scoring.batch_reviews(spark, sf001).collect()}
    requests = {r.window_start: r for r in scoring.build_requests(spark, sf001).collect()}
    by_window = defaultdict(list)
    for r in decoded_rows:
        by_window[r["msg_ms"] - r["msg_ms"] % 30_000].append(r)
    batches = {int(k.timestamp() * 1000): v for k, v in batches.items()}
    requests = {int(k.timestamp() * 1000): v for k, v in requests.items()}
    assert set(batches) == set(by_window) == set(requests)
    for start, rs in by_window.items():
        rs.sort(key=lambda r: (r["msg_time"], r["msg_partition"], r["msg_offset"]))
        assert batches[start].ids == [r["id"] for r in rs]
        assert batches[start].review_count == len(rs)
        assert [(o["id"], o["body"]) for o in json.loads(requests[start].payload)] == [(r["id"], r["body"]) for r in rs]
        assert requests[start].payload in requests[start].prompt


def test_loss_audit_adds_up(spark, sf001):
    audit = scoring.scoring_loss_audit(spark, sf001)
    totals = audit.agg(*[F.sum(c).alias(c) for c in audit.columns[1:]]).first()
    rejects = scoring.scoring_rejects(spark, sf001)
    assert totals.answers == inputs.answers(spark, sf001).count()
    assert totals.failed_answers == rejects.where("kind = 'answer'").count()
    assert totals.invented_items == rejects.where("kind = 'item'").count()
    assert totals.omitted_ids == totals.sent_ids - totals.scored_ids
    assert audit.where("omitted_ids < 0 OR scored_ids > sent_ids").count() == 0


def _fraction_mean(rows):
    w = sum(Fraction(r["weight_cents"], 100) for r in rows)
    return None if w == 0 else sum(r["sentiment_score"] * Fraction(r["weight_cents"], 100) for r in rows) / w


def test_windows_and_drops_against_brute_force(spark, sf001, analysed_rows):
    b, w = 60, 15
    windows = {(r.product, r.review_pos): r for r in detection.recent_window(spark, sf001).collect()}
    dropped = {(r.product, r.review_pos): r for r in detection.drop_percentage(spark, sf001).collect()}
    baselines = {r.product: r for r in detection.initial_baseline(spark, sf001).collect()}
    expected_windows = 0
    for product, rows in analysed_rows.items():
        base = _fraction_mean(rows[:b])
        got_base = baselines[product]
        assert got_base.baseline_reviews == min(b, len(rows))
        assert got_base.baseline_average == (None if base is None else float(base))
        for n in range(b + w, len(rows) + 1):
            expected_windows += 1
            win = rows[n - w:n]
            current = _fraction_mean(win)
            got = windows[(product, n)]
            assert got.id == win[-1]["id"]
            assert got.bodies == [r["body"] for r in win]
            assert got.current_average == (None if current is None else float(current))
            if len(rows) >= b:
                d = None if (base is None or current is None or base == 0) else \
                    Fraction(int((100 * (base - current) / base * 100 + Fraction(1, 2)) // 1), 100)
                assert dropped[(product, n)].drop_percentage == (None if d is None else float(d))
                assert dropped[(product, n)].reaches == (d is not None and d >= 20)
    assert len(windows) == expected_windows


def test_trace_laws(spark, sf001):
    trace = detection.adaptive_baseline(spark, sf001).join(
        detection.alert_cooldown(spark, sf001), ["product", "event_seq", "kind", "action"]
    )
    previous = {}
    for r in trace.orderBy("product", "event_seq").collect():
        before = previous.get(r.product, (0, 0))
        grows = r.baseline_reviews - before[0]
        assert grows == (1 if r.action in ("baseline", "absorbed") else 0)
        if before[1] > 0 and r.kind == "review":
            assert r.action in ("cooldown",)
        if r.action == "alert":
            assert r.cooldown == 15
        previous[r.product] = (r.baseline_reviews, r.cooldown)


def test_alert_windows(spark, sf001):
    alerts = {(a.product, a.alert_seq): a for a in detection.detect_drops(spark, sf001).collect()}
    rows = defaultdict(list)
    for r in detection.alert_window_bodies(spark, sf001).collect():
        rows[(r.product, r.alert_seq)].append(r)
    assert set(rows) == set(alerts)
    for key, rs in rows.items():
        rs.sort(key=lambda r: r.window_pos)
        assert [r.window_pos for r in rs] == list(range(1, 16))
        assert rs[-1].id == alerts[key].last_review_id
    idle = detection.idle_recheck(spark, sf001).collect()
    assert idle and all(a.trigger == "idle" for a in idle)
    assert len(idle) == sum(a.trigger == "idle" for a in alerts.values())


def test_scoring_latency(spark, sf001):
    answers = inputs.answers(spark, sf001).select(
        F.to_date("window_start").alias("day"),
        (F.unix_millis("answered_at") - F.unix_millis("window_start") - 30_000).alias("ms"),
        F.col("call_error").isNotNull().alias("failed"),
    ).collect()
    by_day = defaultdict(list)
    for r in answers:
        by_day[r.day].append(r)
    rows = scoring.scoring_latency(spark, sf001).collect()
    assert {r.day for r in rows} == set(by_day)
    for row in rows:
        values = [r.ms for r in by_day[row.day]]
        assert row.answers == len(values) and row.max_ms == max(values)
        assert row.failed_calls == sum(r.failed for r in by_day[row.day])
        for q, est in ((0.5, row.p50_ms), (0.95, row.p95_ms), (0.99, row.p99_ms)):
            assert _rank_ok(values, q, est)


def test_summary_history_follows_alerts(spark, sf001):
    history = detection.alert_summary_history(spark, sf001).collect()
    alerts = detection.detect_drops(spark, sf001).collect()
    assert sorted((h.product, h.alert_seq) for h in history) == sorted((a.product, a.alert_seq) for a in alerts)
    assert all(h.summary for h in history)


def test_alert_frequency(spark, sf001):
    alerts = detection.detect_drops(spark, sf001).collect()
    expected = defaultdict(list)
    for a in alerts:
        expected[(a.product, a.severity)].append(a)
    got = {(r.product, r.severity): r for r in detection.alert_frequency(spark, sf001).collect()}
    assert set(got) == set(expected)
    for key, rs in expected.items():
        row = got[key]
        assert row.alerts == len(rs) and row.idle_alerts == sum(a.trigger == "idle" for a in rs)
        assert row.first_alert == min(a.alert_time for a in rs) and row.last_alert == max(a.alert_time for a in rs)


def test_product_weight_profile(spark, sf001):
    reviews = ingest.upsert_reviews(spark, sf001).collect()
    by_product = defaultdict(list)
    for r in reviews:
        by_product[r.product].append(r)
    for row in ingest.product_weight_profile(spark, sf001).collect():
        rs = by_product[row.product]
        cents = [(15 if r.verified_purchase else 5) * (10 + r.reviewer_reputation) for r in rs]
        assert row.reviews == len(rs)
        assert row.verified_share == sum(r.verified_purchase for r in rs) / len(rs)
        assert row.average_reputation == sum(r.reviewer_reputation for r in rs) / len(rs)
        assert row.average_weight == sum(cents) / (100 * len(rs))


def test_alert_sentiment_check(spark, sf001):
    rows = defaultdict(list)
    for r in sorted(inputs.scores(spark, sf001).collect(), key=lambda r: (r.window_start, r.answer_id, r.item_pos)):
        rows[r.product].append(((r.answer_id, r.item_pos), r.declared_sentiment == "NEGATIVE"))
    expected = {}
    for a in drops.detect_alerts(inputs.scores(spark, sf001)).collect():
        window = set(zip(a.window_answer_ids, a.window_item_pos, strict=True))
        inside = [negative for key, negative in rows[a.product] if key in window]
        first = next(i for i, (key, _) in enumerate(rows[a.product]) if key in window)
        before = [negative for _, negative in rows[a.product][:first]]
        shares = sum(inside) / 15, sum(before) / len(before)
        expected[a.product, a.alert_seq] = (*shares, shares[0] > shares[1])
    got = {(r.product, r.alert_seq): tuple(r)[2:] for r in audits.alert_sentiment_check(spark, sf001).collect()}
    assert got == expected != {}
