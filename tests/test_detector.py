"""The drop detector against a worked trace and an independent exact fold."""

from __future__ import annotations

import datetime as dt
import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from plaudit.operators import drops
from plaudit.plans import inputs
from plaudit.settings import DetectorSettings

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _analysed(spark, events, product="P"):
    """Analysed rows from (score, weight, seconds-after-start) triples, one answer each."""
    rows = []
    for i, (score, weight, at) in enumerate(events):
        rows.append(
            (T0 + dt.timedelta(seconds=at), T0 + dt.timedelta(seconds=at + 1), 1000 + i, 0, 500 + i, product,
             score, int(round(weight * 100)), T0 + dt.timedelta(seconds=at))
        )
    schema = ("window_start timestamp, answered_at timestamp, answer_id long, item_pos int, id long, "
              "product string, sentiment_score int, weight_cents long, timestamp timestamp")
    return spark.createDataFrame(rows, schema)


def test_worked_trace(spark):
    # One product, B = 2, W = 2, T = 20; gaps of an hour are idle events, gaps of a second are not.
    settings = DetectorSettings(baseline=2, window=2, threshold="20", idle_timeout_ms=10_000)
    events = [(80, 1, 0), (80, 1, 1), (80, 1, 2), (70, 1, 3), (60, 1, 4), (40, 2, 5),
              (30, 1, 3605), (30, 1, 3606), (20, 1, 7206), (90, 1, 7207)]
    alerts = drops.detect_drops(_analysed(spark, events), settings).orderBy("alert_seq").collect()
    got = [(a.previous_average, a.current_average, a.drop_percentage, a.severity, a.trigger) for a in alerts]
    assert got == [
        (72.5, 46.67, 35.63, "MEDIUM", "review"),
        (72.5, 46.67, 35.63, "MEDIUM", "idle"),
        (72.5, 25.0, 65.52, "CRITICAL", "review"),
        (72.5, 55.0, 24.14, "MEDIUM", "idle"),
    ]
    trace = drops.detector_trace(_analysed(spark, events), settings).orderBy("event_seq").collect()
    actions = [(t.kind, t.action, t.cooldown) for t in trace]
    assert actions == [
        ("review", "baseline", 0), ("review", "baseline", 0), ("review", "filling", 0),
        ("review", "absorbed", 0), ("review", "absorbed", 0), ("review", "alert", 2),
        ("idle", "alert", 2), ("review", "cooldown", 1), ("review", "cooldown", 0),
        ("idle", "none", 0), ("review", "alert", 2), ("review", "cooldown", 1), ("idle", "alert", 2),
    ]
    assert [t.baseline_reviews for t in trace][:6] == [1, 2, 2, 3, 4, 4]


def test_no_alert_before_baseline_and_window_fill(spark):
    events = [(90, 1, i) for i in range(60)] + [(1, 1, 60 + i) for i in range(14)]
    assert drops.detect_drops(_analysed(spark, events)).count() == 0


def _round2(x: Fraction) -> Fraction:
    return Fraction(math.floor(x * 100 + Fraction(1, 2)), 100)


def reference_alerts(rows, b_size=60, w_size=15, threshold=20, timeout_us=10_000_000):
    """A direct reading of the rules with exact fractions, one product at a time."""
    out = []
    by_product = {}
    for r in rows:
        by_product.setdefault(r["product"], []).append(r)
    for product, seq in by_product.items():
        seq.sort(key=lambda r: (r["window_start"], r["answer_id"], r["item_pos"]))
        events = []
        for i, r in enumerate(seq):
            events.append(("review", r))
            nxt = seq[i + 1] if i + 1 < len(seq) else None
            if nxt is None or nxt["answer_id"] != r["answer_id"]:
                if nxt is None or not nxt["answered_us"] < r["answered_us"] + timeout_us:
                    events.append(("idle", r))
        base, window, cooldown, n_alert = [], [], 0, 0

        def mean(rs):
            w = sum(Fraction(x["weight_cents"], 100) for x in rs)
            return None if w == 0 else sum(x["sentiment_score"] * Fraction(x["weight_cents"], 100) for x in rs) / w

        base_sum = [Fraction(0), Fraction(0)]

        def base_mean():
            return None if base_sum[1] == 0 else base_sum[0] / base_sum[1]

        def add_base(x):
            base_sum[0] += x["sentiment_score"] * Fraction(x["weight_cents"], 100)
            base_sum[1] += Fraction(x["weight_cents"], 100)

        def check(trigger, at):
            nonlocal cooldown, n_alert
            b, c = base_mean(), mean(window)
            d = None if (b is None or c is None or b == 0) else _round2(100 * (b - c) / b)
            if d is None or d < threshold:
                add_base(window[-1])
                return
            n_alert += 1
            cooldown = w_size
            out.append((product, n_alert, float(_round2(b)), float(_round2(c)), float(d), trigger,
                        window[-1]["id"], at))

        for kind, r in events:
            if kind == "review":
                if len(base) < b_size:
                    base.append(r)
                    add_base(r)
                    continue
                window = (window + [r])[-w_size:]
                if len(window) < w_size:
                    continue
                if cooldown > 0:
                    cooldown -= 1
                    continue
                check("review", r["answered_us"])
            elif len(window) == w_size and cooldown > 0:
                cooldown = 0
                check("idle", r["answered_us"] + timeout_us)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_detector_matches_exact_reference(spark, data_root, folder):
    analysed = inputs.analysed(spark, f"{data_root}/{folder}")
    rows = [
        r.asDict()
        for r in analysed.select(
            "product", "window_start", "answer_id", "item_pos", "id", "sentiment_score", "weight_cents",
            F.unix_micros("answered_at").alias("answered_us"),
        ).collect()
    ]
    expected = sorted(reference_alerts(rows))
    got = sorted(
        (a.product, a.alert_seq, a.previous_average, a.current_average, a.drop_percentage, a.trigger,
         a.last_review_id, a.alert_time_us)
        for a in drops.detect_alerts(analysed).collect()
    )
    assert len(expected) > 0
    assert got == expected
