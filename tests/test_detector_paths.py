"""The detector's vectorized steady-state path agrees with its per-event path."""

from __future__ import annotations

import datetime as dt
import random

from plaudit.operators import drops
from plaudit.settings import DetectorSettings

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def test_fast_path_matches_event_path(spark):
    # Made-up traffic for the test: two products, a calm stretch, a collapse, a
    # recovery; answers of up to 40 reviews with gaps that sometimes exceed the timeout.
    rng = random.Random(7)
    rows, answer = [], 0
    for product, n in (("CALM", 3000), ("SWING", 6000)):
        t = 0
        for i in range(n):
            if i % rng.randint(5, 40) == 0:
                answer += 1
                t += rng.choice([3, 5, 8, 30, 600])
            phase = i * 3 // n
            base = 75 if product == "CALM" or phase != 1 else 30
            rows.append((T0 + dt.timedelta(seconds=t), T0 + dt.timedelta(seconds=t + 2), answer, i % 1000, 10**6 + len(rows),
                         product, base + rng.randint(-25, 25), rng.choice([50, 85, 150, 255, 300, -50, 0])))
    schema = ("window_start timestamp, answered_at timestamp, answer_id long, item_pos int, id long, product string, "
              "sentiment_score int, weight_cents long")
    analysed = spark.createDataFrame(rows, schema)
    settings = DetectorSettings()
    fast = sorted(tuple(r) for r in drops.detect_alerts(analysed, settings).collect())
    slow = sorted(tuple(r) for r in drops.detect_alerts(analysed, settings, fast=False).collect())
    assert len(fast) > 10
    assert {r[6] for r in fast} == {"review", "idle"}
    assert fast == slow


def test_windows_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(drops, "_WINDOW_CHUNK", 16)
    rows = [(p, dt.datetime(2024, 1, 1, 0, n // 7), n, 0, n, 1 + n * 37 % 100, 50 + n % 90, f"{p}{n}") for p, size in (("A", 131), ("B", 75), ("C", 74)) for n in range(size)]
    log = spark.createDataFrame(rows, "product string, window_start timestamp, answer_id long, item_pos int, id long, sentiment_score int, weight_cents long, body string")
    got = {(r.product, r.review_pos): (r.id, r.current_average, r.bodies) for r in drops.recent_window(log).collect()}
    expected = {}
    for p in "ABC":
        mine = [r for r in rows if r[0] == p]
        for n in range(75, len(mine) + 1):
            last = mine[n - 15 : n]
            expected[p, n] = last[-1][4], sum(r[5] * r[6] for r in last) / sum(r[6] for r in last), [r[7] for r in last]
    assert got == expected
