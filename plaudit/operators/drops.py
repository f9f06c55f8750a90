"""Drop detection: alert when a product's recent weighted score falls far below its
adaptive baseline.

Per product, analysed rows are taken in processing order. The first ``B`` rows
form the initial baseline; every later row enters a sliding window of the last
``W`` rows. Once the window is full each row is checked unless a cooldown is
running: the drop ``d = round2(100 (b - c) / b)`` of the window's weighted mean
``c`` against the baseline's ``b`` either reaches the threshold (alert, cooldown
``W``) or the newest row joins the baseline. A product that stays silent after an
answer (no answer holding it within the idle timeout) gets an idle event: during a
cooldown it ends the cooldown and forces a check, so an alert followed by silence
is raised again on the same window.

Whether a row joins the baseline depends on earlier decisions, so the rule is a
fold, not a window function. The fold runs on narrow, product-sorted rows in
``mapInPandas`` and carries ``O(W)`` state across Arrow batches; no product's
history is ever held in memory at once. All sums are exact integers (weights in
hundredths), so results do not depend on order of summation.

The closed-form parts (initial baseline, full windows, drop against the initial
baseline, severity) are plain DataFrame jobs below.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plaudit.functions import round2_ratio, severity
from plaudit.functions.weights import severity_of
from plaudit.operators.running import running_totals
from plaudit.operators.scoring import ORDER_KEY
from plaudit.session import materialize, ship_package
from plaudit.settings import DetectorSettings


def _round2(num: int, den: int) -> float | None:
    """``round2(num / den)`` on exact integers; None when ``den`` is 0."""
    if den == 0:
        return None
    if den < 0:
        num, den = -num, -den
    return ((200 * num + den) // (2 * den)) / 100


@dataclass
class DetectorState:
    """Everything the detector remembers about one product."""

    base_n: int = 0
    base_sc: int = 0
    base_c: int = 0
    window: list = field(default_factory=list)
    win_sc: int = 0
    win_c: int = 0
    cooldown: int = 0
    alert_seq: int = 0
    event_seq: int = 0
    last_answer_id: int | None = None
    last_answered_us: int | None = None


@dataclass
class Event:
    kind: str
    action: str
    alert: dict | None = None


class DropRules:
    """The detector's rules as a plain state machine (shared by batch and streaming)."""

    def __init__(self, settings: DetectorSettings = DetectorSettings()):
        self.s = settings
        self.threshold = settings.threshold_hundredths

    def review(self, st: DetectorState, row_id: int, answer_id: int, item_pos: int, score: int, cents: int,
               answered_us: int) -> Event:
        st.event_seq += 1
        sc = score * cents
        if st.base_n < self.s.baseline:
            st.base_n += 1
            st.base_sc += sc
            st.base_c += cents
            return Event("review", "baseline")
        st.window.append((sc, cents, row_id, answer_id, item_pos))
        st.win_sc += sc
        st.win_c += cents
        if len(st.window) > self.s.window:
            old = st.window.pop(0)
            st.win_sc -= old[0]
            st.win_c -= old[1]
        if len(st.window) < self.s.window:
            return Event("review", "filling")
        if st.cooldown > 0:
            st.cooldown -= 1
            return Event("review", "cooldown")
        return self._check(st, "review", answered_us)

    def idle(self, st: DetectorState, answered_us: int) -> Event:
        """The product has been silent for the timeout after an answer at ``answered_us``."""
        st.event_seq += 1
        if len(st.window) < self.s.window or st.cooldown == 0:
            return Event("idle", "none")
        st.cooldown = 0
        return self._check(st, "idle", answered_us + self.s.idle_timeout_ms * 1000)

    def drop_hundredths(self, st: DetectorState) -> int | None:
        """``100 * round2(100 (b - c) / b)`` as an integer, None when undefined."""
        bs, bc, ws, wc = st.base_sc, st.base_c, st.win_sc, st.win_c
        if bc == 0 or wc == 0 or bs == 0:
            return None
        x = wc * bs - ws * bc
        y = wc * bs
        if y < 0:
            x, y = -x, -y
        return (20000 * x + y) // (2 * y)

    def _check(self, st: DetectorState, trigger: str, alert_us: int) -> Event:
        k = self.drop_hundredths(st)
        if k is None or k < self.threshold:
            newest = st.window[-1]
            st.base_n += 1
            st.base_sc += newest[0]
            st.base_c += newest[1]
            return Event(trigger, "absorbed")
        st.alert_seq += 1
        st.cooldown = self.s.window
        drop = k / 100
        alert = {
            "alert_seq": st.alert_seq,
            "previous_average": _round2(st.base_sc, st.base_c),
            "current_average": _round2(st.win_sc, st.win_c),
            "drop_percentage": drop,
            "severity": severity_of(drop, self.s),
            "trigger": trigger,
            "last_review_id": st.window[-1][2],
            "alert_time_us": alert_us,
            "window_answer_ids": [w[3] for w in st.window],
            "window_item_pos": [w[4] for w in st.window],
        }
        return Event(trigger, "alert", alert)

    def baseline_average(self, st: DetectorState) -> float | None:
        return None if st.base_c == 0 else st.base_sc / st.base_c


FOLD_INPUT = [
    "product",
    *ORDER_KEY,
    "answered_us",
    "id",
    "sentiment_score",
    "weight_cents",
]

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("product", T.StringType()),
        T.StructField("alert_seq", T.IntegerType()),
        T.StructField("previous_average", T.DoubleType()),
        T.StructField("current_average", T.DoubleType()),
        T.StructField("drop_percentage", T.DoubleType()),
        T.StructField("severity", T.StringType()),
        T.StructField("trigger", T.StringType()),
        T.StructField("last_review_id", T.LongType()),
        T.StructField("alert_time_us", T.LongType()),
        T.StructField("window_answer_ids", T.ArrayType(T.LongType())),
        T.StructField("window_item_pos", T.ArrayType(T.IntegerType())),
    ]
)

TRACE_SCHEMA = T.StructType(
    [
        T.StructField("product", T.StringType()),
        T.StructField("event_seq", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("baseline_reviews", T.LongType()),
        T.StructField("baseline_average", T.DoubleType()),
        T.StructField("cooldown", T.IntegerType()),
    ]
)

ALERT_COLUMNS = [
    "product",
    "alert_seq",
    "previous_average",
    "current_average",
    "drop_percentage",
    "severity",
    "trigger",
    "last_review_id",
    "alert_time",
]


# Rows screened at once by the steady-state path: first after an alert, and at most.
_FIRST_SCREEN = 32
_SCREEN_ROWS = 4096

# Consecutive rows of a product whose windows are built together.
_WINDOW_CHUNK = 1024


def _steady_candidate(rules: DropRules, st: DetectorState, sc: np.ndarray, c: np.ndarray, start: int) -> int:
    """In steady state (window full, no cooldown) every check that does not alert
    absorbs its own row, so the baseline at each later row is the current one plus
    the rows in between. Screen rows ``start..`` with floating point and return the
    first that may alert (or ``len(sc)``); the caller confirms it exactly."""
    w = rules.s.window
    tail = np.array([x[0] for x in st.window], dtype=np.float64), np.array([x[1] for x in st.window], dtype=np.float64)
    ext_sc = np.concatenate([tail[0][1:], sc[start:].astype(np.float64)])
    ext_c = np.concatenate([tail[1][1:], c[start:].astype(np.float64)])
    p_sc = np.concatenate([[0.0], np.cumsum(ext_sc)])
    p_c = np.concatenate([[0.0], np.cumsum(ext_c)])
    ws = p_sc[w:] - p_sc[:-w]
    wc = p_c[w:] - p_c[:-w]
    seg_sc = sc[start:].astype(np.float64)
    seg_c = c[start:].astype(np.float64)
    bs = float(st.base_sc) + np.concatenate([[0.0], np.cumsum(seg_sc)[:-1]])
    bc = float(st.base_c) + np.concatenate([[0.0], np.cumsum(seg_c)[:-1]])
    with np.errstate(divide="ignore", invalid="ignore"):
        drop = 100.0 * (1.0 - (ws * bc) / (wc * bs))
    threshold = (rules.threshold - 0.5) / 100.0
    margin = 1e-7 * max(1.0, abs(threshold))
    maybe = np.isfinite(drop) & (drop >= threshold - margin)
    hits = np.flatnonzero(maybe)
    return start + int(hits[0]) if hits.size else len(sc)


def _absorb_run(st: DetectorState, rules: DropRules, sc, c, ids, answers, positions, start: int, stop: int) -> None:
    """Apply rows ``start..stop-1`` that are checked without alerting: each enters
    the window and then joins the baseline."""
    if stop <= start:
        return
    st.base_n += stop - start
    st.base_sc += int(sc[start:stop].sum())
    st.base_c += int(c[start:stop].sum())
    keep = [(int(sc[k]), int(c[k]), int(ids[k]), int(answers[k]), int(positions[k]))
            for k in range(max(start, stop - rules.s.window), stop)]
    st.window = (st.window + keep)[-rules.s.window:]
    st.win_sc = sum(x[0] for x in st.window)
    st.win_c = sum(x[1] for x in st.window)


def _cooldown_run(st: DetectorState, answers, answered, start: int, stop: int, timeout_us: int | None) -> int:
    """The end of the cooldown rows from ``start`` that no idle event interrupts:
    an idle event comes before a row that starts a new answer at least the timeout
    after the previous answer. The last row of the cooldown is left to the
    per-event path."""
    stop = min(stop, start + st.cooldown - 1)
    prev_answer, prev_at = st.last_answer_id, st.last_answered_us
    for k in range(start, stop):
        if timeout_us is not None and answers[k] != prev_answer and not answered[k] < prev_at + timeout_us:
            return k
        prev_answer, prev_at = answers[k], answered[k]
    return stop


def _slide_run(st: DetectorState, rules: DropRules, sc, c, ids, answers, positions, start: int, stop: int) -> None:
    """Apply cooldown rows ``start..stop-1``: each enters the window, none is checked."""
    keep = [(int(sc[k]), int(c[k]), int(ids[k]), int(answers[k]), int(positions[k]))
            for k in range(max(start, stop - rules.s.window), stop)]
    st.window = (st.window + keep)[-rules.s.window:]
    st.win_sc = sum(x[0] for x in st.window)
    st.win_c = sum(x[1] for x in st.window)
    st.cooldown -= stop - start


def _fold(settings: DetectorSettings, trace: bool, fast: bool = True, every_batch: bool = False):
    """The detector over sorted rows. With ``every_batch`` it gives a frame for each one it reads, even without alerts."""
    rules = DropRules(settings)
    timeout_us = None if settings.idle_timeout_ms is None else settings.idle_timeout_ms * 1000

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        product = None
        st = DetectorState()
        out: list[dict] = []
        screen = _FIRST_SCREEN

        def emit(ev: Event) -> None:
            if trace:
                out.append(
                    {
                        "product": product,
                        "event_seq": st.event_seq,
                        "kind": ev.kind,
                        "action": ev.action,
                        "baseline_reviews": st.base_n,
                        "baseline_average": rules.baseline_average(st),
                        "cooldown": st.cooldown,
                    }
                )
            elif ev.alert is not None:
                out.append({"product": product, **ev.alert})

        def close_product() -> None:
            if product is not None and timeout_us is not None and st.last_answered_us is not None:
                emit(rules.idle(st, st.last_answered_us))

        def flush() -> pd.DataFrame:
            schema = TRACE_SCHEMA if trace else ALERT_SCHEMA
            frame = pd.DataFrame(out, columns=[f.name for f in schema.fields])
            out.clear()
            return frame

        def step(p, answer_id, item_pos, answered_us, row_id, score, cents) -> None:
            nonlocal product, st
            if p != product:
                close_product()
                product, st = p, DetectorState()
            elif answer_id != st.last_answer_id and timeout_us is not None:
                if not answered_us < st.last_answered_us + timeout_us:
                    emit(rules.idle(st, st.last_answered_us))
            emit(rules.review(st, row_id, answer_id, item_pos, score, cents, answered_us))
            st.last_answer_id, st.last_answered_us = answer_id, answered_us

        for batch in batches:
            products = batch["product"].to_numpy()
            answers = batch["answer_id"].to_numpy()
            positions = batch["item_pos"].to_numpy()
            answered = batch["answered_us"].to_numpy()
            ids = batch["id"].to_numpy()
            scores = batch["sentiment_score"].to_numpy().astype(np.int64)
            cents = batch["weight_cents"].to_numpy().astype(np.int64)
            sc = scores * cents
            n = len(batch)
            # Rows of one product are contiguous; find where each product's run ends.
            cuts = np.flatnonzero(products[1:] != products[:-1]) + 1
            ends = np.append(cuts, n)
            i = 0
            for end in ends:
                while i < end:
                    steady = (
                        fast
                        and not trace
                        and products[i] == product
                        and st.base_n >= settings.baseline
                        and len(st.window) == settings.window
                        and st.cooldown == 0
                        and end - i > settings.window
                    )
                    if steady:
                        stop = min(end, i + screen)
                        j = _steady_candidate(rules, st, sc[i:stop], cents[i:stop], 0) + i
                        # Screen more rows after a miss and few after a hit, so both
                        # calm and alert-dense stretches cost little per row.
                        screen = min(screen * 2, _SCREEN_ROWS) if j >= stop else _FIRST_SCREEN
                        _absorb_run(st, rules, sc, cents, ids, answers, positions, i, j)
                        if j > i:
                            st.last_answer_id, st.last_answered_us = int(answers[j - 1]), int(answered[j - 1])
                        i = j
                        if i >= stop:
                            continue
                    cooling = (
                        fast
                        and not trace
                        and products[i] == product
                        and st.base_n >= settings.baseline
                        and len(st.window) == settings.window
                        and st.cooldown > 1
                    )
                    if cooling:
                        j = _cooldown_run(st, answers, answered, i, min(end, i + st.cooldown), timeout_us)
                        if j > i:
                            _slide_run(st, rules, sc, cents, ids, answers, positions, i, j)
                            st.last_answer_id, st.last_answered_us = int(answers[j - 1]), int(answered[j - 1])
                            i = j
                            continue
                    step(products[i], int(answers[i]), int(positions[i]), int(answered[i]), int(ids[i]),
                         int(scores[i]), int(cents[i]))
                    i += 1
            if out or every_batch:
                yield flush()
        close_product()
        if out:
            yield flush()

    return run


def _fold_input(analysed: DataFrame) -> DataFrame:
    """Narrow rows, hash-partitioned by product and sorted in processing order."""
    ship_package(analysed.sparkSession)
    return (
        analysed.select(
            "product",
            *ORDER_KEY,
            F.unix_micros("answered_at").alias("answered_us"),
            "id",
            "sentiment_score",
            "weight_cents",
        )
        .repartition("product")
        .sortWithinPartitions("product", *ORDER_KEY)
    )


def detect_alerts(analysed: DataFrame, settings: DetectorSettings = DetectorSettings(), fast: bool = True) -> DataFrame:
    """All alerts, with the window's row keys for later body lookups.

    ``fast`` screens steady stretches (full window, no cooldown) with vectorized
    prefix sums and confirms each candidate exactly; without it every event goes
    through the per-event rules. Both give the same alerts.
    """
    return _fold_input(analysed).mapInPandas(_fold(settings, trace=False, fast=fast), ALERT_SCHEMA)


def detect_drops(analysed: DataFrame, settings: DetectorSettings = DetectorSettings()) -> DataFrame:
    """The alerts in their reported shape."""
    return detect_alerts(analysed, settings).select(
        *ALERT_COLUMNS[:-1], F.timestamp_micros("alert_time_us").alias("alert_time")
    )


def backtest(analysed: DataFrame, candidates: Sequence[DetectorSettings]) -> DataFrame:
    """Alerts of the whole log under each of the settings, summed up per product.

    The log is shuffled and sorted once; one pass over it carries a detector for each setting.
    """
    rows = materialize(_fold_input(analysed))
    columns = [f.name for f in ALERT_SCHEMA.fields if not f.name.startswith("window_")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current: list[pd.DataFrame | None] = [None]

        def in_turn() -> Iterator[pd.DataFrame]:
            while current[0] is not None:
                yield current[0]

        # Each detector reads the current batch and then waits for the others before the next one.
        folds = [_fold(s, trace=False, every_batch=True)(in_turn()) for s in candidates]
        for current[0] in batches:
            for k, fold in enumerate(folds):
                yield next(fold)[columns].assign(setting=k)
        current[0] = None
        for k, fold in enumerate(folds):
            for rest in fold:
                yield rest[columns].assign(setting=k)

    schema = T.StructType([f for f in ALERT_SCHEMA.fields if f.name in columns] + [T.StructField("setting", T.IntegerType())])
    alerts = rows.mapInPandas(run, schema).groupBy("setting", "product").agg(
        F.count("*").alias("alerts"),
        F.count_if(F.col("trigger") == "idle").alias("idle_alerts"),
        F.timestamp_micros(F.min("alert_time_us")).alias("first_alert"),
        F.max("drop_percentage").alias("largest_drop"),
    )
    tried = F.array(*(F.struct(F.lit(k).alias("setting"), F.lit(s.baseline).alias("baseline_size"), F.lit(s.window).alias("window_size"), F.lit(s.threshold).cast("int").alias("threshold")) for k, s in enumerate(candidates)))
    products = rows.select("product").distinct().select("product", F.inline(tried))
    return products.join(alerts, ["setting", "product"], "left").select(
        "baseline_size", "window_size", "threshold", "product",
        F.coalesce("alerts", F.lit(0)).alias("alerts"), F.coalesce("idle_alerts", F.lit(0)).alias("idle_alerts"), "first_alert", "largest_drop",
    )


def detector_trace(analysed: DataFrame, settings: DetectorSettings = DetectorSettings()) -> DataFrame:
    """One row per review or idle event: the action taken, baseline and cooldown after it."""
    return _fold_input(analysed).mapInPandas(_fold(settings, trace=True), TRACE_SCHEMA)


def _window_keys(alerts: DataFrame) -> DataFrame:
    """One row per alert and window position (1 = oldest) with the key of its analysed row."""
    return alerts.select(
        "product",
        "alert_seq",
        F.posexplode(F.arrays_zip("window_answer_ids", "window_item_pos")).alias("_pos", "_key"),
    ).select(
        "product",
        "alert_seq",
        (F.col("_pos") + 1).cast("int").alias("window_pos"),
        F.col("_key")["window_answer_ids"].alias("answer_id"),
        F.col("_key")["window_item_pos"].alias("item_pos"),
    )


def alert_window_rows(alerts: DataFrame, analysed: DataFrame) -> DataFrame:
    """One row per alert and window position (1 = oldest) with that analysed row."""
    rows = analysed.select("answer_id", "item_pos", "id", "sentiment_score", "weight", "body")
    return _window_keys(alerts).join(rows, ["answer_id", "item_pos"], "inner").select(
        "product", "alert_seq", "window_pos", "id", "sentiment_score", "weight", "body"
    )


def alert_window_texts(alerts: DataFrame, analysed: DataFrame) -> DataFrame:
    """The bodies in the windows of alerts, each once, however many windows hold it.

    A product's windows slide along its rows, so the alerts whose windows hold a body follow
    each other. It comes with the first of them (``alert_seq``), its position there and the
    last of them (``last_seq``). Each alert also has a row without a body (position 0,
    ``last_seq`` 0), as its window may hold nothing new.
    """
    # Positions fall as the window slides on, so a body's greatest one is that in its first window.
    held = _window_keys(alerts).groupBy("product", "answer_id", "item_pos").agg(
        F.min("alert_seq").alias("alert_seq"), F.max("window_pos").alias("window_pos"), F.max("alert_seq").alias("last_seq")
    )
    columns = ["product", "alert_seq", "window_pos", "body", "last_seq"]
    texts = held.join(analysed.select("answer_id", "item_pos", "body"), ["answer_id", "item_pos"]).select(*columns)
    none = F.lit(None).cast("string").alias("body")
    return texts.unionByName(
        alerts.select("product", "alert_seq", F.lit(0).alias("window_pos"), none, F.lit(0).alias("last_seq"))
    )


def _positions(analysed: DataFrame) -> DataFrame:
    return running_totals(
        analysed.select(*ORDER_KEY, "product", "id", "sentiment_score", "weight_cents", "body"),
        "product",
        ORDER_KEY,
        {},
        position="review_pos",
    )


def initial_baseline(analysed: DataFrame, settings: DetectorSettings = DetectorSettings()) -> DataFrame:
    """Per product: rows in the initial baseline and their weighted mean (unrounded)."""
    order = Window.partitionBy("product").orderBy(*ORDER_KEY)
    rows = analysed.select("product", *ORDER_KEY, "sentiment_score", "weight_cents")
    first = rows.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= settings.baseline)
    return _baseline_sums(first).select(
        "product",
        "baseline_reviews",
        F.when(F.col("_bc") != 0, F.col("_bsc").cast("double") / F.col("_bc").cast("double")).alias(
            "baseline_average"
        ),
    )


def _baseline_sums(first: DataFrame) -> DataFrame:
    return first.groupBy("product").agg(
        F.count(F.lit(1)).alias("baseline_reviews"),
        F.sum(F.col("sentiment_score").cast("long") * F.col("weight_cents")).alias("_bsc"),
        F.sum("weight_cents").alias("_bc"),
    )


def _full_windows(analysed: DataFrame, settings: DetectorSettings) -> DataFrame:
    """Per row at position ``n >= B + W``: sums and bodies of rows ``n - W + 1 .. n``.

    Each product's rows are cut into chunks of consecutive positions, so a busy product is
    spread over many tasks. Only the last ``W - 1`` rows of a chunk are copied, to begin the
    windows of the next one.
    """
    b, w = settings.baseline, settings.window
    size = max(_WINDOW_CHUNK, w)
    position = F.col("review_pos")
    chunk = F.floor(position / size)
    rows = _positions(analysed).where(position > b).select(
        "product", "review_pos", "id", "sentiment_score", "weight_cents", "body",
        F.explode(F.sequence(chunk, F.floor((position + (w - 1)) / size))).alias("_chunk"),
    )
    window = Window.partitionBy("product", "_chunk").orderBy("review_pos").rowsBetween(1 - w, 0)
    sums = rows.select(
        "product", "review_pos", "id", "_chunk",
        F.sum(F.col("sentiment_score").cast("long") * F.col("weight_cents")).over(window).alias("_wsc"),
        F.sum("weight_cents").over(window).alias("_wc"),
        F.collect_list(F.struct("body")).over(window).alias("_rows"),
    )
    return sums.where((position >= b + w) & (F.col("_chunk") == chunk)).select(
        "product", "review_pos", "id", "_wsc", "_wc", F.col("_rows")["body"].alias("bodies")
    )


def recent_window(analysed: DataFrame, settings: DetectorSettings = DetectorSettings()) -> DataFrame:
    """Per row at position ``n >= B + W``: the window's weighted mean and its bodies."""
    return _full_windows(analysed, settings).select(
        "product",
        "review_pos",
        "id",
        F.when(F.col("_wc") != 0, F.col("_wsc").cast("double") / F.col("_wc").cast("double")).alias(
            "current_average"
        ),
        "bodies",
    )


def drop_percentage(analysed: DataFrame, settings: DetectorSettings = DetectorSettings()) -> DataFrame:
    """Each full window against the product's initial baseline (when it has ``B`` rows).

    A window's sums are the difference of two running totals ``W`` rows apart.
    """
    b, w = settings.baseline, settings.window
    sums = {"_sc": F.col("sentiment_score").cast("long") * F.col("weight_cents"), "_c": F.col("weight_cents")}
    rows = analysed.select(*ORDER_KEY, "product", "sentiment_score", "weight_cents")
    totals = running_totals(rows, "product", ORDER_KEY, sums, position="review_pos")
    totals = totals.select("product", "review_pos", "_sc", "_c")
    back = totals.select("product", (F.col("review_pos") + w).alias("review_pos"), F.col("_sc").alias("_sc0"), F.col("_c").alias("_c0"))
    base = totals.where(F.col("review_pos") == b).select("product", F.col("_sc").alias("_bsc"), F.col("_c").alias("_bc"))
    joined = (
        totals.where(F.col("review_pos") >= b + w)
        .join(back, ["product", "review_pos"])
        .join(base, "product")
        .select("*", (F.col("_sc") - F.col("_sc0")).alias("_wsc"), (F.col("_c") - F.col("_c0")).alias("_wc"))
    )
    bs, bc = F.col("_bsc").cast("decimal(38,0)"), F.col("_bc").cast("decimal(38,0)")
    ws, wc = F.col("_wsc").cast("decimal(38,0)"), F.col("_wc").cast("decimal(38,0)")
    defined = (bc != 0) & (wc != 0) & (bs != 0)
    x = wc * bs - ws * bc
    y = wc * bs
    drop = F.when(defined, round2_ratio(x * 100, y))
    return joined.select(
        "product",
        "review_pos",
        drop.alias("drop_percentage"),
        F.coalesce(drop >= float(settings.threshold), F.lit(False)).alias("reaches"),
    )


def severity_of_drops(drops: DataFrame, settings: DetectorSettings = DetectorSettings()) -> DataFrame:
    """Grade each drop percentage row."""
    return drops.select(
        "product", "review_pos", "drop_percentage", severity(F.col("drop_percentage"), settings).alias("severity")
    )
