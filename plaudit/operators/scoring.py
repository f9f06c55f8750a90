"""Scoring: batch reviews per processing-time window, build model requests, call
the model, parse its answers and join them back to the reviews they score.

All grouping is by the 30-second window of a message's arrival time
(``msg_time``), so a review re-sent in another window is scored again there and
a model item can only match a review of its own window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plaudit.functions import json_rules as J
from plaudit.functions import weight_cents
from plaudit.operators.keywords import catalog_aliases, product_expr, score_expr
from plaudit.session import ship_package, spread
from plaudit.settings import ScoringSettings, WeightSettings

# The prompt sent with every scoring request; {REVIEWS} receives the JSON array
# of the window's reviews.
DEFAULT_TEMPLATE = (
    "You analyse video game reviews. For every review in the JSON array below, "
    "return an object with its id, the product code it is about and a sentiment "
    "score from 1 (very negative) to 100 (very positive). Answer with a JSON array only.\n"
    "{REVIEWS}"
)

# The exact shape of one scored item in a model answer.
ITEM_SHAPE = "OBJECT<id: BIGINT, product: STRING, sentimentScore: BIGINT>"

# Catalogs larger than this are not inlined into the answer check.
MAX_INLINE_CODES = 10_000

ORDER_KEY = ["window_start", "answer_id", "item_pos"]

ANALYSED_COLUMNS = [
    "window_start",
    "answered_at",
    "answer_id",
    "item_pos",
    "id",
    "product",
    "sentiment_score",
    "body",
    "timestamp",
    "weight",
]

ANSWER_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("request_pos", T.IntegerType()),
        T.StructField("reviews_sent", T.IntegerType()),
        T.StructField("answered_at", T.TimestampType()),
        T.StructField("call_error", T.StringType()),
        T.StructField("envelope", T.StringType()),
    ]
)


def window_start_of(ts: Column, seconds: int) -> Column:
    """The start of the ``seconds``-long tumbling window holding ``ts`` (epoch aligned)."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def _arrival_sorted(decoded: DataFrame, settings: ScoringSettings, *fields: str) -> DataFrame:
    """Per non-empty window, its messages' ``fields`` sorted by arrival order."""
    entry = F.struct("msg_time", "msg_partition", "msg_offset", *fields)
    return (
        decoded.withColumn("window_start", window_start_of(F.col("msg_time"), settings.window_seconds))
        .groupBy("window_start")
        .agg(F.count(F.lit(1)).alias("review_count"), F.sort_array(F.collect_list(entry)).alias("_msgs"))
    )


def batch_reviews(decoded: DataFrame, settings: ScoringSettings = ScoringSettings()) -> DataFrame:
    """One row per non-empty window: start, end, message count and ids in arrival order."""
    seconds = settings.window_seconds
    return _arrival_sorted(decoded, settings, "id").select(
        "window_start",
        F.timestamp_micros(F.unix_micros("window_start") + seconds * 1_000_000).alias("window_end"),
        "review_count",
        F.transform("_msgs", lambda m: m["id"]).alias("ids"),
    )


def fill_template(template: str, payload: Column) -> Column:
    """The template with every ``{REVIEWS}`` replaced by ``payload`` in one pass."""
    parts = template.split("{REVIEWS}")
    pieces: list[Column] = [F.lit(parts[0])]
    for part in parts[1:]:
        pieces.extend([payload, F.lit(part)])
    return F.concat(*pieces)


def _payload(entries: Column) -> Column:
    return F.to_json(F.transform(entries, lambda m: F.struct(m["id"].alias("id"), m["body"].alias("body"))))


def build_requests(
    decoded: DataFrame, template: str = DEFAULT_TEMPLATE, settings: ScoringSettings = ScoringSettings()
) -> DataFrame:
    """One request per window: the reviews' ``[{id, body}]`` JSON and the filled prompt."""
    payload = _payload(F.col("_msgs"))
    return (
        _arrival_sorted(decoded, settings, "id", "body")
        .select("window_start", payload.alias("payload"))
        .select("window_start", "payload", fill_template(template, F.col("payload")).alias("prompt"))
    )


def split_requests(
    decoded: DataFrame, template: str = DEFAULT_TEMPLATE, settings: ScoringSettings = ScoringSettings()
) -> DataFrame:
    """Requests of at most ``max_rows_per_request`` reviews; a busy window takes several.

    Messages are numbered in arrival order within their window and grouped by
    ``(window, number div size)``, so no request ever holds more than ``size``
    reviews in memory, however busy the window.
    """
    size = settings.max_rows_per_request
    window_start = window_start_of(F.col("msg_time"), settings.window_seconds)
    arrival = Window.partitionBy("window_start").orderBy("msg_time", "msg_partition", "msg_offset")
    numbered = decoded.select(
        window_start.alias("window_start"), "msg_time", "msg_partition", "msg_offset", "id", "body"
    ).withColumn("_n", F.row_number().over(arrival) - 1)
    entry = F.struct("_n", "id", "body")
    chunks = numbered.groupBy("window_start", F.floor(F.col("_n") / size).cast("int").alias("request_pos")).agg(
        F.sort_array(F.collect_list(entry)).alias("_chunk")
    )
    payload = _payload(F.col("_chunk"))
    return chunks.select(
        "window_start",
        "request_pos",
        F.size("_chunk").alias("reviews_sent"),
        fill_template(template, payload).alias("prompt"),
    )


def score_reviews(
    requests: DataFrame, make_model: Callable[[], Callable[[str], str]], attempts: int = 1
) -> DataFrame:
    """Call the model for each request, one client per task, up to ``attempts``
    times per request.

    ``make_model`` is shipped to the tasks and builds the client there. A request
    whose last attempt raises gives a row with ``call_error`` set and no envelope;
    the job goes on. Output has the shape of recorded answers plus the request
    position.
    """

    clients: list[Callable[[str], str]] = []

    def call(prompt: str) -> tuple:
        # Each task gets its own copy of this function, and so of the list.
        if not clients:
            clients.append(make_model())
        envelope, error = None, None
        for _ in range(max(1, attempts)):
            try:
                envelope, error = clients[0](prompt), None
                break
            except Exception as exc:  # a failed call is recorded, not fatal
                error = f"{type(exc).__name__}: {exc}"
        return datetime.now(UTC), error, envelope

    ship_package(requests.sparkSession)
    # Prompts are long: a plain function gets a few at a time, an Arrow batch would hold thousands.
    answer = F.udf(call, T.StructType(ANSWER_SCHEMA.fields[3:]), useArrow=False).asNondeterministic()
    sent = ["window_start", "request_pos", "reviews_sent"]
    return requests.select(*sent, answer("prompt").alias("_answer")).select(*sent, "_answer.*")


def keyword_model_factory(catalog: DataFrame, template: str = DEFAULT_TEMPLATE) -> Callable[[], Callable[[str], str]]:
    """A factory of the offline keyword model for :func:`score_reviews`."""
    from plaudit.operators.keywords import KeywordScoringModel

    aliases = catalog_aliases(catalog)
    return lambda: KeywordScoringModel(aliases, template)


def _catalog_code_literal(catalog: DataFrame) -> Column | None:
    """The catalog's codes as an inline array, or None when there are too many."""
    codes = [
        r["product_code"]
        for r in catalog.select("product_code").where(F.col("product_code").isNotNull()).distinct()
        .limit(MAX_INLINE_CODES + 1)
        .collect()
    ]
    if len(codes) > MAX_INLINE_CODES:
        return None
    return F.array(*[F.lit(c) for c in sorted(codes)]) if codes else F.array().cast("array<string>")


def parse_answers(answers: DataFrame, catalog: DataFrame, keep: Sequence[str] = (), persisted: bool = False) -> DataFrame:
    """Answer-level parse: each answer with its item array and whether it is usable.

    ``keep`` names further columns of ``answers`` to return. A caller that persists the
    result says so: a large file may hold all its answers in one row group, which would
    leave their parsed items, many times as large, in one partition.

    Usable means the envelope is a JSON object whose ``content`` is a non-empty
    array whose first element's ``text`` is a string holding a JSON array of
    objects with exactly ``id`` (integer), ``product`` (a catalog code) and
    ``sentimentScore`` (32-bit integer). One bad item spoils the whole answer.

    A catalog of bounded size is checked inline, with no shuffle; a larger one
    is joined to the items, and answers holding an unknown product are removed
    by key.
    """
    codes = _catalog_code_literal(catalog)
    env = J.parse(F.col("envelope"))
    staged = (answers.hint("rebalance") if persisted else spread(answers)).select(
        "answer_id",
        "window_start",
        "answered_at",
        *keep,
        env.alias("_env"),
    )
    env_c = F.col("_env")
    text = J.field(env_c, "$.content[0].text")
    items_v = J.parse(J.field_as(env_c, "$.content[0].text", "string"))
    envelope_ok = J.is_object(env_c) & J.is_array(J.field(env_c, "$.content")) & (J.type_of(text) == "STRING")
    staged = staged.select(
        "answer_id",
        "window_start",
        "answered_at",
        *keep,
        F.when(envelope_ok, items_v).alias("_items_v"),
    )
    items_c = F.col("_items_v")
    as_array = F.call_function("try_variant_get", items_c, F.lit("$"), F.lit("array<variant>"))
    staged = staged.select(
        "answer_id",
        "window_start",
        "answered_at",
        *keep,
        F.when(J.is_array(items_c), as_array).alias("_items"),
    )

    def item_ok(x: Column) -> Column:
        score = F.call_function("try_variant_get", x, F.lit("$.sentimentScore"), F.lit("bigint"))
        shape = (J.type_of(x) == ITEM_SHAPE) & score.between(J.INT32_MIN, J.INT32_MAX)
        if codes is None:
            return shape
        product = F.call_function("try_variant_get", x, F.lit("$.product"), F.lit("string"))
        return shape & F.array_contains(codes, product)

    usable = F.coalesce(F.col("_items").isNotNull() & F.forall("_items", item_ok), F.lit(False))
    checked = staged.select("answer_id", "window_start", "answered_at", *keep, "_items", usable.alias("usable"))
    if codes is None:
        checked = _drop_unknown_products(checked, catalog, keep)
    return checked.select(
        "answer_id",
        "window_start",
        "answered_at",
        *keep,
        "usable",
        F.when(F.col("usable"), F.col("_items")).alias("items"),
    )


def _drop_unknown_products(checked: DataFrame, catalog: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Mark answers unusable when an item names a product outside a large catalog."""
    products = checked.select(
        "answer_id", F.explode_outer(F.when(F.col("usable"), F.col("_items"))).alias("_item")
    ).where(F.col("_item").isNotNull()).select(
        "answer_id", J.field_as(F.col("_item"), "$.product", "string").alias("_product")
    )
    codes = catalog.select(F.col("product_code").alias("_product")).distinct()
    bad = products.join(codes, "_product", "left_anti").select("answer_id").distinct().withColumn("_bad", F.lit(True))
    return checked.join(bad, "answer_id", "left").select(
        "answer_id", "window_start", "answered_at", *keep, "_items",
        (F.col("usable") & F.col("_bad").isNull()).alias("usable"),
    )


def explode_items(parsed_answers: DataFrame) -> DataFrame:
    """One row per item of a usable answer (the parse_responses rows).

    ``items`` is null for an unusable answer. The outer explode plus a filter on
    the generated position keeps every filter above the generator: a filter on
    the parsed columns (or the one Spark infers for a plain explode) would be
    pushed into the scan and repeat the JSON parsing there.
    """
    exploded = parsed_answers.select(
        "answer_id", "window_start", "answered_at", F.posexplode_outer("items").alias("item_pos", "_item")
    ).where(F.col("item_pos").isNotNull())
    item = F.col("_item")
    return exploded.select(
        "answer_id",
        "window_start",
        "answered_at",
        F.col("item_pos").cast("int").alias("item_pos"),
        J.field_as(item, "$.id", "bigint").alias("id"),
        J.field_as(item, "$.product", "string").alias("product"),
        J.field_as(item, "$.sentimentScore", "int").alias("sentiment_score"),
    )


def parse_responses(answers: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per scored item of every usable answer, with its 0-based position."""
    return explode_items(parse_answers(answers, catalog))


def first_messages(
    decoded: DataFrame,
    scoring: ScoringSettings = ScoringSettings(),
    weights: WeightSettings = WeightSettings(),
    with_body: bool = True,
) -> DataFrame:
    """Per window and id, the earliest decoded message in arrival order, with its weight."""
    order = F.struct("msg_time", "msg_partition", "msg_offset")
    payload = F.struct(
        *([F.col("body")] if with_body else []),
        F.col("timestamp"),
        weight_cents(F.col("verified_purchase"), F.col("reviewer_reputation"), weights).alias("weight_cents"),
        F.col("product").alias("declared_product"),
        F.col("sentiment").alias("declared_sentiment"),
        F.col("reviewer_reputation"),
        F.col("msg_time"),
    )
    return (
        decoded.withColumn("window_start", window_start_of(F.col("msg_time"), scoring.window_seconds))
        .groupBy("window_start", "id")
        .agg(F.min_by(payload, order).alias("_first"))
    )


def join_originals(
    items: DataFrame,
    decoded: DataFrame,
    scoring: ScoringSettings = ScoringSettings(),
    weights: WeightSettings = WeightSettings(),
    with_body: bool = True,
) -> DataFrame:
    """Each parsed item joined to the first review of its own window with the same id.

    Unmatched items keep null body and time and weight 1.0. Extra columns
    (``weight_cents``, declared product and sentiment, reputation) serve later jobs.
    Jobs that show no text leave the bodies out of the shuffle and the output.
    """
    firsts = first_messages(decoded, scoring, weights, with_body)
    joined = items.join(firsts, ["window_start", "id"], "left")
    first = F.col("_first")
    matched = first.isNotNull()
    cents = F.when(matched, first["weight_cents"]).otherwise(F.lit(100)).cast("long")
    return joined.select(
        "answer_id",
        "window_start",
        "answered_at",
        "item_pos",
        "id",
        "product",
        "sentiment_score",
        matched.alias("matched"),
        *([first["body"].alias("body")] if with_body else []),
        first["timestamp"].alias("timestamp"),
        (cents.cast("double") / 100.0).alias("weight"),
        cents.alias("weight_cents"),
        first["declared_product"].alias("declared_product"),
        first["declared_sentiment"].alias("declared_sentiment"),
        first["reviewer_reputation"].alias("reviewer_reputation"),
    )


def analysed_rows(joined: DataFrame) -> DataFrame:
    """Matched items: the analysed log with the extra columns later jobs use."""
    return joined.where("matched").drop("matched")


def analysed_review_log(joined: DataFrame) -> DataFrame:
    """The analysed log in its stored shape."""
    return analysed_rows(joined).select(*ANALYSED_COLUMNS)


def scoring_rejects(parsed_answers: DataFrame, joined: DataFrame) -> DataFrame:
    """Unusable answers (``kind = 'answer'``) and unmatched items (``kind = 'item'``)."""
    # One generated row per failed answer; generating instead of filtering keeps
    # the JSON parsing from being pushed below the parse into the scan.
    failed = ~F.col("usable") | (F.size("items") == 0)
    bad_answers = parsed_answers.select(
        "answer_id",
        "window_start",
        F.explode_outer(F.when(failed, F.array(F.lit("answer")))).alias("kind"),
    ).where(F.col("kind").isNotNull()).select(
        "answer_id",
        "window_start",
        "kind",
        F.lit(None).cast("int").alias("item_pos"),
        F.lit(None).cast("long").alias("id"),
    )
    bad_items = joined.where(~F.col("matched")).select(
        "answer_id", "window_start", F.lit("item").alias("kind"), "item_pos", "id"
    )
    return bad_answers.unionByName(bad_items)


def scoring_loss_audit(
    decoded: DataFrame,
    parsed_answers: DataFrame,
    joined: DataFrame,
    scoring: ScoringSettings = ScoringSettings(),
) -> DataFrame:
    """Per window: ids sent, answers, failed answers, ids scored or omitted, invented
    and repeated items. All metrics are stacked and summed in one aggregation."""
    metrics = [
        "sent_ids",
        "answers",
        "failed_answers",
        "scored_ids",
        "invented_items",
        "repeated_items",
    ]

    def stacked(df: DataFrame, **values: Column) -> DataFrame:
        cols = [F.col("window_start")]
        for m in metrics:
            cols.append(values.get(m, F.lit(0)).cast("long").alias(m))
        return df.select(*cols)

    sent = (
        decoded.select(window_start_of(F.col("msg_time"), scoring.window_seconds).alias("window_start"), "id")
        .distinct()
    )
    scored = joined.where("matched").select("window_start", "id").distinct()
    answer_rows = parsed_answers.select(
        "window_start", (~F.col("usable") | (F.size("items") == 0)).alias("_failed")
    )
    item_counts = joined.groupBy("window_start", "answer_id", "id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.when(~F.col("matched"), 1).otherwise(0)).alias("_unmatched")
    )
    parts = [
        stacked(sent, sent_ids=F.lit(1)),
        stacked(scored, scored_ids=F.lit(1)),
        stacked(answer_rows, answers=F.lit(1), failed_answers=F.col("_failed").cast("int")),
        stacked(item_counts, invented_items=F.col("_unmatched"), repeated_items=F.col("_n") - 1),
    ]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    totals = union.groupBy("window_start").agg(*[F.sum(m).cast("long").alias(m) for m in metrics])
    return totals.select(
        "window_start",
        "sent_ids",
        "answers",
        "failed_answers",
        "scored_ids",
        (F.col("sent_ids") - F.col("scored_ids")).alias("omitted_ids"),
        "invented_items",
        "repeated_items",
    )


def keyword_stand_in_scoring(decoded: DataFrame, catalog: DataFrame) -> DataFrame:
    """Score decoded reviews with the keyword stand-in (product and score per message)."""
    return decoded.select(
        "msg_partition",
        "msg_offset",
        "id",
        product_expr(F.col("body"), catalog).alias("product"),
        score_expr(F.col("body")).alias("sentiment_score"),
    )
