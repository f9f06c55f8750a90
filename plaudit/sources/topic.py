"""The review topic: raw messages, strict decoding, rejects and encoding.

A message is one ``(msg_partition, msg_offset)``; an export may repeat a message
as identical rows, which are collapsed here. Decoding follows the wire format of a
review exactly: a JSON object with only the known camelCase keys, each once,
integer ``id`` and ``timestamp``, a catalog product code, an exact sentiment and a
string body. A missing or null reputation means 0 and a missing or null
verified flag means false. Every message either decodes or is quarantined with
a reason; none is dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plaudit.functions import json_rules as J
from plaudit.session import bounded_broadcast, spread
from plaudit.settings import MESSAGE_KEYS, SENTIMENTS

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_time", T.TimestampType()),
        T.StructField("msg_value", T.StringType()),
    ]
)

REVIEW_COLUMNS = [
    "id",
    "product",
    "sentiment",
    "body",
    "reviewer_reputation",
    "verified_purchase",
    "timestamp",
]

DECODED_COLUMNS = ["msg_partition", "msg_offset", "msg_time", *REVIEW_COLUMNS]

REJECT_COLUMNS = ["msg_partition", "msg_offset", "msg_time", "msg_value", "reason"]

# Epoch milliseconds that still fit Spark's microsecond timestamps.
_MAX_EPOCH_MILLIS = 9_223_372_036_854_775


def read_messages(spark: SparkSession, path: str, collapse_copies: bool = True) -> DataFrame:
    """A batch read of an exported topic, one row per message.

    Repeated exports of a message are identical rows, so consumers that keep the
    first or last message of a key get the same answer with or without them;
    they pass ``collapse_copies=False`` and save a shuffle of the whole topic.
    """
    raw = spark.read.schema(MESSAGE_SCHEMA).parquet(path)
    return one_row_per_message(raw) if collapse_copies else spread(raw)


def one_row_per_message(raw: DataFrame) -> DataFrame:
    """Collapse repeated exports of one message (identical rows with one key).

    The rows are hash-partitioned by the message key first, so the whole
    deduplication runs after one shuffle on every core; copies are rare, so a
    partial aggregation before the shuffle would save next to nothing.
    """
    keys = ["msg_partition", "msg_offset"]
    return raw.repartition(*keys).dropDuplicates(keys)


def catalog_codes(catalog: DataFrame) -> DataFrame:
    """The catalog's product codes as a one-column frame, broadcast when small."""
    codes = catalog.select(F.col("product_code").alias("_code")).where(F.col("_code").isNotNull()).distinct()
    return bounded_broadcast(codes)


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    expr = F.lit(None).cast("string")
    for failed, reason in reversed(checks):
        expr = F.when(failed, F.lit(reason)).otherwise(expr)
    return expr


def classify_messages(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Decode every message; ``reason`` is null for a review and names the fault otherwise.

    Columns: the message columns, the decoded review columns (null for rejects)
    and ``reason``.
    """
    value = F.col("msg_value")
    parsed = messages.select(
        "msg_partition",
        "msg_offset",
        "msg_time",
        "msg_value",
        J.parse(value).alias("_v"),
        J.top_level_keys(value).alias("_keys"),
    )
    v = F.col("_v")
    keys = F.col("_keys")
    f_id, f_ts, f_product = J.field(v, "$.id"), J.field(v, "$.timestamp"), J.field(v, "$.product")
    f_sent, f_body = J.field(v, "$.sentiment"), J.field(v, "$.body")
    f_rep, f_ver = J.field(v, "$.reviewerReputation"), J.field(v, "$.verifiedPurchase")
    typed = parsed.select(
        "msg_partition",
        "msg_offset",
        "msg_time",
        "msg_value",
        "_v",
        "_keys",
        J.type_of(v).alias("_vt"),
        J.type_of(f_id).alias("_id_t"),
        J.type_of(f_ts).alias("_ts_t"),
        J.type_of(f_product).alias("_product_t"),
        J.type_of(f_sent).alias("_sent_t"),
        J.type_of(f_body).alias("_body_t"),
        J.type_of(f_rep).alias("_rep_t"),
        J.type_of(f_ver).alias("_ver_t"),
        J.field_as(v, "$.id", "bigint").alias("_id"),
        J.field_as(v, "$.timestamp", "bigint").alias("_ts"),
        J.field_as(v, "$.product", "string").alias("_product"),
        J.field_as(v, "$.sentiment", "string").alias("_sentiment"),
        J.field_as(v, "$.body", "string").alias("_body"),
        J.field_as(v, "$.reviewerReputation", "bigint").alias("_rep"),
        J.field_as(v, "$.verifiedPurchase", "boolean").alias("_ver"),
    )
    codes = catalog_codes(catalog)
    joined = typed.join(codes, F.col("_product") == F.col("_code"), "left")

    def absent(t: str) -> Column:
        return F.col(t).isNull() | (F.col(t) == "VOID")

    allowed = F.array(*[F.lit(k) for k in MESSAGE_KEYS])
    checks = [
        (value.isNull(), "null value"),
        (F.trim(value) == "", "empty value"),
        (
            v.isNull() & keys.isNotNull() & (F.size(keys) != F.size(F.array_distinct(keys))),
            "repeated key",
        ),
        (v.isNull(), "malformed json"),
        (~F.col("_vt").startswith("OBJECT<"), "not a json object"),
        (F.size(F.array_except(keys, allowed)) > 0, "unknown key"),
        (absent("_id_t"), "missing id"),
        (F.col("_id_t") != "BIGINT", "id not an integer"),
        (absent("_ts_t"), "missing timestamp"),
        (F.col("_ts_t") != "BIGINT", "timestamp not an integer"),
        (~F.col("_ts").between(-_MAX_EPOCH_MILLIS, _MAX_EPOCH_MILLIS), "timestamp out of range"),
        (absent("_product_t"), "missing product"),
        (F.col("_product_t") != "STRING", "product not a string"),
        (F.col("_code").isNull(), "unknown product"),
        (absent("_sent_t"), "missing sentiment"),
        (
            (F.col("_sent_t") != "STRING") | ~F.col("_sentiment").isin(*SENTIMENTS),
            "unknown sentiment",
        ),
        (absent("_body_t"), "missing body"),
        (F.col("_body_t") != "STRING", "body not a string"),
        (
            ~absent("_rep_t")
            & ((F.col("_rep_t") != "BIGINT") | ~F.col("_rep").between(J.INT32_MIN, J.INT32_MAX)),
            "reputation not a 32-bit integer",
        ),
        (~absent("_ver_t") & (F.col("_ver_t") != "BOOLEAN"), "verified flag not a boolean"),
    ]
    reason = _first_failure(checks)
    ok = reason.isNull()

    def when_ok(c: Column) -> Column:
        return F.when(ok, c)

    return joined.select(
        "msg_partition",
        "msg_offset",
        "msg_time",
        "msg_value",
        when_ok(F.col("_id")).alias("id"),
        when_ok(F.col("_product")).alias("product"),
        when_ok(F.col("_sentiment")).alias("sentiment"),
        when_ok(F.col("_body")).alias("body"),
        when_ok(F.coalesce(F.col("_rep").cast("int"), F.lit(0))).alias("reviewer_reputation"),
        when_ok(F.coalesce(F.col("_ver"), F.lit(False))).alias("verified_purchase"),
        when_ok(F.timestamp_millis(F.col("_ts"))).alias("timestamp"),
        reason.alias("reason"),
    )


def decoded_only(classified: DataFrame) -> DataFrame:
    """The decoded reviews of a classified frame."""
    return classified.where(F.col("reason").isNull()).select(*DECODED_COLUMNS)


def rejects_only(classified: DataFrame) -> DataFrame:
    """The quarantined messages of a classified frame, raw value kept."""
    return classified.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def decode_reviews(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """One typed review per message that decodes; see the module notes."""
    return decoded_only(classify_messages(messages, catalog))


def reject_quarantine(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per message that does not decode, with the raw value and a reason."""
    return rejects_only(classify_messages(messages, catalog))


def encode_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews as unkeyed topic messages: ``id`` and a camelCase JSON ``value``.

    The time is written as integer epoch milliseconds, so decoding a value gives
    the row back exactly.
    """
    payload = F.struct(
        F.col("id").alias("id"),
        F.col("product").alias("product"),
        F.col("sentiment").alias("sentiment"),
        F.col("body").alias("body"),
        F.col("reviewer_reputation").alias("reviewerReputation"),
        F.col("verified_purchase").alias("verifiedPurchase"),
        F.unix_millis(F.col("timestamp")).alias("timestamp"),
    )
    return reviews.select("id", F.to_json(payload, {"ignoreNullFields": "false"}).alias("value"))


def publish_reviews(encoded: DataFrame, servers: str, topic_name: str) -> None:
    """Publish encoded reviews to a Kafka topic as messages without a key (needs the
    Kafka connector on the classpath)."""
    (
        encoded.select(F.col("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic_name)
        .save()
    )


def export_reviews(encoded: DataFrame, path: str) -> None:
    """Write encoded reviews as an unkeyed topic export: one JSON message per line."""
    encoded.select("value").write.mode("errorifexists").text(path)
