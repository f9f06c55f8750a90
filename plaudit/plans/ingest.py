"""Jobs over the review topic and the stored reviews table.

Each function takes a Spark session and a tables folder (see
:mod:`plaudit.plans.inputs`) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.functions import utc_day, weight, weight_cents
from plaudit.operators import reports, scoring
from plaudit.plans import inputs
from plaudit.session import fresh_folder, written
from plaudit.sources import stores, topic


def decode_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed reviews of every message that decodes strictly."""
    return inputs.decoded(spark, tables_dir)


def reject_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every message that does not decode, with its raw value and a reason, to a
    rejects table and read it back."""
    return written(topic.rejects_only(inputs.classified(spark, tables_dir)), "rejects")


def review_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The credibility weight of every decoded message."""
    decoded = inputs.decoded_fields(spark, tables_dir, "id", "verified_purchase", "reviewer_reputation")
    return decoded.select(
        "msg_partition", "msg_offset", "id", weight(F.col("verified_purchase"), F.col("reviewer_reputation")).alias("weight")
    )


def keyword_stand_in_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product and score of every decoded message by the offline keyword model."""
    return scoring.keyword_stand_in_scoring(inputs.decoded(spark, tables_dir), inputs.catalog(spark, tables_dir))


def encode_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the stored reviews as unkeyed JSON messages to a topic export, and read
    them back with the ids they hold."""
    path = f"{fresh_folder(spark, 'published')}/messages"
    topic.export_reviews(topic.encode_reviews(inputs.read(spark, tables_dir, "review_store")), path)
    return spark.read.text(path).select(F.get_json_object("value", "$.id").cast("long").alias("id"), "value")


def merged_reviews(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The stored reviews after merging the month's decoded messages (computed, not
    written), all columns or ``id`` and the named ones. The merge keeps the last message
    per id, so copies need no collapsing."""
    decoded = inputs.decoded(spark, tables_dir, collapse_copies=False)
    return stores.upsert_reviews(inputs.read(spark, tables_dir, "review_store"), decoded, ["id", *columns] if columns else None)


def upsert_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the decoded messages into a stored reviews table seeded from the review
    store, through the idempotent batch sink, and read the table back."""
    tables = stores.StoredTables(spark, fresh_folder(spark, "stored"))
    tables.init("reviews", seed=inputs.read(spark, tables_dir, "review_store"))
    changes = inputs.decoded(spark, tables_dir, collapse_copies=False).select(*stores.REVIEW_CHANGE_COLUMNS)
    tables.write_batch("reviews", changes, 0)
    return tables.read("reviews")


def read_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored reviews table, rows unchanged."""
    return stores.read_table(spark, inputs.table_path(tables_dir, "review_store"))


def init_tables(spark: SparkSession, tables_dir: str, reset: bool = False) -> DataFrame:
    """Create the four stored tables if missing and empty them only on ``reset``.

    Starts from reviews holding the review store and alerts holding the alert
    store; returns each table's row count afterwards.
    """
    tables = stores.StoredTables(spark, fresh_folder(spark, "stored"))
    tables.init("reviews", seed=inputs.read(spark, tables_dir, "review_store"))
    tables.init("product_alerts", seed=inputs.read(spark, tables_dir, "alert_store"))
    for name in stores.STORED_TABLES:
        tables.init(name, reset=reset)
    counts = [
        tables.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in stores.STORED_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def total_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.total_reviews(merged_reviews(spark, tables_dir, "product"))


def sentiment_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sentiment_ratio(merged_reviews(spark, tables_dir, "sentiment"))


def sentiment_breakdown(spark: SparkSession, tables_dir: str, products=None) -> DataFrame:
    return reports.sentiment_breakdown(merged_reviews(spark, tables_dir, "product", "sentiment"), products)


def product_weight_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per declared product of the stored reviews: verified share, mean reputation and weight."""
    reviews = merged_reviews(spark, tables_dir, "product", "reviewer_reputation", "verified_purchase")
    n = F.count(F.lit(1))
    return reviews.groupBy("product").agg(
        n.alias("reviews"),
        (F.sum(F.col("verified_purchase").cast("long")).cast("double") / n).alias("verified_share"),
        (F.sum(F.col("reviewer_reputation").cast("long")).cast("double") / n).alias("average_reputation"),
        (
            F.sum(weight_cents(F.col("verified_purchase"), F.col("reviewer_reputation"))).cast("double")
            / (n * 100).cast("double")
        ).alias("average_weight"),
    )


def duplicate_review_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review ids delivered more than once, separating exact re-sends from edits."""
    decoded = inputs.decoded(spark, tables_dir)
    version = F.struct("product", "sentiment", "body", "reviewer_reputation", "verified_purchase", "timestamp")
    per_id = decoded.groupBy("id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct(version).alias("versions"),
        F.min("msg_time").alias("first_arrival"),
        F.max("msg_time").alias("last_arrival"),
    )
    return per_id.where(F.col("deliveries") >= 2).select(
        "id", "deliveries", "versions", "first_arrival", "last_arrival", (F.col("versions") > 1).alias("edited")
    )


def arrival_lag_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per declared product: message count, exact share later than a minute, and
    approximate median and tail lags (mergeable sketches, no sort of all lags)."""
    decoded = inputs.decoded_fields(spark, tables_dir, "product", "msg_time", "timestamp")
    lag = F.unix_millis("msg_time") - F.unix_millis("timestamp")
    lagged = decoded.select("product", lag.alias("lag"))
    n = F.count(F.lit(1))
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    return lagged.groupBy("product").agg(
        n.alias("messages"),
        (F.sum(F.when(F.col("lag") > 60_000, 1).otherwise(0)).cast("double") / n).alias("late_share"),
        q.alias("_q"),
    ).select(
        "product",
        "messages",
        "late_share",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p95"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def approx_distinct_reviews(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """Per declared product and arrival day: exact messages and estimated distinct ids.

    A mergeable HLL sketch (partial sketches per task, merged after the shuffle);
    small groups stay in the sketch's exact list mode, large ones have about
    ``1.04 / sqrt(2 ** lg_k)`` relative error (0.8 % at the default).
    """
    decoded = inputs.decoded_fields(spark, tables_dir, "product", "msg_time", "id")
    per_day = decoded.groupBy("product", utc_day(F.col("msg_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_k)).alias("_est"),
    )
    return per_day.select("product", "day", "messages", F.least("_est", "messages").alias("distinct_ids"))


# Reference SQL (DuckDB) for decoding: one row per message that is a JSON object
# with only known keys, each once, integer id and timestamp, a catalog product,
# an exact sentiment and a string body.
DECODED_REVIEWS_SQL = r"""
WITH msgs AS (
  SELECT msg_partition, msg_offset, any_value(msg_time) AS msg_time, any_value(msg_value) AS msg_value
  FROM review_messages GROUP BY msg_partition, msg_offset),
parsed AS (
  SELECT *, CASE WHEN json_valid(msg_value) THEN CAST(msg_value AS JSON) END AS j FROM msgs),
typed AS (
  SELECT *, json_type(j) AS jt, json_keys(j) AS ks,
    json_type(j, '$.id') AS id_t, json_type(j, '$.timestamp') AS ts_t,
    json_type(j, '$.product') AS pr_t, json_type(j, '$.sentiment') AS se_t,
    json_type(j, '$.body') AS bo_t, json_type(j, '$.reviewerReputation') AS re_t,
    json_type(j, '$.verifiedPurchase') AS ve_t,
    TRY_CAST(json_extract(j, '$.id') AS BIGINT) AS id_v,
    TRY_CAST(json_extract(j, '$.timestamp') AS BIGINT) AS ts_v,
    TRY_CAST(json_extract(j, '$.reviewerReputation') AS INTEGER) AS re_v
  FROM parsed),
checked AS (
  SELECT *,
    jt = 'OBJECT'
    AND len(ks) = len(list_distinct(ks))
    AND len(list_filter(ks, lambda k: k NOT IN ('id', 'product', 'sentiment', 'body',
                                           'reviewerReputation', 'verifiedPurchase', 'timestamp'))) = 0
    AND id_t IN ('BIGINT', 'UBIGINT') AND id_v IS NOT NULL
    AND ts_t IN ('BIGINT', 'UBIGINT') AND ts_v IS NOT NULL
    AND pr_t = 'VARCHAR'
    AND json_extract_string(j, '$.product') IN (SELECT product_code FROM product_catalog)
    AND se_t = 'VARCHAR'
    AND json_extract_string(j, '$.sentiment') IN ('POSITIVE', 'NEUTRAL', 'NEGATIVE')
    AND bo_t = 'VARCHAR'
    AND (re_t IS NULL OR re_t = 'NULL' OR (re_t IN ('BIGINT', 'UBIGINT') AND re_v IS NOT NULL))
    AND (ve_t IS NULL OR ve_t IN ('NULL', 'BOOLEAN')) AS ok
  FROM typed)
SELECT msg_partition, msg_offset, msg_time,
       id_v AS id,
       json_extract_string(j, '$.product') AS product,
       json_extract_string(j, '$.sentiment') AS sentiment,
       json_extract_string(j, '$.body') AS body,
       COALESCE(re_v, 0) AS reviewer_reputation,
       COALESCE(TRY_CAST(json_extract(j, '$.verifiedPurchase') AS BOOLEAN), false) AS verified_purchase,
       epoch_ms(ts_v) AS timestamp
FROM checked WHERE ok
"""

# Reference SQL (DuckDB): messages that do not decode (reason wording aside).
REJECTED_MESSAGES_SQL = f"""
WITH decoded AS ({DECODED_REVIEWS_SQL}),
msgs AS (
  SELECT msg_partition, msg_offset, any_value(msg_time) AS msg_time, any_value(msg_value) AS msg_value
  FROM review_messages GROUP BY msg_partition, msg_offset)
SELECT m.msg_partition, m.msg_offset, m.msg_time, m.msg_value
FROM msgs m ANTI JOIN decoded d USING (msg_partition, msg_offset)
"""

# Reference SQL (DuckDB): the stored reviews after merging decoded messages.
STORED_REVIEWS_SQL = f"""
WITH decoded AS ({DECODED_REVIEWS_SQL}),
latest AS (
  SELECT * FROM decoded
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1)
SELECT id, product, sentiment, body, reviewer_reputation, verified_purchase, timestamp FROM latest
UNION ALL
SELECT s.id, s.product, s.sentiment, s.body, s.reviewer_reputation, s.verified_purchase, s.timestamp
FROM review_store s ANTI JOIN latest l USING (id)
"""

# Reference SQL (DuckDB): number of stored reviews.
STORED_REVIEW_COUNT_SQL = f"SELECT count(*) AS review_count FROM ({STORED_REVIEWS_SQL})"

# Reference SQL (DuckDB): declared sentiment counts of the stored reviews.
SENTIMENT_COUNTS_SQL = f"""
SELECT sum(CASE WHEN sentiment = 'POSITIVE' THEN 1 ELSE 0 END) AS positive,
       sum(CASE WHEN sentiment = 'NEUTRAL' THEN 1 ELSE 0 END) AS neutral,
       sum(CASE WHEN sentiment = 'NEGATIVE' THEN 1 ELSE 0 END) AS negative
FROM ({STORED_REVIEWS_SQL})
"""

# Reference SQL (DuckDB): declared sentiment counts per declared product.
SENTIMENT_BY_PRODUCT_SQL = f"""
SELECT product,
       sum(CASE WHEN sentiment = 'POSITIVE' THEN 1 ELSE 0 END) AS positive,
       sum(CASE WHEN sentiment = 'NEUTRAL' THEN 1 ELSE 0 END) AS neutral,
       sum(CASE WHEN sentiment = 'NEGATIVE' THEN 1 ELSE 0 END) AS negative
FROM ({STORED_REVIEWS_SQL}) GROUP BY product
"""

# Reference SQL (DuckDB): the credibility weight of every decoded message.
MESSAGE_WEIGHTS_SQL = f"""
SELECT msg_partition, msg_offset, id,
       CAST(floor((CASE WHEN verified_purchase THEN 1.5 ELSE 0.5 END)
                  * (1 + 0.1 * CAST(reviewer_reputation AS DECIMAL(18, 0))) * 100 + 0.5) AS DOUBLE) / 100 AS weight
FROM ({DECODED_REVIEWS_SQL})
"""

# Reference SQL (DuckDB): per declared product of the stored reviews, verified
# share, mean reputation and mean credibility weight.
WEIGHT_PROFILE_SQL = f"""
SELECT product, count(*) AS reviews,
       avg(CASE WHEN verified_purchase THEN 1.0 ELSE 0.0 END) AS verified_share,
       avg(reviewer_reputation) AS average_reputation,
       avg(floor((CASE WHEN verified_purchase THEN 1.5 ELSE 0.5 END)
                 * (1 + 0.1 * CAST(reviewer_reputation AS DECIMAL(18, 0))) * 100 + 0.5) / 100) AS average_weight
FROM ({STORED_REVIEWS_SQL}) GROUP BY product
"""

# Reference SQL (DuckDB): review ids delivered more than once.
DUPLICATE_DELIVERIES_SQL = f"""
SELECT id, count(*) AS deliveries,
       count(DISTINCT (product, sentiment, body, reviewer_reputation, verified_purchase, timestamp)) AS versions,
       min(msg_time) AS first_arrival, max(msg_time) AS last_arrival,
       count(DISTINCT (product, sentiment, body, reviewer_reputation, verified_purchase, timestamp)) > 1 AS edited
FROM ({DECODED_REVIEWS_SQL}) GROUP BY id HAVING count(*) >= 2
"""
