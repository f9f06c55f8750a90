"""Loading the input tables of a folder and deriving the shared intermediate frames.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``:
``review_messages`` (the topic export), ``scoring_answers`` (recorded model
answers), ``product_catalog``, ``review_store`` and ``alert_store`` (stored
tables left by an earlier run).
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.operators import scoring
from plaudit.settings import ScoringSettings, WeightSettings
from plaudit.sources import topic

def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def messages(spark: SparkSession, tables_dir: str, collapse_copies: bool = True) -> DataFrame:
    """The topic export, one row per message (copies kept when not collapsed)."""
    return topic.read_messages(spark, table_path(tables_dir, "review_messages"), collapse_copies)


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "product_catalog")


def classified(spark: SparkSession, tables_dir: str, collapse_copies: bool = True) -> DataFrame:
    return topic.classify_messages(messages(spark, tables_dir, collapse_copies), catalog(spark, tables_dir))


def decoded(spark: SparkSession, tables_dir: str, collapse_copies: bool = True) -> DataFrame:
    """Decoded reviews, one per decodable message.

    ``collapse_copies=False`` keeps repeated exports, for consumers that only take
    the first or last message of a key."""
    return topic.decoded_only(classified(spark, tables_dir, collapse_copies))


def decoded_fields(spark: SparkSession, tables_dir: str, *fields: str) -> DataFrame:
    """Some fields of the decoded reviews, one row per message.

    Copies are removed after decoding, so only these fields are shuffled."""
    keys = ["msg_partition", "msg_offset"]
    return decoded(spark, tables_dir, collapse_copies=False).select(*keys, *fields).dropDuplicates(keys)


def answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "scoring_answers")


def parsed_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.parse_answers(answers(spark, tables_dir), catalog(spark, tables_dir))


def joined_items(
    spark: SparkSession,
    tables_dir: str,
    settings: ScoringSettings = ScoringSettings(),
    weights: WeightSettings = WeightSettings(),
    with_body: bool = True,
) -> DataFrame:
    """Every parsed item joined back to its window's first review with the same id."""
    items = scoring.explode_items(parsed_answers(spark, tables_dir))
    # The join keeps the first message of each (window, id); copies cannot change it.
    return scoring.join_originals(items, decoded(spark, tables_dir, collapse_copies=False), settings, weights, with_body)


def analysed(
    spark: SparkSession,
    tables_dir: str,
    settings: ScoringSettings = ScoringSettings(),
    weights: WeightSettings = WeightSettings(),
    with_body: bool = True,
) -> DataFrame:
    """The analysed log with the extra columns (weight in hundredths, declared fields)."""
    return scoring.analysed_rows(joined_items(spark, tables_dir, settings, weights, with_body))


def scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysed log without the review texts."""
    return analysed(spark, tables_dir, with_body=False)


def with_texts(spark: SparkSession, tables_dir: str, top: DataFrame, settings: ScoringSettings = ScoringSettings()) -> DataFrame:
    """The few rows of a top report over :func:`scores`, with the ``body`` that was scored.

    The rows are computed first. Their windows then tell the scan which part of the
    topic to read, so no other text is parsed or moved."""
    top = spark.createDataFrame(top.toArrow(), top.schema)
    length = settings.window_seconds * 1_000_000
    starts = [r[0] for r in top.select(F.unix_micros("window_start")).distinct().collect()]
    time = F.col("msg_time")
    ranges = [(time >= F.timestamp_micros(F.lit(s))) & (time < F.timestamp_micros(F.lit(s + length))) for s in starts]
    sent = messages(spark, tables_dir, collapse_copies=False).where(reduce(or_, ranges, F.lit(False)))
    reviews = topic.decode_reviews(sent, catalog(spark, tables_dir)).select(
        scoring.window_start_of(time, settings.window_seconds).alias("window_start"), "id", "body",
        F.struct("msg_time", "msg_partition", "msg_offset").alias("_order"),
    )
    keys = ["window_start", "id"]
    texts = reviews.join(F.broadcast(top.select(*keys)), keys, "left_semi").groupBy(*keys).agg(
        F.min_by("body", "_order").alias("body")
    )
    return top.join(texts, keys, "left")
