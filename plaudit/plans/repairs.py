"""Jobs that mend what was lost on the way: messages that did not decode, and reviews without a score."""

from __future__ import annotations

import json
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.functions import weight
from plaudit.operators import mentions, scoring
from plaudit.plans import inputs
from plaudit.session import fresh_folder, prepare
from plaudit.settings import MESSAGE_KEYS, SENTIMENTS, ScoringSettings
from plaudit.sources import stores, topic


def product_alias_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product and catalog alias, how many messages name the product so."""
    prepare(spark)
    return mentions.product_alias_mentions(inputs.decoded_fields(spark, tables_dir, "product", "body"), inputs.catalog(spark, tables_dir))


def _plain(text: str) -> str:
    """``text`` without outer white space, with a to z as capitals; other letters stay."""
    return "".join(c.upper() if c.isascii() else c for c in text.strip(" \t\r\n"))


def known_fields(value: str | None) -> tuple[str | None, str | None]:
    """A message's JSON fields that a review has, its sentiment mended, and its product apart.

    The fields are returned as the end of an object, to follow a product: ``,"id":1}``. Both
    are null unless the message is an object with one product, a string.
    """

    def refuse(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    try:
        pairs = json.loads(value or "", object_pairs_hook=lambda p: ("object", p), parse_constant=refuse)
    except (ValueError, RecursionError):
        return None, None
    if not isinstance(pairs, tuple):
        return None, None
    fields = [(k, v) for k, v in pairs[1] if k in MESSAGE_KEYS]
    products = [v for k, v in fields if k == "product"]
    # An object as a value stays what it is: no field of a review may be one.
    if len(products) != 1 or not isinstance(products[0], str) or any(isinstance(v, tuple) for _, v in fields):
        return None, None
    rest = []
    for k, v in fields:
        if k == "sentiment" and isinstance(v, str) and v not in SENTIMENTS:
            v = next((s for s in SENTIMENTS if s == _plain(v)), v)
        if k != "product":
            rest.append(f",{json.dumps(k)}:{json.dumps(v)}")
    return "".join(rest) + "}", products[0]


def repair_messages(rejects: DataFrame, catalog: DataFrame) -> DataFrame:
    """The quarantined messages that decode once unknown keys are dropped and the product's and
    sentiment's letter case and outer white space are mended, in the shape of decoded reviews."""

    @F.pandas_udf("rest string, product string")
    def fields(values: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([known_fields(v) for v in values], columns=["rest", "product"])

    def plain(text):
        return F.translate(F.regexp_replace(text, r"^[ \t\r\n]+|[ \t\r\n]+$", ""), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")

    codes = catalog.select("product_code").where("product_code is not null").distinct()
    mended = codes.groupBy(plain(F.col("product_code")).alias("_plain")).agg(F.min("product_code").alias("_only"), F.count("*").alias("_n")).where("_n = 1")
    parts = rejects.select("msg_partition", "msg_offset", "msg_time", fields("msg_value").alias("_f")).select("*", "_f.*").where("rest is not null")
    parts = parts.join(codes.select(F.col("product_code").alias("_exact")), F.col("product") == F.col("_exact"), "left")
    parts = parts.withColumn("_plain", plain(F.col("product"))).join(mended, "_plain", "left")
    product = F.to_json(F.struct(F.coalesce("_exact", "_only", "product").alias("product")))
    value = F.concat(F.substring(product, F.lit(1), F.char_length(product) - 1), F.col("rest"))
    return topic.decode_reviews(parts.select("msg_offset", "msg_partition", "msg_time", value.alias("msg_value")), catalog)


def reject_repair_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Repair quarantined messages whose meaning is clear and merge them into the stored reviews.

    Each takes its own place in arrival order, so it never replaces a later version of its
    review. Returns what became of every quarantined message; those not repaired stay in the
    quarantine table. Run again with the same ``root``, it changes nothing.
    """
    prepare(spark)
    tables = stores.StoredTables(spark, root or fresh_folder(spark, "repair"))
    tables.init("reviews", seed=inputs.read(spark, tables_dir, "review_store"))
    classified = inputs.classified(spark, tables_dir)
    tables.write_batch("reviews", topic.decoded_only(classified).select(*stores.REVIEW_CHANGE_COLUMNS), 0)
    tables.write_once(topic.rejects_only(classified), f"{tables.root}/rejects")
    rejects = spark.read.parquet(f"{tables.root}/rejects")
    tables.write_batch("reviews", repair_messages(rejects, inputs.catalog(spark, tables_dir)).select(*stores.REVIEW_CHANGE_COLUMNS), 1)

    key = ["msg_partition", "msg_offset"]
    changes = tables.log("reviews", stores.change_schema(stores.REVIEWS_SCHEMA, ["msg_time", *key]))
    repaired = changes.where("batch_id = 1").select(*key, "msg_time", "id", "product", "sentiment")
    last = changes.join(repaired.select("id").distinct(), "id", "left_semi").groupBy("id").agg(F.max(F.struct("msg_time", *key)).alias("last"))
    found = repaired.join(last, "id").withColumn("outcome", F.when(F.struct("msg_time", *key) == F.col("last"), "stored").otherwise("superseded"))
    outcomes = rejects.select(*key).join(found, key, "left").select(*key, F.coalesce("outcome", F.lit("rejected")).alias("outcome"), "id", "product", "sentiment")
    tables.write_once(rejects.join(found, key, "left_anti"), f"{tables.root}/quarantine")
    return outcomes


def backfill_analysis(
    tables: stores.StoredTables,
    catalog: DataFrame,
    make_model: Callable[[], Callable[[str], str]],
    template: str = scoring.DEFAULT_TEMPLATE,
    settings: ScoringSettings = ScoringSettings(),
) -> None:
    """Score the stored reviews that have no analysis, or one of another text, and merge the answers.

    A run first stores which reviews it sends and then the answers, so a run that fails is
    taken up by the next one, and a review that the model gave no product is not sent again
    until its text changes.
    """
    spark = tables.spark
    runs = f"{tables.root}/backfill"
    last = tables.last_batch("backfill/sent")
    run = int(last.rpartition("=")[2]) if last else 0
    # Runs count down from -1 in the table's log, apart from the batches of streams.
    if last and tables.path_exists(f"{tables.folder('review_analysis')}/log/batch_id={-1 - run}"):
        run += 1
    sent = f"{runs}/sent/batch_id={run}"
    if not tables.path_exists(sent):
        known = tables.read("review_analysis").select("id", F.col("body").alias("_known"))
        due = tables.read("reviews").join(known, "id", "left").where("_known is null or _known != body").drop("_known")
        if last:
            before = spark.read.parquet(f"{runs}/sent").select("id", "text_sha").distinct()
            due = due.withColumn("text_sha", F.sha2("body", 256)).join(before, ["id", "text_sha"], "left_anti")
        place = F.monotonically_increasing_id()
        tables.write_once(due.withColumn("text_sha", F.sha2("body", 256)).withColumn("place", place), sent)
    due = spark.read.parquet(sent)
    size = settings.max_rows_per_request
    # Places count up within a partition, whose number is in the upper bits.
    request = F.shiftright("place", 33) * F.lit(1 << 33) + F.floor(F.col("place").bitwiseAND((1 << 33) - 1) / size)
    chunks = due.groupBy(request.alias("request")).agg(F.sort_array(F.collect_list(F.struct("place", "id", "body"))).alias("reviews"))
    payload = F.to_json(F.transform("reviews", lambda r: F.struct(r["id"].alias("id"), r["body"].alias("body"))))
    now = F.current_timestamp()
    requests = chunks.select(now.alias("window_start"), F.lit(0).alias("request_pos"), F.size("reviews").alias("reviews_sent"), scoring.fill_template(template, payload).alias("prompt"))
    answers = scoring.score_reviews(requests, make_model).withColumn("answer_id", F.monotonically_increasing_id())
    tables.write_once(answers, f"{runs}/answers/batch_id={run}")
    items = scoring.parse_responses(spark.read.parquet(f"{runs}/answers/batch_id={run}"), catalog)
    scored = items.join(due.drop("product"), "id").withColumn("weight", weight(F.col("verified_purchase"), F.col("reviewer_reputation")))
    tables.write_batch("review_analysis", scored.select(*stores.ANALYSIS_CHANGE_COLUMNS), -1 - run)


def analysis_backfill_job(
    spark: SparkSession, tables_dir: str, make_model: Callable[[], Callable[[str], str]] | None = None, root: str | None = None
) -> DataFrame:
    """Score every stored review whose analysis is missing or outdated; returns the stored analysis afterwards.

    By default the offline keyword model answers.
    """
    prepare(spark)
    tables = stores.StoredTables(spark, root or fresh_folder(spark, "backfill"))
    catalog = inputs.catalog(spark, tables_dir)
    tables.init("reviews", seed=inputs.read(spark, tables_dir, "review_store"))
    tables.write_batch("reviews", inputs.decoded(spark, tables_dir, collapse_copies=False).select(*stores.REVIEW_CHANGE_COLUMNS), 0)
    tables.init("review_analysis")
    tables.write_batch("review_analysis", inputs.analysed(spark, tables_dir).select(*stores.ANALYSIS_CHANGE_COLUMNS), 0)
    backfill_analysis(tables, catalog, make_model or scoring.keyword_model_factory(catalog))
    return tables.read("review_analysis")
