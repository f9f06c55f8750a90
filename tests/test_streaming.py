"""Streams equal their batch definitions for any micro-batch split and across restarts."""

from __future__ import annotations

import os
import shutil
import tempfile
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

import reference as R
from plaudit.plans import  scoring

FILES = 5


def _same(a, b):
    assert R.diff(R.spark_rows(a), R.spark_rows(b, a.columns), rel=1e-12) == []


def _scored(spark, folder, batch, answers, start=0):
    """Write made-up analysed rows of one product, an answer a second, as a batch of the log."""
    from pyspark.sql import functions as F

    rows = [(k, score) for k, score in enumerate(answers, start)]
    log = spark.createDataFrame(rows, "answer_id long, sentiment_score int").select(
        F.timestamp_seconds("answer_id").alias("window_start"), F.timestamp_seconds("answer_id").alias("answered_at"),
        "answer_id", F.lit(0).alias("item_pos"), F.col("answer_id").alias("id"), F.lit("P").alias("product"), "sentiment_score",
        F.lit("broke after a day").alias("body"), F.timestamp_seconds("answer_id").alias("timestamp"),
        F.lit(1.0).alias("weight"), F.lit(100).cast("long").alias("weight_cents"),
        F.lit("P").alias("declared_product"), F.lit("NEGATIVE").alias("declared_sentiment"),
    )
    log.coalesce(1).write.parquet(f"{folder}/batch_id={batch}")


def _tick(spark, folder, second):
    spark.sql(f"SELECT timestamp_seconds({second}) AS timestamp").coalesce(1).write.mode("append").parquet(folder)


def _alert_times(frame, column="timestamp"):
    return sorted(int(r[0]) for r in frame.selectExpr(f"unix_seconds({column})").collect())


#: 60 good reviews and 20 bad ones: an alert, then a cooldown that silence ends early with a second one.
COLLAPSE = [90] * 60 + [20] * 20


def test_persisted_answers_are_spread(spark, sf0001):
    """Answers that all lie in one of many partitions, as in a large file with one row group."""
    from plaudit.operators import scoring

    answers = spark.read.parquet(f"{sf0001}/scoring_answers.parquet").coalesce(1)
    empty = spark.createDataFrame([], answers.schema).repartition(20)
    catalog = spark.read.parquet(f"{sf0001}/product_catalog.parquet")
    parsed = scoring.parse_answers(answers.unionByName(empty), catalog, persisted=True).persist()
    sizes = [r["count"] for r in parsed.groupBy(F.spark_partition_id()).count().collect()]
    parsed.unpersist()
    assert sum(sizes) == answers.count() and max(sizes) < sum(sizes) / 4
