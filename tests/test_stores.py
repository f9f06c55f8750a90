"""Stored tables: keyed merges, replay safety, reset, and alert summaries."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
import pytest
from plaudit.plans import detection, ingest
from plaudit.sources import stores

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def test_replayed_batch_changes_nothing(spark, sf001):
    tables = stores.StoredTables(spark, tempfile.mkdtemp(prefix="stores-"))
    tables.init("reviews", seed=spark.read.parquet(f"{sf001}/review_store.parquet"))
    changes = ingest.decode_reviews(spark, sf001).select(*stores.REVIEW_CHANGE_COLUMNS)
    tables.write_batch("reviews", changes, 0)
    once = tables.read("reviews").orderBy("id").collect()
    tables.write_batch("reviews", changes, 0)
    tables.write_batch("reviews", changes, 1)
    assert tables.read("reviews").orderBy("id").collect() == once
    assert len(once) == ingest.total_reviews(spark, sf001).first().review_count


def test_reset_starts_empty_without_deleting(spark, sf001):
    root = tempfile.mkdtemp(prefix="stores-")
    tables = stores.StoredTables(spark, root)
    tables.init("product_alerts", seed=spark.read.parquet(f"{sf001}/alert_store.parquet"))
    tables.init("product_alerts")
    assert tables.row_count("product_alerts") == 14
    tables.init("product_alerts", reset=True)
    assert tables.row_count("product_alerts") == 0
    assert sorted(os.listdir(f"{root}/product_alerts")) == ["gen=0", "gen=1"]


def test_init_tables_counts(spark, sf001):
    counts = {r.table_name: r.row_count for r in ingest.init_tables(spark, sf001).collect()}
    assert counts == {"reviews": 1500, "review_analysis": 0, "product_ranking": 0, "product_alerts": 14}
    counts = {r.table_name: r.row_count for r in ingest.init_tables(spark, sf001, reset=True).collect()}
    assert set(counts.values()) == {0}


def test_first_detected_is_kept(spark):
    schema = stores.ALERTS_SCHEMA
    store = spark.createDataFrame(
        [("A", 70.0, 50.0, 28.57, "MEDIUM", "old", T0, T0)], schema
    )
    alerts = spark.createDataFrame(
        [
            ("A", 1, 80.0, 40.0, 50.0, "CRITICAL", "s1", T0 + dt.timedelta(days=3)),
            ("B", 1, 60.0, 45.0, 25.0, "MEDIUM", "s2", T0 + dt.timedelta(days=1)),
            ("B", 2, 60.0, 30.0, 50.0, "CRITICAL", "s3", T0 + dt.timedelta(days=2)),
        ],
        "product string, alert_seq int, previous_average double, current_average double, drop_percentage double, "
        "severity string, summary string, alert_time timestamp",
    )
    got = {r.product: r for r in stores.upsert_alerts(store, alerts).collect()}
    assert got["A"].first_detected == T0 and got["A"].timestamp == T0 + dt.timedelta(days=3)
    assert got["A"].summary == "s1" and got["A"].severity == "CRITICAL"
    assert got["B"].first_detected == T0 + dt.timedelta(days=1) and got["B"].summary == "s3"


def test_stored_alerts_keep_untouched_products(spark, sf001):
    merged = {r.product for r in detection.upsert_alerts(spark, sf001).collect()}
    seeded = {r.product for r in spark.read.parquet(f"{sf001}/alert_store.parquet").collect()}
    alerted = {r.product for r in detection.detect_drops(spark, sf001).collect()}
    assert merged == seeded | alerted


@pytest.mark.parametrize("name", ["alert_log", "alert_before_after", "drop_ranking", "alert_annotations"])
def test_alert_reports_cover_stored_alerts(spark, sf001, name):
    n = detection.upsert_alerts(spark, sf001).count()
    assert getattr(detection, name)(spark, sf001).count() == n


def test_merge_statement_keeps_insert_only_columns():
    """Run in an in-process database, as the statement needs no server."""
    db = duckdb.connect()
    columns = ["product", "severity", "first_detected"]
    db.execute("CREATE TABLE alerts AS SELECT 'A' AS product, 'LOW' AS severity, 1 AS first_detected")
    db.execute("CREATE TABLE staged AS FROM (VALUES ('A', 'HIGH', 5), ('B', 'LOW', 6)) v(product, severity, first_detected)")
    db.execute(stores.merge_statement("alerts", "staged", columns, ["product"], ["first_detected"]))
    assert db.execute("FROM alerts ORDER BY product").fetchall() == [("A", "HIGH", 1), ("B", "LOW", 6)]
