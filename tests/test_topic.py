"""Strict decoding of topic messages, rejects, and the encode/decode round trip."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from plaudit.plans import inputs
from plaudit.sources import topic

T = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

# Made-up messages for the test, each exercising one decoding rule.
GOOD = '{"id": 7, "product": "GTA_6", "sentiment": "POSITIVE", "body": "caf\\u00e9 \\ud83d\\ude00 ok", "reviewerReputation": 3, "verifiedPurchase": true, "timestamp": 1772409876706}'
CASES = [
    (GOOD, None),
    ('{"timestamp":1772409876706,"body":"b","sentiment":"NEUTRAL","product":"GTA_6","id":8}', None),
    ('{"id":9,"product":"GTA_6","sentiment":"NEGATIVE","body":"b","reviewerReputation":null,"verifiedPurchase":null,"timestamp":1}', None),
    (None, "null value"),
    ("   ", "empty value"),
    ("ping", "malformed json"),
    ('{"id":1,"product":"GTA_6"', "malformed json"),
    ("[1, 2]", "not a json object"),
    *((GOOD + rest, "malformed json") for rest in (" xyz", GOOD, "}", ",", "]", ' , "id": 1')),
    (GOOD + " \n", None),
    ('{"id":1,"id":2,"product":"GTA_6","sentiment":"POSITIVE","body":"b","timestamp":1}', "repeated key"),
    ('{"id":1,"product":"GTA_6","sentiment":"POSITIVE","body":"b","timestamp":1,"extra":0}', "unknown key"),
    ('{"id":1.0,"product":"GTA_6","sentiment":"POSITIVE","body":"b","timestamp":1}', "id not an integer"),
    ('{"id":"1","product":"GTA_6","sentiment":"POSITIVE","body":"b","timestamp":1}', "id not an integer"),
    ('{"product":"GTA_6","sentiment":"POSITIVE","body":"b","timestamp":1}', "missing id"),
    ('{"id":1,"product":"GTA_6","sentiment":"POSITIVE","body":"b","timestamp":1e3}', "timestamp not an integer"),
    ('{"id":1,"product":"gta_6","sentiment":"POSITIVE","body":"b","timestamp":1}', "unknown product"),
    ('{"id":1,"product":" GTA_6","sentiment":"POSITIVE","body":"b","timestamp":1}', "unknown product"),
    ('{"id":1,"product":"GTA_6","sentiment":"Positive","body":"b","timestamp":1}', "unknown sentiment"),
    ('{"id":1,"product":"GTA_6","sentiment":"POSITIVE","body":null,"timestamp":1}', "missing body"),
    ('{"id":1,"product":"GTA_6","sentiment":"POSITIVE","body":5,"timestamp":1}', "body not a string"),
    ('{"id":1,"product":"GTA_6","sentiment":"POSITIVE","body":"b","timestamp":1,"reviewerReputation":3000000000}',
     "reputation not a 32-bit integer"),
    ('{"id":1,"product":"GTA_6","sentiment":"POSITIVE","body":"b","timestamp":1,"verifiedPurchase":"yes"}',
     "verified flag not a boolean"),
    ('{"id":99999999999999999999,"product":"GTA_6","sentiment":"POSITIVE","body":"b","timestamp":1}',
     "id not an integer"),
]


def _messages(spark, values):
    rows = [(i, 0, T, v) for i, v in enumerate(values)] + [(0, 0, T, values[0])]  # plus one repeated export
    return spark.createDataFrame(rows, topic.MESSAGE_SCHEMA)


def test_each_rule(spark):
    catalog = spark.createDataFrame([("GTA_6", "Gta 6", ["gta"])], "product_code string, display_name string, aliases array<string>")
    raw = _messages(spark, [v for v, _ in CASES])
    classified = topic.classify_messages(topic.one_row_per_message(raw), catalog)
    got = {r.msg_offset: r.reason for r in classified.collect()}
    assert len(got) == len(CASES)
    for offset, (_, reason) in enumerate(CASES):
        assert got[offset] == reason, CASES[offset][0]
    first = classified.where("msg_offset = 0").first()
    assert first.body == "café 😀 ok" and first.reviewer_reputation == 3 and first.verified_purchase is True
    assert first.timestamp == dt.datetime(2026, 3, 2, 0, 4, 36, 706000)
    third = classified.where("msg_offset = 2").first()
    assert third.reviewer_reputation == 0 and third.verified_purchase is False


def test_every_message_decodes_or_is_rejected(spark, data_root):
    tables = f"{data_root}/odd"
    messages = inputs.messages(spark, tables).count()
    decoded = inputs.decoded(spark, tables).count()
    rejected = topic.rejects_only(inputs.classified(spark, tables)).count()
    assert decoded + rejected == messages
    assert rejected > 0


def test_encode_then_decode_gives_rows_back(spark, sf001):
    store = inputs.read(spark, sf001, "review_store")
    encoded = topic.encode_reviews(store)
    as_messages = encoded.select(
        F.col("id").alias("msg_offset"), F.lit(0).alias("msg_partition"), F.lit(T).alias("msg_time"),
        F.col("value").alias("msg_value"),
    )
    decoded = topic.decode_reviews(as_messages, inputs.catalog(spark, sf001)).select(*topic.REVIEW_COLUMNS)
    assert decoded.count() == store.count()
    assert decoded.exceptAll(store.select(*topic.REVIEW_COLUMNS)).count() == 0
    assert store.select(*topic.REVIEW_COLUMNS).exceptAll(decoded).count() == 0


def test_exported_messages_read_back(spark, sf001, tmp_path):
    store = inputs.read(spark, sf001, "review_store")
    path = str(tmp_path / "export")
    topic.export_reviews(topic.encode_reviews(store), path)
    lines = spark.read.text(path)
    assert lines.count() == store.count()
    assert lines.select(F.get_json_object("value", "$.id").cast("long").alias("id")).exceptAll(store.select("id")).count() == 0
