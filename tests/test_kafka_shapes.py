"""Kafka projections on rows shaped like the connector's (no broker needed)."""

from __future__ import annotations

import datetime

from tallyframe.sources.kafka import keyless_messages, message_values

KAFKA_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, timestampType int")


def test_message_values_decode_utf8(spark):
    now = datetime.datetime(2026, 1, 1)
    rows = [(None, '{"Event":"é"}'.encode(), "eventLogging", 0, 5, now, 0)]
    got = message_values(spark.createDataFrame(rows, KAFKA_SCHEMA)).collect()
    assert [tuple(r) for r in got] == [('{"Event":"é"}', 0, 5)]


def test_keyless_messages(spark):
    lines = spark.createDataFrame([("a",), ("b",)], "value string")
    got = keyless_messages(lines).collect()
    assert [(r.key, r.value) for r in got] == [(None, "a"), (None, "b")]
    assert keyless_messages(lines).schema.simpleString() == "struct<key:binary,value:string>"
