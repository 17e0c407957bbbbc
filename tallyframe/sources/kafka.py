"""Kafka transport for event-log lines and monitor reports.

Event-log lines are relayed, unchanged and keyless, to a topic
(``eventLogging``); the monitor can consume that topic instead of a folder
and publish each report line, keyless, to another topic (``results``).

These need Spark's Kafka connector on the classpath
(``spark-sql-kafka-0-10``). The projections to and from Kafka's row shape
are plain DataFrame code and work without it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

EVENT_TOPIC = "eventLogging"
RESULT_TOPIC = "results"


def message_values(messages: DataFrame) -> DataFrame:
    """``(value, partition, offset)`` from Kafka rows, the value decoded as UTF-8 text."""
    return messages.select(F.col("value").cast("string").alias("value"), "partition", "offset")


def keyless_messages(text: DataFrame, column: str = "value") -> DataFrame:
    """``(key, value)`` rows for the Kafka sink: a NULL key and the text as value."""
    return text.select(F.lit(None).cast("binary").alias("key"), F.col(column).cast("string").alias("value"))


def stream_kafka(
    spark: SparkSession, bootstrap_servers: str, topic: str = EVENT_TOPIC, starting_offsets: str = "earliest"
) -> DataFrame:
    """Stream of ``(value, partition, offset)`` for every message on ``topic``."""
    messages = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return message_values(messages)


def relay_to_kafka(
    lines: DataFrame, bootstrap_servers: str, checkpoint: str, topic: str = EVENT_TOPIC
) -> StreamingQuery:
    """Publish every line of a streaming ``(value)`` frame to ``topic``, keyless.

    The checkpoint makes a restart resume after the last committed batch; the
    Kafka sink is at-least-once, so a line may be repeated after a restart but
    never lost.
    """
    return (
        keyless_messages(lines)
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def report_to_kafka(report_lines: DataFrame, bootstrap_servers: str, topic: str = RESULT_TOPIC) -> None:
    """Publish report lines ``(batch_id, line, text)`` to ``topic`` in line order.

    The lines of one report are few; they are written by one task so that
    they keep their order within the topic's partition.
    """
    ordered = report_lines.orderBy("batch_id", "line").coalesce(1)
    (
        keyless_messages(ordered, "text")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
