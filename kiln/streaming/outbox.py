"""Publish unsent outbox rows as JSON event messages, then mark them sent.

Delivery is at least once: messages are written to the sink first and the
next outbox snapshot (with flags set) only afterwards, so a failure between
the two can resend, never lose. The published set is defined by the input
snapshot itself (flag exactly FALSE), so the next snapshot sets the flag on
exactly those rows without a join, and a rerun on it publishes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.functions.messages import encode_events
from kiln.sources import write_snapshot

MESSAGE_SCHEMA = "id BIGINT, user STRING, event STRING, timestamp DOUBLE"


def unsent(outbox: DataFrame, flag: str = "sent_to_kafka") -> DataFrame:
    """Rows whose flag is exactly FALSE (NULL is not 'unsent')."""
    return outbox.filter(F.col(flag) == F.lit(False))


def mark_sent(outbox: DataFrame, flag: str = "sent_to_kafka") -> DataFrame:
    """The next snapshot: FALSE becomes TRUE; TRUE and NULL stay as they are."""
    return outbox.withColumn(flag, F.when(F.col(flag) == F.lit(False), F.lit(True))
                             .otherwise(F.col(flag)))


def write_messages(messages: DataFrame, sink: str, fmt: str = "json",
                   options: dict[str, str] | None = None) -> None:
    """Send ``(key, value)`` messages: to a Kafka topic (``fmt='kafka'`` with
    its options) or, for files, as JSON lines at ``sink``."""
    rows = messages.select(F.col("id").cast("string").alias("key"), "value")
    writer = rows.write.options(**(options or {}))
    if fmt == "kafka":
        writer.format("kafka").save()
    else:
        writer.mode("errorifexists").format(fmt).save(sink)


def publish_outbox(outbox: DataFrame, sink: str, next_snapshot: str, fmt: str = "json",
                   options: dict[str, str] | None = None, flag: str = "sent_to_kafka") -> DataFrame:
    """Publish unsent rows to ``sink``, then write the flagged next snapshot.

    Returns the published messages ``(id, user, event, timestamp, value)``.
    """
    messages = encode_events(unsent(outbox, flag))
    write_messages(messages, sink, fmt, options)
    write_snapshot(mark_sent(outbox, flag), next_snapshot)
    return messages


def append_to_topic(outbox: DataFrame, topic: str, next_snapshot: str, flag: str = "sent_to_kafka") -> None:
    """Append unsent rows to the topic table at ``topic``, behind every message
    that it holds, then write the flagged next snapshot."""
    last = outbox.sparkSession.read.parquet(topic).agg(F.max("msg_offset")).first()[0]
    first = 0 if last is None else last + 1
    encode_events(unsent(outbox, flag)).select(
        (F.monotonically_increasing_id() + first).alias("msg_offset"), F.lit(0).alias("msg_partition"),
        F.current_timestamp().alias("published_at"), F.col("value").alias("msg_value"),
    ).write.mode("append").parquet(topic)
    write_snapshot(mark_sent(outbox, flag), next_snapshot)


def read_messages(spark, sink: str) -> DataFrame:
    """Messages written by :func:`write_messages` to files, decoded to their fields."""
    raw = spark.read.schema("key STRING, value STRING").json(sink)
    return raw.select(F.from_json("value", MESSAGE_SCHEMA).alias("m"), "value").select("m.*", "value")
