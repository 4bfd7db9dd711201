"""Event pipeline jobs: outbox to topic, topic to events table, actions to rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.messages import decode_events
from kiln.session import run_dir
from kiln.sources import read_table, table_files, write_snapshot
from kiln.streaming import ingest, outbox, rollup

OUTBOX_PUBLISH_SQL = """
SELECT id, username AS "user", event_type AS event, epoch_us(event_time) / 1000000.0 AS "timestamp"
FROM outbox WHERE sent_to_kafka = FALSE
"""

EVENT_STREAM_INGEST_SQL = """
WITH m AS (
  SELECT msg_offset, msg_value AS v FROM topic_messages
  WHERE json_valid(msg_value) AND json_type(msg_value) = 'OBJECT'
), ok AS (
  SELECT msg_offset, json_extract(v, '$.id')::BIGINT AS id, json_extract_string(v, '$.user') AS username,
         json_extract_string(v, '$.event') AS event_type, json_extract(v, '$.timestamp')::DOUBLE AS ts
  FROM m
  WHERE json_type(v, '$.id') IN ('BIGINT', 'UBIGINT')
    AND json_type(v, '$.event') = 'VARCHAR'
    AND json_type(v, '$.timestamp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
)
SELECT id, username, event_type, to_timestamp(trunc(ts)) AS event_time FROM ok
QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_offset) = 1
"""

OUTBOX_EVENT_RELAY_SQL = f"""
WITH known AS ({EVENT_STREAM_INGEST_SQL})
SELECT * FROM known
UNION ALL
SELECT DISTINCT id, username, event_type, to_timestamp(trunc(epoch_us(event_time) / 1000000.0))
FROM outbox
WHERE sent_to_kafka = FALSE AND event_type IS NOT NULL AND event_time IS NOT NULL
  AND id NOT IN (SELECT id FROM known)
"""

EVENT_STREAM_QUARANTINE_SQL = """
WITH ok AS (
  SELECT msg_offset FROM topic_messages
  WHERE json_valid(msg_value) AND json_type(msg_value) = 'OBJECT'
    AND json_type(msg_value, '$.id') IN ('BIGINT', 'UBIGINT')
    AND json_type(msg_value, '$.event') = 'VARCHAR'
    AND json_type(msg_value, '$.timestamp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
)
SELECT msg_offset, msg_partition, msg_value FROM topic_messages
WHERE msg_offset NOT IN (SELECT msg_offset FROM ok)
"""

EVENT_DELIVERY_AUDIT_SQL = """
WITH ok AS (
  SELECT json_extract(msg_value, '$.id')::BIGINT AS id, json_extract_string(msg_value, '$.user') AS username,
         json_extract_string(msg_value, '$.event') AS event_type,
         trunc(json_extract(msg_value, '$.timestamp')::DOUBLE) AS seconds
  FROM topic_messages
  WHERE json_valid(msg_value) AND json_type(msg_value) = 'OBJECT'
    AND json_type(msg_value, '$.id') IN ('BIGINT', 'UBIGINT')
    AND json_type(msg_value, '$.event') = 'VARCHAR'
    AND json_type(msg_value, '$.timestamp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
), j AS (
  SELECT COALESCE(m.id, o.id) AS id, m.id AS sent, o.id AS known, o.sent_to_kafka AS flag,
         m.username IS DISTINCT FROM o.username OR m.event_type IS DISTINCT FROM o.event_type
           OR m.seconds IS DISTINCT FROM trunc(epoch_us(o.event_time) / 1000000.0) AS differs
  FROM ok m FULL JOIN outbox o ON m.id = o.id
), p AS (
  SELECT id, COUNT(sent)::BIGINT AS messages, COUNT(known) > 0 AS known, COALESCE(bool_or(flag), FALSE) AS marked,
         bool_or(differs) AS differs
  FROM j GROUP BY id
), i AS (
  SELECT id, messages, list_filter([
    CASE WHEN known AND messages > 0 AND differs THEN 'altered' END,
    CASE WHEN marked AND messages = 0 THEN 'missing' END,
    CASE WHEN messages > 1 THEN 'repeated' END,
    CASE WHEN NOT known THEN 'unknown' END,
    CASE WHEN known AND messages > 0 AND NOT marked THEN 'unmarked' END], lambda x: x IS NOT NULL) AS issues
  FROM p
)
SELECT id, messages, issues FROM i WHERE len(issues) > 0
"""

ACTION_ROLLUP_MAINTAIN_SQL = """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, event_type,
       COUNT(DISTINCT user_id)::BIGINT AS unique_users,
       SUM(points_spent)::BIGINT AS points_total, COUNT(*)::BIGINT AS actions
FROM user_actions GROUP BY 1, 2
"""


def outbox_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish FALSE-flagged outbox rows as JSON messages, then write the flagged snapshot.

    Returns the messages as read back from the sink, decoded from their JSON.
    """
    out = run_dir(spark, "outbox_publish")
    outbox.publish_outbox(read_table(spark, base_dir, "outbox"), f"{out}/messages",
                          f"{out}/outbox")
    return outbox.read_messages(spark, f"{out}/messages").select("id", "user", "event", "timestamp")


def event_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the topic from its start into the events table and return the table."""
    out = run_dir(spark, "event_stream_ingest")
    stream = ingest.topic_stream(spark, *table_files(spark, base_dir, "topic_messages"))
    query = ingest.ingest_event_stream(stream, f"{out}/events", f"{out}/quarantine",
                                       f"{out}/checkpoint")
    query.awaitTermination()
    return ingest.read_events(spark, f"{out}/events")


def relay_events(outbox_rows: DataFrame, work: str, next_snapshot: str) -> DataFrame:
    """Ingest the topic at ``work/topic``, append the unsent outbox rows to it, and ingest these too.

    Events, rejects and the stream's position stay below ``work``, so a later
    call with the next outbox snapshot reads only what has been added since.
    """
    def ingest_new() -> None:
        ingest.ingest_event_stream(ingest.topic_stream(spark, f"{work}/topic"), f"{work}/events", f"{work}/quarantine",
                                   f"{work}/checkpoint").awaitTermination()

    spark = outbox_rows.sparkSession
    ingest_new()
    outbox.append_to_topic(outbox_rows, f"{work}/topic", next_snapshot)
    ingest_new()
    return ingest.read_events(spark, f"{work}/events")


def outbox_event_relay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Carry unsent outbox events through the topic into the events table, and return the table."""
    out = run_dir(spark, "outbox_event_relay")
    write_snapshot(read_table(spark, base_dir, "topic_messages"), f"{out}/topic")
    return relay_events(read_table(spark, base_dir, "outbox"), out, f"{out}/outbox")


def event_stream_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the topic ingestion and return the messages it set aside as invalid."""
    out = run_dir(spark, "event_stream_quarantine")
    stream = ingest.topic_stream(spark, *table_files(spark, base_dir, "topic_messages"))
    ingest.ingest_event_stream(stream, f"{out}/events", f"{out}/quarantine",
                               f"{out}/checkpoint").awaitTermination()
    return ingest.read_quarantine(spark, f"{out}/quarantine")


def event_delivery_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events whose delivery went wrong: missing, repeated, altered, unmarked or unknown to the outbox.

    Equal messages are counted before they meet the outbox, so an event that
    was sent very often costs one row.
    """
    content = ["username", "event_type", "event_time"]
    messages = (decode_events(read_table(spark, base_dir, "topic_messages"), "msg_value").filter("valid")
                .groupBy("id", *content).agg(F.count(F.lit(1)).alias("messages")))
    written = read_table(spark, base_dir, "outbox").select(
        "id", F.lit(True).alias("known"), F.col("sent_to_kafka").alias("marked"), F.struct(
            "username", "event_type", F.expr("timestamp_seconds(unix_micros(event_time) div 1000000)").alias("event_time")
        ).alias("written"))
    events = (messages.select("id", "messages", F.struct(*content).alias("sent")).join(written, "id", "full")
              .groupBy("id").agg(F.coalesce(F.sum("messages"), F.lit(0)).alias("messages"),
                                 F.coalesce(F.bool_or("known"), F.lit(False)).alias("known"),
                                 F.coalesce(F.bool_or("marked"), F.lit(False)).alias("marked"),
                                 F.bool_or(~F.col("sent").eqNullSafe(F.col("written"))).alias("differs")))
    known, marked, sent = F.col("known"), F.col("marked"), F.col("messages") > 0
    issues = {"altered": known & sent & F.col("differs"), "missing": marked & ~sent, "repeated": F.col("messages") > 1,
              "unknown": ~known, "unmarked": known & sent & ~marked}
    found = F.array_compact(F.array(*[F.when(holds, F.lit(name)) for name, holds in issues.items()]))
    return events.select("id", "messages", found.alias("issues")).filter(F.size("issues") > 0)


def action_rollup_maintain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maintain per-day partial states from the action stream; return the merged rollup."""
    out = run_dir(spark, "action_rollup_maintain")
    stream = rollup.action_stream(spark, *table_files(spark, base_dir, "user_actions"))
    query = rollup.maintain_rollup(stream, f"{out}/states", f"{out}/checkpoint")
    query.awaitTermination()
    return rollup.read_rollup(spark, f"{out}/states").select(
        "event_date", "event_type", "unique_users", "points_total", "actions")
