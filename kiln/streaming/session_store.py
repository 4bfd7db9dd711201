"""One lasting row per web session, kept up to date from the event stream.

The stream remembers every event id, so a copy counts once however late it
comes, and keeps the figures of each session as streaming state. Each
micro-batch stores the rows of the sessions it changed, with its number; the
row of the latest batch is the session's current one. Both states last in the
stream's checkpoint. They grow with the ids and sessions ever seen, so a large
log should keep them in RocksDB (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kiln.sources.store import LastingTables
from kiln.sources.writers import write_snapshot
from kiln.streaming.ingest import deduplicate_stream

SESSION = ["user_id", "session_id"]


def session_rows(events: DataFrame, ts: Column, purchase: str = "purchase") -> DataFrame:
    """Per session: first and last time, events, and the number and total of purchases with an amount."""
    paid = F.when(F.col("event_type") == purchase, F.col("amount"))
    return events.groupBy(*SESSION).agg(
        F.min(ts).alias("session_start"), F.max(ts).alias("session_end"), F.count(F.lit(1)).alias("events"),
        F.count(paid).alias("purchases"), F.sum(paid).alias("purchase_total"))


def store_sessions(changed: DataFrame, batch_id: int, folder: str) -> None:
    """Store the sessions that one micro-batch changed, once."""
    store = LastingTables(changed.sparkSession, folder)
    if batch_id > store.facts.get("batch", -1):
        path = write_snapshot(changed.withColumn("batch", F.lit(batch_id)), store.new_files("sessions"))
        store.commit(f"batch {batch_id}", appended={"sessions": path}, facts={"batch": batch_id})


def maintain_sessions(stream: DataFrame, ts: Column, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the query that keeps the session table in ``folder`` up to date."""
    writer = (session_rows(deduplicate_stream(stream, "event_id"), ts).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(lambda df, number: store_sessions(df, number, folder)))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_sessions(spark: SparkSession, folder: str) -> DataFrame | None:
    """The current row of every session, with its length in whole seconds; None before the first batch."""
    stored = LastingTables(spark, folder).read("sessions")
    if stored is None:
        return None
    fields = [c for c in stored.columns if c not in (*SESSION, "batch")]
    current = stored.groupBy(*SESSION).agg(F.max_by(F.struct(*fields), "batch").alias("_row")).select(*SESSION, "_row.*")
    return current.withColumn("duration_seconds", F.unix_timestamp("session_end") - F.unix_timestamp("session_start"))


def compact_sessions(spark: SparkSession, folder: str) -> None:
    """Replace the stored rows by the current one of each session."""
    store, current = LastingTables(spark, folder), read_sessions(spark, folder)
    if current is not None:
        path = write_snapshot(current.drop("duration_seconds").withColumn("batch", F.lit(store.facts["batch"])), store.new_files("sessions"))
        store.commit("compaction", {"sessions": path})
