"""An incrementally maintained daily rollup of the action stream.

Every micro-batch adds partial states (per event date, event type and user
bitmap bucket) as its own ``batch_id=<n>`` partition of the states table.
There is no watermark: a late row lands in the state of its own event date
in whatever batch it arrives. Reads merge the states, so the result equals
a direct aggregation for any split into batches; a replayed batch
overwrites its own partition and so is applied once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kiln.operators.events import merge_rollup, rollup_states

ACTION_SCHEMA = "user_id BIGINT, event_type STRING, points_spent BIGINT, event_time TIMESTAMP"
# Stored partial states, one partition per micro-batch.
STATE_SCHEMA = ("event_date DATE, event_type STRING, bucket BIGINT, users BINARY, "
                "points_sum BIGINT, actions BIGINT, batch_id INT")


def add_states(batch: DataFrame, batch_id: int, states: str) -> None:
    """Write the partial states of one micro-batch as its own partition."""
    (rollup_states(batch).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(states))


def maintain_rollup(stream: DataFrame, states: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Start the query that keeps the states table up to date."""
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: add_states(df, bid, states)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def read_rollup(spark: SparkSession, states: str, keys: tuple[str, ...] = ("event_date", "event_type")
                ) -> DataFrame:
    """Merged states: one row per key with exact distinct users and sums."""
    return merge_rollup(spark.read.schema(STATE_SCHEMA).parquet(states), list(keys))


def compact_states(spark: SparkSession, states: str, target: str) -> str:
    """Merge all batch partitions into one state row per (date, type, bucket) at ``target``."""
    merged = (spark.read.schema(STATE_SCHEMA).parquet(states)
              .groupBy("event_date", "event_type", "bucket")
              .agg(F.bitmap_or_agg("users").alias("users"), F.sum("points_sum").alias("points_sum"),
                   F.sum("actions").alias("actions")))
    merged.write.mode("errorifexists").partitionBy("event_date").parquet(target)
    return target


def action_stream(spark: SparkSession, path: str, file_glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The action files in folder ``path`` (names matching ``file_glob``) as a
    stream, in arrival order."""
    reader = spark.readStream.schema(ACTION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(path)
