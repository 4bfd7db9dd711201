"""Checkpointed ingestion of the event topic into an events table.

The stream is read from the earliest offset; each micro-batch is decoded,
invalid messages go to a quarantine table with their offset and raw value,
and valid ones are de-duplicated by id, keeping the message with the
smallest offset. Each batch writes its own ``batch_id=<n>`` partitions with
dynamic overwrite, so a batch replayed after a failure replaces its partial
output instead of adding to it; replays of an id seen by an earlier batch
are dropped against the partitions of earlier batches only.

Event ids are serial, so events are stored by ranges of ids and a batch looks
its ids up in their own ranges only: new events never open the old ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kiln.functions.messages import decode_events
from kiln.sources.writers import clustered

TOPIC_SCHEMA = "msg_offset BIGINT, msg_partition INT, published_at TIMESTAMP, msg_value STRING"
EVENT_COLUMNS = ["id", "username", "event_type", "event_time"]
# Stored events: the message fields, the offset they came from and the batch.
STORED_SCHEMA = ("id BIGINT, username STRING, event_type STRING, event_time TIMESTAMP, "
                 "msg_offset BIGINT, id_range INT, batch_id INT")
# Ranges of ids share this many folders at most, also when ids are not serial.
ID_FOLDERS = 1024


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (a metadata call on the driver)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def first_per_id(valid: DataFrame) -> DataFrame:
    """One row per id: the one with the smallest offset (an aggregate, not a sort)."""
    return (valid.groupBy("id")
            .agg(F.min_by(F.struct("username", "event_type", "event_time", "msg_offset"),
                          F.col("msg_offset")).alias("_m"))
            .select("id", "_m.*"))


def _stored_events(spark: SparkSession, table: str, ranges: list[int]) -> DataFrame | None:
    """Stored events of some id ranges; None if there are none."""
    folders = [f for f in (f"{table}/id_range={r}" for r in ranges) if path_exists(spark, f)]
    return spark.read.schema(STORED_SCHEMA).option("basePath", table).parquet(*folders) if folders else None


def ingest_batch(batch: DataFrame, batch_id: int, table: str, quarantine: str, ids_per_range: int = 1_000_000) -> None:
    """Decode one micro-batch and write its events and quarantined messages.

    ``ids_per_range`` must stay the same for all batches of a table.
    """
    spark = batch.sparkSession
    # decoded once and written to two tables: kept for the length of the batch
    decoded = decode_events(batch, "msg_value").persist()
    bad = decoded.filter(~F.col("valid")).select("msg_offset", "msg_partition", "msg_value")
    id_range = F.expr(f"cast(pmod(id div {ids_per_range}, {ID_FOLDERS}) as int)")
    fresh = first_per_id(decoded.filter("valid")).withColumn("id_range", id_range)
    stored = _stored_events(spark, table, [r[0] for r in decoded.filter("valid").select(id_range).distinct().collect()])
    if stored is not None:
        # Probe the stored ids with this batch's ids (the small side, broadcast
        # when its measured size allows), then drop the ones stored with a smaller offset.
        new = fresh.select("id", F.col("msg_offset").alias("_offset"))
        seen = (stored.filter(F.col("batch_id") < batch_id).select("id", "msg_offset").join(new, "id")
                .filter("msg_offset <= _offset").select("id").distinct())
        fresh = fresh.join(seen, "id", "left_anti")
    try:
        for rows, path, by in ((clustered(fresh, ["id_range"]), table, ["id_range", "batch_id"]), (bad, quarantine, ["batch_id"])):
            (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path))
    finally:
        decoded.unpersist()


def ingest_event_stream(stream: DataFrame, table: str, quarantine: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start the ingestion query (``availableNow`` drains what is there, then stops)."""
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: ingest_batch(df, bid, table, quarantine)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def read_events(spark: SparkSession, table: str) -> DataFrame:
    """The events table: one row per id (smallest offset wins across batches too)."""
    stored = spark.read.schema(STORED_SCHEMA).parquet(table)
    return first_per_id(stored).select(*EVENT_COLUMNS)


QUARANTINE_SCHEMA = "msg_offset BIGINT, msg_partition INT, msg_value STRING, batch_id INT"


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """The quarantined messages: offset, partition and raw value."""
    return (spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine)
            .select("msg_offset", "msg_partition", "msg_value"))


def topic_stream(spark: SparkSession, path: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None, fmt: str = "parquet",
                 options: dict[str, str] | None = None) -> DataFrame:
    """The topic as a stream: files of topic rows in folder ``path`` (only names
    matching ``file_glob``), or a Kafka topic (``fmt='kafka'``) read from the
    earliest offset."""
    reader = spark.readStream.options(**(options or {}))
    if fmt == "kafka":
        raw = reader.format("kafka").option("startingOffsets", "earliest").load()
        return raw.select(F.col("offset").alias("msg_offset"),
                          F.col("partition").alias("msg_partition"),
                          F.col("timestamp").alias("published_at"),
                          F.col("value").cast("string").alias("msg_value"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.schema(TOPIC_SCHEMA).format(fmt).load(path)


def deduplicate_stream(stream: DataFrame, key: str, event_time: str | None = None,
                       delay: str | None = None) -> DataFrame:
    """Drop repeated keys in a stream.

    Without ``delay`` every key ever seen is remembered (exact, unbounded
    state); with ``event_time`` and ``delay`` the state is bounded by a
    watermark and duplicates arriving later than the delay are not caught.
    """
    if event_time and delay:
        return stream.withWatermark(event_time, delay).dropDuplicatesWithinWatermark([key])
    return stream.dropDuplicates([key])
