"""Stored actions and daily states that both expire, kept by date.

Every micro-batch adds files for each event date to the raw table and to the
partial states, and commits them together with its number, so a batch that is
repeated after a restart changes nothing. Expired dates are dropped from the
tables without being read; only the date in which the limit falls is rewritten.
"""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.dates import utc_date
from kiln.operators.events import expire_rows, merge_rollup, rollup_states
from kiln.sources.store import LastingTables, folder_day, write_by_date


def add_actions(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Add one micro-batch to the tables in ``folder``, once."""
    store = LastingTables(batch.sparkSession, folder)
    if batch_id <= store.facts.get("batch", -1) or batch.isEmpty():
        return
    store.commit(f"batch {batch_id}", appended={
        "raw": write_by_date(store, "raw", batch.withColumn("day", utc_date("event_time"))),
        "states": write_by_date(store, "states", rollup_states(batch).withColumn("day", F.col("event_date"))),
    }, facts={**store.facts, "batch": batch_id})


def expire(spark: SparkSession, folder: str, as_of: datetime, raw_days: int = 30, state_days: int = 180) -> None:
    """Drop raw actions ``raw_days`` old and states whose date began ``state_days`` ago, in UTC."""
    store = LastingTables(spark, folder)
    raw, states = (store.tables.get(table, {"files": []}) for table in ("raw", "states"))
    limit = as_of - timedelta(days=raw_days)
    kept = [f for f in raw["files"] if datetime.combine(folder_day(f), time.min) > limit]
    split = [f for f in raw["files"] if folder_day(f) == limit.date() and f not in kept]
    if split:
        rows = store.spark.read.schema(raw["schema"]).parquet(*split)
        kept += write_by_date(store, "raw", expire_rows(rows, F.col("event_time"), raw_days, as_of).withColumn("day", utc_date("event_time")))
    current = [f for f in states["files"] if datetime.combine(folder_day(f), time.min) + timedelta(days=state_days) > as_of]
    if kept != raw["files"] or current != states["files"]:
        store.commit(f"expiry {as_of.isoformat()}", {"raw": kept, "states": current})


def daily_figures(spark: SparkSession, folder: str) -> DataFrame | None:
    """Figures of each date and type from the stored states, with the raw rows still there; None without states."""
    store = LastingTables(spark, folder)
    states, raw, keys = store.read("states"), store.read("raw"), ["event_date", "event_type"]
    if states is None:
        return None
    figures = merge_rollup(states, keys)
    if raw is None:
        return figures.withColumn("raw_rows", F.lit(0).cast("bigint"))
    counts = raw.groupBy(utc_date("event_time").alias("event_date"), "event_type").agg(F.count(F.lit(1)).alias("raw_rows"))
    return figures.join(counts, keys, "left").withColumn("raw_rows", F.coalesce("raw_rows", F.lit(0)))
