"""Jobs over the web session log ``session_log`` (all text but ``amount``).

Event times are written ``dd-MMM-yyyy HH:mm``; anything else is unparsed
(NULL) rather than guessed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.parsing import parse_timestamp
from kiln.operators import events as ev
from kiln.session import run_dir
from kiln.sources import read_table, table_files
from kiln.streaming import session_store as store

# Time format of the session log.
SESSION_TIME_FORMAT = "dd-MMM-yyyy HH:mm"

_TS = "try_strptime(timestamp, '%d-%b-%Y %H:%M')"

SESSION_DAILY_EVENT_COUNTS_SQL = f"""
SELECT CAST({_TS} AS DATE) AS event_date, COUNT(event_id)::BIGINT AS events
FROM session_log GROUP BY 1
"""

UNIQUE_SESSIONS_SQL = "SELECT COUNT(DISTINCT session_id)::BIGINT AS sessions FROM session_log"

SESSIONS_PER_USER_SQL = """
SELECT user_id, COUNT(DISTINCT session_id)::BIGINT AS sessions FROM session_log GROUP BY user_id
"""

SESSION_EVENT_COUNTS_SQL = """
SELECT user_id, session_id, COUNT(*)::BIGINT AS events FROM session_log GROUP BY 1, 2
"""

SESSION_DURATIONS_SQL = f"""
SELECT user_id, session_id, MIN({_TS}) AS session_start, MAX({_TS}) AS session_end,
       (epoch(MAX({_TS})) - epoch(MIN({_TS})))::BIGINT AS duration_seconds
FROM session_log GROUP BY 1, 2
"""

AVERAGE_SESSION_DURATION_SQL = f"""
SELECT ROUND(AVG(duration_seconds)::DECIMAL(38, 10), 2)::DOUBLE AS avg_duration_seconds
FROM ({SESSION_DURATIONS_SQL})
"""

SESSION_PURCHASE_SUMMARY_SQL = """
SELECT COUNT(amount)::BIGINT AS purchases, SUM(amount) AS total_amount, AVG(amount) AS avg_amount
FROM session_log WHERE event_type = 'purchase'
"""

SESSION_STORE_SQL = f"""
SELECT user_id, session_id, MIN({_TS}) AS session_start, MAX({_TS}) AS session_end,
       (epoch(MAX({_TS})) - epoch(MIN({_TS})))::BIGINT AS duration_seconds, COUNT(*)::BIGINT AS events,
       COUNT(amount) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases,
       SUM(amount) FILTER (WHERE event_type = 'purchase') AS purchase_total
FROM (SELECT DISTINCT ON (event_id) * FROM session_log) GROUP BY 1, 2
"""

# Columns of the session log.
SESSION_LOG_SCHEMA = "event_id STRING, user_id STRING, session_id STRING, event_type STRING, timestamp STRING, amount DOUBLE"
SESSION_STORE_COLUMNS = ["user_id", "session_id", "session_start", "session_end", "duration_seconds", "events", "purchases",
                         "purchase_total"]


def event_time() -> Column:
    """The parsed event time of a session-log row."""
    return parse_timestamp("timestamp", SESSION_TIME_FORMAT)


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "session_log")


def session_daily_event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per calendar day (unparsed times form one NULL-date row)."""
    return ev.daily_event_counts(_log(spark, base_dir), event_time())


def unique_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct sessions in the log."""
    return ev.unique_sessions(_log(spark, base_dir))


def sessions_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct sessions per user."""
    return ev.unique_sessions(_log(spark, base_dir), by=["user_id"])


def session_event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per user and session."""
    return ev.session_event_counts(_log(spark, base_dir))


def session_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last time and whole seconds between them, per session."""
    return ev.session_durations(_log(spark, base_dir), event_time())


def average_session_duration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean session duration in seconds."""
    return ev.average_session_duration(session_durations(spark, base_dir))


def session_purchase_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, total and mean amount of purchase events."""
    return ev.purchase_summary(_log(spark, base_dir)).select(
        "purchases", "total_amount", "avg_amount").withColumn(
        "purchases", F.col("purchases").cast("bigint"))


def store_session_log(spark: SparkSession, path: str, work: str, file_glob: str | None = None,
                      files_per_batch: int | None = None) -> DataFrame | None:
    """Take the log files in ``path`` that are new since the last call into the session table below ``work``.

    Returns the table, one row per session; None if no file has been read yet.
    """
    options = {"pathGlobFilter": file_glob, "maxFilesPerTrigger": files_per_batch}
    stream = spark.readStream.schema(SESSION_LOG_SCHEMA).options(**{k: v for k, v in options.items() if v}).parquet(path)
    store.maintain_sessions(stream, event_time(), f"{work}/tables", f"{work}/checkpoint").awaitTermination()
    store.compact_sessions(spark, f"{work}/tables")
    return store.read_sessions(spark, f"{work}/tables")


def session_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """One stored row per session, with resent events counted once."""
    path, file_glob = table_files(spark, base_dir, "session_log")
    return store_session_log(spark, path, run_dir(spark, "session_store"), file_glob).select(*SESSION_STORE_COLUMNS)
