"""Nested user event documents: inactive users and their archival.

``activity_docs(user_id, event_type, event_time, user_info{email,
registration_date})`` is a document collection. Archival moves every
document of an inactive user to the archive and leaves the rest live,
writing the archive before the live snapshot so that a failed run never
loses documents. The archive is keyed by run date and by the live snapshot that
a run read: repeating a run replaces its own output, and a second run on the same
date over a later snapshot adds to what the first one archived.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.functions.dates import utc_date
from kiln.operators import events as ev
from kiln.operators.tables import archive_inactive, archive_report as report_of
from kiln.plans.common import day_after_latest
from kiln.session import run_dir
from kiln.sources import read_table, write_json, write_snapshot
from kiln.sources.store import LastingTables

DOC_COLUMNS = ["user_id", "event_type", "event_time", "user_info"]


def _docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "activity_docs").select(*DOC_COLUMNS)


def inactive_users(spark: SparkSession, base_dir: str, as_of: date | None = None) -> DataFrame:
    """Users registered over 30 days and idle over 14 days before ``as_of``
    (default: the day after the latest event)."""
    docs = _docs(spark, base_dir)
    as_of = as_of or day_after_latest(docs, "event_time")
    return ev.inactive_users(docs, as_of)


def archive_run(docs: DataFrame, archive_root: str, live_path: str, as_of: date, snapshot: str
                ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Archive the documents of users inactive at ``as_of``.

    ``snapshot`` names the state of the live collection that ``docs`` holds; give
    it a new name whenever documents were added or removed. Writes
    ``archive_root/archived_on=<as_of>/snapshot=<snapshot>`` (replacing what an
    earlier attempt over the same snapshot left there, and nothing else), then the
    live snapshot, then returns the rows archived by this run, the live rows and
    the one-row report.
    """
    users = ev.inactive_users(docs, as_of)
    archived, live = archive_inactive(docs, users, ["user_id"])
    tagged = archived.withColumns({"archived_on": F.lit(as_of), "snapshot": F.lit(snapshot)})
    (tagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("archived_on", "snapshot").parquet(archive_root))
    write_snapshot(live, live_path)
    stored = (docs.sparkSession.read.schema(tagged.schema).parquet(archive_root)
              .filter((F.col("archived_on") == F.lit(as_of)) & (F.col("snapshot") == snapshot)).select(*DOC_COLUMNS))
    return stored, docs.sparkSession.read.parquet(live_path), report_of(users, as_of)


def _archived_and_live(spark: SparkSession, base_dir: str, as_of: date | None) -> tuple[DataFrame, DataFrame]:
    docs = _docs(spark, base_dir)
    as_of = as_of or day_after_latest(docs, "event_time")
    out = run_dir(spark, "inactive_user_archive")
    archived, live, report = archive_run(docs, f"{out}/archive", f"{out}/live", as_of, "activity_docs")
    write_json(report, f"{out}/report")
    return archived, live


def inactive_user_archive(spark: SparkSession, base_dir: str, as_of: date | None = None) -> DataFrame:
    """Move all documents of inactive users to the archive; returns the archived rows."""
    return _archived_and_live(spark, base_dir, as_of)[0]


def archive_live_snapshot(spark: SparkSession, base_dir: str, as_of: date | None = None) -> DataFrame:
    """Move all documents of inactive users to the archive; returns the rows that stay live."""
    return _archived_and_live(spark, base_dir, as_of)[1]


def archive_report(spark: SparkSession, base_dir: str, as_of: date | None = None) -> DataFrame:
    """One row: run date, number of archived users and their ids; written as JSON."""
    docs = _docs(spark, base_dir)
    as_of = as_of or day_after_latest(docs, "event_time")
    report = report_of(ev.inactive_users(docs, as_of), as_of)
    write_json(report, f"{run_dir(spark, 'archive_report')}/report")
    return report


RUN_LOG = "report_date date, archived_users bigint, archived_docs bigint, archive_total bigint, live_total bigint"


def run_archives(store: LastingTables, arrived: DataFrame, until: date | None = None) -> None:
    """Run the daily archiving for every date after the last run up to ``until`` (default: the day after the latest event).

    ``store`` has the ``live`` collection, which ``arrived`` documents join, the
    ``archive`` with each document's run date, and ``run_log``. The archive is
    written before the documents leave the live collection. Each run has a JSON
    report by date with the ids of its users, also when it moves none. Any split
    of the dates into calls gives the same tables; repeating the latest run
    changes nothing.
    """
    live = store.read("live")
    docs = arrived if live is None else live.unionByName(arrived)
    last = date.fromisoformat(store.facts["last_run"]) if "last_run" in store.facts else None
    earliest = docs.agg(utc_date(F.min("event_time"))).first()[0]
    if earliest is None:
        return
    until = until or day_after_latest(docs, "event_time")
    first = (last or earliest) + timedelta(days=1)
    if first > until:
        return
    moves = ev.archive_moves(docs, until, last)
    moves = store.spark.read.schema(moves.schema).parquet(write_snapshot(moves, store.new_files("moves")))
    day = utc_date("event_time")
    marked = docs.withColumn("day", day).join(moves.drop("docs").withColumnRenamed("user_id", "mover"), (F.col("user_id") == F.col("mover"))
                                              & F.col("day").between(F.col("since"), F.col("upto")), "left")
    archive = write_snapshot(marked.filter("run_date is not null").select(*DOC_COLUMNS, "run_date"), store.new_files("archive"))
    left = write_snapshot(marked.filter("run_date is null").select(*DOC_COLUMNS), store.new_files("live"))

    # One row for each date from here on.
    dates = store.spark.sql(f"select explode(sequence(date '{first}', date '{until}')) as report_date")
    runs = moves.groupBy(F.col("run_date").alias("report_date")).agg(
        F.count(F.lit(1)).alias("archived_users"), F.sum("docs").alias("archived_docs"),
        F.array_sort(F.collect_list("user_id")).alias("archived_user_ids"))
    # Documents join the day after their own date; earlier ones are there from the first run on.
    joined = docs.groupBy(F.greatest(F.date_add(day, 1), F.lit(first)).alias("report_date")).agg(F.count(F.lit(1)).alias("joined"))
    zero, before = F.lit(0).cast("bigint"), store.facts.get("archived", 0)
    upto = Window.orderBy("report_date")
    daily = (dates.join(runs, "report_date", "left").join(joined, "report_date", "left")
             .withColumns({c: F.coalesce(c, zero) for c in ("archived_users", "archived_docs", "joined")})
             .withColumn("archive_total", F.sum("archived_docs").over(upto) + before)
             .withColumn("live_total", F.sum("joined").over(upto) + before - F.col("archive_total")))
    daily = store.spark.read.schema(daily.schema).parquet(write_snapshot(daily, store.new_files("runs")))
    (daily.select("report_date", "archived_users", F.coalesce("archived_user_ids", F.array().cast("array<bigint>")).alias("archived_user_ids"))
     .write.partitionBy("report_date").json(store.new_files("reports")))
    log = write_snapshot(daily.select("report_date", "archived_users", "archived_docs", "archive_total", "live_total"), store.new_files("run_log"))
    archived = daily.agg(F.max("archive_total")).first()[0]
    store.commit(until.isoformat(), {"live": left}, {"archive": archive, "run_log": log}, {"last_run": until.isoformat(), "archived": archived})


def archive_daily_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive inactive users day by day over one lasting live collection; returns the log of the runs."""
    store = LastingTables(spark, run_dir(spark, "archive_daily_runs"))
    run_archives(store, _docs(spark, base_dir))
    log = store.read("run_log")
    return spark.createDataFrame([], RUN_LOG) if log is None else log


_AS_OF = "SELECT CAST(timezone('UTC', MAX(event_time)) AS DATE) + 1 AS as_of FROM activity_docs"

INACTIVE_USERS_SQL = f"""
WITH a AS ({_AS_OF}),
first_reg AS (SELECT user_id, MIN(event_time) AS t FROM activity_docs
              WHERE user_info.registration_date IS NOT NULL GROUP BY user_id),
reg AS (SELECT d.user_id, MIN(d.user_info.registration_date) AS registration_date
        FROM activity_docs d JOIN first_reg f ON d.user_id = f.user_id AND d.event_time = f.t
        WHERE d.user_info.registration_date IS NOT NULL GROUP BY d.user_id),
last AS (SELECT user_id, MAX(event_time) AS last_activity FROM activity_docs GROUP BY user_id)
SELECT l.user_id, r.registration_date, l.last_activity FROM last l JOIN reg r USING (user_id), a
WHERE timezone('UTC', r.registration_date) < CAST(a.as_of - 30 AS TIMESTAMP)
  AND timezone('UTC', l.last_activity) < CAST(a.as_of - 14 AS TIMESTAMP)
"""

INACTIVE_USER_ARCHIVE_SQL = f"""
SELECT user_id, event_type, event_time, user_info FROM activity_docs
WHERE user_id IN (SELECT user_id FROM ({INACTIVE_USERS_SQL}))
"""

ARCHIVE_LIVE_SNAPSHOT_SQL = f"""
SELECT user_id, event_type, event_time, user_info FROM activity_docs d
WHERE NOT EXISTS (SELECT 1 FROM ({INACTIVE_USERS_SQL}) i WHERE i.user_id = d.user_id)
"""

ARCHIVE_REPORT_SQL = f"""
SELECT (SELECT as_of FROM ({_AS_OF})) AS report_date, COUNT(*)::BIGINT AS archived_users_count,
       COALESCE(list_sort(list(user_id)), []::BIGINT[]) AS archived_user_ids
FROM ({INACTIVE_USERS_SQL})
"""
