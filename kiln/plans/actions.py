"""Jobs over the app action stream ``user_actions``: retention, rollups, expiry.

``user_actions(user_id, event_type, points_spent, event_time)`` arrives in
arrival order with late and resent rows and a very hot user; every job
reduces rows with a partial aggregate before any shuffle of user keys.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.dates import utc_date
from kiln.operators import events as ev
from kiln.plans.common import latest_instant
from kiln.session import run_dir
from kiln.sources import read_table, table_files, write_snapshot
from kiln.streaming import action_store, cohort_store, rollup

RETENTION_COLUMNS = ["cohort_date", "cohort_size", "returned_users", "retention_pct"]
ROLLUP_COLUMNS = ["event_date", "event_type", "unique_users", "points_total", "actions"]

COHORT_RETENTION_SQL = """
WITH d AS (
  SELECT DISTINCT user_id, CAST(timezone('UTC', event_time) AS DATE) AS d FROM user_actions
), c AS (
  SELECT user_id, MIN(d) AS cohort_date FROM d GROUP BY user_id
), r AS (
  SELECT c.cohort_date, c.user_id,
         MAX(CASE WHEN d.d - c.cohort_date BETWEEN 1 AND 7 THEN 1 ELSE 0 END) AS ret
  FROM c JOIN d USING (user_id) GROUP BY c.cohort_date, c.user_id
)
SELECT cohort_date, COUNT(*)::BIGINT AS cohort_size, SUM(ret)::BIGINT AS returned_users,
       ROUND_EVEN(SUM(ret) * 100.0::DOUBLE / COUNT(*), 2) AS retention_pct
FROM r GROUP BY cohort_date
"""

RETENTION_FROM_STATES_SQL = COHORT_RETENTION_SQL

DAILY_ACTION_ROLLUP_SQL = """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, event_type,
       COUNT(DISTINCT user_id)::BIGINT AS unique_users,
       SUM(points_spent)::BIGINT AS points_total, COUNT(*)::BIGINT AS actions
FROM user_actions GROUP BY 1, 2
"""

ACTION_ROLLUP_MERGE_SQL = """
SELECT event_type, COUNT(DISTINCT user_id)::BIGINT AS unique_users,
       SUM(points_spent)::BIGINT AS points_total, COUNT(*)::BIGINT AS actions
FROM user_actions GROUP BY event_type
"""

ACTION_EXPIRY_SQL = """
SELECT user_id, event_type, points_spent, event_time FROM user_actions
WHERE event_time + INTERVAL 30 DAY > (SELECT MAX(event_time) FROM user_actions)
"""


ACTION_STORE_LIFECYCLE_SQL = f"""
WITH raw AS (SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, event_type, COUNT(*)::BIGINT AS raw_rows
             FROM ({ACTION_EXPIRY_SQL}) GROUP BY 1, 2)
SELECT d.*, COALESCE(raw_rows, 0) AS raw_rows FROM ({DAILY_ACTION_ROLLUP_SQL}) d LEFT JOIN raw USING (event_date, event_type)
WHERE CAST(event_date AS TIMESTAMP) + INTERVAL 180 DAY > (SELECT timezone('UTC', MAX(event_time)) FROM user_actions)
"""

COHORT_ACTIVITY_STORE_SQL = """
WITH a AS (SELECT *, CAST(timezone('UTC', event_time) AS DATE) AS event_date FROM user_actions),
c AS (SELECT user_id, MIN(event_date) AS cohort_date FROM a GROUP BY user_id)
SELECT cohort_date, event_date, event_type, COUNT(DISTINCT user_id)::BIGINT AS unique_users,
       SUM(points_spent)::BIGINT AS points_total, COUNT(*)::BIGINT AS actions
FROM a JOIN c USING (user_id) GROUP BY 1, 2, 3
"""

PURCHASE_FUNNEL_SQL = """
WITH a AS (SELECT user_id, event_type, event_time AS t, CAST(timezone('UTC', event_time) AS DATE) AS event_date FROM user_actions),
v AS (SELECT event_date, user_id, MIN(t) AS t FROM a WHERE event_type = 'view_item' GROUP BY ALL),
c AS (SELECT event_date, user_id, MIN(a.t) AS t FROM a JOIN v USING (event_date, user_id)
      WHERE event_type = 'add_to_cart' AND a.t >= v.t GROUP BY ALL),
p AS (SELECT DISTINCT event_date, user_id FROM a JOIN c USING (event_date, user_id) WHERE event_type = 'purchase' AND a.t >= c.t)
SELECT event_date, COUNT(*)::BIGINT AS viewers, COUNT(c.user_id)::BIGINT AS cart_users, COUNT(p.user_id)::BIGINT AS buyers
FROM v LEFT JOIN c USING (event_date, user_id) LEFT JOIN p USING (event_date, user_id) GROUP BY event_date
"""


def _actions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "user_actions")


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven-day retention per first-activity cohort of the action stream."""
    return ev.cohort_retention(_actions(spark, base_dir)).select(*RETENTION_COLUMNS)


def retention_from_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same retention from stored user sets: first-day sets and daily active sets."""
    actions = _actions(spark, base_dir)
    cohorts = ev.cohort_sets(ev.first_activity(actions))
    days = ev.day_sets(actions)
    return ev.retention_from_sets(cohorts, days).select(*RETENTION_COLUMNS)


def daily_action_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day and event type: exact distinct users, points total and actions."""
    return ev.daily_rollup(_actions(spark, base_dir)).select(*ROLLUP_COLUMNS)


def action_rollup_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily partial states merged to one row per event type with true distinct users."""
    states = ev.rollup_states(_actions(spark, base_dir))
    return ev.merge_rollup(states, ["event_type"]).select(
        "event_type", "unique_users", "points_total", "actions")


def expire_actions(actions: DataFrame, states: DataFrame, as_of: datetime,
                   raw_days: int = 30, rollup_days: int = 180) -> tuple[DataFrame, DataFrame]:
    """Raw rows younger than ``raw_days`` and rollup states younger than ``rollup_days``.

    Rollup rows are aged from midnight of their event date. The two tables
    are expired independently: dropping raw rows never touches the states.
    """
    raw = ev.expire_rows(actions, F.col("event_time"), raw_days, as_of)
    kept = ev.expire_rows(states, F.timestamp_seconds(F.unix_date("event_date").cast("bigint") * 86_400), rollup_days, as_of)
    return raw, kept


def action_expiry(spark: SparkSession, base_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Expire the action stream at ``as_of`` (default: its latest event time).

    Writes the retained raw snapshot and the retained rollup states to a new
    run folder and returns the retained raw rows as written.
    """
    actions = _actions(spark, base_dir)
    as_of = as_of or latest_instant(actions, "event_time")
    states = ev.rollup_states(actions)
    raw, kept = expire_actions(actions, states, as_of)
    out = run_dir(spark, "action_expiry")
    write_snapshot(raw, f"{out}/user_actions")
    write_snapshot(kept, f"{out}/action_states", partition_by=["event_date"])
    return spark.read.parquet(f"{out}/user_actions").select(
        "user_id", "event_type", "points_spent", "event_time")


def purchase_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day, the users who viewed an item, then put one in the cart, then purchased.

    A user's day is one row with its first view, its last purchase and its
    distinct cart times (whole seconds, so at most 86,400), however many actions it has.
    """
    def at(kind: str) -> Column:
        return F.when(F.col("event_type") == kind, F.col("event_time"))

    days = _actions(spark, base_dir).groupBy("user_id", utc_date("event_time").alias("event_date")).agg(
        F.min(at("view_item")).alias("viewed"), F.max(at("purchase")).alias("bought"), F.collect_set(at("add_to_cart")).alias("carts"))
    first_cart = F.array_min(F.filter("carts", lambda t: t >= F.col("viewed")))
    return (days.filter("viewed is not null").select("event_date", "bought", first_cart.alias("cart")).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("viewers"), F.count("cart").alias("cart_users"), F.count_if(F.col("bought") >= F.col("cart")).alias("buyers")))


def action_store_lifecycle(spark: SparkSession, base_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Stream all actions into stored tables by date, expire them at ``as_of`` (default: the latest event), and
    return the daily figures from the stored states."""
    out = run_dir(spark, "action_store_lifecycle")
    stream = rollup.action_stream(spark, *table_files(spark, base_dir, "user_actions"))
    (stream.writeStream.option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True)
     .foreachBatch(lambda batch, number: action_store.add_actions(batch, number, f"{out}/tables")).start().awaitTermination())
    action_store.expire(spark, f"{out}/tables", as_of or latest_instant(_actions(spark, base_dir), "event_time"))
    figures = action_store.daily_figures(spark, f"{out}/tables")
    columns = [*ROLLUP_COLUMNS, "raw_rows"]
    if figures is None:
        return spark.createDataFrame([], "event_date date, event_type string, unique_users bigint, points_total bigint, actions bigint, raw_rows bigint")
    return figures.select(*columns)


def cohort_activity_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream all actions into stored cohort tables, and return the figures per cohort, date and type.

    Also writes the retention of every cohort, served from the same tables.
    """
    out = run_dir(spark, "cohort_activity_store")
    stream = rollup.action_stream(spark, *table_files(spark, base_dir, "user_actions"))
    (stream.writeStream.option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True)
     .foreachBatch(lambda batch, number: cohort_store.add_activity(batch, number, f"{out}/tables")).start().awaitTermination())
    figures = cohort_store.cohort_figures(spark, f"{out}/tables")
    if figures is None:
        return spark.createDataFrame([], "cohort_date date, event_date date, event_type string, unique_users bigint, points_total bigint, actions bigint")
    write_snapshot(cohort_store.stored_retention(spark, f"{out}/tables"), f"{out}/retention")
    return figures
