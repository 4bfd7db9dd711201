"""Activity by cohort, kept up to date from the action stream.

A user's cohort is the UTC date of their first action, which a late row can move
to an earlier date. Three tables last between batches:

* ``activity``: points and actions per user, date and type, by date;
* ``cohorts``: each user's cohort date, with the one it replaced;
* ``figures``: signed changes of the figures per cohort, date and type.

A batch adds its own actions to ``figures`` and carries users whose cohort moved
over from the old cohort to the new one. It reads the users' dates, the stored
activity of the dates it holds and, for moved users, of those since their old
cohort began; never earlier raw rows. All tables change in one step with the
batch's number, so a batch that is repeated after a restart changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.dates import utc_date
from kiln.operators.events import retention_of_days
from kiln.sources.store import LastingTables, folder_day, write_by_date
from kiln.sources.writers import write_snapshot

KEYS = ["user_id", "event_date", "event_type"]
FIGURES = ["unique_users", "points_total", "actions"]


def _activity(store: LastingTables, wanted: Callable[[date], bool]) -> DataFrame | None:
    """Stored activity of the wanted dates, one row per user, date and type; other dates are not opened."""
    table = store.tables.get("activity", {"files": []})
    files = [f for f in table["files"] if wanted(folder_day(f))]
    if not files:
        return None
    return store.spark.read.schema(table["schema"]).parquet(*files).groupBy(*KEYS).agg(
        F.sum("points").alias("points"), F.sum("actions").alias("actions"))


def _user_cohorts(store: LastingTables, new: DataFrame) -> DataFrame:
    """The batch's users with their cohort date and the one stored before (``previous_date``, NULL for new users)."""
    first = new.groupBy("user_id").agg(F.min("event_date").alias("first_date"))
    stored = store.read("cohorts")
    if stored is None:
        return first.select("user_id", F.col("first_date").alias("cohort_date"), F.lit(None).cast("date").alias("previous_date"))
    known = stored.groupBy("user_id").agg(F.min("cohort_date").alias("previous_date"))
    return first.join(known, "user_id", "left").select(
        "user_id", F.least("first_date", "previous_date").alias("cohort_date"), "previous_date")


def _changes(store: LastingTables, new: DataFrame, users: DataFrame) -> DataFrame:
    """What the batch changes in the figures of each cohort, date and type."""
    days = {r[0] for r in new.select("event_date").distinct().collect()}
    seen = _activity(store, days.__contains__)
    added = new.join(users.select("user_id", "cohort_date"), "user_id")
    if seen is None:
        added = added.withColumn("users", F.lit(1))
    else:
        added = added.join(seen.select(*KEYS, F.lit(0).alias("users")), KEYS, "left").withColumn("users", F.coalesce("users", F.lit(1)))
    changes = added.select("cohort_date", "event_date", "event_type", "users", "points", "actions")
    moved = users.filter("cohort_date < previous_date")
    since = moved.agg(F.min("previous_date")).first()[0]
    earlier = _activity(store, lambda day: day >= since) if since else None
    if earlier is not None:
        sides = F.explode(F.array(F.struct(F.col("previous_date").alias("cohort"), F.lit(-1).alias("sign")),
                                  F.struct(F.col("cohort_date").alias("cohort"), F.lit(1).alias("sign"))))
        changes = changes.unionByName(earlier.join(moved, "user_id").withColumn("_side", sides).select(
            F.col("_side.cohort").alias("cohort_date"), "event_date", "event_type", F.col("_side.sign").alias("users"),
            (F.col("points") * F.col("_side.sign")).alias("points"), (F.col("actions") * F.col("_side.sign")).alias("actions")))
    return changes.groupBy("cohort_date", "event_date", "event_type").agg(
        *[F.sum(c).alias(name) for c, name in zip(("users", "points", "actions"), FIGURES)])


def add_activity(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Add one micro-batch of actions to the tables in ``folder``, once."""
    spark, store = batch.sparkSession, LastingTables(batch.sparkSession, folder)
    if batch_id <= store.facts.get("batch", -1) or batch.isEmpty():
        return
    files = write_by_date(store, "activity", batch.groupBy("user_id", utc_date("event_time").alias("event_date"), "event_type").agg(
        F.sum("points_spent").alias("points"), F.count(F.lit(1)).alias("actions")).withColumn("day", F.col("event_date")))
    new = spark.read.parquet(*files)
    users = spark.read.parquet(write_snapshot(_user_cohorts(store, new), store.new_files("batch_users")))
    cohorts = write_snapshot(users.filter("previous_date is null or cohort_date < previous_date"), store.new_files("cohorts"))
    figures = write_snapshot(_changes(store, new, users), store.new_files("figures"))
    store.commit(f"batch {batch_id}", appended={"activity": files, "cohorts": cohorts, "figures": figures},
                 facts={**store.facts, "batch": batch_id})


def cohort_figures(spark: SparkSession, folder: str) -> DataFrame | None:
    """Distinct users, points and actions per cohort, date and type; None before the first batch."""
    figures = LastingTables(spark, folder).read("figures")
    if figures is None:
        return None
    return figures.groupBy("cohort_date", "event_date", "event_type").agg(
        *[F.sum(name).alias(name) for name in FIGURES]).filter("actions > 0")


def stored_retention(spark: SparkSession, folder: str, lo: int = 1, hi: int = 7) -> DataFrame | None:
    """Retention per cohort from the stored activity; None before the first batch."""
    activity = LastingTables(spark, folder).read("activity")
    if activity is None:
        return None
    return retention_of_days(activity.select(F.col("user_id").alias("_u"), F.col("event_date").alias("_d")).distinct(), lo, hi)
