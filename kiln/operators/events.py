"""Event analytics: cohort retention, mergeable daily states, sessions, inactivity.

Exact distinct users are carried as bucketed bitmaps (``bitmap_*``
functions): a user id maps to a (bucket, bit) pair, each state row holds
one bucket's bitmap, and states merge by OR-ing bitmaps of the same bucket.
Unions, intersections and counts stay exact for any split of the input,
unlike a sketch.
"""

from __future__ import annotations

import calendar
from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.dates import utc_date


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def user_days(events: DataFrame, user: str, ts: str) -> DataFrame:
    """Distinct (user, UTC date) pairs; a partial aggregate absorbs hot users."""
    return (events.select(F.col(user).alias("_u"), utc_date(ts).alias("_d"))
            .filter(F.col("_u").isNotNull() & F.col("_d").isNotNull()).distinct())


def _retention_pct(returned: Column, size: Column) -> Column:
    return F.bround(F.try_divide(returned * F.lit(100.0), size), 2)


def cohort_retention(events: DataFrame, user: str = "user_id", ts: str = "event_time",
                     lo: int = 1, hi: int = 7) -> DataFrame:
    """Retention by first-activity cohort.

    A user's cohort is the UTC date of their first event. Per cohort:
    ``cohort_size``, ``returned_users`` (cohort users active on a date
    ``lo``..``hi`` days after the cohort date, inclusive) and
    ``retention_pct`` (2 places, half to even). Day 0 is not a return.

    The raw rows are first reduced to distinct user-days; the cohort date
    comes from a window per user over those, so there is no join.
    """
    return retention_of_days(user_days(events, user, ts), lo, hi)


def retention_of_days(days: DataFrame, lo: int = 1, hi: int = 7) -> DataFrame:
    """:func:`cohort_retention` from distinct pairs of user ``_u`` and UTC date ``_d``."""
    w = Window.partitionBy("_u")
    flagged = days.withColumn("_c", F.min("_d").over(w)).withColumn(
        "_gap", F.datediff("_d", "_c"))
    per_user = flagged.groupBy("_u", "_c").agg(
        F.max(F.col("_gap").between(lo, hi).cast("int")).alias("_ret"))
    out = per_user.groupBy(F.col("_c").alias("cohort_date")).agg(
        F.count(F.lit(1)).alias("cohort_size"),
        F.sum("_ret").cast("bigint").alias("returned_users"))
    return out.withColumn("retention_pct", _retention_pct(F.col("returned_users"),
                                                          F.col("cohort_size")))


def user_bits(user: Column | str) -> tuple[Column, Column]:
    """(bucket, bit position) of a user id for the bitmap states."""
    u = _col(user)
    return F.bitmap_bucket_number(u), F.bitmap_bit_position(u)


def day_sets(events: DataFrame, user: str = "user_id", ts: str = "event_time") -> DataFrame:
    """Per UTC date and bitmap bucket, the set of active users."""
    active = (events.filter(F.col(user).isNotNull() & F.col(ts).isNotNull())
              .select(utc_date(ts).alias("event_date"), F.col(user).alias("_u")).distinct())
    bucket, bit = user_bits("_u")
    return active.groupBy("event_date", bucket.alias("bucket")).agg(
        F.bitmap_construct_agg(bit).alias("users"))


def first_activity(events: DataFrame, user: str = "user_id", ts: str = "event_time") -> DataFrame:
    """Per user the UTC date of the first event."""
    return (events.filter(F.col(user).isNotNull() & F.col(ts).isNotNull())
            .groupBy(user).agg(utc_date(F.min(ts)).alias("cohort_date")))


def cohort_sets(first: DataFrame, user: str = "user_id") -> DataFrame:
    """Per cohort date and bucket, the set of users whose first day it is."""
    bucket, bit = user_bits(user)
    return first.groupBy("cohort_date", bucket.alias("bucket")).agg(
        F.bitmap_construct_agg(bit).alias("users"))


def retention_from_sets(cohorts: DataFrame, days: DataFrame, lo: int = 1, hi: int = 7) -> DataFrame:
    """Cohort retention from stored user sets.

    ``cohorts``: ``(cohort_date, bucket, users)`` first-day sets; ``days``:
    ``(event_date, bucket, users)`` daily active sets. For each cohort the
    active sets of days ``lo``..``hi`` after it are OR-ed and AND-ed with the
    cohort set; bitmap counts give exact sizes. Work grows with
    (dates x buckets), not with events.
    """
    offsets = F.explode(F.sequence(F.lit(lo), F.lit(hi)))
    wanted = cohorts.select("cohort_date", "bucket", offsets.alias("_k")).withColumn(
        "event_date", F.date_add("cohort_date", F.col("_k")))
    active = (wanted.join(days, ["event_date", "bucket"], "inner")
              .groupBy("cohort_date", "bucket").agg(F.bitmap_or_agg("users").alias("_active")))
    # AND of the cohort set with the active set: both rows of a bucket meet in
    # one group; a bucket with only the cohort row has no returners.
    pair = cohorts.select("cohort_date", "bucket", "users").unionByName(
        active.select("cohort_date", "bucket", F.col("_active").alias("users")))
    met = pair.groupBy("cohort_date", "bucket").agg(
        F.bitmap_and_agg("users").alias("_and"), F.count(F.lit(1)).alias("_n"))
    returned = met.groupBy("cohort_date").agg(F.sum(
        F.when(F.col("_n") == 2, F.bitmap_count("_and")).otherwise(0)).cast("bigint")
        .alias("returned_users"))
    size = cohorts.groupBy("cohort_date").agg(
        F.sum(F.bitmap_count("users")).cast("bigint").alias("cohort_size"))
    out = size.join(returned, "cohort_date", "left").select(
        "cohort_date", "cohort_size", F.coalesce("returned_users", F.lit(0)).alias("returned_users"))
    return out.withColumn("retention_pct", _retention_pct(F.col("returned_users"),
                                                          F.col("cohort_size")))


def rollup_states(events: DataFrame, user: str = "user_id", ts: str = "event_time",
                  event_type: str = "event_type", points: str = "points_spent",
                  sets: str = "bitmap") -> DataFrame:
    """Partial states per UTC date, event type and bitmap bucket.

    ``users`` is the bucket's bitmap of distinct users, ``points_sum`` and
    ``actions`` are plain sums; all three merge by OR and addition. Bitmaps
    suit dense integer ids; with ``sets="rows"`` the state keeps one row per
    (date, type, user) instead, which suits sparse or text ids.
    """
    if sets == "rows":
        return (events.groupBy(utc_date(ts).alias("event_date"),
                               F.col(event_type).alias("event_type"), F.col(user).alias("user"))
                .agg(F.sum(F.col(points).cast("bigint")).alias("points_sum"),
                     F.count(F.lit(1)).alias("actions")))
    # A hash aggregate first reduces the raw rows to one row per user, day and
    # type (a hot user collapses map-side); only those rows are folded into
    # bitmaps, an aggregate Spark runs by sorting.
    per_user = events.groupBy(utc_date(ts).alias("event_date"), F.col(event_type).alias("event_type"),
                              F.col(user).alias("_u")).agg(
        F.sum(F.col(points).cast("bigint")).alias("_p"), F.count(F.lit(1)).alias("_a"))
    bucket, bit = user_bits("_u")
    return (per_user.groupBy("event_date", "event_type", bucket.alias("bucket"))
            .agg(F.bitmap_construct_agg(bit).alias("users"),
                 F.sum("_p").alias("points_sum"), F.sum("_a").alias("actions")))


def merge_rollup(states: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial states to one row per ``keys``: exact distinct users, sums.

    Bitmaps of the same bucket are OR-ed (a user seen on several days or in
    several batches counts once); bucket counts are then added. Row states
    (one row per user) are counted distinct instead.
    """
    if "user" in states.columns:
        return states.groupBy(*keys).agg(
            F.count_distinct("user").alias("unique_users"),
            F.sum("points_sum").cast("bigint").alias("points_total"),
            F.sum("actions").cast("bigint").alias("actions"))
    per_bucket = states.groupBy(*keys, "bucket").agg(
        F.bitmap_count(F.bitmap_or_agg("users")).alias("_u"),
        F.sum("points_sum").alias("_p"), F.sum("actions").alias("_a"))
    return per_bucket.groupBy(*keys).agg(
        F.sum("_u").cast("bigint").alias("unique_users"),
        F.sum("_p").cast("bigint").alias("points_total"),
        F.sum("_a").cast("bigint").alias("actions"))


def daily_rollup(events: DataFrame, user: str = "user_id", ts: str = "event_time",
                 event_type: str = "event_type", points: str = "points_spent") -> DataFrame:
    """Per UTC date and type: distinct users, exact points total and row count."""
    return events.groupBy(utc_date(ts).alias("event_date"), F.col(event_type).alias("event_type")).agg(
        F.count_distinct(user).alias("unique_users"),
        F.sum(F.col(points).cast("bigint")).alias("points_total"),
        F.count(F.lit(1)).alias("actions"))


def daily_event_counts(events: DataFrame, ts: Column, event_id: str = "event_id") -> DataFrame:
    """Non-NULL event ids per date (one NULL-date row for unparsed times)."""
    return events.groupBy(utc_date(ts).alias("event_date")).agg(
        F.count(event_id).alias("events"))


def unique_sessions(events: DataFrame, session: str = "session_id",
                    by: Sequence[str] = ()) -> DataFrame:
    """Distinct sessions overall, or per ``by`` key."""
    agg = F.count_distinct(session).alias("sessions")
    return events.groupBy(*by).agg(agg) if by else events.agg(agg)


def session_event_counts(events: DataFrame, user: str = "user_id",
                         session: str = "session_id") -> DataFrame:
    """Rows per (user, session)."""
    return events.groupBy(user, session).agg(F.count(F.lit(1)).alias("events"))


def session_durations(events: DataFrame, ts: Column, user: str = "user_id",
                      session: str = "session_id") -> DataFrame:
    """Per (user, session): first and last time and whole seconds between them."""
    out = events.groupBy(user, session).agg(F.min(ts).alias("session_start"),
                                            F.max(ts).alias("session_end"))
    seconds = F.unix_timestamp("session_end") - F.unix_timestamp("session_start")
    return out.withColumn("duration_seconds", seconds.cast("bigint"))


def average_session_duration(sessions: DataFrame, duration: str = "duration_seconds") -> DataFrame:
    """Mean session duration over sessions that have one, 2 places half up."""
    return sessions.agg(F.round(F.avg(duration), 2).alias("avg_duration_seconds"))


def purchase_summary(events: DataFrame, event_type: str = "event_type", amount: str = "amount",
                     purchase: str = "purchase") -> DataFrame:
    """Count, sum and mean of non-NULL amounts of purchase rows, in one pass."""
    rows = events.filter(F.col(event_type) == purchase)
    return rows.agg(F.count(amount).alias("purchases"), F.sum(amount).alias("total_amount"),
                    F.avg(amount).alias("avg_amount"))


def utc_instant(moment: datetime | date) -> Column:
    """A TIMESTAMP literal for a UTC moment (naive values are read as UTC),
    independent of the session time zone."""
    if not isinstance(moment, datetime):
        moment = datetime.combine(moment, datetime.min.time())
    if moment.tzinfo is not None:
        moment = moment.astimezone(timezone.utc).replace(tzinfo=None)
    micros = calendar.timegm(moment.timetuple()) * 1_000_000 + moment.microsecond
    return F.timestamp_micros(F.lit(micros))


def _midnight(day: date, minus_days: int) -> Column:
    return utc_instant(day - timedelta(days=minus_days))


def inactive_users(events: DataFrame, as_of: date, user: str = "user_id", ts: str = "event_time",
                   registration: str = "user_info.registration_date",
                   age_days: int = 30, idle_days: int = 14) -> DataFrame:
    """Users registered before midnight of ``as_of - age_days`` and last active
    before midnight of ``as_of - idle_days`` (both strict).

    The registration date is the one on the user's earliest event that
    carries one (smallest date on ties); users without one are never
    inactive. One pass: ``groupBy(user)`` with ``max`` and ``min_by``.
    """
    reg = F.col(registration)
    per_user = events.groupBy(user).agg(
        F.max(ts).alias("last_activity"),
        F.min_by(reg, F.when(reg.isNotNull(), F.struct(F.col(ts), reg))).alias("registration_date"))
    return per_user.filter(
        (F.col("registration_date") < _midnight(as_of, age_days))
        & (F.col("last_activity") < _midnight(as_of, idle_days))
    ).select(user, "registration_date", "last_activity")


def archive_moves(events: DataFrame, until: date, after: date | None = None, user: str = "user_id", ts: str = "event_time",
                  registration: str = "user_info.registration_date", age_days: int = 30, idle_days: int = 14) -> DataFrame:
    """When daily runs would archive each user, from the day after ``after`` to ``until``.

    A run archives a user as :func:`inactive_users` finds them, among events before
    its midnight that no earlier run has archived; a user who comes back is
    judged by the new events alone. Returns ``run_date`` and the dates ``since``
    to ``upto`` of the events moved, with their number ``docs``. Events are first
    reduced to one row per user and day, so a user's history is folded in one
    pass however busy the user is.
    """
    reg = F.col(registration)
    days = events.groupBy(user, utc_date(ts).alias("day")).agg(
        F.count(F.lit(1)).alias("docs"), utc_date(F.min_by(reg, F.when(reg.isNotNull(), F.struct(F.col(ts), reg)))).alias("reg"))
    days = days.filter(F.col("day") < F.lit(until)).groupBy(user).agg(F.array_sort(F.collect_list(F.struct("day", "docs", "reg"))).alias("days"))

    def due(day: str) -> str:
        return f"date_add(s.upto, {idle_days + 1}) <= {day} and date_add(s.reg, {age_days + 1}) <= {day}"

    first = f"date '{after + timedelta(days=1)}'" if after else "cast(null as date)"
    moved = (f"concat(s.moves, array(named_struct('run_date', greatest(date_add(s.upto, {idle_days + 1}), "
             f"date_add(s.reg, {age_days + 1}), {first}), 'since', s.since, 'upto', s.upto, 'docs', s.docs)))")
    moves = F.expr(f"""aggregate(days,
        named_struct('since', cast(null as date), 'upto', cast(null as date), 'reg', cast(null as date), 'docs', 0L,
                     'moves', cast(array() as array<struct<run_date: date, since: date, upto: date, docs: bigint>>)),
        (s, e) -> if({due('e.day')},
            named_struct('since', e.day, 'upto', e.day, 'reg', e.reg, 'docs', e.docs, 'moves', {moved}),
            named_struct('since', coalesce(s.since, e.day), 'upto', e.day, 'reg', coalesce(s.reg, e.reg),
                         'docs', s.docs + e.docs, 'moves', s.moves)),
        s -> if({due(f"date '{until}'")}, {moved}, s.moves))""")
    return days.select(user, F.explode(moves).alias("m")).select(user, "m.*")


def expire_rows(table: DataFrame, ts: Column, days: int, as_of: datetime) -> DataFrame:
    """Keep rows with ``ts + days > as_of``; the rest have expired."""
    age = F.unix_micros(utc_instant(as_of)) - F.unix_micros(ts)
    return table.filter(age < F.lit(days * 86_400_000_000))
