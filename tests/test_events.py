"""Retention, mergeable rollups and inactivity on hand-made events."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kiln.operators import events as ev

TODAY = datetime(2024, 3, 20, 12, 0, 0)
ACTIVE_DAYS = {1: [-10, -7, -5, -3, 0], 2: [-10, -7, -5, -1, 0], 3: [-10, -7, -3, 0],
               4: [-5, -1], 5: [-3, -1], 6: [0, 0]}


def action_rows():
    rows = []
    for user, days in ACTIVE_DAYS.items():
        for i, d in enumerate(days):
            kind = "purchase" if i % 2 == 0 else "view_item"
            rows.append((user, kind, 10 * (i + 1) if kind == "purchase" else 0,
                         TODAY + timedelta(days=d, minutes=i)))
    return rows


def actions(spark, rows=None):
    return spark.createDataFrame(rows or action_rows(),
                                 "user_id bigint, event_type string, points_spent bigint, "
                                 "event_time timestamp")


def test_retention_fixture(spark):
    got = {r.cohort_date: (r.cohort_size, r.returned_users, r.retention_pct)
           for r in ev.cohort_retention(actions(spark)).collect()}
    d = TODAY.date()
    assert got == {d - timedelta(days=10): (3, 3, 100.0), d - timedelta(days=5): (1, 1, 100.0),
                   d - timedelta(days=3): (1, 1, 100.0), d: (1, 0, 0.0)}


def test_return_on_day_seven_counts_day_eight_does_not(spark):
    rows = [(1, "login", 0, TODAY), (1, "login", 0, TODAY + timedelta(days=7)),
            (2, "login", 0, TODAY), (2, "login", 0, TODAY + timedelta(days=8)),
            (3, "login", 0, TODAY), (3, "login", 0, TODAY + timedelta(hours=2))]
    out = ev.cohort_retention(actions(spark, rows)).collect()
    assert [(r.cohort_size, r.returned_users, r.retention_pct) for r in out] == [(3, 1, 33.33)]


def test_retention_from_sets_agrees(spark):
    df = actions(spark)
    direct = sorted(tuple(r) for r in ev.cohort_retention(df).collect())
    from_sets = ev.retention_from_sets(ev.cohort_sets(ev.first_activity(df)), ev.day_sets(df))
    assert sorted(tuple(r) for r in from_sets.select(
        "cohort_date", "cohort_size", "returned_users", "retention_pct").collect()) == direct


def test_rollup_fixture(spark):
    df = actions(spark)
    daily = ev.daily_rollup(df)
    assert daily.count() == len({(TODAY.date() + timedelta(days=d), k)
                                 for u, days in ACTIVE_DAYS.items()
                                 for k, d in [("purchase" if i % 2 == 0 else "view_item", d)
                                              for i, d in enumerate(days)]})
    totals = daily.agg(F.sum("actions"), F.sum("points_total")).first()
    assert totals[0] == 20
    today = daily.filter((F.col("event_date") == TODAY.date()) & (F.col("event_type") == "purchase"))
    assert today.first().unique_users == 3


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=4), min_size=20, max_size=20))
def test_merged_states_equal_direct_aggregation_for_any_split(spark, batch_of):
    rows = action_rows()
    # the extreme ids of the stored range (0 and the 32-bit unsigned maximum) as extra users
    rows += [(0, "login", 1, TODAY), (4294967295, "login", 4294967295, TODAY)]
    batch_of = batch_of + [0, 4]
    states = None
    for b in sorted(set(batch_of)):
        part = [r for r, k in zip(rows, batch_of) if k == b]
        s = ev.rollup_states(actions(spark, part))
        states = s if states is None else states.unionByName(s)
    merged = sorted(tuple(r) for r in ev.merge_rollup(states, ["event_date", "event_type"]).select(
        "event_date", "event_type", "unique_users", "points_total", "actions").collect())
    direct = sorted(tuple(r) for r in ev.daily_rollup(actions(spark, rows)).select(
        "event_date", "event_type", "unique_users", "points_total", "actions").collect())
    assert merged == direct
    rows_states = None
    for b in sorted(set(batch_of)):
        part = [r for r, k in zip(rows, batch_of) if k == b]
        s = ev.rollup_states(actions(spark, part), sets="rows")
        rows_states = s if rows_states is None else rows_states.unionByName(s)
    assert sorted(tuple(r) for r in ev.merge_rollup(rows_states, ["event_date", "event_type"]).select(
        "event_date", "event_type", "unique_users", "points_total", "actions").collect()) == direct
    by_type = sorted(tuple(r) for r in ev.merge_rollup(states, ["event_type"]).collect())
    want = actions(spark, rows).groupBy("event_type").agg(
        F.count_distinct("user_id"), F.sum("points_spent"), F.count(F.lit(1))).collect()
    assert by_type == sorted(tuple(r) for r in want)


def docs(spark, rows):
    return spark.createDataFrame(
        rows, "user_id bigint, event_type string, event_time timestamp, "
              "user_info struct<email:string, registration_date:timestamp>")


def test_inactive_users_cutoffs(spark):
    reg_old = (None, datetime(2023, 12, 1))
    rows = [
        (123, "login", datetime(2024, 1, 10), ("a@x.example", datetime(2023, 12, 1))),
        (124, "login", datetime(2024, 1, 22), reg_old),     # exactly at the 14-day midnight: active
        (125, "login", datetime(2024, 1, 21, 23, 59), reg_old),
        (126, "login", datetime(2024, 1, 5), None),         # no registration date: never inactive
        (127, "login", datetime(2024, 1, 1), ("b@x.example", datetime(2024, 1, 6))),  # at the 30-day midnight
        (128, "login", datetime(2024, 1, 2), ("c@x.example", datetime(2023, 1, 1))),
        (128, "view", datetime(2024, 1, 3), ("c@x.example", datetime(2022, 1, 1))),
    ]
    out = ev.inactive_users(docs(spark, rows), date(2024, 2, 5)).collect()
    got = {r.user_id: r.registration_date for r in out}
    assert set(got) == {123, 125, 128}
    assert got[128] == datetime(2023, 1, 1)


def test_utc_dates_do_not_follow_the_session_zone(spark, sf001):
    from kiln.plans.actions import COHORT_RETENTION_SQL, DAILY_ACTION_ROLLUP_SQL, cohort_retention, daily_action_rollup
    from oracle import assert_matches
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_matches(cohort_retention(spark, sf001), sf001, COHORT_RETENTION_SQL)
        assert_matches(daily_action_rollup(spark, sf001), sf001, DAILY_ACTION_ROLLUP_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
