"""Daily runs over lasting tables: one pass over many days equals one run after the other, and a plain version."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from kiln.functions.dates import utc_date
from kiln.plans import activity, products, users
from kiln.session import run_dir
from kiln.sources import read_table
from kiln.sources.store import LastingTables
from kiln.streaming import action_store, rollup
from oracle import assert_matches


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_stale_run_cannot_commit(spark):
    folder = run_dir(spark, "store")
    first, second = LastingTables(spark, folder), LastingTables(spark, folder)
    path = first.new_files("t")
    spark.range(3).write.parquet(path)
    assert first.read("t") is None
    first.commit("a", appended={"t": path}, facts={"n": 3})
    with pytest.raises(RuntimeError):
        second.commit("b")
    again = LastingTables(spark, folder)
    assert (again.run, again.facts, again.read("t").count()) == ("a", {"n": 3}, 3)


def test_product_runs_equal_a_plain_loop(spark, data_root):
    base = f"{data_root}/odd"
    drops = read_table(spark, base, "product_csv", storage_order=True)
    table, expected, by_day = {}, [], defaultdict(list)
    for row in products.parse_drops(drops).collect():
        by_day[row.load_date].append(row)
    for day in sorted(by_day):
        rows = sorted(by_day[day], key=lambda r: r._row)
        good = [r for r in rows if not r.reject_reason]
        ids, known = {r.id for r in good}, set(table)
        table |= {r.id: (r.price, r.category or "Unknown") for r in good}
        groups = defaultdict(list)
        for price, category in table.values():
            groups[category].append(price)
        weight = Decimal(0)
        for prices in groups.values():
            priced = [p for p in prices if p is not None]
            weight += Decimal(len(prices)) * sum(priced) / len(priced) if priced else 0
        expected.append((day, len(rows), len(rows) - len(good), len(ids - known), len(ids & known), len(table),
                         sum(p is None or p <= 0 for p, _ in table.values()),
                         (weight / max(1, len(table))).quantize(Decimal("0.01"), ROUND_HALF_UP)))
    store = LastingTables(spark, run_dir(spark, "products"))
    for until in (date(2024, 1, 2), date(2024, 1, 3), date(2024, 3, 31), date(2024, 3, 31)):
        products.run_product_loads(store, drops.filter(F.col("load_date") <= F.lit(until)))
    assert rows_of(store.read("run_log")) == sorted(expected, key=str) and store.version == 3
    loaded = products.loaded_products(spark, base).drop("created_at")
    assert rows_of(store.read("products").drop("created_at")) == rows_of(loaded)
    created = store.read("products").groupBy("id").agg(F.min(utc_date("created_at"))).collect()
    firsts = {r.id: day for day in sorted(by_day, reverse=True) for r in by_day[day] if not r.reject_reason}
    assert dict(map(tuple, created)) == firsts


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audit_runs_match_sql_for_any_split(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    assert_matches(users.audit_daily_runs(spark, base), base, users.AUDIT_DAILY_RUNS_SQL)
    changes, store = read_table(spark, base, "user_changes"), LastingTables(spark, run_dir(spark, "audits"))
    for until in (date(2024, 1, 9), date(2024, 2, 20), date(2024, 2, 20), date(2024, 12, 31)):
        users.run_audits(store, changes.filter(utc_date("changed_at") <= F.lit(until)))
    assert store.version == 3
    assert_matches(store.read("users_audit"), base, users.AUDIT_DAILY_RUNS_SQL)


def plain_archive(docs):
    """One run after the other over plain lists."""
    live, archive, log = [], [], []
    moments = [d.event_time for d in docs]
    day = min(moments).date() + timedelta(days=1)
    while day <= max(moments).date() + timedelta(days=1):
        midnight = datetime(day.year, day.month, day.day)
        gone = {id(d) for d in archive}
        live = [d for d in docs if d.event_time < midnight and id(d) not in gone]
        users_docs = defaultdict(list)
        for d in live:
            users_docs[d.user_id].append(d)
        moved = []
        for rows in users_docs.values():
            dated = [(d.event_time, d.user_info.registration_date) for d in rows if d.user_info and d.user_info.registration_date]
            if (dated and min(dated)[1] < midnight - timedelta(days=30)
                    and max(d.event_time for d in rows) < midnight - timedelta(days=14)):
                moved.append(rows)
        archive += [d for rows in moved for d in rows]
        count = sum(map(len, moved))
        log.append((day, len(moved), count, len(archive), len(live) - count))
        day += timedelta(days=1)
    return sorted(log, key=str)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_archive_runs_equal_a_plain_loop(spark, data_root, scale):
    docs = read_table(spark, f"{data_root}/{scale}", "activity_docs").select(*activity.DOC_COLUMNS)
    # The driver's local time zone is not UTC on every machine.
    naive = docs.withColumn("event_time", F.col("event_time").cast("timestamp_ntz")).withColumn(
        "user_info", F.when(F.col("user_info").isNotNull(), F.struct(
            F.col("user_info.registration_date").cast("timestamp_ntz").alias("registration_date"))))
    expected = plain_archive(naive.collect())
    assert rows_of(activity.archive_daily_runs(spark, f"{data_root}/{scale}")) == expected
    assert any(users for _, users, *_ in expected)
    store = LastingTables(spark, run_dir(spark, "archive"))
    for i, until in enumerate((date(2024, 2, 20), date(2024, 3, 9), date(2024, 3, 9), None)):
        activity.run_archives(store, docs if i == 0 else docs.limit(0), until)
    assert rows_of(store.read("run_log")) == expected and store.version == 3
    assert store.read("live").count() + store.read("archive").count() == docs.count()


def test_action_store_keeps_states_when_actions_expire(spark):
    rows = [(1, "login", 0, datetime(2024, 1, 1, 12)), (1, "login", 0, datetime(2024, 1, 1, 12)), (2, "login", 5, datetime(2024, 3, 1)),
            (3, "login", 7, datetime(2024, 3, 1, 8))]
    batches = [spark.createDataFrame(rows[:2], rollup.ACTION_SCHEMA), spark.createDataFrame(rows[2:], rollup.ACTION_SCHEMA)]
    folder = run_dir(spark, "actions")
    for number, batch in [(0, batches[0]), (0, batches[0]), (1, batches[1]), (1, batches[1])]:  # each is repeated after a restart
        action_store.add_actions(batch, number, folder)

    def figures():
        return rows_of(action_store.daily_figures(spark, folder).select(
            "event_date", "unique_users", "points_total", "actions", "raw_rows"))

    old, new = (date(2024, 1, 1), 1, 0, 2), (date(2024, 3, 1), 2, 12, 2)
    assert figures() == [(*old, 2), (*new, 2)]
    for _ in range(2):
        # Thirty days after its midnight an action is gone; one eight hours later stays.
        action_store.expire(spark, folder, datetime(2024, 3, 31))
        assert figures() == [(*old, 0), (*new, 1)]
    action_store.expire(spark, folder, datetime(2024, 6, 29))
    assert figures() == [(*new, 0)]
    action_store.expire(spark, folder, datetime(2025, 6, 29))
    assert action_store.daily_figures(spark, folder) is None


def test_expiry_of_all_actions_of_the_limits_date(spark):
    folder = run_dir(spark, "actions")
    rows = [(1, "login", 2, datetime(2024, 1, 1, 6)), (2, "login", 3, datetime(2024, 1, 31, 12))]
    action_store.add_actions(spark.createDataFrame(rows, rollup.ACTION_SCHEMA), 0, folder)
    for as_of, raw_rows in ((datetime(2024, 1, 31, 12), [0, 1]), (datetime(2024, 3, 1, 18), [0, 0])):
        action_store.expire(spark, folder, as_of)
        got = action_store.daily_figures(spark, folder).orderBy("event_date").collect()
        assert [r.raw_rows for r in got] == raw_rows and [r.points_total for r in got] == [2, 3]
