"""Properties over generated rows: idempotent upserts, lossless archival, row-count-
preserving imputation, and whole-table order that equals a single window."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from kiln.operators import cleaning as cl
from kiln.operators import events as ev
from kiln.operators.ordering import ordered_lag, ordered_rank
from kiln.operators.tables import archive_inactive, upsert
from kiln.operators.events import utc_instant

SETTINGS = settings(max_examples=6, deadline=None)

keyed_rows = st.lists(st.tuples(st.integers(0, 5), st.one_of(st.none(), st.text("ab ", max_size=3)),
                                st.integers(0, 3), st.integers(0, 1000)),
                      min_size=1, max_size=25)


@SETTINGS
@given(keyed_rows, keyed_rows)
def test_upsert_twice_equals_once(spark, first, second):
    schema = "id int, v string, load_date int, seq int"
    a = spark.createDataFrame(first, schema)
    b = spark.createDataFrame(second, schema)
    now = utc_instant(datetime(2024, 1, 1))
    once = upsert(upsert(None, a, ["id"], ["load_date", "seq"], {"created_at": now}),
                  b, ["id"], ["load_date", "seq"], {"created_at": now})
    twice = upsert(once, b, ["id"], ["load_date", "seq"], {"created_at": now})
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)
    ids = {r[0] for r in first} | {r[0] for r in second}
    assert once.count() == len(ids)
    # the last row of the second load wins for every id it carries
    for r in once.collect():
        mine = [x for x in second if x[0] == r.id]
        if mine:
            last = max(mine, key=lambda x: (x[2], x[3]))
            if [x for x in mine if (x[2], x[3]) == (last[2], last[3])] == [last]:
                assert r.v == last[1]


docs_rows = st.lists(st.tuples(st.integers(1, 6), st.integers(-60, 0),
                               st.one_of(st.none(), st.integers(-400, -1))),
                     min_size=1, max_size=30)


@SETTINGS
@given(docs_rows)
def test_live_plus_archive_equals_input(spark, rows):
    base = datetime(2024, 3, 1)
    data = [(u, "login", base + timedelta(days=d),
             None if r is None else ("x@y", base + timedelta(days=r))) for u, d, r in rows]
    docs = spark.createDataFrame(data, "user_id bigint, event_type string, event_time timestamp, "
                                       "user_info struct<email:string, registration_date:timestamp>")
    users = ev.inactive_users(docs, date(2024, 3, 2))
    archived, live = archive_inactive(docs, users)
    assert sorted(map(str, archived.unionByName(live).collect())) == sorted(map(str, docs.collect()))
    inactive = {r.user_id for r in users.collect()}
    assert {r.user_id for r in archived.collect()} <= inactive
    assert not ({r.user_id for r in live.collect()} & inactive)


sales_rows = st.lists(st.tuples(st.sampled_from(["A", "B"]), st.one_of(st.none(), st.sampled_from(["i1", "i2"])),
                                st.one_of(st.none(), st.sampled_from([1.0, 2.0, 0.0])),
                                st.one_of(st.none(), st.integers(0, 4)),
                                st.one_of(st.none(), st.sampled_from([2.0, 4.0, 5.5]))),
                      min_size=1, max_size=30)


@SETTINGS
@given(sales_rows)
def test_imputation_keeps_row_count(spark, rows):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                               "row_id int, category string, item string, price_per_unit double, "
                               "quantity int, total_spent double")
    catalog = cl.build_catalog(df, ["category", "item", "price_per_unit"])
    out = cl.impute_unit_price(cl.impute_quantity(cl.impute_total(cl.impute_item(df, catalog), catalog)))
    assert out.count() == len(rows)
    # imputation only fills gaps: known values never change
    got = {r.row_id: tuple(r)[1:] for r in out.collect()}
    for i, before in enumerate(rows):
        assert all(b is None or b == a for b, a in zip(before, got[i]))


series = st.lists(st.tuples(st.integers(0, 40), st.one_of(st.none(), st.floats(-50, 50, allow_nan=False))),
                  min_size=1, max_size=40, unique_by=lambda t: t[0])


@SETTINGS
@given(series, st.integers(1, 6))
def test_ordered_lag_and_rank_equal_one_window(spark, rows, ranges):
    df = spark.createDataFrame(rows, "period int, value double")
    got = ordered_lag(df, "period", "value", "prev_value", ranges=ranges).withColumn(
        "change", F.col("value") - F.col("prev_value"))
    got = ordered_rank(got, "change", "change_rank", ranges=ranges)
    w = Window.orderBy("period")
    want = df.withColumn("prev_value", F.lag("value").over(w)).withColumn(
        "change", F.col("value") - F.col("prev_value")).withColumn(
        "change_rank", F.rank().over(Window.orderBy(F.col("change").desc_nulls_last())))
    cols = ["period", "value", "prev_value", "change", "change_rank"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=str) == sorted(
        map(tuple, want.select(*cols).collect()), key=str)


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 30), st.sampled_from(["a", "b", None])),
                min_size=1, max_size=30, unique_by=lambda t: t[1]), st.integers(1, 5))
def test_partitioned_lag_equals_window(spark, rows, ranges):
    df = spark.createDataFrame(rows, "user_id int, change_id int, role string")
    got = ordered_lag(df, "change_id", ["role"], partition=["user_id"], ranges=ranges)
    want = df.withColumn("prev_role", F.lag("role").over(Window.partitionBy("user_id").orderBy("change_id")))
    assert sorted(map(tuple, got.select("user_id", "change_id", "role", "prev_role").collect()), key=str) == \
        sorted(map(tuple, want.collect()), key=str)


def test_hot_key_is_split_over_ranges(spark):
    # one user holds most of the changes; its rows fall into many ranges (tasks)
    rows = [(1, i, "a" if i % 3 else "b") for i in range(1000)] + [(2, 1000 + i, "a") for i in range(50)]
    df = spark.createDataFrame(rows, "user_id int, change_id int, role string")
    from kiln.operators.ordering import range_bucket
    buckets = df.filter("user_id = 1").select(range_bucket(df, "change_id", 8).alias("b")).distinct()
    assert buckets.count() >= 6
    got = ordered_lag(df, "change_id", ["role"], partition=["user_id"], ranges=8)
    want = df.withColumn("prev_role", F.lag("role").over(Window.partitionBy("user_id").orderBy("change_id")))
    assert got.select("user_id", "change_id", "role", "prev_role").exceptAll(want).count() == 0
