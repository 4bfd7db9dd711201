"""Upserts, insert-if-absent, audit and archival on hand-made tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from kiln.operators.tables import (apply_audited_updates, audit_changes, delete_where,
                                   insert_if_absent, update_where, upsert)
from kiln.plans.activity import archive_run
from kiln.plans.users import load_users
from kiln.operators.events import utc_instant


def test_upsert_last_row_wins_nulls_overwrite_created_at_kept(spark):
    stored = spark.createDataFrame(
        [(1, "old", 10.0, datetime(2024, 1, 1)), (2, "keep", 20.0, datetime(2024, 1, 1))],
        "id int, name string, price double, created_at timestamp")
    rows = spark.createDataFrame(
        [(1, "new", 11.0, 1, 0), (1, "newer", None, 2, 0), (3, "fresh", 5.0, 1, 0)],
        "id int, name string, price double, load_date int, seq int")
    now = utc_instant(datetime(2024, 6, 1))
    out = {r.id: r for r in upsert(stored, rows.drop("seq"), ["id"], ["load_date"],
                                   preserve={"created_at": now}).collect()}
    assert (out[1].name, out[1].price, out[1].created_at) == ("newer", None, datetime(2024, 1, 1))
    assert (out[2].name, out[2].price) == ("keep", 20.0)
    assert (out[3].name, out[3].created_at) == ("fresh", datetime(2024, 6, 1))
    again = upsert(upsert(stored, rows.drop("seq"), ["id"], ["load_date"], {"created_at": now}),
                   rows.drop("seq"), ["id"], ["load_date"], {"created_at": now})
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.values()))


def test_insert_if_absent_keeps_first_and_never_changes_stored(spark):
    rows = spark.createDataFrame([(1, "a", 2), (1, "b", 1), (2, "c", 5)], "sku int, v string, o int")
    first = insert_if_absent(None, rows, ["sku"], ["o"])
    assert sorted(map(tuple, first.collect())) == [(1, "b", 1), (2, "c", 5)]
    later = spark.createDataFrame([(1, "z", 0), (3, "d", 9)], "sku int, v string, o int")
    assert [tuple(r) for r in insert_if_absent(first, later, ["sku"], ["o"]).collect()] == [(3, "d", 9)]
    assert insert_if_absent(first, rows, ["sku"], ["o"]).count() == 0


def test_update_and_delete_where(spark):
    docs = spark.createDataFrame([(1, "src0", 10), (2, None, None), (3, "src1", 100)],
                                 "doc_id int, source string, n_chars int")
    upd = update_where(docs, F.col("source") == "src0", {"source": F.lit("reviewed")}, flag="flagged")
    assert [(r.source, r.flagged) for r in upd.orderBy("doc_id").collect()] == [
        ("reviewed", True), (None, None), ("src1", None)]
    kept, deleted = delete_where(docs, F.col("n_chars") < 50)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3]
    assert deleted.first().deleted == 1


def test_audited_updates_null_noop_and_flip(spark):
    # made-up user change rows for the test
    t = datetime(2024, 1, 1)
    rows = [(1, 10, "insert", "Ann", "a@x", "viewer", "admin", t),
            (2, 10, "update", "Ann", None, "viewer", "admin", t),            # email to NULL
            (3, 10, "update", "Ann", None, "viewer", None, t),              # no-op
            (4, 10, "update", "Ann ", "b@x", "admin", "hr", t),             # space, NULL to value, role
            (5, 10, "update", "Ann ", "b@x", "viewer", "hr", t),            # flip back
            (6, 11, "insert", None, None, None, None, t),
            (7, 11, "update", None, None, None, "self", t)]                  # NULL to NULL: nothing
    changes = spark.createDataFrame(rows, "change_id bigint, user_id bigint, op string, name string, "
                                          "email string, role string, changed_by string, "
                                          "changed_at timestamp")
    current, audit = apply_audited_updates(changes, "user_id", "change_id", ["name", "email", "role"],
                                           op="op")
    got = sorted((r.change_id, r.field_changed, r.old_value, r.new_value) for r in audit.collect())
    assert got == [(2, "email", "a@x", None), (4, "email", None, "b@x"), (4, "name", "Ann", "Ann "),
                   (4, "role", "viewer", "admin"), (5, "role", "admin", "viewer")]
    assert current.count() == 2
    diff = audit_changes(changes.filter("change_id = 1"), changes.filter("change_id = 5"),
                         ["user_id"], ["name", "email", "role"])
    assert sorted((r.field_changed, r.old_value, r.new_value) for r in diff.collect()) == [
        ("email", "a@x", "b@x"), ("name", "Ann", "Ann ")]


def test_user_load_rejects_and_keeps_id_zero(spark):
    # made-up user drop rows for the test
    drops = spark.createDataFrame(
        [("0", " Zed\t", "30", "Town", date(2024, 1, 1), "f", 0),
         ("5", "", "40", "X", date(2024, 1, 1), "f", 1),
         ("x", "Bad", "1", "X", date(2024, 1, 1), "f", 2),
         ("7", "Old", "forty", "X", date(2024, 1, 1), "f", 3),
         ("7", "First", "20", "", date(2024, 1, 2), "f", 4),
         ("7", "Last", " ", " ", date(2024, 1, 2), "f", 5)],
        "id string, name string, age string, city string, load_date date, _file string, _row bigint")
    table, rejected = load_users(drops, None, utc_instant(datetime(2024, 1, 3)))
    got = {r.id: (r.name, r.age, r.city) for r in table.collect()}
    assert got == {0: ("Zed", 30, "Town"), 7: ("Last", None, None)}
    assert sorted(r.reject_reason for r in rejected.collect()) == [
        "age_not_integer", "id_not_integer", "name_null"]


def test_archive_is_idempotent_and_lossless(spark, tmp_path):
    rows = [(123, "login", datetime(2024, 1, 1), ("a@x", datetime(2023, 1, 1))),
            (123, "login", datetime(2024, 1, 1), ("a@x", datetime(2023, 1, 1))),
            (200, "view", datetime(2024, 2, 4), ("b@x", datetime(2023, 1, 1)))]
    docs = spark.createDataFrame(rows, "user_id bigint, event_type string, event_time timestamp, "
                                       "user_info struct<email:string, registration_date:timestamp>")
    root = str(tmp_path / "archive")
    archived, live, report = archive_run(docs, root, str(tmp_path / "live1"), date(2024, 2, 5), "first")
    assert archived.count() == 2 and live.count() == 1
    assert report.first().archived_user_ids == [123]
    assert sorted(map(tuple, archived.unionByName(live).collect())) == sorted(map(tuple, docs.collect()))
    # rerun on the same input (as after a failure before the live write) archives nothing twice
    archived2, _, _ = archive_run(docs, root, str(tmp_path / "live2"), date(2024, 2, 5), "first")
    assert archived2.count() == 2
    assert spark.read.parquet(root).count() == 2
    # rerun on the live snapshot archives nothing
    _, live3, report3 = archive_run(live, root + "_b", str(tmp_path / "live3"), date(2024, 2, 5), "second")
    assert live3.count() == 1 and report3.first().archived_users_count == 0
    assert report3.first().archived_user_ids == []


def test_second_archive_run_of_a_day_keeps_what_the_first_archived(spark, tmp_path):
    schema = ("user_id bigint, event_type string, event_time timestamp, "
              "user_info struct<email:string, registration_date:timestamp>")
    # made-up documents: user 2's old event arrives after the day's first run
    docs = spark.createDataFrame([(1, "login", datetime(2024, 1, 1), ("a@x", datetime(2023, 1, 1))),
                                  (3, "view", datetime(2024, 2, 4), ("c@x", datetime(2023, 1, 1)))], schema)
    late = spark.createDataFrame([(2, "login", datetime(2024, 1, 2), ("b@x", datetime(2023, 1, 1)))], schema)
    root, day = str(tmp_path / "archive"), date(2024, 2, 5)
    _, live, _ = archive_run(docs, root, str(tmp_path / "live1"), day, "first")
    archived, live, _ = archive_run(live.union(late), root, str(tmp_path / "live2"), day, "second")
    assert [r.user_id for r in archived.collect()] == [2]
    kept = spark.read.parquet(root).select(*docs.columns).union(live)
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, docs.union(late).collect()))


def test_price_changes_follow_the_row_stored_last(spark):
    from kiln.plans.catalog import price_changes
    # made-up scraped rows: (sku, price, day, row)
    rows = [("1", "100 ₽", 1, 0), ("1", "100 ₽", 2, 1), ("1", "90 ₽", 3, 2), ("1", "150 ₽", 3, 3), ("1", None, 4, 4),
            ("2", "0", 1, 5), ("2", "5", 2, 6), ("x", "5", 1, 7), ("3", "7", 1, 8)]
    raw = spark.createDataFrame(
        [(s, "Часы", "", "n", p, None, None, "5", "1", "u", date(2024, 1, d), "f", r) for s, p, d, r in rows],
        "sku string, category string, subcategory string, name string, price string, old_price string, discount string, "
        "rating string, reviews string, product_url string, parsed_date date, _file string, _row bigint")
    assert sorted(map(tuple, price_changes(raw).collect())) == [
        (1, date(2024, 1, 3), 150, date(2024, 1, 2), 100, 50, 50.0), (2, date(2024, 1, 2), 5, date(2024, 1, 1), 0, 5, None)]


def test_update_first_only(spark):
    docs = spark.createDataFrame([(3, "a"), (1, "a"), (2, "b")], "doc_id int, tag string")
    out = update_where(docs, F.col("tag") == "a", {"tag": F.lit("z")}, first_by=["doc_id"])
    assert sorted(map(tuple, out.collect())) == [(1, "z"), (2, "b"), (3, "a")]


def test_clean_required_routes_bad_numbers(spark):
    from kiln.operators.quality import clean_required
    # made-up drop rows for the test
    df = spark.createDataFrame([(" 1 ", "Ann", "30"), ("0", " ", "x"), ("2", "Bo", "7.5"), ("", "C", "1")],
                               "id string, name string, age string")
    valid, rejected = clean_required(df, {"id": "int", "name": "string", "age": "int"}, ["id", "name"])
    assert [tuple(r) for r in valid.collect()] == [(1, "Ann", 30)]
    assert sorted(r.reject_reason for r in rejected.collect()) == ["age_not_int", "id_null", "name_null"]


def test_calendar_and_stamp(spark):
    from kiln.operators.relational import calendar_features, stamp_load_time
    df = spark.createDataFrame([(date(2024, 1, 7),)], "d date")
    r = stamp_load_time(calendar_features(df, "d"), utc_instant(datetime(2024, 1, 8, 9, 5))).first()
    assert (r.day_of_week, r.month, r.upload_at) == (1, 1, "2024-01-08 09:05:00")


def test_export_audit_day(spark, tmp_path):
    from kiln.operators.tables import export_audit_day
    audit = spark.createDataFrame(
        [(1, datetime(2024, 3, 31, 0, 0), "a", "name", "x ", "y"),
         (1, datetime(2024, 3, 31, 23, 59, 59, 999999), None, "role", None, "r"),
         (2, datetime(2024, 4, 1, 0, 0), "b", "email", "e", "f")],
        "user_id bigint, changed_at timestamp, changed_by string, field_changed string, "
        "old_value string, new_value string")
    path = export_audit_day(audit, date(2024, 3, 31), str(tmp_path / "users_audit_2024-03-31.csv"))
    from kiln.sources import read_csv
    back = read_csv(spark, path, audit.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(list(map(tuple, audit.collect()))[:2], key=str)
