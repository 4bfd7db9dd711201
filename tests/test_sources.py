"""Round trips through the readers and writers."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from kiln.sources import (from_rows, read_csv, read_documents, read_lines, write_csv,
                          write_csv_by, write_json, write_report, write_snapshot)


def test_csv_round_trip_keeps_quotes_spaces_and_cyrillic(spark, tmp_path):
    rows = [("1", 'Mug "big"', " Казань ", "a,b"), ("2", "", None, 'bare " quote')]
    df = spark.createDataFrame(rows, "id string, name string, city string, note string")
    path = write_csv(df, str(tmp_path / "out.csv"))
    back = read_csv(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(
        [("1", 'Mug "big"', " Казань ", "a,b"), ("2", None, None, 'bare " quote')], key=str)


def test_csv_with_byte_order_mark(spark, tmp_path):
    path = tmp_path / "bom.csv"
    path.write_text("\ufeffid,name\n1,Ann\n", encoding="utf-8")
    df = read_csv(spark, str(path))
    assert df.columns == ["id", "name"] and df.first().name == "Ann"


def test_csv_by_category_and_date_writes_nothing_for_empty_input(spark, tmp_path):
    df = spark.createDataFrame([("a", date(2024, 1, 1), 1), ("b", date(2024, 1, 2), 2)],
                               "category string, day date, v int")
    out = write_csv_by(df, str(tmp_path / "by"), ["category", "day"])
    assert sorted(p.name for p in (tmp_path / "by").iterdir() if p.is_dir()) == [
        "category=a", "category=b"]
    back = read_csv(spark, out)
    assert back.count() == 2
    empty = write_csv_by(df.filter(F.lit(False)), str(tmp_path / "none"), ["category", "day"])
    assert not any(p.suffix == ".csv" or p.name.startswith("part-")
                   for p in (tmp_path / "none").iterdir()) and empty


def test_json_documents_round_trip_with_missing_fields(spark, tmp_path):
    docs = tmp_path / "docs.json"
    # made-up documents for the test: fields differ per document
    docs.write_text('[{"name": "A", "rating": {"users": [1, 2]}, "tags": ["x"]},'
                    ' {"name": "B", "price": 3.99}]', encoding="utf-8")
    df = read_documents(spark, str(docs))
    got = {r.name: r for r in df.collect()}
    assert got["A"].price is None and got["B"].rating is None and got["A"].rating.users == [1, 2]
    out = write_json(df, str(tmp_path / "out"))
    back = spark.read.schema(df.schema).json(out)
    assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))


def test_read_lines_strips_unicode_space_and_drops_blanks(spark, tmp_path):
    p = tmp_path / "words.txt"
    p.write_text("  Ёж\t\n\n кот \nDog\n", encoding="utf-8")
    assert [r.value for r in read_lines(spark, str(p)).collect()] == ["Ёж", "кот", "Dog"]
    assert [r.value for r in read_lines(spark, str(p), lower=True).collect()] == ["ёж", "кот", "dog"]
    assert read_lines(spark, str(p), strip=False).count() == 4


def test_from_rows_with_maps_and_arrays(spark):
    df = from_rows(spark, [(101, {"mobile": 2}, ["home", "cart"])],
                   "user_id int, sessions map<string,int>, pages array<string>")
    r = df.first()
    assert r.sessions == {"mobile": 2} and r.pages == ["home", "cart"]


def test_report_has_title_lines_footer_and_empty_message(spark, tmp_path):
    df = spark.createDataFrame([("b", 2), ("a", 1)], "k string, n int")
    out = write_report(df, F.format_string("%s=%d", "k", "n"), str(tmp_path / "r1"), "Counts",
                       datetime(2025, 8, 22, 4, 21, 53), order_by=["k"],
                       footer=[F.format_string("total %d", F.sum("n"))])
    lines = [r.value for r in spark.read.text(out).collect()]
    assert lines == ["Counts (2025-08-22 04:21:53)", "a=1", "b=2", "total 3"]
    out2 = write_report(df.filter(F.lit(False)), F.col("k"), str(tmp_path / "r2"), "Counts",
                        datetime(2025, 8, 22), empty_message="Nothing to report.")
    assert [r.value for r in spark.read.text(out2).collect()][1:] == ["Nothing to report."]


def test_snapshot_partitioned(spark, tmp_path):
    df = spark.createDataFrame([(1, date(2024, 1, 1)), (2, date(2024, 1, 2))], "v int, d date")
    path = write_snapshot(df, str(tmp_path / "s"), partition_by=["d"])
    assert spark.read.parquet(path).filter("d = '2024-01-02'").first().v == 2
