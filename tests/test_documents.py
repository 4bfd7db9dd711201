"""Document operators on a small collection of nested product documents."""

from __future__ import annotations

from pyspark.sql import functions as F

from kiln.operators.analytics import average_by
from kiln.operators.relational import distinct_values, filter_in, find_documents
from kiln.operators.tables import delete_where, update_where

SCHEMA = ("name string, type string, price double, country string, available boolean, "
          "rating struct<sommelier: double, users: array<int>>, tags array<string>")

# made-up product documents for the test; fields differ between documents
DOCS = [
    ("Red A", "wine", 20.0, "France", True, (4.7, [5, 4]), ["dry"]),
    ("Red B", "wine", 15.0, "Italy", True, (4.6, [4]), None),
    ("White C", "wine", 12.0, "Spain", False, (4.2, None), ["sweet"]),
    ("Lager", "beer", 3.99, "USA", True, None, None),
    ("Stout", "beer", 2.49, "Ireland", True, None, ["dark"]),
]


def collection(spark):
    return spark.createDataFrame(DOCS, SCHEMA)


def test_nested_find_and_missing_paths(spark):
    docs = collection(spark)
    top = find_documents(docs, F.col("rating.sommelier") > 4.5)
    assert sorted(r.name for r in top.collect()) == ["Red A", "Red B"]
    first = find_documents(docs, F.col("type") == "beer", limit=1, order_by=["name"]).collect()
    assert [r.name for r in first] == ["Lager"]
    assert find_documents(docs, F.array_contains("tags", "dark")).count() == 1
    assert distinct_values(docs, "country").count() == 5
    assert filter_in(docs, "country", ["USA", "Ireland"]).count() == 2


def test_mean_by_group_with_filter(spark):
    beer = average_by(collection(spark), "country", "price", alias="avg_price",
                      where=F.col("type") == "beer")
    assert {r.country: r.avg_price for r in beer.collect()} == {"USA": 3.99, "Ireland": 2.49}


def test_update_first_and_delete_unavailable(spark):
    docs = collection(spark)
    updated = update_where(docs, F.col("type") == "beer", {"price": F.col("price") + 1},
                           first_by=["name"])
    prices = {r.name: r.price for r in updated.collect()}
    assert prices["Lager"] == 4.99 and prices["Stout"] == 2.49
    kept, deleted = delete_where(docs, ~F.col("available"))
    assert kept.count() == 4 and deleted.first().deleted == 1


def test_activity_maps_and_arrays(spark):
    # made-up daily activity rows for the test
    rows = [(101, {"mobile": 3, "desktop": 2, "tv": 9}, ["home", "cart"]),
            (101, {"tablet": 4}, ["home", "search"]),
            (102, {}, []),
            (103, None, None)]
    df = spark.createDataFrame(rows, "user_id int, sessions map<string,int>, pages array<string>")
    from kiln.operators.analytics import distinct_elements_by, map_totals_by
    totals = {r.user_id: r.total_sessions for r in
              map_totals_by(df, "user_id", "sessions", ["mobile", "desktop", "tablet"]).collect()}
    assert totals == {101: 9, 102: 0, 103: 0}
    pages = {r.user_id: r.distinct_elements for r in distinct_elements_by(df, "user_id", "pages").collect()}
    assert pages == {101: 3, 102: 0, 103: 0}
