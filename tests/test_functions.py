"""Column functions on small hand-made rows, including odd values."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from kiln.functions import (decode_events, encode_events, map_get, map_total,
                            
                            price_tier, profit_band, split_list,
                            )


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_tiers_and_bands(spark):
    df = one_col(spark, [None, 999.99, 1000.0, 5000.0, 5000.01], "double")
    assert [r[0] for r in df.select(price_tier("v")).collect()] == [
        "Premium", "Budget", "Medium", "Medium", "Premium"]
    assert df.select(price_tier("v", null_label="none")).first()[0] == "none"
    bands = one_col(spark, [None, 0.0, 0.5, 1000.0, 1000.5, 5000.0, 5000.5, -1.0], "double")
    assert [r[0] for r in bands.select(profit_band("v")).collect()] == [
        "Нулевая прибыль", "Нулевая прибыль", "Низкоприбыльный", "Низкоприбыльный",
        "Среднеприбыльный", "Среднеприбыльный", "Высокоприбыльный", "Убыточный"]


def test_maps_and_lists(spark):
    df = spark.createDataFrame([({"mobile": 2, "desktop": 1, "tv": 9},), ({},), (None,)],
                               "m map<string,int>")
    got = df.select(map_total("m", ["mobile", "desktop", "tablet"]).alias("t"),
                    map_get("m", "tablet", 0).alias("g")).collect()
    assert [(r.t, r.g) for r in got] == [(3, 0), (0, 0), (0, 0)]
    lists = one_col(spark, ["a, b, a", None, "solo"])
    assert [r[0] for r in lists.select(split_list("v")).collect()] == [
        ["a", "b", "a"], None, ["solo"]]


def test_event_messages_round_trip(spark):
    rows = spark.createDataFrame(
        [(1, "ann", "login", "2024-02-26 21:51:42.730589"), (2, None, "click", "2024-01-01 00:00:00")],
        "id bigint, username string, event_type string, ts string"
    ).withColumn("event_time", F.to_timestamp("ts"))
    encoded = encode_events(rows)
    decoded = decode_events(encoded.select("value")).collect()
    assert all(r.valid for r in decoded)
    assert [(r.id, r.username, r.event_type) for r in decoded] == [
        (1, "ann", "login"), (2, None, "click")]
    first = encoded.orderBy("id").first()
    assert abs(first.timestamp - 1708984302.730589) < 1e-6
    assert '"user":null' in encoded.orderBy("id").collect()[1].value


def test_decode_rejects_bad_messages(spark):
    # made-up message values for the test: truncated, quoted numbers, wrong types
    values = ['{"id": 1, "ev', "not json", "[1]", '{"id": "1", "event": "x", "timestamp": 1}',
              '{"id": 1, "event": "x", "timestamp": "1"}', '{"id": 1.5, "event": "x", "timestamp": 1}',
              '{"id": 3, "user": "B ", "event": "x", "timestamp": 1.9}']
    got = decode_events(one_col(spark, values), "v").collect()
    assert [r.valid for r in got] == [False] * 6 + [True]
    assert got[-1].username == "B " and got[-1].event_time.second == 1
