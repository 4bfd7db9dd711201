"""Inputs at the edge of what a job accepts, on small made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kiln.functions.messages import decode_events
from kiln.operators.analytics import category_report
from kiln.plans import streams
from kiln.plans.retail import parse_sales
from kiln.streaming import ingest


def one(spark, text, expr):
    return spark.createDataFrame([(text,)], "t string").select(expr).first()[0]


def test_late_and_negative_times_are_valid(spark):
    rows = [('{"id": 1, "event": "a", "timestamp": 1700000000000}',), ('{"id": 2, "event": "a", "timestamp": -1.5}',)]
    got = decode_events(spark.createDataFrame(rows, "value string")).orderBy("id").select("valid", F.unix_seconds("event_time")).collect()
    assert [tuple(r) for r in got] == [(True, 1700000000000), (True, -1)]


@pytest.mark.parametrize("job", ["event_stream_ingest", "event_stream_quarantine", "action_rollup_maintain"])
def test_streams_read_tables_stored_as_folders(spark, sf0001, tmp_path, job):
    for name in ("topic_messages", "user_actions"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    run = getattr(streams, job)
    assert sorted(map(str, run(spark, str(tmp_path)).collect())) == sorted(map(str, run(spark, sf0001).collect()))


def test_a_smaller_offset_of_a_later_batch_wins(spark, tmp_path):
    schema = "msg_offset long, msg_partition int, msg_value string"
    for batch, (offset, user) in enumerate([(10, "late"), (5, "early"), (7, "later")]):
        message = f'{{"id": 1, "user": "{user}", "event": "a", "timestamp": 1}}'
        ingest.ingest_batch(spark.createDataFrame([(offset, 0, message)], schema), batch, str(tmp_path / "t"), str(tmp_path / "q"))
    assert [r.username for r in ingest.read_events(spark, str(tmp_path / "t")).collect()] == ["early"]


def test_missing_tokens_in_required_sales_columns_do_not_stop_the_job(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/retail_txns.parquet").limit(2).withColumns({"category": F.lit("NA"), "customer_id": F.lit("none")})
    assert [(r.category, r.customer_id) for r in parse_sales(raw).collect()] == [(None, None)] * 2


def test_category_mean_is_rounded_once(spark):
    rows = spark.range(10_000).select(F.lit("c").alias("category"), F.when(F.col("id") < 49, 1).otherwise(0).cast("decimal(10,2)").alias("price"))
    rows = rows.union(spark.sql("select 'c', cast(0.99 as decimal(10,2))"))
    assert float(category_report(rows).first().avg_price) == 0.0
