"""Streams into lasting tables: any split into batches, late rows, copies and restarts give the direct result."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from kiln.operators.ordering import ordered_rank
from kiln.plans import actions, sessions
from kiln.session import run_dir
from kiln.sources import read_table
from kiln.streaming import cohort_store, ingest
from oracle import assert_matches, spark_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stores_match_sql(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    assert_matches(actions.cohort_activity_store(spark, base), base, actions.COHORT_ACTIVITY_STORE_SQL)
    assert_matches(sessions.session_store(spark, base), base, sessions.SESSION_STORE_SQL)


def test_cohorts_move_for_late_rows_in_any_batch_order(spark, sf0001):
    rows = read_table(spark, sf0001, "user_actions").withColumn("part", F.pmod(F.hash("event_time", "user_id"), F.lit(3)))
    latest_first = rows.withColumn("part", F.when(F.col("event_time") > "2024-02-10", 0).otherwise(F.col("part") + 1))
    for split, parts in ((rows, (2, 0, 1)), (latest_first, (0, 3, 1, 2))):
        folder = run_dir(spark, "cohorts")
        for number, part in enumerate(parts):
            batch = split.filter(F.col("part") == part).drop("part")
            cohort_store.add_activity(batch, number, folder)
            cohort_store.add_activity(batch, number, folder)
        assert_matches(cohort_store.cohort_figures(spark, folder), sf0001, actions.COHORT_ACTIVITY_STORE_SQL)
        assert_matches(cohort_store.stored_retention(spark, folder), sf0001, actions.COHORT_RETENTION_SQL)


def test_sessions_survive_restarts_and_count_copies_once(spark, sf0001, tmp_path):
    log, source = read_table(spark, sf0001, "session_log"), str(tmp_path / "log")
    part = F.pmod(F.hash("event_id", F.monotonically_increasing_id()), F.lit(3))
    pieces = log.withColumn("part", part).persist()
    for number in (2, 0, 1):
        pieces.filter(F.col("part") == number).drop("part").coalesce(1).write.mode("append").parquet(source)
        table = sessions.store_session_log(spark, source, str(tmp_path / "work"), files_per_batch=1)
    table = table.select(*sessions.SESSION_STORE_COLUMNS)
    assert_matches(table, sf0001, sessions.SESSION_STORE_SQL)
    log.coalesce(1).write.mode("append").parquet(source)
    again = sessions.store_session_log(spark, source, str(tmp_path / "work"))
    assert_matches(again.select(*sessions.SESSION_STORE_COLUMNS), sf0001, sessions.SESSION_STORE_SQL)


def test_ingestion_opens_only_the_id_ranges_of_a_batch(spark, sf0001, tmp_path):
    topic = read_table(spark, sf0001, "topic_messages")
    middle = topic.approxQuantile("msg_offset", [0.5], 0.0)[0]
    plain, ranged = (str(tmp_path / name) for name in ("plain", "ranged"))
    for number, half in enumerate((topic.filter(F.col("msg_offset") <= middle), topic.filter(F.col("msg_offset") > middle))):
        ingest.ingest_batch(half, number, plain, f"{plain}_rejects")
        ingest.ingest_batch(half, number, ranged, f"{ranged}_rejects", ids_per_range=20)
    assert spark_rows(ingest.read_events(spark, ranged)) == spark_rows(ingest.read_events(spark, plain))
    stored = spark.read.schema(ingest.STORED_SCHEMA).parquet(ranged)
    assert stored.filter("id_range <> pmod(id div 20, 1024)").isEmpty() and stored.select("id_range").distinct().count() > 3
    first = stored.agg(F.min("id_range")).first()[0]
    some = ingest._stored_events(spark, ranged, [first, 1_000_000])
    assert {f.split("id_range=")[1].split("/")[0] for f in some.inputFiles()} == {str(first)}


@pytest.mark.parametrize("descending", [True, False])
def test_rank_deals_common_values_over_tasks(spark, descending):
    values = spark.range(3000).select(F.when(F.col("id") % 10 == 0, F.col("id") % 70).when(F.col("id") % 10 < 5, 7).alias("v"))
    ranked = ordered_rank(values, "v", descending=descending, ranges=4).collect()
    counts = Counter(r.v for r in values.collect())
    order = sorted((v for v in counts if v is not None), reverse=descending) + [None]
    ranks = {v: 1 + sum(counts[w] for w in order[:i]) for i, v in enumerate(order)}
    assert len(ranked) == 3000 and all(r["rank"] == ranks[r.v] for r in ranked)
