"""Streams on files: restarts and replays end where one batch run over all input ends."""

from __future__ import annotations

import pyarrow.parquet as pq

from kiln.operators.events import daily_rollup
from kiln.plans.streams import EVENT_STREAM_INGEST_SQL, relay_events
from kiln.streaming import ingest, outbox, rollup
from oracle import assert_matches, spark_rows


def split_table(src: str, out_dir, parts: int, order: str) -> list[str]:
    table = pq.read_table(src).sort_by(order)
    n = table.num_rows
    paths = []
    for i in range(parts):
        piece = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = out_dir / f"part-{i:03d}.parquet"
        pq.write_table(piece, path)
        paths.append(path)
    return paths


def run_ingest(spark, src_dir, work):
    stream = ingest.topic_stream(spark, str(src_dir), max_files_per_trigger=1)
    q = ingest.ingest_event_stream(stream, f"{work}/events", f"{work}/quarantine", f"{work}/chk")
    q.awaitTermination()


def test_ingest_restart_equals_one_batch_run(spark, sf001, tmp_path):
    staging = tmp_path / "staging"
    staging.mkdir()
    parts = split_table(f"{sf001}/topic_messages.parquet", staging, 4, "msg_offset")
    src = tmp_path / "topic"
    src.mkdir()
    work = tmp_path / "work"
    for p in parts[:2]:
        p.rename(src / p.name)
    run_ingest(spark, src, work)
    for p in parts[2:]:
        p.rename(src / p.name)
    run_ingest(spark, src, work)
    assert_matches(ingest.read_events(spark, f"{work}/events"), sf001, EVENT_STREAM_INGEST_SQL)
    quarantined = spark.read.parquet(f"{work}/quarantine").count()
    assert quarantined > 0


def test_ingest_replayed_batch_is_applied_once(spark, sf001, tmp_path):
    topic = spark.read.parquet(f"{sf001}/topic_messages.parquet")
    first = topic.filter("msg_offset % 2 = 0")
    second = topic.filter("msg_offset % 2 = 1")
    table, quarantine = str(tmp_path / "events"), str(tmp_path / "q")
    ingest.ingest_batch(first, 0, table, quarantine)
    ingest.ingest_batch(second, 1, table, quarantine)
    once = spark_rows(ingest.read_events(spark, table))
    ingest.ingest_batch(second, 1, table, quarantine)
    assert spark_rows(ingest.read_events(spark, table)) == once


def test_rollup_restart_equals_direct_aggregation(spark, sf001, tmp_path):
    staging = tmp_path / "staging"
    staging.mkdir()
    parts = split_table(f"{sf001}/user_actions.parquet", staging, 3, "user_id")
    src = tmp_path / "actions"
    src.mkdir()
    states, chk = str(tmp_path / "states"), str(tmp_path / "chk")
    parts[0].rename(src / parts[0].name)
    rollup.maintain_rollup(rollup.action_stream(spark, str(src), max_files_per_trigger=1),
                           states, chk).awaitTermination()
    for p in parts[1:]:
        p.rename(src / p.name)
    rollup.maintain_rollup(rollup.action_stream(spark, str(src), max_files_per_trigger=1),
                           states, chk).awaitTermination()
    assert spark.read.parquet(states).select("batch_id").distinct().count() == 3
    got = spark_rows(rollup.read_rollup(spark, states).select(
        "event_date", "event_type", "unique_users", "points_total", "actions"))
    want = spark_rows(daily_rollup(spark.read.parquet(f"{sf001}/user_actions.parquet")))
    assert got == want
    compacted = rollup.compact_states(spark, states, str(tmp_path / "compact"))
    again = spark_rows(rollup.merge_rollup(spark.read.parquet(compacted), ["event_date", "event_type"])
                       .select("event_date", "event_type", "unique_users", "points_total", "actions"))
    assert again == want


def test_outbox_rerun_publishes_nothing(spark, sf001, tmp_path):
    box = spark.read.parquet(f"{sf001}/outbox.parquet")
    sent = outbox.publish_outbox(box, str(tmp_path / "m1"), str(tmp_path / "next"))
    unsent = box.filter("sent_to_kafka = false").count()
    assert sent.count() == unsent
    nxt = spark.read.parquet(str(tmp_path / "next"))
    assert nxt.count() == box.count()
    assert nxt.filter("sent_to_kafka IS NULL").count() == box.filter("sent_to_kafka IS NULL").count()
    assert nxt.filter("sent_to_kafka = false").count() == 0
    again = outbox.publish_outbox(nxt, str(tmp_path / "m2"), str(tmp_path / "next2"))
    assert again.count() == 0
    decoded = outbox.read_messages(spark, str(tmp_path / "m1"))
    assert decoded.count() == unsent


def test_deduplicate_stream_exact_and_within_watermark(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    from datetime import datetime
    import pyarrow as pa
    t = datetime(2024, 1, 1)
    for i, ids in enumerate([[1, 2, 2], [2, 3], [1, 4]]):
        pq.write_table(pa.table({"id": ids, "ts": [t] * len(ids)}), src / f"part-{i}.parquet")
    stream = spark.readStream.schema("id BIGINT, ts TIMESTAMP").option("maxFilesPerTrigger", 1).parquet(
        str(src))
    q = (ingest.deduplicate_stream(stream, "id").writeStream.format("memory").queryName("dedup_exact")
         .option("checkpointLocation", str(tmp_path / "c1")).trigger(availableNow=True).start())
    q.awaitTermination()
    assert sorted(r.id for r in spark.sql("SELECT id FROM dedup_exact").collect()) == [1, 2, 3, 4]
    q = (ingest.deduplicate_stream(stream, "id", "ts", "1 hour").writeStream.format("memory")
         .queryName("dedup_wm").option("checkpointLocation", str(tmp_path / "c2"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    assert sorted(r.id for r in spark.sql("SELECT id FROM dedup_wm").collect()) == [1, 2, 3, 4]


def test_relay_resumes_and_repeats_nothing(spark, sf001, tmp_path):
    work = str(tmp_path)
    spark.read.parquet(f"{sf001}/topic_messages.parquet").write.parquet(f"{work}/topic")
    events = relay_events(spark.read.parquet(f"{sf001}/outbox.parquet"), work, f"{work}/next").collect()
    messages = spark.read.parquet(f"{work}/topic").count()
    again = relay_events(spark.read.parquet(f"{work}/next"), work, f"{work}/after").collect()
    assert len(again) == len(events) and set(again) == set(events)
    assert spark.read.parquet(f"{work}/topic").count() == messages
