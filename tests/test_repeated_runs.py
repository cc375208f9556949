"""Jobs and streams that run again and again on one table or topic, and limits that must not truncate."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tickflow.functions.payload import parse_payload, payload_is_object
from tickflow.plans import jobs
from tickflow.sources.tables import read_messages
from tickflow.streaming.queries import start_window_avg
from tickflow.streaming.sinks import KeyedChangelog, run_query
from tickflow.streaming.sources import topic_file_stream
from tests.fixtures import tick_messages


def _land(spark, folder, keys, name):
    spark.createDataFrame([(k, k * 10) for k in keys], "k int, v int").coalesce(1).write.parquet(f"{folder}/{name}")


def _upsert(spark, folder, table, checkpoint):
    stream = spark.readStream.schema("k int, v int").option("recursiveFileLookup", "true").parquet(folder)
    writer = stream.writeStream.foreachBatch(lambda batch, number: table.write(batch, number))
    run_query(writer, checkpoint)


def test_batch_jobs_and_new_checkpoints_keep_every_key(spark, tmp_path):
    folder, table = str(tmp_path / "in"), KeyedChangelog(str(tmp_path / "table"), ["k"])
    _land(spark, folder, [1, 2, 3], "a")
    _upsert(spark, folder, table, str(tmp_path / "first"))
    _land(spark, folder, [4], "b")
    _upsert(spark, folder, table, str(tmp_path / "first"))
    assert {r.k for r in table.read(spark).collect()} == {1, 2, 3, 4}
    table.append(spark.createDataFrame([(5, 50)], "k int, v int"))
    _land(spark, folder, [6], "c")
    _upsert(spark, folder, table, str(tmp_path / "second"))
    assert {r.k for r in table.read(spark).collect()} == {1, 2, 3, 4, 5, 6}


def test_a_stream_that_runs_out_of_time_raises(spark, tmp_path):
    tick_messages(spark).repartition(10).write.parquet(str(tmp_path / "topic"))
    stream = topic_file_stream(spark, str(tmp_path / "topic"), max_files_per_trigger=1)
    with pytest.raises(TimeoutError):
        start_window_avg(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint"), timeout_s=1)


def test_feed_cycles_repeat_on_one_topic(spark, sf_tiny, tmp_path):
    root = str(tmp_path / "feed")
    first = jobs.feed_publish_cycle_job(spark, sf_tiny, topic_path=root).count()
    jobs.feed_publish_cycle_job(spark, sf_tiny, topic_path=root)
    assert first > 0
    assert read_messages(spark, os.path.join(root, "topic")).count() == 2 * first
    outcomes = spark.read.parquet(os.path.join(root, "status")).groupBy("_batch").count().collect()
    assert len(outcomes) == 2 and len({r["count"] for r in outcomes}) == 1
    single = jobs.feed_publish_single_job(spark, sf_tiny, symbol="NOSUCH", topic_path=root)
    assert single.count() == 0
    bars = jobs.publish_minute_bars_job(spark, sf_tiny, topic_path=root).count()
    jobs.publish_minute_bars_job(spark, sf_tiny, topic_path=root)
    assert read_messages(spark, os.path.join(root, "topic")).count() == 2 * first + 2 * bars


def test_curating_again_leaves_one_quarantined_row_per_id(spark, sf_tiny, tmp_path):
    from tickflow.streaming.queries import rejected_bar_table

    table = str(tmp_path / "bars")
    jobs.vendor_bars_curate_job(spark, sf_tiny, table)
    once = rejected_bar_table(f"{table}_quarantine").read(spark).count()
    jobs.vendor_bars_curate_job(spark, sf_tiny, table)
    again = rejected_bar_table(f"{table}_quarantine").read(spark)
    assert once == again.count() == again.select("row_id").distinct().count() > 0


@pytest.mark.parametrize(("text", "valid"), [
    ('{"close": 1}', True), (' {"close": 1}\n', True), ('{"close": 1}{"close": 2}', False),
    ('{"close": 1} junk}', False), ('{"close": 1}] {}', False), ('{"close": 1},0],{}', False),
    ('[{"close": 1}]', False), ('{"close": NaN}', False), ("", False), (None, False),
])
def test_a_payload_is_exactly_one_json_object(spark, text, valid):
    df = spark.createDataFrame([(text,)], "raw string").withColumn("parsed", parse_payload(F.col("raw")))
    assert df.select(payload_is_object(F.col("raw"), F.col("parsed"))).first()[0] is valid
