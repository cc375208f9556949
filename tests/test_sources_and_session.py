"""Sources, sinks and session helpers."""

from __future__ import annotations

import subprocess
import sys

from pyspark.sql import functions as F

from tickflow.session import checkpoint_root, scratch_path
from tickflow.sources.topics import kafka_batch_reader_options, kafka_stream_reader_options, replay_topic
from tickflow.streaming.sinks import BatchFolderSink, CarriedState, KeyedChangelog
from tests import fixtures


def test_kafka_options_subscribe_to_one_topic():
    opts = kafka_stream_reader_options("broker:9092", "stock_prices", max_offsets_per_trigger=1000)
    assert opts["subscribe"] == "stock_prices"
    assert opts["startingOffsets"] == "latest"
    assert opts["maxOffsetsPerTrigger"] == "1000"
    replay = kafka_batch_reader_options("broker:9092")
    assert (replay["startingOffsets"], replay["endingOffsets"]) == ("earliest", "latest")


def test_checkpoint_root_comes_from_the_session(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert a != b and a.startswith(root)


def test_replay_keeps_one_copy_per_message(spark):
    messages = fixtures.dirty_messages(spark)
    other = messages.limit(1).withColumn("topic", F.lit("stock_prices_staging"))
    replayed = replay_topic(messages.unionByName(other))
    assert replayed.count() == len(fixtures.DIRTY_VALUES)
    assert replayed.where(F.col("value").isNull()).count() == 1


def test_keyed_table_keeps_the_winner_of_each_key(spark, tmp_path):
    table = KeyedChangelog(str(tmp_path / "t"), ["k"], winner=lambda: F.col("v"))
    table.write(spark.createDataFrame([(1, 5), (2, 1)], "k int, v int"), 0)
    table.write(spark.createDataFrame([(1, 3), (2, 4)], "k int, v int"), 1)
    table.write(spark.createDataFrame([(1, 3), (2, 4)], "k int, v int"), 1)   # the micro-batch is repeated
    table.append(spark.createDataFrame([(3, None)], "k int, v int"))
    assert sorted(map(tuple, table.read(spark).collect())) == [(1, 5), (2, 4), (3, None)]
    assert BatchFolderSink(table.path).read(spark).count() == 5


def test_a_micro_batch_starts_from_what_the_one_before_left(spark, tmp_path):
    state = CarriedState(str(tmp_path / "state"), "k int, v int")
    assert state.before(spark, 0).count() == 0
    for batch_id, rows in [(0, [(1, 1)]), (1, [(1, 2), (2, 1)]), (1, [(1, 3), (2, 1)])]:     # the second is repeated
        assert state.before(spark, batch_id).count() == batch_id
        state.write(spark.createDataFrame(rows, "k int, v int"), batch_id)
    assert sorted(map(tuple, state.before(spark, 2).collect())) == [(1, 3), (2, 1)]


CONSOLE_QUERY = """
import sys
from tickflow.session import build_session
from tickflow.streaming.queries import start_console_window_avg
from tickflow.streaming.sources import topic_file_stream

spark = build_session("local[2]", conf={"spark.sql.shuffle.partitions": "2"})
query = start_console_window_avg(topic_file_stream(spark, sys.argv[1]), sys.argv[2])
query.processAllAvailable()
query.stop()
"""


def test_console_sink_prints_changed_windows(spark, tmp_path):
    fixtures.tick_messages(spark).coalesce(1).write.parquet(str(tmp_path / "topic"))
    command = [sys.executable, "-c", CONSOLE_QUERY, str(tmp_path / "topic"), str(tmp_path / "checkpoint")]
    printed = subprocess.run(command, capture_output=True, text=True, check=True, timeout=300).stdout
    assert "|AAPL  |2024-01-02 09:35:00|2024-01-02 09:40:00|102.0 " in printed
    assert "|TSLA  |2024-01-02 09:35:00|2024-01-02 09:40:00|247.75 " in printed
