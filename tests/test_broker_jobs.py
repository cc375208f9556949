"""Jobs that read or write the topic on Kafka, with the connector's sources and sinks replaced by files."""

from __future__ import annotations

import inspect
import json
import os

import pytest

from tickflow.plans import jobs, streaming_jobs
from tickflow.sources.tables import read_messages

SERVERS = "broker:9092"
BAR_FIELDS = ["open", "high", "low", "close", "volume"]


def test_every_job_on_the_topic_stream_can_name_a_broker():
    found = [job for name, job in vars(streaming_jobs).items()
             if name.endswith("_job") and "topic" in inspect.signature(job).parameters]
    assert len(found) > 10
    assert all({"servers", "out_dir"} <= set(inspect.signature(job).parameters) for job in found)


def test_backfill_publishes_each_bar_once(spark, sf_tiny, tmp_path):
    root = str(tmp_path / "backfill")
    first = jobs.feed_backfill_job(spark, sf_tiny, topic_path=root).count()
    assert first > 0
    assert jobs.feed_backfill_job(spark, sf_tiny, topic_path=root).count() == 0
    assert read_messages(spark, f"{root}/topic").count() == first
