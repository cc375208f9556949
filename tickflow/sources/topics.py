"""The price topic as a source: Kafka, or a file-backed topic with the same columns.

Production reads the topic from Kafka (``format('kafka')``); the connector
package ``org.apache.spark:spark-sql-kafka-0-10_2.13`` matching the Spark
version must be on the classpath.  A file-backed topic is a Parquet (or other
format) folder with the Kafka source columns; it serves replays, tests and
offline runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow import DEFAULT_TOPIC


def kafka_stream_reader_options(servers: str, topic: str = DEFAULT_TOPIC,
                                starting_offsets: str = "latest",
                                max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Options for ``spark.readStream.format('kafka')`` subscribing to one topic.

    ``startingOffsets`` only applies at a query's first start; later starts
    resume from the checkpoint.
    """
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return options


def kafka_batch_reader_options(servers: str, topic: str = DEFAULT_TOPIC) -> dict[str, str]:
    """Options for a batch ``spark.read.format('kafka')`` replay from earliest to the current end."""
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "endingOffsets": "latest",
    }


def topic_kafka_batch(spark: SparkSession, servers: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """All retained messages of a Kafka topic, up to its end when the read starts."""
    return (spark.read.format("kafka").options(**kafka_batch_reader_options(servers, topic)).load()
            .select("topic", "partition", "offset", "timestamp", "key", "value"))


def replay_topic(messages: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Every retained message of ``topic`` once, unchanged and unparsed.

    A message is identified by (topic, partition, offset); rows repeating that
    identity are whole copies (redeliveries of one message), so dropping
    repeated rows keeps one per message.  A batch read is a snapshot, so
    the replay stops at the end offsets seen when the scan starts.
    """
    return (
        messages.where(F.col("topic") == F.lit(topic))
        .select("topic", "partition", "offset", "timestamp", "key", "value")
        .distinct()
    )
