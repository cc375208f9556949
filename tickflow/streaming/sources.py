"""Streaming sources with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow import DEFAULT_TOPIC
from tickflow.sources.tables import MESSAGES_SCHEMA, TRADES_SCHEMA, VENDOR_BARS_SCHEMA
from tickflow.sources.topics import kafka_stream_reader_options
from tickflow.streaming.sinks import path_exists


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def landing_pattern(spark: SparkSession, path: str) -> str:
    """What a file stream watches: a folder as is, a single file as a glob matching just that file.

    A file stream source lists a folder or a glob; a glob of the file's own
    name lets a table kept as one file be consumed as a stream too.
    """
    if _is_directory(spark, path):
        return path
    parent, name = path.rstrip("/").rsplit("/", 1)
    return f"{parent}/[{name[0]}]{name[1:]}"


def file_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Files landing under ``path`` as a stream, read with a declared schema."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing_pattern(spark, path))


def topic_file_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                      max_files_per_trigger: int | None = None, latest_from: str | None = None) -> DataFrame:
    """A file-backed price topic: files with the Kafka source columns.

    With ``latest_from`` the stream begins like a Kafka stream at "latest": it skips the messages that are there
    at its first start.  Their last offsets are kept in the folder of that name, one for each query, so
    that a restart goes on where the query stopped and loses nothing.
    """
    messages = file_stream(spark, path, MESSAGES_SCHEMA, fmt, max_files_per_trigger)
    if latest_from is None:
        return messages
    last = F.max("last_offset").alias("last_offset")
    if not path_exists(spark, f"{latest_from}/_SUCCESS"):
        there = spark.read.schema(MESSAGES_SCHEMA).format(fmt).load(path).withColumnRenamed("offset", "last_offset")
        there.groupBy("topic", "partition").agg(last).coalesce(1).write.mode("append").parquet(latest_from)
    # One row per partition of the topic.  A first start that was cut short may have left earlier rows.
    skipped = spark.read.parquet(latest_from).groupBy("topic", "partition").agg(last)
    return messages.join(F.broadcast(skipped), ["topic", "partition"], "left").where(
        "last_offset IS NULL OR offset > last_offset").select(*MESSAGES_SCHEMA.fieldNames())


def topic_kafka_stream(spark: SparkSession, servers: str, topic: str = DEFAULT_TOPIC,
                       starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The price topic from Kafka; ``startingOffsets`` applies at the first start only."""
    options = kafka_stream_reader_options(servers, topic, starting_offsets, max_offsets_per_trigger)
    return spark.readStream.format("kafka").options(**options).load()


def trade_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, path, TRADES_SCHEMA, "parquet", max_files_per_trigger)


def vendor_bar_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, path, VENDOR_BARS_SCHEMA, "parquet", max_files_per_trigger)
