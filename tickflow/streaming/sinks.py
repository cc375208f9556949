"""Sinks for ``foreachBatch``: one folder per micro-batch, and the newest row of each key on reading.

A micro-batch that is repeated after a failure replaces its own folder, so nothing is
lost or doubled.  Folders are named after the stream's checkpoint and the batch; batch
jobs and streams with other checkpoints add to the same table beside them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN, WRITTEN_AT = "_batch", "_written_at"


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


class BatchFolderSink:
    """A table to which every micro-batch, and every batch job, adds a folder ``_batch=<name>``."""

    def __init__(self, path: str):
        self.path = path

    def _write(self, df: DataFrame, name: str) -> str:
        df.withColumn(WRITTEN_AT, F.current_timestamp()).write.mode("overwrite").parquet(f"{self.path}/{BATCH_COLUMN}={name}")
        return name

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write micro-batch ``batch_id`` of the running stream, or write it again."""
        stream = df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        self._write(df, f"{stream}.{batch_id}")

    def append(self, df: DataFrame) -> str:
        """Add the rows of a batch job; returns the name of their folder."""
        return self._write(df, f"job.{uuid.uuid4().hex}")

    def _log(self, spark: SparkSession, schema: str | None) -> DataFrame:
        if schema and not path_exists(spark, self.path):
            return spark.createDataFrame([], f"{schema}, {WRITTEN_AT} timestamp, {BATCH_COLUMN} string")
        return spark.read.parquet(self.path)

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """All rows; ``schema`` is that of a table to which nothing has been written yet."""
        return self._log(spark, schema).drop(WRITTEN_AT)

    def read_last(self, spark: SparkSession) -> DataFrame:
        """The rows of the folder written last."""
        log = self._log(spark, None)
        last = log.select(F.max_by(BATCH_COLUMN, WRITTEN_AT)).scalar()
        return log.where(F.col(BATCH_COLUMN) == last).drop(WRITTEN_AT, BATCH_COLUMN)


class KeyedChangelog(BatchFolderSink):
    """A table with one row per key: of all rows written for it, the one with the greatest ``winner``.

    By default that is the row written last, which suits the changed rows of an update-mode
    aggregation.  A data column (a row id, an arrival order) makes the
    result independent of how the input was cut into batches.  It is never NULL, and rows of a key that
    share it are copies.
    """

    def __init__(self, path: str, keys: list[str], winner: Callable[[], Column] | None = None):
        super().__init__(path)
        self.keys = keys
        self.winner = winner or (lambda: F.col(WRITTEN_AT))

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        log = self._log(spark, schema)
        values = [c for c in log.columns if c not in (*self.keys, WRITTEN_AT, BATCH_COLUMN)]
        # One max_by per column keeps this a hash aggregate where the columns are numbers and times.
        newest = [F.max_by(c, self.winner()).alias(c) for c in values]
        columns = [c for c in log.columns if c in self.keys or c in values]
        return (log.groupBy(*self.keys).agg(*newest) if newest else log.select(*self.keys).distinct()).select(*columns)


class CarriedState:
    """What a stream carries from one micro-batch to the next, such as a row per symbol.

    Every micro-batch leaves the whole state in a folder of its own and reads only that of the
    batch before, so the thousandth takes as long as the tenth.  A repeated
    micro-batch starts from the same state again.  A stream with a new checkpoint starts with none.
    """

    def __init__(self, path: str, schema: str):
        self.path, self.schema = path, schema

    def _folder(self, spark: SparkSession, batch_id: int) -> str:
        return f"{self.path}/{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}/{batch_id}"

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The state that micro-batch ``batch_id`` starts from."""
        if batch_id == 0:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(self._folder(spark, batch_id - 1))

    def write(self, state: DataFrame, batch_id: int) -> None:
        """Keep the whole ``state`` as micro-batch ``batch_id`` leaves it."""
        state.write.mode("overwrite").parquet(self._folder(state.sparkSession, batch_id))


def run_query(writer, checkpoint: str, trigger: dict | None = None, timeout_s: float | None = None):
    """Start a configured ``DataStreamWriter`` and wait for it to finish.

    ``trigger`` defaults to ``availableNow``: process what has landed, then
    stop.  Pass ``{'processingTime': '60 seconds'}`` for a continuous run.
    There is no time limit unless the caller sets ``timeout_s``; a query that is not
    done by then is stopped and raises TimeoutError, as its output is incomplete.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    if trigger and "processingTime" in trigger and timeout_s is None:
        return query
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"streaming query did not finish within {timeout_s} seconds")
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")
    return query
