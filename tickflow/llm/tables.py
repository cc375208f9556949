"""Reading corpus tables and cutting lineage, shared by the training-data operators."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.session import checkpoint_root, ship_package_code
from tickflow.sources.tables import spread_over_cores, table_path

# A side of a join is broadcast only after counting it; beyond this many narrow rows it is shuffled.
BROADCAST_ROWS = 500_000
# Texts handed to a Python worker at once.  Both sides hold several copies of such a batch, outside the JVM's heap.
BATCH_BYTES_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 8 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus, in at least one task per core: all its readers do heavy work per row."""
    return spread_over_cores(read_table(spark, data_dir, "documents"))


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so lost executors cost no recomputation."""
    root = checkpoint_root(df.sparkSession)
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(root)
    return df.checkpoint()


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` (settled, a few numbers per row) marked for broadcast if counting proves it small."""
    return F.broadcast(df) if df.count() <= max_rows else df


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package's code travelling along with the tasks.

    Spark keeps Python workers for later tasks, so a task gives its free memory back to the system when it ends.

    A session that does not limit the size of Arrow batches itself gets ``BATCH_BYTES`` as its limit.
    """
    ship_package_code()
    if df.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from function(batches)
        finally:
            release_memory()

    return df.mapInArrow(task, schema)


def release_memory() -> None:
    """Give memory that this process has freed, but still holds, back to the system."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
