"""Binary files that Spark tasks write to shared storage and read ranges of.

A task writes under a name that no other attempt uses, and hands the name on
in its rows.  If an executor is lost, the rows of the attempt that succeeded
name complete files; what a failed attempt left is named by no row.
"""

from __future__ import annotations

import uuid
from urllib.parse import urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext


def _store(path: str) -> tuple[fs.FileSystem, str]:
    if urlparse(path).scheme:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def new_file(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """A new file of this task in ``folder``: its path and an open output stream."""
    store, at = _store(folder)
    store.create_dir(at, recursive=True)
    name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}{suffix}"
    return f"{folder}/{name}", store.open_output_stream(f"{at}/{name}", compression=None)


def open_file(path: str) -> pa.NativeFile:
    """``path`` opened for reading at any place."""
    store, at = _store(path)
    return store.open_input_file(at)
