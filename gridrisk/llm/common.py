"""Shared pieces: stored intermediate tables and byte views of Arrow text columns."""

from __future__ import annotations

import ctypes
import shutil
import tempfile
import uuid
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrisk.sources.store import checkpoint_dir
from gridrisk.sources.tables import read_table


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder of the shared storage and read it back.

    Later jobs start from the stored files, so a lost executor costs no recomputation of
    what came before, and every later reader sees the same rows.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(df: DataFrame) -> DataFrame:
    """Make this package importable in the Python workers of the frame's session.

    A zip of it goes to the executors once per application, so nothing has to be installed
    there. Returns ``df``.
    """
    context = df.sparkSession.sparkContext
    if context.applicationId not in _SHIPPED:
        package = Path(__file__).resolve().parents[1]
        context.addPyFile(shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name))
        _SHIPPED.add(context.applicationId)
    return df


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def text_or_empty(column: str = "text"):
    return F.coalesce(F.col(column), F.lit(""))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column laid end to end, and n + 1 offsets; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def return_memory() -> None:
    """Give freed memory back to the system. Python workers outlive their tasks, and would
    otherwise hold the most that any earlier task needed."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in the GNU C library
    if trim:
        trim(0)


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1_000_000):
    """Cut a batch into runs of rows whose text stays near ``max_bytes`` (one row at least)."""
    return_memory()
    lengths = np.diff(text_buffer(batch.column(column))[1])
    start, size = 0, 0
    for i, n in enumerate(lengths.tolist()):
        if size and size + n > max_bytes:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n
    if start < batch.num_rows:
        yield batch.slice(start)
    return_memory()


def long_array(values: list[int]):
    """A constant array column of many integers, kept small in the query plan's source."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>") if values else F.array().cast("array<bigint>")


def count_below(bounds: list[int], value):
    """How many of the ascending ``bounds`` are less than ``value``: a binary search in SQL functions."""
    if not bounds:
        return F.lit(0)
    top = 1 << (len(bounds).bit_length() - 1)
    steps = F.array(*(F.lit(top >> i) for i in range(top.bit_length())))
    array = long_array(bounds)
    further = lambda at, step: F.coalesce(F.get(array, at + step - 1) < value, F.lit(False))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(further(at, step), at + step).otherwise(at))


def sent_if_small(table: DataFrame, rows: int = 500_000) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast when it has at most ``rows`` rows;
    a larger one is joined by a shuffle."""
    return F.broadcast(table) if table.count() <= rows else table
