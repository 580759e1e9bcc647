"""Helpers for running NumPy and Arrow code in Spark tasks on bounded-size chunks of text."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from threading import Lock
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tierhouse.session import session_settings
from tierhouse.sources.files import FileSystemClient
from tierhouse.sources.scratch import materialize, new_scratch_path

# Approximate amount of text a task processes at once. Intermediate arrays use up to 40 bytes per byte of text.
CHUNK_BYTES = 2 << 20

_shipped_contexts = WeakSet()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    package_dir = Path(__file__).parents[1]
    context = spark.sparkContext
    with _ship_lock:
        if context in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        path = f"{new_scratch_path(spark, 'library')}.zip"
        fs = FileSystemClient(spark, path)
        fs.create(path, buffer.getvalue())
        context.addPyFile(fs.qualified(path))
        _shipped_contexts.add(context)


def materialize_to_storage(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` to shared storage with shuffle file cleanup enabled, freeing disk space for the next step."""
    with session_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df, label)


def iter_chunk_slices(values: pa.Array) -> Iterator[slice]:
    """Slice an array of texts or lists into chunks of about `CHUNK_BYTES`. Individual values are never split."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    chunk_ids = (
        np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // CHUNK_BYTES
    )
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(values)])
    )


def chunked_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on chunks of its input columns, sized by the first column.

    It is marked nondeterministic only to stop Spark from inlining it into a downstream filter and running it twice.
    """
    ship_library(spark)

    def apply_in_chunks(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for chunk in iter_chunk_slices(columns[0]):
                yield func(*(column[chunk] for column in columns))

    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
