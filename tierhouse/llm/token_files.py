"""Find document boundaries in flat, unindexed token files, where a separator token id ends each document."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    get,
    lag,
    lit,
    posexplode,
    sequence,
)

from tierhouse.llm.tasks import ship_library, materialize_to_storage
from tierhouse.operators.joins import join_on
from tierhouse.operators.partitions import repartition_for_fanout

BLOCK_TOKENS = 1 << 22


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count tokens per document in `path` (a file, directory or glob), which holds token ids of the NumPy `dtype`.

    Returns each document's `file`, 0-based `position` in the file, `start` token offset, `n_tokens` excluding the
    separator, and whether it is `terminated` by one. Only a file's last document can be unterminated. Consecutive
    separators delimit an empty document, empty files have no documents, and a trailing partial token id is ignored.

    Files are read once, in parallel blocks. A prefix scan over the block summaries then gives each block the number
    of preceding documents and the last one's end offset, even when documents span many blocks. Spark cannot read a
    byte range of a binary file, so tasks use Arrow filesystems, which need their own access to the storage.
    """
    ship_library(spark)
    files = spark.read.format("binaryFile").load(path)
    files = files.select(
        col("path").alias("file"),
        expr(f"length div {np.dtype(dtype).itemsize}").alias("tokens"),
    )
    block_starts = sequence(lit(0), col("tokens") - 1, lit(block_tokens))
    blocks = repartition_for_fanout(
        files.where(col("tokens") > 0).withColumn("first", explode(block_starts)),
        "file",
        "first",
    )
    block_summaries = blocks.mapInArrow(
        lambda batches: _find_document_ends(
            batches, separator, np.dtype(dtype), block_tokens
        ),
        "file string, tokens long, first long, found long, last_end long, ends array<long>",
    )
    block_summaries = materialize_to_storage(block_summaries, "document-ends")

    file_window = Window.partitionBy("file").orderBy("first")
    block_offsets = block_summaries.select(
        "file",
        "first",
        (F.sum("found").over(file_window) - col("found")).alias("ended_before"),
        lag("last_end", default=-1).over(file_window).alias("end_before"),
    )
    doc_ends = join_on(block_summaries, block_offsets, ["file", "first"]).select(
        "*", posexplode("ends").alias("number", "end")
    )
    start = coalesce(get("ends", col("number") - 1), "end_before") + 1
    return doc_ends.select(
        "file",
        (col("ended_before") + col("number")).alias("position"),
        start.alias("start"),
        (col("end") - start).alias("n_tokens"),
        (col("end") < col("tokens")).alias("terminated"),
    )


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow filesystem and the path within it."""
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _find_document_ends(
    batches: Iterator[pa.RecordBatch],
    separator: int,
    dtype: np.dtype,
    block_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the document end offsets in each block, skipping blocks that have none."""
    for block in (row for batch in batches for row in batch.to_pylist()):
        start = block["first"]
        stop = min(block["first"] + block_tokens, block["tokens"])
        fs, path = resolve_filesystem(block["file"])
        with fs.open_input_file(path) as file:
            token_ids = np.frombuffer(
                file.read_at((stop - start) * dtype.itemsize, start * dtype.itemsize),
                dtype,
            )
        ends = start + np.flatnonzero(token_ids == separator)
        if stop == block["tokens"] and token_ids[-1] != separator:
            ends = np.append(ends, stop)
        if len(ends):
            yield pa.RecordBatch.from_pylist(
                [block | {"found": len(ends), "last_end": ends[-1], "ends": ends}]
            )
