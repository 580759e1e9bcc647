"""Salting and repartitioning helpers."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence, spark_partition_id

NUM_SALT_BUCKETS = 1024
# Maximum number of copies of a row that a task generates in one chunk.
COPIES_PER_CHUNK = 100_000


def salt() -> Column:
    """Return a salt below `NUM_SALT_BUCKETS` that spreads a hot key's rows, even duplicates, by input partition.

    The number of distinct salts grows with the input size. Unlike a random salt, it is deterministic across
    task retries.
    """
    return spark_partition_id() % NUM_SALT_BUCKETS


def repartition_for_fanout(
    df: DataFrame, *columns: Column | str, at_least: int = 1
) -> DataFrame:
    """Repartition ahead of an operation that multiplies the row count.

    The partition count is explicit, because AQE would otherwise coalesce such small partitions.
    """
    spark = df.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return df.repartition(max(num_partitions, at_least), *columns)


def repartition_by_size(df: DataFrame, *columns: Column | str, size: int) -> DataFrame:
    """Repartition data that takes `size` bytes in memory into partitions of about the advisory partition size.

    AQE uses compressed sizes and never exceeds the session's shuffle partition count.
    """
    spark = df.sparkSession
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    num_partitions = ceil(
        size
        / spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            advisory_size
        )
    )
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *columns
    )


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row the number of times in `count_col`, numbering the copies from 0 in `index_col`.

    Large repeat counts are split into chunks and distributed across tasks.
    """
    last_index = col(count_col) - 1
    chunk_start = col("_start")
    chunks = df.where(last_index >= 0).withColumn(
        "_start", explode(sequence(lit(0), last_index, lit(COPIES_PER_CHUNK)))
    )
    copy_index = explode(
        sequence(chunk_start, least(chunk_start + COPIES_PER_CHUNK - 1, last_index))
    )
    return (
        repartition_for_fanout(chunks, *chunks.columns)
        .withColumn(index_col, copy_index)
        .drop(count_col, "_start")
    )
