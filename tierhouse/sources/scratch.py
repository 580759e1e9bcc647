"""Materialize intermediate results in the cluster's shared directory, so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tierhouse.sources.files import FileSystemClient, escape_glob

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# A thread-local Spark property, so that it is inherited by a job's child threads and isolated from other jobs.
_JOB_DIR_KEY = "tierhouse.jobFolder"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tierhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/tierhouse/{prefix}-{uuid4().hex}"


@contextmanager
def job_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized within the context on exit. Intended for jobs that write their results to tables."""
    sc = spark.sparkContext
    scratch_root = f"{get_shared_dir(spark)}/tierhouse"
    previous_job_dir = sc.getLocalProperty(_JOB_DIR_KEY)
    with FileSystemClient(spark, scratch_root).temporary_folder(
        scratch_root
    ) as job_dir:
        sc.setLocalProperty(_JOB_DIR_KEY, job_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(_JOB_DIR_KEY, previous_job_dir)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to the shared directory and read it back, so that it is computed only once.

    Uses Parquet rather than `checkpoint()`, so that downstream steps can prune columns and Spark has accurate
    size statistics when deciding whether to broadcast.
    """
    spark = df.sparkSession
    job_dir = spark.sparkContext.getLocalProperty(_JOB_DIR_KEY)
    path = (
        f"{job_dir}/{prefix}-{uuid4().hex}"
        if job_dir
        else new_scratch_path(spark, prefix)
    )
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))
