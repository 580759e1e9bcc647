"""File stream sources and exactly-once micro-batch writes to tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tierhouse.operators.joins import join_on
from tierhouse.sources.files import escape_glob
from tierhouse.sources.scratch import job_scratch
from tierhouse.sources.tables import StagedWrite, Table

DEFAULT_BATCH_BYTES = 64 << 30
# Partition column of an upsert table: 0 for the base partition, increasing with each later delta.
_DELTA = "dwh_delta"


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream a folder of Parquet files, or a single file, in batches of about `batch_bytes`."""
    parent, _, name = path.rstrip("/").rpartition("/")
    # The file source treats a plain path as a directory, whereas a glob pattern can also match a single file.
    pattern = f"{escape_glob(parent or '.')}/{{{escape_glob(name)}}}"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(pattern)
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first arrives.

    `dropDuplicates` would send all duplicates of a row to one task, whereas an aggregate merges them before the shuffle.
    In a stream, `current_timestamp` is the batch timestamp, so a row is new if all its duplicates share one timestamp.
    """
    grouped = stream.withColumn("_batch_time", current_timestamp()).groupBy(
        *stream.columns
    )
    flagged_df = grouped.agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return flagged_df.where("_is_new").drop("_is_new")


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger interval of a streaming query.

    Without an `interval`, such as "1 minute", the query processes all available data and stops.
    """

    checkpoint: str
    interval: str | None = None


@dataclass(frozen=True)
class UpsertTable:
    """A keyed merge-on-read table that stores upserts as deltas, so write cost scales roughly with batch size.

    `combine` merges the rows of each key into their final state and must accept its own output as input. A key
    may appear in several deltas, so always query the table through `read`. A `small` table is compacted on every
    write and has no deltas.
    """

    table: Table
    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]
    small: bool = False

    def read(self) -> DataFrame:
        """Return the current rows, merging only the keys that appear in a delta."""
        num_partitions = len(self._sizes())
        base_df, deltas_df = (
            self.table.read(partition_ids).drop(_DELTA)
            for partition_ids in ([0], range(1, num_partitions))
        )
        if num_partitions < 2:
            return base_df
        changed_keys = deltas_df.select(*self.keys).distinct()
        matched_df, unmatched_df = (
            join_on(base_df, changed_keys, self.keys, how, nulls_match=True)
            for how in ("semi", "anti")
        )
        return unmatched_df.unionByName(self.combine(matched_df.unionByName(deltas_df)))

    def draft(self, df: DataFrame) -> StagedWrite:
        return self._draft(df, len(self._sizes()))

    def publish(self, delta: StagedWrite, metadata: Mapping[str, int]) -> None:
        """Commit a delta. A partition is compacted with all later ones once their total row count reaches its own.

        This keeps both the partition count and write amplification logarithmic in the table size.
        """
        sizes = self._sizes()
        compaction_candidates = (
            partition_id
            for partition_id, size in enumerate(sizes)
            if size <= sum(sizes[partition_id + 1 :]) + delta.rows
        )
        target_partition = 0 if self.small else next(compaction_candidates, len(sizes))
        partitions_to_compact = range(target_partition, len(sizes))
        if partitions_to_compact:
            delta = self._draft(
                self.table.read(partitions_to_compact)
                .unionByName(self.table.read_draft(delta))
                .drop(_DELTA),
                target_partition,
            )
        sizes = sizes[:target_partition] + [delta.rows] * bool(delta.rows)
        self.table.publish_partitions(
            delta, partitions_to_compact, {**metadata, "part_rows": sizes}
        )

    def _draft(self, df: DataFrame, partition_id: int) -> StagedWrite:
        return self.table.draft(
            self.combine(df).withColumn(_DELTA, lit(partition_id)), _DELTA
        )

    def _sizes(self) -> list[int]:
        return self.table.version().marks.get("part_rows", [])


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with idempotent writes. The batch ID is committed with the data, so replays are skipped."""

    rows: DataFrame
    number: int
    stream_id: str

    def append(
        self, table: Table, df: DataFrame, partition_by: str | None = None
    ) -> None:
        if not self._is_in(table):
            self.append_draft(table, table.draft(df, partition_by))

    def append_draft(self, table: Table, staged: StagedWrite) -> None:
        if not self._is_in(table):
            table.publish_partitions(staged, (), self._marks())

    def upsert(self, target: UpsertTable, df: DataFrame) -> None:
        # Stage the delta even on replay, because a stateful stream commits its state only if the batch is consumed.
        delta = target.draft(df)
        if not self._is_in(target.table):
            target.publish(delta, self._marks())

    def _marks(self) -> dict[str, int]:
        return {f"stream {self.stream_id}": self.number}

    def _is_in(self, table: Table) -> bool:
        return table.version().marks.get(f"stream {self.stream_id}", -1) >= self.number


def start(
    stream: DataFrame, schedule: Schedule, batch_handler: Callable[[MicroBatch], None]
) -> StreamingQuery:
    """Start a query that calls `batch_handler` with each micro-batch of new rows (updated rows for aggregations)."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint, so a run with a fresh checkpoint isn't mistaken for a replay.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with job_scratch(batch_df.sparkSession):
            batch_handler(MicroBatch(batch_df, batch_id, query_id))

    trigger = (
        {"processingTime": schedule.interval}
        if schedule.interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", schedule.checkpoint
    )
    return writer.outputMode("update").trigger(**trigger).start()
