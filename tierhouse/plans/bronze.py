"""Bronze layer: ingest the source files into typed tables, preserving the raw values."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tierhouse.plans.runs import LoadRejectedError, StepResult, Run, Step, run_steps
from tierhouse.schemas import FEEDS, Feed
from tierhouse.sources.csv import (
    REJECT_COLUMNS,
    bad_lines,
    validate_delivered_lines,
    stage_feed,
)
from tierhouse.sources.frames import union_all
from tierhouse.sources.mending import REPAIRED_TEXT, repair_lines
from tierhouse.sources.tables import Table
from tierhouse.sources.warehouse import BRONZE, QUALITY, Warehouse

# Maximum number of bad lines allowed per file before its feed is rejected.
DEFAULT_ERROR_LIMIT = 10


class TooManyBadLines(LoadRejectedError):
    def __init__(self, file_name: str, bad_line_count: int, error_limit: int):
        super().__init__(
            f"{file_name} has {bad_line_count} bad lines, more than the limit of {error_limit}"
        )
        self.file_name = file_name
        self.bad_lines = bad_line_count


def load_bronze(
    warehouse: Warehouse,
    source_dir: str,
    *,
    error_limit: int | None = DEFAULT_ERROR_LIMIT,
    mend: bool = False,
    tables: Iterable[str] = tuple(FEEDS),
    raise_errors: bool = True,
) -> Run:
    """Refresh the bronze tables from the CSV files in `source_dir`, quarantining bad lines.

    A feed fails if any of its files has more than `error_limit` bad lines; None disables the limit.
    With `mend`, lines that only have formatting errors are repaired and loaded, and don't count as bad.
    The first failure stops the load and leaves that table and all subsequent tables unchanged.
    """
    steps = build_bronze_steps(warehouse, source_dir, error_limit, mend, tables)
    return run_steps(warehouse, "load_bronze", [steps], raise_errors=raise_errors)


def build_bronze_steps(
    warehouse: Warehouse,
    source_dir: str,
    error_limit: int | None,
    mend: bool,
    tables: Iterable[str] = tuple(FEEDS),
) -> list[Step]:
    prepare = partial(_prepare, warehouse, source_dir, error_limit, mend)
    return [
        Step(BRONZE, warehouse.table(BRONZE, table), partial(prepare, FEEDS[table]))
        for table in tables
    ]


def get_quarantine_table(warehouse: Warehouse) -> Table:
    """Return the table of bad lines from each feed's latest load, partitioned by feed."""
    return warehouse.table(QUALITY, "bad_lines")


def find_bad_lines(lines: DataFrame) -> DataFrame:
    """Validate raw source lines without loading them and return the bad ones. Lines of unknown feeds are ignored."""
    return bad_lines(validate_delivered_lines(lines))


def preview_repairs(quarantined_df: DataFrame) -> DataFrame:
    """Return the quarantined lines of any feed with the repaired text, if any, that a load with `mend` would use."""
    repairs_per_feed = (
        repair_lines(quarantined_df.where(col("feed") == name), feed)
        for name, feed in FEEDS.items()
    )
    return union_all(
        lines.select(*REJECT_COLUMNS, REPAIRED_TEXT) for lines in repairs_per_feed
    )


def _prepare(
    warehouse: Warehouse,
    source_dir: str,
    error_limit: int | None,
    mend: bool,
    feed: Feed,
) -> StepResult:
    table = warehouse.table(BRONZE, feed.table)
    quarantine = get_quarantine_table(warehouse)
    staged, rejected_df = stage_feed(table, source_dir, feed)
    if mend:
        repair_results = repair_lines(rejected_df, feed)
        is_repaired = col(REPAIRED_TEXT).isNotNull()
        staged = staged.union(
            table.draft(repair_results.where(is_repaired).select(*feed.columns))
        )
        rejected_df = repair_results.where(~is_repaired).select(*REJECT_COLUMNS)
    staged_rejects = quarantine.draft(rejected_df, partition_by="feed")
    may_exceed_limit = error_limit is not None and staged_rejects.rows > error_limit
    return StepResult(
        staged,
        rows_read=staged.rows + staged_rejects.rows,
        rows_rejected=staged_rejects.rows,
        publish_rejects=partial(
            quarantine.publish_partitions, staged_rejects, [feed.table]
        ),
        error=(
            _check_error_limit(error_limit, quarantine.read_draft(staged_rejects))
            if may_exceed_limit
            else None
        ),
    )


def _check_error_limit(
    error_limit: int, rejected_df: DataFrame
) -> TooManyBadLines | None:
    violation = (
        rejected_df.groupBy("file_name")
        .count()
        .where(col("count") > error_limit)
        .orderBy("file_name")
        .first()
    )
    return violation and TooManyBadLines(
        violation["file_name"], violation["count"], error_limit
    )
