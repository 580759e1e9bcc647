"""Run a load as numbered steps and record them in a persistent run log."""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, astuple, dataclass, replace
from datetime import UTC, datetime
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from tierhouse.session import concurrently
from tierhouse.sources.frames import create_summary_df
from tierhouse.sources.scratch import job_scratch
from tierhouse.sources.tables import StagedWrite, CommitMetadata, Table
from tierhouse.sources.warehouse import Warehouse

LOADED = "loaded"
KEPT = "kept"
FAILED = "failed"
SKIPPED = "skipped"
# Commit metadata key for an ID that is regenerated on each full refresh and preserved by in-place updates.
ORIGIN = "origin"

LOG_SCHEMA = (
    "job string, run_no int, step_no int, layer string, table_name string, status string, rows_read bigint,"
    " rows_written bigint, rows_rejected bigint, seconds double, error_kind string, error_message string,"
    " state string, logged_at string"
)


class LoadRejectedError(Exception):
    """Raised when the input is readable but fails the data quality checks required to load it."""


@dataclass(frozen=True)
class StepResult:
    """The staged, unpublished output of a step. If `error` is set, only rejected rows are published.

    A successful step without `rows` either updated its table in place or was a no-op (`up_to_date`).
    """

    rows: StagedWrite | None = None
    rows_read: int | None = None
    rows_rejected: int | None = None
    marks: CommitMetadata = None
    publish_rejects: Callable[[], None] | None = None
    up_to_date: bool = False
    error: Exception | None = None
    seconds: float | None = None


@dataclass(frozen=True)
class Step:
    """A load step that refreshes one table. Its result depends only on `reads` and `settings`."""

    layer: str
    table: Table
    prepare: Callable[[], StepResult]
    reads: tuple[Table, ...] = ()
    settings: str = ""

    def state(self) -> str:
        return json.dumps(
            [
                self.settings,
                *(table.version().number for table in (self.table, *self.reads)),
            ]
        )


@dataclass(frozen=True)
class LogEntry:
    """The outcome of one step. An entry with step number 0 and no table summarizes the whole run."""

    job: str
    run_no: int
    step_no: int
    layer: str | None = None
    table_name: str | None = None
    status: str = SKIPPED
    rows_read: int | None = None
    rows_written: int | None = None
    rows_rejected: int | None = None
    seconds: float | None = None
    error_kind: str | None = None
    error_message: str | None = None
    state: str | None = None
    logged_at: str | None = None


class RunLog:
    """A run log stored as one small JSON file per entry, written as soon as the step ends."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._folder = f"{warehouse.location}/run_log"

    def last_run_no(self, job: str) -> int:
        return int(
            self._warehouse.files.last_name(f"{self._folder}/{job}", "[0-9]*") or 0
        )

    def entries(self, job: str, run_no: int) -> list[LogEntry]:
        fs = self._warehouse.files
        run_dir = self._run_folder(job, run_no)
        return [
            LogEntry(**json.loads(fs.read_text(f"{run_dir}/{name}")))
            for name in fs.names(run_dir, "*.json")
        ]

    def write(self, entry: LogEntry) -> LogEntry:
        entry = replace(
            entry, logged_at=datetime.now(UTC).isoformat(timespec="milliseconds")
        )
        path = f"{self._run_folder(entry.job, entry.run_no)}/{entry.step_no:03d}.json"
        self._warehouse.files.create_text(path, json.dumps(asdict(entry)))
        return entry

    def read(self) -> DataFrame:
        """Return the log entries of all jobs as a DataFrame."""
        return self._warehouse.spark.read.schema(LOG_SCHEMA).json(
            self._folder, recursiveFileLookup=True
        )

    def _run_folder(self, job: str, run_no: int) -> str:
        return f"{self._folder}/{job}/{run_no:08d}"


class Run:
    """A single job run, tracking its step log entries, its duration and the error that stopped it, if any."""

    def __init__(self, warehouse: Warehouse, job: str):
        self.spark = warehouse.spark
        self.job = job
        self._progress = warehouse.progress
        self._log = RunLog(warehouse)
        self._started = time.monotonic()
        self.number = self._log.last_run_no(job) + 1
        self.steps: list[LogEntry] = []
        self.seconds: float | None = None
        self.error: Exception | None = None

    def frame(self) -> DataFrame:
        """Return this run's step log entries as a DataFrame."""
        return create_summary_df(self.spark, map(astuple, self.steps), LOG_SCHEMA)

    def finished_before(self) -> dict[tuple[str, str], LogEntry]:
        """Return the log entries of completed steps from the job's previous run, keyed by layer and table."""
        entries = self._log.entries(self.job, self.number - 1)
        return {
            (entry.layer, entry.table_name): entry
            for entry in entries
            if entry.status in (LOADED, KEPT)
        }

    def announce(self, step: Step, message: str) -> None:
        self._progress(f"{self.job}: {step.layer}.{step.table.name} {message}")

    def record(self, step: Step, status: str, **details: Any) -> None:
        entry = self._write(
            len(self.steps) + 1,
            status,
            layer=step.layer,
            table_name=step.table.name,
            **details,
        )
        self.steps.append(entry)
        self.announce(
            step,
            (
                status
                if entry.seconds is None
                else f"{status} after {entry.seconds:.1f} seconds"
            ),
        )

    def finish(self) -> None:
        self.seconds = time.monotonic() - self._started
        self._write(0, FAILED if self.error else LOADED, seconds=self.seconds)

    def _write(self, step_no: int, status: str, **details: Any) -> LogEntry:
        if status == FAILED:
            details["error_kind"], details["error_message"] = describe_error(self.error)
        return self._log.write(
            LogEntry(self.job, self.number, step_no, status=status, **details)
        )


def run_steps(
    warehouse: Warehouse,
    job: str,
    stages: Sequence[Sequence[Step]],
    *,
    raise_errors: bool = True,
    resume: bool = False,
) -> Run:
    """Run the stages sequentially and log every step.

    Steps within a stage are independent, so they are prepared concurrently, but they are published in order.
    After the first failure, earlier tables stay loaded and the rest are unchanged. With `resume`, a step
    completed in the job's previous run is not rerun unless its table, inputs or settings have changed.
    """
    run = Run(warehouse, job)
    completed_entries = run.finished_before() if resume else {}
    with job_scratch(warehouse.spark):
        for stage in stages:
            _run_stage(run, stage, completed_entries)
    run.finish()
    if run.error and raise_errors:
        raise run.error
    return run


def _run_stage(
    run: Run,
    stage: Sequence[Step],
    completed_entries: Mapping[tuple[str, str], LogEntry],
) -> None:
    previous_entries = {
        step: completed_entries.get((step.layer, step.table.name)) for step in stage
    }
    up_to_date = {
        step: entry
        for step, entry in previous_entries.items()
        if entry and entry.state == step.state()
    }
    pending_steps = (
        [] if run.error else [step for step in stage if step not in up_to_date]
    )
    for step in pending_steps:
        run.announce(step, "started")
    with concurrently(
        run.spark, (partial(_prepare, step) for step in pending_steps)
    ) as futures:
        futures_by_step = dict(zip(pending_steps, futures))
        for step in stage:
            if run.error:
                run.record(step, SKIPPED)
            elif step in up_to_date:
                run.record(
                    step,
                    KEPT,
                    rows_written=up_to_date[step].rows_written,
                    state=up_to_date[step].state,
                )
            else:
                _publish(run, step, futures_by_step[step].result())


def _prepare(step: Step) -> StepResult:
    start_time = time.monotonic()
    try:
        result = step.prepare()
    except Exception as error:
        result = StepResult(error=error)
    return replace(result, seconds=time.monotonic() - start_time)


def _publish(run: Run, step: Step, result: StepResult) -> None:
    metrics = {
        "rows_read": result.rows_read,
        "rows_rejected": result.rows_rejected,
        "seconds": result.seconds,
    }
    try:
        if result.publish_rejects:
            result.publish_rejects()
        if result.error:
            raise result.error
        if result.rows:
            step.table.publish(
                result.rows, {ORIGIN: uuid4().hex, **(result.marks or {})}
            )
    except Exception as error:
        run.error = error
        run.record(step, FAILED, **metrics)
    else:
        rows_written = result.rows.rows if result.rows else None
        run.record(
            step,
            KEPT if result.up_to_date else LOADED,
            rows_written=rows_written,
            state=step.state(),
            **metrics,
        )


def describe_error(error: Exception) -> tuple[str, str]:
    """Return the Spark error condition (falling back to the class name) and the message without its stack trace."""
    condition = error.getCondition() if isinstance(error, PySparkException) else None
    return (
        condition or type(error).__name__,
        str(error).partition("\n\tat ")[0].partition("\n\nJVM stacktrace")[0],
    )
