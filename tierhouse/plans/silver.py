"""Load the silver layer: cleaned tables stored with audit columns."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tierhouse.functions.dates import month_start
from tierhouse.plans.cleaning import clean_sales, clean_table, has_impossible_date
from tierhouse.plans.runs import LoadRejectedError, StepResult, Run, Step, run_steps
from tierhouse.schemas import (
    CREATED_AT,
    CUSTOMERS,
    FEEDS,
    ORDER_MONTH,
    PRODUCTS,
    SALES,
    UPDATED_AT,
)
from tierhouse.sources.layers import Layer
from tierhouse.sources.tables import Table, clustered
from tierhouse.sources.warehouse import BRONZE, QUALITY, SILVER, Warehouse

_RAW_LINE = "dwh_raw_line"


class ImpossibleDates(LoadRejectedError):
    def __init__(self, rows: int):
        super().__init__(f"{rows} sales lines have a date that doesn't exist")


@dataclass(frozen=True)
class SilverSettings:
    """Configuration for a silver load.

    as_of: cutoff date; later birth dates are set to null.
    load_time: audit timestamp added to every row.
    strict_dates: fail the sales load if any line has an invalid calendar date, instead of setting the date to null.
    sales_by_month: partition sales by order month. This adds a shuffle at load time but lets daily merges
        rewrite only the affected partitions.
    """

    as_of: date = field(default_factory=date.today)
    load_time: datetime = field(default_factory=datetime.now)
    strict_dates: bool = False
    sales_by_month: bool = False


def load_silver(
    warehouse: Warehouse,
    settings: SilverSettings,
    *,
    tables: Iterable[str] = tuple(FEEDS),
    raise_errors: bool = True,
) -> Run:
    """Refresh the silver tables from the stored bronze layer. The first failure stops the load."""
    return run_steps(
        warehouse,
        "load_silver",
        [build_silver_steps(warehouse, settings, tables)],
        raise_errors=raise_errors,
    )


def build_silver_steps(
    warehouse: Warehouse, settings: SilverSettings, tables: Iterable[str] = tuple(FEEDS)
) -> list[Step]:
    return [
        Step(
            SILVER,
            warehouse.table(SILVER, table),
            partial(_prepare, warehouse, table, settings),
            reads=(warehouse.table(BRONZE, table),),
            settings=f"as_of={settings.as_of} strict={settings.strict_dates} by_month={settings.sales_by_month}",
        )
        for table in tables
    ]


def read_silver(warehouse: Warehouse) -> Layer:
    """Read the stored silver tables."""
    return warehouse.read_layer(SILVER)


def get_invalid_dates_table(warehouse: Warehouse) -> Table:
    """Return the quarantine table of raw sales lines with invalid calendar dates from the latest silver load."""
    return warehouse.table(QUALITY, "impossible_sales_dates")


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal, which is independent of the session time zone."""
    return lit(timestamp.replace(tzinfo=None).isoformat(" ")).cast("timestamp_ntz")


def with_audit_columns(
    df: DataFrame, load_time: datetime, *, updatable: bool = True
) -> DataFrame:
    """Add `CREATED_AT` set to `load_time` and, if rows can be updated in place, a null `UPDATED_AT`."""
    timestamped_df = df.withColumn(CREATED_AT, timestamp_literal(load_time))
    return (
        timestamped_df.withColumn(UPDATED_AT, lit(None).cast("timestamp_ntz"))
        if updatable
        else timestamped_df
    )


def partition_by_order_month(sales_df: DataFrame) -> DataFrame:
    """Add the order month to cleaned sales and cluster by it for a partitioned write."""
    return clustered(
        sales_df.withColumn(ORDER_MONTH, month_start(col("sls_order_dt"))), ORDER_MONTH
    )


def _prepare(warehouse: Warehouse, table: str, settings: SilverSettings) -> StepResult:
    raw_df = warehouse.table(BRONZE, table).read().select(*FEEDS[table].columns)
    target = warehouse.table(SILVER, table)
    if table == SALES:
        return _prepare_sales(
            raw_df, target, get_invalid_dates_table(warehouse), settings
        )
    cleaned_df = with_audit_columns(
        clean_table(table, raw_df, settings.as_of),
        settings.load_time,
        updatable=table != PRODUCTS,
    )
    staged = target.draft(cleaned_df)
    # Cleaning only drops rows for customers, so other tables can reuse the row count from the write.
    return StepResult(
        staged, rows_read=raw_df.count() if table == CUSTOMERS else staged.rows
    )


def _prepare_sales(
    raw_df: DataFrame, target: Table, quarantine: Table, settings: SilverSettings
) -> StepResult:
    if settings.strict_dates:
        rejects = quarantine.draft(raw_df.where(has_impossible_date()))
        if rejects.rows:
            publish = partial(quarantine.publish, rejects)
            return StepResult(
                rows_rejected=rejects.rows,
                publish_rejects=publish,
                error=ImpossibleDates(rejects.rows),
            )

    # Keep the raw values of rows with invalid dates in an internal struct column to avoid scanning bronze twice.
    sales_df = clean_sales(
        raw_df.withColumn(
            _RAW_LINE, when(has_impossible_date(), struct(*raw_df.columns))
        )
    )
    sales_df = with_audit_columns(sales_df, settings.load_time)
    staged = (
        target.draft(partition_by_order_month(sales_df), ORDER_MONTH)
        if settings.sales_by_month
        else target.draft(sales_df)
    )
    rejects = quarantine.draft(
        target.read_draft(staged).dropna(subset=_RAW_LINE).select(f"{_RAW_LINE}.*")
    )
    return StepResult(
        staged.select(name for name in staged.schema.names if name != _RAW_LINE),
        rows_read=staged.rows,
        rows_rejected=rejects.rows,
        publish_rejects=partial(quarantine.publish, rejects),
    )
