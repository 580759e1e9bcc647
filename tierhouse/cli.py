"""Load, check and maintain a warehouse from the command line."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from tierhouse.incremental.daily import apply_daily_extracts
from tierhouse.incremental.facts import (
    add_late_customers,
    get_customer_key_map,
    refresh_facts,
    rekey_late_facts,
)
from tierhouse.incremental.refresh import refresh_star
from tierhouse.learning.stored import MODELS
from tierhouse.plans import publishing
from tierhouse.plans.bronze import DEFAULT_ERROR_LIMIT, load_bronze
from tierhouse.plans.build import build_from_bronze, build_warehouse, stored_suite
from tierhouse.plans.gold import FACT_PARTITIONS, GoldSettings, load_gold, read_star
from tierhouse.plans.runs import Run, RunLog, describe_error
from tierhouse.plans.silver import SilverSettings, load_silver
from tierhouse.plans.views import publish_gold_views
from tierhouse.quality.stored import AUDITS
from tierhouse.quality.suites import ERROR, FAIL
from tierhouse.reports.stored import ANALYSES
from tierhouse.reports.tables import load_reports
from tierhouse.schemas import DIM_CUSTOMERS, EXTRACT_DT, FACT_SALES
from tierhouse.session import build_session
from tierhouse.sources.layers import CSV_LINES_SCHEMA, read_daily_extracts
from tierhouse.sources.scratch import job_scratch
from tierhouse.sources.tables import Table
from tierhouse.sources.warehouse import GOLD, LAYERS, QUALITY, SILVER, Warehouse
from tierhouse.streaming.batches import Schedule, read_parquet_stream
from tierhouse.streaming.tables import ingest_bronze

SUCCESS, FAILURE = 0, 1

_STEP_COLUMNS = [
    "step_no",
    "layer",
    "table_name",
    "status",
    "rows_read",
    "rows_written",
    "rows_rejected",
]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The result is the exit status: 1 if a load stopped or a check failed."""
    args = _build_parser().parse_args(argv)
    warehouse = Warehouse(
        build_session(args.master), args.warehouse, args.catalog_prefix, _show_progress
    )
    with job_scratch(warehouse.spark):
        return args.command(warehouse, args)


def build(warehouse: Warehouse, args: Namespace) -> int:
    """Build all three layers from CSV files and store the outcomes of their checks."""
    settings = _build_silver_settings(args), _build_gold_settings(args)
    run = build_warehouse(
        warehouse,
        args.source,
        *settings,
        error_limit=args.error_limit,
        mend=args.mend,
        raise_errors=False,
    )
    return _report_run(run)


def bronze(warehouse: Warehouse, args: Namespace) -> int:
    """Refresh bronze from CSV files."""
    run = load_bronze(
        warehouse,
        args.source,
        error_limit=args.error_limit,
        mend=args.mend,
        raise_errors=False,
    )
    return _report_run(run)


def ingest(warehouse: Warehouse, args: Namespace) -> int:
    """Append to bronze the CSV lines that have arrived as Parquet files since the last time, or keep doing so."""
    lines = read_parquet_stream(warehouse.spark, args.lines, CSV_LINES_SCHEMA)
    ingest_bronze(
        lines, warehouse, Schedule(f"{warehouse.location}/streams/ingest", args.every)
    ).awaitTermination()
    return SUCCESS


def silver(warehouse: Warehouse, args: Namespace) -> int:
    """Refresh silver from bronze."""
    return _report_run(
        load_silver(warehouse, _build_silver_settings(args), raise_errors=False)
    )


def gold(warehouse: Warehouse, args: Namespace) -> int:
    """Refresh the gold tables from silver."""
    return _report_run(
        load_gold(warehouse, _build_gold_settings(args), raise_errors=False)
    )


def views(warehouse: Warehouse, args: Namespace) -> int:
    """Define gold as catalog views over silver. Needs --catalog-prefix, and a metastore to outlast the command."""
    warehouse.register(SILVER)
    publish_gold_views(warehouse)
    return SUCCESS


def resume(warehouse: Warehouse, args: Namespace) -> int:
    """Bring silver and gold up to date with bronze, keeping what this command's last run finished."""
    settings = _build_silver_settings(args), _build_gold_settings(args)
    return _report_run(
        build_from_bronze(warehouse, *settings, resume=True, raise_errors=False)
    )


def reports(warehouse: Warehouse, args: Namespace) -> int:
    """Refresh the customer, product and monthly report tables from gold."""
    return _report_run(
        load_reports(warehouse, read_star(warehouse), args.as_of, raise_errors=False)
    )


def export(warehouse: Warehouse, args: Namespace) -> int:
    """Write gold as one wide sales table for BI tools, and print its folder, which is the same every time."""
    target = warehouse.export(publishing.FLAT_SALES)
    publishing.export_flat_sales(
        read_star(warehouse), target, documented_names=args.documented_names
    )
    print(target.folder)
    return SUCCESS


def document(warehouse: Warehouse, args: Namespace) -> int:
    """Publish gold in the layer `documented`, under the column names and order of the data catalog."""
    for table in publishing.publish_documented(read_star(warehouse), warehouse):
        print(f"{table.name}: {table.count()} rows")
    return SUCCESS


def gate(warehouse: Warehouse, args: Namespace) -> int:
    """Publish the sound fact rows, and hold back the others with a reason."""
    tables = warehouse.table(GOLD, publishing.VALID_SALES), warehouse.table(
        QUALITY, publishing.HELD_BACK_SALES
    )
    publishing.publish_valid_facts(read_star(warehouse).facts, *tables)
    for table in tables:
        print(f"{table.name}: {table.count()} rows")
    return SUCCESS


def daily(warehouse: Warehouse, args: Namespace) -> int:
    """Merge into silver the daily extracts that it doesn't have yet."""
    extracts = read_daily_extracts(warehouse.spark, args.extracts)
    for done in apply_daily_extracts(warehouse, extracts, args.through, args.load_time):
        print(
            f"{done.table_name}: {done.extracts_applied} extracts, {done.rows_read} rows, {done.row_count} stored"
        )
    return SUCCESS


def refresh(warehouse: Warehouse, args: Namespace) -> int:
    """Carry new daily extracts through silver into the gold tables, keeping their keys, and check the result."""
    extracts = read_daily_extracts(warehouse.spark, args.extracts)
    return _report_run(
        refresh_star(
            warehouse, extracts, args.through, args.load_time, raise_errors=False
        )
    )


def rekey(warehouse: Warehouse, args: Namespace) -> int:
    """Add the extracts' new customers to the stored dimension, and give their keys to the facts that await them."""
    dimension = warehouse.table(GOLD, DIM_CUSTOMERS)
    customers = read_daily_extracts(warehouse.spark, args.extracts).customers
    add_late_customers(
        dimension, customers.where(customers[EXTRACT_DT] <= args.through)
    )
    rekey_late_facts(
        warehouse.table(GOLD, FACT_SALES), get_customer_key_map(dimension.read())
    )
    return SUCCESS


def facts(warehouse: Warehouse, args: Namespace) -> int:
    """Apply the daily sales extracts to a partitioned fact table, with keys from the stored dimensions."""
    star = read_star(warehouse)
    sales = read_daily_extracts(warehouse.spark, args.extracts).sales
    due = sales.where(sales[EXTRACT_DT] <= args.through)
    rewritten = refresh_facts(
        warehouse.table(GOLD, FACT_SALES), due, star.customers, star.products
    )
    print(f"{FACT_SALES}: {len(rewritten)} partitions rewritten")
    return SUCCESS


def check(warehouse: Warehouse, args: Namespace) -> int:
    """Run a layer's quality checks, or show what one of them finds."""
    suite = stored_suite(warehouse, args.layer, args.as_of)
    if args.findings is None:
        outcomes = suite.run(warehouse.spark)
        outcomes.show(len(suite.checks), truncate=False)
        return (
            SUCCESS
            if outcomes.where(outcomes.status.isin(FAIL, ERROR)).isEmpty()
            else FAILURE
        )
    if args.findings not in suite.checks:
        print(
            f"The {args.layer} checks are: {', '.join(suite.checks)}", file=sys.stderr
        )
        return FAILURE
    suite.findings(args.findings).show(args.rows, truncate=False)
    return SUCCESS


def audit(warehouse: Warehouse, args: Namespace) -> int:
    """Store an audit of the loaded layers as a table of the quality layer, and show its first rows."""
    table = warehouse.table(QUALITY, f"audit_{args.name}")
    return _write_and_show(table, AUDITS[args.name](warehouse), args.rows)


def analyze(warehouse: Warehouse, args: Namespace) -> int:
    """Store an analysis of the sales as a report table of the gold layer, and show its first rows."""
    table = warehouse.table(GOLD, f"report_{args.name}")
    return _write_and_show(table, ANALYSES[args.name](warehouse, args.as_of), args.rows)


def learn(warehouse: Warehouse, args: Namespace) -> int:
    """Fit a model to the loaded layers, store its results as a table of the gold layer, and show its first rows."""
    table = warehouse.table(GOLD, f"learned_{args.name}")
    return _write_and_show(table, MODELS[args.name](warehouse, args.as_of), args.rows)


def log(warehouse: Warehouse, args: Namespace) -> int:
    """Show the latest entries of the run log."""
    _show_steps(
        RunLog(warehouse).read().orderBy("logged_at", ascending=False),
        args.rows,
        "logged_at",
        "job",
        "run_no",
    )
    return SUCCESS


def compact(warehouse: Warehouse, args: Namespace) -> int:
    """Rewrite what appends have scattered, and list the folders that no table uses any more."""
    for layer in LAYERS:
        for table in warehouse.tables(layer):
            table.compact()
            for folder in table.unused_folders():
                print(folder)
    return SUCCESS


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tierhouse", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="folder or URI that holds the layers"
    )
    parser.add_argument(
        "--catalog-prefix",
        help="also register the tables for SQL, as PREFIXsilver.TABLE and so on",
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names it")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable[[Warehouse, Namespace], int],
        *options: Callable[[ArgumentParser], None],
    ):
        subparser = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_options in options:
            add_options(subparser)

    add(build, _source_options, _silver_options, _gold_options)
    add(bronze, _source_options)
    add(ingest, _ingest_options)
    add(silver, _silver_options)
    add(gold, _gold_options)
    add(views)
    add(resume, _silver_options, _gold_options)
    add(reports, _as_of_option)
    add(export, _export_options)
    add(document)
    add(gate)
    add(daily, _daily_options, _load_time_option)
    add(refresh, _daily_options, _load_time_option)
    add(rekey, _daily_options)
    add(facts, _daily_options)
    add(check, _check_options, _as_of_option, _rows_option)
    add(audit, _make_name_option(AUDITS), _rows_option)
    add(analyze, _make_name_option(ANALYSES), _as_of_option, _rows_option)
    add(learn, _make_name_option(MODELS), _as_of_option, _rows_option)
    add(log, _rows_option)
    add(compact)
    return parser


def _source_options(parser: ArgumentParser) -> None:
    parser.add_argument("source", help="folder with the CSV files")
    parser.add_argument(
        "--error-limit",
        type=_limit,
        default=DEFAULT_ERROR_LIMIT,
        help="bad lines per file, or none",
    )
    parser.add_argument(
        "--mend",
        action="store_true",
        help="also load lines that are only written in the wrong way",
    )


def _ingest_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "lines",
        help="folder of Parquet files with feed, file_name, line_no and line_text",
    )
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep looking for new files this often, such as '1 minute'",
    )


def _silver_options(parser: ArgumentParser) -> None:
    _as_of_option(parser)
    _load_time_option(parser)
    parser.add_argument(
        "--strict-dates",
        action="store_true",
        help="refuse sales with an impossible date",
    )
    parser.add_argument(
        "--sales-by-month",
        action="store_true",
        help="partition sales, for cheaper daily merges",
    )


def _gold_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--partition-facts-by",
        choices=FACT_PARTITIONS,
        help="for a fact that is maintained in place",
    )
    parser.add_argument(
        "--keep-keys",
        action="store_true",
        help="don't renumber known customers and products",
    )
    parser.add_argument(
        "--one-row-per-line",
        action="store_true",
        help="don't let repeated keys multiply sales",
    )


def _export_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--documented-names",
        action="store_true",
        help="name the columns as the data catalog does",
    )


def _daily_options(parser: ArgumentParser) -> None:
    parser.add_argument("extracts", help="folder with the daily Parquet extracts")
    parser.add_argument(
        "--through",
        type=date.fromisoformat,
        default=date.max,
        help="last extract day to apply",
    )


def _check_options(parser: ArgumentParser) -> None:
    parser.add_argument("layer", choices=[SILVER, GOLD])
    parser.add_argument(
        "--findings",
        metavar="CHECK",
        help="show the offending rows or values of this check",
    )


def _make_name_option(names: Collection[str]) -> Callable[[ArgumentParser], None]:
    def add_option(parser: ArgumentParser) -> None:
        parser.add_argument("name", choices=names)

    return add_option


def _as_of_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="the day that counts as today",
    )


def _load_time_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--load-time",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="stamped on the rows",
    )


def _rows_option(parser: ArgumentParser) -> None:
    parser.add_argument("--rows", type=int, default=50, help="how many rows to show")


def _limit(text: str) -> int | None:
    if text != "none" and not text.isdecimal():
        raise ArgumentTypeError("expected a count or the word none")
    return None if text == "none" else int(text)


def _build_silver_settings(args: Namespace) -> SilverSettings:
    return SilverSettings(
        args.as_of, args.load_time, args.strict_dates, args.sales_by_month
    )


def _build_gold_settings(args: Namespace) -> GoldSettings:
    return GoldSettings(args.partition_facts_by, args.keep_keys, args.one_row_per_line)


def _write_and_show(table: Table, result: DataFrame, rows: int) -> int:
    table.replace(result)
    table.read().show(rows, truncate=False)
    return SUCCESS


def _show_progress(line: str) -> None:
    print(line, file=sys.stderr, flush=True)


def _report_run(run: Run) -> int:
    _show_steps(run.frame(), len(run.steps))
    print(f"{run.job} took {run.seconds:.1f} seconds")
    if run.error:
        print(": ".join(describe_error(run.error)), file=sys.stderr)
    return FAILURE if run.error else SUCCESS


def _show_steps(entries: DataFrame, rows: int, *leading: str) -> None:
    entries.selectExpr(
        *leading, *_STEP_COLUMNS, "round(seconds, 1) AS seconds", "error_kind"
    ).show(rows, False)
