"""Profile a payroll export, load it into a star-schema warehouse, maintain the warehouse and generate reports."""

import argparse
import logging
import tomllib
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.aggregates import group_sum
from starmart.plans.intake.staging import quarantine_lines, stage_export_files
from starmart.plans.profiling.health_report import profile_table
from starmart.plans.reports import pack
from starmart.plans.warehouse import (
    catalog,
    constraints,
    corrections,
    facts,
    maintenance,
    recovery,
    relational,
)
from starmart.plans.warehouse.load import (
    LOADED_TABLES,
    build_warehouse,
    load_state,
    load_summary,
    loaded_tables,
)
from starmart.registry import named_queries
from starmart.schema import CHANGES_SCHEMA, FEED_SCHEMA
from starmart.scratch import materialize
from starmart.session import build_session
from starmart.sources.database import MAX_CONNECTIONS, open_database
from starmart.sources.export_files import ExportFiles
from starmart.sources.releases import Release, read_published_table
from starmart.sources.tables import select_export_columns
from starmart.star import Star
from starmart.streaming import figures, loading
from starmart.streaming.runtime import MAX_BATCH_BYTES, read_landing

FEED_JOBS = {
    "clean": loading.store_cleaned_records,
    "warehouse": loading.load_warehouse,
    "yearly-payroll": figures.yearly_payroll,
    "health": figures.feed_health,
}


def profile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the health report of an export."""
    raw_df = _read_source(spark, args)
    return profile_table(raw_df if _is_parquet(args) else materialize(raw_df))


def stage(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Overwrite a staging table with raw records from export files, quarantining malformed records."""
    return stage_export_files(spark, args.files, args.target, args.multiline)


def load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load an export into a new warehouse, or resume an interrupted load."""
    return load_summary(
        loaded_tables(
            build_warehouse(_read_source(spark, args, args.warehouse), args.warehouse)
        )
    )


def report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Save the seven spending reports for a warehouse."""
    return pack.report_pack(Star.open(spark, args.warehouse), args.target)


def report_database(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Save the seven spending reports for a warehouse in a relational database, without modifying the database."""
    jdbc_options = {
        "connections": args.connections,
        "properties": _load_connection_properties(args),
    }
    return pack.report_from_database(spark, args.url, args.target, **jdbc_options)


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the full pipeline: profile an export, load it and save the reports."""
    return pack.export_to_reports(_read_source(spark, args, args.target), args.target)


def reload(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Reload a warehouse's open fiscal years from a new export."""
    raw_df = _read_source(spark, args, args.warehouse)
    return maintenance.reload_fiscal_years(
        Release.latest(spark, args.warehouse), raw_df, args.first_open_year
    )


def correct(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge a Parquet table of corrections into a warehouse."""
    release = Release.latest(spark, args.warehouse)
    corrections.merge_changes(
        release, spark.read.schema(CHANGES_SCHEMA).parquet(args.changes)
    )
    return facts.control_totals(Star.stored_in(release.publish()))


def conform(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge dimension members that differ only in case or leading and trailing spaces."""
    current_star = Star.stored_in(Release.latest(spark, args.warehouse))
    return maintenance.conform_dimensions(
        current_star, Release.latest(spark, args.warehouse)
    )


def recover(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Backfill missing employee ids by matching warehouse records against an export."""
    current_star = Star.stored_in(Release.latest(spark, args.warehouse))
    raw_df = _read_source(spark, args)
    return recovery.recover_employee_keys(
        current_star, raw_df, Release.latest(spark, args.warehouse)
    )


def enforce(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy rows that satisfy a warehouse's key and length constraints, quarantine the rest, and count both."""
    outcomes = constraints.enforce_constraints(
        Star.open(spark, args.warehouse), args.target
    )
    return group_sum(outcomes, ["table_name", "outcome"], "row_count").orderBy(
        "table_name", "outcome"
    )


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small files written by a streaming job. Stop the stream first."""
    maintenance.compact_tables(Release.latest(spark, args.warehouse))


def sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL statement against a warehouse's tables."""
    return catalog.query_warehouse(Star.open(spark, args.warehouse), args.statement)


def to_database(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy a warehouse into a relational database."""
    release = Release.latest(spark, args.warehouse)
    table_names = [name for name in LOADED_TABLES if name in release.tables]
    with open_database(
        spark, args.url, _load_connection_properties(args), args.connections
    ) as database:
        relational.load_database(
            database, {name: release.table(name) for name in table_names}
        )
        return relational.database_summary(database, table_names)


def status(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Show the status of a warehouse's last load and a summary of its tables."""
    release = Release.latest(spark, args.warehouse)
    print(f"Release {release.number}, {load_state(spark, args.warehouse)}")
    return (
        load_summary({name: release.table(name) for name in release.tables})
        if release.tables
        else None
    )


def unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print a target's unused directories and files, one per line, for an external cleanup job."""
    for path in Release.latest(spark, args.target).unused_paths():
        print(path)


def show(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show a published table, such as a saved report."""
    return read_published_table(spark, args.target, args.table)


def watch_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage CSV export files as they arrive in the landing directory."""
    loading.stage_files(
        spark, args.landing, args.target, args.every, args.batch_bytes
    ).awaitTermination()


def watch_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on Parquet files as they arrive in the landing directory."""
    feed_df = read_landing(spark, args.landing, FEED_SCHEMA, args.batch_bytes)
    FEED_JOBS[args.job](feed_df, args.target, args.every).awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on a data directory or a warehouse."""
    return named_queries()[args.name](spark, args.folder)


ARGUMENTS = {
    "source": {
        "help": "an export: a comma-separated file, a folder of them, or a Parquet table"
    },
    "files": {"help": "a comma-separated file, or a folder of them"},
    "warehouse": {"help": "the warehouse's folder"},
    "target": {"help": "the folder for a job's results"},
    "table": {"help": "see the status command"},
    "changes": {"help": "a Parquet table of upserts and deletes"},
    "landing": {"help": "the folder in which files land whole"},
    "folder": {
        "help": "a data folder, or a warehouse for queries that read nothing else"
    },
    "statement": {"help": "SQL that names fact_payroll and the dim_ tables"},
    "url": {"help": "a JDBC address"},
    "first_open_year": {"type": int, "help": "the first fiscal year to replace"},
    "job": {"choices": FEED_JOBS},
    "name": {
        "choices": named_queries(),
        "metavar": "name",
        "help": "see the list command",
    },
    "--format": {
        "choices": ("csv", "multiline-csv", "parquet"),
        "help": "default: parquet if the path ends in .parquet, else csv with one record per line",
    },
    "--multiline": {
        "action": "store_true",
        "help": "quoted cells may hold line breaks",
    },
    "--every": {
        "help": "keep running at this interval, such as '5 minutes'; default: stop when caught up"
    },
    "--batch-bytes": {
        "type": int,
        "default": MAX_BATCH_BYTES,
        "help": "the bytes of files per batch of a backlog",
    },
    "--properties": {
        "metavar": "FILE",
        "help": "a TOML file of JDBC properties, such as user and password",
    },
    "--connections": {
        "type": int,
        "help": f"parallel connections per table (default: {MAX_CONNECTIONS})",
    },
    "--save": {
        "metavar": "PATH",
        "help": "write the whole result to a new Parquet table instead of printing it",
    },
    "--rows": {
        "type": int,
        "default": 100,
        "help": "how many rows to print (default: %(default)s)",
    },
}
_RESULT_OPTIONS = ("--save", "--rows")
_DATABASE_OPTIONS = ("--properties", "--connections")
COMMANDS = {
    profile: ("source", "--format", *_RESULT_OPTIONS),
    stage: ("files", "target", "--multiline", *_RESULT_OPTIONS),
    load: ("source", "warehouse", "--format", *_RESULT_OPTIONS),
    report: ("warehouse", "target", *_RESULT_OPTIONS),
    report_database: ("url", "target", *_DATABASE_OPTIONS, *_RESULT_OPTIONS),
    run: ("source", "target", "--format", *_RESULT_OPTIONS),
    reload: ("source", "warehouse", "first_open_year", "--format", *_RESULT_OPTIONS),
    correct: ("changes", "warehouse", *_RESULT_OPTIONS),
    conform: ("warehouse", *_RESULT_OPTIONS),
    recover: ("source", "warehouse", "--format", *_RESULT_OPTIONS),
    enforce: ("warehouse", "target", *_RESULT_OPTIONS),
    compact: ("warehouse",),
    sql: ("warehouse", "statement", *_RESULT_OPTIONS),
    to_database: ("warehouse", "url", *_DATABASE_OPTIONS, *_RESULT_OPTIONS),
    status: ("warehouse", *_RESULT_OPTIONS),
    unused: ("target",),
    show: ("target", "table", *_RESULT_OPTIONS),
    watch_files: ("landing", "target", "--every", "--batch-bytes"),
    watch_feed: ("job", "landing", "target", "--every", "--batch-bytes"),
    query: ("name", "folder", *_RESULT_OPTIONS),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query_fn in named_queries().items():
            print(f"{name:30} {query_fn.__doc__.splitlines()[0]}")
        return

    logging.basicConfig(format="%(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    result = args.action(build_session(), args)
    if result is not None and args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(args.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for action, arguments in COMMANDS.items():
        subparser = subparsers.add_parser(
            action.__name__.replace("_", "-"), help=action.__doc__
        )
        subparser.set_defaults(action=action)
        for name in arguments:
            subparser.add_argument(name, **ARGUMENTS[name])
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def _load_connection_properties(args: argparse.Namespace) -> dict[str, str]:
    properties = (
        tomllib.loads(Path(args.properties).read_text()) if args.properties else {}
    )
    return {name: str(value) for name, value in properties.items()}


def _read_source(
    spark: SparkSession, args: argparse.Namespace, quarantine: str | None = None
) -> DataFrame:
    if _is_parquet(args):
        return select_export_columns(spark.read.parquet(args.source))
    files = ExportFiles.from_folder(
        spark, args.source, multiline=args.format == "multiline-csv"
    )
    raw_df = select_export_columns(files.records().drop(*files.absent_columns()))
    if quarantine:
        quarantine_lines(files, quarantine)
    return raw_df


def _is_parquet(args: argparse.Namespace) -> bool:
    return (
        args.format == "parquet"
        if args.format
        else args.source.rstrip("/").endswith(".parquet")
    )
