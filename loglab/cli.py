"""Command-line interface with one subcommand per batch or streaming job, plus `query` for predefined queries.

Each job's options are generated from its function signature, so the two stay in sync.
"""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loglab.jobs import (
    lab_database,
    lab_reports,
    lab_revisions,
    lab_upserts,
    log_loads,
    log_summaries,
    workbook_loads,
)
from loglab.operators.gates import DataQualityError
from loglab.plans import labs, loads, steps, streams, weblogs
from loglab.session import session_builder
from loglab.sources.database import Database
from loglab.sources.files import (
    INPUT_SCHEMAS,
    file_stream_options,
    is_existing_table,
    scan_raw_lines,
    stream_parquet,
)
from loglab.sources.workbooks import read_workbook_folder
from loglab.streaming import labs as lab_streams
from loglab.streaming import weblogs as log_streams
from loglab.streaming.sink import StreamOptions

JOBS = (
    log_loads.load_log_report,
    log_loads.load_log_database,
    log_loads.load_log_detail,
    log_loads.load_if_clean,
    log_loads.load_batches,
    log_loads.load_new_deliveries,
    log_loads.backfill_dates,
    log_loads.reconcile_detail,
    log_summaries.update_browser_report,
    log_summaries.update_visitor_sketches,
    lab_reports.run_strict_report,
    lab_reports.run_lenient_report,
    lab_reports.export_by_test,
    lab_reports.gate_sheets,
    lab_upserts.update_flagged_patients,
    lab_upserts.merge_latest_results,
    lab_revisions.store_decoded,
    lab_revisions.revise_catalog,
    lab_database.import_patients,
    lab_database.run_database_report,
    lab_database.run_strict_database_report,
    lab_database.report_workbooks_to_database,
    workbook_loads.ingest_workbooks,
    workbook_loads.report_workbooks_strict,
    workbook_loads.report_workbooks_lenient,
    workbook_loads.merge_resent_workbooks,
    workbook_loads.notify_corrections,
    log_streams.stream_log_detail,
    log_streams.stream_browser_report,
    log_streams.stream_region_traffic,
    lab_streams.stream_lab_quality,
    lab_streams.stream_patient_alerts,
    lab_streams.stream_workbook_ingest,
)

# Maps each DataFrame parameter of a job to its input table.
SOURCES = {
    "log_lines": "log_lines",
    "log_stream": "log_lines",
    "ip_lines": "ip_lines",
    "results": "lab_results",
    "result_stream": "lab_results",
    "catalog": "test_catalog",
    "patients": "patients",
    "workbooks": "lab_workbooks",
}


def read_json(path: str) -> dict:
    """Load a JSON object from a local file."""
    return json.loads(Path(path).read_text(encoding="utf-8"))


# Option value converters, keyed by the parameter's type annotation.
CONVERTERS = {
    "str": str,
    "int": int,
    "date": date.fromisoformat,
    "datetime": datetime.fromisoformat,
    "Vocabulary": read_json,
    "LateRows": str,
}


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of `loglab.plans`, keyed by name."""
    return {
        name: function
        for module in (weblogs, labs, loads, streams, steps)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="loglab", description="Reports from access logs and lab results."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    queries = get_named_queries()
    query_help = "\n".join(
        f"  {name:31}{_get_docstring_summary(function)}"
        for name, function in queries.items()
    )
    query_parser = subparsers.add_parser(
        "query",
        help="Run a ready-made query over a folder of input tables.",
        epilog=f"queries:\n{query_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument("name", choices=queries, metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="folder that holds <table>.parquet"
    )
    query_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; otherwise a few rows are shown",
    )
    query_parser.set_defaults(job=None)

    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=_get_docstring_summary(job),
            description=inspect.getdoc(job),
        )
        job_parser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            _add_options(job_parser, parameter)
    return parser


def execute_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command to completion."""
    if args.job is None:
        result = get_named_queries()[args.name](spark, args.data)
        if args.output:
            result.write.parquet(args.output)
            return
    else:
        result = args.job(
            **{
                name: _resolve_argument(spark, args, name)
                for name in inspect.signature(args.job).parameters
            }
        )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(truncate=60)
    elif result is not None:
        print(result)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in a new Spark session. Jobs use the Hive metastore, so their tables persist across sessions."""
    args = build_parser().parse_args(argv)
    builder = (
        session_builder() if args.job is None else session_builder().enableHiveSupport()
    )
    with builder.getOrCreate() as spark:
        try:
            execute_command(spark, args)
        except DataQualityError as error:
            raise SystemExit(f"Nothing was stored. {error}") from error


def read_source(spark: SparkSession, table: str, location: str) -> DataFrame:
    """Read an input from a `.parquet` path, a catalog table, or a directory of .xlsx or text files."""
    if is_existing_table(spark, location):
        return spark.table(location)
    is_parquet = location.rstrip("/").endswith(".parquet")
    if not is_parquet and table == "lab_workbooks":
        return read_workbook_folder(spark, location)
    if not is_parquet and table in ("log_lines", "ip_lines"):
        return scan_raw_lines(spark, location)
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(location)


def read_source_stream(
    spark: SparkSession, table: str, location: str, max_files_per_batch: int | None
) -> DataFrame:
    """Read an input as a stream from a catalog table or a Parquet path."""
    if is_existing_table(spark, location):
        return spark.readStream.options(
            **file_stream_options(max_files_per_batch)
        ).table(location)
    return stream_parquet(spark, location, table, max_files_per_batch)


def _add_options(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.name in SOURCES:
        parser.add_argument(
            flag,
            required=True,
            metavar="SOURCE",
            help=f"path or table of {SOURCES[parameter.name]}",
        )
        if parameter.name.endswith("_stream"):
            parser.add_argument(
                "--max-files-per-batch",
                type=int,
                help="otherwise a backlog becomes one batch",
            )
    elif parameter.name == "database":
        parser.add_argument("--jdbc-url", required=True)
        parser.add_argument(
            "--jdbc-options",
            type=read_json,
            default={},
            help="JSON file with user and password",
        )
        parser.add_argument("--connections", type=int, default=Database.connections)
    elif parameter.name == "options":
        parser.add_argument(
            "--checkpoint",
            required=True,
            help="shared folder for the stream's offsets and state",
        )
        parser.add_argument(
            "--interval",
            help='such as "1 minute"; otherwise the stream stops once it is drained',
        )
    elif parameter.annotation == "bool":
        parser.add_argument(flag, action="store_true")
    elif parameter.name != "spark":
        converter = CONVERTERS[parameter.annotation.removesuffix(" | None")]
        required = parameter.default is parameter.empty
        parser.add_argument(
            flag, type=converter, required=required, default=parameter.default
        )


def _resolve_argument(
    spark: SparkSession, args: argparse.Namespace, name: str
) -> object:
    if name.endswith("_stream"):
        return read_source_stream(
            spark, SOURCES[name], getattr(args, name), args.max_files_per_batch
        )
    if name in SOURCES:
        return read_source(spark, SOURCES[name], getattr(args, name))
    if name == "database":
        return Database(args.jdbc_url, args.jdbc_options, args.connections)
    if name == "options":
        return StreamOptions(args.checkpoint, args.interval)
    return spark if name == "spark" else getattr(args, name)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
