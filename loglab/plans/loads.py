"""Trial runs of the batch jobs: each writes to a new scratch schema and returns the stored output.

To load permanent tables, call the functions in `loglab.jobs` with your own table names.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglab.jobs import (
    lab_reports,
    lab_upserts,
    log_loads,
    log_summaries,
    workbook_loads,
)
from loglab.labs.reports import HEADER_COLUMNS
from loglab.operators.relational import count_by, project_rename
from loglab.plans.labs import LAB_INPUTS, REPORT_INPUTS
from loglab.plans.weblogs import LOG_INPUTS
from loglab.session import truncate_lineage, new_scratch_folder, new_scratch_tables
from loglab.sources.deliveries import land_deliveries
from loglab.sources.files import read_input, read_inputs
from loglab.sources.tables import read_table
from loglab.weblogs.audits import filter_on_time_lines
from loglab.weblogs.sketches import estimate_rolling_visitors

# Cutoff times for replaying incremental jobs; the last run processes all remaining data.
Schedule = Sequence[datetime | None]
MONTHLY_RUNS: Schedule = (datetime(2024, 2, 1), datetime(2024, 3, 1), None)


def log_report_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the detail table and the browser report; return the report."""
    tables = new_scratch_tables(spark, "detail", "report", "quarantine")
    log_loads.load_log_report(*read_inputs(spark, data_dir, *LOG_INPUTS), **tables)
    return read_table(spark, tables["report_table"]).select("region", "browser")


def log_load_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both log tables only if validation passes; return the violation count per rule."""
    tables = new_scratch_tables(spark, "detail", "report")
    return log_loads.load_if_clean(*read_inputs(spark, data_dir, *LOG_INPUTS), **tables)


def log_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load or reject each log batch as a whole; return the outcome per batch."""
    tables = new_scratch_tables(spark, "detail", "refused", "outcome")
    log_loads.load_batches(*read_inputs(spark, data_dir, *LOG_INPUTS), **tables)
    return read_table(spark, tables["outcome_table"]).drop("run_id")


def log_detail_incremental(
    spark: SparkSession,
    data_dir: str,
    runs: Schedule = MONTHLY_RUNS,
    stopped_run: int | None = 2,
) -> DataFrame:
    """Load the detail table incrementally; return row counts per run, date and region.

    To exercise failure recovery, `stopped_run` is aborted after its writes and then retried.
    """
    tables = new_scratch_tables(spark, "detail", "quarantine")
    inputs = _land_input_by_day(spark, data_dir, "log_lines"), read_input(
        spark, data_dir, "ip_lines"
    )
    for run_no, cutoff in enumerate(runs, 1):
        if run_no == stopped_run:
            log_loads.write_new_deliveries(*inputs, **tables, received_before=cutoff)
        log_loads.load_new_deliveries(*inputs, **tables, received_before=cutoff)
    detail_df = read_table(spark, tables["detail_table"]).withColumnRenamed(
        "run_id", "run_no"
    )
    return count_by(detail_df, ["run_no", "dt", "region"], "n_rows")


def log_detail_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 2, 1),
    last_day: date = date(2024, 2, 29),
) -> DataFrame:
    """Load the on-time lines, then backfill a date range; return row counts before and after."""
    tables = new_scratch_tables(spark, "detail", "quarantine")
    detail_table = tables["detail_table"]
    log_lines, ip_lines = read_inputs(spark, data_dir, *LOG_INPUTS)
    log_loads.load_log_detail(filter_on_time_lines(log_lines), ip_lines, **tables)
    counts_before = truncate_lineage(
        count_by(read_table(spark, detail_table), ["dt", "region"], "n_before")
    )
    log_loads.backfill_dates(
        log_lines,
        ip_lines,
        detail_table=detail_table,
        first_day=first_day,
        last_day=last_day,
    )
    counts_after = count_by(read_table(spark, detail_table), ["dt", "region"], "n_rows")
    return counts_before.join(counts_after, ["dt", "region"], "right").fillna(0)


def browser_report_upsert(
    spark: SparkSession, data_dir: str, runs: Schedule = MONTHLY_RUNS
) -> DataFrame:
    """Update the browser report incrementally; return the top browsers that each run inserted or deleted."""
    tables = new_scratch_tables(spark, "report", "vote")
    inputs = _land_input_by_day(spark, data_dir, "log_lines"), read_input(
        spark, data_dir, "ip_lines"
    )
    for cutoff in runs:
        log_summaries.update_browser_report(*inputs, **tables, received_before=cutoff)
    return read_table(spark, f"{tables['report_table']}_changes").selectExpr(
        "run_id AS run_no",
        "region",
        "browser",
        "if(deleted, 'delete', 'insert') AS action",
    )


def approx_rolling_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily visitor sketches; return the rolling 7-day and 30-day visitor estimates."""
    tables = new_scratch_tables(spark, "sketch")
    log_summaries.update_visitor_sketches(
        *read_inputs(spark, data_dir, *LOG_INPUTS), **tables
    )
    return estimate_rolling_visitors(read_table(spark, tables["sketch_table"]))


def lab_report_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the strict lab job with its export; return the stored report."""
    tables = new_scratch_tables(spark, "report", "manifest", "quarantine")
    inputs = read_inputs(spark, data_dir, *REPORT_INPUTS)
    lab_reports.run_strict_report(
        *inputs, **tables, export_folder=new_scratch_folder(spark, "export")
    )
    return project_rename(read_table(spark, tables["report_table"]), HEADER_COLUMNS)


def lab_report_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lenient lab job with its export; return the stored report."""
    tables = new_scratch_tables(spark, "report", "manifest", "quarantine")
    inputs = read_inputs(spark, data_dir, *REPORT_INPUTS)
    lab_reports.run_lenient_report(
        *inputs, **tables, export_folder=new_scratch_folder(spark, "export")
    )
    return project_rename(read_table(spark, tables["report_table"]), HEADER_COLUMNS)


def lab_sheet_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sheets that pass strict validation and quarantine the rest; return the outcome per sheet."""
    tables = new_scratch_tables(spark, "accepted", "refused", "outcome")
    lab_reports.gate_sheets(*read_inputs(spark, data_dir, *LAB_INPUTS), **tables)
    return read_table(spark, tables["outcome_table"]).drop("run_id")


def flagged_patients_upsert(
    spark: SparkSession, data_dir: str, runs: Schedule = MONTHLY_RUNS
) -> DataFrame:
    """Upsert flagged patients incrementally; return the resulting table."""
    tables = new_scratch_tables(spark, "flagged")
    inputs = _land_input_by_day(spark, data_dir, "lab_results"), read_input(
        spark, data_dir, "test_catalog"
    )
    for cutoff in runs:
        lab_upserts.update_flagged_patients(*inputs, **tables, received_before=cutoff)
    return read_table(spark, tables["flagged_table"])


def latest_result_upsert(
    spark: SparkSession, data_dir: str, n_runs: int = 3
) -> DataFrame:
    """Merge all sheets over `n_runs` runs, ignoring arrival order; return the latest results."""
    tables = new_scratch_tables(spark, "latest")
    results = read_input(spark, data_dir, "lab_results")
    for run_index in range(n_runs):
        lab_upserts.merge_latest_results(
            results.filter(F.pmod("sheet_id", F.lit(n_runs)) == run_index), **tables
        )
    return read_table(spark, tables["latest_table"]).select(
        "patient_id", "test_code", "raw_value", "received_at", "sheet_id", "row_no"
    )


def workbook_resend_merge(
    spark: SparkSession, data_dir: str, runs: Schedule = MONTHLY_RUNS
) -> DataFrame:
    """Merge the delivered workbooks incrementally; return the rows of each file's latest accepted version."""
    tables = new_scratch_tables(spark, "result", "register")
    workbooks = _land_input_by_day(spark, data_dir, "lab_workbooks")
    for cutoff in runs:
        workbook_loads.merge_resent_workbooks(
            workbooks, **tables, received_before=cutoff
        )
    return read_table(spark, tables["result_table"]).select(
        "file_name", "row_no", "workbook_id", "patient_id", "test_code", "raw_value"
    )


def workbook_export_by_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the strict report as workbooks per test code; return the rows read back from the files."""
    tables = new_scratch_tables(spark, "manifest")
    export_folder = new_scratch_folder(spark, "export")
    inputs = read_inputs(spark, data_dir, *REPORT_INPUTS)
    exported = lab_reports.export_by_test(
        *inputs, **tables, export_folder=export_folder
    )
    return lab_reports.read_report_export(
        spark, tables["manifest_table"], exported, index=True
    )


def workbook_correction_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each re-sent file with its previous version; return the findings added or withdrawn."""
    tables = new_scratch_tables(spark, "notice", "register")
    inputs = read_inputs(spark, data_dir, "lab_workbooks", "test_catalog", "patients")
    workbook_loads.notify_corrections(*inputs, **tables)
    return read_table(spark, tables["notice_table"]).drop("run_id")


def _land_input_by_day(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stage an input partitioned by arrival date, so that each incremental run scans only its own files."""
    return land_deliveries(
        read_input(spark, data_dir, name), new_scratch_folder(spark, name)
    )
