"""Run each step of the two reports in isolation to inspect its output.

Use these queries to find the step at which a report row was dropped or became incorrect.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglab.functions import verdicts, weblog
from loglab.labs import audits, decoding, intake, reports, tallies
from loglab.operators import gates, ranking, relational
from loglab.operators.joins import lookup_join
from loglab.plans.labs import LAB_INPUTS, REPORT_INPUTS, RESULT_KEY_COLUMNS
from loglab.plans.weblogs import LOG_INPUTS
from loglab.session import new_scratch_folder, new_scratch_tables, spool
from loglab.sources import exports, staging, tables
from loglab.sources.files import read_input, read_inputs
from loglab.weblogs import browsers, detail, parsing

PLAIN_DETAIL_TABLE = f"dt DATE, {tables.build_varchar_ddl(detail.DETAIL_WIDTHS)}"


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four fields parsed from each log line."""
    return _read_log_fields(spark, data_dir).select(*parsing.LOG_FIELDS)


def parse_compact_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's raw timestamp and the date parsed from it."""
    return _read_log_fields(spark, data_dir).select(
        "stamp", weblog.parse_compact_date(F.col("stamp")).alias("dt")
    )


def browser_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's user agent and the browser family parsed from it."""
    browser = weblog.browser_family("user_agent")
    return _read_log_fields(spark, data_dir).select(
        "user_agent", browser.alias("browser")
    )


def join_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each hit to every region mapping for its IP address."""
    return _read_hits_with_regions(spark, data_dir).select(
        "ip", "stamp", "link", "region"
    )


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hits with a non-null region."""
    matched_hits = relational.filter_not_null(
        _read_hits_with_regions(spark, data_dir, "left"), "region"
    )
    return matched_hits.select("batch_id", "ip", "region")


def distinct_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate hits by IP address and browser, keeping the region that sorts first."""
    return relational.distinct_on(
        _read_hits_with_regions(spark, data_dir), ["ip", "browser"], ["region"]
    )


def count_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deduplicated (IP address, browser) pairs per region and browser."""
    log_lines, ip_lines = read_inputs(spark, data_dir, *LOG_INPUTS)
    browser_uses = browsers.get_distinct_browser_uses(
        parsing.parse_hits(log_lines), ip_lines
    )
    return relational.count_by(browser_uses, ["region", "browser"], "use_count")


def rank_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank browsers by use count within each region."""
    return ranking.rank_within(
        count_by(spark, data_dir), ["region"], [F.desc("use_count")]
    )


def top_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top browser by use count in each region, including ties."""
    return ranking.top_with_ties(
        count_by(spark, data_dir), ["region"], [F.desc("use_count")]
    )


def value_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each lab value to text, replacing nulls with "nan"."""
    return _derive_value_columns(
        spark, data_dir, text=verdicts.value_to_text(F.col("raw_value"))
    )


def decimal_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace commas with decimal points in each lab value."""
    return _derive_value_columns(
        spark, data_dir, text=verdicts.normalize_decimal_separator(F.col("raw_value"))
    )


def normalize_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize capitalized qualitative lab values to "+" or "-"."""
    return _derive_value_columns(
        spark, data_dir, text=verdicts.normalize_strict(F.col("raw_value"))
    )


def normalize_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each lab value and map qualitative values (words and signs) to their verdict."""
    text = verdicts.value_to_text(F.col("raw_value"))
    return _derive_value_columns(spark, data_dir, text=verdicts.normalize_lenient(text))


def is_numeric_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each lab value contains only digits and dots."""
    return _derive_value_columns(
        spark, data_dir, is_numeric=verdicts.is_numeric_strict(F.col("raw_value"))
    )


def is_numeric_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each lab value consists of digits with at most one dot."""
    return _derive_value_columns(
        spark, data_dir, is_numeric=verdicts.is_numeric_lenient(F.col("raw_value"))
    )


def to_measurement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each lab value as a number, or null if it is not numeric."""
    return _derive_value_columns(
        spark,
        data_dir,
        measurement=verdicts.parse_measurement_strict(F.col("raw_value")),
    )


def join_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each result to every catalog row for its test code, adding the test name and reference range."""
    joined_df = decoding.join_catalog(*read_inputs(spark, data_dir, *LAB_INPUTS))
    return joined_df.select(
        *RESULT_KEY_COLUMNS, "raw_value", "test_name", "min_value", "max_value"
    )


def lookup_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up a single reference range by test code, returning exactly one row per result."""
    results_with_bounds = decoding.lookup_bounds(
        *read_inputs(spark, data_dir, *LAB_INPUTS)
    )
    return results_with_bounds.select(
        *RESULT_KEY_COLUMNS, "raw_value", "min_value", "max_value", "known_code"
    )


def classify_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each value with its reference range and strict verdict."""
    normalized_value = verdicts.normalize_strict(
        verdicts.normalize_decimal_separator(F.col("raw_value"))
    )
    verdict = verdicts.classify_strict(
        normalized_value, F.col("min_value"), F.col("max_value")
    ).alias("verdict")
    return join_catalog(spark, data_dir).select(
        "raw_value", "min_value", "max_value", verdict
    )


def classify_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each value with its reference range and lenient verdict."""
    decoded_df = decoding.decode_lenient(*read_inputs(spark, data_dir, *LAB_INPUTS))
    return decoded_df.select("raw_value", "min_value", "max_value", "verdict")


def filter_abnormal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results whose strict verdict is abnormal."""
    return decoding.filter_abnormal(_read_decoded_results(spark, data_dir)).select(
        *RESULT_KEY_COLUMNS, "verdict"
    )


def assert_no_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded results of the accepted sheets, asserting that none is invalid."""
    outcomes = audits.validate_sheets(*read_inputs(spark, data_dir, *LAB_INPUTS))
    rejected_sheets = spool(outcomes.filter("NOT strict_ok").select("sheet_id"))
    accepted_df = lookup_join(
        _read_decoded_results(spark, data_dir),
        rejected_sheets,
        ["sheet_id"],
        "left_anti",
    )
    is_invalid = F.col("verdict") == verdicts.INVALID
    validated_df = gates.assert_no_rows(
        accepted_df, is_invalid, "An accepted sheet holds an invalid value"
    )
    return validated_df.select(*RESULT_KEY_COLUMNS, "verdict")


def keep_min_group_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of patients with at least two results."""
    results = read_input(spark, data_dir, "lab_results")
    return relational.keep_min_group_size(results, ["patient_id"], tallies.MIN_ROWS)


def tally_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strict counts per patient, with no threshold applied."""
    return tallies.summarize_patients_strict(
        _read_decoded_results(spark, data_dir)
    ).drop("flagged")


def tally_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lenient counts per patient, with no threshold applied."""
    decoded_df = decoding.decode_lenient(*read_inputs(spark, data_dir, *LAB_INPUTS))
    return tallies.summarize_patients_lenient(decoded_df, min_rows=1).select(
        "patient_id", "n_tests", "n_bad"
    )


def having_min_bad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strict counts of patients who meet the abnormal-result threshold."""
    return tallies.filter_min_bad(tally_strict(spark, data_dir))


def semi_join_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all results of flagged patients, including normal results."""
    flagged_patients = spool(having_min_bad(spark, data_dir))
    return reports.semi_join_patients(
        read_input(spark, data_dir, "lab_results"), flagged_patients
    )


def join_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every abnormal result to patient contact details, whether or not the patient is flagged."""
    joined_df = reports.join_contacts(
        filter_abnormal(spark, data_dir), read_input(spark, data_dir, "patients")
    )
    return joined_df.select(*RESULT_KEY_COLUMNS, "verdict", "name", "phone")


def join_flagged_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all decoded results of flagged patients, with their contact details."""
    flagged_patients = having_min_bad(spark, data_dir)
    patients = read_input(spark, data_dir, "patients")
    joined_df = reports.join_flagged_details(
        flagged_patients, _read_decoded_results(spark, data_dir), patients
    )
    return joined_df.select(
        *RESULT_KEY_COLUMNS, "measurement", "verdict", "name", "phone"
    )


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strict report with its columns renamed to the output headers."""
    report = reports.lab_report_strict(*read_inputs(spark, data_dir, *REPORT_INPUTS))
    return relational.project_rename(report, reports.REPORT_HEADERS)


def stage_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the text cells of the delivered workbooks to typed columns, skipping rows with an invalid ID."""
    cells = intake.read_result_cells(read_input(spark, data_dir, "lab_workbooks"))
    valid_df = cells.filter("row_no IS NOT NULL AND NOT bad_id")
    untyped_df = spool(
        valid_df.selectExpr("patient_cell AS patient_id", "test_code", "raw_value")
    )
    return staging.cast_columns_strict(
        untyped_df,
        {"patient_id": "BIGINT", "test_code": "STRING", "raw_value": "STRING"},
    )


def stage_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the decoded results as a temp view and count them per test and verdict in SQL."""
    view_name = f"decoded_{uuid.uuid4().hex}"
    staging.register_temp_view(_read_decoded_results(spark, data_dir), view_name)
    counts = spark.sql(
        f"SELECT test_code, verdict, count(*) AS n_rows FROM {view_name} GROUP BY ALL"
    )
    spark.catalog.dropTempView(view_name)
    return counts


def ensure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log detail into a table with VARCHAR limits; a second `ensure_table` call preserves its rows.

    Rejected rows are written to a second table with their rejection reason.
    """
    detail_table, rejected_table = new_scratch_tables(
        spark, "detail", "refused"
    ).values()
    detail_df = detail.log_detail(*read_inputs(spark, data_dir, *LOG_INPUTS))
    tables.ensure_table(spark, detail_table, PLAIN_DETAIL_TABLE)
    tables.ensure_table(spark, rejected_table, tables.get_schema_ddl(detail_df))
    tables.write_fanout(
        detail_df,
        {detail_table: detail.storable, rejected_table: detail.refused},
        check_widths=False,
    )
    tables.ensure_table(spark, detail_table, PLAIN_DETAIL_TABLE)
    return tables.read_table(spark, detail_table)


def append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the browser report to a table twice; return the table, with every row duplicated."""
    (report_table,) = new_scratch_tables(spark, "report").values()
    report = browsers.browser_report(*read_inputs(spark, data_dir, *LOG_INPUTS))
    tables.ensure_table(spark, report_table, tables.get_schema_ddl(report))
    tables.append_table(report, report_table)
    tables.append_table(report, report_table)
    return tables.read_table(spark, report_table)


def write_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the detail, top-browser and quarantine tables in one pass; count rows per region in the first two."""
    detail_table, top_browser_table, rejected_table = new_scratch_tables(
        spark, "detail", "winner", "refused"
    ).values()
    line_region_pairs = detail.validate_line_region_pairs(
        *read_inputs(spark, data_dir, *LOG_INPUTS)
    )
    tables.ensure_table(spark, detail_table, PLAIN_DETAIL_TABLE)
    tables.ensure_table(spark, top_browser_table, "region STRING, browser STRING")
    tables.ensure_table(spark, rejected_table, tables.get_schema_ddl(line_region_pairs))
    outputs = {
        detail_table: detail.storable,
        top_browser_table: detail.judge_winners,
        rejected_table: detail.refused,
    }
    tables.write_fanout(line_region_pairs, outputs, check_widths=False)
    detail_counts = relational.count_by(
        tables.read_table(spark, detail_table), ["region"], "detail_rows"
    )
    top_browser_counts = relational.count_by(
        tables.read_table(spark, top_browser_table), ["region"], "winner_rows"
    )
    return detail_counts.join(top_browser_counts, "region")


def create_table_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table from the strict report; creating it again from the lenient report is a no-op."""
    (report_table,) = new_scratch_tables(spark, "report").values()
    inputs = read_inputs(spark, data_dir, *REPORT_INPUTS)
    tables.create_table_if_not_exists(reports.lab_report_strict(*inputs), report_table)
    tables.create_table_if_not_exists(reports.lab_report_lenient(*inputs), report_table)
    return tables.read_table(spark, report_table)


def export_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the strict report as one set of workbooks per test code; return the manifest."""
    findings = reports.build_strict_findings(
        _read_decoded_results(spark, data_dir), read_input(spark, data_dir, "patients")
    )
    manifest = exports.export_workbooks(
        findings,
        new_scratch_folder(spark, "export"),
        reports.REPORT_HEADERS,
        by=["test_code"],
        copies="copies",
    )
    return manifest.drop("file", "sha256")


def _read_log_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.split_fields(
        read_input(spark, data_dir, "log_lines"), "data", parsing.LOG_FIELDS
    )


def _read_hits_with_regions(
    spark: SparkSession, data_dir: str, how: str = "inner"
) -> DataFrame:
    log_lines, ip_lines = read_inputs(spark, data_dir, *LOG_INPUTS)
    return parsing.join_regions(
        parsing.parse_hits(log_lines), parsing.parse_address_map(ip_lines), how
    )


def _derive_value_columns(
    spark: SparkSession, data_dir: str, **derived: Column
) -> DataFrame:
    results = read_input(spark, data_dir, "lab_results")
    return results.select("sheet_id", "row_no", "raw_value").withColumns(derived)


def _read_decoded_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoding.decode_strict(*read_inputs(spark, data_dir, *LAB_INPUTS))
