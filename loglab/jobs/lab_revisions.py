"""Maintain a table of strictly decoded results that stays in sync with test catalog revisions.

The table is a view. `<name>_results` stores each raw result once, `<name>_codes` the catalog entries
last used to decode each test code, and `<name>_rows` each run's decoded output. The view exposes only
the rows written since each code's latest revision, so a revision writes only the changed codes. The
view is updated after a run finishes, so readers never see a partial run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglab.labs.corrections import FINDING_KEY, build_recall_list
from loglab.labs.decoding import clean_catalog, decode_strict, filter_abnormal
from loglab.labs.tallies import MIN_BAD
from loglab.operators.gates import assert_no_rows
from loglab.operators.joins import lookup_join
from loglab.operators.relational import filter_not_null
from loglab.sources.deliveries import LateRowPolicy, claim_new_deliveries
from loglab.sources.files import INPUT_SCHEMAS
from loglab.sources.keyed import KeyedTable
from loglab.sources.runs import Run, ensure_run_table
from loglab.sources.tables import read_table

DECODED_SCHEMA = (
    "sheet_id BIGINT, row_no INT, patient_id BIGINT, test_code STRING, test_name STRING, "
    "measurement DOUBLE, min_value DOUBLE, max_value DOUBLE, verdict STRING"
)
CODE_SCHEMA = "test_code STRING, entries array<struct<test_name: string, min_value: double, max_value: double>>"


def store_decoded(
    results: DataFrame,
    catalog: DataFrame,
    *,
    decoded_table: str,
    late_rows: LateRowPolicy = "refuse",
) -> None:
    """Append new sheets to a table of strictly decoded results, which `revise_catalog` keeps up to date.

    All rows must be decoded with the same catalog, so passing any but the current one raises `DataQualityError`.
    """
    run, changed_codes = _begin_run(catalog, decoded_table)
    if run.id > 1:
        assert_no_rows(
            changed_codes,
            "true",
            f"{decoded_table} follows another catalog; revise it first.",
        )
    run.append(
        claim_new_deliveries(run, results, "sheet_id", late_rows=late_rows),
        f"{decoded_table}_results",
    )
    run.append(
        decode_strict(run.own_rows(f"{decoded_table}_results"), catalog), run.main_table
    )
    run.finish()
    _publish_runs_view(run.spark, decoded_table, run.id)


def revise_catalog(
    catalog: DataFrame, *, decoded_table: str, recall_table: str, min_bad: int = MIN_BAD
) -> None:
    """Reprocess the stored results for test codes changed by a revised catalog, and list the affected patients.

    Results for a code removed from the catalog are retained, and reappear if a later revision restores it.
    Idempotent: reapplying a revision changes no codes, so it adds nothing to the decoded or recall table.
    """
    if not catalog.sparkSession.catalog.tableExists(f"{decoded_table}_results"):
        raise ValueError(f"No results have been stored in {decoded_table}.")
    run, changed_codes = _begin_run(catalog, decoded_table)
    revised_entries = catalog.join(
        changed_codes.selectExpr("test_code AS id"), "id", "left_semi"
    )
    run.append(
        decode_strict(run.earlier_rows(f"{decoded_table}_results"), revised_entries),
        run.main_table,
    )

    revision_flags = changed_codes.selectExpr("test_code", "true AS is_revised")
    old_rows = lookup_join(
        read_table(run.spark, decoded_table), revision_flags, ["test_code"], "left"
    )
    new_rows = run.own_rows(run.main_table).selectExpr(
        *FINDING_KEY, "false AS before", "true AS after"
    )
    all_rows = old_rows.selectExpr(
        *FINDING_KEY, "true AS before", "is_revised IS NULL AS after"
    ).unionByName(new_rows)
    run.store(
        build_recall_list(
            filter_abnormal(filter_not_null(all_rows, "patient_id")), min_bad
        ),
        recall_table,
    )
    run.finish()
    _publish_runs_view(run.spark, decoded_table, run.id)


def _begin_run(catalog: DataFrame, name: str) -> tuple[Run, DataFrame]:
    """Start a run with this catalog and return it with each `test_code` whose entries differ from the stored ones."""
    spark = catalog.sparkSession
    ensure_run_table(spark, f"{name}_results", INPUT_SCHEMAS["lab_results"])
    ensure_run_table(spark, f"{name}_rows", DECODED_SCHEMA)
    codes_table = KeyedTable(f"{name}_codes", ["test_code"]).ensure(spark, CODE_SCHEMA)
    run = Run.begin(spark, f"{name}_rows", "decoded_results")
    # The previous run may have been interrupted after finishing but before updating the view.
    _publish_runs_view(spark, name, run.id - 1)
    entries = F.sort_array(
        F.collect_list(F.struct("test_name", "min_value", "max_value"))
    ).alias("entries")
    codes_table.sync(clean_catalog(catalog).groupBy("test_code").agg(entries), run)
    return run, run.own_rows(codes_table.changes).select("test_code")


def _publish_runs_view(spark: SparkSession, name: str, last_run: int) -> None:
    revisions_sql = f"SELECT test_code, max(run_id) FROM {name}_codes_changes WHERE run_id <= {last_run} GROUP BY test_code"
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS "
        f"SELECT * EXCEPT (run_id) FROM {name}_rows LEFT SEMI JOIN ({revisions_sql}) AS revisions (code, since) "
        f"ON test_code = code AND run_id >= since WHERE run_id <= {last_run}"
    )
