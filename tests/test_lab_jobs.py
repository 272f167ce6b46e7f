"""Tests for lab job outputs, exports, validation and crash recovery. Names and phone numbers are synthetic."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from loglab.functions.verdicts import HIGH, LOW, POSITIVE
from loglab.jobs import lab_revisions, lab_upserts
from loglab.labs import reports
from loglab.labs.decoding import decode_strict
from loglab.operators.gates import DataQualityError
from loglab.session import new_scratch_tables
from loglab.sources.deliveries import land_deliveries
from tests.sheet_files import read_grid
from tests.support import (
    bag,
    corrupt_files,
    make_df,
    make_lab_result_rows,
    stopped_before_finishing,
    collect_table,
)

HEADERS = ["Телефон", "Имя", "Анализ", "Заключение"]
CATALOG = [
    ("HB", "Гемоглобин", None, 120.0, 160.0),
    ("GLU", "Глюкоза", None, 3.5, 5.5),
    ("AB", "Антитела", None, None, None),
]
PATIENTS = [
    (patient_id, f"P{patient_id}", f"555-010{patient_id}") for patient_id in range(1, 7)
]
RESULTS = [
    *[(1, "HB", "100"), (1, "GLU", "7"), (1, "AB", "-")],
    *[(2, "HB", "100"), (2, "GLU", "4")],
    *[(3, "XX", "7")],
    *[(4, "HB", "170"), (4, "GLU", "6,1")],
    *[(5, "AB", "+"), (5, "AB", "+")],
    *[(6, "XX", "+"), (6, "HB", "100")],
    *[(7, "HB", "100"), (7, "GLU", "7")],
]
EXPECTED_STRICT = Counter(
    [
        ("P1", "Гемоглобин", LOW),
        ("P1", "Глюкоза", HIGH),
        ("P4", "Гемоглобин", HIGH),
        ("P4", "Глюкоза", HIGH),
    ]
    + [("P5", "Антитела", POSITIVE)] * 2
)
EXPECTED_LENIENT = Counter(
    [
        ("P1", "HB", LOW),
        ("P1", "GLU", HIGH),
        ("P4", "HB", HIGH),
        ("P6", "XX", POSITIVE),
        ("P6", "HB", LOW),
    ]
    + [("P5", "AB", POSITIVE)] * 2
)


@pytest.fixture
def inputs(spark):
    def build_inputs(results=RESULTS, catalog=CATALOG, patients=PATIENTS):
        rows_by_table = {
            "lab_results": make_lab_result_rows(results),
            "test_catalog": catalog,
            "patients": patients,
        }
        return [make_df(spark, name, rows) for name, rows in rows_by_table.items()]

    return build_inputs


def read_exported_rows(export_dir, run_id):
    (file,) = (export_dir / f"run-{run_id:06d}").iterdir()
    return list(read_grid(file.read_bytes()).values())


def test_duplicate_catalog_code_causes_join_fanout_only_in_strict_report(inputs):
    tables = inputs(catalog=[*CATALOG, CATALOG[0]])
    assert reports.lab_report_strict(*tables).count() == 12
    assert (
        bag(reports.lab_report_lenient(*tables), "name", "test", "verdict")
        == EXPECTED_LENIENT
    )


def test_lenient_thresholds_are_independent(inputs):
    assert set(
        bag(reports.lab_report_lenient(*inputs(), min_rows=3, min_bad=1), "name")
    ) == {("P1",)}
    assert ("P2",) in bag(reports.lab_report_lenient(*inputs(), min_bad=1), "name")


def test_abnormal_counts_accumulate_across_runs_without_double_counting(spark):
    tables = new_scratch_tables(spark, "flagged")
    catalog = make_df(spark, "test_catalog", CATALOG)
    january_rows = make_lab_result_rows(
        [(1, "AB", "+"), (2, "AB", "+")], 1, datetime(2024, 1, 1)
    )
    all_results = make_df(
        spark,
        "lab_results",
        january_rows + make_lab_result_rows([(1, "AB", "+")], 2, datetime(2024, 2, 1)),
    )
    lab_upserts.update_flagged_patients(
        make_df(spark, "lab_results", january_rows), catalog, **tables
    )
    assert not collect_table(spark, tables["flagged_table"])
    with stopped_before_finishing():
        lab_upserts.update_flagged_patients(all_results, catalog, **tables)
    for _ in range(2):
        lab_upserts.update_flagged_patients(all_results, catalog, **tables)
        assert collect_table(spark, tables["flagged_table"]) == {(1, 2, 2, 2): 1}


def test_upsert_ignores_stale_and_duplicate_results(spark):
    tables = new_scratch_tables(spark, "latest")
    for day, value in [(2, "middle"), (3, None), (1, "old"), (3, None)]:
        results = make_df(
            spark,
            "lab_results",
            make_lab_result_rows([(1, "HB", value)], day, datetime(2024, 1, day)),
        )
        lab_upserts.merge_latest_results(results, **tables)
    assert collect_table(spark, tables["latest_table"], "sheet_id", "raw_value") == {
        (3, None): 1
    }
    assert collect_table(spark, tables["latest_table"] + "_changes", "run_id") == {
        (1,): 1,
        (2,): 1,
    }


def test_incremental_flagging_does_not_reread_processed_files(spark, tmp_path):
    tables = new_scratch_tables(spark, "flagged")
    catalog = make_df(spark, "test_catalog", CATALOG)
    rows = [
        row
        for month in (1, 2, 3)
        for row in make_lab_result_rows(
            [(1, "AB", "+")], month, datetime(2024, month, 1)
        )
    ]
    landed = land_deliveries(make_df(spark, "lab_results", rows), str(tmp_path))
    for month in (1, 2, 3):
        lab_upserts.update_flagged_patients(
            landed, catalog, **tables, received_before=datetime(2024, month, 2)
        )
        corrupt_files(tmp_path.glob(f"received_date=2024-0{month}-01/*.parquet"))
    assert collect_table(spark, tables["flagged_table"]) == {(1, 3, 2, 3): 1}


def test_catalog_revision_rewrites_only_changed_codes_and_is_idempotent(spark, inputs):
    tables = new_scratch_tables(spark, "decoded", "recall")
    results, catalog, _ = inputs()
    widened_entry = (*CATALOG[0][:3], 90.0, 160.0)
    new_entry = ("XX", "Новый", None, 1.0, 2.0)
    revised_catalog = make_df(
        spark, "test_catalog", [widened_entry, CATALOG[1], new_entry]
    )
    lab_revisions.store_decoded(results, catalog, decoded_table=tables["decoded_table"])
    with stopped_before_finishing():
        lab_revisions.revise_catalog(revised_catalog, **tables)
    columns = spark.table(tables["decoded_table"]).columns
    assert collect_table(spark, tables["decoded_table"]) == bag(
        decode_strict(results, catalog), *columns
    )
    for _ in range(2):
        lab_revisions.revise_catalog(revised_catalog, **tables)

    assert collect_table(spark, tables["decoded_table"]) == bag(
        decode_strict(results, revised_catalog), *columns
    )
    written_rows = collect_table(
        spark, tables["decoded_table"] + "_rows", "run_id", "test_code"
    )
    assert {code for run_id, code in written_rows if run_id > 1} == {"HB", "XX"}
    recall_rows = collect_table(
        spark,
        tables["recall_table"],
        "patient_id",
        "n_changed_codes",
        "bad_after",
        "action",
    )
    expected_cleared = [(1, 1, 1, "clear"), (5, 1, 0, "clear"), (7, 1, 1, "clear")]
    assert recall_rows == Counter(
        [
            *expected_cleared,
            (2, 1, 0, "update"),
            (3, 1, 1, "update"),
            (6, 2, 1, "update"),
        ]
    )


def test_new_sheets_are_appended_and_revision_uses_only_stored_results(spark):
    tables = new_scratch_tables(spark, "decoded", "recall")
    decoded_table = tables["decoded_table"]
    sheets = [
        make_lab_result_rows([(1, "HB", "100"), (1, "GLU", "7")], sheet_id)
        for sheet_id in (1, 2)
    ]
    initial_catalog = make_df(spark, "test_catalog", CATALOG[:1])
    revised_catalog = make_df(spark, "test_catalog", CATALOG)
    for rows in (sheets[0], sheets[0] + sheets[1]):
        lab_revisions.store_decoded(
            make_df(spark, "lab_results", rows),
            initial_catalog,
            decoded_table=decoded_table,
        )
    with pytest.raises(DataQualityError, match="another catalog"):
        lab_revisions.store_decoded(
            make_df(spark, "lab_results", []),
            revised_catalog,
            decoded_table=decoded_table,
        )
    assert collect_table(spark, decoded_table, "sheet_id", "verdict") == {
        (1, LOW): 1,
        (2, LOW): 1,
    }
    lab_revisions.revise_catalog(revised_catalog, **tables)
    assert collect_table(spark, decoded_table, "verdict") == {(LOW,): 2, (HIGH,): 2}
    assert collect_table(
        spark, tables["recall_table"], "bad_before", "bad_after", "action"
    ) == {(2, 4, "update"): 1}
