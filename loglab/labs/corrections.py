"""Detect changes to patient findings when a file is resent or reference ranges are revised."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglab.labs.decoding import get_abnormal_results
from loglab.labs.reports import get_min_phone_per_patient
from loglab.labs.tallies import MIN_BAD
from loglab.operators.joins import lookup_join
from loglab.operators.ordered import with_history
from loglab.operators.relational import count_by

FINDING_KEY = ("patient_id", "test_code", "verdict")
# Columns that identify and order the versions of a file.
VERSION_KEY = ("received_at", "workbook_id")


def count_findings_by_version(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the occurrences (`n`) of each abnormal finding per file version."""
    return count_by(
        get_abnormal_results(results, catalog), [*VERSION_KEY, *FINDING_KEY], "n"
    )


def build_correction_notices(
    versions: DataFrame, findings: DataFrame, patients: DataFrame
) -> DataFrame:
    """Build a notice for each finding from `count_findings_by_version` whose count differs from the previous version.

    `versions` lists the files to compare by `file_name`, `received_at` and `workbook_id`. Each notice
    includes `previous_id`, the counts `n_before` and `n_after`, and the patient's `phone`, if available.
    """
    version_history = with_history(
        versions.select("file_name", *VERSION_KEY),
        ["file_name"],
        VERSION_KEY,
        previous=VERSION_KEY,
    )
    unpivoted_pairs = version_history.filter("previous IS NOT NULL").selectExpr(
        "struct(file_name, received_at, workbook_id, previous.workbook_id AS previous_id) AS pair",
        "stack(2, received_at, workbook_id, true, previous.received_at, previous.workbook_id, false)",
    )
    finding_counts = (
        findings.join(
            unpivoted_pairs.toDF("pair", *VERSION_KEY, "is_later"), list(VERSION_KEY)
        )
        .groupBy("pair", *FINDING_KEY)
        .agg(
            F.expr("sum(if(is_later, 0, n)) AS n_before"),
            F.expr("sum(if(is_later, n, 0)) AS n_after"),
        )
    )
    changed_findings = finding_counts.filter("n_before <> n_after").select(
        "pair.*", *FINDING_KEY, "n_before", "n_after"
    )
    return lookup_join(
        changed_findings, get_min_phone_per_patient(patients), ["patient_id"], "left"
    )


def build_recall_list(findings: DataFrame, min_bad: int = MIN_BAD) -> DataFrame:
    """Return patients with at least one changed finding, given abnormal rows with boolean `before` and `after` columns.

    `action` is `flag` or `clear` if the abnormal count crosses the `min_bad` threshold, and `update` otherwise.
    """
    finding_counts = findings.groupBy(*FINDING_KEY).agg(
        F.count_if("before").alias("before"), F.count_if("after").alias("after")
    )
    per_patient = finding_counts.groupBy("patient_id").agg(
        F.expr(
            "count(DISTINCT if(before <> after, test_code, NULL)) AS n_changed_codes"
        ),
        F.sum("before").alias("bad_before"),
        F.sum("after").alias("bad_after"),
    )
    was_flagged = F.col("bad_before") >= min_bad
    is_flagged = F.col("bad_after") >= min_bad
    action = (
        F.when(is_flagged == was_flagged, "update")
        .when(is_flagged, "flag")
        .otherwise("clear")
    )
    return per_patient.filter("n_changed_codes > 0").withColumn("action", action)
