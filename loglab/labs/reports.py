"""Reports of flagged patients' abnormal results and contact details.

Results can be heavily skewed toward one patient id, such as the id shared by walk-ins. Identical
results are therefore pre-aggregated into findings, a few rows per patient and test with a `copies`
count. Flagging and the contact join run on findings, which are expanded back into rows only at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglab.functions import verdicts as V
from loglab.functions.common import first_matching_rule, quoted, build_max_length_rules
from loglab.functions.contacts import is_callable
from loglab.labs.decoding import (
    LENIENT_COLUMNS,
    decode_lenient,
    decode_strict,
    filter_abnormal,
)
from loglab.labs.tallies import MIN_BAD, MIN_ROWS, filter_min_bad
from loglab.operators.copies import expand_copies
from loglab.operators.joins import fits_broadcast, lookup_join, row_bytes, salted_join
from loglab.operators.relational import count_by, filter_not_null
from loglab.session import materialize_with_metrics, get_shuffle_partitions, spool

# Output headers for the report columns, and their maximum lengths in the lenient report table.
REPORT_HEADERS = {
    "phone": "Телефон",
    "name": "Имя",
    "test": "Анализ",
    "verdict": "Заключение",
}
REPORT_WIDTHS = {"phone": 20, "name": 100, "test": 20, "verdict": 50}

HEADER_WIDTHS = {
    REPORT_HEADERS[column]: width for column, width in REPORT_WIDTHS.items()
}
HEADER_COLUMNS = {header: column for column, header in REPORT_HEADERS.items()}


def join_contacts(results: DataFrame, patients: DataFrame) -> DataFrame:
    """Add `name` and `phone`, with one row per matching contact row. Patients without contacts are dropped."""
    return lookup_join(results, _select_contacts(patients), ["patient_id"])


def semi_join_patients(
    results: DataFrame, keys: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Keep the results that match `keys` on the `scope` columns and `patient_id`."""
    join_keys = [*scope, "patient_id"]
    return lookup_join(results, keys.select(*join_keys), join_keys, "left_semi")


def join_flagged_details(
    flagged: DataFrame, decoded: DataFrame, patients: DataFrame
) -> DataFrame:
    """Return all columns of the flagged patients' decoded results, joined to their contacts."""
    flagged_contacts = patients.join(
        flagged.selectExpr("patient_id AS id"), "id", "left_semi"
    )
    return join_contacts(decoded, flagged_contacts)


def build_strict_findings(
    decoded: DataFrame,
    patients: DataFrame,
    min_bad: int = MIN_BAD,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Build the strict report as aggregated rows with a `copies` count; `test` is the catalog's test name.

    If `scope` columns are given, such as the workbook, patients are flagged separately within each group.
    """
    patient_key = [*scope, "patient_id"]
    abnormal = filter_abnormal(
        filter_not_null(decoded, "patient_id")
    ).withColumnRenamed("test_name", "test")
    findings = count_by(
        abnormal, [*patient_key, "test_code", "test", "verdict"], "copies"
    )
    with_totals = findings.withColumn(
        "n_bad", F.sum("copies").over(Window.partitionBy(*patient_key))
    )
    return _skew_join_contacts(filter_min_bad(with_totals, min_bad), patients, scope)


def build_lenient_findings(
    decoded: DataFrame,
    patients: DataFrame,
    min_rows: int = MIN_ROWS,
    min_bad: int = MIN_BAD,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Build the lenient report as aggregated rows, with a `reason` on those that exceed a column length limit.

    `test` is the test code. Invalid values count toward flagging a patient but are not reported.
    """
    return _select_listed_findings(
        _aggregate_findings(decoded, min_rows, min_bad, scope).filter("listed"),
        patients,
        scope,
    )


def build_lenient_findings_and_rejects(
    decoded: DataFrame,
    patients: DataFrame,
    min_rows: int = MIN_ROWS,
    min_bad: int = MIN_BAD,
    scope: Sequence[str] = (),
    extra_keys: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Return the output of `build_lenient_findings` and the rejected rows, in one pass over the results.

    Rejects are numeric results that need a verdict but have no range, and they carry a `reason`.
    Both outputs are aggregated rows with a `copies` count. `extra_keys` are additional grouping
    columns, which are retained in the findings.
    """
    # Emit each failed lookup twice: once for the patient's counts, and once as a full row for the rejects.
    source_row = F.struct(*map(quoted, decoded.drop(*LENIENT_COLUMNS).columns))
    routes = F.when(F.col("lookup_failed"), F.array(F.lit(None), source_row))
    routed = decoded.withColumn("unranged", F.explode_outer(routes))
    aggregated = _aggregate_findings(
        routed, min_rows, min_bad, [*scope, "unranged"], extra_keys
    )

    patient_key = [*scope, "patient_id"]
    is_exempt = F.expr("unranged IS NULL AND failed > 0 AND NOT has_enough")
    relevant_rows = aggregated.filter(
        F.col("listed") | F.isnotnull("unranged") | is_exempt
    )
    key_bytes = F.when(is_exempt, row_bytes(aggregated.select(*patient_key)))
    aggregated, (exempt_bytes,) = materialize_with_metrics(
        spool, relevant_rows, F.sum(key_bytes)
    )
    unmatched = aggregated.filter("unranged IS NOT NULL").selectExpr(
        "unranged.*", "copies", "'unknown_code' AS reason"
    )
    exempt_patients = aggregated.filter(is_exempt).select(*patient_key)
    rejects = (
        lookup_join(unmatched, exempt_patients, patient_key, "left_anti", exempt_bytes)
        if exempt_bytes
        else unmatched
    )
    return (
        _select_listed_findings(
            aggregated.filter("listed"), patients, [*scope, *extra_keys]
        ),
        rejects,
    )


def get_min_phone_per_patient(patients: DataFrame) -> DataFrame:
    """Return the minimum `phone` for each `patient_id`."""
    return (
        _select_contacts(patients)
        .groupBy("patient_id")
        .agg(F.min("phone").alias("phone"))
    )


def filter_invalid_results(decoded: DataFrame) -> DataFrame:
    """Keep the strictly decoded rows that could not be parsed and add a `reason`."""
    return decoded.filter(F.col("verdict") == V.INVALID).withColumn(
        "reason", F.lit("invalid_value")
    )


def lab_report_strict(
    results: DataFrame, catalog: DataFrame, patients: DataFrame, min_bad: int = MIN_BAD
) -> DataFrame:
    """Build the strict report of `phone`, `name`, `test` and `verdict`. Invalid values are not counted."""
    return expand_report_rows(
        build_strict_findings(decode_strict(results, catalog), patients, min_bad)
    )


def lab_report_lenient(
    results: DataFrame,
    catalog: DataFrame,
    patients: DataFrame,
    min_rows: int = MIN_ROWS,
    min_bad: int = MIN_BAD,
    vocabulary: V.Vocabulary = V.FIRST_LETTER_VOCABULARY,
) -> DataFrame:
    """Build the lenient report of `phone`, `name`, `test` and `verdict`. Length limits are not enforced."""
    return expand_report_rows(
        build_lenient_findings(
            decode_lenient(results, catalog, vocabulary), patients, min_rows, min_bad
        )
    )


def expand_report_rows(findings: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Expand aggregated findings into report rows, one per result and contact row."""
    return expand_copies(findings.select(*scope, *REPORT_HEADERS, "copies"))


def build_call_list(
    abnormal: DataFrame, patients: DataFrame, min_bad: int = MIN_BAD
) -> DataFrame:
    """Return `name`, `phones`, `findings` and `n_bad` for each flagged patient who has a contact row."""
    finding_counts = count_by(
        abnormal, ["patient_id", "test_code", "verdict"], "copies"
    )
    summary = finding_counts.groupBy("patient_id").agg(
        F.expr(
            "array_join(sort_array(collect_set(concat(test_code, ':', verdict))), '; ') AS findings"
        ),
        F.sum("copies").alias("n_bad"),
    )
    contacts = (
        _select_contacts(patients)
        .groupBy("patient_id")
        .agg(
            F.min("name").alias("name"),
            F.expr(
                "if(count(phone) > 0, array_join(sort_array(collect_set(phone)), '; '), NULL) AS phones"
            ),
        )
    )
    return contacts.join(filter_min_bad(summary, min_bad), "patient_id")


def find_unreachable_patients(
    abnormal: DataFrame, patients: DataFrame, min_bad: int = MIN_BAD
) -> DataFrame:
    """Return flagged patients with no callable phone number, with a `reason` of `no_contact` or `no_phone`."""
    summary = abnormal.groupBy("patient_id").agg(
        F.count("*").alias("n_bad"), F.max("received_at").alias("last_abnormal_at")
    )
    phone_counts = (
        _select_contacts(patients)
        .groupBy("patient_id")
        .agg(F.count_if(is_callable(F.col("phone"))).alias("phones"))
    )
    reason = first_matching_rule(
        {"no_contact": F.isnull("phones"), "no_phone": F.col("phones") == 0}
    )
    flagged = filter_min_bad(summary, min_bad).join(phone_counts, "patient_id", "left")
    return filter_not_null(
        flagged.select(
            "patient_id", reason.alias("reason"), "n_bad", "last_abnormal_at"
        ),
        "reason",
    )


def _aggregate_findings(
    decoded: DataFrame,
    min_rows: int,
    min_bad: int,
    scope: Sequence[str],
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate results into findings with `copies`, `bad` and `failed` counts.

    `has_enough` marks patients with at least `min_rows` results, and `listed` marks the findings to report.
    """
    patient_key = [*scope, "patient_id"]
    verdict = F.col("verdict")
    lookup_failed = F.col("lookup_failed")
    # All of a patient's non-abnormal results are grouped into one row with a null finding.
    finding = F.when(
        V.is_abnormal(verdict), F.struct("test_code", "verdict", *extra_keys)
    ).alias("finding")
    findings = (
        filter_not_null(decoded, "patient_id")
        .groupBy(*patient_key, finding)
        .agg(
            F.count("*").alias("copies"),
            F.count_if(V.is_bad_lenient(verdict) & ~lookup_failed).alias("bad"),
            F.count_if(lookup_failed).alias("failed"),
        )
    )
    patient_window = Window.partitionBy(*patient_key)
    has_min_rows = F.sum("copies").over(patient_window) >= min_rows
    is_listed = (
        has_min_rows
        & (F.sum("bad").over(patient_window) >= min_bad)
        & F.isnotnull("finding")
    )
    # Use a fixed partition count because findings are expensive to process relative to their shuffle size.
    by_patient = findings.repartition(
        get_shuffle_partitions(decoded.sparkSession), *patient_key
    )
    return by_patient.withColumns({"has_enough": has_min_rows, "listed": is_listed})


def _select_listed_findings(
    findings: DataFrame, patients: DataFrame, scope: Sequence[str]
) -> DataFrame:
    report = _skew_join_contacts(
        findings.selectExpr("*", "finding.*", "finding.test_code AS test"),
        patients,
        scope,
    )
    return report.withColumn(
        "reason", first_matching_rule(build_max_length_rules(REPORT_WIDTHS))
    )


def _select_contacts(patients: DataFrame) -> DataFrame:
    return filter_not_null(patients, "id").selectExpr(
        "id AS patient_id", "name", "phone"
    )


def _skew_join_contacts(
    findings: DataFrame, patients: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Join findings to contacts, broadcasting the contacts if they fit and otherwise salting the skewed side.

    Without a scope, each patient has few findings, so only a large contacts table can be skewed.
    With a scope, a hot patient id can have findings in every group.
    """
    contacts = _select_contacts(patients)
    if fits_broadcast(contacts):
        joined = findings.join(F.broadcast(contacts), "patient_id")
    else:
        joined = salted_join(
            *((findings, contacts) if scope else (contacts, findings)), ["patient_id"]
        )
    return joined.select(*scope, "patient_id", "test_code", *REPORT_HEADERS, "copies")
