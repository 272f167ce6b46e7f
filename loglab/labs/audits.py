"""Data quality checks for lab results and the test catalog, and comparisons of the strict and lenient rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglab.functions import verdicts as V
from loglab.functions.common import first_matching_rule
from loglab.labs.decoding import (
    clean_catalog,
    decode_lenient,
    join_catalog,
    add_strict_verdict,
    mark_known_codes,
)
from loglab.labs.tallies import MIN_BAD, MIN_ROWS
from loglab.operators.joins import lookup_join
from loglab.operators.relational import count_by, filter_not_null


def find_rejected_results(
    results: DataFrame, catalog: DataFrame, patients: DataFrame
) -> DataFrame:
    """Return one row per result that the strict job drops or fails on, with the first matching `reason`."""
    contacts = (
        filter_not_null(patients, "id")
        .selectExpr("id AS patient_id", "true AS has_contact")
        .distinct()
    )
    enriched = lookup_join(
        mark_known_codes(results, catalog), contacts, ["patient_id"], "left"
    )
    reason = first_matching_rule(
        {
            "unknown_code": ~F.col("known_code"),
            "invalid_value": ~V.is_valid_strict(F.col("raw_value")),
            "no_patient": F.isnull("patient_id"),
            "no_contact": F.isnull("has_contact"),
        }
    )
    with_reason = enriched.select(
        "sheet_id",
        "row_no",
        "patient_id",
        "test_code",
        "raw_value",
        reason.alias("reason"),
    )
    return filter_not_null(with_reason, "reason")


def validate_sheets(
    results: DataFrame, catalog: DataFrame, min_rows: int = MIN_ROWS
) -> DataFrame:
    """Count rows per `sheet_id` that would abort the strict (`n_invalid`) or lenient (`n_unknown_numbers`) job."""
    is_known_code = F.col("known_code")
    raw_value = F.col("raw_value")
    per_patient = (
        mark_known_codes(results, catalog)
        .groupBy("sheet_id", "patient_id")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(is_known_code & ~V.is_valid_strict(raw_value)).alias("invalid"),
            F.count_if(~is_known_code & V.is_numeric_lenient(raw_value)).alias(
                "unranged"
            ),
        )
    )
    per_sheet = per_patient.groupBy("sheet_id").agg(
        F.expr("sum(rows) AS n_rows"),
        F.expr("sum(invalid) AS n_invalid"),
        F.expr(
            f"sum(if(patient_id IS NOT NULL AND rows >= {min_rows}, unranged, 0)) AS n_unknown_numbers"
        ),
    )
    return per_sheet.selectExpr(
        "*", "n_invalid = 0 AS strict_ok", "n_unknown_numbers = 0 AS lenient_ok"
    )


def compute_daily_quality(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count total rows, missing patient IDs, unknown test codes and invalid values per `received_date`."""
    is_known_code = F.col("known_code")
    return (
        mark_known_codes(results, catalog)
        .groupBy(F.expr("CAST(received_at AS DATE) AS received_date"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull("patient_id")).alias("n_no_patient"),
            F.count_if(~is_known_code).alias("n_unknown_code"),
            F.count_if(is_known_code & ~V.is_valid_strict(F.col("raw_value"))).alias(
                "n_invalid"
            ),
        )
    )


def audit_catalog(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Report catalog entry counts, reference range issues and usage for each test code in either table."""
    catalog_stats = (
        clean_catalog(catalog)
        .groupBy("test_code")
        .agg(
            F.expr("count(*) AS n_catalog_rows"),
            F.expr("count(DISTINCT struct(min_value, max_value)) AS n_ranges"),
            F.expr("any(min_value > max_value) AS inverted"),
            F.expr("any(min_value IS NULL OR max_value IS NULL) AS open_ended"),
        )
    )
    is_number = V.is_numeric_lenient(V.normalize_decimal_separator(F.col("raw_value")))
    usage_stats = (
        filter_not_null(results, "test_code")
        .groupBy("test_code")
        .agg(F.count("*").alias("n_results"), F.count_if(is_number).alias("n_numbers"))
    )
    return catalog_stats.join(usage_stats, "test_code", "full").fillna(0).fillna(False)


def compare_vocabularies(
    results: DataFrame,
    custom: V.Vocabulary,
    default: V.Vocabulary = V.FIRST_LETTER_VOCABULARY,
) -> DataFrame:
    """Classify each distinct non-numeric value with both vocabularies and flag mismatches in `differs`."""
    raw_value = F.col("raw_value")
    text = F.col("value_text")
    text_values = results.filter(
        ~V.is_numeric_lenient(V.normalize_decimal_separator(raw_value))
    ).select(F.lower(raw_value).alias("value_text"))
    verdict_columns = {
        "default_reading": V.match_verdict_prefix(text, default),
        "custom_reading": V.match_verdict_prefix(text, custom),
    }
    classified = count_by(text_values, ["value_text"], "n_rows").withColumns(
        verdict_columns
    )
    return classified.selectExpr(
        "*", "NOT default_reading <=> custom_reading AS differs"
    )


def compare_verdicts(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count rows and patients for each combination of strict and lenient verdict.

    On the strict side, `dropped` marks an unknown test code. On the lenient side, `error` marks a
    failed lookup, `undecided` a number with an open-ended range and `junk` unparseable text.
    """
    verdict = F.col("verdict")
    placeholder = first_matching_rule(
        {
            "error": F.col("lookup_failed"),
            "undecided": verdict.isNull(),
            "junk": ~verdict.isin(*V.ABNORMAL, *V.HEALTHY),
        }
    )
    lenient_results = decode_lenient(results, catalog).select(
        "patient_id",
        "test_code",
        "raw_value",
        "known_code",
        F.coalesce(placeholder, verdict).alias("lenient_verdict"),
    )
    with_verdicts = add_strict_verdict(join_catalog(lenient_results, catalog, "left"))
    strict_verdict = F.expr("if(known_code, verdict, 'dropped') AS strict_verdict")
    counts = with_verdicts.groupBy(strict_verdict, "lenient_verdict").agg(
        F.count("*").alias("n_rows"), F.count_distinct("patient_id").alias("n_patients")
    )
    return counts.selectExpr("*", "strict_verdict = lenient_verdict AS agree")


def compare_patient_flags(
    strict_counts: DataFrame, lenient_counts: DataFrame, min_bad: int = MIN_BAD
) -> DataFrame:
    """Return patients flagged by exactly one of the two rule sets, with both counts and `flagged_by`."""
    strict = filter_not_null(strict_counts, "patient_id").selectExpr(
        "patient_id", "n_bad AS strict_bad"
    )
    lenient = lenient_counts.selectExpr("patient_id", "n_bad AS lenient_bad")
    return (
        strict.join(lenient, "patient_id", "full")
        .fillna(0, ["strict_bad", "lenient_bad"])
        .filter(f"(strict_bad >= {min_bad}) <> (lenient_bad >= {min_bad})")
        .selectExpr(
            "*", f"if(strict_bad >= {min_bad}, 'strict', 'lenient') AS flagged_by"
        )
    )
