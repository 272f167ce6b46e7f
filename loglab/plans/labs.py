"""Read-only queries over `lab_results`, `test_catalog`, `lab_workbooks`, contacts and duplicate reviews."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loglab.functions.verdicts import WORD_STEM_VOCABULARY, Vocabulary
from loglab.labs import (
    audits,
    clusters,
    contacts,
    intake,
    linkage,
    patterns,
    reports,
    retests,
    statistics,
    tallies,
)
from loglab.labs.decoding import get_abnormal_results, decode_lenient, decode_strict
from loglab.sources.files import read_input, read_inputs

LAB_INPUTS = ("lab_results", "test_catalog")
REPORT_INPUTS = (*LAB_INPUTS, "patients")
RESULT_KEY_COLUMNS = ("sheet_id", "row_no", "patient_id", "test_code")


def lab_decode_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result with its reference range and its verdict under the strict rules."""
    decoded = decode_strict(*read_inputs(spark, data_dir, *LAB_INPUTS))
    return decoded.select(
        *RESULT_KEY_COLUMNS,
        "test_name",
        "measurement",
        "min_value",
        "max_value",
        "verdict",
    )


def lab_decode_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result exactly once, with its verdict under the lenient rules."""
    decoded = decode_lenient(*read_inputs(spark, data_dir, *LAB_INPUTS))
    return decoded.select(
        *RESULT_KEY_COLUMNS, "measurement", "verdict", "lookup_failed"
    )


def lab_decode_vocabulary(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = WORD_STEM_VOCABULARY
) -> DataFrame:
    """Report where `vocabulary` and the first-letter rule classify text results differently."""
    return audits.compare_vocabularies(
        read_input(spark, data_dir, "lab_results"), vocabulary
    )


def patient_tally_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize tests and abnormal results per patient under the strict rules."""
    return tallies.summarize_patients_strict(
        decode_strict(*read_inputs(spark, data_dir, *LAB_INPUTS))
    )


def patient_tally_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize tests and bad results per patient under the lenient rules."""
    return tallies.summarize_patients_lenient(
        decode_lenient(*read_inputs(spark, data_dir, *LAB_INPUTS))
    )


def profile_verdict_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate strict and lenient verdicts."""
    return audits.compare_verdicts(*read_inputs(spark, data_dir, *LAB_INPUTS))


def profile_flag_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients flagged by only one of the two rule sets."""
    strict = patient_tally_strict(spark, data_dir)
    lenient = patient_tally_lenient(spark, data_dir)
    return audits.compare_patient_flags(strict, lenient)


def lab_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results that the strict job drops or fails on, with rejection reasons."""
    return audits.find_rejected_results(*read_inputs(spark, data_dir, *REPORT_INPUTS))


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown, unused, duplicate and ill-defined test codes."""
    return audits.audit_catalog(*read_inputs(spark, data_dir, *LAB_INPUTS))


def workbook_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which input workbooks are readable, how much data they contain, and which are duplicates."""
    return intake.audit_workbooks(read_input(spark, data_dir, "lab_workbooks"))


def flagged_unreachable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flagged patients who cannot be reached by phone."""
    return reports.find_unreachable_patients(
        _read_abnormal_results(spark, data_dir), read_input(spark, data_dir, "patients")
    )


def patient_call_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per patient to call, with all phone numbers and findings."""
    return reports.build_call_list(
        _read_abnormal_results(spark, data_dir), read_input(spark, data_dir, "patients")
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patients who would be flagged at each threshold from 1 to 10."""
    return tallies.sweep_thresholds(_read_abnormal_results(spark, data_dir))


def verdict_rates_by_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly verdict counts and the abnormal rate for each test."""
    return statistics.compute_monthly_verdict_rates(
        decode_strict(*read_inputs(spark, data_dir, *LAB_INPUTS))
    )


def worst_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most extreme low and high results for each test."""
    return statistics.find_top_deviations(*read_inputs(spark, data_dir, *LAB_INPUTS))


def approx_reference_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each test's median and central 95% interval."""
    return statistics.estimate_intervals(*read_inputs(spark, data_dir, *LAB_INPUTS))


def trimmed_reference_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each test's reference range from its results after removing outliers."""
    return statistics.compute_trimmed_ranges(*read_inputs(spark, data_dir, *LAB_INPUTS))


def retest_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize verdict transitions and the time elapsed between a patient's test and retest."""
    return retests.compute_retest_transitions(
        *read_inputs(spark, data_dir, *LAB_INPUTS)
    )


def retest_risk_model(
    spark: SparkSession, data_dir: str, trained_before: datetime = datetime(2024, 3, 1)
) -> DataFrame:
    """Return the predicted risk of an abnormal result and the actual outcome for retests after the training period."""
    return retests.predict_retest_risk(
        *read_inputs(spark, data_dir, *LAB_INPUTS), trained_before
    )


def abnormal_test_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four tests that are abnormal in the same patient."""
    return patterns.find_frequent_test_sets(_read_abnormal_results(spark, data_dir))


def patient_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients with several abnormal tests into eight profiles."""
    return clusters.cluster_patients(_read_abnormal_results(spark, data_dir))


def contact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patient IDs linked by shared phone numbers, so that each household is called once."""
    return contacts.contact_groups(read_input(spark, data_dir, "patients"))


def patient_record_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each patient ID to a person, allowing for differences in spelling and phone number."""
    return contacts.match_records(read_input(spark, data_dir, "patients"))


def flagged_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the persons flagged after aggregating abnormal results across all their patient IDs."""
    return contacts.flagged_persons(
        _read_abnormal_results(spark, data_dir),
        patient_record_matching(spark, data_dir),
    )


def learned_record_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve patient registry and front desk IDs to persons using a model trained on clerical reviews."""
    return linkage.link_persons(*_read_contacts_and_reviews(spark, data_dir))


def duplicate_review_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ID pairs first reviewed from March 2024 on, with predictions from a model trained on earlier reviews."""
    return linkage.backtest_links(
        *_read_contacts_and_reviews(spark, data_dir), datetime(2024, 3, 1)
    )


def _read_contacts_and_reviews(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    patients, desk_contacts, reviews = read_inputs(
        spark, data_dir, "patients", "desk_contacts", "duplicate_reviews"
    )
    return patients.unionByName(desk_contacts), reviews


def _read_abnormal_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_abnormal_results(*read_inputs(spark, data_dir, *LAB_INPUTS))
