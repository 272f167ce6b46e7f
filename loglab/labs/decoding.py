"""Join lab results to the test catalog and classify them with the strict or lenient rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglab.functions import verdicts as V
from loglab.functions.common import evaluate_once
from loglab.operators.joins import lookup_join
from loglab.operators.relational import distinct_on, filter_not_null

# Columns added by `decode_lenient`.
LENIENT_COLUMNS = (
    "min_value",
    "max_value",
    "known_code",
    "measurement",
    "verdict",
    "lookup_failed",
)


def clean_catalog(catalog: DataFrame) -> DataFrame:
    """Drop null codes, replace NaN bounds with null, and rename `id` and `name` to `test_code` and `test_name`."""
    bounds = {
        name: F.expr(f"nanvl(CAST({name} AS DOUBLE), NULL)")
        for name in ("min_value", "max_value")
    }
    entries = filter_not_null(catalog, "id").withColumns(bounds)
    return entries.withColumnsRenamed({"id": "test_code", "name": "test_name"})


def deduplicate_ranges(catalog: DataFrame) -> DataFrame:
    """Deduplicate the catalog by `test_code`, keeping the smallest (`min_value`, `max_value`), nulls first."""
    return distinct_on(
        clean_catalog(catalog), ["test_code"], ["min_value", "max_value"]
    )


def join_catalog(
    results: DataFrame, catalog: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join `test_name` and the range bounds onto the results.

    The default inner join drops unknown codes. Duplicate catalog codes produce duplicate rows.
    """
    entries = clean_catalog(catalog).select(
        "test_code", "test_name", "min_value", "max_value"
    )
    return lookup_join(results, entries, ["test_code"], how)


def lookup_bounds(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join the deduplicated range bounds and add `known_code`, preserving the row count."""
    ranges = deduplicate_ranges(catalog).selectExpr("*", "true AS known_code")
    return lookup_join(results, ranges, ["test_code"], "left").withColumn(
        "known_code", F.isnotnull("known_code")
    )


def mark_known_codes(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add a `known_code` flag indicating whether the result's code is in the catalog."""
    codes = (
        filter_not_null(catalog, "id")
        .selectExpr("id AS test_code", "true AS known_code")
        .distinct()
    )
    return lookup_join(results, codes, ["test_code"], "left").withColumn(
        "known_code", F.isnotnull("known_code")
    )


def add_strict_verdict(results_with_bounds: DataFrame) -> DataFrame:
    """Add the strict `measurement` and `verdict` to results that already have range bounds."""
    value = F.col("_value")
    measurement = F.col("measurement")
    text = V.normalize_strict(
        V.normalize_decimal_separator(V.value_to_text(F.col("raw_value")))
    )
    verdict = V.classify_strict(
        value, F.col("min_value"), F.col("max_value"), measurement
    )
    return (
        results_with_bounds.withColumn("_value", text)
        .withColumn("measurement", V.to_measurement(value))
        .withColumn("verdict", evaluate_once(verdict))
        .drop("_value")
    )


def decode_strict(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per result and matching catalog row, with the strict `measurement` and `verdict`."""
    return add_strict_verdict(join_catalog(results, catalog))


def decode_lenient(
    results: DataFrame,
    catalog: DataFrame,
    vocabulary: V.Vocabulary = V.FIRST_LETTER_VOCABULARY,
) -> DataFrame:
    """Return one row per result, with the lenient `measurement`, `verdict` and `lookup_failed`.

    Text values need no catalog match. A numeric value with an unknown code is marked
    `lookup_failed` and has no verdict.
    """
    value = F.col("_value")
    measurement = F.col("measurement")
    verdict = V.classify_lenient(
        value, F.col("min_value"), F.col("max_value"), measurement
    )
    return (
        lookup_bounds(results, catalog)
        .withColumn(
            "_value",
            V.normalize_lenient(V.value_to_text(F.col("raw_value")), vocabulary),
        )
        .withColumn(
            "measurement", evaluate_once(V.to_measurement(value, V.is_numeric_lenient))
        )
        .withColumns(
            {
                "verdict": verdict,
                "lookup_failed": F.expr("measurement IS NOT NULL AND NOT known_code"),
            }
        )
        .drop("_value")
    )


def filter_abnormal(
    decoded: DataFrame, labels: Sequence[str] = V.ABNORMAL
) -> DataFrame:
    """Keep the rows whose verdict is in `labels`."""
    return decoded.filter(F.col("verdict").isin(*labels))


def get_abnormal_results(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the strictly decoded rows that are abnormal and have a non-null `patient_id`."""
    return filter_abnormal(
        decode_strict(filter_not_null(results, "patient_id"), catalog)
    )


def extract_measurements(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per numeric result with a known code, adding the parsed `measurement`."""
    known_results = (
        mark_known_codes(results, catalog).filter("known_code").drop("known_code")
    )
    parsed = known_results.withColumn(
        "measurement", evaluate_once(V.parse_measurement_strict(F.col("raw_value")))
    )
    return filter_not_null(parsed, "measurement")
