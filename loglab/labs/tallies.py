"""Per-patient result counts and flagging thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglab.functions.verdicts import is_abnormal, is_bad_lenient
from loglab.operators.relational import count_by, filter_not_null

# Flagging a patient requires at least MIN_BAD bad results; the lenient rules also require MIN_ROWS results in total.
MIN_BAD = 2
MIN_ROWS = 2


def summarize_patients_strict(decoded: DataFrame, min_bad: int = MIN_BAD) -> DataFrame:
    """Compute `n_tests`, the abnormal count `n_bad` and `flagged` per patient. Null patient ids form one group."""
    summary = decoded.groupBy("patient_id").agg(
        F.count("*").alias("n_tests"),
        F.count_if(is_abnormal(F.col("verdict"))).alias("n_bad"),
    )
    return summary.withColumn("flagged", F.col("n_bad") >= min_bad)


def summarize_patients_lenient(
    decoded: DataFrame, min_rows: int = MIN_ROWS, min_bad: int = MIN_BAD
) -> DataFrame:
    """Compute `n_tests`, `n_bad`, `n_set_aside` and `flagged` per patient with at least `min_rows` results.

    Invalid values count as bad. Numeric results whose lookup failed are counted in `n_set_aside`
    and excluded from `n_tests` and `n_bad`.
    """
    is_counted = ~F.col("lookup_failed")
    summary = (
        filter_not_null(decoded, "patient_id")
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_counted & F.isnotnull("test_code")).alias("n_tests"),
            F.count_if(is_counted & is_bad_lenient(F.col("verdict"))).alias("n_bad"),
            F.count_if("lookup_failed").alias("n_set_aside"),
        )
    )
    return (
        summary.filter(F.col("n_rows") >= min_rows)
        .drop("n_rows")
        .withColumn("flagged", F.col("n_bad") >= min_bad)
    )


def filter_min_bad(summary: DataFrame, min_bad: int = MIN_BAD) -> DataFrame:
    """Keep the rows of patients with at least `min_bad` bad results."""
    return summary.filter(F.col("n_bad") >= min_bad)


def sweep_thresholds(abnormal: DataFrame, max_threshold: int = 10) -> DataFrame:
    """Count the flagged patients and their abnormal rows for each `min_bad` from 1 to `max_threshold`.

    `n_patients_by_code` applies the threshold to distinct test codes instead of rows.
    """
    summary = abnormal.groupBy("patient_id").agg(
        F.count("*").alias("n_bad"), F.count_distinct("test_code").alias("n_codes")
    )
    histogram = count_by(summary, ["n_bad", "n_codes"], "patients")
    thresholds_met = histogram.selectExpr(
        "*", f"explode(sequence(1, int(least(n_bad, {max_threshold})))) AS min_bad"
    )
    thresholds = abnormal.sparkSession.range(1, max_threshold + 1, 1, 1).selectExpr(
        "int(id) AS min_bad"
    )
    return (
        thresholds_met.unionByName(thresholds, allowMissingColumns=True)
        .groupBy("min_bad")
        .agg(
            F.expr("sum(patients) AS n_patients"),
            F.expr("sum(patients * n_bad) AS n_rows"),
            F.expr("sum(if(n_codes >= min_bad, patients, 0)) AS n_patients_by_code"),
        )
        .fillna(0)
    )
