"""Statistics per test: verdict rates, extreme results and normal ranges derived from the results."""

from __future__ import annotations

import itertools
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglab.functions import verdicts as V
from loglab.functions.common import month_start
from loglab.labs.decoding import (
    filter_abnormal,
    add_strict_verdict,
    lookup_bounds,
    extract_measurements,
)
from loglab.operators.joins import lookup_join
from loglab.operators.ranking import top_with_skewed_ties
from loglab.operators.relational import count_by
from loglab.session import truncate_lineage, spool

VERDICT_COUNTERS = {
    "n_positive": V.POSITIVE,
    "n_negative": V.NEGATIVE,
    "n_low": V.LOW,
    "n_high": V.HIGH,
    "n_normal": V.NORMAL,
    "n_invalid": V.INVALID,
}
QUANTILES = {"p025": 0.025, "p500": 0.5, "p975": 0.975}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# Z-score for the central 95% of a normal distribution.
CENTRAL_Z_SCORE = 1.96
# Tolerance that prevents floating-point error from marking equal values as outliers.
TRIM_TOLERANCE = 1e-9


def compute_monthly_verdict_rates(decoded: DataFrame) -> DataFrame:
    """Count each strict verdict per test and month, and compute the `abnormal_rate` among valid rows."""
    count_exprs = (
        F.expr(f"count_if(verdict = '{verdict}') AS {name}")
        for name, verdict in VERDICT_COUNTERS.items()
    )
    counts = decoded.groupBy(
        "test_code", month_start(F.col("received_at")).alias("month_start")
    ).agg(*count_exprs)
    abnormal = "n_positive + n_low + n_high"
    return counts.selectExpr(
        "*",
        f"try_divide({abnormal}, {abnormal} + n_negative + n_normal) AS abnormal_rate",
    )


def find_top_deviations(
    results: DataFrame, catalog: DataFrame, k: int = 10
) -> DataFrame:
    """Return the `k` most extreme out-of-range results per test and direction, with ties and the violated `bound`."""
    out_of_range = filter_abnormal(
        add_strict_verdict(lookup_bounds(results, catalog)), (V.LOW, V.HIGH)
    )
    columns = [
        "sheet_id",
        "row_no",
        "patient_id",
        "test_code",
        "verdict",
        "measurement",
    ]
    scored = out_of_range.selectExpr(
        *columns,
        f"if(verdict = '{V.LOW}', min_value, max_value) AS bound",
        f"if(verdict = '{V.LOW}', -measurement, measurement) AS extremity",
    )
    top_k = top_with_skewed_ties(
        truncate_lineage(scored.distinct()), ["test_code", "verdict"], "extremity", k
    )
    return top_k.select(*columns, "bound", "rank")


def estimate_intervals(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the measurement count `n` and the approximate median and central 95% interval per test."""
    quantiles = F.percentile_approx(
        "measurement", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    stats = (
        extract_measurements(results, catalog)
        .groupBy("test_code")
        .agg(F.count("*").alias("n"), quantiles.alias("q"))
    )
    return stats.selectExpr(
        "test_code",
        "n",
        *(f"q[{position}] AS {name}" for position, name in enumerate(QUANTILES)),
    )


def compute_trimmed_ranges(
    results: DataFrame,
    catalog: DataFrame,
    max_z_score: float = 3.0,
    values_per_task: int = 1_000_000,
) -> DataFrame:
    """Estimate each test's normal range from its results after iteratively removing outliers (sigma clipping).

    The results are scanned once to build a histogram of distinct values. Lab values have few digits, so
    a test's histogram is normally small enough to trim in a single task. Histograms with more than
    `values_per_task` entries are trimmed by repeated aggregation instead, which gives the same result.
    """
    value_counts = truncate_lineage(
        count_by(
            extract_measurements(results, catalog), ["test_code", "measurement"], "n"
        )
    )
    oversized = count_by(value_counts, ["test_code"], "entries").filter(
        F.col("entries") > values_per_task
    )
    oversized_codes = [row.test_code for row in oversized.collect()]
    is_oversized = F.col("test_code").isin(oversized_codes)
    trimmed = _trim_in_tasks(value_counts.filter(~is_oversized), max_z_score)
    if oversized_codes:
        trimmed = trimmed.unionByName(
            _trim_by_aggregation(value_counts.filter(is_oversized), max_z_score)
        )
    margin = CENTRAL_Z_SCORE * F.col("sd")
    return trimmed.withColumns(
        {"low": F.col("mean") - margin, "high": F.col("mean") + margin}
    ).drop("sd")


def _trim_in_tasks(value_counts: DataFrame, max_z_score: float) -> DataFrame:
    def trim_outliers(histogram: pa.Table) -> pa.Table:
        measurements = histogram["measurement"].to_numpy()
        counts = histogram["n"].to_numpy()
        stats = {
            "test_code": histogram["test_code"][0].as_py(),
            "n_values": counts.sum(),
        }
        for iteration in itertools.count():
            mean = np.average(measurements, weights=counts)
            sd = np.sqrt(np.average((measurements - mean) ** 2, weights=counts))
            is_outlier = abs(measurements - mean) > max_z_score * sd + TRIM_TOLERANCE
            if not is_outlier.any():
                break
            measurements = measurements[~is_outlier]
            counts = counts[~is_outlier]
        stats |= {
            "n_kept": counts.sum(),
            "rounds": np.int32(iteration),
            "mean": mean,
            "sd": sd,
        }
        return pa.Table.from_pylist([stats])

    schema = "test_code STRING, n_values BIGINT, n_kept BIGINT, rounds INT, mean DOUBLE, sd DOUBLE"
    return value_counts.groupBy("test_code").applyInArrow(trim_outliers, schema)


def _trim_by_aggregation(value_counts: DataFrame, max_z_score: float) -> DataFrame:
    threshold = f"{max_z_score}D * sd + {TRIM_TOLERANCE}D"
    history = []
    while True:
        history.append(spool(_compute_moments(value_counts)))
        unconverged = history[-1].filter(
            f"greatest(mean - smallest, largest - mean) > {threshold}"
        )
        if unconverged.isEmpty():
            break
        with_moments = lookup_join(value_counts, unconverged, ["test_code"])
        value_counts = spool(
            with_moments.filter(f"abs(measurement - mean) <= {threshold}").select(
                *value_counts.columns
            )
        )
    by_test = reduce(DataFrame.union, history).groupBy("test_code")
    return by_test.agg(
        F.expr("max(n_kept) AS n_values"),
        F.expr("int(count(*) - 1) AS rounds"),
        *(
            F.expr(f"min_by({name}, n_kept) AS {name}")
            for name in ("n_kept", "mean", "sd")
        ),
    )


def _compute_moments(value_counts: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation, minimum and maximum per test.

    Uses two passes to avoid precision loss from very large outliers.
    """
    means = spool(
        value_counts.groupBy("test_code").agg(
            F.expr("sum(n * measurement) / sum(n) AS mean")
        )
    )
    return (
        lookup_join(value_counts, means, ["test_code"])
        .groupBy("test_code", "mean")
        .agg(
            F.expr("sum(n) AS n_kept"),
            F.expr("sqrt(sum(n * pow(measurement - mean, 2)) / sum(n)) AS sd"),
            F.expr("min(measurement) AS smallest"),
            F.expr("max(measurement) AS largest"),
        )
    )
