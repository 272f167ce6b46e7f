"""Tests for sketch estimates and iterative statistics against exact results."""

import math

import numpy as np
import pytest

from loglab.labs.statistics import compute_trimmed_ranges
from loglab.plans import loads
from loglab.weblogs.sketches import estimate_browser_report, find_heavy_hitters
from tests.support import make_df, make_lab_result_rows


def is_close_count(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def expected_trimmed_stats(values):
    inliers, n_iterations = np.array(values), 0
    while (outliers := abs(inliers - inliers.mean()) > 3 * inliers.std() + 1e-9).any():
        inliers = inliers[~outliers]
        n_iterations = n_iterations + 1
    margin = 1.96 * inliers.std()
    normal_range = inliers.mean(), inliers.mean() - margin, inliers.mean() + margin
    return pytest.approx(
        (len(values), len(inliers), n_iterations, *normal_range), rel=1e-9
    )


def assert_heavy_hitters(estimates, exact):
    total = sum(exact.values())
    assert set(estimates) >= {ip for ip, hits in exact.items() if hits >= 0.002 * total}
    assert all(
        exact[ip] >= 0.001 * total >= abs(hits - exact[ip])
        for ip, hits in estimates.items()
    )


def test_browser_estimate_is_within_tolerance_beyond_sketch_capacity(spark):
    log_lines = spark.range(300_000).selectExpr(
        "concat(id % 100000, repeat('\t', 7), 'Lynx/2') AS data"
    )
    ip_lines = spark.range(100_000).selectExpr("concat(id, '\tNorth') AS data")
    assert is_close_count(
        estimate_browser_report(log_lines, ip_lines).first().est_visitors, 100_000
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    ip_expr = "CASE WHEN id % 500 = 0 THEN 'just enough' WHEN id % 1001 = 0 THEN 'too few' ELSE string(id) END AS data"
    estimates = dict(
        find_heavy_hitters(spark.range(0, 500_000, 1, 4).selectExpr(ip_expr)).collect()
    )
    assert (
        list(estimates) == ["just enough"]
        and abs(estimates["just enough"] - 1000) <= 500
    )


@pytest.mark.parametrize("values_per_task", [0, 3, 100])
def test_trimming_removes_outliers_iteratively_without_losing_precision(
    spark, values_per_task
):
    series = {
        "layers": [4.1, 4.2, 4.3] * 10 + [1e3, 1e9, 1e20],
        "equal": [0.1] * 30,
        "single": [7.0],
    }
    results = make_df(
        spark,
        "lab_results",
        make_lab_result_rows(
            (1, code, f"{v:f}") for code, values in series.items() for v in values
        ),
    )
    catalog = make_df(
        spark, "test_catalog", [(code, None, None, None, None) for code in series] * 2
    )
    actual = {
        row[0]: row[1:]
        for row in compute_trimmed_ranges(
            results, catalog, values_per_task=values_per_task
        ).collect()
    }
    assert actual == {
        code: expected_trimmed_stats(values) for code, values in series.items()
    }
    assert actual["layers"][:3] == (33, 30, 3)
