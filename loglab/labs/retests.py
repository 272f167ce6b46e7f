"""Verdict transitions and risk prediction for patients who repeat a test."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglab.functions.verdicts import INVALID, is_abnormal
from loglab.labs.decoding import clean_catalog, add_strict_verdict, lookup_bounds
from loglab.operators.joins import lookup_join
from loglab.operators.ordered import with_history
from loglab.operators.relational import count_by, filter_not_null
from loglab.session import truncate_lineage, spool

SERIES_KEY = ("patient_id", "test_code")
ARRIVAL_ORDER = ("received_at", "sheet_id", "row_no")

# Prior weights (pseudocounts) for smoothing the per-test and per-patient abnormal rates.
TEST_PRIOR_WEIGHT = 20
PATIENT_PRIOR_WEIGHT = 2
RISK_FEATURES = (
    "double(was_abnormal)",
    # The last result matters less in a long history, such as that of an id shared by walk-ins.
    "double(was_abnormal) / n_before",
    "ln(test_rate / (1 - test_rate))",
    "ln(own_rate / (1 - own_rate))",
    "coalesce(last_offset, 0)",
    "coalesce(last_offset, 0) / n_before",
    "double(last_offset IS NULL)",
    "1 / n_before",
)


def compute_retest_transitions(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the count and mean elapsed days of each verdict transition per test."""
    decoded = add_strict_verdict(
        lookup_bounds(filter_not_null(results, "patient_id"), catalog).filter(
            "known_code"
        )
    )
    valid_results = decoded.filter(F.col("verdict") != INVALID).select(
        *SERIES_KEY, *ARRIVAL_ORDER, "verdict"
    )
    pairs = with_history(
        valid_results, SERIES_KEY, ARRIVAL_ORDER, previous=["verdict", "received_at"]
    )
    transitions = filter_not_null(pairs, "previous").selectExpr(
        "test_code",
        "previous.verdict AS from_verdict",
        "verdict AS to_verdict",
        "double(CAST(received_at - previous.received_at AS DECIMAL(18, 6))) AS seconds",
    )
    return transitions.groupBy("test_code", "from_verdict", "to_verdict").agg(
        F.expr("count(*) AS n_pairs"), F.expr("avg(seconds) / 86400 AS mean_days")
    )


def build_retest_histories(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each retest with its `abnormal` label and features from the patient's earlier results.

    A measurement is abnormal if it is outside any range listed for its code. `last_offset` is the
    previous measurement's distance from the range midpoint, in range widths, capped at 1.
    """
    tightest_bounds = (
        clean_catalog(catalog)
        .groupBy("test_code")
        .agg(
            F.max("min_value").alias("min_value"), F.min("max_value").alias("max_value")
        )
    )
    decoded = add_strict_verdict(
        lookup_join(
            filter_not_null(results, "patient_id"), tightest_bounds, ["test_code"]
        )
    )
    offset = F.expr(
        "abs(try_divide(measurement - min_value, max_value - min_value) - 0.5)"
    )
    outcomes = decoded.select(
        *SERIES_KEY,
        *ARRIVAL_ORDER,
        is_abnormal(F.col("verdict")).alias("abnormal"),
        F.when(offset > 1, 1.0).otherwise(offset).alias("offset"),
    )
    totals = {"n_before": F.lit(1), "n_abnormal_before": F.col("abnormal").cast("int")}
    history = with_history(
        outcomes, SERIES_KEY, ARRIVAL_ORDER, ["abnormal", "offset"], totals
    )
    return filter_not_null(history, "previous").selectExpr(
        *SERIES_KEY,
        *ARRIVAL_ORDER,
        "abnormal",
        *totals,
        "previous.abnormal AS was_abnormal",
        "previous.offset AS last_offset",
    )


def predict_retest_risk(
    results: DataFrame, catalog: DataFrame, training_cutoff: datetime
) -> DataFrame:
    """Predict the `risk` that each retest at or after `training_cutoff` is abnormal, using logistic regression.

    To avoid data leakage, the model and per-test base rates are fitted only on retests before
    the cutoff, and each retest's features come only from the results that precede it.
    """
    retests = spool(build_retest_histories(results, catalog))
    is_training = F.expr(f"received_at < TIMESTAMP_NTZ '{training_cutoff.isoformat()}'")
    counts_by_test = spool(
        retests.filter(is_training)
        .groupBy("test_code")
        .agg(F.count("*").alias("n"), F.count_if("abnormal").alias("k"))
    )
    n_training, n_abnormal = counts_by_test.selectExpr(
        "coalesce(sum(n), 0)", "coalesce(sum(k), 0)"
    ).first()
    base_rate = (n_abnormal + 1) / (n_training + 2)

    test_rate = (F.zeroifnull("k") + TEST_PRIOR_WEIGHT * base_rate) / (
        F.zeroifnull("n") + TEST_PRIOR_WEIGHT
    )
    patient_rate = f"(n_abnormal_before + {PATIENT_PRIOR_WEIGHT} * test_rate) / (n_before + {PATIENT_PRIOR_WEIGHT})"
    features = (
        lookup_join(retests, counts_by_test, ["test_code"], "left")
        .withColumn("test_rate", test_rate)
        .withColumn("own_rate", F.expr(patient_rate))
    )
    # Fitting requires both classes in the training data; otherwise fall back to the base rate.
    risk = (
        _fit_risk_model(features.filter(is_training))
        if 0 < n_abnormal < n_training
        else F.lit(base_rate)
    )
    return features.filter(~is_training).select(
        "sheet_id", "row_no", *SERIES_KEY, "abnormal", risk.alias("risk")
    )


def _fit_risk_model(training: DataFrame) -> Column:
    """Fit the logistic regression and return its predicted probability as a column expression.

    Features are rounded to two decimals and identical examples are merged into weighted rows,
    so the size of the table scanned on each optimizer iteration levels off as the data grows.
    """
    rounded_features = ", ".join(
        f"rint(100 * ({feature})) / 100" for feature in RISK_FEATURES
    )
    examples = training.selectExpr(
        f"array({rounded_features}) AS features", "double(abnormal) AS label"
    )
    weighted_examples = truncate_lineage(count_by(examples, examples.columns, "weight"))
    vectors = weighted_examples.withColumn("features", array_to_vector("features"))
    model = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4).fit(vectors)
    terms = (
        float(weight) * F.expr(feature)
        for weight, feature in zip(model.coefficients, RISK_FEATURES)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
