"""Frequent itemset mining over co-occurring abnormal tests."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglab.operators.joins import lookup_join
from loglab.operators.relational import count_by
from loglab.session import spool


def build_patient_baskets(abnormal: DataFrame) -> DataFrame:
    """Collect the sorted, distinct abnormal `codes` of each patient who has at least two.

    Basket size is bounded by the number of codes in the catalog.
    """
    codes = abnormal.select("patient_id", "test_code").distinct()
    baskets = codes.groupBy("patient_id").agg(
        F.expr("sort_array(collect_list(test_code)) AS codes")
    )
    return baskets.filter("size(codes) >= 2")


def find_frequent_test_sets(
    abnormal: DataFrame,
    max_size: int = 4,
    min_patients: int = 5,
    min_support: float = 0.01,
) -> DataFrame:
    """Find sets of 2 to `max_size` co-occurring abnormal tests that meet `min_patients` and `min_support`.

    Uses the Apriori algorithm: an itemset can only be frequent if its subsets are, so infrequent codes
    are pruned and each level extends only the previous level's frequent itemsets. Identical baskets are
    processed once, and the work per basket is bounded by the catalog size, not the patient's result count.
    """
    baskets = spool(count_by(build_patient_baskets(abnormal), ["codes"], "patients"))
    # Collect one count per catalog code. The appended null code gives the total basket count.
    exploded_codes = baskets.selectExpr(
        "explode(array_append(codes, NULL)) AS code", "patients"
    )
    patient_counts = dict(exploded_codes.groupBy("code").sum("patients").collect())
    n_baskets = patient_counts.pop(None, 0)
    min_count = max(min_patients, math.ceil(Fraction(str(min_support)) * n_baskets))
    frequent_codes = [
        code for code, n_patients in patient_counts.items() if n_patients >= min_count
    ]

    # Each row holds a candidate itemset (`chosen`) and the codes that follow it in its basket (`rest`).
    remaining_codes = F.filter("codes", lambda code: code.isin(frequent_codes)).alias(
        "rest"
    )
    candidates = _extend(
        baskets.select(
            F.array().cast("array<string>").alias("chosen"), remaining_codes, "patients"
        )
    )
    levels = []
    for _ in range(2, max_size + 1):
        candidates = _extend(
            lookup_join(candidates, levels[-1], ["chosen"], "left_semi")
            if levels
            else candidates
        )
        counts = candidates.groupBy("chosen").agg(F.sum("patients").alias("n_patients"))
        levels.append(spool(counts.filter(F.col("n_patients") >= min_count)))
    return reduce(DataFrame.union, levels).selectExpr(
        "array_join(chosen, ' + ') AS codes",
        "size(chosen) AS n_codes",
        "n_patients",
        f"n_patients / {n_baskets}L AS support",
    )


def _extend(itemsets: DataFrame) -> DataFrame:
    """Generate the next level's candidates by extending each itemset with each remaining code in its basket."""
    return itemsets.selectExpr("*", "posexplode(rest) AS (position, code)").selectExpr(
        "concat(chosen, array(code)) AS chosen",
        "slice(rest, position + 2, size(rest)) AS rest",
        "patients",
    )
