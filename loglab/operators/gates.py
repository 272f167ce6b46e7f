"""Quality gates that stop a job before it writes anything."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row

from loglab.functions.common import first_matching_rule, build_max_length_rules

EXAMPLE_ROWS = 5


class DataQualityError(Exception):
    """Rows broke a rule. A few are in `examples`; they may be personal, so not in the message."""

    def __init__(self, message: str, examples: list[Row]):
        super().__init__(message)
        self.examples = examples


def assert_no_rows(df: DataFrame, predicate: Column | str, message: str) -> DataFrame:
    """Return `df`, or raise `DataQualityError` if any row satisfies the predicate.

    This is an action, because an error raised inside a column vanishes when the column is pruned.
    """
    examples = df.filter(predicate).take(EXAMPLE_ROWS)
    if examples:
        raise DataQualityError(message, examples)
    return df


def assert_no_reasons(df: DataFrame, subject: str) -> DataFrame:
    """Return `df`, or raise `DataQualityError` naming what is in its `reason` column."""
    examples = df.filter("reason IS NOT NULL").take(EXAMPLE_ROWS)
    if examples:
        reasons = ", ".join(sorted({row.reason for row in examples}))
        raise DataQualityError(f"{subject} cannot be loaded: {reasons}", examples)
    return df


def assert_widths(df: DataFrame, widths: Mapping[str, int], target: str) -> DataFrame:
    """Return `df`, or raise `DataQualityError` if a text is too long for its column in `target`."""
    if widths:
        too_long = first_matching_rule(build_max_length_rules(widths)).isNotNull()
        assert_no_rows(
            df, too_long, f"Text exceeds the column widths of {target}: {dict(widths)}"
        )
    return df
