"""Projections, filters and aggregates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglab.functions.common import evaluate_once, quoted
from loglab.operators.joins import lookup_join


def project_rename(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in `column_mapping`, in mapping order."""
    return df.select(*map(quoted, column_mapping)).toDF(*column_mapping.values())


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns. Empty strings do not count as null."""
    return df.filter(
        " AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns)
    )


def split_fields(
    df: DataFrame, column: str, positions: Mapping[str, int], sep: str = "\t"
) -> DataFrame:
    """Split a delimited string column and add the fields at the given 1-based positions as columns.

    Quoting is not supported and fields are not trimmed. Missing fields are '', and a null input yields null fields.
    """
    max_position = max(positions.values())
    padded = F.concat(quoted(column), F.lit(sep * (max_position - 1)))
    # An unescaped tab uses Java's fast path for split; other separators are regex-escaped.
    pattern = sep if sep == "\t" else rf"\Q{sep}\E"
    fields = {
        name: F.expr(f"_fields[{position - 1}]") for name, position in positions.items()
    }
    split_df = df.withColumn(
        "_fields", evaluate_once(F.split(padded, pattern, max_position + 1))
    )
    return split_df.withColumns(fields).drop("_fields")


def distinct_on(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    greatest: bool = False,
) -> DataFrame:
    """Deduplicate by key, keeping the smallest (or greatest) `value_cols`, compared in column order.

    Nulls sort first. Unlike `dropDuplicates`, the result does not depend on row order.
    """
    agg_func = F.max if greatest else F.min
    return (
        df.groupBy(*keys)
        .agg(agg_func(F.struct(*value_cols)).alias("_kept"))
        .select(*keys, "_kept.*")
    )


def count_by(df: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Return the row count per key in `count_col`."""
    return df.groupBy(*keys).agg(F.expr(f"count(*) AS {quoted(count_col)}"))


def find_large_groups(df: DataFrame, keys: Sequence[str], min_rows: int) -> DataFrame:
    """Return the non-null keys that have at least `min_rows` rows."""
    group_sizes = count_by(filter_not_null(df, *keys), keys, "_rows")
    return group_sizes.filter(F.col("_rows") >= min_rows).drop("_rows")


def keep_min_group_size(
    df: DataFrame, keys: Sequence[str], min_rows: int = 2
) -> DataFrame:
    """Keep all rows in groups with at least `min_rows` rows. Rows with null keys are dropped.

    Groups are counted and joined back, because a window would move each group to a single task.
    """
    filtered_df = lookup_join(
        filter_not_null(df, *keys),
        find_large_groups(df, keys, min_rows),
        keys,
        "left_semi",
    )
    return filtered_df.select(*map(quoted, df.columns))
