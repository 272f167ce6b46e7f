"""Assign row numbers within arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglab.operators.joins import lookup_join
from loglab.session import spool


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add `output_col` with consecutive zero-based row numbers per key. Duplicate rows get distinct numbers.

    A plain window would shuffle all rows for a key to one task. Instead, the rows are range-partitioned and
    the window runs only over per-partition counts. Sorting samples `df` first, so it should be cheap to read.
    """
    sorted_df = df.orderBy(*keys, *order_by)
    position_cols = {
        "_group": F.struct(*keys),
        "_block": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    # Row ids depend on the sampled partition boundaries, so materialize them before use.
    indexed = spool(sorted_df.withColumns(position_cols))
    partition_counts = indexed.groupBy("_group", "_block").agg(
        F.count("*").alias("rows"), F.min("_place").alias("first")
    )
    running_count = F.sum("rows").over(Window.partitionBy("_group").orderBy("_block"))
    offsets = spool(
        partition_counts.select(
            "_group",
            "_block",
            (running_count - F.col("rows") - F.col("first")).alias("_shift"),
        )
    )
    numbered = lookup_join(indexed, offsets, ["_group", "_block"]).withColumn(
        output_col, F.col("_place") + F.col("_shift")
    )
    return numbered.drop(*position_cols, "_shift")
