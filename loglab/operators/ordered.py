"""Ordered window functions over groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loglab.functions.common import quoted
from loglab.operators.joins import plan_shuffle
from loglab.session import truncate_lineage


def with_history(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    previous: Sequence[str] = (),
    totals: Mapping[str, Column] | None = None,
    may_repeat: bool = True,
) -> DataFrame:
    """Add lagged values and running totals within each group to every distinct row.

    The columns listed in `previous` are copied from the preceding row into a `previous` struct,
    which is null for a group's first row. `totals` maps new column names to expressions summed over
    all earlier rows in the group. Distinct rows in a group must not tie on `order_by`.
    If the rows are already distinct, pass `may_repeat=False` to skip deduplication.

    A window processes each group in a single task, so only non-skewed groups use a plain window.
    Hot groups, and the global group when `keys` is empty, are range-partitioned into blocks. The task
    count scales with the row count, which keeps the sort size per task bounded.
    """
    lag_struct = F.struct(*previous) if previous else None
    totals = totals or {}
    if not keys:
        return _with_history_across_blocks(
            df.distinct(), keys, order_by, lag_struct, totals
        )
    n_tasks, is_hot = plan_shuffle(df, keys)
    non_hot_df = (df if is_hot is None else df.filter(~is_hot)).repartition(
        n_tasks, *keys
    )
    window = Window.partitionBy(*keys).orderBy(*order_by)
    history_cols = _build_history_columns(window, lag_struct, totals)
    if may_repeat and not totals:
        # Sorted duplicates are adjacent and the first has the correct lag, so deduplication needs no hash table.
        values = F.struct(*(quoted(name) for name in df.columns if name not in keys))
        flagged_df = non_hot_df.withColumns(
            history_cols | {"_is_copy": F.lag(values).over(window).eqNullSafe(values)}
        )
        result = flagged_df.filter("NOT _is_copy").drop("_is_copy")
    else:
        result = (non_hot_df.distinct() if may_repeat else non_hot_df).withColumns(
            history_cols
        )
    if is_hot is None:
        return result
    hot_df = df.filter(is_hot).distinct() if may_repeat else df.filter(is_hot)
    return result.unionByName(
        _with_history_across_blocks(hot_df, keys, order_by, lag_struct, totals, n_tasks)
    )


def _build_history_columns(
    window: WindowSpec, lag_struct: Column | None, totals: Mapping[str, Column]
) -> dict[str, Column]:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    columns = {
        name: F.coalesce(F.sum(expr).over(preceding_rows), F.lit(0))
        for name, expr in totals.items()
    }
    return (
        columns
        if lag_struct is None
        else columns | {"previous": F.lag(lag_struct).over(window)}
    )


def _with_history_across_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lag_struct: Column | None,
    totals: Mapping[str, Column],
    n_blocks: int | None = None,
) -> DataFrame:
    """Range-partition rows into even blocks, apply the window in each, and carry totals and last values forward."""
    ranges = (
        df.repartitionByRange(n_blocks, *keys, *order_by)
        if n_blocks
        else df.repartitionByRange(*keys, *order_by)
    )
    # Range boundaries are sampled, so materialize the blocks to keep them stable across both reads.
    blocks = truncate_lineage(ranges.withColumn("_block", F.spark_partition_id()))
    join_key = F.struct("_block", *keys).alias("_piece")

    summaries = blocks.groupBy("_block", *keys).agg(
        *(F.sum(expr).alias(name) for name, expr in totals.items()),
        *(
            []
            if lag_struct is None
            else [F.max_by(lag_struct, F.struct(*order_by)).alias("_last")]
        ),
    )
    cross_block_window = Window.partitionBy(*keys).orderBy("_block")
    carryover_cols = _build_history_columns(
        cross_block_window,
        None if lag_struct is None else F.col("_last"),
        {name: F.col(name) for name in totals},
    )
    carryovers = summaries.select(
        join_key,
        F.struct(*(value.alias(name) for name, value in carryover_cols.items())).alias(
            "_handed"
        ),
        (F.row_number().over(cross_block_window) > 1).alias("_continues"),
    ).filter("_continues")

    partitioned = blocks.repartitionById(n_blocks, "_block") if n_blocks else blocks
    local_history = partitioned.withColumns(
        _build_history_columns(
            Window.partitionBy("_block", *keys).orderBy(*order_by), lag_struct, totals
        )
    )
    history_cols = {
        name: F.col(name) + F.coalesce(f"_handed.{name}", F.lit(0)) for name in totals
    }
    if lag_struct is not None:
        history_cols["previous"] = F.coalesce("previous", "_handed.previous")
    # Safe to broadcast: at most one group continues into each block, so there are fewer carryovers than blocks.
    joined = local_history.select("*", join_key).join(
        F.broadcast(carryovers), "_piece", "left"
    )
    return joined.withColumns(history_cols).select(*df.columns, *history_cols)
