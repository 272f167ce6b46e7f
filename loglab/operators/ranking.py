"""Ranking within groups. Ties share a rank and leave gaps, as with SQL `RANK`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglab.operators.joins import lookup_join
from loglab.operators.relational import count_by
from loglab.session import spool


def rank_within(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add `rank` within each window partition. Intended for aggregated data, as each partition runs in one task."""
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn("rank", F.rank().over(window).cast("bigint"))


def top_with_ties(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int = 1,
) -> DataFrame:
    """Return the top `k` rows per partition, including ties, with their `rank`.

    The filter is applied to the uncast window function so that each task can prune rows before the shuffle.
    """
    ranked = df.withColumn(
        "rank", F.rank().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    )
    return ranked.filter(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("bigint")
    )


def top_with_skewed_ties(
    df: DataFrame, partition_by: Sequence[str], score_col: str, k: int
) -> DataFrame:
    """Return the top `k` rows by descending `score_col`, like `top_with_ties` but for any number of ties.

    Only distinct scores are ranked and then joined back to the rows, which avoids moving all tied
    rows to one task. Rows with a null key or score are dropped.
    """
    join_keys = [*partition_by, score_col]
    top_scores = top_with_ties(
        count_by(df, join_keys, "_ties"), partition_by, [F.desc(score_col)], k
    )
    return lookup_join(
        df,
        spool(
            _rank_scores(top_scores, partition_by, score_col).filter(F.col("rank") <= k)
        ),
        join_keys,
    )


def rank_with_skewed_ties(
    df: DataFrame, partition_by: Sequence[str], score_col: str
) -> DataFrame:
    """Rank by descending `score_col`, like `rank_within` but for large partitions with low-cardinality scores.

    Counts qualify, since `n` distinct counts sum to at least about `n * n / 2`. `df` is computed once,
    and the window runs only over its distinct scores. Rows with a null key or score are dropped.
    """
    materialized_df = spool(df)
    join_keys = [*partition_by, score_col]
    ranks = _rank_scores(
        count_by(materialized_df, join_keys, "_ties"), partition_by, score_col
    )
    return lookup_join(materialized_df, spool(ranks), join_keys).select(
        *df.columns, "rank"
    )


def _rank_scores(
    score_counts: DataFrame, partition_by: Sequence[str], score_col: str
) -> DataFrame:
    cumulative_count = F.sum("_ties").over(
        Window.partitionBy(*partition_by).orderBy(F.desc(score_col))
    )
    return score_counts.select(
        *partition_by, score_col, (cumulative_count - F.col("_ties") + 1).alias("rank")
    )
