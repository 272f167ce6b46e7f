"""Approximate aggregations using fixed-size sketches, for logs that are too large to deduplicate cheaply."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglab.operators.joins import fits_broadcast, with_group_totals
from loglab.operators.relational import filter_not_null
from loglab.weblogs.parsing import (
    parse_hits,
    get_primary_regions,
    parse_timestamped_hits,
)

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%.
SKETCH_PRECISION = 14
# Frequent-items sketches are merged in this many groups, so no task receives one from every input partition.
SKETCH_MERGE_TASKS = 1000


def build_visitor_sketches(
    hits: DataFrame, ip_lines: DataFrame, group_col: str
) -> DataFrame:
    """Build a HyperLogLog `sketch` of the IPs per region and `group_col` value.

    If the address map is small enough to broadcast, only sketches are shuffled. A larger map
    requires a shuffle by IP anyway, so the hits are deduplicated before the join.
    """
    projected_hits = hits.select("ip", group_col)
    primary_regions = get_primary_regions(ip_lines)
    enriched = (
        projected_hits.join(F.broadcast(primary_regions), "ip")
        if fits_broadcast(primary_regions)
        else projected_hits.distinct().join(primary_regions, "ip")
    )
    # Hash first, because the sketch ignores empty strings and an empty IP must still be counted.
    sketch = F.hll_sketch_agg(F.xxhash64("ip"), SKETCH_PRECISION)
    return enriched.groupBy("region", group_col).agg(sketch.alias("sketch"))


def estimate_browser_report(log_lines: DataFrame, ip_lines: DataFrame) -> DataFrame:
    """Compute `est_visitors` per region and browser, flagging each region's top browsers as `leader`."""
    sketches = build_visitor_sketches(parse_hits(log_lines), ip_lines, "browser")
    estimates = sketches.select(
        "region", "browser", F.hll_sketch_estimate("sketch").alias("est_visitors")
    )
    with_region_max = with_group_totals(
        estimates, ["region"], most=F.max("est_visitors")
    )
    return with_region_max.selectExpr(
        *estimates.columns, "est_visitors = most AS leader"
    )


def build_daily_sketches(log_lines: DataFrame, ip_lines: DataFrame) -> DataFrame:
    """Build one visitor `sketch` per `region` and `dt`."""
    return build_visitor_sketches(parse_timestamped_hits(log_lines), ip_lines, "dt")


def estimate_rolling_visitors(
    sketches: DataFrame, window_sizes: Sequence[int] = (7, 30)
) -> DataFrame:
    """Merge daily sketches into `est_<n>d`, the estimated distinct visitors in the `n` days ending on each `dt`."""
    date_window = Window.partitionBy("region").orderBy(F.unix_date("dt"))
    estimates = (
        F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(date_window.rangeBetween(1 - n_days, 0))
        ).alias(f"est_{n_days}d")
        for n_days in window_sizes
    )
    return sketches.select("region", "dt", *estimates)


def find_heavy_hitters(log_lines: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the IPs with at least `min_share` of the lines, and their `est_hits`, in a single pass.

    Each task keeps a frequent-items sketch, sized so that the error in the summed counts is below
    a quarter of `min_share` of all lines. As a result, there are no false negatives, and no IP with
    less than half of `min_share` is returned.
    """
    max_items_tracked = math.ceil(16 / min_share)
    addresses = filter_not_null(log_lines, "data").select(
        F.substring_index("data", "\t", 1).alias("ip")
    )
    merged = addresses.groupBy(
        (F.spark_partition_id() % SKETCH_MERGE_TASKS).alias("merger")
    ).agg(
        F.expr("count(*) AS lines"),
        F.expr(
            f"approx_top_k(ip, {max_items_tracked // 2}, {max_items_tracked}) AS top"
        ),
    )
    # Store the total line count under a null sentinel IP. As the largest count, it sorts first.
    counts = merged.selectExpr(
        "inline(array_append(top, struct(string(NULL) AS item, lines AS count)))"
    )
    totals = counts.groupBy(F.col("item").alias("ip")).agg(
        F.sum("count").alias("est_hits")
    )
    # At most 2 / `min_share` IPs can each have half of `min_share`. The extra row is for the sentinel.
    top_counts = totals.orderBy(F.desc("est_hits")).limit(math.ceil(2 / min_share) + 1)
    summary = top_counts.selectExpr(
        "max(est_hits) AS total", "collect_list(struct(ip, est_hits)) AS leaders"
    )
    candidates = summary.selectExpr("total", "inline(leaders)").filter("ip IS NOT NULL")
    return candidates.filter(
        F.col("est_hits") >= F.col("total") * (0.75 * min_share)
    ).drop("total")
