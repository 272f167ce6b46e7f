"""Browser popularity reports. A use is a distinct (IP, browser) pair, regardless of its hit count.

The log is deduplicated by visitor before it is joined to the address map, so a gateway IP with a
third of all lines does not skew the join. Malformed user agents give browser names unbounded
cardinality, so rankings and shares avoid processing all of a region's browsers in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglab.functions.common import month_start
from loglab.functions.weblog import extract_browser_major_version
from loglab.operators.joins import lookup_join
from loglab.operators.ranking import rank_with_skewed_ties, top_with_ties
from loglab.operators.relational import count_by, distinct_on
from loglab.session import spool
from loglab.weblogs.parsing import (
    parse_hits,
    get_primary_regions,
    parse_timestamped_hits,
)


def get_distinct_browser_uses(
    hits: DataFrame, ip_lines: DataFrame, period_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per period, mapped `ip` and `browser`, with the IP's primary `region`."""
    return (
        hits.select(*period_cols, "ip", "browser")
        .distinct()
        .join(get_primary_regions(ip_lines), "ip")
    )


def count_browser_uses(
    browser_uses: DataFrame, period_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute `use_count` per period, `region` and `browser`."""
    return count_by(browser_uses, [*period_cols, "region", "browser"], "use_count")


def get_top_browsers(counts: DataFrame, period_cols: Sequence[str] = ()) -> DataFrame:
    """Return the rows with the highest `use_count` per period and region, including ties."""
    return top_with_ties(counts, [*period_cols, "region"], [F.desc("use_count")]).drop(
        "rank"
    )


def browser_report(
    log_lines: DataFrame, ip_lines: DataFrame, excluded: DataFrame | None = None
) -> DataFrame:
    """Return the most popular `browser` per `region`, ignoring any `ip` in `excluded`."""
    browser_uses = get_distinct_browser_uses(parse_hits(log_lines), ip_lines)
    if excluded is not None:
        browser_uses = browser_uses.join(excluded, "ip", "left_anti")
    return get_top_browsers(count_browser_uses(browser_uses)).select(
        "region", "browser"
    )


def browser_ranking(log_lines: DataFrame, ip_lines: DataFrame) -> DataFrame:
    """Return every browser's `use_count` and `rank` in each region."""
    counts = count_browser_uses(
        get_distinct_browser_uses(parse_hits(log_lines), ip_lines)
    )
    return rank_with_skewed_ties(counts, ["region"], "use_count")


def daily_top_browsers(log_lines: DataFrame, ip_lines: DataFrame) -> DataFrame:
    """Return the top browsers per day and region, with their `use_count` and the day's `region_visitors`."""
    browser_uses = get_distinct_browser_uses(
        parse_timestamped_hits(log_lines), ip_lines, ["dt"]
    )
    # Duplicate each row with a null browser, so the same aggregation also counts the region's visitors.
    expanded = browser_uses.selectExpr(
        "dt", "region", "ip", "explode(array(browser, NULL)) AS browser"
    )
    counts = expanded.groupBy("dt", "region", "browser").agg(
        F.count_distinct("ip").alias("use_count")
    )
    top_counts = get_top_browsers(
        counts.withColumn("any_browser", F.isnull("browser")), ["dt", "any_browser"]
    )
    top_counts = top_counts.withColumn(
        "region_visitors", F.max("use_count").over(Window.partitionBy("dt", "region"))
    )
    return top_counts.filter("NOT any_browser").drop("any_browser")


def weekly_shares(log_lines: DataFrame, ip_lines: DataFrame) -> DataFrame:
    """Compute each browser's weekly usage `share` per region, and its `previous_share` a week earlier.

    `previous_share` is 0 if only other browsers were seen that week, and null if the region had no usage.
    """
    hits = parse_timestamped_hits(log_lines).withColumn(
        "week_start", F.trunc("dt", "week")
    )
    counts = spool(
        count_browser_uses(
            get_distinct_browser_uses(hits, ip_lines, ["week_start"]), ["week_start"]
        )
    )
    prev_week_frame = (
        "ORDER BY unix_date(week_start) RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING"
    )
    totals = counts.groupBy("week_start", "region").agg(
        F.sum("use_count").alias("votes")
    )
    totals = totals.selectExpr(
        "*", f"sum(votes) OVER (PARTITION BY region {prev_week_frame}) AS votes_before"
    )
    counts_with_prev = counts.selectExpr(
        "*",
        f"sum(use_count) OVER (PARTITION BY region, browser {prev_week_frame}) AS count_before",
    )
    return lookup_join(
        counts_with_prev, spool(totals), ["week_start", "region"]
    ).selectExpr(
        *counts.columns,
        "use_count / votes AS share",
        "coalesce(count_before, 0) / votes_before AS previous_share",
    )


def version_reach(log_lines: DataFrame) -> DataFrame:
    """Compute `visitors`, `hits` and `reach` (share of the browser's visitors) per browser and `major` version."""
    hits = parse_hits(log_lines).select(
        "browser", extract_browser_major_version("user_agent").alias("major"), "ip"
    )
    hit_counts = count_by(hits, hits.columns, "hits")
    rollup = hit_counts.groupingSets(
        [["browser", "major"], ["browser"]], "browser", "major"
    ).agg(F.count_distinct("ip").alias("visitors"), F.sum("hits").alias("hits"))
    reach = F.col("visitors") / F.max("visitors").over(Window.partitionBy("browser"))
    return rollup.withColumn("reach", reach).filter("major IS NOT NULL")


def monthly_switches(log_lines: DataFrame) -> DataFrame:
    """Count `visitors` per (`from_browser`, `to_browser`) transition between consecutive months.

    An IP's primary browser in a month is the one with the most hits. Ties go to the name that sorts first.
    """
    hits = parse_timestamped_hits(log_lines).select(
        "ip", month_start(F.col("dt")).alias("month_start"), "browser"
    )
    usage = hits.groupBy(*hits.columns).agg(F.expr("-count(*) AS fewer_hits"))
    primary_browsers = distinct_on(
        usage, ["ip", "month_start"], ["fewer_hits", "browser"]
    )
    prev_row = F.lag(F.struct("month_start", "browser")).over(
        Window.partitionBy("ip").orderBy("month_start")
    )
    transitions = (
        primary_browsers.withColumn("before", prev_row)
        .filter("add_months(before.month_start, 1) = month_start")
        .selectExpr(
            "month_start", "before.browser AS from_browser", "browser AS to_browser"
        )
    )
    return count_by(transitions, transitions.columns, "visitors")
