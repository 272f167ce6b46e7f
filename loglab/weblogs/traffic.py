"""Traffic reports: rollups, top links, sessions, link transitions and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglab.functions.common import epoch_seconds
from loglab.operators.grouping import PIECE, sum_in_pieces, with_dealt_totals
from loglab.operators.ordered import with_history
from loglab.operators.ranking import top_with_ties
from loglab.operators.relational import count_by
from loglab.session import spool
from loglab.weblogs.parsing import (
    parse_hits,
    get_primary_regions,
    join_regions,
    parse_timestamped_hits,
)

ROLLUP_LEVELS = ("region", "browser", "dt")
TRANSITION_KEY = ["from_link", "to_link"]
SESSION_TIMEOUT_SECONDS = 1800


def traffic_rollup(log_lines: DataFrame, ip_lines: DataFrame) -> DataFrame:
    """Compute exact `hits`, `visitors` and `links` by region, browser and day, with all subtotals.

    `depth` is the number of grouping columns; rolled-up columns are null. IPs and links are first
    deduplicated at the finest grain, so only distinct values are replicated to the four depths.
    """
    hits = spool(
        join_regions(
            parse_timestamped_hits(log_lines), get_primary_regions(ip_lines)
        ).select(*ROLLUP_LEVELS, "ip", "link")
    )
    members = hits.selectExpr(
        *ROLLUP_LEVELS, "stack(2, true, ip, false, link) AS (is_address, member)"
    )
    return (
        sum_in_pieces(members, ["is_address", "member"], _rollup_hits, ["hits"])
        .groupBy("depth", *ROLLUP_LEVELS)
        .agg(
            F.expr("sum(if(is_address, hits, 0)) AS hits"),
            F.expr("count_if(is_address) AS visitors"),
            F.expr("count_if(NOT is_address) AS links"),
        )
    )


def top_links(log_lines: DataFrame, ip_lines: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` links per region, ranked by `visitors` and then `hits`, including ties."""
    hits = join_regions(
        parse_hits(log_lines).filter("link <> ''"), get_primary_regions(ip_lines)
    )
    link_stats = hits.groupBy("region", "link").agg(
        F.count_distinct("ip").alias("visitors"), F.count("*").alias("hits")
    )
    return top_with_ties(
        link_stats, ["region"], [F.desc("visitors"), F.desc("hits")], k
    )


def visitor_sessions(
    log_lines: DataFrame,
    ip_lines: DataFrame,
    timeout_seconds: int = SESSION_TIMEOUT_SECONDS,
) -> DataFrame:
    """Sessionize hits by IP and browser, ending a session when inactivity exceeds `timeout_seconds`."""
    sessions = _sessionize(parse_timestamped_hits(log_lines), timeout_seconds)
    return sessions.join(get_primary_regions(ip_lines), "ip", "left").selectExpr(
        "ip",
        "browser",
        "entry.ts AS started_at",
        "ended_at",
        "hits",
        "entry.link AS entry_link",
        "region",
    )


def link_flows(
    log_lines: DataFrame, timeout_seconds: int = SESSION_TIMEOUT_SECONDS
) -> DataFrame:
    """Compute `n_moves`, `visitors` and the `share` of outgoing transitions per (`from_link`, `to_link`).

    A null link marks a session entry or exit. Hits with the same timestamp and link count as one
    event, simultaneous events are ordered by link, and a hit without a link only extends its session.

    An exit event is appended to each session. A transition is then an event paired with the previous
    one, which `with_history` can compute even for a gateway whose session never times out.
    """
    hits = spool(
        parse_timestamped_hits(log_lines).select(
            "ip", "browser", epoch_seconds(F.col("ts")).alias("second"), "link"
        )
    )
    events = hits.filter("link <> ''").unionByName(
        spool(_get_session_ends(hits, timeout_seconds)), allowMissingColumns=True
    )
    events = events.withColumn("is_exit", F.isnull("link"))
    with_previous = with_history(
        events, ["ip", "browser"], ["second", "is_exit", "link"], previous=["link"]
    )
    transitions = spool(
        with_previous.selectExpr(
            "previous.link AS from_link", "link AS to_link", "ip"
        ).dropna("all", subset=TRANSITION_KEY)
    )
    # Splitting by IP puts each visitor in one bucket per transition, so the distinct counts are additive.
    transition_counts = sum_in_pieces(
        transitions,
        TRANSITION_KEY,
        _count_transitions,
        ["n_moves", "visitors"],
        split_by="ip",
    )
    with_totals = with_dealt_totals(
        spool(transition_counts), ["from_link"], {"n_leaving": F.sum("n_moves")}
    )
    return with_totals.selectExpr(
        *transition_counts.columns, "n_moves / n_leaving AS share"
    )


def visitor_retention(log_lines: DataFrame, ip_lines: DataFrame) -> DataFrame:
    """Compute retention per region: how many visitors first seen in `cohort_week` were active `weeks_later`.

    The log is first deduplicated by IP and week, so window partitions have at most one row per week.
    """
    active_weeks = (
        parse_timestamped_hits(log_lines)
        .select("ip", F.trunc("dt", "week").alias("week"))
        .distinct()
    )
    with_cohort = active_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("ip"))
    )
    cohort_activity = with_cohort.join(get_primary_regions(ip_lines), "ip").selectExpr(
        "region", "cohort_week", "int(datediff(week, cohort_week) / 7) AS weeks_later"
    )
    # The whole cohort is active in its first week, so the maximum count is the cohort size.
    cohort_size = F.max("visitors").over(Window.partitionBy("region", "cohort_week"))
    cohort_counts = count_by(
        cohort_activity, cohort_activity.columns, "visitors"
    ).withColumn("cohort_size", cohort_size)
    return cohort_counts.withColumn(
        "retention", F.col("visitors") / F.col("cohort_size")
    )


def _rollup_hits(members: DataFrame) -> DataFrame:
    """Count `hits` per IP or link and `PIECE` bucket at every rollup level."""
    base_counts = count_by(members, members.columns, "hits")
    # Grouping values are never null, so a null marks a column that was rolled up.
    grouped = base_counts.selectExpr(
        "*", "explode(array(0, 1, 2, 3)) AS depth"
    ).groupBy(
        "depth",
        *(
            F.expr(f"if(depth > {level}, {name}, NULL) AS {name}")
            for level, name in enumerate(ROLLUP_LEVELS)
        ),
        "is_address",
        "member",
        PIECE,
    )
    return grouped.agg(F.sum("hits").alias("hits"))


def _count_transitions(moves: DataFrame) -> DataFrame:
    return moves.groupBy(*TRANSITION_KEY, PIECE).agg(
        F.count("*").alias("n_moves"), F.count_distinct("ip").alias("visitors")
    )


def _get_session_ends(hits: DataFrame, timeout_seconds: int) -> DataFrame:
    """Return the last `second` of each session per `ip` and `browser`."""
    # Negate the timestamp to reverse the sort order, so the previous row is the visitor's next hit.
    reversed_hits = hits.selectExpr("ip", "browser", "-second AS age")
    with_next_hit = with_history(
        reversed_hits, ["ip", "browser"], ["age"], previous=["age"]
    )
    is_session_end = F.isnull("previous") | (
        F.col("age") - F.col("previous.age") > timeout_seconds
    )
    return with_next_hit.filter(is_session_end).selectExpr(
        "ip", "browser", "-age AS second"
    )


def _sessionize(hits: DataFrame, timeout_seconds: int) -> DataFrame:
    """Return the sessions per `ip` and `browser`, with their `entry` timestamp and link, `ended_at` and `hits`.

    Hits are pre-aggregated into time buckets as long as the timeout, so no bucket spans two sessions.
    The window then sorts at most 48 rows per visitor and day by default, even for a gateway.
    """
    time_bucket = F.floor(epoch_seconds(F.col("ts")) / timeout_seconds).alias("slot")
    buckets = hits.groupBy("ip", "browser", time_bucket).agg(
        F.expr("min(struct(ts, link)) AS entry"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("hits"),
    )
    visitor_window = Window.partitionBy("ip", "browser").orderBy("slot")
    gap_seconds = (F.col("entry.ts") - F.lag("last_ts").over(visitor_window)).cast(
        "bigint"
    )
    with_session_id = buckets.withColumn(
        "is_new", gap_seconds > timeout_seconds
    ).withColumn("visit", F.count_if("is_new").over(visitor_window))
    return with_session_id.groupBy("ip", "browser", "visit").agg(
        F.min("entry").alias("entry"),
        F.max("last_ts").alias("ended_at"),
        F.sum("hits").alias("hits"),
    )
