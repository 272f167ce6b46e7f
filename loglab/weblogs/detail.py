"""The region-enriched log detail table and its validation rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglab.functions.common import first_matching_rule, build_max_length_rules
from loglab.operators.grouping import PIECE, sum_in_pieces
from loglab.operators.joins import with_group_totals
from loglab.operators.ranking import top_with_ties
from loglab.operators.relational import filter_not_null
from loglab.weblogs.browsers import count_browser_uses, get_top_browsers
from loglab.weblogs.parsing import join_regions, parse_address_map, parse_log

# Column widths of the target tables, in characters.
LINE_WIDTHS = {"link": 50, "user_agent": 200}
REGION_WIDTHS = {"region": 30}
DETAIL_WIDTHS = LINE_WIDTHS | REGION_WIDTHS
REPORT_WIDTHS = REGION_WIDTHS | {"browser": 10}

DETAIL_COLUMNS = ("dt", *DETAIL_WIDTHS)


def validate_line_region_pairs(
    log_lines: DataFrame, ip_lines: DataFrame, line_counts: DataFrame | None = None
) -> DataFrame:
    """Join each line to every map entry for its IP and add a rejection `reason` to invalid rows.

    Lines with unmapped IPs are dropped, except those with an invalid timestamp, which get a null region.
    `line_counts` is the log's precomputed `count_lines` result, if available.
    """
    lines = parse_log(filter_not_null(log_lines, "data")).drop("data")
    joined = join_regions(lines, parse_address_map(ip_lines), "left", line_counts)
    pairs = joined.filter("region IS NOT NULL OR dt IS NULL")
    return pairs.withColumn(
        "reason",
        first_matching_rule(
            {"bad_stamp": F.isnull("dt"), **build_max_length_rules(DETAIL_WIDTHS)}
        ),
    )


def storable(judged: DataFrame) -> DataFrame:
    """Return the rows that passed validation (null `reason`)."""
    return judged.filter("reason IS NULL")


def refused(judged: DataFrame) -> DataFrame:
    """Return the rows that failed validation (non-null `reason`)."""
    return judged.filter("reason IS NOT NULL")


def log_detail(log_lines: DataFrame, ip_lines: DataFrame) -> DataFrame:
    """Return `dt`, `link`, `user_agent` and `region` for each log line and matching map entry.

    Nothing is deduplicated or truncated. Rows that the target table would reject have a `reason`.
    """
    return filter_not_null(
        validate_line_region_pairs(log_lines, ip_lines), "region"
    ).select(*DETAIL_COLUMNS, "reason")


def reconcile_detail(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return distinct detail rows whose expected and actual counts differ, with `n_missing` and `n_surplus`."""

    def sum_deltas(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*DETAIL_COLUMNS, PIECE)
            .agg(F.sum("due").alias("due"))
            .filter("due <> 0")
        )

    expected_deltas = expected.select(*DETAIL_COLUMNS, F.lit(1).alias("due"))
    deltas = expected_deltas.union(actual.select(*DETAIL_COLUMNS, F.lit(-1)))
    mismatches = sum_in_pieces(deltas, DETAIL_COLUMNS, sum_deltas, ["due"]).filter(
        "due <> 0"
    )
    return mismatches.selectExpr(
        *DETAIL_COLUMNS,
        "greatest(due, 0) AS n_missing",
        "greatest(-due, 0) AS n_surplus",
    )


def judge_winners(pairs: DataFrame) -> DataFrame:
    """Return each region's top browsers from the valid pairs, with a `reason` for length violations.

    Each distinct (IP, browser) counts once, in whichever of its valid regions sorts first.
    """
    candidate_uses = storable(pairs).select("ip", "browser", "region").distinct()
    browser_uses = top_with_ties(candidate_uses, ["ip", "browser"], ["region"])
    return get_top_browsers(count_browser_uses(browser_uses)).withColumn(
        "reason", first_matching_rule(build_max_length_rules(REPORT_WIDTHS))
    )


def summarize_address_map(ip_lines: DataFrame) -> DataFrame:
    """Aggregate the address map by `ip` into `n_listings`, `n_long_regions` and the minimum `region`."""
    return (
        parse_address_map(ip_lines)
        .groupBy("ip")
        .agg(
            F.count("*").alias("n_listings"),
            F.count_if(build_max_length_rules(REGION_WIDTHS)["long_region"]).alias(
                "n_long_regions"
            ),
            F.min("region").alias("region"),
        )
    )


def get_rejected_lines(log_lines: DataFrame, ip_lines: DataFrame) -> DataFrame:
    """Return one row per line fully or partly excluded from the detail table, with the first matching `reason`."""
    lines = join_regions(
        parse_log(log_lines),
        summarize_address_map(ip_lines).select("ip", "n_long_regions"),
        "left",
    )
    reason = first_matching_rule(
        {
            "null_line": F.isnull("data"),
            "bad_stamp": F.isnull("dt"),
            "unlisted_ip": F.isnull("n_long_regions"),
            **build_max_length_rules(LINE_WIDTHS),
            "long_region": F.col("n_long_regions") > 0,
        }
    )
    return filter_not_null(
        lines.select("batch_id", "data", reason.alias("reason")), "reason"
    )


def count_violations(log_lines: DataFrame, ip_lines: DataFrame) -> DataFrame:
    """Count the violations that would abort an atomic load, returning `rule`, `violations` and `passed`.

    `stamp` counts lines; `link`, `user_agent` and `region` count line-region pairs; `browser` counts
    top browsers. The pairs are never materialized: a single scan computes counts per IP, which are
    then multiplied by the number of map entries.
    """
    length_rules = build_max_length_rules(LINE_WIDTHS | REPORT_WIDTHS)
    visitor_counts = (
        parse_log(filter_not_null(log_lines, "data"))
        .groupBy("ip", "browser")
        .agg(
            F.count("*").alias("lines"),
            F.expr("count_if(dt IS NULL) AS bad_stamps"),
            F.count_if(length_rules["long_link"]).alias("long_links"),
            F.count_if(length_rules["long_user_agent"]).alias("long_agents"),
        )
    )
    region_browser_counts = (
        visitor_counts.join(summarize_address_map(ip_lines), "ip", "left")
        .groupBy("region", "browser")
        .agg(
            F.count("*").alias("votes"),
            F.expr("sum(bad_stamps) AS bad_stamps"),
            F.expr("sum(long_links * n_listings) AS long_links"),
            F.expr("sum(long_agents * n_listings) AS long_agents"),
            F.expr("sum(lines * n_long_regions) AS long_regions"),
        )
    )
    totals = with_group_totals(
        region_browser_counts, ["region"], top_votes=F.max("votes")
    ).agg(
        F.sum("bad_stamps").alias("stamp"),
        F.sum("long_links").alias("link"),
        F.sum("long_agents").alias("user_agent"),
        F.sum("long_regions").alias("region"),
        F.count_if(
            F.expr("region IS NOT NULL AND votes = top_votes")
            & length_rules["long_browser"]
        ).alias("browser"),
    )
    violation_counts = totals.fillna(0).unpivot([], None, "rule", "violations")
    return violation_counts.selectExpr("*", "violations = 0 AS passed")


def count_lines(log_lines: DataFrame) -> DataFrame:
    """Count lines as `n_rows`, grouped by `batch_id`, `ip` and the `bad_stamp` and `too_wide` flags."""
    too_wide = first_matching_rule(build_max_length_rules(LINE_WIDTHS)).isNotNull()
    grouped = parse_log(log_lines).groupBy(
        "batch_id",
        "ip",
        F.expr("data IS NOT NULL AND dt IS NULL AS bad_stamp"),
        too_wide.alias("too_wide"),
    )
    return grouped.agg(F.count("*").alias("n_rows"))


def validate_batches(line_counts: DataFrame, ip_lines: DataFrame) -> DataFrame:
    """Compute `n_lines`, `bad_lines`, `loaded` and `detail_rows` per `batch_id` from `count_lines` output.

    A batch can be loaded only if it has no bad lines. A line is bad if its timestamp is invalid, or
    if its IP is mapped and any of its line-region pairs exceeds a column width.
    """
    batches = (
        line_counts.join(summarize_address_map(ip_lines), "ip", "left")
        .selectExpr(
            "*",
            "bad_stamp OR (n_listings > 0 AND too_wide) OR n_long_regions > 0 AS bad",
        )
        .groupBy("batch_id")
        .agg(
            F.expr("sum(n_rows) AS n_lines"),
            F.expr("sum(if(bad, n_rows, 0)) AS bad_lines"),
            F.expr("sum(n_rows * coalesce(n_listings, 0)) AS pairs"),
        )
    )
    return batches.selectExpr(
        "batch_id",
        "n_lines",
        "bad_lines",
        "bad_lines = 0 AS loaded",
        "if(bad_lines = 0, pairs, 0) AS detail_rows",
    )
