"""Parse raw log and address map lines into typed rows and join them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglab.functions.common import evaluate_once
from loglab.functions.weblog import (
    browser_family,
    parse_compact_date,
    parse_compact_time,
)
from loglab.operators.joins import lookup_join
from loglab.operators.relational import distinct_on, filter_not_null, split_fields

# 1-based positions of the tab-separated fields.
LOG_FIELDS = {"ip": 1, "stamp": 4, "link": 5, "user_agent": 8}
ADDRESS_FIELDS = {"ip": 1, "region": 2}


def parse_log(
    log_lines: DataFrame, fields: Mapping[str, int] = LOG_FIELDS
) -> DataFrame:
    """Add `ip`, `stamp`, `link`, `user_agent`, `browser` and `dt` to every line, including malformed ones.

    `dt` is null if the timestamp is invalid. All six columns are null for a null line.
    """
    return _with_fields(log_lines, fields).withColumn(
        "dt", evaluate_once(parse_compact_date(F.col("stamp")))
    )


def parse_hits(log_lines: DataFrame) -> DataFrame:
    """Extract the log fields and `browser` from non-null lines, without parsing timestamps."""
    return _with_fields(filter_not_null(log_lines, "data"), LOG_FIELDS)


def parse_timestamped_hits(log_lines: DataFrame) -> DataFrame:
    """Return the hits with a valid timestamp, adding the timezone-naive `ts` and its date `dt`."""
    hits = parse_hits(log_lines).withColumn(
        "ts", evaluate_once(parse_compact_time(F.col("stamp")))
    )
    return filter_not_null(hits, "ts").selectExpr("*", "CAST(ts AS DATE) AS dt")


def parse_address_map(
    ip_lines: DataFrame, fields: Mapping[str, int] = ADDRESS_FIELDS
) -> DataFrame:
    """Extract `ip` and `region` from each non-null line. A line without a tab has the region ''."""
    return split_fields(filter_not_null(ip_lines, "data"), "data", fields).select(
        "ip", "region"
    )


def get_primary_regions(ip_lines: DataFrame) -> DataFrame:
    """Deduplicate the address map by `ip` to avoid double counting, keeping the `region` that sorts first."""
    return distinct_on(parse_address_map(ip_lines), ["ip"], ["region"])


def join_regions(
    hits: DataFrame,
    ip_regions: DataFrame,
    how: str = "inner",
    line_counts: DataFrame | None = None,
) -> DataFrame:
    """Join each hit to every row with the same `ip`, spreading skewed gateway IPs across partitions.

    Passing `line_counts`, with `ip` and `n_rows`, avoids an extra scan of the hits to detect hot keys.
    """
    return lookup_join(hits, ip_regions, ["ip"], how, counts=line_counts)


def _with_fields(log_lines: DataFrame, fields: Mapping[str, int]) -> DataFrame:
    return split_fields(log_lines, "data", fields).withColumn(
        "browser", browser_family("user_agent")
    )
