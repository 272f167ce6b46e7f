"""Data quality checks for log delivery and address map coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglab.functions.common import fingerprint
from loglab.operators.relational import count_by, filter_not_null
from loglab.weblogs.parsing import (
    parse_hits,
    parse_address_map,
    parse_log,
    parse_timestamped_hits,
)

# Each day's lines are expected to arrive by the following nightly load.
GRACE_DAYS = 1
LAG_DAYS = "datediff(CAST(received_at AS DATE), dt)"


def filter_on_time_lines(
    log_lines: DataFrame, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Return the lines that arrived in time for the nightly load of their log date."""
    return (
        parse_timestamped_hits(log_lines)
        .filter(f"{LAG_DAYS} <= {grace_days}")
        .select(*log_lines.columns)
    )


def audit_deliveries(log_lines: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Return line, duplicate, batch and late-arrival counts, and the maximum lag, per log date."""
    lines = parse_timestamped_hits(log_lines).select(
        "dt",
        "batch_id",
        fingerprint("data").alias("line"),
        F.expr(LAG_DAYS).alias("lag"),
    )
    return lines.groupBy("dt").agg(
        F.expr("count(*) AS n_lines"),
        F.expr("count(*) - count(DISTINCT line) AS n_repeats"),
        F.expr("count(DISTINCT batch_id) AS n_batches"),
        F.expr(f"count_if(lag > {grace_days}) AS n_late"),
        F.expr("max(lag) AS max_lag_days"),
    )


def find_unmapped_addresses(log_lines: DataFrame, ip_lines: DataFrame) -> DataFrame:
    """Summarize the activity of IPs that reports drop because they are missing from the address map."""
    ip_activity = (
        parse_log(filter_not_null(log_lines, "data"))
        .groupBy("ip")
        .agg(
            F.count("*").alias("hits"),
            F.count_distinct("browser").alias("n_browsers"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
        )
    )
    # An anti join would be pushed below the aggregate, where it would shuffle every log line.
    mapped_ips = (
        parse_address_map(ip_lines).selectExpr("ip", "true AS listed").distinct()
    )
    return (
        ip_activity.join(mapped_ips, "ip", "left")
        .filter("listed IS NULL")
        .drop("listed")
    )


def find_address_conflicts(log_lines: DataFrame, ip_lines: DataFrame) -> DataFrame:
    """Return IPs with multiple map entries and the `extra_rows` their join fan-out adds to the detail table."""
    mapping_stats = (
        parse_address_map(ip_lines)
        .groupBy("ip")
        .agg(
            F.count("*").alias("n_listings"),
            F.count_distinct("region").alias("n_regions"),
            F.min("region").alias("voting_region"),
        )
    )
    hit_counts = count_by(parse_hits(log_lines), ["ip"], "hits")
    conflicts = (
        mapping_stats.filter("n_listings > 1")
        .join(hit_counts, "ip", "left")
        .fillna(0, "hits")
    )
    return conflicts.selectExpr("*", "hits * (n_listings - 1) AS extra_rows")
