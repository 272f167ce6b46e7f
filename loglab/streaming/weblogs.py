"""Streaming jobs for access logs. The IP lookup table is read once, when a stream starts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglab.functions.common import (
    epoch_seconds,
    evaluate_once,
    fingerprint,
    first_matching_rule,
)
from loglab.functions.weblog import parse_compact_time
from loglab.jobs.log_loads import ensure_detail_tables, write_detail
from loglab.jobs.log_summaries import BROWSER_COUNT_SCHEMA
from loglab.operators.joins import lookup_join, prefilter_history
from loglab.session import spool
from loglab.sources.keyed import KeyedTable
from loglab.sources.runs import Run, ensure_run_table
from loglab.sources.tables import read_table
from loglab.streaming.dedup import deduplicate_stream
from loglab.streaming.sink import StreamOptions, start_stream
from loglab.weblogs.browsers import count_browser_uses, get_top_browsers
from loglab.weblogs.parsing import parse_hits, get_primary_regions

TRAFFIC_SCHEMA = "hour_start TIMESTAMP_NTZ, region STRING, hits BIGINT, visitors BIGINT"
QUARANTINE_SCHEMA = (
    "data STRING, batch_id BIGINT, received_at TIMESTAMP_NTZ, reason STRING"
)


def stream_log_detail(
    log_stream: DataFrame,
    ip_lines: DataFrame,
    options: StreamOptions,
    *,
    detail_table: str,
    quarantine_table: str,
) -> StreamingQuery:
    """Append detail rows for incoming log lines and quarantine the rejected rows. The stream is stateless."""
    ensure_detail_tables(log_stream.sparkSession, detail_table, quarantine_table)
    ip_lines = spool(ip_lines)

    def write_batch(batch_df: DataFrame, run: Run) -> None:
        write_detail(batch_df, ip_lines, detail_table, quarantine_table, run)

    return start_stream(
        log_stream, options, detail_table, "log_detail_stream", write_batch
    )


def stream_browser_report(
    log_stream: DataFrame,
    ip_lines: DataFrame,
    options: StreamOptions,
    *,
    report_table: str,
    count_table: str,
) -> StreamingQuery:
    """Maintain `use_count` per region and browser, and a report of each region's top browsers.

    State holds every (IP, browser) pair seen so far. It never expires, because a returning
    visitor must not be counted again, however much time has passed.
    """
    spark = log_stream.sparkSession
    counts = KeyedTable(count_table, ("region", "browser")).ensure(
        spark, BROWSER_COUNT_SCHEMA
    )
    report = KeyedTable(report_table, counts.keys).ensure(spark, BROWSER_COUNT_SCHEMA)
    ip_regions_df = spool(get_primary_regions(ip_lines))

    def write_batch(batch_df: DataFrame, run: Run) -> None:
        counts.add(count_browser_uses(_with_region(batch_df, ip_regions_df)), run)
        report.sync(get_top_browsers(read_table(run.spark, count_table)), run)

    deduped_df = deduplicate_stream(parse_hits(log_stream).select("ip", "browser"))
    return start_stream(
        deduped_df,
        options,
        report.changes,
        "browser_report_stream",
        write_batch,
        "append",
        [counts, report],
    )


def stream_region_traffic(
    log_stream: DataFrame,
    ip_lines: DataFrame,
    options: StreamOptions,
    *,
    traffic_table: str,
    set_aside_table: str,
    max_lag_hours: int = 168,
) -> StreamingQuery:
    """Maintain exact hourly `hits` and `visitors` per region, deduplicating redelivered lines.

    A line is quarantined if its timestamp is invalid, later than its arrival, or over `max_lag_hours`
    earlier, which bounds state to that many hours. Lines are expected in `received_at` order. A line
    whose hour has already been evicted from state is also quarantined, as `out_of_order`.
    """
    spark = log_stream.sparkSession
    traffic = KeyedTable(traffic_table, ("hour_start", "region")).ensure(
        spark, TRAFFIC_SCHEMA
    )
    ensure_run_table(spark, set_aside_table, QUARANTINE_SCHEMA)
    ip_regions_df = spool(get_primary_regions(ip_lines))

    parsed_df = parse_hits(log_stream).withColumn(
        "ts", evaluate_once(parse_compact_time(F.col("stamp")))
    )
    rejection_rules = {
        "bad_stamp": F.isnull("ts"),
        "ahead_of_time": F.expr("ts > received_at"),
        "too_late": F.expr(f"ts < received_at - INTERVAL {max_lag_hours} HOURS"),
    }
    flagged_df = parsed_df.withColumn("reason", first_matching_rule(rejection_rules))
    # Watermarks require a timezone-aware timestamp, so interpret the hour as UTC.
    flagged_df = flagged_df.withColumn(
        "hour", F.timestamp_seconds(F.floor(epoch_seconds(F.col("ts")) / 3600) * 3600)
    )
    lines_df = flagged_df.select(
        "data",
        "batch_id",
        "received_at",
        "reason",
        F.unix_seconds("hour").alias("second"),
    )

    # Emit three deduplication keys per line: 'hit' is new for each distinct line, 'visitor' for an IP's first
    # hit in the hour, and 'open' in every micro-batch until the watermark passes the hour.
    dedup_keys_df = (
        flagged_df.filter("reason IS NULL")
        .withColumn("digest", fingerprint("data"))
        .selectExpr(
            "hour",
            "stack(3, 'hit', ip, digest, 'visitor', ip, NULL,"
            " 'open', NULL, binary(string(unix_micros(current_timestamp())))) AS (kind, ip, detail)",
        )
    )
    new_keys_df = deduplicate_stream(
        dedup_keys_df, watermark=("hour", f"{max_lag_hours + 1} hours")
    )

    def write_batch(batch_df: DataFrame, run: Run) -> None:
        open_hours_df = spool(
            batch_df.filter("kind = 'open'").selectExpr("second", "true AS is_open")
        )
        joined_df = lookup_join(
            batch_df.filter("kind IS NULL"), open_hours_df, ["second"], "left"
        )
        rejected_df = joined_df.filter("reason IS NOT NULL OR is_open IS NULL").fillna(
            {"reason": "out_of_order"}
        )
        run.append(rejected_df, set_aside_table)
        hour_start = "TIMESTAMP_NTZ '1970-01-01 00:00:00' + second * INTERVAL 1 SECOND AS hour_start"
        visits_df = (
            batch_df.filter("ip IS NOT NULL")
            .groupBy(F.expr(hour_start), "ip")
            .agg(
                F.expr("count_if(kind = 'hit') AS hits"),
                F.expr("count_if(kind = 'visitor') AS visitors"),
            )
        )
        traffic.add(_with_region(visits_df, ip_regions_df).drop("ip"), run)

    events_df = new_keys_df.select("kind", "ip", F.unix_seconds("hour").alias("second"))
    combined_df = events_df.unionByName(lines_df, allowMissingColumns=True)
    return start_stream(
        combined_df,
        options,
        traffic.changes,
        "region_traffic_stream",
        write_batch,
        "append",
        [traffic],
    )


def _with_region(visits_df: DataFrame, ip_regions_df: DataFrame) -> DataFrame:
    """Add `region` with an inner join on `ip`, without shuffling a large lookup table for a small batch."""
    visits_df, ip_regions_df = prefilter_history(visits_df, ip_regions_df, ["ip"])
    return visits_df.join(ip_regions_df, "ip")
