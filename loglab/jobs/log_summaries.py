"""Log aggregates that are updated incrementally on each run, without reprocessing old lines."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from loglab.operators.joins import prefilter_history
from loglab.session import temporary_spools
from loglab.sources.deliveries import LateRowPolicy, claim_new_deliveries
from loglab.sources.keyed import KeyedTable
from loglab.sources.runs import Run, ensure_run_table
from loglab.sources.tables import read_table
from loglab.weblogs.browsers import (
    get_distinct_browser_uses,
    count_browser_uses,
    get_top_browsers,
)
from loglab.weblogs.parsing import parse_hits
from loglab.weblogs.sketches import build_daily_sketches

BROWSER_COUNT_SCHEMA = "region STRING, browser STRING, use_count BIGINT"


@temporary_spools()
def update_browser_report(
    log_lines: DataFrame,
    ip_lines: DataFrame,
    *,
    report_table: str,
    vote_table: str,
    received_before: datetime | None = None,
    late_rows: LateRowPolicy = "refuse",
) -> None:
    """Count browser usage in new deliveries and merge changes to each region's top browsers into the report.

    `vote_table` stores the (IP, browser) pairs already seen, for deduplication across runs, and
    `<vote_table>_counts` stores running totals, so no pair is recounted. The top browsers added or
    removed by each run are recorded in `<report_table>_changes`.
    """
    spark = log_lines.sparkSession
    report = KeyedTable(report_table, ("region", "browser")).ensure(
        spark, "region STRING, browser STRING"
    )
    counts = KeyedTable(f"{vote_table}_counts", report.keys).ensure(
        spark, BROWSER_COUNT_SCHEMA
    )
    ensure_run_table(spark, vote_table, "ip STRING, browser STRING, region STRING")
    run = Run.begin(spark, report.changes, "browser_report")

    browser_uses = get_distinct_browser_uses(
        parse_hits(
            claim_new_deliveries(run, log_lines, "batch_id", received_before, late_rows)
        ),
        ip_lines,
    )
    browser_uses, seen_uses = prefilter_history(
        browser_uses, run.earlier_rows(vote_table).drop("region"), ["ip", "browser"]
    )
    # An anti join would be pushed below the deduplication, where it would shuffle every log line.
    run.append(
        browser_uses.join(seen_uses, ["ip", "browser"], "left").filter(
            "run_id IS NULL"
        ),
        vote_table,
    )
    counts.add(count_browser_uses(run.own_rows(vote_table)), run)
    report.sync(get_top_browsers(read_table(spark, counts.name)).drop("use_count"), run)
    run.finish()
    counts.compact_if_long(run)


@temporary_spools()
def update_visitor_sketches(
    log_lines: DataFrame,
    ip_lines: DataFrame,
    *,
    sketch_table: str,
    received_before: datetime | None = None,
    late_rows: LateRowPolicy = "refuse",
) -> None:
    """Maintain one HyperLogLog visitor sketch per region and day, merging late lines into their day's sketch."""
    spark = log_lines.sparkSession
    table = KeyedTable(sketch_table, ("region", "dt")).ensure(
        spark, "region STRING, dt DATE, sketch BINARY"
    )
    run = Run.begin(spark, table.changes, "visitor_sketches")
    new_lines = claim_new_deliveries(
        run, log_lines, "batch_id", received_before, late_rows
    )
    new_sketches = table.with_stored(build_daily_sketches(new_lines, ip_lines), run)
    table.merge(
        new_sketches.selectExpr(
            *table.keys, "coalesce(hll_union(sketch, stored.sketch), sketch) AS sketch"
        ),
        run,
    )
    run.finish()
    table.compact_if_long(run)
