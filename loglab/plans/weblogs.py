"""Read-only queries over `log_lines`, `ip_lines`, `mirror_log_lines` and `address_reviews`."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglab.sources.files import read_input, read_inputs
from loglab.weblogs import (
    audits,
    browsers,
    clients,
    detail,
    parsing,
    regions,
    robots,
    sketches,
    traffic,
)

LOG_INPUTS = ("log_lines", "ip_lines")


def log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw log lines into typed columns, keeping malformed lines."""
    parsed = parsing.parse_log(read_input(spark, data_dir, "log_lines"))
    return parsed.select("batch_id", "ip", "dt", "link", "user_agent", "browser")


def log_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed log enriched with each visitor's region."""
    return detail.log_detail(*read_inputs(spark, data_dir, *LOG_INPUTS))


def log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines fully or partially rejected from the detail table, with the rejection reason."""
    return detail.get_rejected_lines(*read_inputs(spark, data_dir, *LOG_INPUTS))


def browser_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top browser per region by distinct visitor count."""
    return browsers.browser_report(*read_inputs(spark, data_dir, *LOG_INPUTS))


def browser_report_without_robots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top browser per region, excluding detected robots."""
    log_lines, ip_lines = read_inputs(spark, data_dir, *LOG_INPUTS)
    return browsers.browser_report(
        log_lines, ip_lines, robots.detect_robots(log_lines).filter("is_robot")
    )


def browser_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the browsers in each region by distinct visitor count."""
    return browsers.browser_ranking(*read_inputs(spark, data_dir, *LOG_INPUTS))


def browser_report_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top browser per region and day."""
    return browsers.daily_top_browsers(*read_inputs(spark, data_dir, *LOG_INPUTS))


def browser_share_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each browser's week-over-week usage share per region."""
    return browsers.weekly_shares(*read_inputs(spark, data_dir, *LOG_INPUTS))


def browser_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visitors by browser and major version."""
    return browsers.version_reach(read_input(spark, data_dir, "log_lines"))


def browser_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visitors who keep or switch their primary browser month over month."""
    return browsers.monthly_switches(read_input(spark, data_dir, "log_lines"))


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits, visitors and links by region, browser and day, with subtotals."""
    return traffic.traffic_rollup(*read_inputs(spark, data_dir, *LOG_INPUTS))


def top_links_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten links per region by visitor count, including ties."""
    return traffic.top_links(*read_inputs(spark, data_dir, *LOG_INPUTS))


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize hits using a 30-minute inactivity timeout."""
    return traffic.visitor_sessions(*read_inputs(spark, data_dir, *LOG_INPUTS))


def link_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count link-to-link transitions within sessions, including entries and exits."""
    return traffic.link_flows(*read_inputs(spark, data_dir, "log_lines"))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention per region."""
    return traffic.visitor_retention(*read_inputs(spark, data_dir, *LOG_INPUTS))


def log_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving and duplicate lines per date to identify dates that need a backfill."""
    return audits.audit_deliveries(read_input(spark, data_dir, "log_lines"))


def unmapped_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visitor IPs missing from the IP-to-region mapping."""
    return audits.find_unmapped_addresses(*read_inputs(spark, data_dir, *LOG_INPUTS))


def address_map_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IPs with multiple mapping entries and the join fan-out they cause in the detail table."""
    return audits.find_address_conflicts(*read_inputs(spark, data_dir, *LOG_INPUTS))


def approx_browser_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate visitor counts per region and browser, and identify the likely top browsers."""
    return sketches.estimate_browser_report(*read_inputs(spark, data_dir, *LOG_INPUTS))


def approx_heavy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IPs that account for at least 0.2% of all lines, with estimated hit counts."""
    return sketches.find_heavy_hitters(read_input(spark, data_dir, "log_lines"))


def region_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute regions for unmapped IPs, holding out mapped IPs that end in 7 for validation."""
    return regions.impute_regions(
        *read_inputs(spark, data_dir, *LOG_INPUTS), F.col("ip").endswith("7")
    )


def robot_address_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the behavioural features, robot score and robot flag for each IP."""
    return robots.detect_robots(read_input(spark, data_dir, "log_lines"))


def robot_client_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each (IP, user agent) pair in the main and mirror logs with a model trained on operator reviews."""
    return clients.detect_robot_clients(*_read_logs_and_reviews(spark, data_dir))


def robot_review_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a model trained on reviews before March 2024 against the IPs first reviewed since then."""
    return clients.backtest_robots(
        *_read_logs_and_reviews(spark, data_dir), datetime(2024, 3, 1)
    )


def human_browser_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top browser per region, excluding robot clients but keeping humans who share their IPs."""
    classified_clients = robot_client_detection(spark, data_dir)
    return clients.human_browser_report(
        classified_clients, read_input(spark, data_dir, "ip_lines")
    )


def _read_logs_and_reviews(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    main, mirror, reviews = read_inputs(
        spark, data_dir, "log_lines", "mirror_log_lines", "address_reviews"
    )
    return main.unionByName(mirror), reviews
