"""Test physical plan properties that affect performance at scale but are not visible in small query results."""

import re

import pytest

from loglab import session
from loglab.plans import labs, steps, weblogs
from tests.support import settings

ONE_SCAN_AND_NO_RAW_SHUFFLE = [
    weblogs.browser_report,
    weblogs.browser_ranking,
    weblogs.browser_report_daily,
    weblogs.browser_share_weekly,
    weblogs.browser_versions,
    weblogs.browser_switches,
    weblogs.visitor_sessions,
    weblogs.log_delivery_audit,
    weblogs.unmapped_addresses,
    weblogs.address_map_conflicts,
    weblogs.approx_browser_report,
    weblogs.approx_heavy_addresses,
]
NO_SHUFFLE = [weblogs.log_parse, weblogs.log_detail, labs.lab_decode_strict]


@pytest.fixture
def plan(spark, sample_dir, capsys, monkeypatch):
    """Return a function that captures the plans of a query's spooled DataFrames, followed by its final plan."""
    original_write = session._through_parquet

    def explain_and_write(df, folder, **options):
        df.explain()
        return original_write(df, folder, **options)

    monkeypatch.setattr(session, "_through_parquet", explain_and_write)

    def explain(query):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            query(spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", NO_SHUFFLE)
def test_row_level_queries_do_not_shuffle(plan, query):
    assert not re.search(r"\bExchange", plan(query))


def test_line_is_parsed_once_despite_field_filters(plan):
    plan_text = plan(weblogs.log_delivery_audit)
    assert plan_text.count("split(") == plan_text.count("RLIKE") == 1


def test_lab_report_scans_results_once_with_column_pruning(plan):
    (scan,) = (
        line
        for line in plan(steps.project_rename).splitlines()
        if "lab_results.parquet" in line
    )
    assert (
        "ReadSchema: struct<patient_id:bigint,test_code:string,raw_value:string>"
        in scan
    )
    assert "IsNotNull(patient_id)" in scan


def test_top_links_apply_window_group_limit_before_shuffle(plan):
    assert re.search("WindowGroupLimit .* Partial", plan(weblogs.top_links_by_region))


def test_daily_browser_report_applies_window_group_limit_before_shuffle(plan):
    assert (
        "WindowGroupLimit"
        in plan(weblogs.browser_report_daily).rsplit("Window [", 1)[1]
    )


@pytest.mark.parametrize(
    "query",
    [
        weblogs.browser_ranking,
        weblogs.browser_share_weekly,
        weblogs.approx_browser_report,
    ],
)
def test_only_aggregates_are_shuffled_by_region(plan, query):
    exchange_children = re.findall(
        r"Exchange hashpartitioning\(region#\d+, \d+\).*\n(.*)", plan(query)
    )
    assert all(
        "Aggregate" in child and "browser" not in child for child in exchange_children
    )
