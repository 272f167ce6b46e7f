"""Test that streams match single-batch results after multiple deliveries with a crash in between."""

from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from loglab.plans import streams_sql
from loglab.session import new_scratch_tables
from loglab.sources.files import read_input, stream_parquet
from loglab.sources.keyed import KeyedTable
from loglab.sources.tables import read_table
from loglab.streaming import labs, weblogs
from loglab.streaming.sink import StreamOptions, start_stream
from tests.sheet_files import build_result_workbook
from tests.support import (
    make_ip_lines_df,
    arrow_table,
    bag,
    make_log_row,
    collect_table,
)

LOG = ["log_lines", "ip_lines"]
LAB = ["lab_results", "test_catalog"]
# Maps each stream to its inputs, output tables (result table first) and the SQL for its expected result.
STREAMS = {
    weblogs.stream_log_detail: (
        LOG,
        ["detail", "quarantine"],
        streams_sql.DETAIL_WITH_BATCHES,
    ),
    weblogs.stream_browser_report: (
        LOG,
        ["report", "count"],
        streams_sql.WINNERS_WITH_COUNTS,
    ),
    weblogs.stream_region_traffic: (
        LOG,
        ["traffic", "set_aside"],
        streams_sql.HOURLY_TRAFFIC,
    ),
    labs.stream_lab_quality: (LAB, ["quality"], streams_sql.DAILY_QUALITY),
    labs.stream_patient_alerts: (
        [*LAB, "patients"],
        ["alert", "evidence", "quarantine"],
        streams_sql.PATIENT_ALERTS,
    ),
}


def delete_last_commit(checkpoint):
    """Delete the latest checkpoint commit to simulate a crash after a batch is written but before it is committed."""
    last_batch_id = max(
        int(file.name) for file in (checkpoint / "commits").glob("[0-9]*")
    )
    for file in (checkpoint / "commits").glob(f"*{last_batch_id}*"):
        file.unlink()


def test_traffic_accepts_events_at_lateness_limit_and_evicts_expired_state(
    spark, tmp_path
):
    tables = new_scratch_tables(spark, "traffic", "set_aside")
    input_dir = tmp_path / "inbox"
    start = datetime(2024, 1, 1, 0, 59, 59)
    week_later = start + timedelta(hours=168)

    def make_event(ip, event_time, received_at):
        return make_log_row(
            ip, stamp=f"{event_time:%Y%m%d%H%M%S}", received=received_at
        )

    deliveries = [
        [
            make_event("a", start, start),
            make_log_row("a", stamp="?", received=start),
            make_event("a", datetime(2037, 1, 1), start),
        ],
        [make_event("a", week_later, week_later)],
        [make_event("a", start, week_later)],
        [
            make_event("b", start, week_later),
            make_event("c", start, week_later + timedelta(microseconds=1)),
        ],
        *[[make_event("a", datetime(2024, 3, 1), datetime(2024, 3, 1))]] * 2,
        [make_event("c", start, start)],
    ]
    input_dir.mkdir()
    stream_df = stream_parquet(spark, str(input_dir), "log_lines")
    ip_lines = make_ip_lines_df(spark, "a\tN", "b\tN", "c\tN")
    options = StreamOptions(f"{tmp_path}/state", interval="50 milliseconds")
    query = weblogs.stream_region_traffic(stream_df, ip_lines, options, **tables)
    try:
        for i, lines in enumerate(deliveries):
            pq.write_table(arrow_table("log_lines", lines), tmp_path / "upload")
            (tmp_path / "upload").rename(input_dir / f"{i}.parquet")
            query.processAllAvailable()
        # Evicted state: January's three hits and three visitors, plus one marker for each of its four batches.
        assert (
            sum(
                progress.stateOperators[0].numRowsRemoved
                for progress in query.recentProgress
            )
            == 10
        )
    finally:
        query.stop()
    assert collect_table(
        spark, tables["traffic_table"], "hour_start", "hits", "visitors"
    ) == Counter(
        [
            (datetime(2024, 1, 1), 2, 2),
            (datetime(2024, 1, 8), 1, 1),
            (datetime(2024, 3, 1), 1, 1),
        ]
    )
    reasons = collect_table(spark, tables["set_aside_table"], "reason")
    assert reasons == Counter(
        [("bad_stamp",), ("ahead_of_time",), ("too_late",), ("out_of_order",)]
    )


@pytest.mark.parametrize("sweep_seconds, n_searches", [(600, 1), (0, 3)])
def test_batches_rescan_input_dir_only_after_sweep_interval(
    spark, awkward_dir, tmp_path, sweep_seconds, n_searches
):
    tables = new_scratch_tables(spark, "decoded", "register")
    input_dir = tmp_path / "inbox"
    catalog_df = read_input(spark, awkward_dir, "test_catalog")
    options = StreamOptions(f"{tmp_path}/checkpoint")
    input_dir.mkdir()
    for name in ("a.xlsx", "b.xlsx", "_c.xlsx"):
        (input_dir / name).write_bytes(build_result_workbook((1, "HB", 4.5)))
    with patch.object(
        labs, "overlooked_workbooks", wraps=labs.overlooked_workbooks
    ) as search_spy:
        ingest_options = {"max_files_per_batch": 1, "sweep_seconds": sweep_seconds}
        labs.stream_workbook_ingest(
            str(input_dir), catalog_df, options, **tables, **ingest_options
        ).awaitTermination()
    assert search_spy.call_count == n_searches
    assert collect_table(spark, tables["register_table"], "status") == {
        ("readable",): 3
    }


def test_empty_and_hidden_files_are_ingested_without_other_input(
    spark, awkward_dir, tmp_path
):
    tables = new_scratch_tables(spark, "decoded", "register")
    input_dir = tmp_path / "inbox"
    catalog_df = read_input(spark, awkward_dir, "test_catalog")
    options = StreamOptions(f"{tmp_path}/checkpoint")
    input_dir.mkdir()
    for name, content in {
        "empty.xlsx": b"",
        "_march.xlsx": build_result_workbook((1, "HB", 4.5)),
    }.items():
        (input_dir / name).write_bytes(content)
        labs.stream_workbook_ingest(
            str(input_dir), catalog_df, options, **tables
        ).awaitTermination()
    assert collect_table(spark, tables["register_table"], "status") == {
        ("readable",): 1,
        ("not_a_workbook",): 1,
    }


def test_stateful_batch_is_read_from_parquet_files_deleted_afterwards(spark, tmp_path):
    (table_name,), files = new_scratch_tables(spark, "count").values(), []
    counts_table = KeyedTable(table_name, ["batch_id"]).ensure(
        spark, "batch_id BIGINT, n BIGINT"
    )
    pq.write_table(
        arrow_table(
            "log_lines", [make_log_row("a"), make_log_row("a"), make_log_row("b")]
        ),
        tmp_path / "lines.parquet",
    )

    def write_batch(batch_df, run):
        files.extend(Path(urlparse(file).path) for file in batch_df.inputFiles())
        counts_table.add(batch_df.selectExpr("batch_id", "1L AS n"), run)

    stream_df = stream_parquet(
        spark, f"{tmp_path}/lines.parquet", "log_lines"
    ).dropDuplicates()
    options = StreamOptions(f"{tmp_path}/checkpoint")
    start_stream(
        stream_df, options, counts_table.changes, "counting", write_batch, "append"
    ).awaitTermination()
    assert collect_table(spark, table_name) == {(1, 2): 1}
    assert files and all(
        file.suffix == ".parquet" and not file.exists() for file in files
    )
