"""End-to-end CLI tests, from argument parsing to output tables."""

import json
from collections import Counter

import pytest

from loglab import cli
from loglab.functions.verdicts import POSITIVE
from loglab.session import new_scratch_tables
from loglab.sources.tables import create_table_if_not_exists, read_table
from tests.awkward_tables import write_tables
from tests.sheet_files import build_result_workbook
from tests.support import (
    make_ip_lines_df,
    make_log_row,
    make_lab_result_rows,
    collect_table,
)


def run_cli(spark, *args, **options):
    flags = [
        token
        for name, value in options.items()
        for token in ("--" + name.replace("_", "-"), str(value))
    ]
    cli.execute_command(spark, cli.build_parser().parse_args([*args, *flags]))


@pytest.mark.parametrize(
    "command", ["query", *(job.__name__.replace("_", "-") for job in cli.JOBS)]
)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert command in capsys.readouterr().out


def test_job_accepts_text_directory_table_and_date_arguments(spark, tmp_path):
    tables = new_scratch_tables(spark, "detail", "map")
    create_table_if_not_exists(make_ip_lines_df(spark, "a\tNorth"), tables["map_table"])
    (tmp_path / "access.log").write_text(
        "\n".join(
            make_log_row("a", stamp=f"2024010{day}000000")[0] for day in (1, 2, 3)
        )
    )
    sources = {"log_lines": tmp_path, "ip_lines": tables.pop("map_table")}
    run_cli(
        spark,
        "backfill-dates",
        **sources,
        **tables,
        first_day="2024-01-02",
        last_day="2024-01-09",
    )
    assert collect_table(spark, tables["detail_table"], "region") == {("North",): 2}


def test_job_reads_workbook_directory(spark, tmp_path):
    tables = new_scratch_tables(spark, "result", "quarantine", "register")
    (tmp_path / "delivery-7.xlsx").write_bytes(build_result_workbook((1, "HB", 4.5)))
    run_cli(spark, "ingest-workbooks", workbooks=tmp_path, **tables)
    assert collect_table(spark, tables["result_table"]) == {
        (7, 2, 1, "HB", "4.5", 1): 1
    }


def test_job_accepts_threshold_and_vocabulary_arguments(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        lab_results=make_lab_result_rows([(1, "AB", "Detected")]),
        patients=[(1, "P1", None)],
    )
    (tmp_path / "words.json").write_text(json.dumps({POSITIVE: ["detect"]}))
    sources = {
        name: f"{data_dir}/{cli.SOURCES[name]}.parquet"
        for name in ("results", "catalog", "patients")
    }
    tables = new_scratch_tables(spark, "report", "manifest")
    options = {
        "min_rows": 1,
        "min_bad": 1,
        "vocabulary": tmp_path / "words.json",
        "export_folder": tmp_path / "export",
    }
    run_cli(spark, "run-lenient-report", **sources, **tables, **options)
    assert collect_table(spark, tables["report_table"]) == Counter(
        [(None, "P1", "AB", POSITIVE, 1)]
    )
