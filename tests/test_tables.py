"""Test catalog tables, run tracking and keyed tables."""

import re
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from loglab.operators.gates import DataQualityError
from loglab.session import (
    SHARED_FOLDER_SETTING,
    default_settings,
    new_scratch_folder,
    new_scratch_tables,
    get_shared_folder,
    spool,
    spooled,
    temporary_spools,
)
from loglab.sources.deliveries import land_deliveries, claim_new_deliveries
from loglab.sources.files import scan_raw_lines
from loglab.sources.keyed import KeyedTable
from loglab.sources.runs import ConcurrentRunError, Run, ensure_run_table
from loglab.sources.tables import (
    append_table,
    create_table_if_not_exists,
    ensure_table,
    list_partitions,
    write_fanout,
)
from tests.support import bag, corrupt_files, make_df, collect_table

COUNT_SCHEMA = "key STRING, n BIGINT"
ARRIVAL_SCHEMA = "id BIGINT, received_at TIMESTAMP_NTZ"


@pytest.fixture
def names(spark):
    return list(new_scratch_tables(spark, "first", "second").values())


def test_scratch_folders_are_under_shared_folder(spark):
    assert spark.conf.get(SHARED_FOLDER_SETTING) in new_scratch_folder(spark, "any")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_default_settings_preserve_explicit_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "99", unset_key: "99"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "8",
            "99",
        )
    assert spark.conf.get(unset_key, None) is None


def test_append_matches_columns_by_name_and_enforces_varchar_length(spark, names):
    ensure_table(spark, names[0], "key VARCHAR(2), n BIGINT")
    append_table(make_df(spark, "n BIGINT, key STRING", [(1, "яя")]), names[0])
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        append_table(make_df(spark, COUNT_SCHEMA, [("abc", 2)]), names[0])
    assert collect_table(spark, names[0]) == {("яя", 1): 1}


def test_fanout_writes_nothing_if_later_output_fails_validation(spark, names):
    ensure_table(spark, names[0], COUNT_SCHEMA)
    ensure_table(spark, names[1], "key VARCHAR(2)")
    with pytest.raises(DataQualityError):
        write_fanout(
            make_df(spark, COUNT_SCHEMA, [("abc", 1)]),
            dict.fromkeys(names, lambda df: df),
        )
    assert not collect_table(spark, names[0])


def test_failed_table_creation_does_not_block_retry(spark, names):
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        create_table_if_not_exists(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('lost')) AS id"),
            names[0],
        )
    create_table_if_not_exists(spark.range(1), names[0])
    create_table_if_not_exists(spark.range(5), names[0])
    assert collect_table(spark, names[0]) == {(0,): 1}


def test_scan_raw_lines_reads_nested_folders_or_table(spark, names, tmp_path):
    (tmp_path / "server=1").mkdir()
    (tmp_path / "server=1" / "a.log").write_text('"a\tб \n\n', encoding="utf-8")
    lines_df = scan_raw_lines(spark, str(tmp_path))
    create_table_if_not_exists(lines_df, names[0])
    assert (
        bag(lines_df)
        == bag(scan_raw_lines(spark, names[0]))
        == {('"a\tб ',): 1, ("",): 1}
    )


def test_next_run_rolls_back_interrupted_run_even_without_new_writes(spark, names):
    main_table, side_table = names
    ensure_run_table(spark, main_table, COUNT_SCHEMA, ["key"])
    finished_run = Run.begin(spark, main_table, "job")
    finished_run.append(make_df(spark, COUNT_SCHEMA, [("kept", 1)]), main_table)
    finished_run.finish()
    interrupted_run = Run.begin(spark, main_table, "job")
    interrupted_run.append(make_df(spark, COUNT_SCHEMA, [("lost", 2)]), main_table)
    interrupted_run.store(spark.range(3), side_table)

    assert Run.begin(spark, main_table, "another_job").id == interrupted_run.id == 2
    assert collect_table(spark, main_table, "key", "run_id") == {("kept", 1): 1}
    assert not collect_table(spark, side_table)


def test_two_main_tables_cannot_share_side_table(spark, names):
    for main_table in names:
        ensure_run_table(spark, main_table, COUNT_SCHEMA)
    Run.begin(spark, names[0], "job").store(spark.range(1), f"{names[0]}_quarantine")
    with pytest.raises(ValueError, match="separate table"):
        Run.begin(spark, names[1], "job").store(
            spark.range(1), f"{names[0]}_quarantine"
        )
    Run.begin(spark, names[1], "job")
    assert collect_table(spark, f"{names[0]}_quarantine") == {(0, 1): 1}


def test_superseded_run_raises_concurrent_run_error(spark, names):
    ensure_run_table(spark, names[0], COUNT_SCHEMA)
    superseded_run = Run.begin(spark, names[0], "job")
    superseded_run.append(make_df(spark, COUNT_SCHEMA, [("lost", 1)]), names[0])
    superseded_run.progress = "done"
    Run.begin(spark, names[0], "another_job")
    with pytest.raises(ConcurrentRunError):
        superseded_run.finish()
    with pytest.raises(ConcurrentRunError):
        superseded_run.append(make_df(spark, COUNT_SCHEMA, [("stray", 1)]), names[0])
    retry_run = Run.begin(spark, names[0], "job")
    assert (retry_run.id, retry_run.progress) == (1, None)


def claim_delivery_ids(spark, table, deliveries_df, cutoff=None, **options):
    ensure_run_table(spark, table, COUNT_SCHEMA)
    run = Run.begin(spark, table, "job")
    ids = sorted(
        row.id
        for row in claim_new_deliveries(
            run, deliveries_df, "id", cutoff, **options
        ).collect()
    )
    run.finish()
    return ids


def test_run_skips_files_processed_by_earlier_runs(spark, names, tmp_path):
    landed_df = land_deliveries(
        make_df(
            spark, ARRIVAL_SCHEMA, [(d, datetime(2024, 1, d, 12)) for d in (1, 2, 3)]
        ),
        str(tmp_path),
    )
    assert claim_delivery_ids(spark, names[0], landed_df, datetime(2024, 1, 3)) == [
        1,
        2,
    ]
    corrupt_files(tmp_path.glob("received_date=2024-01-0[12]/*.parquet"))
    assert claim_delivery_ids(
        spark, names[0], spark.read.schema(ARRIVAL_SCHEMA).parquet(str(tmp_path))
    ) == [3]


def test_each_delivery_is_claimed_exactly_once(spark, names, tmp_path):
    deliveries_df = make_df(
        spark, ARRIVAL_SCHEMA, [(day, datetime(2024, 1, day)) for day in (1, 2, 3)]
    )
    deliveries_df.coalesce(1).write.parquet(f"{tmp_path}/in")
    cutoffs = [
        datetime(2024, 1, 2),
        datetime(2024, 1, 2),
        datetime(2023, 1, 1),
        None,
        None,
    ]
    claimed_ids = [
        claim_delivery_ids(
            spark, names[0], spark.read.parquet(f"{tmp_path}/in"), cutoff
        )
        for cutoff in cutoffs
    ]
    assert claimed_ids == [[1], [], [], [2, 3], []]
    assert claim_delivery_ids(spark, names[0], deliveries_df) == []


def test_new_deliveries_are_claimed_regardless_of_timestamp_order(spark, names):
    deliveries = []
    for delivery_id, day in enumerate((5, 6, 6, 1)):
        deliveries.append((delivery_id, datetime(2024, 1, day)))
        assert (
            claim_delivery_ids(
                spark,
                names[0],
                make_df(spark, ARRIVAL_SCHEMA, deliveries * 2),
                datetime(2030, 1, 1),
            )
            == [delivery_id] * 2
        )


def test_rows_filtered_out_of_one_run_are_claimed_by_next_run(spark, names, tmp_path):
    deliveries_df = make_df(
        spark, ARRIVAL_SCHEMA, [(i, datetime(2024, 1, 1 + i % 2)) for i in range(4)]
    )
    landed_df = land_deliveries(deliveries_df, str(tmp_path))
    assert [
        claim_delivery_ids(spark, names[0], df)
        for df in (landed_df.filter("id < 2"), landed_df)
    ] == [[0, 1], [2, 3]]


def land_lines(spark, folder, lines):
    delivery_df = make_df(
        spark,
        f"{ARRIVAL_SCHEMA}, line STRING",
        [(1, datetime(2024, 1, 1), line) for line in lines],
    )
    return land_deliveries(delivery_df, str(folder))


def test_late_delivery_rows_are_rejected_until_appended_or_quarantined(
    spark, names, tmp_path
):
    assert (
        claim_delivery_ids(spark, names[0], land_lines(spark, tmp_path, "abc"))
        == [1] * 3
    )
    combined_df = land_lines(spark, tmp_path, "def")
    with pytest.raises(DataQualityError, match="other rows"):
        claim_delivery_ids(spark, names[0], combined_df)
    assert (
        claim_delivery_ids(spark, names[0], combined_df, late_rows="append") == [1] * 3
    )
    assert (
        claim_delivery_ids(spark, names[0], land_lines(spark, tmp_path, "fedcba")) == []
    )
    assert (
        claim_delivery_ids(
            spark, names[0], land_lines(spark, tmp_path, "g"), late_rows="quarantine"
        )
        == []
    )
    assert collect_table(spark, f"{names[0]}_late_rows", "line") == {("g",): 1}


def test_file_filter_lists_only_new_files_including_those_in_hidden_folders(
    spark, names, tmp_path, capsys
):
    def write_deliveries(folder, delivery_ids):
        deliveries_df = make_df(
            spark, ARRIVAL_SCHEMA, [(n, datetime(2024, 1, 1)) for n in delivery_ids]
        )
        deliveries_df.write.option("maxRecordsPerFile", 1).parquet(
            f"{tmp_path}/in [x] %/{folder}", "append"
        )
        return f"{tmp_path}/in ?x? %/{folder}"

    assert (
        len(
            claim_delivery_ids(
                spark, names[0], spark.read.parquet(write_deliveries("a", range(20)))
            )
        )
        == 20
    )
    corrupt_files(tmp_path.rglob("*.parquet"))
    source_df = spark.read.schema(ARRIVAL_SCHEMA).parquet(
        write_deliveries("a", [20]), write_deliveries("_b", [21])
    )
    claimed_df = claim_new_deliveries(
        Run.begin(spark, names[0], "job"), source_df, "id"
    )
    assert bag(claimed_df, "id") == {(20,): 1, (21,): 1}
    claimed_df.explain(extended=True)
    assert (
        re.search(r"_file#\w+ IN \((.*?)\)", capsys.readouterr().out)[1].count(",") == 1
    )


def test_delivery_with_null_received_at_fails_run(spark, names):
    with pytest.raises(DataQualityError, match="received_at"):
        claim_delivery_ids(
            spark,
            names[0],
            make_df(spark, ARRIVAL_SCHEMA, [(1, None)]),
            datetime(2030, 1, 1),
        )


def test_spool_files_are_deleted_on_context_exit(spark):
    with temporary_spools(), spooled(spark.range(1)) as spooled_df:
        files = [
            Path(urlparse(file).path)
            for df in (spooled_df, spool(spark.range(1)))
            for file in df.inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.parent.exists() for file in files)


def test_keyed_table_merge_add_sync_and_compact(spark, names):
    table = KeyedTable(names[0], ["key"]).ensure(spark, COUNT_SCHEMA)

    def apply_change(operation, rows, **options):
        run = Run.begin(spark, table.changes, "job")
        operation(make_df(spark, COUNT_SCHEMA, rows), run, **options)
        run.finish()
        return dict(collect_table(spark, table.name).elements())

    assert apply_change(table.merge, [("a", 1), ("b", 2), ("c", 3)]) == {
        "a": 1,
        "b": 2,
        "c": 3,
    }
    assert apply_change(
        table.merge, [("a", None)], deletes=make_df(spark, "key STRING", [("b",)])
    ) == {"a": None, "c": 3}
    assert apply_change(table.add, [("b", 1), ("c", 1), ("c", 1)]) == {
        "a": None,
        "b": 1,
        "c": 5,
    }
    assert apply_change(table.sync, [("a", None), ("c", 6), ("d", 7)]) == {
        "a": None,
        "c": 6,
        "d": 7,
    }
    synced_keys = [
        key
        for key, run_id in collect_table(spark, table.changes, "key", "run_id")
        if run_id == 4
    ]
    assert sorted(synced_keys) == ["b", "c", "d"]

    table.compact(spark)
    assert list_partitions(spark, table.changes) == [{"run_id": "5"}]
    assert apply_change(table.add, [("d", 1)]) == {"a": None, "c": 6, "d": 8}
