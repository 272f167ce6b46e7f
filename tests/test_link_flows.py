"""Tests that link transitions are computed with a bounded number of rows per task. The log data is synthetic."""

from loglab.weblogs.traffic import link_flows
from tests.support import bag, make_df, make_log_row
from tests.task_sizes import override_rows_per_task, track_spooled_task_rows


def test_rows_per_task_stay_bounded_when_sorting_and_grouping_transitions(
    spark, monkeypatch
):
    lines = [
        make_log_row(
            f"ip{visitor}", stamp=f"2024010100000{step}", link=f"/{visitor}/{step}"
        )
        for visitor in range(500)
        for step in range(4)
    ]
    max_row_counts = track_spooled_task_rows(monkeypatch)
    with override_rows_per_task(100):
        flows = link_flows(make_df(spark, "log_lines", lines + lines).repartition(40))
        assert bag(flows, "n_moves", "visitors", "share") == {
            (1, 1, 1.0): 2000,
            (1, 1, 1 / 500): 500,
        }
    assert max(max_row_counts) <= 200
