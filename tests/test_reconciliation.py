"""Test that log detail is written and reconciled in partitions of bounded size. Log data is synthetic."""

from loglab.sources.tables import read_table
from loglab.weblogs.detail import reconcile_detail
from tests.support import bag
from tests.task_sizes import max_partition_rows, override_rows_per_task


def test_reconciliation_bounds_partition_size_and_nets_duplicates_across_partitions(
    spark,
):
    def make_detail_df(n_rows, link_expr):
        columns = (
            "DATE '2024-01-01' AS dt",
            f"{link_expr} AS link",
            "'Lynx' AS user_agent",
            "'North' AS region",
        )
        return spark.range(n_rows).selectExpr(*columns)

    expected_df = (
        make_detail_df(2000, "string(id)")
        .union(make_detail_df(500, "'sound'"))
        .union(make_detail_df(500, "'doubled'"))
    )
    with override_rows_per_task(200):
        diff_df = reconcile_detail(
            expected_df,
            make_detail_df(500, "'sound'").union(make_detail_df(507, "'doubled'")),
        )
    assert bag(diff_df, "n_missing", "n_surplus") == {(1, 0): 2000, (0, 7): 1}
    assert max_partition_rows(diff_df) <= 200
