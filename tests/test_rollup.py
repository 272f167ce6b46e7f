"""Test that traffic is rolled up in partitions of bounded size. Log data is synthetic."""

import re

from loglab.weblogs.traffic import traffic_rollup
from tests.support import make_ip_lines_df, bag, make_df, make_log_row
from tests.task_sizes import override_rows_per_task


def test_partitions_scale_with_member_count_and_distinct_counts_stay_exact(
    spark, capsys
):
    lines = [
        make_log_row("gateway" if n % 2 else f"ip{n}", link=f"/{n % 250}")
        for n in range(1000)
    ]
    ip_lines = make_ip_lines_df(
        spark, "gateway\tNorth", *(f"ip{n}\tNorth" for n in range(1000))
    )
    with override_rows_per_task(100):
        rollup_df = traffic_rollup(
            make_df(spark, "log_lines", lines).repartition(4), ip_lines
        )
    rollup_df.explain()
    assert set(
        re.findall(r"hashpartitioning\(.*member.*, (\d+)\)", capsys.readouterr().out)
    ) == {"20"}
    assert bag(rollup_df, "depth", "hits", "visitors", "links") == {
        (depth, 1000, 501, 250): 1 for depth in range(4)
    }
