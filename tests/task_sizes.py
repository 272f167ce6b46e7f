"""Helpers for testing per-task row counts."""

from unittest.mock import patch

from pyspark.sql import functions as F

from loglab import session
from loglab.operators import joins


def override_rows_per_task(n_rows):
    """Patch the target rows per task so a small table needs more partitions than the session default."""
    return patch.multiple(
        joins, create=True, ROWS_PER_TASK=n_rows, SAMPLE_FRACTION=1.0, MIN_HOT_ROWS=2
    )


def max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def max_file_rows(df):
    return df.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]


def track_spooled_task_rows(monkeypatch):
    """Return a list that records, for each Parquet spool, the maximum number of rows written by a single task."""
    original_write = session._through_parquet
    max_row_counts = []

    def write_and_measure(df, folder, **options):
        spooled_df = original_write(df, folder, **options)
        max_row_counts.append(max_file_rows(spooled_df) or 0)
        return spooled_df

    monkeypatch.setattr(session, "_through_parquet", write_and_measure)
    return max_row_counts
