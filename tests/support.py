"""Shared test data builders and comparison helpers."""

import os
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest

from loglab.operators import joins
from loglab.sources.files import INPUT_SCHEMAS
from loglab.sources.runs import Run
from loglab.sources.tables import read_table

ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "BINARY": pa.binary(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}
NO_BROADCAST = {
    joins.BROADCAST_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def arrow_table(schema, rows):
    """Build an Arrow table from rows. `schema` is either an input table name or a DDL string."""
    columns = [
        column.split() for column in INPUT_SCHEMAS.get(schema, schema).split(", ")
    ]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], ARROW_TYPES[dtype])
            for i, (name, dtype) in enumerate(columns)
        }
    )


def make_df(spark, schema, rows):
    return spark.createDataFrame(
        arrow_table(schema, rows), INPUT_SCHEMAS.get(schema, schema)
    )


def make_log_row(
    ip,
    user_agent="Chrome/5.0",
    stamp="20240131235959",
    link="http://example.com/",
    batch=1,
    received=None,
):
    """Build a `log_lines` row."""
    return (
        f"{ip}\t-\t-\t{stamp}\t{link}\t-\t-\t{user_agent}",
        batch,
        received or datetime(2024, 2, 1),
    )


def make_ip_lines_df(spark, *lines):
    return make_df(spark, "ip_lines", [(line,) for line in lines])


def make_lab_result_rows(rows, sheet_id=1, received=datetime(2024, 1, 15)):
    """Build `lab_results` rows from `(patient, code, value)` tuples."""
    return [
        (*row, sheet_id, row_number, received) for row_number, row in enumerate(rows, 2)
    ]


def corrupt_files(files):
    """Overwrite files with zeros, preserving size and timestamps, so any query that reads one fails."""
    files = list(files)
    assert files
    for file in files:
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def with_row_counter(df):
    """Return an instrumented `df` and an accumulator counting the rows read from it across all actions."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def bag(df, *columns):
    """Collect rows into a multiset for comparisons that ignore order but count duplicates."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_table(spark, table, *columns):
    return bag(read_table(spark, table), *columns)


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopped_before_finishing(error=SimulatedCrash):
    """Simulate a crash in the enclosed job after all its writes but before the run is marked complete."""
    with patch.object(Run, "finish", side_effect=SimulatedCrash), pytest.raises(error):
        yield
