"""Numbered job runs that make restarts after a failure idempotent."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from loglab.sources.tables import (
    append_table,
    get_schema_ddl,
    truncate_partition,
    ensure_table,
    read_table,
    set_table_properties,
    get_table_properties,
)

# Properties of a job's main table. Its runs form a series, identified by a random ID.
SERIES_PROPERTY = "loglab.series"
LAST_RUN_PROPERTY = "loglab.last_run"
OPEN_TABLES_PROPERTY = "loglab.open_tables"
ATTEMPT_PROPERTY = "loglab.attempt"
PROGRESS_PROPERTY_PREFIX = "loglab.progress."
# Links each output table to the series that assigns its run IDs.
NUMBERED_BY_PROPERTY = "loglab.numbered_by"


class ConcurrentRunError(RuntimeError):
    """Raised when another run has started on the same main table and rolled back this run's rows."""


def ensure_run_table(
    spark: SparkSession, name: str, schema_ddl: str, partition_by: Sequence[str] = ()
) -> None:
    """Create a table partitioned by `run_id` and then `partition_by`, if it does not exist."""
    ensure_table(spark, name, f"{schema_ddl}, run_id INT", ("run_id", *partition_by))


@dataclass
class Run:
    """A single job run, which owns the `run_id = id` partition of every table it writes to.

    The ID is one more than that of the last committed run on the job's main table. An interrupted
    run is therefore retried under the same ID with its partitions truncated, while a completed job
    gets a new ID and appends. A main table allows one run at a time: a superseded run raises
    `ConcurrentRunError` when it tries to write or commit.

    `progress` starts as the marker saved by the job's last committed run, and is saved by `finish`.
    """

    spark: SparkSession
    main_table: str
    job: str
    series: str
    id: int
    progress: str | None
    attempt: str = field(default_factory=lambda: uuid.uuid4().hex)
    written: list[str] = field(default_factory=list)
    _writing: threading.Lock = field(default_factory=threading.Lock)

    @classmethod
    def begin(cls, spark: SparkSession, main_table: str, job: str) -> Run:
        """Start the next run, first rolling back any writes from an interrupted attempt."""
        props = get_table_properties(spark, main_table)
        series = props.get(SERIES_PROPERTY, uuid.uuid4().hex)
        last_run_id = int(props.get(LAST_RUN_PROPERTY, 0))
        run = cls(
            spark,
            main_table,
            job,
            series,
            last_run_id + 1,
            props.get(PROGRESS_PROPERTY_PREFIX + job),
        )
        set_table_properties(
            spark, main_table, {SERIES_PROPERTY: series, ATTEMPT_PROPERTY: run.attempt}
        )
        for table in filter(
            spark.catalog.tableExists, props.get(OPEN_TABLES_PROPERTY, "").split()
        ):
            if get_table_properties(spark, table).get(NUMBERED_BY_PROPERTY) == series:
                truncate_partition(spark, table, {"run_id": run.id})
        return run

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows to this run's partition of a table. Calls from multiple threads are serialized."""
        with self._writing:
            self._assert_current()
            if table not in self.written:
                self._claim(table)
            append_table(df, table, {"run_id": self.id})

    def store(self, df: DataFrame, table: str) -> None:
        """Append rows, first creating the table with the schema of `df` if it does not exist."""
        ensure_run_table(self.spark, table, get_schema_ddl(df))
        self.append(df, table)

    def own_rows(self, table: str) -> DataFrame:
        """Return the rows this run has written to a table."""
        return (
            read_table(self.spark, table).filter(f"run_id = {self.id}").drop("run_id")
        )

    def earlier_rows(self, table: str) -> DataFrame:
        """Return the rows that previously committed runs wrote to a table."""
        return read_table(self.spark, table).filter(f"run_id < {self.id}")

    def finish(self) -> None:
        """Commit the run and its progress marker in a single catalog update."""
        self._assert_current()
        marker = (
            {}
            if self.progress is None
            else {PROGRESS_PROPERTY_PREFIX + self.job: self.progress}
        )
        set_table_properties(
            self.spark,
            self.main_table,
            {LAST_RUN_PROPERTY: str(self.id), OPEN_TABLES_PROPERTY: "", **marker},
        )

    def _assert_current(self) -> None:
        if (
            get_table_properties(self.spark, self.main_table).get(ATTEMPT_PROPERTY)
            != self.attempt
        ):
            # Rows from both attempts may be mixed by now, so prevent the other from committing too.
            set_table_properties(self.spark, self.main_table, {ATTEMPT_PROPERTY: ""})
            raise ConcurrentRunError(
                f"Run {self.id} on {self.main_table} overlapped with another; start it again."
            )

    def _claim(self, table: str) -> None:
        """Register a table before writing to it, checking that a rollback cannot delete another series' rows."""
        owner_series = get_table_properties(self.spark, table).get(NUMBERED_BY_PROPERTY)
        if owner_series not in (None, self.series):
            raise ValueError(
                f"The runs in {table} are not numbered by {self.main_table}; use a separate table."
            )
        self.written.append(table)
        set_table_properties(
            self.spark, self.main_table, {OPEN_TABLES_PROPERTY: " ".join(self.written)}
        )
        if owner_series is None:
            set_table_properties(self.spark, table, {NUMBERED_BY_PROPERTY: self.series})


@contextmanager
def quarantined(refused: DataFrame, table: str | None, job: str) -> Iterator[None]:
    """Write rejected rows to `table`, if given, in a run that commits only if the block succeeds."""
    if table is None:
        yield
        return
    ensure_run_table(refused.sparkSession, table, get_schema_ddl(refused))
    run = Run.begin(refused.sparkSession, table, job)
    run.append(refused, table)
    yield
    run.finish()
