"""Merge-on-read tables with one current row per key, for upserts on plain Parquet."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglab.operators.joins import prefilter_history
from loglab.sources.runs import Run, ensure_run_table
from loglab.sources.tables import list_partitions, drop_partitions

MAX_RETAINED_RUNS = 12


@dataclass(frozen=True)
class KeyedTable:
    """A view `name` of the latest row per key in the changelog table `name_changes`.

    A merge appends only the rows that it inserts, updates or deletes, so write volume scales with
    the delivery rather than the table, and an interrupted run cannot corrupt existing rows.
    """

    name: str
    keys: Sequence[str]

    @property
    def changes(self) -> str:
        """Name of the changelog table, which holds the data columns plus `deleted` and `run_id`."""
        return f"{self.name}_changes"

    def ensure(
        self, spark: SparkSession, columns: str, shown: str = "true"
    ) -> KeyedTable:
        """Create the changelog table and its view if missing. The SQL predicate `shown` filters the view."""
        if not spark.catalog.tableExists(self.name):
            ensure_run_table(spark, self.changes, f"{columns}, deleted BOOLEAN")
            spark.sql(
                f"CREATE VIEW {self.name} AS {self._newest(self.changes)} AND {shown}"
            )
        return self

    def before(self, run: Run) -> DataFrame:
        """Return a snapshot of the table as of the start of the run."""
        return self._resolve(run.earlier_rows(self.changes))

    def before_among(self, lookup_keys: DataFrame, run: Run) -> DataFrame:
        """Like `before`, but only for rows matching `lookup_keys`, which has a subset of the key columns."""
        lookup_keys, history = prefilter_history(
            lookup_keys, run.earlier_rows(self.changes), lookup_keys.columns
        )
        return self._resolve(
            history.join(lookup_keys, lookup_keys.columns, "left_semi")
        )

    def with_stored(self, df: DataFrame, run: Run) -> DataFrame:
        """Add a `stored` struct with each key's row from before the run, or null. Keys in `df` must be unique."""
        df, history = prefilter_history(df, run.earlier_rows(self.changes), self.keys)
        stored = self._resolve(history).select(
            *self.keys, F.struct("*").alias("stored")
        )
        return df.join(stored, list(self.keys), "left")

    def merge(
        self, upserts: DataFrame, run: Run, deletes: DataFrame | None = None
    ) -> None:
        """Apply `upserts` and delete the keys in `deletes`. Keys must be unique across both inputs."""
        changes = upserts.withColumn("deleted", F.lit(False))
        if deletes is not None:
            tombstones = deletes.select(*self.keys, F.lit(True).alias("deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        run.append(changes, self.changes)

    def add(self, increments: DataFrame, run: Run) -> None:
        """Sum the non-key columns by key and add them to the stored totals. Duplicate keys are allowed."""
        counters = [column for column in increments.columns if column not in self.keys]
        deltas = increments.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in counters)
        )
        totals = (f"{name} + coalesce(stored.{name}, 0) AS {name}" for name in counters)
        self.merge(self.with_stored(deltas, run).selectExpr(*self.keys, *totals), run)

    def sync(self, df: DataFrame, run: Run) -> None:
        """Update the table to match `df`, writing only the differences. Keys must not be null."""
        row_struct = F.struct(*df.columns)
        existing = self.before(run).select(*self.keys, row_struct.alias("old"))
        joined = df.withColumn("new", row_struct).join(
            existing, list(self.keys), "full"
        )
        run.append(
            joined.filter("NOT old <=> new").selectExpr("*", "new IS NULL AS deleted"),
            self.changes,
        )

    def compact(self, spark: SparkSession, main_table: str | None = None) -> None:
        """Replace the changelog with the current rows so that reads no longer scan old versions.

        `main_table` is the table that assigns run ids; it defaults to this table's changelog.
        """
        run = Run.begin(spark, main_table or self.changes, "compaction")
        run_ids = sorted(
            int(partition["run_id"])
            for partition in list_partitions(spark, self.changes)
        )
        self.merge(self.before(run), run)
        run.finish()
        # Drop the oldest partitions first, so that an interruption cannot resurrect a deleted row.
        drop_partitions(
            spark,
            self.changes,
            [{"run_id": str(run_id)} for run_id in run_ids if run_id < run.id],
        )

    def compact_if_long(self, run: Run) -> None:
        """After a completed run, compact the table if its changelog spans more than `MAX_RETAINED_RUNS` runs."""
        if (
            run.id > MAX_RETAINED_RUNS
            and len(list_partitions(run.spark, self.changes)) > MAX_RETAINED_RUNS
        ):
            self.compact(run.spark, run.main_table)

    def _resolve(self, history: DataFrame) -> DataFrame:
        return history.sparkSession.sql(self._newest("{history}"), history=history)

    def _newest(self, source: str) -> str:
        # A key has at most one row per run, so no window partition can grow large.
        row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY run_id DESC)"
        return (
            f"SELECT * EXCEPT (deleted, run_id, age) FROM (SELECT *, {row_number_expr} AS age FROM {source}) "
            "WHERE age = 1 AND NOT deleted"
        )
