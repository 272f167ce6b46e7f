"""A streaming sink that writes each micro-batch to multiple tables exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loglab.session import default_settings, spooled, temporary_spools
from loglab.sources.keyed import KeyedTable
from loglab.sources.runs import Run

# Keep state in RocksDB rather than on the heap, and checkpoint changelogs rather than snapshots.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No stream here emits rows when the watermark advances, so eviction can wait for the next batch with data.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint location and trigger interval for a streaming query.

    Without an `interval`, such as "1 minute", the query processes all available data and then stops.
    """

    checkpoint: str
    interval: str | None = None


def start_stream(
    stream_df: DataFrame,
    options: StreamOptions,
    table: str,
    job: str,
    write_batch: Callable[[DataFrame, Run], None],
    state_mode: str | None = None,
    compacted: Sequence[KeyedTable] = (),
) -> StreamingQuery:
    """Call `write_batch(batch_df, run)` for each micro-batch, as one run of `job` on `table`.

    On restart, Spark replays the last batch. It replaces its own rows if its run was uncommitted,
    and is skipped otherwise. `state_mode` is the output mode of a stateful stream. After each batch,
    intermediate files are removed and the tables in `compacted` are compacted as needed to bound their history.
    """

    def write_once(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        batch_marker = (
            f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}/{batch_id}"
        )
        run = Run.begin(spark, table, job)
        if run.progress != batch_marker:
            with temporary_spools():
                write_batch(batch_df, run)
            run.progress = batch_marker
            run.finish()
            for keyed_table in compacted:
                keyed_table.compact_if_long(run)

    def update_state_and_write(batch_df: DataFrame, batch_id: int) -> None:
        # Every partition must be computed exactly once for its state to be committed.
        # Unlike a cache, a spool is read with column pruning and in splits of bounded size.
        with spooled(batch_df) as spooled_df:
            write_once(spooled_df, batch_id)

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(state_mode or "append")
        .foreachBatch(update_state_and_write if state_mode else write_once)
        .option("checkpointLocation", options.checkpoint)
        .trigger(**trigger)
    )
    with default_settings(stream_df.sparkSession, STATE_SETTINGS):
        return writer.start()
