"""Deduplication for skewed streams, where a single row may have very many duplicates."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(
    stream_df: DataFrame, watermark: tuple[str, str] | None = None
) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    `watermark` is a `(column, delay)` pair that lets Spark evict old state. Streaming deduplication
    has no map-side partial aggregation, so duplicates are first dropped within each Arrow batch;
    otherwise every duplicate of a row would be shuffled to the same task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield from table.group_by(table.column_names, use_threads=False).aggregate(
                []
            ).to_batches()

    locally_deduped_df = stream_df.mapInArrow(deduplicate_batches, stream_df.schema)
    return (
        locally_deduped_df.withWatermark(*watermark)
        if watermark
        else locally_deduped_df
    ).dropDuplicates()
