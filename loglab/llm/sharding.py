"""Size-balanced sharding using longest-processing-time (LPT) scheduling (Graham, 1969).

Groups are processed in descending order of size, and each is assigned to the least-loaded shard.
Groups of equal size are interchangeable, so the scheduler runs on the size histogram, which has
fewer than sqrt(2 * total size) rows regardless of the number of groups. Each group is then mapped
to a shard by its row number among groups of the same size.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglab.functions.common import fingerprint
from loglab.llm.corpus import pack_row, text_bytes, unpack_row
from loglab.llm.numbering import add_row_numbers
from loglab.operators.joins import lookup_join
from loglab.session import spool

N_SHARDS = 24
RECORD_OVERHEAD = 8


def shard_documents(docs: DataFrame, n_shards: int = N_SHARDS) -> DataFrame:
    """Shard documents with `assign_shards`, co-locating identical texts. Null text is treated as empty."""
    return assign_shards(
        docs, fingerprint(text_bytes("text")), record_size("text"), n_shards
    )


def record_size(text: Column | str) -> Column:
    """Return the size of a text's shard record in bytes, including the length prefix."""
    return F.length(text_bytes(text)).cast("bigint") + RECORD_OVERHEAD


def assign_shards(
    df: DataFrame, group: Column, size: Column, n_shards: int = N_SHARDS
) -> DataFrame:
    """Add a `shard` column and a `slot` column, the row's contiguous zero-based index within its shard.

    Rows with the same `group`, including null, go to the same shard. A shard's load is the sum of
    `size`, with null and negative values treated as 0. Loads differ by at most the size of the largest
    group, and ties go to the lowest shard id. Within a shard, slots are ordered by row hash, and
    duplicate rows get distinct slots. All columns are shuffled, so drop unneeded ones first.
    """
    if n_shards < 1:
        raise ValueError(f"There must be at least one shard, not {n_shards}.")
    row_size = F.greatest(size.cast("bigint"), F.lit(0)).alias("size")
    packed_df = spool(
        df.select(pack_row(), F.struct(group.alias("value")).alias("group"), row_size)
    )
    groups_df = spool(packed_df.groupBy("group").agg(F.sum("size").alias("size")))

    planned_df = lookup_join(
        add_row_numbers(groups_df, ["size"], ["group"], "number"),
        _plan_shard_assignment(groups_df, n_shards),
        ["size"],
    )
    group_shards_df = spool(
        planned_df.selectExpr(
            "group", "shards[size(filter(limits, limit -> limit <= number))] AS shard"
        )
    )
    assigned_df = lookup_join(packed_df, group_shards_df, ["group"]).select(
        "row", "shard"
    )
    numbered_df = add_row_numbers(
        assigned_df, ["shard"], [F.xxhash64(F.col("row").cast("string"))], "slot"
    )
    return unpack_row(numbered_df, shard=F.col("shard"), slot=F.col("slot"))


def write_shards(assigned_df: DataFrame, output_dir: str) -> None:
    """Write rows to a new directory as Parquet partitioned by `shard`, with file names and rows in slot order."""
    assigned_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)


def allocate_groups(
    histogram: Iterable[tuple[int, int]], loads: list[tuple[int, int]]
) -> Iterator[Counter]:
    """Yield per-shard group counts for each (size, count) entry, updating the (load, shard) min-heap `loads`."""
    for size, count in histogram:
        allocation = (
            _bulk_allocate_groups(loads, size, count)
            if count > len(loads)
            else Counter()
        )
        for _ in range(count - allocation.total()):
            load, shard = loads[0]
            heapq.heapreplace(loads, (load + size, shard))
            allocation[shard] += 1
        yield allocation


def _bulk_allocate_groups(
    loads: list[tuple[int, int]], size: int, count: int
) -> Counter:
    """Allocate in one step the groups the heap would assign before any shard exceeds the common target load."""
    if size == 0:
        return Counter({loads[0][1]: count})
    loads.sort()
    target_load = min(
        (total + size * count) // n
        for n, total in enumerate(accumulate(load for load, _ in loads), 1)
    )
    allocation = +Counter(
        {shard: (target_load - load) // size for load, shard in loads}
    )
    loads[:] = sorted((load + size * allocation[shard], shard) for load, shard in loads)
    return allocation


def _plan_shard_assignment(groups_df: DataFrame, n_shards: int) -> DataFrame:
    """Return the target `shards` and their cumulative group counts (`limits`) for each group `size`."""

    def schedule_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loads = [(0, shard) for shard in range(n_shards)]
        for batch in batches:
            allocations = list(
                allocate_groups(
                    zip(batch["size"].to_pylist(), batch["count"].to_pylist()), loads
                )
            )
            shards = pa.array(
                [list(allocation) for allocation in allocations], pa.list_(pa.int32())
            )
            limits = pa.array(
                [list(accumulate(allocation.values())) for allocation in allocations],
                pa.list_(pa.int64()),
            )
            yield pa.record_batch(
                [batch["size"], shards, limits], ["size", "shards", "limits"]
            )

    histogram_df = (
        groups_df.groupBy("size")
        .count()
        .repartition(1)
        .sortWithinPartitions(F.desc("size"))
    )
    return spool(
        histogram_df.mapInArrow(
            schedule_groups, "size BIGINT, shards array<int>, limits array<bigint>"
        )
    )
