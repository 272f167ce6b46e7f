"""Joins between a large, possibly skewed table and a lookup table of any size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglab.functions.common import quoted
from loglab.session import get_shuffle_partitions, spool

BROADCAST_SETTING = "spark.loglab.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024
# Rough memory estimates: expansion relative to Parquet, and per-row and per-column overhead in a join's hash table.
TYPICAL_COMPRESSION_RATIO = 4
ROW_BYTES = 32
COLUMN_BYTES = 8
SINGLE_TASK_BYTES = 2 * 1024 * 1024

SAMPLE_FRACTION = 0.01
# Keys excluded by these limits are small enough for one task and are joined without salting.
MAX_HOT_KEYS = 1000
MIN_HOT_ROWS = 2000
# Target rows per sort or aggregation task. Spark sizes tasks by compressed bytes, which can expand 40x in memory.
ROWS_PER_TASK = 400_000
STREAM_SALT_BUCKETS = 16
LOOKUP_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def estimate_bytes(df: DataFrame) -> int:
    """Return the optimizer's file-based size estimate for `df`, which is very large if statistics are missing."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def row_bytes(df: DataFrame) -> Column:
    """Build an expression for a row's in-memory size: fixed row and column overhead plus variable-length data."""
    size_exprs = [str(ROW_BYTES + COLUMN_BYTES * len(df.columns))]
    for name, sql_type in df.dtypes:
        if sql_type.startswith(("string", "binary", "array", "map", "struct")):
            size_exprs.append(f"coalesce(octet_length(string({quoted(name)})), 0)")
    return F.expr(" + ".join(size_exprs))


def measure_bytes(df: DataFrame) -> int:
    """Scan `df` to compute its in-memory size in bytes."""
    # Aggregate small tables in a single partition to avoid a shuffle.
    input_df = df.coalesce(1) if estimate_bytes(df) <= SINGLE_TASK_BYTES else df
    return input_df.select(F.sum(row_bytes(df))).collect()[0][0] or 0


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return this library's broadcast threshold in bytes of memory. A negative value disables broadcasting."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def is_estimated_small(df: DataFrame) -> bool:
    """Return whether the source files of `df` are small enough to make measuring it cheap and worthwhile."""
    return estimate_bytes(df) * TYPICAL_COMPRESSION_RATIO <= get_broadcast_limit(
        df.sparkSession
    )


def fits_broadcast(df: DataFrame, size: int | None = None) -> bool:
    """Return whether `df` is confirmed to fit the broadcast limit, using `size` if given or else measuring it.

    File size alone is unreliable, since millions of identical rows compress to almost nothing.
    """
    limit = get_broadcast_limit(df.sparkSession)
    return (
        size <= limit
        if size is not None
        else is_estimated_small(df) and measure_bytes(df) <= limit
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    lookup_bytes: int | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join `facts` to `lookup` without shuffling all rows of a hot key to a single task.

    Broadcast the lookup if it fits the limit; otherwise use `salted_join`, which documents `counts`.
    """
    if fits_broadcast(lookup, lookup_bytes):
        return facts.join(F.broadcast(lookup), list(on), how)
    return salted_join(facts, lookup, on, how, counts=counts)


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without moving a whole group to one task.

    Null keys are grouped like any other value. `df` is computed once and materialized in shared storage.
    """
    keyed_df = spool(df).withColumn("_group", F.struct(*keys))
    group_totals = keyed_df.groupBy("_group").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return lookup_join(keyed_df, spool(group_totals), ["_group"]).drop("_group")


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    sample: DataFrame | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts hot keys across tasks and replicates their lookup rows for each salt.

    The salt derives from the fact row's input partition ID. It separates even identical rows and, unlike
    a random salt, is deterministic across task retries. Streams cannot be sampled in advance, so all
    their keys are treated as hot and use a few salt buckets. If `facts` is expensive to compute, pass
    either `sample`, the facts derived from `SAMPLE_FRACTION` of the source, or `counts`, a table of join
    keys whose `n_rows` sum to the number of fact rows per key.
    """
    if how not in LOOKUP_JOIN_TYPES:
        raise ValueError(
            f"A salted join must be one of {LOOKUP_JOIN_TYPES}, not {how!r}."
        )
    if facts.isStreaming:
        n_salts = F.lit(STREAM_SALT_BUCKETS)
    elif (is_hot := find_hot_keys(facts, on, sample, counts)) is not None:
        n_salts = F.when(is_hot, get_shuffle_partitions(facts.sparkSession)).otherwise(
            1
        )
    else:
        return facts.join(lookup, list(on), how)
    salted_facts = facts.withColumn("_salt", F.spark_partition_id() % n_salts)
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_facts.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    sample: DataFrame | None = None,
    counts: DataFrame | None = None,
) -> Column | None:
    """Return a predicate for keys larger than half an average shuffle partition, or None if there are none.

    Frequencies are sampled unless `counts` is given. A missed hot key affects performance, not correctness.
    """
    n_rows, key_counts = _estimate_key_frequencies(df, keys, sample, counts)
    return _hot_key_predicate(
        n_rows / get_shuffle_partitions(df.sparkSession) / 2, keys, key_counts
    )


def compute_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the session's shuffle partition count, increased if needed to stay within `ROWS_PER_TASK`."""
    return max(get_shuffle_partitions(spark), math.ceil(n_rows / ROWS_PER_TASK))


def plan_shuffle(df: DataFrame, keys: Sequence[str]) -> tuple[int, Column | None]:
    """Sample `df` once and return its task count and the hot key predicate (see `find_hot_keys`) for that count."""
    n_rows, key_counts = _estimate_key_frequencies(df, keys)
    n_tasks = compute_task_count(df.sparkSession, n_rows)
    return n_tasks, _hot_key_predicate(n_rows / n_tasks / 2, keys, key_counts)


def prefilter_history(
    batch: DataFrame, history: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Prepare an incoming batch and a history table for a join that keeps only the batch's keys.

    If the history is large and the batch's keys fit in a broadcast, a semi join filters the history
    during the scan, so that a small update does not shuffle the whole table.
    """
    if not is_estimated_small(history):
        batch = spool(batch)
        if fits_broadcast(batch_keys := batch.select(*keys)):
            history = history.join(F.broadcast(batch_keys), list(keys), "left_semi")
    return batch, history


def _estimate_key_frequencies(
    df: DataFrame,
    keys: Sequence[str],
    sample: DataFrame | None = None,
    counts: DataFrame | None = None,
) -> tuple[int, dict[int, int]]:
    """Estimate the total row count and the row counts of the most frequent keys, indexed by key hash."""
    if counts is None:
        if sample is None:
            sample = df.select(*keys).sample(SAMPLE_FRACTION, seed=0)
        counts = sample.select(*keys, F.lit(round(1 / SAMPLE_FRACTION)).alias("n_rows"))
    totals = (
        counts.select(_key_hash(keys).alias("hash"), "n_rows")
        .rollup("hash")
        .agg(F.sum("n_rows").alias("size"))
    )
    key_counts = dict(
        totals.filter(F.col("size") > MIN_HOT_ROWS)
        .orderBy(F.desc("size"), "hash")
        .take(MAX_HOT_KEYS + 1)
    )
    # The rollup's grand total has a null hash and sorts first.
    return key_counts.pop(None, 0), key_counts


def _hot_key_predicate(
    threshold: float, keys: Sequence[str], key_counts: dict[int, int]
) -> Column | None:
    hot_hashes = [
        key_hash for key_hash, n_rows in key_counts.items() if n_rows > threshold
    ]
    return _key_hash(keys).isin(hot_hashes) if hot_hashes else None


def _key_hash(keys: Sequence[str]) -> Column:
    # Cast to string before hashing so that an int key in one table matches a bigint key in another.
    return F.xxhash64(*(F.col(key).cast("string") for key in keys))
