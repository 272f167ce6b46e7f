"""Shared operator utilities: document keys, and helpers for applying Arrow kernels to columns.

These rules apply to every operator that takes `docs`, a DataFrame with `doc_id` and `text`:

- Null text is treated as empty, and an empty input produces an empty result.
- A document is identified by its `doc_id` and text. Rows that match on both are duplicates of one
  document, and each receives that document's result. A null `doc_id` sorts last.
- Other columns may have any name. When an operator passes them through, a result column overwrites
  any input column with the same name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglab.llm.arrays import iter_slices
from loglab.operators.joins import lookup_join
from loglab.session import ARROW_BATCH_CONFIG, default_settings, spool

Batches = Iterator[pa.RecordBatch]

DOC_KEY = ("doc", "variant")
DOC_KEY_SCHEMA = "doc BIGINT, variant BIGINT"
MAX_ID = 2**63 - 1


@dataclass(frozen=True)
class Corpus:
    """Documents keyed by the `DOC_KEY` columns, with the caller's columns packed into a `row` struct.

    `rows` contains every input row; `documents` is deduplicated to one row per key.
    """

    rows: DataFrame
    documents: DataFrame

    @classmethod
    def of(cls, docs: DataFrame) -> Corpus:
        """Build a corpus from `docs`. Only the ids are scanned up front, and only rows sharing an id are deduplicated."""
        doc = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MAX_ID)).alias("doc")
        duplicate_ids_df = spool(
            docs.groupBy(doc).count().filter("count > 1").select("doc")
        )
        if duplicate_ids_df.isEmpty():
            keyed_df = docs.select(
                doc, F.lit(0).cast("bigint").alias("variant"), pack_row()
            )
            return cls(keyed_df, keyed_df)
        keyed_df = docs.select(
            doc, F.xxhash64("doc_id", text_bytes("text")).alias("variant"), pack_row()
        )
        canonical_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias(
            "row"
        )
        deduped_df = (
            lookup_join(keyed_df, duplicate_ids_df, ["doc"], "left_semi")
            .groupBy(*DOC_KEY)
            .agg(canonical_row)
        )
        return cls(
            keyed_df,
            lookup_join(keyed_df, duplicate_ids_df, ["doc"], "left_anti").unionByName(
                deduped_df
            ),
        )


def pack_row() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, **results: Column) -> DataFrame:
    """Expand the `row` struct into columns and append `results`, overwriting any with the same name."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(
            columns | {name: value.alias(name) for name, value in results.items()}
        ).values()
    )


def text_bytes(text: Column | str) -> Column:
    """Return the raw bytes of a text column, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def valid_utf8(text: Column | str) -> Column:
    """Like `text_bytes`, but replace invalid UTF-8 sequences with U+FFFD."""
    return text_bytes(F.make_valid_utf8(text))


def map_texts(
    kernel: Callable[[pa.Array], pa.Array], return_type: str, text_col: Column
) -> Column:
    """Apply a kernel that returns one value per text, slicing each batch to limit memory usage."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[batch_slice]) for batch_slice in iter_slices(texts)]
        )

    return map_arrays(apply_in_slices, return_type, text_col)


def map_arrays(
    kernel: Callable[..., pa.Array], return_type: str, *columns: Column
) -> Column:
    """Apply a kernel to `columns` as a scalar Arrow UDF that returns one value per row."""

    @wraps(kernel)
    def wrapper(*arrays: pa.Array) -> pa.Array:
        result = kernel(*arrays)
        _release_memory()
        return result

    return F.arrow_udf(wrapper, return_type)(*columns)


def map_batches(
    df: DataFrame, kernel: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply a kernel to the Arrow record batches of each partition."""

    @wraps(kernel)
    def wrapper(batches: Batches) -> Batches:
        yield from kernel(batches)
        _release_memory()

    return df.mapInArrow(wrapper, schema)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which each step's shuffle files are deleted once its result is written to shared storage."""
    return default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Apply the same Arrow batch size limits as `session_builder`, unless they are already configured.

    The limits must be in effect when results are evaluated, so they are not reset. Call from entry points, never operators.
    """
    for key, value in ARROW_BATCH_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def _release_memory() -> None:
    """Release unused Arrow memory; reused workers would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
