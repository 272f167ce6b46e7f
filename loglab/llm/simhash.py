"""Near-duplicate detection using SimHash.

Identical fingerprints are deduplicated first. Two fingerprints within Hamming distance `radius`
match on at least one of any `radius + 1` disjoint bit blocks, so they share a bucket for that block
(Manku, Jain and Das Sarma, 2007). Oversized buckets are split the same way on their remaining bits,
without losing any matches. Comparisons within a bucket are bit-sliced, and each task emits only a
spanning forest of the matching pairs.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from loglab.llm import arrays
from loglab.llm.bit_slices import BITS, find_component_roots
from loglab.llm.corpus import (
    DOC_KEY,
    Batches,
    Corpus,
    map_batches,
    map_texts,
    text_bytes,
    unpack_row,
)
from loglab.llm.words import is_word_byte
from loglab.operators.components import connected_components
from loglab.operators.joins import lookup_join
from loglab.session import spool

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
BUCKET_SIZE = 4096
SEED = 42
ROWS_PER_BATCH = 1 << 15
BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash fingerprint of a text as a signed long.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. A shingle is
    `shingle_words` consecutive words, ASCII-lowercased and joined by spaces; a shorter text forms a
    single shingle. A text with no words has fingerprint zero.
    """
    return map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "BIGINT",
        text_bytes(text),
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return the `doc_id`, `fingerprint` and `component_id` of each row.

    `component_id` is the smallest `doc_id` in the row's connected component, where edges join
    fingerprints within Hamming distance `radius`. It is null only if every id in the component is
    null. Null and blank texts have fingerprint zero and are matched like any other text.
    """
    fingerprints_df = spool(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    joined_df = lookup_join(
        fingerprints_df,
        _min_per_component(fingerprints_df, F.col("doc_id"), radius),
        ["fingerprint"],
        "left",
    )
    return joined_df.select(
        "doc_id", "fingerprint", F.coalesce("minimum", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `near_duplicate_groups` component, preserving all columns.

    The row with the smallest `doc_id` is kept. Ties are broken by row hash so that the result does
    not depend on input order.
    """
    documents_df = Corpus.of(docs).documents
    fingerprints_df = spool(
        documents_df.select(
            *DOC_KEY, simhash("row.text", shingle_words).alias("fingerprint")
        )
    )
    joined_df = lookup_join(
        fingerprints_df,
        _min_per_component(fingerprints_df, F.struct(*DOC_KEY), radius),
        ["fingerprint"],
    )
    duplicates_df = spool(
        joined_df.filter(F.struct(*DOC_KEY) != F.col("minimum")).select(*DOC_KEY)
    )
    return unpack_row(lookup_join(documents_df, duplicates_df, DOC_KEY, "left_anti"))


def build_fingerprint_edges(
    fingerprints_df: DataFrame,
    radius: int = MAX_HAMMING_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return edges over distinct fingerprints that give the same connected components as all pairs within `radius`."""
    if radius < 0 or bucket_size < 2**radius:
        raise ValueError(
            "The radius must not be negative, and a bucket must hold 2 ** radius fingerprints."
        )

    def build_spanning_forest(batches: Batches) -> Batches:
        for batch in arrays.rebatch_by_key(batches, "bucket", "weight", ROWS_PER_BATCH):
            fingerprints = batch["fingerprint"].to_numpy()
            roots = fingerprints[
                find_component_roots(
                    fingerprints.view(np.uint64), batch["bucket"].to_numpy(), radius
                )
            ]
            yield pa.record_batch({"fingerprint": fingerprints, "root": roots}).filter(
                fingerprints != roots
            )

    bucketed_df = (
        _assign_buckets(fingerprints_df, radius, bucket_size)
        .repartition("bucket")
        .sortWithinPartitions("bucket", "fingerprint")
    )
    return map_batches(
        bucketed_df.withColumn("weight", F.lit(1)),
        build_spanning_forest,
        "fingerprint BIGINT, root BIGINT",
    )


def _min_per_component(
    fingerprints_df: DataFrame, value: Column, radius: int
) -> DataFrame:
    """Return the component-wide `minimum` of `value` for each fingerprint, excluding single-row components."""
    distinct_df = spool(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(value).alias("own"), F.count("*").alias("copies")
        )
    )
    components_df = connected_components(build_fingerprint_edges(distinct_df, radius))
    roots_df = components_df.select(
        F.explode(F.array("node", "root")).alias("fingerprint"), "root"
    ).distinct()
    members_df = distinct_df.join(roots_df, "fingerprint", "left").filter(
        "root IS NOT NULL OR copies > 1"
    )
    members_df = spool(
        members_df.selectExpr(
            "fingerprint", "own", "coalesce(root, fingerprint) AS root"
        )
    )
    component_min_df = members_df.groupBy("root").agg(F.min("own").alias("minimum"))
    return spool(
        lookup_join(members_df, component_min_df, ["root"]).select(
            "fingerprint", "minimum"
        )
    )


def _assign_buckets(
    fingerprints_df: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Assign each fingerprint to several size-bounded buckets, whose members differ only in the `free` bits."""

    def split_buckets(df: DataFrame, masks: list[int]) -> DataFrame:
        submasks_by_mask = F.map_from_arrays(
            _long_array_literal(masks),
            F.array(
                *(
                    _long_array_literal(_build_submasks(mask, radius + 1))
                    for mask in masks
                )
            ),
        )
        exploded_df = df.select(
            "fingerprint",
            F.explode(F.element_at(submasks_by_mask, F.col("free"))).alias("free"),
        )
        return exploded_df.withColumn(
            "bucket", F.expr("xxhash64(free, fingerprint & ~free)")
        )

    finalized_dfs = []
    bucketed_df = split_buckets(
        fingerprints_df.selectExpr("fingerprint", "-1L AS free"), [-1]
    )
    while True:
        oversized_df = spool(
            bucketed_df.groupBy("bucket", "free")
            .count()
            .filter(F.col("count") > bucket_size)
            .drop("count")
        )
        masks = [row.free for row in oversized_df.select("free").distinct().collect()]
        if not masks:
            return reduce(DataFrame.unionByName, finalized_dfs, bucketed_df).select(
                "bucket", "fingerprint"
            )
        finalized_dfs.append(
            lookup_join(bucketed_df, oversized_df, oversized_df.columns, "left_anti")
        )
        bucketed_df = spool(
            split_buckets(
                lookup_join(
                    bucketed_df, oversized_df, oversized_df.columns, "left_semi"
                ),
                masks,
            ).distinct()
        )


def _build_submasks(mask: int, n_blocks: int) -> list[int]:
    """Return `n_blocks` copies of `mask` as signed longs, each with a disjoint block of its bits cleared."""
    bits = [1 << bit for bit in range(BITS) if mask >> bit & 1]
    return (
        np.array(
            [sum(bits) - sum(bits[block::n_blocks]) for block in range(n_blocks)],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def _long_array_literal(values: list[int]) -> Column:
    return F.lit(values).cast("array<bigint>")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    data, offsets = arrays.byte_view(texts)
    word_mask = is_word_byte(data)
    starts, stops = arrays.find_true_runs(word_mask, offsets)
    word_offsets = np.searchsorted(starts, offsets)

    # Put a single space after each word so that every shingle is a slice of the same buffer.
    buffer_offsets = arrays.sizes_to_offsets(stops - starts + 1)
    buffer = (
        np.insert(data[word_mask], np.cumsum(stops - starts), ord(" "))
        .tobytes()
        .lower()
    )
    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_indices = np.repeat(np.arange(len(texts)), n_shingles)
    first_words = arrays.concat_ranges(word_offsets[:-1], n_shingles)
    shingle_ends = (
        buffer_offsets[
            np.minimum(first_words + shingle_words, word_offsets[text_indices + 1])
        ]
        - 1
    )
    shingle_spans = zip(buffer_offsets[first_words].tolist(), shingle_ends.tolist())
    hashes = np.array(
        [xxh64_intdigest(buffer[start:end], SEED) for start, end in shingle_spans],
        "<u8",
    )

    fingerprints = np.empty((len(texts), 8), np.uint8)
    for byte_index, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        bit_counts = (
            np.bincount(
                text_indices * 256 + byte_values, minlength=len(texts) * 256
            ).reshape(-1, 256)
            @ BYTE_TO_BITS
        )
        fingerprints[:, byte_index] = np.packbits(
            2 * bit_counts > n_shingles[:, None], bitorder="little"
        )
    return pa.array(fingerprints.view("<i8").ravel())
