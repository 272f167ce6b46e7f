"""Training data for the classifiers: a deterministic one-third holdout and a bounded sample of the rest."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglab.llm import arrays
from loglab.llm.corpus import map_texts, valid_utf8
from loglab.llm.words import hash_terms
from loglab.session import spool

MAX_TRAINING_ROWS = 20_000
SHINGLE_TERMS = 3
NEAR_DUPLICATE_THRESHOLD = 0.7
N_MINHASHES = 64
N_BANDS = 16


def is_held_out(doc_id: Column | str = "doc_id") -> Column:
    """Return whether a document is in the one-third test split. Null ids are never held out."""
    return F.coalesce(
        F.crc32(F.concat_ws("", doc_id).cast("binary")) % 3 == 1, F.lit(False)
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` distinct full texts as `data`, with a 0/1 `label` and a hash `key` for sorting.

    Sampling is hash-based, so the result does not depend on partitioning. Other label values and
    null ids are ignored, and a text with conflicting labels is labelled 1.
    """
    valid_labels_df = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .dropna()
    )
    sampled_labels_df = (
        valid_labels_df.distinct()
        .orderBy(F.xxhash64("doc_id"), "label")
        .limit(max_rows)
    )
    labelled_df = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .withColumn("data", valid_utf8("text"))
    )
    grouped_by_hash = labelled_df.groupBy(F.xxhash64("data").alias("key"))
    distinct_df = spool(
        grouped_by_hash.agg(F.max("label").alias("label"), F.min("data").alias("data"))
    )
    # Multiple texts can share an id, so apply the row limit again.
    return distinct_df.join(
        F.broadcast(distinct_df.select("key").orderBy("key").limit(max_rows)),
        "key",
        "left_semi",
    )


def deduplicate_sample(sample_df: DataFrame) -> DataFrame:
    """Drop `sample_labelled_docs` rows that are near-duplicates of a retained row with the same label and a smaller key.

    Texts are near-duplicates if the MinHash estimate of their shingles' Jaccard similarity is at least
    `NEAR_DUPLICATE_THRESHOLD`. Near-duplicates with different labels are both retained, since their
    differences are exactly what the classifier needs to learn.
    """
    minhashes = sample_df.select(
        "key",
        "label",
        map_texts(_compute_minhash_signatures, "BINARY", F.col("data")).alias("minima"),
    )
    minhashes = minhashes.toArrow().sort_by("key")
    signatures = np.frombuffer(
        b"".join(minhashes["minima"].to_pylist()), "<u8"
    ).reshape(-1, N_MINHASHES)
    lsh_index = defaultdict(list)
    is_duplicate = np.zeros(len(minhashes), bool)
    for row_index, (label, signature) in enumerate(
        zip(minhashes["label"].to_pylist(), signatures)
    ):
        band_hashes = [
            hash((label, *band)) for band in signature.reshape(N_BANDS, -1).tolist()
        ]
        candidates = list(
            {
                candidate
                for band_hash in band_hashes
                for candidate in lsh_index.get(band_hash, ())
            }
        )
        is_duplicate[row_index] = (
            (signatures[candidates] == signature).mean(axis=1)
            >= NEAR_DUPLICATE_THRESHOLD
        ).any()
        if not is_duplicate[row_index]:
            for band_hash in band_hashes:
                lsh_index[band_hash].append(row_index)
    if not is_duplicate.any():
        return sample_df
    duplicates_df = sample_df.sparkSession.createDataFrame(
        minhashes.select(["key"]).filter(is_duplicate)
    )
    return sample_df.join(F.broadcast(duplicates_df), "key", "left_anti")


def _compute_minhash_signatures(texts: pa.Array) -> pa.Array:
    """Return `N_MINHASHES` MinHash values per text. Texts shorter than a shingle are padded to one shingle."""
    terms, offsets = hash_terms(texts)
    padding = np.maximum(SHINGLE_TERMS - np.diff(offsets), 0)
    terms = np.insert(terms, offsets[1:].repeat(padding), 0)
    offsets = offsets + arrays.sizes_to_offsets(padding)
    starts, shingles = arrays.hash_windows(terms, offsets, SHINGLE_TERMS)
    shingle_offsets = np.searchsorted(starts, offsets[:-1])
    signatures = np.empty((len(texts), N_MINHASHES), "<u8")
    for hash_index, seed in enumerate(
        arrays.mix64(np.arange(1, N_MINHASHES + 1, dtype=np.uint64))
    ):
        signatures[:, hash_index] = np.minimum.reduceat(
            arrays.mix64(shingles ^ seed), shingle_offsets
        )
    return pa.array([signature.tobytes() for signature in signatures], pa.binary())
