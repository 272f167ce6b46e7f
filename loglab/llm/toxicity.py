"""Toxicity scoring with a factorization machine over hashed terms.

Each text is represented as a bag of terms and their byte prefixes, which act as language-agnostic
stems. Pairwise factors capture feature interactions that a linear model cannot: for example, a
harsh word may be toxic alongside the mention of a group but harmless alongside that of a product.

A term's feature value is 1 for a single occurrence and saturates at 2 with repetition. Values are
not normalized by text length, since a long harmless text would then dilute an abusive passage.

No terms are pruned: each is hashed to one of `N_HASH_BUCKETS` buckets, and every bucket has a weight
and latent factors. Training screens all bucket pairs and updates the factors of those that are
associated with the labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglab.llm import arrays
from loglab.llm.corpus import map_texts, pack_row, unpack_row, valid_utf8
from loglab.llm.factorization import (
    BATCH_ROWS,
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
    sigmoid,
)
from loglab.llm.training import (
    MAX_TRAINING_ROWS,
    sample_labelled_docs,
    deduplicate_sample,
)
from loglab.llm.words import find_term_spans
from loglab.session import spool, temporary_spools

THRESHOLD = 0.7
STEM_PREFIX_BYTES = (4, 5, 6)
N_FACTORS = 8
N_HASH_BUCKETS = 1 << 20
# Training rows are serialized as bytes to avoid creating a Python object per term.
PACKED_FEATURE_DTYPE = np.dtype([("slot", "<i4"), ("value", "<f4")])


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine whose features are term hash buckets."""

    machine: FactorizationMachine


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    n_factors: int = N_FACTORS,
) -> ToxicityModel:
    """Train a model to predict `labels.toxic` from text alone, sampling at most `max_rows` labelled documents.

    Near-duplicates with the same label count once, so that a heavily duplicated text does not bias
    the weights of its harmless words. If there are no valid labels, the model scores every text 0.5.
    """
    with temporary_spools():
        sample_df = deduplicate_sample(
            sample_labelled_docs(docs, labels, "toxic", max_rows)
        )
        return ToxicityModel(
            fit_factorization_machine(
                _iter_minibatches(sample_df), N_HASH_BUCKETS, n_factors
            )
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a `score` column in [0, 1] and a `predicted` column that is 1 if `score >= threshold`, else 0.

    The score depends only on the full text, so duplicate rows get the same score. Null and empty
    texts are scored like a text with no known terms. No shuffle is required.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(sigmoid(model.machine.logits(_extract_features(texts))))

    scored_df = docs.select(
        pack_row(), map_texts(score_batch, "DOUBLE", valid_utf8("text")).alias("score")
    )
    return unpack_row(
        scored_df,
        score=F.col("score"),
        predicted=(F.col("score") >= threshold).cast("int"),
    )


def _iter_minibatches(sample_df: DataFrame) -> Iterator[tuple[SparseRows, np.ndarray]]:
    """Yield (features, labels) minibatches in hash key order, fetching one partition at a time."""
    examples_df = spool(
        sample_df.select(
            "key",
            "label",
            map_texts(_extract_packed_features, "BINARY", F.col("data")).alias("bag"),
        )
    )
    rows = examples_df.orderBy("key").toLocalIterator()
    while batch := list(islice(rows, BATCH_ROWS)):
        entries = np.frombuffer(
            b"".join(row.bag for row in batch), PACKED_FEATURE_DTYPE
        )
        offsets = (
            arrays.sizes_to_offsets(np.array([len(row.bag) for row in batch]))
            // PACKED_FEATURE_DTYPE.itemsize
        )
        yield SparseRows(entries["slot"], entries["value"], offsets), np.array(
            [row.label for row in batch]
        )


def _hash_terms_and_stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all terms and stems, and the index of the text each came from."""
    data, starts, stops, offsets = find_term_spans(texts)
    hashes = [arrays.hash_spans(data, starts, stops)]
    text_indices = [arrays.offsets_to_segment_ids(offsets)]
    prefixes = arrays.read_limbs(data)[starts]
    term_lengths = stops - starts
    for prefix_length in STEM_PREFIX_BYTES:
        longer_terms = np.flatnonzero(term_lengths > prefix_length)
        hashes.append(
            arrays.mix64(prefixes[longer_terms] & np.uint64(256**prefix_length - 1))
        )
        text_indices.append(text_indices[0][longer_terms])
    return (np.concatenate(hashes) >> np.uint64(32)).astype(np.int32), np.concatenate(
        text_indices
    )


def _build_bag_of_words(
    terms: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> SparseRows:
    """Return a sparse row of saturated term frequencies for each text."""
    pairs = np.sort(text_indices << 32 | terms.view(np.uint32))
    run_starts = np.flatnonzero(arrays.changes(pairs))
    pairs, counts = pairs[run_starts], np.diff(run_starts, append=len(pairs))
    offsets = np.searchsorted(pairs, np.arange(n_texts + 1) << 32)
    return SparseRows(pairs.astype(np.int32), 2 * counts / (counts + 1), offsets)


def _extract_features(texts: pa.Array) -> SparseRows:
    hashes, text_indices = _hash_terms_and_stems(texts)
    return _build_bag_of_words(hashes & (N_HASH_BUCKETS - 1), text_indices, len(texts))


def _extract_packed_features(texts: pa.Array) -> pa.Array:
    sparse_rows = _extract_features(texts)
    entries = np.empty(len(sparse_rows.features), PACKED_FEATURE_DTYPE)
    entries["slot"], entries["value"] = sparse_rows.features, sparse_rows.values
    return arrays.binary_array(
        entries.view(np.uint8), sparse_rows.offsets * PACKED_FEATURE_DTYPE.itemsize
    )
