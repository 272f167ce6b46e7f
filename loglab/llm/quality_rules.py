"""Rule-based quality filtering on word counts, repetition and zstandard compression ratios.

Prose compresses to a ratio that is typical of its length. Text far below that is repetitive, and
text far above it is encoded or random. Fixed-size chunks catch documents that mix both with prose.

The fixed ratio bands must accept any kind of prose. Ratios vary far less within a peer group, such as
the documents of one language, so the lower bound can also be raised using corpus statistics per length.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglab.functions.common import first_matching_rule
from loglab.llm import arrays
from loglab.llm.corpus import map_texts, pack_row, text_bytes, unpack_row
from loglab.llm.words import is_continuation_byte, is_word_byte
from loglab.operators.joins import lookup_join
from loglab.session import spool

SYMBOLS = b"#*$%&|<>"
IS_SYMBOL = bytes(code in SYMBOLS for code in range(256))
REPEAT_WINDOW = 5
METRIC_FIELDS = {
    "n_words": "BIGINT",
    "word_chars": "BIGINT",
    "n_symbols": "BIGINT",
    "n_dup_lines": "BIGINT",
    "n_repeat_words": "BIGINT",
    "compression_ratio": "DOUBLE",
    "min_ratio": "DOUBLE",
    "max_ratio": "DOUBLE",
    "n_chunks": "BIGINT",
    "n_repetitive_chunks": "BIGINT",
    "n_incompressible_chunks": "BIGINT",
}
# `family` is the MinHash of a text's word 5-grams, shared by exact duplicates and most near-duplicates.
KERNEL_FIELDS = METRIC_FIELDS | {"family": "BIGINT"}
LENGTH_CLASSES_PER_DOUBLING = 2
# Small-sample correction: the tolerance doubles for a peer group with this many distinct `family` values.
SMALL_PEER_COUNT = 5

# (length in bytes, minimum ratio, maximum ratio) for prose at compression level 3.
PROSE_COMPRESSION_BANDS = (
    (16, 0.90, 1.70),
    (64, 0.68, 1.25),
    (128, 0.60, 1.12),
    (256, 0.54, 1.00),
    (512, 0.49, 0.86),
    (1024, 0.44, 0.76),
    (4096, 0.37, 0.70),
    (16384, 0.30, 0.66),
    (65536, 0.25, 0.64),
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must satisfy. Ratio bounds are interpolated between the lengths in `bands`.

    A ratio may fall below its peer group's median by `peer_spreads` interquartile ranges or by the
    fraction `peer_tolerance`, whichever is larger.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    bands: tuple[tuple[int, float, float], ...] = PROSE_COMPRESSION_BANDS
    level: int = 3
    chunk_bytes: int = 1024
    max_odd_chunk_share: float = 0.3
    peer_spreads: float = 3.0
    peer_tolerance: float = 0.06


def judge_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), peers: Column | None = None
) -> DataFrame:
    """Add the `METRIC_FIELDS` columns, `base_failed`, `reason` and `kept` to every row.

    `base_failed` flags too few words, or too many words in duplicate 5-grams. `reason` names the
    first failed rule and is null when `kept` is true. Texts pass or fail as a whole, and duplicate
    rows get the same result. A null or empty text has zero counts and a ratio of 1, and fails the
    minimum word count.

    If `peers` is given, `min_ratio` is raised based on documents of similar length with the same
    `peers` value, including null. Near-duplicates count once in those statistics. Metrics are still
    computed only once: the results are materialized and joined back on a hash of the text.
    """
    rows = _with_content_key(docs, peers)
    if peers is None:
        evaluated = _with_rejection_reasons(_with_metrics(rows, rules), rules)
    else:
        verdicts = _compute_peer_verdicts(rows, rules)
        evaluated = lookup_join(rows, verdicts, ["key"], counts=verdicts)
    result_cols = {
        name: F.col(name) for name in (*METRIC_FIELDS, "base_failed", "reason")
    }
    return unpack_row(evaluated, **result_cols, kept=F.col("reason").isNull())


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), peers: Column | None = None
) -> DataFrame:
    """Return the rows that pass `judge_quality`, with only their original columns."""
    rows = _with_content_key(docs, peers)
    if peers is None:
        return unpack_row(
            _with_rejection_reasons(_with_metrics(rows, rules), rules).filter(
                "reason IS NULL"
            )
        )
    verdicts = _compute_peer_verdicts(rows, rules)
    rejected_keys = spool(verdicts.filter("reason IS NOT NULL").select("key"))
    return unpack_row(
        lookup_join(rows, rejected_keys, ["key"], "left_anti", counts=verdicts)
    )


def compute_text_metrics(texts: pa.Array, rules: QualityRules) -> dict[str, np.ndarray]:
    """Compute the `KERNEL_FIELDS` for a batch of texts."""
    data, offsets = arrays.byte_view(texts)
    return _compute_word_metrics(data, offsets) | _compute_compression_metrics(
        data, offsets, rules
    )


def _with_content_key(docs: DataFrame, peers: Column | None) -> DataFrame:
    """Return each packed `row` with its text bytes (`data`), peer group (`peers`) and a 96-bit join `key` over both."""
    data = text_bytes("text")
    length_bucket = F.floor(
        LENGTH_CLASSES_PER_DOUBLING * F.log2(F.length(data) + 1)
    ).alias("length")
    peer_group = F.struct(F.lit(peers).alias("value"), length_bucket)
    key = F.struct(
        F.xxhash64(data, peer_group).alias("hash"), F.crc32(data).alias("checksum")
    )
    return docs.select(
        pack_row(), data.alias("data"), peer_group.alias("peers"), key.alias("key")
    )


def _with_metrics(rows: DataFrame, rules: QualityRules) -> DataFrame:
    schema = ", ".join(map(" ".join, KERNEL_FIELDS.items()))
    metrics = map_texts(
        partial(_compute_metrics_struct, rules=rules), schema, F.col("data")
    )
    return rows.withColumn("measures", metrics).select(
        "row", "peers", "key", "measures.*"
    )


def _compute_peer_verdicts(rows: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute the metrics, rejection reason and row count (`n_rows`) for each `key`."""
    metrics = _with_metrics(rows, rules).drop("row")
    # Identical texts have identical metrics, so `min` just picks the shared value.
    metric_aggs = (F.min(name).alias(name) for name in KERNEL_FIELDS)
    metrics = spool(
        metrics.groupBy("key", "peers").agg(F.count("*").alias("n_rows"), *metric_aggs)
    )
    factors = spool(
        _compute_floor_factors(
            _with_rejection_reasons(metrics, rules).filter("reason IS NULL"), rules
        )
    )
    adjusted_min_ratio = F.col("min_ratio") * F.coalesce("factor", F.lit(1.0))
    adjusted_metrics = lookup_join(metrics, factors, ["peers"], "left").withColumn(
        "min_ratio", adjusted_min_ratio
    )
    return spool(
        _with_rejection_reasons(adjusted_metrics, rules).drop("peers", "family")
    )


def _compute_floor_factors(passing_rows: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute the `min_ratio` multiplier (`factor`) per peer group, keeping only factors above 1."""
    # Rounding limits cardinality, and with it the memory needed for exact quartiles.
    relative_ratio = F.round(
        F.max(F.try_divide("compression_ratio", "min_ratio")), 3
    ).alias("level")
    deduplicated = passing_rows.groupBy("peers", "family").agg(relative_ratio)
    quartiles = F.percentile("level", [0.25, 0.5, 0.75])
    tolerance = F.greatest(
        rules.peer_spreads * (quartiles[2] - quartiles[0]),
        rules.peer_tolerance * quartiles[1],
    )
    factor = quartiles[1] - tolerance * (1 + SMALL_PEER_COUNT / F.count("*"))
    return (
        deduplicated.groupBy("peers").agg(factor.alias("factor")).filter("factor > 1")
    )


def _with_rejection_reasons(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    too_few_words = F.col("n_words") < rules.min_words
    too_many_repeats = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    n_repetitive = F.col("n_repetitive_chunks")
    n_incompressible = F.col("n_incompressible_chunks")
    too_many_outlier_chunks = (
        n_repetitive + n_incompressible > rules.max_odd_chunk_share * F.col("n_chunks")
    )
    violations = {
        "few_words": too_few_words,
        "repeated_words": too_many_repeats,
        "repetitive": F.col("compression_ratio") < F.col("min_ratio"),
        "incompressible": F.col("compression_ratio") > F.col("max_ratio"),
        "repetitive_chunks": too_many_outlier_chunks
        & (n_repetitive >= n_incompressible),
        "incompressible_chunks": too_many_outlier_chunks,
    }
    return metrics.withColumns(
        {
            "base_failed": too_few_words | too_many_repeats,
            "reason": first_matching_rule(violations),
        }
    )


def _compute_metrics_struct(texts: pa.Array, rules: QualityRules) -> pa.Array:
    metrics = compute_text_metrics(texts, rules)
    return pa.StructArray.from_arrays(
        [metrics[name] for name in KERNEL_FIELDS], list(KERNEL_FIELDS)
    )


def _compute_word_metrics(
    data: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    word_mask = is_word_byte(data)
    starts, stops = arrays.find_true_runs(word_mask, offsets)
    word_offsets = np.searchsorted(starts, offsets)
    word_bytes = np.diff(arrays.sizes_to_offsets(stops - starts)[word_offsets])

    windows, hashes = arrays.hash_windows(
        arrays.hash_spans(data, starts, stops), word_offsets, REPEAT_WINDOW
    )
    window_text_ids = arrays.offsets_to_segment_ids(word_offsets)[windows]
    min_hashes = np.full(len(offsets) - 1, np.iinfo(np.int64).max)
    duplicate_windows = windows[
        np.concatenate(_find_duplicate_pairs(hashes, window_text_ids))
    ]
    np.minimum.at(min_hashes, window_text_ids, hashes.view(np.int64))

    line_starts, line_stops = arrays.find_true_runs(data != ord("\n"), offsets)
    has_words = np.searchsorted(starts, line_starts) < np.searchsorted(
        starts, line_stops
    )
    line_starts = line_starts[has_words]
    line_stops = line_stops[has_words]
    line_text_ids = np.searchsorted(offsets, line_starts, "right") - 1
    _, duplicate_lines = _find_duplicate_pairs(
        arrays.hash_spans(data, line_starts, line_stops), line_text_ids
    )
    return {
        "family": min_hashes,
        "n_words": np.diff(word_offsets),
        "word_chars": word_bytes - arrays.counts(is_continuation_byte(data), offsets),
        "n_symbols": arrays.counts(
            np.frombuffer(data.tobytes().translate(IS_SYMBOL), bool), offsets
        ),
        "n_dup_lines": np.bincount(
            line_text_ids[duplicate_lines], minlength=len(offsets) - 1
        ),
        "n_repeat_words": arrays.counts(
            arrays.window_coverage_mask(duplicate_windows, REPEAT_WINDOW, len(starts)),
            word_offsets,
        ),
    }


def _find_duplicate_pairs(
    hashes: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs that link equal hashes within each text; n equal hashes give n - 1 pairs."""
    keys = hashes + arrays.mix64(text_ids.astype(np.uint64))
    order = np.argsort(keys)
    duplicate_positions = np.flatnonzero(~arrays.changes(keys[order]))
    return order[duplicate_positions - 1], order[duplicate_positions]


def _compute_compression_metrics(
    data: np.ndarray, offsets: np.ndarray, rules: QualityRules
) -> dict[str, np.ndarray]:
    compress = zstandard.ZstdCompressor(
        level=rules.level, write_content_size=False
    ).compress
    buffer = data.tobytes()
    continuation_positions = np.flatnonzero(is_continuation_byte(data))
    band_lengths, lower_bounds, upper_bounds = np.array(rules.bands, float).T

    def compute_ratio_and_bounds(
        starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = np.maximum(stops - starts, 1)
        compressed_sizes = [
            len(compress(buffer[a:b])) if a < b else 1
            for a, b in zip(starts.tolist(), stops.tolist())
        ]
        # Multi-byte scripts naturally compress well, so scale the lower bound by characters per byte.
        chars_per_byte = (
            1
            - (
                np.searchsorted(continuation_positions, stops)
                - np.searchsorted(continuation_positions, starts)
            )
            / sizes
        )
        min_ratio, max_ratio = (
            np.interp(np.log(sizes), np.log(band_lengths), bounds)
            for bounds in (lower_bounds, upper_bounds)
        )
        return np.array(compressed_sizes) / sizes, min_ratio * chars_per_byte, max_ratio

    ratio, min_ratio, max_ratio = compute_ratio_and_bounds(offsets[:-1], offsets[1:])

    # The last chunk is aligned to the end of the text and may overlap the previous one, so all chunks are the same size.
    sizes = np.diff(offsets)
    chunk_bytes = rules.chunk_bytes
    n_chunks = np.where(sizes > chunk_bytes, -(-sizes // chunk_bytes), 0)
    chunk_offsets = arrays.sizes_to_offsets(n_chunks)
    text_ids = arrays.offsets_to_segment_ids(chunk_offsets)
    stops = np.minimum(
        offsets[text_ids]
        + chunk_bytes * arrays.concat_ranges(np.ones_like(n_chunks), n_chunks),
        offsets[text_ids + 1],
    )
    chunk_ratio, chunk_min_ratio, chunk_max_ratio = compute_ratio_and_bounds(
        stops - chunk_bytes, stops
    )
    return {
        "compression_ratio": ratio,
        "min_ratio": min_ratio,
        "max_ratio": max_ratio,
        "n_chunks": n_chunks,
        "n_repetitive_chunks": arrays.counts(
            chunk_ratio < chunk_min_ratio, chunk_offsets
        ),
        "n_incompressible_chunks": arrays.counts(
            chunk_ratio > chunk_max_ratio, chunk_offsets
        ),
    }
