"""Detect documents that contain benchmark items, even when an item's passages are reordered.

Texts are compared as tokens, ignoring case, punctuation and whitespace; in scripts without spaces,
each character is a token. A seed is a hashed n-gram of `min_match` tokens. Documents and items are joined
on their seeds, and candidate pairs with enough overlap are verified by greedy string tiling.

Tokens covered by a seed that many items share are template text, such as a common instruction. An item has leaked
if tiles cover `min_coverage` of its non-template tokens. Items with fewer than `min_match` of those must match in full.
"""

from __future__ import annotations

import math
import warnings
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglab.llm import arrays
from loglab.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    Batches,
    Corpus,
    map_arrays,
    map_batches,
    map_texts,
    unpack_row,
    valid_utf8,
)
from loglab.llm.tiling import find_greedy_tiles
from loglab.llm.words import hash_terms, find_term_spans
from loglab.operators.joins import lookup_join
from loglab.session import materialize_with_metrics, spool

ITEM_BATCH_SIZE = 256
# The broadcast Bloom filter uses four words per seed, up to 16 MiB. Saturation only adds false positives.
MAX_BLOOM_FILTER_WORDS = 1 << 21
TILES_SQL_TYPE = "array<struct<item_start: int, doc_start: int, length: int>>"
TILES_ARROW_TYPE = pa.list_(
    pa.struct([(name, pa.int32()) for name in ("item_start", "doc_start", "length")])
)
ITEM_WEIGHTS_ARROW_TYPE = pa.struct(
    {
        "counted": pa.list_(pa.bool_()),
        "needed": pa.int64(),
        "weights": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for leak detection. A seed shared by at least `template_items` distinct items is template text.

    Items whose tokens total fewer than `min_item_bytes` bytes, such as "Yes", are skipped because they
    would match almost everywhere.
    """

    min_match: int = 5
    min_coverage: float = 0.5
    template_items: int = 5
    min_item_bytes: int = 12

    def __post_init__(self) -> None:
        if (
            min(self.min_match, self.min_item_bytes) < 1
            or self.template_items < 2
            or not 0 < self.min_coverage <= 1
        ):
            raise ValueError(
                "Lengths must be positive, a template needs two items, and a coverage lies in (0, 1]."
            )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Add `contaminated`, `n_items`, and the `item_id`, `coverage` and `tiles` of each row's highest-coverage leak.

    `benchmark` must have `item_id` and `text` columns. Items are deduplicated by their tokens, keeping the smallest id,
    and coverage ties go to the smaller id. Null, empty and very short items are skipped; a warning
    reports their count, and `unsearched_items` lists them. Clean documents get a null item, no tiles and a
    coverage of 0. Tiles use zero-based token offsets. Duplicate rows get the same result.
    """
    corpus = Corpus.of(docs)
    worst_leak = F.min(
        F.struct((-F.col("coverage")).alias("rank"), "item_id", "coverage", "tiles")
    ).alias("worst")
    leaks = (
        _find_leaks(corpus, benchmark, rules)
        .groupBy(*DOC_KEY)
        .agg(F.count("*").alias("n_items"), worst_leak)
    )
    return unpack_row(
        lookup_join(corpus.rows, spool(leaks), DOC_KEY, "left"),
        contaminated=F.col("n_items").isNotNull(),
        n_items=F.coalesce("n_items", F.lit(0)),
        item_id=F.col("worst.item_id"),
        coverage=F.coalesce("worst.coverage", F.lit(0.0)),
        tiles=F.coalesce("worst.tiles", F.array().cast(TILES_SQL_TYPE)),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return the rows that `flag_contamination` considers clean, with only their original columns."""
    corpus = Corpus.of(docs)
    contaminated_keys = spool(
        _find_leaks(corpus, benchmark, rules).select(*DOC_KEY).distinct()
    )
    return unpack_row(lookup_join(corpus.rows, contaminated_keys, DOC_KEY, "left_anti"))


def unsearched_items(
    benchmark: DataFrame, rules: ContaminationRules = ContaminationRules()
) -> DataFrame:
    """Return the `item_id` and `text` of items too short to distinguish a leak from a chance match."""
    return (
        _tokenize_items(benchmark, rules)
        .filter(F.col("n_bytes") < rules.min_item_bytes)
        .select("item_id", "text")
    )


def _find_leaks(
    corpus: Corpus, benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return one row per (document, item) pair that meets the coverage threshold."""
    texts = corpus.documents.select(*DOC_KEY, valid_utf8("row.text").alias("data"))
    items = spool(_add_seed_weights(spool(_deduplicate_items(benchmark, rules)), rules))
    candidates = lookup_join(
        spool(_find_candidate_pairs(texts, items)),
        items.drop("seeds", "weights"),
        ["item"],
    )
    # Batch the items to limit skew: a document with many candidates is tiled across several tasks.
    batch_id = F.floor(
        F.row_number().over(Window.partitionBy(*DOC_KEY).orderBy("item"))
        / ITEM_BATCH_SIZE
    )
    item_list = F.collect_list(
        F.struct("item_id", "terms", "counted", "width", "needed")
    ).alias("items")
    item_batches = spool(
        candidates.withColumn("lot", batch_id).groupBy(*DOC_KEY, "lot").agg(item_list)
    )
    return _tiled(
        lookup_join(texts, item_batches, DOC_KEY).repartition(*DOC_KEY, "lot"),
        dict(items.dtypes)["item_id"],
    )


def _tokenize_items(benchmark: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Compute each item's `terms`, `n_bytes` and ordered `seeds`. A short item gets one seed spanning all its tokens."""

    def tokenize(texts: pa.Array) -> pa.Array:
        data, starts, stops, offsets = find_term_spans(texts, cut_unspaced=True)
        tokens = arrays.hash_spans(data, starts, stops)
        seeds = [
            arrays.hash_windows(
                item_tokens,
                np.array([0, len(item_tokens)]),
                min(rules.min_match, len(item_tokens) or 1),
            )[1].view(np.int64)
            for item_tokens in np.split(tokens, offsets[1:-1])
        ]
        n_bytes = np.diff(arrays.sizes_to_offsets(stops - starts)[offsets])
        columns = (
            arrays.list_array(tokens.view(np.int64), offsets),
            pa.array(seeds, pa.list_(pa.int64())),
            n_bytes,
        )
        return pa.StructArray.from_arrays(columns, ["terms", "seeds", "n_bytes"])

    tokenized = map_texts(
        tokenize,
        "terms array<bigint>, seeds array<bigint>, n_bytes bigint",
        valid_utf8("text"),
    )
    return benchmark.select("item_id", "text", tokenized.alias("parts")).select(
        "item_id", "text", "parts.*"
    )


def _deduplicate_items(benchmark: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Drop short items, deduplicate the rest by their tokens, and add the `item` hash key and seed `width`."""
    is_short = F.col("n_bytes") < rules.min_item_bytes
    tokenized, (n_short,) = materialize_with_metrics(
        spool, _tokenize_items(benchmark, rules).drop("text"), F.count_if(is_short)
    )
    if n_short:
        warnings.warn(
            f"{n_short} benchmark items are too short to look for; see `unsearched_items`.",
            stacklevel=4,
        )
    deduplicated = (
        tokenized.filter(~is_short)
        .groupBy("terms", "seeds")
        .agg(F.min("item_id").alias("item_id"))
    )
    return deduplicated.withColumns(
        {"item": F.xxhash64("terms"), "width": F.size("terms") - F.size("seeds") + 1}
    )


def _add_seed_weights(items: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Add the `counted` token mask, the number of matches `needed`, and the seed `weights`.

    If a document meets an item's coverage threshold, their shared seed weights sum to at least `needed`. A seed's
    weight is the number of counted tokens it covers, so template seeds have zero weight and are never looked up.
    """

    def compute_weights(
        frequencies: np.ndarray, width: int
    ) -> tuple[np.ndarray, int, np.ndarray]:
        max_frequencies = sliding_window_view(
            np.pad(frequencies, width - 1), width
        ).max(axis=1)
        is_content = max_frequencies < rules.template_items
        if is_content.sum() >= rules.min_match:
            n_required = max(math.ceil(is_content.sum() * rules.min_coverage - 1e-9), 1)
            return (
                is_content,
                n_required,
                sliding_window_view(is_content, width).sum(axis=1),
            )
        # Every token must match, so looking up the rarest one is sufficient.
        is_rarest = np.arange(len(is_content)) == max_frequencies.argmin()
        return (
            np.ones_like(is_content),
            len(is_content),
            len(is_content) * sliding_window_view(is_rarest, width).sum(axis=1),
        )

    def compute_batch_weights(frequencies: pa.Array, widths: pa.Array) -> pa.Array:
        return pa.array(
            map(
                compute_weights,
                frequencies.to_numpy(zero_copy_only=False),
                widths.to_pylist(),
            ),
            ITEM_WEIGHTS_ARROW_TYPE,
        )

    seeds = items.select("item", F.posexplode("seeds").alias("position", "seed"))
    frequencies = spool(
        seeds.groupBy("seed").agg(F.count_distinct("item").alias("frequency"))
    )
    ordered_frequencies = F.sort_array(
        F.collect_list(F.struct("position", "frequency"))
    )["frequency"].alias("frequencies")
    with_frequencies = (
        lookup_join(seeds, frequencies, ["seed"])
        .groupBy("item")
        .agg(ordered_frequencies)
        .join(items, "item")
    )
    schema = "counted array<boolean>, needed bigint, weights array<bigint>"
    with_weights = with_frequencies.withColumn(
        "weighed", map_arrays(compute_batch_weights, schema, "frequencies", "width")
    )
    return with_weights.select(*items.columns, "weighed.*")


def _find_candidate_pairs(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Return candidate (document, `item`) pairs for tiling, with no false negatives."""
    postings = items.selectExpr(
        "item", "needed", "inline(arrays_zip(seeds, weights)) AS (seed, weight)"
    )
    index = spool(
        postings.filter("weight > 0")
        .groupBy("seed", "item", "needed")
        .agg(F.sum("weight").alias("weight"))
    )
    widths = [row.width for row in items.select("width").distinct().collect()]
    shared_seeds = lookup_join(
        spool(_extract_document_seeds(texts, index, widths)), index, ["seed"]
    )
    pair_weights = shared_seeds.groupBy(*DOC_KEY, "item", "needed").agg(
        F.sum("weight").alias("weight")
    )
    return pair_weights.filter("weight >= needed").select(*DOC_KEY, "item")


def _extract_document_seeds(
    texts: DataFrame, index: DataFrame, widths: list[int]
) -> DataFrame:
    """Return each document's distinct seeds of the given widths, pruned by a Bloom filter of the item seeds."""
    bloom_filter = texts.sparkSession.sparkContext.broadcast(_build_bloom_filter(index))

    def find_seeds(batches: Batches) -> Batches:
        for batch in (
            input_batch[row_slice]
            for input_batch in batches
            for row_slice in arrays.iter_slices(input_batch["data"])
        ):
            tokens, offsets = hash_terms(batch["data"], cut_unspaced=True)
            for width in widths:
                starts, seeds = arrays.hash_windows(tokens, offsets, width)
                seeds = seeds.view(np.int64)
                words = bloom_filter.value[seeds >> 32 & len(bloom_filter.value) - 1]
                hits = np.flatnonzero(
                    words >> (seeds >> 20 & 63) & words >> (seeds >> 26 & 63) & 1
                )
                pairs = np.stack(
                    [np.searchsorted(offsets, starts[hits], "right") - 1, seeds[hits]]
                )
                doc_indices, seeds = np.ascontiguousarray(np.unique(pairs, axis=1))
                yield batch.select(DOC_KEY).take(doc_indices).append_column(
                    "seed", seeds
                )

    return map_batches(texts, find_seeds, f"{DOC_KEY_SCHEMA}, seed BIGINT")


def _build_bloom_filter(index: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter in which each indexed seed sets two bits of one 64-bit word."""

    def bit_mask(shift: int) -> Column:
        return F.expr(f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))")

    words = np.zeros(
        min(1 << (4 * index.count()).bit_length(), MAX_BLOOM_FILTER_WORDS), np.int64
    )
    word_index = F.shiftright("seed", 32).bitwiseAND(len(words) - 1)
    indices, masks = (
        index.groupBy(word_index)
        .agg(F.bit_or(bit_mask(20).bitwiseOR(bit_mask(26))))
        .toArrow()
        .columns
    )
    words[indices.to_numpy()] = masks.to_numpy()
    return words


def _tiled(lots: DataFrame, id_type: str) -> DataFrame:
    def tile_items(batches: Batches) -> Batches:
        for input_batch in batches:
            for batch in (
                input_batch[row_slice]
                for row_slice in arrays.iter_slices(input_batch["data"])
            ):
                tokens, offsets = hash_terms(batch["data"], cut_unspaced=True)
                doc_indices = np.repeat(
                    np.arange(len(batch)), batch["items"].value_lengths().to_numpy()
                )
                item_ids, patterns, counted, widths, n_required = (
                    batch["items"].flatten().flatten()
                )
                doc_tokens = np.split(tokens, offsets[1:-1])
                tiles = [
                    find_greedy_tiles(
                        pattern.values.to_numpy().view(np.uint64),
                        doc_tokens[doc_index],
                        width,
                    )
                    for pattern, doc_index, width in zip(
                        patterns, doc_indices, widths.to_pylist()
                    )
                ]
                masks = counted.to_pylist()
                n_covered = np.array(
                    [
                        sum(
                            sum(mask[start : start + length])
                            for start, _, length in item_tiles
                        )
                        for mask, item_tiles in zip(masks, tiles)
                    ]
                )
                coverage = n_covered / list(map(sum, masks))
                columns = [
                    *batch.select(DOC_KEY).take(doc_indices).columns,
                    item_ids,
                    coverage,
                    pa.array(tiles, TILES_ARROW_TYPE),
                ]
                scored_pairs = pa.record_batch(
                    columns, [*DOC_KEY, "item_id", "coverage", "tiles"]
                )
                yield scored_pairs.filter(n_covered >= n_required.to_numpy())

    return map_batches(
        lots,
        tile_items,
        f"{DOC_KEY_SCHEMA}, item_id {id_type}, coverage DOUBLE, tiles {TILES_SQL_TYPE}",
    )
