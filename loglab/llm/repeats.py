"""Exact substring deduplication with suffix arrays.

A window is `length` consecutive bytes of one text. The corpus suffixes are partitioned into work units
so that identical windows are co-located, and each unit's suffix array identifies the duplicates.

1. A window's anchor is its minimizer: of its substrings a third as long, the one with the smallest
   hash. Identical windows have identical anchors, so a window whose anchor occurs once is unique and
   is never sent to a work unit.
2. A repeated anchor's bucket (`home`) is the first block of text that contains it. The windows of a
   shared passage are therefore shuffled to the same bucket as a single excerpt.
3. Each task reads its excerpts as eight-byte symbols, aligned with the bucket's block so that identical
   windows have the same symbol boundaries, and sorts the suffixes of these symbols. Windows match if
   their suffixes share a long enough prefix and the few preceding bytes also match. All but the first
   occurrence are duplicates.
4. A skewed bucket is salted into several work units. Each unit emits its first occurrences as
   candidates (`claims`), which are then deduplicated across units by a 128-bit digest.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from loglab.llm import arrays
from loglab.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    Batches,
    Corpus,
    map_arrays,
    map_batches,
    eager_shuffle_cleanup,
    text_bytes,
    unpack_row,
)
from loglab.llm.suffix_array import suffix_array
from loglab.operators import joins
from loglab.session import spool, spooled

DEFAULT_WINDOW_LENGTH = 100
MAX_WINDOW_LENGTH = 1 << 15
UNIT_BYTES = 1 << 19
BLOCK_BITS = 12
WINDOWS_PER_EXCERPT = 1 << 16
SYMBOL_BYTES = 8
# Work units are batched up to this size for sorting, which needs about 20 bytes of memory per input byte.
SORT_BYTES = 1 << 21
TILE_BITS = 16
SPANS_SQL_TYPE = "array<struct<start: int, stop: int>>"
RANGE_COLUMNS = (*DOC_KEY, "start", "stop")
RANGE_SCHEMA = f"{DOC_KEY_SCHEMA}, start INT, stop INT"
# The first occurrence of a window within a salted work unit: the two halves of its digest, and its position.
CANDIDATE_DTYPE = np.dtype(
    [
        ("high", "<u8"),
        ("low", "<u8"),
        ("doc", "<i8"),
        ("variant", "<i8"),
        ("start", "<i4"),
    ]
)


def find_repeats(
    docs: DataFrame, length: int = DEFAULT_WINDOW_LENGTH, unit_bytes: int = UNIT_BYTES
) -> DataFrame:
    """Add `spans` to every row: the maximal byte ranges covered by windows that have an earlier occurrence.

    Occurrences are ordered by `doc_id`, then by byte offset; windows may overlap but never cross
    documents. Null, empty and short texts have no spans. Duplicate rows count as one document and
    are not matched against each other. Different texts with the same id are ordered by a hash, and
    null ids sort last.
    """
    rows = _with_spans(docs, length, unit_bytes)
    return unpack_row(rows, spans=F.coalesce("spans", F.array().cast(SPANS_SQL_TYPE)))


def remove_repeats(
    docs: DataFrame, length: int = DEFAULT_WINDOW_LENGTH, unit_bytes: int = UNIT_BYTES
) -> DataFrame:
    """Remove the spans found by `find_repeats` from each row's `text`.

    A partially covered character is removed entirely, so texts remain valid UTF-8. Texts without spans,
    including nulls, are unchanged, and a fully duplicated text becomes empty.
    """
    rows = _with_spans(docs, length, unit_bytes)
    return unpack_row(
        rows,
        text=cut_spans(F.col("row.text"), F.col("spans"), whole_characters=True).cast(
            "string"
        ),
    )


def cut_spans(text: Column, spans: Column, whole_characters: bool = False) -> Column:
    """Return the bytes of `text` with `spans` removed. The spans must be sorted."""

    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        results = []
        for data, text_spans in zip(texts.to_pylist(), span_lists.to_pylist()):
            if data is None:
                results.append(None)
                continue
            bounds = [
                0,
                *(
                    bound
                    for span in text_spans
                    for bound in (span["start"], span["stop"])
                ),
                len(data),
            ]
            segments = [
                data[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
            ]
            if whole_characters:
                segments = [
                    segment.decode(errors="ignore").encode() for segment in segments
                ]
            results.append(b"".join(segments))
        return pa.array(results, pa.binary())

    data = text.cast("binary")
    return F.coalesce(
        map_arrays(remove_spans, "BINARY", F.when(F.size(spans) > 0, data), spans), data
    )


def _with_spans(docs: DataFrame, length: int, unit_bytes: int) -> DataFrame:
    if not SYMBOL_BYTES <= length <= MAX_WINDOW_LENGTH:
        raise ValueError(
            f"A window holds {SYMBOL_BYTES} to {MAX_WINDOW_LENGTH} bytes, not {length}."
        )
    corpus = Corpus.of(docs)
    texts = corpus.documents.select(*DOC_KEY, text_bytes("row.text").alias("data"))
    with eager_shuffle_cleanup(docs.sparkSession), spooled(
        _assign_anchor_buckets(texts, length)
    ) as anchor_buckets:
        with spooled(_route_windows(texts, anchor_buckets, length)) as routes:
            excerpts = _extract_excerpts(
                texts, _assign_work_units(routes, length, unit_bytes), length
            )
            repeats = _find_repeated_windows(excerpts, length).withColumn(
                "stop", F.col("stop") + (length - 1)
            )
            sorted_spans = F.sort_array(F.collect_list(F.struct("start", "stop")))
            spans = spool(
                _merge_ranges(repeats, DOC_KEY)
                .groupBy(*DOC_KEY)
                .agg(sorted_spans.alias("spans"))
            )
    return joins.lookup_join(corpus.rows, spans, DOC_KEY, "left")


def _assign_anchor_buckets(texts: DataFrame, length: int) -> DataFrame:
    """Return each repeated anchor with `home`, which packs the position id and phase of its first occurrence.

    Position ids may collide, which only merges their blocks into one bucket.
    """
    first_position = F.min(
        F.expr("shiftleft(shiftleft(doc, 28) ^ variant ^ start, 3) + phase")
    )
    anchor_stats = (
        _extract_anchors(texts, length)
        .groupBy("anchor")
        .agg(first_position.alias("home"), F.sum("places").alias("places"))
    )
    return anchor_stats.filter("places > 1").select("anchor", "home")


def _route_windows(
    texts: DataFrame, anchor_buckets: DataFrame, length: int
) -> DataFrame:
    """Return size-limited window ranges per document and bucket, with their symbol alignment (`phase`)."""
    sample = _extract_anchors(texts.sample(joins.SAMPLE_FRACTION, seed=0), length)
    anchor_ranges = joins.salted_join(
        _extract_anchors(texts, length).drop("places"),
        anchor_buckets,
        ["anchor"],
        sample=sample,
    )
    bucket = F.shiftright("home", 3 + BLOCK_BITS)
    phase = F.expr("int(phase - (home & 7)) & 7")
    aligned = anchor_ranges.withColumns({"home": bucket, "phase": phase})
    chunks = _merge_ranges(aligned, [*DOC_KEY, "home", "phase"]).withColumn(
        "start", F.expr(f"explode(sequence(start, stop - 1, {WINDOWS_PER_EXCERPT}))")
    )
    return chunks.withColumn(
        "stop", F.expr(f"start + least(stop - start, {WINDOWS_PER_EXCERPT})")
    )


def _assign_work_units(routes: DataFrame, length: int, unit_bytes: int) -> DataFrame:
    """Collect `routes` per document, each with its work `unit` and its bucket's salt count (`salts`)."""
    n_salts = F.ceil(
        F.sum(F.col("stop") - F.col("start") + (length - 1)) / unit_bytes
    ).alias("salts")
    salted = joins.lookup_join(
        routes,
        routes.groupBy("home").agg(n_salts).filter("salts > 1"),
        ["home"],
        "left",
    )
    unit = F.xxhash64("home", F.pmod(F.xxhash64(*DOC_KEY, "start"), "salts"))
    route = F.struct("start", "stop", "phase", "home", "salts", unit.alias("unit"))
    return (
        salted.fillna({"salts": 1})
        .groupBy(*DOC_KEY)
        .agg(F.collect_list(route).alias("routes"))
    )


def _extract_excerpts(texts: DataFrame, routes: DataFrame, length: int) -> DataFrame:
    def slice_excerpts(batches: Batches) -> Batches:
        for batch in batches:
            data, offsets = arrays.byte_view(batch["data"])
            text_ids, route_fields = (
                pc.list_parent_indices(batch["routes"]),
                batch["routes"].flatten().flatten(),
            )
            starts, stops = (
                offsets[text_ids.to_numpy()] + bound.to_numpy()
                for bound in route_fields[:2]
            )
            buffer = data.tobytes()
            excerpts = [
                buffer[a : b + length - 1]
                for a, b in zip(starts.tolist(), stops.tolist())
            ]
            columns = [
                *batch.select(DOC_KEY).take(text_ids).columns,
                *route_fields,
                pa.array(excerpts, pa.binary()),
            ]
            yield pa.record_batch(
                columns, [*RANGE_COLUMNS, "phase", "home", "salts", "unit", "data"]
            )

    schema = f"{RANGE_SCHEMA}, phase INT, home BIGINT, salts BIGINT, unit BIGINT, data BINARY"
    return map_batches(texts.join(routes, list(DOC_KEY)), slice_excerpts, schema)


def _find_repeated_windows(excerpts: DataFrame, length: int) -> DataFrame:
    """Return ranges of start offsets for the windows that have an earlier occurrence."""

    def process_work_units(batches: Batches) -> Batches:
        for batch in arrays.rebatch_by_key(batches, "unit", "size", SORT_BYTES):
            yield from _classify_windows(
                batch.sort_by([(name, "ascending") for name in (*DOC_KEY, "start")]),
                length,
            )

    work_units = (
        excerpts.repartition("unit")
        .sortWithinPartitions("unit")
        .withColumn("size", F.length("data"))
    )
    classified = map_batches(
        work_units, process_work_units, f"{RANGE_SCHEMA}, venue BIGINT, claims BINARY"
    )
    repartitioned = classified.repartition("venue").sortWithinPartitions("venue")
    return map_batches(
        repartitioned.withColumn("size", F.length("claims") + CANDIDATE_DTYPE.itemsize),
        _resolve_candidates,
        RANGE_SCHEMA,
    )


def _resolve_candidates(batches: Batches) -> Batches:
    """Yield the confirmed duplicates, plus the candidates that have an earlier occurrence in another work unit."""
    for batch in arrays.rebatch_by_key(batches, "venue", "size", SORT_BYTES):
        data, offsets = arrays.byte_view(batch["claims"])
        yield batch.select(RANGE_COLUMNS).filter(np.diff(offsets) == 0)

        candidates = data.view(CANDIDATE_DTYPE)
        candidates = candidates[
            np.lexsort([candidates[name] for name in reversed(CANDIDATE_DTYPE.names)])
        ]
        is_first = arrays.changes(candidates["high"]) | arrays.changes(
            candidates["low"]
        )
        duplicates = candidates[
            candidates != candidates[is_first][is_first.cumsum() - 1]
        ]
        yield pa.record_batch(
            [
                *(duplicates[name].copy() for name in (*DOC_KEY, "start")),
                duplicates["start"] + 1,
            ],
            RANGE_COLUMNS,
        )


def _classify_windows(excerpts: pa.RecordBatch, length: int) -> Batches:
    """Yield runs of duplicate windows, then the candidates from salted units, packed by shuffle key (`venue`).

    `excerpts` must be sorted in corpus order.
    """
    doc, variant, start, stop = (excerpts[name].to_numpy() for name in RANGE_COLUMNS)
    phase, bucket, n_salts = (
        excerpts[name].to_numpy() for name in ("phase", "home", "salts")
    )
    left_pads = (start - phase) % SYMBOL_BYTES
    padded = [
        bytes(left_pad) + text + bytes(-(left_pad + len(text)) % SYMBOL_BYTES)
        for left_pad, text in zip(left_pads.tolist(), excerpts["data"].to_pylist())
    ]
    buffer = b"".join(padded)
    sizes = np.array(list(map(len, padded)))
    offsets = arrays.sizes_to_offsets(sizes)
    # Adding an excerpt's shift converts a buffer offset to a document offset.
    shifts = start - left_pads - offsets[:-1]
    deltas = np.zeros(len(buffer), np.int8)
    deltas[start - shifts], deltas[stop - shifts] = 1, -1
    is_window_start = deltas.cumsum(dtype=np.int8).view(bool)
    doc_ranks = np.cumsum(arrays.changes(doc) | arrays.changes(variant))
    corpus_positions = ((doc_ranks << 32) + shifts).repeat(
        sizes // SYMBOL_BYTES
    ) + np.arange(0, len(buffer), SYMBOL_BYTES)
    is_duplicate = _flag_duplicate_windows(
        np.frombuffer(buffer, np.uint8), is_window_start, corpus_positions, length
    )

    def build_batch(
        starts: np.ndarray,
        stops: np.ndarray,
        shuffle_keys: np.ndarray,
        payloads: pa.Array,
    ) -> pa.RecordBatch:
        excerpt_ids = np.searchsorted(offsets, starts, "right") - 1
        bounds = [
            pa.array(bound + shifts[excerpt_ids], pa.int32())
            for bound in (starts, stops)
        ]
        return pa.record_batch(
            [doc[excerpt_ids], variant[excerpt_ids], *bounds, shuffle_keys, payloads],
            [*RANGE_COLUMNS, "venue", "claims"],
        )

    starts, stops = arrays.find_true_runs(is_duplicate, offsets)
    yield build_batch(starts, stops, starts, pa.repeat(b"", len(starts)))

    starts = np.flatnonzero(
        (n_salts > 1).repeat(sizes) & (is_window_start > is_duplicate)
    )
    excerpt_ids = np.searchsorted(offsets, starts, "right") - 1
    candidates = np.empty(len(starts), CANDIDATE_DTYPE)
    digests = np.fromiter(
        (xxh3_128_digest(buffer[pos : pos + length]) for pos in map(int, starts)),
        "S16",
        len(starts),
    )
    candidates["high"], candidates["low"] = digests.view("<u8").reshape(-1, 2).T
    candidates["doc"], candidates["variant"], candidates["start"] = (
        doc[excerpt_ids],
        variant[excerpt_ids],
        starts + shifts[excerpt_ids],
    )
    # A bucket has as many shuffle keys as work units, so each key gets about as many candidates as one unit emits.
    shuffle_keys = (
        arrays.mix64(bucket.view(np.uint64)).view(np.int64)[excerpt_ids]
        + candidates["low"].view(np.int64) % n_salts[excerpt_ids]
    )
    order = shuffle_keys.argsort()
    group_starts = np.flatnonzero(arrays.changes(shuffle_keys[order]))
    payloads = arrays.binary_array(
        candidates[order].view(np.uint8),
        np.append(group_starts, len(order)) * CANDIDATE_DTYPE.itemsize,
    )
    yield build_batch(
        starts[order[group_starts]],
        starts[order[group_starts]],
        shuffle_keys[order[group_starts]],
        payloads,
    )


def _flag_duplicate_windows(
    data: np.ndarray,
    is_window_start: np.ndarray,
    corpus_positions: np.ndarray,
    length: int,
) -> np.ndarray:
    """Flag windows that match an earlier window with the same symbol alignment.

    Windows are ordered by the corpus position of their first whole symbol.
    """
    symbols = data.view(">u8").astype(np.uint64)
    order = suffix_array(symbols)
    suffix_starts = SYMBOL_BYTES * order.astype(np.int64)
    corpus_positions = corpus_positions[order]
    lcp = _common_prefix_lengths(data, suffix_starts, length)

    # Byte-reverse the symbol before each suffix so that sorting groups symbols with the same trailing bytes.
    prev_symbols = symbols[order - 1].byteswap()
    prev_order = prev_symbols.argsort()
    prev_symbols = prev_symbols[prev_order]
    prefix_ids = np.empty(len(order), np.int64)

    is_duplicate = np.zeros(len(data), bool)
    for prefix_len in range(SYMBOL_BYTES):
        prefix_ids[prev_order] = arrays.changes(
            prev_symbols >> np.uint64(8) >> np.uint64(56 - 8 * prefix_len)
        ).cumsum()
        group_ids = (lcp < length - prefix_len).cumsum() << 32 | prefix_ids
        windows = np.flatnonzero(is_window_start[suffix_starts - prefix_len])
        windows = windows[group_ids[windows].argsort(kind="stable")]
        group_starts = np.flatnonzero(arrays.changes(group_ids[windows]))
        earliest = np.minimum.reduceat(corpus_positions[windows], group_starts).repeat(
            np.diff(group_starts, append=len(windows))
        )
        is_duplicate[
            suffix_starts[windows[corpus_positions[windows] > earliest]] - prefix_len
        ] = True
    return is_duplicate


def _common_prefix_lengths(
    data: np.ndarray, suffix_starts: np.ndarray, limit: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor, capped at `limit` bytes."""
    prefixes = sliding_window_view(np.pad(data, (0, limit)), limit + 1)
    step = max(arrays.SLICE_BYTES // limit, 1)
    lcp = np.zeros(len(suffix_starts), np.int32)
    for begin in range(1, len(suffix_starts), step):
        rows = prefixes[suffix_starts[begin - 1 : begin + step]]
        mismatches = rows[1:] != rows[:-1]
        mismatches[:, limit] = True
        lcp[begin : begin + step] = mismatches.argmax(axis=1)
    return lcp


def _extract_anchors(texts: DataFrame, length: int) -> DataFrame:
    """Return ranges of consecutive windows that share an `anchor`, with its occurrence count (`places`).

    `phase` is an occurrence's offset modulo the symbol size. A range has one row per distinct phase.
    """

    def find_anchors(batches: Batches) -> Batches:
        step = (1 << TILE_BITS) - length
        for batch in batches:
            data, offsets = arrays.byte_view(batch["data"])
            for begin in range(0, len(data) - length + 1, step):
                text_ids, anchors, *int_fields = _compute_anchor_ranges(
                    data[begin:][: step + length - 1], offsets - begin, length
                )
                columns = [
                    *batch.select(DOC_KEY).take(text_ids).columns,
                    anchors,
                    *(field.astype(np.int32) for field in int_fields),
                ]
                yield pa.record_batch(
                    columns, [*DOC_KEY, "anchor", "start", "stop", "places", "phase"]
                )

    return map_batches(
        texts,
        find_anchors,
        f"{DOC_KEY_SCHEMA}, anchor BIGINT, start INT, stop INT, places INT, phase INT",
    )


def _compute_anchor_ranges(
    tile: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    width = max(length // 3, 1)
    hashes = _hash_substrings(tile, width)
    # Pack the position into the low bits so that a window's minimum hash also gives its location.
    position_mask = np.uint64((1 << TILE_BITS) - 1)
    minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    for step in _iter_doubling_shifts(1, length - width + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])

    start_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    is_range_start = arrays.changes(minimizers)
    for bounds in (offsets, start_limits):
        is_range_start[
            bounds[
                np.searchsorted(bounds, 0) : np.searchsorted(bounds, len(minimizers))
            ]
        ] = True
    starts = np.flatnonzero(is_range_start)
    stops = np.append(starts[1:], len(minimizers))
    text_ids = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts < start_limits[text_ids]
    starts = starts[in_bounds]
    stops = stops[in_bounds]
    text_ids = text_ids[in_bounds]
    positions = (minimizers[starts] & position_mask).view(np.int64)
    anchors = hashes[positions].view(np.int64)
    phase_bits = 1 << (positions - offsets[text_ids]) % SYMBOL_BYTES

    run_starts = np.flatnonzero(arrays.changes(anchors) | arrays.changes(text_ids))
    phase_masks = np.bitwise_or.reduceat(phase_bits, run_starts).astype(np.uint8)
    runs, phases = np.divmod(
        np.flatnonzero(np.unpackbits(phase_masks, bitorder="little")), SYMBOL_BYTES
    )
    counts = np.diff(run_starts, append=len(starts))[runs]
    run_starts = run_starts[runs]
    base = offsets[text_ids[run_starts]]
    return (
        text_ids[run_starts],
        anchors[run_starts],
        starts[run_starts] - base,
        stops[run_starts + counts - 1] - base,
        counts,
        phases,
    )


def _hash_substrings(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every substring of `width` bytes."""
    initial_width = min(width, arrays.LIMB_BYTES)
    hashes = arrays.read_limbs(data)[: len(data) - initial_width + 1] & np.uint64(
        256**initial_width - 1
    )
    for step in _iter_doubling_shifts(initial_width, width):
        hashes = arrays.mix64(hashes[:-step]) + hashes[step:]
    return arrays.mix64(hashes)


def _iter_doubling_shifts(width: int, target: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding window from `width` to `target` by combining it with a shifted copy."""
    while width < target:
        yield min(width, target - width)
        width *= 2


def _merge_ranges(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent [`start`, `stop`) ranges within each key."""
    window_spec = Window.partitionBy(*keys).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_range_start = F.when(
        F.col("start") > F.coalesce(prev_max_stop, F.lit(-1)), F.col("start")
    )
    merged_start = F.max("opening").over(
        window_spec.rowsBetween(Window.unboundedPreceding, 0)
    )
    marked = ranges.select(*keys, "start", "stop", new_range_start.alias("opening"))
    return (
        marked.select(*keys, merged_start.alias("start"), "stop")
        .groupBy(*keys, "start")
        .agg(F.max("stop").alias("stop"))
    )
