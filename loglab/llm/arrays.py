"""NumPy views of Arrow batches, for the work that is done inside a task.

A batch of texts is seen as one buffer of bytes, `data`, and the `offsets` that cut it into texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Kernels keep some tens of bytes per byte of text, so they take a batch in slices of this size.
SLICE_BYTES = 1 << 18
LIMB_BYTES = 8
# Two odd constants with well-mixed bits, from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The `data` and `offsets` of string or binary values without nulls."""
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of `byte_view`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """`values` cut into lists at `offsets`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def iter_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive ranges of whole texts that hold about `size` bytes each."""
    _, offsets = byte_view(texts)
    edges = [*np.flatnonzero(changes(offsets[:-1] // size)).tolist(), len(texts)]
    return map(slice, edges, edges[1:])


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, weight: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by `key` so that no key is split and each weighs about `size`."""
    rest = None
    for batch in batches:
        rest = batch if rest is None else pa.concat_batches([rest, batch])
        starts = np.flatnonzero(changes(rest[key].to_numpy()))
        cuts = starts[
            changes(sizes_to_offsets(rest[weight].to_numpy())[starts] // size)
        ].tolist()
        for start, stop in zip(cuts, cuts[1:]):
            yield rest[start:stop]
        rest = rest[cuts[-1] :] if cuts else None
    if rest is not None:
        yield rest


def changes(values: np.ndarray) -> np.ndarray:
    """Where a run of equal values begins."""
    begins = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=begins[1:])
    return begins


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where pieces of the given sizes begin when laid end to end, followed by their total."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the piece that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of many ranges, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def counts(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The number of true flags in each piece."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def find_true_runs(
    flags: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The starts and stops of the maximal runs of true flags; no run crosses an offset."""
    joined = np.zeros(len(flags) + 1, bool)
    np.logical_and(flags[:-1], flags[1:], out=joined[1:-1])
    joined[offsets] = False
    return np.flatnonzero(flags > joined[:-1]), np.flatnonzero(flags > joined[1:]) + 1


def window_coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Flags for `size` elements, true under each short window that begins at one of `starts`."""
    flags = np.zeros(size, bool)
    for step in range(width):
        flags[starts + step] = True
    return flags


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = values * GOLDEN_RATIO_64
    values ^= values >> np.uint64(32)
    values *= MIX_MULTIPLIER
    return values


def read_limbs(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one integer, padded with zeros at the end."""
    padded = np.concatenate([data, np.zeros(LIMB_BYTES, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of all bytes of each non-empty span."""
    source, sizes = read_limbs(data), stops - starts

    def limb_hashes(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        beyond = (8 * np.maximum(LIMB_BYTES - remaining, 0)).view(np.uint64)
        hashes = mix64(
            (source[positions] << beyond >> beyond)
            + remaining.view(np.uint64) * MIX_MULTIPLIER
        )
        return hashes ^ hashes >> np.uint64(29)

    hashes = limb_hashes(starts, sizes)
    long = np.flatnonzero(sizes > LIMB_BYTES)
    further = (sizes[long] - 1) // LIMB_BYTES
    span = np.repeat(long, further)
    skipped = LIMB_BYTES * concat_ranges(np.ones_like(long), further)
    np.add.at(hashes, span, limb_hashes(starts[span] + skipped, sizes[span] - skipped))
    return hashes


def hash_windows(
    tokens: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The start and Karp-Rabin hash of every window of `width` hashed tokens that lies inside one text."""
    starts = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))
    hashes = np.zeros(max(len(tokens) - width + 1, 0), np.uint64)
    for step in range(width):
        hashes *= GOLDEN_RATIO_64
        hashes += tokens[step : step + len(hashes)]
    return starts, hashes[starts]
