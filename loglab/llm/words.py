"""Tokenize batches of UTF-8 text into words, terms or BPE pre-tokens."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from loglab.llm.arrays import binary_array, byte_view, find_true_runs, hash_spans

LETTER, NUMBER, SPACE, OTHER = 1, 2, 3, 4
CHARACTER_CLASS = regex.compile(r"(\p{L})|(\p{N})|(\p{White_Space})|(.)", regex.DOTALL)
ASCII_CLASSES = bytes(
    CHARACTER_CLASS.match(chr(code)).lastindex for code in range(128)
).ljust(256, b"\0")
# Scripts written without spaces between words.
UNSPACED_SCRIPT_PATTERN = regex.compile(
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
# Contraction suffixes that form a separate pre-token together with the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 continuation bytes."""
    return (data & 0xC0) == 0x80


def classify_characters(data: np.ndarray) -> np.ndarray:
    """Label each byte with the class of the character it belongs to. The input must be valid UTF-8."""
    classes = np.frombuffer(bytearray(data).translate(ASCII_CLASSES), np.uint8)
    for width, starts, code_points in _iter_multibyte_characters(data):
        class_lookup = np.bincount(code_points).astype(bool).view(np.uint8)
        unique_codes = np.flatnonzero(class_lookup)
        class_lookup[unique_codes] = [
            CHARACTER_CLASS.match(chr(code)).lastindex for code in unique_codes.tolist()
        ]
        for byte_offset in range(width):
            classes[starts + byte_offset] = class_lookup[code_points]
    return classes


def find_term_spans(
    texts: pa.Array, cut_unspaced: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Find terms (lowercased alphanumeric runs) and return the byte buffer, starts, stops and per-text offsets.

    If `cut_unspaced` is set, each letter in a script written without spaces becomes a separate term.
    """
    data, offsets = byte_view(pc.utf8_lower(texts.cast(pa.large_string())))
    boundaries = [offsets]
    for width, starts, code_points in (
        _iter_multibyte_characters(data) if cut_unspaced else ()
    ):
        unspaced_starts = starts[
            np.isin(
                code_points,
                [
                    code
                    for code in np.unique(code_points).tolist()
                    if UNSPACED_SCRIPT_PATTERN.match(chr(code))
                ],
            )
        ]
        boundaries += [unspaced_starts, unspaced_starts + width]
    starts, stops = find_true_runs(
        classify_characters(data) <= NUMBER, np.concatenate(boundaries)
    )
    return data, starts, stops, np.searchsorted(starts, offsets)


def hash_terms(
    texts: pa.Array, cut_unspaced: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the term hashes of all texts, in order, and the per-text offsets."""
    data, starts, stops, offsets = find_term_spans(texts, cut_unspaced)
    return hash_spans(data, starts, stops), offsets


def pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    r"""Split texts into pre-tokens for byte-level BPE and return them with the per-text offsets.

    This is a vectorized equivalent of the standard GPT-2 split pattern:
    `'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+`
    """
    data, offsets = byte_view(texts)
    classes = classify_characters(data)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[offsets] = True
    is_token_boundary = is_text_boundary.copy()
    is_token_boundary[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last character of a whitespace run if text follows. An ASCII space then prefixes the next token.
    is_last_whitespace = (
        (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_text_boundary[1:-1]
    )
    is_prefix_space = is_last_whitespace & (data[:-1] == 0x20)
    is_token_boundary[:-2] |= is_prefix_space
    is_token_boundary[1:-1] &= ~is_prefix_space
    other_whitespace_indices = np.flatnonzero(is_last_whitespace > is_prefix_space)
    for _ in range(2):
        other_whitespace_indices -= is_continuation_byte(data[other_whitespace_indices])
    is_token_boundary[other_whitespace_indices] = True

    apostrophe_indices = np.flatnonzero((data == ord("'")) & is_token_boundary[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophe_indices
        for byte_offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + byte_offset]]
            matches = matches[data[matches + byte_offset] == letter]
        is_token_boundary[matches + 1], is_token_boundary[matches + 1 + len(suffix)] = (
            False,
            True,
        )

    boundaries = np.flatnonzero(is_token_boundary)
    return binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _iter_multibyte_characters(
    data: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (byte width, start offsets, code points) for the 2-, 3- and 4-byte UTF-8 characters."""
    lead_indices = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_indices] >= 0xE0) + (data[lead_indices] >= 0xF0)
    for width in (2, 3, 4):
        starts = lead_indices[widths == width]
        code_points = data[starts].astype(np.int64) & (0x7F >> width)
        for byte_offset in range(1, width):
            code_points = code_points << 6 | data[starts + byte_offset] & 0x3F
        yield width, starts, code_points
