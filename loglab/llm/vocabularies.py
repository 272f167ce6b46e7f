"""Pretrained tokenizers and a caching encoder that tokenizes repeated words only once per task."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tokenizers

from loglab.llm import arrays
from loglab.llm.words import SPACE, classify_characters

TOKEN_IDS_TYPE = pa.list_(pa.int32())
# Vocabularies are broadcast, along with a token-pair table that has at most one row per token byte.
MAX_FILE_BYTES = 32 * 1024 * 1024
REMEMBERED_BYTES = 48 * 1024 * 1024
WORDS_PER_BATCH = 2048
WORDS_PER_LINE = 32

# Bytes that a byte-level vocabulary maps to themselves. All others map to code points starting at U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
SPACE_AFTER_WORD = regex.compile(r"\P{White_Space} ")


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer `file` and its `tokens` as bytes, indexed by token id."""

    file: bytes
    tokens: pa.Array
    is_sentencepiece: bool

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Vocabulary:
        """Load a byte-level `.json` or SentencePiece `.model` file from `folder` (default: `TOKENIZER_DIR`)."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        if (
            path.suffix not in (".json", ".model")
            or path.stat().st_size > MAX_FILE_BYTES
        ):
            raise ValueError(
                f"{path} is not a .json or .model file of at most {MAX_FILE_BYTES} bytes."
            )
        file_bytes = path.read_bytes()
        is_sentencepiece = path.suffix == ".model"
        tokens = (
            _load_sentencepiece_tokens(file_bytes)
            if is_sentencepiece
            else _load_byte_level_tokens(file_bytes)
        )
        return cls(file_bytes, pa.array(tokens, pa.binary()), is_sentencepiece)

    def spans_words(self) -> bool:
        """Return whether any token crosses a word boundary, i.e. contains a space after non-whitespace."""
        return any(
            SPACE_AFTER_WORD.search(token.decode(errors="replace"))
            for token in self.tokens.to_pylist()
        )

    def encoder(self) -> Callable[[list[str]], list[list[int]]]:
        """Return a batch encoder for texts with a leading space. Special tokens are treated as plain text."""
        if self.is_sentencepiece:
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.file)
            # Strip the leading space, since SentencePiece adds its own.
            return lambda texts: processor.encode(
                [text[1:] for text in texts], num_threads=1
            )
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.file)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]


class WordEncoder:
    """Encodes texts with multiple vocabularies, caching the token ids of each word.

    Texts are split before the space that follows each word. Tokens in typical vocabularies never
    cross these boundaries, so a text's token ids are the concatenation of its words' ids.
    If `whole_texts` is set, each text is treated as a single word.
    """

    def __init__(self, vocabularies: Sequence[Vocabulary], whole_texts: bool) -> None:
        self.vocabularies = vocabularies
        self.whole_texts = whole_texts
        self.encoders = [vocabulary.encoder() for vocabulary in vocabularies]
        self.known = self._encoded(pa.array([], pa.binary()))

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        """Return token id lists per vocabulary. A text that fails to round-trip in any of them gets empty lists in all."""
        words, offsets = self._words(texts)
        dict_encoded = pc.dictionary_encode(words)
        cache_indices = self._rows_of(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        is_lossy = self.known["is_lossy"].to_numpy(zero_copy_only=False)[cache_indices]
        word_counts = np.diff(offsets) * (arrays.counts(is_lossy, offsets) == 0)
        cache_indices, offsets = cache_indices[
            arrays.concat_ranges(offsets[:-1], word_counts)
        ], arrays.sizes_to_offsets(word_counts)
        word_token_ids = (ids.take(cache_indices) for ids in self.known.columns[2:])
        return [
            arrays.list_array(ids.values, ids.offsets.to_numpy()[offsets])
            for ids in word_token_ids
        ]

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = arrays.byte_view(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self.whole_texts:
            is_boundary[1:-1] = (data[1:] == 0x20) & (
                classify_characters(data)[:-1] != SPACE
            )
            # SentencePiece would treat a lone space as empty text, so keep a trailing space with the last word.
            is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return arrays.binary_array(data, boundaries), np.searchsorted(
            boundaries, offsets
        )

    def _rows_of(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's row index in the `known` cache, encoding and appending any cache misses."""
        if self.known.nbytes > REMEMBERED_BYTES:
            # Frequent words are cached early, so evict the second half.
            self.known = self.known[: len(self.known) // 2]
        word_indices = (
            pc.index_in(self.known["word"], value_set=distinct_words)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.known) + np.arange(len(new_words))
        new_batches = [
            self._encoded(new_words[start : start + WORDS_PER_BATCH])
            for start in range(0, len(new_words), WORDS_PER_BATCH)
        ]
        self.known = pa.concat_batches([self.known, *new_batches])
        return cache_indices

    def _encoded(self, words: pa.Array) -> pa.RecordBatch:
        """Encode words into rows for the `known` cache, joining them into lines to amortize tokenizer call overhead."""
        data, offsets = arrays.byte_view(words)
        is_line_break = (
            np.arange(len(offsets)) % (1 if self.whole_texts else WORDS_PER_LINE) == 0
        )
        # Break after trailing whitespace, which would otherwise merge with the next word's leading whitespace.
        is_line_break[1:] |= classify_characters(data)[offsets[1:] - 1] == SPACE
        is_line_break[-1] = True
        lines = (
            arrays.binary_array(data, offsets[is_line_break])
            .cast(pa.string())
            .to_pylist()
        )

        id_columns = []
        is_lossy = pa.repeat(False, len(words))
        for vocabulary, encode in zip(self.vocabularies, self.encoders):
            ids = pa.array(encode(lines), TOKEN_IDS_TYPE).values
            decoded_bytes, token_offsets = arrays.byte_view(vocabulary.tokens.take(ids))
            if np.array_equal(decoded_bytes, data):
                word_token_ids = arrays.list_array(
                    ids, np.searchsorted(token_offsets, offsets)
                )
            else:
                word_token_ids = pa.array(
                    encode(words.cast(pa.string()).to_pylist()), TOKEN_IDS_TYPE
                )
                tokens = pa.ListArray.from_arrays(
                    word_token_ids.offsets,
                    vocabulary.tokens.take(word_token_ids.values),
                )
                is_lossy = pc.or_(
                    is_lossy, pc.not_equal(pc.binary_join(tokens, b""), words)
                )
            id_columns.append(word_token_ids)
        return pa.record_batch(
            [words, is_lossy, *id_columns],
            ["word", "is_lossy", *map(str, range(len(id_columns)))],
        )


def _load_byte_level_tokens(file_bytes: bytes) -> list[bytes]:
    if (json.loads(file_bytes).get("decoder") or {}).get("type") != "ByteLevel":
        raise ValueError("Only a byte-level vocabulary can be read from a .json file.")
    non_printable_bytes = sorted(set(range(256)).difference(PRINTABLE_BYTES))
    char_to_byte = {chr(value): value for value in PRINTABLE_BYTES} | {
        chr(code_point): value
        for code_point, value in enumerate(non_printable_bytes, 256)
    }
    token_to_id = tokenizers.Tokenizer.from_buffer(file_bytes).get_vocab()
    tokens = [b""] * (max(token_to_id.values()) + 1)
    for token, token_id in token_to_id.items():
        tokens[token_id] = (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
    return tokens


def _load_sentencepiece_tokens(file_bytes: bytes) -> list[bytes]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=file_bytes)
    return [
        (
            bytes.fromhex(piece[3:-1])
            if processor.is_byte(token_id)
            else piece.replace(SPACE_MARK, " ").encode()
        )
        for token_id, piece in enumerate(
            map(processor.id_to_piece, range(processor.get_piece_size()))
        )
    ]
