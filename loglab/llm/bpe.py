"""Byte-level BPE that encodes each distinct word in the corpus only once.

A "word" here is a pre-token. Words are deduplicated with a shuffle and encoded into a lookup table,
whose token ids are then joined back to each occurrence. That join is split by frequency: common words
would skew it, so a bounded number of them are broadcast, while all others, regardless of corpus size,
are exploded with their positions and shuffled. Decoding joins against the table of token bytes.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Mapping
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglab.llm import arrays
from loglab.llm.corpus import (
    Batches,
    map_arrays,
    map_batches,
    pack_row,
    eager_shuffle_cleanup,
    unpack_row,
    valid_utf8,
)
from loglab.llm.words import pre_tokenize
from loglab.session import spool, spooled

Ranks = Mapping[bytes, int]

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
COMMON_WORD_BYTES = 16 * 1024 * 1024
MIN_COMMON_COUNT = 8
# A row number in the common-word table is encoded as a head byte plus up to two tail bytes. Indexed by
# tail length, these hold the first row number and the first head byte value of each tier.
TIER_FIRST_ROWS = (0, 128, 96 << 8)
TIER_FIRST_HEADS = np.array([0, 128, 224], np.uint8)
MAX_COMMON_WORDS = (32 << 16) - 1
MAX_TOKEN_TABLE_BYTES = 64 * 1024 * 1024
UNKNOWN_TOKEN = "\N{REPLACEMENT CHARACTER}".encode()
ROW_BATCH_SIZE = 4096
# Concatenation costs far more per row than the join does per token, so pack this many tokens into each row.
TOKENS_PER_ROW = 12


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load the token-to-rank mapping from a `.tiktoken` file; defaults to the 50k file in `TOKENIZER_DIR`."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE), "rb"
    ) as rank_file:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, rank_file))
        }


def encode(
    docs: DataFrame,
    ranks: Ranks,
    common_word_bytes: int = COMMON_WORD_BYTES,
    min_common_count: int = MIN_COMMON_COUNT,
) -> DataFrame:
    """Tokenize each row and return its `doc_id` and `token_ids`, dropping all other columns.

    Special token strings are encoded as ordinary text. Null or empty text produces no ids, invalid
    UTF-8 is treated as U+FFFD, and duplicate rows are preserved. A word is common if it occurs at
    least `min_common_count` times and is among the most frequent words that fit, with their ids, in
    `common_word_bytes`. These thresholds affect performance only, never the result.
    """
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes."
        )
    spark = docs.sparkSession
    texts_df = docs.select("doc_id", valid_utf8("text").alias("data"))
    with eager_shuffle_cleanup(spark), ExitStack() as stack:
        with spooled(_encode_distinct_words(texts_df, ranks)) as words_df:
            is_common = _is_common(words_df, common_word_bytes, min_common_count)
            common_table = (
                words_df.filter(is_common).toArrow().sort_by([("count", "descending")])
            )
            common_words = spark.sparkContext.broadcast(
                common_table.select(["word", "ids"]).combine_chunks()
            )
            layouts_df = spool(
                _build_word_layouts(texts_df, common_words), compression="zstd"
            )
            exploded_df = layouts_df.select(
                "row_id", F.posexplode("rare_words").alias("position", "word")
            )
            joined_df = stack.enter_context(
                spooled(
                    exploded_df.join(words_df.filter(~is_common), "word").drop(
                        "word", "count"
                    )
                )
            )
        ordered_ids = F.sort_array(F.collect_list(F.struct("position", "ids")))["ids"]
        rare_df = spool(
            joined_df.repartition("row_id")
            .groupBy("row_id")
            .agg(ordered_ids.alias("rare_ids"))
        )
    return layouts_df.join(rare_df, "row_id", "left").select(
        "doc_id", _reassemble_token_ids(common_words).alias("token_ids")
    )


def decode(encoded_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Replace each row's `token_ids` with a `decoded` column holding the corresponding bytes.

    A null or empty list decodes to empty bytes, and a null or unknown id to U+FFFD. The token table is
    broadcast, so each row's tokens stay contiguous and are concatenated without a shuffle.
    The job fails if they ever arrive out of order.
    """
    # The placeholder field keeps the struct non-empty when `token_ids` is the only column.
    packed_df = encoded_df.select(
        pack_row().withField("decoded", F.lit(0)).dropFields("token_ids").alias("row"),
        "token_ids",
    )
    chunks_sql = f"transform(sequence(0, size(token_ids), {TOKENS_PER_ROW}), n -> slice(token_ids, n + 1, {TOKENS_PER_ROW}))"
    last_chunk_index = F.expr(
        f"greatest(size(token_ids), 0) DIV {TOKENS_PER_ROW} AS last_run"
    )
    exploded_chunks = F.posexplode_outer(
        F.when(F.size("token_ids") > 0, F.expr(chunks_sql))
    ).alias("run", "ids")
    joined_df = packed_df.select("*", last_chunk_index).select(
        "row", "last_run", exploded_chunks
    )
    tokens_df = build_token_table(encoded_df.sparkSession, ranks)
    positions = range(TOKENS_PER_ROW)
    for n in positions:
        joined_df = joined_df.join(
            F.broadcast(tokens_df.toDF(f"id{n}", f"token{n}")),
            F.get("ids", n) == F.col(f"id{n}"),
            "left",
        )
    fallbacks = (
        F.when(F.size("ids") > n, F.lit(UNKNOWN_TOKEN)).otherwise(F.lit(b""))
        for n in positions
    )
    chunks_df = joined_df.select(
        F.when(F.coalesce("run", F.lit(0)) == 0, F.col("row")).alias("row"),
        F.concat(
            *(F.coalesce(f"token{n}", fallback) for n, fallback in enumerate(fallbacks))
        ).alias("bytes"),
        F.expr("last_run - coalesce(run, 0) AS left"),
    )
    return unpack_row(
        map_batches(
            chunks_df, _concat_pieces, chunks_df.drop("left").schema.toNullable()
        ),
        decoded=F.col("bytes"),
    )


def build_token_table(spark: SparkSession, ranks: Ranks) -> DataFrame:
    """Build the (`token_id`, `token`) lookup table, checking that ranks are unique and it is small enough to broadcast."""
    table = pa.table(
        {
            "token_id": pa.array(ranks.values(), pa.int32()),
            "token": pa.array(ranks.keys(), pa.binary()),
        }
    )
    if table.nbytes > MAX_TOKEN_TABLE_BYTES or len(set(ranks.values())) < len(ranks):
        raise ValueError(
            f"A vocabulary needs distinct ranks and may hold {MAX_TOKEN_TABLE_BYTES} bytes at most."
        )
    return spool(spark.createDataFrame(table).coalesce(1))


def merge_bytes(word: bytes, ranks: Ranks) -> list[int]:
    """Encode one word as token ids, merging the lowest-ranked adjacent pair first and the leftmost on ties."""
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # Segments are indexed by start offset. An end of 0 marks a segment merged into its left neighbour.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, pos, pos + 2)
        for pos in range(size - 1)
        if (rank := get_rank(word[pos : pos + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, stop = heapq.heappop(heap)
        middle = ends[start]
        if 0 < middle < stop and ends[middle] == stop:
            ends[start], ends[middle], prev_starts[stop] = stop, 0, start
            if (
                start
                and (rank := get_rank(word[prev_starts[start] : stop])) is not None
            ):
                heapq.heappush(heap, (rank, prev_starts[start], stop))
            if stop < size and (rank := get_rank(word[start : ends[stop]])) is not None:
                heapq.heappush(heap, (rank, start, ends[stop]))
    return [ranks[word[start:stop]] for start, stop in enumerate(ends) if stop]


def _encode_distinct_words(texts_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Return each distinct `word` in the corpus with its `count` and token `ids`."""
    broadcast_ranks = texts_df.sparkSession.sparkContext.broadcast(dict(ranks))

    def count_words(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                _split_batch_into_words(batch["data"])[0].value_counts().flatten(),
                ["word", "count"],
            )

    def encode_words(words: pa.Array) -> pa.Array:
        local_ranks = broadcast_ranks.value
        return pa.array(
            [merge_bytes(word, local_ranks) for word in words.to_pylist()],
            pa.list_(pa.int32()),
        )

    partial_counts_df = map_batches(
        texts_df.select("data"), count_words, "word BINARY, count BIGINT"
    )
    word_counts_df = partial_counts_df.groupBy("word").agg(
        F.sum("count").alias("count")
    )
    return word_counts_df.withColumn(
        "ids", map_arrays(encode_words, "array<int>", "word")
    )


def _is_common(words_df: DataFrame, byte_budget: int, min_count: int) -> Column:
    """Build a predicate for the most frequent words that fit in `byte_budget`, from a histogram of a few hundred rows."""
    bucket = F.floor(8 * F.log2("count"))
    is_frequent = F.col("count") >= min_count
    word_budget = MAX_COMMON_WORDS
    histogram_df = (
        words_df.filter(is_frequent)
        .groupBy(bucket)
        .agg(F.sum(F.length("word") + 4 * F.size("ids") + 8), F.count("*"))
    )
    for bucket_id, n_bytes, n_words in sorted(histogram_df.collect(), reverse=True):
        byte_budget = byte_budget - n_bytes
        word_budget = word_budget - n_words
        if min(byte_budget, word_budget) < 0:
            return bucket > bucket_id
    return is_frequent


def _build_word_layouts(texts_df: DataFrame, common_words: Broadcast) -> DataFrame:
    """Represent each text as its ordered `rare_words` plus every word's row number in the common-word table.

    The row numbers stay on disk while the rare words are joined, so they are packed into `heads` and `tails`.
    """

    def build_layouts(texts: pa.Array) -> pa.Array:
        words, offsets = _split_batch_into_words(texts)
        row_numbers = _lookup_common_rows(words, common_words)
        has_tail = np.column_stack(
            [row_numbers >= tier_start for tier_start in TIER_FIRST_ROWS[1:]]
        )
        tail_sizes = has_tail[:, 0].view(np.uint8) + has_tail[:, 1]
        heads = (row_numbers >> 8 * tail_sizes).astype(np.uint8) + TIER_FIRST_HEADS[
            tail_sizes
        ]
        tails = row_numbers.astype("<u2").view(np.uint8)[has_tail.ravel()]
        columns = {
            "heads": pa.array(
                map(
                    zstandard.ZstdCompressor(1).compress, np.split(heads, offsets[1:-1])
                ),
                pa.binary(),
            ),
            "tails": arrays.binary_array(
                tails, arrays.sizes_to_offsets(tail_sizes)[offsets]
            ),
            "rare_words": arrays.list_array(
                words.filter(row_numbers == 0).combine_chunks(),
                np.searchsorted(np.flatnonzero(row_numbers == 0), offsets),
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    layout = map_arrays(
        build_layouts, "heads BINARY, tails BINARY, rare_words array<binary>", "data"
    ).alias("layout")
    return texts_df.select("doc_id", layout).select(
        F.monotonically_increasing_id().alias("row_id"), "doc_id", "layout.*"
    )


def _reassemble_token_ids(common_words: Broadcast) -> Column:
    def reassemble(
        all_heads: pa.Array, all_tails: pa.Array, rare_ids: pa.Array
    ) -> pa.Array:
        id_chunks = [*common_words.value["ids"].chunks, rare_ids.flatten()]
        lookup = pa.concat_arrays(
            [chunk.cast(pa.list_(pa.int32())) for chunk in id_chunks]
        )
        decompress = zstandard.ZstdDecompressor().decompress
        rare_offset = len(common_words.value)
        assembled = []
        for batch_slice in arrays.iter_slices(all_heads):
            heads, offsets = arrays.byte_view(
                pa.array(
                    map(decompress, all_heads[batch_slice].to_pylist()), pa.binary()
                )
            )
            has_tail = np.column_stack(
                [heads >= tier_start for tier_start in TIER_FIRST_HEADS[1:]]
            )
            tail_sizes = has_tail[:, 0].view(np.uint8) + has_tail[:, 1]
            tails = np.zeros(len(heads), "<u2")
            tails.view(np.uint8)[has_tail.ravel()] = arrays.byte_view(
                all_tails[batch_slice]
            )[0]
            indices = (
                (heads - TIER_FIRST_HEADS[tail_sizes]).astype(np.int32)
                << 8 * tail_sizes
                | tails
            ) - 1
            # Rare-word ids are sorted by position, so they can be assigned to the placeholders sequentially.
            rare_positions = np.flatnonzero(indices < 0)
            indices[rare_positions], rare_offset = rare_offset + np.arange(
                len(rare_positions)
            ), rare_offset + len(rare_positions)
            ids_by_word = lookup.take(indices)
            assembled.append(
                arrays.list_array(
                    ids_by_word.values, ids_by_word.offsets.to_numpy()[offsets]
                )
            )
        return pa.concat_arrays(assembled)

    return map_arrays(reassemble, "array<int>", "heads", "tails", "rare_ids")


def _split_batch_into_words(texts: pa.Array) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Pre-tokenize a batch and return its words with per-text offsets."""
    words, offsets = zip(
        *(pre_tokenize(texts[batch_slice]) for batch_slice in arrays.iter_slices(texts))
    )
    return pa.chunked_array(words), arrays.sizes_to_offsets(
        np.concatenate(list(map(np.diff, offsets)))
    )


def _lookup_common_rows(words: pa.ChunkedArray, common_words: Broadcast) -> np.ndarray:
    """Return each word's 1-based row number in the common-word table, or 0 for a rare word."""
    indices = pc.index_in(words, value_set=common_words.value["word"].cast(pa.binary()))
    return indices.fill_null(-1).to_numpy().astype("<i4") + 1


def _concat_pieces(batches: Batches) -> Batches:
    """Concatenate `bytes` from each non-null `row` up to the next. `left` holds the row's number of remaining chunks."""
    rows, starts, buffer, remaining = [], [], bytearray(), [0]

    def build_batch(n_rows: int) -> pa.RecordBatch:
        offsets = np.array([*starts, len(buffer)][: n_rows + 1])
        texts = arrays.binary_array(np.frombuffer(bytes(buffer), np.uint8), offsets)
        return pa.record_batch(
            [pa.concat_arrays(rows)[:n_rows], texts], ["row", "bytes"]
        )

    for batch in batches:
        remaining = np.append(remaining[-1], batch["left"])
        is_row_start = np.asarray(batch["row"].is_valid())
        if (remaining[:-1] != np.where(is_row_start, 0, remaining[1:] + 1)).any():
            raise RuntimeError("The pieces of a decoded row did not arrive in order.")
        data, offsets = arrays.byte_view(batch["bytes"])
        first_chunk_indices = pc.indices_nonzero(batch["row"].is_valid())
        rows.append(batch["row"].take(first_chunk_indices))
        starts += (len(buffer) + offsets[first_chunk_indices.to_numpy()]).tolist()
        buffer += data.data
        if starts[-1] > arrays.SLICE_BYTES or len(starts) > ROW_BATCH_SIZE:
            # Keep the last row buffered, since it may continue in the next batch.
            yield build_batch(len(starts) - 1)
            rows, starts, buffer = (
                [pa.concat_arrays(rows)[-1:]],
                [0],
                buffer[starts[-1] :],
            )
    if starts:
        yield build_batch(len(starts))
