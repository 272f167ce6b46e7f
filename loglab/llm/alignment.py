"""Align the tokens that two tokenizers, A and B, produce for the same texts.

A text is split into groups at the byte offsets where both tokenizers end a token. A link is a pair
of tokens that end at the same offset. Link counts over a corpus identify the best match in A for
each token of B, which is needed to distill a model or transfer its embeddings to a new vocabulary.

Processing is vectorized over Arrow columns: id lists are flattened with their parent indices, a
segmented cumulative sum gives each token's end offset, and a hash join on document and end offset
finds the links. Links are pre-aggregated in each task, so Spark shuffles partial counts, not tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglab.llm import arrays
from loglab.llm.corpus import (
    Batches,
    map_arrays,
    map_batches,
    pack_row,
    text_bytes,
    unpack_row,
)
from loglab.llm.vocabularies import Vocabulary, WordEncoder
from loglab.session import spool

ALIGNMENT_COLUMNS = ("a_ids", "b_ids", "a_sizes", "b_sizes")
PAIR_KEY = ["a_id", "b_id"]
# Small row groups limit reader memory: a batch can otherwise hold thousands of rows, each with thousands of ids.
TOKEN_WRITE_OPTIONS = {"parquet.block.size": str(2 * 1024 * 1024)}


def align_tokens(
    docs: DataFrame, a_vocab: Vocabulary, b_vocab: Vocabulary
) -> DataFrame:
    """Tokenize each full text with a leading space, adding `a_ids`, `b_ids` and their alignment groups.

    `a_sizes` and `b_sizes` hold the token count of each group; the last token on each side forms its link.
    All four lists are empty if the text is null, empty or invalid UTF-8, or if either side's tokens
    do not reproduce it exactly. Duplicate rows are each aligned, and other columns are preserved
    unless they have one of these names. No shuffle is required.
    """
    # Broadcast plain values, because the executors that unpickle them may not have this package installed.
    broadcast_vocabs = docs.sparkSession.sparkContext.broadcast(
        [vars(a_vocab), vars(b_vocab)]
    )
    whole_texts, encoder = a_vocab.spans_words() or b_vocab.spans_words(), None

    def align_batch(texts: pa.Array) -> pa.Array:
        # Each task has its own copy of this closure, and therefore its own encoder.
        nonlocal encoder
        encoder = encoder or WordEncoder(
            [Vocabulary(**fields) for fields in broadcast_vocabs.value], whole_texts
        )
        id_lists, lengths = encoder.encode(texts), [
            pc.binary_length(vocab.tokens) for vocab in encoder.vocabularies
        ]
        sizes = [
            compute_group_sizes([ids[chunk] for ids in id_lists], lengths)
            for chunk in arrays.iter_slices(texts)
        ]
        return pa.StructArray.from_arrays(
            [*id_lists, *map(pa.concat_arrays, zip(*sizes))], ALIGNMENT_COLUMNS
        )

    prefixed_text = F.when(
        (F.col("text") != "") & F.is_valid_utf8("text"), F.concat(F.lit(" "), "text")
    )
    alignment = map_arrays(
        align_batch,
        ", ".join(f"{name} array<int>" for name in ALIGNMENT_COLUMNS),
        text_bytes(prefixed_text),
    )
    return unpack_row(
        docs.select(pack_row(), alignment.alias("lists")),
        **{name: F.col("lists")[name] for name in ALIGNMENT_COLUMNS},
    )


def materialize_alignment(aligned: DataFrame) -> DataFrame:
    """Materialize aligned rows to shared storage so that counting and scoring do not repeat tokenization."""
    return spool(aligned, **TOKEN_WRITE_OPTIONS)


def count_links(aligned: DataFrame) -> DataFrame:
    """Return the `count` of each linked (`a_id`, `b_id`) pair across all rows, including duplicates.

    `is_best` marks the pairs with the highest count for their `b_id`, including ties. One token in a link
    is always a suffix of the other, so the output size is bounded by the vocabularies regardless of corpus size.
    """

    def count_pairs(batches: Batches) -> Batches:
        running_counts = []
        for batch in batches:
            batch_counts = (
                _extract_links(*batch.columns)
                .group_by(PAIR_KEY, use_threads=False)
                .aggregate([([], "count_all")])
            )
            combined = pa.concat_tables(
                [*running_counts, batch_counts.rename_columns([*PAIR_KEY, "count"])]
            )
            totals = combined.group_by(PAIR_KEY, use_threads=False).aggregate(
                [("count", "sum")]
            )
            running_counts = [totals.rename_columns([*PAIR_KEY, "count"])]
        for table in running_counts:
            yield from table.to_batches()

    partial_counts = map_batches(
        aligned.select(*ALIGNMENT_COLUMNS),
        count_pairs,
        "a_id INT, b_id INT, count BIGINT",
    )
    counts = partial_counts.groupBy(*PAIR_KEY).agg(F.sum("count").alias("count"))
    return counts.withColumn(
        "is_best", F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add `n_best`, the number of a row's links marked `is_best`, and `count_sum`, the total count of all its links.

    `counts` is the output of `count_links` on this or another corpus. Missing pairs count as 0.
    """
    broadcast_counts = aligned.sparkSession.sparkContext.broadcast(
        counts.select(*PAIR_KEY, "is_best", "count").toArrow()
    )

    def score_batch(*alignment_arrays: pa.Array) -> pa.Array:
        matched = _extract_links(*alignment_arrays).join(
            broadcast_counts.value, PAIR_KEY, join_type="inner", use_threads=False
        )
        totals = matched.group_by("doc", use_threads=False).aggregate(
            [("is_best", "sum"), ("count", "sum")]
        )
        scores = np.zeros((2, len(alignment_arrays[0])), np.int64)
        for column, name in zip(scores, ("is_best_sum", "count_sum")):
            column[totals["doc"].to_numpy()] = totals[name].to_numpy()
        return pa.StructArray.from_arrays(list(scores), ["n_best", "count_sum"])

    scored = aligned.select(
        pack_row(),
        map_arrays(
            score_batch, "n_best BIGINT, count_sum BIGINT", *ALIGNMENT_COLUMNS
        ).alias("scores"),
    )
    return unpack_row(
        scored, n_best=F.col("scores.n_best"), count_sum=F.col("scores.count_sum")
    )


def format_groups() -> Column:
    """Format an aligned row's groups as a string, such as `11,12|21;13|22,23` for two groups; empty if there are none."""
    return map_arrays(_format_groups_batch, "STRING", *ALIGNMENT_COLUMNS)


def compute_group_sizes(
    id_lists: Sequence[pa.Array], token_lengths: Sequence[pa.Array]
) -> list[pa.Array]:
    """Compute each side's token count per alignment group from its id lists and token byte lengths."""
    a_ends, b_ends = (
        _compute_token_end_offsets(ids, lengths, side)
        for ids, lengths, side in zip(id_lists, token_lengths, "ab")
    )
    links = a_ends.join(b_ends, ["doc", "end"], join_type="inner", use_threads=False)
    offsets = arrays.sizes_to_offsets(
        np.bincount(links["doc"].to_numpy(), minlength=len(id_lists[0]))
    )
    # Links never cross, so each side can be sorted independently. A text's last tokens are always linked.
    sizes = (
        np.diff(np.sort(links[side].to_numpy()), prepend=np.int32(-1)) for side in "ab"
    )
    return [arrays.list_array(values, offsets) for values in sizes]


def _compute_token_end_offsets(
    ids: pa.Array, token_lengths: pa.Array, side: str
) -> pa.Table:
    """Return each token's `doc`, its `end` byte offset in that text, and its flattened index in a column named by `side`."""
    doc_indices = pc.list_parent_indices(ids).cast(pa.int32())
    cumulative_lengths = pc.cumulative_sum(
        pa.concat_arrays(
            [pa.array([0], pa.int32()), token_lengths.take(pc.list_flatten(ids))]
        )
    )
    doc_starts = cumulative_lengths.take(pc.subtract(ids.offsets, ids.offsets[0]))
    ends = pc.subtract(cumulative_lengths[1:], doc_starts.take(doc_indices))
    return pa.table(
        {
            "doc": doc_indices,
            "end": ends,
            side: np.arange(len(doc_indices), dtype=np.int32),
        }
    )


def _extract_links(
    a_ids: pa.Array, b_ids: pa.Array, a_sizes: pa.Array, b_sizes: pa.Array
) -> pa.Table:
    """Return the `doc`, `a_id` and `b_id` of every link in a batch of aligned rows."""
    last_ids = [
        pc.list_flatten(ids).take(pc.cumulative_sum(pc.list_flatten(sizes), start=-1))
        for ids, sizes in ((a_ids, a_sizes), (b_ids, b_sizes))
    ]
    return pa.table([pc.list_parent_indices(a_sizes), *last_ids], ["doc", *PAIR_KEY])


def _format_groups_batch(
    a_ids: pa.Array, b_ids: pa.Array, a_sizes: pa.Array, b_sizes: pa.Array
) -> pa.Array:
    # A run is one side's tokens within a group. Every id is followed by one of these delimiters.
    delimiters = pa.array([",", "|", ";", ""])
    run_lengths = np.column_stack(
        [pc.list_flatten(a_sizes), pc.list_flatten(b_sizes)]
    ).ravel()
    from_b = np.tile([False, True], len(run_lengths) // 2).repeat(run_lengths)
    run_ends = run_lengths.cumsum() - 1
    offsets = arrays.sizes_to_offsets(
        a_ids.value_lengths().to_numpy() + b_ids.value_lengths().to_numpy()
    )
    ids = np.empty(len(from_b), np.int32)
    delimiter_ids = np.zeros(len(from_b), np.int32)
    ids[~from_b], ids[from_b] = pc.list_flatten(a_ids), pc.list_flatten(b_ids)
    (
        delimiter_ids[run_ends[::2]],
        delimiter_ids[run_ends[1::2]],
        delimiter_ids[offsets[offsets > 0] - 1],
    ) = (1, 2, 3)

    encoded = pc.dictionary_encode(ids * len(delimiters) + delimiter_ids)
    dict_token_ids, dict_delimiter_ids = np.divmod(
        encoded.dictionary.to_numpy(), len(delimiters)
    )
    dict_strings = pc.binary_join_element_wise(
        pa.array(dict_token_ids).cast(pa.string()),
        delimiters.take(dict_delimiter_ids),
        "",
    )
    data, starts = arrays.byte_view(dict_strings.take(encoded.indices))
    return arrays.binary_array(data, starts[offsets]).view(pa.string())
