"""Test token alignment against a reference implementation that runs both tokenizer libraries on whole texts."""

import hashlib
import os
import pickle
import random
from collections import Counter
from dataclasses import replace
from itertools import accumulate
from unittest.mock import patch

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from loglab.llm import bpe, queries, vocabularies
from loglab.llm.alignment import (
    ALIGNMENT_COLUMNS,
    align_tokens,
    count_links,
    score_links,
    format_groups,
)
from loglab.llm.vocabularies import Vocabulary, WordEncoder
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    documents,
    edge_case_rows,
    with_clashing_columns,
)
from tests.support import bag

# Synthetic fragments that exercise word boundary handling.
FRAGMENTS = [
    *" " * 6,
    *"\n\t\r\x1c\x85\xa0 　﻿.,'1é中😀\x00",
    "'s",
    "the",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
]


@pytest.fixture(scope="module")
def pair():
    return Vocabulary.load("byte_bpe_50k.json"), Vocabulary.load("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def plain_groups():
    """Return a reference function that maps a text to its alignment groups, each a pair of token id lists."""
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    a_tokenizer = tokenizers.Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    a_tokenizer.encode_special_tokens = True
    b_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=f"{tokenizer_dir}/piece_bpe_32k.model"
    )
    a_bytes = {rank: token for token, rank in bpe.load_ranks().items()}

    def piece_to_bytes(piece):
        return (
            bytes([int(piece[3:5], 16)])
            if piece.startswith("<0x")
            else piece.replace("▁", " ").encode()
        )

    def align_text(text):
        if not text:
            return []
        ids = a_tokenizer.encode(
            " " + text, add_special_tokens=False
        ).ids, b_tokenizer.encode(text)
        token_bytes = [a_bytes[n] for n in ids[0]], [
            piece_to_bytes(b_tokenizer.id_to_piece(n)) for n in ids[1]
        ]
        if any(b"".join(tokens) != f" {text}".encode() for tokens in token_bytes):
            return []
        a_ends, b_ends = (
            {end: n for n, end in enumerate(accumulate(map(len, t), initial=0))}
            for t in token_bytes
        )
        boundaries = [
            (a_ends[end], b_ends[end]) for end in sorted(a_ends.keys() & b_ends.keys())
        ]
        return [
            (ids[0][a:next_a], ids[1][b:next_b])
            for (a, b), (next_a, next_b) in zip(boundaries, boundaries[1:])
        ]

    return align_text


def spell(groups):
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def expected_rows(rows, plain_groups):
    doc_groups = [(doc_id, plain_groups(text)) for doc_id, text in rows]
    counts = Counter((a[-1], b[-1]) for _, groups in doc_groups for a, b in groups)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return Counter(
        (
            doc_id,
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(groups),
            sum(counts[a[-1], b[-1]] == max_counts[b[-1]] for a, b in groups),
            sum(counts[a[-1], b[-1]] for a, b in groups),
            hashlib.sha256(spell(groups).encode()).hexdigest() if groups else "",
        )
        for doc_id, groups in doc_groups
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, None)],
        [*edge_case_rows(), (1, "a ▁ mark"), (2, " "), (3, "x" * 30_000)],
    ],
)
def test_alignment_query_matches_reference_on_edge_cases(
    spark, tmp_path, plain_groups, rows
):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert bag(queries.token_alignment(spark, str(tmp_path))) == expected_rows(
        rows, plain_groups
    )


@pytest.mark.parametrize("whole_texts", [False, True])
def test_word_encoder_matches_whole_text_encoding(
    pair, plain_groups, monkeypatch, whole_texts
):
    monkeypatch.setattr(vocabularies, "REMEMBERED_BYTES", 20_000)
    rng = random.Random(0)
    encoder = WordEncoder(pair, whole_texts)
    for _ in range(10):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(500)
        ] + ["lossy ▁", "▁"]
        encoded = encoder.encode(
            pa.array([f" {text}" if text else "" for text in texts], pa.binary())
        )
        for side, ids in enumerate(encoded):
            assert ids.to_pylist() == [
                [n for group in plain_groups(text) for n in group[side]]
                for text in texts
            ]


def test_detects_vocabulary_with_multiword_tokens(pair):
    assert not any(vocabulary.spans_words() for vocabulary in pair)
    assert replace(pair[0], tokens=pa.array([b" of the"])).spans_words()


def test_alignment_preserves_columns_and_returns_no_tokens_for_invalid_utf8(
    spark, pair, plain_groups
):
    docs = documents(spark, [(1, "Unbelievable tokenizers, 2024")])
    # Add a synthetic row containing invalid UTF-8.
    docs = docs.union(spark.sql("SELECT 2, CAST(X'61FF62' AS STRING)")).withColumn(
        "a_ids", F.lit("replaced")
    )
    aligned = align_tokens(with_clashing_columns(docs), *pair)
    valid, invalid = (
        aligned.withColumn("spelled", format_groups())
        .drop("text")
        .orderBy("doc_id")
        .collect()
    )
    groups = plain_groups("Unbelievable tokenizers, 2024")
    assert (
        valid.spelled == spell(groups)
        and valid.b_sizes == [len(b) for _, b in groups]
        and max(valid.b_sizes) > 1
    )
    assert [invalid[name] for name in (*ALIGNMENT_COLUMNS, "spelled")] == [
        [],
        [],
        [],
        [],
        "",
    ]
    assert_clashing_columns_preserved([valid, invalid])


def test_broadcast_vocabularies_do_not_require_package_on_executors(spark, pair):
    with patch.object(
        spark.sparkContext, "broadcast", wraps=spark.sparkContext.broadcast
    ) as broadcast:
        align_tokens(documents(spark, []), *pair)
    assert Vocabulary.__module__.encode() not in pickle.dumps(broadcast.call_args.args)


def test_tied_links_all_rank_best_and_unseen_links_score_zero(spark):
    def make_aligned_df(*rows):
        return spark.createDataFrame(
            rows, ", ".join(f"{name} array<int>" for name in ALIGNMENT_COLUMNS)
        )

    counts = count_links(
        make_aligned_df(
            ([1, 2, 3], [7, 7, 7], [1] * 3, [1] * 3),
            ([9, 1, 2], [7, 8, 7], [2, 1], [1, 2]),
        )
    )
    assert bag(counts) == Counter([(1, 7, 2, True), (2, 7, 2, True), (3, 7, 1, False)])
    scored = score_links(
        make_aligned_df(([2, 3, 4], [7, 7, 7], [1] * 3, [1] * 3)), counts
    )
    assert bag(scored, "n_best", "count_sum") == {(1, 3): 1}
