"""Test pre-tokenization, BPE merges and the distributed encoder against the split regex and tiktoken."""

import hashlib
from itertools import pairwise

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from loglab.llm import bpe
from loglab.llm.queries import token_round_trip
from loglab.llm.words import pre_tokenize
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    documents,
    edge_case_rows,
    with_clashing_columns,
)
from tests.support import bag

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TRICKY_TEXT = st.text("  ''stlrevmdS1٣.\n\t\x85\xa0 é中😀", max_size=14)


@pytest.fixture(scope="module")
def ranks():
    return bpe.load_ranks()


@pytest.fixture(scope="module")
def library_ids(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(deadline=None, max_examples=500)
@given(st.lists(TRICKY_TEXT | st.text(max_size=8), min_size=1, max_size=4))
def test_pre_tokenize_matches_split_regex(texts):
    words, offsets = pre_tokenize(pa.array(texts))
    actual = [
        words[start:stop].cast(pa.string()).to_pylist()
        for start, stop in pairwise(offsets)
    ]
    assert actual == [regex.findall(PATTERN, text) for text in texts]


@settings(deadline=None, max_examples=500)
@given(st.text("aaeinstéя中", min_size=1, max_size=60))
def test_merge_bytes_matches_tiktoken(ranks, library_ids, word):
    assert bpe.merge_bytes(word.encode(), ranks) == library_ids(word)


def test_decode_restores_text_and_preserves_other_columns(spark, ranks, library_ids):
    texts = [text or "" for _, text in edge_case_rows()] * 2
    encoded = spark.createDataFrame(
        [(text, library_ids(text)) for text in texts],
        "text STRING, token_ids array<int>",
    )
    rows = bpe.decode(with_clashing_columns(encoded.coalesce(1)), ranks).collect()
    assert [(row.text, row.decoded.decode()) for row in rows] == list(zip(texts, texts))
    assert_clashing_columns_preserved(rows)


def test_decode_handles_nulls_and_unknown_ids_without_shuffle(spark, ranks, capsys):
    encoded = spark.createDataFrame(
        [(None,), ([],), ([ranks[b"a"], None, -1, 10**6],)], "token_ids array<int>"
    )
    decoded = bpe.decode(encoded, ranks)
    assert [row.decoded for row in decoded.collect()] == [
        b"",
        b"",
        b"a" + 3 * bpe.UNKNOWN_TOKEN,
    ]
    decoded.explain()
    assert "Exchange hash" not in capsys.readouterr().out


def test_round_trip_handles_empty_input_and_invalid_utf8(spark, ranks):
    assert bpe.decode(bpe.encode(documents(spark, []), ranks), ranks).collect() == []
    # The text is deliberately invalid UTF-8.
    invalid_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    assert (
        bpe.decode(bpe.encode(invalid_df, ranks), ranks).first().decoded
        == b"a" + bpe.UNKNOWN_TOKEN + b"b"
    )


def test_encode_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.encode(documents(spark, []), {b"a": 0})


def test_concat_pieces_rejects_out_of_order_input():
    pieces = pa.record_batch(
        {
            "row": [{"doc_id": 1}, None, None],
            "bytes": [b"a", b"c", b"b"],
            "left": [2, 0, 1],
        }
    )
    with pytest.raises(RuntimeError, match="order"):
        list(bpe._concat_pieces([pieces[:1], pieces[1:]]))
