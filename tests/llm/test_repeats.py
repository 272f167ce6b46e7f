"""Tests for suffix array construction and repeated passage removal against brute-force references."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loglab.llm.queries import repeated_passages
from loglab.llm.repeats import find_repeats, remove_repeats
from loglab.llm.suffix_array import suffix_array
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import bag


def spans_by_brute_force(rows, length):
    seen, spans = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data, doc_spans = (text or "").encode(), []
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                span_start = (
                    doc_spans.pop()[0]
                    if doc_spans and doc_spans[-1][1] >= start
                    else start
                )
                doc_spans.append((span_start, start + length))
            seen.add(data[start : start + length])
        spans[doc_id, text] = tuple(doc_spans)
    return spans


def assert_matches_brute_force(spark, rows, length, **options):
    actual = find_repeats(documents(spark, rows), length, **options).collect()
    expected = spans_by_brute_force(rows, length)
    assert Counter(
        (row.doc_id, tuple(map(tuple, row.spans))) for row in actual
    ) == Counter((row[0], expected[row]) for row in rows)


def apply_random_edits(text, rng, n_edits):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + "XY#"[: rng.randrange(4)] + text[pos + rng.randrange(3) :]
    return text


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([0, 1, 2, 2**64 - 1]), max_size=80))
def test_suffix_array_matches_naive_sort(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.uint64)).tolist() == expected


@pytest.mark.parametrize(
    "text",
    [
        b"a" * 3000,
        b"ab" * 1500,
        bytes(range(256)) * 9,
        bytes(range(255, -1, -1)) * 9,
        generate_text(1, 300).encode() * 3,
    ],
    ids=["constant", "periodic", "rising", "falling", "prose"],
)
def test_suffix_array_matches_naive_sort_on_long_repetitive_text(text):
    assert suffix_array(np.frombuffer(text, np.uint8)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@pytest.mark.parametrize("length", [8, 13, 40])
def test_dense_repeats_over_binary_alphabet_match_brute_force(spark, length):
    rng = random.Random(length)
    rows = [
        (n, "".join(rng.choices(["a", "b", "ab" * 9], k=rng.randrange(150))))
        for n in range(60)
    ]
    assert_matches_brute_force(spark, rows, length, unit_bytes=3000)


def test_frequent_passage_split_across_work_units_matches_brute_force(spark):
    rng = random.Random(2)
    passage = generate_text("everywhere", 50)
    rows = [
        (
            n,
            f"{generate_text(n % 40, 12)} {apply_random_edits(passage, rng, n % 3)} {generate_text(n % 7, 12)}",
        )
        for n in range(400)
    ]
    rng.shuffle(rows)
    assert_matches_brute_force(spark, rows, 100, unit_bytes=2000)


def test_matches_do_not_cross_document_boundaries(spark):
    text = generate_text(3, 40).encode("ascii", "ignore").decode()[:120]
    repeats_df = find_repeats(
        documents(spark, [(1, text[:60]), (2, text[60:]), (3, text)])
        .coalesce(1)
        .orderBy("doc_id")
    )
    assert [row.spans for row in repeats_df.collect()] == [[], [], []]


def test_remove_repeats_preserves_utf8_boundaries_and_other_columns(spark):
    # "é" and "è" share their first UTF-8 byte, so the match ends inside a character.
    passage = generate_text(4, 40)
    docs = documents(
        spark,
        [
            (1, f"{passage}é one"),
            (2, f"two:{passage}è end"),
            (3, passage),
            (4, None),
            (5, ""),
        ],
    )
    rows = remove_repeats(with_clashing_columns(docs)).collect()
    assert {row.doc_id: row.text for row in rows} == {
        1: f"{passage}é one",
        2: "two: end",
        3: "",
        4: None,
        5: "",
    }
    assert_clashing_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
