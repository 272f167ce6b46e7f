"""Test text metrics against a pure-Python reference, and compression bands on synthetic low-quality text."""

import base64
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglab import session
from loglab.llm.quality_rules import (
    PROSE_COMPRESSION_BANDS,
    QualityRules,
    drop_low_quality,
    judge_quality,
    compute_text_metrics,
)
from loglab.llm.queries import quality_verdicts
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    documents,
    edge_case_rows,
    with_clashing_columns,
)
from tests.support import bag

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
TEXT_FRAGMENTS = [
    "a ",
    "a ",
    "b ",
    "é",
    "a_long_word_of_three_limbs",
    "\n",
    "\n",
    " ",
    "\r",
    "\x0b",
    "\x00",
    "\xa0",
    "#",
    "|😀",
]


def counts_by_brute_force(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def ratio_and_band(data):
    lengths, min_ratios, max_ratios = zip(*PROSE_COMPRESSION_BANDS)
    min_ratio, max_ratio = (
        np.interp(math.log(len(data)), np.log(lengths), limits)
        for limits in (min_ratios, max_ratios)
    )
    ratio = len(
        zstandard.ZstdCompressor(level=3, write_content_size=False).compress(data)
    ) / len(data)
    return (
        ratio,
        min_ratio * sum(byte & 0xC0 != 0x80 for byte in data) / len(data),
        max_ratio,
    )


def expected_passing_ids(docs):
    """Return the ids that pass the quality rules, checked row by row. Only `family` is computed by the library."""
    candidates = []
    peer_groups = defaultdict(lambda: defaultdict(float))
    for doc in docs:
        data, (n_words, *_, n_repeated) = doc["text"].encode(), counts_by_brute_force(
            doc["text"]
        )
        if n_words < 10 or 100 * n_repeated > 20 * n_words:
            continue
        ratio, min_ratio, max_ratio = ratio_and_band(data)
        chunks = (
            [data[: start + 1024][-1024:] for start in range(0, len(data), 1024)]
            if len(data) > 1024
            else []
        )
        n_outlier_chunks = sum(
            not low <= chunk_ratio <= high
            for chunk_ratio, low, high in map(ratio_and_band, chunks)
        )
        if min_ratio <= ratio <= max_ratio and n_outlier_chunks <= 0.3 * len(chunks):
            peers = peer_groups[doc["lang"], math.floor(2 * math.log2(len(data) + 1))]
            family = compute_text_metrics(pa.array([data]), QualityRules())["family"][0]
            peers[family] = max(peers[family], round(ratio / min_ratio, 3))
            candidates.append((doc["doc_id"], ratio / min_ratio, peers))

    def compute_lower_bound(peers):
        q1, median, q3 = np.percentile(list(peers.values()), [25, 50, 75])
        return median - max(3 * (q3 - q1), 0.06 * median) * (1 + 5 / len(peers))

    return {
        doc_id
        for doc_id, normalized_ratio, peers in candidates
        if normalized_ratio >= compute_lower_bound(peers)
    }


def test_quality_verdicts_match_reference(spark, larger_sample_dir):
    passing_ids = {
        doc_id
        for (doc_id,) in bag(
            quality_verdicts(spark, larger_sample_dir).filter("kept"), "doc_id"
        )
    }
    assert passing_ids == expected_passing_ids(
        pq.read_table(f"{larger_sample_dir}/documents.parquet").to_pylist()
    )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map(
            lambda fragments: "".join(fragments) * 2
        ),
        min_size=1,
    )
)
def test_text_metrics_match_brute_force(texts):
    metrics = compute_text_metrics(pa.array(texts), QualityRules())
    assert list(zip(*(metrics[name].tolist() for name in COUNT_COLUMNS))) == list(
        map(counts_by_brute_force, texts)
    )


@pytest.mark.parametrize("by_peers", [False, True])
def test_handles_edge_case_rows_and_column_name_collisions(spark, by_peers):
    peers = F.col("group") if by_peers else None
    docs = with_clashing_columns(documents(spark, edge_case_rows())).withColumn(
        "Kept", F.lit("own")
    )
    quality_rows = judge_quality(docs, peers=peers).collect()
    actual = Counter(
        (row.doc_id, *(row[name] for name in COUNT_COLUMNS)) for row in quality_rows
    )
    assert actual == Counter(
        (doc_id, *counts_by_brute_force(text or ""))
        for doc_id, text in edge_case_rows()
    )
    assert {
        (row.kept, row.compression_ratio) for row in quality_rows if not row.text
    } == {(False, 1.0)}
    assert_clashing_columns_preserved(quality_rows)
    filtered_df = drop_low_quality(docs, peers=peers)
    assert bag(filtered_df, "doc_id", "Kept") == Counter(
        (row.doc_id, "own") for row in quality_rows if row.kept
    )
    assert judge_quality(docs.limit(0), peers=peers).collect() == []


@pytest.mark.parametrize("operator", [judge_quality, drop_low_quality])
@pytest.mark.parametrize("among_peers", [False, True])
def test_computes_metrics_once_without_shuffling_text(
    spark, sample_dir, capsys, monkeypatch, operator, among_peers
):
    original_write = session._through_parquet
    monkeypatch.setattr(
        session,
        "_through_parquet",
        lambda df, folder: df.explain() or original_write(df, folder),
    )
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    result = operator(docs, peers=F.col("lang") if among_peers else None)
    upstream_plans = capsys.readouterr().out
    result.explain()
    final_plan = capsys.readouterr().out
    assert (upstream_plans + final_plan).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange hash" not in final_plan
