"""Test the corpus pipeline end to end."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from loglab.llm import bpe
from loglab.llm.__main__ import main
from loglab.llm.quality_rules import judge_quality
from loglab.llm.queries import read_corpus_table
from tests.llm.corpora import documents, generate_text


def remove_byte_spans(text, spans):
    """Remove every character whose UTF-8 bytes overlap one of the byte spans."""
    removed_offsets = {offset for span in spans for offset in range(*span)}
    kept_chars = []
    start = 0
    for char in text:
        stop = start + len(char.encode())
        kept_chars += [char] if removed_offsets.isdisjoint(range(start, stop)) else []
        start = stop
    return "".join(kept_chars)


def test_pipeline_applies_every_stage(spark, larger_sample_dir, tmp_path):
    quality_df = judge_quality(read_corpus_table(spark, larger_sample_dir, "documents"))
    words = (
        quality_df.filter("kept AND n_repeat_words = 0")
        .orderBy(F.desc("n_words"))
        .first()
        .text.split()
    )
    first, second, third, benchmark_text = (
        " ".join(words[start : start + 200]) for start in range(0, 800, 200)
    )
    shared_passage = f"<{generate_text('shared', 60)}>"
    rows = [
        (1, f"{first}+{shared_passage}"),
        (2, "too short"),
        (3, f"{first}+{shared_passage}".replace(" ", "\n")),
    ]
    rows += [
        (4, f"{second}={shared_passage}"),
        (5, f"{third} {benchmark_text}"),
        (6, None),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    documents(spark, [(1, benchmark_text)]).toDF("item_id", "text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    decoded = bpe.decode(
        corpus_pipeline.run(spark, str(tmp_path)), bpe.load_ranks()
    ).collect()
    assert {row.doc_id: row.decoded.decode() for row in decoded} == {
        1: rows[0][1],
        4: f"{second}=",
    }
