"""Corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage consumes the output of the previous one. All but the last preserve their input columns.
For how an individual stage handles nulls, duplicate rows and empty tables, see the docstring of
the underlying operator.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglab.llm import bpe
from loglab.llm.corpus import limit_arrow_batch_size
from loglab.llm.decontamination import drop_contaminated
from loglab.llm.quality_rules import drop_low_quality
from loglab.llm.queries import read_corpus_table
from loglab.llm.repeats import remove_repeats
from loglab.llm.simhash import drop_near_duplicates
from loglab.session import spool_steps


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null documents and those that are too short, incompressible or repetitive for their language."""
    limit_arrow_batch_size(spark)
    return drop_low_quality(
        docs, peers=F.col("lang") if "lang" in docs.columns else None
    )


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of substrings of 100 bytes or more and recompute `n_chars`. No rows are dropped."""
    limit_arrow_batch_size(spark)
    trimmed = remove_repeats(docs, length=100)
    return (
        trimmed.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else trimmed
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of any item in the `benchmark` table in `sf_dir`."""
    limit_arrow_batch_size(spark)
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row with the vocabulary in `TOKENIZER_DIR`, returning `doc_id`, `token_ids` and `n_tokens`."""
    limit_arrow_batch_size(spark)
    return bpe.encode(docs, bpe.load_ranks()).withColumn(
        "n_tokens", F.size("token_ids").cast("bigint")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", keep_one_near_copy),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is materialized as Parquet in the shared directory and deleted once the next is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    return spool_steps(
        docs, (partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES)
    )
