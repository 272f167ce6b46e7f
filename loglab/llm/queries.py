"""Predefined queries that each apply one operator, with default parameters, to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglab.functions.common import fingerprint
from loglab.llm import (
    alignment,
    bpe,
    decontamination,
    quality_model,
    quality_rules,
    repeats,
    sharding,
    simhash,
    toxicity,
    whitening,
    wrappers,
)
from loglab.llm.corpus import limit_arrow_batch_size, text_bytes
from loglab.llm.training import is_held_out
from loglab.llm.vocabularies import Vocabulary
from loglab.session import spool

# Embeddings are quantized to fixed-point integers before whitening.
FIXED_POINT = {"scale": 1024, "offset": 100_000}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` (a file or directory) and limit the session's Arrow batch size for large rows."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the first document in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the item with the highest coverage."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.flag_contamination(
        _read_texts(spark, data_dir), benchmark
    ).drop("text")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded bytes."""
    ranks = bpe.load_ranks()
    # Spark formats numbers about twice as fast with `to_json` as by casting each element.
    token_ids_str = F.replace(
        F.btrim(F.to_json("token_ids"), F.lit("[]")), F.lit(","), F.lit(" ")
    )
    encoded = bpe.encode(_read_texts(spark, data_dir), ranks).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(token_ids_str, 256).alias("ids_sha256"),
        "token_ids",
    )
    return (
        bpe.decode(encoded, ranks)
        .withColumn("decoded_sha256", F.sha2("decoded", 256))
        .drop("decoded")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many bytes of each document duplicate earlier text, with a digest of the deduplicated bytes."""
    docs_with_spans = repeats.find_repeats(_read_texts(spark, data_dir)).withColumn(
        "data", text_bytes("text")
    )
    return docs_with_spans.select(
        "doc_id",
        F.length("data").cast("bigint").alias("n_bytes"),
        F.expr(
            "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start)"
        ).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2(repeats.cut_spans(F.col("data"), F.col("spans")), 256).alias(
            "kept_sha256"
        ),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and co-locating identical texts."""
    data = text_bytes("text")
    doc_sizes = _read_texts(spark, data_dir).select(
        "doc_id", sharding.record_size("text"), F.crc32(data), fingerprint(data)
    )
    doc_sizes = doc_sizes.toDF("doc_id", "size", "text_crc32", "digest")
    assignments = sharding.assign_shards(
        doc_sizes, group=F.col("digest"), size=F.col("size")
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and compression ratios, and whether it passes the quality rules."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    evaluated = quality_rules.judge_quality(docs, peers=F.col("lang")).drop(
        "text", "lang"
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated.select(
        *leading_cols, *(name for name in evaluated.columns if name not in leading_cols)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out third of the labels."""
    docs = _read_texts(spark, data_dir)
    scored = toxicity.score_toxicity(
        docs, toxicity.train_toxicity(docs, _read_training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text features and site priors.

    Documents have no URL, so `source` is used as the host and `lang` as the section.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    model = quality_model.train_quality(docs, _read_training_labels(spark, data_dir))
    scored = quality_model.score_quality(
        docs, model, host=F.col("source"), section=F.col("lang")
    )
    return scored.select(
        "doc_id",
        "kept",
        "score",
        "text_score",
        "host",
        "section",
        "host_prior",
        "path_prior",
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, n_components: int = 8
) -> DataFrame:
    """Return each valid embedding's whitened coordinates on the leading components, with fit diagnostics."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    quantized = embeddings.select(
        "vec_id",
        whitening.to_fixed_point("embedding", **FIXED_POINT).alias("embedding"),
    )
    model = whitening.fit_whitening(quantized, n_components=n_components)
    deviation = whitening.scaled_squared_distance("embedding", model.moments).alias(
        "deviation"
    )
    whitened = spool(
        whitening.whiten(quantized, model).select("vec_id", deviation, "whitened")
    )
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.moments.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        F.lit(whitening.identity_error(whitened)).alias("identity_error"),
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and score the alignment links by corpus frequency."""
    vocabularies = Vocabulary.load("byte_bpe_50k.json"), Vocabulary.load(
        "piece_bpe_32k.model"
    )
    aligned = alignment.materialize_alignment(
        alignment.align_tokens(_read_texts(spark, data_dir), *vocabularies).drop("text")
    )
    count_cols = {
        "n_a": "a_ids",
        "n_b": "b_ids",
        "n_groups": "a_sizes",
        "n_links": "a_sizes",
    }
    return alignment.score_links(aligned, alignment.count_links(aligned)).select(
        "doc_id",
        *(
            F.size(array_col).cast("bigint").alias(name)
            for name, array_col in count_cols.items()
        ),
        "n_best",
        "count_sum",
        F.when(F.size("a_ids") > 0, F.sha2(alignment.format_groups(), 256))
        .otherwise("")
        .alias("groups_sha256"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page using per-host wrapper induction."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return wrappers.extract_main_text(pages).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
