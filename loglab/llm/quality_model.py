"""Document quality classifier that combines text features with hierarchical site priors.

A logistic regression on text features gives the log-likelihood ratio of high versus low quality. Its
probabilities are then summed by host and by section (the first URL path segment) over the whole
corpus. The rate of high-quality documents has a beta prior at each level: hosts shrink toward the
corpus rate, and sections toward their host's rate. Prior strengths are estimated from the data
(empirical Bayes), so a sparse site stays close to its parent and a large one relies on its own data.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglab.llm import arrays
from loglab.llm.corpus import map_texts, pack_row, unpack_row, valid_utf8
from loglab.llm.factorization import sigmoid
from loglab.llm.quality_rules import QualityRules, compute_text_metrics
from loglab.llm.training import MAX_TRAINING_ROWS, sample_labelled_docs
from loglab.llm.words import LETTER, classify_characters
from loglab.operators.joins import lookup_join
from loglab.session import spool, temporary_spools

THRESHOLD = 0.5
TEXT_FEATURES = (
    "log_words",
    "word_length",
    "symbols",
    "dup_lines",
    "repeats",
    "compression",
    "letters",
)
KNOT_QUANTILES = (
    0,
    0.01,
    0.02,
    0.04,
    0.08,
    0.16,
    0.3,
    0.5,
    0.7,
    0.84,
    0.92,
    0.96,
    0.98,
    0.99,
    1,
)
RIDGE_PENALTY = 0.3
NEWTON_STEPS = 15
# Minimum and maximum prior strength, as a pseudo-count of documents.
PRIOR_STRENGTH_RANGE = (2.0, 1e6)
# Clip priors away from 0 and 1 so that a document's own evidence can always outweigh them.
PRIOR_MARGIN = 1e-3


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression that is piecewise linear between the `knots` of each feature in `TEXT_FEATURES`."""

    knots: list[np.ndarray]
    coefficients: np.ndarray
    base_log_odds: float


def url_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without `www.`, or null if it has none."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def url_section(url: Column | str) -> Column:
    """Return the first directory in a URL path, or an empty string for a top-level page."""
    return F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def train_quality(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Fit a text-only model of `labels.quality` on a sample of at most `max_rows` labelled documents.

    If there are no usable labels, the model gives every text a log-likelihood ratio of zero.
    """

    def extract_feature_vectors(texts: pa.Array) -> pa.Array:
        return arrays.list_array(
            _extract_text_features(texts).ravel(),
            np.arange(len(texts) + 1) * len(TEXT_FEATURES),
        )

    with temporary_spools():
        features_col = map_texts(
            extract_feature_vectors, "array<double>", F.col("data")
        ).alias("shape")
        rows = (
            sample_labelled_docs(docs, labels, "quality", max_rows)
            .select("key", "label", features_col)
            .toArrow()
            .sort_by("key")
        )
    features = pc.list_flatten(rows["shape"]).to_numpy().reshape(-1, len(TEXT_FEATURES))
    targets = rows["label"].to_numpy()
    knots = [
        np.unique(np.quantile(values, KNOT_QUANTILES)) if len(targets) else values
        for values in features.T
    ]

    design = _build_design_matrix(features, knots)
    coefficients = np.zeros(design.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = sigmoid(design @ coefficients)
        hessian = (design.T * (probs * (1 - probs))) @ design + RIDGE_PENALTY * np.eye(
            len(coefficients)
        )
        coefficients += np.linalg.solve(
            hessian, design.T @ (targets - probs) - RIDGE_PENALTY * coefficients
        )
    return QualityModel(
        knots,
        coefficients,
        float(np.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1))),
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    host: Column,
    section: Column,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Score every row, returning `doc_id`, `host`, `section`, `evidence`, the `with_site_priors` columns and `kept`.

    `kept` is true when `score` is at least `threshold`. Null text is treated as empty, a null host or
    section forms its own group, and duplicate rows count once towards the priors. Other columns are
    dropped, and no text is shuffled.
    """

    def compute_log_likelihood_ratio(texts: pa.Array) -> pa.Array:
        return pa.array(
            _build_design_matrix(_extract_text_features(texts), model.knots)
            @ model.coefficients
            - model.base_log_odds
        )

    evidence = map_texts(
        compute_log_likelihood_ratio, "DOUBLE", valid_utf8("text")
    ).alias("evidence")
    doc_evidence = spool(
        docs.select("doc_id", host.alias("host"), section.alias("section"), evidence)
    )
    return with_site_priors(doc_evidence, model.base_log_odds).withColumn(
        "kept", F.col("score") >= threshold
    )


def with_site_priors(doc_evidence: DataFrame, base_log_odds: float) -> DataFrame:
    """Add site priors and `score` to rows with `doc_id`, `host`, `section` and `evidence`.

    `text_score` is the probability of high quality given only the evidence and the base odds. To avoid
    double counting, `host_prior` uses the host's other sections, `path_prior` adds the section's other
    documents, and `score` adds the document's own evidence. Rows that match on all four input columns
    count as one document. Other columns pass through, unless a new column has the same name.
    """
    site_key = F.struct("host", "section")
    text_score = _expit(F.col("evidence") + base_log_odds)
    rows = doc_evidence.select(
        pack_row(), site_key.alias("_site"), "evidence", text_score.alias("text_score")
    )
    distinct_docs = rows.select(
        "_site", "row.doc_id", "evidence", "text_score"
    ).distinct()
    aggregations = F.count("*").alias("n"), F.sum("text_score").alias("good")
    section_stats = spool(
        distinct_docs.groupBy("_site")
        .agg(*aggregations)
        .withColumn("_host", F.struct("_site.host"))
    )
    host_stats = spool(
        section_stats.groupBy("_host").agg(
            F.sum("n").alias("host_n"), F.sum("good").alias("host_good")
        )
    )
    site_stats = lookup_join(section_stats, host_stats, ["_host"])

    n, positives, host_n, host_positives = map(
        F.col, ("n", "good", "host_n", "host_good")
    )
    corpus_n, corpus_positives = (
        total or 0
        for total in host_stats.select(F.sum(host_n), F.sum(host_positives)).first()
    )
    host_strength = _estimate_prior_strength(
        host_stats, host_n, host_positives, F.lit(corpus_n), F.lit(corpus_positives)
    )
    path_strength = _estimate_prior_strength(
        site_stats, n, positives, host_n, host_positives
    )

    corpus_prior = (corpus_positives + 1) / (corpus_n + 2)
    host_prior = (host_strength * corpus_prior + host_positives - positives) / (
        host_strength + host_n - n
    )
    priors = spool(
        site_stats.select(
            "_site",
            F.struct(n, positives).alias("_section"),
            host_prior.alias("host_prior"),
        )
    )
    other_positives = F.col("_section.good") - F.col("text_score")
    other_n = F.col("_section.n") - 1
    path_prior = (path_strength * F.col("host_prior") + other_positives) / (
        path_strength + other_n
    )
    clipped_prior = F.least(
        F.greatest(path_prior, F.lit(PRIOR_MARGIN)), F.lit(1 - PRIOR_MARGIN)
    )
    score = _expit(F.col("evidence") + F.log(clipped_prior / (1 - clipped_prior)))
    passthrough_cols = {name: F.col(name) for name in ("text_score", "host_prior")}
    return unpack_row(
        lookup_join(rows, priors, ["_site"]),
        **passthrough_cols,
        path_prior=clipped_prior,
        score=score,
    )


def _estimate_prior_strength(
    groups: DataFrame,
    n: Column,
    positives: Column,
    parent_n: Column,
    parent_positives: Column,
) -> float:
    """Estimate the strength of the parent prior, as a pseudo-count of documents, by the method of moments.

    Sampling variance alone spreads the group rates around their parent's rate. The excess variance
    gives the intraclass correlation, which is 1 / (strength + 1) under a beta prior.
    """
    parent_rate = F.try_divide(parent_positives, parent_n)
    sampling_variance = (
        parent_rate * (1 - parent_rate) * (1 - F.try_divide(n, parent_n))
    )
    excess_variance = F.sum(n * (positives / n - parent_rate) ** 2 - sampling_variance)
    correlation = (
        groups.select(
            F.try_divide(excess_variance, F.sum((n - 1) * sampling_variance))
        ).first()[0]
        or 0
    )
    return float(np.clip(1 / max(correlation, 1e-12) - 1, *PRIOR_STRENGTH_RANGE))


def _expit(log_odds: Column) -> Column:
    return 0.5 + 0.5 * F.tanh(0.5 * log_odds)


def _extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of `TEXT_FEATURES` per text."""
    metrics = compute_text_metrics(texts, QualityRules())
    data, offsets = arrays.byte_view(texts)
    n_words = np.maximum(metrics["n_words"], 1)
    n_lines = arrays.counts(data == ord("\n"), offsets) + 1
    features = {
        "log_words": np.log1p(metrics["n_words"]),
        "word_length": np.log1p(metrics["word_chars"] / n_words),
        "symbols": np.log1p(metrics["n_symbols"] / n_words),
        "dup_lines": metrics["n_dup_lines"] / n_lines,
        "repeats": metrics["n_repeat_words"] / n_words,
        "compression": metrics["compression_ratio"] / metrics["min_ratio"],
        "letters": arrays.counts(classify_characters(data) == LETTER, offsets)
        / np.maximum(np.diff(offsets), 1),
    }
    return np.column_stack([features[name] for name in TEXT_FEATURES])


def _build_design_matrix(features: np.ndarray, knots: list[np.ndarray]) -> np.ndarray:
    """Build a piecewise linear basis: an intercept plus a ramp from 0 to 1 over each knot interval."""
    ramps = [
        np.clip((values[:, None] - edges[:-1]) / np.diff(edges), 0, 1)
        for values, edges in zip(features.T, knots)
    ]
    return np.column_stack([np.ones(len(features)), *ramps])
