"""Test the toxicity and quality classifiers using held-out accuracy. Texts generated here use synthetic words."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from loglab.llm import quality_model, toxicity, training
from loglab.llm.factorization import FactorizationMachine, SparseRows, logistic_losses
from loglab.llm.interactions import (
    significance_threshold,
    in_significant_pairs,
    find_interaction_candidates,
)
from loglab.llm.queries import quality_scores, read_corpus_table, toxicity_scores
from loglab.llm.training import is_held_out, sample_labelled_docs
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import bag, make_df

LABEL_SCHEMA = "doc_id BIGINT, toxic INT"
EVIDENCE_SCHEMA = "doc_id BIGINT, host STRING, section STRING, evidence DOUBLE"


def area_under_curve(y_true, scores):
    return (scores[y_true == 1][:, None] > scores[y_true == 0]).mean()


def make_near_duplicate(text, seed):
    rng = random.Random(seed)
    return " ".join(
        f"typo{seed}" if rng.random() < 0.01 else word for word in text.split()
    )


def train_and_predict(spark, examples, texts, **options):
    """Train a toxicity model on `(text, label)` pairs and return its predictions for `texts`."""
    train_rows, labels = (list(enumerate(column)) for column in zip(*examples))
    model = toxicity.train_toxicity(
        documents(spark, train_rows), make_df(spark, LABEL_SCHEMA, labels), **options
    )
    scored = toxicity.score_toxicity(documents(spark, list(enumerate(texts))), model)
    return np.array([row.predicted for row in scored.orderBy("doc_id").collect()])


def test_factorization_machine_sums_all_pairwise_interactions():
    rng = np.random.default_rng(1)
    fm = FactorizationMachine(0.3, rng.normal(size=9), rng.normal(size=(9, 4)))
    rows = [[], [2], [0, 3, 4, 8]]
    values = rng.uniform(1, 2, 9)
    features = np.array([2, 0, 3, 4, 8])
    weights = values * fm.weights
    factors = values[:, None] * fm.factors
    interactions = [
        sum(factors[a] @ factors[b] for a, b in combinations(row, 2)) for row in rows
    ]
    expected = [
        fm.bias + weights[row].sum() + interaction
        for row, interaction in zip(rows, interactions)
    ]
    assert fm.logits(
        SparseRows(features, values[features], np.array([0, 0, 1, 5]))
    ) == pytest.approx(expected)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    labels = np.array([1, 0, 1, 0])
    rows = SparseRows(
        np.array([2, 0, 2, 3, 1, 3]), rng.uniform(1, 2, 6), np.array([0, 0, 1, 4, 6])
    )

    def build_model(params):
        return FactorizationMachine(params[0], params[1:6], params[6:].reshape(5, 3))

    def compute_loss(params):
        return logistic_losses(build_model(params).logits(rows), labels).sum()

    point = rng.normal(0, 0.5, 21)
    gradients = build_model(point).gradients(rows, labels)
    expected = [
        (compute_loss(point + step) - compute_loss(point - step)) / 2e-6
        for step in 1e-6 * np.eye(21)
    ]
    assert [
        gradients.bias,
        *gradients.weights,
        *gradients.factors.ravel(),
    ] == pytest.approx(expected, abs=1e-7)


def test_interaction_search_matches_brute_force():
    rng = np.random.default_rng(1)
    has_term = rng.random((400, 900)) < rng.uniform(0.02, 0.6, (400, 1))
    residuals = rng.uniform(-0.5, 0.5, 900)
    frequent_terms = np.flatnonzero(has_term.mean(axis=1) > 0.2)
    residuals[has_term[frequent_terms[0]] & has_term[frequent_terms[-1]]] += 0.45
    pairs = (
        (pair, residuals[has_term[pair[0]] & has_term[pair[1]]])
        for pair in combinations(range(400), 2)
    )
    candidates = find_interaction_candidates(
        has_term @ residuals.clip(0), has_term @ (-residuals).clip(0)
    )
    threshold = significance_threshold(len(candidates))
    expected = {
        n
        for pair, resid in pairs
        if resid.sum() ** 2 > threshold * np.abs(resid).sum() / 2
        for n in pair
    }
    assert expected and 256 < len(candidates) < 400
    assert (
        set(
            candidates[
                in_significant_pairs(
                    np.packbits(has_term[candidates], axis=1), residuals
                )
            ]
        )
        == expected
    )


def test_toxicity_scores_match_reference_sum_of_terms_stems_and_interactions(spark):
    texts = [None, "Zorp, zorp! ZORPING zorped", generate_text(1, 40)]
    fm = FactorizationMachine(
        -1.0,
        np.full(toxicity.N_HASH_BUCKETS, 0.01),
        np.full((toxicity.N_HASH_BUCKETS, 1), 0.02),
    )
    scored = toxicity.score_toxicity(
        documents(spark, list(enumerate(texts))), toxicity.ToxicityModel(fm)
    )
    for row in scored.collect():
        terms = [
            term.encode()
            for term in regex.findall(r"[\p{L}\p{N}]+", (row.text or "").lower())
        ]
        counts = Counter(
            terms
            + [
                ("stem", term[:size])
                for term in terms
                for size in (4, 5, 6)
                if len(term) > size
            ]
        )
        values = [2 * count / (count + 1) for count in counts.values()]
        logit = (
            -1
            + 0.01 * sum(values)
            + 0.02**2 * sum(a * b for a, b in combinations(values, 2))
        )
        assert row.score == pytest.approx(1 / (1 + np.exp(-logit)))


def test_toxicity_score_increases_with_term_frequency_and_ignores_padding(spark):
    rows = [(n, f"{generate_text(n, 8)}{' zorp' * (n % 4 == 0)}") for n in range(200)]
    labels = make_df(spark, LABEL_SCHEMA, [(n, int(n % 4 == 0)) for n in range(200)])
    model = toxicity.train_toxicity(documents(spark, rows), labels)
    texts = ["", "zorp", "zorp " * 5, "qq " * 100_000 + "zorp"]
    scored = toxicity.score_toxicity(
        documents(spark, list(enumerate(texts))), model
    ).orderBy("doc_id")
    empty_score, single_score, repeated_score, padded_score = (
        row.score for row in scored.collect()
    )
    assert empty_score < single_score < repeated_score and padded_score == single_score


def test_latent_factors_learn_interaction_that_linear_model_cannot(spark):
    rng, rows, labels = random.Random(1), [], []
    for doc_id in range(1500):
        # Each word class is toxic for one subject class and non-toxic for the other.
        word_class = rng.randrange(2)
        subject_class = rng.randrange(2)
        words = f"{'xq'[word_class]}{rng.randrange(3)} {'wh'[subject_class]}{rng.randrange(3)}"
        rows.append((doc_id, f"{generate_text(doc_id, 8)} {words}"))
        labels.append((doc_id, int(word_class == subject_class)))
    docs, accuracy = documents(spark, rows), {}
    for n_factors in (0, toxicity.N_FACTORS):
        model = toxicity.train_toxicity(
            docs, make_df(spark, LABEL_SCHEMA, labels[:1000]), n_factors=n_factors
        )
        predictions = bag(toxicity.score_toxicity(docs, model), "doc_id", "predicted")
        accuracy[n_factors] = np.mean([label in predictions for label in labels[1000:]])
    assert accuracy[0] < 0.6 and accuracy[toxicity.N_FACTORS] > 0.95


def test_learns_interaction_despite_many_more_frequent_terms(spark):
    rng, examples = random.Random(1), []
    for _ in range(4500):
        # Each of 300 filler terms is in 1/4 of the texts; each interacting term is in 1/6 and has no signal alone.
        word_class = rng.randrange(2)
        subject_class = rng.randrange(2)
        fillers = " ".join(f"f{n}" for n in rng.sample(range(300), 75))
        words = f"{'xq'[word_class]}{rng.randrange(3)} {'wh'[subject_class]}{rng.randrange(3)}"
        examples.append((f"{fillers} {words}", int(word_class == subject_class)))
    texts, y_true = zip(*examples[4000:])
    assert (train_and_predict(spark, examples[:4000], texts) == y_true).mean() > 0.95


def test_learns_toxic_terms_despite_long_near_duplicates(spark):
    texts = [
        f"{generate_text(n, 8)}{f' z{n // 4 % 10}rp' * (n % 4 == 0)}"
        for n in range(1200)
    ]
    y_true = np.arange(1200) % 4 == 0
    long_text = " ".join(f"w{n}" for n in range(3000)) + " z0rp"
    examples = [
        *zip(texts[:800], map(int, y_true)),
        *((make_near_duplicate(long_text, n), 1) for n in range(200)),
    ]
    y_pred = train_and_predict(spark, examples, texts)[800:]
    assert y_pred[y_true[800:]].mean() > 0.95 and y_pred[~y_true[800:]].mean() < 0.01


def test_learns_thousands_of_distinct_toxic_terms(spark):
    rng = random.Random(1)
    toxic_terms = [f"z{n:03x}" for n in range(3000)]
    toxic = [
        (f"{term} {rng.randrange(1000)}", 1) for term in toxic_terms for _ in range(3)
    ]
    non_toxic = [
        (f"h{n:03x} {rng.randrange(1000)}", 0) for n in range(3000) for _ in range(3)
    ]
    y_pred = train_and_predict(
        spark, toxic + non_toxic, toxic_terms + [f"h{n:03x}" for n in range(3000)]
    )
    assert y_pred[:3000].mean() > 0.95 and y_pred[3000:].mean() < 0.01


def test_deduplicate_sample_keeps_one_near_duplicate_per_label(spark):
    texts = [
        *(make_near_duplicate(generate_text("long", 2000), n) for n in range(40)),
        *(generate_text(n, 30) for n in range(10)),
        "",
        "a",
        "b",
    ]
    labels = make_df(spark, LABEL_SCHEMA, [(n, int(n < 30)) for n in range(len(texts))])
    sample = training.deduplicate_sample(
        sample_labelled_docs(
            documents(spark, [*enumerate(texts)]), labels, "toxic", 100
        )
    )
    assert bag(sample.selectExpr("length(data) > 1000", "label")) == {
        (True, 1): 1,
        (True, 0): 1,
        (False, 0): 13,
    }


@pytest.mark.parametrize("query", [toxicity_scores, quality_scores])
def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path, query):
    flipped = {
        name: F.when(is_held_out(), 1 - F.col(name)).otherwise(F.col(name))
        for name in ("toxic", "quality")
    }
    read_corpus_table(spark, sample_dir, "labels").withColumns(flipped).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_corpus_table(spark, sample_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    before, after = (
        dict(bag(query(spark, path), "doc_id", "score").elements())
        for path in (sample_dir, tmp_path)
    )
    assert after == pytest.approx(before)


def test_sampling_respects_size_limit_and_skips_invalid_labels(spark):
    docs = documents(
        spark,
        [
            (1, "a"),
            (2, "a"),
            (3, "b"),
            (4, "c"),
            (None, "d"),
            *((5, f"e{n}") for n in range(50)),
        ],
    )
    labels = make_df(
        spark, LABEL_SCHEMA, [(1, 0), (2, 1), (2, 1), (3, None), (4, 7), (None, 1)]
    )
    assert bag(sample_labelled_docs(docs, labels, "toxic", 10), "data", "label") == {
        (b"a", 1): 1
    }
    assert (
        sample_labelled_docs(
            docs, make_df(spark, LABEL_SCHEMA, [(5, 1)]), "toxic", 10
        ).count()
        == 10
    )


@pytest.mark.parametrize(
    "labels", [[], [(9001, 0), (9002, 0)], [(9005, 1), (9006, 0), (9007, 1), (None, 1)]]
)
def test_scores_edge_case_rows_with_few_or_no_labels(spark, labels):
    docs = with_clashing_columns(documents(spark, edge_case_rows()))
    labels_df = make_df(spark, LABEL_SCHEMA, labels)
    toxicity_model = toxicity.train_toxicity(docs, labels_df)
    toxicity_rows = toxicity.score_toxicity(docs, toxicity_model).collect()
    assert_clashing_columns_preserved(toxicity_rows)
    assert toxicity.score_toxicity(docs.limit(0), toxicity_model).collect() == []

    model = quality_model.train_quality(docs, labels_df.toDF("doc_id", "quality"))
    null_col = F.lit(None).cast("string")
    quality_rows = quality_model.score_quality(
        docs, model, null_col, null_col
    ).collect()
    for rows in (toxicity_rows, quality_rows):
        assert len(rows) == len(edge_case_rows())
        assert all(
            0 <= row.score <= 1 if labels else row.score == pytest.approx(0.5)
            for row in rows
        )


def test_empty_corpus_returns_no_quality_scores(spark):
    docs = documents(spark, [])
    model = quality_model.train_quality(
        docs, make_df(spark, "doc_id BIGINT, quality INT", [(1, 1)])
    )
    assert (
        quality_model.score_quality(docs, model, F.col("text"), F.col("text")).collect()
        == []
    )


def test_site_priors_match_reference_and_count_duplicate_rows_once(spark):
    rng = random.Random(3)
    sites = [
        (f"host{n % 5}", f"part{n % 3}", n % 5 - 2 + 1.5 * (n % 3 - 1))
        for n in range(300)
    ]
    rows = [
        (n, host, section, rng.gauss(mean, 4))
        for n, (host, section, mean) in enumerate(sites)
    ]
    quality_probs = {row: 1 / (1 + np.exp(-row[3] - 0.4)) for row in rows}

    def get_probs(*site):
        return np.array(
            [quality_probs[row] for row in rows if row[1 : 1 + len(site)] == site]
        )

    def estimate_prior_strength(depth):
        groups = [
            (get_probs(*site), get_probs(*site[:-1]))
            for site in {row[1 : 1 + depth] for row in rows}
        ]
        noise_vars = [
            parent.mean() * (1 - parent.mean()) * (1 - len(child) / len(parent))
            for child, parent in groups
        ]
        excess_var = sum(
            len(child) * (child.mean() - parent.mean()) ** 2 for child, parent in groups
        ) - sum(noise_vars)
        return (
            sum(
                (len(child) - 1) * noise_var
                for (child, _), noise_var in zip(groups, noise_vars)
            )
            / excess_var
            - 1
        )

    host_strength = estimate_prior_strength(1)
    path_strength = estimate_prior_strength(2)
    corpus_rate = (get_probs().sum() + 1) / (len(rows) + 2)
    expected = {}
    for row in rows:
        host_probs = get_probs(row[1])
        path_probs = get_probs(*row[1:3])
        host_prior = (
            host_strength * corpus_rate + host_probs.sum() - path_probs.sum()
        ) / (host_strength + len(host_probs) - len(path_probs))
        prior = (path_strength * host_prior + path_probs.sum() - quality_probs[row]) / (
            path_strength + len(path_probs) - 1
        )
        expected[row[0]] = pytest.approx(
            (host_prior, prior, 1 / (1 + np.exp(-row[3]) * (1 - prior) / prior))
        )

    evidence_df = make_df(spark, EVIDENCE_SCHEMA, rows + rows[:1] * 500).selectExpr(
        "*", "'replaced' AS score", "'kept' AS _site"
    )
    scored = quality_model.with_site_priors(evidence_df, 0.4)
    assert (
        2 < min(host_strength, path_strength)
        and scored.columns.count("score") == 1
        and scored.count() == 800
    )
    for row in scored.collect():
        assert (row.host_prior, row.path_prior, row.score) == expected[
            row.doc_id
        ] and row._site == "kept"


def test_site_priors_shrink_to_corpus_rate_when_differences_are_noise(spark):
    rng = random.Random(2)
    rows = [
        (n, f"host{n % 40}", f"part{n % 3}", 9.0 if rng.random() < 0.7 else -9.0)
        for n in range(2400)
    ]
    scored = quality_model.with_site_priors(make_df(spark, EVIDENCE_SCHEMA, rows), 0.0)
    priors = [prior for (prior,) in bag(scored, "path_prior")]
    assert 0.6 < min(priors) <= max(priors) < 0.8


def test_extracts_host_and_section_from_url(spark):
    urls = ["https://WWW.Example.com/en/5?x=/y/", "http://m.example.org/a", "%", None]
    urls_df = make_df(spark, "url STRING", list(zip(urls)))
    sites = urls_df.select(
        quality_model.url_host("url"), quality_model.url_section("url")
    )
    assert list(map(tuple, sites.collect())) == [
        ("example.com", "en"),
        ("m.example.org", ""),
        *[(None, None)] * 2,
    ]
