"""Test greedy string tiling and benchmark contamination detection against brute-force implementations."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from loglab.llm import decontamination
from loglab.llm.arrays import mix64
from loglab.llm.decontamination import (
    ContaminationRules,
    drop_contaminated,
    flag_contamination,
    unsearched_items,
)
from loglab.llm.queries import benchmark_leaks
from loglab.llm.tiling import find_greedy_tiles
from tests.llm.corpora import (
    documents,
    generate_text,
)
from tests.support import bag

TOKENS = st.lists(st.integers(1, 3), max_size=24)


def tokenize(text):
    return regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())


def tiles_by_brute_force(pattern, text, min_match):
    pattern = [*pattern, None]
    text = [*text, None]
    tiles = []
    while True:
        longest_match = 0, 0, 0
        for pattern_start, text_start in product(range(len(pattern)), range(len(text))):
            length = 0
            while (
                pattern[pattern_start + length] is not None
                and pattern[pattern_start + length] == text[text_start + length]
            ):
                length += 1
            longest_match = (
                (pattern_start, text_start, length)
                if length > longest_match[2]
                else longest_match
            )
        pattern_start, text_start, length = longest_match
        if length < min_match:
            return tiles
        pattern[pattern_start : pattern_start + length] = text[
            text_start : text_start + length
        ] = [None] * length
        tiles.append(longest_match)


def leaks_by_brute_force(rows, items, template_items=5):
    """Return each document's id, leaked item count and max coverage by tiling every item it shares a 5-gram with."""

    def get_ngrams(words):
        return [tuple(words[start : start + 5]) for start in range(len(words) - 4)]

    patterns = {tuple(tokenize(text)) for _, text in items}
    item_freq = Counter(
        ngram for pattern in patterns for ngram in set(get_ngrams(pattern))
    )
    results = Counter()
    for doc_id, text in rows:
        coverages, words = [], tokenize(text)
        shared = item_freq.keys() & get_ngrams(words)
        for pattern in (
            pattern
            for pattern in patterns
            if shared and shared.intersection(get_ngrams(pattern))
        ):
            template_starts = [
                start
                for start, ngram in enumerate(get_ngrams(pattern))
                if item_freq[ngram] >= template_items
            ]
            non_template = set(range(len(pattern))) - {
                start + offset for start in template_starts for offset in range(5)
            }
            positions, min_coverage = (
                (non_template, 0.5)
                if len(non_template) >= 5
                else (set(range(len(pattern))), 1)
            )
            covered = {
                start + offset
                for start, _, length in tiles_by_brute_force(pattern, words, 5)
                for offset in range(length)
            }
            coverages += [
                coverage
                for coverage in [len(covered & positions) / len(positions)]
                if coverage >= min_coverage
            ]
        results[doc_id, len(coverages), max(coverages, default=0)] += 1
    return results


def make_benchmark_df(spark, rows):
    return documents(spark, rows).toDF("item_id", "text")


@settings(deadline=None, max_examples=400)
@given(TOKENS, TOKENS, st.integers(1, 4))
def test_greedy_tiles_match_brute_force(pattern, text, min_match):
    hashed = (mix64(np.array(tokens, np.uint64)) for tokens in (pattern, text))
    assert find_greedy_tiles(*hashed, min_match) == tiles_by_brute_force(
        pattern, text, min_match
    )


@pytest.mark.parametrize("template_items", [5, 100])
def test_template_phrases_do_not_hide_contamination(spark, template_items):
    rng = random.Random(1)
    phrases = [generate_text(f"phrase {n}", 3 + n % 7) for n in range(14)]
    items = [(n, " ".join([phrases[6], *rng.sample(phrases, 3)])) for n in range(15)]
    rows = [(n, " ".join(rng.choices(phrases, k=rng.randrange(6)))) for n in range(120)]
    expected = leaks_by_brute_force(rows + items, items, template_items)
    rules = ContaminationRules(template_items=template_items)
    flagged = flag_contamination(
        documents(spark, rows + items), make_benchmark_df(spark, items), rules
    )
    assert bag(flagged, "doc_id", "n_items", "coverage") == expected
    assert 10 < sum(n_items > 0 for _, n_items, _ in expected) - len(items) < 110


def test_shared_instruction_alone_is_not_flagged_or_tiled(spark, monkeypatch):
    rng = random.Random(1)
    instruction = generate_text("instruction", 16)
    questions = [generate_text(n, 18) for n in range(200)]
    rows = [
        (n, f"{generate_text(f'around {n}', 20)} {instruction}") for n in range(100)
    ]
    for n, words in enumerate(map(str.split, questions), 100):
        parts = [" ".join(words[start : start + 6]) for start in (0, 6, 12)] + [
            instruction
        ] * (n % 2)
        rows.append(
            (
                n,
                f" {generate_text(f'between {n}', 3)} ".join(
                    rng.sample(parts, len(parts))
                ),
            )
        )
    tiling_inputs = []
    original_tiled = decontamination._tiled
    monkeypatch.setattr(
        decontamination,
        "_tiled",
        lambda candidates, id_type: tiling_inputs.append(candidates)
        or original_tiled(candidates, id_type),
    )
    items = make_benchmark_df(
        spark,
        [(n, f"{instruction} {question}") for n, question in enumerate(questions, 100)],
    )
    flagged = flag_contamination(documents(spark, rows), items).filter("contaminated")
    assert bag(flagged, "doc_id", "item_id") == Counter((n, n) for n in range(100, 300))
    assert bag(tiling_inputs[0].selectExpr("size(items)")) == {(1,): 200}


def test_detects_short_and_cjk_items_and_reports_unsearchable_items(spark):
    item_texts = [
        "Who wrote Don Quixote?",
        "Define photosynthesis",
        "堂吉诃德的作者是哪一位西班牙作家？",
        "Yes",
        None,
    ]
    doc_texts = [
        "Quiz: who wrote “Don Quixote”, yes?",
        "Now define photosynthesis.",
        "请问堂吉诃德的作者是哪一位西班牙作家呢",
    ]
    doc_texts += ["Who wrote Don Juan? Define Don Quixote.", "这位作家的作者是谁"]
    items = make_benchmark_df(spark, list(enumerate(item_texts)))
    with pytest.warns(UserWarning, match="2 benchmark items"):
        flagged = flag_contamination(
            documents(spark, list(enumerate(doc_texts))), items
        )
    assert bag(flagged, "doc_id", "item_id") == Counter(
        [(0, 0), (1, 1), (2, 2), (3, None), (4, None)]
    )
    assert bag(unsearched_items(items)) == Counter([(3, "Yes"), (4, None)])


@pytest.mark.parametrize(
    "rows, items",
    [([], [(1, generate_text(1, 20))]), ([(1, generate_text(1, 20))], [])],
)
def test_empty_corpus_or_benchmark_drops_no_rows(spark, rows, items):
    assert bag(
        drop_contaminated(documents(spark, rows), make_benchmark_df(spark, items))
    ) == Counter(rows)
