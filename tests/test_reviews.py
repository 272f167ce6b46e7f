"""Test review-trained models against baselines and known labels. Names, phone numbers and reviews are synthetic."""

import random
from datetime import datetime
from itertools import combinations

import pytest
from loglab.plans import labs, weblogs
from tests.support import bag, make_df

JANUARY, FEBRUARY, MARCH = (datetime(2024, month, 1) for month in (1, 2, 3))
FIRST_NAMES = "Марина Карина Мария Дарья Алина Алиса Арина Ирина Елена Анна Инна Ольга Вера Нина".split()
PATRONYMICS = (
    "Петровна Ивановна Олеговна Юрьевна Павловна Львовна Ильинична Глебовна".split()
)


def make_reviews_df(spark, table, reviews):
    return make_df(
        spark, table, [(review_id, *review) for review_id, review in enumerate(reviews)]
    )


def pairs_within(groups):
    return {
        pair for group in groups.values() for pair in combinations(sorted(group), 2)
    }


@pytest.mark.parametrize(
    "backtest", [weblogs.robot_review_backtest, labs.duplicate_review_backtest]
)
def test_predictions_agree_with_held_out_reviews(spark, larger_sample_dir, backtest):
    rows = backtest(spark, larger_sample_dir).collect()
    assert len(rows) > 50 and min(row.reviewed_at for row in rows) >= MARCH
    assert sum(row.predicted == row.verdict for row in rows) >= 0.85 * len(rows)
