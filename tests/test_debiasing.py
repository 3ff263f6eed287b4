import random
from collections import defaultdict
from statistics import fmean

import pytest

from starledger.operators.debiasing import debiased_ratings
from starledger.session import create_local_df
from tests.support import collect_rows


def get_adjusted_ratings(spark, ratings, **kwargs):
    reviews_df = create_local_df(
        spark, ratings, "user_id string, parent_asin string, rating float"
    )
    return dict(
        collect_rows(
            debiased_ratings(reviews_df, **kwargs), "parent_asin", "adjusted_rating"
        )
    )


def brute_force_adjusted_ratings(ratings):
    global_mean = fmean(rating for _, _, rating in ratings)

    def fit_biases(key_index, other_biases):
        residuals = defaultdict(list)
        for row in ratings:
            residuals[row[key_index]].append(
                row[2] - global_mean - other_biases.get(row[1 - key_index], 0)
            )
        return {
            key: sum(values) / (len(values) + 5) for key, values in residuals.items()
        }

    user_biases = {}
    for _ in range(10):
        parent_biases = fit_biases(1, user_biases)
        user_biases = fit_biases(0, parent_biases)
    return {
        parent_asin: global_mean + bias for parent_asin, bias in parent_biases.items()
    }


@pytest.mark.usefixtures("no_broadcasts")
def test_matches_brute_force_with_skewed_user_and_parent_keys(spark):
    rng = random.Random(7)

    def sample_key():
        return "" if rng.random() < 1 / 3 else str(rng.randrange(40))

    ratings = [
        (sample_key(), sample_key(), rng.choice([1.0, 3.5, 5.0])) for _ in range(600)
    ]
    assert get_adjusted_ratings(spark, [*ratings, ("1", None, 1.0)]) == pytest.approx(
        brute_force_adjusted_ratings(ratings)
    )


def test_adjusts_ratings_up_for_harsh_users_and_down_for_lenient_users(spark):
    typical_ratings = {"harsh": 1.0, "lenient": 5.0}
    rating_history = [
        (user, f"p{i}", rating)
        for i in range(20)
        for user, rating in typical_ratings.items()
    ]
    result = get_adjusted_ratings(
        spark,
        [*rating_history, ("harsh", "A", 3.0), ("lenient", "B", 3.0)],
        iterations=2,
    )
    assert result["A"] > 3 > result["B"]


def test_empty_input_returns_no_ratings(spark):
    assert get_adjusted_ratings(spark, [], iterations=2) == {}
