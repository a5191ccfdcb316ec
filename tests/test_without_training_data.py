"""Tests that models with no training data return no predictions instead of failing."""

import pytest

from playlake.queries import learning, reports, streams
from tests.support import LandingBuilder, rows


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Land one example per dataset, so the 80% training split rounds down to zero rows."""
    landing = LandingBuilder(tmp_path_factory.mktemp("landing"))
    landing.sheet(1, 1, tags="['Solo']", personal_rating=7.0)
    landing.sheet(1, 2)
    landing.owned(1, (10, "Forge", 5, 0))
    landing.game(7, "Forge", summary="Words", genres=["Genre"])
    landing.link(1, 7, "/app/10")
    landing.rate(1, 7, 8.0, "06-20")
    return landing.deliver()


@pytest.mark.parametrize(
    "query",
    [
        learning.recommend_games,
        learning.recommendation_reasons,
        learning.recommendation_backtest,
        learning.rating_error_by_label,
        learning.rating_model_tuning,
        learning.permutation_importance,
        learning.shapley_importance,
        learning.recommendation_breakdown,
        learning.updated_model_validation,
        learning.resumable_model_training,
        learning.personal_rating_models,
        learning.description_rating_model,
        learning.missing_genre_prediction,
        learning.collaborative_ratings,
        learning.taste_segments,
        streams.stream_score_games,
    ],
)
def test_query_returns_no_rows(spark, folder, query):
    assert rows(query(spark, folder)) == []


def test_error_report_still_counts_games(spark, folder):
    assert rows(learning.rating_model_error(spark, folder)) == [
        (0, 1, 1, 4, None, None)
    ]


def test_title_matcher_returns_apps_with_null_predictions(spark, folder):
    matches_df = learning.learned_title_matcher(spark, folder)
    assert rows(matches_df) == [(10, "validation", 7, None, None)]


def test_bias_adjustment_leaves_single_rating_unchanged(spark, folder):
    assert rows(reports.bias_adjusted_ratings(spark, folder)) == [(7, 1, 8.0, 8.0)]
