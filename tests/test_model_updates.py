"""Tests for incrementally training a rating model by adding trees for unseen games."""

import numpy as np
import pytest

from playlake.models import rating
from playlake.models.boosting import BoostingParams
from playlake.plans import recommend
from playlake.queries import learning
from playlake.session import create_local_df
from playlake.sources.scratch import materialize
from tests.support import get_explain_output, rows
from tests.test_boosting import (
    SMALL_BOOSTING,
    reference_boosting,
    make_random_examples,
    make_synthetic_games,
)

GAME_SCHEMA = """account_id long, igdb_id long, personal_rating double, playtime_hours double,
    achievement_progress double, reviews_percent double, platforms array<string>,
    tags array<string>"""


def test_new_trees_match_dense_reference_fitted_on_residuals(spark):
    examples = make_random_examples()
    data = [
        (0, key, target, *numbers, 0.0, [], tags)
        for key, target, _, numbers, tags in examples
    ]
    games_df = materialize(create_local_df(spark, data, GAME_SCHEMA).coalesce(2))
    base = rating.fit_rating_model(
        games_df.where("NOT array_contains(tags, 'a')"), SMALL_BOOSTING
    )
    updated = rating.update_rating_model(base, games_df, SMALL_BOOSTING)
    scored_df = rating.predict_before_and_after(base, updated, games_df)
    _, before, after = np.transpose(rows(scored_df, "igdb_id", "earlier_pred", "pred"))
    residuals = [
        (key, target - before[key], 1.0, *features)
        for key, target, _, *features in examples
    ]
    assert after == pytest.approx(
        before + reference_boosting(residuals, SMALL_BOOSTING), abs=1e-9
    )
    assert (
        "tags_a" in updated.trees.indicators and "tags_a" not in base.trees.indicators
    )
    vocabulary = [(f"tags_{tag}", index) for index, tag in enumerate("abcdefghijkl")]
    assert rows(updated.vocabulary) == vocabulary
    assert rating.update_rating_model(base, games_df.where("igdb_id < 0")) is base


def test_single_pass_scoring_matches_scoring_each_model_separately(spark):
    games_df = make_synthetic_games(
        spark, 200, "array('a' || id % 5)", "id % 5 + 3 * noise"
    )
    base = rating.fit_rating_model(
        games_df.where("igdb_id % 5 > 1"), BoostingParams(trees=20)
    )
    updated = rating.update_rating_model(base, games_df, SMALL_BOOSTING)
    before, after = (
        rows(model.predict(games_df), "igdb_id", "pred") for model in (base, updated)
    )
    combined_df = rating.predict_before_and_after(base, updated, games_df)
    assert get_explain_output(combined_df).count("concat(tags_,") == 1
    assert rows(combined_df, "igdb_id", "earlier_pred") == before != after
    assert rows(combined_df, "igdb_id", "pred") == after

    swapped_df = rating.predict_before_and_after(updated, base, games_df)
    assert (
        rows(swapped_df, "igdb_id", "earlier_pred") == after
        and swapped_df.columns == combined_df.columns
    )


def test_update_is_saved_only_if_mae_improves_and_remains_explainable(
    spark, landing, output
):
    def add_sheets(games: range, tag: str, stars: float) -> None:
        for game in games:
            landing.sheet(
                1, game, title=str(game), tags=repr([tag]), personal_rating=stars
            )

    add_sheets(range(30), "Dull", 2.0)
    add_sheets(range(30, 60), "Fair", 5.0)
    recommend.train_from_sheets(
        spark, landing.deliver(), output, BoostingParams(trees=8)
    )
    add_sheets(range(60, 90), "New", 10.0)
    add_sheets(range(90, 91), "New", None)
    store = recommend.update_from_sheets(spark, landing.deliver(), output)
    report = store.read(recommend.MODEL_UPDATE).first()
    assert (
        report[:3] == (8, 18, 18)
        and report.kept
        and report.mae < 0.2 * report.earlier_mae
    )

    overshooting_params = BoostingParams(trees=1, learning_rate=9)
    recommend.update_from_sheets(spark, landing.deliver(), output, overshooting_params)
    assert rows(store.read(recommend.MODEL_UPDATE), "trees", "kept") == [(19, False)]
    assert len(recommend.load_model(store).trees.roots) == 18

    recommend.explain_saved_model(spark, landing.deliver(), output)
    contributions = rows(
        store.read(recommend.RECOMMENDATION_BREAKDOWN),
        "contribution",
        "igdb_id",
        "feature",
    )
    assert contributions[-1][1:] == (90, "tags_new")
    for table in (recommend.SHAPLEY_IMPORTANCE, recommend.PERMUTATION_IMPORTANCE):
        assert rows(store.read(table), "rank", "feature")[0] == (1, "tags_new")


def test_updated_model_reduces_training_error_on_recent_ratings(spark, tables):
    scored = learning.updated_model_validation(spark, tables).toPandas()
    assert not scored.duplicated(["account_id", "igdb_id"]).any()
    recent = scored[scored.recent & (scored.split == "train")]
    mae = (
        recent[["earlier_pred", "pred"]]
        .sub(recent.personal_rating, axis=0)
        .abs()
        .mean()
    )
    assert mae.pred < mae.earlier_pred
