"""Tests for the rating model's Shapley values, using a brute-force reference implementation."""

from itertools import product
from math import comb
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from playlake.models import rating, shapley
from playlake.models.boosting import BoostingParams
from playlake.models.features import indicator_names
from playlake.models.forest import Forest
from playlake.models.shapley import ABSENT_LABELS, Explainer
from playlake.queries import learning
from tests.support import get_explain_output, rows
from tests.test_boosting import make_synthetic_games


@pytest.fixture(scope="module")
def games(spark):
    """Return games with a two-tag interaction and noise causing repeated splits on one feature."""
    rating_expr = "2 + 4 * int(id % 2 = 0 AND id % 3 = 0) - int(id % 3 = 1) + 2 * noise"
    return make_synthetic_games(
        spark, 120, "array('a' || id % 2, 'b' || id % 3)", rating_expr
    )


@pytest.fixture(scope="module")
def model(games):
    return rating.fit_rating_model(
        games.where("split = 'train'"), BoostingParams(trees=5)
    )


@pytest.fixture(scope="module")
def explainer(model, games):
    return Explainer.of(model, games.where("split = 'train'"))


@pytest.fixture(scope="module")
def expected(model, games) -> tuple[np.ndarray, np.ndarray]:
    """Return the validation feature matrix and its Shapley values, ordered by game ID."""
    background, feature_matrix = (
        build_feature_matrix(model.trees, games, split)
        for split in ("train", "validation")
    )
    return feature_matrix, np.array(
        [
            brute_force_shapley(model.trees, sample, background)
            for sample in feature_matrix
        ]
    )


def build_feature_matrix(forest: Forest, games, split: str) -> np.ndarray:
    feature_cols = rating.numeric_feature_array(forest.numeric).alias(
        "numbers"
    ), indicator_names().alias("names")
    _, *columns = zip(
        *rows(games.where(games.split == split).select("igdb_id", *feature_cols))
    )
    return np.vstack([batch for _, batch in forest.chunks(*map(pa.array, columns))])


def brute_force_shapley(
    forest: Forest, sample: np.ndarray, background: np.ndarray
) -> np.ndarray:
    """Compute exact Shapley values by scoring every feature coalition on every background row."""
    num_features = len(sample)
    shap_values = np.zeros(len(sample))
    for coalition in product([False, True], repeat=num_features):
        coalition_value = (
            forest.leaf_steps(np.where(coalition, sample, background))
            .sum(axis=1)
            .mean()
        )
        for feature_index, in_coalition in enumerate(coalition):
            normalizer = num_features * comb(
                num_features - 1, sum(coalition) - in_coalition
            )
            shap_values[feature_index] += (
                coalition_value if in_coalition else -coalition_value
            ) / normalizer
    return shap_values


def test_shap_values_match_brute_force_and_are_additive(
    model, games, explainer, expected
):
    validation_df = model.predict(games.where("split = 'validation'"))
    shap_df = shapley.with_shap_values(explainer, validation_df)
    assert "Exchange" not in get_explain_output(shap_df) and explainer.paths.slots > 3
    actual = sorted(shap_df.collect(), key=lambda row: row.igdb_id)
    for row, feature_values, shap_values in zip(actual, *expected, strict=True):
        reported_mask = (feature_values != 0) | np.isin(
            model.trees.features, model.numeric
        )
        names, reported_values, contributions = zip(*row.parts)
        assert names == (*np.array(model.trees.features)[reported_mask], ABSENT_LABELS)
        assert reported_values == (*feature_values[reported_mask], 0)
        assert contributions == pytest.approx(
            [*shap_values[reported_mask], shap_values[~reported_mask].sum()], abs=1e-10
        )
        assert row.baseline + sum(contributions) == pytest.approx(row.pred, abs=1e-10)


def test_importance_is_mean_absolute_shap_value(model, games, explainer, expected):
    actual = rows(
        shapley.shapley_importance(explainer, games.where("split = 'validation'"))
    )
    assert sorted(row[1] for row in actual) == sorted(model.trees.features)
    assert (
        actual == sorted(actual, key=lambda row: (-row[2], row[1]))
        and actual[0][0] == 1
    )
    for _, feature, importance, game_count, mean, _ in actual:
        feature_values, shap_values = (
            matrix[:, model.trees.features.index(feature)] for matrix in expected
        )
        assert importance == pytest.approx(np.abs(shap_values).mean(), abs=1e-10)
        assert game_count == np.count_nonzero(feature_values)
        assert mean == (
            pytest.approx(shap_values[feature_values != 0].mean())
            if game_count
            else None
        )


def test_explainer_is_invariant_to_background_partitioning_and_duplication(
    model, games, explainer
):
    train_df = games.where("split = 'train'")
    rebuilt_explainer = Explainer.of(model, train_df.union(train_df).repartition(5))
    assert np.array_equal(rebuilt_explainer.steps, explainer.steps)


def test_trees_without_splits_have_zero_contributions(games):
    constant_rating_df = games.selectExpr(
        "* EXCEPT (personal_rating)", "7D AS personal_rating"
    )
    explainer = Explainer.of(
        rating.fit_rating_model(constant_rating_df, BoostingParams(trees=2)),
        constant_rating_df,
    )
    shap_df = shapley.with_shap_values(explainer, constant_rating_df).selectExpr(
        "baseline", "inline(parts)"
    )
    assert set(rows(shap_df, "baseline", "contribution")) == {(7, 0)}


def test_explainer_requires_background_and_enforces_table_size_limit(
    model, games, monkeypatch
):
    assert Explainer.of(model, games.where("igdb_id < 0")) is None
    monkeypatch.setattr(shapley, "MAX_TABLE_VALUES", 100)
    with pytest.raises(ValueError):
        Explainer.of(model, games)


def test_full_model_shap_values_are_additive_for_every_recommendation(spark, tables):
    shap_pdf = learning.recommendation_breakdown(spark, tables).toPandas()
    by_game = shap_pdf.groupby(["account_id", "rank"])
    totals = by_game.baseline.first() + by_game.contribution.sum()
    assert len(totals) > 25 and np.allclose(
        totals, by_game.pred.first(), rtol=0, atol=1e-9
    )
    assert not shap_pdf.duplicated(["account_id", "rank", "feature"]).any()


def test_full_size_model_explains_thousands_of_games_per_batch(spark):
    games = make_synthetic_games(
        spark, 4000, "array('tag ' || id % 41)", "1 + 9 * noise"
    )
    model = rating.fit_rating_model(games)
    with patch.object(
        shapley, "sum_over_games", wraps=shapley.sum_over_games
    ) as sum_spy:
        shapley.shapley_importance(Explainer.of(model, games), games)
    feature_arrays = pa.array([[1.0, 2.0, 0.0]] * 50_000), pa.array(
        [["tags_tag 1"]] * 50_000
    )
    _, batch = next(model.trees.chunks(*feature_arrays, **sum_spy.call_args.kwargs))
    assert 2000 <= len(batch) < 50_000


def test_shap_values_are_computed_once_per_recommendation(model, games, explainer):
    placeholder_exprs = "double(NULL) AS personal_rating", "'' AS title"
    unrated_df = games.selectExpr("* EXCEPT (personal_rating)", *placeholder_exprs)
    shap_df = shapley.compute_recommendation_shap_values(model, explainer, unrated_df)
    assert get_explain_output(shap_df).count("break_down(") == 1
    assert shap_df.where(shap_df.feature == ABSENT_LABELS).count() == 120


@pytest.mark.parametrize("depth", [1, 3, 9])
def test_shared_leaf_lookups_match_brute_force_at_any_tree_depth(games, depth):
    train_df = games.where("split = 'train'")
    model = rating.fit_rating_model(train_df, BoostingParams(trees=6, max_depth=depth))
    explainer = Explainer.of(model, train_df)
    background, feature_matrix = (
        build_feature_matrix(model.trees, games, split)
        for split in ("train", "validation")
    )
    expected = np.array(
        [
            brute_force_shapley(model.trees, sample, background)
            for sample in feature_matrix[:4]
        ]
    )
    assert explainer.contributions(feature_matrix[:4]) == pytest.approx(
        expected, abs=1e-10
    )
    assert len(explainer.paths.codes(feature_matrix)) < len(explainer.paths.leaves)
