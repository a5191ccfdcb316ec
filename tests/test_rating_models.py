"""Tests for the boosted rating models, using known preferences and held-out synthetic ratings."""

import random

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, expr

from playlake.lake import Lake
from playlake.models import features, rating
from playlake.models.boosting import BoostingParams
from playlake.models.personal import fit_personal_models
from playlake.operators.sheets import LABEL_COLUMNS, NUMERIC_FEATURES
from playlake.plans import backtest, recommend
from playlake.queries import learning
from playlake.session import create_local_df
from playlake.sources.store import TableStore
from playlake.streaming.ratings import GAME_SCORES, score_new_games
from playlake.streaming.runner import StreamRun
from tests.support import (
    LandingBuilder,
    SimulatedCrash,
    parse_utc,
    rows,
    stop_at_commit,
)

# The synthetic preferences are simple enough to learn with a few trees and no shrinkage.
FEW_TREES = BoostingParams(trees=3, max_depth=2, learning_rate=1.0)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write sheets where accounts 1 and 2 like co-op, 3 dislikes it and 4 has no ratings."""
    landing = LandingBuilder(tmp_path_factory.mktemp("landing"))
    rng = random.Random(9)
    for account, rated_count, unrated_count, co_op_effect in (
        (1, 90, 30, 4),
        (2, 41, 3, 4),
        (3, 20, 60, -1),
    ):
        for game in range(rated_count + unrated_count):
            co_op = game % 2
            landing.sheet(
                account,
                game,
                title=f"Game {game}",
                playtime_hours=rng.choice([None, float("nan"), 1.0, 50.0]),
                tags=repr(
                    ["Co-op"] * co_op + [rng.choice("XYZ"), f"only {account} {game}"]
                ),
                personal_rating=(
                    4 + co_op_effect * co_op + rng.random() / 5
                    if game < rated_count
                    else None
                ),
            )
    landing.sheet(4, 1, tags="['Co-op', 'Never seen']")
    return landing.deliver()


@pytest.fixture(scope="module")
def games(spark, folder):
    return recommend.load_and_split_sheets(spark, folder)


@pytest.fixture(scope="module")
def model(games):
    return rating.fit_rating_model(games.where("split = 'train'"), FEW_TREES)


def compute_error_ratio(scored_pdf, weight_col=None) -> float:
    """Return the model's validation MAE divided by that of a training-mean baseline."""
    scored_pdf = scored_pdf.assign(
        weight=1 if weight_col is None else scored_pdf[weight_col]
    )
    train_pdf, validation_pdf = (
        scored_pdf[scored_pdf.split == split] for split in ("train", "validation")
    )
    errors = [
        np.average(
            abs(validation_pdf.personal_rating - prediction),
            weights=validation_pdf.weight,
        )
        for prediction in (
            validation_pdf.pred,
            np.average(train_pdf.personal_rating, weights=train_pdf.weight),
        )
    ]
    return errors[0] / errors[1]


def test_recommendations_match_synthetic_preferences(spark, folder, output):
    store = recommend.recommend_from_sheets(spark, folder, output, FEW_TREES)
    recommendations_pdf = (
        store.read("recommendations").toPandas().sort_values(["account_id", "rank"])
    )
    assert recommendations_pdf.groupby("account_id").size().to_dict() == {
        1: 25,
        2: 3,
        3: 25,
        4: 1,
    }
    account_pdf = recommendations_pdf[recommendations_pdf.account_id == 1]
    assert (
        set(account_pdf.igdb_id[:15]) == set(range(91, 120, 2))
        and account_pdf.igdb_id.min() >= 90
    )
    assert account_pdf.equals(
        account_pdf.sort_values(["pred", "igdb_id"], ascending=[False, True])
    )

    metrics = store.read("model_error").first()
    assert metrics[:4] == (120, 31, 94, 3 + 5 + 244)
    assert metrics.mae < 0.6 * metrics.baseline_mae
    ranks, names, importances = zip(*rows(store.read("top_features")))
    assert (ranks, names[0], sum(importances)) == (
        tuple(range(1, 26)),
        "tags_co-op",
        pytest.approx(1),
    )


def test_vocabulary_includes_every_training_tag(games, model):
    train_tags = {
        tag for (tags,) in rows(games.where("split = 'train'"), "tags") for tag in tags
    }
    assert set(rows(model.vocabulary, "feature")) == {
        (f"tags_{tag}",) for tag in train_tags
    }
    assert len(train_tags) == 4 + 120


def test_model_learns_rare_tag(spark, landing):
    for game in range(10_000):
        tags, personal_rating = (["Niche"], 10.0) if game % 200 == 0 else ([], 3.0)
        serialized_tags = repr([*tags, f"Filler {game % 301}"])
        landing.sheet(
            game % 7,
            game,
            title=f"Game {game}",
            tags=serialized_tags,
            personal_rating=personal_rating,
        )
    landing.sheet(1, -1, platforms="['Unrated']")
    games = recommend.load_and_split_sheets(spark, landing.deliver())
    model = rating.fit_rating_model(games.where("split = 'train'"), FEW_TREES)
    assert rows(rating.top_features(model, games))[0] == (
        1,
        "tags_niche",
        pytest.approx(1),
    )
    metrics_by_label = {
        row.feature: row for row in rating.error_by_label(model, games).collect()
    }
    niche = metrics_by_label["tags_niche"]
    assert (niche.rated_count, niche.train_count + niche.validation_count) == (50, 50)
    assert niche[4:] == pytest.approx((10, 10, 0, 6.965), abs=0.02)
    assert metrics_by_label["platforms_unrated"][1:] == (
        0,
        0,
        0,
        None,
        None,
        None,
        None,
    )
    assert len(metrics_by_label) == 303


def test_longer_playtime_increases_sample_weight(spark):
    playtime_df = create_local_df(
        spark, [(-5.0, 2.0), (0.0, 2.0), (np.e**5 - 1, 10.0)], "h double, r double"
    )
    weighted_df = playtime_df.toDF("playtime_hours", "r").withColumn(
        "weight", features.playtime_weight()
    )
    assert [weight for (weight,) in rows(weighted_df, "weight")] == pytest.approx(
        [1, 1, 6]
    )
    constant_features_df = weighted_df.selectExpr(
        *(
            "1L AS account_id",
            "bigint(playtime_hours) AS igdb_id",
            "r AS personal_rating",
        ),
        "weight",
        *(f"0D AS {name}" for name in NUMERIC_FEATURES),
        *(f"array('same') AS {name}" for name in LABEL_COLUMNS),
    )
    for weight_col, expected_mean in (("weight", 64 / 8), (None, 14 / 3)):
        model = rating.fit_rating_model(
            constant_features_df, FEW_TREES, weight=weight_col
        )
        assert model.predict(constant_features_df).first().pred == pytest.approx(
            expected_mean
        )


def test_model_ignores_validation_ratings_and_row_order(games, model):
    corrupted_rating = expr("IF(split = 'validation', 1, personal_rating)")
    corrupted_df = games.withColumn("personal_rating", corrupted_rating).repartition(3)
    train_df = features.train_validation_split(corrupted_df).where("split = 'train'")
    refitted_model = rating.fit_rating_model(train_df, FEW_TREES)
    columns = ("account_id", "igdb_id", "pred")
    assert rows(refitted_model.predict(games), *columns) == rows(
        model.predict(games), *columns
    )


def test_extra_numeric_columns_can_be_used_as_features(spark, folder, output):
    sheets_df = Lake(spark, folder).decoded_sheets.withColumn(
        "hint", col("personal_rating")
    )
    untagged_df = sheets_df.withColumn("tags", col("platforms"))
    model = recommend.recommend(
        untagged_df, TableStore(spark, output), FEW_TREES, ["hint"]
    )
    assert model.importances()["hint"] > 0.9


def test_predictive_tag_ranks_first_in_explanations(games, model):
    recommendations_df = rating.top_recommendations(model.predict(games))
    reasons_df = rating.explain_recommendations(
        model, recommendations_df, games.where("split = 'train'")
    )
    top_reasons_pdf = reasons_df.where("reason_rank = 1").toPandas()
    assert len(top_reasons_pdf) == 54
    assert (
        (top_reasons_pdf.feature == "tags_co-op") == (top_reasons_pdf.igdb_id % 2 == 1)
    ).all()
    assert (
        top_reasons_pdf.lift[top_reasons_pdf.feature == "tags_co-op"]
        .between(2, 5)
        .all()
    )


def test_saved_model_streaming_scores_match_batch_scores(
    spark, landing, output, games, model
):
    store = TableStore(spark, output)
    recommend.save_model(model, store)
    for _ in range(2):
        landing.sheet(
            7, 1, title="Twice", tags="['CO-OP', 'Unknown']", personal_rating=np.nan
        )
    landing.sheet(7, 2, personal_rating=5.0)
    landing.sheet(7, None)
    run = StreamRun(spark, landing.deliver(), output)
    with stop_at_commit(1, published=True), pytest.raises(StreamingQueryException):
        score_new_games(run).awaitTermination()
    score_new_games(run).awaitTermination()
    expected = model.predict(games.where("account_id = 4")).first().pred
    assert rows(store.read(GAME_SCORES)) == [(7, 1, "Twice", expected)] * 2


def test_tuning_scores_every_training_game_once_and_saves_best_model(
    spark, folder, output, games
):
    store = recommend.tune_from_sheets(spark, folder, output, BoostingParams(trees=8))
    trials_pdf = (
        store.read("tuning")
        .toPandas()
        .sort_values(["cv_mae", "max_depth", "rate_percent"])
    )
    assert set(zip(trials_pdf.max_depth, trials_pdf.rate_percent)) == {
        (3, 10),
        (3, 30),
        (6, 10),
        (6, 30),
    }
    assert trials_pdf.best.tolist() == [True, False, False, False]
    assert (
        set(trials_pdf.scored_rows) == {120} and trials_pdf.baseline_mae.nunique() == 1
    )
    best_trial = trials_pdf.iloc[0]
    saved_model = recommend.load_model(store)
    assert best_trial.cv_mae < 0.6 * best_trial.baseline_mae
    best_params = BoostingParams(
        8, int(best_trial.max_depth), best_trial.rate_percent / 100
    )
    refitted_model = rating.fit_rating_model(
        games.where("split = 'train'"), best_params
    )
    assert saved_model.trees.to_json() == refitted_model.trees.to_json()


def test_personal_models_learn_per_account_preferences(games):
    games = games.drop("split")
    result = fit_personal_models(games)
    scored_pdf = result.predictions.toPandas()
    assert scored_pdf.groupby("account_id").size().to_dict() == {1: 120, 2: 44, 3: 80}
    top_ranked_pdf = scored_pdf[scored_pdf["rank"] == 1].sort_values("account_id")
    assert (top_ranked_pdf.igdb_id % 2).tolist() == [1, 1, 0]
    assert scored_pdf["rank"].count() == 53 and set(
        scored_pdf.dropna(subset="rank").split
    ) == {"unrated"}
    split_sizes = rows(
        result.errors.where("mae < 0.3"), "account_id", "train_rows", "validation_rows"
    )
    assert split_sizes == [(1, 72, 18), (2, 32, 9), (3, 16, 4)]
    assert rows(result.features.where("rank = 1"), "feature") == [("tags_co-op",)] * 3

    single_account_result = fit_personal_models(games.where("account_id = 3"))
    assert rows(single_account_result.predictions) == rows(
        result.predictions.where("account_id = 3")
    )


def test_personal_models_are_independent_of_partitioning_and_task_size(games):
    games = games.drop("split")
    default_result = fit_personal_models(games, FEW_TREES)
    repartitioned_result = fit_personal_models(
        games.repartition(3), FEW_TREES, max_task_games=45
    )
    assert rows(repartitioned_result.predictions) == rows(default_result.predictions)
    assert rows(repartitioned_result.features) == rows(default_result.features)
    assert rows(default_result.features.groupBy("account_id").count()) == [
        (1, 25),
        (2, 25),
        (3, 25),
    ]


def test_account_with_constant_ratings_ranks_all_features_by_name(spark, landing):
    for game in range(10):
        landing.sheet(
            1, game, title=str(game), tags=f"['{game % 2}']", personal_rating=4.2
        )
    names = [*sorted(NUMERIC_FEATURES), "tags_0", "tags_1"]
    top_features_df = learning.personal_top_features(spark, landing.deliver())
    assert rows(top_features_df) == [
        (1, name, 0, rank) for rank, name in enumerate(names, start=1)
    ]


def test_pooled_model_beats_mean_baseline_on_validation_set(spark, world):
    scored_pdf = learning.rating_model_validation(spark, world).toPandas()
    train_pdf = scored_pdf[scored_pdf.split == "train"]
    assert len(train_pdf) == len(scored_pdf) * 4 // 5
    assert scored_pdf.baseline.unique() == pytest.approx(
        [train_pdf.personal_rating.mean()]
    )
    assert compute_error_ratio(scored_pdf) <= 0.9


def test_weighted_model_beats_weighted_mean_baseline_on_validation_set(spark, world):
    scored_pdf = learning.playtime_weighted_model(spark, world).toPandas()
    assert scored_pdf.weight.min() == 1
    assert compute_error_ratio(scored_pdf, "weight") <= 0.9


def test_description_model_beats_mean_baseline_on_validation_set(spark, world):
    scored_pdf = learning.description_rating_model(spark, world).toPandas()
    assert np.isfinite(scored_pdf.pred).all() and "unrated" in set(scored_pdf.split)
    assert compute_error_ratio(scored_pdf) <= 0.9


def test_personal_models_beat_per_account_mean_baseline(spark, tables):
    scored_pdf = learning.personal_rating_models(spark, tables).toPandas()
    account_means = (
        scored_pdf[scored_pdf.split == "train"]
        .groupby("account_id")
        .personal_rating.mean()
    )
    model_mae, baseline_mae = (
        abs(scored_pdf.personal_rating - prediction).groupby(scored_pdf.split).mean()
        for prediction in (scored_pdf.pred, scored_pdf.account_id.map(account_means))
    )
    assert model_mae.train <= 0.8 * baseline_mae.train
    assert model_mae.validation <= baseline_mae.validation


def test_refresh_and_recommend_resumes_without_rerunning_completed_stages(
    spark, world, output
):
    store = TableStore(spark, output)
    with stop_at_commit(2), pytest.raises(SimulatedCrash):
        recommend.refresh_and_recommend(spark, world, output)
    library_paths = store.folders("steam_library")
    recommend.refresh_and_recommend(spark, world, output)
    with stop_at_commit(1):
        recommend.refresh_and_recommend(spark, world, output)
    assert store.folders("steam_library") == library_paths

    metrics = store.read("model_error").first()
    assert metrics.mae <= 0.9 * metrics.baseline_mae
    recommendations_df = store.read("recommendations").join(
        store.read("games_data"), ["account_id", "igdb_id"]
    )
    assert set(rows(recommendations_df, "personal_rating")) == {(None,)}


def test_backtest_does_not_leak_data_landed_after_cutoff(spark, landing, output):
    for game in range(8):
        landing.game(game, f"Game {game}", genres=["Odd" if game % 2 else "Even"])
        landing.game(game, f"Game {game}", "01-11", landed="05-01", genres=["Changed"])
        landing.link(game, game, f"/app/{game}")
    for account in range(10):
        landing.owned(account, *[(game, "App", 0, 0) for game in range(8)])
        for game in range(4):
            landing.rate(account, game, 8.0 if game % 2 else 2.0)
    for game, personal_rating in ((0, 10.0), (4, 3.0), (5, None), (7, 10.0)):
        landing.rate(1, game, personal_rating, "05-01")
    folder = landing.deliver()
    store = backtest.backtest_recommendations(spark, folder, output, parse_utc("05-01"))
    assert rows(store.read(backtest.BACKTEST).drop("baseline")) == [
        (1, 4, 3.0, pytest.approx(2, abs=1e-5), 4, 3, True),
        (1, 7, 10.0, pytest.approx(8, abs=1e-5), 4, 2, True),
    ]
    metrics = store.read(backtest.BACKTEST_ERROR).first()
    actual = (metrics.train_rows, metrics.mae, *metrics[-3:])
    assert actual == pytest.approx((32, 0, 2, 1.5, 3.5), abs=1e-5)
    assert TableStore(spark, output).tables() == []
