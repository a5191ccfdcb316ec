"""Tests for rating biases, recommenders, segments and classifiers.

Results are checked against exact solutions or held-out data.
"""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from playlake.lake import Lake
from playlake.models import collaborative
from playlake.models.genres import predict_genres
from playlake.models.vectors import Vocabulary, sparse_vector
from playlake.operators.title_matching import match_by_title
from playlake.queries import learning, reports
from playlake.session import create_local_df
from tests.support import rows


def test_adjusted_ratings_match_the_ridge_regression_solution(spark, landing):
    rng = random.Random(10)
    pairs = {(account, 0) for account in range(60)}
    pairs |= {(rng.randrange(60), rng.randrange(15)) for _ in range(200)} | {(60, 15)}
    ratings = np.array([rng.randint(2, 20) / 2 for _ in pairs])
    design = np.zeros((len(pairs), 16 + 61))
    for row, (account, game) in enumerate(pairs):
        landing.rate(account, game, ratings[row], copies=1 + row % 2)
        design[row, [game, 16 + account]] = 1
    normal_matrix = design.T @ design + 5 * np.eye(design.shape[1])
    biases = np.linalg.solve(normal_matrix, design.T @ (ratings - ratings.mean()))
    actual = rows(reports.bias_adjusted_ratings(spark, landing.deliver()))
    assert [row[-1] for row in actual] == pytest.approx(
        ratings.mean() + biases[:16], abs=1e-7
    )


def test_collaborative_model_beats_mean_baseline_on_later_ratings(spark, world, exact):
    ratings = exact("current_ratings")
    train = ratings[ratings.rated_at < "2024-06-15"]
    scored = learning.collaborative_ratings(spark, world).toPandas()
    assert len(scored) == len(ratings) - len(train)
    assert scored.pred.between(
        train.personal_rating.min(), train.personal_rating.max()
    ).all()
    is_known = scored.account_id.isin(train.account_id) & scored.igdb_id.isin(
        train.igdb_id
    )
    assert (scored.cold == ~is_known).all()
    actual = scored.personal_rating[is_known]
    pred = scored.pred[is_known]
    assert (
        abs(actual - pred).mean()
        <= 0.9 * abs(actual - train.personal_rating.mean()).mean()
    )


def test_top_k_apps_match_brute_force_scoring(spark):
    rng = np.random.default_rng(11)
    user_factors = rng.integers(-3, 4, (40, 3)).astype(float)
    item_factors = np.round(rng.normal(size=(700, 3)) * rng.lognormal(1, 1, (700, 1)))
    is_owned = rng.random((40, 700)) < np.linspace(0, 0.998, 40)[:, None]
    top_df = collaborative.rank_unowned_apps(
        create_local_df(
            spark,
            list(enumerate(user_factors)),
            "account_id bigint, taste array<double>",
        ),
        create_local_df(
            spark,
            list(enumerate(item_factors)),
            "steam_appid bigint, traits array<double>",
        ),
        create_local_df(
            spark,
            np.argwhere(is_owned).tolist(),
            "account_id bigint, steam_appid bigint",
        ),
        limit=5,
    )
    expected = []
    for account, scores in enumerate(user_factors @ item_factors.T):
        apps = sorted(np.flatnonzero(~is_owned[account]), key=lambda app: -scores[app])[
            :5
        ]
        expected += [
            (account, rank, app, scores[app]) for rank, app in enumerate(apps, start=1)
        ]
    assert rows(top_df, "account_id", "rank", "steam_appid", "score") == expected


def test_candidates_are_pruned_when_item_factors_differ_only_in_direction(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    original_ranked = collaborative._ranked
    scored_counts = []
    user_factors, item_factors = (
        np.eye(20)[np.arange(size) % 20] + rng.normal(0, 0.02, (size, 20))
        for size in (40, 1000)
    )

    def count_and_rank(scores, limit: int):
        scored_counts.append(scores.count())
        return original_ranked(scores, limit)

    monkeypatch.setattr(collaborative, "_ranked", count_and_rank)
    top_df = collaborative.rank_unowned_apps(
        create_local_df(
            spark,
            list(enumerate(user_factors)),
            "account_id bigint, taste array<double>",
        ),
        create_local_df(
            spark,
            list(enumerate(item_factors)),
            "steam_appid bigint, traits array<double>",
        ),
        create_local_df(spark, [], "account_id bigint, steam_appid bigint"),
        limit=5,
    )
    expected = (
        np.argsort(-user_factors @ item_factors.T, axis=1)[:, :5].ravel().tolist()
    )
    assert [
        app for *_, app in rows(top_df, "account_id", "rank", "steam_appid")
    ] == expected
    assert sum(scored_counts) < 0.07 * 40 * 1000


def test_recommends_unowned_apps_from_the_same_cluster(spark):
    rng = random.Random(12)
    plays = [
        (a, app, 90.0)
        for a in range(200)
        for app in rng.sample(range(a % 2, 120, 2), 25)
    ]
    owned_df = create_local_df(
        spark, plays, "account_id bigint, steam_appid bigint, playtime double"
    )
    accounts_df = spark.range(6).toDF("account_id")
    actual = rows(
        collaborative.recommend_apps(owned_df, accounts_df, limit=35),
        "account_id",
        "steam_appid",
    )
    cluster_pairs = {
        (account, app) for account in range(6) for app in range(account % 2, 120, 2)
    }
    assert set(actual) == cluster_pairs - {play[:2] for play in plays}
    assert rows(collaborative.recommend_apps(owned_df.limit(0), accounts_df)) == []


def test_held_out_hit_rate_is_near_or_above_popularity_baseline(spark, world, exact):
    owned = exact("owned_games")
    plays = owned[owned.playtime > 0]
    plays = plays.sort_values(["last_played", "steam_appid"], ascending=[False, True])
    active = plays[plays.groupby("account_id").playtime.transform("size") >= 5]
    held_out = active.groupby("account_id").head(1)
    popular_apps = plays.drop(held_out.index).steam_appid.value_counts().index
    libraries = owned.drop(held_out.index).groupby("account_id").steam_appid.agg(set)
    baseline_hits = sum(
        app
        in [
            candidate
            for candidate in popular_apps
            if candidate not in libraries[account]
        ][:25]
        for account, app in zip(held_out.account_id, held_out.steam_appid)
    )
    recs = learning.playtime_recommendations(spark, world).toPandas()
    assert len(recs) == 25 * len(held_out)
    assert recs.hit.sum() == len(recs.merge(held_out)) == len(recs.merge(owned))
    assert recs.hit.sum() >= 0.9 * baseline_hits


def test_segments_are_compact_and_centroid_distances_are_exact(spark, world, exact):
    owned, tags = (exact(name) for name in ("owned_games", "app_tags"))
    tagged = owned.merge(tags)
    app_counts = tagged.groupby("account_id").steam_appid.nunique()
    profiles = pd.crosstab(tagged.account_id, tagged.tag).div(app_counts, axis=0)[
        app_counts >= 3
    ]
    result = (
        learning.taste_segments(spark, world)
        .toPandas()
        .set_index("account_id")
        .sort_index()
    )
    assert result.app_count.to_dict() == app_counts[app_counts >= 3].to_dict()
    centroids = profiles.groupby(result.segment).transform("mean")
    assert np.allclose(result.distance, ((profiles - centroids) ** 2).sum(axis=1))
    assert set(result.segment) == set(range(8))
    assert (
        result.distance.sum()
        <= 0.9 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


def test_each_feature_has_a_unique_vector_index(spark):
    df = spark.range(70_000).selectExpr(
        "id % 7 AS key", "string(id) AS feature", "id / 4 x"
    )
    vocabulary = Vocabulary.of(df.where("key > 0"))
    cells_df = vocabulary.cells(df, ["key"], "x")
    vectors = dict(
        cells_df.select("key", sparse_vector(col("cells"), vocabulary.size)).collect()
    )
    assert not vectors[0].numNonzeros()
    expected = [
        int(name) / 4 for name in sorted(str(n) for n in range(70_000) if n % 7)
    ]
    assert sum(vector.toArray() for vector in vectors.values()).tolist() == expected


def test_can_predict_a_genre_that_no_single_word_ranks_highest(spark):
    words = "red green blue black".split()
    games = [
        (word, [f"{word} {n}" for n in range(3)]) for word in words for _ in range(15)
    ]
    games += [(word, [*genres, "Common"]) for word, genres in games for _ in range(6)]
    games += [("plain", ["Other"])] * 4000 + [(" ".join(words), None)]
    schema = "igdb_id bigint, summary string, genres array<string>"
    catalog_df = create_local_df(
        spark, [(i, *game) for i, game in enumerate(games)], schema
    )
    null_columns = dict.fromkeys(
        ("themes", "keywords"), lit(None).cast("array<string>")
    )
    result_df = predict_genres(catalog_df.withColumns(null_columns)).where(
        "split = 'missing'"
    )
    assert rows(result_df, "predicted_genre") == [("Common",)]


def test_genres_are_learned_from_words(spark, landing):
    for game in range(20):
        genre, summary = [("Racing", "Fast CARS"), ("Puzzle", "Falling blocks")][
            game % 2
        ]
        landing.game(game, summary=summary, genres=[genre, genre])
    landing.game(20, summary="cars!")
    landing.game(21, summary="Blocks", genres=[])
    landing.game(22, genres=["Without a summary"])
    result_df = learning.missing_genre_prediction(spark, landing.deliver())
    mismatched_df = result_df.where("startswith(genres, predicted_genre) IS NOT TRUE")
    assert rows(mismatched_df) == [
        (20, "missing", None, "Racing"),
        (21, "missing", None, "Puzzle"),
    ]


def test_held_out_genre_accuracy_meets_threshold(spark, tables):
    held_out_df = learning.missing_genre_prediction(spark, tables).where(
        "split = 'validation'"
    )
    predictions = rows(held_out_df, "predicted_genre", "genres")
    assert np.mean([pred in genres.split("|") for pred, genres in predictions]) >= 0.5


def test_learned_matcher_held_out_accuracy_is_near_or_above_similarity_baseline(
    spark, world
):
    result = learning.learned_title_matcher(spark, world).toPandas()
    assert (result.split == "train").sum() == len(result) * 4 // 5
    assert result.confidence.dropna().between(0, 1).all()

    lake = Lake(spark, world)
    apps_df = lake.resolved_apps.select("steam_appid", "title")
    baseline = match_by_title(apps_df, lake.catalog_games).toPandas()
    held_out = result[result.split == "validation"].merge(baseline)
    is_correct = held_out.predicted_id == held_out.linked_id
    assert is_correct.mean() >= (held_out.igdb_id == held_out.linked_id).mean() - 0.05
    assert (
        held_out.confidence[is_correct].mean() > held_out.confidence[~is_correct].mean()
    )
