"""Tests for sparse boosted trees: dense reference parity, distributed training and resuming."""

import random
import tracemalloc
from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD, cloudpickle

from playlake.models import boosting, diagnostics, rating
from playlake.models.boosting import (
    BoostingParams,
    BoostingCheckpoint,
    fit_boosted_trees,
    compute_bin_edges,
)
from playlake.models.forest import Forest
from playlake.models.histograms import ExampleBlock, TreeParams, TreeBuilder
from playlake.plans import recommend
from playlake.queries import learning
from playlake.session import create_local_df
from playlake.sources.scratch import materialize
from playlake.sources.store import TableStore
from tests.support import SimulatedCrash, get_explain_output, rows

EXAMPLE_SCHEMA = "key long, target double, weight double, numbers array<double>, indicators array<string>"
NUMERIC_FEATURES = ["hours", "score"]
SMALL_BOOSTING = BoostingParams(trees=3, max_depth=3)


def make_random_examples(size: int = 240) -> list[tuple]:
    rng, examples = random.Random(4), []
    for key in range(size):
        numbers = [float(rng.randrange(30)), rng.randrange(-9, 9) / 4]
        tags = rng.sample("abcdefghijkl", rng.randrange(5))
        target = 3 * ("a" in tags) + (numbers[0] > 11) * numbers[1] + rng.gauss(5, 1)
        examples.append((key, target, rng.uniform(0.5, 3), numbers, tags))
    return examples


@pytest.fixture(scope="module")
def examples(spark):
    return materialize(
        create_local_df(spark, make_random_examples(), EXAMPLE_SCHEMA).coalesce(1)
    )


def scores(forest: Forest, numbers, indicators) -> np.ndarray:
    feature_arrays = pa.array(numbers), pa.array(indicators, pa.list_(pa.string()))
    leaf_values = np.vstack(
        [forest.leaf_steps(values) for _, values in forest.chunks(*feature_arrays)]
    )
    return forest.base + leaf_values.sum(axis=1)


def reference_boosting(examples: list[tuple], params: BoostingParams) -> np.ndarray:
    """Return training predictions from exact greedy boosting, which evaluates every split."""
    _, target, weight, numbers, tags = zip(*examples)
    target, weight = np.array(target), np.array(weight)
    split_masks = [
        column > value
        for column in np.transpose(numbers)
        for value in np.unique(column)
    ]
    split_masks += [
        np.array([tag in row_tags for row_tags in tags])
        for tag in sorted(set().union(*tags))
    ]

    def fit_predict_tree(
        node_mask: np.ndarray, residuals: np.ndarray, depth: int
    ) -> np.ndarray:
        def score(mask: np.ndarray) -> float:
            return residuals[mask].sum() ** 2 / (weight[mask].sum() + 1)

        splits = [
            (node_mask & mask, node_mask & ~mask) for mask in split_masks if depth
        ]
        splits = [split for split in splits if min(map(sum, split)) >= params.min_leaf]
        best_split = max(splits, key=lambda split: sum(map(score, split)), default=())
        if sum(map(score, best_split)) > score(node_mask):
            return sum(
                fit_predict_tree(child_mask, residuals, depth - 1)
                for child_mask in best_split
            )
        return node_mask * residuals[node_mask].sum() / (weight[node_mask].sum() + 1)

    pred = np.full(len(target), np.average(target, weights=weight))
    for _ in range(params.trees):
        weighted_residuals = weight * (target - pred)
        pred += params.learning_rate * fit_predict_tree(
            weight > 0, weighted_residuals, params.max_depth
        )
    return pred


def track_saved_trees(stop_at: int | None = None):
    """Return a checkpoint patch and the list in which it records the trees added per save.

    Save number `stop_at` (1-based) raises SimulatedCrash instead of writing.
    """
    original_extend = BoostingCheckpoint.extend
    tree_counts = []

    def extend_spy(checkpoint: BoostingCheckpoint, rounds: list) -> None:
        if len(tree_counts) + 1 == stop_at:
            raise SimulatedCrash
        tree_counts.append(len(rounds))
        original_extend(checkpoint, rounds)

    return patch.object(BoostingCheckpoint, "extend", extend_spy), tree_counts


def measure_peak_memory(func):
    """Call `func` and return its result and peak memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def make_synthetic_games(spark, size: int, tags_sql: str, rating_sql: str):
    """Build games with random numeric features and a train/validation split.

    `tags_sql` and `rating_sql` are SQL expressions over the `id` and `noise` columns.
    """
    random_sql = "pmod(xxhash64(id, {}), 1000) / 10".format
    games = spark.range(size, numPartitions=2).selectExpr(
        "id", f"{random_sql(0)} / 100 AS noise"
    )
    return materialize(
        games.selectExpr(
            *("id % 7 AS account_id", "id AS igdb_id", "array('pc') AS platforms"),
            *(
                f"{random_sql(1)} AS playtime_hours",
                f"{random_sql(2)} AS achievement_progress",
            ),
            *(
                "0D AS reviews_percent",
                f"{tags_sql} AS tags",
                f"double({rating_sql}) AS personal_rating",
            ),
            f"IF({random_sql(3)} < 80, 'train', 'validation') AS split",
        )
    )


def test_weighted_trees_match_dense_greedy_reference(examples):
    params = BoostingParams(trees=6, max_depth=4)
    records = make_random_examples()
    forest, vocabulary = fit_boosted_trees(examples, NUMERIC_FEATURES, params)
    predicted = scores(Forest.from_json(forest.to_json()), *list(zip(*records))[3:])
    assert predicted == pytest.approx(reference_boosting(records, params), abs=1e-9)
    assert vocabulary.size == 12


def test_distributed_fit_resumes_after_crash_and_matches_single_task(examples, output):
    params = replace(SMALL_BOOSTING, patience=5)
    single_task_forest, _ = fit_boosted_trees(examples, NUMERIC_FEATURES, params)
    fit_args = examples.repartition(3), NUMERIC_FEATURES, params, output
    crash_patch, _ = track_saved_trees(stop_at=2)
    tracking_patch, tree_counts = track_saved_trees()
    with patch.object(boosting, "_BLOCK_ROWS", 5):
        with crash_patch, pytest.raises(SimulatedCrash):
            fit_boosted_trees(*fit_args, max_task_cells=0)
        with tracking_patch:
            distributed_forest, _ = fit_boosted_trees(*fit_args, max_task_cells=0)
    assert tree_counts == [1, 1] and len(distributed_forest.roots) == 3
    assert distributed_forest.to_json() == single_task_forest.to_json()


def test_distributed_fit_does_not_materialize_deepest_level_histograms(examples):
    stump_params = BoostingParams(trees=2, max_depth=1)
    with patch.object(boosting, "materialize", wraps=materialize) as materialize_spy:
        distributed_forest, _ = fit_boosted_trees(
            examples, NUMERIC_FEATURES, stump_params, max_task_cells=0
        )
    assert materialize_spy.called and not any(
        "node" in call.args[0].columns for call in materialize_spy.mock_calls
    )
    predicted = scores(distributed_forest, *list(zip(*make_random_examples()))[3:])
    assert predicted == pytest.approx(
        reference_boosting(make_random_examples(), stump_params), abs=1e-9
    )


def test_distributed_fit_materializes_once_and_unpersists_rdds(spark, examples):
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    single_task_forest = fit_boosted_trees(examples, NUMERIC_FEATURES, SMALL_BOOSTING)[
        0
    ]
    cached_before = set(get_cached_rdds())
    with patch.object(boosting, "materialize", wraps=materialize) as materialize_spy:
        distributed_forest, _ = fit_boosted_trees(
            examples, NUMERIC_FEATURES, SMALL_BOOSTING, max_task_cells=0
        )
    assert materialize_spy.call_count == 1 and set(get_cached_rdds()) <= cached_before
    assert distributed_forest.to_json() == single_task_forest.to_json()


def test_cache_is_not_rewritten_for_every_tree(examples):
    params = BoostingParams(trees=7, max_depth=2)
    with patch.object(
        RDD, "persist", autospec=True, side_effect=RDD.persist
    ) as persist_spy:
        distributed_forest, _ = fit_boosted_trees(
            examples, NUMERIC_FEATURES, params, max_task_cells=0
        )
    assert persist_spy.call_count == 3 and len(distributed_forest.roots) == 7
    assert (
        distributed_forest.to_json()
        == fit_boosted_trees(examples, NUMERIC_FEATURES, params)[0].to_json()
    )


def test_early_stopping_examples_are_scored_only_for_evaluation(examples):
    params = replace(SMALL_BOOSTING, trees=2, patience=5)
    original_with_trees = boosting._with_trees
    holdout_flags = []

    def with_trees_spy(blocks: RDD, trees: dict) -> RDD:
        if any(trees.values()):
            holdout_flags.append(any(blocks.keys().collect()))
        return original_with_trees(blocks, trees)

    with patch.object(boosting, "_with_trees", with_trees_spy):
        fit_boosted_trees(examples, NUMERIC_FEATURES, params, max_task_cells=0)
    assert holdout_flags == [True, False, False, True]


def test_task_results_serialize_without_playlake_code(examples):
    original_collect, task_results = RDD.collect, []

    def collect_spy(rdd: RDD) -> list:
        task_results.append(original_collect(rdd))
        return task_results[-1]

    with patch.object(RDD, "collect", collect_spy):
        fit_boosted_trees(
            examples,
            NUMERIC_FEATURES,
            replace(SMALL_BOOSTING, patience=5),
            max_task_cells=0,
        )
    assert task_results and b"playlake" not in cloudpickle.dumps(task_results)


def test_vocabulary_too_large_for_driver_produces_same_trees(examples):
    # The duplicate tag ties with the original at every node but is in another histogram partition.
    duplicate_tag_sql = "array_union(indicators, IF(array_contains(indicators, 'a'), array('a2'), array()))"
    examples = examples.selectExpr(
        "* EXCEPT (indicators)", f"{duplicate_tag_sql} AS indicators"
    )
    grid = [replace(SMALL_BOOSTING, patience=5, max_depth=depth) for depth in (2, 3)]
    single_task_results = boosting.fit_boosted_trees_grid(
        examples, NUMERIC_FEATURES, grid
    )
    limits = {
        "_MAX_COLLECTED_ENTRIES": 0,
        "_MAX_SENT_NAME_BYTES": 0,
        "_TREES_PER_LINEAGE": 1,
    }
    sizes = {"_MIN_PASS_CELLS": 500, "_BLOCK_ROWS": 9, "_CACHED_BLOCK_ROWS": 30}
    with (
        patch.multiple(boosting, **limits, **sizes),
        patch.object(
            boosting._DistributedTrainer, "_collected", side_effect=AssertionError
        ),
    ):
        distributed_results = boosting.fit_boosted_trees_grid(
            examples, NUMERIC_FEATURES, grid, max_task_cells=0
        )
    assert [f.to_json() for f, _ in distributed_results] == [
        f.to_json() for f, _ in single_task_results
    ]


def test_grid_fit_shares_data_passes_and_matches_separate_fits(examples):
    grid = [
        SMALL_BOOSTING,
        replace(SMALL_BOOSTING, max_depth=2),
        replace(SMALL_BOOSTING, learning_rate=0.1),
    ]
    with (
        patch.multiple(boosting, _MIN_PASS_CELLS=500, _BLOCK_ROWS=9),
        patch.object(
            RDD, "collect", autospec=True, side_effect=RDD.collect
        ) as collect_spy,
    ):
        grid_results = boosting.fit_boosted_trees_grid(
            examples, NUMERIC_FEATURES, grid, max_task_cells=0
        )
    assert collect_spy.call_count == 2 + SMALL_BOOSTING.trees * SMALL_BOOSTING.max_depth
    for params, (forest, _) in zip(grid, grid_results, strict=True):
        assert (
            forest.to_json()
            == fit_boosted_trees(examples, NUMERIC_FEATURES, params)[0].to_json()
        )
    with pytest.raises(ValueError, match="seed"):
        boosting.fit_boosted_trees_grid(
            examples,
            NUMERIC_FEATURES,
            [SMALL_BOOSTING, replace(SMALL_BOOSTING, seed=1)],
        )


def test_checkpoint_is_reused_only_for_same_examples_and_params(examples, output):
    changed_df = examples.selectExpr(
        "* EXCEPT (target)", "IF(key = 0, 5, target) AS target"
    )
    tracking_patch, tree_counts = track_saved_trees()
    with tracking_patch:
        fit_boosted_trees(examples, NUMERIC_FEATURES, SMALL_BOOSTING, output)
        fit_boosted_trees(
            examples, NUMERIC_FEATURES, replace(SMALL_BOOSTING, trees=5), output
        )
        assert (
            len(
                fit_boosted_trees(examples, NUMERIC_FEATURES, SMALL_BOOSTING, output)[
                    0
                ].roots
            )
            == 3
        )
        fit_boosted_trees(
            examples,
            NUMERIC_FEATURES,
            replace(SMALL_BOOSTING, learning_rate=0.1),
            output,
        )
        fit_boosted_trees(changed_df, NUMERIC_FEATURES, SMALL_BOOSTING, output)
    assert tree_counts == [3, 2, 3, 3]


def test_stops_early_when_holdout_error_stops_improving(examples, output, tmp_path):
    forest, _ = fit_boosted_trees(
        examples, NUMERIC_FEATURES, BoostingParams(trees=500, patience=4), output
    )
    errors = [
        r.error
        for r in BoostingCheckpoint(examples, str(*tmp_path.glob("output/*"))).rounds
    ]
    num_trees = len(forest.roots)
    assert 1 < num_trees < len(errors) <= 50 and num_trees == 1 + np.argmin(
        errors[: num_trees + 4]
    )


def test_histogram_size_is_bounded_by_nonzero_cells():
    feature_ids = np.arange(2000) * 1_000_003
    fields = dict.fromkeys(["target", "weight", "pred"], np.ones(1000))
    fields |= {"bins": [], "lengths": np.full(1000, 2), "facts": feature_ids}
    serialized = {
        name: [np.array(fields[name], dtype).tobytes()]
        for name, dtype in ExampleBlock.FIELDS.items()
    }
    block = ExampleBlock(pa.table(serialized), TreeParams(6, 2, 0.3, (), 1000, 2))
    builder = TreeBuilder((0, 0, 0))
    histogram = block.tally(block.leaves(builder), block.terms(), builder)
    assert np.array_equal(histogram.facts, feature_ids) and histogram.sums.shape == (
        3,
        2000,
    )


def test_weighted_root_histogram_allocates_one_value_per_cell():
    weights = np.arange(1000) % 4 + 1.0
    feature_ids = np.arange(100_000) % 200
    fields = {"target": np.full(1000, 3), "weight": weights, "pred": np.ones(1000)}
    fields |= {"bins": [], "lengths": np.full(1000, 100), "facts": feature_ids}
    serialized = {
        name: [np.array(fields[name], dtype).tobytes()]
        for name, dtype in ExampleBlock.FIELDS.items()
    }
    block = ExampleBlock(pa.table(serialized), TreeParams(6, 2, 0.3, (), 4000, 6))
    builder = TreeBuilder((0, 0, 0))
    histogram, peak_bytes = measure_peak_memory(
        lambda: block.tally(block.leaves(builder), block.terms(), builder)
    )
    assert (
        histogram.sums.T.tolist()
        == [[500, 1000, 2000]] * 100 + [[500, 1500, 3000]] * 100
    )
    assert peak_bytes < 12 * len(feature_ids)


def test_bin_edges_are_weighted_quantiles(spark):
    numbers_sql = "array(double(id), 7D, IF(id = 0, -1e9, 0D)) AS numbers"
    weighted_df = spark.range(0, 100, 1, 3).selectExpr(
        numbers_sql, "IF(id < 20, 4D, 1D) AS weight"
    )
    assert compute_bin_edges(weighted_df, 3, bins=4) == [[9, 19, 59], [], [-1e9]]


def test_learns_ratings_determined_by_200_distinct_tags(spark):
    rating_sql = "1 + pmod(hash(id % 200), 19) / 2"
    games = make_synthetic_games(spark, 10_000, "array('tag ' || id % 200)", rating_sql)
    model = rating.fit_rating_model(games.where("split = 'train'"))
    first, *_, last = sorted(diagnostics.training_curve(model, games).collect())
    assert (
        last.validation_mae <= 0.5 * first.validation_mae and last.features_used > 100
    )


def test_resumed_recommendations_match_uninterrupted_run(spark, landing, tmp_path):
    for key, target, _, numbers, tags in make_random_examples():
        values = {
            "playtime_hours": numbers[0],
            "personal_rating": target if key % 4 else None,
        }
        landing.sheet(key % 3, key, title=str(key), tags=repr(tags), **values)
    landing_dir = landing.deliver()
    params = BoostingParams(trees=30, max_depth=3)
    expected_store = recommend.recommend_from_sheets(
        spark, landing_dir, str(tmp_path / "whole"), params
    )
    run_args = spark, landing_dir, str(tmp_path / "stopped"), params
    (crash_patch, _), (tracking_patch, tree_counts) = (
        track_saved_trees(stop_at=2),
        track_saved_trees(),
    )
    with crash_patch, pytest.raises(SimulatedCrash):
        recommend.recommend_from_sheets(*run_args)
    assert TableStore(spark, run_args[2]).tables() == []
    with tracking_patch:
        resumed_store = recommend.recommend_from_sheets(*run_args)
    assert tree_counts == [5]
    assert (
        rows(resumed_store.read("recommendations"))
        == rows(expected_store.read("recommendations"))
        != []
    )


def test_resumed_training_reprocesses_sheets_only_if_changed(spark, landing, output):
    def add_sheets(game_ids: range) -> str:
        for game_id in game_ids:
            personal_rating = float(game_id % 3)
            landing.sheet(
                1,
                game_id,
                title=str(game_id),
                tags=f"['{personal_rating}']",
                personal_rating=personal_rating,
            )
        return landing.deliver()

    def get_split_sizes() -> set[tuple]:
        curve = TableStore(spark, output).read(recommend.TRAINING_CURVE)
        return set(rows(curve, "train_rows", "validation_rows"))

    run_args = spark, add_sheets(range(20)), output, SMALL_BOOSTING
    with patch.object(
        recommend, "prepare_games", wraps=recommend.prepare_games
    ) as prepare_spy:
        recommend.train_from_sheets(*run_args, stop_after=1)
        assert TableStore(spark, output).tables() == []
        recommend.train_from_sheets(*run_args)
        assert prepare_spy.call_count == 1 and get_split_sizes() == {(16, 4)}
        add_sheets(range(20, 30))
        recommend.train_from_sheets(*run_args)
        assert prepare_spy.call_count == 2 and get_split_sizes() == {(24, 6)}


def test_resumed_training_curve_covers_every_tree(spark, tables):
    tracking_patch, tree_counts = track_saved_trees()
    with tracking_patch:
        curve = (
            learning.resumable_model_training(spark, tables)
            .sort("tree_count")
            .toPandas()
        )
    assert sum(tree_counts) == 100 and curve.tree_count.tolist() == list(range(101))
    assert (
        curve.train_rmse.is_monotonic_decreasing
        and curve.features_used.is_monotonic_increasing
    )

    scored = learning.rating_model_validation(spark, tables).toPandas()
    train, validation = (
        scored[scored.split == name] for name in ("train", "validation")
    )
    for row, pred_col in ((curve.iloc[0], "baseline"), (curve.iloc[-1], "pred")):
        assert (row.train_rows, row.validation_rows) == (len(train), len(validation))
        residuals = [
            subset.personal_rating - subset[pred_col] for subset in (train, validation)
        ]
        expected = (residuals[0] ** 2).mean() ** 0.5, residuals[1].abs().mean()
        assert (row.train_rmse, row.validation_mae) == pytest.approx(expected, abs=1e-9)
    assert curve.features_used.iloc[0] == 0
    assert curve.validation_mae.iloc[-1] <= 0.9 * curve.validation_mae.iloc[0]


def test_permutation_importance_is_mean_over_all_permutations(spark):
    tags_sql = "array('a' || id % 2, 'b' || id % 5, 'own ' || id)"
    games = make_synthetic_games(
        spark, 200, tags_sql, "id % 2 * 3 + id % 5 / 2 + 3 * noise"
    )
    model = rating.fit_rating_model(
        games.where("split = 'train'"), BoostingParams(trees=12)
    )
    importances = {
        row.feature: row
        for row in diagnostics.permutation_importance(model, games).collect()
    }
    validation = games.where("split = 'validation'").toPandas()
    numbers = validation[model.numeric].to_numpy()
    indicators = [{f"tags_{tag}" for tag in row_tags} for row_tags in validation.tags]

    def compute_mae(feature: str, shift: int) -> float:
        """Return the MAE after circularly shifting the feature's values by `shift` rows.

        Across all shifts, every game receives every value.
        """
        shifted_numbers = np.where(
            np.equal(model.numeric, feature), np.roll(numbers, shift, axis=0), numbers
        )
        shifted_indicators = [
            [*active - {feature}, *indicators[i - shift] & {feature}]
            for i, active in enumerate(indicators)
        ]
        return abs(
            validation.personal_rating
            - scores(model.trees, shifted_numbers.tolist(), shifted_indicators)
        ).mean()

    for feature in model.trees.features:
        increase = np.mean(
            [compute_mae(feature, shift) for shift in range(len(indicators))]
        ) - compute_mae(feature, 0)
        assert importances[feature].mae_increase == pytest.approx(increase, abs=1e-10)
    assert (
        len(importances) == 3 + 1 + 7 + 200
        and importances["tags_a0"].rated_count == 100
    )
    assert importances["reviews_percent"][1:4] == (0, 0, 0) and importances[
        "platforms_pc"
    ][1:4] == (200, 0, 0)
    ranked = sorted(
        importances.values(), key=lambda row: (-row.mae_increase, row.feature)
    )
    assert [row.rank for row in ranked] == list(range(1, len(importances) + 1))
    assert sum(row.training_gain for row in ranked) == pytest.approx(1)
    train_only_importances = diagnostics.permutation_importance(
        model, games.where("split = 'train'")
    )
    assert set(rows(train_only_importances, "mae_increase")) == {(0,)}


def test_permutation_importance_separates_signal_from_overfitted_features(spark):
    tags_sql = (
        "array_compact(array(IF(id % 2 = 0, 'planted', NULL), 'filler ' || id % 41))"
    )
    games = make_synthetic_games(
        spark, 7000, tags_sql, "1 + 2 * int(id % 2 = 0) + 7 * noise"
    )
    model = rating.fit_rating_model(games.where("split = 'train'"))
    importances = (
        diagnostics.permutation_importance(model, games).toPandas().set_index("feature")
    )
    signal = importances.loc["tags_planted"]
    others = importances.drop("tags_planted")
    assert signal["rank"] == 1 and signal.mae_increase > 5 * others.mae_increase.max()
    assert others.training_gain.sum() > 0.4
    assert others.filter(like="filler", axis=0).training_gain.any()


@pytest.mark.parametrize("stars", ["id % 2 * 3 + id % 5 / 2 + 3 * noise", "5"])
def test_explanations_match_rescoring_and_avoid_shuffle(spark, stars):
    games = make_synthetic_games(
        spark, 120, "array('a' || id % 2, 'b' || id % 5, 'own ' || id)", stars
    )
    model = rating.fit_rating_model(games, BoostingParams(trees=8))
    recommendations = model.predict(games).selectExpr("*", "1 AS rank", "'' AS title")
    reasons = rating.explain_recommendations(model, recommendations, games)
    assert "Exchange" not in get_explain_output(reasons)

    means = games.groupBy().avg(*model.numeric).first()
    expected = []
    for game in recommendations.collect():
        game_values, features = [
            game[name] for name in model.numeric
        ], model.trees.features
        numbers = [
            np.where(np.equal(model.numeric, f), means, game_values).tolist()
            for f in features
        ]
        indicators = [
            list({f"tags_{tag}" for tag in game.tags} - {f}) for f in features
        ]
        deltas = sorted(
            zip(scores(model.trees, numbers, indicators) - game.pred, features)
        )
        top_reasons = [
            (feature, -delta) for delta, feature in deltas[:3] if delta < 0
        ] or [(None, None)]
        expected += [
            (game.igdb_id, rank, *reason)
            for rank, reason in enumerate(top_reasons, start=1)
        ]
    assert rows(reasons, "igdb_id", "reason_rank", "feature", "lift") == sorted(
        expected
    )


def test_top_features_scans_for_unused_features_only_when_under_limit(spark):
    games = make_synthetic_games(
        spark, 60, "array('a' || id % 3, 'b' || id % 5)", "id % 3 + id % 5"
    )
    model = rating.fit_rating_model(games, SMALL_BOOSTING)
    num_used = len(model.importances())
    padded_rows = rows(rating.top_features(model, games, num_used + 1))
    unreadable_df = games.selectExpr(
        "platforms", "array(string(raise_error('read'))) AS tags"
    )
    assert (
        rows(rating.top_features(model, unreadable_df, num_used)) == padded_rows[:-1]
        and padded_rows[-1][2] == 0
    )


def test_feature_count_avoids_per_row_label_transform(spark):
    games = make_synthetic_games(
        spark, 60, "IF(id = 0, NULL, array('pc', 'a' || id % 3))", "id % 3"
    )
    report = rating.validation_error(None, games)
    assert "explode(" in get_explain_output(
        report
    ) and "transform(" not in get_explain_output(report)
    assert report.first().feature_count == 3 + 1 + 4


def test_unrated_games_contribute_labels_without_being_scored(spark):
    games = make_synthetic_games(
        spark, 60, "array('a' || id % 3)", "IF(id % 3 = 0, NULL, id % 3)"
    )
    split_sql = "IF(personal_rating IS NULL, 'unrated', split) AS split"
    games = games.selectExpr("* EXCEPT (split)", split_sql)
    model = rating.fit_rating_model(games.where("split = 'train'"), SMALL_BOOSTING)
    with patch.object(
        rating, "predict_ratings", wraps=rating.predict_ratings
    ) as predict_spy:
        label_errors = {
            row.feature: row for row in rating.error_by_label(model, games).collect()
        }
    assert (
        predict_spy.call_args.args[1].count()
        == label_errors["platforms_pc"].rated_count
        == 40
    )
    assert label_errors["tags_a0"][1:] == (0, 0, 0, None, None, None, None)


def test_perturbed_feature_traversal_starts_at_its_split_node():
    # At each node, 0 goes to a leaf whose value is the node's depth and 1 to the next column's split.
    nodes = np.arange(13)
    is_internal = (nodes % 2 == 0) & (nodes < 12)
    tree_arrays = (
        np.where(is_internal, nodes // 2, -1),
        np.where(is_internal, 0, np.inf),
        nodes + is_internal,
    )
    forest = Forest(
        0.0,
        [],
        list("abcdef"),
        nodes[:1],
        *tree_arrays,
        gains=is_internal,
        steps=nodes // 2,
    )
    lookups = []

    class LookupTrackingArray(np.ndarray):
        def __getitem__(self, indices):
            lookups.extend(values := np.asarray(self)[indices])
            return values

        def take(self, indices):
            return self.ravel()[indices]

    changes = forest.changes(np.ones((1, 6)).view(LookupTrackingArray))
    assert changes.tolist() == [[-6, 0, -5, 0, -4, 0, -3, 0, -2, 0, -1, 0]]
    assert 0 < len(lookups) <= 6 + 6 * 6


def test_scoring_does_not_store_decision_paths(examples):
    forest, _ = fit_boosted_trees(examples, NUMERIC_FEATURES, BoostingParams(trees=10))
    values = (
        np.random.default_rng(1)
        .integers(0, 2, (5000, len(forest.features)))
        .astype(float)
    )
    leaf_values, peak_bytes = measure_peak_memory(lambda: forest.leaf_steps(values))
    assert peak_bytes < 6 * leaf_values.nbytes
    for row, row_leaf_values in zip(values[:20], leaf_values):
        for node, leaf_value in zip(forest.roots, row_leaf_values):
            while forest.children[node] != node:
                node = forest.children[node] + (
                    row[forest.columns[node]] > forest.thresholds[node]
                )
            assert leaf_value == forest.steps[node]
