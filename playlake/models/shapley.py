"""Exact SHAP values for the rating model, decomposing predictions into feature contributions.

A game's features replace those of a background game one at a time. A feature's SHAP value is its
marginal contribution, averaged over all permutations and all background games, without sampling.

A leaf's contribution depends only on a game's pattern: a bitmask of the path features whose split
conditions the game fails (Zern, Broelemann and Kasneci, 2023). This avoids a cross join. One
aggregation counts the background patterns, and each game is then explained without a shuffle.

Lookups cover up to four leaves at a time by grouping the last two split levels into subtrees
(`twigs`). A game's code for a subtree determines its patterns at all of that subtree's leaves.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, inline_outer, lit

from playlake.models.diagnostics import sum_over_games
from playlake.models.features import indicator_names
from playlake.models.forest import Forest
from playlake.models.histograms import NONE
from playlake.models.rating import (
    RatingModel,
    numeric_feature_array,
    predict_ratings,
    top_recommendations,
)
from playlake.operators.sheets import GAME_KEY
from playlake.session import create_local_df
from playlake.skew import spread

# Feature name for the combined contribution of all labels that a game does not have.
ABSENT_LABELS = "absent_labels"

# Each task stores one value per (leaf, path feature, pattern). 100 full trees of depth 6 need
# 2.5 million values, and each additional level multiplies that by more than four.
MAX_TABLE_VALUES = 1 << 24

# Term lookups are vectorized over a chunk of games, so chunks are sized to hold thousands of games.
_CHUNK_VALUES = 1 << 24

# Maximum number of splits in a subtree: one at its root and one at each child.
_SUBTREE_BITS = 3

_CONTRIBUTION_SCHEMA = "feature string, value double, contribution double"
_IMPORTANCE_SCHEMA = """rank int, feature string, importance double, game_count bigint,
    mean_contribution double, training_gain double"""


class LeafPaths:
    """Index of the distinct features on the path to each of the `leaves`, at most `slots` per path.

    `terms` holds sorted (column, leaf, slot) triples, one per path feature. `tops` holds each
    subtree's root, and `twigs` maps each leaf to its subtree. A code packs the pattern at a
    subtree's root, followed by the split outcomes at that node and its two children.
    """

    def __init__(self, forest: Forest):
        paths = [()] * len(forest.columns)
        slots = np.zeros(len(forest.columns), np.int32)
        for node in np.flatnonzero(forest.columns != NONE):
            column, child = forest.columns[node], forest.children[node]
            paths[child] = paths[child + 1] = tuple(
                dict.fromkeys([*paths[node], column])
            )
            slots[node] = paths[child].index(column)
        bits = 1 << slots
        self.forest = forest
        self._bits = bits.astype(np.min_scalar_type(bits.max(initial=0)))
        self.leaves = np.flatnonzero(forest.columns == NONE)
        self.slots = max(map(len, paths), default=0)
        terms = sorted(
            (column, leaf, slot)
            for leaf, node in enumerate(self.leaves)
            for slot, column in enumerate(paths[node])
        )
        self.terms = np.array(terms, int).reshape(-1, 3)

        is_internal = forest.columns != NONE
        is_above_subtree = is_internal
        children = np.array([forest.children, forest.children + is_internal])
        for _ in range(2):
            is_above_subtree = is_above_subtree[children].any(axis=0)
        self._trunk, subtree_roots, level = [], [], forest.roots
        while len(level):
            subtree_roots += level[~is_above_subtree[level]].tolist()
            self._trunk.append(level[is_above_subtree[level]])
            level = children[:, self._trunk[-1]].ravel()
        self.tops = np.array(subtree_roots, int)
        subtree_ids = np.zeros(len(is_internal), int)
        self._askers = np.array([self.tops, *children[:, self.tops]])
        subtree_ids[children[:, self._askers]] = np.arange(len(subtree_roots))
        self.twigs = subtree_ids[self.leaves]
        self.code_count = 1 << (
            _SUBTREE_BITS + max((len(paths[root]) for root in subtree_roots), default=0)
        )
        splits = np.column_stack([forest.columns, forest.thresholds])
        self._questions, self._asked = np.unique(splits, axis=0, return_inverse=True)

    @property
    def chunking(self) -> dict[str, int]:
        """Sizing for `Forest.chunks`: a game needs 1-2 bytes per node and a few values per feature."""
        values_per_game = len(self.forest.columns) // 4 + 3 * len(self.forest.features)
        return {"working": values_per_game, "room": _CHUNK_VALUES}

    def codes(self, values: np.ndarray) -> np.ndarray:
        """Compute the code for each subtree and example."""
        by_column = np.ascontiguousarray(values.T)
        outcomes = np.empty((len(self._questions), len(values)), bool)
        for (column, threshold), split_outcomes in zip(
            self._questions.tolist(), outcomes
        ):
            np.greater(by_column[int(column)], threshold, out=split_outcomes)
        node_patterns = np.zeros((len(self._bits), len(values)), self._bits.dtype)
        for nodes in self._trunk:
            self._hand_down(node_patterns, nodes, outcomes[self._asked[nodes]])
        codes = node_patterns[self.tops].astype(np.min_scalar_type(self.code_count - 1))
        for nodes in self._askers:
            codes += codes + outcomes[self._asked[nodes]]
        return codes

    def patterns(self) -> np.ndarray:
        """Return, for each leaf and code, the bitmask of slots whose split conditions fail."""
        codes = np.arange(self.code_count)
        node_patterns = np.zeros((len(self._bits), len(codes)), self._bits.dtype)
        node_patterns[self.tops] = codes >> _SUBTREE_BITS
        for bit, nodes in zip(reversed(range(_SUBTREE_BITS)), self._askers):
            internal_nodes = nodes[self.forest.columns[nodes] != NONE]
            self._hand_down(
                node_patterns, internal_nodes, (codes >> bit & 1).astype(bool)
            )
        return node_patterns[self.leaves]

    def _hand_down(
        self, node_patterns: np.ndarray, nodes: np.ndarray, outcomes: np.ndarray
    ) -> None:
        """Propagate patterns from `nodes` to their children, in place."""
        bits = self._bits[nodes, None]
        children = self.forest.children[nodes]
        inherited = node_patterns[nodes]
        true_bits = outcomes * bits
        node_patterns[children], node_patterns[children + 1] = (
            inherited | true_bits,
            inherited | (true_bits ^ bits),
        )


@dataclass(frozen=True, eq=False)
class Explainer:
    """SHAP explainer holding leaf paths and leaf values weighted by background pattern frequency."""

    paths: LeafPaths
    steps: np.ndarray

    @classmethod
    def of(cls, model: RatingModel | None, background: DataFrame) -> "Explainer | None":
        """Build an explainer from cleaned background games, or None if there is no model or data.

        Raises:
            ValueError: The trees are too deep for `MAX_TABLE_VALUES`.
        """
        if model is None:
            return None
        paths = LeafPaths(model.trees)
        num_patterns = 1 << paths.slots
        if (
            paths.slots * num_patterns * max(len(paths.leaves), num_patterns)
            > MAX_TABLE_VALUES
        ):
            raise ValueError(
                f"Too many leaves lie behind up to {paths.slots} features to explain."
            )
        counts = _count_patterns(paths, background)
        if not counts.any():
            return None
        return cls(
            paths, model.trees.steps[paths.leaves, None] * counts / counts[0].sum()
        )

    @property
    def baseline(self) -> float:
        """The mean prediction over the background dataset."""
        return float(self.paths.forest.base + self.steps[:, 0].sum())

    def contributions(self, values: np.ndarray) -> np.ndarray:
        """Compute SHAP values. Each row's sum plus `baseline` equals that example's prediction."""
        shap_values = np.zeros(values.shape[::-1])
        for codes, by_column in zip(self.paths.codes(values), self._tables):
            codes = codes.astype(np.intp)
            for column, by_code in by_column.items():
                shap_values[column] += by_code.take(codes)
        return np.ascontiguousarray(shap_values.T)

    @cached_property
    def _tables(self) -> list[dict[int, np.ndarray]]:
        """Per-subtree lookup tables of contributions, indexed by column and code."""
        paths = self.paths
        tables = [{} for _ in self.paths.tops]
        by_pattern = self.steps @ _shapley_weights(paths.slots)
        patterns = paths.patterns()
        for column, leaf, slot in paths.terms.tolist():
            table = tables[paths.twigs[leaf]]
            table[column] = table.get(column, 0) + by_pattern[slot, leaf].take(
                patterns[leaf]
            )
        return tables


def with_shap_values(explainer: Explainer | None, games: DataFrame) -> DataFrame:
    """Add `baseline` and `parts` to cleaned games, in batch or streaming mode, without a shuffle.

    `parts` holds (`feature`, `value`, `contribution`) structs: one per numeric feature, one per
    game label used in a split, and finally `ABSENT_LABELS`. The baseline and contributions sum to
    the prediction. Returns an empty DataFrame if `explainer` is None.
    """
    if explainer is None:
        null_parts = lit(None).cast(f"array<struct<{_CONTRIBUTION_SCHEMA}>>")
        return games.limit(0).withColumns({"baseline": lit(0.0), "parts": null_parts})
    forest = explainer.paths.forest

    def explain_chunk(values: np.ndarray, feature_names: pa.Array) -> pa.Array:
        shap_values = np.pad(explainer.contributions(values), ((0, 0), (0, 1)))
        values = np.pad(values, ((0, 0), (0, 1)))
        output_mask = values != 0
        output_mask[:, : len(forest.numeric)] = output_mask[:, -1] = True
        shap_values[:, -1] = shap_values.sum(axis=1, where=~output_mask)
        fields = (
            feature_names.take(np.nonzero(output_mask)[1]),
            values[output_mask],
            shap_values[output_mask],
        )
        parts = pa.StructArray.from_arrays(fields, ["feature", "value", "contribution"])
        return pa.ListArray.from_arrays(
            np.cumsum([0, *output_mask.sum(axis=1)], dtype=np.int32), parts
        )

    @arrow_udf(f"array<struct<{_CONTRIBUTION_SCHEMA}>>")
    def compute_shap_values(numeric_values: pa.Array, indicators: pa.Array) -> pa.Array:
        feature_names = pa.array([*forest.features, ABSENT_LABELS])
        chunks = forest.chunks(numeric_values, indicators, **explainer.paths.chunking)
        return pa.concat_arrays(
            [explain_chunk(values, feature_names) for _, values in chunks]
        )

    parts = compute_shap_values(
        numeric_feature_array(forest.numeric), indicator_names()
    )
    return games.withColumns({"baseline": lit(explainer.baseline), "parts": parts})


def compute_recommendation_shap_values(
    model: RatingModel | None, explainer: Explainer | None, games: DataFrame
) -> DataFrame:
    """Return one row per recommended game and feature contribution (see `with_shap_values`)."""
    recommendations = spread(
        top_recommendations(predict_ratings(model, games)), *GAME_KEY
    )
    output_cols = ("account_id", "rank", "igdb_id", "title", "pred", "baseline")
    # `parts` is never empty, but plain `inline` would add a check that evaluates the UDF twice.
    return with_shap_values(explainer, recommendations).select(
        *output_cols, inline_outer("parts")
    )


def shapley_importance(explainer: Explainer | None, games: DataFrame) -> DataFrame:
    """Summarize the magnitude and direction of each feature's SHAP values over `games`.

    `importance` is the mean absolute contribution over all games, in rating points. `rank` orders
    by descending importance, then name. `mean_contribution` averages over the `game_count` games
    where the feature is nonzero. Labels not used in any split contribute nothing and are omitted.
    """
    if explainer is None:
        return create_local_df(games.sparkSession, [], _IMPORTANCE_SCHEMA)
    forest = explainer.paths.forest
    gains = explainer.paths.forest.importances()

    def compute_partial_sums(values: np.ndarray, *_) -> list:
        shap_values = explainer.contributions(values)
        nonzero = values != 0
        return [
            terms.sum(axis=0)
            for terms in (
                nonzero | ~nonzero,
                np.abs(shap_values),
                nonzero,
                shap_values * nonzero,
            )
        ]

    sum_cols = ("games", "moved", "holders", "added")
    chunking = explainer.paths.chunking
    feature_stats = [
        (
            forest.features[index],
            abs_sum / count,
            int(num_nonzero),
            signed_sum / num_nonzero if num_nonzero else None,
        )
        for index, count, abs_sum, num_nonzero, signed_sum in (
            sum_over_games(
                games, forest, compute_partial_sums, *sum_cols, **chunking
            ).collect()
        )
    ]
    feature_stats.sort(key=lambda row: (-row[1], row[0]))
    rows = [
        (rank, *row, gains.get(row[0], 0.0))
        for rank, row in enumerate(feature_stats, start=1)
    ]
    return create_local_df(games.sparkSession, rows, _IMPORTANCE_SCHEMA)


def _count_patterns(paths: LeafPaths, games: DataFrame) -> np.ndarray:
    """Count games per leaf and pattern, pre-aggregating code counts within each partition."""
    forest = paths.forest
    shape = (len(paths.tops), paths.code_count)

    def count_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            for _, values in forest.chunks(*batch.columns, **paths.chunking):
                for subtree_counts, codes in zip(counts, paths.codes(values)):
                    subtree_counts += np.bincount(codes, minlength=len(subtree_counts))
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "games": counts[counts > 0]}
        )

    examples = games.select(
        numeric_feature_array(forest.numeric).alias("numbers"),
        indicator_names().alias("indicators"),
    )
    totals = (
        examples.mapInArrow(count_codes, "cell long, games long")
        .groupBy("cell")
        .sum("games")
    )
    cells, games = (column.to_numpy() for column in totals.toArrow())
    by_code = np.bincount(cells, games, shape[0] * shape[1]).reshape(shape)[paths.twigs]
    flat_indices = _row_offsets(len(paths.leaves), paths.slots) + paths.patterns()
    counts = np.bincount(
        flat_indices.ravel(), by_code.ravel(), len(paths.leaves) << paths.slots
    )
    return counts.reshape(len(paths.leaves), 1 << paths.slots)


def _row_offsets(rows: int, num_slots: int) -> np.ndarray:
    return np.arange(rows)[:, None] << num_slots


def _shapley_weights(num_slots: int) -> np.ndarray:
    """Return Shapley weights for a leaf value, indexed by slot, background pattern and game pattern.

    A permutation reaches the leaf only if it replaces every feature that the background fails
    before any feature that the game fails. The last of the former adds the leaf value, and the
    first of the latter subtracts it.
    """
    patterns = np.arange(1 << num_slots)
    bits = patterns >> np.arange(num_slots)[:, None] & 1
    sizes = bits.sum(axis=0)
    factorials = np.cumprod([1.0, *range(1, 2 * num_slots + 1)])
    reach_probs = (
        np.outer(factorials[sizes], factorials[sizes])
        / factorials[sizes[:, None] + sizes]
    )
    slot_weights = bits / np.maximum(sizes, 1)
    return (
        ((patterns[:, None] & patterns) == 0)
        * reach_probs
        * (slot_weights[:, :, None] - slot_weights[:, None, :])
    )
