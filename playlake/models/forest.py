"""Tree ensembles stored as flat arrays for vectorized batch scoring across all trees.

An example is a list of numeric feature values and a list of active indicator names. Model size
depends only on the node count, not on the training data, so the model is serialized with the job.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from playlake.models.histograms import NONE

# Approximate number of values held in memory per chunk at each scoring step.
_CHUNK_VALUES = 500_000


@dataclass(frozen=True, eq=False)
class Forest:
    """A tree ensemble that predicts `base` plus the sum of its leaf values (`steps`).

    The arrays after `roots` have one entry per node. An example moves to the right child
    (`child + 1`) if its value in the node's column exceeds the threshold, and to the left child
    (`child`) otherwise. A leaf is its own child and has no column.
    """

    base: float
    numeric: list[str]
    indicators: list[str]
    roots: np.ndarray
    columns: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    gains: np.ndarray
    steps: np.ndarray

    @classmethod
    def from_json(cls, text: str) -> "Forest":
        base, numeric, indicators, *arrays = json.loads(text).values()
        return cls(
            base,
            numeric,
            indicators,
            *(np.array(a, None if a else int) for a in arrays),
        )

    def to_json(self) -> str:
        values = {field.name: getattr(self, field.name) for field in fields(self)}
        return json.dumps(values, default=np.ndarray.tolist)

    @property
    def features(self) -> list[str]:
        """Feature names in column order."""
        return self.numeric + self.indicators

    def followed_by(self, other: "Forest") -> "Forest":
        """Concatenate two forests, summing their predictions. Numeric features must match."""
        indicators = sorted({*self.indicators, *other.indicators})
        index = {name: column for column, name in enumerate(self.numeric + indicators)}
        # Leaves have column NONE (-1), which indexes the trailing NONE entry.
        columns = (
            np.take([*map(index.get, f.features), NONE], f.columns)
            for f in (self, other)
        )
        return Forest(
            self.base + other.base,
            self.numeric,
            indicators,
            roots=np.append(self.roots, other.roots + len(self.columns)),
            columns=np.append(*columns),
            thresholds=np.append(self.thresholds, other.thresholds),
            children=np.append(self.children, other.children + len(self.columns)),
            gains=np.append(self.gains, other.gains),
            steps=np.append(self.steps, other.steps),
        )

    def starts_with(self, prefix: "Forest") -> bool:
        """Return whether this forest begins with the trees of `prefix`, as after `followed_by`."""

        def get_prefix_nodes(forest: Forest) -> list[tuple]:
            names = [*forest.features, None]
            split_features = (
                names[column] for column in forest.columns[: len(prefix.columns)]
            )
            return list(
                zip(split_features, forest.thresholds, forest.children, forest.steps)
            )

        return self.numeric == prefix.numeric and get_prefix_nodes(
            self
        ) == get_prefix_nodes(prefix)

    def importances(self) -> dict[str, float]:
        """Return each used feature's share of the total split gain."""
        is_split = self.columns != NONE
        gains = np.bincount(self.columns[is_split], self.gains[is_split])
        return {
            name: float(gain / gains.sum())
            for name, gain in zip(self.features, gains)
            if gain
        }

    def features_used(self) -> list[int]:
        """Return the number of distinct features used by the first 0, 1, 2, ... trees."""
        columns, first_nodes = np.unique(self.columns, return_index=True)
        ends = [*self.roots, len(self.columns)]
        return np.searchsorted(np.sort(first_nodes[columns != NONE]), ends).tolist()

    def prediction(self, numeric: Column, indicators: Column) -> Column:
        """Return a prediction column for batch or streaming use. Unknown indicators are ignored."""

        @arrow_udf("double")
        def predict(numeric: pa.Array, indicators: pa.Array) -> pa.Array:
            chunks = self.chunks(numeric, indicators)
            sums = [self.leaf_steps(values).sum(axis=1) for _, values in chunks]
            return pa.array(self.base + np.concatenate([[], *sums]))

        return predict(numeric, indicators)

    def predictions_since(
        self, prefix: "Forest", numeric: Column, indicators: Column
    ) -> Column:
        """Return `earlier_pred` from a `prefix` of this forest and `pred` from the full forest."""
        bases = np.array([[prefix.base], [self.base]])
        n_prefix_trees = len(prefix.roots)

        @arrow_udf("struct<earlier_pred double, pred double>")
        def predict_both(numeric: pa.Array, indicators: pa.Array) -> pa.Array:
            sums = np.zeros((2, len(numeric)))
            for rows, values in self.chunks(numeric, indicators):
                leaf_values = self.leaf_steps(values)
                sums[:, rows] = leaf_values[:, :n_prefix_trees].sum(
                    axis=1
                ), leaf_values.sum(axis=1)
            return pa.StructArray.from_arrays(
                list(bases + sums), ["earlier_pred", "pred"]
            )

        return predict_both(numeric, indicators)

    def losses(
        self, numeric: Column, indicators: Column, defaults: Sequence[float]
    ) -> Column:
        """Return each `feature` whose ablation lowers the prediction, with its negative `loss`.

        Ablation sets an indicator to zero and a numeric feature to its typical value in `defaults`.
        """
        baseline = np.array([*defaults, *[0] * len(self.indicators)], float)

        def to_losses(deltas: np.ndarray, names: pa.Array) -> pa.Array:
            rows, columns = np.nonzero(deltas < 0)
            arrays = deltas[rows, columns], names.take(columns)
            entries = pa.StructArray.from_arrays(arrays, ["loss", "feature"])
            offsets = np.searchsorted(rows, np.arange(len(deltas) + 1))
            return pa.ListArray.from_arrays(offsets.astype(np.int32), entries)

        @arrow_udf("array<struct<loss double, feature string>>")
        def ablate_features(numeric: pa.Array, indicators: pa.Array) -> pa.Array:
            names = pa.array(self.features)
            chunks = self.chunks(numeric, indicators)
            return pa.concat_arrays(
                [to_losses(self.moves(x, baseline), names) for _, x in chunks]
            )

        return ablate_features(numeric, indicators)

    def chunks(
        self,
        numeric: pa.Array,
        indicators: pa.Array,
        working: int = 0,
        room: int = _CHUNK_VALUES,
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the examples in chunks, each as a row slice and a dense feature matrix.

        `room` is the budget of values per chunk. `working` is the number of extra values the caller
        holds per example; a larger value gives smaller chunks.
        """
        values_per_row = (
            len(self.features) + len(self.roots) * self._depth + working + 1
        )
        chunk_size = max(room // values_per_row, 1)
        names = pa.array(self.indicators, indicators.type.value_type)
        for start in range(0, len(numeric), chunk_size):
            rows = slice(start, start + chunk_size)
            lists = indicators[rows]
            n_numeric = len(self.numeric)
            values = np.zeros((len(lists), len(self.features)))
            flat = numeric[rows].flatten().to_numpy(zero_copy_only=False)
            values[:, :n_numeric] = flat.reshape(len(lists), n_numeric)
            col_idx = pc.index_in(lists.flatten(), names).fill_null(NONE).to_numpy()
            row_idx = np.repeat(
                np.arange(len(lists)), pc.list_value_length(lists).fill_null(0)
            )
            values[row_idx[col_idx != NONE], n_numeric + col_idx[col_idx != NONE]] = 1
            yield rows, values

    def leaf_steps(self, values: np.ndarray) -> np.ndarray:
        """Return the leaf value for each example and tree."""
        nodes = np.tile(self.roots, (len(values), 1))
        for _ in range(self._depth):
            nodes = self._below(nodes, values)
        return self.steps.take(nodes)

    @cached_property
    def range_columns(self) -> np.ndarray:
        """The column index of each range. Split thresholds divide a column into ranges of values
        that the trees treat identically. Ranges are indexed across columns in ascending order.
        """
        return np.repeat(np.arange(len(self.features)), np.diff(self._first_ranges))

    def ranges(self, values: np.ndarray) -> np.ndarray:
        """Return the range index of each feature value."""
        bins = np.zeros(values.shape, np.int64)
        bins[:, len(self.numeric) :] = values[:, len(self.numeric) :]
        for column in range(len(self.numeric)):
            bins[:, column] = np.searchsorted(self._cuts[column], values[:, column])
        return self._first_ranges[:-1] + bins

    def changes(self, values: np.ndarray) -> np.ndarray:
        """Return each example's prediction delta from moving one feature into each of its ranges.

        Only trees whose decision path splits on the feature are affected. Each is traversed once
        more from the first such split, with all of the feature's ranges at once. The traversal
        forks at nodes that split on that feature.
        """
        paths = self._paths(values)
        is_first = (path_cols := self.columns.take(paths)) != NONE
        for depth in range(1, self._depth):
            is_first[depth] &= (path_cols[:depth] != path_cols[depth]).all(axis=0)
        (depths, rows, trees), varied, roots = (
            np.nonzero(is_first),
            path_cols[is_first],
            paths[is_first],
        )
        offsets = rows * values.shape[1]
        bounds = self._first_ranges
        walk_ids, nodes, low, high = np.zeros((4, 0), np.int64)
        for depth in range(self._depth):
            new = np.arange(*depths.searchsorted([depth, depth + 1]))
            new_walks = (
                new,
                roots[new],
                bounds.take(varied[new]),
                bounds.take(varied[new] + 1),
            )
            walk_ids, nodes, low, high = map(
                np.append, (walk_ids, nodes, low, high), new_walks
            )
            columns = self.columns.take(nodes)
            boundary = self._ranges_above.take(nodes)
            is_varied = columns == varied.take(walk_ids)
            go_right = values.take(
                offsets.take(walk_ids) + columns
            ) > self.thresholds.take(nodes)
            nodes = self.children.take(nodes) + np.where(
                is_varied, boundary <= low, go_right
            )
            # When a split divides the ranges, continue left with the lower ones and fork right.
            forks = np.flatnonzero(is_varied & (low < boundary) & (boundary < high))
            right_walks = (
                walk_ids[forks],
                nodes[forks] + 1,
                boundary[forks],
                high[forks],
            )
            high[forks] = boundary[forks]
            walk_ids, nodes, low, high = map(
                np.append, (walk_ids, nodes, low, high), right_walks
            )
        rows, width = rows[walk_ids], len(self.range_columns) + 1
        deltas = self.steps[nodes] - self.steps[paths[-1][rows, trees[walk_ids]]]
        edges = (
            np.bincount(rows * width + i, deltas, len(values) * width)
            for i in (low, high)
        )
        return np.cumsum(np.subtract(*edges).reshape(len(values), width), axis=1)[
            :, :-1
        ]

    def moves(self, values: np.ndarray, baseline: np.ndarray) -> np.ndarray:
        """Return each example's prediction delta from setting one feature at a time to `baseline`.

        A tree is traversed again only from the first node where the baseline value changes the path.
        """
        paths = self._paths(values)
        alt_right = baseline.take(self.columns) > self.thresholds
        cols = self.columns.take(paths[:-1])
        alt_children = self.children + alt_right
        diverges = alt_children.take(paths[:-1]) != paths[1:]
        for depth in range(1, self._depth):
            diverges[depth] &= ~(diverges[:depth] & (cols[:depth] == cols[depth])).any(
                axis=0
            )
        (_, rows, trees), varied = np.nonzero(diverges), cols[diverges]
        offsets = rows * values.shape[1]
        nodes = alt_children.take(paths[:-1][diverges])
        for _ in range(1, self._depth):
            node_cols = self.columns.take(nodes)
            go_right = values.take(offsets + node_cols) > self.thresholds.take(nodes)
            nodes = np.where(
                node_cols == varied,
                alt_children.take(nodes),
                self.children.take(nodes) + go_right,
            )
        deltas = np.zeros(values.size)
        np.add.at(
            deltas,
            offsets + varied,
            self.steps[nodes] - self.steps[paths[-1][rows, trees]],
        )
        return deltas.reshape(values.shape)

    def _paths(self, values: np.ndarray) -> np.ndarray:
        """Return the decision paths: the node at each depth, for each example and tree."""
        path = [np.tile(self.roots, (len(values), 1))]
        for _ in range(self._depth):
            path.append(self._below(path[-1], values))
        return np.array(path)

    def _below(self, nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the next node for each example in each tree."""
        flat_idx = self.columns.take(nodes)
        flat_idx += np.arange(len(values))[:, None] * values.shape[1]
        go_right = values.take(flat_idx) > self.thresholds.take(nodes)
        return self.children.take(nodes) + go_right

    @cached_property
    def _depth(self) -> int:
        depth, level = 0, self.roots
        while len(level := self.children[level[self.columns[level] != NONE]]):
            depth = depth + 1
            level = np.append(level, level + 1)
        return depth

    @cached_property
    def _cuts(self) -> list[np.ndarray]:
        return [
            np.unique(self.thresholds[self.columns == i])
            for i in range(len(self.features))
        ]

    @cached_property
    def _first_ranges(self) -> np.ndarray:
        return np.cumsum([0, *(len(cuts) + 1 for cuts in self._cuts)])

    @cached_property
    def _ranges_above(self) -> np.ndarray:
        """The index of the first range above each internal node's threshold."""
        range_idx = np.zeros(len(self.columns), np.int64)
        for column, (offset, cuts) in enumerate(zip(self._first_ranges, self._cuts)):
            mask = self.columns == column
            range_idx[mask] = offset + np.searchsorted(
                cuts, self.thresholds[mask], "right"
            )
        return range_idx
