"""Least-squares tree building from sparse histograms: the split criterion and per-task logic.

An example is represented by the IDs of its active binary features (`facts`): first the quantile
cuts that its numeric features exceed, then its indicators. A histogram stores the count, weight and
weighted residual for each observed (node, feature) pair. Other pairs are not stored, so memory
scales with the number of nonzero entries rather than with examples times features.

Weights, residuals and leaf values are quantized to multiples of powers of two, small enough to
preserve precision and large enough that every sum is exact. Trees are therefore identical
regardless of how the examples are partitioned.
"""

import math
from bisect import bisect_right
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

HISTOGRAM_STATS = ("count", "weight", "residual")

# Sentinel for a leaf's split feature, and for a node with no child to inherit its histogram.
NONE = -1

_FLOAT_PRECISION_BITS = 53
_LEAF_VALUE_BITS = 44

# Minimum gain as a fraction of the maximum possible error. Smaller gains may be rounding noise.
_MIN_GAIN = 1e-13


@dataclass(frozen=True)
class TreeParams:
    """Tree hyperparameters, plus upper bounds on the examples' total `weight` and `span`."""

    max_depth: int
    min_leaf: int
    learning_rate: float
    cuts_per_number: tuple[int, ...]
    weight: float
    span: float

    @property
    def residual_unit(self) -> float:
        return quantization_unit(self.weight * self.span)

    @property
    def step_unit(self) -> float:
        return quantization_unit(self.span, _LEAF_VALUE_BITS)

    @property
    def first_cuts(self) -> np.ndarray:
        """The ID of each numeric feature's lowest cut, followed by the first indicator's ID."""
        return np.cumsum([0, *self.cuts_per_number])

    def assess(self, right, total):
        """Return the gain and validity of splitting a node's `total` sums into `right` and the rest.

        The sums may be arrays or Spark columns. The gain is the reduction in squared error, with
        each leaf regularized by a pseudo-count of 1.
        """
        left = [node_sum - right_sum for node_sum, right_sum in zip(total, right)]
        scores = [
            residual * residual / (w + 1) for _, w, residual in (right, left, total)
        ]
        gain = scores[0] + scores[1] - scores[2]
        exceeds_min_gain = gain > _MIN_GAIN * self.span**2 * total[1]
        return gain, exceeds_min_gain & (right[0] >= self.min_leaf) & (
            left[0] >= self.min_leaf
        )


class Tree(NamedTuple):
    """A fitted tree. Examples go to `child + 1` if the node's feature is active, else to `child`.

    A leaf is its own child, and adds its value in `steps` to the prediction.
    """

    facts: list[int]
    children: list[int]
    gains: list[float]
    steps: list[float]


class Split(NamedTuple):
    """A node's best split. `yes` holds the sums for the right child, where the feature is active."""

    node: int
    fact: int
    gain: float
    yes: tuple[float, float, float]


class TreeBuilder:
    """Builds a tree level by level using histogram subtraction.

    After a split, only the smaller child's histogram is computed directly (`tallied`). The larger
    child's is the parent's minus the smaller's; `heirs` maps both of those nodes to the larger child.
    """

    def __init__(self, totals: tuple[float, float, float]):
        self.facts = [NONE]
        self.children = [0]
        self.gains = [0.0]
        self.totals = [list(totals)]
        self.heirs = [NONE]
        self.tallied = [0]

    def split(self, splits: list[Split]) -> None:
        self.heirs, self.tallied = [NONE] * len(self.facts), []
        for node, feature, gain, right in sorted(splits):
            child = len(self.facts)
            left = [a - b for a, b in zip(self.totals[node], right)]
            smaller, larger = (
                (child + 1, child) if right[0] <= left[0] else (child, child + 1)
            )
            self.facts[node], self.children[node], self.gains[node] = (
                feature,
                child,
                gain,
            )
            self.facts += [NONE, NONE]
            self.children += [child, child + 1]
            self.gains += [0.0, 0.0]
            self.totals += [left, list(right)]
            self.heirs += [NONE, NONE]
            self.heirs[node] = self.heirs[smaller] = larger
            self.tallied.append(smaller)

    def finish(self, params: TreeParams) -> Tree:
        """Compute the leaf values and return the tree. A tree with no splits predicts zero."""
        _, weights, residuals = np.transpose(self.totals)
        leaf_values = quantize(
            params.learning_rate * residuals / (weights + 1), params.step_unit
        )
        leaf_values[0] = leaf_values[np.not_equal(self.facts, NONE)] = 0
        return Tree(self.facts, self.children, self.gains, leaf_values.tolist())


class Histogram(NamedTuple):
    """Sorted `keys` (`node << 32 | feature`), with a row of `sums` for each of HISTOGRAM_STATS."""

    keys: np.ndarray
    sums: np.ndarray

    @property
    def nodes(self) -> np.ndarray:
        return self.keys >> 32

    @property
    def facts(self) -> np.ndarray:
        return self.keys & 0xFFFFFFFF

    @classmethod
    def together(cls, *parts: "Histogram") -> "Histogram":
        """Merge histograms with disjoint keys, dropping keys with a zero count."""
        keys, sums = (np.concatenate(field, axis=-1) for field in zip(*parts))
        nonzero = np.flatnonzero(sums[0])
        order = nonzero[np.argsort(keys[nonzero], kind="stable")]
        return cls(keys[order], sums.take(order, axis=1))

    @classmethod
    def total(cls, *parts: "Histogram") -> "Histogram":
        """Sum any number of histograms by key."""
        empty = np.zeros(0, np.int64), np.zeros((len(HISTOGRAM_STATS), 0))
        keys, sums = (np.concatenate(field, axis=-1) for field in zip(empty, *parts))
        order = np.argsort(keys, kind="stable")
        starts = np.flatnonzero(np.diff(keys[order], prepend=NONE))
        return cls(
            keys[order[starts]],
            np.add.reduceat(sums.take(order, axis=1), starts, axis=1),
        )

    def dealt(self, n_shards: int) -> list["Histogram"]:
        """Partition this histogram by feature. A feature always maps to the same shard."""
        shard_ids = self.facts % n_shards
        order = np.argsort(shard_ids, kind="stable")
        shard_indices = np.split(
            order, np.searchsorted(shard_ids[order], np.arange(1, n_shards))
        )
        return [
            Histogram(self.keys[idx], self.sums.take(idx, axis=1))
            for idx in shard_indices
        ]

    def with_siblings(self, parents: "Histogram", builder: TreeBuilder) -> "Histogram":
        """Return these child histograms with their siblings', derived by subtraction from `parents`."""
        larger_child = np.array(builder.heirs)
        split_idx = np.flatnonzero(larger_child[parents.nodes] != NONE)
        keys = larger_child[parents.nodes[split_idx]] << 32 | parents.facts[split_idx]
        sums = parents.sums.take(split_idx, axis=1)
        indices = np.searchsorted(keys, larger_child[self.nodes] << 32 | self.facts)
        for sibling_sums, child_sums in zip(sums, self.sums):
            sibling_sums[indices] -= child_sums
        return Histogram.together(self, Histogram(keys, sums))

    def best_splits(self, builder: TreeBuilder, params: TreeParams) -> list[Split]:
        """Return each node's highest-gain valid split, breaking ties by lowest feature ID."""
        nodes = self.nodes
        features = self.facts
        splits = []
        gains, valid = params.assess(
            self.sums, np.transpose(builder.totals).take(nodes, axis=1)
        )
        gains = np.where(valid, gains, 0)
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(nodes, prepend=NONE)), len(nodes)]
        ):
            best = start + gains[start:stop].argmax()
            if valid[best]:
                split_fields = (
                    column[best].item() for column in (nodes, features, gains)
                )
                splits.append(Split(*split_fields, tuple(self.sums[:, best].tolist())))
        return splits


class ExampleBlock:
    """A block of examples held in a task's memory, with their current predictions.

    Indicators are indexed twice: by example, to build histograms for a subset of rows, and by
    feature, to build histograms for all rows and to evaluate a split without scanning other features.
    """

    # Serialization format: one binary value per field. Each example has one bin per numeric feature
    # (the number of cuts it exceeds), and `lengths` gives its number of indicator IDs in `facts`.
    FIELDS = {
        "target": np.float64,
        "weight": np.float64,
        "pred": np.float64,
        "bins": np.uint8,
        "lengths": np.int32,
        "facts": np.int32,
    }

    def __init__(self, blocks: pa.Table | pa.RecordBatch, params: TreeParams):
        """Load the examples from any number of serialized blocks."""
        self.target, self.weight, self.pred, bins, lengths, features = (
            np.frombuffer(b"".join(blocks[name].to_pylist()), dtype)
            for name, dtype in self.FIELDS.items()
        )
        self._bins = bins.reshape(len(lengths), len(params.cuts_per_number)).T.copy()
        self._facts, codes, counts = np.unique(
            features, return_inverse=True, return_counts=True
        )
        self._lengths = _downcast_counts(lengths)
        self._codes = _downcast_counts(codes)
        row_idx = np.repeat(_downcast_counts(np.arange(len(lengths))), lengths)
        self._holders = row_idx[np.argsort(self._codes, kind="stable")]
        self._first_holders = np.append(0, np.cumsum(counts))
        self._held_weights = self._by_fact(self.weight)
        self._rule = params
        self._first_cuts = params.first_cuts.tolist()

    def terms(self) -> np.ndarray:
        """Return each example's contribution to HISTOGRAM_STATS."""
        residuals = quantize(
            self.weight * (self.target - self.pred), self._rule.residual_unit
        )
        return np.stack([np.ones(len(residuals)), self.weight, residuals])

    def absolute_error(self) -> float:
        return float(np.abs(self.terms()[2]).sum())

    def leaves(self, tree: Tree | TreeBuilder) -> np.ndarray:
        """Return the leaf index of each example."""
        nodes = np.zeros(len(self.target), np.int64)
        node_rows = {0: np.arange(len(self.target))}
        for node, (feature, child) in enumerate(zip(tree.facts, tree.children)):
            rows = node_rows.pop(node)
            if feature == NONE:
                nodes[rows] = node
            else:
                mask = self._holds(feature, rows)
                node_rows[child], node_rows[child + 1] = rows.compress(
                    ~mask
                ), rows.compress(mask)
        return nodes

    def add(self, tree: Tree, leaves: np.ndarray | None = None) -> None:
        """Add a tree's leaf values to the predictions."""
        self.pred = self.pred + np.take(
            tree.steps, self.leaves(tree) if leaves is None else leaves
        )

    def tally(
        self, nodes: np.ndarray, stats: np.ndarray, builder: TreeBuilder
    ) -> Histogram:
        """Build histograms for the nodes in `builder.tallied` from each example's node and stats."""
        node_ids = np.array(builder.tallied)
        width = len(self._facts)
        slots = np.full(len(builder.facts), NONE)
        slots[node_ids] = np.arange(len(node_ids))
        rows = np.flatnonzero(row_mask := (slots != NONE).take(nodes))
        row_slots = slots[nodes[rows]]
        row_stats = stats.take(rows, axis=1)

        if len(node_ids) == 1 and row_mask.all():
            pairs = np.arange(width)
            counts = np.diff(self._first_holders)
            sums = np.array([counts, self._held_weights, self._by_fact(stats[2])])
        else:
            pairs, sums = self._sums_of_some(
                row_mask, row_slots, row_stats, len(node_ids)
            )
        parts = [
            Histogram(node_ids[pairs // width] << 32 | self._facts[pairs % width], sums)
        ]

        for bins, (start, stop) in zip(
            self._bins.take(rows, axis=1), pairwise(self._first_cuts)
        ):
            shape = len(HISTOGRAM_STATS), len(node_ids), stop - start + 1
            by_bin = _build_histogram(
                row_slots * shape[2] + bins, row_stats, shape[1] * shape[2]
            )
            # An example exceeds every cut below its bin, so each cut sums the bins above it.
            by_cut = np.cumsum(by_bin.reshape(shape)[..., :0:-1], axis=2)[..., ::-1]
            keys = (node_ids[:, None] << 32 | np.arange(start, stop)).ravel()
            parts.append(
                Histogram(keys, by_cut.reshape(len(HISTOGRAM_STATS), len(keys)))
            )
        return Histogram.together(*parts)

    def grow(self) -> Tree:
        """Fit the next tree and update the predictions. The block must contain all examples."""
        stats = self.terms()
        nodes = np.zeros(len(self.target), np.int64)
        parents = None
        builder = TreeBuilder(stats.sum(axis=1).tolist())
        for _ in range(self._rule.max_depth):
            histogram = self.tally(nodes, stats, builder)
            parents = (
                histogram.with_siblings(parents, builder) if parents else histogram
            )
            builder.split(parents.best_splits(builder, self._rule))
            if not builder.tallied:
                break
            nodes = self.leaves(builder)
        tree = builder.finish(self._rule)
        self.add(tree, nodes)
        return tree

    def _by_fact(self, values: np.ndarray) -> np.ndarray:
        """For each indicator, sum `values` over the examples that have it."""
        return np.add.reduceat(values[self._holders], self._first_holders[:-1])

    def _sums_of_some(
        self, row_mask: np.ndarray, slots: np.ndarray, stats: np.ndarray, n_nodes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat (slot, indicator) indices and their HISTOGRAM_STATS for the selected rows."""
        lengths = self._lengths[row_mask].astype(np.int64)
        width = len(self._facts)
        bin_idx = np.repeat(slots * width, lengths)
        bin_idx += self._codes[np.repeat(row_mask, self._lengths)]
        # Use a dense histogram to avoid a sort, unless its bins outnumber the nonzero entries.
        if n_nodes * width <= len(self._codes):
            sums = _build_histogram(bin_idx, stats, n_nodes * width, lengths)
            return (pairs := np.flatnonzero(sums[0] > 0)), sums.take(pairs, axis=1)
        pairs, bin_idx = np.unique(bin_idx, return_inverse=True)
        return pairs, _build_histogram(bin_idx, stats, len(pairs), lengths)

    def _holds(self, feature: int, rows: np.ndarray) -> np.ndarray:
        """Return whether the binary feature is active for each of the given rows."""
        numeric_idx = bisect_right(self._first_cuts, feature) - 1
        if numeric_idx < len(self._bins):
            return (
                self._bins[numeric_idx].take(rows)
                > feature - self._first_cuts[numeric_idx]
            )
        start, stop = self._first_holders[
            self._facts.searchsorted(np.int32([feature, feature + 1]))
        ]
        is_active = np.zeros(len(self.target), bool)
        is_active[self._holders[start:stop].astype(np.intp)] = True
        return is_active.take(rows)


def quantization_unit(max_sum: float, bits: int = _FLOAT_PRECISION_BITS - 1) -> float:
    """Return a power of two whose multiples add exactly while their sum stays within `max_sum`."""
    return math.ldexp(1, math.frexp(max_sum)[1] - bits)


def quantize(values: np.ndarray | float, unit: float) -> np.ndarray:
    return np.rint(values / unit) * unit


def _build_histogram(
    bins: np.ndarray, stats: np.ndarray, n_bins: int, lengths: np.ndarray | None = None
) -> np.ndarray:
    """Sum HISTOGRAM_STATS per bin. An example has one entry in `bins`, or `lengths` consecutive ones."""

    def sum_by_bin(values: np.ndarray) -> np.ndarray:
        return np.bincount(
            bins, values if lengths is None else np.repeat(values, lengths), n_bins
        )

    (_, weights, residuals), counts = stats, np.bincount(bins, minlength=n_bins)
    has_uniform_weights = (weights == (weight := weights.max(initial=0))).all()
    weight_sums = counts * weight if has_uniform_weights else sum_by_bin(weights)
    return np.array([counts, weight_sums, sum_by_bin(residuals)], np.float64)


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))
