"""Nearest codebook entry search with distance-bound pruning, following Drake and Hamerly (2012).

Each subvector stores its nearest entry with an upper bound on the distance, the next b entries with
ascending lower bounds, and one outer bound for all remaining entries. When entries move, the bounds
are relaxed using the triangle inequality. Only entries before the first lower bound that exceeds
the upper bound can be nearest, and these candidates are compared in exact integer arithmetic.
"""

from typing import NamedTuple

import numpy as np

# Bounds are stored in half precision and rounded outwards, so they are looser but remain valid.
BOUND_DTYPE = np.dtype("<f2")
_EPSILON = 1e-9


class Bounds(NamedTuple):
    """Per-subvector state: b + 1 `entries`, nearest first, and b + 2 distance bounds in `limits`.

    The first limit is an upper bound for the first entry. Every other limit is a lower bound for
    the entry at that index, all later entries, and all untracked entries.
    """

    entries: np.ndarray
    limits: np.ndarray

    def narrowed(self, num_tracked: int) -> "Bounds":
        """Keep `num_tracked` entries after the nearest; the next bound becomes the outer bound."""
        return Bounds(
            self.entries[:, : num_tracked + 1], self.limits[:, : num_tracked + 2]
        )

    def stored_limits(self) -> np.ndarray:
        round_toward = np.where(
            np.arange(self.limits.shape[1]) == 0, np.inf, -np.inf
        ).astype(BOUND_DTYPE)
        with np.errstate(over="ignore"):
            return np.nextafter(self.limits.astype(BOUND_DTYPE), round_toward)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return exact squared distances on the last axis, using Python ints if int64 could overflow."""
    max_diff = sum(float(np.abs(operand).max(initial=0)) for operand in (left, right))
    if max_diff**2 * left.shape[-1] >= 2.0**62:
        return ((left.astype(object) - right.astype(object)) ** 2).sum(axis=-1)
    diffs = left - right
    return np.einsum("...i,...i->...", diffs, diffs)


def exhaustive_search(
    parts: np.ndarray, codebook: np.ndarray, num_tracked: int
) -> Bounds:
    """Compute bounds from the distances to every entry, breaking ties by lowest index."""
    sq_distances = squared_distances(parts[:, None], codebook[None])
    order = np.argsort(sq_distances, axis=1, kind="stable")[:, : num_tracked + 2]
    limits = np.full((len(parts), num_tracked + 2), np.inf)
    limits[:, : order.shape[1]] = _float_sqrt(
        np.take_along_axis(sq_distances, order, axis=1)
    )
    return Bounds(order[:, : num_tracked + 1], limits)


def reassign(
    parts: np.ndarray, before: np.ndarray, codebook: np.ndarray, bounds: Bounds
) -> tuple[Bounds, np.ndarray]:
    """Return updated bounds and search depths after entries move from `before` to `codebook`.

    A subvector's depth is the number of additional candidates compared: 0 if the bounds pruned all
    of them, and b + 1 if even the outer bound failed and an exhaustive search was needed.
    """
    drift = _float_sqrt(squared_distances(before, codebook)) * (1 + _EPSILON)
    entries = bounds.entries.astype(np.int64)
    limits = bounds.limits.astype(np.float64)
    num_tracked = entries.shape[1] - 1
    limits[:, 0] += drift[entries[:, 0]]
    limits[:, 1:-1] -= drift[entries[:, 1:]]
    limits[:, -1] -= drift.max()
    _enforce_ascending(limits)
    depths = (limits[:, 1:] <= limits[:, :1]).sum(axis=1)

    for depth in range(1, num_tracked + 1):
        rows = np.flatnonzero(depths == depth)
        candidates = np.sort(entries[rows, : depth + 1], axis=1)
        sq_distances = squared_distances(parts[rows, None], codebook[candidates])
        order = np.argsort(sq_distances, axis=1, kind="stable")
        entries[rows, : depth + 1] = np.take_along_axis(candidates, order, axis=1)
        limits[rows, : depth + 1] = _float_sqrt(
            np.take_along_axis(sq_distances, order, axis=1)
        )
    needs_search = depths > num_tracked
    entries[needs_search], limits[needs_search] = exhaustive_search(
        parts[needs_search], codebook, num_tracked
    )
    _enforce_ascending(limits)
    return Bounds(entries, limits), depths


def estimate_num_bounds(
    depth_counts: list[int], fewest: int, coverage: float = 0.98
) -> int:
    """Return the smallest b that retains a `coverage` fraction of the avoided full searches.

    `depth_counts` holds the number of subvectors at each search depth from 0 to b + 1.
    """
    cumulative = np.cumsum(depth_counts[:-1])
    return min(
        max(int(np.searchsorted(cumulative, coverage * cumulative[-1])), fewest),
        len(cumulative) - 1,
    )


def _float_sqrt(values: np.ndarray) -> np.ndarray:
    return np.sqrt(values.astype(np.float64))


def _enforce_ascending(limits: np.ndarray) -> None:
    limits[:, :0:-1] = np.minimum.accumulate(limits[:, :0:-1], axis=1)
