"""Integer matrices in compressed sparse row (CSR) format, with sparse matrix multiplication."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from playlake.llm.text import lengths_to_offsets, offsets_to_parent_indices

# Multiply in row blocks of about this many terms, so that each block fits in a core's cache.
BLOCK_TERMS = 1 << 16


class Csr(NamedTuple):
    """A CSR matrix. Row i is the slice `offsets[i]:offsets[i + 1]` of `values` and sorted `columns`."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of_runs(cls, offsets: np.ndarray) -> "Csr":
        """Build an incidence matrix whose row i has ones in columns `offsets[i]:offsets[i + 1]`."""
        width = int(offsets[-1])
        return cls(offsets, np.arange(width), np.ones(width, np.int64), width)

    @classmethod
    def of_terms(
        cls,
        rows: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
        height: int,
        width: int,
    ) -> "Csr":
        """Build a matrix from coordinate (COO) triplets, summing duplicate entries."""
        flat_indices = rows.astype(np.int64, copy=False) * width + columns
        if (flat_indices[1:] < flat_indices[:-1]).any():
            order = np.argsort(flat_indices)
            rows = rows[order]
            columns = columns[order]
            values = values[order]
            flat_indices = flat_indices[order]
        is_group_end = np.ones(len(flat_indices), bool)
        is_group_end[:-1] = flat_indices[1:] != flat_indices[:-1]
        group_ends = np.flatnonzero(is_group_end)
        sums = np.diff(np.cumsum(values, dtype=np.int64)[group_ends], prepend=0)
        offsets = lengths_to_offsets(np.bincount(rows[group_ends], minlength=height))
        return cls(
            offsets, columns[group_ends].astype(np.int64, copy=False), sums, width
        )

    @property
    def height(self) -> int:
        return len(self.offsets) - 1

    @property
    def rows(self) -> np.ndarray:
        """The row index of each stored entry."""
        return offsets_to_parent_indices(self.offsets)

    def transposed(self) -> "Csr":
        rows, values = self.rows, self.values
        if (self.columns[1:] < self.columns[:-1]).any():
            order = np.argsort(self.columns, kind="stable")
            rows, values = rows[order], values[order]
        offsets = lengths_to_offsets(np.bincount(self.columns, minlength=self.width))
        return Csr(offsets, rows, values, self.height)

    def __matmul__(self, right: "Csr") -> "Csr":
        blocks = [block for _, block in self.product_blocks(right)]
        parts = (
            (np.diff(block.offsets), block.columns, block.values) for block in blocks
        )
        lengths, columns, values = map(np.concatenate, zip(*parts))
        return Csr(lengths_to_offsets(lengths), columns, values, right.width)

    def product_blocks(
        self, right: "Csr", terms: int = BLOCK_TERMS
    ) -> Iterator[tuple[int, "Csr"]]:
        """Yield the matrix product in blocks of consecutive rows, as (first row index, block).

        Uses the row-wise algorithm of Gustavson (1978): row i of the result is the sum of the rows
        of `right`, weighted by the entries in row i of this matrix.
        """
        starts = right.offsets[self.columns]
        lengths = np.diff(right.offsets)[self.columns]
        term_offsets = lengths_to_offsets(lengths)
        row_offsets = term_offsets[self.offsets]
        boundaries = np.unique(
            np.searchsorted(row_offsets, np.arange(terms, row_offsets[-1], terms))
        )
        for start, stop in pairwise([0, *boundaries, self.height]):
            entries = slice(self.offsets[start], self.offsets[stop])
            right_indices = starts[entries]
            weights = self.values[entries]
            # Skip the expansion if every row has one entry, as in a transposed incidence matrix.
            if (lengths[entries] != 1).any():
                weights = np.repeat(weights, lengths[entries])
                right_indices = np.repeat(
                    right_indices - term_offsets[entries], lengths[entries]
                )
                right_indices += np.arange(row_offsets[start], row_offsets[stop])
            rows = offsets_to_parent_indices(row_offsets[start : stop + 1])
            values = weights * right.values[right_indices]
            yield start, Csr.of_terms(
                rows, right.columns[right_indices], values, stop - start, right.width
            )
