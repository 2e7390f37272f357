"""A small sparse matrix for use inside one task."""

from typing import NamedTuple, Self

import numpy as np

from staffspan.llm.words import counts_to_offsets, run_starts

# A product gathers about this many dense rows at a time, so that they stay in the cache.
_GATHER_BATCH_SIZE = 512


class SparseMatrix(NamedTuple):
    """A matrix as the row, column and value of each entry, in the order of rows."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def transposed(self) -> Self:
        # NumPy sorts integers of up to 16 bits in linear time.
        order = np.argsort(
            self.columns.astype(np.min_scalar_type(self.shape[1])), kind="stable"
        )
        flipped = (
            self.columns[order],
            self.rows[order],
            self.values[order],
            self.shape[::-1],
        )
        return self._make(flipped)

    def only_columns(self, kept: np.ndarray) -> Self:
        """The matrix of the ``kept`` columns, numbered anew in that order."""
        numbers = np.full(self.shape[1], -1)
        numbers[kept] = np.arange(len(kept))
        columns = numbers[self.columns]
        inside = columns >= 0
        shape = (self.shape[0], len(kept))
        return self._make(
            (self.rows[inside], columns[inside], self.values[inside], shape)
        )

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """For one of ``values`` per entry, the sum in each row."""
        return np.bincount(self.rows, values, minlength=self.shape[0])

    def times_vector(self, vector: np.ndarray) -> np.ndarray:
        return self.row_sums(self.values * vector[self.columns])

    def times_matrix(self, dense: np.ndarray) -> np.ndarray:
        """Rows with equally many entries are multiplied together, as a stack of dense products."""
        counts = np.bincount(self.rows, minlength=self.shape[0])
        firsts = counts_to_offsets(counts)
        values = self.values.astype(dense.dtype)
        product = np.zeros((self.shape[0], dense.shape[1]), dense.dtype)
        for count in np.unique(counts[counts > 0]):
            alike = np.flatnonzero(counts == count)
            entries = firsts[alike, None] + np.arange(count)
            weights = values[entries][:, None, :]
            columns = self.columns[entries]
            step = _GATHER_BATCH_SIZE // count + 1
            for part in (
                slice(first, first + step) for first in range(0, len(alike), step)
            ):
                product[alike[part]] = (
                    weights[part] @ dense.take(columns[part], axis=0)
                )[:, 0]
        return product


def build_count_matrix(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> SparseMatrix:
    """How often each pair of a row and a column is listed."""
    cells = np.sort((rows << 32) | columns)
    firsts = np.flatnonzero(run_starts(cells))
    distinct = cells[firsts]
    return SparseMatrix(
        distinct >> 32, distinct & 0xFFFFFFFF, np.diff(firsts, append=len(cells)), shape
    )
