"""Sparse incidence matrices and compact integer array serialization for shuffles. For use inside executor tasks."""

from typing import NamedTuple, Self

import numpy as np
import zstandard

from callgauge.llm.words import concat_ranges


def pack_integers(values: np.ndarray) -> bytes:
    """Compress non-negative integers to bytes. Grouping bytes by significance makes small values compress well."""
    itemsize = np.min_scalar_type(values.max(initial=0)).itemsize
    byte_planes = (
        values.astype(f"<u{itemsize}", order="C")
        .reshape(-1)
        .view(np.uint8)
        .reshape(-1, itemsize)
        .T
    )
    return bytes([itemsize]) + zstandard.compress(byte_planes.tobytes(), 1)


def unpack_integers(packed: bytes) -> np.ndarray:
    """Decode the output of `pack_integers` into a flat int64 array."""
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return (
        np.stack(byte_planes, axis=1)
        .view(f"<u{packed[0]}")
        .reshape(-1)
        .astype(np.int64)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, followed by the final end offset."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


class IncidenceMatrix(NamedTuple):
    """An incidence matrix in compressed sparse row (CSR) format: row i has ones at `columns[starts[i]:starts[i + 1]]`.

    Duplicate column indices within a row are summed.
    """

    starts: np.ndarray
    columns: np.ndarray
    width: int

    @classmethod
    def of_runs(cls, offsets: np.ndarray) -> Self:
        """Build a matrix whose rows cover consecutive column ranges, e.g. to map tokens to the bytes of a text."""
        return cls(offsets, np.arange(offsets[-1]), offsets[-1])

    @property
    def height(self) -> int:
        return len(self.starts) - 1

    @property
    def rows(self) -> np.ndarray:
        """The row index of each stored entry."""
        return np.repeat(np.arange(self.height), np.diff(self.starts))

    def transposed(self) -> Self:
        lengths = np.bincount(self.columns, minlength=self.width)
        return IncidenceMatrix(
            lengths_to_offsets(lengths),
            self.rows[np.argsort(self.columns, kind="stable")],
            self.height,
        )

    def times(self, other: Self) -> tuple[Self, np.ndarray]:
        """Multiply by `other` and return the product's sorted sparsity pattern and its nonzero values.

        Uses Gustavson's algorithm (1978): each output row is the sum of the rows of `other` selected by the entries of
        the input row, so the cost scales with the number of terms rather than the matrix dimensions. All rows are
        gathered at once, and a single sort replaces the per-row accumulators.
        """
        row_starts = other.starts[self.columns]
        row_lengths = other.starts[self.columns + 1] - row_starts
        shift = int(other.width).bit_length()
        term_keys = (
            np.repeat(self.rows << shift, row_lengths)
            | other.columns[concat_ranges(row_starts, row_lengths)]
        )
        entry_keys, values = np.unique(term_keys, return_counts=True)
        offsets = np.searchsorted(entry_keys, np.arange(self.height + 1) << shift)
        return (
            IncidenceMatrix(offsets, entry_keys & ((1 << shift) - 1), other.width),
            values,
        )

    def add_up(self, weights: np.ndarray, repeats: np.ndarray | int = 1) -> np.ndarray:
        """Multiply by an integer vector: sum the column weights of each row, counting each entry `repeats` times."""
        return np.diff(lengths_to_offsets(weights[self.columns] * repeats)[self.starts])

    def bands(self, target_entries: int) -> list[Self]:
        """Split the matrix row-wise into chunks of about `target_entries` entries, to keep their products small."""
        bounds = np.unique(
            [
                0,
                *np.searchsorted(
                    self.starts, np.arange(0, len(self.columns), target_entries)
                ),
                self.height,
            ]
        )
        chunk_offsets = (
            self.starts[start : end + 1] for start, end in zip(bounds, bounds[1:])
        )
        return [
            IncidenceMatrix(
                offsets - offsets[0], self.columns[offsets[0] : offsets[-1]], self.width
            )
            for offsets in chunk_offsets
        ]
