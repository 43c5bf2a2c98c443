"""Executor-side helpers for working with Arrow array columns as NumPy matrices."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maximum number of vectors a task converts at a time, regardless of Spark's Arrow batch size.
SLICE_ROWS = 1_024


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type | None = np.float64
) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix.

    Pass ``dtype=None`` to preserve the column's element type.
    """
    return np.asarray(pc.list_flatten(vectors), dtype=dtype).reshape(len(vectors), -1)


def to_arrays(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """Return each row's L2 norm, using 1 for zero rows so their cosine similarity is always 0."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64))
    return np.where(norms == 0, 1.0, norms)


def split_matrix(matrix: np.ndarray) -> list[np.ndarray]:
    """Split a matrix into row chunks to limit each product with a block to a few megabytes."""
    return np.array_split(matrix, math.ceil(len(matrix) / 256))


def slice_batches(
    batches: Iterable[pa.RecordBatch | pa.Array],
) -> Iterator[pa.RecordBatch | pa.Array]:
    """Yield non-empty slices of at most ``SLICE_ROWS`` rows, preserving row order."""
    for batch in batches:
        for offset in range(0, len(batch), SLICE_ROWS):
            yield batch.slice(offset, SLICE_ROWS)
