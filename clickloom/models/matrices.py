"""Conversions between DataFrame columns and the NumPy matrices used for model computations on executors."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Models are applied to this many rows at a time so that their intermediate arrays fit in the CPU cache.
CHUNK_ROWS = 256


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflowing on large positive or negative margins."""
    exp_neg_abs = np.exp(-np.abs(margin))
    return np.where(margin >= 0, 1.0, exp_neg_abs) / (1.0 + exp_neg_abs)


def log_loss(margin: np.ndarray, label: np.ndarray) -> np.ndarray:
    return np.logaddexp(0.0, np.where(label == 1, -margin, margin))


def to_double_array(columns: Sequence[str]) -> Column:
    """Combine the given SQL expressions into one ``array<double>`` column."""
    return F.expr(f"array({', '.join(f'double({column})' for column in columns)})")


def to_matrix(list_array: pa.Array, num_columns: int) -> np.ndarray:
    """Convert a column built by :func:`to_double_array` to a matrix, replacing null and NaN with 0."""
    return np.nan_to_num(list_array.flatten().to_numpy(zero_copy_only=False)).reshape(
        -1, num_columns
    )


def iter_chunks(matrix: np.ndarray) -> Iterator[np.ndarray]:
    return (
        matrix[start : start + CHUNK_ROWS]
        for start in range(0, len(matrix), CHUNK_ROWS)
    )


def apply_rowwise(
    func: Callable[[np.ndarray], np.ndarray], columns: Sequence[str]
) -> Column:
    """Apply ``func`` to the matrix of ``columns`` in chunks and return an array column of per-row outputs."""
    num_columns = len(columns)

    def apply_batch(list_array: pa.Array) -> pa.Array:
        outputs = np.concatenate(
            [func(chunk) for chunk in iter_chunks(to_matrix(list_array, num_columns))]
        )
        offsets = np.arange(
            0, outputs.size + 1, outputs.size // len(list_array), dtype=np.int32
        )
        return pa.ListArray.from_arrays(offsets, outputs.ravel())

    return F.arrow_udf(apply_batch, "array<double>")(to_double_array(columns))
