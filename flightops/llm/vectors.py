"""Embedding columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def widest(vectors: DataFrame, column: str = "embedding") -> tuple[int, int]:
    """Length of the longest vector, at least 1, and the number of rows."""
    width, rows = vectors.agg(F.max(F.size(column)), F.count(F.lit(1))).first()
    return max(width or 0, 1), rows


def to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(matrix in double precision, which rows are usable).

    Shorter vectors are filled up with zeros, which changes neither lengths nor inner
    products. Null vectors and those with a null, NaN or infinite component are not
    usable; their rows are zero.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    matrix = np.zeros((len(column), width))
    usable = column.is_valid().to_numpy(zero_copy_only=False).copy()
    lengths = np.asarray(column.value_lengths().fill_null(0)).astype(np.int64)
    row = np.repeat(np.arange(len(column)), lengths)
    place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    matrix[row, place] = column.flatten().to_numpy(zero_copy_only=False)
    usable &= np.isfinite(matrix).all(axis=1)
    matrix[~usable] = 0
    return matrix, usable
