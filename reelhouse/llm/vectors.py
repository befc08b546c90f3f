"""Helpers for validating vector columns and converting them to NumPy matrices."""

import numpy as np
import pyarrow as pa

IS_FINITE = "(embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf')))"


def to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padding shorter vectors to ``width``."""
    values = vectors.flatten().to_numpy()
    if len(values) == len(vectors) * width:
        return values.reshape(len(vectors), width)
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = values
    return matrix


def l2_normalize(vectors: pa.Array, width: int) -> np.ndarray:
    """Scale vectors to unit length in double precision. The vectors must be finite and non-zero."""
    matrix = to_padded_matrix(vectors, width).astype(np.float64)
    # Scaling by a power of two is exact, and keeps the squares from overflowing or underflowing.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
