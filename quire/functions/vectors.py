"""Vector column validation and batch conversion between Arrow and NumPy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import expr, isnull

# Scores are compared in whole millionths, so that floating-point noise cannot reorder ties.
MILLION = 1e6
# A slightly larger scale factor rounds exact halves away from zero, matching SQL's ROUND.
_TO_MILLIONTHS = MILLION * (1 + 2e-14)


def vector_validation_error(column: str, dim: int) -> Column:
    """Return a vector's error code (``missing``, ``wrong_dim``, ``not_finite`` or ``zero``), or null if valid."""
    vector = f"`{column}`"
    return expr(f"""
        CASE WHEN {vector} IS NULL THEN 'missing'
             WHEN size({vector}) != {int(dim)} THEN 'wrong_dim'
             WHEN forall({vector}, x -> abs(x) < float('Infinity')) IS NOT TRUE THEN 'not_finite'
             WHEN forall({vector}, x -> x = 0) THEN 'zero'
        END""")


def is_valid_vector(column: str, dim: int) -> Column:
    """Return whether a vector has exactly ``dim`` finite elements, not all zero."""
    return isnull(vector_validation_error(column, dim))


def cosine(first: str, second: str) -> Column:
    """Compute the cosine similarity of two valid vectors in the same row."""

    def dot(left: str, right: str) -> str:
        return f"aggregate(zip_with(`{left}`, `{right}`, (a, b) -> double(a) * b), 0D, (total, x) -> total + x)"

    return expr(
        f"{dot(first, second)} / sqrt({dot(first, first)} * {dot(second, second)})"
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Copy a batch of valid vectors into a new float64 matrix, one vector per row."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if (vectors.value_lengths().fill_null(0).to_numpy() != dim).any():
        raise ValueError(f"expected only vectors of dimension {dim}")
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), dim)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))


def row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", matrix, matrix))


def to_unit_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert a batch of valid vectors to a matrix with L2-normalised rows."""
    matrix = to_matrix(vectors, dim)
    if vectors.type.value_type == pa.float64():
        # Rescale first: squaring float64 inputs can overflow or underflow, unlike upcast float32 inputs.
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    matrix /= row_norms(matrix)[:, None]
    return matrix


def to_millionths(scores: np.ndarray) -> np.ndarray:
    """Round scores to six decimal places and return them as whole millionths."""
    return np.rint(scores * _TO_MILLIONTHS)


def from_millionths(scores: np.ndarray) -> np.ndarray:
    """Convert whole millionths back to scores. Adding zero normalises -0.0 to 0.0."""
    return scores / MILLION + 0.0


def cosine_millionths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise cosine similarities between the L2-normalised rows of two matrices, in whole millionths."""
    scores = (left * _TO_MILLIONTHS) @ right.T
    return np.rint(scores, out=scores)
