"""Single-threaded dense matrix products and factorizations, implemented with tiling.

BLAS runs large operations on one thread per core, and those threads busy-wait to synchronize. Alongside
running Spark tasks, that overhead far exceeds the computation itself. Small tiles are never multithreaded.
"""

from __future__ import annotations

import numpy as np

_TILE_SIZE = 48


def dot(left: np.ndarray, right: np.ndarray) -> float:
    """Return the inner product of two vectors."""
    return np.einsum("i,i", left, right)


def matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply two matrices tile by tile."""
    left_tiles = _to_tiles(left)
    right_tiles = _to_tiles(right)
    height = len(left_tiles)
    width = right_tiles.shape[1]
    result = np.zeros((height, width, _TILE_SIZE, _TILE_SIZE))
    for result_row, left_row in zip(result, left_tiles):
        for tile, right_row in zip(left_row, right_tiles):
            if tile.any():
                result_row += tile @ right_row
    return result.swapaxes(1, 2).reshape(height * _TILE_SIZE, width * _TILE_SIZE)[
        : len(left), : right.shape[1]
    ]


def _to_tiles(matrix: np.ndarray) -> np.ndarray:
    """Split a matrix into a grid of zero-padded tiles."""
    height, width = (-(-size // _TILE_SIZE) for size in matrix.shape)
    padded = np.zeros((height * _TILE_SIZE, width * _TILE_SIZE))
    padded[: len(matrix), : matrix.shape[1]] = matrix
    return np.ascontiguousarray(
        padded.reshape(height, _TILE_SIZE, width, _TILE_SIZE).swapaxes(1, 2)
    )


def inverse_cholesky(matrix: np.ndarray) -> np.ndarray:
    """Return the inverse Cholesky factor of a positive definite matrix. Only the lower triangle is read."""
    if len(matrix) <= _TILE_SIZE:
        return _invert_lower_triangular(np.linalg.cholesky(matrix))
    mid = _TILE_SIZE * -(-len(matrix) // (2 * _TILE_SIZE))
    inverse = np.zeros(matrix.shape)
    top_left = inverse[:mid, :mid] = inverse_cholesky(matrix[:mid, :mid])
    off_diag = matmul(top_left, matrix[mid:, :mid].T)
    bottom_right = inverse[mid:, mid:] = inverse_cholesky(
        matrix[mid:, mid:] - matmul(off_diag.T, off_diag)
    )
    inverse[mid:, :mid] = -matmul(bottom_right, matmul(top_left.T, off_diag).T)
    return inverse


def _invert_lower_triangular(matrix: np.ndarray) -> np.ndarray:
    """Invert a lower triangular tile by forward substitution.

    Avoids ``numpy.linalg.inv`` because OpenBLAS's multithreaded LU can deadlock in a process that has
    forked, which applies to all PySpark processes.
    """
    inverse = np.diag(1 / matrix.diagonal())
    multipliers = matrix / -matrix.diagonal()[:, None]
    for row in range(1, len(matrix)):
        inverse[row, :row] = multipliers[row, :row] @ inverse[:row, :row]
    return inverse
