"""Feature bundling: dictionary-encode correlated columns of binned rows with one shared code.

Correlated columns, such as calendar and yearly features, or building and nearby-place features, have few
distinct combinations. They form a bundle, and each row stores only the code of its combination. Histograms
are then aggregated once per bundle and expanded to the individual columns. The encoding is lossless.

A bundled batch has each row's ``codes``, one per bundle. Column ``c`` belongs to bundle ``bundle_of[c]``, and
``cells[offsets[c] : offsets[c + 1]]`` is its lookup table from that bundle's codes to histogram cells.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from parcelcast.ml.passes import Batch, numbered, cached_per_batch
from parcelcast.ml.predictors import Trees

BUNDLE_COLUMNS = ("codes", "bundle_of", "cells", "offsets")

# These constants affect only performance. In batches up to this size, each row gets its own code.
_SMALL_BATCH_ROWS = 1024
# Bundles are chosen from a sample taken with this stride, and then built from all rows.
_SAMPLE_STRIDE = 16
# Expanding one combination to one column costs about as much as aggregating this many sampled rows.
_SPREAD_COST = 4
# The top nodes of a tree are evaluated on whole columns, which is faster than per-row traversal.
_TOP_NODES = 255


class Bundle(NamedTuple):
    """Bundled ``columns`` and their distinct ``cells``; ``places`` indexes ``cells`` by column and code."""

    columns: np.ndarray
    codes: np.ndarray
    cells: np.ndarray
    places: np.ndarray


def encode_bundles(cells: np.ndarray) -> dict[str, np.ndarray]:
    """Encode a row-by-column matrix of histogram cells as the arrays named in ``BUNDLE_COLUMNS``."""
    if len(cells) <= _SMALL_BATCH_ROWS:
        bundle_of, codes = np.zeros(cells.shape[1], int), [np.arange(len(cells))]
    else:
        bundle_of = _assign_bundles(cells[::_SAMPLE_STRIDE])
        codes = [
            _factorize_rows(cells.T[bundle_of == bundle])
            for bundle in range(bundle_of.max() + 1)
        ]
    representative_rows = [
        np.zeros(int(bundle_codes.max()) + 1, int) for bundle_codes in codes
    ]
    for row_by_code, bundle_codes in zip(representative_rows, codes):
        row_by_code[bundle_codes] = np.arange(len(cells))
    lookup_tables = [
        column[representative_rows[bundle]]
        for column, bundle in zip(cells.T, bundle_of)
    ]
    offsets = np.cumsum([0, *map(len, lookup_tables)])
    return dict(
        zip(
            BUNDLE_COLUMNS,
            (np.stack(codes).T, bundle_of, np.concatenate(lookup_tables), offsets),
        )
    )


def _assign_bundles(sample: np.ndarray) -> np.ndarray:
    """Greedily assign each column, highest cardinality first, to the bundle that grows least or to a new one."""
    factorized = [numbered(column) for column in sample.T]
    bundle_of = np.full(len(factorized), -1)
    codes = []
    sizes = []
    for column in np.argsort([-len(uniques) for uniques, _ in factorized], stable=True):
        uniques, column_codes = factorized[column]
        joint_sizes = [
            1
            + np.count_nonzero(
                np.diff(np.sort(bundle_codes * len(uniques) + column_codes))
            )
            for bundle_codes in codes
        ]
        column_counts = np.bincount(bundle_of[bundle_of >= 0])
        added_cost = (column_counts + 1) * joint_sizes - column_counts * sizes
        best = bundle_of[column] = np.append(
            added_cost, len(sample) / _SPREAD_COST
        ).argmin()
        if best == len(codes):
            codes.append(0)
            sizes.append(1)
        combinations, codes[best] = numbered(codes[best] * len(uniques) + column_codes)
        sizes[best] = len(combinations)
    return bundle_of


def _factorize_rows(columns: np.ndarray) -> np.ndarray:
    """Return a dense, zero-based code for each row, shared by rows that are equal in all given columns."""
    codes = np.zeros(columns.shape[1], int)
    cardinality = 1
    for column in columns:
        min_cell = column.min()
        span = int(np.ptp(column)) + 1
        if cardinality * span >= 2**62:
            uniques, codes = numbered(codes)
            cardinality = len(uniques)
        codes = codes * span + (column - min_cell)
        cardinality = cardinality * span
    uniques, codes = numbered(codes)
    return codes.astype(np.min_scalar_type(len(uniques)))


def _get_column_cells(batch: Batch, column: int) -> np.ndarray:
    return batch.cells[batch.offsets[column] : batch.offsets[column + 1]]


def get_row_cells(batch: Batch, column: int) -> tuple[int, np.ndarray]:
    """Return a column's minimum cell and each row's offset from it, cached for all trees in a pass."""
    return cached_per_batch(batch, _compute_row_cells, column)


def _compute_row_cells(batch: Batch, column: int) -> tuple[int, np.ndarray]:
    cells = _get_column_cells(batch, column)
    cell_offsets = (cells - cells.min()).astype(np.min_scalar_type(np.ptp(cells)))
    return int(cells.min()), cell_offsets.take(batch.codes[:, batch.bundle_of[column]])


def get_bundles(batch: Batch) -> list[Bundle]:
    """Return the bundles of a batch."""
    bundles = []
    for bundle, codes in enumerate(batch.codes.T):
        columns = np.flatnonzero(batch.bundle_of == bundle)
        cells, cell_indices = numbered(
            np.concatenate([_get_column_cells(batch, column) for column in columns])
        )
        bundles.append(
            Bundle(columns, codes, cells, cell_indices.reshape(len(columns), -1))
        )
    return bundles


def decode_bundles(batch: Batch, rows: np.ndarray) -> np.ndarray:
    """Decode the given rows into a row-by-column matrix of histogram cells."""
    return batch.cells[batch.offsets[:-1] + batch.codes[rows][:, batch.bundle_of]]


def leaves(trees: Trees, root: int, batch: Batch) -> np.ndarray:
    """Return the leaf that each row reaches from ``root``. The trees must split on histogram cells."""
    top_nodes = [root]
    row_positions = np.zeros(len(batch.codes), np.uint8)
    for position, node in enumerate(top_nodes):
        left = trees.left[node]
        column = trees.column[node]
        low = trees.low[node]
        high = trees.high[node]
        if left != node and len(top_nodes) < _TOP_NODES:
            min_cell, cell_offsets = get_row_cells(batch, column)
            steps = (
                (cell_offsets >= int(low) - min_cell)
                & (cell_offsets <= int(high) - min_cell)
            ).view(np.uint8)
            steps += len(top_nodes) - position
            steps *= (row_positions == position).view(np.uint8)
            row_positions += steps
            top_nodes += [left, left + 1] if low <= high else [left]
    nodes = np.take(top_nodes, row_positions)
    if len(top_nodes) < _TOP_NODES:
        return nodes
    codes = batch.codes.ravel("F")
    code_offsets = batch.bundle_of * len(nodes)
    active_rows = np.flatnonzero(trees.left[nodes] != nodes)
    while len(active_rows):
        current = nodes[active_rows]
        columns = trees.column[current]
        cells = batch.cells[
            batch.offsets[columns] + codes[code_offsets[columns] + active_rows]
        ]
        current = nodes[active_rows] = trees.left[current] + (
            (cells >= trees.low[current]) & (cells <= trees.high[current])
        )
        active_rows = active_rows[trees.left[current] != current]
    return nodes


def predict(trees: Trees, batch: Batch) -> np.ndarray:
    """Return each row's leaf values summed over all trees."""
    return sum(
        trees.value[leaves(trees, root, batch)]
        for root in np.flatnonzero(trees.is_root)
    )
