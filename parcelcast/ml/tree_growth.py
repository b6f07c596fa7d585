"""Histogram-based decision tree training, with one Spark aggregation pass per tree level.

Spark ML's trees expand every row to one bin per vector entry, so their cost grows with the
vocabulary, and they have no leaf limit, L2 penalty or quantile loss. Here each row updates only
one histogram cell per raw feature. When a parent's histogram is cached, only the smaller child's is
computed, and its sibling's is derived by histogram subtraction (Ke et al., 2017).
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from parcelcast.functions.hashing import random_bits
from parcelcast.limits import BROADCAST_BYTES
from parcelcast.ml import bundles
from parcelcast.ml.bins import Bins
from parcelcast.ml.passes import (
    Batch,
    Cells,
    as_cells,
    numbered,
    iter_numpy_batches,
    indices_by_group,
    sum_by_cell,
    summed,
    aggregate_by_group,
)
from parcelcast.ml.predictors import Trees
from parcelcast.ml.vectors import matrix_to_list_array, list_array_to_matrix
from parcelcast.session import get_shuffle_parallelism

# Maps a tree index and a batch to the rows' weighted targets and weights. Rows with weight 0 are excluded.
Targets = Callable[[int, Batch], tuple[np.ndarray, np.ndarray]]
# Computes a batch's partial histograms for the given nodes.
Measure = Callable[[np.ndarray, Batch], Iterator[Cells]]

# The three sums tracked for every histogram cell and every node.
_SUM_FIELDS = ("target", "weight", "rows")
_TARGET, _WEIGHT, _ROWS = range(3)
_BYTES_PER_CELL = 32
# A fit runs many passes, so each may collect at most the broadcast size limit divided by this number.
_PASSES_PER_BROADCAST = 16
# Split search processes nodes in groups with at most this many histogram cells in total.
_CELLS_PER_CHOICE = 100_000
# For a node with this few rows, the histogram is about as large as the rows themselves. If at least this
# many levels remain, shuffling the rows once is cheaper than shuffling a histogram per level.
_SUBTREE_ROWS = 4096
_SUBTREE_LEVELS = 10
# When splits sample less than this fraction of the entries, batches above the row threshold aggregate
# only the rows that have a sampled entry.
_SPARSE_SHARE = 0.1
_SPARSE_ROW_THRESHOLD = 4096
# Rows are hashed in blocks of this size so that the hashes fit in the CPU cache.
_HASH_BLOCK_ROWS = 32_768
# Minimum leaf weight. Below this, leaf values are numerically unstable.
_MIN_WEIGHT = 1e-3
# Gains within this relative tolerance are treated as ties.
_GAIN_TOLERANCE = 1e-6

# The best split of the node at frontier position ``place``: the ``cell`` to split at, the node's total
# ``sums``, and the sums of its ``right`` child.
_SPLIT_DTYPE = np.dtype(
    [
        ("place", int),
        ("gain", float),
        ("cell", int),
        ("sums", float, 3),
        ("right", float, 3),
    ]
)
# A tree node during training. If it has a split, its children are nodes ``left`` and ``left + 1``.
_NODE_DTYPE = np.dtype(
    [
        ("tree", int),
        ("depth", int),
        ("parent", int),
        ("sums", float, 3),
        ("is_examined", bool),
        ("gain", float),
        ("cell", int),
        ("left", int),
    ]
)
_SUBTREE_SCHEMA = """
    node bigint, is_root array<boolean>, column array<bigint>, low array<bigint>, high array<bigint>,
    left array<bigint>, value array<double>"""


@dataclass(frozen=True)
class TreeLimits:
    """Stopping criteria, regularization, and the fraction of vector entries sampled for each split.

    When ``max_leaves`` is set, ``by_tree`` can override ``min_leaf_rows`` and ``l2`` per tree.
    """

    max_depth: int | None = None
    max_leaves: int | None = None
    min_split_rows: int = 2
    min_leaf_rows: int = 1
    l2: float = 0.0
    entry_share: float = 1.0
    by_tree: tuple[tuple[int, float], ...] = ()

    def of(self, trees: np.ndarray | int) -> TreeLimits:
        """Return the limits for one tree, or for several trees with the per-tree values as arrays."""
        if not self.by_tree:
            return self
        min_leaf_rows, l2 = np.array(self.by_tree)[trees].T
        return replace(self, min_leaf_rows=min_leaf_rows, l2=l2, by_tree=())


def grow_trees(
    binned_df: DataFrame,
    bins: Bins,
    targets: Targets,
    tree_count: int,
    limits: TreeLimits,
    seed: int,
) -> Trees:
    """Grow ``tree_count`` trees together. A leaf's value is ``target_sum / (weight_sum + l2)``.

    Each pass finds the best split for every node in the frontier (the leaves that can still be split).
    """
    find_splits = _SplitSearch(binned_df, bins, limits).find
    # With a leaf limit, all nodes compete for the same budget, so subtrees cannot be grown independently.
    subtree_rows = 0 if limits.max_leaves else _SUBTREE_ROWS
    trees, deferred_depths = _grow(
        find_splits, bins, targets, tree_count, limits, seed, subtree_rows
    )
    return (
        _attach_subtrees(trees, deferred_depths, binned_df, bins, targets, limits, seed)
        if deferred_depths
        else trees
    )


def _grow(
    find_splits: Callable[[Measure, np.ndarray, np.ndarray], np.ndarray],
    bins: Bins,
    targets: Targets,
    tree_count: int,
    limits: TreeLimits,
    seed: int,
    subtree_rows: int = 0,
) -> tuple[Trees, dict[int, int]]:
    """Grow the trees and return them with the depth of each deferred node (at most ``subtree_rows`` rows)."""
    nodes = np.zeros(tree_count, _NODE_DTYPE)
    max_depth = limits.max_depth or np.inf
    split_nodes = np.zeros(0, int)
    frontier = np.arange(tree_count)
    nodes["tree"] = frontier
    while len(frontier):
        current_trees = _nodes_to_trees(nodes, split_nodes, bins, limits)
        histogram_fn = partial(
            _compute_histograms, current_trees, targets, bins, limits.entry_share, seed
        )
        splits = find_splits(histogram_fn, frontier, nodes)
        nodes = _apply_splits(nodes, frontier, splits[splits["place"].argsort()])
        split_nodes = _select_splits(nodes, tree_count, limits.max_leaves)

        children = (nodes["left"][split_nodes, None] + [0, 1]).ravel()
        min_rows = np.maximum(
            limits.min_split_rows, 2 * limits.of(nodes["tree"][children]).min_leaf_rows
        )
        row_counts = nodes["sums"][children, _ROWS]
        remaining_depth = max_depth - nodes["depth"][children]
        can_split = (
            ~nodes["is_examined"][children]
            & (remaining_depth > 0)
            & (row_counts >= min_rows)
        )
        should_defer = (row_counts <= subtree_rows) & (
            remaining_depth >= _SUBTREE_LEVELS
        )
        frontier = children[can_split & ~should_defer]
        deferred = children[can_split & should_defer]
    return _nodes_to_trees(nodes, split_nodes, bins, limits), dict(
        zip(deferred.tolist(), nodes["depth"][deferred].tolist())
    )


def _attach_subtrees(
    trees: Trees,
    deferred_depths: dict[int, int],
    binned_df: DataFrame,
    bins: Bins,
    targets: Targets,
    limits: TreeLimits,
    seed: int,
) -> Trees:
    """Group rows by deferred node, grow each node's subtree on an executor, and attach it to its tree."""

    def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_numpy_batches(batches):
            for root in np.flatnonzero(trees.is_root):
                nodes, (target, weight) = bundles.leaves(trees, root, batch), targets(
                    root, batch
                )
                rows = np.flatnonzero(
                    np.isin(nodes, list(deferred_depths)) & (weight > 0)
                )
                columns = [
                    nodes[rows],
                    target[rows],
                    weight[rows],
                    matrix_to_list_array(bundles.decode_bundles(batch, rows)),
                ]
                yield pa.record_batch(columns, ["node", "target", "weight", "cells"])

    def grow_subtree(group: pa.Table) -> pa.Table:
        (batch,) = iter_numpy_batches(group.combine_chunks().to_batches())
        node, batch = int(batch.node[0]), Batch(
            **vars(batch) | bundles.encode_bundles(batch.cells)
        )
        subtree_limits = replace(
            limits,
            max_depth=limits.max_depth and limits.max_depth - deferred_depths[node],
        )

        def find_splits(
            histogram_fn: Measure, frontier: np.ndarray, _: np.ndarray
        ) -> np.ndarray:
            return _find_best_splits(
                bins, subtree_limits, next(histogram_fn(frontier, batch))
            )

        tree, _ = _grow(
            find_splits,
            bins,
            lambda _, b: (b.target, b.weight),
            1,
            subtree_limits,
            random_bits(seed, node),
        )
        return pa.table(
            {"node": [node], **{name: [values] for name, values in vars(tree).items()}}
        )

    routed_df = binned_df.mapInArrow(
        route_rows, "node bigint, target double, weight double, cells array<int>"
    )
    grouped = routed_df.repartition(
        get_shuffle_parallelism(binned_df.sparkSession), "node"
    ).groupBy("node")
    deferred_nodes, *columns = (
        grouped.applyInArrow(grow_subtree, _SUBTREE_SCHEMA)
        .toArrow()
        .sort_by("node")
        .columns
    )
    subtrees = (
        Trees(*(np.asarray(field.values) for field in row)) for row in zip(*columns)
    )
    merged = Trees.concat([trees, *subtrees])
    # A deferred node has no split condition, so it routes every row to its left child, the subtree's root.
    subtree_roots = np.flatnonzero(merged.is_root)[-len(deferred_nodes) :]
    merged.left[deferred_nodes.to_numpy()], merged.is_root[subtree_roots] = (
        subtree_roots,
        False,
    )
    return merged


class _SplitSearch:
    """Finds splits level by level. Histograms are collected to the driver only if guaranteed to be small."""

    def __init__(self, binned_df: DataFrame, bins: Bins, limits: TreeLimits):
        self.binned = binned_df
        self.bins = bins
        self.limits = limits
        max_bytes = (
            BROADCAST_BYTES.read(binned_df.sparkSession) // _PASSES_PER_BROADCAST
        )
        self.most_nodes = max_bytes // (bins.cell_count * _BYTES_PER_CELL)
        self.last_level: dict[int, Cells] = {}

    def find(
        self, histogram_fn: Measure, frontier: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Find the best split for each frontier node in a single pass over the data."""
        parent_histograms, self.last_level = self.last_level, {}
        split_fn = partial(
            _find_best_splits_by_tree, self.bins, self.limits, nodes["tree"][frontier]
        )
        derived_from = {}
        for parent in parent_histograms.keys() & nodes["parent"][frontier].tolist():
            children = nodes["left"][parent] + np.arange(2)
            smaller, larger = children[
                nodes["sums"][children, _ROWS].argsort(stable=True)
            ]
            derived_from[larger] = (parent, smaller)
        nodes_to_compute = np.unique(
            [derived_from[n][1] if n in derived_from else n for n in frontier]
        )
        if len(nodes_to_compute) > self.most_nodes:
            return _find_splits_on_executors(
                self.binned, partial(histogram_fn, frontier), self.bins, split_fn
            )

        histograms = self._measured(histogram_fn, nodes_to_compute)
        for node in derived_from.keys() & frontier.tolist():
            parent, sibling = derived_from[node]
            histograms[node] = _subtract_histogram(
                parent_histograms[parent], histograms[sibling]
            )

        # With feature sampling, a node's cells differ from its parent's, so subtraction does not apply.
        if self.limits.entry_share >= 1:
            self.last_level = {node: histograms[node] for node in frontier}
        cells = [
            position * self.bins.cell_count + histograms[node][0]
            for position, node in enumerate(frontier)
        ]
        sums = [histograms[node][1] for node in frontier]
        return split_fn((np.concatenate(cells), np.concatenate(sums)))

    def _measured(
        self, histogram_fn: Measure, node_ids: np.ndarray
    ) -> dict[int, Cells]:
        keys, sums = as_cells(
            summed(self.binned, partial(histogram_fn, node_ids), _SUM_FIELDS).toArrow()
        )
        positions, cells = np.divmod(keys, self.bins.cell_count)
        bounds = pairwise(np.searchsorted(positions, np.arange(len(node_ids) + 1)))
        return {
            node: (cells[start:end], sums[start:end])
            for node, (start, end) in zip(node_ids, bounds)
        }


def _subtract_histogram(parent: Cells, part: Cells) -> Cells:
    """Subtract the histogram of a subset of rows from the parent histogram, dropping empty cells."""
    cells, sums = parent[0], parent[1].copy()
    sums[np.searchsorted(cells, part[0])] -= part[1]
    has_rows = sums[:, _ROWS] > 0
    return cells[has_rows], sums[has_rows]


def _find_splits_on_executors(
    binned_df: DataFrame,
    histograms: Callable[[Batch], Iterator[Cells]],
    bins: Bins,
    split_fn: Callable[[Cells], np.ndarray],
) -> np.ndarray:
    """Find each node's best split on the executors, processing a bounded number of nodes at a time."""

    def find_group_splits(group_histograms: Cells) -> Iterator[pa.RecordBatch]:
        best = split_fn(group_histograms)
        yield pa.record_batch(
            {
                n: matrix_to_list_array(best[n]) if _SPLIT_DTYPE[n].shape else best[n]
                for n in _SPLIT_DTYPE.names
            }
        )

    group_size = bins.cell_count * max(1, _CELLS_PER_CHOICE // bins.cell_count)
    schema = "place bigint, gain double, cell bigint, sums array<double>, right array<double>"
    table = aggregate_by_group(
        binned_df,
        histograms,
        lambda cells: cells // group_size,
        find_group_splits,
        schema,
    ).toArrow()
    splits = np.zeros(len(table), _SPLIT_DTYPE)
    for name in _SPLIT_DTYPE.names if len(table) else ():
        column = table[name].combine_chunks()
        splits[name] = (
            list_array_to_matrix(column) if _SPLIT_DTYPE[name].shape else column
        )
    return splits


class _FeatureSampler:
    """Samples vector entries per frontier node. A multiplicative hash gives every task the same sample."""

    def __init__(self, share: float, seed: int, frontier: np.ndarray):
        self.limit = int(share * 2**32)
        # A sentinel position for rows outside the frontier hashes every entry to the maximum value.
        hash_params = np.append(
            random_bits(seed, frontier).view(np.uint32),
            np.array([0, 2**32 - 1], np.uint32),
        )
        self.factors, self.offsets = hash_params.reshape(-1, 2).T.copy()

    def has(self, positions: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """Return whether the nodes at ``positions`` sample ``entries``, using NumPy broadcasting."""
        return (
            entries.astype(np.uint32) * self.factors[positions]
            + self.offsets[positions]
            < self.limit
        )

    def has_own(self, positions: np.ndarray, columns: list[np.ndarray]) -> np.ndarray:
        """Return a (column, row) mask of whether each row's entry is sampled by that row's node."""
        mask = np.empty((len(columns), len(positions)), bool)
        for start in range(0, len(positions), _HASH_BLOCK_ROWS):
            block = slice(start, start + _HASH_BLOCK_ROWS)
            factors = self.factors.take(positions[block])
            offsets = self.offsets.take(positions[block])
            for entries, is_sampled in zip(columns, mask):
                hashes = entries[block] * factors
                hashes += offsets
                np.less(hashes, self.limit, out=is_sampled[block])
        return mask


def _compute_histograms(
    trees: Trees,
    targets: Targets,
    bins: Bins,
    entry_share: float,
    seed: int,
    frontier: np.ndarray,
    batch: Batch,
) -> Iterator[Cells]:
    """Yield a batch's target sums, weight sums and row counts per frontier node and cell, one tree at a time."""
    sampler = _FeatureSampler(entry_share, seed, frontier)
    if entry_share < _SPARSE_SHARE and len(batch.codes) > _SPARSE_ROW_THRESHOLD:
        yield from _compute_sparse_histograms(
            trees, targets, bins, sampler, frontier, batch
        )
        return
    position_by_node = np.full(len(trees.left), -1)
    position_by_node[frontier] = np.arange(len(frontier))
    all_bundles = bundles.get_bundles(batch)

    def is_sampled(positions: np.ndarray, entries: np.ndarray) -> np.ndarray:
        return sampler.has(positions, entries) | (entries == bins.cell_count - 1)

    def aggregate_bundle(
        bundle: bundles.Bundle, positions: np.ndarray, keys: np.ndarray, values: list
    ) -> Cells:
        keys, sums = sum_by_cell(keys, values)
        nodes, combinations = np.divmod(keys, bundle.places.shape[1])
        cell_indices = bundle.places.take(combinations, axis=1)
        if entry_share < 1:
            starts = bins.starts[bundle.columns, None]
            entries = np.where(
                starts < bins.first_slot, starts, bundle.cells[cell_indices]
            )
            sampled = np.flatnonzero(is_sampled(positions[nodes], entries))
            key_indices = sampled % len(keys)
            keys = (
                nodes[key_indices] * len(bundle.cells) + cell_indices.ravel()[sampled]
            )
            values = sums[key_indices].T
        elif len(cell_indices) > 1:
            keys = (nodes * len(bundle.cells) + cell_indices).ravel()
            values = np.tile(sums.T, len(cell_indices))
        else:
            keys = nodes * len(bundle.cells) + cell_indices[0]
            values = sums.T
        keys, sums = sum_by_cell(keys, values)
        nodes, cells = np.divmod(keys, len(bundle.cells))
        return positions[nodes] * bins.cell_count + bundle.cells[cells], sums

    for root in np.flatnonzero(trees.is_root):
        positions, (target, weight) = position_by_node[
            bundles.leaves(trees, root, batch)
        ], targets(root, batch)
        rows = np.flatnonzero((positions >= 0) & (weight > 0))
        if not len(rows):
            continue
        rows = rows if len(rows) < len(positions) else slice(None)
        (positions, nodes), target, weight = (
            numbered(positions[rows]),
            target[rows],
            weight[rows],
        )
        # With unit weights, the weight sum equals the row count and needs no separate aggregation.
        histograms, values = [], (
            [target, None] if (weight == 1).all() else [target, weight, None]
        )
        for bundle in all_bundles:
            starts = bins.starts[bundle.columns, None]
            if (
                entry_share >= 1
                or starts.max() >= bins.first_slot
                or is_sampled(positions, starts).any()
            ):
                keys = nodes * bundle.places.shape[1]
                keys += bundle.codes[rows]
                histograms.append(aggregate_bundle(bundle, positions, keys, values))
        keys, sums = map(np.concatenate, zip(*histograms))
        order = keys.argsort(stable=True)
        yield keys[order], sums.take(order, axis=0)[:, [_TARGET, _WEIGHT, -1]]


def _compute_sparse_histograms(
    trees: Trees,
    targets: Targets,
    bins: Bins,
    sampler: _FeatureSampler,
    frontier: np.ndarray,
    batch: Batch,
) -> Iterator[Cells]:
    """Sparse variant of :func:`_compute_histograms`: each column sums only the rows with a sampled entry."""
    sentinel = len(frontier)
    numeric_count = len(bins.cuts)
    widths = np.diff(bins.starts)
    position_by_node = np.full(len(trees.left), sentinel)
    position_by_node[frontier] = np.arange(sentinel)
    slots = {}
    for column in range(numeric_count, len(widths)):
        base_cell, cell_offsets = bundles.get_row_cells(batch, column)
        slots[column] = cell_offsets + np.uint32(base_cell)

    def may_be_sampled(column: int, active: np.ndarray) -> bool:
        is_costly_to_check = len(active) * widths[column] > len(batch.codes) // 8
        return (
            is_costly_to_check
            or sampler.has(
                active[:, None], np.arange(*bins.starts[column : column + 2])
            ).any()
        )

    def iter_sampled_rows(
        positions: np.ndarray, active: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each candidate column with the indices of the rows whose entry in it is sampled."""
        is_sampled = np.zeros((numeric_count, sentinel + 1), bool)
        is_sampled[:, active] = sampler.has(active, bins.starts[:numeric_count, None])
        if len(columns := np.flatnonzero(is_sampled.any(axis=1))):
            rows = np.flatnonzero(is_sampled.any(axis=0).take(positions))
            row_positions = positions.take(rows)
            yield from (
                (column, rows.compress(is_sampled[column].take(row_positions)))
                for column in columns
            )
        columns = [column for column in slots if may_be_sampled(column, active)]
        yield from zip(
            columns,
            map(
                np.flatnonzero, sampler.has_own(positions, [slots[c] for c in columns])
            ),
        )

    for root in np.flatnonzero(trees.is_root):
        positions, (target, weight) = position_by_node.take(
            bundles.leaves(trees, root, batch)
        ), targets(root, batch)
        np.maximum(positions, ~(weight > 0) * sentinel, out=positions)
        totals = np.column_stack(
            [
                np.bincount(positions, values)[:sentinel]
                for values in (target, weight, None)
            ]
        )
        active, ranks = (
            np.flatnonzero(totals[:, _ROWS]),
            (totals[:, _ROWS] > 0).cumsum() - 1,
        )
        if not len(active):
            continue
        histograms = [((active + 1) * bins.cell_count - 1, totals[active])]
        for column, rows in iter_sampled_rows(positions, active):
            if len(rows):
                base_cell, cell_offsets = bundles.get_row_cells(batch, column)
                keys = ranks.take(positions.take(rows)) * widths[
                    column
                ] + cell_offsets.take(rows)
                keys, sums = sum_by_cell(
                    keys, [target.take(rows), weight.take(rows), None]
                )
                nodes, cells = np.divmod(keys, widths[column])
                histograms.append(
                    (active[nodes] * bins.cell_count + base_cell + cells, sums)
                )
        keys, sums = map(np.concatenate, zip(*histograms))
        order = keys.argsort(stable=True)
        yield keys[order], sums.take(order, axis=0)


def _find_best_splits_by_tree(
    bins: Bins, limits: TreeLimits, trees: np.ndarray, histograms: Cells
) -> np.ndarray:
    """Run :func:`_find_best_splits` with per-tree limits. ``trees`` maps frontier positions to tree indices."""
    if not limits.by_tree:
        return _find_best_splits(bins, limits, histograms)
    (keys, sums), splits = histograms, []
    tree_ids = trees[keys // bins.cell_count]
    for indices in indices_by_group(tree_ids):
        splits.append(
            _find_best_splits(
                bins, limits.of(tree_ids[indices[0]]), (keys[indices], sums[indices])
            )
        )
    return np.concatenate(splits)


def _find_best_splits(bins: Bins, limits: TreeLimits, histograms: Cells) -> np.ndarray:
    """Return each node's totals and best split. A gain of 0 means no valid split improves the fit."""
    keys, sums = histograms
    positions, cells = np.divmod(keys, bins.cell_count)
    node_ends = np.flatnonzero(cells == bins.cell_count - 1)
    node_sizes = np.diff(node_ends, prepend=-1)
    column_ends = np.flatnonzero(
        np.diff(positions * len(bins.starts) + bins.columns(cells), append=-1)
    )

    # A numeric split sends a bin and all higher bins to the right; a categorical split sends only one slot.
    prefix_sums = sums.cumsum(axis=0)
    suffix_sums = (
        prefix_sums[column_ends].repeat(np.diff(column_ends, prepend=-1), axis=0)
        - prefix_sums
    )
    right = sums + suffix_sums * (cells < bins.first_slot)[:, None]
    totals = sums[node_ends].repeat(node_sizes, axis=0)
    left = totals - right

    def score(node_sums: np.ndarray) -> np.ndarray:
        return node_sums[:, _TARGET] ** 2 / (
            np.maximum(node_sums[:, _WEIGHT], _MIN_WEIGHT) + limits.l2
        )

    min_child_sums = np.minimum(left, right)
    parent_score = score(totals)
    gains = score(left) + score(right) - parent_score
    gains *= (
        (min_child_sums[:, _ROWS] >= limits.min_leaf_rows)
        & (min_child_sums[:, _WEIGHT] >= _MIN_WEIGHT)
        & (gains > 1e-9 * parent_score)
    )

    # Break ties by taking the first split, so the result does not depend on floating-point summation order.
    node_starts = node_ends - node_sizes + 1
    max_gains = np.maximum.reduceat(gains, node_starts).repeat(node_sizes)
    candidates = np.flatnonzero(gains >= max_gains * (1 - _GAIN_TOLERANCE))
    best = candidates[np.searchsorted(candidates, node_starts)]
    splits = np.zeros(len(best), _SPLIT_DTYPE)
    for name, values in zip(
        _SPLIT_DTYPE.names, (positions, gains, cells, totals, right)
    ):
        splits[name] = values[best]
    return splits


def _apply_splits(
    nodes: np.ndarray, frontier: np.ndarray, splits: np.ndarray
) -> np.ndarray:
    """Record each frontier node's best split and append two children for every split with positive gain."""
    nodes["is_examined"][frontier] = True
    for name in ("sums", "gain", "cell"):
        nodes[name][frontier[splits["place"]]] = splits[name]
    valid_splits = splits[splits["gain"] > 0]
    parents = frontier[valid_splits["place"]]
    nodes["left"][parents] = len(nodes) + 2 * np.arange(len(parents))
    children = np.zeros(2 * len(parents), _NODE_DTYPE)
    children["parent"] = parents.repeat(2)
    children["tree"] = nodes["tree"][parents].repeat(2)
    children["depth"] = nodes["depth"][parents].repeat(2) + 1
    children["sums"][0::2] = valid_splits["sums"] - valid_splits["right"]
    children["sums"][1::2] = valid_splits["right"]
    return np.concatenate([nodes, children])


def _select_splits(
    nodes: np.ndarray, tree_count: int, max_leaves: int | None
) -> np.ndarray:
    """Select the nodes to split: all with positive gain, or best-first up to ``max_leaves`` if it is set.

    The selection is recomputed after each pass because deeper splits may displace earlier ones.
    """
    if max_leaves is None:
        return np.flatnonzero(nodes["gain"] > 0)
    split_nodes = []
    for root in range(tree_count):
        leaf_heap = [(-nodes["gain"][root], root)]
        while len(leaf_heap) < max_leaves and leaf_heap[0][0] < 0:
            _, node = heapq.heappop(leaf_heap)
            split_nodes.append(node)
            for child in nodes["left"][node] + np.arange(2):
                heapq.heappush(leaf_heap, (-nodes["gain"][child], child))
    return np.array(split_nodes, int)


def _nodes_to_trees(
    nodes: np.ndarray, split_nodes: np.ndarray, bins: Bins, limits: TreeLimits
) -> Trees:
    low = np.zeros(len(nodes), int)
    high = np.full(len(nodes), -1)
    left = np.arange(len(nodes))
    cells = nodes["cell"][split_nodes]
    low[split_nodes], left[split_nodes] = cells, nodes["left"][split_nodes]
    high[split_nodes] = np.where(cells < bins.first_slot, bins.cell_count, cells)
    weights = (
        np.maximum(nodes["sums"][:, _WEIGHT], _MIN_WEIGHT) + limits.of(nodes["tree"]).l2
    )
    values = nodes["sums"][:, _TARGET] / weights
    return Trees(nodes["depth"] == 0, bins.columns(low), low, high, left, values)
