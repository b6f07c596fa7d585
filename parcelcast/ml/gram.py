"""Aggregation of the sparse Gram matrix X'WX in Spark, and a solver for linear systems on it.

Vector entries are ordered as intercept, numeric entries, slots. All cross terms are kept, regardless of
vector width. Systems are solved by conjugate gradients until convergence, without rescanning the training rows.

Nested categories, such as buildings within projects, would make that take thousands of iterations. So the entries
are split into a bounded number of hubs, and small partitions (``pieces``) that keep strongly coupled entries together.
Each partition is eliminated locally, which leaves a dense system on the hubs, the Schur complement.
This solves the whole system except for the cross-partition terms, and serves as the preconditioner.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from parcelcast import limits
from parcelcast.functions.sqltext import literal_list
from parcelcast.ml import tiles
from parcelcast.ml.passes import (
    Batch,
    Cells,
    added_up,
    to_block,
    map_blocks,
    numbered,
    iter_numpy_batches,
    indices_by_group,
    sum_by_cell,
    sum_by_runs,
    summed,
    aggregate_by_group,
    summed_vectors,
)
from parcelcast.ml.vectors import Layout
from parcelcast.operators.ordering import top_per_group
from parcelcast.session import run_on_matrix_thread
from parcelcast.sources.scratch import checkpoint_eagerly

# Maps a batch to each row's weight in W and its value of r in the right-hand side X'r.
RowTerms = Callable[[Batch], tuple[np.ndarray, np.ndarray]]

# These affect only performance: the number of hubs, the target partition size, the maximum size of a
# cluster of coupled entries, and the number of edges per entry considered for clustering.
_FACTORISED_ENTRIES = 1024
_ENTRIES_PER_PARTITION = 128
_CLUSTER_ENTRIES = 512
_EDGES_PER_ENTRY = 6
# The number of partitions aggregated per task, and the number of tasks that share the hub-to-hub terms.
_PARTITIONS_PER_GROUP = 8
_HUB_GROUPS = 4
_TERMS_PER_TASK = 1_000_000
_BYTES_PER_TERM = 16
_HUB_PARTITION = -1
# Rows that contribute zero, such as those beyond a margin, are dropped if less than this fraction of a batch remains.
_MAX_NONZERO_FRACTION = 0.7


def dense_part(batch: Batch) -> np.ndarray:
    """Return the dense columns of the design matrix: the intercept and the numeric entries."""
    return np.column_stack([np.ones(len(batch.label)), batch.numeric_values])


def get_slot_indices(batch: Batch) -> np.ndarray:
    """Return each row's active one-hot indices in the design matrix, in ascending order."""
    return batch.slots.astype(np.int64) + 1 + batch.numeric_values.shape[1]


def drop_zero_rows(batch: Batch, row_values: np.ndarray) -> tuple[Batch, np.ndarray]:
    """Drop rows whose values are all 0 from the batch and ``row_values``, if there are enough of them."""
    nonzero_rows = np.flatnonzero(row_values.any(axis=0))
    if not 0 < len(nonzero_rows) < _MAX_NONZERO_FRACTION * len(batch.label):
        return batch, row_values
    arrays = {
        name: values.T.take(nonzero_rows, axis=-1).T
        for name, values in vars(batch).items()
    }
    return Batch(**arrays), row_values.take(nonzero_rows, axis=1)


def transposed_product(batch: Batch, vectors: np.ndarray) -> Iterator[Cells]:
    """Multiply X' by each row of ``vectors``."""
    batch, vectors = drop_zero_rows(batch, vectors)
    dense = dense_part(batch)
    slot_indices = get_slot_indices(batch)
    yield np.arange(dense.shape[1]), (vectors @ dense).T
    for feature_indices in slot_indices.T:
        yield sum_by_runs(feature_indices, vectors)


@dataclass(frozen=True)
class _GramPartitions:
    """One batch per partition, in a driver-side list or in a checkpointed DataFrame processed by Spark jobs."""

    batches: list[Batch] | DataFrame

    @property
    def is_held(self) -> bool:
        return isinstance(self.batches, list)

    def changed(
        self, columns: Sequence[str], transform_fn: Callable[[Batch], dict]
    ) -> _GramPartitions:
        if self.is_held:
            return _GramPartitions(
                [
                    Batch(**run_on_matrix_thread(transform_fn, batch))
                    for batch in self.batches
                ]
            )
        return _GramPartitions(
            checkpoint_eagerly(map_blocks(self.batches, columns, transform_fn))
        )

    def total(
        self, map_fn: Callable[[Batch], Iterable[Cells]], length: int
    ) -> np.ndarray:
        sum_fn = added_up if self.is_held else summed_vectors
        return sum_fn(self.batches, map_fn, length, 1)[:, 0]


class GramMatrix:
    """X'WX and the ``right_side`` X'r, computed in a single pass.

    ``pieces`` stores each term with ``j < i`` in the higher-numbered of the partitions that ``piece_of`` assigns
    to its two entries. They stay distributed unless they fit within ``spark.parcelcast.broadcastBytes``.
    For a wide matrix, pass the ``piece_of`` of another matrix over the same rows to avoid recomputing it.
    """

    def __init__(
        self,
        rows: DataFrame,
        layout: Layout,
        row_terms: RowTerms,
        piece_of: np.ndarray | None = None,
    ):
        self.size = size = 1 + layout.width

        def compute_terms(batch: Batch) -> Iterator[Cells]:
            batch, (weight, rhs_values) = drop_zero_rows(
                batch, np.stack(row_terms(batch))
            )
            yield from _compute_lower_triangle(
                dense_part(batch), get_slot_indices(batch), weight, size
            )
            # Aggregate the right-hand side as an extra row of the matrix.
            for entries, sums in transposed_product(batch, rhs_values[None]):
                yield size * size + entries, sums

        max_driver_terms = (
            limits.BROADCAST_BYTES.read(rows.sparkSession) // _BYTES_PER_TERM
        )
        if size * (size + 3) // 2 <= max_driver_terms:
            terms = _collect_terms(
                _cells_to_terms(summed(rows, compute_terms, ["value"]), size)
            )
            run_on_matrix_thread(self._hold, terms, layout)
        else:
            self.piece_of = (
                _partition_entries(rows, layout) if piece_of is None else piece_of
            )
            self.pieces = _aggregate_partitions(
                rows, compute_terms, self.piece_of, max_driver_terms
            )
            self.diagonal, self.right_side = _extract_diagonal_and_rhs(
                self.pieces, size
            )

    def _hold(self, terms: Batch, layout: Layout) -> None:
        self.diagonal, self.right_side = _extract_diagonal_and_rhs(
            _GramPartitions([terms]), self.size
        )
        is_hub = _select_hubs(layout, self.diagonal)
        cross_terms = _filter_cross_terms(terms, np.ones(self.size, bool))
        edges = _filter_terms(
            cross_terms, ~is_hub[cross_terms.i] & ~is_hub[cross_terms.j]
        )
        self.piece_of = _piece_numbers(edges, self.diagonal, is_hub)
        self.pieces = _GramPartitions(_split_by_partition(cross_terms, self.piece_of))


class PenalizedSystem:
    """A Gram system on all or some entries, with ``penalty`` added to the diagonal except at the intercept."""

    def __init__(
        self, gram: GramMatrix, penalty: float, entries: np.ndarray | None = None
    ):
        self.size = gram.size
        self.entries = np.arange(gram.size) if entries is None else entries
        is_used = np.isin(np.arange(gram.size), self.entries)
        piece_of = gram.piece_of
        self.piece_of = piece_of
        self.diagonal = gram.diagonal + penalty * (np.arange(gram.size) > 0)
        self.hubs = np.flatnonzero(is_used & (piece_of == _HUB_PARTITION))
        self.has_only_hubs = len(self.hubs) == len(self.entries)
        # An entry with zero weight has no terms, so it appears in no partition.
        self.is_in_piece = (piece_of != _HUB_PARTITION) & (gram.diagonal > 0)
        # Each dropped term is added to the diagonal at both its indices to keep the preconditioner positive definite.
        self.padded = gram.diagonal * 1e-12 + np.maximum(
            self.diagonal, gram.diagonal * (1 + 1e-9) + 1e-12
        )
        if not self.has_only_hubs:
            self.padded += gram.pieces.total(
                partial(_sum_cross_partition_terms, piece_of, is_used), gram.size
            )
        factorise = partial(_factorise_partition, piece_of, is_used, self.padded)
        self.pieces = gram.pieces.changed(
            ["entries", "ends", "i", "j", "value", "root"], factorise
        )
        self.root = (
            run_on_matrix_thread(self._hub_root)
            if self.pieces.is_held
            else self._hub_root()
        )

    def _hub_root(self) -> np.ndarray:
        schur = self.pieces.total(
            partial(_schur_complement, self.hubs), len(self.hubs) ** 2
        )
        schur[:: len(self.hubs) + 1] += self.padded[self.hubs]
        return tiles.inverse_cholesky(schur.reshape(len(self.hubs), -1))

    def solve(self, right_side: np.ndarray, tolerance: float) -> np.ndarray:
        """Run preconditioned conjugate gradients until the relative residual norm falls to ``tolerance``."""
        solution = np.zeros(self.size)
        residual = np.bincount(self.entries, right_side, self.size)
        direction = self._precondition(residual)
        squared_norm = (residual * direction).sum()
        threshold = tolerance**2 * squared_norm
        while squared_norm > threshold:
            matvec = self.diagonal * direction + self.pieces.total(
                partial(_partition_matvec, direction), self.size
            )
            step_size = squared_norm / (direction * matvec).sum()
            solution = solution + step_size * direction
            residual = residual - step_size * matvec
            preconditioned = self._precondition(residual)
            prev_squared_norm = squared_norm
            squared_norm = (residual * preconditioned).sum()
            direction = preconditioned + squared_norm / prev_squared_norm * direction
        return solution[self.entries]

    def estimate(self, right_side: np.ndarray) -> np.ndarray:
        """Approximate the solution without iterating, by ignoring the cross-partition terms."""
        return self._precondition(np.bincount(self.entries, right_side, self.size))[
            self.entries
        ]

    def _precondition(self, vector: np.ndarray) -> np.ndarray:
        result = vector / self.padded
        if self.has_only_hubs:
            result[self.hubs] = _cholesky_solve(self.root, vector[self.hubs])
            return result
        reduced_rhs = vector - self.pieces.total(
            partial(_forward_eliminate, vector), self.size
        )
        result[self.hubs] = _cholesky_solve(self.root, reduced_rhs[self.hubs])
        local_solution = self.pieces.total(
            partial(_back_substitute, vector, self.hubs, result[self.hubs]), self.size
        )
        return np.where(self.is_in_piece, local_solution, result)


def _wide_feature_mask(layout: Layout) -> np.ndarray:
    """Return, for the intercept and each feature, whether it has too many entries for all of them to be hubs."""
    widths = _get_feature_widths(layout)
    width_order = np.argsort(widths, kind="stable")
    is_wide = np.zeros(len(widths), bool)
    is_wide[width_order] = widths[width_order].cumsum() > _get_hub_count(layout)
    return is_wide


def _get_feature_widths(layout: Layout) -> np.ndarray:
    return np.array([1] * (1 + layout.numeric_count) + list(layout.slot_counts))


def _get_hub_count(layout: Layout) -> int:
    return max(_FACTORISED_ENTRIES, 1 + layout.numeric_count)


def _select_hubs(layout: Layout, diagonal: np.ndarray) -> np.ndarray:
    """Return the hub mask: dense entries and all slots of the narrowest features, then the rest by largest diagonal."""
    ranked = np.lexsort(
        [-diagonal, _wide_feature_mask(layout).repeat(_get_feature_widths(layout))]
    )
    return np.isin(np.arange(len(diagonal)), ranked[: _get_hub_count(layout)])


def _partition_entries(rows: DataFrame, layout: Layout) -> np.ndarray:
    """Assign each entry to a partition, using the frequency and co-occurrence counts of the wide features' slots."""
    size = 1 + layout.width
    is_wide = _wide_feature_mask(layout)[1 + layout.numeric_count :]
    if not is_wide.any():
        return np.full(size, _HUB_PARTITION, np.int32)

    def count_cooccurrences(batch: Batch) -> Iterator[Cells]:
        entries = batch.slots.T[is_wide].astype(np.int64) + 1 + layout.numeric_count
        for col_indices, row_indices in combinations_with_replacement(entries, 2):
            yield sum_by_cell(row_indices * size + col_indices, [None])

    counts_df = checkpoint_eagerly(
        _cells_to_terms(
            summed(rows.select("slots"), count_cooccurrences, ["value"]), size
        )
    )
    diagonal_terms = _collect_terms(counts_df.filter("i = j"))
    diagonal = np.bincount(diagonal_terms.i, diagonal_terms.value, size)
    is_hub = _select_hubs(layout, diagonal)
    return _piece_numbers(
        _find_strongest_edges(counts_df.filter("j < i"), is_hub), diagonal, is_hub
    )


def _find_strongest_edges(terms: DataFrame, is_hub: np.ndarray) -> Batch:
    """Collect the top ``_EDGES_PER_ENTRY`` terms between each non-hub entry and other non-hub entries."""
    hub_list_sql = literal_list(np.flatnonzero(is_hub).tolist())
    edges_df = terms.filter(f"i NOT IN ({hub_list_sql}) AND j NOT IN ({hub_list_sql})")
    exploded_df = edges_df.selectExpr("*", "explode(array(i, j)) AS entry")
    top_edges_df = top_per_group(
        exploded_df, ["entry"], "value DESC, i, j", _EDGES_PER_ENTRY, "place"
    )
    return _collect_terms(top_edges_df.select(*terms.columns).distinct())


def _piece_numbers(
    links: Batch, diagonal: np.ndarray, is_hub: np.ndarray
) -> np.ndarray:
    """Cluster entries by size-capped union-find, strongest edge first, and pack the clusters into partitions."""
    parents = list(range(len(diagonal)))
    sizes = [1] * len(diagonal)

    def find_root(entry: int) -> int:
        while parents[entry] != entry:
            entry = parents[entry]
        return entry

    norms = np.sqrt(diagonal) + 1e-12
    edge_order = np.argsort(
        -np.abs(links.value) / (norms[links.i] * norms[links.j]), kind="stable"
    )
    for edge in zip(links.i[edge_order].tolist(), links.j[edge_order].tolist()):
        smaller, larger = sorted(map(find_root, edge), key=sizes.__getitem__)
        if smaller != larger and sizes[smaller] + sizes[larger] <= _CLUSTER_ENTRIES:
            parents[smaller] = larger
            sizes[larger] += sizes[smaller]
    roots = np.array(
        [find_root(entry) for entry in np.flatnonzero(~is_hub).tolist()], int
    )
    _, cluster_ids, counts = np.unique(roots, return_inverse=True, return_counts=True)
    piece_of = np.full(len(diagonal), _HUB_PARTITION, np.int32)
    piece_of[~is_hub] = ((counts.cumsum() - counts) // _ENTRIES_PER_PARTITION)[
        cluster_ids
    ]
    return piece_of


def _get_term_partitions(
    i: np.ndarray, j: np.ndarray, piece_of: np.ndarray
) -> np.ndarray:
    """Return the partition of each term. A right-hand side term belongs to the partition of its entry."""
    return np.maximum(np.append(piece_of, _HUB_PARTITION)[i], piece_of[j])


def _split_by_partition(terms: Batch, piece_of: np.ndarray) -> list[Batch]:
    return [
        _filter_terms(terms, idx)
        for idx in indices_by_group(_get_term_partitions(terms.i, terms.j, piece_of))
    ]


def _aggregate_partitions(
    rows: DataFrame,
    map_fn: Callable[[Batch], Iterable[Cells]],
    piece_of: np.ndarray,
    max_driver_terms: int,
) -> _GramPartitions:
    """Shuffle terms directly to their partitions, and collect them if there are at most ``max_driver_terms``."""
    size = len(piece_of)

    def concat_terms(batch: Batch) -> Iterator[Cells]:
        yield tuple(map(np.concatenate, zip(*map_fn(batch))))

    def get_group_ids(cells: np.ndarray) -> np.ndarray:
        i, j = np.divmod(cells, size)
        part_ids = _get_term_partitions(i, j, piece_of)
        return np.where(
            part_ids == _HUB_PARTITION,
            _HUB_PARTITION - i % _HUB_GROUPS,
            part_ids // _PARTITIONS_PER_GROUP,
        )

    def serialize_partitions(totals: Cells) -> Iterator[pa.RecordBatch]:
        i, j = (indices.astype(np.int32) for indices in np.divmod(totals[0], size))
        for partition in _split_by_partition(
            Batch(i=i, j=j, value=totals[1][:, 0]), piece_of
        ):
            yield to_block(vars(partition)).append_column("terms", [len(partition.i)])

    schema = "i binary, j binary, value binary, terms bigint"
    blocks_df = checkpoint_eagerly(
        aggregate_by_group(
            rows, concat_terms, get_group_ids, serialize_partitions, schema
        )
    )
    term_count = blocks_df.selectExpr("coalesce(sum(terms), 0)").first()[0]
    blocks_df = blocks_df.drop("terms")
    if term_count <= max_driver_terms:
        return _GramPartitions(
            list(iter_numpy_batches(blocks_df.toArrow().to_batches()))
        )
    return _GramPartitions(blocks_df.coalesce(term_count // _TERMS_PER_TASK + 1))


def _extract_diagonal_and_rhs(
    partitions: _GramPartitions, size: int
) -> list[np.ndarray]:
    def extract_terms(terms: Batch) -> Iterator[Cells]:
        selected = _filter_terms(terms, (terms.i == terms.j) | (terms.i == size))
        yield selected.j + size * (selected.i == size), selected.value[:, None]

    return np.split(partitions.total(extract_terms, 2 * size), 2)


def _filter_cross_terms(terms: Batch, is_used: np.ndarray) -> Batch:
    """Return the off-diagonal terms whose two entries are both used."""
    return _filter_terms(
        terms,
        (terms.j < terms.i) & np.append(is_used, False)[terms.i] & is_used[terms.j],
    )


def _sum_cross_partition_terms(
    piece_of: np.ndarray, is_used: np.ndarray, terms: Batch
) -> Iterator[Cells]:
    terms = _filter_cross_terms(terms, is_used & (piece_of != _HUB_PARTITION))
    cross_partition_terms = _filter_terms(terms, piece_of[terms.i] != piece_of[terms.j])
    for indices in (cross_partition_terms.i, cross_partition_terms.j):
        yield sum_by_cell(indices, [np.abs(cross_partition_terms.value)])


def _factorise_partition(
    piece_of: np.ndarray, is_used: np.ndarray, diagonal: np.ndarray, terms: Batch
) -> dict:
    """Reindex a partition's terms by its ``entries``, and add ``root``, the inverse Cholesky factor of its block.

    ``entries`` is ordered as local, hub, other-partition. ``ends`` holds the end offsets of the first two groups.
    """
    terms = _filter_cross_terms(terms, is_used)
    entries, positions = numbered(np.concatenate([terms.i, terms.j]))
    part_ids = piece_of[entries]
    entry_types = np.select(
        [part_ids == _HUB_PARTITION, part_ids == part_ids.max(initial=_HUB_PARTITION)],
        [1, 0],
        2,
    )
    order = np.argsort(entry_types, kind="stable")
    i, j = np.split(
        np.argsort(order).astype(np.min_scalar_type(len(order)))[positions], 2
    )
    ends = np.bincount(entry_types, minlength=2).cumsum()[:2]
    partition = Batch(entries=entries[order], ends=ends, i=i, j=j, value=terms.value)
    block = _dense(partition, ends[0]) + np.diag(diagonal[partition.entries[: ends[0]]])
    return vars(partition) | {"root": tiles.inverse_cholesky(block)}


def _dense(piece: Batch, size: int) -> np.ndarray:
    """Build the dense symmetric matrix of the terms among a partition's first ``size`` entries."""
    matrix = np.zeros((size, size))
    in_bounds = np.maximum(piece.i, piece.j) < size
    i, j = piece.i[in_bounds], piece.j[in_bounds]
    matrix[i, j] = matrix[j, i] = piece.value[in_bounds]
    return matrix


def _schur_complement(hubs: np.ndarray, piece: Batch) -> Iterator[Cells]:
    """Eliminate a partition's local entries and yield its contribution to the Schur complement's lower triangle."""
    local_end, hub_end = piece.ends
    matrix = _dense(piece, hub_end)
    positions = np.searchsorted(hubs, piece.entries[local_end:hub_end])
    border = tiles.matmul(piece.root, matrix[:local_end, local_end:])
    is_lower = np.tri(len(positions), dtype=bool)
    schur = matrix[local_end:, local_end:] - tiles.matmul(border.T, border)
    yield (positions[:, None] * len(hubs) + positions)[is_lower], schur[is_lower][
        :, None
    ]


def _local_matvec(piece: Batch, vector: np.ndarray) -> np.ndarray:
    index_pairs = ((piece.i, piece.j), (piece.j, piece.i))
    return sum(
        np.bincount(row, piece.value * vector[column], len(vector))
        for row, column in index_pairs
    )


def _partition_matvec(vector: np.ndarray, piece: Batch) -> Iterator[Cells]:
    yield piece.entries, _local_matvec(piece, vector[piece.entries])[:, None]


def _forward_eliminate(right_side: np.ndarray, piece: Batch) -> Iterator[Cells]:
    """Eliminate a partition's local entries and yield the amount to subtract from the hubs' right-hand side."""
    (local_end, hub_end), partial_solution = piece.ends, np.zeros(len(piece.entries))
    partial_solution[:local_end] = _cholesky_solve(
        piece.root, right_side[piece.entries[:local_end]]
    )
    yield piece.entries[local_end:hub_end], _local_matvec(piece, partial_solution)[
        local_end:hub_end, None
    ]


def _back_substitute(
    right_side: np.ndarray, hubs: np.ndarray, solved: np.ndarray, piece: Batch
) -> Iterator[Cells]:
    """Solve for a partition's local entries, given the hub solution ``solved``."""
    (local_end, hub_end), partial_solution = piece.ends, np.zeros(len(piece.entries))
    partial_solution[local_end:hub_end] = solved[
        np.searchsorted(hubs, piece.entries[local_end:hub_end])
    ]
    local_rhs = (
        right_side[piece.entries[:local_end]]
        - _local_matvec(piece, partial_solution)[:local_end]
    )
    yield piece.entries[:local_end], _cholesky_solve(piece.root, local_rhs)[:, None]


def _cholesky_solve(root: np.ndarray, vector: np.ndarray) -> np.ndarray:
    # Unlike "@", einsum is single-threaded, so it does not compete with concurrent fits for cores.
    return np.einsum("ij,i", root, np.einsum("ij,j", root, vector))


def _cells_to_terms(totals_df: DataFrame, size: int) -> DataFrame:
    return totals_df.selectExpr(
        f"int(cell div {size}) AS i", f"int(cell % {size}) AS j", "value"
    )


def _collect_terms(terms: DataFrame) -> Batch:
    i, j, value = (column.to_numpy() for column in terms.toArrow().columns)
    return Batch(i=i, j=j, value=value)


def _filter_terms(terms: Batch, selector: np.ndarray) -> Batch:
    return Batch(**{name: column[selector] for name, column in vars(terms).items()})


def _compute_lower_triangle(
    dense: np.ndarray, one_hot: np.ndarray, weight: np.ndarray, size: int
) -> Iterator[Cells]:
    """Yield a batch's contribution to X'WX, given its leading ``dense`` columns and ascending ``one_hot`` indices."""
    dense_indices = np.arange(dense.shape[1])
    weighted = np.ascontiguousarray(dense.T) * weight

    def to_dense_column_cells(entries: np.ndarray, sums: np.ndarray) -> Cells:
        return (entries[:, None] * size + dense_indices)[sums != 0], sums[
            sums != 0, None
        ]

    yield to_dense_column_cells(dense_indices, np.tril(weighted @ dense))
    # With batch-local codes, most feature pairs have few enough combinations to count without sorting.
    features = [numbered(entries) for entries in one_hot.T]
    for feature_index, (entries, codes) in enumerate(features):
        used_codes, sums = sum_by_runs(codes, weighted)
        cells = [
            to_dense_column_cells(entries[used_codes], sums),
            (entries[used_codes] * (size + 1), sums[:, :1]),
        ]
        for other_entries, other_codes in features[:feature_index]:
            pairs, sums = sum_by_cell(
                codes * len(other_entries) + other_codes, [weight]
            )
            cells.append(
                (
                    entries[pairs // len(other_entries)] * size
                    + other_entries[pairs % len(other_entries)],
                    sums,
                )
            )
        yield tuple(map(np.concatenate, zip(*cells)))
