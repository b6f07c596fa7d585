"""Aggregation passes over a training set: NumPy computes partial sums per batch, Spark merges them by cell.

A cell is an integer aggregation key. Data that is scanned repeatedly is stored as blocks: DataFrame rows
that each hold one batch, with one serialized array per column. This avoids per-value conversion on every
pass, which costs more than the aggregation itself.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from itertools import batched, chain, pairwise
from types import SimpleNamespace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from parcelcast.functions.sqltext import aliased_columns
from parcelcast.ml.vectors import list_array_to_matrix

# A batch of rows with one NumPy array attribute per column. Array columns become matrices.
Batch = SimpleNamespace
# Sparse sums: distinct cell IDs, and one row of sums per ID.
Cells = tuple[np.ndarray, np.ndarray]

_ARROW_BATCHES_AT_ONCE = 8
# Merge a group's partial sums whenever more than this many cells are pending.
_WAITING_CELLS = 1_000_000
_BUFFER_BYTES = 128 * 1024**2
_MIN_RUN_LENGTH = 4


def prefetch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the batches unchanged, reading ahead into a bounded buffer. Runs on executors.

    This makes a task alternate between reading and writing. Its JVM connection can stall if the buffers
    in both directions are full.
    """
    buffer, buffered_bytes = deque(), 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes > _BUFFER_BYTES:
            yield from (buffer.popleft() for _ in range(len(buffer)))
            buffered_bytes = 0
    yield from (buffer.popleft() for _ in range(len(buffer)))


def iter_numpy_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Batch]:
    """Convert a partition's rows or blocks to NumPy batches of bounded size. Runs on executors."""
    batches = iter(batches)
    if (first_batch := next(batches, None)) is None:
        return
    names, batches = first_batch.schema.names, chain([first_batch], batches)
    if first_batch.schema.types[0] in (pa.binary(), pa.large_binary()):
        for block in chain.from_iterable(zip(*blocks.columns) for blocks in batches):
            yield Batch(**dict(zip(names, map(_deserialize_array, block))))
        return
    for combined in map(pa.concat_batches, batched(batches, _ARROW_BATCHES_AT_ONCE)):
        arrays = (
            list_array_to_matrix(c) if pa.types.is_list(c.type) else c.to_numpy()
            for c in combined.columns
        )
        yield Batch(**dict(zip(names, arrays)))


def cached_per_batch(batch: Batch, func: Callable[..., Any], *args: Hashable) -> Any:
    """Return ``func(batch, *args)``, memoised for the lifetime of the batch."""
    cache = vars(batch).setdefault("_derived", {})
    if (func, args) not in cache:
        cache[func, args] = func(batch, *args)
    return cache[func, args]


def map_blocks(
    rows: DataFrame,
    columns: Sequence[str],
    transform: Callable[[Batch], dict] = lambda _: {},
) -> DataFrame:
    """Convert rows or blocks to blocks of ``columns``. ``transform`` returns arrays to add or replace."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_numpy_batches(batches):
            arrays = vars(batch) | transform(batch)
            yield to_block({name: arrays[name] for name in columns})

    schema = ", ".join(f"{name} binary" for name in columns)
    return rows.mapInArrow(
        lambda batches: prefetch_batches(serialize_batches(batches)), schema
    )


def to_block(arrays: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Serialize arrays into a single row of binary columns. Matrices are stored in column-major order."""
    return pa.record_batch(
        {name: [_serialize_array(array)] for name, array in arrays.items()}
    )


def _serialize_array(array: np.ndarray) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "lz4") as stream:
        np.lib.format.write_array(stream, np.asfortranarray(array), allow_pickle=False)
    return sink.getvalue().to_pybytes()


def _deserialize_array(packed: pa.BinaryScalar) -> np.ndarray:
    return np.lib.format.read_array(
        pa.CompressedInputStream(pa.BufferReader(packed.as_buffer()), "lz4")
    )


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorise integers: return the sorted distinct values and each input's index into them."""
    if not len(values) or np.ptp(values) >= 8 * len(values):
        return np.unique(values, return_inverse=True)
    min_value = values.min()
    offsets = np.subtract(values, min_value, dtype=np.int64)
    is_present = np.bincount(offsets) > 0
    return np.flatnonzero(is_present) + min_value, (is_present.cumsum() - 1)[offsets]


def sum_by_cell(cells: np.ndarray, amounts: Iterable[np.ndarray | None]) -> Cells:
    """Sum each array in ``amounts`` by cell; a ``None`` entry counts rows. All-zero cells may be omitted."""
    if len(cells) and np.ptp(cells) < 4 * len(cells):
        min_cell = cells.min()
        offsets = cells - min_cell if min_cell else cells
        sums = [np.bincount(offsets, amount) for amount in amounts]
        nonzero = np.flatnonzero(np.logical_or.reduce([column != 0 for column in sums]))
        return nonzero + min_cell, np.column_stack([column[nonzero] for column in sums])
    distinct_cells, inverse = np.unique(cells, return_inverse=True)
    return distinct_cells, np.column_stack(
        [np.bincount(inverse, amount) for amount in amounts]
    )


def sum_by_runs(cells: np.ndarray, amounts: np.ndarray) -> Cells:
    """Apply :func:`sum_by_cell` to each row of a matrix, pre-aggregating long runs of the same cell."""
    run_starts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
    if _MIN_RUN_LENGTH * len(run_starts) > len(cells):
        return sum_by_cell(cells, amounts)
    return sum_by_cell(cells[run_starts], np.add.reduceat(amounts, run_starts, axis=1))


def summed(
    rows: DataFrame, measure: Callable[[Batch], Iterable[Cells]], amounts: Sequence[str]
) -> DataFrame:
    """Aggregate the partial sums from ``measure`` by ``cell``, into the columns named in ``amounts``."""
    return sum_over_partitions(
        rows, lambda batches: _measured(batches, measure), amounts
    )


def _measured(
    batches: Iterable[pa.RecordBatch], measure: Callable[[Batch], Iterable[Cells]]
) -> Iterator[Cells]:
    return chain.from_iterable(map(measure, iter_numpy_batches(batches)))


def sum_over_partitions(
    rows: DataFrame,
    aggregate_partition: Callable[[Iterable[pa.RecordBatch]], Iterable[Cells]],
    amounts: Sequence[str],
) -> DataFrame:
    """Like :func:`summed`, for a function that consumes all Arrow batches of a partition."""

    def emit_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cells, sums in aggregate_partition(batches):
            columns = [cells.astype(np.int64), *sums.T.astype(float, "C")]
            yield pa.record_batch(columns, ["cell", *amounts])

    schema = ", ".join(["cell bigint", *(f"{name} double" for name in amounts)])
    partial_sums_df = rows.mapInArrow(
        lambda batches: prefetch_batches(emit_partial_sums(batches)), schema
    )
    return partial_sums_df.groupBy("cell").agg(
        *aliased_columns({name: f"sum({name})" for name in amounts})
    )


def aggregate_by_group(
    rows: DataFrame,
    measure: Callable[[Batch], Iterable[Cells]],
    group_key_fn: Callable[[np.ndarray], np.ndarray],
    finalize: Callable[[Cells], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Sum by cell, then apply ``finalize`` to the totals of each group of cells, sorted by cell.

    Suited to millions of cells: each batch shuffles one serialized row per group instead of one per cell.
    """

    def emit_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cells, sums in _measured(batches, measure):
            group_keys = group_key_fn(cells).astype(np.int64)
            if group_indices := indices_by_group(group_keys):
                packed = [
                    _serialize_sums(cells[indices], sums[indices])
                    for indices in group_indices
                ]
                yield pa.record_batch(
                    {
                        "part": group_keys[[indices[0] for indices in group_indices]],
                        "sums": packed,
                    }
                )

    def reduce_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums, pending_cells = [], 0
        for packed in chain.from_iterable(batch["sums"] for batch in batches):
            cell_deltas, *columns = map(_deserialize_array, packed.values)
            partial_sums.append(
                (cell_deltas.cumsum(dtype=np.int64), np.array(columns, float).T)
            )
            pending_cells += len(cell_deltas)
            if pending_cells > _WAITING_CELLS:
                partial_sums = [_merge_cell_sums(partial_sums)]
                pending_cells = 0
        yield from finalize(_merge_cell_sums(partial_sums))

    partial_sums_df = rows.mapInArrow(
        lambda batches: prefetch_batches(emit_partial_sums(prefetch_batches(batches))),
        "part bigint, sums array<binary>",
    )
    return partial_sums_df.groupBy("part").applyInArrow(reduce_group, schema)


def indices_by_group(group_keys: np.ndarray) -> list[np.ndarray]:
    """Return the indices at which each distinct group key occurs."""
    order = group_keys.argsort(stable=True)
    boundaries = [0, *np.flatnonzero(np.diff(group_keys[order])) + 1, len(order)]
    return [order[start:end] for start, end in pairwise(boundaries) if start < end]


def _serialize_sums(cells: np.ndarray, sums: np.ndarray) -> list[bytes]:
    return [
        _serialize_array(_downcast_counts(column))
        for column in (np.diff(cells, prepend=0), *sums.T)
    ]


def _downcast_counts(values: np.ndarray) -> np.ndarray:
    """Downcast counts to the smallest lossless dtype. Other values are returned unchanged."""
    if values.min() >= 0 and (max_value := values.max()) < 2**32:
        counts = values.astype(np.min_scalar_type(int(max_value)))
        if np.array_equal(counts, values):
            return counts
    return values


def _merge_cell_sums(partial_sums: Sequence[Cells]) -> Cells:
    cells, sums = map(np.concatenate, zip(*partial_sums))
    return sum_by_cell(cells, sums.T)


def as_cells(totals: pa.Table) -> Cells:
    """Convert the collected output of :func:`summed` to arrays sorted by cell."""
    cells, *sums = (column.to_numpy() for column in totals.sort_by("cell").columns)
    return cells, np.column_stack(sums)


def added_up(
    batches: Iterable[Batch],
    measure: Callable[[Batch], Iterable[Cells]],
    length: int,
    count: int,
) -> np.ndarray:
    """Compute :func:`summed_vectors` locally over the given batches."""
    vectors = np.zeros((length, count))
    for cells, sums in chain.from_iterable(map(measure, batches)):
        vectors[cells] += sums
    return vectors


def summed_vectors(
    rows: DataFrame,
    measure: Callable[[Batch], Iterable[Cells]],
    length: int,
    count: int,
) -> np.ndarray:
    """Sum ``count`` amounts by cell and collect them as a dense ``(length, count)`` matrix."""

    def aggregate_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Cells]:
        partition_sums = added_up(iter_numpy_batches(batches), measure, length, count)
        nonzero = np.flatnonzero(partition_sums.any(axis=1))
        yield nonzero, partition_sums[nonzero]

    totals_df = sum_over_partitions(
        rows, aggregate_partition, [f"amount_{n}" for n in range(count)]
    )
    cells, sums = as_cells(totals_df.toArrow())
    vectors = np.zeros((length, count))
    vectors[cells] = sums
    return vectors
