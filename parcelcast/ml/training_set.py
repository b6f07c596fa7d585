"""Encoded training data, checkpointed once and shared by all learners fitted on it."""

from __future__ import annotations

import threading
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from parcelcast.functions.sqltext import aliased_columns
from parcelcast.ml.gram import GramMatrix
from parcelcast.ml.passes import Batch, to_block, prefetch_batches, iter_numpy_batches
from parcelcast.ml.vectors import Layout, matrix_to_list_array
from parcelcast.sources.scratch import checkpoint_eagerly

# Below this many rows, task startup and sending partial sums take longer than the computation.
_LEAST_ROWS_PER_TASK = 12_000
# Once every core has a task, partitions grow to this multiple of the minimum size before more are added.
_TASK_GROWTH = 40
_ORDERING_FEATURES = 3
_COLUMNS = {
    "key": ("bigint", np.int64),
    "label": ("double", float),
    "weight": ("double", float),
    "numeric_values": ("array<double>", float),
    "slots": ("array<int>", np.int32),
}

# Maps a batch to the arrays to add or overwrite in it, keyed by name.
BatchTransform = Callable[[Batch], dict]


def prepared_for_passes(
    encoded: DataFrame, row_count: int, layout: Layout
) -> DataFrame:
    """Partition rows that will be checkpointed and scanned repeatedly. Large datasets are range-partitioned.

    Rows are sorted by the slots of the highest-cardinality features, so each slot appears in few partitions.
    The shuffle size of a pass then scales with vocabulary size, not vocabulary size times partition count.
    """
    if row_count <= 2 * _LEAST_ROWS_PER_TASK:
        return coalesce_by_workload(encoded, row_count)
    sort_features = np.argsort(layout.slot_counts, kind="stable")[::-1][
        :_ORDERING_FEATURES
    ]
    # Sampling the range boundaries takes an extra scan, so checkpoint to avoid encoding the rows twice.
    df = checkpoint_eagerly(encoded)
    sort_keys = [
        *(df["slots"][feature] for feature in sort_features.tolist()),
        df["key"],
    ]
    return df.repartitionByRange(
        _target_partition_count(df, row_count), *sort_keys
    ).sortWithinPartitions(*sort_keys)


def _target_partition_count(rows: DataFrame, workload: int) -> int:
    max_partitions = workload // _LEAST_ROWS_PER_TASK + 1
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return min(max_partitions, cores * (max_partitions // (_TASK_GROWTH * cores) + 1))


def coalesce_by_workload(rows: DataFrame, workload: int) -> DataFrame:
    """Coalesce to a partition count suited to ``workload``, the processing cost measured in encoded rows."""
    return rows.coalesce(_target_partition_count(rows, workload))


class Source:
    """A ``table`` of rows or blocks, plus the transforms each task applies to produce training rows.

    ``read`` converts a task's Arrow batches to transformed NumPy batches and skips empty ones.
    """

    def __init__(self, table: DataFrame, changes: Sequence[BatchTransform] = ()):
        self.table, self._changes = table, changes
        self.read = partial(_transform_batches, changes)
        self._stored: DataFrame | None = None
        self._lock = threading.Lock()

    def changed(self, row_count: int, *changes: BatchTransform) -> Source:
        """Return a source over the same table with additional transforms that yield ``row_count`` rows."""
        return Source(
            coalesce_by_workload(self.table, row_count), (*self._changes, *changes)
        )

    def stored(self) -> DataFrame:
        """Return the transformed rows as blocks, checkpointed on first use. Only tree models need ``key``."""
        read = self.read
        names = [
            name for name in _COLUMNS if name != "key" or name in self.table.columns
        ]

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return prefetch_batches(
                to_block({name: vars(batch)[name] for name in names})
                for batch in read(batches)
            )

        with self._lock:
            if self._stored is None:
                schema = ", ".join(f"{name} binary" for name in names)
                self._stored = checkpoint_eagerly(
                    self.table.mapInArrow(pack_blocks, schema)
                )
            return self._stored


def _transform_batches(
    changes: Sequence[BatchTransform], batches: Iterable[pa.RecordBatch]
) -> Iterator[Batch]:
    for batch in iter_numpy_batches(batches):
        for transform in changes:
            vars(batch).update(transform(batch))
        if len(batch.label):
            yield batch


class NormalEquations:
    """Lazily computed X'X and X'y of a training set, reusable for any subset of its features."""

    def __init__(self, source: Source, layout: Layout):
        self._source, self._layout = source, layout
        self._gram: GramMatrix | None = None
        self._lock = threading.Lock()

    def gram(self) -> GramMatrix:
        with self._lock:
            if self._gram is None:
                blocks_df = self._source.stored()
                self._gram = GramMatrix(
                    blocks_df, self._layout, lambda b: (b.weight, b.weight * b.label)
                )
            return self._gram


@dataclass(frozen=True)
class TrainingSet:
    """Training data with the columns ``key``, ``label``, ``weight``, ``numeric_values`` and ``slots``.

    ``labels`` is a DataFrame with only the label column. ``entries`` holds the indices of this set's
    intercept and feature vector entries in ``equations``.
    """

    source: Source
    labels: DataFrame
    layout: Layout
    row_count: int
    label_mean: float
    unweighted_mean: float
    label_deviation: float
    equations: NormalEquations
    entries: np.ndarray
    _derived: dict = field(default_factory=dict, init=False, repr=False)
    _lock: threading.RLock = field(
        default_factory=threading.RLock, init=False, repr=False
    )

    @classmethod
    def of(
        cls,
        labelled_df: DataFrame,
        layout: Layout,
        *,
        balance_classes: bool,
        source: Source | None = None,
    ) -> TrainingSet:
        """Compute label statistics and assign sample weights. The label's standard deviation is unweighted.

        If ``source`` provides the same rows, ``labelled_df`` only needs the label column.
        """
        agg_exprs = aliased_columns(
            rows="count(1)",
            positives="count_if(label = 1)",
            mean="coalesce(avg(label), 0D)",
            deviation="IF(min(label) < max(label), stddev_pop(label), 0D)",
        )
        stats = labelled_df.agg(*agg_exprs).first()
        class_weights, mean = (1.0, 1.0), stats.mean
        if balance_classes and stats.deviation:
            class_counts = (stats.positives, stats.rows - stats.positives)
            class_weights, mean = [
                stats.rows / (2 * count) for count in class_counts
            ], 0.5
        weighted_source = (source or Source(labelled_df)).changed(
            stats.rows,
            lambda batch: {"weight": np.where(batch.label == 1, *class_weights)},
        )
        equations = NormalEquations(weighted_source, layout)
        entries = np.arange(1 + layout.width)
        labels_df = labelled_df.select("label")
        return cls(
            weighted_source,
            labels_df,
            layout,
            stats.rows,
            mean,
            stats.mean,
            stats.deviation,
            equations,
            entries,
        )

    @property
    def rows(self) -> DataFrame:
        """The blocks unpacked into individual rows, for estimators that need row-level input."""

        def unpack_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_numpy_batches(batches):
                arrays = {
                    name: values.astype(_COLUMNS[name][1])
                    for name, values in vars(batch).items()
                }
                yield pa.record_batch(
                    {
                        name: matrix_to_list_array(a) if a.ndim > 1 else a
                        for name, a in arrays.items()
                    }
                )

        blocks_df = self.in_tasks()
        return blocks_df.mapInArrow(
            unpack_blocks,
            ", ".join(f"{name} {_COLUMNS[name][0]}" for name in blocks_df.columns),
        )

    def once(self, func: Callable[..., Any], *args: Hashable) -> Any:
        """Return ``func(self, *args)``, memoized so that all learners share the result."""
        with self._lock:
            if (func, args) not in self._derived:
                self._derived[func, args] = func(self, *args)
            return self._derived[func, args]

    def in_tasks(self) -> DataFrame:
        """Return the rows as checkpointed blocks, coalesced to a partition count suited to a training pass."""
        return self.source.stored()
