"""Histogram binning of encoded rows for the tree learners."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from parcelcast.ml import bundles
from parcelcast.ml.passes import (
    Batch,
    Cells,
    to_block,
    as_cells,
    prefetch_batches,
    sum_by_cell,
    sum_over_partitions,
)
from parcelcast.ml.predictors import Trees
from parcelcast.ml.training_set import TrainingSet, coalesce_by_workload
from parcelcast.sources.scratch import checkpoint_eagerly

# Bin edges are chosen from a grid with this many steps per standard deviation.
_GRID_STEPS = 512
# Large enough that every double lies within half this many steps of the mean.
_GRID_CELLS = 2048 * _GRID_STEPS
# Each block emits its own histograms, so batches are concatenated until they reach this many rows.
_ROWS_PER_BLOCK = 200_000
# A pass over this many binned rows takes about as long as a pass over one encoded row.
_BINNING_COALESCE_FACTOR = 8
_PASSTHROUGH_COLUMNS = ("key", "label", "weight")


class Bins:
    """Histogram cell layout: each numeric feature's bins, then the categorical slots, then a totals cell."""

    def __init__(self, cuts: list[np.ndarray], slot_counts: Iterable[int]):
        self.cuts = cuts
        self.starts = np.cumsum([0, *(len(edges) + 1 for edges in cuts), *slot_counts])
        self.first_slot = int(self.starts[len(cuts)])
        self.cell_count = int(self.starts[-1]) + 1

    @classmethod
    def learn(cls, data: TrainingSet, max_bins: int) -> Bins:
        """Fit up to ``max_bins`` approximate quantile bins per numeric feature; trees split only at bin edges.

        Values are counted on a fixed grid (1/512 standard deviation near the mean), so edges are reproducible.
        """
        cells, counts = data.once(_compute_grid_counts)
        feature_ids, grid_indices = np.divmod(cells, _GRID_CELLS)
        cuts = []
        for feature in range(data.layout.numeric_count):
            steps = grid_indices[feature_ids == feature] - _GRID_CELLS // 2
            cum_counts = counts[feature_ids == feature].cumsum()
            cut_indices = np.arange(len(steps) - 1)
            if len(steps) > max_bins:
                quantile_indices = np.searchsorted(
                    cum_counts, cum_counts[-1] * np.arange(1, max_bins) / max_bins
                )
                cut_indices = np.unique(np.minimum(quantile_indices, cut_indices[-1]))
            cuts.append(
                np.sinh(
                    (steps[cut_indices] + 1 + steps[cut_indices + 1]) / 2 / _GRID_STEPS
                )
            )
        return cls(cuts, data.layout.slot_counts)

    def encode(self, data: TrainingSet) -> DataFrame:
        """Return blocks in which each row's features are replaced by its bundled histogram cells."""
        rows = coalesce_by_workload(
            data.source.table, data.row_count // _BINNING_COALESCE_FACTOR
        )
        read = data.source.read

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = []
            for batch in read(batches):
                chunks.append(
                    [
                        self._cells(batch),
                        *(vars(batch)[name] for name in _PASSTHROUGH_COLUMNS),
                    ]
                )
                if sum(len(cells) for cells, *_ in chunks) >= _ROWS_PER_BLOCK:
                    yield _merge_into_block(chunks)
                    chunks = []
            if chunks:
                yield _merge_into_block(chunks)

        schema = ", ".join(
            f"{name} binary"
            for name in (*_PASSTHROUGH_COLUMNS, *bundles.BUNDLE_COLUMNS)
        )
        return rows.mapInArrow(
            lambda batches: prefetch_batches(encode_partition(batches)), schema
        )

    def _cells(self, batch: Batch) -> np.ndarray:
        cells = np.full(
            (len(batch.label), len(self.starts)),
            self.cell_count - 1,
            np.int32,
            order="F",
        )
        for column, (edges, values) in enumerate(
            zip(self.cuts, batch.numeric_values.T)
        ):
            cells[:, column] = self.starts[column] + np.searchsorted(
                edges, values, side="right"
            )
        cells[:, len(self.cuts) : -1] = batch.slots + self.first_slot
        return cells

    def columns(self, cells: np.ndarray) -> np.ndarray:
        """Return the index of the column that each cell belongs to."""
        return np.searchsorted(self.starts, cells, side="right") - 1

    def decode(self, trees: Trees) -> Trees:
        """Convert the trees' split thresholds from histogram cells to numeric values and slot indices."""
        slots = np.arange(self.cell_count - self.first_slot)
        lower_edges = np.concatenate(
            [*(np.append(-np.inf, edges) for edges in self.cuts), slots]
        )
        low = lower_edges[trees.low]
        is_leaf = trees.high < trees.low
        is_numeric = trees.low < self.first_slot
        return replace(
            trees,
            low=low,
            high=np.select([is_leaf, is_numeric], [-np.inf, np.inf], low),
        )


def get_binned_rows(data: TrainingSet, max_bins: int) -> tuple[Bins, DataFrame]:
    """Return a training set's bins and checkpointed binned blocks, shared by all tree learners on that set."""
    return data.once(_compute_binned_rows, max_bins)


def _compute_binned_rows(data: TrainingSet, max_bins: int) -> tuple[Bins, DataFrame]:
    bins = Bins.learn(data, max_bins)
    return bins, checkpoint_eagerly(bins.encode(data))


def _merge_into_block(chunks: list[list[np.ndarray]]) -> pa.RecordBatch:
    cells, *passthrough = map(np.concatenate, zip(*chunks))
    return to_block(
        dict(zip(_PASSTHROUGH_COLUMNS, passthrough)) | bundles.encode_bundles(cells)
    )


def _compute_grid_counts(data: TrainingSet) -> Cells:
    """Count the rows at each grid step for each numeric feature."""
    read = data.source.read

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Cells]:
        for batch in read(batches):
            for feature, values in enumerate(batch.numeric_values.T):
                steps = np.floor(
                    np.log(values + np.sqrt(values * values + 1)) * _GRID_STEPS
                ).astype(np.int64)
                yield sum_by_cell(
                    feature * _GRID_CELLS + _GRID_CELLS // 2 + steps, [None]
                )

    return as_cells(
        sum_over_partitions(data.source.table, count_partition, ["rows"]).toArrow()
    )
