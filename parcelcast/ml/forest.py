"""Random forests (Breiman, 2001) for price regression and binary classification."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from parcelcast.functions.hashing import poisson, random_bits, uniform
from parcelcast.ml.bins import Bins, get_binned_rows
from parcelcast.ml.passes import Batch, cached_per_batch
from parcelcast.ml.predictors import Predictor, OutputScale, Trees, build_tree_predictor
from parcelcast.ml.training_set import TrainingSet
from parcelcast.ml.tree_growth import TreeLimits, grow_trees

# Trees are grown in groups that share passes over the data. These limits cap the trees and the
# potential nodes per group, although a group with a single tree may exceed the node limit.
_TREES_PER_GROUP = 64
_NODES_PER_GROUP = 1_000_000


@dataclass(frozen=True)
class RandomForest:
    """Averages trees that are each grown on a Poisson bootstrap sample of all rows.

    Splits reduce the weighted variance, which for 0/1 labels is the Gini impurity. ``entry_share`` is
    the expected fraction of vector entries considered per split, or ``sqrt`` for the square root of their count.
    Numeric entries are split only at the boundaries of their ``max_bins`` approximate quantile bins.
    """

    trees: int = 400
    max_depth: int | None = None
    min_split_rows: int = 2
    min_leaf_rows: int = 2
    entry_share: float | str = 1.0
    max_bins: int = 255
    seed: int = 42

    def fit(self, data: TrainingSet) -> Predictor:
        max_leaves = min(
            data.row_count // self.min_leaf_rows + 1, 2 ** (self.max_depth or 62)
        )
        group_size = max(
            1, min(self.trees, _TREES_PER_GROUP, _NODES_PER_GROUP // (2 * max_leaves))
        )
        bins, binned_df = get_binned_rows(data, self.max_bins)
        tree_groups = self._grow(data, binned_df, bins, group_size)
        return build_tree_predictor(
            binned_df.sparkSession, OutputScale.LABEL, data.label_mean, tree_groups
        )

    def _grow(
        self, data: TrainingSet, binned_df: DataFrame, bins: Bins, group_size: int
    ) -> Iterator[Trees]:
        limits = TreeLimits(
            max_depth=self.max_depth,
            min_split_rows=self.min_split_rows,
            min_leaf_rows=self.min_leaf_rows,
            entry_share=(
                data.layout.width**-0.5
                if self.entry_share == "sqrt"
                else self.entry_share
            ),
        )
        for start in range(0, self.trees, group_size):
            tree_numbers = range(start, min(start + group_size, self.trees))
            targets_fn = partial(
                _compute_bootstrap_targets, data.label_mean, tree_numbers, self.seed
            )
            trees = grow_trees(
                binned_df,
                bins,
                targets_fn,
                len(tree_numbers),
                limits,
                random_bits(self.seed, start),
            )
            yield bins.decode(replace(trees, value=trees.value / self.trees))


def _compute_row_seeds(batch: Batch, seed: int) -> np.ndarray:
    return random_bits(seed, batch.key)


def _compute_bootstrap_targets(
    center: float, tree_numbers: range, seed: int, tree: int, batch: Batch
) -> tuple[np.ndarray, np.ndarray]:
    weight = batch.weight * poisson(
        1.0,
        uniform(cached_per_batch(batch, _compute_row_seeds, seed), tree_numbers[tree]),
    )
    return weight * (batch.label - center), weight
