"""Gradient-boosted trees (Friedman, 2001) with squared, logistic or quantile loss."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from parcelcast.functions.hashing import random_bits, uniform
from parcelcast.functions.sqltext import double_array, aliased_columns
from parcelcast.ml import bundles
from parcelcast.ml.bins import Bins, get_binned_rows
from parcelcast.ml.passes import Batch, Cells, map_blocks, sum_by_cell, summed
from parcelcast.ml.predictors import Predictor, OutputScale, Trees, build_tree_predictor
from parcelcast.ml.training_set import TrainingSet
from parcelcast.ml.tree_growth import TreeLimits, grow_trees
from parcelcast.sources.scratch import checkpoint_eagerly

LOSSES = ("squared", "logistic", "quantile")

# Each pass re-evaluates the trees since the last checkpoint. After this many, scores are checkpointed.
_TREES_PER_CHECKPOINT = 12

# Residuals are counted on an arcsinh grid: fine near 0, with a fixed relative step further out.
_RESIDUAL_UNIT = 0.01
_RESIDUAL_STEPS = 64
_RESIDUAL_CELLS = 4096

# Boosting rounds, each with one tree per model.
_BoostingRounds = Sequence[Sequence[Trees]]


@dataclass(frozen=True)
class GradientBoosting:
    """An additive ensemble of trees, each fitted to the pseudo-residuals of the previous ones.

    Each tree samples ``row_share`` of the rows, and each split samples ``entry_share`` of the features.
    ``level`` is the target quantile for the ``quantile`` loss. If ``weighted`` is false, class weights
    are ignored. Numeric features are split only at the edges of up to ``max_bins`` quantile bins.
    A leaf's residual quantile is approximate, to within 1% or 0.0001, whichever is larger.
    """

    loss: str = "squared"
    trees: int = 350
    learning_rate: float = 0.05
    max_depth: int | None = 8
    max_leaves: int | None = 31
    min_leaf_rows: int = 20
    l2: float = 0.0
    row_share: float = 1.0
    entry_share: float = 1.0
    level: float = 0.5
    weighted: bool = True
    max_bins: int = 255
    seed: int = 42

    def __post_init__(self) -> None:
        if self.loss not in LOSSES:
            raise ValueError(f"Unknown loss {self.loss!r}; choose from {LOSSES}.")

    def fit(self, data: TrainingSet) -> Predictor:
        return self.fit_variants(data, [self])[0]

    @property
    def shares_passes(self) -> bool:
        """Whether variants can be batched in :meth:`fit_variants`: small trees and no feature subsampling."""
        return bool(self.max_leaves) and self.entry_share >= 1

    @property
    def common_settings(self) -> GradientBoosting:
        """A copy of this booster with the hyperparameters that may differ between variants set to zero."""
        return replace(self, learning_rate=0.0, min_leaf_rows=0, l2=0.0, level=0.0)

    def fit_levels(self, data: TrainingSet, levels: Sequence[float]) -> list[Predictor]:
        """Fit one model per quantile level, growing their trees in the same passes over the data."""
        return self.fit_variants(data, [replace(self, level=level) for level in levels])

    def fit_variants(
        self, data: TrainingSet, variants: Sequence[GradientBoosting]
    ) -> list[Predictor]:
        """Fit one model per variant in shared passes. Variants must match this :attr:`common_settings`."""
        levels = [variant.level for variant in variants]
        (bins, binned), scale = get_binned_rows(data, self.max_bins), OutputScale.LABEL
        base_score = data.label_mean if self.weighted else data.unweighted_mean
        if self.loss == "logistic":
            scale, base_score = OutputScale.LOG_ODDS, math.log(
                base_score / (1 - base_score)
            )
        intercepts = np.full(len(levels), base_score)
        if self.loss == "quantile":
            labels = binned.select("label", "weight")
            intercepts += _compute_residual_quantiles(
                labels, lambda *_: base_score, None, levels
            )[0]
        scored = _with_initial_scores(binned, intercepts, self.weighted)
        tree_groups = self._grow(scored, bins, variants)
        tree_groups = list(tree_groups) if len(levels) > 1 else tree_groups
        return [
            build_tree_predictor(
                scored.sparkSession,
                scale,
                intercept,
                (groups[model] for groups in tree_groups),
            )
            for model, intercept in enumerate(intercepts.tolist())
        ]

    def _grow(
        self, scored: DataFrame, bins: Bins, variants: Sequence[GradientBoosting]
    ) -> Iterator[list[Trees]]:
        """Yield each model's trees in groups, each fitted on rows whose ``score`` includes all earlier groups."""
        for first_round in range(0, self.trees, _TREES_PER_CHECKPOINT):
            # The cache is backed by checkpointed rows, and is rebuilt from them if an executor is lost.
            rows, latest = (
                checkpoint_eagerly(scored) if first_round else scored
            ).persist(), ()
            try:
                for round_index in range(
                    first_round, min(first_round + _TREES_PER_CHECKPOINT, self.trees)
                ):
                    latest += (
                        self._next_trees(rows, bins, variants, latest, round_index),
                    )
            finally:
                rows.unpersist()
            groups = [Trees.concat(model_trees) for model_trees in zip(*latest)]
            scored = _with_updated_scores(rows, groups)
            yield [bins.decode(group) for group in groups]

    def _next_trees(
        self,
        rows: DataFrame,
        bins: Bins,
        variants: Sequence[GradientBoosting],
        latest: _BoostingRounds,
        round_index: int,
    ) -> list[Trees]:
        levels = [variant.level for variant in variants]
        per_tree_limits = tuple(
            (variant.min_leaf_rows, variant.l2) for variant in variants
        )
        limits = TreeLimits(
            max_depth=self.max_depth,
            max_leaves=self.max_leaves,
            min_leaf_rows=variants[0].min_leaf_rows,
            l2=variants[0].l2,
            entry_share=self.entry_share,
            by_tree=per_tree_limits if len(set(per_tree_limits)) > 1 else (),
        )
        sample = (self.row_share, self.seed, round_index)
        targets = partial(_compute_newton_targets, self.loss, levels, sample, latest)
        trees = grow_trees(
            rows,
            bins,
            targets,
            len(levels),
            limits,
            random_bits(self.seed, round_index),
        )
        values = trees.value
        if self.loss == "quantile":
            values = _compute_residual_quantiles(
                rows, partial(_predict_current_scores, latest), trees, levels
            ).sum(axis=1)
        variant_trees = zip(variants, replace(trees, value=values).apart())
        return [
            replace(tree, value=variant.learning_rate * tree.value)
            for variant, tree in variant_trees
        ]


def _with_initial_scores(
    blocks: DataFrame, intercepts: np.ndarray, weighted: bool
) -> DataFrame:
    """Add a ``score`` matrix to each block, with one column per model set to that model's intercept."""

    def init_scores(batch: Batch) -> dict:
        ones = np.ones(len(batch.label))
        return {
            "score": np.outer(ones, intercepts),
            "weight": batch.weight if weighted else ones,
        }

    return map_blocks(blocks, [*blocks.columns, "score"], init_scores)


def _with_updated_scores(blocks: DataFrame, groups: Sequence[Trees]) -> DataFrame:
    def update_scores(batch: Batch) -> dict:
        return {
            "score": batch.score
            + np.column_stack([bundles.predict(trees, batch) for trees in groups])
        }

    return map_blocks(blocks, blocks.columns, update_scores)


def _predict_current_scores(
    latest: _BoostingRounds, model: int, batch: Batch
) -> np.ndarray:
    return sum(
        (bundles.predict(trees[model], batch) for trees in latest),
        batch.score[:, model],
    )


def _compute_newton_targets(
    loss: str,
    levels: Sequence[float],
    sample: tuple[float, int, int],
    latest: _BoostingRounds,
    model: int,
    batch: Batch,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weighted negative gradient and Hessian of each row's loss."""
    scores, (subsample_rate, seed, round_index) = (
        _predict_current_scores(latest, model, batch),
        sample,
    )
    if loss == "logistic":
        prob = (1 + np.tanh(scores / 2)) / 2
        neg_gradient = batch.label - prob
        hessian = np.maximum(prob * (1 - prob), 1e-12)
    elif loss == "quantile":
        neg_gradient = levels[model] - (batch.label < scores)
        hessian = 1.0
    else:
        neg_gradient, hessian = batch.label - scores, 1.0
    weight = batch.weight
    if subsample_rate < 1:
        weight = weight * (
            uniform(random_bits(seed, batch.key), round_index) < subsample_rate
        )
    return weight * neg_gradient, weight * hessian


def _compute_residual_quantiles(
    rows: DataFrame,
    output: Callable[[int, Batch], np.ndarray | float],
    trees: Trees | None,
    levels: Sequence[float],
) -> np.ndarray:
    """Return a node-by-model matrix of residual quantiles per leaf, or over all rows if ``trees`` is None."""
    zero_cell = _RESIDUAL_CELLS // 2
    node_count = len(trees.left) if trees else 1

    def count_residuals(batch: Batch) -> Iterator[Cells]:
        for model in range(len(levels)):
            residuals = batch.label - output(model, batch)
            steps = np.rint(
                np.arcsinh(residuals / _RESIDUAL_UNIT) * _RESIDUAL_STEPS
            ).astype(int)
            leaves = model * node_count + (
                bundles.leaves(trees, model, batch) if trees else 0
            )
            cells = leaves * _RESIDUAL_CELLS + np.clip(
                zero_cell + steps, 0, _RESIDUAL_CELLS - 1
            )
            yield sum_by_cell(cells, [batch.weight])

    leaf_expr = f"cell div {_RESIDUAL_CELLS}"
    cdf_expr = "sum(weight) OVER (PARTITION BY leaf ORDER BY cell) / sum(weight) OVER (PARTITION BY leaf)"
    histogram = summed(rows, count_residuals, ["weight"]).select(
        "*", *aliased_columns(leaf=leaf_expr)
    )
    level_expr = f"{double_array(levels)}[int(leaf div {node_count})]"
    upper_tail = histogram.select("*", *aliased_columns(share=cdf_expr)).filter(
        f"share >= {level_expr}"
    )
    quantile_cells = upper_tail.groupBy("leaf").min("cell").toArrow()[1].to_numpy()
    leaves, steps = np.divmod(quantile_cells, _RESIDUAL_CELLS)
    quantiles = np.zeros(len(levels) * node_count)
    quantiles[leaves] = _RESIDUAL_UNIT * np.sinh((steps - zero_cell) / _RESIDUAL_STEPS)
    return quantiles.reshape(len(levels), -1).T
