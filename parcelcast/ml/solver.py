"""Preconditioned L-BFGS that minimises a weighted loss plus half the squared weight norm in few passes.

Each step is one Spark aggregation that evaluates the objective and gradient at several step sizes.
Nested categories, such as buildings within areas, make the problem so ill-conditioned that plain L-BFGS
takes hundreds of steps. Every few steps, another aggregation therefore computes the full sparse Hessian.
Using it as a preconditioner reduces the step count to tens.

Solving a wide Hessian system takes tens of passes over it, each about as expensive as a step. In that
case only its factorised part preconditions the search, and the full solve is used only to check
convergence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from parcelcast.ml.gram import GramMatrix, PenalizedSystem, transposed_product
from parcelcast.ml.passes import Batch, Cells, summed_vectors
from parcelcast.ml.tiles import dot
from parcelcast.ml.training_set import TrainingSet
from parcelcast.ml.vectors import Layout
from parcelcast.session import run_concurrently

# Maps outputs and labels to each row's loss and its first and second derivatives.
Loss = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]
# The objective value and gradient at a given weight vector.
_LossAndGradient = tuple[float, np.ndarray]

_STEP_SIZES = np.array([2.0, 1.0, 0.5, 0.2, 0.05, 0.005])
_STEPS_PER_STAGE = 4
_DIRECTION_TOLERANCE = 1e-4


def minimize(
    data: TrainingSet,
    losses: Sequence[Loss],
    cost: float,
    tolerance: float,
    max_passes: int,
) -> tuple[float, np.ndarray]:
    """Return the optimal unpenalised intercept and weights, with the loss term multiplied by ``cost``.

    Each loss is optimised for one stage in turn. The last loss runs further stages until the squared
    gradient norm, in the inverse Hessian metric, is below ``tolerance / 10`` times the objective.
    """
    weights = np.concatenate([[data.label_mean], np.zeros(data.layout.width)])
    last_loss_index = len(losses) - 1
    piece_of = cached_evaluation = None
    for stage in range(max(1, max_passes // (_STEPS_PER_STAGE + 2))):
        objective = _Objective(
            data.in_tasks(),
            data.layout,
            losses[min(stage, last_loss_index)],
            cost,
            piece_of,
        )
        cached_evaluation = cached_evaluation if stage > last_loss_index else None
        weights, cached_evaluation, converged, piece_of = _run_descent_stage(
            objective,
            weights,
            cached_evaluation,
            tolerance,
            may_stop=stage >= last_loss_index,
        )
        if converged and stage >= last_loss_index:
            break
    return float(weights[0]), weights[1:]


@dataclass(frozen=True)
class _Objective:
    """The L2-penalised loss of a training set. Weights are ordered: intercept, numeric features, slots."""

    rows: DataFrame
    layout: Layout
    loss: Loss
    cost: float
    piece_of: np.ndarray | None

    def at(self, weights: np.ndarray) -> _LossAndGradient:
        """Evaluate the objective and its gradient at ``weights``."""
        values, gradients = self.along(weights, weights, np.zeros(1))
        return values[0], gradients[:, 0]

    def along(
        self, start: np.ndarray, direction: np.ndarray, step_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Evaluate the objective and gradient along ``direction``, with one gradient column per step size."""
        loss, weight_count = self.loss, len(start)

        def compute_partial_sums(batch: Batch) -> Iterator[Cells]:
            outputs = _linear_outputs(batch, start) + np.outer(
                step_sizes, _linear_outputs(batch, direction)
            )
            row_losses, row_gradients, _ = loss(outputs, batch.label)
            yield from transposed_product(batch, row_gradients * batch.weight)
            yield np.array([weight_count]), (row_losses @ batch.weight)[None]

        sums = self.cost * summed_vectors(
            self.rows, compute_partial_sums, weight_count + 1, len(step_sizes)
        )
        penalized_weights = start[:, None] + np.outer(direction, step_sizes)
        penalized_weights[0] = 0
        return (
            sums[weight_count] + (penalized_weights**2).sum(axis=0) / 2,
            sums[:weight_count] + penalized_weights,
        )

    def curvature(self, weights: np.ndarray) -> PenalizedSystem:
        """Compute the Hessian of the objective at ``weights``."""
        loss, cost = self.loss, self.cost

        def compute_row_terms(batch: Batch) -> tuple[np.ndarray, np.ndarray]:
            _, row_gradients, row_hessians = loss(
                _linear_outputs(batch, weights), batch.label
            )
            return (
                cost * batch.weight * row_hessians,
                cost * batch.weight * row_gradients,
            )

        return PenalizedSystem(
            GramMatrix(self.rows, self.layout, compute_row_terms, self.piece_of),
            penalty=1.0,
        )


def _run_descent_stage(
    objective: _Objective,
    weights: np.ndarray,
    cached_evaluation: _LossAndGradient | None,
    tolerance: float,
    *,
    may_stop: bool,
) -> tuple[np.ndarray, _LossAndGradient, bool, np.ndarray]:
    """Run one stage of L-BFGS steps with a fixed Hessian, reusing ``cached_evaluation`` if provided.

    Returns the weights, their objective value and gradient, whether they have converged, and the
    Hessian's partitioning (``piece_of``).
    """
    hessian, (value, gradient) = run_concurrently(
        objective.rows.sparkSession,
        lambda: objective.curvature(weights),
        lambda: cached_evaluation or objective.at(weights),
    )
    history = []
    solve = partial(hessian.solve, tolerance=_DIRECTION_TOLERANCE)
    is_wide = not hessian.has_only_hubs
    for step in range(_STEPS_PER_STAGE):
        direction = _lbfgs_direction(
            gradient, history, hessian.estimate if is_wide else solve
        )
        min_decrease = tolerance / 10 * value
        if is_wide and may_stop and -dot(direction, gradient) <= min_decrease:
            direction = _lbfgs_direction(gradient, history, solve)
        if -dot(direction, gradient) <= min_decrease:
            return weights, (value, gradient), True, hessian.piece_of
        values, gradients = objective.along(weights, direction, _STEP_SIZES)
        best_index = values.argmin()
        if not values[best_index] < value:
            # The line search failed. Recomputing the Hessian may help, unless it was just computed.
            return weights, (value, gradient), step == 0, hessian.piece_of
        weight_delta = _STEP_SIZES[best_index] * direction
        gradient_delta = gradients[:, best_index] - gradient
        if dot(weight_delta, gradient_delta) > 0:
            history.append((weight_delta, gradient_delta))
        weights, value, gradient = (
            weights + weight_delta,
            values[best_index],
            gradients[:, best_index],
        )
    return weights, (value, gradient), False, hessian.piece_of


def _lbfgs_direction(
    gradient: np.ndarray,
    history: Sequence[tuple],
    precondition: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Compute the L-BFGS search direction from a history of (weight delta, gradient delta) pairs."""
    if not history:
        return -precondition(gradient)
    weight_delta, gradient_delta = history[-1]
    alpha = dot(weight_delta, gradient) / dot(weight_delta, gradient_delta)
    direction = _lbfgs_direction(
        gradient - alpha * gradient_delta, history[:-1], precondition
    )
    return (
        direction
        - (alpha + dot(gradient_delta, direction) / dot(weight_delta, gradient_delta))
        * weight_delta
    )


def _linear_outputs(batch: Batch, weights: np.ndarray) -> np.ndarray:
    (intercept,), numeric_weights, slot_weights = np.split(
        weights, [1, 1 + batch.numeric_values.shape[1]]
    )
    return (
        intercept
        + batch.numeric_values @ numeric_weights
        + slot_weights[batch.slots].sum(axis=1)
    )
