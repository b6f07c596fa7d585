"""Constant baselines and the four linear models.

The iterative models minimise half the sum of squared weights plus ``c`` times the weighted sum of their
losses. The intercept is never penalised, and the encoded features are not rescaled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np

from parcelcast.ml.gram import PenalizedSystem
from parcelcast.ml.predictors import LinearPredictor, OutputScale
from parcelcast.ml.solver import Loss, minimize
from parcelcast.ml.training_set import TrainingSet
from parcelcast.operators.quantiles import overall_quantile

# Ridge stops when its gradient has shrunk by this factor, which is close to the limit of double precision.
_RIDGE_TOLERANCE = 1e-13


class Baseline:
    """Base class for learners that ignore the features."""


@dataclass(frozen=True)
class MedianBaseline(Baseline):
    """Predicts the exact median label."""

    def fit(self, data: TrainingSet) -> LinearPredictor:
        return LinearPredictor(
            OutputScale.LABEL, overall_quantile(data.labels, "label", 0.5)
        )


@dataclass(frozen=True)
class PriorBaseline(Baseline):
    """Predicts the unweighted positive rate, and therefore the majority class."""

    def fit(self, data: TrainingSet) -> LinearPredictor:
        return LinearPredictor(OutputScale.LABEL, data.unweighted_mean)


@dataclass(frozen=True)
class Ridge:
    """Minimises the sum of squared errors plus ``alpha`` times the sum of squared weights."""

    alpha: float = 1.0

    def fit(self, data: TrainingSet) -> LinearPredictor:
        gram = data.equations.gram()
        system = PenalizedSystem(gram, self.alpha, data.entries)
        weights = system.solve(gram.right_side[data.entries], _RIDGE_TOLERANCE)
        return LinearPredictor(OutputScale.LABEL, float(weights[0]), weights[1:])


@dataclass(frozen=True)
class _IterativeLearner:
    c: float = 1.0
    tolerance: float = 1e-3
    max_passes: int = 20_000

    def solve(
        self, data: TrainingSet, scale: OutputScale, *losses: Loss
    ) -> LinearPredictor:
        return LinearPredictor(
            scale, *minimize(data, losses, self.c, self.tolerance, self.max_passes)
        )


@dataclass(frozen=True)
class Logistic(_IterativeLearner):
    """Logistic regression. Fits the same model as Spark ML's estimator in a tenth of the passes."""

    tolerance: float = 1e-5

    def fit(self, data: TrainingSet) -> LinearPredictor:
        return self.solve(data, OutputScale.LOG_ODDS, _log_loss)


@dataclass(frozen=True)
class SupportVectorRegressor(_IterativeLearner):
    """Linear SVR with epsilon-insensitive loss: only the error in excess of ``epsilon`` is penalised."""

    epsilon: float = 0.1

    def fit(self, data: TrainingSet) -> LinearPredictor:
        # The loss is non-differentiable at two points, so smooth it and reduce the smoothing at each stage.
        widths = data.label_deviation / 5.0 ** np.arange(1, 5)
        return self.solve(
            data,
            OutputScale.LABEL,
            *(partial(_epsilon_insensitive_loss, self.epsilon, w) for w in widths),
        )


@dataclass(frozen=True)
class SupportVectorClassifier(_IterativeLearner):
    """Linear SVM classifier with squared hinge loss."""

    def fit(self, data: TrainingSet) -> LinearPredictor:
        return self.solve(data, OutputScale.MARGIN, _squared_hinge_loss)


def _log_loss(output: np.ndarray, label: np.ndarray):
    probability = (1 + np.tanh(output / 2)) / 2
    return (
        np.logaddexp(0, output) - label * output,
        probability - label,
        probability * (1 - probability),
    )


def _epsilon_insensitive_loss(
    epsilon: float, width: float, output: np.ndarray, label: np.ndarray
):
    """Compute max(0, |e| - epsilon) as (|e - epsilon| + |e + epsilon|) / 2 - epsilon, with each |.| smoothed."""
    distances = np.stack([output - label - epsilon, output - label + epsilon])
    smooth_abs = np.sqrt(distances**2 + width**2)
    gradients = distances / smooth_abs
    hessians = width**2 / (smooth_abs * smooth_abs * smooth_abs)
    return (
        smooth_abs.mean(axis=0) - epsilon,
        gradients.mean(axis=0),
        hessians.mean(axis=0),
    )


def _squared_hinge_loss(output: np.ndarray, label: np.ndarray):
    signed_label = 2 * label - 1
    hinge = np.maximum(0, 1 - signed_label * output)
    return hinge**2, -2 * signed_label * hinge, 2.0 * (hinge > 0)
