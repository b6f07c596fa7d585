"""The regression and classification tasks and their target definitions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import StrEnum

import numpy as np
from pyspark.sql import DataFrame

from parcelcast.functions.measures import logistic
from parcelcast.ml.predictors import OutputScale
from parcelcast.operators.class_metrics import classification_metrics
from parcelcast.operators.price_metrics import regression_metrics
from parcelcast.operators.splits import high_value_label_sql


class Task(StrEnum):
    """The prediction task: price regression or high-value classification."""

    REGRESSION = "regression"
    CLASSIFICATION = "classification"

    @property
    def headline_metrics(self) -> tuple[str, str, str]:
        """The metrics shown in reports. The first is used for model selection."""
        return (
            ("rmse", "mae", "r2")
            if self is Task.REGRESSION
            else ("roc_auc", "f1", "accuracy")
        )

    @property
    def lead_metric(self) -> str:
        return self.headline_metrics[0]

    def metrics(self, predictions: DataFrame, by: Sequence[str]) -> DataFrame:
        """Compute all of the task's metrics for each group of predictions."""
        metrics_fn = (
            regression_metrics if self is Task.REGRESSION else classification_metrics
        )
        return metrics_fn(predictions, by)


@dataclass(frozen=True)
class Price:
    """Regression target: ln(1 + price), or the raw price if ``log`` is false. No bias correction is applied."""

    log: bool = True

    task = Task.REGRESSION
    truth = "actual_worth"

    @property
    def label(self) -> str:
        return f"log1p({self.truth})" if self.log else self.truth

    def labelling(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that computes ``label`` from an array of prices."""
        return np.log1p if self.log else np.asarray

    def verdict(self, output: str, scale: OutputScale) -> dict[str, str]:
        """Return SQL expressions that derive ``y_pred`` and ``y_score`` from a predictor's output."""
        return {
            "y_pred": f"expm1({output})" if self.log else output,
            "y_score": "double(NULL)",
        }


@dataclass(frozen=True)
class HighValueTarget:
    """Binary target: whether the price is at or above a threshold. Rows are weighted to balance the classes."""

    threshold: float | None

    task = Task.CLASSIFICATION

    @property
    def truth(self) -> str:
        return high_value_label_sql(self.threshold)

    @property
    def label(self) -> str:
        return self.truth

    def labelling(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that computes ``label`` from an array of prices."""
        threshold = np.nan if self.threshold is None else self.threshold
        return lambda prices: 1.0 * (prices >= threshold)

    def verdict(self, output: str, scale: OutputScale) -> dict[str, str]:
        """Return SQL for ``y_pred`` and ``y_score``. The score is a probability if available, else the margin."""
        score, cutoff = {
            OutputScale.LABEL: (f"least(greatest({output}, 0D), 1D)", 0.5),
            OutputScale.LOG_ODDS: (logistic(output), 0.5),
            OutputScale.MARGIN: (output, 0),
        }[scale]
        return {"y_pred": f"int({score} > {cutoff}D)", "y_score": score}


Target = Price | HighValueTarget
