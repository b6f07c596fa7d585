"""Catalog of the learners that a run compares: default hyperparameters, search grids and training budgets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from parcelcast.ml.boosting import GradientBoosting
from parcelcast.ml.forest import RandomForest
from parcelcast.ml.linear import (
    Logistic,
    MedianBaseline,
    PriorBaseline,
    Ridge,
    SupportVectorClassifier,
    SupportVectorRegressor,
)
from parcelcast.ml.model import Learner
from parcelcast.ml.targets import Task

Settings = Mapping[str, Any]
Grid = Mapping[str, Sequence]

FOREST = "random_forest"
BOOSTING = "hist_gradient_boosting"
SUBSAMPLED_BOOSTING = "subsampled_boosting"

_SUBSAMPLED_LEARNER = GradientBoosting(
    trees=400,
    max_depth=6,
    max_leaves=None,
    min_leaf_rows=1,
    l2=1.0,
    row_share=0.9,
    entry_share=0.9,
)

DEFAULT_LEARNERS: Mapping[Task, Mapping[str, Learner]] = {
    Task.REGRESSION: {
        "dummy_regressor": MedianBaseline(),
        "ridge_regression": Ridge(),
        "svm_regression": SupportVectorRegressor(),
        FOREST: RandomForest(),
        BOOSTING: GradientBoosting(),
        SUBSAMPLED_BOOSTING: _SUBSAMPLED_LEARNER,
    },
    Task.CLASSIFICATION: {
        "dummy_classifier": PriorBaseline(),
        "logistic_regression": Logistic(),
        "svm_classifier": SupportVectorClassifier(),
        FOREST: RandomForest(entry_share="sqrt"),
        BOOSTING: GradientBoosting(loss="logistic"),
        SUBSAMPLED_BOOSTING: replace(
            _SUBSAMPLED_LEARNER, loss="logistic", weighted=False
        ),
    },
}

# Candidate values for each hyperparameter. None means no limit.
SEARCH_GRIDS: Mapping[str, Grid] = {
    "ridge_regression": {"alpha": (0.1, 0.5, 1.0, 5.0, 10.0)},
    "svm_regression": {"c": (0.1, 0.5, 1.0, 2.0), "epsilon": (0.01, 0.05, 0.1, 0.2)},
    "logistic_regression": {"c": (0.1, 0.5, 1.0, 2.0, 5.0)},
    "svm_classifier": {"c": (0.1, 0.5, 1.0, 2.0, 5.0)},
    FOREST: {
        "trees": (250, 400, 550),
        "max_depth": (None, 10, 20, 30),
        "min_split_rows": (2, 5, 10),
        "min_leaf_rows": (1, 2, 5),
        "entry_share": ("sqrt", 0.5, 1.0),
    },
    BOOSTING: {
        "learning_rate": (0.03, 0.05, 0.08),
        "trees": (250, 350, 500),
        "max_depth": (None, 6, 8, 10),
        "max_leaves": (15, 31, 63),
        "min_leaf_rows": (10, 20, 40),
        "l2": (0.0, 0.1, 1.0),
    },
    SUBSAMPLED_BOOSTING: {
        "trees": (250, 400, 550),
        "max_depth": (4, 6, 8),
        "learning_rate": (0.03, 0.05, 0.08),
        "row_share": (0.8, 0.9, 1.0),
        "entry_share": (0.7, 0.9, 1.0),
        "l2": (0.5, 1.0, 2.0),
    },
}


@dataclass(frozen=True)
class TrainingBudget:
    """Compute budget for training and hyperparameter search. Every budget uses all rows.

    ``settings`` overrides defaults per task and model, and ``grids`` replaces whole search grids.
    """

    candidates: int = 40
    settings: Mapping[tuple[Task, str], Settings] = field(default_factory=dict)
    grids: Mapping[str, Grid] = field(default_factory=dict)

    def learner(
        self, task: Task, name: str, seed: int = 42, **tuned_params: Any
    ) -> Learner:
        """Build the named learner with this budget's settings, overridden by any tuned hyperparameters."""
        if name not in DEFAULT_LEARNERS[task]:
            valid_names = ", ".join(DEFAULT_LEARNERS[task])
            raise ValueError(
                f"Unknown {task} model {name!r}; choose from {valid_names}."
            )
        default = DEFAULT_LEARNERS[task][name]
        seed_params = {"seed": seed} if hasattr(default, "seed") else {}
        return replace(
            default,
            **{**seed_params, **self.settings.get((task, name), {}), **tuned_params},
        )

    def grid(self, name: str) -> Grid:
        """Return the named learner's search grid, which is empty if it has nothing to tune."""
        return self.grids.get(name, SEARCH_GRIDS.get(name, {}))


_QUICK_BOOSTING = {"trees": 8, "learning_rate": 0.5, "max_depth": 4}

FULL_BUDGET = TrainingBudget()
QUICK_BUDGET = TrainingBudget(
    candidates=2,
    settings={
        (Task.REGRESSION, FOREST): {"trees": 10, "max_depth": 7},
        # Splits that sample few features are weak but cheap, so this forest is larger.
        (Task.CLASSIFICATION, FOREST): {"trees": 32, "max_depth": 10},
        **{
            (t, name): _QUICK_BOOSTING
            for t in Task
            for name in (BOOSTING, SUBSAMPLED_BOOSTING)
        },
    },
    grids={
        FOREST: {"min_split_rows": (2, 5, 10), "min_leaf_rows": (1, 2, 5)},
        BOOSTING: {
            "learning_rate": (0.4, 0.5),
            "min_leaf_rows": (10, 20, 40),
            "l2": (0.0, 0.1, 1.0),
        },
        SUBSAMPLED_BOOSTING: {
            "row_share": (0.8, 0.9, 1.0),
            "entry_share": (0.7, 0.9, 1.0),
        },
    },
)
BUDGETS = {"full": FULL_BUDGET, "quick": QUICK_BUDGET}
