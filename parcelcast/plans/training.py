"""Training pipeline: validate default models, tune, refit on all development rows, test and save."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from parcelcast.functions.sqltext import literal, literal_list, aliased_columns
from parcelcast.ml import catalog
from parcelcast.ml.encoder import fit_fold_encoders
from parcelcast.ml.importance import permutation_importance
from parcelcast.ml.model import (
    EncodedFolds,
    EncodedRows,
    FittedModel,
    Learner,
    Trainer,
    predict_all,
    save_models,
)
from parcelcast.ml.targets import HighValueTarget, Price, Target, Task
from parcelcast.ml.tuning import best_settings, random_search, search_winners
from parcelcast.operators import class_metrics, comparison, splits
from parcelcast.operators.binning import histogram
from parcelcast.operators.reshape import union_tagged
from parcelcast.operators.splits import Timeline
from parcelcast.plans import markdown
from parcelcast.plans.master import MASTER_TABLE, MarketContext, master_timeline
from parcelcast.plans.saved_run import MASTER_ORIGIN, SPLIT_SUMMARY, TrainedTask
from parcelcast.session import run_concurrently, map_concurrently
from parcelcast.sources.run_folder import RunFolder
from parcelcast.sources.scratch import checkpoint_eagerly
from parcelcast.sources.tables import MarketTables, fingerprint

_MODEL_KEYS = ["model_name"]


@dataclass(frozen=True)
class TrainingSettings:
    """Configuration for a training run."""

    fractions: splits.Fractions = splits.Fractions()
    budget: catalog.TrainingBudget = catalog.FULL_BUDGET
    label_quantile: float = splits.HIGH_VALUE_QUANTILE
    tuning_folds: int = 4
    backtest_folds: int = 5
    with_subsampled_boosting: bool = False
    lodging_lag: int = 0
    seed: int = 42

    def learners(self, task: Task) -> dict[str, Learner]:
        """Return the learners to compare for a task, with their default hyperparameters."""
        excluded_name = (
            None if self.with_subsampled_boosting else catalog.SUBSAMPLED_BOOSTING
        )
        names = [
            name for name in catalog.DEFAULT_LEARNERS[task] if name != excluded_name
        ]
        return {name: self.budget.learner(task, name, self.seed) for name in names}

    @property
    def tuned_names(self) -> list[str]:
        """Names of the models to tune: the forest and one booster (the subsampled one, if enabled)."""
        booster = (
            catalog.SUBSAMPLED_BOOSTING
            if self.with_subsampled_boosting
            else catalog.BOOSTING
        )
        return [catalog.FOREST, booster]


def make_target(task: Task, timeline: Timeline, label_quantile: float) -> Target:
    """Return the log price target, or the high-value label with its threshold from the train split."""
    return (
        Price()
        if task is Task.REGRESSION
        else HighValueTarget(timeline.price_threshold(label_quantile))
    )


def prepare_run(
    tables: MarketTables, run: RunFolder, settings: TrainingSettings
) -> Timeline:
    """Write the master table with split assignments, the split summary and the backtest fold plan."""
    context = MarketContext.of(tables, settings.lodging_lag)
    timeline = master_timeline(tables.transactions, context, settings.fractions)
    folds = splits.backtest_folds(timeline.row_count, settings.backtest_folds)
    split_summary_df = splits.describe_splits(timeline, None).select(
        "split_name", "row_count", "first_date", "last_date"
    )
    run.write_json(MASTER_ORIGIN, {})
    *_, split_summaries, input_fingerprints = run_concurrently(
        run.spark,
        lambda: run.write_table(MASTER_TABLE, timeline.rows),
        lambda: run.write_table(
            "backtest_fold_plan", splits.describe_folds(timeline, folds)
        ),
        lambda: {row.split_name: row.asDict() for row in split_summary_df.collect()},
        lambda: map_concurrently(run.spark, fingerprint, tables),
    )
    run.write_json(
        SPLIT_SUMMARY, [split_summaries[name] for name in splits.SPLIT_NAMES]
    )
    lineage = {
        "inputs": input_fingerprints,
        "lodging_lag": settings.lodging_lag,
        **asdict(settings.fractions),
    }
    run.write_json(MASTER_ORIGIN, lineage)
    return timeline


def encode_run_windows(timeline: Timeline, settings: TrainingSettings) -> EncodedFolds:
    """Encode the rows of every training window in a run. Both tasks share the result."""
    tuning_folds = splits.tuning_folds(timeline.development_rows, settings.tuning_folds)
    encoders = fit_fold_encoders(
        timeline, [timeline.validation_fold, timeline.test_fold, *tuning_folds]
    )
    return EncodedRows.of_folds(timeline, encoders)


def tune_models(
    timeline: Timeline,
    encoded_folds: EncodedFolds,
    target: Target,
    run: RunFolder,
    settings: TrainingSettings,
) -> tuple[DataFrame, dict[str, Learner]]:
    """Run the hyperparameter search and write its results. Return scored candidates and tuned learners."""
    task, budget = target.task, settings.budget
    tuning_folds = splits.tuning_folds(timeline.development_rows, settings.tuning_folds)
    folds = {fold: encoded_folds[fold] for fold in tuning_folds}
    scored_df = random_search(
        timeline, target, settings.tuned_names, budget, folds, settings.seed
    )
    candidates_df = run.write_table(f"{task}_tuning_candidates", scored_df)
    best_candidates_df = search_winners(candidates_df, task, budget.candidates)
    best_params = best_settings(
        run.write_table(f"{task}_tuning_results", best_candidates_df)
    )
    return candidates_df, {
        name: budget.learner(task, name, settings.seed, **best_params[name])
        for name in settings.tuned_names
    }


def train(
    timeline: Timeline,
    tasks: Sequence[Task],
    run: RunFolder,
    settings: TrainingSettings,
) -> list[DataFrame]:
    """Train tasks in a prepared run folder. Return each task's validation and test metrics by model.

    The best model is selected by its test score, so that score is slightly optimistic.
    """
    if not timeline.row_count:
        raise ValueError(
            "There is nothing to train on: no transaction has a date and a positive price."
        )
    encoded_folds = encode_run_windows(timeline, settings)

    def train_task(task: Task) -> DataFrame:
        target = make_target(task, timeline, settings.label_quantile)
        return _TrainingPipeline(
            timeline, encoded_folds, target, run, settings
        ).execute()

    return map_concurrently(run.spark, train_task, tasks)


def best_model_name(leaderboard_df: DataFrame) -> str:
    """Return the best model's name, or the first name alphabetically if no model has a score."""
    return (
        leaderboard_df.orderBy(leaderboard_df.is_best.desc(), "model_name")
        .first()
        .model_name
    )


@dataclass(frozen=True)
class _TrainingPipeline:
    """Trains, evaluates and saves the models for one task."""

    timeline: Timeline
    windows: EncodedFolds
    target: Target
    run: RunFolder
    settings: TrainingSettings

    @property
    def task(self) -> Task:
        return self.target.task

    def execute(self) -> DataFrame:
        spark = self.run.spark
        trained_task = TrainedTask(self.run, self.task)
        trained_task.mark_started()
        defaults = self.settings.learners(self.task)
        trainer = self._trainer(self.timeline.test_fold)
        # Tuning and refitting are the critical path. Run the other fits concurrently to use idle cores.
        (tuned_learners, tuned_models), (validation_metrics, untuned_models) = (
            run_concurrently(
                spark,
                lambda: self._fit_tuned(trainer),
                lambda: (
                    self._validate(defaults),
                    self._fit_untuned(trainer, defaults),
                ),
            )
        )
        models = untuned_models | tuned_models
        (predictions, test_metrics), _ = run_concurrently(
            spark,
            lambda: self._score(models, self.timeline.test_fold, "test"),
            lambda: save_models(spark, models, self.run.models_path),
        )
        best_name = best_model_name(test_metrics)
        importance_df, overview_df, _ = run_concurrently(
            spark,
            lambda: self._write_importance(models[best_name]),
            lambda: checkpoint_eagerly(
                self._overview(validation_metrics, test_metrics, best_name)
            ),
            lambda: self._write_diagnostics(
                validation_metrics, test_metrics, predictions
            ),
        )
        self.run.write_markdown(
            f"{self.task}_run", self._summary(overview_df, importance_df, best_name)
        )
        trained_task.mark_finished(
            {
                "best_model": best_name,
                "target": asdict(self.target),
                "label_quantile": self.settings.label_quantile,
                "lodging_lag": self.settings.lodging_lag,
                "settings": {
                    name: asdict(learner)
                    for name, learner in (defaults | tuned_learners).items()
                },
                "search_grids": {
                    name: self.settings.budget.grid(name) for name in defaults
                },
            }
        )
        return overview_df

    def _trainer(self, fold: splits.Fold) -> Trainer:
        return self.windows[fold].trainer(self.target)

    def _validate(self, learners: Mapping[str, Learner]) -> DataFrame:
        fold = self.timeline.validation_fold
        _, metrics_df = self._score(
            self._trainer(fold).fit_all(learners), fold, "validation"
        )
        return metrics_df

    def _fit_tuned(
        self, trainer: Trainer
    ) -> tuple[dict[str, Learner], dict[str, FittedModel]]:
        _, tuned_learners = tune_models(
            self.timeline, self.windows, self.target, self.run, self.settings
        )
        return tuned_learners, trainer.fit_all(tuned_learners)

    def _fit_untuned(
        self, trainer: Trainer, learners: Mapping[str, Learner]
    ) -> dict[str, FittedModel]:
        untuned_learners = {
            name: learners[name]
            for name in learners
            if name not in self.settings.tuned_names
        }
        return trainer.fit_all(untuned_learners)

    def _score(
        self, models: Mapping[str, FittedModel], fold: splits.Fold, split: str
    ) -> tuple[DataFrame, DataFrame]:
        """Write and return the models' predictions and ranked metrics for a split."""
        scored_df = predict_all(
            models, self.timeline.test_rows(fold), ["transaction_id"]
        )
        predictions = self.run.write_table(
            f"{self.task}_{split}_predictions", scored_df
        )
        metrics_df = self.task.metrics(predictions, _MODEL_KEYS)
        leaderboard_df = comparison.leaderboard(
            metrics_df, [], self.task.headline_metrics
        )
        return predictions, self.run.write_table(
            f"{self.task}_{split}_metrics", leaderboard_df
        )

    def _write_importance(self, model: FittedModel) -> DataFrame:
        test_df = self.timeline.test_rows(self.timeline.test_fold)
        importance_df = permutation_importance(model, test_df, seed=self.settings.seed)
        return self.run.write_table(
            f"{self.task}_permutation_importance", importance_df
        )

    def _write_diagnostics(
        self,
        validation_metrics: DataFrame,
        test_metrics: DataFrame,
        predictions: DataFrame,
    ) -> None:
        metrics_df = union_tagged(
            "split_name", {"validation": validation_metrics, "test": test_metrics}
        )
        gap_df = comparison.generalization_gap(
            metrics_df, _MODEL_KEYS, self.task.headline_metrics
        )
        tables = {"validation_against_test": gap_df}
        if isinstance(self.target, HighValueTarget):
            tables["label_balance"] = splits.describe_splits(
                self.timeline, self.target.threshold
            )
            tables["confusion_matrix"] = class_metrics.confusion_matrix(
                predictions, _MODEL_KEYS
            )
            tables["ranking_curves"] = class_metrics.ranking_curves(
                predictions, _MODEL_KEYS
            )
            tables["threshold_sweep"] = class_metrics.threshold_sweep(
                predictions, _MODEL_KEYS
            )
        else:
            residuals_df = predictions.select(
                *_MODEL_KEYS, *aliased_columns(residual="y_true - y_pred")
            )
            tables["residual_histogram"] = histogram(
                residuals_df, _MODEL_KEYS, "residual"
            )
        self.run.write_tables(tables, f"{self.task}_")

    def _overview(
        self, validation_metrics: DataFrame, test_metrics: DataFrame, best_name: str
    ) -> DataFrame:
        column_exprs = {
            "train_rows": f"{self.timeline.train_rows}L",
            "validation_rows": f"{self.timeline.validation_fold.test_rows}L",
            "test_rows": f"{self.timeline.test_fold.test_rows}L",
        }
        if isinstance(self.target, HighValueTarget):
            column_exprs["price_threshold"] = (
                f"double({literal(self.target.threshold)})"
            )
        column_exprs["is_tuned"] = (
            f"model_name IN ({literal_list(self.settings.tuned_names)})"
        )
        metric_names = [
            name for name in test_metrics.columns if name in self.task.headline_metrics
        ]
        for split in ("validation", "test"):
            column_exprs |= {
                f"{split}_{metric}": f"{split}.{metric}" for metric in metric_names
            }
        joined_df = test_metrics.alias("test").join(
            validation_metrics.alias("validation"), _MODEL_KEYS, "left"
        )
        return joined_df.select(
            *_MODEL_KEYS,
            *aliased_columns(
                column_exprs, is_best=f"model_name = {literal(best_name)}"
            ),
        )

    def _summary(
        self, overview_df: DataFrame, importance_df: DataFrame, best_name: str
    ) -> str:
        split_summary = "\n".join(
            "- {split_name}: {row_count:,} rows, {first_date} to {last_date}".format(
                **split
            )
            for split in self.run.read_json(SPLIT_SUMMARY)
        )
        sections = {
            "Winner": f"`{best_name}`, by test {self.task.lead_metric}.",
            "Splits": split_summary,
            "Models": overview_df.drop(
                "train_rows", "validation_rows", "test_rows"
            ).orderBy(*_MODEL_KEYS),
            "The winner's most important features": importance_df.orderBy(
                "importance_rank"
            ).limit(15),
        }
        return markdown.report(f"Training: {self.task}", sections)
