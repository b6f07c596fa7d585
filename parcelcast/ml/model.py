"""Fit, apply, save and load complete models, each bundling an encoder, a predictor and a target."""

from __future__ import annotations

from collections import ChainMap, defaultdict
from collections.abc import Collection, Mapping, Sequence
from copy import copy
from dataclasses import asdict, dataclass, replace
from itertools import batched
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from parcelcast.functions.sqltext import literal, quoted
from parcelcast.ml.boosting import GradientBoosting
from parcelcast.ml.encoder import Encoders, FeatureEncoder, FeatureEncoderModel
from parcelcast.ml.linear import Baseline
from parcelcast.ml.passes import Batch, map_blocks
from parcelcast.ml.predictors import (
    LinearPredictor,
    Predictor,
    OutputScale,
    predictor_from_parameters,
)
from parcelcast.ml.scaling import scale_matrix
from parcelcast.ml.targets import HighValueTarget, Price, Target, Task
from parcelcast.ml.training_set import Source, TrainingSet, prepared_for_passes
from parcelcast.operators.reshape import union_all
from parcelcast.operators.splits import Fold, Timeline
from parcelcast.session import get_fit_semaphore, map_concurrently
from parcelcast.sources import files
from parcelcast.sources.scratch import checkpoint_eagerly

_TARGET_BY_TASK = {
    target_cls.task: target_cls for target_cls in (Price, HighValueTarget)
}
# Limit how many boosters share training passes, since each adds a score to every cached row.
_BOOSTERS_PER_FIT = 4


class Learner(Protocol):
    """A dataclass of hyperparameters that can fit a predictor to encoded rows."""

    def fit(self, data: TrainingSet) -> Predictor: ...


@dataclass(frozen=True)
class FittedModel:
    """The target, encoder and predictor needed to score rows of the master table."""

    target: Target
    encoder: FeatureEncoderModel
    predictor: Predictor

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``y_true``, ``y_pred`` and ``y_score``. No row is dropped and no prediction is null."""
        return predict_all({"": self}, rows, rows.columns).drop("model_name")

    def save(self, path: str) -> None:
        """Save the model under ``path``. The metadata file is written last as a completion marker."""
        spark = self.encoder.vocabulary.sparkSession
        self.predictor.parameters(spark).write.parquet(
            f"{path}/parameters", "overwrite"
        )
        self.encoder.save(path)
        metadata = {
            "task": self.target.task,
            "target": asdict(self.target),
            "scale": self.predictor.scale,
            "intercept": self.predictor.intercept,
        }
        files.write_json(spark, f"{path}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedModel:
        """Load a saved model from ``path``."""
        metadata = files.read_json(spark, f"{path}/model.json")
        parameters_df = spark.read.parquet(f"{path}/parameters")
        predictor = predictor_from_parameters(
            OutputScale(metadata["scale"]), metadata["intercept"], parameters_df
        )
        target = _TARGET_BY_TASK[Task(metadata["task"])](**metadata["target"])
        return cls(target, FeatureEncoderModel.load(spark, path), predictor)


class EncodedRows:
    """Training rows, encoded and checkpointed once for reuse across targets, feature sets and learners.

    The rows need a unique ``row_position``, which is the key for resampling. If provided, ``encoder``
    must have been fitted on the same rows. Passing ``row_count`` avoids a count job.
    """

    def __init__(
        self,
        train: DataFrame,
        encoder: FeatureEncoderModel | None = None,
        row_count: int | None = None,
    ):
        self.encoder = encoder or FeatureEncoder().fit(train)
        self._train = train
        self._row_count = train.count() if row_count is None else row_count
        unscaled_df = self.encoder.unscaled(train).selectExpr(
            "row_position AS key",
            "double(actual_worth) AS price",
            "numeric_values",
            "slots",
        )
        prepared_df = prepared_for_passes(
            unscaled_df, self._row_count, self.encoder.layout
        )
        self._source = Source(
            checkpoint_eagerly(map_blocks(prepared_df, prepared_df.columns))
        )

    @classmethod
    def of_fold(
        cls, timeline: Timeline, fold: Fold, encoder: FeatureEncoderModel | None = None
    ) -> EncodedRows:
        """Encode the training rows of a fold."""
        return cls(timeline.training_rows(fold), encoder, fold.train_rows)

    @classmethod
    def of_folds(cls, timeline: Timeline, encoders: Encoders) -> EncodedFolds:
        """Encode each fold's training rows with its encoder. Only the largest is sorted and checkpointed."""
        if not encoders:
            return {}
        largest_fold = max(encoders, key=lambda fold: fold.train_rows)
        largest_encoded = cls.of_fold(timeline, largest_fold, encoders[largest_fold])

        def encode_fold(fold: Fold) -> EncodedRows:
            if fold == largest_fold:
                return largest_encoded
            return largest_encoded._first(
                timeline.training_rows(fold), encoders[fold], fold.train_rows
            )

        return dict(
            zip(
                encoders,
                map_concurrently(timeline.rows.sparkSession, encode_fold, encoders),
            )
        )

    def _first(
        self, train: DataFrame, encoder: FeatureEncoderModel, row_count: int
    ) -> EncodedRows:
        """Return the first ``row_count`` rows, re-encoded with an encoder fitted on only those rows."""
        slot_mapping = encoder.slots_for(
            self.encoder.restricted_to(encoder.feature_names)
        )

        def filter_rows(batch: Batch) -> dict:
            indices = np.flatnonzero(batch.key < row_count)
            return {
                name: values.T.take(indices, axis=-1).T
                for name, values in vars(batch).items()
            }

        subset = copy(self)
        subset.encoder, subset._train, subset._row_count = encoder, train, row_count
        select_features = self.encoder.narrowing(encoder.feature_names)
        subset._source = self._source.changed(
            row_count,
            filter_rows,
            select_features,
            lambda b: {"slots": slot_mapping[b.slots]},
        )
        return subset

    def trainer(self, target: Target) -> Trainer:
        """Create a trainer for ``target`` on these rows."""
        scalers = self.encoder.scales
        label_fn = target.labelling()

        def label_and_scale(batch: Batch) -> dict:
            numeric_values = scale_matrix(scalers, batch.numeric_values)
            return {"label": label_fn(batch.price), "numeric_values": numeric_values}

        data = TrainingSet.of(
            self._train.selectExpr(f"double({target.label}) AS label"),
            self.encoder.layout,
            balance_classes=isinstance(target, HighValueTarget),
            source=self._source.changed(self._row_count, label_and_scale),
        )
        return Trainer(target, self.encoder, data)


EncodedFolds = Mapping[Fold, EncodedRows]


@dataclass(frozen=True)
class Trainer:
    """Fits learners to one target on one set of encoded rows."""

    target: Target
    encoder: FeatureEncoderModel
    data: TrainingSet

    def restricted_to(self, features: Collection[str]) -> Trainer:
        """Return a trainer for a feature subset, reusing this trainer's rows and normal equations."""
        if all(name in features for name in self.encoder.feature_names):
            return self
        encoder = self.encoder.restricted_to(features)
        source = self.data.source.changed(
            self.data.row_count, self.encoder.narrowing(features)
        )
        widths = [1] * (1 + self.data.layout.numeric_count) + list(
            self.data.layout.slot_counts
        )
        feature_mask = [
            True,
            *(name in features for name in self.encoder.feature_names),
        ]
        entries = self.data.entries[np.repeat(feature_mask, widths)]
        data = replace(self.data, source=source, layout=encoder.layout, entries=entries)
        return Trainer(self.target, encoder, data)

    def fit(self, learner: Learner) -> FittedModel:
        """Fit one learner. Falls back to the mean label if the labels or all required features are constant."""
        if self.data.label_deviation and (
            self.data.layout.varies or isinstance(learner, Baseline)
        ):
            with get_fit_semaphore(self.data.labels.sparkSession):
                predictor = learner.fit(self.data)
        else:
            predictor = LinearPredictor(OutputScale.LABEL, self.data.label_mean)
        return FittedModel(self.target, self.encoder, predictor)

    def fit_all(self, learners: Mapping[str, Learner]) -> dict[str, FittedModel]:
        """Fit several learners concurrently. Boosters share passes when that does not change the models."""
        variants_by_settings = defaultdict(list)
        standalone_groups = []
        for name, learner in learners.items():
            if isinstance(learner, GradientBoosting) and learner.shares_passes:
                variants_by_settings[learner.common_settings].append((name, learner))
            else:
                standalone_groups.append({name: learner})
        shared_groups = [
            dict(chunk)
            for variants in variants_by_settings.values()
            for chunk in batched(variants, _BOOSTERS_PER_FIT)
        ]
        # Submit boosters first, since they need the most sequential passes.
        models = ChainMap(
            *map_concurrently(
                self.data.labels.sparkSession,
                self._fit_group,
                shared_groups + standalone_groups,
            )
        )
        return {name: models[name] for name in learners}

    def _fit_group(self, learners: Mapping[str, Learner]) -> dict[str, FittedModel]:
        """Fit one learner, or several variants of one booster."""
        variants = list(learners.values())
        if len(variants) == 1 or not (
            self.data.label_deviation and self.data.layout.varies
        ):
            return {name: self.fit(learner) for name, learner in learners.items()}
        with get_fit_semaphore(self.data.labels.sparkSession):
            predictors = variants[0].fit_variants(self.data, variants)
        return {
            name: FittedModel(self.target, self.encoder, predictor)
            for name, predictor in zip(learners, predictors)
        }

    def fit_levels(
        self, booster: GradientBoosting, levels: Mapping[str, float]
    ) -> dict[str, FittedModel]:
        """Fit a booster at each named quantile level, sharing passes when that does not change the models."""
        if not (
            levels
            and booster.shares_passes
            and self.data.label_deviation
            and self.data.layout.varies
        ):
            return self.fit_all(
                {name: replace(booster, level=level) for name, level in levels.items()}
            )
        with get_fit_semaphore(self.data.labels.sparkSession):
            predictors = booster.fit_levels(self.data, list(levels.values()))
        return {
            name: FittedModel(self.target, self.encoder, predictor)
            for name, predictor in zip(levels, predictors)
        }


def predict_all(
    models: Mapping[str, FittedModel], rows: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``model_name``, the ``keep`` columns, ``y_true``, ``y_pred`` and ``y_score`` per model and row.

    The input is scanned and encoded once per distinct encoder.
    """
    models_by_encoder = defaultdict(dict)
    for name, model in models.items():
        models_by_encoder[model.encoder.uid][name] = model
    return union_all(
        predict_encoded(group, next(iter(group.values())).encoder.transform(rows), keep)
        for group in models_by_encoder.values()
    )


def predict_encoded(
    models: Mapping[str, FittedModel], encoded_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`predict_all`, for rows already transformed by the models' shared encoder."""
    prediction_structs = []
    for index, (name, model) in enumerate(models.items()):
        encoded_df = model.predictor.with_output(
            encoded_df, model.encoder.layout, f"_output_{index}"
        )
        fields = {
            "model_name": literal(name),
            "y_true": model.target.truth,
            **model.target.verdict(f"_output_{index}", model.predictor.scale),
        }
        prediction_structs.append(
            f"struct({', '.join(f'{sql} AS {key}' for key, sql in fields.items())})"
        )
    exploded_df = encoded_df.selectExpr(
        *map(quoted, keep), f"inline(array({', '.join(prediction_structs)}))"
    )
    return exploded_df.selectExpr("model_name", "* EXCEPT (model_name)")


def model_path(folder: str, task: Task, name: str) -> str:
    """Return the path of a model within ``folder``."""
    return f"{folder}/{task}_{name}"


def save_models(
    spark: SparkSession, models: Mapping[str, FittedModel], folder: str
) -> None:
    """Save each model under its task and name."""

    def save_model(name: str) -> None:
        models[name].save(model_path(folder, models[name].target.task, name))

    map_concurrently(spark, save_model, models)


def load_models(spark: SparkSession, folder: str, task: Task) -> dict[str, FittedModel]:
    """Load all models saved for ``task`` in ``folder``, keyed by name."""
    prefix = f"{task}_"
    names = [
        n.removeprefix(prefix)
        for n in files.list_child_names(spark, folder)
        if n.startswith(prefix)
    ]
    if not names:
        raise FileNotFoundError(f"No saved {task} models in {folder}.")
    paths = [model_path(folder, task, name) for name in names]
    return dict(
        zip(names, map_concurrently(spark, lambda p: FittedModel.load(spark, p), paths))
    )
