"""Feature encoding, with all statistics fitted on the training rows only.

A row's feature vector is its scaled numeric features followed by one 0/1 entry per vocabulary slot.
It is stored as two arrays, ``numeric_values`` and ``slots``, whose size does not grow with the vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession

from parcelcast.functions.sqltext import (
    constant_literal,
    literal,
    aliased_columns,
    quoted,
)
from parcelcast.ml.features import feature_family, is_categorical, select_model_features
from parcelcast.ml.passes import Batch
from parcelcast.ml.scaling import (
    NumericScaler,
    fit_scalers,
    raw_values_sql,
    scaled_values_sql,
)
from parcelcast.ml.vectors import NO_SLOT, Layout
from parcelcast.ml.vocabulary import VOCABULARY_SCHEMA, SlotRange, fit_vocabularies
from parcelcast.operators.columns import category_sql
from parcelcast.operators.lookup import Lookup
from parcelcast.operators.splits import Fold, Timeline
from parcelcast.session import run_concurrently, set_codegen_method_limit
from parcelcast.sources import files


class FeatureEncoder(Estimator):
    """Fits numeric scalers and a categorical vocabulary. Features that are all null in training are ignored.

    ``features`` defaults to all columns of the master table that do not leak the target.
    """

    def __init__(
        self,
        features: Sequence[str] | None = None,
        clip: tuple[float, float] = (0.01, 0.99),
        min_level_rows: int = 15,
    ):
        super().__init__()
        self.features = features
        self.clip = clip
        self.min_level_rows = min_level_rows

    def _fit(self, dataset: DataFrame) -> FeatureEncoderModel:
        return self.fit_each(dataset, ["true"])[0]

    def fit_each(
        self, df: DataFrame, conditions: Sequence[str]
    ) -> list[FeatureEncoderModel]:
        """Fit one encoder per SQL condition on the matching rows, at the cost of a single fit."""
        set_codegen_method_limit(df.sparkSession)
        features = (
            select_model_features(df.columns)
            if self.features is None
            else self.features
        )
        categorical_cols = [name for name in features if is_categorical(df, name)]
        numeric_cols = [name for name in features if name not in categorical_cols]
        scaler_sets, vocabularies = run_concurrently(
            df.sparkSession,
            lambda: fit_scalers(df, numeric_cols, conditions, self.clip),
            lambda: fit_vocabularies(
                df, categorical_cols, conditions, self.min_level_rows
            ),
        )
        return [
            FeatureEncoderModel(scalers, *vocab)
            for scalers, vocab in zip(scaler_sets, vocabularies)
        ]


class FeatureEncoderModel(Model):
    """Adds ``numeric_values`` and ``slots``, the one-hot index of each categorical feature.

    A rare or unseen level maps to its feature's rare slot, or to ``NO_SLOT`` if there is none.
    """

    def __init__(
        self,
        scales: Sequence[NumericScaler],
        ranges: Sequence[SlotRange],
        vocabulary: DataFrame,
    ):
        super().__init__()
        self.scales = list(scales)
        self.ranges = list(ranges)
        self.vocabulary = vocabulary

    @property
    def feature_names(self) -> list[str]:
        """Names of the features observed in training, in the order of the two output arrays."""
        return [feature.feature_name for feature in (*self.scales, *self.ranges)]

    @property
    def layout(self) -> Layout:
        is_non_constant = tuple(
            scaler.clip_low < scaler.clip_high for scaler in self.scales
        )
        return Layout(
            is_non_constant, tuple(slot_range.slot_count for slot_range in self.ranges)
        )

    def restricted_to(self, features: Collection[str]) -> FeatureEncoderModel:
        """Return an encoder for a subset of features. Each is fitted independently, so this equals a refit."""
        scales = [scaler for scaler in self.scales if scaler.feature_name in features]
        ranges = [
            slot_range
            for slot_range in self.ranges
            if slot_range.feature_name in features
        ]
        return FeatureEncoderModel(scales, ranges, self.vocabulary)

    def narrow(self, encoded_df: DataFrame, features: Collection[str]) -> DataFrame:
        """Project rows encoded by this encoder to the output that ``restricted_to(features)`` would give."""
        numeric_exprs = [
            f"numeric_values[{i}]"
            for i, s in enumerate(self.scales)
            if s.feature_name in features
        ]
        slot_exprs, dropped_slots = [], 0
        for index, slot_range in enumerate(self.ranges):
            if slot_range.feature_name in features:
                slot_exprs.append(
                    f"greatest(slots[{index}] - {dropped_slots}, {NO_SLOT})"
                )
            else:
                dropped_slots += slot_range.slot_count
        return encoded_df.selectExpr(
            "* EXCEPT (numeric_values, slots)",
            f"cast(array({', '.join(numeric_exprs)}) AS array<double>) AS numeric_values",
            f"cast(array({', '.join(slot_exprs)}) AS array<int>) AS slots",
        )

    def narrowing(self, features: Collection[str]) -> Callable[[Batch], dict]:
        """Return a function that applies the :meth:`narrow` projection to the two arrays of a batch."""
        numeric_indices = [
            index
            for index, scaler in enumerate(self.scales)
            if scaler.feature_name in features
        ]
        is_selected = np.array(
            [slot_range.feature_name in features for slot_range in self.ranges], bool
        )
        dropped_slots = (
            np.where(is_selected, 0, self.layout.slot_counts)
            .cumsum()[is_selected]
            .astype(np.int32)
        )
        return lambda batch: {
            "numeric_values": batch.numeric_values[:, numeric_indices],
            "slots": np.maximum(batch.slots[:, is_selected] - dropped_slots, NO_SLOT),
        }

    def slots_for(self, other: FeatureEncoderModel) -> np.ndarray:
        """Map each slot of ``other``, fitted on the same features and a superset of the rows, to a slot here.

        A level that is rare in the superset is also rare in the subset, so no slot has to be split.
        """
        self_df, other_df = (
            encoder.vocabulary.filter("NOT is_rare").select(
                "feature_name", "level_name", "slot_number"
            )
            for encoder in (self, other)
        )
        joined_df = self_df.join(
            other_df.toDF("feature_name", "level_name", "later"),
            ["feature_name", "level_name"],
        )
        self_slots, other_slots = (
            c.to_numpy() for c in joined_df.select("slot_number", "later").toArrow()
        )
        mappings, offset = [np.zeros(0, np.int32)], 0
        for self_range, other_range in zip(self.ranges, other.ranges, strict=True):
            fallback_slot = (
                offset + self_range.slot_count - 1 if self_range.has_rare else NO_SLOT
            )
            mappings.append(np.full(other_range.slot_count, fallback_slot, np.int32))
            mask = (self_slots >= self_range.first_slot) & (
                self_slots < self_range.first_slot + self_range.slot_count
            )
            mappings[-1][other_slots[mask] - other_range.first_slot] = (
                self_slots[mask] - self_range.first_slot + offset
            )
            offset += self_range.slot_count
        return np.concatenate(mappings)

    def unscaled(self, dataset: DataFrame) -> DataFrame:
        """Encode like ``transform``, but leave ``numeric_values`` unscaled."""
        return self._with_arrays(dataset, raw_values_sql(self.scales))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._with_arrays(dataset, scaled_values_sql(self.scales))

    def _with_arrays(self, dataset: DataFrame, numeric_values_expr: str) -> DataFrame:
        set_codegen_method_limit(dataset.sparkSession)
        # Hotel column names are data-dependent, so another dataset may lack some. Add those as nulls.
        missing_cols = set(self.feature_names) - set(dataset.columns)
        null_cols = {
            name: "double(NULL)"
            for name in missing_cols
            if feature_family(name) == "hotel"
        }
        joined_df = dataset.select("*", *aliased_columns(null_cols))
        slot_exprs = []
        offset = 0
        shifts, fallbacks = [], []
        for index, slot_range in enumerate(self.ranges):
            level_expr = category_sql(slot_range.feature_name)
            if slot_range.levels is None:
                slot_expr = f"_slot_{index}"
                joined_df = self._with_slot(joined_df, slot_range, slot_expr)
            else:
                slot_expr = f"try_element_at({constant_literal(slot_range.levels, 'map<string, int>')}, {level_expr})"
            slot_exprs.append(slot_expr)
            shifts.append(slot_range.first_slot - offset)
            fallbacks.append(
                offset + slot_range.slot_count - 1 if slot_range.has_rare else NO_SLOT
            )
            offset += slot_range.slot_count
        # As in scaled_values_sql, loop with transform() to avoid generating a method too large for the JVM to compile.
        shift_expr, fallback_expr = (
            f"{constant_literal(values, 'array<int>')}[i]"
            for values in (shifts, fallbacks)
        )
        raw_slots_expr = f"cast(array({', '.join(slot_exprs)}) AS array<int>)"
        return joined_df.selectExpr(
            *map(quoted, dataset.columns),
            f"{numeric_values_expr} AS numeric_values",
            f"transform({raw_slots_expr}, (slot, i) -> coalesce(slot - {shift_expr}, {fallback_expr})) AS slots",
        )

    def _with_slot(
        self, df: DataFrame, slot_range: SlotRange, output_col: str
    ) -> DataFrame:
        """Join a large vocabulary to look up slots, using its training counts to identify skewed keys."""
        levels_df = self.vocabulary.filter(
            f"feature_name = {literal(slot_range.feature_name)} AND NOT is_rare"
        )
        lookup_df = levels_df.selectExpr("level_name", f"slot_number AS {output_col}")
        lookup = Lookup.of_known_size(
            lookup_df, ["level_name"], slot_range.slot_count, slot_range.text_bytes
        )
        counts_df = levels_df.select("level_name", "train_rows")
        return lookup.attach(
            df, on=[category_sql(slot_range.feature_name)], key_counts=counts_df
        )

    def save(self, path: str) -> None:
        """Save the encoder under ``path``."""
        self.vocabulary.write.mode("overwrite").parquet(f"{path}/vocabulary")
        state = {
            "uid": self.uid,
            "scales": [asdict(scaler) for scaler in self.scales],
            "ranges": [asdict(slot_range) for slot_range in self.ranges],
        }
        files.write_json(self.vocabulary.sparkSession, f"{path}/encoder.json", state)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureEncoderModel:
        """Load a saved encoder, preserving its ``uid``."""
        state = files.read_json(spark, f"{path}/encoder.json")
        encoder = cls(
            [NumericScaler(**scaler) for scaler in state["scales"]],
            [SlotRange(**slot_range) for slot_range in state["ranges"]],
            spark.read.schema(VOCABULARY_SCHEMA).parquet(f"{path}/vocabulary"),
        )
        return encoder._resetUid(state["uid"])


Encoders = Mapping[Fold, FeatureEncoderModel]


def fit_fold_encoders(timeline: Timeline, folds: Sequence[Fold]) -> Encoders:
    """Fit one encoder per fold on that fold's training rows."""
    if not folds:
        return {}
    largest_train_df = timeline.training_rows(
        max(folds, key=lambda fold: fold.train_rows)
    )
    conditions = [f"row_position < {fold.train_rows}" for fold in folds]
    return dict(zip(folds, FeatureEncoder().fit_each(largest_train_df, conditions)))
