"""Tests for checkpointed training data and the encodings derived from it, using synthetic sales."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from parcelcast.ml import model
from parcelcast.ml.boosting import GradientBoosting
from parcelcast.ml.encoder import FeatureEncoder
from parcelcast.ml.linear import Ridge
from parcelcast.ml.model import EncodedRows
from parcelcast.ml.targets import HighValueTarget, Price
from parcelcast.operators import reshape
from parcelcast.operators.splits import Timeline, backtest_folds
from parcelcast.plans.training import TrainingSettings, encode_run_windows
from tests.support import to_pandas, assert_same_rows, settings


@pytest.fixture(scope="module")
def timeline(spark) -> Timeline:
    """Build a sales timeline with nulls, categories that become frequent over time, and two features populated late."""
    sales = spark.range(900).selectExpr(
        "string(1000 + id) AS transaction_id",
        "date_add(DATE'2020-01-01', int(id)) AS instance_date",
        "exp(9 + id % 7 + id % 11 / 10) AS actual_worth",
        "IF(id > 700, id % 4 * 1D, NULL) AS floor",
        "IF(id % 13 = 0, NULL, id % 7 + id / 500) AS size",
        "IF(id > 700, string(id % 2), NULL) AS agent",
        "IF(id % 9 = 0, NULL, string(int(sqrt(id * 37 % 400)))) AS district",
        "string(id % 3) AS side",
    )
    return Timeline.of(sales)


@pytest.fixture
def sorted_sets(monkeypatch) -> list[int]:
    """Record the row count of each dataset that is sorted and materialized during a test."""
    prepare = model.prepared_for_passes
    row_counts = []
    monkeypatch.setattr(
        model,
        "prepared_for_passes",
        lambda *args: row_counts.append(args[1]) or prepare(*args),
    )
    return row_counts


def assert_encoded_rows_match(trainer, df) -> None:
    """Assert that the trainer's data matches the result of applying its encoder and target to ``df``."""
    actual = to_pandas(trainer.data.rows).sort_values("key")
    encoded_df = trainer.encoder.transform(df).selectExpr(
        "*", f"{trainer.target.label} AS label"
    )
    expected = to_pandas(encoded_df).sort_values("row_position")
    np.testing.assert_array_equal(actual.key, expected.row_position)
    np.testing.assert_allclose(actual.label, expected.label, rtol=1e-15)
    for column in ("numeric_values", "slots"):
        np.testing.assert_array_equal(
            np.stack(actual[column]), np.stack(expected[column])
        )


def test_tree_fit_checkpoints_only_raw_and_binned_blocks(timeline, monkeypatch):
    df, checkpointed = timeline.rows, []
    encoder = FeatureEncoder().fit(df)
    original_checkpoint = type(df).checkpoint
    monkeypatch.setattr(
        type(df),
        "checkpoint",
        lambda table: checkpointed.append(table) or original_checkpoint(table),
    )
    trainer = EncodedRows(df, encoder).trainer(Price())
    trainer.fit(GradientBoosting(trees=1, max_depth=1))
    assert [{dtype for _, dtype in table.dtypes} for table in checkpointed] == [
        {"binary"}
    ] * 2
    assert_encoded_rows_match(trainer, df)
    assert_encoded_rows_match(trainer.restricted_to(["size", "side"]), df)


def test_training_windows_share_one_materialized_dataset_with_separate_encoders(
    timeline, sorted_sets
):
    windows = encode_run_windows(timeline, TrainingSettings(tuning_folds=2))
    assert sorted_sets == [timeline.development_rows]
    assert len({window.encoder.layout for window in windows.values()}) >= 3
    for fold, window in windows.items():
        assert_encoded_rows_match(
            window.trainer(HighValueTarget(1e5)), timeline.training_rows(fold)
        )


def test_value_counts_are_preaggregated_before_unpivoting(spark):
    df = spark.range(0, 30_000, 1, 1)
    value_exprs = ["id % 3 * 1D", "IF(id % 5 = 0, NULL, 7D)"]
    subset_filters = ["id < 600", "IF(id < 300, NULL, id < 24000)"]
    assert (
        reshape._count_values_in_batches(df, value_exprs, subset_filters).count() <= 20
    )
    expected = [
        (feature, value, subset, count)
        for feature, sql in enumerate(value_exprs)
        for subset, condition in enumerate(subset_filters)
        for value, count in df.where(condition)
        .selectExpr(f"{sql} AS v")
        .groupBy("v")
        .count()
        .collect()
    ]
    assert_same_rows(
        reshape.value_counts_by_subset(df, value_exprs, subset_filters), expected
    )


@pytest.mark.parametrize("own, expected", [(None, "8000"), ("9000", "9000")])
def test_encoder_sets_huge_method_limit_unless_already_configured(spark, own, expected):
    config_key = "spark.sql.codegen.hugeMethodLimit"
    sizes_df = spark.range(5).selectExpr(
        "array(double('nan'), NULL, -0D, 0D, 3D)[int(id)] AS size"
    )
    with settings(spark, {config_key: own or "1"}):
        if not own:
            spark.conf.unset(config_key)
        (scale,) = FeatureEncoder().fit(sizes_df).scales
        assert spark.conf.get(config_key) == expected
    assert (scale.filled_count, scale.fill_value) == (2, 0)
