"""Compare each learner with a dense, single-machine reference implementation on a small dataset."""

from __future__ import annotations

import time
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegression

from parcelcast import limits
from parcelcast.ml import boosting, gram, linear, training_set, tree_growth
from parcelcast.ml.boosting import GradientBoosting
from parcelcast.ml.catalog import DEFAULT_LEARNERS, FULL_BUDGET
from parcelcast.ml.forest import RandomForest
from parcelcast.ml.model import (
    EncodedRows,
    Trainer,
    load_models,
    predict_all,
    save_models,
)
from parcelcast.ml.targets import HighValueTarget, Price, Task
from parcelcast.ml.training_set import TrainingSet
from parcelcast.ml.vectors import Layout, matrix_to_list_array, with_feature_vectors
from parcelcast.operators.reshape import create_local_df
from parcelcast.session import map_concurrently
from tests.support import to_pandas, assert_same_rows, settings


@pytest.fixture(scope="module")
def rows(spark):
    """Generate synthetic sales whose log price depends on size and district but no other feature."""
    rng, row_count = np.random.default_rng(11), 1500
    size = rng.integers(1, 30, row_count)
    district = rng.zipf(1.5, row_count) % 25
    log_prices = (
        12 + 0.08 * size + np.sin(district) + 0.2 * rng.standard_t(4, row_count)
    )
    columns = [
        range(row_count),
        np.expm1(log_prices),
        np.where(rng.random(row_count) < 0.05, np.nan, size),
        rng.integers(0, 9, row_count).astype(float),
        [1.0] * row_count,
        [
            f"district {district_id}" if district_id else None
            for district_id in district
        ],
        rng.choice(["red", "green", "blue"], row_count).tolist(),
        ["same"] * row_count,
    ]
    schema = """
        row_position bigint, actual_worth double, size double, noise double, fixed double,
        district string, colour string, always string"""
    return create_local_df(spark, zip(*columns), schema)


@pytest.fixture(scope="module")
def prices(rows) -> Trainer:
    return EncodedRows(rows).trainer(Price())


@pytest.fixture(scope="module")
def labels(rows, prices) -> Trainer:
    return EncodedRows(rows, prices.encoder).trainer(HighValueTarget(1.5e6))


class DenseDataset:
    """A trainer's rows as NumPy arrays: ``x`` is the full design matrix, intercept first."""

    def __init__(self, trainer: Trainer):
        pdf = to_pandas(trainer.data.rows).sort_values("key")
        self.layout = trainer.data.layout
        numeric = np.stack(pdf.numeric_values)
        slots = np.stack(pdf.slots)
        one_hot = np.eye(sum(self.layout.slot_counts))[slots].sum(axis=1)
        self.x = np.column_stack([np.ones(len(pdf)), numeric, one_hot])
        self.y = pdf.label.to_numpy()
        self.weight = pdf.weight.to_numpy()
        self.penalty = np.diag([0.0] + [1.0] * self.layout.width)
        self.rows = np.hstack([numeric, slots])

    def least_squares(self, weight: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Solve weighted least squares with a unit L2 penalty on all coefficients except the intercept."""
        return np.linalg.solve(
            self.x.T * weight @ self.x + self.penalty, self.x.T @ (weight * target)
        )

    def outputs(self, model) -> np.ndarray:
        return model.predictor.as_function(self.layout)(self.rows)


def get_coefficients(model) -> np.ndarray:
    return np.append(model.predictor.intercept, model.predictor.weights)


@pytest.mark.parametrize(
    "factorised, broadcast_bytes", [(2048, 10**8), (8, 10**8), (2048, 0)]
)
def test_ridge_matches_closed_form_solution(
    spark, rows, prices, monkeypatch, factorised, broadcast_bytes
):
    monkeypatch.setattr(gram, "_FACTORISED_ENTRIES", factorised)
    with settings(spark, {limits.BROADCAST_BYTES.setting: str(broadcast_bytes)}):
        model = EncodedRows(rows, prices.encoder).trainer(Price()).fit(linear.Ridge(7))
    dense = DenseDataset(prices)
    reference_coefs = dense.least_squares(dense.weight / 7, dense.y)
    np.testing.assert_allclose(
        dense.outputs(model), dense.x @ reference_coefs, rtol=0, atol=1e-8
    )


def test_high_dimensional_ridge_converges_to_optimum(spark):
    """Buildings are nested in projects and projects in areas, which makes the problem ill-conditioned."""
    rng = np.random.default_rng(4)
    row_count = 2400
    slot_counts = (2400, 1200, 800, 600, 150, 12)
    size = rng.normal(size=(row_count, 1))
    slots = np.arange(row_count)[:, None] * slot_counts // row_count + np.cumsum(
        [0, *slot_counts[:-1]]
    )
    label = 13 + size[:, 0] + rng.normal(size=sum(slot_counts))[slots].sum(axis=1)
    table = pa.table(
        {
            "label": label,
            "numeric_values": matrix_to_list_array(size),
            "slots": matrix_to_list_array(slots),
        }
    )
    data = TrainingSet.of(
        spark.createDataFrame(table),
        Layout((True,), slot_counts),
        balance_classes=False,
    )
    model = linear.Ridge().fit(data)
    residuals = label - model.as_function(data.layout)(np.hstack([size, slots]))
    # The objective is 1-strongly convex in the weights, so its gradient bounds the distance to the optimum.
    gradient = model.weights - np.append(
        size.T @ residuals, np.bincount(slots.ravel(), residuals.repeat(6))
    )
    assert (
        data.layout.width > 5000 and np.linalg.norm([residuals.sum(), *gradient]) < 1e-7
    )


def test_feature_subset_matches_encoding_only_selected_features(rows, prices):
    features = ["noise", "size", "district"]
    restricted = (
        EncodedRows(rows, prices.encoder).trainer(Price()).restricted_to(features)
    )
    reencoded = EncodedRows(
        rows.select("row_position", "actual_worth", *features)
    ).trainer(Price())
    models = [trainer.fit(linear.Ridge()) for trainer in (restricted, reencoded)]
    assert_same_rows(
        *(model.predict(rows).select("row_position", "y_pred") for model in models)
    )


def test_logistic_matches_newtons_method(labels):
    dense = DenseDataset(labels)
    assert dense.weight[dense.y == 1].sum() == pytest.approx(len(dense.y) / 2)
    margins = np.zeros(len(dense.y))
    for _ in range(30):
        probs = 1 / (1 + np.exp(-margins))
        curvature = probs * (1 - probs)
        working_response = margins + (dense.y - probs) / curvature
        margins = dense.x @ dense.least_squares(
            0.5 * dense.weight * curvature, working_response
        )
    fitted_probs = 1 / (1 + np.exp(-dense.outputs(labels.fit(linear.Logistic(c=0.5)))))
    assert np.abs(fitted_probs - probs).mean() < 1e-3


def test_logistic_matches_spark_ml(labels):
    data = labels.data
    spark_lr = LogisticRegression(
        weightCol="weight", regParam=1 / data.row_count, standardization=False
    )
    model = spark_lr.fit(with_feature_vectors(data.rows.coalesce(1), data.layout))
    dense = DenseDataset(labels)
    spark_margins = dense.x @ np.append(model.intercept, model.coefficients.toArray())
    assert (
        np.abs(dense.outputs(labels.fit(linear.Logistic())) - spark_margins).mean()
        < 0.02
    )


@pytest.mark.parametrize("factorised", [1000, 8])
def test_support_vector_regressor_converges_to_optimum(prices, monkeypatch, factorised):
    monkeypatch.setattr(gram, "_FACTORISED_ENTRIES", factorised)
    dense = DenseDataset(prices)

    def objective(w: np.ndarray) -> float:
        return (
            w @ dense.penalty @ w / 2
            + np.maximum(0, np.abs(dense.x @ w - dense.y) - 0.1).sum()
        )

    optimum = dense.least_squares(dense.weight, dense.y)
    tube_bounds = dense.y + np.array([[0.1], [-0.1]])
    for _ in range(500):
        weights = 0.5 / np.maximum(np.abs(dense.x @ optimum - tube_bounds), 1e-9)
        optimum = dense.least_squares(
            weights.sum(0), (weights * tube_bounds).sum(0) / weights.sum(0)
        )
    assert objective(
        get_coefficients(prices.fit(linear.SupportVectorRegressor()))
    ) < 1.003 * objective(optimum)


def test_support_vector_classifier_converges_to_optimum(labels):
    dense = DenseDataset(labels)
    y_signed = 2 * dense.y - 1
    optimum = np.zeros(dense.x.shape[1])

    def objective(w: np.ndarray) -> float:
        return (
            w @ dense.penalty @ w / 2
            + dense.weight @ np.maximum(0, 1 - y_signed * (dense.x @ w)) ** 2
        )

    for _ in range(50):
        optimum = dense.least_squares(
            2 * dense.weight * (y_signed * (dense.x @ optimum) < 1), y_signed
        )
    assert objective(
        get_coefficients(labels.fit(linear.SupportVectorClassifier()))
    ) < 1.003 * objective(optimum)


def reference_tree_predictions(
    x, y, max_leaves: int, max_depth: int, min_leaf: int, l2: float
) -> np.ndarray:
    """Grow a tree by exhaustive search over all features and thresholds, and return each row's leaf value."""

    def score_node(mask: np.ndarray) -> float:
        return y[mask].sum() ** 2 / (mask.sum() + l2)

    def iter_splits(mask: np.ndarray):
        for column in x.T:
            for right in (
                mask & (column >= threshold) for threshold in np.unique(column[mask])
            ):
                if min(right.sum(), (mask & ~right).sum()) >= min_leaf:
                    yield score_node(right) + score_node(mask & ~right) - score_node(
                        mask
                    ), right

    leaves = [(np.ones(len(y), bool), 0)]
    while len(leaves) < max_leaves:
        candidates = (
            (*split, index)
            for index, (mask, depth) in enumerate(leaves)
            if depth < max_depth
            for split in iter_splits(mask)
        )
        gain, right, index = max(
            candidates, key=lambda candidate: candidate[0], default=(0, None, None)
        )
        if gain <= 0:
            break
        mask, depth = leaves.pop(index)
        leaves += [(right, depth + 1), (mask & ~right, depth + 1)]
    return sum(mask * y[mask].sum() / (mask.sum() + l2) for mask, _ in leaves)


@pytest.mark.parametrize(
    "leaves, depth, min_leaf, l2", [(9, None, 20, 0.0), (None, 3, 60, 25.0)]
)
def test_tree_matches_exhaustive_search(prices, leaves, depth, min_leaf, l2):
    dense = DenseDataset(prices)
    learner = GradientBoosting(
        trees=1,
        learning_rate=1.0,
        max_leaves=leaves,
        max_depth=depth,
        min_leaf_rows=min_leaf,
        l2=l2,
    )
    residuals = reference_tree_predictions(
        dense.x, dense.y - dense.y.mean(), leaves or 99, depth or 99, min_leaf, l2
    )
    np.testing.assert_allclose(
        dense.outputs(prices.fit(learner)), dense.y.mean() + residuals, atol=1e-9
    )


@pytest.mark.parametrize(
    "learner",
    [
        RandomForest(trees=3, max_depth=3, entry_share=0.5),
        RandomForest(trees=2, max_depth=5, min_leaf_rows=15),
        GradientBoosting(
            "quantile",
            trees=3,
            max_depth=1,
            learning_rate=0.5,
            row_share=0.8,
            level=0.9,
        ),
    ],
)
def test_trees_are_independent_of_partitioning(rows, prices, monkeypatch, learner):
    dense = DenseDataset(prices)
    single_task_preds = dense.outputs(prices.fit(learner))
    monkeypatch.setattr(tree_growth, "_CELLS_PER_CHOICE", 1)
    monkeypatch.setattr(tree_growth, "_BYTES_PER_CELL", 10**9)
    monkeypatch.setattr(training_set, "_LEAST_ROWS_PER_TASK", 1)
    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 1)
    partitioned_trainer = EncodedRows(rows, prices.encoder).trainer(Price())
    assert partitioned_trainer.data.in_tasks().rdd.getNumPartitions() >= 8
    np.testing.assert_allclose(
        dense.outputs(partitioned_trainer.fit(learner)), single_task_preds, atol=1e-9
    )


def test_histogram_passes_below_root_aggregate_at_most_half_the_rows(
    prices, monkeypatch
):
    row_counts = []
    original_as_cells = tree_growth.as_cells

    def spy_as_cells(totals: pa.Table):
        row_counts.append(totals["rows"].to_numpy().sum())
        return original_as_cells(totals)

    monkeypatch.setattr(tree_growth, "as_cells", spy_as_cells)
    prices.fit(GradientBoosting(trees=1, max_depth=4))
    root_count, *level_counts = row_counts
    assert len(level_counts) == 3 and max(level_counts) <= root_count / 2


def test_fit_is_unaffected_by_cache_eviction(spark, prices, monkeypatch):
    dense = DenseDataset(prices)
    learner = GradientBoosting(trees=3, max_depth=1)
    expected = dense.outputs(prices.fit(learner))
    run_pass = tree_growth.summed

    def run_pass_without_cache(*args, **kwargs):
        spark.catalog.clearCache()
        return run_pass(*args, **kwargs)

    monkeypatch.setattr(tree_growth, "summed", run_pass_without_cache)
    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 2)
    np.testing.assert_allclose(dense.outputs(prices.fit(learner)), expected)


def test_unlimited_depth_forest_fits_closely_within_label_range(prices):
    dense = DenseDataset(prices)
    predictions = dense.outputs(prices.fit(RandomForest(trees=6, min_split_rows=30)))
    assert dense.y.min() <= predictions.min() and predictions.max() <= dense.y.max()
    assert np.std(predictions - dense.y) < 0.45 * np.std(dense.y)


@pytest.mark.parametrize("max_depth", [None, 11])
def test_independent_subtree_growth_matches_level_wise_growth(
    prices, monkeypatch, max_depth
):
    dense = DenseDataset(prices)
    learner = RandomForest(trees=2, max_depth=max_depth, min_split_rows=20)
    predictions = []
    for subtree_rows in (0, 200):
        monkeypatch.setattr(tree_growth, "_SUBTREE_ROWS", subtree_rows)
        predictions.append(dense.outputs(prices.fit(learner)))
    np.testing.assert_allclose(*predictions, atol=1e-9)


def test_quantile_boosting_achieves_target_coverage(prices):
    dense = DenseDataset(prices)
    learner = GradientBoosting(
        "quantile", trees=4, max_depth=2, learning_rate=0.7, level=0.8
    )
    assert np.mean(dense.y <= dense.outputs(prices.fit(learner))) == pytest.approx(
        0.8, abs=0.03
    )


def test_saved_models_load_by_task_and_preserve_predictions(
    spark, rows, prices, labels, tmp_path
):
    regressors = prices.fit_all(
        {"flat": linear.MedianBaseline(), "ridge": linear.Ridge()}
    )
    classifiers = labels.fit_all({"trees": RandomForest(trees=2, max_depth=2)})
    save_models(spark, regressors | classifiers, str(tmp_path))
    for task, models, trainer in zip(Task, (regressors, classifiers), (prices, labels)):
        reloaded = load_models(spark, str(tmp_path), task)
        assert list(reloaded) == list(models)
        scored_pdf = to_pandas(predict_all(reloaded, rows, ["row_position"]))
        dense = DenseDataset(trainer)
        for name, model_pdf in scored_pdf.sort_values("row_position").groupby(
            "model_name"
        ):
            predictions = (
                np.log1p(model_pdf.y_pred)
                if task is Task.REGRESSION
                else model_pdf.y_score
            )
            np.testing.assert_allclose(
                predictions, dense.outputs(models[name]), rtol=1e-12, atol=1e-12
            )


def test_nested_thread_pools_respect_concurrency_limit(spark, prices):
    active_fits, active_counts = [], []

    class SlowLearner:
        def fit(self, data):
            active_fits.append(self)
            time.sleep(0.1)
            active_counts.append(len(active_fits))
            active_fits.pop()

    with settings(spark, {limits.CONCURRENT_JOBS.setting: "2"}):
        map_concurrently(
            spark,
            lambda _: prices.fit_all({"a": SlowLearner(), "b": SlowLearner()}),
            range(2),
        )
    assert len(active_counts) == 4 and max(active_counts) <= 2


def test_unweighted_boosting_intercept_is_prior_log_odds(labels):
    prior = DenseDataset(labels).y.mean()
    model = labels.fit(
        GradientBoosting("logistic", trees=1, max_depth=1, weighted=False)
    )
    assert prior < 0.45 and model.predictor.intercept == pytest.approx(
        np.log(prior / (1 - prior))
    )


def test_baselines_are_exact_with_constant_features(spark):
    sales = [
        (position, price, 1.0) for position, price in enumerate([10.0, 10.0, 10.0, 1e6])
    ]
    df = create_local_df(
        spark, sales, "row_position bigint, actual_worth double, size double"
    )
    encoded = EncodedRows(df)
    median_model = encoded.trainer(Price()).fit(linear.MedianBaseline())
    prior_model = encoded.trainer(HighValueTarget(100.0)).fit(linear.PriorBaseline())
    assert median_model.predict(df).first().y_pred == pytest.approx(10)
    assert prior_model.predict(df).first().y_score == 0.25


def test_single_class_or_empty_input_yields_constant_model(rows, prices):
    single_class_model = (
        EncodedRows(rows, prices.encoder)
        .trainer(HighValueTarget(0.0))
        .fit(linear.Logistic())
    )
    assert_same_rows(
        single_class_model.predict(rows).select("y_pred", "y_score").distinct(),
        [(1, 1.0)],
    )
    empty_input_model = (
        EncodedRows(rows.where("false")).trainer(Price()).fit(GradientBoosting())
    )
    assert_same_rows(
        empty_input_model.predict(rows).select("y_pred").distinct(), [(0.0,)]
    )
