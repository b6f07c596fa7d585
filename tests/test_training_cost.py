"""Training optimizations reduce work without changing the fitted model, checked on synthetic data."""

from __future__ import annotations

import time
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from parcelcast.ml import boosting, bundles, forest, tiles, tree_growth
from parcelcast.ml.bins import Bins
from parcelcast.ml.boosting import GradientBoosting
from parcelcast.ml.gram import PenalizedSystem
from parcelcast.ml.model import Trainer
from parcelcast.ml.passes import Batch
from parcelcast.ml.predictors import Trees
from parcelcast.ml.targets import HighValueTarget
from parcelcast.ml.training_set import TrainingSet
from parcelcast.ml.vectors import Layout, matrix_to_list_array
from parcelcast.session import run_on_matrix_thread
from tests.test_bundles import BINS, make_binned_sales, make_full_tree
from tests.test_shortcuts import record_calls


@pytest.fixture(scope="module")
def data(spark) -> TrainingSet:
    rng = np.random.default_rng(4)
    features = rng.normal(size=(3000, 3))
    slots = np.arange(3000, dtype=np.int32)[:, None] % 1200
    label = 1.0 * (features.sum(axis=1) + rng.normal(size=3000) > 1)
    columns = {
        "key": range(3000),
        "label": label,
        "numeric_values": matrix_to_list_array(features),
        "slots": matrix_to_list_array(slots),
    }
    layout = Layout((True,) * 3, (1200,))
    return TrainingSet.of(
        spark.createDataFrame(pa.table(columns)), layout, balance_classes=True
    )


@pytest.mark.parametrize("size", [0, 1, 48, 49, 250])
def test_tiled_matmul_and_inverse_cholesky_match_numpy(size):
    design = np.random.default_rng(size).normal(size=(size + 7, size))
    matrix = design.T @ design
    np.testing.assert_allclose(tiles.matmul(design.T, design), matrix, atol=1e-9)
    np.testing.assert_allclose(
        tiles.matmul(design, design.T), design @ design.T, atol=1e-9
    )
    inverse_factor = tiles.inverse_cholesky(np.tril(matrix))
    np.testing.assert_allclose(
        inverse_factor @ np.linalg.cholesky(matrix), np.eye(size), atol=1e-9
    )


def test_tiled_cholesky_handles_nested_categories_with_weak_regularization():
    building_ids = np.random.default_rng(5).integers(0, 200, 5000)
    design = np.hstack(
        [np.ones((5000, 1)), np.eye(20)[building_ids // 10], np.eye(200)[building_ids]]
    )
    matrix = design.T @ design * (1 + 1e-9 * np.eye(221))
    inverse_factor = tiles.inverse_cholesky(matrix)
    np.testing.assert_allclose(
        inverse_factor @ matrix @ inverse_factor.T, np.eye(221), atol=1e-4
    )


def test_factorization_uses_little_cpu_on_other_threads(data):
    def get_other_threads_cpu_time() -> float:
        return (
            time.process_time()
            - time.thread_time()
            - run_on_matrix_thread(time.thread_time)
        )

    gram = data.equations.gram()
    # BLAS threads busy-wait briefly after earlier work, so let them go idle before measuring.
    time.sleep(1)
    process_start = time.process_time()
    other_threads_start = get_other_threads_cpu_time()
    for penalty in (0.5, 1.0, 2.0):
        PenalizedSystem(gram, penalty)
    assert get_other_threads_cpu_time() - other_threads_start < 0.2 * (
        time.process_time() - process_start
    )


def test_boosting_variants_share_passes_and_match_independent_fits(data, monkeypatch):
    baseline = GradientBoosting(
        "logistic", trees=2, max_depth=3, max_leaves=6, learning_rate=0.5
    )
    learners = {
        "fine": baseline,
        "coarse": replace(baseline, learning_rate=0.3, min_leaf_rows=500, l2=50.0),
    }
    # apart() drops the unreachable nodes left by splits that the leaf limit pruned.
    expected_trees = {
        name: Trees.concat(learner.fit(data).trees.apart())
        for name, learner in learners.items()
    }
    for bytes_per_cell in (32, 10**9):
        monkeypatch.setattr(tree_growth, "_BYTES_PER_CELL", bytes_per_cell)
        calls = record_calls(monkeypatch, boosting, "grow_trees")
        models = Trainer(HighValueTarget(1.0), None, data).fit_all(learners)
        assert list(models) == list(learners) and len(calls) == baseline.trees
        for name, trees in expected_trees.items():
            for field, expected in vars(trees).items():
                np.testing.assert_allclose(
                    vars(models[name].predictor.trees)[field], expected, atol=1e-9
                )


@pytest.mark.parametrize("depth", [0, 4, 9])
def test_sparse_histograms_match_full_bundle_histograms(monkeypatch, depth):
    cells = make_binned_sales(40_000)
    tree = make_full_tree(depth)
    rng = np.random.default_rng(6)
    weight = 1.5 * rng.poisson(size=len(cells))
    target = rng.normal(size=len(cells))
    frontier = np.unique(tree.leaves(cells, 0))[::2]
    args = (
        tree,
        lambda *_: (target, weight),
        BINS,
        0.04,
        7,
        frontier,
        Batch(**bundles.encode_bundles(cells)),
    )
    (actual,) = tree_growth._compute_histograms(*args)
    monkeypatch.setattr(tree_growth, "_SPARSE_SHARE", 0)
    (expected,) = tree_growth._compute_histograms(*args)
    np.testing.assert_array_equal(actual[0], expected[0])
    np.testing.assert_allclose(actual[1], expected[1], atol=1e-9)


def test_row_is_aggregated_once_per_active_sampled_feature(monkeypatch):
    bins = Bins([np.arange(3.0)], [400] * 4)
    root = make_full_tree(0)
    ones = np.ones(40_000)
    cells = (
        np.random.default_rng(7).integers(0, [4, *[400] * 4, 1], (len(ones), 6))
        + bins.starts
    )
    batch = Batch(**bundles.encode_bundles(cells))
    calls = record_calls(monkeypatch, tree_growth, "sum_by_cell")
    ((_, sums),) = tree_growth._compute_histograms(
        root, lambda *_: (ones, ones), bins, 0.02, 7, root.left, batch
    )
    assert sum(len(keys) for keys, _ in calls) == sums[:-1, -1].sum() > 0


def test_trees_in_same_pass_reuse_row_seeds(monkeypatch):
    columns = {"key": np.arange(5000), "label": np.ones(5000), "weight": np.ones(5000)}
    expected = [
        forest._compute_bootstrap_targets(0.5, range(8), 42, tree, Batch(**columns))
        for tree in range(8)
    ]
    batch = Batch(**columns)
    calls = record_calls(monkeypatch, forest, "random_bits")
    actual = [
        forest._compute_bootstrap_targets(0.5, range(8), 42, tree, batch)
        for tree in range(8)
    ]
    np.testing.assert_array_equal(actual, expected)
    assert len(calls) == 1
