"""Tests for feature bundling on synthetic sales, using the unbundled bin matrix as the reference."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from parcelcast.functions.hashing import random_bits
from parcelcast.ml import bundles, tree_growth
from parcelcast.ml.bins import Bins
from parcelcast.ml.boosting import GradientBoosting
from parcelcast.ml.forest import RandomForest
from parcelcast.ml.passes import Batch
from parcelcast.ml.predictors import Trees
from parcelcast.ml.training_set import TrainingSet
from parcelcast.ml.vectors import Layout, matrix_to_list_array

# Numeric features: 20 derived from the year, plus size. Categorical features: building and its area.
BINS = Bins([np.arange(18.0)] * 20 + [np.arange(254.0)], [300, 30])


def make_binned_sales(row_count: int) -> np.ndarray:
    rng = np.random.default_rng(3)
    year, size, building = (rng.integers(0, high, row_count) for high in (19, 255, 300))
    area = np.where(rng.random(row_count) < 0.001, 0, building // 10)
    year_features = [rng.permutation(19)[year] for _ in range(20)]
    return (
        np.column_stack([*year_features, size, building, area, 0 * year]) + BINS.starts
    ).astype(np.int32)


def make_full_tree(depth: int) -> Trees:
    nodes = np.arange(2 ** (depth + 1) - 1)
    low = np.random.default_rng(depth).integers(0, BINS.first_slot, len(nodes))
    is_split = nodes < len(nodes) // 2
    high = np.where(is_split, BINS.cell_count, -1)
    left = np.where(is_split, 2 * nodes + 1, nodes)
    return Trees(nodes == 0, BINS.columns(low), low, high, left, 1.0 * nodes)


def test_correlated_columns_are_bundled_losslessly():
    bin_ids = make_binned_sales(60_000)
    batch = Batch(**bundles.encode_bundles(bin_ids))
    assert batch.codes.shape == (len(bin_ids), 3)
    np.testing.assert_array_equal(
        bundles.decode_bundles(batch, np.arange(len(bin_ids))), bin_ids
    )


@pytest.mark.parametrize("count", [1, 900, 60_000])
@pytest.mark.parametrize(
    "depth, share, heaviest", [(0, 1, 1), (3, 0.9, 3), (9, 1, 3), (2, 0.05, 1)]
)
def test_histograms_match_unbundled_reference(count, depth, share, heaviest):
    bin_ids = make_binned_sales(count)
    tree = make_full_tree(depth)
    rng = np.random.default_rng(5)
    target = rng.normal(size=count)
    weight = 1.0 * rng.integers(1, heaviest + 1, count)
    frontier, leaf_indices = np.unique(tree.leaves(bin_ids, 0), return_inverse=True)
    batch = Batch(**bundles.encode_bundles(bin_ids))
    (actual,) = tree_growth._compute_histograms(
        tree, lambda *_: (target, weight), BINS, share, 7, frontier, batch
    )

    multipliers, offsets = random_bits(7, frontier).view(np.uint32).reshape(-1, 2).T
    feature_ids = np.where(BINS.starts < BINS.first_slot, BINS.starts, bin_ids).astype(
        np.uint32
    )
    is_sampled = feature_ids * multipliers[leaf_indices, None] + offsets[
        leaf_indices, None
    ] < int(share * 2**32)
    rows, columns = np.nonzero(is_sampled | (bin_ids == BINS.cell_count - 1))
    keys, key_indices = np.unique(
        leaf_indices[rows] * BINS.cell_count + bin_ids[rows, columns],
        return_inverse=True,
    )
    expected = [
        np.bincount(key_indices, values)
        for values in (target[rows], weight[rows], None)
    ]
    np.testing.assert_array_equal(actual[0], keys)
    np.testing.assert_allclose(actual[1].T, expected, atol=1e-9)


def test_tree_learners_bin_a_training_set_once(spark, monkeypatch):
    size = np.linspace(-1, 1, 200)[:, None]
    encode = Bins.encode
    calls = []
    slots = matrix_to_list_array(np.zeros((200, 1), np.int32))
    table = pa.table(
        {
            "key": range(200),
            "label": size[:, 0],
            "numeric_values": matrix_to_list_array(size),
            "slots": slots,
        }
    )
    training_set = TrainingSet.of(
        spark.createDataFrame(table), Layout((True,), (1,)), balance_classes=False
    )
    monkeypatch.setattr(
        Bins,
        "encode",
        lambda *args, **kwargs: calls.append(1) or encode(*args, **kwargs),
    )
    for learner in (
        RandomForest(trees=1, max_depth=1),
        GradientBoosting(trees=1, max_depth=1),
    ):
        assert len(learner.fit(training_set).trees.left) == 3
    assert len(calls) == 1
