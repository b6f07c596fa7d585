"""Task-level fast paths skip work without changing results, checked on synthetic data."""

from __future__ import annotations

import numpy as np
import pytest

from parcelcast.functions.hashing import poisson, uniform
from parcelcast.ml import bundles, gram, tree_growth
from parcelcast.ml.bins import Bins
from parcelcast.ml.passes import Batch, added_up
from parcelcast.ml.predictors import Trees


def record_calls(monkeypatch, target, name: str) -> list[tuple]:
    """Spy on a function and return a list that collects the positional arguments of each call."""
    original, calls = getattr(target, name), []
    monkeypatch.setattr(
        target,
        name,
        lambda *args, **kwargs: calls.append(args) or original(*args, **kwargs),
    )
    return calls


@pytest.mark.parametrize("mean", [1, 400])
def test_bulk_poisson_matches_per_row_sampling_with_few_binary_searches(
    monkeypatch, mean
):
    uniform_samples = uniform(np.arange(400)[:, None], np.arange(250))
    expected = [poisson(mean, row) for row in uniform_samples]
    search_calls = record_calls(monkeypatch, np, "searchsorted")
    np.testing.assert_array_equal(poisson(mean, uniform_samples), expected)
    assert sum(values.size for _, values in search_calls) < uniform_samples.size / 5


def test_histograms_skip_rows_without_sampled_features(monkeypatch):
    row_count, bins = 40_000, Bins([], [400] * 6)
    levels = np.random.default_rng(1).integers(0, [400] * 6 + [1], (row_count, 7))
    cells = levels + bins.starts
    root = Trees(*map(np.array, ([True], [0], [0], [-1], [0], [0.0])))
    batch = Batch(**bundles.encode_bundles(cells))
    ones = np.ones(row_count)
    calls = record_calls(monkeypatch, tree_growth, "sum_by_cell")
    ((sampled, sums),) = tree_growth._compute_histograms(
        root, lambda *_: (ones, ones), bins, 0.02, 7, root.left, batch
    )
    assert len(sampled) > 30 and sum(len(keys) for keys, _ in calls) < 2 * row_count
    np.testing.assert_array_equal(sums[:, 0], np.bincount(cells.ravel())[sampled])


def test_transposed_product_preaggregates_consecutive_rows_with_same_slot(monkeypatch):
    rng = np.random.default_rng(2)
    slots = np.arange(5000)[:, None] // 100
    batch = Batch(
        label=np.zeros(5000), numeric_values=rng.normal(size=(5000, 2)), slots=slots
    )
    vectors = rng.normal(size=(3, 5000))
    calls = record_calls(monkeypatch, np, "bincount")
    actual = added_up(
        [batch], lambda block: gram.transposed_product(block, vectors), 53, 3
    )
    assert max(len(cells) for cells, _ in calls) == 50
    design = np.hstack([gram.dense_part(batch), np.eye(50)[slots[:, 0]]])
    np.testing.assert_allclose(actual, design.T @ vectors.T)


def test_transposed_product_skips_zero_gradient_rows(monkeypatch):
    rng = np.random.default_rng(3)
    slots = np.arange(1000)[:, None] % 7
    batch = Batch(
        label=np.zeros(1000), numeric_values=rng.normal(size=(1000, 2)), slots=slots
    )
    gradients = rng.normal(size=(2, 1000)) * (np.arange(1000) % 10 == [[0], [1]])
    design = np.hstack([gram.dense_part(batch), np.eye(7)[slots[:, 0]]])
    calls = record_calls(monkeypatch, gram, "dense_part")
    actual = added_up(
        [batch], lambda block: gram.transposed_product(block, gradients), 10, 2
    )
    assert [len(block.label) for (block,) in calls] == [200]
    np.testing.assert_allclose(actual, design.T @ gradients.T)
