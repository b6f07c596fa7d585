"""What the learners' passes read, shuffle and collect, on made-up sales of nested places."""

from __future__ import annotations

import threading

import numpy as np
import pyarrow as pa
import pytest

from parcelcast import limits
from parcelcast.ml import gram, solver, tree_growth
from parcelcast.ml.boosting import GradientBoosting
from parcelcast.ml.linear import Logistic, Ridge
from parcelcast.ml.passes import iter_numpy_batches
from parcelcast.ml.training_set import TrainingSet, prepared_for_passes
from parcelcast.ml.vectors import Layout, matrix_to_list_array
from parcelcast.session import map_concurrently
from tests.support import settings

# Buildings lie in projects and those in areas. The last feature has nothing to do with them.
LAYOUT = Layout((True,), (3000, 1000, 250, 5))


@pytest.fixture(scope="module")
def sales() -> pa.Table:
    generator = np.random.default_rng(8)
    count = 30_000
    size = generator.normal(size=(count, 1))
    building = (3000 * generator.random(count) ** 2).astype(np.int32)
    places = [building, building // 3, building // 12, generator.integers(0, 5, count)]
    slots = np.column_stack(places) + np.cumsum([0, *LAYOUT.slot_counts[:-1]])
    label = 13 + size[:, 0] + generator.normal(size=LAYOUT.width)[slots].sum(axis=1)
    columns = {
        "label": label,
        "numeric_values": matrix_to_list_array(size),
        "slots": matrix_to_list_array(slots),
    }
    return pa.table({"key": np.arange(count), **columns})


@pytest.fixture
def data(spark, sales) -> TrainingSet:
    return TrainingSet.of(spark.createDataFrame(sales), LAYOUT, balance_classes=False)


def test_passes_read_all_rows_from_a_few_blocks_that_are_stored_once(sales, data):
    blocks = data.in_tasks().toArrow()
    assert len(blocks) <= 3 and data.in_tasks() is data.in_tasks()
    (expected,), found = iter_numpy_batches(sales.to_batches()), list(
        iter_numpy_batches(blocks.to_batches())
    )
    for name, values in vars(expected).items():
        np.testing.assert_array_equal(
            np.concatenate([vars(batch)[name] for batch in found]), values
        )


def test_the_rows_of_a_slot_lie_together(spark, sales):
    rows = prepared_for_passes(spark.createDataFrame(sales), len(sales), LAYOUT)
    met = rows.selectExpr("slots[0]", "spark_partition_id()").distinct().count()
    assert (
        rows.count() == len(sales)
        and met < LAYOUT.slot_counts[0] + rows.rdd.getNumPartitions()
    )


@pytest.mark.parametrize(
    "broadcast_bytes, cluster, most_steps",
    [(0, 512, 6), (10**8, 512, 6), (10**8, 4, 999)],
)
def test_nested_levels_are_solved_exactly_in_few_steps(
    spark, sales, data, monkeypatch, broadcast_bytes, cluster, most_steps
):
    precondition = gram.PenalizedSystem._precondition
    steps = []

    def precondition_and_count(system, vector):
        steps.append(system)
        assert len(steps) <= most_steps
        return precondition(system, vector)

    monkeypatch.setattr(gram.PenalizedSystem, "_precondition", precondition_and_count)
    monkeypatch.setattr(gram, "_CLUSTER_ENTRIES", cluster)
    with settings(spark, {limits.BROADCAST_BYTES.setting: str(broadcast_bytes)}):
        fitted = Ridge().fit(data)
    (rows,) = iter_numpy_batches(sales.to_batches())
    residuals = rows.label - fitted.as_function(LAYOUT)(
        np.hstack([rows.numeric_values, rows.slots])
    )
    by_slot = np.bincount(rows.slots.ravel(), residuals.repeat(4))
    gradient = fitted.weights - np.append(rows.numeric_values.T @ residuals, by_slot)
    assert np.linalg.norm([residuals.sum(), *gradient]) < 1e-6


def test_histograms_of_a_wide_vocabulary_stay_on_the_executors(
    spark, data, monkeypatch
):
    monkeypatch.delattr(tree_growth._SplitSearch, "_measured")
    with settings(spark, {limits.BROADCAST_BYTES.setting: str(1024**2)}):
        fitted = GradientBoosting(
            trees=1, max_depth=2, row_share=0.9, entry_share=0.9
        ).fit(data)
    assert len(fitted.trees.left) == 7


@pytest.mark.parametrize("broadcast_bytes", [0, 10**8])
def test_a_wide_gram_matrix_goes_straight_to_its_pieces(
    spark, sales, data, monkeypatch, broadcast_bytes
):
    add, row_counts = gram.summed, []

    def add_and_count(*arguments):
        row_counts.append(add(*arguments).count())
        return add(*arguments)

    monkeypatch.setattr(gram, "summed", add_and_count)
    with settings(spark, {limits.BROADCAST_BYTES.setting: str(broadcast_bytes)}):
        matrix = data.equations.gram()
    assert sum(row_counts) <= 2 * LAYOUT.width

    # The same matrix serves a feature set without the buildings.
    (rows,), entries = (
        iter_numpy_batches(sales.to_batches()),
        np.r_[0:2, 3002 : 1 + LAYOUT.width],
    )
    found = gram.PenalizedSystem(matrix, 1.0, entries).solve(
        matrix.right_side[entries], 1e-13
    )
    size = rows.numeric_values[:, 0]
    slots = rows.slots[:, 1:] - 3000
    residuals = rows.label - found[0] - found[1] * size - found[2:][slots].sum(axis=1)
    gradient = found[1:] - np.append(
        size @ residuals, np.bincount(slots.ravel(), residuals.repeat(3))
    )
    assert np.linalg.norm([residuals.sum(), *gradient]) < 1e-6


def test_a_wide_fit_divides_its_entries_once_and_solves_only_to_stop(
    spark, sales, monkeypatch
):
    (rows,), calls = iter_numpy_batches(sales.to_batches()), []
    label = 1.0 * (rows.label + np.random.default_rng(2).logistic(size=len(sales)) > 14)
    labelled = spark.createDataFrame(sales.set_column(1, "label", [label]))

    def counted(function):
        return lambda *given, **more: calls.append(function.__name__) or function(
            *given, **more
        )

    monkeypatch.setattr(gram, "_CLUSTER_ENTRIES", 3)
    monkeypatch.setattr(gram, "_piece_numbers", counted(gram._piece_numbers))
    monkeypatch.setattr(
        gram.PenalizedSystem, "solve", counted(gram.PenalizedSystem.solve)
    )
    fitted = Logistic().fit(TrainingSet.of(labelled, LAYOUT, balance_classes=False))
    assert calls.count("_piece_numbers") == 1 and 1 <= calls.count("solve") <= 3

    margins = fitted.as_function(LAYOUT)(np.hstack([rows.numeric_values, rows.slots]))
    slopes = 1 / (1 + np.exp(-margins)) - label
    by_slot = np.bincount(rows.slots.ravel(), slopes.repeat(4))
    gradient = np.append(
        slopes.sum(),
        fitted.weights + np.append(rows.numeric_values.T @ slopes, by_slot),
    )
    objective = (
        np.logaddexp(0, margins) - label * margins
    ).sum() + fitted.weights @ fitted.weights / 2
    assert gradient @ gradient / 2 < 1e-4 * objective


def test_fits_side_by_side_build_their_dense_blocks_on_one_thread(
    spark, data, monkeypatch
):
    data.equations.gram()
    build, threads = gram._dense, set()
    monkeypatch.setattr(
        gram,
        "_dense",
        lambda *given: threads.add(threading.get_ident()) or build(*given),
    )
    fitted = map_concurrently(
        spark, lambda alpha: Ridge(alpha).fit(data), [1.0, 5.0, 1.0]
    )
    assert len(threads) == 1
    np.testing.assert_allclose(fitted[0].weights, fitted[2].weights, atol=1e-9)


def test_a_stage_starts_from_the_gradient_that_the_last_one_measured(
    spark, sales, monkeypatch
):
    labelled = spark.createDataFrame(
        sales.set_column(1, "label", [1.0 * (sales["label"].to_numpy() > 14)])
    )
    along, lengths = solver._Objective.along, []
    monkeypatch.setattr(
        solver._Objective,
        "along",
        lambda *own: lengths.append(len(own[-1])) or along(*own),
    )
    Logistic().fit(TrainingSet.of(labelled, LAYOUT, balance_classes=False))
    assert len(lengths) > 1 + solver._STEPS_PER_STAGE and lengths.count(1) == 1
