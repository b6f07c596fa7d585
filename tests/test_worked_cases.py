"""Query tests on small synthetic datasets with hand-calculated expected results."""

from __future__ import annotations

import datetime
import math

import pytest

from parcelcast.queries import evaluation, profile
from tests.support import assert_same_rows, write_table_like

GROUP = {"run_id": 1, "model_name": "m", "split_name": "test"}
TABLE_NAMES = """
    property_transactions rent_contracts hotel_stats price_predictions class_predictions
    class_backtest_predictions""".split()


@pytest.fixture
def run(spark, small_dir, tmp_path):
    """Run a query on tables given as ``(column names, rows)``. All other tables are empty."""

    def run_query(query, **tables):
        for name in TABLE_NAMES:
            columns, rows = tables.get(name, ("", []))
            records = (
                {
                    **GROUP,
                    "prediction_id": n,
                    "transaction_id": f"t{n:02}",
                    **dict(zip(columns.split(), row)),
                }
                for n, row in enumerate(rows)
            )
            write_table_like(small_dir, tmp_path, name, records)
        return query(spark, str(tmp_path))

    return run_query


def test_calibration_deduplicates_bin_edges_and_keeps_empty_bin(run):
    # The deciles of six scores lie at ranks 0, 0.5, 1, ...: 0.2 five times, 0.3, 0.4 three times, 0.7 and 1.
    scores = [(0.2, 0), (0.2, 0), (0.2, 1), (0.4, 0), (0.4, 1), (1.0, 1), (None, 1)]
    result = run(
        evaluation.calibration_deciles, class_predictions=("y_score y_true", scores)
    )
    expected = [
        (1, 0.2, 0.3, 3, 0.2, 1 / 3),
        (2, 0.3, 0.4, 2, 0.4, 0.5),
        (3, 0.4, 0.7, 0, None, None),
        (4, 0.7, 1.0, 1, 1.0, 1.0),
    ]
    assert_same_rows(result.drop(*GROUP), expected)


def test_threshold_sweep_applies_sigmoid_and_uses_inclusive_threshold(run):
    # The sigmoid maps these margins to probabilities 0.27, 0.5, 0.73 and 0.88.
    margins = [(-1.0, 0), (0.0, 1), (1.0, 0), (2.0, 1)]
    result = run(
        evaluation.threshold_sweep, class_predictions=("y_score y_true", margins)
    )
    expected = [
        *((percent, 0.5, 1.0, 2 / 3, 1.0) for percent in (10, 15, 20, 25)),
        *((percent, 2 / 3, 1.0, 0.8, 0.75) for percent in (30, 35, 40, 45, 50)),
        *((percent, 0.5, 0.5, 0.5, 0.5) for percent in (55, 60, 65, 70)),
        *((percent, 1.0, 0.5, 2 / 3, 0.25) for percent in (75, 80, 85)),
        (90, 0.0, 0.0, 0.0, 0.0),
    ]
    assert_same_rows(result.drop(*GROUP), expected)


# The quartiles of these nine prices are the third, fifth and seventh values: 100, 100 and 300.
PRICE_PREDICTION_CASES = (
    "y_true y_pred y_lower y_upper",
    [
        (0, 10),
        (50, 40, 40, 50),
        (100, 130, 120, 90),
        (100, 100, 90, None),
        (100, 60),
        (200, 100),
        (300, 600),
        (1000, 900, 800, 1100),
        (2000, 2100, 2050, 2150),
    ],
)


def test_value_bands_keep_empty_band_and_inverted_intervals(run):
    expected = [
        ("Q1_low", 5, 70.0, 68.0, 18.0, 0.25, 2.0, 0.5, -10.0),
        ("Q2_mid_low", 0, *[None] * 7),
        ("Q3_mid_high", 2, 250.0, 350.0, 200.0, 0.75, -100.0, None, None),
        ("Q4_high", 2, 1500.0, 1500.0, 100.0, 0.075, 0.0, 0.5, 200.0),
    ]
    assert_same_rows(
        run(
            evaluation.error_by_value_band, price_predictions=PRICE_PREDICTION_CASES
        ).drop(*GROUP),
        expected,
    )


def test_luxury_tail_has_one_bin_per_distinct_prediction(run):
    expected = [
        (1, 900.0, 1500.0, 1, 1000.0, 900.0, 100.0, 100.0, 1.0, 300.0),
        (2, 1500.0, 2100.0, 1, 2000.0, 2100.0, 100.0, -100.0, 0.0, 100.0),
    ]
    assert_same_rows(
        run(
            evaluation.luxury_tail_calibration, price_predictions=PRICE_PREDICTION_CASES
        ).drop(*GROUP),
        expected,
    )


def test_worst_segments_break_ties_by_name(run):
    sales = [
        (datetime.datetime(2020 + (n > 5), 6, 1), ("Villa", "Flat")[n % 2])
        for n in range(8)
    ]
    result = run(
        evaluation.worst_segments,
        price_predictions=PRICE_PREDICTION_CASES,
        class_predictions=("y_true y_pred", [(1, 0), (1, 0), *[(1, 1)] * 6]),
        property_transactions=("instance_date property_type_en", sales),
    )
    expected = [
        ("regression", "year", "2021", 2, 200.0),
        ("regression", "value_band", "Q3_mid_high", 2, 200.0),
        ("regression", "luxury_bin", "1", 1, 100.0),
        ("classification", "year", "2020", 6, 4 / 6),
        ("classification", "property_type", "Flat", 4, 0.75),
    ]
    assert_same_rows(result.drop(*GROUP), expected)


def test_classification_backtest_weights_folds_equally_and_skips_undefined_auc(run):
    # Fold 1 has accuracy 3/4, F1 2/3 and AUC 7/8; fold 2 has 0, 0 and 0; fold 3 has 1, 0 and an undefined AUC.
    first_fold = [(1, 1, 1, 0.9), (1, 1, 0, 0.4), (1, 0, 0, 0.4), (1, 0, 0, 0.1)]
    predictions = (
        "fold y_true y_pred y_score",
        [*first_fold, (2, 1, 0, -1.0), (2, 0, 1, 3.0), (3, 0, 0, 0.2)],
    )
    result = run(
        evaluation.classification_backtest_summary,
        class_backtest_predictions=predictions,
    )
    expected_metrics = (
        7 / 12,
        (13 / 48) ** 0.5,
        2 / 9,
        (4 / 27) ** 0.5,
        7 / 16,
        7 / 8 / 2**0.5,
        2**0.5,
    )
    assert_same_rows(result, [(1, "m", 3, 2, *expected_metrics)])


def test_histograms_cap_at_p99_and_log_transform_positive_values(run):
    # The 99th percentile of 0, 1, 3 and 103 is 100. With 40 bins from ln 2 to ln 104, ln 4 is at bin position 7.02.
    sales = (
        "actual_worth procedure_area",
        [(0, 7.0), (1, 7.0), (3, math.nan), (103, None)],
    )
    result = run(profile.value_histograms, property_transactions=sales)
    bin_width = math.log(52) / 40
    expected = [
        ("actual_worth", "capped", 0, 0.0, 2.5, 2),
        ("actual_worth", "capped", 1, 2.5, 5.0, 1),
        ("actual_worth", "capped", 39, 97.5, 100.0, 1),
        *(
            (
                "actual_worth",
                "log1p",
                n,
                math.log(2) + n * bin_width,
                math.log(2) + (n + 1) * bin_width,
                1,
            )
            for n in (0, 7, 39)
        ),
        ("procedure_area", "capped", 0, 7.0, 7.0, 2),
        ("procedure_area", "log1p", 0, math.log(8), math.log(8), 2),
    ]
    assert result.count() == 82
    assert_same_rows(result.filter("value_count > 0").drop("dataset"), expected)


def test_kernel_density_estimate_for_two_prices(run):
    # The ten sales split into seven training rows (all the same price), one validation row and two test rows.
    sales = [
        (datetime.datetime(2020, 1, 1 + n), price)
        for n, price in enumerate([5] * 8 + [9, 999])
    ]
    result = run(
        profile.price_density_by_split,
        property_transactions=("instance_date actual_worth", sales),
    )
    log_range = math.log(100)
    bandwidth = log_range / 2**0.5 / 2**0.2
    density = (
        (math.exp(-4.5) + math.exp(-((3 + log_range / bandwidth) ** 2) / 2))
        / 2
        / bandwidth
        / math.sqrt(2 * math.pi)
    )
    endpoints = [
        (0, math.log(10) - 3 * bandwidth),
        (199, math.log(1000) + 3 * bandwidth),
    ]
    assert result.count() == 200
    assert_same_rows(
        result.filter("grid_index IN (0, 199)"),
        [("test", *point, density, bandwidth) for point in endpoints],
    )


def test_box_stats_select_top_categories_before_dropping_null_amounts(run):
    sales = [("Flat", price) for price in (1, 10, 11, 12, 14, 20)]
    sales += [("Land", None)] * 3 + [(None, 4), (None, 8)]
    sales += [(letter, 5) for letter in "hgfedcbaZ"]
    columns = "property_type_en actual_worth"
    result = run(profile.box_stats_by_category, property_transactions=(columns, sales))
    expected = [
        ("Flat", 6, 10.0, 10.25, 11.5, 13.5, 14.0),
        ("Missing", 2, 4.0, 5.0, 6.0, 7.0, 8.0),
        *((letter, 1, *[5.0] * 5) for letter in "Zabcdef"),
    ]
    stats_by_type = result.filter("category_column = 'property_type_en'")
    assert_same_rows(stats_by_type.drop("dataset", "category_column"), expected)


def test_correlations_use_pairwise_complete_observations(run):
    sales = [
        (1, 1.0, 1, 8.0),
        (2, 3.0, 1, None),
        (3, 2.0, 1, 4.0),
        (4, math.nan, 1, 2.0),
    ]
    columns = "actual_worth procedure_area has_parking rent_value"
    result = run(profile.correlation_matrix, property_transactions=(columns, sales))
    correlations = {
        row[1:3]: row[3:]
        for row in result.filter("dataset = 'property_transactions'").collect()
    }
    assert len(correlations) == 144
    assert correlations["actual_worth", "procedure_area"] == pytest.approx((0.5, 3))
    assert correlations["rent_value", "actual_worth"] == pytest.approx((-1, 3))
    assert correlations["rent_value", "procedure_area"] == pytest.approx((-1, 2))
    assert (
        correlations["has_parking", "has_parking"]
        == correlations["actual_worth", "has_parking"]
        == (None, 4)
    )
