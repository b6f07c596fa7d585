"""Example and property tests for rent history, hotel features, data splits and the feature encoder."""

from __future__ import annotations

from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.ml import Pipeline
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from parcelcast.ml.encoder import FeatureEncoder, FeatureEncoderModel
from parcelcast.operators.reshape import create_local_df
from parcelcast.operators.splits import (
    Fold,
    Fractions,
    Timeline,
    backtest_folds,
    tuning_folds,
)
from parcelcast.plans.master import build_master
from parcelcast.sources.tables import MarketTables, read_market
from tests.support import to_tuples, assert_same_rows


def make_market_tables(spark, sales, contracts=(), figures=()) -> MarketTables:
    return MarketTables(
        create_local_df(
            spark,
            [(str(sale_date), sale_date, 1, area_id) for sale_date, area_id in sales],
            "transaction_id string, instance_date timestamp_ntz, actual_worth bigint, area_id bigint",
        ),
        create_local_df(
            spark,
            contracts,
            """contract_id string, area_id bigint, contract_start_date timestamp_ntz,
               annual_amount bigint, actual_area double""",
        ),
        create_local_df(
            spark,
            figures,
            "h_indicator string, h_type string, time_period long, obs_value long",
        ),
    )


def test_rent_history_matches_expected_values(spark):
    contracts = [
        ("a", 1, datetime(2020, 1, 5), 100, 10.0),
        ("b", 1, datetime(2020, 1, 31, 23, 59), 300, 0.0),
        ("c", 1, datetime(2020, 3, 1), 600, 20.0),
        ("mistyped", 1, datetime(9020, 3, 1), 7, 7.0),
    ]
    dates = [
        datetime(2019, 12, 31),
        *(datetime(2020, month, 1) for month in (1, 3, 4, 6, 7, 8)),
    ]
    sales = [
        *((date, 1) for date in dates),
        (datetime(2020, 9, 1), 2),
        (datetime(2020, 10, 1), None),
    ]
    master_df = build_master(make_market_tables(spark, sales, contracts)).orderBy(
        "instance_date"
    )
    feature_names = """
        feature_available hist_contract_count hist_price_per_area_mean last_3m_amount_mean
        last_6m_contract_count last_6m_price_per_area_mean"""
    assert to_tuples(
        master_df.select(*(f"rent_{name}" for name in feature_names.split()))
    ) == [
        (None, None, None, None, None, None),
        (0, None, None, None, None, None),
        (1, 2, 40.0, 200.0, 2, 10.0),
        (1, 3, 1000 / 30, 400.0, 3, 20.0),
        (1, 3, 1000 / 30, 600.0, 3, 20.0),
        (1, 3, 1000 / 30, None, 3, 20.0),
        (1, 3, 1000 / 30, None, 1, 30.0),
        (0, 0, None, None, 0, None),
        (None, None, None, None, None, None),
    ]


@pytest.mark.parametrize(
    "lag, expected",
    [(0, [(None, 0), (5.0, 1), (5.0, 0)]), (1, [(1.0, 1), (1.0, 0), (5.0, 1)])],
)
def test_hotel_features_forward_fill_only_within_transaction_years(
    spark, lag, expected
):
    sales = [(datetime(year, 6, 1), 1) for year in (2016, 2017, 2018)]
    tables = make_market_tables(
        spark, sales, figures=[("SITES", "_ALL", 2015, 1), ("SITES", "_ALL", 2017, 5)]
    )
    master_df = build_master(tables, lag).orderBy("instance_date")
    assert (
        to_tuples(master_df.select("hotel_sites__all", "hotel_feature_available"))
        == expected
    )


def test_future_contracts_do_not_leak_into_earlier_transactions(spark, small_dir):
    tables = read_market(spark, small_dir)
    factor = expr("IF(contract_start_date >= TIMESTAMP_NTZ'2019-06-01', 3, 1)")
    scaled_df = tables.rent_contracts.withColumns(
        {name: col(name) * factor for name in ("annual_amount", "actual_area")}
    )
    before_df, after_df = (
        build_master(t) for t in (tables, tables._replace(rent_contracts=scaled_df))
    )
    assert_same_rows(
        *(
            df.filter("transaction_month <= '2019-06-01'")
            for df in (before_df, after_df)
        )
    )
    total = F.sum("rent_hist_annual_amount_mean")
    assert after_df.agg(total).first()[0] > 1.1 * before_df.agg(total).first()[0]


def test_timeline_split_is_independent_of_partitioning(spark):
    df = spark.range(90).selectExpr(
        "string(id % 80) AS transaction_id",
        "make_timestamp_ntz(2020, 1, 1 + id % 4, 0, 0, 0) instance_date",
    )
    original = Timeline.of(df)
    repartitioned = Timeline.of(df.repartition(7))
    assert (original.train_rows, original.development_rows, original.row_count) == (
        62,
        76,
        90,
    )
    assert_same_rows(original.rows, repartitioned.rows)


@pytest.mark.parametrize(
    "train, validation", [(0, 0.1), (0.7, -0.1), (0.7, 0.3), (float("nan"), 0.1)]
)
def test_invalid_split_fractions_are_rejected(train, validation):
    with pytest.raises(ValueError, match="fractions"):
        Fractions(train, validation)


def test_fold_plans_match_expected_values():
    assert backtest_folds(5000) == [Fold(k, 2000 + 500 * k, 500) for k in range(1, 6)]
    assert backtest_folds(120) == [Fold(1, 70, 25), Fold(2, 95, 25)]
    assert backtest_folds(10) == [Fold(1, 8, 2)]
    assert backtest_folds(2) == tuning_folds(4) == []
    assert len(backtest_folds(5000, folds=8, min_train_rows=1000, test_rows=400)) == 8
    assert tuning_folds(23) == [Fold(k, 3 + 4 * k, 4) for k in range(1, 5)]


@hypothesis_settings(database=None)
@given(rows=st.integers(3, 10**12), asked=st.integers(1, 12))
def test_folds_are_contiguous_and_end_at_last_row(rows, asked):
    for folds in filter(None, [backtest_folds(rows, asked), tuning_folds(rows, asked)]):
        assert len(folds) <= asked and folds[0].train_rows > 0
        assert [fold.end for fold in folds] == [
            fold.train_rows for fold in folds[1:]
        ] + [rows]


@pytest.fixture
def training_rows(spark):
    sizes = [1.0, 2.0, 3.0, 4.0, 100.0, None]
    kinds = ["b", "b", None, "Missing", "a", "c"]
    rows = [(size, 7, None, kind, "x", None) for size, kind in zip(sizes, kinds)]
    schema = (
        "size double, fixed int, unseen double, kind string, same string, blank string"
    )
    return create_local_df(spark, rows, schema)


def test_encoder_fit_and_transform_match_expected_values(
    spark, training_rows, either_plan, tmp_path
):
    (encoder,) = (
        Pipeline(stages=[FeatureEncoder(min_level_rows=2)]).fit(training_rows).stages
    )
    size_scale, fixed_scale = encoder.scales
    assert (size_scale.filled_count, size_scale.fill_value) == (1, 3.0)
    fitted_params = (
        size_scale.clip_low,
        size_scale.clip_high,
        size_scale.center,
        size_scale.spread,
    )
    assert fitted_params == pytest.approx((1.05, 95.2, 18.041667, 34.518430))
    assert (fixed_scale.center, fixed_scale.spread) == (7.0, 1.0)
    assert sorted(to_tuples(encoder.vocabulary)) == [
        (0, "kind", "Missing", False, 2, 1),
        (1, "kind", "b", False, 2, 1),
        (2, "kind", None, True, 2, 2),
        (3, "same", "x", False, 6, 1),
    ]

    encoder.save(str(tmp_path))
    reloaded = FeatureEncoderModel.load(spark, str(tmp_path))
    test_rows = [
        (1e9, 8, 1.0, "never seen", "y", "z"),
        (float("nan"), None, None, None, "x", None),
    ]
    test_df = create_local_df(spark, test_rows, training_rows.schema.toDDL())
    clipped, imputed = (
        (x - size_scale.center) / size_scale.spread for x in (size_scale.clip_high, 3.0)
    )
    expected = [([clipped, 0.0], [2, -1]), ([imputed, 0.0], [0, 3])]
    assert_same_rows(
        reloaded.transform(test_df).select("numeric_values", "slots"), expected
    )
    assert_same_rows(
        reloaded.restricted_to(["same"]).transform(test_df).select("slots"),
        [([-1],), ([0],)],
    )


def test_fit_each_matches_fitting_subsets_separately(training_rows):
    estimator = FeatureEncoder(min_level_rows=2)
    conditions = ["size < 3", "kind IS NULL", "false"]
    for condition, actual in zip(
        conditions, estimator.fit_each(training_rows, conditions)
    ):
        expected = estimator.fit(training_rows.filter(condition))
        assert (actual.scales, actual.ranges) == (expected.scales, expected.ranges)
        assert_same_rows(actual.vocabulary, expected.vocabulary)
