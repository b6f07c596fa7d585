"""Tests for sampling, sketches and resampling against exact or brute-force reference results."""

from __future__ import annotations

import itertools
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from parcelcast.operators import sketches
from parcelcast.operators.columns import column_profile
from parcelcast.operators.reshape import create_local_df
from parcelcast.operators.sampling import seeded_sample
from parcelcast.queries import evaluation, evaluation_sql, profile
from parcelcast.sources.tables import read_table
from tests.support import (
    to_pandas,
    to_tuples,
    assert_same_rows,
    pairwise_auc,
    run_sql,
    settings,
)

MODEL_KEYS = ["run_id", "model_name"]


def test_sample_is_uniform_and_deterministic(spark, data_dir):
    columns = ["transaction_id", "procedure_area", "actual_worth"]
    transactions = pd.read_parquet(
        f"{data_dir}/property_transactions.parquet", columns=columns
    )
    population = transactions[
        (transactions.procedure_area > 0) & (transactions.actual_worth > 0)
    ]
    sample = to_pandas(profile.size_price_sample(spark, data_dir))
    assert len(sample) == 3000 < len(population)
    assert Counter(sample[columns].itertuples(False)) <= Counter(
        population.itertuples(False)
    )
    assert np.allclose(10**sample.log_price, sample.actual_worth)
    for name in columns[1:]:
        ecdfs = [
            np.sort(t[name]).searchsorted(population[name]) / len(t)
            for t in (sample, population)
        ]
        assert np.abs(ecdfs[0] - ecdfs[1]).max() < 0.05

    shuffled_df = spark.createDataFrame(
        population.sample(frac=1, random_state=1)
    ).repartition(5)
    assert_same_rows(
        seeded_sample(shuffled_df, 3000), sample[columns].itertuples(False)
    )


def test_duplicate_rows_are_sampled_independently(spark):
    df = spark.range(60_000).selectExpr("IF(id < 20000, -1, id) AS k")
    assert 280 < seeded_sample(df, 1000).where("k = -1").count() < 390
    assert sorted(to_tuples(seeded_sample(df.limit(3), 10))) == [(-1,)] * 3


def test_column_profile_lists_most_frequent_values(spark):
    rows = list(zip("bbcad", [None] * 5, [1.0, float("nan"), None, 1.0, 1.0]))
    df = create_local_df(
        spark, rows + [(None, None, None)] * 3, "t string, e string, x double"
    )
    sample_values = dict(
        to_tuples(column_profile(df).select("column_name", "sample_values"))
    )
    assert sample_values == {"t": "b | a | c", "e": "", "x": "1.0"}


def read_non_null_values(data_dir: str, row) -> pd.Series:
    return (
        pd.read_parquet(f"{data_dir}/{row.dataset}.parquet", columns=[row.column_name])
        .squeeze()
        .dropna()
    )


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    rows = profile.approx_numeric_quantiles(spark, data_dir).collect()
    assert len(rows) == 16 + 13
    for row in rows:
        values = read_non_null_values(data_dir, row)
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for percentile in (1, 5, 25, 50, 75, 95, 99):
            assert (values < row[f"p{percentile:02d}"]).sum() <= (
                percentile / 100 + 0.001
            ) * len(values) + 1
            assert (values <= row[f"p{percentile:02d}"]).sum() >= (
                percentile / 100 - 0.001
            ) * len(values) - 1


def test_approx_cardinality_is_within_tolerance(spark, data_dir):
    rows = profile.approx_column_cardinality(spark, data_dir).collect()
    assert len(rows) == 47 + 41
    for row in rows:
        values = read_non_null_values(data_dir, row)
        assert row.non_null_count == len(values)
        assert row.distinct_estimate == pytest.approx(values.nunique(), rel=0.05, abs=2)


@pytest.mark.parametrize("row_count", [0, 3])
def test_sketches_include_empty_and_all_nan_columns(spark, row_count):
    df = spark.range(row_count).selectExpr("double('nan') AS x")
    assert to_tuples(sketches.approx_cardinality(df)) == [("x", 0, 0)]
    assert to_tuples(sketches.approx_quantiles(df)) == [("x", 0, *[None] * 9)]


def test_approx_ranking_quality_is_within_tolerance_on_sample_data(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"""SELECT run_id, model_name, split_name, scored_rows, roc_auc, average_precision
            FROM ({evaluation_sql.CLASSIFICATION_LEADERBOARD})
            JOIN ({evaluation_sql.PROBABILITY_QUALITY}) USING (run_id, model_name, split_name)""",
    ).to_pandas()
    estimated = to_pandas(evaluation.approx_ranking_quality(spark, data_dir))
    joined = exact.merge(estimated, on=[*MODEL_KEYS, "split_name"])
    assert len(joined) == len(exact)
    assert (joined.positive_count + joined.negative_count == joined.scored_rows).all()
    np.testing.assert_allclose(joined.roc_auc_x, joined.roc_auc_y, atol=0.005)
    np.testing.assert_allclose(
        joined.average_precision_x, joined.average_precision_y, atol=0.01
    )


@pytest.mark.parametrize("positive_share", [0.0005, 0.3, 0.999])
def test_approx_ranking_quality_handles_class_imbalance(spark, positive_share):
    rng = np.random.default_rng(5)
    rows = pd.DataFrame(
        {"k": 1, "y_true": (rng.random(20_000) < positive_share).astype(int)}
    )
    rows["y_score"] = np.exp(9 * np.maximum(-0.5, rng.normal(2.5 * rows.y_true)))
    df = create_local_df(
        spark, rows.itertuples(False), "k int, y_true int, y_score double"
    )
    estimate = sketches.approx_ranking_quality(df, ["k"]).first()
    positives = rows[rows.y_true == 1]
    ranks = [t.y_score.rank(method="max", ascending=False) for t in (positives, rows)]
    assert estimate.roc_auc == pytest.approx(
        pairwise_auc(rows.y_true, rows.y_score), abs=0.002
    )
    assert estimate.average_precision == pytest.approx(
        (ranks[0] / ranks[1]).mean(), abs=0.004
    )


def price_metrics(rows: pd.DataFrame, copies: np.ndarray) -> dict[str, np.ndarray]:
    weights = copies / len(rows)
    y_true = rows.y_true.to_numpy()
    errors = y_true - rows.y_pred.to_numpy()
    mse = weights @ errors**2
    variance = weights @ y_true**2 - (weights @ y_true) ** 2
    return {
        "mse": mse,
        "rmse": mse**0.5,
        "mae": weights @ abs(errors),
        "r2": 1 - mse / variance,
    }


def class_metrics(rows: pd.DataFrame, copies: np.ndarray) -> dict[str, np.ndarray]:
    y_true, y_pred, y_score = (
        rows[name].to_numpy() for name in ("y_true", "y_pred", "y_score")
    )
    true_positives = copies @ (y_true * y_pred)
    positives, negatives = (
        copies * ((y_true == label) & ~np.isnan(y_score)) for label in (1, 0)
    )
    concordance = (np.sign(np.nan_to_num(y_score[:, None] - y_score)) + 1) / 2
    return {
        "accuracy": copies @ (y_true == y_pred) / len(rows),
        "precision_rate": true_positives / np.maximum(1, copies @ y_pred),
        "recall_rate": true_positives / np.maximum(1, copies @ y_true),
        "f1": 2 * true_positives / np.maximum(1, copies @ (y_true + y_pred)),
        "roc_auc": (positives @ concordance * negatives).sum(1)
        / (positives.sum(1) * negatives.sum(1)),
    }


@pytest.mark.parametrize(
    "query, table, metrics, sql",
    [
        (
            evaluation.bootstrap_regression_metrics,
            "price",
            price_metrics,
            "REGRESSION_LEADERBOARD",
        ),
        (
            evaluation.bootstrap_classification_metrics,
            "class",
            class_metrics,
            "CLASSIFICATION_LEADERBOARD",
        ),
    ],
)
def test_bootstrap_matches_reference_resampling(
    spark, data_dir, query, table, metrics, sql
):
    result = (
        to_pandas(query(spark, data_dir))
        .set_index([*MODEL_KEYS, "metric"])
        .sort_index()
    )
    leaderboard = (
        run_sql(data_dir, getattr(evaluation_sql, sql))
        .to_pandas()
        .query("split_name == 'test'")
    )
    exact = leaderboard.melt(
        MODEL_KEYS, result.index.unique("metric"), "metric"
    ).set_index([*MODEL_KEYS, "metric"])
    np.testing.assert_allclose(
        result.estimate, exact.sort_index().value, rtol=1e-9, atol=1e-12
    )
    assert not (result.ci_lower > result.ci_upper).any()

    test_predictions = pd.read_parquet(f"{data_dir}/{table}_predictions.parquet").query(
        "split_name == 'test'"
    )
    large_groups = [
        (key, rows)
        for key, rows in test_predictions.groupby(MODEL_KEYS)
        if len(rows) >= 200
    ]
    assert large_groups
    for key, rows in large_groups:
        resample_counts = np.random.default_rng(0).multinomial(
            len(rows), np.full(len(rows), 1 / len(rows)), 4000
        )
        for name, replicates in metrics(rows, resample_counts.astype(float)).items():
            actual = result.loc[(*key, name)]
            tolerance = 1e-9 * abs(replicates.mean())
            low, high = np.quantile(replicates, [[0.001, 0.1], [0.9, 0.999]]) + [
                -tolerance,
                tolerance,
            ]
            assert actual.row_count == len(rows)
            assert (
                abs(actual.boot_mean - replicates.mean())
                <= 0.35 * replicates.std() + tolerance
            )
            assert (
                low[0] <= actual.ci_lower <= low[1]
                and high[0] <= actual.ci_upper <= high[1]
            )


def test_significance_matches_exact_permutation_test(spark, data_dir):
    keys = ["run_id", "candidate_set", "baseline_set", "metric"]
    result = (
        to_pandas(evaluation.ablation_significance(spark, data_dir))
        .set_index(keys)
        .sort_index()
    )
    deltas = (
        run_sql(data_dir, evaluation_sql.PAIRED_FOLD_DELTAS)
        .to_pandas()
        .dropna()
        .groupby(keys)
    )
    assert len(result) == len(deltas)
    for key, rows in deltas:
        gains = rows.improvement.to_numpy()
        actual = result.loc[key]
        null_distribution = np.abs(
            np.array(list(itertools.product([1, -1], repeat=len(gains)))) @ gains
        )
        p_value = ((null_distribution >= abs(gains.sum()) * (1 - 1e-9)).sum() + 1) / (
            2 ** len(gains) + 1
        )
        assert (actual.folds, actual.p_value) == (len(gains), pytest.approx(p_value))
        assert actual.mean_improvement == pytest.approx(gains.mean())
        assert actual.is_meaningful == (actual.ci_lower > 0 and p_value < 0.05)

        bootstrap_means = (
            np.random.default_rng(0).choice(gains, (50_000, len(gains))).mean(axis=1)
        )
        tolerance = 1e-9 * np.abs(gains).max()
        low, high = np.quantile(bootstrap_means, [[0.008, 0.05], [0.95, 0.992]]) + [
            -tolerance,
            tolerance,
        ]
        assert (
            low[0] <= actual.ci_lower <= low[1]
            and high[0] <= actual.ci_upper <= high[1]
        )
