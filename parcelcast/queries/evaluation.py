"""Evaluation queries over stored predictions, covering all runs, models and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelcast.ml.features import FEATURE_SET_COMPARISONS
from parcelcast.operators import (
    bootstrap,
    class_metrics,
    comparison,
    price_metrics,
    sketches,
)
from parcelcast.operators.binning import histogram
from parcelcast.operators.lookup import Lookup
from parcelcast.operators.reshape import union_tagged
from parcelcast.operators.significance import fold_significance
from parcelcast.plans.segments import (
    transaction_facts,
    with_transaction_facts,
    worst_price_segments,
)
from parcelcast.session import run_concurrently
from parcelcast.sources.scratch import checkpoint_eagerly
from parcelcast.sources.tables import read_table

_MODEL_KEYS = ["run_id", "model_name"]
_GROUP_KEYS = ["run_id", "model_name", "split_name"]
_LEADERBOARD_KEYS = ["run_id", "split_name"]
_PRICE_METRICS = ["rmse", "mae", "r2"]


def _read_price_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_metrics.with_residuals(
        read_table(spark, data_dir, "price_predictions")
    )


def _read_banded_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_metrics.with_value_band(
        _read_price_residuals(spark, data_dir), _GROUP_KEYS
    )


def _read_class_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "class_predictions")


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "property_transactions")


def regression_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank price models on each metric and flag the best by RMSE per run and split."""
    metrics = price_metrics.regression_metrics(
        _read_price_residuals(spark, data_dir), _GROUP_KEYS
    )
    return comparison.leaderboard(metrics, _LEADERBOARD_KEYS, _PRICE_METRICS)


def prediction_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error, interval width and coverage, and value band of each price prediction."""
    columns = (
        "prediction_id residual absolute_error ape interval_width is_covered value_band"
    )
    return _read_banded_residuals(spark, data_dir).select(*columns.split())


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each price model's residuals in 40 equal-width bins."""
    return histogram(_read_price_residuals(spark, data_dir), _GROUP_KEYS, "residual")


def error_by_value_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price error and interval coverage per quartile of the actual price."""
    return price_metrics.error_by_value_band(
        _read_banded_residuals(spark, data_dir), _GROUP_KEYS
    )


def error_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price error and interval coverage per transaction year."""
    year_column = "transaction_year"
    residuals = with_transaction_facts(
        _read_price_residuals(spark, data_dir),
        _read_transactions(spark, data_dir),
        [year_column],
    )
    metric_columns = "row_count mae rmse actual_mean predicted_mean interval_coverage"
    return price_metrics.error_by_period(residuals, _GROUP_KEYS, year_column).select(
        *_GROUP_KEYS, year_column, *metric_columns.split()
    )


def top_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price model's 25 largest errors, with the transaction's date, area and type."""
    fact_columns = [
        "instance_date",
        "area_name_en",
        "property_type_en",
        "procedure_name_en",
    ]
    largest_errors = checkpoint_eagerly(
        price_metrics.largest_errors(
            _read_price_residuals(spark, data_dir), _GROUP_KEYS, "prediction_id"
        )
    )
    # Few transactions are among the largest errors, so filter out the rest before any shuffle.
    id_lookup = Lookup.of(
        largest_errors.select("transaction_id").distinct(), ["transaction_id"]
    )
    facts = transaction_facts(
        id_lookup.attach(_read_transactions(spark, data_dir), "inner"), fact_columns
    )
    error_columns = "error_rank transaction_id y_true y_pred residual absolute_error y_lower y_upper"
    enriched_errors = largest_errors.join(facts, "transaction_id", "left")
    return enriched_errors.select(
        "prediction_id", *_GROUP_KEYS, *error_columns.split(), *fact_columns
    )


def luxury_tail_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual prices in the top quartile, where models tend to underpredict."""
    return price_metrics.tail_calibration(
        _read_banded_residuals(spark, data_dir), _GROUP_KEYS
    )


def bootstrap_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each price model's test metrics."""
    predictions = read_table(spark, data_dir, "price_predictions", spread=True)
    test_predictions = predictions.filter("split_name = 'test'")
    return bootstrap.bootstrap_regression(
        test_predictions, _MODEL_KEYS, "prediction_id"
    )


def classification_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank classifiers on each metric and flag the best by ROC AUC per run and split."""
    metrics = class_metrics.classification_metrics(
        _read_class_predictions(spark, data_dir), _GROUP_KEYS
    )
    return comparison.leaderboard(
        metrics, _LEADERBOARD_KEYS, ["roc_auc", "f1", "accuracy"]
    )


def probability_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's balanced accuracy, average precision and Brier score."""
    return class_metrics.probability_quality(
        _read_class_predictions(spark, data_dir), _GROUP_KEYS
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each classifier's predictions by actual and predicted label."""
    return class_metrics.confusion_matrix(
        _read_class_predictions(spark, data_dir), _GROUP_KEYS
    )


def roc_and_precision_recall_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's ROC and precision-recall curves, with one point per distinct score."""
    return class_metrics.ranking_curves(
        _read_class_predictions(spark, data_dir), _GROUP_KEYS
    )


def approx_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each classifier's ROC AUC and average precision without shuffling the scores."""
    return sketches.approx_ranking_quality(
        _read_class_predictions(spark, data_dir), _GROUP_KEYS
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 at thresholds from 10% to 90%, for choosing an operating point."""
    return class_metrics.threshold_sweep(
        _read_class_predictions(spark, data_dir), _GROUP_KEYS
    )


def calibration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the predicted probability with the observed high-value rate in each score decile."""
    return class_metrics.calibration_curve(
        _read_class_predictions(spark, data_dir), _GROUP_KEYS
    )


def accuracy_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's accuracy per year and for the ten most frequent property types."""
    enriched_predictions = with_transaction_facts(
        _read_class_predictions(spark, data_dir),
        _read_transactions(spark, data_dir),
        ["transaction_year", "property_type_en"],
    )
    return class_metrics.accuracy_by_segment(enriched_predictions, _GROUP_KEYS)


def bootstrap_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each classifier's test metrics."""
    test_predictions = _read_class_predictions(spark, data_dir).filter(
        "split_name = 'test'"
    )
    return bootstrap.bootstrap_classification(test_predictions, _MODEL_KEYS)


def worst_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's worst-performing year, value band, luxury bin and property type."""

    def compute_band_and_tail_metrics() -> tuple[DataFrame, DataFrame]:
        banded_residuals = _read_banded_residuals(spark, data_dir)
        calibration = price_metrics.tail_calibration(banded_residuals, _GROUP_KEYS)
        return (
            price_metrics.value_band_metrics(banded_residuals, _GROUP_KEYS),
            calibration,
        )

    year_metrics, (band_metrics, tail_metrics), segment_accuracy = run_concurrently(
        spark,
        lambda: error_by_year(spark, data_dir),
        compute_band_and_tail_metrics,
        lambda: accuracy_by_segment(spark, data_dir),
    )
    return _union_tasks(
        worst_price_segments(year_metrics, band_metrics, tail_metrics, _GROUP_KEYS),
        comparison.worst_segments(segment_accuracy, _GROUP_KEYS, "accuracy"),
    )


def _union_tasks(regression: DataFrame, classification: DataFrame) -> DataFrame:
    return union_tagged(
        "task", {"regression": regression, "classification": classification}
    )


def _metrics_by_split(
    spark: SparkSession, data_dir: str, *splits: str
) -> tuple[DataFrame, DataFrame]:
    price_residuals, class_predictions = (
        df.filter(df.split_name.isin(*splits))
        for df in (
            _read_price_residuals(spark, data_dir),
            _read_class_predictions(spark, data_dir),
        )
    )
    return (
        price_metrics.regression_metrics(price_residuals, _GROUP_KEYS),
        class_metrics.classification_metrics(class_predictions, _GROUP_KEYS),
    )


def generalization_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between each model's validation and test metrics, to detect overfitting or drift."""
    regression_metrics, classification_metrics = _metrics_by_split(
        spark, data_dir, "validation", "test"
    )
    return _union_tasks(
        comparison.generalization_gap(regression_metrics, _MODEL_KEYS, _PRICE_METRICS),
        comparison.generalization_gap(
            classification_metrics, _MODEL_KEYS, ["accuracy", "f1", "roc_auc"]
        ),
    )


def metric_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each reloaded model reproduces the test metrics it was saved with."""
    regression_metrics, classification_metrics = _metrics_by_split(
        spark, data_dir, "test", "retest"
    )
    return _union_tasks(
        comparison.reconcile_metrics(
            regression_metrics, _MODEL_KEYS, price_metrics.REGRESSION_METRICS
        ),
        comparison.reconcile_metrics(
            classification_metrics, _MODEL_KEYS, class_metrics.CLASSIFICATION_METRICS
        ),
    )


def _fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = read_table(spark, data_dir, "backtest_predictions")
    return price_metrics.regression_metrics(
        predictions, ["run_id", "feature_set", "fold"]
    )


def backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feature set's mean error and its stability across folds, per backtest run."""
    metrics = _fold_metrics(spark, data_dir)
    return comparison.summarize_folds(
        metrics, ["run_id", "feature_set"], _PRICE_METRICS
    )


def classification_backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each classifier's mean accuracy, F1 and AUC and their stability across folds, per run."""
    predictions = read_table(spark, data_dir, "class_backtest_predictions")
    metrics = class_metrics.classification_metrics(predictions, [*_MODEL_KEYS, "fold"])
    return comparison.summarize_classifier_folds(metrics, _MODEL_KEYS)


def paired_fold_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate feature set's per-fold improvement over its baseline."""
    return comparison.paired_fold_deltas(
        _fold_metrics(spark, data_dir),
        ["run_id"],
        FEATURE_SET_COMPARISONS,
        _PRICE_METRICS,
    )


def ablation_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess the significance of each feature set's improvement across folds, using bootstrap and sign-flip tests."""
    group_keys = ["run_id", "candidate_set", "baseline_set", "metric"]
    return fold_significance(paired_fold_deltas(spark, data_dir), group_keys)
