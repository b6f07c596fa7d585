"""Evaluation metrics for price predictions, overall and by segment.

Predictions must have ``y_true`` and ``y_pred``; interval metrics also need ``y_lower`` and ``y_upper``.
``by`` lists the columns that identify a model, run, split or fold, so one query plan evaluates them all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from parcelcast.functions.sqltext import literal_list, aliased_columns
from parcelcast.operators.binning import summarize_by_quantile_bin
from parcelcast.operators.lookup import Lookup, join_groups
from parcelcast.operators.ordering import top_per_group
from parcelcast.operators.quantiles import exact_quantiles, compress_for_quantiles
from parcelcast.sources.scratch import checkpoint_eagerly

_ERROR = "(y_true - y_pred)"
_MSE = f"avg({_ERROR} * {_ERROR})"

REGRESSION_METRICS = {
    "mse": _MSE,
    "rmse": f"sqrt({_MSE})",
    "mae": f"avg(abs({_ERROR}))",
    "r2": f"""
        CASE WHEN count(1) < 2 THEN NULL
             WHEN min(y_true) = max(y_true) THEN IF({_MSE} = 0, 1D, 0D)
             ELSE 1 - try_divide({_MSE}, var_pop(y_true)) END""",
}

VALUE_BANDS = ("Q1_low", "Q2_mid_low", "Q3_mid_high", "Q4_high")

_SEGMENT_AGGREGATES = {
    "actual_mean": "avg(y_true)",
    "predicted_mean": "avg(y_pred)",
    "mae": "avg(absolute_error)",
    "mean_residual": "avg(residual)",
    "interval_coverage": "avg(int(is_covered))",
    "mean_interval_width": "avg(interval_width)",
}


def regression_metrics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``row_count``, ``mse``, ``rmse``, ``mae`` and ``r2`` per group.

    ``r2`` is null for a single row. For a constant price it is 1 if all predictions are exact, else 0.
    """
    return predictions.groupBy(*by).agg(
        *aliased_columns(row_count="count(1)", **REGRESSION_METRICS)
    )


def with_residuals(predictions: DataFrame) -> DataFrame:
    """Add error columns, plus the interval width and coverage flag for rows with both bounds."""
    return predictions.select(
        "*",
        *aliased_columns(
            residual=_ERROR,
            absolute_error=f"abs({_ERROR})",
            ape=f"try_divide(abs({_ERROR}), y_true)",
            interval_width="y_upper - y_lower",
            is_covered="IF(y_lower + y_upper IS NULL, NULL, y_true BETWEEN y_lower AND y_upper)",
        ),
    )


def with_value_band(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``value_band``, the quartile of each row's actual price within its group."""
    levels = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
    group_sizes_df = predictions.groupBy(*by).agg(
        *aliased_columns(row_count="count(1)")
    )
    prices_df = compress_for_quantiles(
        predictions, by, "y_true", levels.values(), group_sizes_df
    )
    quartiles_df = exact_quantiles(prices_df, by, "value", levels).select(*by, *levels)
    band_index_sql = " + ".join(f"int(y_true > {quartile})" for quartile in levels)
    band_cols = aliased_columns(
        value_band=f"array({literal_list(VALUE_BANDS)})[{band_index_sql}]"
    )
    return (
        Lookup.of(quartiles_df, by)
        .attach(predictions)
        .select("*", *band_cols)
        .drop(*levels)
    )


def value_band_metrics(banded_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the row count, means, error and interval metrics per group and non-empty value band."""
    return banded_df.groupBy(*by, "value_band").agg(
        *aliased_columns(row_count="count(1)", **_SEGMENT_AGGREGATES)
    )


def error_by_value_band(banded_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return :func:`value_band_metrics` plus the exact median APE, with all four bands per group."""
    keys = [*by, "value_band"]
    metrics_df = checkpoint_eagerly(value_band_metrics(banded_df, by))
    # Compression reads its input twice. Checkpoint it to avoid repeating the band lookup in the same task.
    ape_df = compress_for_quantiles(
        checkpoint_eagerly(banded_df.select(*keys, "ape")),
        keys,
        "ape",
        [0.5],
        metrics_df,
    )
    medians_df = exact_quantiles(ape_df, keys, "value", {"median_ape": 0.5})
    joined_df = join_groups(metrics_df, medians_df.select(*keys, "median_ape"), keys)
    metric_names = [*_SEGMENT_AGGREGATES]
    metric_names.insert(metric_names.index("mae") + 1, "median_ape")
    band_exprs = {
        name: f"max({name}) FILTER (WHERE value_band = band)" for name in metric_names
    }
    return (
        joined_df.selectExpr(
            "*", f"explode(array({literal_list(VALUE_BANDS)})) AS band"
        )
        .groupBy(*by, "band")
        .agg(
            *aliased_columns(
                row_count="sum(IF(value_band = band, row_count, 0))", **band_exprs
            )
        )
        .withColumnRenamed("band", "value_band")
    )


def tail_calibration(
    banded_df: DataFrame, by: Sequence[str], num_bins: int = 5
) -> DataFrame:
    """Compare actual and predicted prices in the highest value band, by quantile bin of the prediction."""
    top_band_df = banded_df.filter(banded_df.value_band == VALUE_BANDS[-1])
    return summarize_by_quantile_bin(
        top_band_df, by, "y_pred", num_bins, _SEGMENT_AGGREGATES, at_most_distinct=True
    )


def error_by_period(
    residuals_df: DataFrame, by: Sequence[str], period_col: str
) -> DataFrame:
    """Compute the row count, error, bias, means and interval coverage per group and non-null period."""
    agg_cols = aliased_columns(
        row_count="count(1)", rmse=REGRESSION_METRICS["rmse"], **_SEGMENT_AGGREGATES
    )
    return (
        residuals_df.dropna(subset=period_col).groupBy(*by, period_col).agg(*agg_cols)
    )


def largest_errors(
    residuals_df: DataFrame, by: Sequence[str], key_col: str, limit: int = 25
) -> DataFrame:
    """Return each group's largest absolute errors with an ``error_rank``, breaking ties by lowest key."""
    return top_per_group(
        residuals_df, by, f"absolute_error DESC, {key_col}", limit, "error_rank"
    )
