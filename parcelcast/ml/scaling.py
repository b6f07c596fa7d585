"""Impute, clip and standardise numeric features using exact statistics from the training rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from parcelcast.functions.parsing import clean_number
from parcelcast.functions.sqltext import (
    constant_literal,
    double_array,
    aliased_columns,
    quoted,
)
from parcelcast.operators.ordering import running_sums
from parcelcast.operators.quantiles import (
    as_fraction,
    interpolate_sql,
    quantile,
    value_at_rank_sql,
)
from parcelcast.operators.reshape import value_counts_by_subset
from parcelcast.sources.scratch import checkpoint_eagerly

_GROUP_KEYS = ["subset", "feature"]
_SCALING_PARAMS = ("fill_value", "clip_low", "clip_high", "center", "spread")


@dataclass(frozen=True)
class NumericScaler:
    """Parameters to impute a feature with its median, clip it to two quantiles, then standardise it."""

    feature_name: str
    filled_count: int
    fill_value: float
    clip_low: float
    clip_high: float
    center: float
    spread: float


def raw_values_sql(scalers: Sequence[NumericScaler]) -> str:
    """Return SQL for the array of unscaled feature values."""
    elements_sql = ", ".join(
        f"double({quoted(scaler.feature_name)})" for scaler in scalers
    )
    return f"cast(array({elements_sql}) AS array<double>)"


def scaled_values_sql(scalers: Sequence[NumericScaler]) -> str:
    """Return SQL for the array of scaled feature values.

    The expression loops over constant arrays. With one expression per feature, the generated method
    would be too large for the JVM to JIT-compile, and several times slower.
    """
    fill, low, high, center, spread = (
        f"{double_array(getattr(scaler, field) for scaler in scalers)}[i]"
        for field in _SCALING_PARAMS
    )
    scaled_sql = f"(least(greatest(IF(x IS NULL OR isnan(x), {fill}, x), {low}), {high}) - {center}) / {spread}"
    return f"transform({raw_values_sql(scalers)}, (x, i) -> {scaled_sql})"


def scale_matrix(
    scalers: Sequence[NumericScaler], raw_values: np.ndarray
) -> np.ndarray:
    """Scale a matrix like :func:`scaled_values_sql`, treating NaN as missing. Runs on executors."""
    scaled = np.array(raw_values, float, order="F")
    for values, scaler in zip(scaled.T, scalers):
        values[np.isnan(values)] = scaler.fill_value
        values.clip(scaler.clip_low, scaler.clip_high, out=values)
        values -= scaler.center
        values /= scaler.spread
    return scaled


def _imputed_quantile_sql(level: float) -> str:
    """Return aggregate SQL for a quantile after median imputation of the missing values (``gaps``).

    Imputation inserts a run of medians into the sorted values. Lower values keep their rank and higher
    ones shift up by the run length, so the ranks computed before imputation can be reused.
    """

    def imputed_value_at_rank_sql(rank: str) -> str:
        original_rank = f"{rank} - gaps_total"
        shifted_value = (
            f"IF(max({original_rank}) >= 0, {value_at_rank_sql(original_rank)}, NULL)"
        )
        return f"greatest(least({value_at_rank_sql(rank)}, {quantile(0.5)}), {shifted_value})"

    numerator, denominator = as_fraction(level).as_integer_ratio()
    rank_numerator = f"(n_total + gaps_total - 1) * {numerator}"
    low = imputed_value_at_rank_sql(f"{rank_numerator} div {denominator}")
    high = imputed_value_at_rank_sql(
        f"({rank_numerator} + {denominator - 1}) div {denominator}"
    )
    return interpolate_sql(
        low, high, f"max({rank_numerator} % {denominator} / {denominator})"
    )


def fit_scalers(
    df: DataFrame,
    features: Sequence[str],
    subsets: Sequence[str],
    clip_quantiles: tuple[float, float],
) -> list[list[NumericScaler]]:
    """Fit scalers for each row subset, given as a SQL condition, skipping features with no observed values.

    The input is scanned once. All later steps work on counts of distinct values.
    """
    scalers: list[list[NumericScaler]] = [[] for _ in subsets]
    if not features:
        return scalers
    raw_counts_df = value_counts_by_subset(
        df, [f"double({quoted(name)})" for name in features], subsets
    )
    value_counts_df = checkpoint_eagerly(
        raw_counts_df.select(
            *_GROUP_KEYS, "rows", *aliased_columns(value=clean_number("value"))
        )
    )

    # Map nulls to a zero-weight sentinel that sorts last, so every row gets its group's null count.
    count_cols = aliased_columns(n="nvl2(value, rows, 0)", gaps="nvl2(value, 0, rows)")
    with_sentinel_df = value_counts_df.select(
        *_GROUP_KEYS, *count_cols, *aliased_columns(value="nvl(value, double('inf'))")
    )
    ranked_df = running_sums(with_sentinel_df, _GROUP_KEYS, "value", ["n", "gaps"])
    quantile_aggs = aliased_columns(
        gaps="max(gaps_total)",
        fill=quantile(0.5),
        low=_imputed_quantile_sql(clip_quantiles[0]),
        high=_imputed_quantile_sql(clip_quantiles[1]),
    )
    quantile_rows = sorted(
        ranked_df.filter("n > 0").groupBy(*_GROUP_KEYS).agg(*quantile_aggs).collect()
    )

    quantile_lookup = [[None] * len(features) for _ in subsets]
    for row in quantile_rows:
        quantile_lookup[row.subset][row.feature] = [row.fill, row.low, row.high]
    quantile_lookup_sql = f"{constant_literal(quantile_lookup, 'array<array<array<double>>>')}[subset][feature]"
    # Centre on the median, which is within one standard deviation of the mean, to keep the variance precise.
    offset_sql = "least(greatest(nvl(value, own[0]), own[1]), own[2]) - own[0]"
    moment_aggs = aliased_columns(
        mean="sum(rows * offset) / sum(rows)",
        square="sum(rows * offset * offset) / sum(rows)",
    )
    offsets_df = value_counts_df.select(
        "*", *aliased_columns(own=quantile_lookup_sql)
    ).select("*", *aliased_columns(offset=offset_sql))
    moments = {
        row[:2]: row[2:]
        for row in offsets_df.groupBy(*_GROUP_KEYS).agg(*moment_aggs).collect()
    }
    for subset, feature, null_count, median, low, high in quantile_rows:
        mean, mean_square = moments[subset, feature]
        stddev = max(0.0, mean_square - mean * mean) ** 0.5 or 1.0
        scaler = NumericScaler(
            features[feature], null_count, median, low, high, median + mean, stddev
        )
        scalers[subset].append(scaler)
    return scalers
