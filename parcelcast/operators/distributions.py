"""Numeric distributions per group: summary statistics, box plots, trends and density estimates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from parcelcast.functions.measures import percent
from parcelcast.functions.parsing import clean_number
from parcelcast.functions.sqltext import aliased_columns, quoted
from parcelcast.operators.lookup import Lookup, join_groups
from parcelcast.operators.ordering import top_per_group
from parcelcast.operators.quantiles import quantiles_from_counts, value_counts
from parcelcast.operators.reshape import union_all

SUMMARY_LEVELS = {f"p{level:02d}": level / 100 for level in (1, 5, 25, 50, 75, 95, 99)}

# Beyond this many bandwidths a Gaussian kernel is below 1e-31, far under any reported density.
_KERNEL_CUTOFF = 12
_MIN_DENSITY = 1e-12


def _count_where_sql(condition: str) -> str:
    """Return a SQL aggregate over value counts that counts the rows matching ``condition``."""
    return f"sum(IF({condition}, n, 0))"


def numeric_summary(
    df: DataFrame, by: Sequence[str], value_column: str = "value"
) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min, max and exact quantiles per group.

    Groups whose values are all missing are still included.
    """
    counts_df = value_counts(df, by, value_column)
    stats_lookup = Lookup.of(quantiles_from_counts(counts_df, by, SUMMARY_LEVELS), by)
    agg_exprs = aliased_columns(
        value_count=_count_where_sql("value IS NOT NULL"),
        missing_count=_count_where_sql("value IS NULL"),
        missing_pct=percent(_count_where_sql("value IS NULL"), "sum(n)"),
        mean_value="max(mean_value)",
        sd_value="sqrt(try_divide(sum(n * pow(value - mean_value, 2)), max(value_count) - 1))",
        min_value="min(value)",
        **{name: f"max({name})" for name in SUMMARY_LEVELS},
        max_value="max(value)",
        zero_count=_count_where_sql("value = 0"),
        negative_count=_count_where_sql("value < 0"),
    )
    return stats_lookup.attach(counts_df).groupBy(*by).agg(*agg_exprs)


def box_statistics(
    df: DataFrame,
    by: Sequence[str],
    value_column: str = "value",
    iqr_multiplier: float = 1.5,
) -> DataFrame:
    """Compute quartiles, fences, whiskers and outlier counts for each group with non-null values.

    The fences lie ``iqr_multiplier`` IQRs beyond the quartiles. A whisker ends at the most extreme
    value within its fence, and never inside the box.
    """
    counts_df = value_counts(df, by, value_column).filter("value IS NOT NULL")
    quartiles_df = quantiles_from_counts(
        counts_df, by, {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
    )
    bounds = aliased_columns(
        iqr="q3 - q1",
        lower_bound=f"q1 - {iqr_multiplier}D * (q3 - q1)",
        upper_bound=f"q3 + {iqr_multiplier}D * (q3 - q1)",
    )
    bounds_lookup = Lookup.of(quartiles_df.drop("mean_value").select("*", *bounds), by)
    outlier_count = _count_where_sql("value < lower_bound OR value > upper_bound")
    agg_exprs = aliased_columns(
        whisker_low="min(IF(value >= lower_bound, least(value, q1), q1))",
        whisker_high="max(IF(value <= upper_bound, greatest(value, q3), q3))",
        outlier_count=outlier_count,
        outlier_pct=percent(outlier_count, "sum(n)"),
    )
    return (
        bounds_lookup.attach(counts_df, "inner")
        .groupBy(*bounds_lookup.table.columns)
        .agg(*agg_exprs)
    )


def filter_top_categories(
    df: DataFrame, by: Sequence[str], category_column: str = "category", limit: int = 10
) -> DataFrame:
    """Keep the rows in each group's ``limit`` most frequent categories."""
    counts_df = df.groupBy(*by, category_column).count()
    top_df = top_per_group(
        counts_df, by, f"count DESC, {quoted(category_column)}", limit, "place"
    )
    return Lookup.of(
        top_df.select(*by, category_column), [*by, category_column]
    ).attach(df, "inner")


def count_and_median(
    df: DataFrame, by: Sequence[str], value_column: str = "value"
) -> DataFrame:
    """Compute ``record_count`` (including null values) and the exact ``median_value`` per group."""
    counts_df = value_counts(df, by, value_column)
    medians_df = quantiles_from_counts(counts_df, by, {"median_value": 0.5}).select(
        *by, "median_value"
    )
    return join_groups(
        counts_df.groupBy(*by).agg(*aliased_columns(record_count="sum(n)")),
        medians_df,
        by,
    )


def kernel_density(
    df: DataFrame, by: Sequence[str], value_column: str = "value", num_points: int = 200
) -> DataFrame:
    """Estimate a Gaussian kernel ``density`` per group at ``num_points`` evenly spaced grid values.

    The bandwidth follows Scott's rule and the grid extends three bandwidths past the minimum and
    maximum. Each distinct value contributes only to grid points within the kernel cutoff. Groups
    with a constant value are omitted.
    """
    values_df = df.select(
        *by, *aliased_columns(value=clean_number(quoted(value_column)))
    ).filter("value IS NOT NULL")
    bandwidth = "stddev_samp(value) * pow(count(1), -0.2D)"
    grid_params = aliased_columns(
        value_count="count(1)",
        bandwidth=bandwidth,
        origin=f"min(value) - 3 * {bandwidth}",
        step=f"(max(value) - min(value) + 6 * {bandwidth}) / {num_points - 1}",
        varies="min(value) < max(value)",
    )
    grid_lookup = Lookup.of(
        values_df.groupBy(*by).agg(*grid_params).filter("varies"), by
    )

    first_index = (
        f"greatest(0, floor((value - {_KERNEL_CUTOFF} * bandwidth - origin) / step))"
    )
    last_index = f"least({num_points - 1}, ceil((value + {_KERNEL_CUTOFF} * bandwidth - origin) / step))"
    contributions_df = grid_lookup.attach(
        values_df.groupBy(*by, "value").count(), "inner"
    ).select(
        "*",
        *aliased_columns(
            grid_index=f"explode(sequence(int({first_index}), int({last_index})))"
        ),
    )
    full_grid_df = grid_lookup.table.select(
        "*", *aliased_columns(grid_index=f"explode(sequence(0, {num_points - 1}))")
    )

    grid_value = "origin + grid_index * step"
    kernel = f"exp(-pow(({grid_value} - value) / bandwidth, 2) / 2)"
    density = f"sum(count * {kernel} / (value_count * bandwidth * sqrt(2 * pi())))"
    agg_exprs = aliased_columns(
        grid_value=f"max({grid_value})",
        density=f"IF({density} >= {_MIN_DENSITY}D, {density}, 0D)",
        bandwidth="max(bandwidth)",
    )
    return (
        union_all([contributions_df, full_grid_df])
        .groupBy(*by, "grid_index")
        .agg(*agg_exprs)
    )
