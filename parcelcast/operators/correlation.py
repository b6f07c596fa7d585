"""Correlation and linear fits between columns, using pairwise-complete observations."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from parcelcast.functions.measures import pearson
from parcelcast.functions.parsing import clean_number
from parcelcast.functions.sqltext import literal_list, aliased_columns, quoted
from parcelcast.operators.ordering import top_per_group
from parcelcast.operators.reshape import numeric_columns, union_all

# Correlations that are equal up to floating-point noise are ordered by column name.
_ABS_CORRELATION_ORDER = "bround(abs(correlation), 12) DESC NULLS LAST, column_a"


def pair_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute the Pearson ``correlation`` and ``pair_count`` of each column pair in one pass."""
    columns = sorted({column for pair in pairs for column in pair})
    numbers_sql = ", ".join(clean_number(quoted(column)) for column in columns)

    def index_by_pair(items: Sequence) -> str:
        return f"array({literal_list(items)})[pair]"

    x_columns, y_columns = zip(*pairs)
    x, y = (
        f"numbers[{index_by_pair([columns.index(c) for c in side])}]"
        for side in (x_columns, y_columns)
    )
    explode_pairs_sql = f"explode(sequence(0, {len(pairs) - 1})) AS pair"
    points_df = (
        df.selectExpr(f"array({numbers_sql}) AS numbers")
        .selectExpr("numbers", explode_pairs_sql)
        .select(
            "pair",
            *aliased_columns(
                x=f"IF({y} IS NULL, NULL, {x})", y=f"IF({x} IS NULL, NULL, {y})"
            ),
        )
    )
    agg_exprs = aliased_columns(
        column_a=index_by_pair(x_columns),
        column_b=index_by_pair(y_columns),
        correlation=pearson("x", "y"),
        pair_count="count(x)",
    )
    all_pairs_df = df.sparkSession.sql(f"SELECT {explode_pairs_sql}")
    return (
        union_all([points_df, all_pairs_df])
        .groupBy("pair")
        .agg(*agg_exprs)
        .drop("pair")
    )


def _target_correlations(df: DataFrame, target: str) -> DataFrame:
    return pair_correlations(df, [(column, target) for column in numeric_columns(df)])


def top_correlations(df: DataFrame, target: str, limit: int = 12) -> DataFrame:
    """Return the top numeric columns by absolute correlation with ``target``, including itself."""
    non_null_df = _target_correlations(df, target).filter("correlation IS NOT NULL")
    return top_per_group(
        non_null_df, [], _ABS_CORRELATION_ORDER, limit, "correlation_rank"
    ).selectExpr(
        "column_a AS column_name", "correlation_rank", "correlation", "pair_count"
    )


def correlation_matrix(df: DataFrame, target: str, size: int = 12) -> DataFrame:
    """Return the long-format correlation matrix of the columns most correlated with ``target``."""
    top_df = top_per_group(
        _target_correlations(df, target), [], _ABS_CORRELATION_ORDER, size, "place"
    )
    top_columns = [row.column_a for row in top_df.collect()] or [target]
    upper_triangle_df = pair_correlations(
        df, list(combinations_with_replacement(top_columns, 2))
    )
    symmetric_pairs = (
        "array_distinct(array(array(column_a, column_b), array(column_b, column_a)))"
    )
    return upper_triangle_df.selectExpr(
        "*", f"explode({symmetric_pairs}) AS cell"
    ).selectExpr(
        "cell[0] AS column_a", "cell[1] AS column_b", "correlation", "pair_count"
    )


def filter_positive_pairs(
    df: DataFrame, x: str, y: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast ``x`` and ``y`` to double and keep the rows where both are positive."""
    numeric_df = df.select(
        *keep, *aliased_columns({name: clean_number(quoted(name)) for name in (x, y)})
    )
    return numeric_df.filter(f"{quoted(x)} > 0 AND {quoted(y)} > 0")


def fit_power_law(df: DataFrame, x: str, y: str) -> DataFrame:
    """Return one row with the least-squares fit of log10 ``y`` on log10 ``x`` and their raw correlation."""
    pairs_df = filter_positive_pairs(df, x, y).toDF("x", "y")
    return pairs_df.agg(
        *aliased_columns(
            pair_count="count(1)",
            slope="IF(min(x) < max(x), regr_slope(log10(y), log10(x)), NULL)",
            intercept="IF(min(x) < max(x), regr_intercept(log10(y), log10(x)), NULL)",
            raw_correlation=pearson("x", "y"),
        )
    )
