"""Approximate statistics from mergeable sketches, for tables too large to shuffle for exact results."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from parcelcast.functions.sqltext import (
    literal,
    literal_list,
    aliased_columns,
    partition_clause,
)
from parcelcast.operators.columns import nan_to_null_exprs
from parcelcast.operators.distributions import SUMMARY_LEVELS
from parcelcast.operators.lookup import Lookup
from parcelcast.operators.reshape import numeric_cells, numeric_column_names, union_all

# Merge per-task sketches into this many groups first, so that no single task receives them all.
_MERGE_GROUPS = 256
# KLL sketches of this size have a rank error of about 0.0002, and are exact for fewer values than this.
_SKETCH_SIZE = 16_384


def _sketch_quantiles(
    df: DataFrame, by: Sequence[str], value: str, levels: Iterable[float]
) -> DataFrame:
    """Compute ``value_count``, ``min_value``, ``max_value`` and an approximate ``quantiles`` array per group."""
    partial_aggs = aliased_columns(
        n=f"count({value})",
        low=f"min({value})",
        high=f"max({value})",
        sketch=f"kll_sketch_agg_double({value}, {_SKETCH_SIZE})",
    )
    merged_sketch_sql = f"kll_merge_agg_double(sketch, {_SKETCH_SIZE})"
    quantiles_sql = f"kll_sketch_get_quantile_double({merged_sketch_sql}, array({literal_list(levels)}))"
    final_aggs = aliased_columns(
        value_count="sum(n)",
        min_value="min(low)",
        max_value="max(high)",
        quantiles=f"IF(sum(n) > 0, {quantiles_sql}, NULL)",
    )
    merge_group = aliased_columns(_group=f"spark_partition_id() % {_MERGE_GROUPS}")
    return (
        df.groupBy(*by, *merge_group).agg(*partial_aggs).groupBy(*by).agg(*final_aggs)
    )


def approx_quantiles(table: DataFrame) -> DataFrame:
    """Compute each numeric column's exact count, min and max, and quantiles with rank error well below 0.001."""
    long_df = union_all([numeric_cells(table), numeric_column_names(table)])
    quantile_cols = aliased_columns(
        {name: f"quantiles[{index}]" for index, name in enumerate(SUMMARY_LEVELS)}
    )
    quantiles_df = _sketch_quantiles(
        long_df, ["column_name"], "value", SUMMARY_LEVELS.values()
    )
    return quantiles_df.select(
        "column_name", "value_count", "min_value", *quantile_cols, "max_value"
    )


def approx_cardinality(table: DataFrame, precision_bits: int = 15) -> DataFrame:
    """Compute each column's exact non-null count and a HyperLogLog estimate of its distinct count.

    The default precision has a standard error of 0.6%.
    """
    structs_sql = ", ".join(
        f"struct({literal(name)} AS column_name, count({expr}) AS cells, "
        f"hll_sketch_agg(IF({expr} IS NULL, NULL, xxhash64({expr})), {precision_bits}) AS sketch)"
        for name, expr in nan_to_null_exprs(table).items()
    )
    final_aggs = aliased_columns(
        non_null_count="sum(cells)",
        distinct_estimate="hll_sketch_estimate(hll_union_agg(sketch))",
    )
    partial_aggs = aliased_columns(entries=f"array({structs_sql})")
    partial_df = table.groupBy(
        *aliased_columns(_group=f"spark_partition_id() % {_MERGE_GROUPS}")
    ).agg(*partial_aggs)
    # Union a global aggregate over zero rows so that every column is reported even for an empty table.
    sketches_df = union_all([partial_df, table.filter("false").agg(*partial_aggs)])
    return (
        sketches_df.selectExpr("inline(entries)")
        .groupBy("column_name")
        .agg(*final_aggs)
    )


def approx_ranking_quality(
    predictions: DataFrame, by: Sequence[str], resolution_bits: int = 10
) -> DataFrame:
    """Compute class counts of scored rows and approximate ROC AUC and average precision per group.

    Scores are bucketed at approximate quantiles of the positive class, and each boundary value gets its
    own bucket. Ties at a boundary are exact, and every other bucket holds about 0.1% of the positives,
    which bounds the error of both metrics regardless of score range or class balance.
    """
    window_sql = f"OVER ({partition_clause(by)} ORDER BY cell DESC)"
    cumulative_cols = aliased_columns(
        hits=f"sum(positives) {window_sql}", misses=f"sum(negatives) {window_sql}"
    )
    # Scores differ between boundaries, so on average only half of the bucket ranks above a positive.
    fraction_below = "IF(cell % 2 = 0, 0.5D, 0D)"
    true_positives = f"hits - {fraction_below} * (positives - 1)"
    precision = f"try_divide({true_positives}, {true_positives} + misses - {fraction_below} * negatives)"
    return (
        _class_counts_by_score_bucket(predictions, by, resolution_bits)
        .select("*", *cumulative_cols)
        .groupBy(*by)
        .agg(
            *aliased_columns(
                positive_count="sum(positives)",
                negative_count="sum(negatives)",
                roc_auc="try_divide(sum(negatives * (hits - positives / 2)), "
                "double(sum(positives)) * sum(negatives))",
                average_precision=f"try_divide(sum(positives * {precision}), sum(positives))",
            )
        )
    )


def _class_counts_by_score_bucket(
    predictions: DataFrame, by: Sequence[str], resolution_bits: int
) -> DataFrame:
    """Count classes per group and bucket (``cell``). Odd buckets are boundaries, even ones the ranges between."""
    num_boundaries = 2**resolution_bits - 1
    levels = (step / (num_boundaries - 1) for step in range(num_boundaries))
    quantiles_df = _sketch_quantiles(
        predictions.filter("y_true = 1"), by, "y_score", levels
    )
    boundaries_lookup = Lookup.of(
        quantiles_df.select(*by, *aliased_columns(cuts="array_distinct(quantiles)")), by
    )

    strides = literal_list(2**bit for bit in reversed(range(resolution_bits)))
    binary_search_sql = (
        f"aggregate(array({strides}), 0, "
        "(below, stride) -> IF(get(cuts, below + stride - 1) < y_score, below + stride, below), "
        "below -> 2 * below + IF(get(cuts, below) = y_score, 1, 0))"
    )
    return (
        boundaries_lookup.attach(predictions)
        .groupBy(*by, *aliased_columns(cell=binary_search_sql))
        .agg(
            *aliased_columns(
                positives="count_if(y_true = 1 AND y_score IS NOT NULL)",
                negatives="count_if(y_true = 0 AND y_score IS NOT NULL)",
            )
        )
    )
