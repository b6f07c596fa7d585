"""Metric comparisons across models, splits, segments and folds."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from parcelcast.functions.measures import TIE_TOLERANCE
from parcelcast.functions.sqltext import literal_list, aliased_columns, partition_clause
from parcelcast.operators.ordering import rank_with_tolerance_sql, top_per_group
from parcelcast.operators.reshape import union_tagged, unpivot

LOWER_IS_BETTER = ("mse", "rmse", "mae", "brier_score")
# Standard deviations of rates below this threshold are floating-point noise.
_MIN_RATE_STDDEV = 1e-12


def leaderboard(
    metrics_df: DataFrame,
    by: Sequence[str],
    metric_names: Sequence[str],
    model_column: str = "model_name",
) -> DataFrame:
    """Add ``<metric>_rank`` for each metric, and an ``is_best`` flag based on the first metric.

    Tied models share the minimum rank. Ties for ``is_best`` are broken by model name.
    """
    rank_exprs = {
        f"{metric}_rank": rank_with_tolerance_sql(
            metric, by, highest_first=metric not in LOWER_IS_BETTER
        )
        for metric in metric_names
    }
    best_model = f"min(IF({metric_names[0]}_rank = 1, {model_column}, NULL)) OVER ({partition_clause(by)})"
    return metrics_df.select("*", *aliased_columns(rank_exprs)).select(
        "*", *aliased_columns(is_best=f"{model_column} <=> {best_model}")
    )


def pivot_metrics(
    metrics_df: DataFrame,
    keys: Sequence[str],
    metric_names: Iterable[str],
    side_conditions: Mapping[str, str],
) -> DataFrame:
    """Pivot to one row per key and ``metric``, with one value column per side of a comparison.

    ``side_conditions`` maps each value column to the SQL condition that selects its row of
    ``metrics_df``. Keys that are missing a side are dropped.
    """
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in side_conditions.items()
    )
    tagged_df = metrics_df.select(
        "*", *aliased_columns(side=f"CASE {when_clauses} END")
    ).filter("side IS NOT NULL")
    value_exprs = {
        name: f"max(value) FILTER (WHERE side = '{name}')" for name in side_conditions
    }
    return (
        unpivot(
            tagged_df,
            {name: name for name in metric_names},
            [*keys, "side"],
            name="metric",
        )
        .groupBy(*keys, "metric")
        .agg(*aliased_columns(value_exprs, side_count="count(1)"))
        .filter(f"side_count = {len(side_conditions)}")
        .drop("side_count")
    )


def generalization_gap(
    metrics_df: DataFrame, keys: Sequence[str], metric_names: Iterable[str]
) -> DataFrame:
    """Return each metric's ``validation`` and ``test`` values, and test minus validation as ``gap``."""
    side_conditions = {
        "validation_value": "split_name = 'validation'",
        "test_value": "split_name = 'test'",
    }
    paired_df = pivot_metrics(metrics_df, keys, metric_names, side_conditions)
    return paired_df.select("*", *aliased_columns(gap="test_value - validation_value"))


def reconcile_metrics(
    metrics_df: DataFrame, keys: Sequence[str], metric_names: Iterable[str]
) -> DataFrame:
    """Compare saved metrics (split ``test``) with recomputed metrics (split ``retest``).

    An absolute difference within floating-point tolerance is reported as 0.
    """
    side_conditions = {
        "saved_value": "split_name = 'test'",
        "recomputed_value": "split_name = 'retest'",
    }
    delta = "abs(saved_value - recomputed_value)"
    tolerance = f"{TIE_TOLERANCE}D * greatest(1, abs(saved_value))"
    paired_df = pivot_metrics(metrics_df, keys, metric_names, side_conditions)
    return paired_df.select(
        "*", *aliased_columns(abs_delta=f"IF({delta} <= {tolerance}, 0D, {delta})")
    )


def union_segments(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Union ``kind: (df, segment column)`` entries, adding ``segment_kind`` and ``segment``."""
    return union_tagged(
        "segment_kind",
        {
            kind: df.select("*", *aliased_columns(segment=f"string({column})"))
            for kind, (df, column) in tables.items()
        },
    )


def worst_segments(segments_df: DataFrame, by: Sequence[str], metric: str) -> DataFrame:
    """Return the non-empty segment with the worst ``metric_value`` per group and ``segment_kind``."""
    keys = [*by, "segment_kind"]
    agg_func = "max" if metric in LOWER_IS_BETTER else "min"
    worst_value = f"{agg_func}({metric}) OVER ({partition_clause(keys)})"
    tied_df = (
        segments_df.filter("row_count > 0")
        .select(
            *keys,
            "segment",
            "row_count",
            *aliased_columns(metric_value=metric, worst=worst_value),
        )
        .filter(f"abs(metric_value - worst) <= {TIE_TOLERANCE}D * abs(worst)")
    )
    return top_per_group(tied_df, keys, "segment", 1, "place").drop("worst", "place")


def summarize_folds(
    metrics_df: DataFrame, by: Sequence[str], metric_names: Sequence[str]
) -> DataFrame:
    """Compute each group's fold count and each metric's unweighted mean and sample standard deviation.

    The first metric also gets its minimum, maximum and instability (coefficient of variation).
    """
    primary_metric = metric_names[0]
    agg_exprs = {"folds": "int(count(fold))"}
    for name in metric_names:
        agg_exprs |= {
            f"mean_{name}": f"avg({name})",
            f"sd_{name}": f"stddev_samp({name})",
        }
        if name == primary_metric:
            agg_exprs |= {f"min_{name}": f"min({name})", f"max_{name}": f"max({name})"}
    agg_exprs[f"{primary_metric}_instability"] = (
        f"try_divide(stddev_samp({primary_metric}), avg({primary_metric}))"
    )
    return metrics_df.groupBy(*by).agg(*aliased_columns(agg_exprs))


def summarize_classifier_folds(metrics_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the mean and standard deviation of accuracy, F1 and AUC across each group's folds.

    Also counts all folds and the folds with a non-null AUC.
    """
    agg_exprs = {"folds": "int(count(fold))", "roc_auc_folds": "int(count(roc_auc))"}
    for name in ("accuracy", "f1", "roc_auc"):
        stddev = (
            f"IF(stddev_samp({name}) < {_MIN_RATE_STDDEV}D, 0D, stddev_samp({name}))"
        )
        agg_exprs |= {f"mean_{name}": f"avg({name})", f"sd_{name}": stddev}
    summary_df = metrics_df.groupBy(*by).agg(*aliased_columns(agg_exprs))
    return summary_df.select(
        "*",
        *aliased_columns(roc_auc_instability="try_divide(sd_roc_auc, mean_roc_auc)"),
    )


def paired_fold_deltas(
    metrics_df: DataFrame,
    by: Sequence[str],
    comparisons: Iterable[tuple[str, str]],
    metric_names: Iterable[str],
) -> DataFrame:
    """Compute the per-fold improvement of each candidate ``feature_set`` over its baseline.

    A positive ``improvement`` always favours the candidate. Differences caused only by
    floating-point summation order are reported as exactly 0.
    """
    pairs_sql = ", ".join(f"struct({literal_list(pair)})" for pair in comparisons)
    side_conditions = {
        "candidate_value": "feature_set = candidate_set",
        "baseline_value": "feature_set = baseline_set",
    }
    paired_df = pivot_metrics(
        metrics_df.selectExpr(
            "*", f"inline(array({pairs_sql})) AS (candidate_set, baseline_set)"
        ),
        [*by, "candidate_set", "baseline_set", "fold"],
        metric_names,
        side_conditions,
    )
    improvement = f"""
        CASE WHEN abs(candidate_value - baseline_value) <= 1e-13 * abs(baseline_value) THEN 0D
             WHEN metric IN ({literal_list(LOWER_IS_BETTER)}) THEN baseline_value - candidate_value
             ELSE candidate_value - baseline_value END"""
    return paired_df.select("*", *aliased_columns(improvement=improvement))
