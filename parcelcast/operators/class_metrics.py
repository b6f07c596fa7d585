"""Evaluation metrics for high-value classification, overall and by segment.

Predictions have 0/1 labels ``y_true`` and ``y_pred`` and a nullable ``y_score``. ``by`` lists the
grouping columns (model, run, split or fold), so a single query plan evaluates every group.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from parcelcast.functions.measures import logistic, ratio_or_zero
from parcelcast.functions.sqltext import literal_list, aliased_columns, partition_clause
from parcelcast.operators.binning import summarize_by_quantile_bin
from parcelcast.operators.lookup import Lookup, join_groups
from parcelcast.operators.ordering import (
    SLICE_COLUMN,
    running_sums,
    slice_large_groups,
    tally_values,
    top_per_group,
)
from parcelcast.operators.reshape import union_tagged

CONFUSION_COUNTS = {
    "tp": "count_if(y_true = 1 AND y_pred = 1)",
    "fn": "count_if(y_true = 1 AND y_pred = 0)",
    "fp": "count_if(y_true = 0 AND y_pred = 1)",
    "tn": "count_if(y_true = 0 AND y_pred = 0)",
}

_ROW_COUNT_SQL = "(tp + fn + fp + tn)"
_POSITIVE_CLASS_METRICS = {
    "precision_rate": ratio_or_zero("tp", "tp + fp"),
    "recall_rate": ratio_or_zero("tp", "tp + fn"),
    "f1": ratio_or_zero("2 * tp", "2 * tp + fp + fn"),
}
CLASSIFICATION_METRICS = {
    "accuracy": f"try_divide(tp + tn, {_ROW_COUNT_SQL})",
    **_POSITIVE_CLASS_METRICS,
    "roc_auc": "try_divide(wins, double(positives) * negatives)",
}

_IS_MARGIN = "(min(y_score) < 0 OR max(y_score) > 1) IS TRUE"


def merge_score_ranges(ranges_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge summaries of non-overlapping score ranges into one summary per group.

    A summary holds the minimum ``y_score``, the four confusion counts, the scored ``positives`` and
    ``negatives``, and ``wins``: the number of positive-negative pairs in which the positive scores
    higher, with ties counting as half (the Mann-Whitney U statistic).
    """
    preceding_frame = (
        "ORDER BY y_score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    negatives_below = f"coalesce(sum(double(negatives)) OVER ({partition_clause(by)} {preceding_frame}), 0)"
    sums = {
        name: f"sum({name})" for name in (*CONFUSION_COUNTS, "positives", "negatives")
    }
    return (
        ranges_df.select("*", *aliased_columns(beaten=negatives_below))
        .groupBy(*by)
        .agg(
            *aliased_columns(
                sums, y_score="min(y_score)", wins="sum(wins + positives * beaten)"
            )
        )
    )


def metrics_from_score_ranges(ranges_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's classification metrics from its score range summaries."""
    metrics = aliased_columns(row_count=_ROW_COUNT_SQL, **CLASSIFICATION_METRICS)
    return merge_score_ranges(ranges_df, by).select(*by, *metrics)


def classification_metrics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``row_count``, accuracy, precision, recall, F1 and exact ROC AUC per group.

    The AUC excludes rows with a null score, and is null unless both classes remain.
    """
    counts_df = tally_values(predictions, by, "y_score", CONFUSION_COUNTS)
    per_score_df = slice_large_groups(counts_df, by, "y_score").select(
        "*",
        *aliased_columns(
            positives="IF(y_score IS NULL, 0, tp + fn)",
            negatives="IF(y_score IS NULL, 0, fp + tn)",
            wins="IF(y_score IS NULL, 0, (tp + fn) / 2 * (fp + tn))",
        ),
    )
    ranges_df = (
        merge_score_ranges(per_score_df, [*by, SLICE_COLUMN])
        if SLICE_COLUMN in per_score_df.columns
        else per_score_df
    )
    return metrics_from_score_ranges(ranges_df, by)


def confusion_matrix(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return four rows per group, with the ``row_count`` of each actual/predicted label pair."""
    stack_sql = "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (y_true, y_pred, row_count)"
    return (
        predictions.groupBy(*by)
        .agg(*aliased_columns(CONFUSION_COUNTS))
        .selectExpr(*by, stack_sql)
    )


def _cumulative_class_counts(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    count_exprs = {"hits": "count_if(y_true = 1)", "misses": "count_if(y_true = 0)"}
    counts_df = tally_values(
        predictions.filter("y_score IS NOT NULL"), by, "y_score", count_exprs
    )
    return running_sums(counts_df, by, "y_score", list(count_exprs), descending=True)


_CUMULATIVE_PRECISION = "hits_running / (hits_running + misses_running)"


def ranking_curves(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact ROC and precision-recall curves, with one point per group and distinct score."""
    return _cumulative_class_counts(predictions, by).select(
        *by,
        *aliased_columns(
            score_threshold="y_score",
            true_positives="hits_running",
            false_positives="misses_running",
            recall_rate="try_divide(hits_running, hits_total)",
            false_positive_rate="try_divide(misses_running, misses_total)",
            precision_rate=_CUMULATIVE_PRECISION,
        ),
    )


def probability_quality(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute balanced accuracy, average precision and the Brier score per group."""
    recalls = [
        f"avg(int(y_pred = y_true)) FILTER (WHERE y_true = {label})" for label in (0, 1)
    ]
    brier_scores = [
        f"avg(pow({probability} - y_true, 2))"
        for probability in (logistic("y_score"), "y_score")
    ]
    metrics_df = predictions.groupBy(*by).agg(
        *aliased_columns(
            scored_rows="count(y_score)",
            is_margin=_IS_MARGIN,
            balanced_accuracy=f"coalesce(({' + '.join(recalls)}) / 2, {', '.join(recalls)})",
            brier_score=f"IF({_IS_MARGIN}, {', '.join(brier_scores)})",
        )
    )
    agg_exprs = aliased_columns(
        average_precision=f"try_divide(sum(hits * ({_CUMULATIVE_PRECISION})), sum(hits))"
    )
    avg_precision_df = (
        _cumulative_class_counts(predictions, by).groupBy(*by).agg(*agg_exprs)
    )
    return join_groups(metrics_df, avg_precision_df, by).select(
        *by,
        "scored_rows",
        "is_margin",
        "balanced_accuracy",
        "average_precision",
        "brier_score",
    )


def with_probability(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Drop rows with a null score and add a ``probability`` column.

    The probability is the score itself, unless any score in the group lies outside [0, 1]. In that
    case all of the group's scores are treated as margins and passed through the logistic function.
    """
    scored_df = predictions.filter("y_score IS NOT NULL")
    margin_lookup = Lookup.of(
        scored_df.groupBy(*by).agg(*aliased_columns(is_margin=_IS_MARGIN)), by
    )
    probability = aliased_columns(
        probability=f"IF(is_margin, {logistic('y_score')}, y_score)"
    )
    return margin_lookup.attach(scored_df).select("*", *probability)


def threshold_sweep(
    predictions: DataFrame,
    by: Sequence[str],
    threshold_pcts: Iterable[int] = range(10, 95, 5),
) -> DataFrame:
    """Compute precision, recall, F1 and predicted positive rate at each probability threshold.

    A row is predicted positive if its probability is at or above the threshold.
    """
    thresholds = sorted(set(threshold_pcts))
    thresholds_met = " + ".join(
        f"int(probability >= {percent} / 100)" for percent in thresholds
    )
    counts_df = (
        with_probability(predictions, by)
        .groupBy(*by, "y_true", *aliased_columns(passed=thresholds_met))
        .count()
    )
    confusion_counts = aliased_columns(
        tp="sum(IF(y_true = 1 AND passed > step, count, 0))",
        fn="sum(IF(y_true = 1 AND passed <= step, count, 0))",
        fp="sum(IF(y_true = 0 AND passed > step, count, 0))",
        row_count="sum(count)",
    )
    rates = aliased_columns(
        _POSITIVE_CLASS_METRICS, predicted_positive_rate="(tp + fp) / row_count"
    )
    return (
        counts_df.selectExpr(
            "*", f"posexplode(array({literal_list(thresholds)})) (step, threshold_pct)"
        )
        .groupBy(*by, "threshold_pct")
        .agg(*confusion_counts)
        .select(*by, "threshold_pct", *rates)
    )


def calibration_curve(
    predictions: DataFrame, by: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute the mean probability and observed positive rate per probability quantile bin."""
    agg_exprs = {
        "mean_probability": "avg(probability)",
        "observed_positive_rate": "avg(y_true)",
    }
    scored_df = with_probability(predictions, by)
    return summarize_by_quantile_bin(scored_df, by, "probability", num_bins, agg_exprs)


def accuracy_by(predictions: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Compute row count, accuracy, and actual and predicted positive rates per group and segment.

    Each non-null value of ``column`` is one ``segment``.
    """
    agg_exprs = aliased_columns(
        row_count="count(1)",
        accuracy="avg(int(y_pred = y_true))",
        positive_rate="avg(y_true)",
        predicted_positive_rate="avg(y_pred)",
    )
    non_null_df = predictions.dropna(subset=column)
    return non_null_df.groupBy(*by, *aliased_columns(segment=f"string({column})")).agg(
        *agg_exprs
    )


def accuracy_by_segment(
    predictions: DataFrame, by: Sequence[str], max_types: int = 10
) -> DataFrame:
    """Compute accuracy by ``transaction_year`` and by each group's most frequent property types."""
    by_type_df = accuracy_by(predictions, by, "property_type_en")
    top_types_df = top_per_group(
        by_type_df, by, "row_count DESC, accuracy DESC, segment", max_types, "place"
    )
    by_year_df = accuracy_by(predictions, by, "transaction_year")
    segments_df = union_tagged(
        "segment_kind", {"year": by_year_df, "property_type": top_types_df}
    )
    return segments_df.select(*by, "segment_kind", *by_year_df.columns[len(by) :])
