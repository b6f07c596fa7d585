"""DuckDB SQL equivalents of the exact (non-approximate) queries in :mod:`parcelcast.queries.evaluation`."""

from __future__ import annotations

from parcelcast.queries.shared_sql import (
    TRANSACTION_FACTS_CTE,
    RESIDUALS_CTE,
    list_quantile_sql,
)

_GROUP_KEYS = "run_id, model_name, split_name"


def _price_metrics_sql(table: str, keys: str) -> str:
    return f"""
        SELECT {keys}, count(*) AS row_count, avg((y_true - y_pred) ** 2) AS mse, sqrt(mse) AS rmse,
               avg(abs(y_true - y_pred)) AS mae,
               CASE WHEN count(*) = 1 THEN NULL WHEN min(y_true) = max(y_true) THEN (mse = 0)::DOUBLE
                    ELSE 1 - mse / var_pop(y_true) END AS r2
        FROM {table} GROUP BY {keys}"""


def _positive_class_metrics_sql(is_predicted_positive: str) -> str:
    true_positives = f"count(*) FILTER ({is_predicted_positive} AND y_true = 1)"
    return f"""
        coalesce({true_positives} / nullif(count(*) FILTER ({is_predicted_positive}), 0), 0) AS precision_rate,
        coalesce({true_positives} / nullif(sum(y_true), 0), 0) AS recall_rate,
        coalesce(2 * {true_positives} / nullif(count(*) FILTER ({is_predicted_positive}) + sum(y_true), 0), 0) AS f1"""


_PRICE_METRICS_CTE = (
    f"price_metrics AS ({_price_metrics_sql('price_predictions', _GROUP_KEYS)})"
)


def _class_metrics_sql(table: str, keys: str) -> str:
    """Build the classification metric CTEs, deriving ROC AUC from the positives' rank sum (Mann-Whitney U)."""
    return f"""
    ranked AS (
        SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY y_score)
                  + (count(*) OVER (PARTITION BY {keys}, y_score) - 1) / 2 AS mid_rank
        FROM {table} WHERE y_score IS NOT NULL),
    areas AS (
        SELECT {keys}, (sum(mid_rank * y_true) - sum(y_true) * (sum(y_true) + 1) / 2)
                         / nullif(sum(y_true) * sum(1 - y_true), 0) AS roc_auc
        FROM ranked GROUP BY ALL),
    class_metrics AS (
        SELECT {keys}, count(*) AS row_count, avg((y_true = y_pred)::INT) AS accuracy,
               {_positive_class_metrics_sql("y_pred = 1")}, max(roc_auc) AS roc_auc
        FROM {table} LEFT JOIN areas USING ({keys}) GROUP BY {keys})"""


_CLASS_METRICS_CTE = _class_metrics_sql("class_predictions", _GROUP_KEYS)


def _leaderboard_sql(table: str, metric_signs: dict[str, str]) -> str:
    rank_columns = ", ".join(
        f"""CASE WHEN {metric} IS NOT NULL THEN 1 + len([
                rival FOR rival IN list({metric}) OVER rivals
                IF {sign}(rival - {metric}) > 1e-9 * abs({metric})])::INT END AS {metric}_rank"""
        for metric, sign in metric_signs.items()
    )
    return f"""
    SELECT *, coalesce(model_name = min(model_name) FILTER ({next(iter(metric_signs))}_rank = 1)
                                    OVER (PARTITION BY run_id, split_name), false) AS is_best
    FROM (SELECT *, {rank_columns} FROM {table} WINDOW rivals AS (PARTITION BY run_id, split_name))"""


REGRESSION_LEADERBOARD = f"""
    WITH {_PRICE_METRICS_CTE} {_leaderboard_sql("price_metrics", {"rmse": "-", "mae": "-", "r2": "+"})}"""

CLASSIFICATION_LEADERBOARD = f"""
    WITH {_CLASS_METRICS_CTE}
    {_leaderboard_sql("class_metrics", {"roc_auc": "+", "f1": "+", "accuracy": "+"})}"""

_BANDED_CTE = f"""{RESIDUALS_CTE},
    banded AS (
        SELECT *, CASE WHEN y_true <= quantile_cont(y_true, 0.25) OVER own THEN 'Q1_low'
                       WHEN y_true <= quantile_cont(y_true, 0.5) OVER own THEN 'Q2_mid_low'
                       WHEN y_true <= quantile_cont(y_true, 0.75) OVER own THEN 'Q3_mid_high'
                       ELSE 'Q4_high' END AS value_band
        FROM residuals WINDOW own AS (PARTITION BY {_GROUP_KEYS}))"""

PREDICTION_RESIDUALS = f"""
    WITH {_BANDED_CTE}
    SELECT prediction_id, residual, absolute_error, ape, interval_width, is_covered, value_band
    FROM banded"""

RESIDUAL_HISTOGRAM = f"""
    WITH {RESIDUALS_CTE},
    series AS (
        SELECT {_GROUP_KEYS}, list(residual) AS rs, min(residual) AS lo, max(residual) AS hi
        FROM residuals GROUP BY ALL)
    SELECT {_GROUP_KEYS}, bin::INT AS bin_number, lo + bin * (hi - lo) / 40 AS bin_lower,
           lo + (bin + 1) * (hi - lo) / 40 AS bin_upper,
           len([r FOR r IN rs IF lo = hi OR least(39, floor(40 * (r - lo) / (hi - lo))) = bin])
               AS row_count
    FROM (SELECT *, unnest(range(CASE WHEN lo = hi THEN 1 ELSE 40 END)) AS bin FROM series)"""

_SEGMENT_AGGREGATES = """
    count(y_true) AS row_count, avg(y_true) AS actual_mean, avg(y_pred) AS predicted_mean,
    avg(absolute_error) AS mae"""
_SEGMENT_BIAS_AGGREGATES = """
    avg(residual) AS mean_residual, avg(is_covered::INT) AS interval_coverage,
    avg(interval_width) AS mean_interval_width"""

ERROR_BY_VALUE_BAND = f"""
    WITH {_BANDED_CTE},
    bands AS (
        SELECT *, unnest(['Q1_low', 'Q2_mid_low', 'Q3_mid_high', 'Q4_high']) AS value_band
        FROM (SELECT DISTINCT {_GROUP_KEYS} FROM price_predictions))
    SELECT {_GROUP_KEYS}, value_band, {_SEGMENT_AGGREGATES}, median(ape) AS median_ape, {_SEGMENT_BIAS_AGGREGATES}
    FROM bands LEFT JOIN banded USING ({_GROUP_KEYS}, value_band) GROUP BY ALL"""

ERROR_BY_YEAR = f"""
    WITH {RESIDUALS_CTE}, {TRANSACTION_FACTS_CTE}
    SELECT {_GROUP_KEYS}, year(instance_date)::INT AS transaction_year, count(*) AS row_count,
           avg(absolute_error) AS mae, sqrt(avg(residual ** 2)) AS rmse, avg(y_true) AS actual_mean,
           avg(y_pred) AS predicted_mean, avg(is_covered::INT) AS interval_coverage
    FROM residuals JOIN facts USING (transaction_id) WHERE instance_date IS NOT NULL GROUP BY ALL"""

TOP_ERRORS = f"""
    WITH {RESIDUALS_CTE}, {TRANSACTION_FACTS_CTE}
    SELECT prediction_id, {_GROUP_KEYS},
           row_number() OVER (PARTITION BY {_GROUP_KEYS} ORDER BY absolute_error DESC, prediction_id)::INT
               AS error_rank,
           transaction_id, y_true, y_pred, residual, absolute_error, y_lower, y_upper, instance_date,
           area_name_en, property_type_en, procedure_name_en
    FROM residuals LEFT JOIN facts USING (transaction_id)
    QUALIFY error_rank <= 25"""


def _quantile_bin_summary_sql(
    rows: str, value: str, bin_count: str, aggregates: str
) -> str:
    return f"""
    edges AS (
        SELECT {_GROUP_KEYS},
               list_sort(list_distinct([{list_quantile_sql("xs", "i", "k")} FOR i IN range(k + 1)])) AS e
        FROM (SELECT {_GROUP_KEYS}, list({value} ORDER BY {value}) AS xs, {bin_count} AS k
              FROM {rows} GROUP BY {_GROUP_KEYS})),
    bins AS (
        SELECT {_GROUP_KEYS}, b::INT AS bin_number, e[b] AS bin_lower, coalesce(e[b + 1], e[b]) AS bin_upper
        FROM (SELECT *, unnest(range(1, greatest(2, len(e)))) AS b FROM edges))
    SELECT bins.*, {aggregates}
    FROM bins LEFT JOIN {rows} AS r
      ON bins.run_id = r.run_id AND bins.model_name = r.model_name AND bins.split_name = r.split_name
     AND {value} <= bin_upper AND ({value} > bin_lower OR bin_number = 1)
    GROUP BY ALL"""


_TAIL_BINS = _quantile_bin_summary_sql(
    "tail",
    "y_pred",
    "least(5, count(DISTINCT y_pred))",
    f"{_SEGMENT_AGGREGATES}, {_SEGMENT_BIAS_AGGREGATES}",
)

LUXURY_TAIL_CALIBRATION = f"""
    WITH {_BANDED_CTE}, tail AS (FROM banded WHERE value_band = 'Q4_high'), {_TAIL_BINS}"""

_SCORED_CTE = f"""
    scored AS (
        SELECT *, bool_or(y_score NOT BETWEEN 0 AND 1) OVER (PARTITION BY {_GROUP_KEYS}) AS is_margin,
               CASE WHEN is_margin THEN 1 / (1 + exp(-y_score)) ELSE y_score END AS probability
        FROM class_predictions WHERE y_score IS NOT NULL)"""

_DECILES = _quantile_bin_summary_sql(
    "scored",
    "probability",
    "10",
    """count(y_true) AS row_count, avg(probability) AS mean_probability,
       avg(y_true) AS observed_positive_rate""",
)

CALIBRATION_DECILES = f"WITH {_SCORED_CTE}, {_DECILES}"

THRESHOLD_SWEEP = f"""
    WITH {_SCORED_CTE},
    calls AS (
        SELECT *, probability >= threshold_pct / 100 AS is_called
        FROM (SELECT *, unnest(range(10, 95, 5))::INT AS threshold_pct FROM scored))
    SELECT {_GROUP_KEYS}, threshold_pct, {_positive_class_metrics_sql("is_called")},
           avg(is_called::INT) AS predicted_positive_rate
    FROM calls GROUP BY {_GROUP_KEYS}, threshold_pct"""

ROC_AND_PRECISION_RECALL_CURVES = f"""
    SELECT DISTINCT {_GROUP_KEYS}, y_score AS score_threshold,
           (sum(y_true) OVER above)::BIGINT AS true_positives,
           (sum(1 - y_true) OVER above)::BIGINT AS false_positives,
           true_positives / nullif(sum(y_true) OVER own, 0) AS recall_rate,
           false_positives / nullif(sum(1 - y_true) OVER own, 0) AS false_positive_rate,
           true_positives / (true_positives + false_positives) AS precision_rate
    FROM class_predictions WHERE y_score IS NOT NULL
    WINDOW own AS (PARTITION BY {_GROUP_KEYS}), above AS (own ORDER BY y_score DESC)"""

PROBABILITY_QUALITY = f"""
    WITH {_SCORED_CTE},
    recalls AS (
        SELECT {_GROUP_KEYS}, avg(recall) AS balanced_accuracy
        FROM (SELECT {_GROUP_KEYS}, y_true, avg((y_true = y_pred)::INT) AS recall
              FROM class_predictions GROUP BY ALL)
        GROUP BY ALL),
    quality AS (
        SELECT {_GROUP_KEYS}, count(*) AS n, bool_or(is_margin) AS has_margins,
               avg(precision_here) FILTER (y_true = 1) AS average_precision,
               avg((probability - y_true) ** 2) AS brier_score
        FROM (SELECT *, avg(y_true) OVER (PARTITION BY {_GROUP_KEYS} ORDER BY y_score DESC)
                            AS precision_here
              FROM scored)
        GROUP BY {_GROUP_KEYS})
    SELECT {_GROUP_KEYS}, coalesce(n, 0) AS scored_rows, coalesce(has_margins, false) AS is_margin,
           balanced_accuracy, average_precision, brier_score
    FROM recalls LEFT JOIN quality USING ({_GROUP_KEYS})"""

CONFUSION_MATRIX = f"""
    SELECT {_GROUP_KEYS}, y_true, y_pred, count(prediction_id) AS row_count
    FROM (SELECT *, unnest([0, 0, 1, 1]) AS y_true, unnest([0, 1, 0, 1]) AS y_pred
          FROM (SELECT DISTINCT {_GROUP_KEYS} FROM class_predictions))
    LEFT JOIN class_predictions USING ({_GROUP_KEYS}, y_true, y_pred)
    GROUP BY ALL"""

ACCURACY_BY_SEGMENT = f"""
    WITH {TRANSACTION_FACTS_CTE},
    segments AS (
        SELECT {_GROUP_KEYS}, segment_kind, segment, count(*) AS row_count,
               count(*) FILTER (y_true = y_pred) / count(*) AS accuracy, avg(y_true) AS positive_rate,
               avg(y_pred) AS predicted_positive_rate
        FROM (SELECT *, unnest(['year', 'property_type']) AS segment_kind,
                     unnest([year(instance_date)::VARCHAR, property_type_en]) AS segment
              FROM class_predictions JOIN facts USING (transaction_id))
        WHERE segment IS NOT NULL GROUP BY {_GROUP_KEYS}, segment_kind, segment)
    FROM segments
    QUALIFY segment_kind = 'year' OR row_number() OVER (
        PARTITION BY {_GROUP_KEYS}, segment_kind ORDER BY row_count DESC, accuracy DESC, segment) <= 10"""

WORST_SEGMENTS = f"""
    WITH candidates AS (
        SELECT 'regression' AS task, {_GROUP_KEYS}, 'year' AS segment_kind,
               transaction_year::VARCHAR AS segment, row_count, mae AS metric_value, mae AS badness
        FROM ({ERROR_BY_YEAR})
        UNION ALL
        SELECT 'regression', {_GROUP_KEYS}, 'value_band', value_band, row_count, mae, mae
        FROM ({ERROR_BY_VALUE_BAND})
        UNION ALL
        SELECT 'regression', {_GROUP_KEYS}, 'luxury_bin', bin_number::VARCHAR, row_count, mae, mae
        FROM ({LUXURY_TAIL_CALIBRATION})
        UNION ALL
        SELECT 'classification', {_GROUP_KEYS}, segment_kind, segment, row_count, accuracy, -accuracy
        FROM ({ACCURACY_BY_SEGMENT})),
    tied AS (
        FROM candidates WHERE row_count > 0
        QUALIFY max(badness) OVER (PARTITION BY task, {_GROUP_KEYS}, segment_kind) - badness
                <= 1e-9 * abs(badness))
    SELECT * EXCLUDE (badness) FROM tied
    QUALIFY row_number() OVER (PARTITION BY task, {_GROUP_KEYS}, segment_kind ORDER BY segment) = 1"""


def _compare_splits_sql(
    split_a: str,
    split_b: str,
    price_metric_names: str,
    class_metric_names: str,
    columns: str,
) -> str:
    return f"""
    WITH {_PRICE_METRICS_CTE}, {_CLASS_METRICS_CTE},
    long AS (
        SELECT 'regression' AS task, {_GROUP_KEYS}, metric, value
        FROM price_metrics UNPIVOT INCLUDE NULLS (value FOR metric IN ({price_metric_names}))
        UNION ALL
        SELECT 'classification', {_GROUP_KEYS}, metric, value
        FROM class_metrics UNPIVOT INCLUDE NULLS (value FOR metric IN ({class_metric_names})))
    SELECT task, run_id, model_name, metric, {columns}
    FROM long AS a JOIN long AS b USING (task, run_id, model_name, metric)
    WHERE a.split_name = '{split_a}' AND b.split_name = '{split_b}'"""


GENERALIZATION_GAP = _compare_splits_sql(
    "validation",
    "test",
    "rmse, mae, r2",
    "accuracy, f1, roc_auc",
    "a.value AS validation_value, b.value AS test_value, b.value - a.value AS gap",
)

METRIC_RECONCILIATION = _compare_splits_sql(
    "test",
    "retest",
    "mse, rmse, mae, r2",
    "accuracy, precision_rate, recall_rate, f1, roc_auc",
    """a.value AS saved_value, b.value AS recomputed_value,
       CASE WHEN abs(a.value - b.value) <= 1e-9 * greatest(1, abs(a.value)) THEN 0
            ELSE abs(a.value - b.value) END AS abs_delta""",
)

_FOLD_METRICS_CTE = f"fits AS ({_price_metrics_sql('backtest_predictions', 'run_id, feature_set, fold')})"

BACKTEST_SUMMARY = f"""
    WITH {_FOLD_METRICS_CTE}
    SELECT run_id, feature_set, count(*)::INT AS folds, avg(rmse) AS mean_rmse,
           stddev_samp(rmse) AS sd_rmse, min(rmse) AS min_rmse, max(rmse) AS max_rmse,
           avg(mae) AS mean_mae, stddev_samp(mae) AS sd_mae, avg(r2) AS mean_r2,
           stddev_samp(r2) AS sd_r2, sd_rmse / nullif(mean_rmse, 0) AS rmse_instability
    FROM fits GROUP BY run_id, feature_set"""

_RATE_SUMMARIES = ", ".join(
    f"avg({metric}) AS mean_{metric}, stddev_samp({metric}) * (stddev_samp({metric}) >= 1e-12)::INT AS sd_{metric}"
    for metric in ("accuracy", "f1", "roc_auc")
)

CLASSIFICATION_BACKTEST_SUMMARY = f"""
    WITH {_class_metrics_sql("class_backtest_predictions", "run_id, model_name, fold")}
    SELECT run_id, model_name, count(*)::INT AS folds, count(roc_auc)::INT AS roc_auc_folds,
           {_RATE_SUMMARIES}, sd_roc_auc / nullif(mean_roc_auc, 0) AS roc_auc_instability
    FROM class_metrics GROUP BY run_id, model_name"""

PAIRED_FOLD_DELTAS = f"""
    WITH {_FOLD_METRICS_CTE},
    long AS (FROM fits UNPIVOT INCLUDE NULLS (value FOR metric IN (rmse, mae, r2)))
    SELECT run_id, c.feature_set AS candidate_set, b.feature_set AS baseline_set, fold, metric,
           c.value AS candidate_value, b.value AS baseline_value,
           CASE WHEN metric = 'r2' THEN c.value - b.value ELSE b.value - c.value END AS improvement
    FROM long AS c JOIN long AS b USING (run_id, fold, metric)
    WHERE (b.feature_set = 'structural_only'
           AND c.feature_set IN ('location_only', 'rental_enriched', 'full_feature_set'))
       OR (b.feature_set = 'rental_enriched' AND c.feature_set = 'full_feature_set')"""
