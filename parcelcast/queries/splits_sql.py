"""DuckDB SQL equivalents of the queries in :mod:`parcelcast.queries.splits`."""

from __future__ import annotations

from parcelcast.queries.shared_sql import LABELLED_TRANSACTIONS_CTE

TEMPORAL_SPLIT = f"""
    WITH {LABELLED_TRANSACTIONS_CTE} SELECT row_position, transaction_id, instance_date, split_name FROM ordered"""


def _fold_plan_sql(sizes_sql: str) -> str:
    """Build a fold plan query whose test windows are the last ``k`` blocks of ``t`` rows in the first ``n``.

    ``sizes_sql`` is a query that returns the columns ``n``, ``t`` and ``k``.
    """
    return f"""
    WITH {LABELLED_TRANSACTIONS_CTE},
    folds AS (
        SELECT fold::INT AS fold, n - (k - fold + 1) * t AS train_rows, t AS test_rows
        FROM (SELECT *, unnest(generate_series(1, k)) AS fold FROM ({sizes_sql})))
    SELECT fold, train_rows, test_rows,
           min(instance_date::DATE) FILTER (row_position < train_rows) AS train_start,
           max(instance_date::DATE) FILTER (row_position < train_rows) AS train_end,
           min(instance_date::DATE) FILTER (row_position >= train_rows) AS test_start,
           max(instance_date::DATE) FILTER (row_position >= train_rows) AS test_end
    FROM folds JOIN ordered ON row_position < train_rows + test_rows
    GROUP BY fold, train_rows, test_rows"""


BACKTEST_FOLD_PLAN = _fold_plan_sql("""
    SELECT n, least(greatest(50, n // 2), n - 2) AS m, least(greatest(25, n // 10), n - m) AS t,
           least(5, (n - m) // t) AS k
    FROM (SELECT count(*) AS n FROM ordered) WHERE n >= 3""")

TUNING_FOLD_PLAN = _fold_plan_sql("""
    SELECT n, n // 5 AS t, 4 AS k
    FROM (SELECT count(*) AS n FROM ordered WHERE split_name != 'test') WHERE n >= 5""")

HIGH_VALUE_LABELS = f"""
    WITH {LABELLED_TRANSACTIONS_CTE},
    weights AS (
        SELECT is_high_value, sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
        FROM labelled WHERE split_name != 'test' GROUP BY is_high_value)
    SELECT row_position, transaction_id, split_name, price_threshold, is_high_value,
           CASE WHEN split_name != 'test' THEN weight END AS class_weight
    FROM labelled LEFT JOIN weights USING (is_high_value)
    WHERE price_threshold IS NOT NULL"""

SPLIT_SUMMARY = f"""
    WITH {LABELLED_TRANSACTIONS_CTE}
    SELECT split_name, count(row_position) AS row_count, min(instance_date)::DATE AS first_date,
           max(instance_date)::DATE AS last_date,
           count(*) FILTER (is_high_value = 1) AS positive_count,
           count(*) FILTER (is_high_value = 0) AS negative_count, avg(is_high_value) AS positive_rate
    FROM (VALUES ('train'), ('validation'), ('test')) AS names(split_name)
    LEFT JOIN labelled USING (split_name)
    GROUP BY split_name"""
