"""DuckDB SQL equivalent of the only query in :mod:`parcelcast.queries.models` that needs no model fitting."""

from __future__ import annotations

from parcelcast.queries.shared_sql import LABELLED_TRANSACTIONS_CTE

BASELINE_PREDICTIONS = f"""
    WITH {LABELLED_TRANSACTIONS_CTE}, development AS (FROM labelled WHERE split_name != 'test')
    SELECT row_position, transaction_id, actual_worth AS y_true,
           (SELECT exp(median(ln(1 + actual_worth))) - 1 FROM development) AS median_price,
           is_high_value,
           (SELECT (avg(is_high_value) > 0.5)::INT FROM development) AS prior_label,
           (SELECT avg(is_high_value) FROM development) AS prior_score
    FROM labelled WHERE split_name = 'test' AND price_threshold IS NOT NULL"""
