"""DuckDB SQL equivalents of the final tables produced by :mod:`parcelcast.queries.streams`."""

from __future__ import annotations

from parcelcast.queries.master_sql import RENT_MONTHLY_AGGREGATES, master_rows_sql
from parcelcast.queries.shared_sql import TRANSACTION_FACTS_CTE, RESIDUALS_CTE

STREAM_RENT_AGGREGATES = RENT_MONTHLY_AGGREGATES

STREAM_ENRICH_TRANSACTIONS = master_rows_sql(first_year="2007")

STREAM_ERROR_MONITOR = f"""
    WITH {TRANSACTION_FACTS_CTE}, {RESIDUALS_CTE}
    SELECT run_id, model_name, split_name,
           date_trunc('month', instance_date)::DATE AS transaction_month, count(*) AS row_count,
           avg(residual) AS mean_residual, avg(absolute_error) AS mae,
           sqrt(avg(residual * residual)) AS rmse, avg(is_covered::INT) AS interval_coverage
    FROM residuals JOIN facts USING (transaction_id)
    WHERE instance_date IS NOT NULL
    GROUP BY ALL"""
