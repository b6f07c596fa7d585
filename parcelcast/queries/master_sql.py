"""DuckDB SQL equivalents of the queries in :mod:`parcelcast.queries.master`."""

from __future__ import annotations

from parcelcast.queries.shared_sql import VALID_TRANSACTIONS_CTE, number, text, time
from parcelcast.sources.schemas import RENT_CONTRACTS, ColumnType

CLEAN_TRANSACTIONS = f"""
    WITH {VALID_TRANSACTIONS_CTE}
    SELECT {text("transaction_id")} AS transaction_id, instance_date, actual_worth,
           {number("procedure_area")} AS procedure_area, area_id,
           {text("area_name_en")} AS area_name_en, {text("area_name_ar")} AS area_name_ar,
           {text("property_type_en")} AS property_type_en,
           {text("project_name_en")} AS project_name_en,
           {text("building_name_en")} AS building_name_en,
           {time("load_timestamp")} AS load_timestamp, transaction_year, transaction_quarter,
           transaction_month_number, transaction_day_of_week, transaction_month, days_since_2010
    FROM valid"""

_CLEANERS = {
    ColumnType.TEXT: text,
    ColumnType.TIME: lambda column: time(f"{column}::VARCHAR"),
}
_CLEANED_RENT_COLUMNS = ", ".join(
    f"{_CLEANERS[column_type](name) if column_type in _CLEANERS else f'if(isnan({name}), NULL, {name})'} AS {name}"
    for name, column_type in RENT_CONTRACTS.columns.items()
)

CLEAN_RENT_CONTRACTS = f"SELECT {_CLEANED_RENT_COLUMNS} FROM rent_contracts"

RENT_MONTHLY_AGGREGATES = f"""
    SELECT area_id, date_trunc('month', contract_start_date)::DATE AS rent_month,
           count({text("contract_id")}) AS contract_count,
           coalesce(sum(amount), 0) AS amount_sum, coalesce(sum(size), 0) AS area_sum,
           avg(amount) AS amount_mean, avg(size) AS area_mean,
           avg(CASE WHEN size > 0 THEN amount / size END) AS price_per_area_mean
    FROM (SELECT *, annual_amount::DOUBLE AS amount, {number("actual_area")} AS size
          FROM rent_contracts)
    WHERE contract_start_date IS NOT NULL AND area_id IS NOT NULL
    GROUP BY ALL"""

_PANEL_CTE = f"""
    monthly AS ({RENT_MONTHLY_AGGREGATES}),
    grid AS (
        SELECT area_id,
               unnest(generate_series((SELECT min(rent_month) FROM monthly),
                                      (SELECT max(transaction_month) FROM valid),
                                      INTERVAL 1 MONTH))::DATE AS panel_month
        FROM (SELECT area_id FROM valid UNION SELECT area_id FROM monthly)
        WHERE area_id IS NOT NULL),
    panel AS (
        SELECT grid.*, coalesce(contract_count, 0) AS contract_count,
               coalesce(amount_sum, 0) AS amount_sum, coalesce(area_sum, 0) AS area_sum,
               amount_mean, price_per_area_mean
        FROM grid LEFT JOIN monthly ON grid.area_id = monthly.area_id AND panel_month = rent_month)"""

_HISTORY_CTE = f"""{_PANEL_CTE},
    history AS (
        SELECT area_id, panel_month,
               coalesce(sum(contract_count) OVER past > 0, false)::INT AS rent_feature_available,
               (sum(contract_count) OVER past)::BIGINT AS rent_hist_contract_count,
               sum(amount_sum) OVER past / nullif(sum(contract_count) OVER past, 0)
                   AS rent_hist_annual_amount_mean,
               sum(area_sum) OVER past / nullif(sum(contract_count) OVER past, 0)
                   AS rent_hist_actual_area_mean,
               sum(amount_sum) OVER past / nullif(sum(area_sum) OVER past, 0)
                   AS rent_hist_price_per_area_mean,
               avg(amount_mean) OVER last3 AS rent_last_3m_amount_mean,
               avg(amount_mean) OVER last6 AS rent_last_6m_amount_mean,
               avg(amount_mean) OVER last12 AS rent_last_12m_amount_mean,
               (sum(contract_count) OVER last6)::BIGINT AS rent_last_6m_contract_count,
               (sum(contract_count) OVER last12)::BIGINT AS rent_last_12m_contract_count,
               avg(price_per_area_mean) OVER last6 AS rent_last_6m_price_per_area_mean,
               avg(price_per_area_mean) OVER last12 AS rent_last_12m_price_per_area_mean
        FROM panel
        WINDOW months AS (PARTITION BY area_id ORDER BY panel_month),
               past AS (months ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
               last3 AS (months ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
               last6 AS (months ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING),
               last12 AS (months ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING))"""

RENT_MONTH_PANEL = f"WITH {VALID_TRANSACTIONS_CTE}, {_PANEL_CTE} SELECT * FROM panel"

RENT_EXPANDING_HISTORY = f"""
    WITH {VALID_TRANSACTIONS_CTE}, {_HISTORY_CTE}
    SELECT area_id, panel_month, rent_feature_available, COLUMNS('^rent_hist_') FROM history"""

RENT_TRAILING_WINDOWS = f"""
    WITH {VALID_TRANSACTIONS_CTE}, {_HISTORY_CTE} SELECT area_id, panel_month, COLUMNS('^rent_last_') FROM history"""

_FIRST_YEAR = "min(transaction_year)"


def _lodging_cte(first_year: str) -> str:
    return rf"""
    published AS (
        SELECT time_period, obs_value::DOUBLE AS figure,
               lower(coalesce({text("h_indicator")}, 'unknown')) AS indicator,
               lower(coalesce({text("h_type")}, 'unknown')) AS kind
        FROM hotel_stats WHERE time_period IS NOT NULL AND obs_value IS NOT NULL),
    sums AS (
        SELECT feature_name, time_period, sum(figure) AS total
        FROM (SELECT *, unnest([
                  rtrim(regexp_replace('hotel_' || indicator || '_' || kind,
                                       '[^\p{{L}}\p{{N}}]', '_', 'g'), '_'),
                  'hotel_total_' || indicator]) AS feature_name
              FROM published)
        GROUP BY ALL),
    years AS (
        SELECT transaction_year,
               (transaction_year IN (SELECT time_period FROM published))::INT
                   AS hotel_feature_available
        FROM (SELECT unnest(generate_series({first_year}, max(transaction_year)))::INT
                         AS transaction_year
              FROM valid)),
    lodging AS (
        SELECT transaction_year, feature_name,
               arg_max(total, time_period) FILTER (
                   WHERE time_period BETWEEN (SELECT min(transaction_year) FROM years)
                                         AND transaction_year) AS feature_value,
               hotel_feature_available
        FROM (SELECT *, unnest((SELECT list(transaction_year) FROM years)) AS transaction_year
              FROM sums)
        JOIN years USING (transaction_year)
        GROUP BY transaction_year, feature_name, hotel_feature_available)"""


HOTEL_ANNUAL_FEATURES = (
    f"WITH {VALID_TRANSACTIONS_CTE}, {_lodging_cte(_FIRST_YEAR)} SELECT * FROM lodging"
)

HOTEL_ANNUAL_TABLE = f"""
    SELECT * EXCLUDE (hotel_feature_available), hotel_feature_available
    FROM (PIVOT ({HOTEL_ANNUAL_FEATURES}) ON feature_name USING max(feature_value))"""

FEATURE_CTES = f"{_HISTORY_CTE}, {_lodging_cte(_FIRST_YEAR)}"


def master_rows_sql(first_year: str = _FIRST_YEAR, more_columns: str = "") -> str:
    """Build the query for the master table's summary columns, forward-filling lodging features from ``first_year``."""
    return f"""
    WITH {VALID_TRANSACTIONS_CTE}, {_HISTORY_CTE}, {_lodging_cte(first_year)},
    totals AS (
        SELECT transaction_year,
               max(feature_value) FILTER (feature_name = 'hotel_total_sites') AS hotel_total_sites,
               max(feature_value) FILTER (feature_name = 'hotel_total_beds') AS hotel_total_beds
        FROM lodging GROUP BY ALL)
    SELECT {text("transaction_id")} AS transaction_id, instance_date, valid.area_id, actual_worth,
           transaction_month, history.* EXCLUDE (area_id, panel_month), hotel_total_sites,
           hotel_total_beds, hotel_feature_available, {more_columns}
    FROM valid
    LEFT JOIN history ON valid.area_id = history.area_id AND transaction_month = panel_month
    LEFT JOIN years USING (transaction_year)
    LEFT JOIN totals USING (transaction_year)"""


BUILD_MASTER_TABLE = master_rows_sql()

_CHANGE_KIND = f"""
    CASE WHEN {time("valid.load_timestamp")} >= TIMESTAMP '2025-01-01' THEN 'inserted'
         WHEN EXISTS (FROM rent_contracts AS late
                      WHERE {time("late.load_timestamp")} >= TIMESTAMP '2025-01-01'
                        AND late.area_id = valid.area_id
                        AND late.contract_start_date < valid.transaction_month) THEN 'restated'
         ELSE 'kept' END AS change_kind"""

REFRESH_MASTER_TABLE = master_rows_sql(more_columns=_CHANGE_KIND)
