"""Shared DuckDB SQL expressions and CTEs."""

from __future__ import annotations


def text(column: str) -> str:
    """Build an expression that converts blank strings and null tokens to null."""
    null_pattern = r"[\s\p{Z}\x{0B}\x{85}]*|null|NULL|None|none|NaN|nan"
    return (
        f"CASE WHEN NOT regexp_full_match({column}, '{null_pattern}') THEN {column} END"
    )


def number(column: str) -> str:
    """Build an expression that casts the column to double and converts NaN to null."""
    return f"CASE WHEN NOT isnan({column}) THEN {column}::DOUBLE END"


def time(column: str) -> str:
    """Build an expression that parses a string column as a timestamp, or null if it is invalid."""
    timestamp_pattern = r"\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    return f"CASE WHEN regexp_full_match({column}, '{timestamp_pattern}') THEN try_cast({column} AS TIMESTAMP) END"


def percent(numerator: str, denominator: str) -> str:
    """Build a percentage expression, rounded half to even at two decimal places."""
    return (
        f"round_even(10000::DOUBLE * {numerator} / nullif({denominator}, 0), 0) / 100"
    )


def list_quantile_sql(sorted_list: str, numerator: str, denominator: str) -> str:
    """Build an expression for the interpolated quantile of a sorted list, indexed with integer arithmetic."""
    scaled_index = f"((len({sorted_list}) - 1) * {numerator})"
    lower = f"{sorted_list}[{scaled_index} // {denominator} + 1]"
    upper = f"{sorted_list}[({scaled_index} + {denominator} - 1) // {denominator} + 1]"
    return f"({lower} + ({upper} - {lower}) * ({scaled_index} % {denominator} / {denominator}))"


def assign_splits_sql(table: str) -> str:
    """Build a query that adds the ``row_position`` and ``split_name`` columns to ``table``."""
    return f"""
        SELECT *,
               row_number() OVER (ORDER BY instance_date NULLS LAST, transaction_id) - 1
                   AS row_position,
               CASE WHEN row_position < floor(count(*) OVER () * 0.7::DOUBLE) THEN 'train'
                    WHEN row_position < floor(count(*) OVER () * (0.7::DOUBLE + 0.15::DOUBLE))
                        THEN 'validation'
                    ELSE 'test' END AS split_name
        FROM {table}"""


VALID_TRANSACTIONS_CTE = """
    valid AS (
        SELECT * REPLACE (actual_worth::DOUBLE AS actual_worth),
               year(instance_date)::INT AS transaction_year,
               quarter(instance_date)::INT AS transaction_quarter,
               month(instance_date)::INT AS transaction_month_number,
               (isodow(instance_date) - 1)::INT AS transaction_day_of_week,
               date_trunc('month', instance_date)::DATE AS transaction_month,
               (instance_date::DATE - DATE '2010-01-01')::INT AS days_since_2010
        FROM property_transactions
        WHERE actual_worth > 0 AND instance_date IS NOT NULL)"""

LABELLED_TRANSACTIONS_CTE = f"""{VALID_TRANSACTIONS_CTE},
    ordered AS ({assign_splits_sql("valid")}),
    labelled AS (
        SELECT *, coalesce(actual_worth >= price_threshold, false)::INT AS is_high_value
        FROM (SELECT *, (SELECT quantile_cont(actual_worth, 0.75) FROM ordered
                         WHERE split_name = 'train') AS price_threshold
              FROM ordered))"""

TRANSACTION_FACTS_CTE = f"""
    facts AS (
        SELECT DISTINCT transaction_id, instance_date,
               {text("area_name_en")} AS area_name_en,
               {text("property_type_en")} AS property_type_en,
               {text("procedure_name_en")} AS procedure_name_en
        FROM property_transactions)"""

RESIDUALS_CTE = """
    residuals AS (
        SELECT *, y_true - y_pred AS residual, abs(y_true - y_pred) AS absolute_error,
               abs(y_true - y_pred) / nullif(y_true, 0) AS ape, y_upper - y_lower AS interval_width,
               CASE WHEN y_lower IS NOT NULL AND y_upper IS NOT NULL
                    THEN y_lower <= y_true AND y_true <= y_upper END AS is_covered
        FROM price_predictions)"""
