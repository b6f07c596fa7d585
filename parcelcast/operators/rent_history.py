"""Point-in-time rent features per area, computed from prior months only.

Contracts are first aggregated to one row per area and month, so window functions process at most
one aggregate row per calendar month regardless of an area's contract volume.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame

from parcelcast.functions.dates import month_index, month_start
from parcelcast.functions.parsing import clean_number, clean_text
from parcelcast.functions.sqltext import literal, aliased_columns
from parcelcast.operators.reshape import union_all

AREA_MONTH = ("area_id", "rent_month")

_MONTHLY_AGGREGATES = {
    "contract_count": "count(contract_id)",
    "amount_sum": "coalesce(sum(amount), 0D)",
    "amount_count": "count(amount)",
    "area_sum": "coalesce(sum(size), 0D)",
    "area_count": "count(size)",
    "unit_price_sum": "coalesce(sum(IF(size > 0, amount / size, NULL)), 0D)",
    "unit_price_count": "count(IF(size > 0, amount, NULL))",
}


def _over_prior_months(agg_sql: str, lookback_months: int | str = "UNBOUNDED") -> str:
    """Build window SQL that aggregates an area's prior calendar months, excluding the current month."""
    frame = f"RANGE BETWEEN {lookback_months} PRECEDING AND 1 PRECEDING"
    return f"{agg_sql} OVER (PARTITION BY area_id ORDER BY month_index {frame})"


def _prior_contract_count(lookback_months: int | str = "UNBOUNDED") -> str:
    """Build SQL for the prior contract count: 0 if none, or null in the market's first month (no history)."""
    return f"IF(has_past, coalesce({_over_prior_months('sum(contract_count)', lookback_months)}, 0), NULL)"


def _prior_ratio_of_sums(numerator: str, denominator: str) -> str:
    return f"try_divide({_over_prior_months(f'sum({numerator})')}, {_over_prior_months(f'sum({denominator})')})"


EXPANDING_FEATURES = {
    "rent_feature_available": f"IF({_over_prior_months('sum(contract_count)')} > 0, 1, 0)",
    "rent_hist_contract_count": _prior_contract_count(),
    "rent_hist_annual_amount_mean": _prior_ratio_of_sums(
        "amount_sum", "contract_count"
    ),
    "rent_hist_actual_area_mean": _prior_ratio_of_sums("area_sum", "contract_count"),
    "rent_hist_price_per_area_mean": _prior_ratio_of_sums("amount_sum", "area_sum"),
}

# Trailing averages are means of monthly means, so a high-volume month does not outweigh the others.
TRAILING_FEATURES = {
    **{
        f"rent_last_{k}m_amount_mean": _over_prior_months("avg(amount_mean)", k)
        for k in (3, 6, 12)
    },
    **{f"rent_last_{k}m_contract_count": _prior_contract_count(k) for k in (6, 12)},
    **{
        f"rent_last_{k}m_price_per_area_mean": _over_prior_months(
            "avg(price_per_area_mean)", k
        )
        for k in (6, 12)
    },
}

RENT_FEATURES = EXPANDING_FEATURES | TRAILING_FEATURES


def monthly_totals(contracts_df: DataFrame) -> DataFrame:
    """Compute sums and counts per area and start month. Additive across loads and streaming-compatible."""
    valid_df = contracts_df.filter(
        "contract_start_date IS NOT NULL AND area_id IS NOT NULL"
    )
    cleaned_df = valid_df.select(
        "area_id",
        *aliased_columns(
            rent_month=month_start("contract_start_date"),
            contract_id=clean_text("contract_id"),
            amount=clean_number("annual_amount"),
            size=clean_number("actual_area"),
        ),
    )
    return cleaned_df.groupBy(*AREA_MONTH).agg(*aliased_columns(_MONTHLY_AGGREGATES))


def merge_totals(*totals_dfs: DataFrame) -> DataFrame:
    """Sum the monthly totals of multiple loads."""
    sum_exprs = {name: f"sum({name})" for name in _MONTHLY_AGGREGATES}
    return union_all(totals_dfs).groupBy(*AREA_MONTH).agg(*aliased_columns(sum_exprs))


def monthly_metrics(totals_df: DataFrame) -> DataFrame:
    """Derive market metrics from monthly totals. With no values, sums are 0 and means are null."""
    return totals_df.select(
        *AREA_MONTH,
        "contract_count",
        "amount_sum",
        "area_sum",
        *aliased_columns(
            amount_mean="try_divide(amount_sum, amount_count)",
            area_mean="try_divide(area_sum, area_count)",
            price_per_area_mean="try_divide(unit_price_sum, unit_price_count)",
        ),
    )


def first_rent_month(monthly_df: DataFrame) -> datetime.date | None:
    """Return the earliest rent month across all areas."""
    return monthly_df.selectExpr("min(rent_month)").collect()[0][0]


def distinct_keys(key_col: str, *dfs: DataFrame) -> DataFrame:
    """Return the distinct non-null values of a column across the DataFrames."""
    return union_all(df.select(key_col) for df in dfs).dropna().distinct()


def month_grid(
    areas_df: DataFrame,
    first_month: datetime.date | None,
    last_month: datetime.date | None,
) -> DataFrame:
    """Return a row per area and ``panel_month`` in the inclusive range, or no rows if the range is invalid."""
    if first_month is None or last_month is None or first_month > last_month:
        return areas_df.selectExpr("*", "date(NULL) AS panel_month").filter("false")
    months_sql = (
        f"sequence({literal(first_month)}, {literal(last_month)}, INTERVAL 1 MONTH)"
    )
    return areas_df.selectExpr("*", f"explode({months_sql}) AS panel_month")


def dense_panel(grid_df: DataFrame, monthly_df: DataFrame) -> DataFrame:
    """Left-join monthly metrics onto a grid. Missing months get zero counts and sums, and null means."""
    metrics_df = monthly_df.withColumnRenamed("rent_month", "panel_month")
    panel_df = grid_df.join(metrics_df, ["area_id", "panel_month"], "left")
    return panel_df.fillna(0, ["contract_count", "amount_sum", "area_sum"])


def rent_history(
    keys_df: DataFrame, monthly_df: DataFrame, first_month: datetime.date | None
) -> DataFrame:
    """Compute point-in-time rent features for each ``area_id`` and ``panel_month`` in ``keys_df``.

    The keys are unioned with the monthly metrics and aggregate prior months through range windows,
    so no gap filling is needed. Null areas and months before ``first_month`` are dropped.
    """
    first_month_sql = f"date({literal(first_month)})"
    spine_df = keys_df.filter(
        f"area_id IS NOT NULL AND panel_month >= {first_month_sql}"
    ).select(
        "area_id",
        "panel_month",
        *aliased_columns(
            month_index=month_index("panel_month"),
            has_past=f"panel_month > {first_month_sql}",
        ),
    )
    metrics_df = monthly_df.select(
        "*", *aliased_columns(month_index=month_index("rent_month"))
    )
    return (
        union_all([spine_df, metrics_df])
        .select("area_id", "panel_month", *aliased_columns(RENT_FEATURES))
        .filter("panel_month IS NOT NULL")
    )
