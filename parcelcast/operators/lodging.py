"""Model features and trends built from yearly lodging indicators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from parcelcast.functions.parsing import clean_number, clean_text, lower_case
from parcelcast.functions.sqltext import literal, literal_list, aliased_columns
from parcelcast.operators.reshape import union_all

AVAILABILITY_COLUMN = "hotel_feature_available"

# Published labels of the totals and the three inn classes.
HEADLINE_TYPES = (
    "All lodging",
    "All inns",
    "All guest flats",
    "Grand inns",
    "Middling inns",
    "Basic inns",
)


def _valid_observations(hotel_stats: DataFrame) -> DataFrame:
    observations_df = hotel_stats.selectExpr(
        "*", f"{clean_number('obs_value')} AS figure"
    )
    return observations_df.filter("time_period IS NOT NULL AND figure IS NOT NULL")


def yearly_sums(hotel_stats: DataFrame) -> DataFrame:
    """Compute the ``yearly_sum`` per ``feature_name`` and ``time_period``.

    Every observation, including subtotals, contributes to both ``hotel_<indicator>_<type>`` and
    ``hotel_total_<indicator>``. Missing codes are replaced with ``unknown``.
    """
    indicator, lodging_type = (
        lower_case(f"coalesce({clean_text(column)}, 'unknown')")
        for column in ("h_indicator", "h_type")
    )
    raw_name = f"concat('hotel_', {indicator}, '_', {lodging_type})"
    slug = rf"trim(TRAILING '_' FROM regexp_replace({raw_name}, r'[^\p{{L}}\p{{N}}]', '_'))"
    explode_names_sql = (
        f"explode(array({slug}, concat('hotel_total_', {indicator}))) AS feature_name"
    )
    return (
        _valid_observations(hotel_stats)
        .selectExpr("time_period", "figure", explode_names_sql)
        .groupBy("feature_name", "time_period")
        .agg(*aliased_columns(yearly_sum="sum(figure)"))
    )


def feature_names(sums_df: DataFrame) -> list[str]:
    """Return the sorted feature names. Each becomes a column, so Spark's pivot limit applies."""
    limit = int(sums_df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    rows = sums_df.select("feature_name").distinct().take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"Over {limit} lodging features; see spark.sql.pivotMaxValues."
        )
    return sorted(row.feature_name for row in rows)


def _explode_years_sql(years: range) -> str:
    return (
        f"explode(cast(array({literal_list(years)}) AS array<int>)) AS transaction_year"
    )


def forward_fill(sums_df: DataFrame, years: range) -> DataFrame:
    """Return one row per feature and year, forward-filling missing values from earlier years.

    Values from before ``years`` are never used. ``hotel_feature_available`` flags the years with
    at least one published value.
    """
    grid_df = (
        sums_df.select("feature_name")
        .distinct()
        .selectExpr("*", _explode_years_sql(years))
    )
    published_df = sums_df.withColumnRenamed("time_period", "transaction_year")
    filled_value = "last(yearly_sum, true) OVER (PARTITION BY feature_name ORDER BY transaction_year)"
    is_available = (
        "max(int(yearly_sum IS NOT NULL)) OVER (PARTITION BY transaction_year)"
    )
    return grid_df.join(
        published_df, ["feature_name", "transaction_year"], "left"
    ).select(
        "transaction_year",
        "feature_name",
        *aliased_columns(
            {"feature_value": filled_value, AVAILABILITY_COLUMN: is_available}
        ),
    )


def pivot_annual_features(
    sums_df: DataFrame, names: Sequence[str], years: range
) -> DataFrame:
    """Pivot the output of :func:`forward_fill` to one row per year and one column per feature."""
    agg_exprs = {
        name: f"max(feature_value) FILTER (WHERE feature_name = {literal(name)})"
        for name in names
    }
    agg_exprs[AVAILABILITY_COLUMN] = f"coalesce(max({AVAILABILITY_COLUMN}), 0)"
    all_years_df = sums_df.sparkSession.sql(f"SELECT {_explode_years_sql(years)}")
    long_df = union_all([forward_fill(sums_df, years), all_years_df])
    return long_df.groupBy("transaction_year").agg(*aliased_columns(agg_exprs))


def indicator_trend(
    hotel_stats: DataFrame, lodging_types: Sequence[str] = HEADLINE_TYPES
) -> DataFrame:
    """Return each indicator's yearly series for the given lodging types. Revisions are averaged."""
    return (
        _valid_observations(hotel_stats)
        .filter(
            f"h_indicator_label IS NOT NULL AND h_type_label IN ({literal_list(lodging_types)})"
        )
        .groupBy("h_indicator_label", "h_type_label", "time_period")
        .agg(*aliased_columns(point_count="count(1)", mean_value="avg(figure)"))
    )
