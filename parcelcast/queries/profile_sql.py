"""DuckDB SQL equivalents of the exact (non-approximate) queries in :mod:`parcelcast.queries.profile`."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from parcelcast.queries.shared_sql import (
    assign_splits_sql,
    list_quantile_sql,
    number,
    percent,
    time,
)
from parcelcast.sources.schemas import HOTEL_STATS, INPUT_SCHEMAS, ColumnType

_SALES, _RENTS, _HOTELS = (schema.name for schema in INPUT_SCHEMAS)
_STRING_TIME_COLUMNS = ("load_timestamp", "contract_end_date")

_NUMERIC_COLUMNS = {
    schema.name: [
        c
        for c, dtype in schema.columns.items()
        if dtype not in (ColumnType.TEXT, ColumnType.TIME)
    ]
    for schema in INPUT_SCHEMAS
}
# The hotel stats table stores its empty trailing columns as doubles.
_NUMERIC_COLUMNS[_HOTELS] = list(HOTEL_STATS.columns)[
    list(HOTEL_STATS.columns).index("time_period") :
]


def _union_all(queries: Iterable[str]) -> str:
    return "\n        UNION ALL ".join(queries)


def _nan_to_null_sql(table: str, column: str) -> str:
    if column in _STRING_TIME_COLUMNS:
        return time(column)
    return (
        f"CASE WHEN NOT isnan({column}) THEN {column} END"
        if column in _NUMERIC_COLUMNS[table]
        else column
    )


def _cells(columns_by_table: Mapping[str, Iterable[str]]) -> str:
    return _union_all(
        f"SELECT '{table}' AS dataset, '{column}' AS column_name, {number(column)} AS x FROM {table}"
        for table, columns in columns_by_table.items()
        for column in columns
    )


_COLUMN_COUNTS = _union_all(
    f"""SELECT '{schema.name}' AS dataset, '{column}' AS column_name,
               CASE typeof(min(x)) WHEN 'BIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'float'
                                   WHEN 'VARCHAR' THEN 'text' ELSE 'timestamp' END AS value_type,
               count(*) - count(x) AS missing_count, count(x) AS non_null_count,
               count(DISTINCT x) AS distinct_count
        FROM (SELECT {_nan_to_null_sql(schema.name, column)} AS x FROM {schema.name})"""
    for schema in INPUT_SCHEMAS
    for column in schema.columns
)

# Omits the column profile's example values, which DuckDB would format differently.
COLUMN_PROFILE_COUNTS = f"""
    SELECT * EXCLUDE (distinct_count),
           {percent("missing_count", "missing_count + non_null_count")} AS missing_pct, distinct_count
    FROM ({_COLUMN_COUNTS})"""

TOP_MISSING_COLUMNS = f"""
    SELECT dataset, column_name,
           row_number() OVER (PARTITION BY dataset ORDER BY missing_count DESC, column_name)::INT
               AS missing_rank,
           missing_count, 100 * missing_count / (missing_count + non_null_count) AS missing_pct
    FROM ({_COLUMN_COUNTS}) WHERE missing_count > 0
    QUALIFY missing_rank <= 15"""

_ROW_COUNTS = _union_all(f"""SELECT '{schema.name}' AS dataset, count(*) AS row_count,
               count(*) - count(DISTINCT parsed) AS duplicate_rows,
               {len(schema.time_columns) + len(schema.year_columns)} AS date_columns,
               coalesce(sum(len([t FOR t IN [{", ".join(schema.time_columns)}]::TIMESTAMP[]
                                 IF t > TIMESTAMP '2026-01-01'])), 0)::BIGINT AS future_dated_cells
        FROM (SELECT {", ".join(f"{_nan_to_null_sql(schema.name, c)} AS {c}" for c in schema.columns)}
              FROM {schema.name}) AS parsed""" for schema in INPUT_SCHEMAS)

PROFILE_DATASETS = f"""
    SELECT dataset, row_count, count(*)::INT AS column_count, duplicate_rows,
           sum(missing_count)::BIGINT AS missing_cells,
           count(*) FILTER (value_type IN ('integer', 'float'))::INT AS numeric_columns,
           count(*) FILTER (value_type = 'text')::INT AS text_columns, date_columns, future_dated_cells
    FROM ({_ROW_COUNTS}) JOIN ({_COLUMN_COUNTS}) USING (dataset)
    GROUP BY dataset, row_count, duplicate_rows, date_columns, future_dated_cells"""

_QUANTILES = ", ".join(
    f"quantile_cont(x, {p / 100}) AS p{p:02d}" for p in (1, 5, 25, 50, 75, 95, 99)
)

NUMERIC_SUMMARY = _union_all(
    f"""SELECT '{table}' AS dataset, '{column}' AS column_name, count(x) AS value_count,
               count(*) - count(x) AS missing_count, {percent("missing_count", "count(*)")} AS missing_pct,
               avg(x) AS mean_value, stddev_samp(x) AS sd_value, min(x) AS min_value, {_QUANTILES},
               max(x) AS max_value, count(*) FILTER (x = 0) AS zero_count,
               count(*) FILTER (x < 0) AS negative_count
        FROM (SELECT {number(column)} AS x FROM {table})"""
    for table, columns in _NUMERIC_COLUMNS.items()
    for column in columns
)


def _box_statistics_sql(source_sql: str, group_keys: str) -> str:
    return f"""
    SELECT {group_keys}, count(*) AS value_count, q1, median_value, q3, q3 - q1 AS iqr, lower_bound,
           upper_bound, least(min(x) FILTER (x >= lower_bound), q1) AS whisker_low,
           greatest(max(x) FILTER (x <= upper_bound), q3) AS whisker_high,
           count(*) FILTER (x < lower_bound OR x > upper_bound) AS outlier_count
    FROM (SELECT *, quantile_cont(x, 0.25) OVER whole AS q1, median(x) OVER whole AS median_value,
                 quantile_cont(x, 0.75) OVER whole AS q3,
                 q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
          FROM ({source_sql}) WHERE x IS NOT NULL WINDOW whole AS (PARTITION BY {group_keys}))
    GROUP BY {group_keys}, q1, median_value, q3, lower_bound, upper_bound"""


_OUTLIER_CELLS = _cells(
    {
        _SALES: ["actual_worth", "procedure_area", "meter_sale_price", "rent_value"],
        _RENTS: ["annual_amount", "actual_area", "contract_amount"],
    }
)

IQR_OUTLIERS = f"""
    SELECT * EXCLUDE (value_count), {percent("outlier_count", "value_count")} AS outlier_pct
    FROM ({_box_statistics_sql(_OUTLIER_CELLS, "dataset, column_name")})"""


def _ranked_categories_sql(specs: Iterable[tuple[str, str, str]]) -> str:
    """Build a query for the rows in the top ten categories of each (table, category column, amount) spec.

    Each row includes its category's frequency rank.
    """
    source_sql = _union_all(
        f"""SELECT '{table}' AS dataset, '{column}' AS column_name,
                   coalesce({column}, 'Missing') AS category, {amount_expr}::DOUBLE AS x FROM {table}"""
        for table, column, amount_expr in specs
    )
    return f"""
        SELECT *, dense_rank() OVER (PARTITION BY dataset, column_name
                                     ORDER BY row_count DESC, category)::INT AS category_rank
        FROM (SELECT *, count(*) OVER (PARTITION BY dataset, column_name, category) AS row_count
              FROM ({source_sql}))
        QUALIFY category_rank <= 10"""


_DESCRIPTIVE_CATEGORY_ROWS = _ranked_categories_sql(
    [
        (_SALES, f"{c}_en", "NULL")
        for c in ("procedure_name", "property_type", "property_usage")
    ]
    + [
        (_RENTS, f"{c}_type_en", "NULL")
        for c in ("ejari_property", "contract_reg", "tenant")
    ]
)

TOP_CATEGORIES = f"""
    SELECT DISTINCT dataset, column_name, category, category_rank, row_count FROM ({_DESCRIPTIVE_CATEGORY_ROWS})"""

_BOX_CATEGORY_ROWS = _ranked_categories_sql(
    [(_SALES, c, "actual_worth") for c in ("property_type_en", "area_name_en")]
    + [(_RENTS, c, "annual_amount") for c in ("ejari_property_type_en", "area_name_en")]
)

BOX_STATS_BY_CATEGORY = f"""
    SELECT dataset, column_name AS category_column, category, value_count, whisker_low, q1,
           median_value, q3, whisker_high
    FROM ({_box_statistics_sql(_BOX_CATEGORY_ROWS, "dataset, column_name, category")})"""


def _correlations_sql(table: str) -> str:
    structs = ", ".join(
        f"{{'name': '{column}', 'x': {number(column)}}}"
        for column in _NUMERIC_COLUMNS[table]
    )
    return f"""
        SELECT a.name AS column_a, b.name AS column_b,
               CASE WHEN regr_sxx(a.x, b.x) > 0 AND regr_syy(a.x, b.x) > 0 THEN corr(a.x, b.x) END
                   AS correlation,
               count(a.x + b.x) AS pair_count
        FROM (SELECT a, unnest(cells) AS b
              FROM (SELECT cells, unnest(cells) AS a
                    FROM (SELECT [{structs}] AS cells FROM (SELECT 1) LEFT JOIN {table} ON true)))
        GROUP BY ALL"""


_ABS_CORRELATION_ORDER = (
    "ORDER BY round(abs(correlation), 12) DESC NULLS LAST, column_a"
)

TOP_CORRELATIONS = f"""
    SELECT column_a AS column_name, row_number() OVER ({_ABS_CORRELATION_ORDER})::INT AS correlation_rank,
           correlation, pair_count
    FROM ({_correlations_sql(_SALES)}) WHERE column_b = 'actual_worth' AND correlation IS NOT NULL
    QUALIFY correlation_rank <= 12"""

CORRELATION_MATRIX = _union_all(
    f"""(WITH pairs AS ({_correlations_sql(table)}),
         chosen AS (SELECT column_a FROM pairs WHERE column_b = '{target}' {_ABS_CORRELATION_ORDER} LIMIT 12)
         SELECT '{table}' AS dataset, * FROM pairs
         WHERE column_a IN (FROM chosen) AND column_b IN (FROM chosen))"""
    for table, target in ((_SALES, "actual_worth"), (_RENTS, "annual_amount"))
)

_KEY_COUNTS = _union_all(
    f"""SELECT '{key}' AS transactions_key, '{prefix}{key}' AS rent_key,
               (SELECT count(DISTINCT {key}) FROM {_SALES}) AS transactions_distinct,
               (SELECT count(DISTINCT {prefix}{key}) FROM {_RENTS}) AS rent_distinct,
               (SELECT count(DISTINCT {key}) FROM {_SALES}
                WHERE {key} IN (SELECT r.{prefix}{key} FROM {_RENTS} AS r)) AS overlap_distinct"""
    for key, prefix in {
        "area_id": "",
        "area_name_en": "",
        "master_project_en": "",
        "project_name_en": "",
        "property_sub_type_en": "ejari_",
    }.items()
)

JOIN_KEY_OVERLAP = f"""
    SELECT *,
           coalesce({percent("overlap_distinct", "transactions_distinct")}, 0)
               AS transactions_coverage_pct,
           coalesce({percent("overlap_distinct", "rent_distinct")}, 0) AS rent_coverage_pct
    FROM ({_KEY_COUNTS})"""

_AMOUNT_AND_AREA_VALUES = _cells(
    {
        _SALES: ["actual_worth", "procedure_area"],
        _RENTS: ["annual_amount", "actual_area"],
    }
)

VALUE_HISTOGRAMS = f"""
    WITH cells AS (FROM ({_AMOUNT_AND_AREA_VALUES}) WHERE x IS NOT NULL),
    caps AS (
        SELECT column_name, {list_quantile_sql("ordered", "99", "100")} AS cap
        FROM (SELECT column_name, list(x ORDER BY x) AS ordered FROM cells GROUP BY ALL)),
    series AS (
        SELECT dataset, column_name, scale_name, list(x) AS xs, min(x) AS lo, max(x) AS hi
        FROM (SELECT dataset, column_name, 'capped' AS scale_name, least(x, cap) AS x
              FROM cells JOIN caps USING (column_name)
              UNION ALL
              SELECT dataset, column_name, 'log1p', ln(1 + x) FROM cells WHERE x > 0)
        GROUP BY ALL)
    SELECT dataset, column_name, scale_name, bin::INT AS bin_number,
           lo + bin * (hi - lo) / 40 AS bin_lower, lo + (bin + 1) * (hi - lo) / 40 AS bin_upper,
           len([x FOR x IN xs IF lo = hi OR least(39, floor(40 * (x - lo) / (hi - lo))) = bin])
               AS value_count
    FROM (SELECT *, unnest(range(CASE WHEN lo = hi THEN 1 ELSE 40 END)) AS bin FROM series)"""

_PRICES_BY_SPLIT = f"""
    SELECT split_name, actual_worth::DOUBLE AS price FROM ({assign_splits_sql(_SALES)})"""

PRICE_DISTRIBUTION_BY_SPLIT = f"""
    SELECT split_name, count(*) AS value_count, avg(price) AS mean_value,
           median(price) AS median_value, quantile_cont(price, 0.9) AS p90_value,
           quantile_cont(price, 0.99) AS p99_value
    FROM ({_PRICES_BY_SPLIT}) WHERE price IS NOT NULL GROUP BY split_name"""

PRICE_DENSITY_BY_SPLIT = f"""
    WITH logs AS (SELECT split_name, ln(1 + price) AS x FROM ({_PRICES_BY_SPLIT}) WHERE price > 0),
    spans AS (
        SELECT split_name, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) - 3 * h AS lo,
               max(x) + 3 * h AS hi
        FROM logs GROUP BY split_name HAVING count(DISTINCT x) > 1),
    grid AS (
        SELECT split_name, h, i::INT AS grid_index, lo + i * (hi - lo) / 199 AS log_price
        FROM (SELECT *, unnest(range(200)) AS i FROM spans))
    SELECT split_name, grid_index, log_price, CASE WHEN d < 1e-12 THEN 0 ELSE d END AS density,
           h AS bandwidth
    FROM (SELECT split_name, grid_index, log_price, h,
                 avg(exp(-pow((log_price - x) / h, 2) / 2)) / (h * sqrt(2 * pi())) AS d
          FROM grid JOIN logs USING (split_name) GROUP BY split_name, grid_index, log_price, h)"""

SIZE_PRICE_LOGLOG_FIT = f"""
    SELECT count(*) AS pair_count,
           CASE WHEN min(x) < max(x) THEN regr_slope(log10(y), log10(x)) END AS slope,
           CASE WHEN min(x) < max(x) THEN regr_intercept(log10(y), log10(x)) END AS intercept,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS raw_correlation
    FROM (SELECT {number("procedure_area")} AS x, actual_worth::DOUBLE AS y FROM {_SALES})
    WHERE x > 0 AND y > 0"""

YEARLY_TREND = _union_all(
    f"""SELECT '{table}' AS dataset, year({date_column})::INT AS record_year, count(*) AS record_count,
               median({amount_column}::DOUBLE) AS median_value
        FROM {table} WHERE {date_column} IS NOT NULL GROUP BY record_year"""
    for table, date_column, amount_column in (
        (_SALES, "instance_date", "actual_worth"),
        (_RENTS, "contract_start_date", "annual_amount"),
    )
)

HOTEL_INDICATOR_TREND = """
    SELECT h_indicator_label, h_type_label, time_period, count(*) AS point_count,
           avg(obs_value) AS mean_value
    FROM hotel_stats
    WHERE time_period IS NOT NULL AND obs_value IS NOT NULL AND h_indicator_label IS NOT NULL
      AND h_type_label IN ('All lodging', 'All inns', 'All guest flats', 'Grand inns',
                           'Middling inns', 'Basic inns')
    GROUP BY ALL"""
