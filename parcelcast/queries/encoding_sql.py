"""DuckDB reference SQL for the queries in :mod:`parcelcast.queries.encoding`."""

from __future__ import annotations

from parcelcast.queries.master_sql import FEATURE_CTES
from parcelcast.queries.shared_sql import LABELLED_TRANSACTIONS_CTE, number, text

_NUMERIC_COLUMN_PATTERN = (
    "^(procedure_area|has_parking|no_of_parties_.*|days_since_2010|rent_(feature|hist|last)_.*"
    "|transaction_(year|quarter|month_number|day_of_week)|hotel_feature_available)$"
)

_TEXT_CELLS_CTE = f"""
    text_cells AS (
        SELECT row_position, split_name, feature_name, {text("value")} AS value
        FROM (SELECT row_position, split_name, COLUMNS('_en$') FROM ordered)
        UNPIVOT INCLUDE NULLS (value FOR feature_name IN (COLUMNS('_en$'))))"""

_NUMERIC_CELLS_CTE = f"""{FEATURE_CTES},
    wide AS (
        SELECT row_position, split_name, COLUMNS('{_NUMERIC_COLUMN_PATTERN}')::DOUBLE
        FROM ordered JOIN years USING (transaction_year)
        LEFT JOIN history ON ordered.area_id = history.area_id AND transaction_month = panel_month),
    numeric_cells AS (
        SELECT row_position, split_name, feature_name, {number("value")} AS value
        FROM wide UNPIVOT INCLUDE NULLS (
            value FOR feature_name IN (COLUMNS(* EXCLUDE (row_position, split_name))))
        UNION ALL
        SELECT row_position, split_name, feature_name, feature_value
        FROM ordered JOIN lodging USING (transaction_year))"""

_STATISTICS_CTE = """
    filled AS (
        SELECT feature_name, value IS NULL AS is_gap,
               median(value) OVER (PARTITION BY feature_name) AS fill_value,
               coalesce(value, fill_value) AS x
        FROM numeric_cells WHERE split_name = 'train'),
    clipped AS (
        SELECT *, quantile_cont(x, 0.01) OVER (PARTITION BY feature_name) AS clip_low,
               quantile_cont(x, 0.99) OVER (PARTITION BY feature_name) AS clip_high,
               least(greatest(x, clip_low), clip_high) AS y
        FROM filled WHERE x IS NOT NULL),
    scales AS (
        SELECT feature_name, count(*) FILTER (is_gap) AS filled_count, fill_value, clip_low, clip_high,
               avg(y) AS center, CASE WHEN min(y) = max(y) THEN 1 ELSE stddev_pop(y) END AS spread
        FROM clipped GROUP BY feature_name, fill_value, clip_low, clip_high)"""

_VOCABULARY_CTE = """
    levels AS (
        SELECT feature_name, coalesce(value, 'Missing') AS level, count(*) AS n
        FROM text_cells WHERE split_name = 'train'
        GROUP BY feature_name, level
        QUALIFY sum(count(value)) OVER (PARTITION BY feature_name) > 0),
    pooled AS (
        SELECT feature_name, CASE WHEN n >= 15 THEN level END AS level_name, n < 15 AS is_rare,
               sum(n)::BIGINT AS train_rows, count(*) AS level_count
        FROM levels GROUP BY ALL),
    vocabulary AS (
        SELECT (row_number() OVER (ORDER BY feature_name, is_rare, level_name) - 1)::INT
                   AS slot_number, *
        FROM pooled)"""

MODEL_FEATURE_LIST = f"""
    WITH {LABELLED_TRANSACTIONS_CTE}, {_TEXT_CELLS_CTE}, {_NUMERIC_CELLS_CTE},
    counted AS (
        SELECT feature_name, 'text' AS feature_kind, count(value) FILTER (split_name = 'train') AS n
        FROM text_cells GROUP BY feature_name
        UNION ALL
        SELECT feature_name, 'numeric', count(value) FILTER (split_name = 'train')
        FROM numeric_cells GROUP BY feature_name)
    SELECT feature_name, feature_kind,
           CASE WHEN feature_name ~ '(rent|hotel)_.*' THEN split_part(feature_name, '_', 1)
                WHEN feature_name ~ '(area|nearest|project|building|master_project)_.*' THEN 'location'
                WHEN feature_name ~ '(transaction|days)_.*' THEN 'time'
                ELSE 'structural' END AS feature_family,
           feature_family IN ('structural', 'time') AS in_structural_only,
           feature_family IN ('location', 'time') AS in_location_only,
           feature_family != 'hotel' AS in_rental_enriched,
           n AS train_value_count, n > 0 AS is_observed
    FROM counted"""

NUMERIC_FEATURE_STATISTICS = f"WITH {LABELLED_TRANSACTIONS_CTE}, {_NUMERIC_CELLS_CTE}, {_STATISTICS_CTE} FROM scales"

CATEGORY_VOCABULARY = f"WITH {LABELLED_TRANSACTIONS_CTE}, {_TEXT_CELLS_CTE}, {_VOCABULARY_CTE} FROM vocabulary"

ENCODE_FEATURE_MATRIX = f"""
    WITH {LABELLED_TRANSACTIONS_CTE}, {_TEXT_CELLS_CTE}, {_NUMERIC_CELLS_CTE}, {_STATISTICS_CTE}, {_VOCABULARY_CTE},
    entries AS (
        SELECT row_position, split_name, feature_name,
               (least(greatest(coalesce(value, fill_value), clip_low), clip_high) - center) / spread AS z
        FROM numeric_cells JOIN scales USING (feature_name)),
    switched AS (
        SELECT row_position, coalesce(own.slot_number, rare.slot_number) AS slot
        FROM text_cells AS cell
        LEFT JOIN vocabulary AS own ON own.feature_name = cell.feature_name
                                   AND own.level_name = coalesce(value, 'Missing')
        LEFT JOIN vocabulary AS rare ON rare.feature_name = cell.feature_name AND rare.is_rare),
    active AS (
        SELECT row_position, list(slot ORDER BY slot) AS slots
        FROM switched WHERE slot IS NOT NULL GROUP BY row_position)
    SELECT row_position, split_name,
           (count(*) + (SELECT count(*) FROM vocabulary))::INT AS vector_length,
           coalesce(slots, []) AS active_slots,
           max(z) FILTER (feature_name = 'procedure_area') AS scaled_procedure_area,
           sum(z * z) AS numeric_square_sum
    FROM entries LEFT JOIN active USING (row_position)
    GROUP BY row_position, split_name, slots"""
