"""Column profiling: types, missing values, distinct values and join key overlap between tables.

Columns are unpivoted into rows, so the number of Spark jobs does not depend on the column count.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from parcelcast.functions.measures import percent
from parcelcast.functions.parsing import clean_number
from parcelcast.functions.sqltext import (
    literal,
    literal_list,
    aliased_columns,
    quoted,
    quoted_list,
)
from parcelcast.operators.lookup import Lookup
from parcelcast.operators.ordering import top_per_group
from parcelcast.operators.reshape import (
    numeric_columns,
    union_all,
    union_tagged,
    unpivot,
)

MISSING_CATEGORY = "Missing"

_VALUE_TYPES = {
    "integer": IntegralType,
    "float": FractionalType,
    "timestamp": (TimestampNTZType, TimestampType, DateType),
    "text": DataType,
}


def value_types(df: DataFrame) -> dict[str, str]:
    """Map each column to its value type: ``integer``, ``float``, ``timestamp`` or ``text``."""
    return {
        field.name: next(
            k for k, types in _VALUE_TYPES.items() if isinstance(field.dataType, types)
        )
        for field in df.schema
    }


def nan_to_null_exprs(df: DataFrame) -> dict[str, str]:
    """Map each column to a SQL expression for its value, with NaN replaced by null."""
    return {
        name: clean_number(quoted(name)) if value_type == "float" else quoted(name)
        for name, value_type in value_types(df).items()
    }


def category_sql(column: str) -> str:
    """Return SQL that casts a column to string and replaces null with ``Missing``."""
    return f"coalesce(string({quoted(column)}), {literal(MISSING_CATEGORY)})"


def overview(
    df: DataFrame, date_columns: Sequence[str], as_of: datetime.datetime
) -> DataFrame:
    """Summarize shape, duplicates, missing cells, column types and dates after ``as_of`` in one row.

    Only rows that share a hash can be duplicates, so only those are compared on all columns.
    """
    column_types = value_types(df)
    missing_flags = [f"int({expr} IS NULL)" for expr in nan_to_null_exprs(df).values()]
    future_flags = [
        f"IF({quoted(name)} > {literal(as_of)}, 1, 0)"
        for name, value_type in column_types.items()
        if value_type == "timestamp"
    ]

    columns_sql = quoted_list(column_types)
    hashed_df = df.select("*", *aliased_columns(_hash=f"xxhash64({columns_sql})"))
    hash_counts_df = hashed_df.groupBy("_hash").agg(
        *aliased_columns(_sharers="count(1)")
    )
    duplicate_hashes = Lookup.of(hash_counts_df.filter("_sharers > 1"), ["_hash"])
    sums = aliased_columns(
        copies="count(1)",
        missing=f"sum({' + '.join(missing_flags)})",
        future=f"sum({' + '.join(future_flags) or 0})",
    )
    group_key = aliased_columns(
        content=f"IF(_sharers IS NULL, NULL, struct({columns_sql}))"
    )
    grouped_df = (
        duplicate_hashes.attach(hashed_df, key_counts=duplicate_hashes.table)
        .groupBy(*group_key)
        .agg(*sums)
    )
    agg_exprs = aliased_columns(
        row_count="coalesce(sum(copies), 0)",
        column_count=str(len(column_types)),
        duplicate_rows="coalesce(sum(copies - 1) FILTER (WHERE content IS NOT NULL), 0)",
        missing_cells="coalesce(sum(missing), 0)",
        numeric_columns=str(len(numeric_columns(df))),
        text_columns=str(list(column_types.values()).count("text")),
        date_columns=str(len(date_columns)),
        future_dated_cells="coalesce(sum(future), 0)",
    )
    return grouped_df.agg(*agg_exprs)


def column_profile(df: DataFrame, num_samples: int = 3) -> DataFrame:
    """Profile each column: type, missing count, exact distinct count and most frequent values."""
    string_exprs = {
        name: f"string({expr})" for name, expr in nan_to_null_exprs(df).items()
    }
    counts_df = unpivot(df, string_exprs).groupBy("column_name", "value").count()
    totals_df = counts_df.groupBy("column_name").agg(
        *aliased_columns(
            missing_count="sum(count) FILTER (WHERE value IS NULL)",
            non_null_count="sum(count) FILTER (WHERE value IS NOT NULL)",
            missing_pct=percent("sum(IF(value IS NULL, count, 0))", "sum(count)"),
            distinct_count="count(value)",
        )
    )
    # Rank nulls last instead of filtering them out, so that both branches reuse one shuffle.
    top_values_df = top_per_group(
        counts_df,
        ["column_name"],
        "value IS NULL, count DESC, value",
        num_samples,
        "place",
    )
    samples_df = top_values_df.groupBy("column_name").agg(
        *aliased_columns(
            sample_values="array_join(array_sort(collect_list((place, value))).value, ' | ')"
        )
    )
    map_entries = literal_list(
        part for pair in value_types(df).items() for part in pair
    )
    types_df = df.sparkSession.sql(
        f"SELECT explode(map({map_entries})) AS (column_name, value_type)"
    )
    return (
        types_df.join(totals_df.join(samples_df, "column_name"), "column_name", "left")
        .fillna(0, ["missing_count", "non_null_count", "distinct_count"])
        .fillna("", ["sample_values"])
    )


def emptiest_columns(
    df: DataFrame, limit: int = 15, threshold_pct: float = 0.0
) -> DataFrame:
    """Return the columns with the most missing values, among those above ``threshold_pct`` missing."""
    missing_counts = {
        name: f"count(1) - count({expr})"
        for name, expr in nan_to_null_exprs(df).items()
    }
    wide_df = df.agg(*aliased_columns(missing_counts, _rows="count(1)"))
    long_df = unpivot(
        wide_df,
        {name: quoted(name) for name in missing_counts},
        ["_rows"],
        value="missing_count",
    )
    missing_pct_df = long_df.select(
        "*", *aliased_columns(missing_pct="try_divide(100D * missing_count, _rows)")
    )
    ranked_df = top_per_group(
        missing_pct_df.filter(f"missing_pct > {literal(threshold_pct)}"),
        [],
        "missing_count DESC, column_name",
        limit,
        "missing_rank",
    )
    return ranked_df.select(
        "column_name", "missing_rank", "missing_count", "missing_pct"
    )


def top_categories(df: DataFrame, columns: Sequence[str], limit: int = 10) -> DataFrame:
    """Return each column's most frequent values, compared as stored without normalization."""
    long_df = unpivot(
        df, {column: category_sql(column) for column in columns}, value="category"
    )
    counts_df = long_df.groupBy("column_name", "category").agg(
        *aliased_columns(row_count="count(1)")
    )
    ranked_df = top_per_group(
        counts_df, ["column_name"], "row_count DESC, category", limit, "category_rank"
    )
    return ranked_df.select("column_name", "category", "category_rank", "row_count")


def key_overlap(
    left: DataFrame,
    right: DataFrame,
    key_pairs: Sequence[tuple[str, str]],
    sides: tuple[str, str] = ("left", "right"),
) -> DataFrame:
    """Compute distinct counts, overlap and coverage for each pair of candidate join keys.

    ``sides`` gives the output column prefixes for the two tables.
    """

    def explode_keys(df: DataFrame, side: int) -> DataFrame:
        keys_sql = ", ".join(f"string({quoted(pair[side])})" for pair in key_pairs)
        return df.selectExpr(f"posexplode(array({keys_sql})) AS (pair, value)").dropna()

    tagged_df = union_tagged(
        "side", {0: explode_keys(left, 0), 1: explode_keys(right, 1)}
    )
    presence_df = tagged_df.groupBy("pair", "value").agg(
        *aliased_columns(on_0="any(side = 0)", on_1="any(side = 1)")
    )
    all_pairs_df = left.sparkSession.sql(
        f"SELECT explode(sequence(0, {len(key_pairs) - 1})) AS pair"
    )

    overlap_count = "count_if(on_0 AND on_1)"
    key_exprs = {}
    distinct_exprs = {}
    coverage_exprs = {}
    for index, side in enumerate(sides):
        key_exprs[f"{side}_key"] = (
            f"array({literal_list(pair[index] for pair in key_pairs)})[pair]"
        )
        distinct_exprs[f"{side}_distinct"] = distinct_count = f"count_if(on_{index})"
        coverage_exprs[f"{side}_coverage_pct"] = (
            f"coalesce({percent(overlap_count, distinct_count)}, 0D)"
        )
    agg_exprs = aliased_columns(
        {
            **key_exprs,
            **distinct_exprs,
            "overlap_distinct": overlap_count,
            **coverage_exprs,
        }
    )
    return (
        union_all([presence_df, all_pairs_df])
        .groupBy("pair")
        .agg(*agg_exprs)
        .drop("pair")
    )
