"""Load and profile delivered CSV files that have no declared schema.

Files with the same name are combined into one table with the union of their columns. This exposes
columns added upstream, which the declared-schema loaders would ignore.
"""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence
from itertools import count, groupby
from urllib.parse import quote

from pyspark.sql import DataFrame, Row

from parcelcast.functions.sqltext import literal, aliased_columns, quoted
from parcelcast.operators import columns, distributions
from parcelcast.operators.reshape import (
    create_local_df,
    numeric_cells,
    numeric_columns,
    union_all,
    unpivot,
)
from parcelcast.session import (
    run_concurrently,
    set_codegen_method_limit,
    map_concurrently,
)
from parcelcast.sources.csv_files import infer_columns, read_records
from parcelcast.sources.deliveries import DeliveryFolder
from parcelcast.sources.run_folder import RunFolder
from parcelcast.sources.schemas import INPUT_SCHEMAS, ColumnType, TableSchema
from parcelcast.sources.scratch import checkpoint_eagerly

DATE_COLUMNS = tuple(
    sorted({s.header(name) for s in INPUT_SCHEMAS for name in s.time_columns})
)
YEAR_COLUMNS = tuple(s.header(name) for s in INPUT_SCHEMAS for name in s.year_columns)

_PROFILE_SCHEMA = """
    file_name string, column_name string, value_type string, file_count bigint, row_count bigint,
    missing_count bigint, distinct_count bigint, min_value double, max_value double, mean_value double,
    first_time timestamp_ntz, last_time timestamp_ntz, stored_table string, stored_column string"""


def profile_files(
    delivery: DeliveryFolder,
    output: RunFolder,
    as_of: datetime.datetime,
    date_columns: Sequence[str] = DATE_COLUMNS,
    year_columns: Sequence[str] = YEAR_COLUMNS,
) -> DataFrame:
    """Write each table with inferred types, and its profile as CSV. Return one row per table and header.

    ``stored_table`` and ``stored_column`` identify where each column was written. A header that is empty,
    or differs from another only by case, gets a numeric suffix in the stored table.
    """
    set_codegen_method_limit(output.spark)
    known_types = dict.fromkeys(date_columns, ColumnType.TIME) | dict.fromkeys(
        year_columns, ColumnType.WHOLE_NUMBER
    )
    inferred_columns = sorted(infer_columns(delivery.scan).collect())
    columns_per_file = [
        list(group)
        for _, group in groupby(inferred_columns, key=lambda column: column.file_name)
    ]

    def load_and_profile(file_columns: list[Row]) -> DataFrame:
        schema = _build_table_schema(file_columns, known_types)
        raw_df = delivery.scan_of(schema.file_name).drop("file_path")
        table_df = output.write_table(schema.name, read_records(raw_df, schema))
        header_rows = [
            (name, col.file_name, col.header, col.file_count)
            for name, col in zip(schema.columns, file_columns)
        ]
        headers_df = create_local_df(
            output.spark,
            header_rows,
            "stored_column string, file_name string, column_name string, file_count bigint",
        )
        stats_df = _profile_table(table_df, schema, output, as_of).withColumnRenamed(
            "column_name", "stored_column"
        )
        extra_columns = aliased_columns(
            row_count="missing_count + non_null_count",
            stored_table=literal(schema.name),
        )
        return headers_df.join(stats_df, "stored_column").select("*", *extra_columns)

    empty_df = create_local_df(output.spark, [], _PROFILE_SCHEMA)
    profiles_df = union_all(
        [empty_df, *map_concurrently(output.spark, load_and_profile, columns_per_file)]
    )
    return output.write_table("delivered_columns", profiles_df.select(empty_df.columns))


def _build_table_schema(
    file_columns: Sequence[Row], known_types: Mapping[str, ColumnType]
) -> TableSchema:
    column_types, headers, used_names = {}, {}, {""}
    for column in file_columns:
        candidates = (
            f"{column.header}_{suffix}" if suffix > 1 else column.header
            for suffix in count(1)
        )
        name = next(
            candidate
            for candidate in candidates
            if candidate.casefold() not in used_names
        )
        column_types[name], headers[name] = (
            known_types.get(column.header, ColumnType(column.kind)),
            column.header,
        )
        used_names.add(name.casefold())
    file_name = file_columns[0].file_name
    return TableSchema(
        f"files_{quote(file_name, safe='')}", file_name, column_types, headers
    )


def _profile_table(
    df: DataFrame, schema: TableSchema, output: RunFolder, as_of: datetime.datetime
) -> DataFrame:
    def checkpoint_and_write(name: str, result_df: DataFrame) -> DataFrame:
        output.write_csv(
            f"{schema.name}_{name}", checkpointed_df := checkpoint_eagerly(result_df)
        )
        return checkpointed_df

    def profile_numeric_columns() -> DataFrame:
        summary_df = distributions.numeric_summary(numeric_cells(df), ["column_name"])
        output_columns = ["column_name", "min_value", "max_value", "mean_value"]
        return checkpoint_and_write("numeric_summary", summary_df).select(
            output_columns
        )

    def profile_time_columns() -> DataFrame:
        long_df = unpivot(df, {name: quoted(name) for name in schema.time_columns})
        return long_df.groupBy("column_name").agg(
            *aliased_columns(first_time="min(value)", last_time="max(value)")
        )

    _, profile_df, *range_dfs = run_concurrently(
        output.spark,
        lambda: checkpoint_and_write(
            "overview", columns.overview(df, schema.time_columns, as_of)
        ),
        lambda: checkpoint_and_write("column_profile", columns.column_profile(df)),
        *([profile_numeric_columns] if numeric_columns(df) else []),
        *([profile_time_columns] if schema.time_columns else []),
    )
    for range_df in range_dfs:
        profile_df = profile_df.join(range_df, "column_name", "left")
    return profile_df
