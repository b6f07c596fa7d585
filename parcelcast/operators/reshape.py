"""Helpers for unioning DataFrames and unpivoting them from wide to long format."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from parcelcast.functions.parsing import clean_number
from parcelcast.functions.sqltext import backticked, literal, aliased_columns, quoted

_BATCHES_PER_AGGREGATION = 16


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, True), dfs)


def union_tagged(tag_col: str, dfs: Mapping[str | int, DataFrame]) -> DataFrame:
    """Union DataFrames, adding each one's mapping key as a leading column named ``tag_col``."""
    return union_all(
        df.selectExpr(f"{literal(key)} AS {quoted(tag_col)}", "*")
        for key, df in dfs.items()
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from a few Python rows, such as settings or fold bounds, without running tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def numeric_column_names(df: DataFrame) -> DataFrame:
    """Return one ``column_name`` row per numeric column, even if the input is empty."""
    return create_local_df(
        df.sparkSession, zip(numeric_columns(df)), "column_name string"
    )


def unpivot(
    df: DataFrame,
    expressions: Mapping[str, str],
    id_columns: Sequence[str] = (),
    *,
    name: str = "column_name",
    value: str = "value",
) -> DataFrame:
    """Unpivot to one row per input row and named expression, keeping null values."""
    ids = [backticked(column) for column in id_columns]
    values = [backticked(column) for column in expressions]
    return df.select(*ids, *aliased_columns(expressions)).unpivot(
        ids, values, name, value
    )


def numeric_cells(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Unpivot the given columns, or all numeric columns, into ``column_name`` and ``value``.

    NaN is converted to null.
    """
    selected_columns = numeric_columns(df) if columns is None else columns
    return unpivot(
        df, {column: clean_number(quoted(column)) for column in selected_columns}
    )


def value_counts_by_subset(
    df: DataFrame, value_exprs: Sequence[str], conditions: Sequence[str]
) -> DataFrame:
    """Count the ``rows`` per distinct ``value`` of each expression, in each possibly overlapping subset.

    ``feature`` and ``subset`` are 0-based indexes into ``value_exprs`` and the SQL ``conditions``.
    Rows are aggregated before being exploded by subset.
    """
    filtered_df = df.where(" OR ".join(f"({condition})" for condition in conditions))
    counts_sql = ", ".join(f"sum(rows_{index})" for index in range(len(conditions)))
    return (
        _count_values_in_batches(filtered_df, value_exprs, conditions)
        .groupBy("feature", "value")
        .agg(*aliased_columns(counts=f"array({counts_sql})"))
        .selectExpr("feature", "value", "posexplode(counts) AS (subset, rows)")
        .where("rows > 0")
    )


def _count_values_in_batches(
    df: DataFrame, value_exprs: Sequence[str], conditions: Sequence[str]
) -> DataFrame:
    """Compute partial counts per batch, ``feature`` and ``value``, with one count column per subset.

    All expressions must have the same type. Counting Arrow columns is many times faster than unpivoting.
    """
    mask_sql = ", ".join(f"IF({condition}, '1', '0')" for condition in conditions)
    value_columns = {
        f"value_{feature}": expr for feature, expr in enumerate(value_exprs)
    }
    count_columns = [f"rows_{index}" for index in range(len(conditions))]

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(
            pa.Table.from_batches, batched(batches, _BATCHES_PER_AGGREGATION)
        ):
            masks = table["member"].combine_chunks().dictionary_encode()
            for mask_index, mask in enumerate(masks.dictionary.to_pylist()):
                matching_rows = table.select(list(value_columns)).filter(
                    masks.indices.to_numpy() == mask_index
                )
                for feature, column in enumerate(matching_rows.columns):
                    distinct_values, counts = column.value_counts().flatten()
                    subset_counts = [counts.to_numpy() * int(flag) for flag in mask]
                    arrays = [
                        np.full(len(distinct_values), feature, np.int32),
                        distinct_values,
                        *subset_counts,
                    ]
                    yield pa.record_batch(arrays, ["feature", "value", *count_columns])

    wide_df = df.select(*aliased_columns(value_columns, member=f"concat({mask_sql})"))
    schema = ", ".join(
        [
            f"feature int, value {wide_df.dtypes[0][1]}",
            *(f"{name} bigint" for name in count_columns),
        ]
    )
    return wide_df.mapInArrow(count_values, schema)
