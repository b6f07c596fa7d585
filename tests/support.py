"""Helpers for building inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(sql).arrow())


def write_table_like(
    template_dir: str, output_dir: Path, table_name: str, rows: Iterable[dict]
) -> None:
    """Write rows to Parquet using the template table's schema. Missing columns are filled with nulls."""
    schema = pq.read_schema(f"{template_dir}/{table_name}.parquet")
    output_dir.mkdir(exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), output_dir / f"{table_name}.parquet"
    )


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def to_tuples(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return list(table)


def _sort_key(row: tuple) -> tuple:
    rounded_floats = [
        float(f"{value:.6g}") for value in row if isinstance(value, float)
    ]
    return [
        ("" if isinstance(value, float) else repr(value)) for value in row
    ], rounded_floats


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two results contain the same rows, ignoring order and comparing floats within a tolerance."""
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance), (
                    a,
                    b,
                    actual_row,
                    expected_row,
                )
            else:
                assert a == b, (a, b, actual_row, expected_row)


def assert_matches_sql(result_df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the result of a DuckDB query."""
    expected = run_sql(data_dir, sql)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


def pairwise_auc(labels: Iterable[int], scores: Iterable[float]) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    margins = scores[labels == 1][:, None] - scores[labels == 0]
    return (np.sign(margins).mean() + 1) / 2
