"""Readers for input tables stored as ``<data_dir>/<table>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from parcelcast.session import map_concurrently
from parcelcast.sources import files
from parcelcast.sources.schemas import INPUT_SCHEMAS, TableSchema

# Spark's default minimum split size for a file scan task.
_MIN_SPLIT_BYTES = 4 * 1024**2


class MarketTables(NamedTuple):
    """The three raw input tables used by every study."""

    transactions: DataFrame
    rent_contracts: DataFrame
    hotel_stats: DataFrame


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read a Parquet table from the data directory.

    Set ``spread`` for jobs with expensive per-row work: a table too small for its scan to use every
    core is repartitioned to the default parallelism. Larger tables are never repartitioned.
    """
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    if spread and files.size_in_bytes(spark, path) < parallelism * _MIN_SPLIT_BYTES:
        return df.repartition(parallelism)
    return df


def fingerprint(rows: DataFrame) -> str:
    """Return a content fingerprint that is independent of row order and storage location."""
    row_count, hash_sum = rows.selectExpr(
        "count(1)", "sum(cast(xxhash64(*) AS decimal(20)))"
    ).first()
    return f"{row_count}:{hash_sum}"


def read_market(
    spark: SparkSession, data_dir: str, *, spread: Sequence[TableSchema] = ()
) -> MarketTables:
    """Read transactions, rent contracts and lodging statistics, repartitioning small tables in ``spread``."""

    def read_input(schema: TableSchema) -> DataFrame:
        return read_table(spark, data_dir, schema.name, spread=schema in spread)

    return MarketTables(*map_concurrently(spark, read_input, INPUT_SCHEMAS))
