"""Deterministic uniform sampling that depends only on row content and a seed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelcast.functions.measures import hashed_uniform
from parcelcast.functions.sqltext import (
    backticked,
    aliased_columns,
    partition_clause,
    quoted_list,
)


def seeded_sample(df: DataFrame, sample_size: int, seed: int = 42) -> DataFrame:
    """Sample exactly ``sample_size`` rows without replacement, or all rows if there are fewer.

    Each row, including each duplicate, draws an exponential waiting time from a hash of its content,
    and the smallest times are selected. Duplicates are indistinguishable, so their times are generated
    as ascending order statistics: with k copies remaining, the next interval is divided by k. A row
    therefore needs at most ``sample_size`` draws, however many duplicates it has.
    """
    columns = [backticked(name) for name in df.columns]
    interval_sql = f"-ln({hashed_uniform(f'{seed}L', '_draw', quoted_list(df.columns))}) / (_copies - _draw)"
    return (
        df.groupBy(*columns)
        .agg(*aliased_columns(_copies="count(1)"))
        .selectExpr(
            "*", f"explode(sequence(0L, least(_copies, {sample_size}) - 1)) AS _draw"
        )
        .selectExpr(
            "*",
            f"sum({interval_sql}) OVER ({partition_clause(df.columns)} ORDER BY _draw) _wait",
        )
        .orderBy("_wait", *columns)
        .limit(sample_size)
        .select(*columns)
    )
