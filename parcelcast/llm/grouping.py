"""Shuffle, skew and materialization helpers shared by the signature and edge joins."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, struct

from parcelcast.functions.sqltext import aliased_columns
from parcelcast.session import get_shuffle_parallelism
from parcelcast.sources.scratch import stored

_ROWS_PER_FILE = 250_000
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each step's shuffle files as soon as the step is materialized.

    Otherwise, shuffle files from all steps accumulate until garbage collection triggers their cleanup.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def with_group_aggregates(df: DataFrame, key: str, **aggregates: str) -> DataFrame:
    """Add per-group aggregates to each row without shuffling a hot key to a single task.

    Rows of a bounded number of hot keys must have a positive ``salt``; all other rows have 0.
    Hot keys use partial aggregation and a broadcast join, and the remaining keys use a window.
    """
    hot_totals_df = (
        df.filter("salt > 0")
        .groupBy(key)
        .agg(struct(*aliased_columns(aggregates)).alias("hot"))
    )
    total_exprs = {
        name: f"coalesce(hot.{name}, {sql} OVER (PARTITION BY {key}, salt))"
        for name, sql in aggregates.items()
    }
    return (
        df.join(broadcast(hot_totals_df), key, "left")
        .select("*", *aliased_columns(total_exprs))
        .drop("hot")
    )


@dataclass(frozen=True)
class ScratchStore:
    """Materializes a job's intermediate results with a file count suited to the data size."""

    files: int

    @classmethod
    def sized_for(cls, largest_df: DataFrame) -> ScratchStore:
        num_cores = largest_df.sparkSession.sparkContext.defaultParallelism
        return cls(max(2 * num_cores, largest_df.count() // _ROWS_PER_FILE))

    def store(self, df: DataFrame, label: str) -> DataFrame:
        # Coalescing would be cheaper, but a task retains the sort buffers of every partition it reads.
        needs_repartition = get_shuffle_parallelism(df.sparkSession) > 4 * self.files
        return stored(df.repartition(self.files) if needs_repartition else df, label)
