"""Streaming sinks with exactly-once results across restarts.

Spark replays an uncommitted micro-batch with the same rows, so every sink writes idempotently.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from parcelcast.operators.reshape import create_local_df
from parcelcast.sources.partitioned import PartitionedTable
from parcelcast.sources.run_folder import RunFolder
from parcelcast.sources.scratch import checkpoint_eagerly
from parcelcast.sources.versioned import VersionedTable

Trigger = Mapping[str, Any]
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}


@dataclass(frozen=True)
class StreamingJob:
    """A started streaming query and a ``read`` function that returns its output table's current contents."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the output table."""
        self.query.awaitTermination()
        return self.read()


def _start_query(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output: RunFolder,
    name: str,
    trigger: Trigger,
) -> StreamingQuery:
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=f"{output.root}/checkpoints/{name}")


def _empty_like(stream_df: DataFrame) -> DataFrame:
    return create_local_df(stream_df.sparkSession, [], stream_df.schema.toDDL())


def append_batches(
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    output: RunFolder,
    name: str,
    trigger: Trigger,
) -> StreamingJob:
    """Transform each micro-batch and append it to a table. Each batch overwrites its own partition."""
    table = PartitionedTable(output.spark, output.table_path(name), "batch_id")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        output_df = transform(batch_df).withColumn(
            table.partition, lit(batch_id).cast("bigint")
        )
        if batch_id == 0:
            table.declare(output_df.schema)
        table.replace_partitions(output_df)

    def read_output() -> DataFrame:
        return (
            table.read().drop(table.partition)
            if output.has_table(name)
            else transform(_empty_like(stream_df))
        )

    return StreamingJob(
        _start_query(stream_df, write_batch, output, name, trigger), read_output
    )


def upsert_aggregates(
    aggregates_df: DataFrame,
    keys: Sequence[str],
    output: RunFolder,
    name: str,
    trigger: Trigger,
) -> StreamingJob:
    """Upsert the rows of a streaming aggregation that each micro-batch updates."""
    table = VersionedTable(output.spark, output.table_path(name), keys)
    table.declare(aggregates_df.schema)

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        # Checkpoint first: the upsert may read the batch twice, but the state store must be updated only once.
        table.upsert(checkpoint_eagerly(updates_df), batch_id)

    return StreamingJob(
        _start_query(aggregates_df, write_batch, output, name, trigger), table.read
    )


def upsert_sums(
    stream_df: DataFrame,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    output: RunFolder,
    name: str,
    trigger: Trigger,
) -> StreamingJob:
    """Add each micro-batch's per-key sums, computed by ``aggregate_batch``, to a table of running totals.

    The table is the only state, so ``aggregate_batch`` may use operations that a streaming aggregation cannot.
    """
    table = VersionedTable(output.spark, output.table_path(name), keys)
    table.declare(aggregate_batch(_empty_like(stream_df)).schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        delta_df = checkpoint_eagerly(aggregate_batch(batch_df))
        previous_df = table.read(batch_id - 1)
        matched_df = previous_df.join(
            delta_df,
            [previous_df[key].eqNullSafe(delta_df[key]) for key in keys],
            "left_semi",
        )
        sum_cols = [
            F.sum(column).alias(column)
            for column in delta_df.columns
            if column not in keys
        ]
        table.upsert(
            matched_df.unionByName(delta_df).groupBy(*keys).agg(*sum_cols), batch_id
        )

    return StreamingJob(
        _start_query(stream_df, write_batch, output, name, trigger), table.read
    )
