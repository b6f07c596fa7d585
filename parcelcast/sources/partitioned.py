"""Plain partitioned Parquet tables with recoverable partition overwrites.

New data is fully staged before it overwrites the target partitions. If a job fails between the two
steps or during the overwrite, the retry resumes from the staged copy instead of relying on the
partially written table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from parcelcast.functions.sqltext import backticked
from parcelcast.sources import files

_TASKS_PER_WRITER = 2


@contextmanager
def staged(
    spark: SparkSession, journal: str, build: Callable[[], DataFrame]
) -> Iterator[DataFrame]:
    """Stage the data for one update under the ``journal`` directory and yield the staged DataFrame.

    ``journal`` must be unique to the update. ``build`` runs only if no previous attempt left a
    complete staged copy. A copy created by this call is deleted once the ``with`` block succeeds;
    a copy from a previous attempt is retained.
    """
    for attempt_id in files.list_child_names(spark, journal):
        if files.exists(spark, f"{journal}/{attempt_id}/_STAGED"):
            yield spark.read.parquet(f"{journal}/{attempt_id}")
            return

    staging_path = f"{journal}/{uuid.uuid4().hex}"
    df = build()
    df.write.parquet(staging_path)
    files.write_text(spark, f"{staging_path}/_STAGED", "")
    yield spark.read.schema(df.schema).parquet(staging_path)
    # Delete the marker file first so that a partially deleted copy is never treated as complete.
    for cleanup_path in (f"{staging_path}/_STAGED", staging_path):
        filesystem, hadoop_path = files.resolve_hadoop_path(spark, cleanup_path)
        filesystem.delete(hadoop_path, True)


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table partitioned by a low-cardinality column, such as year. Supports a single writer only."""

    spark: SparkSession
    path: str
    partition: str

    def declare(self, schema: StructType) -> None:
        """Persist the schema so that the table can be read even when it is empty."""
        files.write_text(self.spark, f"{self.path}/_schema.json", schema.json())

    def read(self) -> DataFrame:
        """Read the table with its columns in the declared schema order."""
        schema_json = files.read_text(self.spark, f"{self.path}/_schema.json")
        schema = StructType.fromJson(json.loads(schema_json))
        return (
            self.spark.read.schema(schema)
            .parquet(self.path)
            .select(*map(backticked, schema.names))
        )

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` to produce few output files without funneling many tasks' output into one writer."""
        tagged_df = df.selectExpr(
            "*", f"spark_partition_id() div {_TASKS_PER_WRITER} AS _writer"
        )
        return tagged_df.hint("rebalance", self.partition, "_writer").drop("_writer")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all other partitions unchanged."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(self.partition).parquet(self.path)
