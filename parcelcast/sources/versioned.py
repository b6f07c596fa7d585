"""A versioned Parquet table that supports upserts by writing only the changed rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructType

from parcelcast.operators.ordering import top_per_group
from parcelcast.sources import files
from parcelcast.sources.partitioned import PartitionedTable

_VERSION_COLUMN = "table_version"


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table with one partition per version. Reads return the latest row for each key.

    Every ``compact_every``-th version is a full snapshot, so a read scans at most that many partitions
    and older ones can be expired. A version becomes visible only once it is committed, and rewriting
    the latest version is idempotent. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    compact_every: int = 16

    @property
    def _partitions(self) -> PartitionedTable:
        return PartitionedTable(self.spark, self.path, _VERSION_COLUMN)

    def declare(self, schema: StructType) -> None:
        """Persist the schema so that the table can be read even when it is empty."""
        self._partitions.declare(
            StructType([*schema.fields]).add(_VERSION_COLUMN, LongType())
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest committed version."""
        if version is None:
            version = max(
                map(int, files.list_child_names(self.spark, f"{self.path}/_versions")),
                default=-1,
            )
        version_filter = col(_VERSION_COLUMN).between(
            version - version % self.compact_every, version
        )
        history_df = self._partitions.read().filter(version_filter)
        latest_df = top_per_group(
            history_df, self.keys, f"{_VERSION_COLUMN} DESC", 1, "_age"
        )
        return latest_df.drop(_VERSION_COLUMN, "_age")

    def upsert(self, updates_df: DataFrame, version: int) -> None:
        """Commit ``version`` (zero-based) by upserting rows into the previous version."""
        if version and version % self.compact_every == 0:
            previous_df = self.read(version - 1)
            join_condition = [
                previous_df[key].eqNullSafe(updates_df[key]) for key in self.keys
            ]
            updates_df = previous_df.join(
                updates_df, join_condition, "left_anti"
            ).unionByName(updates_df)
        self._partitions.replace_partitions(
            updates_df.withColumn(_VERSION_COLUMN, lit(version).cast("bigint"))
        )
        files.write_text(self.spark, f"{self.path}/_versions/{version}", "")
