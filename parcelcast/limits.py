"""Thresholds at which jobs switch execution strategy. Each can be overridden in the Spark config."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntConfig:
    """An integer Spark config entry with a default value."""

    setting: str
    default: int

    def read(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Lookup tables above this size are shuffled instead of broadcast.
BROADCAST_BYTES = IntConfig("spark.parcelcast.broadcastBytes", 64 * 1024**2)
# Groups with more distinct values than this are sorted in slices.
ROWS_PER_SORT = IntConfig("spark.parcelcast.rowsPerSort", 200_000)
# Features whose vocabulary exceeds this size are encoded with a join instead of a map literal.
INLINE_LEVEL_BYTES = IntConfig("spark.parcelcast.inlineLevelBytes", 32 * 1024)
# Input files above this size are parsed in splits.
FILE_SPLIT_BYTES = IntConfig("spark.parcelcast.filePieceBytes", 8 * 1024**2)
# Maximum number of folds, models or tables processed concurrently.
CONCURRENT_JOBS = IntConfig("spark.parcelcast.concurrentJobs", 8)
