"""Streaming sources for Parquet tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame

from parcelcast.sources import files
from parcelcast.sources.run_folder import RunFolder

DEFAULT_BATCH_BYTES = 16 * 1024**3
# Approximate minimum number of micro-batches when replaying an existing table.
_REPLAY_BATCHES = 3


def stream_table(
    path: str, schema: str, output: RunFolder, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Stream a possibly empty directory of Parquet files with an explicit ``schema``.

    Each micro-batch reads up to ``batch_bytes`` of files, or one larger file. A single-file table cannot
    be streamed directly, so it is split into several files in the job's output directory, which are
    reused on restart.
    """
    spark = output.spark
    if files.is_file(spark, path):
        df = spark.read.schema(schema).parquet(path)
        path = f"{output.root}/replay/{posixpath.basename(path)}"
        if not files.exists(spark, f"{path}/_SUCCESS"):
            df.repartition(_REPLAY_BATCHES).write.mode("overwrite").parquet(path)
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def replay_table(
    path: str, schema: str, output: RunFolder, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Replay a static table with :func:`stream_table`, using several micro-batches even if it is small."""
    replay_batch_bytes = files.size_in_bytes(output.spark, path) // _REPLAY_BATCHES + 1
    return stream_table(path, schema, output, min(batch_bytes, replay_batch_bytes))
