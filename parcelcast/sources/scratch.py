"""Materialize intermediate results in the shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from parcelcast.sources import files

_setup_lock = threading.Lock()


def get_scratch_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, setting it up if needed.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _setup_lock:
        current_dir = sc.getCheckpointDir() or ""
        if configured_dir and not current_dir.startswith(
            f"{files.qualify_path(spark, configured_dir)}/"
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors can reach."
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="parcelcast-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint_eagerly(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame now and truncate its lineage. Best for results that are read in full."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to a scratch Parquet table and read it back. Best for pruned or filtered reads."""
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
