"""Small-file utilities built on the Hadoop FileSystem API, so they support any path Spark can read."""

from __future__ import annotations

import json
import re
from typing import Any
from urllib.parse import quote

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to an Arrow filesystem URI, which Python tasks use to access it."""
    return quote(
        re.sub("^s3a:", "s3:", qualify_path(spark, path).rstrip("/")), safe=":/@"
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a directory."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.getFileStatus(hadoop_path).isFile()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def get_path_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when the file or table directory is rewritten."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    modification_time = filesystem.getFileStatus(hadoop_path).getModificationTime()
    return (
        f"{qualify_path(spark, path)}:{size_in_bytes(spark, path)}:{modification_time}"
    )


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, directory)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a UTF-8 text file, creating parent directories as needed."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write an indented JSON file, serializing dates and timestamps as strings."""
    write_text(spark, path, json.dumps(content, indent=2, default=str) + "\n")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file."""
    return json.loads(read_text(spark, path))
