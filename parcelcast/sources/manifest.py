"""Reader for manifests, in which data providers declare the expected contents of their deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_JSON_SCHEMA = """
    datasets array<struct<
        filename: string, required: boolean, expected_rows: bigint, expected_columns: bigint,
        sha256: string, required_columns: array<string>>>"""


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read manifest entries from a Parquet table, or from a JSON file describing a single delivery."""
    if not path.lower().endswith(".json"):
        return spark.read.parquet(path)
    manifest_df = spark.read.json(
        path, schema=_JSON_SCHEMA, multiLine=True, mode="FAILFAST"
    )
    return manifest_df.selectExpr(
        "posexplode(datasets) AS (position, entry)"
    ).selectExpr(
        "position + 1L AS entry_id",
        "1L AS delivery_id",
        "entry.filename AS file_path",
        "entry.required AS is_required",
        "entry.expected_rows",
        "entry.expected_columns",
        "entry.sha256",
        "entry.required_columns",
    )
