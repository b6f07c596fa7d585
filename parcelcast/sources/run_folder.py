"""The output directory where a run's jobs store results for downstream jobs and users."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from parcelcast.session import map_concurrently
from parcelcast.sources import files
from parcelcast.sources.scratch import new_scratch_path

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class RunFolder:
    """A run's output directory, with ``tables/``, ``models/`` and ``summaries/`` subdirectories.

    Writing to an existing name overwrites only that table or summary.
    If ``csv_copies`` is set, every table is also written as CSV.
    """

    spark: SparkSession
    root: str
    csv_copies: bool = False

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> RunFolder:
        """Return a new, empty run folder under the shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark, label))

    @property
    def models_path(self) -> str:
        return f"{self.root}/models"

    def child(self, name: str) -> RunFolder:
        return replace(self, root=f"{self.root}/{name}")

    def table_path(self, name: str) -> str:
        return f"{self.root}/tables/{name}.parquet"

    def has_table(self, name: str) -> bool:
        return files.exists(self.spark, self.table_path(name))

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.table_path(name))

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame that reads the written files."""
        df.write.mode("overwrite").parquet(self.table_path(name))
        written_df = self.spark.read.schema(df.schema).parquet(self.table_path(name))
        if self.csv_copies:
            self.write_csv(name, written_df)
        return written_df

    def write_tables(
        self, tables: Mapping[str, DataFrame], prefix: str = ""
    ) -> dict[str, DataFrame]:
        """Write multiple tables concurrently, naming each one ``prefix`` plus its key."""
        written_dfs = map_concurrently(
            self.spark,
            lambda name: self.write_table(prefix + name, tables[name]),
            tables,
        )
        return dict(zip(tables, written_dfs))

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as CSV with a header. An empty DataFrame is skipped unless it overwrites existing output."""
        path = f"{self.root}/tables/{name}.csv"
        if files.exists(self.spark, path) or not df.isEmpty():
            df.write.mode("overwrite").csv(path, **_CSV_OPTIONS)

    def has_json(self, name: str) -> bool:
        return files.exists(self.spark, f"{self.root}/summaries/{name}.json")

    def read_json(self, name: str) -> Any:
        return files.read_json(self.spark, f"{self.root}/summaries/{name}.json")

    def write_json(self, name: str, content: Any) -> None:
        files.write_json(self.spark, f"{self.root}/summaries/{name}.json", content)

    def write_markdown(self, name: str, text: str) -> None:
        files.write_text(self.spark, f"{self.root}/summaries/{name}.md", text)
