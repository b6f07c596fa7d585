"""End-to-end tests that run jobs on input files through the CLI."""

from __future__ import annotations

import datetime
import json
import shutil
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from parcelcast import cli
from parcelcast.sources.tables import read_table

TASKS = ("regression", "classification")


def table(run_dir: Path, name: str) -> pd.DataFrame:
    return pd.read_parquet(run_dir / "tables" / f"{name}.parquet")


def read_summary(run_dir: Path, name: str):
    return json.loads((run_dir / "summaries" / f"{name}.json").read_text())


def command(spark, command_line: str) -> int:
    return cli.main(command_line.split(), spark)


def test_empty_dataframe_overwrites_existing_csv(spark, folder):
    folder.write_csv("never", spark.range(0))
    for row_count in (3, 0):
        folder.write_csv("emptied", spark.range(row_count))
    assert [path.name for path in Path(folder.root, "tables").iterdir()] == [
        "emptied.csv"
    ]
    assert spark.read.csv(f"{folder.root}/tables/emptied.csv", header=True).count() == 0


def test_evaluation_requires_completed_run(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        command(spark, f"evaluate --run {tmp_path} --output {tmp_path}")


def test_training_rejects_invalid_split_fractions(spark, small_dir, tmp_path):
    with pytest.raises(ValueError, match="fractions"):
        command(
            spark, f"train --input {small_dir} --output {tmp_path} --train-fraction 0.9"
        )


@pytest.mark.parametrize(
    "entry, switch, exit_code",
    [
        ({"filename": "absent.json", "required": False}, "--strict-hash", 0),
        ({"filename": "a.csv", "expected_rows": 2}, "", 1),
        ({"filename": "a.csv", "expected_rows": 1, "sha256": "0"}, "", 0),
        ({"filename": "a.csv", "sha256": "0"}, "--strict-hash", 1),
    ],
)
def test_validation_exits_nonzero_only_on_errors(
    spark, tmp_path, entry, switch, exit_code
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "manifest.json").write_text(json.dumps({"datasets": [entry]}))
    command_line = f"validate --input {tmp_path}/in --manifest {tmp_path}/manifest.json --output {tmp_path} {switch}"
    assert command(spark, command_line) == exit_code
    assert len(table(tmp_path, "validation_report")) == 1
