"""Tests that parsing and validation of delivered files match a pure Python reference implementation."""

from __future__ import annotations

import csv
import datetime
import hashlib
import io
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from parcelcast.queries import ingest, master_sql
from parcelcast.sources.schemas import (
    HOTEL_STATS,
    INPUT_SCHEMAS,
    RENT_CONTRACTS,
    TRANSACTIONS,
    ColumnType,
)
from parcelcast.sources.tables import read_table
from tests.support import assert_same_rows, run_sql, write_table_like

DECIMAL_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2})?")

# Synthetic test data: malformed files and values that look parseable but are invalid.
HEADER = "transaction_id,instance_date,actual_worth,area_id,building_name_en"
EDGE_CASE_FILE_CONTENTS = [
    "",
    "\ufeff",
    "\n\r\n",
    HEADER,
    "<html><body>Try again, later.</body></html>\n",
    '\ufeff"actual_worth","instance_date"\r\n"5","2020-01-01"\r\n',
    f'\n\n{HEADER}\r\na,2020-01-01,5,7,"two\r\nlines, ""quoted"""\n\r\n \n,\n""\nb,2020-01-02,6\r\n',
    f'{HEADER}\na,2020-01-01,5,7,5" pipe,surplus,cells\n{HEADER}\nb,2020-01-02,6,7,back\\slash\\',
    f'{HEADER}\na,2020-01-01,5,7,"cut short, inside ""quotes',
    f'{HEADER}\na,2020-01-01,5,7,"{"long, ""text"" " * 5000}"\n',
    "Actual_Worth,actual_worth,,instance_date\n1,2,3,2020-01-01 23:59:59\n",
]
EDGE_CASE_NUMBERS = (
    "n/a|1,250|12d|0x1F| 45 |+230.00|1.2e+06|١٢|7.5|.5|5.|-|1e|inf|NaN|\t4|4\n".split(
        "|"
    )
)
EDGE_CASE_DATES = ["2021-02-30", "2020-02-29", "9999-12-31", "2021-1-1", "2021"]
EDGE_CASE_TIMESTAMPS = [*EDGE_CASE_DATES, "2021-01-01T10:00:00", "2021-01-01 24:00:00"]


def parse_csv_records(body: str) -> list[list[str]]:
    csv.field_size_limit(10**8)
    return [
        cells
        for cells in csv.reader(io.StringIO(body.removeprefix("\ufeff"), newline=""))
        if cells
    ]


def is_missing(cell: str) -> bool:
    return not cell.strip() or cell in ("null", "NULL", "None", "none", "NaN", "nan")


def parse_cell(cell: str, column_type: ColumnType):
    if column_type is ColumnType.TEXT:
        return None if is_missing(cell) else cell
    if column_type is ColumnType.TIME:
        try:
            return (
                datetime.datetime.fromisoformat(cell) if TIME.fullmatch(cell) else None
            )
        except ValueError:
            return None
    number = float(cell) if DECIMAL_PATTERN.fullmatch(cell) else None
    if column_type is ColumnType.NUMBER or number is None:
        return number
    return int(number) if number.is_integer() else None


def parse_typed_rows(files: list[dict], schema) -> list[dict]:
    rows = []
    for file in files:
        if file["file_name"] == schema.file_name:
            header, *records = parse_csv_records(file["body"]) or [[]]
            for cells in (dict(zip(header, record)) for record in records):
                parsed = {
                    c: parse_cell(cells.get(schema.header(c), ""), t)
                    for c, t in schema.columns.items()
                }
                rows.append(
                    {
                        "file_path": file["file_path"],
                        "delivery_id": file["delivery_id"],
                        **parsed,
                    }
                )
    return rows


def verdict(entry: dict, body: str | None) -> tuple:
    entry_key = (entry["entry_id"], entry["delivery_id"], entry["file_path"])
    if body is None:
        status = "warning" if entry["is_required"] is False else "error"
        return (*entry_key, False, False, False, False, "", status, status)
    hash_mismatch = entry["sha256"] not in (
        None,
        "",
        hashlib.sha256(body.encode()).hexdigest(),
    )
    row_count_mismatch = False
    column_count_mismatch = False
    missing_columns = []
    if entry["file_path"].lower().endswith(".csv"):
        header, *records = parse_csv_records(body) or [[]]
        row_count_mismatch = entry["expected_rows"] not in (None, len(records))
        column_count_mismatch = entry["expected_columns"] not in (None, len(header))
        missing_columns = sorted(set(entry["required_columns"] or []) - {None, *header})
    has_errors = row_count_mismatch or column_count_mismatch or missing_columns
    statuses = [
        "error" if has_errors else severity if hash_mismatch else "ok"
        for severity in ("warning", "error")
    ]
    return (
        *entry_key,
        True,
        hash_mismatch,
        row_count_mismatch,
        column_count_mismatch,
        ", ".join(missing_columns),
        *statuses,
    )


def to_csv_text(rows, **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue()


@pytest.fixture(scope="module")
def deliveries(data_dir, tmp_path_factory):
    """Add malformed deliveries to the sample data and return the directory, files and manifest entries."""
    files = pq.read_table(f"{data_dir}/raw_files.parquet").to_pylist()
    entries = pq.read_table(f"{data_dir}/manifest_entries.parquet").to_pylist()
    # Prefix two thirds of the directories with "_" or ".", which Spark's file listing would skip as hidden.
    for row in files + entries:
        row["file_path"] = ("", "_", "nested/.")[row["delivery_id"] % 3] + row[
            "file_path"
        ]
    rng = random.Random(3)
    fuzz_strings = [
        "".join(rng.choices('ab ,"\n\ré#\\', k=rng.randrange(8))) for _ in range(300)
    ]
    rows = [
        [*HEADER.split(","), "procedure_area", "load_timestamp"],
        *(["x", "2020-01-01", "5", number, "", number] for number in EDGE_CASE_NUMBERS),
        *(
            ["x", "2020-01-01", "5", "1", "", "1", timestamp]
            for timestamp in EDGE_CASE_TIMESTAMPS
        ),
        *([text, "2020-01-01", "5", "1", text[::-1]] for text in fuzz_strings),
    ]
    csv_variants = [
        to_csv_text(rows),
        "\ufeff" + to_csv_text(rows, quoting=csv.QUOTE_ALL, lineterminator="\n"),
    ]
    for number, body in enumerate([*EDGE_CASE_FILE_CONTENTS, *csv_variants], 1000):
        for name in ("transactions.csv", "COPY 100%.CSV", "_hidden.csv"):
            file_key = {"file_path": f"d={number}/{name}", "delivery_id": number}
            files.append({**file_key, "file_name": name, "body": body})
            expectations = {
                "expected_rows": 1,
                "expected_columns": 2,
                "required_columns": ["actual_worth", None],
            }
            entries.append(
                {
                    **dict.fromkeys(entries[0]),
                    **file_key,
                    **expectations,
                    "entry_id": -len(entries),
                }
            )
    deliveries_dir = tmp_path_factory.mktemp("deliveries")
    write_table_like(data_dir, deliveries_dir, "raw_files", files)
    write_table_like(data_dir, deliveries_dir, "manifest_entries", entries)
    return str(deliveries_dir), files, entries


def verdicts(files: list[dict], entries: list[dict]) -> list[tuple]:
    body_by_path = {file["file_path"]: file["body"] for file in files}
    return [verdict(entry, body_by_path.get(entry["file_path"])) for entry in entries]


def test_validation_matches_reference(spark, deliveries, either_plan):
    deliveries_dir, files, entries = deliveries
    expected = verdicts(files, entries)
    assert {row[-2] for row in expected} == {"ok", "warning", "error"}
    assert_same_rows(ingest.validate_deliveries(spark, deliveries_dir), expected)


@pytest.mark.parametrize(
    "schema, query",
    [
        (TRANSACTIONS, ingest.load_transaction_files),
        (RENT_CONTRACTS, ingest.load_rent_files),
        (HOTEL_STATS, ingest.load_hotel_files),
    ],
)
def test_loaded_rows_match_reference(spark, deliveries, schema, query):
    deliveries_dir, files, _ = deliveries
    rows = parse_typed_rows(files, schema)
    if schema is TRANSACTIONS:
        rows = [
            row
            for row in rows
            if (row["actual_worth"] or 0) > 0 and row["instance_date"]
        ]
        rows = [
            {**row, "transaction_month": row["instance_date"].date().replace(day=1)}
            for row in rows
        ]
    loaded_df = query(spark, deliveries_dir)
    assert_same_rows(
        loaded_df, [tuple(row[name] for name in loaded_df.columns) for row in rows]
    )


def test_inferred_schemas_match_reference(spark, deliveries):
    deliveries_dir, files, _ = deliveries
    expected = []
    for file in (file for file in files if file["file_name"].lower().endswith(".csv")):
        header, *records = parse_csv_records(file["body"]) or [[]]
        for index, name in enumerate(header):
            cells = [
                record[index]
                for record in records
                if index < len(record) and not is_missing(record[index])
            ]
            if not records or not all(map(DECIMAL_PATTERN.fullmatch, cells)):
                type_name = "text"
            elif len(cells) == len(records) and not set("".join(cells)) & set(".eE"):
                type_name = "integer"
            else:
                type_name = "float"
            expected.append(
                (
                    file["file_path"],
                    index + 1,
                    name,
                    type_name,
                    len(records),
                    len(records) - len(cells),
                )
            )
    assert_same_rows(ingest.infer_csv_schemas(spark, deliveries_dir), expected)


def expected_column_profile(name: str, cells: list[str]) -> tuple:
    non_missing = [cell for cell in cells if not is_missing(cell)]
    all_int64 = all(
        re.fullmatch(" *[+-]?[0-9]+ *", cell) and -(2**63) <= int(cell) < 2**63
        for cell in cells
    )
    if name in (
        "instance_date",
        "load_timestamp",
        "contract_start_date",
        "contract_end_date",
    ):
        type_name, column_type = "timestamp", ColumnType.TIME
    elif name == "TIME_PERIOD" or cells and all_int64:
        type_name, column_type = "integer", ColumnType.WHOLE_NUMBER
    elif cells and all(map(DECIMAL_PATTERN.fullmatch, non_missing)):
        type_name, column_type = "float", ColumnType.NUMBER
    else:
        type_name, column_type = "text", ColumnType.TEXT
    values = [
        value for cell in cells if (value := parse_cell(cell, column_type)) is not None
    ]
    numeric_stats, time_range = [None] * 3, [None] * 2
    if values and type_name == "timestamp":
        time_range = min(values), max(values)
    elif values and type_name != "text":
        numeric_stats = (
            float(min(values)),
            float(max(values)),
            sum(values) / len(values),
        )
    return (
        type_name,
        len(cells),
        len(cells) - len(values),
        len(set(values)),
        *numeric_stats,
        *time_range,
    )


def test_profiles_all_columns_of_undeclared_files(spark, deliveries):
    deliveries_dir, files, _ = deliveries
    expected = []
    for file_name in {
        file["file_name"]
        for file in files
        if file["file_name"].lower().endswith(".csv")
    }:
        tables = [
            parse_csv_records(file["body"]) or [[]]
            for file in files
            if file["file_name"] == file_name
        ]
        rows = [
            dict(list(zip(header, record))[::-1])
            for header, *records in tables
            for record in records
        ]
        for name in {name for header, *_ in tables for name in header}:
            type_name, *stats = expected_column_profile(
                name, [row.get(name, "") for row in rows]
            )
            expected.append(
                (
                    file_name,
                    name,
                    type_name,
                    sum(name in table[0] for table in tables),
                    *stats,
                )
            )
    assert_same_rows(ingest.profile_delivered_files(spark, deliveries_dir), expected)


def test_master_includes_only_accepted_deliveries(spark, deliveries, tmp_path):
    deliveries_dir, files, entries = deliveries
    validation_rows = verdicts(files, entries)
    accepted_ids = {row[1] for row in validation_rows} - {
        row[1] for row in validation_rows if row[-2] == "error"
    }
    for schema in INPUT_SCHEMAS:
        rows = parse_typed_rows(
            [file for file in files if file["delivery_id"] in accepted_ids], schema
        )
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{schema.name}.parquet")
    master_df = ingest.master_from_deliveries(spark, deliveries_dir)
    expected = run_sql(tmp_path, master_sql.master_rows_sql(more_columns="delivery_id"))
    assert len(expected) > 100
    assert_same_rows(master_df, expected.select(master_df.columns))


def test_master_is_empty_without_accepted_deliveries(spark, deliveries, tmp_path):
    deliveries_dir, _, entries = deliveries
    write_table_like(deliveries_dir, tmp_path, "raw_files", [])
    write_table_like(deliveries_dir, tmp_path, "manifest_entries", entries)
    assert ingest.master_from_deliveries(spark, str(tmp_path)).count() == 0
