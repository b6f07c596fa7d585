"""Compare every query that has a SQL equivalent with its reference SQL, on dirty and empty tables."""

from __future__ import annotations

import datetime
import importlib
import math
import pkgutil
import random

import pyarrow.parquet as pq
import pytest

from parcelcast import queries
from parcelcast.queries import profile, profile_sql
from tests.support import assert_matches_sql, write_table_like

TABLE_NAMES = """
    property_transactions rent_contracts hotel_stats raw_files price_predictions class_predictions
    backtest_predictions class_backtest_predictions""".split()


def _discover_sql_queries() -> dict[str, tuple]:
    """Map each query name to its function and the matching constant in its ``*_sql`` module."""
    discovered = {}
    module_names = {module.name for module in pkgutil.iter_modules(queries.__path__)}
    for name in sorted(name for name in module_names if f"{name}_sql" in module_names):
        query_module, sql_module = (
            importlib.import_module(f"{queries.__name__}.{name}{s}")
            for s in ("", "_sql")
        )
        for constant, statement in vars(sql_module).items():
            if constant.isupper() and callable(
                query := getattr(query_module, constant.lower(), None)
            ):
                discovered[query.__name__] = (query, statement)
    return {name: pair for name, pair in discovered.items() if not name.startswith("_")}


SQL_QUERIES = _discover_sql_queries()

# Together, these queries cover every code path specific to large groups, lookups and vocabularies.
SIZE_DEPENDENT_QUERIES = """
    encode_feature_matrix yearly_trend classification_leaderboard roc_and_precision_recall_curves
    worst_segments""".split()

# Queries that still return rows, or need a guard, on empty input.
EMPTY_INPUT_QUERIES = """
    build_master_table rent_trailing_windows hotel_annual_features backtest_fold_plan high_value_labels
    split_summary baseline_predictions category_vocabulary top_missing_columns join_key_overlap
    size_price_loglog_fit value_histograms numeric_summary correlation_matrix classification_leaderboard
    stream_rent_aggregates classification_backtest_summary""".split()


@pytest.fixture(scope="module")
def awkward_dir(small_dir, tmp_path_factory):
    """Write copies of the small tables with injected nulls, edge-case values and hot keys."""
    output_dir = tmp_path_factory.mktemp("awkward")
    rng = random.Random(7)
    edge_case_values = {
        str: [
            None,
            "",
            " ",
            "nan",
            "Missing",
            "Null",
            "a.b `c` ${d} 'e' \\",
            "\U0001f3e0",
            "\uff5e",
        ],
        float: [None, math.nan, 0.0, -1.0],
        int: [None, 0],
        datetime.datetime: [
            None,
            datetime.datetime(2018, 11, 4, 0, 30),
            datetime.datetime(2003, 1, 1),
        ],
    }
    for name in TABLE_NAMES:
        rows = pq.read_table(f"{small_dir}/{name}.parquet").to_pylist()
        if name == "property_transactions":
            rows = list({row["transaction_id"]: row for row in rows}.values())
            rows[0]["transaction_id"] = "null"
        if name in TABLE_NAMES[:3]:
            for row in rows:
                for column, value in row.items():
                    if (
                        value is not None
                        and column != "transaction_id"
                        and rng.random() < 0.04
                    ):
                        row[column] = rng.choice(edge_case_values[type(value)])
            rows += [rows[5]] * (len(rows) // 2)
        if name.endswith("_predictions"):
            for row in rng.sample(rows, 40):
                row["run_id"] = rng.randrange(900, 904)
            for row in rng.sample(rows, len(rows) // 3):
                row["y_true"] = type(row["y_true"])(0)
        write_table_like(small_dir, output_dir, name, rows)
    return str(output_dir)


@pytest.fixture(scope="module")
def empty_dir(small_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_NAMES:
        write_table_like(small_dir, output_dir, name, [])
    return str(output_dir)


def _assert_query_matches_sql(spark, name: str, data_dir: str) -> None:
    query, sql = SQL_QUERIES[name]
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_query_matches_sql_on_dirty_data(spark, awkward_dir, name):
    _assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_column_profile_matches_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    counts_df = profile.column_profile(spark, data_dir).drop("sample_values")
    assert_matches_sql(counts_df, data_dir, profile_sql.COLUMN_PROFILE_COUNTS)
