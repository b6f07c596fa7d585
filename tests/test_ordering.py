"""Test that row numbering, quantiles, ranks and lookups are exact and stay balanced under key skew."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id

from parcelcast.functions.sqltext import aliased_columns
from parcelcast.operators.lookup import Lookup
from parcelcast.operators.ordering import (
    SLICE_COLUMN,
    build_row_numbering,
    slice_large_groups,
    tally_values,
    rank_with_tolerance_sql,
)
from parcelcast.operators.quantiles import exact_quantiles
from parcelcast.operators.reshape import create_local_df
from tests.support import to_pandas, to_tuples, assert_same_rows, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def max_partition_fraction(df, partition_col: str) -> float:
    sizes = [row[1] for row in df.groupBy(partition_col).count().collect()]
    return max(sizes) / sum(sizes)


def test_row_numbering_distributes_duplicates_across_partitions(spark):
    df = spark.range(0, 40_000, numPartitions=16).selectExpr(
        "IF(id % 2 = 0, 7, id * 7919 % 5000) AS k"
    )
    numbering = build_row_numbering(df, ["k"], "position", partitions=8)
    numbered_df = numbering.rows
    row_count = numbering.count
    sorted_pdf = to_pandas(numbered_df).sort_values("position")
    assert row_count == 40_000
    assert list(sorted_pdf.position) == list(range(row_count))
    assert list(sorted_pdf.k) == sorted(to_pandas(df).k)
    assert (
        max_partition_fraction(
            numbered_df.withColumn("file", input_file_name()), "file"
        )
        < 0.25
    )


def test_quantiles_match_numpy(spark, either_plan):
    rng = np.random.default_rng(1)
    groups = {
        "heavy tail": rng.lognormal(14, 2, 3000),
        "mostly one value": np.where(
            rng.random(2000) < 0.7, 5.0, rng.normal(5, 3, 2000)
        ),
        "narrow": 1 + rng.random(500) * 1e-9,
        "zeros": np.array([-0.0, 0.0, -1.0, 2.0]),
        "single": np.array([3.5]),
        None: np.arange(11.0),
    }
    rows = [(key, float(value)) for key, values in groups.items() for value in values]
    missing_value_rows = [("single", None), ("single", float("nan")), ("nothing", None)]
    df = create_local_df(spark, rows + missing_value_rows, "key string, x double")
    levels = {
        f"q{index}": level
        for index, level in enumerate([0, 0.01, 0.3, 1 / 3, 0.5, 0.99, 1])
    }
    expected = [
        (
            key,
            len(values),
            float(values.mean()),
            *map(float, np.quantile(values, list(levels.values()))),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(df, ["key"], "x", levels), expected, tolerance=1e-12
    )


def test_large_group_is_split_into_balanced_slices(spark, large_data_plans):
    df = spark.range(50_000).selectExpr(
        "'all' AS k", "IF(id % 3 = 0, 1D, 1 + id * 1e-12) AS x"
    )
    counts_df = tally_values(df, ["k"], "x", {"n": "count(1)"})
    assert (
        max_partition_fraction(slice_large_groups(counts_df, ["k"], "x"), SLICE_COLUMN)
        < 0.2
    )


def test_rank_ties_values_within_tolerance_and_skips_nulls(spark):
    values = [
        -2.0,
        -2.0 * (1 + 1e-12),
        0.0,
        0.0,
        1e-300,
        5.0,
        5.0 * (1 + 1e-10),
        5.0 * (1 + 1e-8),
        None,
    ]
    df = create_local_df(spark, enumerate(values), "i int, x double")
    rank_cols = aliased_columns(
        low=rank_with_tolerance_sql("x", [], highest_first=False),
        high=rank_with_tolerance_sql("x", [], highest_first=True),
    )
    _, asc_ranks, desc_ranks = zip(*sorted(to_tuples(df.select("i", *rank_cols))))
    assert asc_ranks == (1, 1, 3, 3, 5, 6, 6, 8, None)
    assert desc_ranks == (7, 7, 5, 5, 4, 2, 2, 1, None)


@pytest.mark.parametrize("hot_key", ["5", "NULL"])
def test_lookup_too_large_to_broadcast_salts_hot_key(spark, large_data_plans, hot_key):
    df = spark.range(0, 40_000, numPartitions=16).selectExpr(
        "id", f"IF(id % 2 = 0, {hot_key}, id) k"
    )
    lookup_df = spark.range(30_000).selectExpr("id AS k", "id * 2 AS twice")
    with settings(spark, NO_COALESCE_CONF):
        joined_df = Lookup.of(lookup_df, ["k"]).attach(df)
        assert (
            max_partition_fraction(
                joined_df.select("*", spark_partition_id().alias("task")), "task"
            )
            < 0.35
        )
    pd.testing.assert_frame_equal(
        to_pandas(joined_df.orderBy("id")),
        to_pandas(
            df.join(lookup_df, "k", "left").select("id", "k", "twice").orderBy("id")
        ),
    )


def test_lookup_size_includes_string_lengths(spark):
    long_text_df = spark.range(10).selectExpr("id", "repeat('x', 100000) AS text")
    assert Lookup.of(long_text_df, ["id"]).size_in_bytes > 1_000_000
