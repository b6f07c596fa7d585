"""Test that the table overview counts duplicate rows without materializing every row."""

from __future__ import annotations

import datetime

from parcelcast.operators.columns import overview
from parcelcast.operators.reshape import create_local_df

AS_OF = datetime.datetime(2026, 1, 1)


def test_hash_collisions_are_not_counted_as_duplicates(spark):
    # Hashing skips nulls, so the first three rows share a hash.
    rows = [
        ("x", None),
        ("x", None),
        (None, "x"),
        (None, None),
        (None, None),
        ("y", "z"),
        ("z", "y"),
    ]
    summary = overview(
        create_local_df(spark, rows, "a string, b string"), [], AS_OF
    ).first()
    assert (summary.row_count, summary.duplicate_rows, summary.missing_cells) == (
        7,
        2,
        7,
    )


def test_unique_rows_are_not_grouped_by_content(spark, monkeypatch):
    df = spark.range(1000).selectExpr(
        "repeat(string(id % 997), 50) AS text", "id % 997 AS number"
    )
    grouped_data_cls = type(df.groupBy())
    group_counts = []
    original_agg = grouped_data_cls.agg

    def spy_agg(grouped_data, *exprs):
        result_df = original_agg(grouped_data, *exprs)
        if "string" in result_df.schema.simpleString():
            group_counts.append(result_df.count())
        return result_df

    monkeypatch.setattr(grouped_data_cls, "agg", spy_agg)
    assert overview(df, [], AS_OF).first().duplicate_rows == 3
    assert group_counts == [4]
