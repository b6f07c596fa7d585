"""Exact price bands and medians are computed for large groups without shuffling every value."""

from __future__ import annotations

from parcelcast.functions.sqltext import aliased_columns
from parcelcast.operators import quantiles
from parcelcast.operators.quantiles import exact_quantiles, compress_for_quantiles
from parcelcast.queries import evaluation, evaluation_sql
from tests.support import (
    to_tuples,
    assert_matches_sql,
    assert_same_rows,
    write_table_like,
)


def test_frequency_tables_stay_small_for_large_groups(
    spark, small_dir, tmp_path, monkeypatch
):
    # Synthetic predictions: one large group with duplicate transaction IDs and zero prices, and one small group.
    rows = [
        {
            "prediction_id": i,
            "run_id": 1 if i < 20_000 else 2,
            "model_name": "model",
            "split_name": "test",
            "transaction_id": str(i % 7000),
            "y_true": float(i * 7919 % 20_011) if i % 50 else 0.0,
            "y_pred": i * 104_729 % 19_997 + 0.5,
        }
        for i in range(20_007)
    ]
    write_table_like(small_dir, tmp_path, "price_predictions", rows)
    original_tally_values = quantiles.tally_values
    row_counts = []

    def spy_tally_values(*args):
        counts_df = original_tally_values(*args)
        row_counts.append(counts_df.count())
        return counts_df

    monkeypatch.setattr(quantiles, "tally_values", spy_tally_values)
    result = evaluation.error_by_value_band(spark, str(tmp_path))
    assert_matches_sql(result, tmp_path, evaluation_sql.ERROR_BY_VALUE_BAND)
    assert len(row_counts) == 2 and max(row_counts) < len(rows) / 10


def test_compression_preserves_quantiles_for_edge_case_groups(spark, either_plan):
    value_expr = """
        CASE id % 6 WHEN 0 THEN double(hash(id)) WHEN 1 THEN double(id % 4) WHEN 2 THEN IF(id < 40, id, NULL)
                    WHEN 3 THEN IF(id % 5 = 0, double('NaN'), -id) WHEN 4 THEN IF(id % 7 < 4, 5, id) END"""
    df = spark.range(0, 18_003, 1, 7).select(
        *aliased_columns(key="nullif(id % 6, 0)", x=value_expr)
    )
    levels = {"top": 1.0, "middle": 0.5, "close": 0.505, "quarter": 0.25, "bottom": 0.0}
    group_sizes = df.groupBy("key").agg(*aliased_columns(row_count="count(1)"))
    compressed_df = compress_for_quantiles(
        df, ["key"], "x", levels.values(), group_sizes
    )
    expected = to_tuples(exact_quantiles(df, ["key"], "x", levels).drop("mean_value"))
    assert len(expected) == 5
    assert_same_rows(
        exact_quantiles(compressed_df, ["key"], "value", levels).drop("mean_value"),
        expected,
        0,
    )
