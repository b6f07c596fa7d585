"""Queries for the temporal splits, cross-validation folds and labels of valid transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelcast.operators import splits
from parcelcast.operators.cleaning import filter_valid_transactions
from parcelcast.sources.tables import read_table


def build_price_timeline(spark: SparkSession, data_dir: str) -> splits.Timeline:
    """Build a chronologically ordered timeline of valid transaction IDs, dates and prices."""
    valid_df = filter_valid_transactions(
        read_table(spark, data_dir, "property_transactions")
    )
    return splits.Timeline.of(
        valid_df.select("transaction_id", "instance_date", "actual_worth")
    )


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's chronological position and split (70% train, 15% validation, 15% test)."""
    return build_price_timeline(spark, data_dir).rows.drop("actual_worth")


def backtest_fold_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts and date ranges of the expanding-window backtest folds."""
    timeline = build_price_timeline(spark, data_dir)
    return splits.describe_folds(timeline, splits.backtest_folds(timeline.row_count))


def tuning_fold_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts and date ranges of the tuning folds, which all precede the test split."""
    timeline = build_price_timeline(spark, data_dir)
    return splits.describe_folds(
        timeline, splits.tuning_folds(timeline.development_rows)
    )


def high_value_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label prices at or above the train split's upper quartile and add balanced class weights."""
    timeline = build_price_timeline(spark, data_dir)
    labelled_df = splits.label_high_value(timeline, timeline.price_threshold())
    return labelled_df.drop("instance_date", "actual_worth")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each split's row count, date range and share of high-value transactions."""
    timeline = build_price_timeline(spark, data_dir)
    return splits.describe_splits(timeline, timeline.price_threshold())
