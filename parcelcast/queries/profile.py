"""Exploratory profiling queries over the three input tables, including invalid rows."""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from parcelcast.operators import sketches
from parcelcast.operators.reshape import union_tagged
from parcelcast.plans.profile import RENTS, SALES, MarketProfile, run_profile
from parcelcast.sources.run_folder import RunFolder
from parcelcast.sources.schemas import RENT_CONTRACTS, TRANSACTIONS
from parcelcast.sources.tables import read_market, read_table

AS_OF = datetime.datetime(2026, 1, 1)

_RECORD_TABLES = (TRANSACTIONS, RENT_CONTRACTS)


def _load_profile(
    spark: SparkSession, data_dir: str, *, spread: bool = False
) -> MarketProfile:
    return MarketProfile(
        read_market(spark, data_dir, spread=_RECORD_TABLES if spread else ())
    )


def profile_datasets(
    spark: SparkSession, data_dir: str, as_of: datetime.datetime = AS_OF
) -> DataFrame:
    """Write the full profile and return each table's shape and duplicate, null and future-date counts."""
    tables = read_market(spark, data_dir, spread=_RECORD_TABLES)
    return run_profile(tables, RunFolder.scratch(spark, "profile"), as_of)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's type, null count, distinct count and three most frequent values."""
    return _load_profile(spark, data_dir, spread=True).column_profile()


def top_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 columns with the most missing values in each table."""
    return _load_profile(spark, data_dir).top_missing_columns()


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric column's moments, exact quantiles and missing, zero and negative counts."""
    return _load_profile(spark, data_dir, spread=True).numeric_summary()


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics and IQR outlier counts for the price, rent and size columns."""
    return _load_profile(spark, data_dir).iqr_outliers()


def top_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction columns most correlated with price, to help detect target leakage."""
    return _load_profile(spark, data_dir).top_correlations()


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations of the 12 columns most correlated with price, and likewise for rent."""
    return _load_profile(spark, data_dir, spread=True).correlation_matrix()


def join_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct values shared by transactions and rent contracts for five candidate join keys."""
    return _load_profile(spark, data_dir).join_key_overlap()


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values in each of six categorical columns."""
    return _load_profile(spark, data_dir).top_categories()


def value_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 40-bin histograms of price, rent and size, one capped at p99 and one on a log scale."""
    return _load_profile(spark, data_dir).value_histograms()


def price_distribution_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and upper quantiles of raw prices per temporal split, to show drift."""
    return _load_profile(spark, data_dir).price_distribution_by_split()


def price_density_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a kernel density estimate of log prices for each temporal split."""
    return _load_profile(spark, data_dir).price_density_by_split()


def size_price_loglog_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log-log (power law) regression of price on size."""
    return _load_profile(spark, data_dir).size_price_loglog_fit()


def size_price_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of 3,000 size and price pairs for a scatter plot."""
    return _load_profile(spark, data_dir).size_price_sample()


def box_stats_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of price and rent for the ten most frequent property types and areas."""
    return _load_profile(spark, data_dir).box_stats_by_category()


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly record count and median amount for transactions and for rent contracts."""
    return _load_profile(spark, data_dir).yearly_trend()


def hotel_indicator_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hotel indicator's yearly time series for the totals and the three inn classes."""
    return _load_profile(spark, data_dir).hotel_indicator_trend()


def _sketch_record_tables(
    spark: SparkSession, data_dir: str, sketch_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    tables = {
        name: read_table(spark, data_dir, name, spread=True) for name in (SALES, RENTS)
    }
    return union_tagged("dataset", {name: sketch_fn(df) for name, df in tables.items()})


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of each numeric transaction and rent column, in one scan per table."""
    return _sketch_record_tables(spark, data_dir, sketches.approx_quantiles)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of each transaction and rent column, in one scan per table."""
    return _sketch_record_tables(spark, data_dir, sketches.approx_cardinality)
