"""Cleaning operators for tables that already have a typed schema."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, StringType

from parcelcast.functions.dates import calendar_fields
from parcelcast.functions.parsing import clean_number, clean_text, parse_timestamp
from parcelcast.functions.sqltext import aliased_columns, quoted
from parcelcast.sources.schemas import TRANSACTIONS


def clean_table(
    df: DataFrame, time_columns: Collection[str] = (), verbatim: Collection[str] = ()
) -> DataFrame:
    """Parse timestamp strings, and replace NaN and missing-value strings with null.

    Columns listed in ``verbatim`` are excluded from text cleaning.
    """
    select_exprs = []
    for field in df.schema:
        column = expr = quoted(field.name)
        if isinstance(field.dataType, (DoubleType, FloatType)):
            expr = clean_number(column)
        elif isinstance(field.dataType, StringType) and field.name in time_columns:
            expr = parse_timestamp(column)
        elif isinstance(field.dataType, StringType) and field.name not in verbatim:
            expr = clean_text(column)
        select_exprs.append(f"{expr} AS {column}")
    return df.selectExpr(*select_exprs)


def filter_valid_transactions(transactions: DataFrame) -> DataFrame:
    """Keep transactions with a date and a positive price, and cast the price to double."""
    valid_df = transactions.filter(
        "actual_worth > 0 AND NOT isnan(actual_worth) AND instance_date IS NOT NULL"
    )
    return valid_df.withColumn("actual_worth", valid_df.actual_worth.cast("double"))


def with_calendar_columns(transactions: DataFrame) -> DataFrame:
    """Add year, quarter, month number, weekday, month start and day count of ``instance_date``."""
    fields = calendar_fields("instance_date")
    return transactions.drop(*fields).select("*", *aliased_columns(fields))


def clean_transactions(
    transactions: DataFrame, verbatim: Collection[str] = ()
) -> DataFrame:
    """Filter to valid transactions, clean them and add calendar columns. Duplicates are kept."""
    valid_df = filter_valid_transactions(transactions)
    return with_calendar_columns(
        clean_table(valid_df, TRANSACTIONS.time_columns, verbatim)
    )
