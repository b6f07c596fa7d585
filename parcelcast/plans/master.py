"""Build the master table: every valid transaction, enriched with rent and lodging features.

Rent features use only months before the transaction month. Lodging features come from the transaction
year, which is still incomplete at transaction time; ``lodging_lag=1`` uses the previous year instead.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from parcelcast.ml.features import select_model_features
from parcelcast.operators import lodging, rent_history
from parcelcast.operators.cleaning import clean_transactions, filter_valid_transactions
from parcelcast.operators.lookup import Lookup
from parcelcast.operators.splits import Fractions, Timeline
from parcelcast.session import run_concurrently, set_codegen_method_limit
from parcelcast.sources.run_folder import RunFolder
from parcelcast.sources.scratch import checkpoint_eagerly
from parcelcast.sources.tables import MarketTables

MASTER_TABLE = "master"

Enrichment = Callable[[DataFrame], DataFrame]


def transaction_years(transactions: DataFrame, first_year: int | None = None) -> range:
    """Return the years from ``first_year`` (default: the earliest transaction year) through the latest."""
    min_year, max_year = transactions.selectExpr(
        "min(transaction_year)", "max(transaction_year)"
    ).first()
    return range(0) if max_year is None else range(first_year or min_year, max_year + 1)


@dataclass(frozen=True)
class MarketContext:
    """Monthly rent and yearly lodging aggregates, computed once and reused for enrichment."""

    monthly_rent: DataFrame
    first_rent_month: datetime.date | None
    lodging_sums: DataFrame
    lodging_names: list[str]

    @classmethod
    def of(cls, tables: MarketTables, lodging_lag: int = 0) -> MarketContext:
        """Build the context from rent contracts and lodging statistics."""
        sums_df = lodging.yearly_sums(tables.hotel_stats)
        lagged_df = sums_df.withColumn("time_period", sums_df.time_period + lodging_lag)
        return cls.from_totals(
            rent_history.monthly_totals(tables.rent_contracts), lagged_df
        )

    @classmethod
    def from_totals(
        cls, rent_totals: DataFrame, lodging_sums: DataFrame
    ) -> MarketContext:
        """Build the context from monthly rent totals and yearly lodging sums."""

        def prepare_rent():
            monthly_df = checkpoint_eagerly(rent_history.monthly_metrics(rent_totals))
            return monthly_df, rent_history.first_rent_month(monthly_df)

        def prepare_lodging():
            sums_df = checkpoint_eagerly(lodging_sums)
            return sums_df, lodging.feature_names(sums_df)

        rent_fields, lodging_fields = run_concurrently(
            rent_totals.sparkSession, prepare_rent, prepare_lodging
        )
        return cls(*rent_fields, *lodging_fields)

    def features_for(
        self, transactions: DataFrame, first_year: int | None = None
    ) -> Enrichment:
        """Return a function that joins rent and lodging features onto these cleaned transactions.

        Features are computed only for the areas and months in the input. Lodging values are forward-filled
        from ``first_year``, which defaults to the earliest transaction year. When it is set, a row's
        features do not depend on any other transaction.
        """
        key_exprs = ["area_id", "transaction_month AS panel_month", "transaction_year"]
        keys_df = checkpoint_eagerly(transactions.selectExpr(*key_exprs).distinct())
        key_count, years = run_concurrently(
            keys_df.sparkSession,
            keys_df.count,
            lambda: transaction_years(keys_df, first_year),
        )
        history_df = rent_history.rent_history(
            keys_df, self.monthly_rent, self.first_rent_month
        )
        rent_lookup = Lookup.of_known_size(
            history_df, ["area_id", "panel_month"], key_count
        )
        annual_df = lodging.pivot_annual_features(
            self.lodging_sums, self.lodging_names, years
        )
        lodging_lookup = Lookup.of_known_size(
            annual_df, ["transaction_year"], len(years)
        )

        def add_features(df: DataFrame) -> DataFrame:
            with_rent_df = rent_lookup.attach(
                df, on=["area_id", "transaction_month"], key_source=transactions
            )
            return lodging_lookup.attach(with_rent_df, key_source=transactions)

        return add_features

    def enrich(
        self, transactions: DataFrame, first_year: int | None = None
    ) -> DataFrame:
        """Add rent and lodging features to cleaned transactions without adding or dropping rows."""
        return self.features_for(transactions, first_year)(transactions)


def build_master(tables: MarketTables, lodging_lag: int = 0) -> DataFrame:
    """Return cleaned transactions with calendar, rent and lodging columns."""
    return MarketContext.of(tables, lodging_lag).enrich(
        clean_transactions(tables.transactions)
    )


def write_master(
    tables: MarketTables, output: RunFolder, lodging_lag: int = 0
) -> DataFrame:
    """Build and write the master table, then return it read back from storage."""
    return output.write_table(MASTER_TABLE, build_master(tables, lodging_lag))


def master_timeline(
    transactions: DataFrame, context: MarketContext, fractions: Fractions = Fractions()
) -> Timeline:
    """Return the master table in time order. IDs are not cleaned because they break ties within a day."""

    def clean(df: DataFrame) -> DataFrame:
        return clean_transactions(df, verbatim=["transaction_id"])

    set_codegen_method_limit(transactions.sparkSession)
    add_features = context.features_for(clean(transactions))
    valid_df = filter_valid_transactions(transactions)
    return Timeline.of(
        valid_df, fractions, widen=lambda ordered_df: add_features(clean(ordered_df))
    )


def feature_timeline(
    tables: MarketTables, context: MarketContext | None = None
) -> Timeline:
    """Return the master table in time order, pruning source columns that no model uses."""
    required_columns = ["transaction_id", "instance_date", "actual_worth", "area_id"]
    pruned_df = tables.transactions.select(
        *required_columns, *select_model_features(tables.transactions.columns)
    )
    return master_timeline(pruned_df, context or MarketContext.of(tables))
