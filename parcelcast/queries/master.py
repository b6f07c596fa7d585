"""Queries that build the master table and its input features."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession

from parcelcast.functions.sqltext import aliased_columns
from parcelcast.operators import cleaning, lodging, rent_history
from parcelcast.plans.master import write_master, transaction_years
from parcelcast.plans.refresh import MasterStore, split_by_load_time
from parcelcast.session import run_concurrently
from parcelcast.sources.run_folder import RunFolder
from parcelcast.sources.schemas import RENT_CONTRACTS, TRANSACTIONS
from parcelcast.sources.scratch import checkpoint_eagerly
from parcelcast.sources.tables import MarketTables, read_market, read_table


def headline_columns(master: DataFrame) -> list[Column | str]:
    """Return the master table's summary columns, substituting null for any missing lodging total."""
    base_columns = [
        "transaction_id",
        "instance_date",
        "area_id",
        "actual_worth",
        "transaction_month",
    ]
    lodging_total_exprs = {
        name: name if name in master.columns else "double(NULL)"
        for name in ("hotel_total_sites", "hotel_total_beds")
    }
    return [
        *base_columns,
        *rent_history.RENT_FEATURES,
        *aliased_columns(lodging_total_exprs),
        lodging.AVAILABILITY_COLUMN,
    ]


def _read_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_transactions(
        read_table(spark, data_dir, "property_transactions")
    )


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep transactions with a price and date, normalize null tokens, parse load timestamps and add calendar columns."""
    columns = """
        transaction_id instance_date actual_worth procedure_area area_id area_name_en area_name_ar
        property_type_en project_name_en building_name_en load_timestamp transaction_year
        transaction_quarter transaction_month_number transaction_day_of_week transaction_month
        days_since_2010"""
    return _read_clean_transactions(spark, data_dir).select(*columns.split())


def clean_rent_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rent contract lines, with null tokens normalized and end and load timestamps parsed."""
    contracts = read_table(spark, data_dir, RENT_CONTRACTS.name)
    return cleaning.clean_table(contracts, RENT_CONTRACTS.time_columns)


def rent_monthly_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate contract count, rent, size and rent per square metre by area and start month."""
    contracts = read_table(spark, data_dir, "rent_contracts")
    return rent_history.monthly_metrics(rent_history.monthly_totals(contracts))


def _load_panel_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, datetime.date | None]:
    """Return the area-month grid up to the last transaction, the monthly rent aggregates and their first month."""

    def load_rent_inputs():
        aggregates = checkpoint_eagerly(rent_monthly_aggregates(spark, data_dir))
        return aggregates, rent_history.first_rent_month(aggregates)

    def load_transaction_inputs():
        valid_transactions = _read_clean_transactions(spark, data_dir)
        return (
            valid_transactions,
            valid_transactions.selectExpr("max(transaction_month)").first()[0],
        )

    (monthly_rent, first_month), (transactions, last_month) = run_concurrently(
        spark, load_rent_inputs, load_transaction_inputs
    )
    areas = rent_history.distinct_keys("area_id", transactions, monthly_rent)
    return (
        rent_history.month_grid(areas, first_month, last_month),
        monthly_rent,
        first_month,
    )


def rent_month_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rent aggregates for every area and month, including months with no contracts."""
    grid, monthly_rent, _ = _load_panel_inputs(spark, data_dir)
    return rent_history.dense_panel(grid, monthly_rent).drop("area_mean")


def rent_expanding_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expanding-window rent features per area and month, using only earlier months."""
    history = rent_history.rent_history(*_load_panel_inputs(spark, data_dir))
    return history.select("area_id", "panel_month", *rent_history.EXPANDING_FEATURES)


def rent_trailing_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rent level and volume per area and month over the preceding 3, 6 and 12 months."""
    history = rent_history.rent_history(*_load_panel_inputs(spark, data_dir))
    return history.select("area_id", "panel_month", *rent_history.TRAILING_FEATURES)


def _load_lodging_inputs(spark: SparkSession, data_dir: str) -> list:
    """Return the yearly lodging sums and the range of transaction years."""
    return run_concurrently(
        spark,
        lambda: checkpoint_eagerly(
            lodging.yearly_sums(read_table(spark, data_dir, "hotel_stats"))
        ),
        lambda: transaction_years(_read_clean_transactions(spark, data_dir)),
    )


def hotel_annual_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the lodging data to one row per transaction year and one column per feature present."""
    yearly_sums, years = _load_lodging_inputs(spark, data_dir)
    return lodging.pivot_annual_features(
        yearly_sums, lodging.feature_names(yearly_sums), years
    )


def hotel_annual_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per lodging feature and transaction year. Also writes the wide-format table."""
    yearly_sums, years = _load_lodging_inputs(spark, data_dir)
    wide_features = lodging.pivot_annual_features(
        yearly_sums, lodging.feature_names(yearly_sums), years
    )
    RunFolder.scratch(spark, "lodging").write_table(
        "hotel_annual_features", wide_features
    )
    return lodging.forward_fill(yearly_sums, years)


def build_master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full master table, then read it back and return its summary columns."""
    tables = read_market(spark, data_dir, spread=[TRANSACTIONS])
    master = write_master(tables, RunFolder.scratch(spark, "master"))
    return master.select(*headline_columns(master))


def refresh_master_table(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime.datetime = datetime.datetime(2025, 1, 1),
) -> DataFrame:
    """Write the master table as of the cutoff, then incrementally merge the records loaded since."""
    tables = read_market(spark, data_dir, spread=[TRANSACTIONS])
    old_transactions, new_transactions = split_by_load_time(tables.transactions, cutoff)
    old_contracts, new_contracts = split_by_load_time(tables.rent_contracts, cutoff)
    load_id = f"{cutoff:%Y%m%dT%H%M%S}"

    store = MasterStore(RunFolder.scratch(spark, "master-store"))
    store.initialize(MarketTables(old_transactions, old_contracts, tables.hotel_stats))
    store.merge(load_id, new_transactions, new_contracts)
    master = store.read(load_id)
    return master.select(*headline_columns(master), "change_kind")
