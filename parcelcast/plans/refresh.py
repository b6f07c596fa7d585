"""Incrementally refresh the stored master table without rescanning historical rent contracts."""

from __future__ import annotations

import datetime
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from parcelcast.functions.parsing import parse_timestamp
from parcelcast.functions.sqltext import literal, aliased_columns, quoted
from parcelcast.operators import lodging
from parcelcast.operators.cleaning import clean_transactions
from parcelcast.operators.lookup import Lookup
from parcelcast.operators.rent_history import (
    first_rent_month,
    merge_totals,
    monthly_totals,
)
from parcelcast.plans.master import MASTER_TABLE, MarketContext
from parcelcast.session import run_concurrently
from parcelcast.sources.partitioned import PartitionedTable, staged
from parcelcast.sources.run_folder import RunFolder
from parcelcast.sources.scratch import checkpoint_eagerly
from parcelcast.sources.tables import MarketTables

_RENT_TOTALS_TABLE = "rent_monthly_totals"
_LODGING_SUMS_TABLE = "lodging_yearly_sums"
_INITIAL_LOAD_ID = "initial"


def split_by_load_time(
    df: DataFrame, cutoff: datetime.datetime
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (before cutoff, at or after cutoff). Null or unparseable load times count as before."""
    is_new = f"({parse_timestamp('string(load_timestamp)')} >= {literal(cutoff)})"
    return df.filter(f"{is_new} IS NOT TRUE"), df.filter(is_new)


def _prepare_new_transactions(transactions: DataFrame, load_id: str) -> DataFrame:
    audit_columns = aliased_columns(
        last_load_id=literal(load_id), last_change="'inserted'"
    )
    return clean_transactions(transactions).select("*", *audit_columns)


class MasterStore:
    """The master table, partitioned by year, and the rent and lodging aggregates it is derived from.

    Each row records the load that last inserted or restated it. Loads must be merged sequentially.
    """

    def __init__(self, folder: RunFolder):
        self.folder = folder
        self.master = PartitionedTable(
            folder.spark, folder.table_path(MASTER_TABLE), "transaction_year"
        )

    def has_load(self, load_id: str) -> bool:
        return self.folder.has_json(f"load_{load_id}")

    def _record_load(self, load_id: str) -> None:
        self.folder.write_json(
            f"load_{load_id}", {"merged_at": datetime.datetime.now(datetime.UTC)}
        )

    def initialize(self, tables: MarketTables) -> None:
        """Build the store from the initial load. No-op if it is already initialized."""
        if self.has_load(_INITIAL_LOAD_ID):
            return
        aggregates = self.folder.write_tables(
            {
                _RENT_TOTALS_TABLE: monthly_totals(tables.rent_contracts),
                _LODGING_SUMS_TABLE: lodging.yearly_sums(tables.hotel_stats),
            }
        )
        context = MarketContext.from_totals(*aggregates.values())
        master_df = context.enrich(
            _prepare_new_transactions(tables.transactions, _INITIAL_LOAD_ID)
        )
        self.master.declare(master_df.schema)
        self.master.replace_partitions(self.master.gathered(master_df))
        self._record_load(_INITIAL_LOAD_ID)

    def merge(
        self, load_id: str, transactions: DataFrame, rent_contracts: DataFrame
    ) -> None:
        """Insert a load's transactions and restate the rows affected by its rent contracts.

        Idempotent: merging a completed load again is a no-op. An interrupted merge must be retried with
        the same load ID before the next load is merged.
        """
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", load_id):
            raise ValueError(f"A load id must be usable as a file name: {load_id!r}")
        if self.has_load(load_id):
            return
        spark = self.folder.spark
        staging_path = f"{self.folder.root}/staging/{load_id}"
        rent_delta_df = checkpoint_eagerly(monthly_totals(rent_contracts))

        def merge_rent_totals() -> DataFrame:
            return merge_totals(
                self.folder.read_table(_RENT_TOTALS_TABLE), rent_delta_df
            )

        def build_changed_partitions() -> DataFrame:
            return self._changed_years(
                load_id,
                _prepare_new_transactions(transactions, load_id),
                rent_delta_df,
                totals_df,
            )

        # Stage both tables before overwriting either, so a retry never applies a load twice.
        with (
            staged(spark, f"{staging_path}/rent", merge_rent_totals) as totals_df,
            staged(
                spark, f"{staging_path}/master", build_changed_partitions
            ) as changed_df,
        ):
            run_concurrently(
                spark,
                lambda: self.folder.write_table(_RENT_TOTALS_TABLE, totals_df),
                lambda: self.master.replace_partitions(changed_df),
            )
            self._record_load(load_id)

    def _changed_years(
        self,
        load_id: str,
        new_df: DataFrame,
        rent_delta_df: DataFrame,
        totals_df: DataFrame,
    ) -> DataFrame:
        """Return the full updated contents of every year partition affected by the load."""
        earliest_month_df = rent_delta_df.groupBy("area_id").agg(
            *aliased_columns(late_from="min(rent_month)")
        )
        context, earliest_month_lookup, previous_first_month = run_concurrently(
            self.folder.spark,
            lambda: MarketContext.from_totals(
                totals_df, self.folder.read_table(_LODGING_SUMS_TABLE)
            ),
            lambda: Lookup.of(earliest_month_df, ["area_id"]),
            lambda: first_rent_month(self.folder.read_table(_RENT_TOTALS_TABLE)),
        )
        is_restated = "late_from < transaction_month"
        audit_columns = {
            "last_load_id": expr(
                f"IF({is_restated}, {literal(load_id)}, last_load_id)"
            ),
            "last_change": expr(f"IF({is_restated}, 'restated', last_change)"),
        }
        existing_df = earliest_month_lookup.attach(self.master.read()).withColumns(
            audit_columns
        )
        combined_df = existing_df.selectExpr(*map(quoted, new_df.columns)).unionByName(
            new_df
        )

        is_changed = f"last_load_id = {literal(load_id)}"
        is_existing = f"NOT ({is_changed} AND last_change = 'inserted')"
        flag_columns = aliased_columns(
            has_change=f"any({is_changed})", has_old=f"any({is_existing})"
        )
        year_flags = sorted(
            combined_df.groupBy("transaction_year").agg(*flag_columns).collect()
        )
        if not year_flags:
            return context.enrich(combined_df)
        # If the rent history or the lodging year range now starts earlier, any row's features can change.
        if context.first_rent_month == previous_first_month and year_flags[0].has_old:
            changed_years = [
                row.transaction_year for row in year_flags if row.has_change
            ]
            combined_df = combined_df.filter(
                col("transaction_year").isin(changed_years)
            )
        enriched_df = context.enrich(
            combined_df, first_year=year_flags[0].transaction_year
        )
        return self.master.gathered(enriched_df)

    def read(self, load_id: str) -> DataFrame:
        """Read the master table, with ``change_kind`` showing how the latest load affected each row."""
        change_kind_expr = (
            f"IF(last_load_id = {literal(load_id)}, last_change, 'kept') AS change_kind"
        )
        return self.master.read().selectExpr(
            "* EXCEPT (last_load_id, last_change)", change_kind_expr
        )
