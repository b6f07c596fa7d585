"""The exploratory profile: what the three inputs hold before any row is dropped or mended."""

from __future__ import annotations

import datetime
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame

from parcelcast.functions.sqltext import aliased_columns
from parcelcast.operators import columns, correlation, distributions, lodging
from parcelcast.operators.binning import histogram
from parcelcast.operators.cleaning import clean_table
from parcelcast.operators.ordering import top_per_group
from parcelcast.operators.quantiles import exact_quantiles
from parcelcast.operators.reshape import (
    numeric_cells,
    numeric_column_names,
    union_tagged,
    unpivot,
)
from parcelcast.operators.sampling import seeded_sample
from parcelcast.operators.splits import Fractions, Timeline
from parcelcast.plans import markdown
from parcelcast.session import run_concurrently, map_concurrently
from parcelcast.sources.run_folder import RunFolder
from parcelcast.sources.schemas import (
    HOTEL_STATS,
    INPUT_SCHEMAS,
    RENT_CONTRACTS,
    TRANSACTIONS,
)
from parcelcast.sources.scratch import checkpoint_eagerly
from parcelcast.sources.tables import MarketTables

SALES = TRANSACTIONS.name
RENTS = RENT_CONTRACTS.name

# The columns that each view of the two record tables looks at.
_AMOUNT_COLUMN = {SALES: "actual_worth", RENTS: "annual_amount"}
_SIZE_COLUMN = {SALES: "procedure_area", RENTS: "actual_area"}
_DATE_COLUMN = {SALES: "instance_date", RENTS: "contract_start_date"}
_OUTLIER_COLUMNS = {
    SALES: ["actual_worth", "procedure_area", "meter_sale_price", "rent_value"],
    RENTS: ["annual_amount", "actual_area", "contract_amount"],
}
_CATEGORY_COLUMNS = {
    SALES: ["procedure_name_en", "property_type_en", "property_usage_en"],
    RENTS: ["ejari_property_type_en", "contract_reg_type_en", "tenant_type_en"],
}
_BOX_CATEGORIES = {
    SALES: ["property_type_en", "area_name_en"],
    RENTS: ["ejari_property_type_en", "area_name_en"],
}
_CANDIDATE_KEYS = [
    ("area_id", "area_id"),
    ("area_name_en", "area_name_en"),
    ("master_project_en", "master_project_en"),
    ("project_name_en", "project_name_en"),
    ("property_sub_type_en", "ejari_property_sub_type_en"),
]

_COLUMN_KEYS = ["dataset", "column_name"]


class MarketProfile:
    """The profile's tables, one method each.

    Time text is parsed and NaN counts as missing. Other text stays as stored, so blanks and null
    tokens show up as the values they are.
    """

    def __init__(self, tables: MarketTables, fractions: Fractions = Fractions()):
        self.spark = tables.transactions.sparkSession
        self.fractions = fractions
        self.tables = {
            schema.name: clean_table(table, schema.time_columns, verbatim=table.columns)
            for schema, table in zip(INPUT_SCHEMAS, tables)
        }

    def _each(
        self, names: Collection[str], view: Callable[[DataFrame, str], DataFrame]
    ) -> DataFrame:
        views = map_concurrently(
            self.spark, lambda name: view(self.tables[name], name), names
        )
        return union_tagged("dataset", dict(zip(names, views)))

    def overview(self, as_of: datetime.datetime) -> DataFrame:
        """Each table's shape, repeated rows, missing cells and times after ``as_of``."""
        dates = {s.name: [*s.time_columns, *s.year_columns] for s in INPUT_SCHEMAS}
        return self._each(
            dates, lambda table, name: columns.overview(table, dates[name], as_of)
        )

    def column_profile(self) -> DataFrame:
        """Every column's type, gaps, distinct values and examples."""
        return self._each(self.tables, lambda table, _: columns.column_profile(table))

    def top_missing_columns(self) -> DataFrame:
        """Each table's emptiest columns."""
        return self._each(self.tables, lambda table, _: columns.emptiest_columns(table))

    def numeric_summary(self) -> DataFrame:
        """Moments and exact quantiles of every numeric column, ids and codes included."""
        cells = self._each(self.tables, lambda table, _: numeric_cells(table))
        every_column = self._each(
            self.tables, lambda table, _: numeric_column_names(table)
        )
        summary = every_column.join(
            distributions.numeric_summary(cells, _COLUMN_KEYS), _COLUMN_KEYS, "left"
        )
        return summary.fillna(
            0, [name for name in summary.columns if name.endswith("_count")]
        )

    def iqr_outliers(self) -> DataFrame:
        """Box statistics and outlier counts of the price, rent and size columns."""
        chosen = _OUTLIER_COLUMNS
        cells = self._each(
            chosen, lambda table, name: numeric_cells(table, chosen[name])
        )
        return distributions.box_statistics(cells, _COLUMN_KEYS).drop("value_count")

    def top_correlations(self) -> DataFrame:
        """The transaction columns most correlated with price."""
        return correlation.top_correlations(self.tables[SALES], _AMOUNT_COLUMN[SALES])

    def correlation_matrix(self) -> DataFrame:
        """Correlations among the columns most related to price, and to rent."""
        return self._each(
            _AMOUNT_COLUMN,
            lambda table, name: correlation.correlation_matrix(
                table, _AMOUNT_COLUMN[name]
            ),
        )

    def join_key_overlap(self) -> DataFrame:
        """How well each candidate key would join transactions to rent contracts."""
        sales = self.tables[SALES]
        rents = self.tables[RENTS]
        return columns.key_overlap(
            sales, rents, _CANDIDATE_KEYS, sides=("transactions", "rent")
        )

    def top_categories(self) -> DataFrame:
        """The commonest values of the descriptive columns."""
        chosen = _CATEGORY_COLUMNS
        return self._each(
            chosen, lambda table, name: columns.top_categories(table, chosen[name])
        )

    def value_histograms(self) -> DataFrame:
        """Amounts and sizes in bins. Their tails are heavy, so they are capped or shown as logs."""
        cells = self._each(
            _AMOUNT_COLUMN,
            lambda table, name: numeric_cells(
                table, [_AMOUNT_COLUMN[name], _SIZE_COLUMN[name]]
            ),
        )
        logs = cells.filter("value > 0").select(
            *_COLUMN_KEYS, *aliased_columns(value="log1p(value)")
        )
        capped, logarithmic = run_concurrently(
            self.spark,
            lambda: histogram(cells, _COLUMN_KEYS, "value", cap=0.99),
            lambda: histogram(logs, _COLUMN_KEYS, "value"),
        )
        scales = {"capped": capped, "log1p": logarithmic}
        bars = ["bin_number", "bin_lower", "bin_upper", "row_count AS value_count"]
        return union_tagged("scale_name", scales).selectExpr(
            *_COLUMN_KEYS, "scale_name", *bars
        )

    def _prices_by_split(self) -> DataFrame:
        prices = self.tables[SALES].select(
            "transaction_id", "instance_date", "actual_worth"
        )
        return Timeline.of(prices, self.fractions).rows

    def price_distribution_by_split(self) -> DataFrame:
        """Price levels per time split. Invalid rows take positions too, unlike in modelling."""
        levels = {"median_value": 0.5, "p90_value": 0.9, "p99_value": 0.99}
        return exact_quantiles(
            self._prices_by_split(), ["split_name"], "actual_worth", levels
        )

    def price_density_by_split(self) -> DataFrame:
        """A smooth density of log prices per time split."""
        priced = self._prices_by_split().filter("actual_worth > 0")
        logs = priced.select(
            "split_name", *aliased_columns(value="log1p(actual_worth)")
        )
        density = distributions.kernel_density(logs, ["split_name"])
        return density.withColumnRenamed("grid_value", "log_price")

    def size_price_loglog_fit(self) -> DataFrame:
        """The power law by which price grows with size."""
        return correlation.fit_power_law(
            self.tables[SALES], _SIZE_COLUMN[SALES], _AMOUNT_COLUMN[SALES]
        )

    def size_price_sample(self, size: int = 3000, seed: int = 42) -> DataFrame:
        """A repeatable uniform sample of sizes and prices."""
        population = correlation.filter_positive_pairs(
            self.tables[SALES],
            _SIZE_COLUMN[SALES],
            _AMOUNT_COLUMN[SALES],
            keep=["transaction_id"],
        )
        logs = aliased_columns(
            log_size="log10(procedure_area)", log_price="log10(actual_worth)"
        )
        return seeded_sample(population, size, seed).select("*", *logs)

    def box_stats_by_category(self) -> DataFrame:
        """Box statistics of the amount in the busiest property types and areas."""

        def amounts(table: DataFrame, name: str) -> DataFrame:
            categories = {
                column: columns.category_sql(column) for column in _BOX_CATEGORIES[name]
            }
            valued = table.withColumnRenamed(_AMOUNT_COLUMN[name], "value")
            return unpivot(
                valued, categories, ["value"], name="category_column", value="category"
            )

        view = ["dataset", "category_column"]
        busiest = distributions.filter_top_categories(
            self._each(_BOX_CATEGORIES, amounts), view
        )
        five_numbers = ["whisker_low", "q1", "median_value", "q3", "whisker_high"]
        boxes = distributions.box_statistics(busiest, [*view, "category"])
        return boxes.select(*view, "category", "value_count", *five_numbers)

    def yearly_trend(self) -> DataFrame:
        """The number of records and their median amount per year."""

        def amounts(table: DataFrame, name: str) -> DataFrame:
            year = f"year(date({_DATE_COLUMN[name]}))"
            dated = table.dropna(subset=_DATE_COLUMN[name])
            return dated.select(
                *aliased_columns(
                    record_year=year, value=f"double({_AMOUNT_COLUMN[name]})"
                )
            )

        return distributions.count_and_median(
            self._each(_DATE_COLUMN, amounts), ["dataset", "record_year"]
        )

    def hotel_indicator_trend(self) -> DataFrame:
        """The yearly series of each lodging indicator."""
        return lodging.indicator_trend(self.tables[HOTEL_STATS.name])


def run_profile(
    tables: MarketTables,
    output: RunFolder,
    as_of: datetime.datetime,
    fractions: Fractions = Fractions(),
    *,
    chart_data: bool = False,
) -> DataFrame:
    """Write the profile's tables as CSV, with a readable summary, and return the overview.

    ``chart_data`` adds the tables behind the usual charts: histograms, densities, boxes and trends.
    """
    profile = MarketProfile(tables, fractions)
    per_dataset = [profile.column_profile, profile.numeric_summary]
    views = [
        *per_dataset,
        profile.iqr_outliers,
        profile.top_correlations,
        profile.join_key_overlap,
        profile.price_distribution_by_split,
    ]
    if chart_data:
        views += [
            profile.top_missing_columns,
            profile.correlation_matrix,
            profile.top_categories,
            profile.value_histograms,
            profile.price_density_by_split,
            profile.size_price_loglog_fit,
            profile.size_price_sample,
            profile.box_stats_by_category,
            profile.yearly_trend,
            profile.hotel_indicator_trend,
        ]
    builders = {"overview": lambda: profile.overview(as_of)} | {
        v.__name__: v for v in views
    }

    def write(name: str) -> DataFrame:
        result = checkpoint_eagerly(builders[name]())
        if builders[name] in per_dataset:
            for dataset in profile.tables:
                output.write_csv(
                    f"{dataset}_{name}", result.filter(result.dataset == dataset)
                )
        else:
            output.write_csv(name, result)
        return result

    results = dict(zip(builders, map_concurrently(output.spark, write, builders)))
    output.write_markdown("profile", _summary(results))
    return results["overview"]


def _summary(results: dict[str, DataFrame]) -> str:
    gaps = results["column_profile"].filter("missing_count > 0")
    emptiest = top_per_group(
        gaps, ["dataset"], "missing_count DESC, column_name", 8, "place"
    )
    sections = {
        "Tables": results["overview"],
        "Emptiest columns": emptiest.orderBy("dataset", "place").select(
            *_COLUMN_KEYS, "missing_pct"
        ),
        "Outliers beyond 1.5 IQR": results["iqr_outliers"].orderBy(*_COLUMN_KEYS),
        "Correlation with price": results["top_correlations"].orderBy(
            "correlation_rank"
        ),
        "Candidate join keys": results["join_key_overlap"].orderBy("transactions_key"),
        "Price by time split": results["price_distribution_by_split"].orderBy(
            "split_name"
        ),
    }
    return markdown.report("Data profile", sections)
