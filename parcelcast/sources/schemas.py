"""Schemas and source file names for the three input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import Enum


class ColumnType(Enum):
    """The data type that a raw text value is parsed as."""

    TEXT = "text"
    NUMBER = "number"
    WHOLE_NUMBER = "whole number"
    TIME = "time"


_SPARK_TYPES = {
    ColumnType.TEXT: "string",
    ColumnType.NUMBER: "double",
    ColumnType.WHOLE_NUMBER: "bigint",
    ColumnType.TIME: "timestamp_ntz",
}


@dataclass(frozen=True)
class TableSchema:
    """Schema of an input table: its ordered columns and any CSV headers that differ from the column names.

    ``exported_as`` overrides the types of columns stored differently in the registry's Parquet exports.
    """

    name: str
    file_name: str
    columns: Mapping[str, ColumnType]
    headers: Mapping[str, str] = field(default_factory=dict)
    year_columns: tuple[str, ...] = ()
    exported_as: Mapping[str, ColumnType] = field(default_factory=dict)

    @property
    def export_schema(self) -> str:
        """The Spark schema of the Parquet export, as a DDL string."""
        column_types = {**self.columns, **self.exported_as}
        return ", ".join(
            f"{name} {_SPARK_TYPES[column_type]}"
            for name, column_type in column_types.items()
        )

    @property
    def time_columns(self) -> list[str]:
        return [
            name
            for name, column_type in self.columns.items()
            if column_type is ColumnType.TIME
        ]

    def header(self, column: str) -> str:
        return self.headers.get(column, column)


def _bilingual_columns(*prefixes: str) -> dict[str, ColumnType]:
    """Return an English (``_en``) and an Arabic (``_ar``) text column for each prefix."""
    return {
        f"{prefix}_{language}": ColumnType.TEXT
        for prefix in prefixes
        for language in ("en", "ar")
    }


_LOCATION_COLUMNS = {
    "area_id": ColumnType.WHOLE_NUMBER,
    **_bilingual_columns("area_name"),
    "project_number": ColumnType.NUMBER,
    **_bilingual_columns("project_name", "master_project"),
    **_bilingual_columns("nearest_metro", "nearest_mall", "nearest_landmark"),
}

TRANSACTIONS = TableSchema(
    name="property_transactions",
    file_name="transactions.csv",
    columns={
        "transaction_id": ColumnType.TEXT,
        "instance_date": ColumnType.TIME,
        "actual_worth": ColumnType.NUMBER,
        "procedure_area": ColumnType.NUMBER,
        "meter_sale_price": ColumnType.NUMBER,
        "rent_value": ColumnType.NUMBER,
        "meter_rent_price": ColumnType.NUMBER,
        "has_parking": ColumnType.NUMBER,
        "no_of_parties_role_1": ColumnType.NUMBER,
        "no_of_parties_role_2": ColumnType.NUMBER,
        "no_of_parties_role_3": ColumnType.NUMBER,
        "trans_group_id": ColumnType.NUMBER,
        **_bilingual_columns("trans_group"),
        "procedure_id": ColumnType.NUMBER,
        **_bilingual_columns("procedure_name"),
        "reg_type_id": ColumnType.NUMBER,
        **_bilingual_columns("reg_type"),
        "property_type_id": ColumnType.NUMBER,
        **_bilingual_columns("property_type"),
        "property_sub_type_id": ColumnType.NUMBER,
        **_bilingual_columns("property_sub_type", "property_usage", "rooms"),
        **_LOCATION_COLUMNS,
        **_bilingual_columns("building_name"),
        "load_timestamp": ColumnType.TIME,
    },
    exported_as={
        **dict.fromkeys(("actual_worth", "has_parking"), ColumnType.WHOLE_NUMBER),
        **dict.fromkeys(("trans_group_id", "procedure_id"), ColumnType.WHOLE_NUMBER),
        **dict.fromkeys(("reg_type_id", "property_type_id"), ColumnType.WHOLE_NUMBER),
        "load_timestamp": ColumnType.TEXT,
    },
)

RENT_CONTRACTS = TableSchema(
    name="rent_contracts",
    file_name="leases.csv",
    columns={
        "contract_id": ColumnType.TEXT,
        "line_number": ColumnType.WHOLE_NUMBER,
        "no_of_prop": ColumnType.NUMBER,
        "contract_start_date": ColumnType.TIME,
        "contract_end_date": ColumnType.TIME,
        "annual_amount": ColumnType.NUMBER,
        "contract_amount": ColumnType.NUMBER,
        "actual_area": ColumnType.NUMBER,
        "is_free_hold": ColumnType.NUMBER,
        "contract_reg_type_id": ColumnType.NUMBER,
        **_bilingual_columns("contract_reg_type"),
        "tenant_type_id": ColumnType.NUMBER,
        **_bilingual_columns("tenant_type"),
        "ejari_bus_property_type_id": ColumnType.NUMBER,
        **_bilingual_columns("ejari_bus_property_type"),
        "ejari_property_type_id": ColumnType.NUMBER,
        **_bilingual_columns("ejari_property_type"),
        "ejari_property_sub_type_id": ColumnType.NUMBER,
        **_bilingual_columns("ejari_property_sub_type", "property_usage"),
        **_LOCATION_COLUMNS,
        "load_timestamp": ColumnType.TIME,
    },
    exported_as={
        **dict.fromkeys(("annual_amount", "contract_amount"), ColumnType.WHOLE_NUMBER),
        **dict.fromkeys(("no_of_prop", "is_free_hold"), ColumnType.WHOLE_NUMBER),
        **dict.fromkeys(
            ("contract_reg_type_id", "ejari_bus_property_type_id"),
            ColumnType.WHOLE_NUMBER,
        ),
        **dict.fromkeys(("contract_end_date", "load_timestamp"), ColumnType.TEXT),
    },
)

# Maps our column names to the publisher's CSV headers. Some headers differ only by case, which
# would make them ambiguous as Spark column names.
_LODGING_HEADERS = {
    "structure_kind": "STRUCTURE",
    "structure_id": "STRUCTURE_ID",
    "structure_name": "STRUCTURE_NAME",
    "action_code": "ACTION",
    "measure_code": "MEASURE",
    "measure_label": "Measure",
    "unit_measure": "UNIT_MEASURE",
    "unit_measure_label": "Unit of measure",
    "ref_area": "REF_AREA",
    "ref_area_label": "Reference area",
    "freq": "FREQ",
    "freq_label": "Frequency",
    "h_type": "H_TYPE",
    "h_type_label": "Hotel Type",
    "h_indicator": "H_INDICATOR",
    "h_indicator_label": "Hotels Indicator",
    "guest_region": "GUEST_REGION",
    "guest_region_label": "Guests Nationality",
    "source_detail": "SOURCE_DETAIL",
    "source_detail_label": "Source",
    "time_period": "TIME_PERIOD",
    "time_period_label": "Time period",
    "obs_value": "OBS_VALUE",
    "obs_value_label": "Observation value",
    "decimals": "DECIMALS",
    "decimals_label": "Decimals",
    "obs_status": "OBS_STATUS",
    "obs_status_label": "Observation status",
    "obs_comment": "OBS_COMMENT",
    "obs_comment_label": "Footnotes",
    "unit_mult": "UNIT_MULT",
    "unit_mult_label": "Unit multiplier",
}

HOTEL_STATS = TableSchema(
    name="hotel_stats",
    file_name="lodging,v2+annual.csv",
    columns={
        **dict.fromkeys(_LODGING_HEADERS, ColumnType.TEXT),
        "time_period": ColumnType.WHOLE_NUMBER,
        "obs_value": ColumnType.NUMBER,
        "decimals": ColumnType.NUMBER,
        "unit_mult": ColumnType.NUMBER,
    },
    headers=_LODGING_HEADERS,
    year_columns=("time_period",),
)

INPUT_SCHEMAS = (TRANSACTIONS, RENT_CONTRACTS, HOTEL_STATS)

PRICE_PREDICTIONS_SCHEMA = """
    prediction_id bigint, run_id bigint, model_name string, split_name string, transaction_id string,
    y_true double, y_pred double, y_lower double, y_upper double"""
