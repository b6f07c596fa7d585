"""Selection of model features from the master table, and their grouping into families and feature sets."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from parcelcast.functions.dates import calendar_fields
from parcelcast.functions.sqltext import quoted
from parcelcast.operators.reshape import create_local_df

# The target price, and the columns that the registry derives from it.
_LEAKAGE_COLUMNS = (
    "actual_worth",
    "meter_sale_price",
    "meter_rent_price",
    "rent_value",
)
# Identifier, timestamp and bookkeeping columns.
_METADATA_COLUMNS = (
    "project_number",
    "load_timestamp",
    "instance_date",
    "transaction_month",
    "file_path",
    "row_position",
    "split_name",
)
# ID codes and Arabic labels duplicate the Latin-script labels.
_REDUNDANT_SUFFIXES = ("_id", "_ar")

_FAMILY_PREFIXES = {
    "rent": ("rent_",),
    "hotel": ("hotel_",),
    "location": ("area_", "nearest_", "project_", "building_", "master_project_"),
    "time": tuple(calendar_fields("instance_date")),
}

FULL_FEATURE_SET = "full_feature_set"
FEATURE_SETS = {
    "structural_only": ("structural", "time"),
    "location_only": ("location", "time"),
    "rental_enriched": ("structural", "time", "location", "rent"),
    FULL_FEATURE_SET: ("structural", "time", "location", "rent", "hotel"),
}

# Feature sets compared in the ablation study, as (candidate, baseline) pairs.
FEATURE_SET_COMPARISONS = (
    ("location_only", "structural_only"),
    ("rental_enriched", "structural_only"),
    (FULL_FEATURE_SET, "structural_only"),
    (FULL_FEATURE_SET, "rental_enriched"),
)


def feature_family(name: str) -> str:
    """Return ``rent``, ``hotel``, ``location`` or ``time`` by prefix, else ``structural`` (property attributes)."""
    matches = (
        family
        for family, prefixes in _FAMILY_PREFIXES.items()
        if name.startswith(prefixes)
    )
    return next(matches, "structural")


def select_model_features(
    columns: Iterable[str], feature_set: str = FULL_FEATURE_SET
) -> list[str]:
    """Return the columns in a feature set. Hotel column names are data-dependent, so they skip the suffix filter."""
    return [
        name
        for name in columns
        if name not in _LEAKAGE_COLUMNS + _METADATA_COLUMNS
        and (feature_family(name) == "hotel" or not name.endswith(_REDUNDANT_SUFFIXES))
        and feature_family(name) in FEATURE_SETS[feature_set]
    ]


def is_categorical(df: DataFrame, name: str) -> bool:
    """Return whether a feature is one-hot encoded rather than scaled."""
    return isinstance(df.schema[name].dataType, StringType)


def describe_features(train_df: DataFrame) -> DataFrame:
    """Return one row per feature with its kind, family, feature sets and non-null count in the training data."""
    features = select_model_features(train_df.columns)
    non_null_counts = train_df.selectExpr(
        *(f"count({quoted(name)})" for name in features)
    ).first()
    partial_sets = [name for name in FEATURE_SETS if name != FULL_FEATURE_SET]
    rows = [
        (
            name,
            "text" if is_categorical(train_df, name) else "numeric",
            feature_family(name),
            *(
                feature_family(name) in FEATURE_SETS[feature_set]
                for feature_set in partial_sets
            ),
            count,
            count > 0,
        )
        for name, count in zip(features, non_null_counts)
    ]
    flag_fields = ", ".join(f"in_{feature_set} boolean" for feature_set in partial_sets)
    schema = f"""
        feature_name string, feature_kind string, feature_family string, {flag_fields},
        train_value_count bigint, is_observed boolean"""
    return create_local_df(train_df.sparkSession, rows, schema)
