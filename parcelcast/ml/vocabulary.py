"""One-hot vocabularies for categorical features. They grow with the data, so they are kept as DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from parcelcast import limits
from parcelcast.functions.sqltext import literal_list, aliased_columns, quoted
from parcelcast.operators.columns import category_sql
from parcelcast.operators.lookup import Lookup
from parcelcast.operators.ordering import number_rows
from parcelcast.operators.reshape import create_local_df, value_counts_by_subset
from parcelcast.sources.scratch import checkpoint_eagerly

VOCABULARY_SCHEMA = """
    slot_number int, feature_name string, level_name string, is_rare boolean, train_rows bigint,
    level_count bigint"""

_FEATURE_KEYS = ["subset", "feature_name"]


@dataclass(frozen=True)
class SlotRange:
    """The one-hot slots of one categorical feature. The slot for rare levels, if any, comes last.

    ``levels`` maps level names to slot numbers, most frequent first, or is ``None`` if too large to collect.
    """

    feature_name: str
    first_slot: int
    slot_count: int
    has_rare: bool
    text_bytes: int
    levels: dict[str, int] | None


def fit_vocabularies(
    df: DataFrame, features: Sequence[str], subsets: Sequence[str], min_rows: int
) -> list[tuple[list[SlotRange], DataFrame]]:
    """Return the slot ranges and vocabulary table for each subset of rows, given as a SQL predicate.

    A level with at least ``min_rows`` rows gets its own slot, and a feature's rarer levels share one. Slots
    are numbered from 0, ordered by feature and level name. A feature that is always missing gets no slots.
    """
    if not features:
        return [
            ([], create_local_df(df.sparkSession, [], VOCABULARY_SCHEMA))
            for _ in subsets
        ]
    pooled_df = _pool_rare_levels(df, features, subsets, min_rows)
    slots_df, _ = number_rows(
        pooled_df, [*_FEATURE_KEYS, "is_rare", "level_name"], "place"
    )
    agg_exprs = aliased_columns(
        first_place="min(place)",
        slot_count="count(1)",
        has_rare="any(is_rare)",
        text_bytes="coalesce(sum(octet_length(level_name)), 0)",
    )
    feature_stats = sorted(slots_df.groupBy(*_FEATURE_KEYS).agg(*agg_exprs).collect())
    # Slots are numbered across all subsets, so each subset starts where the previous one ends.
    offsets = {stats.subset: stats.first_place for stats in reversed(feature_stats)}
    small_vocabs = _collect_small_vocabularies(slots_df, feature_stats, offsets)

    def build_vocabulary(subset: int) -> tuple[list[SlotRange], DataFrame]:
        ranges = [
            SlotRange(
                name,
                first_index - offsets[subset],
                *stats,
                small_vocabs.get((subset, name)),
            )
            for row_subset, name, first_index, *stats in feature_stats
            if row_subset == subset
        ]
        slot_expr = f"int(place - {offsets.get(subset, 0)}) AS slot_number"
        return ranges, slots_df.filter(f"subset = {subset}").selectExpr(
            slot_expr, "* EXCEPT (place, subset)"
        )

    return [build_vocabulary(subset) for subset in range(len(subsets))]


def _pool_rare_levels(
    df: DataFrame, features: Sequence[str], subsets: Sequence[str], min_rows: int
) -> DataFrame:
    """Merge each feature's rare levels and return one row per subset and slot, dropping all-null features."""
    level_keys = aliased_columns(
        feature_name=f"array({literal_list(features)})[feature]",
        level=category_sql("value"),
    )
    slot_keys = aliased_columns(
        level_name=f"IF(rows < {min_rows}, NULL, level)", is_rare=f"rows < {min_rows}"
    )
    pooled_df = checkpoint_eagerly(
        value_counts_by_subset(df, [quoted(name) for name in features], subsets)
        .groupBy("subset", *level_keys)
        .agg(*aliased_columns(rows="sum(rows)", has_value="any(value IS NOT NULL)"))
        .groupBy(*_FEATURE_KEYS, *slot_keys)
        .agg(
            *aliased_columns(
                train_rows="sum(rows)",
                level_count="count(1)",
                has_value="any(has_value)",
            )
        )
    )
    observed_df = pooled_df.filter("has_value").select(*_FEATURE_KEYS).distinct()
    lookup = Lookup.of_known_size(
        observed_df, _FEATURE_KEYS, len(subsets) * len(features)
    )
    return lookup.attach(pooled_df.drop("has_value"), "inner")


def _collect_small_vocabularies(
    slots_df: DataFrame, feature_stats: Sequence[Row], offsets: Mapping[int, int]
) -> dict[tuple[int, str], dict[str, int]]:
    """Collect a level-to-slot mapping, most frequent first, for each subset and feature within the size limit."""
    max_bytes = limits.INLINE_LEVEL_BYTES.read(slots_df.sparkSession)
    vocabs = {
        (stats.subset, stats.feature_name): {}
        for stats in feature_stats
        if stats.text_bytes + 16 * stats.slot_count <= max_bytes
    }
    if vocabs:
        keys_sql = literal_list(f"{subset} {name}" for subset, name in vocabs)
        slot_rows = slots_df.filter(
            f"NOT is_rare AND concat(subset, ' ', feature_name) IN ({keys_sql})"
        ).collect()
        for slot in sorted(slot_rows, key=lambda slot: (-slot.train_rows, slot.place)):
            vocabs[slot.subset, slot.feature_name][slot.level_name] = (
                slot.place - offsets[slot.subset]
            )
    return vocabs
