"""Exact quantiles for groups of any size.

The built-in ``percentile`` holds all of a group's distinct values in one task's memory. This module
ranks values with a distributed running count instead, so a quantile is a regular aggregate over ranks.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from parcelcast.functions.parsing import clean_number
from parcelcast.functions.sqltext import literal_list, aliased_columns, quoted
from parcelcast.operators.lookup import Lookup
from parcelcast.operators.ordering import running_sums, tally_values

# The sketch's relative rank error is at most 1 / accuracy.
_SKETCH_ACCURACY = 200
# Above this group size, twice the sketch error also covers the two ranks a quantile is interpolated between.
_LARGE_GROUP_THRESHOLD = 5 * _SKETCH_ACCURACY
# Compress only the largest groups so that their bounds stay small enough to broadcast.
_MAX_COMPRESSED_GROUPS = 10_000


def value_counts(rows: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Count rows as ``n`` per group and distinct ``value``, treating NaN as null.

    The result is checkpointed eagerly, so multi-pass statistics can reuse it without rescanning the input.
    """
    values_df = rows.selectExpr(
        *map(quoted, by), f"{clean_number(quoted(value))} AS value"
    )
    return tally_values(values_df, by, "value", {"n": "count(1)"})


def cumulative_distribution(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``n_running`` and ``n_total`` to the output of :func:`value_counts`, dropping null values."""
    return running_sums(counts.filter("value IS NOT NULL"), by, "value", ["n"])


def value_at_rank_sql(rank: str) -> str:
    """Build a SQL aggregate for a distribution's value at a 0-based rank, or null past the last rank."""
    return f"min(value) FILTER (WHERE n_running > {rank})"


def interpolate_sql(low: str, high: str, share: str) -> str:
    """Build SQL to interpolate from ``low`` to ``high`` by the fraction ``share``; exact if they are equal."""
    return f"IF({low} = {high}, {low}, {low} + ({high} - {low}) * ({share}))"


def as_fraction(level: float) -> Fraction:
    """Convert a quantile level to a fraction to avoid floating-point error, so 0.3 * 10 is exactly 3."""
    if not 0 <= level <= 1:
        raise ValueError(f"A quantile level lies between 0 and 1, not at {level}.")
    return Fraction(level).limit_denominator(10**6)


def quantile_sql(numerator: str | int, denominator: str | int) -> str:
    """Build a SQL aggregate for a distribution's linearly interpolated quantile at a rational level."""
    scaled_rank = f"(n_total - 1) * {numerator}"
    low = value_at_rank_sql(f"{scaled_rank} div {denominator}")
    high = value_at_rank_sql(f"({scaled_rank} + {denominator} - 1) div {denominator}")
    return interpolate_sql(
        low, high, f"max({scaled_rank} % {denominator} / {denominator})"
    )


def quantile(level: float) -> str:
    """Build a SQL aggregate for a distribution's linearly interpolated quantile at ``level``."""
    return quantile_sql(*as_fraction(level).as_integer_ratio())


def quantiles_from_counts(
    counts: DataFrame, by: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Compute :func:`exact_quantiles` from precomputed value counts."""
    quantile_exprs = {name: quantile(level) for name, level in levels.items()}
    agg_cols = aliased_columns(
        value_count="sum(n)", mean_value="sum(value * n) / sum(n)", **quantile_exprs
    )
    return cumulative_distribution(counts, by).groupBy(*by).agg(*agg_cols)


def exact_quantiles(
    rows: DataFrame, by: Sequence[str], value: str, levels: Mapping[str, float]
) -> DataFrame:
    """Compute ``value_count``, ``mean_value`` and each named quantile per group with non-null values."""
    return quantiles_from_counts(value_counts(rows, by, value), by, levels)


def compress_for_quantiles(
    rows: DataFrame,
    by: Sequence[str],
    value: str,
    levels: Iterable[float],
    group_sizes_df: DataFrame,
) -> DataFrame:
    """Return ``by`` and a lower-cardinality ``value`` with the same exact quantiles at ``levels``.

    In large groups, a sketch finds a range around each quantile, and values outside the ranges are clamped
    to a range boundary. Clamping is monotonic, so ranks inside the ranges are preserved, while the new
    duplicates are aggregated before the shuffle. Means are not preserved. ``group_sizes_df`` holds each
    group's ``row_count``.
    """
    values_df = rows.selectExpr(
        *map(quoted, by), f"{clean_number(quoted(value))} AS value"
    )
    largest_df = group_sizes_df.filter(f"row_count > {_LARGE_GROUP_THRESHOLD}").orderBy(
        "row_count", ascending=False
    )
    large_groups = Lookup.of(largest_df.limit(_MAX_COMPRESSED_GROUPS).select(*by), by)
    if not large_groups.size_in_bytes:
        return values_df

    margin = 2 / _SKETCH_ACCURACY
    bounds = [
        bound
        for level in sorted(levels)
        for bound in (max(level - margin, 0.0), min(level + margin, 1.0))
    ]
    sketch_sql = (
        f"percentile_approx(value, array({literal_list(bounds)}), {_SKETCH_ACCURACY})"
    )
    edge_cols = aliased_columns(
        edges=f"IF(count(value) > {_LARGE_GROUP_THRESHOLD}, {sketch_sql}, NULL)"
    )
    edges_lookup = Lookup.of(
        large_groups.attach(values_df, "inner").groupBy(*by).agg(*edge_cols), by
    )

    clamp_cases = " ".join(
        f"WHEN value <= edges[{i + 1}] THEN greatest(value, edges[{i}])"
        for i in range(0, len(bounds), 2)
    )
    max_edge = f"edges[{len(bounds) - 1}]"
    clamped_cols = aliased_columns(
        value=f"CASE {clamp_cases} WHEN value > {max_edge} THEN {max_edge} ELSE value END"
    )
    return edges_lookup.attach(values_df).select(*by, *clamped_cols)


def overall_quantile(rows: DataFrame, value: str, level: float) -> float | None:
    """Return one exact quantile of a whole column, or ``None`` if it has no non-null values."""
    return exact_quantiles(rows, [], value, {"quantile": level}).first()["quantile"]
