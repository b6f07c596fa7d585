"""Equal-width and equal-frequency binning within each group. Empty bins are included in the output."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from parcelcast.functions.sqltext import aliased_columns, quoted
from parcelcast.operators.lookup import Lookup
from parcelcast.operators.quantiles import (
    cumulative_distribution,
    quantile,
    quantiles_from_counts,
    value_counts,
)
from parcelcast.operators.reshape import union_all


def histogram(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    bins: int = 40,
    cap: float | None = None,
) -> DataFrame:
    """Return ``row_count`` and bin edges for each group and equal-width bin. ``bin_number`` starts at 0.

    If ``cap`` is set, the bins end at that quantile and larger values are counted in the last bin. A
    group with one distinct value has a single bin.
    """
    if cap is None:
        values_df = df.select(
            *by, *aliased_columns(value=quoted(value_col), n="1L")
        ).filter("value IS NOT NULL")
        bounds_df = values_df.groupBy(*by).agg(
            *aliased_columns(low="min(value)", high="max(value)")
        )
    else:
        values_df = value_counts(df, by, value_col).filter("value IS NOT NULL")
        bounds_df = quantiles_from_counts(values_df, by, {"low": 0, "high": cap})
    bounds_lookup = Lookup.of(bounds_df.select(*by, "low", "high"), by)

    bin_index_sql = (
        f"floor(try_divide({bins} * (least(value, high) - low), high - low))"
    )
    binned_df = bounds_lookup.attach(values_df).select(
        "*",
        *aliased_columns(
            bin_number=f"int(least({bins - 1}, coalesce({bin_index_sql}, 0)))"
        ),
    )
    all_bins_df = bounds_lookup.table.select(
        "*",
        *aliased_columns(
            bin_number=f"explode(sequence(0, IF(low = high, 0, {bins - 1})))"
        ),
    )
    edge_cols = aliased_columns(
        bin_lower=f"low + bin_number * (high - low) / {bins}",
        bin_upper=f"low + (bin_number + 1) * (high - low) / {bins}",
    )
    return (
        union_all([binned_df, all_bins_df])
        .groupBy(*by, "bin_number", *edge_cols)
        .agg(*aliased_columns(row_count="coalesce(sum(n), 0)"))
    )


def summarize_by_quantile_bin(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    bins: int,
    agg_exprs: Mapping[str, str],
    *,
    at_most_distinct: bool = False,
) -> DataFrame:
    """Compute ``row_count`` and ``agg_exprs`` for each group and quantile bin of ``value_col``.

    Bins are numbered from 1 and include their upper edge; the first also includes its lower edge. Duplicate
    edges are dropped, so equal values always share a bin. With ``at_most_distinct``, a group's bin count is
    capped at its number of distinct values.
    """

    def build_edges_sql(bin_count: int) -> str:
        return f"array({', '.join(quantile(step / bin_count) for step in range(bin_count + 1))})"

    edges_sql = build_edges_sql(bins)
    if at_most_distinct and bins > 1:
        when_clauses = " ".join(
            f"WHEN {count} THEN {build_edges_sql(count)}" for count in range(1, bins)
        )
        edges_sql = f"CASE count(1) {when_clauses} ELSE {edges_sql} END"
    grouped = cumulative_distribution(value_counts(df, by, value_col), by).groupBy(*by)
    edges_lookup = Lookup.of(
        grouped.agg(*aliased_columns(edges=f"array_distinct({edges_sql})")), by
    )

    binned_df = edges_lookup.attach(df, "inner").select(
        "*",
        *aliased_columns(
            bin_number=f"greatest(1, size(filter(edges, edge -> edge < {quoted(value_col)})))"
        ),
    )
    all_bins_df = edges_lookup.table.select(
        "*",
        *aliased_columns(
            bin_number="explode(sequence(1, greatest(1, size(edges) - 1)))"
        ),
    )
    edge_cols = aliased_columns(
        bin_lower="edges[bin_number - 1]",
        bin_upper="edges[least(bin_number, size(edges) - 1)]",
    )
    return (
        union_all([binned_df, all_bins_df])
        .groupBy(*by, "bin_number", *edge_cols)
        .agg(*aliased_columns(row_count=f"count({quoted(value_col)})", **agg_exprs))
    )
