"""Row numbers, running totals and ranks that avoid sorting a large group in a single task."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from parcelcast import limits
from parcelcast.functions.measures import TIE_TOLERANCE
from parcelcast.functions.sqltext import (
    constant_literal,
    aliased_columns,
    partition_clause,
    quoted,
)
from parcelcast.session import get_shuffle_parallelism
from parcelcast.sources.scratch import checkpoint_eagerly, stored

SLICE_COLUMN = "value_slice"

# monotonically_increasing_id() puts the row offset in this many low bits and the partition ID above them.
_ROW_BITS = 33


@dataclass(frozen=True)
class RowNumbering:
    """Materialized rows, numbered from their ``_mark`` ID and the partition offsets in ``starts``."""

    marked: DataFrame
    starts: Sequence[int]
    name: str

    @property
    def count(self) -> int:
        return self.starts[-1]

    @property
    def rows(self) -> DataFrame:
        return self.between(0, self.count)

    def between(self, start: int, end: int) -> DataFrame:
        """Return the rows numbered in ``[start, end)``, filtering on ``_mark`` for predicate pushdown."""
        offset_sql = f"{constant_literal(self.starts, 'array<bigint>')}[int(shiftright(_mark, {_ROW_BITS}))]"
        range_df = self.marked.filter(
            f"_mark >= {self._mark(start)}L AND _mark < {self._mark(end)}L"
        )
        row_number_sql = f"{offset_sql} + _mark % {2**_ROW_BITS} AS {quoted(self.name)}"
        return range_df.selectExpr(row_number_sql, "* EXCEPT (_mark)")

    def _mark(self, row_number: int) -> int:
        partition_id = bisect_right(self.starts, row_number) - 1
        return (partition_id << _ROW_BITS) + row_number - self.starts[partition_id]


def number_rows(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> tuple[DataFrame, int]:
    """Return the rows numbered by :func:`build_row_numbering`, along with the row count."""
    numbering = build_row_numbering(rows, order_by, output_col)
    return numbering.rows, numbering.count


def build_row_numbering(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    *,
    partitions: int | None = None,
    widen: Callable[[DataFrame], DataFrame] | None = None,
) -> RowNumbering:
    """Assign consecutive 0-based row numbers in global sort order.

    Rows are range-partitioned, sorted and materialized; only partition sizes are collected. The source
    partition ID is the last partitioning key, which spreads heavily skewed sort keys across tasks.
    ``widen`` can add or change columns after the sort and before materialization, keeping the shuffle small.
    """
    sorted_df = (
        rows.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*([partitions] if partitions else []), *order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .selectExpr("monotonically_increasing_id() AS _mark", "* EXCEPT (_origin)")
    )
    materialized_df = stored(widen(sorted_df) if widen else sorted_df, "numbered")
    partition_id_sql = f"int(shiftright(_mark, {_ROW_BITS}))"
    sizes = dict(materialized_df.groupBy(expr(partition_id_sql)).count().collect())
    offsets = [
        0,
        *accumulate(sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
    ]
    return RowNumbering(materialized_df, offsets, output_col)


def tally_values(
    rows: DataFrame, by: Sequence[str], value: str, counts: Mapping[str, str]
) -> DataFrame:
    """Aggregate ``counts`` into one row per group and distinct value, and checkpoint eagerly."""
    return checkpoint_eagerly(rows.groupBy(*by, value).agg(*aliased_columns(counts)))


def slice_large_groups(
    counts_df: DataFrame, by: Sequence[str], value: str
) -> DataFrame:
    """Add a ``value_slice`` bucket column if any group is too large to sort in one task.

    The limit is ``spark.parcelcast.rowsPerSort`` values per group. Slices are ascending value ranges of
    similar size, split at approximate quantiles. They only balance the load and do not affect results.
    Input that already has the column is returned unchanged.
    """
    if SLICE_COLUMN in counts_df.columns:
        return counts_df
    spark = counts_df.sparkSession
    limit = limits.ROWS_PER_SORT.read(spark)
    if (
        counts_df.groupBy(*by)
        .agg(*aliased_columns(_values="count(1)"))
        .filter(f"_values > {limit}")
        .isEmpty()
    ):
        return counts_df
    num_slices = 4 * get_shuffle_parallelism(spark)
    levels = [step / num_slices for step in range(1, num_slices)]
    boundaries = counts_df.approxQuantile(
        value, levels, relativeError=0.25 / num_slices
    )
    splits = sorted({-math.inf, 0.0, *boundaries, math.inf})
    return Bucketizer(splits=splits, inputCol=value, outputCol=SLICE_COLUMN).transform(
        counts_df
    )


def running_sums(
    counts_df: DataFrame,
    by: Sequence[str],
    value: str,
    counts: Sequence[str],
    *,
    descending: bool = False,
) -> DataFrame:
    """Compute cumulative sums of the ``counts`` columns per group, ordered by value.

    ``counts_df`` must be materialized and have no null values. Each count column gets an inclusive
    ``<name>_running`` sum and a group-wide ``<name>_total``. Slices of a large group are summed
    independently, each seeded with an offset row holding the totals of the preceding slices and of all slices.
    """
    direction = "DESC" if descending else "ASC"

    def window_sql(
        keys: Sequence[str], order_col: str, frame_end: str = "UNBOUNDED FOLLOWING"
    ) -> str:
        frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
        return f"({partition_clause(keys)} ORDER BY {quoted(order_col)} {direction} NULLS FIRST {frame})"

    df, keys, total_suffix = slice_large_groups(counts_df, by, value), by, ""
    if SLICE_COLUMN in df.columns:
        keys, total_suffix, offset_exprs = [*by, SLICE_COLUMN], "_all", {}
        for name in counts:
            offset_exprs[name] = (
                f"sum(sum({name})) OVER {window_sql(by, SLICE_COLUMN, '1 PRECEDING')}"
            )
            offset_exprs[name + total_suffix] = (
                f"sum(sum({name})) OVER {window_sql(by, SLICE_COLUMN)}"
            )
        df = df.unionByName(
            df.groupBy(*keys).agg(*aliased_columns(offset_exprs)),
            allowMissingColumns=True,
        )

    sum_exprs = {}
    for name in counts:
        sum_exprs[f"{name}_running"] = (
            f"sum({name}) OVER {window_sql(keys, value, 'CURRENT ROW')}"
        )
        sum_exprs[f"{name}_total"] = (
            f"sum({name}{total_suffix}) OVER {window_sql(keys, value)}"
        )
    return df.select(*by, value, *counts, *aliased_columns(sum_exprs)).dropna(
        subset=value
    )


def top_per_group(
    rows: DataFrame, by: Sequence[str], order_by: str, limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows per group by the SQL ``order_by``, with a 1-based ``rank_col``.

    Spark also applies limits of up to 1,000 before the shuffle, so no task receives all of a large group.
    """
    row_number_sql = (
        f"row_number() OVER ({partition_clause(by)} ORDER BY {order_by}) AS {rank_col}"
    )
    return rows.selectExpr("*", row_number_sql).filter(f"{rank_col} <= {limit}")


def rank_with_tolerance_sql(
    metric: str, by: Sequence[str], *, highest_first: bool
) -> str:
    """Build window SQL for a rank: 1 plus the group's rows that lead by more than the tie tolerance.

    On a log scale the relative tolerance becomes a fixed distance, so a range frame can apply it
    without pairwise comparisons. A null metric gets a null rank.
    """
    sign = "-" if highest_first else ""
    # Adding 750 makes the log of any nonzero double positive, so applying the sign preserves ordering.
    sort_key = f"{sign}signum({metric}) * coalesce(ln(abs({metric})) + 750, 0D)"
    frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {TIE_TOLERANCE}D PRECEDING"
    preceding_count = (
        f"count({metric}) OVER ({partition_clause(by)} ORDER BY {sort_key} {frame})"
    )
    return f"IF({metric} IS NULL, NULL, int({preceding_count}) + 1)"
