"""Many-to-one joins that handle skewed join keys.

Adaptive query execution does not optimize a skewed join when an adjacent aggregation shares its
keys. That is the common pattern here: per-group aggregates are joined back to the group's rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import ArrayType, StringType

from parcelcast import limits
from parcelcast.functions.sqltext import aliased_columns, quoted
from parcelcast.session import get_shuffle_parallelism
from parcelcast.sources.scratch import checkpoint_eagerly


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one row per key, and its estimated size.

    Tables up to ``spark.parcelcast.broadcastBytes`` are broadcast. For larger ones, both sides are
    shuffled and only the hot keys are salted. Joins are null-safe: null keys match each other, as
    they do in a ``groupBy``.
    """

    table: DataFrame
    keys: tuple[str, ...]
    size_in_bytes: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> Lookup:
        """Create a lookup by materializing ``df`` and estimating its size."""
        if not keys:
            raise ValueError("A lookup needs at least one key column.")
        df = checkpoint_eagerly(df)
        size_in_bytes = df.selectExpr(
            f"coalesce(sum({_row_bytes_sql(df)}), 0)"
        ).collect()[0][0]
        return cls(df, tuple(keys), size_in_bytes)

    @classmethod
    def of_known_size(
        cls, df: DataFrame, keys: Sequence[str], row_count: int, text_bytes: int = 0
    ) -> Lookup:
        """Create a lookup from upper bounds on rows and text bytes, without materializing ``df``."""
        return cls(df, tuple(keys), row_count * _fixed_row_bytes(df) + text_bytes)

    def attach(
        self,
        df: DataFrame,
        how: str = "left",
        *,
        on: Sequence[str] | None = None,
        key_source: DataFrame | None = None,
        key_counts: DataFrame | None = None,
    ) -> DataFrame:
        """Join the lookup's value columns onto ``df``; ``how`` is ``left`` or ``inner``.

        ``on`` gives the join keys as SQL expressions over ``df`` when the column names differ.
        ``key_source`` is a cheaper DataFrame with the same keys as ``df``, used to detect hot keys.
        To skip counting, pass ``key_counts``: the lookup's key columns followed by a count column.
        """
        join_keys = {
            f"_key_{i}": sql for i, sql in enumerate(on or map(quoted, self.keys))
        }
        lookup_df = self.table.withColumnsRenamed(dict(zip(self.keys, join_keys)))
        if self.size_in_bytes <= limits.BROADCAST_BYTES.read(df.sparkSession):
            return _join(df, broadcast(lookup_df), join_keys, how)

        if key_counts is None:
            key_counts = (
                (df if key_source is None else key_source)
                .groupBy(*aliased_columns(join_keys))
                .count()
            )
        hot_key_columns = [f"_hot{name}" for name in join_keys]
        hot_keys_df = broadcast(
            _find_hot_keys(key_counts.toDF(*hot_key_columns, "count"))
        )
        # Salt by input partition ID: it is stable across task retries, and also spreads out rows
        # that are exact duplicates.
        salted_df = _join(
            df, hot_keys_df, dict(zip(hot_key_columns, join_keys.values())), "left"
        ).selectExpr(
            "* EXCEPT (_parts)",
            "spark_partition_id() % coalesce(_parts, 1) AS _row_salt",
        )
        replicated_df = _join(
            lookup_df, hot_keys_df, dict(zip(hot_key_columns, join_keys)), "left"
        ).selectExpr(
            "* EXCEPT (_parts)",
            "explode(sequence(0, coalesce(_parts, 1) - 1)) AS _salt",
        )
        joined_df = _join(
            salted_df,
            replicated_df.hint("merge"),
            {**join_keys, "_salt": "_row_salt"},
            how,
        )
        return joined_df.drop("_row_salt")


def join_groups(left: DataFrame, right: DataFrame, by: Sequence[str]) -> DataFrame:
    """Left-join two DataFrames that each have one row per group, and therefore no key skew."""
    join_keys = {f"_key_{i}": quoted(name) for i, name in enumerate(by)}
    return _join(
        left, right.withColumnsRenamed(dict(zip(by, join_keys))), join_keys, "left"
    )


def _join(
    left: DataFrame, right: DataFrame, join_keys: dict[str, str], how: str
) -> DataFrame:
    """Null-safe join on ``join_keys``, which maps ``right`` columns to expressions over ``left``."""
    condition = " AND ".join(f"({sql}) <=> {name}" for name, sql in join_keys.items())
    return left.join(right, expr(condition), how).drop(*join_keys)


def _find_hot_keys(counts_df: DataFrame) -> DataFrame:
    """Return keys with over 1/8 of the average rows per task, and their salt bucket count ``_parts``.

    There are fewer than eight such keys per shuffle task, so the result is safe to broadcast.
    """
    counts_df = checkpoint_eagerly(counts_df)
    threshold = (counts_df.agg(F.sum("count")).first()[0] or 0) // (
        8 * get_shuffle_parallelism(counts_df.sparkSession)
    ) + 1
    hot_keys_df = counts_df.filter(f"count > {threshold}")
    return checkpoint_eagerly(
        hot_keys_df.selectExpr(
            "* EXCEPT (count)", f"int(ceil(count / {threshold})) AS _parts"
        )
    )


def _fixed_row_bytes(df: DataFrame) -> int:
    return 32 + 16 * len(df.columns)


def _row_bytes_sql(df: DataFrame) -> str:
    """Return SQL that estimates a row's size in a hash table. Arrays are assumed to be numeric."""
    size_exprs = [f"{_fixed_row_bytes(df)}L"]
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            size_exprs.append(f"coalesce(octet_length({quoted(field.name)}), 0)")
        elif isinstance(field.dataType, ArrayType):
            size_exprs.append(f"8L * coalesce(array_size({quoted(field.name)}), 0)")
    return " + ".join(size_exprs)
