"""Chronological splits and folds, and the high-value label derived from their training rows.

Rows are numbered once, so each split or fold is a position range that can be pushed down to the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from parcelcast.functions.sqltext import (
    literal,
    literal_list,
    aliased_columns,
    quoted_list,
)
from parcelcast.operators.ordering import build_row_numbering
from parcelcast.operators.quantiles import exact_quantiles
from parcelcast.operators.reshape import create_local_df, union_all
from parcelcast.session import get_shuffle_parallelism

SPLIT_NAMES = ("train", "validation", "test")
HIGH_VALUE_QUANTILE = 0.75

_MIN_ROWS_PER_RANGE = 10_000


@dataclass(frozen=True)
class Fractions:
    """Fractions of rows for training and validation. The remaining, most recent rows form the test split."""

    train: float = 0.70
    validation: float = 0.15

    def __post_init__(self) -> None:
        if not (
            self.train > 0 and self.validation > 0 and self.train + self.validation < 1
        ):
            raise ValueError(
                f"Split fractions must be positive and sum to less than 1: {self}"
            )


@dataclass(frozen=True)
class Fold:
    """A fold that trains on the first ``train_rows`` positions and tests on the next ``test_rows``."""

    number: int
    train_rows: int
    test_rows: int

    @property
    def end(self) -> int:
        return self.train_rows + self.test_rows


@dataclass(frozen=True)
class Timeline:
    """Time-ordered rows with a 0-based ``row_position`` and the ``split_name`` derived from it.

    ``between(start, end)`` returns the rows with positions in ``[start, end)``.
    """

    between: Callable[[int, int], DataFrame]
    row_count: int
    train_rows: int
    development_rows: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        fractions: Fractions = Fractions(),
        time_col: str = "instance_date",
        key_col: str = "transaction_id",
        widen: Callable[[DataFrame], DataFrame] | None = None,
    ) -> Timeline:
        """Build a timeline ordered by time (nulls last), then by key, then by row hash.

        ``widen`` can add or change columns of the sorted rows before they are materialized.
        """
        row_hash = expr(f"xxhash64({quoted_list(df.columns)})")
        order_by = [asc_nulls_last(time_col), asc_nulls_last(key_col), row_hash]
        # By default Spark sizes range partitions by compressed bytes, which would coalesce runs of duplicates.
        num_partitions = min(
            get_shuffle_parallelism(df.sparkSession),
            df.count() // _MIN_ROWS_PER_RANGE + 1,
        )
        numbering = build_row_numbering(
            df, order_by, "row_position", partitions=num_partitions, widen=widen
        )
        train_end = int(numbering.count * fractions.train)
        validation_end = int(numbering.count * (fractions.train + fractions.validation))
        split_sql = (
            f"CASE WHEN row_position < {train_end} THEN 'train' "
            f"WHEN row_position < {validation_end} THEN 'validation' ELSE 'test' END AS split_name"
        )

        def between(start: int, end: int) -> DataFrame:
            return numbering.between(start, end).selectExpr("*", split_sql)

        return cls(between, numbering.count, train_end, validation_end)

    @classmethod
    def from_stored(cls, df: DataFrame) -> Timeline:
        """Rebuild a timeline from rows saved with their ``row_position`` and ``split_name``."""
        split_sizes = dict(df.groupBy("split_name").count().collect())
        train_size, validation_size, test_size = (
            split_sizes.get(name, 0) for name in SPLIT_NAMES
        )

        def between(start: int, end: int) -> DataFrame:
            return df.filter(f"row_position >= {start} AND row_position < {end}")

        return cls(
            between,
            train_size + validation_size + test_size,
            train_size,
            train_size + validation_size,
        )

    @cached_property
    def rows(self) -> DataFrame:
        return self.between(0, self.row_count)

    @property
    def validation_fold(self) -> Fold:
        """The fold that trains on the train split and tests on the validation split."""
        return Fold(0, self.train_rows, self.development_rows - self.train_rows)

    @property
    def test_fold(self) -> Fold:
        """The fold that trains on the development rows (train and validation) and tests on the test split."""
        return Fold(0, self.development_rows, self.row_count - self.development_rows)

    def training_rows(self, fold: Fold) -> DataFrame:
        return self.between(0, fold.train_rows)

    def test_rows(self, fold: Fold) -> DataFrame:
        return self.between(fold.train_rows, fold.end)

    def price_quantiles(
        self, level: float, folds: Sequence[Fold]
    ) -> list[float | None]:
        """Return the exact price quantile of each fold's training rows, or ``None`` where there are none."""
        if not folds:
            return []
        train_sizes_sql = literal_list({fold.train_rows for fold in folds})
        prices_df = self.rows.selectExpr(
            "row_position",
            "actual_worth",
            f"explode(array({train_sizes_sql})) AS train_rows",
        ).filter("row_position < train_rows")
        quantiles_df = exact_quantiles(
            prices_df, ["train_rows"], "actual_worth", {"price": level}
        )
        price_by_train_size = dict(quantiles_df.select("train_rows", "price").collect())
        return [price_by_train_size.get(fold.train_rows) for fold in folds]

    def price_threshold(self, level: float = HIGH_VALUE_QUANTILE) -> float | None:
        """Return the minimum price of a high-value transaction, computed from the train split only."""
        return self.price_quantiles(level, [self.validation_fold])[0]


def _expanding_window_folds(
    row_count: int, num_folds: int, test_size: int
) -> list[Fold]:
    test_starts = (
        range(row_count - num_folds * test_size, row_count, test_size)
        if test_size
        else []
    )
    return [
        Fold(number, start, test_size) for number, start in enumerate(test_starts, 1)
    ]


def backtest_folds(
    row_count: int,
    folds: int = 5,
    min_train_rows: int | None = None,
    test_rows: int | None = None,
) -> list[Fold]:
    """Build up to ``folds`` expanding-window folds that test on the most recent rows.

    By default, half the rows (at least 50) are reserved for training, and each test window holds a
    tenth of the rows (at least 25). Both sizes are reduced for small tables.
    """
    if folds < 1:
        raise ValueError("A backtest needs at least one fold.")
    if row_count < 3:
        return []
    available_rows = max(2, row_count - (min_train_rows or max(50, row_count // 2)))
    test_size = min(available_rows, test_rows or max(25, row_count // 10))
    return _expanding_window_folds(
        row_count, min(folds, available_rows // test_size), test_size
    )


def tuning_folds(development_rows: int, folds: int = 4) -> list[Fold]:
    """Split the development rows into ``folds + 1`` blocks and test on each block except the first."""
    if folds < 1:
        raise ValueError("Tuning needs at least one fold.")
    return _expanding_window_folds(
        development_rows, folds, development_rows // (folds + 1)
    )


def describe_folds(timeline: Timeline, folds: Sequence[Fold]) -> DataFrame:
    """Summarize the size and date range of each fold's training and test windows."""
    bounds_sql = ", ".join(
        f"struct({f.number}, {f.train_rows}L, {f.test_rows}L)" for f in folds
    )
    bounds_type = "array<struct<fold: int, train_rows: bigint, test_rows: bigint>>"
    # Rows are sorted by date, so only the rows at the window boundaries need to be read.
    boundary_positions = {
        0,
        *(p for f in folds for p in (f.train_rows - 1, f.train_rows, f.end - 1)),
    }
    position_exprs = {
        "train_start": "0",
        "train_end": "train_rows - 1",
        "test_start": "train_rows",
        "test_end": "train_rows + test_rows - 1",
    }
    date_exprs = {
        name: f"max(date(instance_date)) FILTER (WHERE row_position = {position})"
        for name, position in position_exprs.items()
    }
    return (
        timeline.rows.filter(f"row_position IN ({literal_list(boundary_positions)})")
        .selectExpr("*", f"inline(cast(array({bounds_sql}) AS {bounds_type}))")
        .groupBy("fold", "train_rows", "test_rows")
        .agg(*aliased_columns(date_exprs))
    )


def high_value_label_sql(threshold: float | None) -> str:
    """Build SQL for the high-value label: 1 if the price is at or above the threshold, else 0."""
    return f"IF(actual_worth >= {literal(threshold)}, 1, 0)"


def balanced_weight_sql(label_sql: str, row_count: int, positive_count: int) -> str:
    """Build SQL for weights that sum to ``row_count`` and give each non-empty class the same total."""
    class_sizes = (positive_count, row_count - positive_count)
    num_classes = sum(size > 0 for size in class_sizes)
    weights = (
        row_count / (num_classes * size) if size else 0.0 for size in class_sizes
    )
    return f"IF({label_sql} = 1, {literal_list(weights)})"


def label_high_value(timeline: Timeline, threshold: float | None) -> DataFrame:
    """Add ``price_threshold``, ``is_high_value`` and, on development rows, ``class_weight``.

    If ``threshold`` is ``None``, no rows can be labelled and the result is empty.
    """
    label_sql = high_value_label_sql(threshold)
    positive_count = (
        timeline.training_rows(timeline.test_fold).filter(f"{label_sql} = 1").count()
    )
    weight_sql = balanced_weight_sql(
        label_sql, timeline.development_rows, positive_count
    )
    label_cols = aliased_columns(
        price_threshold=f"double({literal(threshold)})",
        is_high_value=label_sql,
        class_weight=f"IF(split_name = 'test', NULL, {weight_sql})",
    )
    return timeline.rows.select("*", *label_cols).filter("price_threshold IS NOT NULL")


def describe_splits(timeline: Timeline, threshold: float | None) -> DataFrame:
    """Summarize the size, date range and class balance of all three splits, including empty ones."""
    split_names_df = create_local_df(
        timeline.rows.sparkSession, zip(SPLIT_NAMES), "split_name string"
    )
    labelled_df = timeline.rows.select(
        "split_name",
        *aliased_columns(
            day="date(instance_date)", label=high_value_label_sql(threshold)
        ),
    )
    agg_cols = aliased_columns(
        row_count="count(label)",
        first_date="min(day)",
        last_date="max(day)",
        positive_count="count_if(label = 1)",
        negative_count="count_if(label = 0)",
        positive_rate="avg(label)",
    )
    return union_all([labelled_df, split_names_df]).groupBy("split_name").agg(*agg_cols)
