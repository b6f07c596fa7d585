"""Fitted predictors, which map each encoded row to a number on a given output scale.

``with_output`` adds that number as a DataFrame column. If ``fits_in_tasks`` is true, ``as_function``
returns the predictor as a function of a matrix of numeric features followed by categorical slots.
``used_columns`` lists the matrix columns it depends on. Parameters larger than
``spark.parcelcast.broadcastBytes`` are joined to the rows instead of broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, fields
from enum import StrEnum

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, monotonically_increasing_id

from parcelcast import limits
from parcelcast.functions.sqltext import double_array, literal, aliased_columns, quoted
from parcelcast.ml.vectors import Layout, feature_matrix
from parcelcast.operators.lookup import Lookup
from parcelcast.sources.scratch import checkpoint_eagerly, new_scratch_path

_BYTES_PER_NODE = 41
# Target number of rows that a task scores against one tree group of a stored ensemble.
_ROWS_PER_BLOCK = 200_000


class OutputScale(StrEnum):
    """The scale of a predictor's output: the label's expected value, its log-odds, or a margin."""

    LABEL = "label"
    LOG_ODDS = "log_odds"
    MARGIN = "margin"


@dataclass(frozen=True)
class LinearPredictor:
    """An intercept plus one weight per feature vector entry. Predicts a constant if it has no weights."""

    scale: OutputScale
    intercept: float
    weights: Sequence[float] = ()

    tree_count = 0

    def fits_in_tasks(self, spark: SparkSession) -> bool:
        return 8 * len(self.weights) <= limits.BROADCAST_BYTES.read(spark)

    def with_output(
        self, encoded_df: DataFrame, layout: Layout, output_col: str
    ) -> DataFrame:
        if not len(self.weights):
            return encoded_df.withColumn(output_col, lit(self.intercept))
        spark = encoded_df.sparkSession
        joined_df = encoded_df
        slot_offset = 0
        end_offsets = np.cumsum([layout.numeric_count, *layout.slot_counts])
        numeric_weights, *categorical_weights = np.split(
            np.asarray(self.weights), end_offsets[:-1]
        )
        products_sql = f"zip_with(numeric_values, {double_array(numeric_weights)}, (x, w) -> x * w)"
        terms = [
            literal(self.intercept),
            f"aggregate({products_sql}, 0D, (total, term) -> total + term)",
        ]
        for feature_index, weights in enumerate(categorical_weights):
            level_sql = f"slots[{feature_index}] - {slot_offset}"
            if weights.nbytes <= limits.INLINE_LEVEL_BYTES.read(spark):
                weight_sql = f"get({double_array(weights)}, {level_sql})"
            else:
                weight_sql = f"_weight_{feature_index}"
                weights_df = spark.createDataFrame(
                    pa.table({"level": np.arange(len(weights)), weight_sql: weights})
                )
                lookup = Lookup.of_known_size(weights_df, ["level"], len(weights))
                joined_df = lookup.attach(
                    joined_df, on=[level_sql], key_source=encoded_df
                )
            terms.append(f"nvl({weight_sql}, 0)")
            slot_offset += len(weights)
        return joined_df.selectExpr(
            *map(quoted, encoded_df.columns),
            f"{' + '.join(terms)} AS {quoted(output_col)}",
        )

    def used_columns(self, layout: Layout) -> list[int]:
        return list(range(layout.column_count)) if len(self.weights) else []

    def as_function(self, layout: Layout) -> Callable[[np.ndarray], np.ndarray]:
        # Pad with a trailing 0 so that index -1, which marks a missing slot, has zero weight.
        weights = np.pad(
            np.asarray(self.weights, float), (0, layout.width + 1 - len(self.weights))
        )
        intercept, (numeric_weights, slot_weights) = self.intercept, np.split(
            weights, [layout.numeric_count]
        )

        def predict(features: np.ndarray) -> np.ndarray:
            numeric, slots = np.hsplit(features, [len(numeric_weights)])
            return (
                intercept
                + numeric @ numeric_weights
                + slot_weights[slots.astype(int)].sum(axis=1)
            )

        return predict

    def parameters(self, spark: SparkSession) -> DataFrame:
        weights = np.asarray(self.weights, float)
        return spark.createDataFrame(
            pa.table({"weight": weights, "position": np.arange(len(weights))})
        )


@dataclass(frozen=True)
class Trees:
    """Decision trees stored as parallel arrays with one entry per node.

    A row goes to node ``left + 1`` if its ``column`` lies in [``low``, ``high``], otherwise to ``left``.
    The range encodes either a numeric threshold or an equality test on a slot. A leaf points to itself.
    """

    is_root: np.ndarray
    column: np.ndarray
    low: np.ndarray
    high: np.ndarray
    left: np.ndarray
    value: np.ndarray

    @classmethod
    def concat(cls, groups: Sequence[Trees]) -> Trees:
        sizes = np.array([len(group.left) for group in groups])
        arrays = {
            name: np.concatenate([vars(g)[name] for g in groups])
            for name in vars(groups[0])
        }
        arrays["left"] += np.repeat(sizes.cumsum() - sizes, sizes)
        return cls(**arrays)

    @classmethod
    def from_nodes(cls, group_nodes: pa.Table) -> Trees:
        """Build trees from the node table rows of one tree group."""
        sorted_nodes = group_nodes.sort_by("position")
        return cls(*(sorted_nodes[field.name].to_numpy() for field in fields(cls)))

    def as_nodes(self, spark: SparkSession, tree_group: int) -> DataFrame:
        """Return a DataFrame with one row per node, including its ``position`` within ``tree_group``."""
        nodes = pa.table({**vars(self), "position": np.arange(len(self.left))})
        return spark.createDataFrame(nodes).withColumn("tree_group", lit(tree_group))

    def leaves(self, features: np.ndarray, root: int) -> np.ndarray:
        """Return the index of the leaf that each row of ``features`` reaches from ``root``."""
        is_column_major = features.flags.f_contiguous
        row_stride, column_stride = (
            (1, len(features)) if is_column_major else (features.shape[1], 1)
        )
        flat_values = features.ravel("F" if is_column_major else "C")
        row_offsets = np.arange(len(features)) * row_stride
        nodes = np.full(len(features), root)
        while not np.array_equal(left := self.left[nodes], nodes):
            values = flat_values[row_offsets + column_stride * self.column[nodes]]
            nodes = left + ((values >= self.low[nodes]) & (values <= self.high[nodes]))
        return nodes

    def tested_columns(self, root: int) -> set[int]:
        """Return the columns that the tree at ``root`` splits on."""
        split_columns, nodes = set(), np.array([root])
        while len(nodes := nodes[self.left[nodes] != nodes]):
            split_nodes = nodes[self.high[nodes] > -np.inf]
            split_columns.update(self.column[split_nodes].tolist())
            nodes = np.append(self.left[nodes], self.left[split_nodes] + 1)
        return split_columns

    def apart(self) -> list[Trees]:
        """Split the ensemble into one ``Trees`` instance per tree."""
        roots, trees = np.flatnonzero(self.is_root), []
        if len(roots) == 1:
            return [self]
        for root in roots:
            nodes_by_depth = [nodes := np.array([root])]
            while len(nodes := nodes[self.left[nodes] != nodes]):
                split_nodes = nodes[self.high[nodes] >= self.low[nodes]]
                nodes_by_depth.append(
                    nodes := np.append(self.left[nodes], self.left[split_nodes] + 1)
                )
            tree_nodes = np.sort(np.concatenate(nodes_by_depth))
            arrays = {name: values[tree_nodes] for name, values in vars(self).items()}
            trees.append(
                Trees(**arrays | {"left": np.searchsorted(tree_nodes, arrays["left"])})
            )
        return trees

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return each row's leaf values summed over all trees."""
        return sum(
            self.value[self.leaves(features, root)]
            for root in np.flatnonzero(self.is_root)
        )


@dataclass(frozen=True)
class TreePredictor:
    """An intercept plus a tree ensemble that is small enough to broadcast."""

    scale: OutputScale
    intercept: float
    trees: Trees

    @property
    def tree_count(self) -> int:
        return int(self.trees.is_root.sum())

    def fits_in_tasks(self, spark: SparkSession) -> bool:
        return True

    def with_output(
        self, encoded_df: DataFrame, layout: Layout, output_col: str
    ) -> DataFrame:
        predict_fn = self.as_function(layout)

        @arrow_udf("double")
        def predict_with_trees(numeric: pa.Array, slots: pa.Array) -> pa.Array:
            return pa.array(predict_fn(feature_matrix(numeric, slots)))

        return encoded_df.withColumn(
            output_col, predict_with_trees("numeric_values", "slots")
        )

    def used_columns(self, layout: Layout) -> list[int]:
        return np.unique(self.trees.column[self.trees.high > -np.inf]).tolist()

    def as_function(self, layout: Layout) -> Callable[[np.ndarray], np.ndarray]:
        intercept, trees = self.intercept, self.trees
        return lambda features: intercept + trees.predict(features)

    def parameters(self, spark: SparkSession) -> DataFrame:
        return self.trees.as_nodes(spark, 0)


@dataclass(frozen=True)
class StoredTreePredictor:
    """An intercept plus a tree ensemble stored in a node table. A process loads one tree group at a time."""

    scale: OutputScale
    intercept: float
    nodes: DataFrame

    @property
    def tree_count(self) -> int:
        return self.nodes.filter("is_root").count()

    def fits_in_tasks(self, spark: SparkSession) -> bool:
        return False

    def with_output(
        self, encoded_df: DataFrame, layout: Layout, output_col: str
    ) -> DataFrame:
        def predict_block(rows: pa.Table, group_nodes: pa.Table) -> pa.Table:
            features = feature_matrix(
                *(
                    rows[column].combine_chunks()
                    for column in ("numeric_values", "slots")
                )
            )
            return pa.table(
                {
                    "_row": rows["_row"],
                    "part": Trees.from_nodes(group_nodes).predict(features),
                }
            )

        indexed_df = checkpoint_eagerly(
            encoded_df.withColumn("_row", monotonically_increasing_id())
        )
        block_count = indexed_df.count() // _ROWS_PER_BLOCK + 1
        max_tree_group = self.nodes.agg(F.max("tree_group")).first()[0]
        rows_df = indexed_df.select(
            "_row",
            "numeric_values",
            "slots",
            *aliased_columns(block=f"int(pmod(xxhash64(_row), {block_count}))"),
            *aliased_columns(tree_group=f"explode(sequence(0, {max_tree_group}))"),
        )
        nodes_df = self.nodes.select(
            "*", *aliased_columns(block=f"explode(sequence(0, {block_count - 1}))")
        )
        cogrouped = rows_df.groupBy("block", "tree_group").cogroup(
            nodes_df.groupBy("block", "tree_group")
        )
        partial_outputs_df = cogrouped.applyInArrow(
            predict_block, "_row bigint, part double"
        )
        outputs_df = partial_outputs_df.groupBy("_row").agg(
            (self.intercept + F.sum("part")).alias(output_col)
        )
        return indexed_df.join(outputs_df, "_row").drop("_row")

    def used_columns(self, layout: Layout) -> list[int]:
        split_nodes_df = self.nodes.filter("high >= low")
        return sorted(
            row.column for row in split_nodes_df.select("column").distinct().collect()
        )

    def parameters(self, spark: SparkSession) -> DataFrame:
        return self.nodes


Predictor = LinearPredictor | TreePredictor | StoredTreePredictor


def build_tree_predictor(
    spark: SparkSession, scale: OutputScale, intercept: float, groups: Iterable[Trees]
) -> Predictor:
    """Build a predictor from a stream of tree groups, spilling to a node table above the broadcast limit."""
    path = new_scratch_path(spark, "nodes")
    buffered_groups = {}
    total_bytes = 0
    for group_id, group in enumerate(groups):
        buffered_groups[group_id], total_bytes = (
            group,
            total_bytes + _BYTES_PER_NODE * len(group.left),
        )
        while buffered_groups and total_bytes > limits.BROADCAST_BYTES.read(spark):
            tree_group, trees = buffered_groups.popitem()
            trees.as_nodes(spark, tree_group).write.parquet(path, "append")
    if buffered_groups:
        return TreePredictor(
            scale, intercept, Trees.concat(list(buffered_groups.values()))
        )
    return StoredTreePredictor(scale, intercept, spark.read.parquet(path))


def predictor_from_parameters(
    scale: OutputScale, intercept: float, parameters_df: DataFrame
) -> Predictor:
    """Rebuild a predictor from saved parameters. Trees are collected only if small enough to broadcast."""
    if "weight" in parameters_df.columns:
        weights = parameters_df.toArrow().sort_by("position")["weight"]
        return LinearPredictor(scale, intercept, weights.to_numpy())
    if _BYTES_PER_NODE * parameters_df.count() > limits.BROADCAST_BYTES.read(
        parameters_df.sparkSession
    ):
        return StoredTreePredictor(scale, intercept, parameters_df)
    nodes = parameters_df.toArrow()
    group_ids = nodes["tree_group"].to_numpy()
    groups = [
        Trees.from_nodes(nodes.filter(group_ids == group_id))
        for group_id in np.unique(group_ids)
    ]
    return TreePredictor(scale, intercept, Trees.concat(groups))
