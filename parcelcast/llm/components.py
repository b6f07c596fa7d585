"""Connected components of an edge list, using hooking and pointer jumping (Liu and Tarjan, 2019)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcast.llm.grouping import ScratchStore


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``doc_id`` to its ``component_id``, the smallest id in its component.

    The input is a materialized edge list with ``doc_id`` and ``other_id``. Each vertex takes its smallest
    neighbour as its parent. Every iteration moves that pointer to the grandparent and rewires all other
    edges to the parents of their endpoints. The edge count never grows and path lengths halve. No
    adjacency lists are collected; adaptive query execution splits the skewed joins of a huge component.
    """
    scratch = ScratchStore.sized_for(input_edges_df)
    edges_df = input_edges_df.selectExpr(
        "greatest(doc_id, other_id) AS high", "least(doc_id, other_id) AS low"
    )
    edges_df = edges_df.filter("high != low")
    while True:
        parents_df = scratch.store(
            edges_df.groupBy("high").agg(F.min("low").alias("pointer")), "pointers"
        )
        joined_df = edges_df.join(parents_df, "high").join(
            parents_df.toDF("low", "low_pointer"), "low", "left"
        )
        endpoints_sql = "IF(low = pointer, high, pointer), coalesce(low_pointer, low)"
        rewired_df = joined_df.selectExpr(
            f"greatest({endpoints_sql}) AS high",
            f"least({endpoints_sql}) AS low",
            "low != pointer OR low_pointer IS NOT NULL AS has_moved",
        )
        edges_df = scratch.store(rewired_df.filter("high != low"), "links")
        if not edges_df.filter("has_moved").count():
            return parents_df.toDF("doc_id", "component_id")
