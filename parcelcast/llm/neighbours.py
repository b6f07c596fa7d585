"""Exact nearest-neighbour search using a block matrix join, pruned by 8-bit quantized distance bounds."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, pmod, sequence, xxhash64

from parcelcast.ml.vectors import list_array_to_matrix
from parcelcast.operators.ordering import top_per_group

# Approximate memory budget per task for the queries, including their codes and heaps.
_QUERY_BLOCK_BYTES = 128 * 1024**2
_BYTES_PER_COMPONENT = 5
_BYTES_PER_HEAP_ENTRY = 128
# Approximate limit on the candidate data streamed through a task, one tile at a time.
_CANDIDATE_BLOCK_BYTES = 512 * 1024**2
# Number of queries and candidates compared in one matrix multiplication.
_TILE_QUERIES, _TILE_CANDIDATES = 256, 4096
_MAX_QUANTIZED_VALUE = 127
# Margin for floating-point error in the bounds themselves, relative to the vector norms.
_ROUNDING_MARGIN = 1e-6

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def find_nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int = 10
) -> DataFrame:
    """Return each query's ``k`` nearest candidates: ``query_id``, ``rank``, ``vec_id``, Euclidean ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Each is hash-partitioned into blocks, and one
    task handles each pair of query and candidate blocks. Dot products of 8-bit codes give lower and upper
    bounds on every distance. Only pairs that could be in the top ``k`` are scored in double precision and
    pushed to a per-query heap. A task returns at most ``k`` rows per query, even with many equal vectors.

    Ties are broken by the smaller ``vec_id``, and a query never matches its own id. Rows are skipped if the
    id or vector is null, or the vector is zero or has a null or non-finite component. Vectors of different
    dimensions are not compared. Duplicate rows count once. If either input is empty, so is the result.
    """
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    query_blocks = _count_blocks(queries, _QUERY_BLOCK_BYTES, k * _BYTES_PER_HEAP_ENTRY)
    min_candidate_blocks = math.ceil(
        2 * queries.sparkSession.sparkContext.defaultParallelism / query_blocks
    )
    candidate_blocks = max(
        _count_blocks(candidates, _CANDIDATE_BLOCK_BYTES), min_candidate_blocks
    )
    grid_axes = [("query_block", query_blocks), ("candidate_block", candidate_blocks)]

    def replicate_across_grid(rows: DataFrame, is_query: bool) -> DataFrame:
        (own_column, own_count), (other_column, other_count) = (
            grid_axes if is_query else reversed(grid_axes)
        )
        return rows.select(
            "*",
            lit(is_query).alias("is_query"),
            pmod(xxhash64("vec_id"), own_count).cast("int").alias(own_column),
            explode(sequence(lit(0), lit(other_count - 1))).alias(other_column),
        )

    partition_id = col("query_block") * candidate_blocks + col("candidate_block")
    block_results_df = (
        replicate_across_grid(queries, True)
        .unionByName(replicate_across_grid(candidates, False))
        .repartitionById(query_blocks * candidate_blocks, partition_id)
        .sortWithinPartitions("dimensions", desc("is_query"), "vec_id", "embedding")
        .mapInArrow(
            partial(_search_block_pair, k),
            "query_id bigint, vec_id bigint, score double",
        )
    )
    nearest_df = top_per_group(
        block_results_df, ["query_id"], "score, vec_id", k, "rank"
    )
    return nearest_df.select("query_id", "rank", "vec_id", "score")


class QuantizedVectors(NamedTuple):
    """Vectors quantized to 8-bit ``codes``, with one scale per vector.

    ``lengths`` holds the norms of the dequantized vectors, and ``errors`` bounds the quantization error norms.
    """

    codes: np.ndarray
    scales: np.ndarray
    lengths: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantizedVectors:
        scales = np.abs(vectors).max(axis=1) / _MAX_QUANTIZED_VALUE
        codes = np.rint(vectors / scales[:, None]).astype(np.int8)
        dequantized = codes * scales[:, None]
        norms = np.linalg.norm(dequantized, axis=1)
        errors = (
            np.linalg.norm(vectors - dequantized, axis=1) + _ROUNDING_MARGIN * norms
        )
        return cls(codes, scales, norms, errors)

    def distance_bounds(self, other: QuantizedVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on every pairwise distance, using the triangle inequality."""
        # Float matrix multiplication is fastest, and sums of 8-bit products are exact given enough precision.
        dtype = (
            np.float32
            if self.codes.shape[1] * _MAX_QUANTIZED_VALUE**2 < 2**24
            else np.float64
        )
        dots = (self.codes.astype(dtype) @ other.codes.astype(dtype).T) * np.outer(
            self.scales, other.scales
        )
        approx_distances = np.sqrt(
            np.maximum(np.add.outer(self.lengths**2, other.lengths**2) - 2 * dots, 0)
        )
        max_errors = np.add.outer(self.errors, other.errors)
        return approx_distances - max_errors, approx_distances + max_errors


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    return rows.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    ).selectExpr(
        "bigint(vec_id) AS vec_id", "embedding", "size(embedding) AS dimensions"
    )


def _count_blocks(rows: DataFrame, block_bytes: int, bytes_per_row: int = 0) -> int:
    total_bytes = F.sum(_BYTES_PER_COMPONENT * col("dimensions") + bytes_per_row)
    return (rows.agg(total_bytes).first()[0] or 0) // block_bytes + 1


class _Tile(NamedTuple):
    """A batch of query or candidate vectors of the same dimension, sorted by ascending id."""

    is_query: bool
    ids: np.ndarray
    vectors: np.ndarray

    def first_copies(self, count: int) -> _Tile:
        """Return a tile with only the ``count`` smallest ids of each distinct vector."""
        vector_bytes = pd.Series([vector.tobytes() for vector in self.vectors])
        keep_mask = (
            vector_bytes.groupby(vector_bytes, sort=False).cumcount().to_numpy() < count
        )
        return _Tile(self.is_query, self.ids[keep_mask], self.vectors[keep_mask])

    def quantized(self) -> QuantizedVectors:
        return QuantizedVectors.of(self.vectors.astype(np.float64))


class _TopKSearch:
    """Track the ``k`` nearest candidates seen so far for each query in a tile."""

    def __init__(self, queries: _Tile, k: int):
        self.queries = queries
        self.coded = queries.quantized()
        self.k = k
        # Entries are negated to form a max-heap, so the worst of the current top k is at the root.
        self.heaps = [[(-math.inf, 0)] * k for _ in queries.ids]

    def offer(self, candidates: _Tile, quantized: QuantizedVectors) -> None:
        lower, upper = self.coded.distance_bounds(quantized)
        is_not_self = self.queries.ids[:, None] != candidates.ids
        k = self.k
        heap_scores = [[-score for score, _ in heap] for heap in self.heaps]
        thresholds = np.partition(
            np.hstack([heap_scores, np.where(is_not_self, upper, np.inf)]), k - 1
        )[:, k - 1]
        needs_scoring = is_not_self & (lower <= thresholds[:, None])
        for row in np.flatnonzero(needs_scoring.any(axis=1)):
            indices = np.flatnonzero(needs_scoring[row])
            query = self.queries.vectors[row].astype(np.float64)
            scores = np.sqrt(((candidates.vectors[indices] - query) ** 2).sum(axis=1))
            top_k = np.argsort(scores, kind="stable")[:k]
            for score, vec_id in zip(
                scores[top_k].tolist(), candidates.ids[indices[top_k]].tolist()
            ):
                heapq.heappushpop(self.heaps[row], (-score, -vec_id))

    def found(self) -> pa.RecordBatch:
        rows = [
            {"query_id": query_id, "vec_id": -vec_id, "score": -score}
            for query_id, heap in zip(self.queries.ids.tolist(), self.heaps)
            for score, vec_id in heap
            if score > -math.inf
        ]
        return pa.RecordBatch.from_pylist(rows, _RESULT_SCHEMA)


def _search_block_pair(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search one partition. Rows must be sorted by dimension, then queries first, then by id."""
    for _, tiles in groupby(
        _iter_tiles(batches), key=lambda tile: tile.vectors.shape[1]
    ):
        searches = []
        for tile in tiles:
            if tile.is_query:
                searches.append(_TopKSearch(tile, k))
            elif searches:
                # Duplicates beyond the first k + 1 lose every tie, even if one of those is the query itself.
                candidates = tile.first_copies(k + 1)
                quantized = candidates.quantized()
                for search in searches:
                    search.offer(candidates, quantized)
        yield from (search.found() for search in searches)


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[_Tile]:
    """Split sorted rows into tiles, dropping consecutive rows with a duplicate id."""
    last_key = np.zeros((1, 3), np.int64)
    for batch in batches:
        keys = np.column_stack(
            [np.asarray(batch[name]) for name in ("dimensions", "is_query", "vec_id")]
        )
        key_changed = keys != np.vstack([last_key, keys[:-1]])
        last_key = keys[-1:]
        run_starts = 1 + np.flatnonzero(key_changed[1:, :2].any(axis=1))
        for start, end in pairwise([0, *run_starts.tolist(), len(batch)]):
            run, is_query = batch[start:end].filter(
                key_changed[start:end].any(axis=1)
            ), bool(keys[start, 1])
            tile_size = _TILE_QUERIES if is_query else _TILE_CANDIDATES
            for rows in (
                run.slice(offset, tile_size) for offset in range(0, len(run), tile_size)
            ):
                yield _Tile(
                    is_query,
                    rows["vec_id"].to_numpy(),
                    list_array_to_matrix(rows["embedding"]),
                )
