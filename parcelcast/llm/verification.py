"""Verify bucketed near-duplicate candidates and emit edges, without enumerating the pairs in any bucket.

Each candidate is first compared with one pivot, the most central document in its buckets. Candidates with
the same pivot and outcome form a pivot group (the ``family`` column). This resolves a set of near-duplicates
in linear time. Unresolved pivot groups are merged into clusters (the ``clan`` column). Clusters that share a
bucket are compared in tiles of bounded size, each of which returns only a spanning forest of its matches.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from parcelcast.functions.sqltext import aliased_columns
from parcelcast.llm.grouping import ScratchStore, with_group_aggregates
from parcelcast.llm.segments import SimilarityConfig
from parcelcast.llm.selection import prefilter_by_ids

# A tile is two blocks of about this many bytes of text. A fixed overhead is added per document, which
# also bounds the number of documents in a block.
_BLOCK_BYTES = 2 * 1024**2
_BYTES_PER_DOCUMENT = 2048
_SHINGLES_PER_PRODUCT = 2048
_EDGE_SCHEMA = "doc_id bigint, other_id bigint"


def find_spanning_edges(
    postings: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchStore,
) -> DataFrame:
    """Return materialized (``doc_id``, ``other_id``) edges with the same components as all similar pairs.

    ``postings`` has ``bucket``, its ``salt``, ``doc_id``, ``is_probe`` and ``centrality``. Each document
    that probes a bucket forms a candidate pair with each document indexed in that bucket.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(similarity, tile)

    postings = with_group_aggregates(
        scratch.store(postings, "postings"),
        "bucket",
        is_probed="bool_or(is_probe)",
        centre="max(struct(centrality, doc_id))",
    )
    document_aggs = aliased_columns(
        centre="max(centre)",
        probes="bool_or(is_probe)",
        postings="collect_set(struct(bucket, is_probe))",
    )
    # Postings per document are bounded, so partial aggregation before the shuffle would gain nothing.
    postings_by_doc = (
        postings.filter("is_probed")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(*document_aggs)
    )
    candidates = scratch.store(postings_by_doc, "candidates")
    prefiltered_texts = (
        prefilter_by_ids(texts, candidates).repartition("doc_id").distinct()
    )
    candidate_texts = scratch.store(
        prefiltered_texts.join(candidates, "doc_id"), "candidate-texts"
    )
    members = scratch.store(
        _compare_with_pivots(candidate_texts, similarity), "families"
    )

    pivot_edges = members.filter("family.is_linked").selectExpr(
        "doc_id", "family.pivot AS other_id"
    )
    tile_edges = (
        _build_unresolved_tiles(members, scratch)
        .groupBy("tile")
        .applyInArrow(compare_tile, _EDGE_SCHEMA)
    )
    return pivot_edges.union(scratch.store(tile_edges, "tile-links"))


def _compare_with_pivots(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add each candidate's ``family``: its pivot, whether the two match, and if not, whether it is a probe."""

    def is_match(text: str, pivot_text: str) -> bool:
        if text == pivot_text:
            return True
        shingles = similarity.shingles(text)
        pivot_shingles = similarity.shingles(pivot_text)
        return similarity.holds(
            len(shingles & pivot_shingles), len(shingles), len(pivot_shingles)
        )

    @arrow_udf("boolean")
    def are_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            (is_match(a.as_py(), b.as_py()) for a, b in zip(left, right)), pa.bool_()
        )

    pivots = candidates.selectExpr("doc_id AS pivot", "text AS pivot_text")
    pairs = candidates.join(pivots, col("centre.doc_id") == col("pivot"))
    derived_columns = aliased_columns(
        family="struct(pivot, is_linked, probes OR is_linked AS probes)",
        bytes=f"octet_length(text) + {_BYTES_PER_DOCUMENT}",
    )
    compared = pairs.withColumn("is_linked", are_similar("text", "pivot_text"))
    return compared.select("doc_id", "text", "centre", "postings", *derived_columns)


def _build_unresolved_tiles(members: DataFrame, scratch: ScratchStore) -> DataFrame:
    """Return texts keyed by ``tile`` for each pair of clusters sharing a bucket the pivots did not resolve."""
    bucket_window = "OVER (PARTITION BY bucket)"
    bucket_columns = aliased_columns(
        hub=f"max(centre) {bucket_window}",
        is_open=f"NOT family.is_linked OR min(family) {bucket_window} != max(family) {bucket_window}",
    )
    exploded = members.selectExpr(
        "family", "centre", "bytes / size(postings) AS bytes", "inline(postings)"
    )
    aggregated = exploded.groupBy("family", "bucket", "is_probe").agg(
        *aliased_columns(centre="max(centre)", bytes="sum(bytes)")
    )
    group_postings = scratch.store(
        aggregated.select("*", *bucket_columns), "family-postings"
    )
    clusters = scratch.store(_assign_pivot_clusters(group_postings), "clans")

    cluster_postings = (
        group_postings.filter("is_open")
        .join(clusters, "family")
        .select("bucket", "is_probe", "clan")
        .distinct()
    )
    cluster_pairs = (
        cluster_postings.filter("is_probe")
        .join(
            cluster_postings.filter("NOT is_probe").selectExpr(
                "bucket", "clan AS listed"
            ),
            "bucket",
        )
        .filter("NOT (clan = listed AND clan.is_connected)")
        .selectExpr("stack(2, clan, listed, listed, clan) AS (clan, other)")
        .distinct()
    )
    left_key = "(clan, block)"
    right_key = "struct(other AS clan, other_block AS block)"
    return (
        members.join(
            scratch.store(clusters.join(cluster_pairs, "clan"), "meetings"), "family"
        )
        .selectExpr("*", "int(pmod(xxhash64(doc_id), clan.blocks)) AS block")
        .selectExpr("*", "explode(sequence(0, other.blocks - 1)) AS other_block")
        .selectExpr(
            f"xxhash64(least({left_key}, {right_key}), greatest({left_key}, {right_key})) AS tile",
            "doc_id",
            "text",
        )
    )


def _assign_pivot_clusters(group_postings: DataFrame) -> DataFrame:
    """Assign each unresolved pivot group to a cluster, keyed by the most central pivot in its buckets.

    A matched group larger than one block gets its own cluster, as it needs no internal comparisons.
    Non-probe documents are also clustered separately, as they are not candidates of each other.
    """
    group_aggs = aliased_columns(
        is_open="bool_or(is_open)",
        is_connected=f"family.is_linked AND sum(bytes) > {_BLOCK_BYTES}",
        hub="max(hub).doc_id",
        bytes="sum(bytes)",
    )
    cluster_key = "name, is_connected, probes"
    block_count = (
        f"int(ceil(sum(bytes) OVER (PARTITION BY {cluster_key}) / {_BLOCK_BYTES}))"
    )
    return (
        group_postings.groupBy("family")
        .agg(*group_aggs)
        .filter("is_open")
        .selectExpr("*", "IF(is_connected, family.pivot, hub) AS name", "family.probes")
        .selectExpr("family", f"struct({cluster_key}, {block_count} AS blocks) AS clan")
    )


def _find_tile_edges(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Link each document in a tile to the first document of its connected component within that tile."""
    shingle_ids: dict[tuple, int] = {}
    shingle_sets = [
        [
            shingle_ids.setdefault(shingle, len(shingle_ids))
            for shingle in similarity.shingles(text)
        ]
        for text in tile["text"].to_pylist()
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    adjacency = similarity.holds(
        _count_shared_shingles(shingle_sets, sizes), sizes[:, None], sizes
    )
    np.fill_diagonal(adjacency, True)

    roots = np.arange(len(shingle_sets))
    while not np.array_equal(
        roots, min_roots := np.where(adjacency, roots, len(shingle_sets)).min(axis=1)
    ):
        roots = min_roots[min_roots]
    doc_ids = tile["doc_id"].to_numpy()
    is_non_root = roots != np.arange(len(shingle_sets))
    return pa.table(
        {"doc_id": doc_ids[is_non_root], "other_id": doc_ids[roots[is_non_root]]}
    )


def _count_shared_shingles(
    shingle_sets: list[list[int]], sizes: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each pair of different sets, using products of binary incidence matrices."""
    rows = np.repeat(np.arange(len(shingle_sets)), sizes)
    columns = np.fromiter(chain.from_iterable(shingle_sets), np.int64)
    is_shared = np.bincount(columns) > 1
    rows = rows[is_shared[columns]]
    columns = (is_shared.cumsum() - 1)[columns[is_shared[columns]]]
    chunk_ids, columns = np.divmod(columns, _SHINGLES_PER_PRODUCT)
    shared_counts = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    for chunk_id in range(chunk_ids.max(initial=-1) + 1):
        in_chunk = chunk_ids == chunk_id
        incidence = np.zeros(
            (len(shingle_sets), columns[in_chunk].max() + 1), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk]] = 1
        shared_counts += (incidence @ incidence.T).astype(np.int64)
    return shared_counts
