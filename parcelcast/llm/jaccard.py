"""Near-duplicate detection using an exact Jaccard self-join on word shingles and connected components.

1. Each document emits signatures for its segments (see ``segments``). Most are unique and are dropped.
2. Each document allocates the probe budget required by the pigeonhole principle to the shortest posting
   lists, so passages shared by many documents are rarely probed.
3. Each probed posting list forms a candidate bucket. Candidates are verified against their actual
   shingles, and buckets are never expanded into pairs (see ``verification``).
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, desc

from parcelcast.functions.sqltext import aliased_columns
from parcelcast.llm.components import connected_components
from parcelcast.llm.grouping import (
    ScratchStore,
    short_lived_shuffles,
    with_group_aggregates,
)
from parcelcast.llm.segments import (
    DETAIL_FIELDS,
    ENTRY_SCHEMA,
    SimilarityConfig,
    index_entries,
)
from parcelcast.llm.selection import exclude_ids
from parcelcast.llm.text import select_id_and_text
from parcelcast.llm.verification import find_spanning_edges
from parcelcast.operators.reshape import union_all
from parcelcast.session import get_shuffle_parallelism
from parcelcast.sources.scratch import stored

# Fraction of documents sampled to detect hot signatures. Affects load balancing only, not results.
_SAMPLE_FRACTION = 0.02
# Target number of index entries per task, small enough to sort without spilling to disk.
_ENTRIES_PER_TASK = 2_000_000
# Index entries are twice the size of their texts. Above this count, they are shuffled in two passes.
_ENTRIES_AT_ONCE = 8_000_000


def find_near_duplicates(
    docs_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, shingle set size ``n_shingles``, and ``component_id``.

    The component id is the smallest id reachable through a chain of similar documents. No match is missed,
    and no bucket, text or neighbour list is truncated. Set sizes count 64-bit hashes, but matches are
    verified on the actual words.

    Null or blank text has an empty set and matches nothing. Rows that share an id are treated as one
    document and get the largest of their set sizes. Rows with a null id are excluded from matching and
    get size 0 and a null component. Empty input returns no rows.
    """
    sizes_df, components_df = _similarity_self_join(docs_df, config)
    return (
        docs_df.select("doc_id")
        .join(sizes_df, "doc_id", "left")
        .join(components_df, "doc_id", "left")
        .select(
            "doc_id",
            *aliased_columns(
                n_shingles="nvl(n_shingles, 0)",
                component_id="nvl(component_id, doc_id)",
            ),
        )
    )


def drop_near_duplicates(
    docs_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows with the smallest id in each :func:`find_near_duplicates` group, and rows with a null id."""
    return exclude_ids(docs_df, _similarity_self_join(docs_df, config)[1])


def _similarity_self_join(
    docs_df: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the sizes of non-empty shingle sets and the component ids of non-root documents."""
    texts_df = select_id_and_text(docs_df).dropna(subset="doc_id")
    with short_lived_shuffles(docs_df.sparkSession):
        entries = _find_repeated_entries(texts_df, config)
        edges_df = find_spanning_edges(
            _assign_buckets(entries), texts_df, config, ScratchStore.sized_for(entries)
        )
        components_df = connected_components(edges_df)
    sizes_df = (
        entries.filter("n_shingles > 0")
        .groupBy("doc_id")
        .agg(F.max("n_shingles").alias("n_shingles"))
    )
    return sizes_df, components_df


def _find_repeated_entries(texts_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Materialize the index entries whose signature may be non-unique, plus those that carry a set size.

    This is the only shuffle of all entries. Hot signatures are salted and kept regardless of their count.
    """
    parallelism = get_shuffle_parallelism(texts_df.sparkSession)
    generate_entries = partial(index_entries, config)
    sample_df = texts_df.sample(_SAMPLE_FRACTION, seed=0).mapInArrow(
        generate_entries, ENTRY_SCHEMA
    )
    signature_counts_df = stored(
        sample_df.groupBy("signature").agg(count("*").alias("heat")), "scouted"
    )
    top_signatures_df = (
        signature_counts_df.filter("heat > 1")
        .orderBy(desc("heat"), "signature")
        .limit(64 * parallelism)
    )
    hot_signatures_df = stored(top_signatures_df, "hot-signatures")
    estimated_entries = int(
        (signature_counts_df.agg(F.sum("heat")).first()[0] or 0) / _SAMPLE_FRACTION
    )
    num_passes = 1 if estimated_entries <= _ENTRIES_AT_ONCE else 2
    num_partitions = estimated_entries // (num_passes * _ENTRIES_PER_TASK)
    salt_expr = (
        f"IF(heat IS NULL, 0, 1 + pmod(xxhash64(doc_id), {parallelism})) AS salt"
    )

    def materialize_pass(pass_index: int) -> DataFrame:
        repeated_df = (
            texts_df.mapInArrow(generate_entries, ENTRY_SCHEMA)
            .filter(f"pmod(signature, {num_passes}) = {pass_index}")
            .join(broadcast(hot_signatures_df), "signature", "left")
            .selectExpr("* EXCEPT (heat)", salt_expr)
            .repartition(
                *([num_partitions] if num_partitions > parallelism else []),
                "signature",
                "salt",
            )
            .selectExpr(
                "*", "count(1) OVER (PARTITION BY signature, salt) AS occurrences"
            )
            .filter("occurrences > 1 OR salt > 0 OR n_shingles > 0")
            .select(
                "signature",
                "salt",
                "doc_id",
                "n_shingles",
                *aliased_columns(DETAIL_FIELDS),
            )
        )
        return stored(repeated_df, "entries")

    return union_all(map(materialize_pass, range(num_passes)))


def _assign_buckets(entries: DataFrame) -> DataFrame:
    """Return the documents indexed in or probing (``is_probe``) each ``bucket``, with their ``centrality``.

    A segment's first unit of probe budget looks up its subset in the subset index. The second looks up
    the subset in the deletion index, and its deletions in the subset index. A unit's cost is the total
    length of those posting lists, and each document skips its ``spare`` most expensive units. The second
    unit's cost includes that of the first, so the second is always skipped before the first.
    """
    counted_df = with_group_aggregates(
        entries,
        "signature",
        subsets="count_if(is_indexed AND NOT is_deletion)",
        deletions="count_if(is_indexed AND is_deletion)",
    )
    other_subsets_expr = "subsets - int(is_indexed AND NOT is_deletion)"
    # Unit 0 is the entry's own index posting, not a probe.
    units_expr = f"""stack(3,
        IF(is_indexed, 0, NULL), is_deletion, 0L, 0L,
        IF(is_deletion, 2, 1), false, {other_subsets_expr}, {other_subsets_expr},
        IF(has_neighbourhood AND NOT is_deletion, 2, NULL), true, deletions, deletions + {other_subsets_expr}
    ) AS (unit, among_deletions, matches, charge)"""
    cost_expr = (
        "sum(charge) OVER (PARTITION BY doc_id, is_indexed, segment, unit) AS cost"
    )
    cost_rank_expr = "dense_rank() OVER (PARTITION BY doc_id, is_indexed ORDER BY cost DESC, unit DESC, segment)"
    centrality_expr = (
        "sum(IF(is_indexed AND unit = 1, matches, 0)) OVER (PARTITION BY doc_id)"
    )
    posting_cols = aliased_columns(
        bucket="xxhash64(signature, among_deletions)", is_probe="unit > 0"
    )
    return (
        counted_df.selectExpr(
            "doc_id", "signature", "salt", "is_indexed", "segment", "spare", units_expr
        )
        .filter("unit = 0 OR unit > 0 AND charge > 0")
        .repartition("doc_id")
        .selectExpr("*", cost_expr)
        .select("*", *aliased_columns(place=cost_rank_expr, centrality=centrality_expr))
        .filter("unit = 0 OR matches > 0 AND place > spare")
        .select("doc_id", "salt", "centrality", *posting_cols)
    )
