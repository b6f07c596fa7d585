"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations, pairwise

import pytest

from parcelcast.llm import jaccard, queries, queries_sql, verification
from parcelcast.llm.components import connected_components
from parcelcast.llm.jaccard import drop_near_duplicates, find_near_duplicates
from parcelcast.llm.segments import SimilarityConfig
from parcelcast.operators.reshape import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text
from tests.support import assert_matches_sql, assert_same_rows


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        components |= dict.fromkeys(merged := components[src] | components[dst], merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text, *_ in (row for row in rows if row[0] is not None):
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            " ".join(words[start : start + shingle_size]) for start in starts
        }
    edges = [
        (id_a, id_b)
        for (id_a, set_a), (id_b, set_b) in combinations(shingles.items(), 2)
        if (overlap := len(set_a & set_b))
        and 100 * overlap >= threshold_pct * (len(set_a) + len(set_b) - overlap)
    ]
    components = reference_connected_components(shingles, edges)
    return [
        (row[0], len(shingles.get(row[0], ())), components.get(row[0])) for row in rows
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = [f"new{rng.random()}"][
            : rng.randrange(2)
        ]
    return " ".join(words)


def make_borderline_corpus(shingle_size: int, threshold_pct: int) -> list[tuple]:
    """Generate pairs of varying size on both sides of the threshold, transitive chains and a shared passage."""
    rng = random.Random(threshold_pct)
    texts = []
    shared_passage = random_text(4, 60)
    for size in range(1, 130):
        words = random_text(1000 + size, size + shingle_size - 1).split()
        overlap = -(-size * threshold_pct // 100) - (size % 3 == 0)
        texts += [" ".join(words), " ".join(words[: overlap + shingle_size - 1])]
        base_text = random_text(2000 + size, 3 * size)
        texts += [
            base_text,
            apply_random_edits(
                base_text,
                1 + 3 * size * (100 - threshold_pct) // (110 * shingle_size),
                rng,
            ),
        ]
    for step in range(12):
        texts.append(" ".join(random_text(5, 200).split()[4 * step : 4 * step + 100]))
    texts += [f"{shared_passage} {random_text(3000 + n, n % 12)}" for n in range(80)]
    texts += [apply_random_edits(random_text(6, 90), n % 6, rng) for n in range(150)]
    return list(zip(rng.sample(range(100, 10**6), len(texts)), texts))


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (1, 55)])
def test_clusters_match_brute_force(spark, monkeypatch, width, percent):
    monkeypatch.setattr(verification, "_BLOCK_BYTES", 40_000)
    rows = [*EDGE_CASE_ROWS, *make_borderline_corpus(width, percent)]
    expected = brute_force_clusters(rows, width, percent)
    assert len(rows) // 4 < len({row[2] for row in expected}) < len(rows) - 100
    assert_same_rows(
        find_near_duplicates(documents(spark, rows), SimilarityConfig(width, percent)),
        expected,
    )


def test_drop_near_duplicates_keeps_smallest_id_and_all_columns(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"), zip([7, 3, -4, 5, 8, 9, 10, 11, 12, 12, None])
    )


def test_connected_components_handles_long_paths_and_star_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(200), 200)
    edges = [
        *pairwise(path),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
        (3, path[0]),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        create_local_df(spark, edges, "doc_id bigint, other_id bigint")
    )
    assert_same_rows(
        components_df, [pair for pair in expected.items() if pair[0] != pair[1]]
    )


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.similar_documents(spark, data_dir),
        data_dir,
        queries_sql.SIMILAR_DOCUMENTS,
    )


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_two_pass_shuffle_gives_same_clusters_and_enables_shuffle_cleanup(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "_ENTRIES_AT_ONCE", 0)
    monkeypatch.setattr(jaccard, "_ENTRIES_PER_TASK", 20)
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_stored = jaccard.stored
    calls = []

    def stored_spy(rows, label):
        calls.append((label, spark.conf.get(cleanup_key)))
        return original_stored(rows, label)

    monkeypatch.setattr(jaccard, "stored", stored_spy)
    rows = [*EDGE_CASE_ROWS, *make_borderline_corpus(5, 80)]
    assert_same_rows(
        find_near_duplicates(documents(spark, rows)), brute_force_clusters(rows, 5, 80)
    )
    assert (
        calls.count(("entries", "true")) == 2 and spark.conf.get(cleanup_key) == "false"
    )
