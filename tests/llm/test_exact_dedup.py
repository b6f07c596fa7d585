"""Test exact deduplication against DuckDB and on rows that differ at only one comparison stage."""

from __future__ import annotations

from parcelcast.llm import queries, queries_sql, selection
from parcelcast.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import assert_matches_sql, assert_same_rows, write_table_like


def test_find_exact_duplicates_handles_edge_cases(spark, either_plan):
    expected = [
        *((doc_id, -4, 3, doc_id == -4) for doc_id in (7, 3, -4)),
        *((doc_id, doc_id, 1, True) for doc_id in (5, 6, 10, 11, None)),
        *((doc_id, 8, 2, doc_id == 8) for doc_id in (8, 9)),
        *[(12, 12, 3, True), (12, 12, 3, False), (2**40, 12, 3, False)],
    ]
    assert_same_rows(
        find_exact_duplicates(documents(spark, EDGE_CASE_ROWS)).drop("text_sha256"),
        expected,
    )


def test_full_hash_is_set_only_for_rows_sharing_length_and_prefix(spark, monkeypatch):
    # A one-word filter is saturated and passes nearly every row, as happens with very many IDs.
    monkeypatch.setattr(selection, "_FILTER_WORDS", 1)
    rows = [
        (1, "abcdX"),
        (2, "abcd Y"),
        (3, "zbcdX"),
        (4, "abcdXX"),
        *((n, "same") for n in range(5, 300)),
    ]
    groups_df = find_exact_duplicates(documents(spark, rows), prefix_length=4).filter(
        "doc_id < 6"
    )
    expected = [
        (1, 1, True),
        (2, 1, True),
        (3, 1, False),
        (4, 1, False),
        (5, 295, True),
    ]
    assert_same_rows(
        groups_df.selectExpr("doc_id", "group_size", "text_sha256 IS NOT NULL"),
        expected,
    )


def test_drop_exact_duplicates_keeps_one_row_per_text_and_all_columns(spark):
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, (None, "one"), (5, "another text under the same id")]
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"), zip([-4, 5, 5, 6, 8, 10, 11, 12, None])
    )


def test_query_matches_reference_sql(spark, data_dir, tmp_path):
    assert_matches_sql(
        queries.exact_copies(spark, data_dir), data_dir, queries_sql.EXACT_COPIES
    )
    write_table_like(
        data_dir,
        tmp_path,
        "documents",
        ({"doc_id": row[0], "text": row[1]} for row in EDGE_CASE_ROWS[:-1]),
    )
    assert_matches_sql(
        queries.exact_copies(spark, str(tmp_path)), tmp_path, queries_sql.EXACT_COPIES
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).count() == 0
