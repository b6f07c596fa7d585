"""Exact deduplication by progressive refinement: by length, then prefix hash, then full-text hash.

Texts are duplicates if they are identical after removing all ASCII whitespace.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    max_by,
    regexp_replace,
    sha2,
    struct,
)

from parcelcast.llm.selection import prefilter_by_ids, exclude_ids
from parcelcast.llm.text import select_id_and_text
from parcelcast.operators.lookup import Lookup
from parcelcast.sources.scratch import stored

_COARSE_KEYS = ["length", "prefix_hash"]


def strip_whitespace(text: Column | str) -> Column:
    """Remove all ASCII whitespace from the text."""
    return regexp_replace(coalesce(text, lit("")), r"[\x20\x09-\x0D]+", "")


def find_exact_duplicates(docs_df: DataFrame, *, prefix_length: int = 128) -> DataFrame:
    """Return each row's ``doc_id``, its duplicate group's ``keep_id`` and ``group_size``, and a ``kept`` flag.

    Each group keeps the row with the most code points in its original text, breaking ties by smallest id.
    Only rows with a non-unique length are grouped by the hash of their first ``prefix_length`` characters,
    and only those that also share that hash are re-read and hashed in full. ``text_sha256`` is null for
    all other rows. Text is never shuffled, and partial aggregation handles groups of any size.

    Null, empty and blank texts are all duplicates of each other. Among identical rows, exactly one is
    ``kept``. Null ids sort last. Empty input returns no rows.
    """
    texts_df = select_id_and_text(docs_df)
    coarse_keys_df = stored(
        _with_coarse_keys(texts_df, prefix_length).drop("content"), "coarse-keys"
    )
    same_length_df = (
        _find_duplicate_keys(coarse_keys_df, ["length"])
        .attach(coarse_keys_df, "inner")
        .drop("is_shared")
    )
    prefix_lookup = _find_duplicate_keys(same_length_df, _COARSE_KEYS)
    flagged_df = prefix_lookup.attach(coarse_keys_df)

    candidates_df = _with_coarse_keys(
        prefilter_by_ids(texts_df, flagged_df.filter("is_shared")), prefix_length
    )
    hashed_df = candidates_df.select(
        "doc_id", "chars", *_COARSE_KEYS, sha2("content", 256).alias("text_sha256")
    )
    unique_df = flagged_df.filter("is_shared IS NULL").selectExpr(
        "doc_id",
        "doc_id AS keep_id",
        "1L AS group_size",
        "true AS kept",
        "string(NULL) AS text_sha256",
    )
    return _group_by_full_hash(prefix_lookup.attach(hashed_df, "inner")).unionByName(
        unique_df
    )


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, with all their columns.

    Rows with a duplicate or null ``doc_id`` are distinguished by their text.
    """
    flagged_df = stored(find_exact_duplicates(docs_df), "verdicts")
    kept_df = exclude_ids(docs_df, flagged_df.filter("NOT kept"))
    is_ambiguous = (F.min("kept") != F.max("kept")).alias("is_split")
    ambiguous_ids_df = flagged_df.groupBy("doc_id").agg(is_ambiguous).filter("is_split")
    if not ambiguous_ids_df.count():
        return kept_df

    # At least one id has both kept and dropped rows, so resolve those by text hash.
    hash_status_df = flagged_df.groupBy("doc_id", "text_sha256").agg(
        F.max("kept").alias("stays")
    )
    dropped_df = hash_status_df.filter("NOT stays")
    text_hash = sha2(strip_whitespace("text"), 256)
    candidates_df = docs_df.join(
        ambiguous_ids_df,
        docs_df["doc_id"].eqNullSafe(ambiguous_ids_df["doc_id"]),
        "left_semi",
    ).join(
        dropped_df.selectExpr(
            "doc_id AS _lost_id", "text_sha256 AS _lost_digest"
        ).alias("lost"),
        docs_df["doc_id"].eqNullSafe(col("lost._lost_id"))
        & (text_hash == col("lost._lost_digest")),
        "left_anti",
    )
    longest_row = max_by(struct("*"), length(coalesce("text", lit("")))).alias("row")
    return kept_df.union(
        candidates_df.groupBy(text_hash).agg(longest_row).select("row.*")
    )


def _with_coarse_keys(texts_df: DataFrame, prefix_length: int) -> DataFrame:
    normalized_df = texts_df.select(
        "doc_id",
        length("text").alias("chars"),
        strip_whitespace("text").alias("content"),
    )
    return normalized_df.selectExpr(
        "*",
        "octet_length(content) AS length",
        f"xxhash64(left(content, {prefix_length})) AS prefix_hash",
    )


def _find_duplicate_keys(df: DataFrame, keys: list[str]) -> Lookup:
    """Return a lookup of the ``keys`` values that occur in more than one row."""
    duplicate_keys_df = df.groupBy(*keys).count().filter("count > 1")
    return Lookup.of(
        duplicate_keys_df.select(*keys, lit(True).alias("is_shared")), keys
    )


def _group_by_full_hash(candidates_df: DataFrame) -> DataFrame:
    # The row number breaks ties between identical rows. Materialize it so a retry cannot change it.
    rank_expr = "struct(-chars AS shortness, doc_id IS NULL AS is_unnamed, doc_id, row_number) AS rank"
    numbered_df = candidates_df.selectExpr(
        "*", "monotonically_increasing_id() AS row_number"
    )
    ranked_df = stored(numbered_df.selectExpr("text_sha256", rank_expr), "full-hashes")
    groups_df = ranked_df.groupBy("text_sha256").agg(
        F.min("rank").alias("best"), count("*").alias("group_size")
    )
    return (
        Lookup.of(groups_df, ["text_sha256"])
        .attach(ranked_df, "inner")
        .selectExpr(
            "rank.doc_id",
            "best.doc_id AS keep_id",
            "group_size",
            "rank <=> best AS kept",
            "text_sha256",
        )
    )
