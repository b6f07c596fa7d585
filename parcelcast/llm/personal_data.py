"""Detect PII using rules and context patterns bootstrapped from them (Agichtein and Gravano, 2000).

Rule matches are the seeds, and the words immediately before or after them are candidate patterns. A
pattern is trusted if most of its occurrences in the corpus are next to a known identifier. Trusted
patterns discover new identifiers, which in turn provide evidence for more patterns.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
)

from parcelcast.functions.sqltext import literal_list, aliased_columns
from parcelcast.llm import identifiers
from parcelcast.llm.text import TokenizedTexts, select_id_and_text, split_batches
from parcelcast.operators.lookup import Lookup
from parcelcast.sources.scratch import stored

_PATTERN_KEYS = ["side", "phrase"]
_CONTEXT_TYPE = pa.list_(pa.struct({"side": pa.string(), "phrase": pa.string()}))
_MENTIONS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "value": pa.string(),
            "cues": _CONTEXT_TYPE,
        }
    )
)
_MENTIONS_DDL = (
    "array<struct<kind string, start bigint, end bigint, value string, "
    "cues array<struct<side string, phrase string>>>>"
)
# Number of slots in the broadcast hash filter that selects which phrases to count.
_FILTER_SLOTS = 2**22
# Confidences never decrease, so they have converged once their sum grows by less than this.
_CONVERGENCE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for pattern bootstrapping.

    A pattern is trusted once it reaches ``least_confidence`` and occurs with at least ``least_support``
    distinct known identifiers. The confidence of discovered identifiers is multiplied by ``damping``,
    which limits semantic drift across ``iterations``.
    """

    iterations: int = 4
    least_confidence: float = 0.6
    least_support: int = 3
    damping: float = 0.9


class PiiResult(NamedTuple):
    """Each document's ``spans``, and each pattern's ``side``, ``phrase``, ``kind`` and ``confidence``."""

    documents: DataFrame
    patterns: DataFrame


def detect_pii(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> PiiResult:
    """Return each row's e-mail, IP address, card number and phone number spans, plus the learned patterns.

    A span has ``kind``, ``start`` and exclusive ``end`` in code points, ``confidence`` and ``by_rule``.
    Spans are ordered by start, then kind. Rule matches are always kept. A discovered identifier takes the
    kind of its highest-confidence pattern and is tagged wherever it occurs.

    A null or empty text has no spans. Every row gets its own result, including duplicates and rows with a
    null id. Duplicates do not increase a pattern's confidence. Empty input returns no rows.
    """
    texts = select_id_and_text(docs)
    # The row id is nondeterministic, so materialize it immediately to keep it stable across retries.
    row_id = monotonically_increasing_id().alias("row_number")
    mentions_col = arrow_udf(_extract_mentions, _MENTIONS_DDL)("text").alias("mentions")
    scanned_df = stored(texts.select(row_id, "doc_id", mentions_col), "mentions")
    mentions_df = scanned_df.select("row_number", inline("mentions"))
    known_identifiers, patterns_df = _propagate_scores(
        _build_pattern_graph(mentions_df, texts, config), mentions_df, config
    )

    rule_matches_df = mentions_df.filter("kind IS NOT NULL").selectExpr(
        "*", "1D AS confidence", "true AS by_rule"
    )
    discovered_df = known_identifiers.attach(
        mentions_df.filter("kind IS NULL").drop("kind"), "inner"
    )
    sort_key_sql = (
        f"start, array_position(array({literal_list(identifiers.PII_KINDS)}), kind)"
    )
    span_sql = "struct(kind, start, end, confidence, by_rule) AS span"
    spans_df = (
        rule_matches_df.unionByName(discovered_df.withColumn("by_rule", lit(False)))
        .groupBy("row_number")
        .agg(
            *aliased_columns(
                spans=f"array_sort(collect_list(struct({sort_key_sql}, {span_sql}))).span"
            )
        )
    )
    documents_df = scanned_df.join(spans_df, "row_number", "left").selectExpr(
        "doc_id", "nvl(spans, array()) AS spans"
    )
    return PiiResult(documents_df, patterns_df)


def _extract_mentions(texts: pa.Array) -> pa.Array:
    prefilter_mask = pc.match_substring_regex(
        texts, identifiers.PREFILTER_PATTERN
    ).to_pylist()
    mentions = [
        identifiers.mentions(text.as_py()) if matched else []
        for text, matched in zip(texts, prefilter_mask)
    ]
    return pa.array(mentions, _MENTIONS_TYPE)


def _build_pattern_graph(
    mentions_df: DataFrame, texts: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return one edge per co-occurring pattern and ``value``, with the pattern's ``chances``.

    ``chances`` is the pattern's occurrence count in the corpus, excluding occurrences that repeat a value.
    """
    cooccurrences_df = (
        mentions_df.select("value", inline("cues"))
        .groupBy(*_PATTERN_KEYS, "value")
        .count()
    )
    edges_df = stored(cooccurrences_df, "pattern-edges")
    stats_df = edges_df.groupBy(*_PATTERN_KEYS).agg(
        *aliased_columns(n_values="count(1)", repeats="sum(count - 1)")
    )
    supported_df = stats_df.filter(col("n_values") >= config.least_support)
    patterns_df = stored(
        supported_df.withColumn("hash", arrow_udf(_hash_phrases, "bigint")("phrase")),
        "patterns",
    )
    occurrences_df = patterns_df.join(
        _count_phrase_occurrences(texts, patterns_df), "hash"
    ).selectExpr(*_PATTERN_KEYS, "greatest(occurrences - repeats, n_values) AS chances")
    return stored(
        Lookup.of(occurrences_df, _PATTERN_KEYS).attach(
            edges_df.drop("count"), "inner"
        ),
        "pattern-graph",
    )


def _hash_phrases(phrases: pa.Array) -> pa.Array:
    return pa.array(
        TokenizedTexts.of(phrases)
        .phrase_hashes(identifiers.CONTEXT_WORDS)[0]
        .view(np.int64)
    )


def _count_phrase_occurrences(texts: DataFrame, patterns_df: DataFrame) -> DataFrame:
    """Count corpus occurrences of the pattern phrases. The result includes a few hash filter false positives."""
    hash_filter = np.zeros(_FILTER_SLOTS, bool)
    hash_filter[
        patterns_df.select(pmod("hash", _FILTER_SLOTS))
        .distinct()
        .toArrow()[0]
        .to_numpy()
    ] = True
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(hash_filter)

    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = TokenizedTexts.of(pc.ascii_lower(batch["text"]))
            for ngram_size in range(1, identifiers.CONTEXT_WORDS + 1):
                hashes, counts = words.phrase_hashes(ngram_size)
                hashes = hashes.view(np.int64)[
                    np.repeat(words.counts >= ngram_size, counts)
                ]
                unique_hashes, frequencies = np.unique_counts(
                    hashes[broadcast_filter.value[hashes & (_FILTER_SLOTS - 1)]]
                )
                yield pa.record_batch({"hash": unique_hashes, "times": frequencies})

    partial_counts_df = texts.select("text").mapInArrow(
        count_phrases, "hash bigint, times bigint"
    )
    return partial_counts_df.groupBy("hash").agg(F.sum("times").alias("occurrences"))


def _propagate_scores(
    graph_df: DataFrame, mentions_df: DataFrame, config: BootstrapConfig
) -> tuple[Lookup, DataFrame]:
    """Alternately score patterns and identifiers from each other until convergence or the iteration limit."""
    seeds_df = (
        mentions_df.filter("kind IS NOT NULL")
        .groupBy("value")
        .agg(*aliased_columns(kind="min(kind)", confidence="1D"))
    )
    known_identifiers = seed_identifiers = Lookup.of(seeds_df, ["value"])
    best_kind_sql = "max(struct(confidence, kind)).kind"
    total_confidence = 0.0
    for _ in range(max(1, config.iterations)):
        scored_df = (
            known_identifiers.attach(graph_df, "inner")
            .groupBy(*_PATTERN_KEYS, "kind")
            .agg(
                *aliased_columns(
                    support="count(1)",
                    confidence="sum(confidence) / (max(chances) + 1)",
                )
            )
            .groupBy(*_PATTERN_KEYS)
            .agg(
                *aliased_columns(
                    kind=best_kind_sql,
                    support="sum(support)",
                    confidence="sum(confidence)",
                )
            )
            .filter(
                f"support >= {config.least_support} AND confidence >= {config.least_confidence}"
            )
        )
        trusted_patterns = Lookup.of(scored_df.drop("support"), _PATTERN_KEYS)
        previous_total = total_confidence
        total_confidence = (
            trusted_patterns.table.agg(F.sum("confidence")).first()[0] or 0.0
        )
        if total_confidence - previous_total < _CONVERGENCE_TOLERANCE:
            break
        noisy_or_sql = f"{config.damping} * (1 - exp(sum(log1p(-confidence))))"
        matched_df = (
            trusted_patterns.attach(graph_df, "inner")
            .groupBy("value")
            .agg(*aliased_columns(kind=best_kind_sql, confidence=noisy_or_sql))
        )
        discovered_df = matched_df.join(seed_identifiers.table, "value", "left_anti")
        known_identifiers = Lookup.of(
            seed_identifiers.table.unionByName(discovered_df), ["value"]
        )
    return known_identifiers, trusted_patterns.table
