"""Exact histogram of document token counts, with truncation statistics and quantiles derived from it."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit

from parcelcast.llm.text import select_id_and_text
from parcelcast.llm.tokens import EncodedBatch, Encoding
from parcelcast.operators.ordering import running_sums, tally_values


def length_histogram(docs: DataFrame, encoding: Encoding) -> DataFrame:
    """Return one row per distinct token count ``n_tokens``, with cumulative sums in descending order.

    ``documents`` counts documents of exactly that length; ``documents_at_least`` and ``tokens_at_least``
    also include longer ones. ``truncated_tokens`` is the number of tokens left after truncating every
    document to that length. ``total_tokens`` and ``total_documents`` are corpus totals. Each task
    pre-aggregates its partition and emits only a partial histogram.

    Every row is counted, including duplicates and null ids. A null or empty text contains only the
    end-of-document token, if one is configured. Empty input produces no rows.
    """

    def count_lengths(batches: Iterator[EncodedBatch]) -> Iterator[pa.RecordBatch]:
        length_counts = Counter(
            length for batch in batches for length in np.diff(batch.bounds).tolist()
        )
        if length_counts:
            yield pa.record_batch(
                {
                    "n_tokens": list(length_counts),
                    "documents": list(length_counts.values()),
                }
            )

    partial_histograms = encoding.map_ids(
        select_id_and_text(docs), count_lengths, "n_tokens bigint, documents bigint"
    )
    agg_exprs = {"documents": "sum(documents)", "tokens": "sum(documents * n_tokens)"}
    histogram = tally_values(partial_histograms, [], "n_tokens", agg_exprs)
    return running_sums(
        histogram, [], "n_tokens", list(agg_exprs), descending=True
    ).selectExpr(
        "n_tokens",
        "documents",
        "documents_running AS documents_at_least",
        "tokens_running AS tokens_at_least",
        "tokens_total - tokens_running + n_tokens * documents_running AS truncated_tokens",
        "documents_total AS total_documents",
        "tokens_total AS total_tokens",
    )


def compute_truncation_stats(
    histogram: DataFrame, context_limits: Sequence[int]
) -> DataFrame:
    """Return ``documents_cut``, ``tokens_kept`` and ``tokens_lost`` when truncating to each ``context_limit``."""
    limit_col = explode(lit(sorted(set(context_limits))).cast("array<bigint>")).alias(
        "context_limit"
    )
    over_limit_template = "max(IF(n_tokens > context_limit, {}_at_least, 0))"
    tokens_lost_expr = f"{over_limit_template.format('tokens')} - context_limit * {over_limit_template.format('documents')}"
    return (
        histogram.select("*", limit_col)
        .groupBy("context_limit")
        .agg(
            expr(over_limit_template.format("documents")).alias("documents_cut"),
            expr(f"max(total_tokens) - ({tokens_lost_expr})").alias("tokens_kept"),
            expr(tokens_lost_expr).alias("tokens_lost"),
        )
    )


def length_quantiles(histogram: DataFrame, levels: Sequence[float]) -> DataFrame:
    """Return, per quantile ``level``, the smallest ``n_tokens`` whose cumulative document share reaches it."""
    # Use decimals to avoid floating-point error: with doubles, 0.07 * 100 is greater than 7.
    decimal_levels = array(*(lit(Decimal(str(level))) for level in levels))
    return (
        histogram.select("*", explode(decimal_levels).alias("level"))
        .filter(
            "total_documents - documents_at_least + documents >= level * total_documents"
        )
        .groupBy(col("level").cast("double").alias("level"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
