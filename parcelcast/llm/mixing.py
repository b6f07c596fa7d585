"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), using only built-in functions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    expr,
    inline,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from parcelcast.operators.lookup import Lookup, join_groups
from parcelcast.operators.ordering import (
    SLICE_COLUMN,
    number_rows,
    running_sums,
    tally_values,
)
from parcelcast.session import get_shuffle_parallelism
from parcelcast.sources.scratch import stored


@dataclass(frozen=True)
class MixtureConfig:
    """Settings that determine the target word count of each source.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence assigned
    round-robin to the sources in code point order, nulls last. The total budget is ``share`` times the
    corpus word count, split by weight. Each target is capped at ``max_repeats`` times the source's size,
    and the excess is redistributed to the other sources by weight.

    ``preference`` is a SQL expression over a document's ``size``. The probability of sampling an extra
    copy is proportional to it. The default downweights fragments and only slightly favours long texts.
    """

    weights: Sequence[float] | Mapping[str | None, float] = (1, 2, 3)
    share: float = 1.0
    max_repeats: int = 3
    preference: str = "log1p(size)"
    seed: int = 42


def compute_source_mix(
    docs: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns one row per input row: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (the
    sampled word count) and ``copies``.

    Every document first gets one copy for each full pass over its source that fits in the target. To fill
    the remainder, documents are ranked by random odds divided by inclusion odds, and each source takes the
    prefix whose word count is closest. A source therefore misses its target by at most half a document.
    Random values are hashes of ``doc_id``, so reruns are deterministic. Each source is ranked in slices.

    A null source is treated as a separate source. Null and blank texts have size 0, and a source with no
    words has target 0. Rows with the same id, including null, get the same random value. Empty input
    returns no rows.
    """
    sizes_df = stored(docs.select(*_size_columns()), "sizes")
    return _with_copy_counts(
        sizes_df, _build_sampling_plan(sizes_df, config), config
    ).selectExpr(
        "doc_id", "size", "source_size", "target", "copies * size AS taken", "copies"
    )


def resample_documents(
    docs: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Repeat each row of ``docs`` by the number of copies that :func:`compute_source_mix` assigns it."""
    plan = _build_sampling_plan(stored(docs.select(*_size_columns()), "sizes"), config)
    copies_df = _with_copy_counts(
        docs.select(*_size_columns(), struct("*").alias("row")), plan, config
    )
    return copies_df.select(inline(array_repeat("row", col("copies"))))


def _size_columns() -> list[Column]:
    word_count = regexp_count(coalesce("text", lit("")), lit(r"[^\x20\x09-\x0D]+"))
    return [col("doc_id"), col("source"), word_count.cast("long").alias("size")]


def _with_copy_counts(
    sizes_df: DataFrame, plan: Lookup, config: MixtureConfig
) -> DataFrame:
    is_sampled = coalesce(_pareto_rank(config) <= col("last_rank"), lit(False))
    return plan.attach(sizes_df).withColumn(
        "copies", col("certain") + is_sampled.cast("int")
    )


def _pareto_rank(config: MixtureConfig) -> Column:
    """Return random odds divided by inclusion odds, or null if the document cannot be sampled."""
    uniform = (
        shiftrightunsigned(xxhash64("doc_id", lit(config.seed)), 12) + 0.5
    ) / 2.0**52
    probability = least(col("chance_scale") * expr(config.preference), lit(1.0))
    return when(
        col("size") > 0,
        try_divide(uniform * (1 - probability), (1 - uniform) * probability),
    )


def _build_sampling_plan(sizes_df: DataFrame, config: MixtureConfig) -> Lookup:
    """Compute each source's target, guaranteed copies (``certain``) and extra-copy cutoff (``last_rank``)."""
    sources_df = sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.sum(col("size") * expr(config.preference)).alias("mass"),
    )
    targets_df = _with_targets(
        _with_weights(sources_df, config.weights), config
    ).selectExpr(
        "source",
        "source_size",
        "target",
        "int(coalesce(try_divide(target, source_size), 0)) AS certain",
        "target - certain * source_size AS remainder",
        # Scale the probabilities so that the sample's expected word count equals the remainder.
        "coalesce(try_divide(remainder, mass), 0D) AS chance_scale",
    )
    quotas = Lookup.of(targets_df, ["source"])
    ranked_df = (
        quotas.attach(sizes_df)
        .withColumn("rank", _pareto_rank(config))
        .dropna(subset="rank")
    )
    # Map the rank back to the random value of a document with average inclusion probability. This is
    # monotonic in the rank and roughly uniform, so it splits every source into evenly sized slices.
    quantile_sql = "1 - 1 / (1 + rank * remainder / (source_size - remainder))"
    sliced_df = ranked_df.selectExpr(
        "*",
        f"int({4 * get_shuffle_parallelism(sizes_df.sparkSession)} * ({quantile_sql})) AS {SLICE_COLUMN}",
    )
    group_keys = ["source", "remainder"]
    rank_totals_df = tally_values(
        sliced_df, [*group_keys, SLICE_COLUMN], "rank", {"words": "sum(size)"}
    )
    sample_df = running_sums(rank_totals_df, group_keys, "rank", ["words"]).filter(
        "words_running - words / 2 <= remainder"
    )
    cutoffs_df = sample_df.groupBy("source").agg(F.max("rank").alias("last_rank"))
    return Lookup.of(join_groups(quotas.table, cutoffs_df, ["source"]), ["source"])


def _with_weights(
    sources_df: DataFrame, weights: Sequence[float] | Mapping[str | None, float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            when(col("source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        return stored(
            sources_df.withColumn("weight", coalesce(*cases, lit(0.0))), "sources"
        )
    numbered_df, _ = number_rows(sources_df, [asc_nulls_last("source")], "place")
    weight_array = lit([float(weight) for weight in weights])
    return numbered_df.withColumn("weight", weight_array[col("place") % len(weights)])


def _with_targets(sources_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add each source's ``target`` by water-filling: its weight times a shared level, up to its cap.

    Sources reach their caps in ascending order of cap / weight. Assuming that all sources before a given
    one are capped yields a candidate level for the rest. The true level is the largest candidate.
    """
    caps_df = sources_df.selectExpr(
        "*", f"{config.max_repeats} * double(source_size) AS cap"
    )
    word_budget = config.share * (sources_df.agg(F.sum("source_size")).first()[0] or 0)
    weighted_df = caps_df.filter("weight > 0").selectExpr(
        "cap / weight AS limit", "cap", "weight"
    )
    limit_totals_df = tally_values(
        weighted_df, [], "limit", {"cap": "sum(cap)", "weight": "sum(weight)"}
    )
    suffix_sums_df = running_sums(
        limit_totals_df, [], "limit", ["cap", "weight"], descending=True
    )
    candidate_level = (word_budget - (col("cap_total") - col("cap_running"))) / col(
        "weight_running"
    )
    level = suffix_sums_df.agg(F.max(candidate_level)).first()[0] or 0.0
    return caps_df.withColumn("target", least("cap", level * col("weight")))
