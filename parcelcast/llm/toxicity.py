"""Score documents for toxicity with a recurrent network trained on a size-limited labelled sample."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, coalesce, col, length, lit, xxhash64

from parcelcast.llm.text import lengths_to_offsets, select_id_and_text, split_batches
from parcelcast.llm.toxicity_model import (
    NetworkConfig,
    ToxicityModel,
    train,
    tokenize_words,
)
from parcelcast.sources.scratch import stored

TOXICITY_THRESHOLD = 0.5
# Number of n-gram hashes in the bottom-k sketches used to detect near-duplicates in the sample.
_SKETCH_SIZE = 16


@dataclass(frozen=True)
class SampleLimits:
    """Per-class limits on the ``documents`` and ``characters`` collected to the driver for training.

    Texts longer than ``longest_text`` characters are excluded from training but are still scored.
    """

    documents: int = 4000
    characters: int = 10_000_000
    longest_text: int = 50_000


@dataclass(frozen=True)
class ConstantModel:
    """Fallback model that always predicts the share of toxic labels, used when a class has no examples."""

    toxic_share: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        return np.full(len(texts), self.toxic_share)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_limits: SampleLimits = SampleLimits(),
    network: NetworkConfig = NetworkConfig(),
) -> ToxicityModel | ConstantModel:
    """Train a model on a sample of the documents in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Sampling uses a hash of the id, so it is independent of partitioning. Null labels, null ids and empty
    texts are excluded, and the sample is deduplicated. If either class has no examples, the returned
    model always predicts the share of toxic labels, or 0 if there are none.
    """
    texts = select_id_and_text(docs)
    doc_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("is_toxic"))
    )
    lengths = texts.groupBy("doc_id").agg(F.max(length("text")).alias("length"))
    valid_lengths = lengths.filter(col("length").between(1, sample_limits.longest_text))
    eligible_docs = stored(valid_lengths.join(doc_labels, "doc_id"), "labelled")
    toxic_share = eligible_docs.agg(avg(col("is_toxic").cast("int"))).first()[0] or 0.0

    sampled_labels = {}
    for is_toxic in (False, True):
        class_docs = eligible_docs.filter(col("is_toxic") == is_toxic)
        rows = class_docs.orderBy(xxhash64("doc_id", lit(network.seed))).take(
            sample_limits.documents
        )
        cumulative_lengths = accumulate(row.length for row in rows)
        sampled_labels |= {
            row.doc_id: is_toxic
            for row, total in zip(rows, cumulative_lengths)
            if total <= sample_limits.characters
        }
    sample_predicate = f"doc_id IN ({', '.join(map(str, sampled_labels)) or 'NULL'})"
    deduplicated_texts = (
        texts.filter(sample_predicate)
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    sample_table = deduplicated_texts.toArrow().sort_by("doc_id")
    is_toxic = np.array(
        [sampled_labels[doc_id] for doc_id in sample_table["doc_id"].to_pylist()], bool
    )
    return fit_on_sample(
        sample_table["text"].combine_chunks(), is_toxic, toxic_share, network
    )


def fit_on_sample(
    texts: pa.Array,
    is_toxic: np.ndarray,
    toxic_share: float,
    network: NetworkConfig = NetworkConfig(),
) -> ToxicityModel | ConstantModel:
    """Train on in-memory texts, first dropping near-duplicates so their words do not appear predictive."""
    seen_by_class, unique_indices = (set(), set()), []
    for index, sketch in enumerate(_iter_sketches(texts)):
        seen_hashes = seen_by_class[int(is_toxic[index])]
        if 4 * len(sketch & seen_hashes) < 3 * len(sketch):
            unique_indices.append(index)
        seen_hashes |= sketch
    if len(set(is_toxic[unique_indices])) < 2:
        return ConstantModel(toxic_share)
    return train(
        tokenize_words(texts.take(unique_indices)),
        is_toxic[unique_indices],
        toxic_share,
        network,
    )


def _iter_sketches(texts: pa.Array) -> Iterator[set[int]]:
    for batch in split_batches([pa.record_batch({"text": texts})]):
        hashes, counts = tokenize_words(batch["text"]).phrase_hashes(3)
        for start, end in pairwise(lengths_to_offsets(counts)):
            yield set(np.unique(hashes[start:end])[:_SKETCH_SIZE].tolist())


def score_toxicity(docs: DataFrame, model: ToxicityModel | ConstantModel) -> DataFrame:
    """Return each row's ``doc_id``, a ``score`` from 0 to 1, and ``predicted`` (1 if ``score >= 0.5``).

    The score depends only on the text, which is never truncated. Null texts and texts without words
    score 0. Every row is scored, including duplicates and null ids. Empty input produces no rows.
    """
    scored_docs = docs.select("doc_id", _score(docs, model).alias("score"))
    return scored_docs.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel | ConstantModel) -> DataFrame:
    """Return the rows that :func:`score_toxicity` predicts as non-toxic, with all columns and no shuffle."""
    return docs.filter(_score(docs, model) < TOXICITY_THRESHOLD)


def _score(docs: DataFrame, model: ToxicityModel | ConstantModel) -> Column:
    # Safe to broadcast: the model size is bounded by the training sample size.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})])
        batch_scores = [
            broadcast_model.value.scores(batch["text"]) for batch in batches
        ]
        return pa.array(np.concatenate([[], *batch_scores]))

    return toxicity(coalesce("text", lit("")))
