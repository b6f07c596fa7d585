"""Toxicity classifier: subword features, sliding-window score aggregation, and training."""

from __future__ import annotations

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from parcelcast.functions.hashing import random_bits
from parcelcast.llm.recurrent import (
    Parameters,
    TrainingPass,
    init_parameters,
    sigmoid,
    predict_windows,
)
from parcelcast.llm.text import (
    WHITE_SPACE,
    TokenizedTexts,
    lengths_to_offsets,
    ranges,
    to_utf8_buffer,
)

_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
# Character features use a word's leading and trailing bytes, individually and as affixes of these lengths.
_HEAD_BYTES, _TAIL_BYTES = 8, 4
_PREFIXES, _SUFFIXES = (3, 4, 5, 6, 7, 8), (3, 4)
_EMBEDDING_SIZE = 4
# Words that occur in fewer training documents share the out-of-vocabulary embedding.
_MIN_DOCUMENT_FREQUENCY = 20
# Learning rate multiplier for the embeddings, kept low because they could overfit the training sample.
_EMBEDDING_LEARNING_RATE = 0.02
# Only the top-k window scores are summed, so that length alone cannot get a text classified as toxic.
_TOP_K_WINDOWS = 12
# Added to that sum as a lower bound, so that its logarithm does not reward ever lower window scores.
_FLOOR = 0.05


@dataclass(frozen=True)
class NetworkConfig:
    """Architecture and training hyperparameters. Windows of ``window_words`` words overlap by half."""

    window_words: int = 32
    state_size: int = 16
    steps: int = 300
    documents_per_step: int = 16
    learning_rate: float = 0.02
    seed: int = 42


class _SubwordFeatures(NamedTuple):
    """Features per distinct word: word and affix hashes, and a position-specific embedding index per byte."""

    keys: np.ndarray
    characters: np.ndarray

    @classmethod
    def of(cls, words: TokenizedTexts) -> _SubwordFeatures:
        data, offsets = to_utf8_buffer(words.vocabulary)
        starts = offsets[:-1, None]
        ends = offsets[1:, None]
        positions = np.hstack(
            [starts + np.arange(_HEAD_BYTES), ends - 1 - np.arange(_TAIL_BYTES)]
        )
        word_bytes = np.append(data, np.uint8(0))[
            np.where((positions >= starts) & (positions < ends), positions, -1)
        ]
        head = word_bytes[:, :_HEAD_BYTES].copy().view("<u8")
        tail = word_bytes[:, _HEAD_BYTES:].copy().view("<u4")
        affixes = [head & (256**n - 1) for n in _PREFIXES] + [
            tail & (256**n - 1) for n in _SUFFIXES
        ]
        raw_keys = np.hstack([words.vocabulary_hashes()[:, None], *affixes])
        char_ids = word_bytes + 256 * np.arange(word_bytes.shape[1], dtype=np.int16)
        return cls(random_bits(raw_keys, np.arange(raw_keys.shape[1])), char_ids)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network with its embedding vocabulary and the log-count ratios of words and affixes."""

    window_words: int
    parameters: Parameters
    embedded_words: pd.Index
    evidence: pd.Series

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxicity probability, scoring all its windows; 0 for a text without words."""
        words = tokenize_words(texts)
        keys, char_ids = _SubwordFeatures.of(words)
        log_ratios = (
            self.evidence.reindex(keys.ravel(), fill_value=0)
            .to_numpy()
            .reshape(keys.shape)
        )
        word_ids = 1 + self.embedded_words.get_indexer(keys[:, 0])
        inputs = _build_input_features(self.parameters, word_ids, char_ids, log_ratios)
        positions, text_ids = _build_sliding_windows(words.counts, self.window_words)
        outputs = predict_windows(
            self.parameters, inputs, np.append(words.codes, -1)[positions]
        )
        is_top_k = _top_window_mask(outputs, text_ids)
        probs, _ = _aggregate_window_scores(
            self.parameters, outputs[is_top_k], text_ids[is_top_k], len(texts)
        )
        return probs * (words.counts > 0)


def tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase the texts and split them into words on ASCII whitespace and punctuation."""
    return TokenizedTexts.of(pc.utf8_lower(texts), _SEPARATORS)


def train(
    words: TokenizedTexts,
    is_toxic: np.ndarray,
    toxic_fraction: float,
    config: NetworkConfig,
) -> ToxicityModel:
    """Train the network with Adam, weighting the two classes so that ``toxic_fraction`` is the toxic prior.

    Besides its embeddings, each word has log-count ratio features: how much more often it and its affixes
    occur in toxic documents (Wang and Manning, 2012). Training uses leave-one-out counts that exclude the
    current document, so the network learns how reliable these features are on unseen text.
    """
    rng, (keys, char_ids) = np.random.default_rng(config.seed), _SubwordFeatures.of(
        words
    )
    counts = np.stack(
        [_count_documents_by_class(words, column, is_toxic) for column in keys.T],
        axis=1,
    )
    class_sizes = np.bincount(is_toxic)
    embedded_words = pd.Index(
        keys[counts[:, 0].sum(axis=1) >= _MIN_DOCUMENT_FREQUENCY, 0]
    )
    word_ids = 1 + embedded_words.get_indexer(keys[:, 0])
    parameters = init_parameters(
        2 * _EMBEDDING_SIZE + keys.shape[1] + 1, config.state_size, rng
    ) | {
        "words": np.zeros((len(embedded_words) + 1, _EMBEDDING_SIZE), "f"),
        "characters": np.zeros((256 * char_ids.shape[1], _EMBEDDING_SIZE), "f"),
        "verdict": np.array([-4, 3, 0], "f"),
    }
    optimizer = _AdamOptimizer(parameters)
    docs_by_class = [np.flatnonzero(~is_toxic), np.flatnonzero(is_toxic)]

    for step in range(config.steps):
        batch_docs = np.concatenate(
            [rng.choice(docs, config.documents_per_step // 2) for docs in docs_by_class]
        )
        lengths = words.counts[batch_docs]
        labels = is_toxic[batch_docs]
        codes = words.codes[ranges(words.bounds[batch_docs], lengths)]
        held_out = np.repeat(np.column_stack([~labels, labels]), lengths, axis=0)
        features = (
            word_ids[codes],
            char_ids[codes],
            _log_ratio_lower_bound(counts[codes] - held_out[:, None], class_sizes),
        )
        weights = np.where(labels, toxic_fraction, 1 - toxic_fraction)
        grads = _compute_gradients(
            parameters,
            features,
            _build_sliding_windows(lengths, config.window_words),
            labels,
            weights,
        )
        optimizer.step(grads, config.learning_rate * (1 - step / config.steps))

    log_ratios = _log_ratio_lower_bound(counts, class_sizes)
    informative_keys, first_indices = np.unique(keys[log_ratios > 0], return_index=True)
    log_ratio_by_key = pd.Series(
        log_ratios[log_ratios > 0][first_indices], informative_keys
    )
    return ToxicityModel(
        config.window_words, parameters, embedded_words, log_ratio_by_key
    )


def _count_documents_by_class(
    words: TokenizedTexts, keys: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """For each distinct word, count the clean and the toxic documents that contain its key."""
    key_codes, unique_keys = pd.factorize(keys)
    pairs = np.sort(words.owners * len(unique_keys) + key_codes[words.codes])
    doc_ids, key_ids = np.divmod(
        pairs[np.diff(pairs, prepend=-1) > 0], len(unique_keys)
    )
    counts = np.bincount(
        2 * key_ids + is_toxic[doc_ids], minlength=2 * len(unique_keys)
    )
    return counts.astype("f").reshape(-1, 2)[key_codes]


def _log_ratio_lower_bound(counts: np.ndarray, class_sizes: np.ndarray) -> np.ndarray:
    """Return a lower confidence bound on the log ratio of toxic to clean document frequency.

    The result is 0 if the bound is negative or there are too few toxic documents.
    """
    clean = counts[..., 0] + 0.5
    toxic = counts[..., 1] + 0.5
    log_ratio = np.log(toxic / clean * float(class_sizes[0] / class_sizes[1]))
    return np.maximum(log_ratio - 2 * np.sqrt(1 / toxic + 1 / (clean + 1)), 0) * (
        toxic > 2
    )


def _build_input_features(
    parameters: Parameters,
    word_ids: np.ndarray,
    char_ids: np.ndarray,
    log_ratios: np.ndarray,
) -> np.ndarray:
    char_embeddings = sum(
        parameters["characters"].take(column, axis=0) for column in char_ids.T
    )
    return np.hstack(
        [
            parameters["words"][word_ids],
            char_embeddings,
            log_ratios,
            np.ones((len(log_ratios), 1), "f"),
        ]
    )


def _build_sliding_windows(
    lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word positions of half-overlapping windows, one column each, and each window's text index."""
    stride = width // 2
    window_counts = np.maximum(-((stride - lengths) // stride), lengths > 0)
    text_ids = np.repeat(np.arange(len(lengths)), window_counts)
    positions = stride * ranges(0, window_counts) + np.arange(width)[:, None]
    return (
        np.where(
            positions < lengths[text_ids],
            lengths_to_offsets(lengths)[text_ids] + positions,
            -1,
        ),
        text_ids,
    )


def _top_window_mask(outputs: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return a mask that selects each text's top-k windows by output."""
    ranks = np.empty(len(outputs), int)
    ranks[np.lexsort((-outputs, text_ids))] = ranges(0, np.bincount(text_ids))
    return ranks < _TOP_K_WINDOWS


def _aggregate_window_scores(
    parameters: Parameters, outputs: np.ndarray, text_ids: np.ndarray, text_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's toxicity probability and the sum of window scores it is derived from.

    Softplus keeps the scores non-negative, so a clean window cannot cancel out a toxic one.
    """
    shift, gain, bias = parameters["verdict"]
    totals = _FLOOR + np.bincount(
        text_ids, np.logaddexp(0, outputs + shift), text_count
    )
    return sigmoid(gain * np.log(totals) + bias), totals


def _compute_gradients(
    parameters: Parameters,
    features: tuple,
    windows: tuple,
    labels: np.ndarray,
    weights: np.ndarray,
) -> Parameters:
    """Compute the gradients of the weighted log loss for a batch of documents."""
    (word_ids, char_ids, _), (positions, text_ids) = features, windows
    forward = TrainingPass(
        parameters, _build_input_features(parameters, *features), positions
    )
    is_top_k = _top_window_mask(forward.outputs, text_ids)
    probs, totals = _aggregate_window_scores(
        parameters, forward.outputs[is_top_k], text_ids[is_top_k], len(labels)
    )
    (shift, gain, _), errors = parameters["verdict"], weights * (probs - labels)
    output_grads = (
        is_top_k * (gain * errors / totals)[text_ids] * sigmoid(forward.outputs + shift)
    )

    grads, input_grads = forward.gradients(output_grads.astype("f"))
    grads["verdict"] = np.array(
        [output_grads.sum(), errors @ np.log(totals), errors.sum()]
    )
    word_grads, char_grads = np.split(input_grads.T[: 2 * _EMBEDDING_SIZE], 2)
    embeddings = (
        ("words", word_ids[:, None], word_grads),
        ("characters", char_ids, char_grads),
    )
    for name, ids, embedding_grads in embeddings:
        sums = [
            np.bincount(ids.ravel(), g.repeat(ids.shape[1]), len(parameters[name]))
            for g in embedding_grads
        ]
        grads[name] = np.column_stack(sums)
    return grads


class _AdamOptimizer:
    """Adam optimizer that updates parameters in place (Kingma and Ba, 2015)."""

    def __init__(self, parameters: Parameters):
        self.parameters, self.count = parameters, 0
        self.moments = {
            name: np.zeros((2, *values.shape)) for name, values in parameters.items()
        }

    def step(self, grads: Parameters, learning_rate: float) -> None:
        self.count += 1
        for name, (first_moment, second_moment) in self.moments.items():
            first_moment += 0.1 * (grads[name] - first_moment)
            second_moment += 0.01 * (grads[name] ** 2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**self.count)
                / (np.sqrt(second_moment / (1 - 0.99**self.count)) + 1e-8)
            )
            self.parameters[name] -= (
                learning_rate
                * update
                * (_EMBEDDING_LEARNING_RATE if name in ("words", "characters") else 1)
            )
