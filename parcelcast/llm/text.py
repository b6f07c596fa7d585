"""Arrow and NumPy helpers that cut whole batches of texts into words inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from parcelcast.functions.hashing import random_bits

WHITE_SPACE = b" \t\n\v\f\r"

# Work on a batch takes a few dozen times its size in memory.
_BATCH_BYTES = 3 * 1024**2


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Just ``doc_id`` and ``text``, with null texts made empty."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")


def build_byte_mask(members: Iterable[int]) -> np.ndarray:
    """A table that says of each byte value whether it is a member."""
    return np.isin(np.arange(256), list(members))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def split_by_budget(sizes: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Cut items into consecutive runs that exceed ``budget`` by less than their last item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // budget, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with a bounded amount of ``text``. No text is cut."""
    for batch in batches:
        for start, end in split_by_budget(
            pc.binary_length(batch["text"]).to_numpy(), _BATCH_BYTES
        ):
            yield batch.slice(start, end - start)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the bounds of each text among them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


class TokenizedTexts(NamedTuple):
    """The words of some texts. Text ``i`` is ``vocabulary[codes[bounds[i] : bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between(
        cls, data: np.ndarray, cuts: np.ndarray, bounds: np.ndarray
    ) -> TokenizedTexts:
        """The words that lie between consecutive ``cuts`` of the bytes."""
        buffers = [None, pa.py_buffer(cuts), pa.py_buffer(data)]
        coded = pa.Array.from_buffers(
            pa.large_binary(), len(cuts) - 1, buffers
        ).dictionary_encode()
        return cls(coded.dictionary, coded.indices.to_numpy(), bounds)

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> TokenizedTexts:
        """The longest runs of bytes that hold none of the ASCII ``separators``."""
        data, text_bounds = to_utf8_buffer(texts)
        inside = (~build_byte_mask(separators)).take(data)
        after_gap = np.concatenate([[True], ~inside])
        after_gap[text_bounds] = True
        opens = inside & after_gap[:-1]
        letters = data[inside]
        cuts = np.append(np.flatnonzero(opens[inside]), len(letters))
        return cls.between(
            letters, cuts, np.searchsorted(np.flatnonzero(opens), text_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The number of the text that each word is in."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def vocabulary_hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word, the same in every task."""
        hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(hashes, np.uint64, len(self.vocabulary))

    def phrase_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """A hash of every run of ``width`` words, and how many each text has.

        A text with fewer words, but some, is one phrase.
        """
        word_hashes = np.append(
            self.vocabulary_hashes().take(self.codes), np.zeros(width, np.uint64)
        )
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        starts = ranges(self.bounds[:-1], counts)
        lengths = np.repeat(self.counts, counts)
        hashes = word_hashes.take(starts)
        for offset in range(1, width):
            extended = random_bits(hashes, word_hashes[offset:].take(starts))
            hashes = np.where(offset < lengths, extended, hashes)
        return hashes, counts
