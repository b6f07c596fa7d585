"""Signatures of shingle sets under a partition of the universe (Deng, Li, Wen and Feng, 2015).

Two similar sets differ in at most H shingles. Hash all shingles into segments, and give each segment an
allowance of 0, 1 or 2 so that the allowances sum to H + 1. By the pigeonhole principle some segment has
fewer differences than its allowance: the two subsets there are equal, or equal after one deletion.
Sets of about the same size form a band, and share the number of segments.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parcelcast.functions.hashing import random_bits
from parcelcast.llm.text import (
    TokenizedTexts,
    lengths_to_offsets,
    ranges,
    split_batches,
)

# ``n_shingles`` is set on one entry per document and is 0 on the others.
ENTRY_SCHEMA = "signature bigint, doc_id bigint, details bigint, n_shingles bigint"
# What ``details`` packs into one number to keep the largest shuffle narrow.
DETAIL_FIELDS = {
    "is_indexed": "getbit(details, 0) = 1",
    "is_deletion": "getbit(details, 1) = 1",
    "has_neighbourhood": "getbit(details, 2) = 1",
    "segment": "int(shiftright(details % 4294967296, 3))",
    "spare": "int(shiftright(details, 32))",
}

_BAND_RATIO = 1.5
# A neighbourhood costs an entry per shingle, so only the first few segments of a band have them.
_MIN_NEIGHBOURHOODS = 4
_SEGMENTS_PER_NEIGHBOURHOOD = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are similar if their sets of ``shingle_words``-word shingles overlap by ``percent`` or more.

    Words are runs without ASCII white space, with A to Z in lower case. A shorter text is one shingle.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the percentage must be from 1 to 100."
            )

    def shingles(self, text: str) -> set[tuple[bytes, ...]]:
        """A text's set, without any hashing."""
        words = text.encode().lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def holds(self, common, size, other_size):
        """Whether non-empty sets of these sizes, with so many shingles in common, are similar."""
        return 100 * common >= self.percent * (size + other_size - common)

    def most_differences(self, size, other_size):
        """In how many shingles similar sets of these sizes can differ."""
        return (100 - self.percent) * (size + other_size) // (100 + self.percent)


def index_entries(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """In a task: the signatures of each document's segment subsets and of their one-deletion neighbours.

    A document is indexed in its own band. It looks only for partners that are no larger, which are in
    that band or the one below.
    """
    band_tops = [0, 8]
    while band_tops[-1] < 2**31:
        band_tops.append(
            int((band_tops[-1] + 1) * max(_BAND_RATIO, 100 / similarity.percent))
        )
    band_tops = np.array(band_tops)

    for batch in split_batches(batches):
        shingles, sizes = _hash_shingles(batch["text"], similarity.shingle_words)
        bands = np.searchsorted(band_tops, sizes)
        doc_ids = batch["doc_id"].to_numpy()
        for is_own, tops in ((True, band_tops[bands]), (False, band_tops[bands - 1])):
            meets = (sizes > 0) & (100 * tops >= similarity.percent * sizes)
            chosen = shingles[np.repeat(meets, sizes)]
            yield _build_band_entries(
                similarity, doc_ids[meets], chosen, sizes[meets], tops[meets], is_own
            )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 64-bit shingle hashes of all texts in a row, and how many each text has."""
    hashes, counts = TokenizedTexts.of(pc.ascii_lower(texts)).phrase_hashes(width)
    bounds = lengths_to_offsets(counts)
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_new = np.ones(len(hashes) + 1, bool)
    is_new[1:-1] = hashes[1:] != hashes[:-1]
    is_new[bounds] = True
    firsts = np.flatnonzero(is_new[:-1])
    return hashes[firsts], np.diff(np.searchsorted(firsts, bounds))


def _build_band_entries(
    similarity: SimilarityConfig,
    doc_ids: np.ndarray,
    shingles: np.ndarray,
    sizes: np.ndarray,
    tops: np.ndarray,
    is_own: bool,
) -> pa.RecordBatch:
    """The entries of documents in one band each, the band being named by its largest size."""
    segment_counts = tops * (100 - similarity.percent) // similarity.percent + 1
    wanted = np.maximum(
        segment_counts // _SEGMENTS_PER_NEIGHBOURHOOD, _MIN_NEIGHBOURHOODS
    )
    neighbourhoods = np.minimum(wanted, segment_counts)
    needed = similarity.most_differences(sizes, np.minimum(sizes, tops)) + 1
    spare = segment_counts + neighbourhoods - needed

    owners = np.repeat(np.arange(len(sizes)), segment_counts)
    segments = ranges(0, segment_counts)
    high_bits = (shingles >> np.uint64(33)).astype(np.int64)
    shingle_segments = high_bits * segment_counts.repeat(sizes) >> 31
    subsets = (
        np.repeat(lengths_to_offsets(segment_counts)[:-1], sizes) + shingle_segments
    )
    # A subset's signature is the sum of its shingles' hashes, so a deletion is a subtraction.
    signatures = random_bits(random_bits(0, tops)[owners], segments)
    np.add.at(signatures, subsets, shingles)

    has_neighbourhood = segments < neighbourhoods[owners]
    details = spare[owners] << 32 | segments << 3 | has_neighbourhood << 2 | is_own
    deleted = has_neighbourhood[subsets]
    shortened = subsets[deleted]
    set_sizes = sizes[owners] * (is_own & (segments == 0))
    return pa.record_batch(
        {
            "signature": np.append(
                signatures, signatures[shortened] - shingles[deleted]
            ).view(np.int64),
            "doc_id": doc_ids[np.append(owners, owners[shortened])],
            "details": np.append(details, details[shortened] | 2),
            "n_shingles": np.pad(set_sizes, (0, len(shortened))),
        }
    )
