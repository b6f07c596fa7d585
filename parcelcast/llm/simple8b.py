"""Vectorized Simple-8b codec (Anh and Moffat, 2010), which packs unsigned integers into 64-bit words.

The top four bits of a word select the layout of its 60-bit payload, with the first value in the low bits.
Selector 0 marks an escape word, which follows a value wider than 60 bits and holds its overflow bits.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from parcelcast.llm.text import lengths_to_offsets

# Values per word and bits per value, indexed by selector.
SELECTOR_COUNTS = np.array([0, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_WIDTHS = np.array(
    [4, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint8
)

_PAYLOAD_BITS = np.uint64(60)
_ESCAPE, _SINGLE = 0, 15


class PackedBlocks(NamedTuple):
    """Encoded words in blocks. Each block starts on a word boundary and can be decoded independently."""

    words: np.ndarray
    block_words: np.ndarray
    block_values: np.ndarray


def encode(values: np.ndarray, block_size: int = 1024) -> PackedBlocks:
    """Encode values in blocks of ``block_size``, greedily packing as many as fit into each word."""
    block_starts = np.arange(0, len(values), block_size)
    block_ends = np.minimum(block_starts + block_size, len(values))
    selectors = _densest_selectors(values, block_size)

    # Each word's start depends on the previous word, so advance all blocks together, one word at a time.
    is_word_start = np.zeros(len(values), bool)
    positions = block_starts
    ends = block_ends
    while len(positions):
        is_word_start[positions] = True
        positions = positions + SELECTOR_COUNTS[selectors[positions]]
        positions, ends = positions[positions < ends], ends[positions < ends]
    word_starts = np.flatnonzero(is_word_start)

    selectors = selectors[word_starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        starts = word_starts[word_indices]
        payload = np.zeros(len(word_indices), np.uint64)
        for lane in range(SELECTOR_COUNTS[selector]):
            payload |= values[starts + lane].astype(np.uint64) << np.uint64(
                lane * SELECTOR_WIDTHS[selector]
            )
        words[word_indices] |= payload & np.uint64(2**60 - 1)

    overflow_bits = values[word_starts].astype(np.uint64) >> _PAYLOAD_BITS
    if len(overflow_indices := np.flatnonzero(overflow_bits)):
        words = np.insert(words, overflow_indices + 1, overflow_bits[overflow_indices])
        word_starts = np.insert(
            word_starts, overflow_indices, word_starts[overflow_indices]
        )
    block_words = np.diff(np.searchsorted(word_starts, block_ends), prepend=0)
    return PackedBlocks(words, block_words, block_ends - block_starts)


def decode(words: np.ndarray) -> np.ndarray:
    """Decode any sequence of complete blocks. Words with the same selector are unpacked together."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    offsets = lengths_to_offsets(SELECTOR_COUNTS[selectors])
    values = np.zeros(offsets[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        starts = offsets[word_indices]
        payload = words[word_indices]
        width = int(SELECTOR_WIDTHS[selector])
        for lane in range(SELECTOR_COUNTS[selector]):
            values[starts + lane] = (payload >> np.uint64(lane * width)) & np.uint64(
                2**width - 1
            )
    escape_indices = np.flatnonzero(selectors == _ESCAPE)
    values[offsets[escape_indices] - 1] |= words[escape_indices] << _PAYLOAD_BITS
    return values


def _densest_selectors(values: np.ndarray, block_size: int) -> np.ndarray:
    """Return, for each start position, the selector that packs the most values within the block."""
    widths = np.full(-(-len(values) // block_size) * block_size, 255, np.uint8)
    # Rounding to float64 can only overestimate a bit width, and only for values far too wide to share a word.
    widths[: len(values)] = np.frexp(values.astype(np.float64))[1]
    max_widths = widths.reshape(-1, block_size)
    selectors = np.full(max_widths.shape, _SINGLE, np.uint8)
    window_size = 1
    for selector in range(_SINGLE - 1, _ESCAPE, -1):
        # Sliding maximum: two overlapping windows of the previous size cover one window of this size.
        shift = SELECTOR_COUNTS[selector] - window_size
        window_size = SELECTOR_COUNTS[selector]
        max_widths = np.maximum(max_widths[:, :-shift], max_widths[:, shift:])
        fits = max_widths <= SELECTOR_WIDTHS[selector]
        if not fits.any():
            break
        selectors[:, : fits.shape[1]] -= fits
    return selectors.ravel()[: len(values)]
