"""Encode texts as token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from parcelcast.llm.text import (
    TokenizedTexts,
    lengths_to_offsets,
    build_byte_mask,
    ranges,
    split_by_budget,
    split_batches,
    to_utf8_buffer,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# A worker clears its cache once it exceeds this many words or token ids.
_REMEMBERED_WORDS = 800_000
_MAX_CACHED_IDS = 8_000_000
# Encoding a chunk of texts uses a few dozen times its size in memory.
_BYTES_AT_ONCE = 1024**2

_LETTER_MASK = build_byte_mask(string.ascii_letters.encode())
# Leading bytes of UTF-8 characters that cannot be whitespace.
_VISIBLE_MASK = build_byte_mask(
    [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
# Latin-1 letters with an optional leading space, which the pre-tokenizer regex never splits.
_PLAIN_WORD_REGEX = re.compile(rb" ?(?:[A-Za-z]++|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])++")
# Byte-level vocabularies map unprintable bytes to code points starting at 256.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = [
    256 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte
    for byte in range(256)
]


class EncodedBatch(NamedTuple):
    """Concatenated token ids of a batch. Document ``i`` is ``ids[bounds[i] : bounds[i + 1]]``."""

    doc_ids: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def concat(cls, batches: Iterable[EncodedBatch]) -> EncodedBatch:
        doc_ids, ids, batch_offsets = zip(*batches)
        lengths = np.concatenate([np.diff(offsets) for offsets in batch_offsets])
        return cls(
            pa.concat_arrays(doc_ids), np.concatenate(ids), lengths_to_offsets(lengths)
        )


@dataclass(frozen=True)
class Encoding:
    """A tokenizer file and an optional end-of-document token id.

    The file defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``. It is broadcast from the driver,
    so executors do not need a local copy. No other special tokens are added.
    """

    path: str | None = None
    end_id: int | None = None

    def map_ids(
        self,
        texts: DataFrame,
        partition_func: Callable[[Iterator[EncodedBatch]], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Tokenize each partition of ``doc_id`` and non-null ``text``, then apply ``partition_func``."""
        tokenizer_path = Path(
            self.path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        # Workers retain broadcast values between tasks, so the encoder's word cache is reused too.
        broadcast_state = texts.sparkSession.sparkContext.broadcast(
            {"definition": tokenizer_path.read_bytes()}
        )
        end_id = self.end_id

        def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBatch]:
            for batch in split_batches(batches):
                if "encoder" not in broadcast_state.value:
                    # Workers are reused, and Arrow's memory pool still holds memory freed by earlier jobs.
                    pa.default_memory_pool().release_unused()
                    broadcast_state.value["encoder"] = CachingWordEncoder(
                        broadcast_state.value["definition"]
                    )
                ids, offsets = broadcast_state.value["encoder"].encode(batch["text"])
                if end_id is not None:
                    ids = np.insert(ids, offsets[1:], end_id)
                    offsets = offsets + np.arange(len(offsets))
                yield EncodedBatch(batch["doc_id"], ids, offsets)

        return texts.mapInArrow(
            lambda batches: partition_func(encode_batches(batches)), schema
        )


def serialize_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize token id sequences as a binary column of little-endian unsigned 32-bit integers."""
    buffers = [
        None,
        pa.py_buffer(4 * offsets),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


class CachingWordEncoder:
    """Tokenizer wrapper that produces identical token ids but caches them per distinct word.

    A byte-level tokenizer never merges across pre-tokenizer boundaries, so a text's ids are the
    concatenation of its words' ids. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, definition: bytes):
        self.tokenizer = tokenizer = Tokenizer.from_buffer(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        self.special = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self.cuts_words = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text."""
        chunks = list(
            split_by_budget(pc.binary_length(texts).to_numpy(), _BYTES_AT_ONCE)
        ) or [(0, 0)]
        ids, chunk_offsets = zip(
            *(self._encode_at_once(texts[start:end]) for start, end in chunks)
        )
        return np.concatenate(ids), lengths_to_offsets(
            np.concatenate([np.diff(offsets) for offsets in chunk_offsets])
        )

    def _encode_at_once(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_utf8_buffer(texts)
        is_split_point = np.zeros(len(data) + 1, bool)
        if self.cuts_words:
            is_split_point[:-1] = _find_safe_split_points(data, text_offsets)
            for token in self.special:
                for text_index in pc.indices_nonzero(
                    pc.match_substring(texts, token)
                ).to_pylist():
                    is_split_point[
                        text_offsets[text_index] : text_offsets[text_index + 1]
                    ] = False
        is_split_point[text_offsets] = True
        word_offsets = np.flatnonzero(is_split_point)
        words = TokenizedTexts.between(
            data, word_offsets, np.searchsorted(word_offsets, text_offsets)
        )

        cache_indices = self._places(words.vocabulary)
        starts = self.bounds[cache_indices]
        lengths = (self.bounds[cache_indices + 1] - starts).take(words.codes)
        return (
            self.ids.take(ranges(starts.take(words.codes), lengths)),
            lengths_to_offsets(lengths)[words.bounds],
        )

    def _forget(self) -> None:
        # Use an Arrow array because a dict of Python objects would take over 100 bytes per word.
        self.known = pa.array([], pa.large_binary())
        self.ids, self.bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _places(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if len(self.known) > _REMEMBERED_WORDS or len(self.ids) > _MAX_CACHED_IDS:
            self._forget()
        cache_indices = np.full(len(words), -1)
        matches = pc.index_in(self.known, words)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.known) + np.arange(
            len(uncached_words)
        )
        self.known = pa.concat_arrays(
            [self.known, uncached_words], pa.system_memory_pool()
        )

        ids = []
        end_offsets = []
        tokenize = self.tokenizer.model.tokenize
        for word in uncached_words.to_numpy(zero_copy_only=False):
            if self.cuts_words and _PLAIN_WORD_REGEX.fullmatch(word):
                ids += [
                    token.id
                    for token in tokenize(
                        word.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
                    )
                ]
            else:
                ids += self.tokenizer.encode(
                    word.decode(), add_special_tokens=False
                ).ids
            end_offsets.append(len(ids))
        self.bounds = np.concatenate(
            [self.bounds, len(self.ids) + np.array(end_offsets, np.int64)]
        )
        self.ids = np.concatenate([self.ids, np.array(ids, np.uint32)])
        return cache_indices


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which the byte-level pre-tokenizer splits in any context.

    It splits after a run of letters and before the last whitespace character preceding a visible one.
    If that whitespace character is a newline, it forms its own pre-token.
    """
    is_split_point = np.zeros(len(data), bool)
    is_letter = _LETTER_MASK.take(data)
    is_split_point[1:] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_visible = np.append(_VISIBLE_MASK.take(data), False)
    is_visible[text_offsets] = False
    is_standalone_newline = (data == ord("\n")) & is_visible[1:]
    is_split_point |= is_standalone_newline | ((data == ord(" ")) & is_visible[1:])
    is_split_point[1:] |= is_standalone_newline[:-1]
    return is_split_point
