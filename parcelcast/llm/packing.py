"""Pack documents into training sequences using multiway differencing (Karmarkar and Karp, 1982)."""

from __future__ import annotations

import heapq
import math
from bisect import insort
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    struct,
    when,
)

from parcelcast.llm.text import lengths_to_offsets, select_id_and_text, ranges
from parcelcast.llm.tokens import EncodedBatch, Encoding, serialize_ids

_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)
# Number of low bits in a sequence id used for the per-partition counter. The high bits hold the partition id.
_SEQUENCE_BITS = 33


def pack_documents(
    docs: DataFrame,
    encoding: Encoding,
    *,
    capacity: int = 2048,
    group_windows: int = 1024,
) -> DataFrame:
    """Split documents into chunks and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per chunk: ``doc_id``, its ``start`` in the document, ``length``, ``ids`` (as
    little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` and its ``offset`` in that sequence.
    Every token belongs to exactly one chunk. Sequence ids are unique but not consecutive.

    Each document first fills as many whole sequences as it can. The remainders are then bin-packed in
    groups of about ``group_windows`` sequences' worth of documents. Groups are formed within existing
    partitions, so there is no shuffle or key skew, and a retried task produces the same packing.

    A null or empty text yields only the end token, or no chunk if the encoding has none. Every row is
    packed, including duplicates and rows with a null ``doc_id``. Empty input returns no rows.
    """

    def pack_partition(batches: Iterator[EncodedBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
        for group in _iter_packing_groups(batches, group_windows * capacity):
            chunks, sequence_count = _pack_group(group, capacity, next_sequence_id)
            next_sequence_id += sequence_count
            yield chunks

    texts = select_id_and_text(docs).sortWithinPartitions("doc_id", "text")
    return encoding.map_ids(texts, pack_partition, _CHUNK_SCHEMA)


def assemble_sequences(
    chunks_df: DataFrame, *, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks into one row per sequence, with ``ids``, unpadded ``length`` and ``piece_offsets``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_chunks = array_sort(collect_list(struct("offset", "ids")))
    grouped_df = chunks_df.groupBy("sequence_id").agg(
        sorted_chunks.alias("parts"), F.sum("length").alias("length")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    padded_length = when(bit_count("length") == 1, col("length")).otherwise(capacity)
    return grouped_df.select(
        "sequence_id",
        rpad(
            ids, (4 * padded_length).cast("int"), lit(pad_id.to_bytes(4, "little"))
        ).alias("ids"),
        "length",
        col("parts.offset").alias("piece_offsets"),
    )


def partition_by_differencing(lengths: Sequence[int], window_count: int) -> np.ndarray:
    """Assign items to at most ``window_count`` windows of nearly equal load and return each item's window.

    Each item starts as its own partial partition. The two partitions with the largest spread between their
    heaviest and lightest windows are merged so that their imbalances cancel, until only one remains. A
    partial partition lists only its non-empty windows, lightest first, each identified by one of its items.
    """
    parent = list(range(len(lengths)))
    heap = [(-length, item, [(length, item)]) for item, length in enumerate(lengths)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tie_breaker, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        smaller, larger = sorted((first, second), key=len)
        # The heaviest windows on each side pair with empty ones. The rest are paired in opposite order.
        overlap = max(0, len(smaller) + len(larger) - window_count)
        to_insert = smaller[overlap:]
        for (load, window), (other_load, other_window) in zip(
            larger[:overlap], reversed(smaller[:overlap])
        ):
            parent[other_window] = window
            to_insert.append((load + other_load, window))
        del larger[:overlap]
        for entry in to_insert:
            insort(larger, entry)
        min_load = larger[0][0] if len(larger) == window_count else 0
        heapq.heappush(heap, (min_load - larger[-1][0], tie_breaker, larger))

    windows = np.array(parent, int)
    while not np.array_equal(windows, ancestors := windows[windows]):
        windows = ancestors
    return np.unique(windows, return_inverse=True)[1]


def assign_balanced_windows(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's window, raising the window count from its lower bound until none overflows."""
    window_count = math.ceil(lengths.sum() / capacity)
    step = window_count / 200
    while True:
        windows = partition_by_differencing(lengths.tolist(), window_count)
        if np.bincount(windows, lengths).max(initial=0) <= capacity:
            return windows
        window_count = window_count + math.ceil(step)
        step = 1.2 * step


def _iter_packing_groups(
    batches: Iterable[EncodedBatch], min_tokens: int
) -> Iterator[EncodedBatch]:
    buffer: list[EncodedBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(len(part.ids) for part in buffer) >= min_tokens:
            yield EncodedBatch.concat(buffer)
            buffer = []
    if any(len(part.ids) for part in buffer):
        yield EncodedBatch.concat(buffer)


def _pack_group(
    group: EncodedBatch, capacity: int, first_sequence_id: int
) -> tuple[pa.RecordBatch, int]:
    """Pack one group and return its chunks and the number of sequences used."""
    doc_tokens = np.diff(group.bounds)
    chunk_counts = -(-doc_tokens // capacity)
    chunk_starts = np.repeat(group.bounds[:-1], chunk_counts) + capacity * ranges(
        0, chunk_counts
    )
    lengths = np.diff(chunk_starts, append=len(group.ids))

    is_full = lengths == capacity
    windows = np.cumsum(is_full) - 1
    windows[~is_full] = is_full.sum() + assign_balanced_windows(
        lengths[~is_full], capacity
    )
    chunk_starts, windows = _reduce_padding(chunk_starts, lengths, windows, capacity)

    bounds = np.append(chunk_starts, len(group.ids))
    lengths = np.diff(bounds)
    window_order = np.argsort(windows, kind="stable")
    window_starts = lengths_to_offsets(np.bincount(windows, lengths).astype(int))
    offsets = -window_starts[windows]
    offsets[window_order] += lengths_to_offsets(lengths[window_order])[:-1]
    doc_indices = np.searchsorted(group.bounds, chunk_starts, side="right") - 1
    chunks = {
        "doc_id": group.doc_ids.take(doc_indices),
        "start": chunk_starts - group.bounds[doc_indices],
        "length": lengths,
        "ids": serialize_ids(group.ids, bounds),
        "doc_tokens": doc_tokens[doc_indices],
        "sequence_id": first_sequence_id + windows,
        "offset": offsets,
    }
    return pa.record_batch(chunks), len(window_starts) - 1


def _reduce_padding(
    chunk_starts: np.ndarray, lengths: np.ndarray, windows: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Consolidate windows that are at least one-eighth padding by splitting some to fill the others.

    This is rarely needed with mixed lengths, but balancing cannot help if every chunk is just over half a window.
    """
    free_space = capacity - np.bincount(windows, lengths).astype(int)
    underfilled = np.argsort(-free_space, kind="stable")[
        : np.count_nonzero(8 * free_space >= capacity)
    ]
    surplus_count = free_space[underfilled].sum() // capacity
    open_windows = underfilled[surplus_count:].tolist()
    window_by_start = dict(zip(chunk_starts.tolist(), windows.tolist()))
    for chunk in np.flatnonzero(np.isin(windows, underfilled[:surplus_count])):
        start = chunk_starts[chunk]
        end = chunk_starts[chunk] + lengths[chunk]
        while start < end:
            window_by_start[start] = window = open_windows[-1]
            moved_tokens = min(free_space[window], end - start)
            free_space[window] -= moved_tokens
            start += moved_tokens
            if not free_space[window]:
                open_windows.pop()
    return tuple(np.array(sorted(window_by_start.items())).T)
