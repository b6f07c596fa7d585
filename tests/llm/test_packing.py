"""Test that packing includes every token exactly once and that differencing matches textbook Karmarkar-Karp."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pandas as pd
import pytest

from parcelcast.llm import queries
from parcelcast.llm.packing import (
    assemble_sequences,
    assign_balanced_windows,
    partition_by_differencing,
    pack_documents,
)
from parcelcast.llm.tokens import Encoding
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    pack_token_ids,
    documents,
    library_ids,
    read_texts,
)
from tests.support import to_pandas, assert_same_rows


def reference_karmarkar_karp(lengths: list[int], num_bins: int) -> list[int]:
    partial_solutions = [[0] * (num_bins - 1) + [length] for length in lengths]
    while len(partial_solutions) > 1:
        partial_solutions.sort(key=lambda loads: loads[-1] - loads[0])
        partial_solutions.append(
            sorted(
                a + b
                for a, b in zip(
                    partial_solutions.pop(), reversed(partial_solutions.pop())
                )
            )
        )
    return [load for load in partial_solutions[0] if load]


def check_sequence_lengths(chunks_pdf: pd.DataFrame, capacity: int) -> pd.Series:
    """Assert that each sequence is contiguous and within ``capacity``, and return the sequence lengths."""
    sorted_pdf = chunks_pdf.sort_values(["sequence_id", "offset"])
    lengths = sorted_pdf.groupby("sequence_id").length
    assert (sorted_pdf.offset == lengths.cumsum() - sorted_pdf.length).all()
    assert (chunks_pdf.length > 0).all() and lengths.sum().max() <= capacity
    return lengths.sum()


def test_differencing_matches_textbook_example():
    lengths = [8, 7, 6, 5, 4]
    assert sorted(np.bincount(partition_by_differencing(lengths, 2), lengths)) == [
        14,
        16,
    ]


@pytest.mark.parametrize("count", [1, 2, 3, 7, 40, 90])
def test_differencing_matches_dense_reference(count):
    lengths = random.Random(count).sample(range(1, 10**9), 60)
    assert sorted(
        np.bincount(partition_by_differencing(lengths, count), lengths)
    ) == reference_karmarkar_karp(lengths, count)


def test_window_count_increases_until_no_window_overflows():
    assert sorted(assign_balanced_windows(np.full(50, 51), 100)) == list(range(50))


@pytest.mark.parametrize("end", [(1,), ()])
def test_packing_preserves_all_tokens_of_edge_case_rows(spark, end):
    packed_df = pack_documents(
        documents(spark, EDGE_CASE_ROWS),
        Encoding(None, *end),
        capacity=64,
        group_windows=4,
    )
    chunks_pdf = to_pandas(packed_df.fillna({"doc_id": 0}))
    check_sequence_lengths(chunks_pdf, 64)
    expected = {
        doc_id or 0: library_ids(text, *end) for doc_id, text, _ in EDGE_CASE_ROWS
    }
    coverage = {doc_id: np.zeros(len(ids), int) for doc_id, ids in expected.items()}
    for chunk in chunks_pdf.itertuples():
        assert chunk.ids == pack_token_ids(
            expected[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
        assert chunk.doc_tokens == len(expected[chunk.doc_id])
        coverage[chunk.doc_id][chunk.start : chunk.start + chunk.length] += 1
    assert all(
        (counts == (2 if doc_id == 12 else 1)).all()
        for doc_id, counts in coverage.items()
    )
    assert_same_rows(packed_df, packed_df)


def test_documents_just_over_half_capacity_need_little_padding(spark):
    rows = [(doc_id, " a" * 32) for doc_id in range(200)]
    chunks_pdf = to_pandas(
        pack_documents(documents(spark, rows, 1), Encoding(end_id=1), capacity=64)
    )
    assert check_sequence_lengths(chunks_pdf, 64).mean() > 63
    assert (chunks_pdf.groupby("doc_id").length.sum() == 33).all()


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    for num_words, pad_length in ((3, 0), (4, 11)):
        packed_df = pack_documents(
            documents(spark, [(1, " a" * num_words)]), Encoding(end_id=1), capacity=16
        )
        (sequence,) = assemble_sequences(packed_df, capacity=16, pad_id=7).collect()
        assert sequence.ids == pack_token_ids(
            library_ids(" a" * num_words, 1) + [7] * pad_length
        )


def test_query_packs_all_tokens_with_high_utilization(spark, data_dir):
    chunks_pdf = to_pandas(queries.packed_pieces(spark, data_dir))
    assert check_sequence_lengths(chunks_pdf, 2048).mean() > 0.96 * 2048
    token_ids = {
        doc_id: library_ids(text, 1) for doc_id, text in read_texts(data_dir).items()
    }
    assert chunks_pdf.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(ids) for doc_id, ids in token_ids.items()
    }
    for chunk in chunks_pdf.itertuples():
        assert chunk.ids_crc32 == zlib.crc32(
            pack_token_ids(token_ids[chunk.doc_id][chunk.start :][: chunk.length])
        )


def test_empty_input_returns_no_chunks(spark):
    assert pack_documents(documents(spark, []), Encoding(end_id=1)).count() == 0
