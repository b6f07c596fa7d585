"""Tests for token ids, token counts and token files, using full-text tokenization as the reference."""

from __future__ import annotations

import tracemalloc
import zlib
from functools import cache
from itertools import accumulate, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelcast.llm import queries, simple8b, tokens
from parcelcast.llm.text import lengths_to_offsets
from parcelcast.llm.token_counts import (
    length_histogram,
    length_quantiles,
    compute_truncation_stats,
)
from parcelcast.llm.token_files import TokenFile, read_token_files, write_token_files
from parcelcast.llm.tokens import DEFAULT_TOKENIZER, Encoding, CachingWordEncoder
from tests import support
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    pack_token_ids,
    documents,
    library_ids,
    read_texts,
    tokenizer,
    tokenizer_path,
)
from tests.support import assert_same_rows

# Synthetic fragments covering every boundary case of the tokenizer's split pattern.
FRAGMENTS = [
    *"aZé×ß1٣.'s \n\t\r\x1c\x85  　漢\U0001f3e0́",
    "'ll",
    "  ",
    "<|endoftext|>",
]


@cache
def encoder(name: str) -> CachingWordEncoder:
    return CachingWordEncoder(Path(tokenizer_path(name)).read_bytes())


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
@settings(database=None, deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids, offsets = encoder(name).encode(pa.array(["skipped", *texts]).slice(1))
    expected = [
        encoded.ids
        for encoded in tokenizer(name).encode_batch(texts, add_special_tokens=False)
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 2)
    for text in ("one two three", "three four one", "two"):
        assert encoder(DEFAULT_TOKENIZER).encode(pa.array([text]))[
            0
        ].tolist() == library_ids(text)


def test_memory_per_cached_word_is_bounded():
    word_encoder = CachingWordEncoder(
        Path(tokenizer_path(DEFAULT_TOKENIZER)).read_bytes()
    )
    words = list(map("".join, product("aeilnorst", repeat=4)))
    texts = pa.array([" ".join(words)])
    word_encoder.encode(pa.array(["first use"]))
    tracemalloc.start()
    try:
        word_encoder.encode(texts)
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert retained_bytes < 40 * len(words) and word_encoder.known.nbytes < 20 * len(
        words
    )


def test_encoding_in_small_batches_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_BYTES_AT_ONCE", 5)
    texts = ["one two three", "", "a", "b", "three four one", ""]
    ids, offsets = encoder(DEFAULT_TOKENIZER).encode(pa.array(texts))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(library_ids, texts)
    )


def expected_histogram(lengths: np.ndarray) -> list[tuple]:
    totals = (len(lengths), lengths.sum())
    return [
        (
            n,
            sum(lengths == n),
            sum(lengths >= n),
            sum(lengths[lengths >= n]),
            sum(lengths.clip(max=n)),
        )
        + totals
        for n in set(lengths.tolist())
    ]


def to_int_tuples(rows: list[tuple]) -> list[tuple]:
    return [tuple(map(int, row)) for row in rows]


def test_histogram_totals_quantiles_and_truncation_stats(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + n, "a " * n, "web") for n in range(100 - len(EDGE_CASE_ROWS))),
    ]
    lengths = np.array([len(library_ids(text)) for _, text, _ in rows])
    histogram_df = length_histogram(documents(spark, rows), Encoding())
    assert_same_rows(histogram_df, to_int_tuples(expected_histogram(lengths)))

    limits = [0, 1, 7, 2048, 10**7]
    expected_stats = [
        (
            n,
            sum(lengths > n),
            lengths.clip(max=n).sum(),
            (lengths - n).clip(min=0).sum(),
        )
        for n in limits
    ]
    assert_same_rows(
        compute_truncation_stats(histogram_df, limits), to_int_tuples(expected_stats)
    )
    ranks = {0.0: 0, 0.07: 6, 0.5: 49, 0.555: 55, 1.0: 99}
    expected_quantiles = [
        (level, int(np.sort(lengths)[rank])) for level, rank in ranks.items()
    ]
    assert_same_rows(length_quantiles(histogram_df, list(ranks)), expected_quantiles)


def test_token_lengths_query_matches_reference(spark, small_dir):
    lengths = np.array(
        [len(library_ids(text)) for text in read_texts(small_dir).values()]
    )
    assert_same_rows(
        queries.token_lengths(spark, small_dir),
        to_int_tuples(expected_histogram(lengths)),
    )


RUN_STRATEGY = st.tuples(
    st.integers(0, 64).flatmap(lambda bits: st.integers(0, 2**bits - 1)),
    st.integers(1, 130),
)


@settings(database=None, deadline=None)
@given(
    runs=st.lists(RUN_STRATEGY, max_size=12),
    block_size=st.sampled_from([1, 2, 7, 128, 1024]),
)
def test_simple8b_blocks_decode_independently(runs, block_size):
    values = np.array(
        [value for value, run_length in runs for _ in range(run_length)], np.uint64
    )
    packed = simple8b.encode(values, block_size)
    assert simple8b.decode(packed.words).tolist() == values.tolist()
    blocks = np.split(packed.words, lengths_to_offsets(packed.block_words)[1:-1])
    for index, block in enumerate(blocks[:5]):
        assert (
            simple8b.decode(block).tolist()
            == values[index * block_size :][:block_size].tolist()
        )


def test_simple8b_selectors_pack_values_greedily():
    values = [0] * 120 + [1] * 60 + [1, 2, 3, 2**15 - 1] + [2**20 - 1] * 3 + [2**64 - 1]
    words = simple8b.encode(np.array(values, np.uint64)).words.tolist()
    assert [word >> 60 for word in words] == [1, 2, 12, 13, 15, 0]
    assert words[2] == 12 << 60 | (2**15 - 1) << 45 | 3 << 30 | 2 << 15 | 1


def expected_token_layout(rows, end_id: int) -> list[tuple]:
    sorted_docs = sorted(
        (row[0], library_ids(row[1], end_id)) for row in rows if row[0] is not None
    )
    offsets = accumulate((len(ids) for _, ids in sorted_docs), initial=0)
    return [
        (doc_id, start, len(ids), pack_token_ids(ids))
        for (doc_id, ids), start in zip(sorted_docs, offsets)
    ]


def test_round_trip_orders_by_doc_id_and_ignores_orphan_files(spark, tmp_path):
    output_dir = tmp_path / "token files"
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            documents(spark, EDGE_CASE_ROWS),
            str(output_dir),
            Encoding(end_id=2),
            block_size=64,
        )
    token_paths = sorted(output_dir.glob("*.s8b"))
    assert len(token_paths) > 3
    (orphan_path := output_dir / "tokens-000000-lost.s8b").write_bytes(bytes(64))
    expected = expected_token_layout(EDGE_CASE_ROWS, 2)
    assert_same_rows(read_token_files(spark, str(output_dir)), expected)

    with pa.OSFile(
        str(max(token_paths, key=lambda path: path.stat().st_size))
    ) as source:
        file = TokenFile.open(source)
        start = file.doc_offsets[file.doc_ids.tolist().index(11)]
        assert (
            file.ids(start + 1000, start + 1200).tolist()
            == library_ids(EDGE_CASE_ROWS[8][1])[1000:1200]
        )
    with pa.OSFile(str(orphan_path)) as source, pytest.raises(
        ValueError, match="not a complete"
    ):
        TokenFile.open(source)


def test_round_trips_documents_without_tokens(spark, tmp_path):
    write_token_files(documents(spark, [(1, ""), (2, None)]), str(tmp_path), Encoding())
    assert_same_rows(
        read_token_files(spark, str(tmp_path)), [(1, 0, 0, b""), (2, 0, 0, b"")]
    )


def test_stored_token_checksums_match_reference(spark, small_dir):
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in expected_token_layout(read_texts(small_dir).items(), 2)
    ]
    assert_same_rows(queries.stored_tokens(spark, small_dir), expected)


def test_empty_input_produces_no_histogram_or_token_rows(spark, tmp_path):
    assert length_histogram(documents(spark, []), Encoding()).count() == 0
    write_token_files(documents(spark, []), str(tmp_path), Encoding(end_id=2))
    assert read_token_files(spark, str(tmp_path)).count() == 0
