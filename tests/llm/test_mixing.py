"""Test that source mixing reaches the reference targets and that sharding is balanced and stable."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from parcelcast.llm import queries
from parcelcast.llm.mixing import MixtureConfig, compute_source_mix, resample_documents
from parcelcast.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_texts
from tests.support import to_pandas, assert_same_rows


def count_words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_mixing_targets(sizes: Counter) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: index % 3 + 1 for index, name in enumerate(names)}, {}
    while True:
        scale = (sizes.total() - sum(capped.values())) / sum(
            weights[n] for n in names if n not in capped
        )
        over_cap = {
            name: 3 * sizes[name]
            for name in names
            if scale * weights[name] > 3 * sizes[name]
        }
        if over_cap.keys() <= capped.keys():
            return {name: capped.get(name, scale * weights[name]) for name in names}
        capped |= over_cap


def test_sampled_sizes_approximate_redistributed_targets(spark, either_plan):
    rng = random.Random(2)
    source_names = rng.choices(
        ["web", "Zines", "code", "～", "\U0001f3e0", None], [9, 1, 3, 2, 2, 2], k=900
    )
    rows = [
        (100 + n, "w " * rng.randrange(1, 400), name)
        for n, name in enumerate(source_names)
    ]
    rows += [*EDGE_CASE_ROWS, (99, None, "hollow")]
    source_sizes = Counter()
    source_by_id = {row[0] or 0: row[2] for row in rows}
    for _, text, source in rows:
        source_sizes[source] += count_words(text)

    mix_pdf = to_pandas(
        compute_source_mix(documents(spark, rows)).fillna({"doc_id": 0})
    )
    assert sorted(zip(mix_pdf.doc_id, mix_pdf["size"])) == sorted(
        (row[0] or 0, count_words(row[1])) for row in rows
    )
    assert (
        mix_pdf.taken == mix_pdf.copies * mix_pdf["size"]
    ).all() and mix_pdf.copies.between(0, 3).all()
    for source, target in reference_mixing_targets(source_sizes).items():
        source_pdf = mix_pdf[
            [source_by_id[doc_id] == source for doc_id in mix_pdf.doc_id]
        ]
        assert set(source_pdf.source_size) == {source_sizes[source]}
        assert list(source_pdf.target) == pytest.approx([target] * len(source_pdf))
        assert abs(source_pdf.taken.sum() - target) <= source_pdf["size"].max() / 2
        assert source_pdf.copies.max() - source_pdf.copies.min() <= 1


def test_inclusion_probability_is_proportional_to_preference(spark):
    docs_df = documents(spark, [(n, "w " * (1 + 2 * (n % 2))) for n in range(6000)])
    mix_pdf = to_pandas(
        compute_source_mix(
            docs_df, MixtureConfig({"web": 1.0}, share=0.5, preference="size")
        )
    )
    assert list(mix_pdf.groupby("size").copies.mean()) == pytest.approx(
        [0.2, 0.6], abs=0.025
    )


def test_resampling_matches_copy_counts_regardless_of_partitioning(spark):
    rows = [*EDGE_CASE_ROWS, *((100 + n, "w " * n, "news") for n in range(200))]
    allocations = compute_source_mix(documents(spark, rows, 1)).collect()
    docs_df = documents(spark, reversed(rows), 5)
    resampled_df = resample_documents(docs_df)
    assert resampled_df.columns == docs_df.columns
    expected = [(row.doc_id, "extra") for row in allocations for _ in range(row.copies)]
    assert_same_rows(resampled_df.select("doc_id", "size"), expected)


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_input_without_words_samples_nothing(spark, rows):
    assert_same_rows(
        compute_source_mix(documents(spark, rows)), [(1, 0, 0, 0.0, 0, 0)] * len(rows)
    )


@pytest.mark.parametrize("query", [queries.source_mix, queries.shard_placement])
def test_queries_cover_all_documents_without_python_udfs_or_cross_joins(
    spark, small_dir, capsys, query
):
    result_df = query(spark, small_dir)
    result_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
    assert_same_rows(result_df.select("doc_id"), zip(read_texts(small_dir)))


def test_lookup_table_is_balanced_and_adding_a_shard_remaps_few_slots():
    old_table = build_lookup_table(20)
    new_table = build_lookup_table(21)
    slot_counts = Counter(new_table).values()
    assert len(slot_counts) == 21 and max(slot_counts) - min(slot_counts) == 1
    assert (
        sum(old != new for old, new in zip(old_table, new_table))
        < 1.2 * len(new_table) / 21
    )


@pytest.mark.parametrize("shards, size", [(0, 7), (8, 7), (2, 9), (2, 2**31 - 1)])
def test_lookup_table_rejects_invalid_parameters(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_edge_case_rows_are_sharded_by_lookup_table_and_written(spark, tmp_path):
    sharded_df = assign_shards(documents(spark, EDGE_CASE_ROWS), 3, table_size=31)
    rows = sharded_df.collect()
    lookup_table = build_lookup_table(3, 31)
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        row.shard == lookup_table[row.slot] for row in rows
    )
    assert len({(row.doc_id, row.shard) for row in rows}) == len(EDGE_CASE_ROWS) - 1
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert_same_rows(spark.read.parquet(str(tmp_path / "shards")), sharded_df)
    assert assign_shards(documents(spark, []), 3).count() == 0
