"""Tests for grouped sums that are shuffled as packed rows, using synthetic data."""

from __future__ import annotations

from operator import length_hint
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from parcelcast.ml import passes


@pytest.mark.parametrize("waiting_cells", [1, 10**6])
def test_aggregate_by_group_emits_exact_totals_once(spark, monkeypatch, waiting_cells):
    def make_weights(ids):
        return [ids / 7 - 100, ids * 2.0**30, None]

    def sum_batch(batch):
        yield passes.sum_by_cell(batch.id % 1000 * 2**33, make_weights(batch.id))

    def finalize(totals):
        yield pa.record_batch(
            [totals[0], *totals[1].T.copy()], ["cell", "signed", "large", "rows"]
        )

    monkeypatch.setattr(passes, "_WAITING_CELLS", waiting_cells)
    df = spark.range(0, 9000, 1, 4)
    schema = "cell bigint, signed double, large double, rows double"
    result_df = passes.aggregate_by_group(
        df, sum_batch, lambda cells: cells % 7 - 3, finalize, schema
    )
    (cells, sums), ids = passes.as_cells(result_df.toArrow()), np.arange(9000)
    np.testing.assert_array_equal(cells, np.arange(1000) * 2**33)
    np.testing.assert_allclose(
        sums.T, [np.bincount(ids % 1000, w) for w in make_weights(ids)], rtol=1e-12
    )


def test_histogram_serializes_to_under_twelve_bytes_per_cell():
    rng, cell_count = np.random.default_rng(1), 50_000
    sums = np.column_stack(
        [rng.normal(size=cell_count), *rng.integers(1, 200, (2, cell_count))]
    )
    assert (
        sum(map(len, passes._serialize_sums(np.arange(cell_count) + 10**7, sums)))
        < 12 * cell_count
    )


@pytest.mark.parametrize("buffer_bytes, unread", [(10**6, 0), (1, 4)])
def test_task_reads_ahead_up_to_buffer_limit(monkeypatch, buffer_bytes, unread):
    monkeypatch.setattr(passes, "_BUFFER_BYTES", buffer_bytes)
    input_blocks = iter([passes.to_block({"key": np.array([key])}) for key in range(5)])
    stub_df = SimpleNamespace(mapInArrow=lambda task, _: task(input_blocks))
    output_batches = passes.iter_numpy_batches(passes.map_blocks(stub_df, ["key"]))
    assert next(output_batches).key[0] == 0 and length_hint(input_blocks) == unread
    assert [batch.key[0] for batch in output_batches] == [1, 2, 3, 4]
