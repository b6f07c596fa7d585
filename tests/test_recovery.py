"""Streaming jobs and merges recover from mid-write failures and produce correct tables."""

from __future__ import annotations

import datetime
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from parcelcast.ml.linear import Ridge
from parcelcast.ml.model import EncodedRows
from parcelcast.ml.targets import Price
from parcelcast.operators.reshape import create_local_df
from parcelcast.plans.master import MarketContext, feature_timeline, build_master
from parcelcast.plans.refresh import MasterStore, split_by_load_time
from parcelcast.queries import master_sql, streams, streams_sql
from parcelcast.queries.master import headline_columns
from parcelcast.sources.partitioned import PartitionedTable
from parcelcast.sources.schemas import (
    PRICE_PREDICTIONS_SCHEMA,
    RENT_CONTRACTS,
    TRANSACTIONS,
)
from parcelcast.sources.tables import MarketTables, read_market
from parcelcast.sources.versioned import VersionedTable
from parcelcast.streaming import jobs
from parcelcast.streaming.source import replay_table, stream_table
from tests.support import assert_matches_sql, assert_same_rows


@contextmanager
def dying_halfway_through_a_write(expected: type[BaseException]):
    """Make partition overwrites fail after writing about half their rows; the block must raise ``expected``."""
    original_write = PartitionedTable.replace_partitions

    def write_partial_and_fail(table, df):
        original_write(table, df.sample(0.5, seed=1))
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(expected):
        patch.setattr(PartitionedTable, "replace_partitions", write_partial_and_fail)
        yield


def run_with_injected_failure(
    folder, source_path: str, schema: str, input_dir, start_job
):
    """Run a job on an empty directory, then ingest three files, injecting a write failure on the second."""
    source_table = pq.read_table(source_path)
    input_dir.mkdir()
    assert start_job(stream_table(str(input_dir), schema, folder)).result().count() == 0

    def ingest_part(part: int):
        pq.write_table(
            source_table.take(list(range(part, len(source_table), 3))),
            input_dir / f"{part}.parquet",
        )
        return start_job(stream_table(str(input_dir), schema, folder)).result()

    ingest_part(0)
    with dying_halfway_through_a_write(StreamingQueryException):
        ingest_part(1)
    return ingest_part(2)


def test_upsert_stream_recovers_from_partial_write(spark, small_dir, folder, tmp_path):
    source_path = f"{small_dir}/rent_contracts.parquet"
    input_dir = tmp_path / "inbox"
    result = run_with_injected_failure(
        folder,
        source_path,
        RENT_CONTRACTS.export_schema,
        input_dir,
        lambda stream: jobs.aggregate_rents(stream, folder),
    )
    assert_matches_sql(result, small_dir, streams_sql.STREAM_RENT_AGGREGATES)


def test_append_stream_recovers_from_partial_write(spark, small_dir, folder, tmp_path):
    context = MarketContext.of(read_market(spark, small_dir))
    result = run_with_injected_failure(
        folder,
        f"{small_dir}/property_transactions.parquet",
        TRANSACTIONS.export_schema,
        tmp_path / "inbox",
        lambda stream: jobs.enrich_transactions(stream, context, 2017, folder),
    )
    assert_matches_sql(
        result.select(*headline_columns(result)),
        small_dir,
        master_sql.master_rows_sql("2017"),
    )


def test_aggregation_stream_recovers_from_partial_write(
    spark, small_dir, folder, tmp_path
):
    transactions = read_market(spark, small_dir).transactions
    result = run_with_injected_failure(
        folder,
        f"{small_dir}/price_predictions.parquet",
        PRICE_PREDICTIONS_SCHEMA,
        tmp_path / "inbox",
        lambda stream: jobs.monitor_errors(stream, transactions, folder),
    )
    assert_matches_sql(result, small_dir, streams_sql.STREAM_ERROR_MONITOR)


def test_single_file_is_replayed_in_micro_batches_exactly_once(
    spark, small_dir, folder
):
    transactions = read_market(spark, small_dir).transactions
    for expected_batches in (3, 0):
        predictions = replay_table(
            f"{small_dir}/price_predictions.parquet", PRICE_PREDICTIONS_SCHEMA, folder
        )
        job = jobs.monitor_errors(predictions, transactions, folder)
        assert_matches_sql(job.result(), small_dir, streams_sql.STREAM_ERROR_MONITOR)
        assert (
            sum(progress.numInputRows > 0 for progress in job.query.recentProgress)
            == expected_batches
        )


def test_versions_store_only_deltas_until_compaction(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"], compact_every=3)
    expected_state = {}
    for version, (changes, rows_written) in enumerate(
        [
            ({"a": 0, "b": 0, None: 0}, 3),
            ({"a": 1}, 1),
            ({}, 0),
            ({None: 3, "c": 3}, 4),
            ({"b": 4}, 1),
        ]
    ):
        changes_df = create_local_df(spark, changes.items(), "key string, value int")
        table.declare(changes_df.schema)
        for _ in range(2):
            table.upsert(changes_df, version)
        expected_state |= changes
        assert_same_rows(table.read(), expected_state.items())
        part_files = tmp_path.glob(f"table_version={version}/*.parquet")
        assert (
            sum(pq.read_metadata(path).num_rows for path in part_files) == rows_written
        )


def test_streaming_predictions_match_batch_predictions(spark, small_dir):
    timeline = feature_timeline(read_market(spark, small_dir))
    model = (
        EncodedRows(timeline.training_rows(timeline.test_fold))
        .trainer(Price())
        .fit(Ridge())
    )
    streamed_df = streams.stream_price_scoring(spark, small_dir)
    assert_same_rows(
        streamed_df,
        model.predict(timeline.rows).select(streamed_df.columns),
        tolerance=1e-8,
    )


def test_retrying_interrupted_merge_is_idempotent(spark, small_dir, folder):
    tables = read_market(spark, small_dir)
    cutoff = datetime.datetime(2025, 1, 1)
    initial_load, incremental_load = zip(
        *(split_by_load_time(table, cutoff) for table in tables[:2])
    )
    store = MasterStore(folder)
    store.initialize(MarketTables(*initial_load, tables.hotel_stats))
    with dying_halfway_through_a_write(InterruptedError):
        store.merge("january", *incremental_load)
    store.merge("january", *incremental_load)
    store.merge("january", *incremental_load)
    master_df = store.read("january")
    result = master_df.select(*headline_columns(master_df), "change_kind")
    assert_matches_sql(result, small_dir, master_sql.REFRESH_MASTER_TABLE)


def test_backfilling_earlier_history_matches_full_rebuild(spark, small_dir, folder):
    tables = read_market(spark, small_dir)
    is_early_sale, is_early_rent = (
        f"(year({c}) < 2017)" for c in ("instance_date", "contract_start_date")
    )
    sales = tables.transactions
    rents = tables.rent_contracts
    store = MasterStore(folder)
    initial_load = sales.filter(f"{is_early_sale} IS NOT TRUE"), rents.filter(
        f"{is_early_rent} IS NOT TRUE"
    )
    store.initialize(MarketTables(*initial_load, tables.hotel_stats))
    store.merge("early-rents", sales.filter("false"), rents.filter(is_early_rent))
    store.merge("early-sales", sales.filter(is_early_sale), rents.filter("false"))
    rebuilt_df = build_master(tables)
    assert_same_rows(store.read("early-sales").select(rebuilt_df.columns), rebuilt_df)
