"""Queries that run the streaming jobs by replaying a stored table in micro-batches until it is consumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelcast.ml.linear import Ridge
from parcelcast.ml.model import EncodedRows, Learner, model_path
from parcelcast.ml.targets import Price, Task
from parcelcast.plans.master import MarketContext, feature_timeline, transaction_years
from parcelcast.queries.master import headline_columns
from parcelcast.session import run_concurrently
from parcelcast.sources.run_folder import RunFolder
from parcelcast.sources.schemas import (
    PRICE_PREDICTIONS_SCHEMA,
    RENT_CONTRACTS,
    TRANSACTIONS,
)
from parcelcast.sources.tables import read_market, read_table, table_path
from parcelcast.streaming import jobs
from parcelcast.streaming.source import DEFAULT_BATCH_BYTES, replay_table

_SCHEMAS = {
    **{schema.name: schema.export_schema for schema in (TRANSACTIONS, RENT_CONTRACTS)},
    "price_predictions": PRICE_PREDICTIONS_SCHEMA,
}


def _replay_input_table(
    data_dir: str, table_name: str, output: RunFolder, batch_bytes: int
) -> DataFrame:
    return replay_table(
        table_path(data_dir, table_name), _SCHEMAS[table_name], output, batch_bytes
    )


def stream_rent_aggregates(
    spark: SparkSession, data_dir: str, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Incrementally aggregate rents by area and month from a stream of rent contract records."""
    output = RunFolder.scratch(spark, "stream")
    contracts_stream = _replay_input_table(
        data_dir, "rent_contracts", output, batch_bytes
    )
    return jobs.aggregate_rents(contracts_stream, output).result()


def stream_enrich_transactions(
    spark: SparkSession,
    data_dir: str,
    first_year: int = 2007,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Enrich a stream of transactions and return the appended master table rows."""
    output = RunFolder.scratch(spark, "stream")
    transactions_stream, context = run_concurrently(
        spark,
        lambda: _replay_input_table(
            data_dir, "property_transactions", output, batch_bytes
        ),
        lambda: MarketContext.of(read_market(spark, data_dir)),
    )
    enriched_df = jobs.enrich_transactions(
        transactions_stream, context, first_year, output
    ).result()
    return enriched_df.select(*headline_columns(enriched_df))


def stream_price_scoring(
    spark: SparkSession,
    data_dir: str,
    learner: Learner = Ridge(),
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Fit and save a price model, then reload it to score a stream of transactions."""
    tables = read_market(spark, data_dir)
    output = RunFolder.scratch(spark, "stream")
    context = MarketContext.of(tables)
    timeline = feature_timeline(tables, context)
    path = model_path(output.models_path, Task.REGRESSION, "streaming")
    transactions_stream, _ = run_concurrently(
        spark,
        lambda: _replay_input_table(
            data_dir, "property_transactions", output, batch_bytes
        ),
        lambda: EncodedRows.of_fold(timeline, timeline.test_fold)
        .trainer(Price())
        .fit(learner)
        .save(path),
    )
    first_year = transaction_years(timeline.rows).start
    return jobs.score_prices(
        transactions_stream, context, first_year, path, output
    ).result()


def stream_error_monitor(
    spark: SparkSession, data_dir: str, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Incrementally compute each price model's monthly error metrics from a stream of predictions."""
    output = RunFolder.scratch(spark, "stream")
    predictions_stream = _replay_input_table(
        data_dir, "price_predictions", output, batch_bytes
    )
    transactions_df = read_table(spark, data_dir, "property_transactions")
    return jobs.monitor_errors(predictions_stream, transactions_df, output).result()
