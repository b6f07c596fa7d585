"""Streaming jobs. Each reuses the batch operators to keep streaming and batch results consistent.

No job sets a watermark: records can arrive years late and must still be counted, and one mistyped
future date would advance the watermark past all valid event times. State is one row per group and
month, not per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelcast.functions.sqltext import aliased_columns
from parcelcast.ml.model import FittedModel
from parcelcast.operators.cleaning import clean_transactions
from parcelcast.operators.price_metrics import with_residuals
from parcelcast.operators.rent_history import (
    AREA_MONTH,
    monthly_metrics,
    monthly_totals,
)
from parcelcast.plans.master import MarketContext
from parcelcast.plans.segments import transaction_facts
from parcelcast.sources.run_folder import RunFolder
from parcelcast.sources.scratch import stored
from parcelcast.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    StreamingJob,
    Trigger,
    append_batches,
    upsert_aggregates,
    upsert_sums,
)


def aggregate_rents(
    contracts: DataFrame, output: RunFolder, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingJob:
    """Update the rent metrics per area and start month as contract lines arrive."""
    metrics_df = monthly_metrics(monthly_totals(contracts))
    return upsert_aggregates(metrics_df, AREA_MONTH, output, "rent_monthly", trigger)


def enrich_transactions(
    transactions: DataFrame,
    context: MarketContext,
    first_year: int,
    output: RunFolder,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingJob:
    """Enrich each valid incoming transaction with all master table columns and append it.

    A stream's earliest year is not known up front, so lodging metrics are forward-filled from ``first_year``.
    """

    def enrich_batch(batch_df: DataFrame) -> DataFrame:
        return context.enrich(clean_transactions(batch_df), first_year)

    return append_batches(
        transactions, enrich_batch, output, "enriched_transactions", trigger
    )


def score_prices(
    transactions: DataFrame,
    context: MarketContext,
    first_year: int,
    model_path: str,
    output: RunFolder,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingJob:
    """Score each valid incoming transaction with a saved model and append the predicted price.

    ``first_year`` is the first year of the master table that the model was trained on.
    """
    model = FittedModel.load(output.spark, model_path)

    def score_batch(batch_df: DataFrame) -> DataFrame:
        cleaned_df = clean_transactions(batch_df, verbatim=["transaction_id"])
        scored_df = model.predict(context.enrich(cleaned_df, first_year))
        return scored_df.selectExpr(
            "transaction_id", "instance_date", "actual_worth y_true", "y_pred"
        )

    return append_batches(transactions, score_batch, output, "streamed_prices", trigger)


def monitor_errors(
    predictions: DataFrame,
    transactions: DataFrame,
    output: RunFolder,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingJob:
    """Update each model's error, bias and interval coverage per transaction month as predictions arrive."""
    model_keys = ["run_id", "model_name", "split_name"]
    month_col = "transaction_month"
    months_df = stored(
        transaction_facts(transactions, [month_col]), "transaction-months"
    )
    agg_exprs = {
        "row_count": "count(1)",
        "residual_sum": "sum(residual)",
        "absolute_sum": "sum(absolute_error)",
        "square_sum": "sum(residual * residual)",
        "bounded_count": "count(is_covered)",
        "covered_count": "count_if(is_covered)",
    }

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        # Pre-aggregate so the join sees one row per transaction and model, however often it was scored.
        totals_df = (
            with_residuals(batch_df)
            .groupBy(*model_keys, "transaction_id")
            .agg(*aliased_columns(agg_exprs))
        )
        joined_df = totals_df.join(months_df.dropna(subset=month_col), "transaction_id")
        return joined_df.groupBy(*model_keys, month_col).agg(
            *aliased_columns({name: f"sum({name})" for name in agg_exprs})
        )

    metric_cols = aliased_columns(
        mean_residual="residual_sum / row_count",
        mae="absolute_sum / row_count",
        rmse="sqrt(square_sum / row_count)",
        interval_coverage="try_divide(covered_count, bounded_count)",
    )
    job = upsert_sums(
        predictions,
        aggregate_batch,
        [*model_keys, month_col],
        output,
        "monthly_errors",
        trigger,
    )
    return StreamingJob(
        job.query,
        lambda: job.read().select(*model_keys, month_col, "row_count", *metric_cols),
    )
