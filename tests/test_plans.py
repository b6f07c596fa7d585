"""Tests for the query plan properties that determine whether a job scales."""

from __future__ import annotations

import re

import pytest

from parcelcast.operators.price_metrics import largest_errors, with_residuals
from parcelcast.plans.master import feature_timeline, build_master
from parcelcast.queries import evaluation, master
from parcelcast.sources.tables import read_market, read_table
from tests.support import settings


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_monthly_aggregates_read_five_columns_and_shuffle_once(
    spark, small_dir, plan_of
):
    plan = plan_of(master.rent_monthly_aggregates(spark, small_dir))
    assert re.search(r"ReadSchema: struct<(\w+:\w+,?){5}>", plan)
    assert "IsNotNull(contract_start_date)" in plan and "partial_sum" in plan
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1


def test_master_table_runs_in_jvm_and_uses_equi_joins(
    spark, small_dir, plan_of, either_plan
):
    plan = plan_of(build_master(read_market(spark, small_dir)))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_lookups_over_size_limit_are_not_broadcast(
    spark, small_dir, plan_of, large_data_plans
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(evaluation.error_by_year(spark, small_dir))
    assert "SortMergeJoin" in plan and "_row_salt" in plan


def test_fold_bounds_are_pushed_down_to_scan(spark, small_dir, plan_of):
    timeline = feature_timeline(read_market(spark, small_dir))
    plan = plan_of(timeline.test_rows(timeline.validation_fold))
    start = timeline.train_rows
    end = timeline.development_rows
    assert f"GreaterThanOrEqual(_mark,{start}), LessThan(_mark,{end})" in plan


def test_largest_errors_applies_limit_before_shuffle(spark, small_dir, plan_of):
    residuals_df = with_residuals(read_table(spark, small_dir, "price_predictions"))
    top_errors_df = largest_errors(
        residuals_df, ["run_id", "model_name", "split_name"], "prediction_id"
    )
    assert re.search(r"row_number\(\), 25, Partial", plan_of(top_errors_df))


def test_large_group_windows_are_partitioned_by_slice(
    spark, small_dir, plan_of, large_data_plans
):
    plan = plan_of(evaluation.roc_and_precision_recall_curves(spark, small_dir))
    score_window_keys = re.findall(r"windowspecdefinition\(([^()]*)y_score", plan)
    assert score_window_keys and all(
        "value_slice" in keys for keys in score_window_keys
    )
