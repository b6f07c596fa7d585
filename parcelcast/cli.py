"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import datetime
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from parcelcast.ml.catalog import BUDGETS
from parcelcast.ml.model import predict_all
from parcelcast.ml.targets import Task
from parcelcast.operators.splits import HIGH_VALUE_QUANTILE, Fractions
from parcelcast.operators.validation import is_error
from parcelcast.plans import discovery, ingest, markdown
from parcelcast.plans.evaluation import EVALUATIONS, EvaluationSettings
from parcelcast.plans.master import MarketContext, feature_timeline, write_master
from parcelcast.plans.profile import run_profile
from parcelcast.plans.refresh import MasterStore
from parcelcast.plans.robustness import run_robustness
from parcelcast.plans.saved_run import TrainedTask, stored_timeline
from parcelcast.plans.study import Study
from parcelcast.plans.training import TrainingSettings, prepare_run, train
from parcelcast.session import build_session
from parcelcast.sources.csv_files import read_records
from parcelcast.sources.deliveries import DeliveryFolder
from parcelcast.sources.manifest import read_manifest
from parcelcast.sources.run_folder import RunFolder
from parcelcast.sources.schemas import (
    INPUT_SCHEMAS,
    PRICE_PREDICTIONS_SCHEMA,
    RENT_CONTRACTS,
    TRANSACTIONS,
    TableSchema,
)
from parcelcast.sources.scratch import stored
from parcelcast.sources.tables import MarketTables, fingerprint, read_market
from parcelcast.streaming import jobs
from parcelcast.streaming.sinks import AVAILABLE_NOW_TRIGGER
from parcelcast.streaming.source import DEFAULT_BATCH_BYTES, stream_table

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments, RunFolder], int | None]

_OPTION_SPECS = {
    "input": {
        "required": True,
        "help": "folder of Parquet tables or of delivered CSV files",
    },
    "csv": {"action": "store_true", "help": "the input folder holds CSV files"},
    "file-names": {
        "nargs": 3,
        "metavar": ("TRANSACTIONS", "RENTS", "LODGING"),
        "default": [schema.file_name for schema in INPUT_SCHEMAS],
        "help": "the names of the three kinds of CSV file",
    },
    "manifest": {
        "required": True,
        "help": "Parquet table or JSON file of manifest entries",
    },
    "strict-hash": {
        "action": "store_true",
        "help": "treat a wrong checksum as an error",
    },
    "run": {"required": True, "help": "folder written by the train command"},
    "load-id": {
        "help": "name of the load to merge; without it the store is first built"
    },
    "lodging-lag": {
        "type": int,
        "default": 0,
        "help": "years by which lodging figures are delayed",
    },
    "as-of": {
        "type": datetime.datetime.fromisoformat,
        "default": datetime.datetime.now(),
        "help": "times after this count as future-dated",
    },
    "date-columns": {
        "nargs": "*",
        "default": discovery.DATE_COLUMNS,
        "help": "headers that hold times",
    },
    "task": {
        "type": Task,
        "choices": list(Task),
        "nargs": "+",
        "default": list(Task),
        "dest": "tasks",
    },
    "train-fraction": {"type": float, "default": Fractions.train},
    "validation-fraction": {"type": float, "default": Fractions.validation},
    "label-quantile": {
        "type": float,
        "help": "price quantile from which a sale is high value",
    },
    "budget": {
        "choices": list(BUDGETS),
        "default": "full",
        "help": "tree sizes and search grids",
    },
    "candidates": {
        "type": int,
        "help": "settings tried per tuned model, if not the budget's",
    },
    "tuning-folds": {"type": int, "default": TrainingSettings.tuning_folds},
    "backtest-folds": {"type": int, "default": TrainingSettings.backtest_folds},
    "subsampled-boosting": {
        "action": "store_true",
        "help": "add and tune the subsampled booster",
    },
    "resamples": {"type": int, "default": EvaluationSettings.resamples},
    "seed": {"type": int, "default": TrainingSettings.seed},
    "arrivals": {"required": True, "help": "folder in which new Parquet files appear"},
    "arrivals-schema": {
        "help": "the arriving files' columns and types, if not those of a registry export"
    },
    "batch-bytes": {
        "type": int,
        "default": DEFAULT_BATCH_BYTES,
        "help": "most bytes of files in one batch",
    },
    "every": {
        "help": "keep running at this interval, such as '5 minutes'; else stop when caught up"
    },
    "first-year": {
        "type": int,
        "required": True,
        "help": "year from which lodging figures carry",
    },
    "model": {"required": True, "help": "folder of one saved price model"},
}
_TABLE_OPTIONS = "input csv file-names"
_DELIVERY_OPTIONS = "input manifest strict-hash file-names"
_STREAM_OPTIONS = "arrivals arrivals-schema batch-bytes every"
_SPLIT_OPTIONS = "train-fraction validation-fraction"
_TRAINING_OPTIONS = f"""
    {_SPLIT_OPTIONS} label-quantile budget candidates tuning-folds backtest-folds subsampled-boosting
    lodging-lag seed"""


def _get_input_schemas(args: Arguments) -> list[TableSchema]:
    return [
        replace(schema, file_name=name)
        for schema, name in zip(INPUT_SCHEMAS, args.file_names)
    ]


def _load_input_tables(spark: SparkSession, args: Arguments) -> MarketTables:
    if not args.csv:
        return read_market(spark, args.input)
    file_scan = DeliveryFolder(spark, args.input).scan
    parsed_dfs = (
        read_records(file_scan, schema).drop("file_path")
        for schema in _get_input_schemas(args)
    )
    return MarketTables(*(stored(df, "parsed") for df in parsed_dfs))


def _get_split_fractions(args: Arguments) -> Fractions:
    return Fractions(args.train_fraction, args.validation_fraction)


def _build_training_settings(args: Arguments) -> TrainingSettings:
    budget = BUDGETS[args.budget]
    return TrainingSettings(
        fractions=_get_split_fractions(args),
        budget=replace(budget, candidates=args.candidates or budget.candidates),
        label_quantile=args.label_quantile or HIGH_VALUE_QUANTILE,
        tuning_folds=args.tuning_folds,
        backtest_folds=args.backtest_folds,
        with_subsampled_boosting=args.subsampled_boosting,
        lodging_lag=args.lodging_lag,
        seed=args.seed,
    )


def _print_tables(*tables: DataFrame) -> None:
    print("\n\n".join(map(markdown.table, tables)))


def _validate(spark: SparkSession, args: Arguments, output: RunFolder) -> int:
    """Check delivered files against a manifest; fail if any entry is an error."""
    delivery_folder = DeliveryFolder(spark, args.input)
    manifest = read_manifest(spark, args.manifest)
    report_df = ingest.validate(delivery_folder, manifest, output)
    _print_tables(
        report_df.filter("strict_status != 'ok'").orderBy("status", "entry_id")
    )
    return 0 if report_df.filter(is_error(args.strict_hash)).isEmpty() else 1


def _run_load(spark: SparkSession, args: Arguments, output: RunFolder) -> None:
    """Load all delivered CSV files into three typed tables, without validating them."""
    delivery_folder = DeliveryFolder(spark, args.input)
    for schema in _get_input_schemas(args):
        ingest.load_table(delivery_folder, schema, output)


def _run_ingest(spark: SparkSession, args: Arguments, output: RunFolder) -> None:
    """Validate deliveries, load those that pass, and build the master table from them."""
    delivery_folder = DeliveryFolder(spark, args.input)
    manifest = read_manifest(spark, args.manifest)
    tables = ingest.load_accepted(
        delivery_folder,
        manifest,
        output,
        strict_hash=args.strict_hash,
        schemas=_get_input_schemas(args),
    )
    write_master(tables, output, args.lodging_lag)


def _run_master(spark: SparkSession, args: Arguments, output: RunFolder) -> None:
    """Build the master table."""
    write_master(_load_input_tables(spark, args), output, args.lodging_lag)


def _run_refresh(spark: SparkSession, args: Arguments, output: RunFolder) -> None:
    """Build a master table that can take in later loads, or merge a load's sales and rents into it."""
    tables = _load_input_tables(spark, args)
    store = MasterStore(output)
    if args.load_id is None:
        store.initialize(tables)
    else:
        store.merge(args.load_id, tables.transactions, tables.rent_contracts)
        _print_tables(store.read(args.load_id).groupBy("change_kind").count())


def _run_profile(spark: SparkSession, args: Arguments, output: RunFolder) -> None:
    """Profile the three inputs."""
    _print_tables(
        run_profile(
            _load_input_tables(spark, args),
            output,
            args.as_of,
            _get_split_fractions(args),
            chart_data=True,
        )
    )


def _run_discover(spark: SparkSession, args: Arguments, output: RunFolder) -> None:
    """Load and profile all delivered CSV files with inferred columns and types."""
    delivery_folder = DeliveryFolder(spark, args.input)
    profile_df = discovery.profile_files(
        delivery_folder, output, args.as_of, args.date_columns
    )
    _print_tables(profile_df.orderBy("file_name", "column_name"))


def _train(spark: SparkSession, args: Arguments, output: RunFolder) -> None:
    """Train, tune, test and save models. The output folder becomes a run folder."""
    settings = _build_training_settings(args)
    _print_tables(
        *train(
            prepare_run(_load_input_tables(spark, args), output, settings),
            args.tasks,
            output,
            settings,
        )
    )


def _load_trained_tasks(spark: SparkSession, args: Arguments) -> list[TrainedTask]:
    run = RunFolder(spark, args.run)
    if trained_tasks := [
        t for task in Task if (t := TrainedTask(run, task)).is_finished
    ]:
        return trained_tasks
    raise FileNotFoundError(f"No finished run in {args.run}.")


def _run_evaluate(spark: SparkSession, args: Arguments, output: RunFolder) -> None:
    """Score a run's saved models again, and analyse each task's winner."""
    settings = EvaluationSettings(args.resamples, args.seed, args.label_quantile)
    _print_tables(
        *(
            EVALUATIONS[t.task](t.run, output, settings)
            for t in _load_trained_tasks(spark, args)
        )
    )


def _score(spark: SparkSession, args: Arguments, output: RunFolder) -> None:
    """Score every valid transaction of the input with all of a run's saved models."""
    trained_tasks = _load_trained_tasks(spark, args)
    master_df = stored(
        trained_tasks[0].master_from(_load_input_tables(spark, args)), "master"
    )
    for trained_task in trained_tasks:
        predictions_df = predict_all(
            trained_task.models(), master_df, ["transaction_id", "instance_date"]
        )
        output.write_table(f"{trained_task.task}_predictions", predictions_df)


def _run_robustness(spark: SparkSession, args: Arguments, output: RunFolder) -> None:
    """Backtest a run's winners on the input, or else on the run's own master table."""
    run = RunFolder(spark, args.run)
    if args.input is None:
        timeline = stored_timeline(run)
    else:
        tables = _load_input_tables(spark, args)
        timeline = feature_timeline(
            tables, TrainedTask(run, Task.REGRESSION).context_from(tables)
        )
    _print_tables(
        run_robustness(run, timeline, output, args.backtest_folds, args.label_quantile)
    )


def _run_study(spark: SparkSession, args: Arguments, output: RunFolder) -> None:
    """Run everything from delivered files, or resume such a run."""
    delivery_folder = DeliveryFolder(spark, args.input)
    study = Study(
        delivered=lambda: delivery_folder,
        files_stamp=fingerprint(delivery_folder.listing),
        manifest=read_manifest(spark, args.manifest),
        output=output,
        as_of=args.as_of,
        training=_build_training_settings(args),
        evaluation=EvaluationSettings(args.resamples, args.seed),
        strict_hash=args.strict_hash,
        schemas=_get_input_schemas(args),
    )
    _print_tables(study.run())


def _run_streaming_job(
    job: Callable, schema: str, args: Arguments, output: RunFolder, *job_args: object
) -> None:
    trigger = {"processingTime": args.every} if args.every else AVAILABLE_NOW_TRIGGER
    input_stream = stream_table(
        args.arrivals, args.arrivals_schema or schema, output, args.batch_bytes
    )
    job(input_stream, *job_args, output, trigger).query.awaitTermination()


def _run_stream_rents(spark: SparkSession, args: Arguments, output: RunFolder) -> None:
    """Keep the monthly rent figures current from arriving contract lines."""
    _run_streaming_job(jobs.aggregate_rents, RENT_CONTRACTS.export_schema, args, output)


def _run_stream_master(spark: SparkSession, args: Arguments, output: RunFolder) -> None:
    """Append arriving transactions with their rent and lodging features."""
    context = MarketContext.of(_load_input_tables(spark, args), args.lodging_lag)
    _run_streaming_job(
        jobs.enrich_transactions,
        TRANSACTIONS.export_schema,
        args,
        output,
        context,
        args.first_year,
    )


def _run_stream_prices(spark: SparkSession, args: Arguments, output: RunFolder) -> None:
    """Price arriving transactions with a saved model."""
    context = MarketContext.of(_load_input_tables(spark, args), args.lodging_lag)
    _run_streaming_job(
        jobs.score_prices,
        TRANSACTIONS.export_schema,
        args,
        output,
        context,
        args.first_year,
        args.model,
    )


def _run_stream_errors(spark: SparkSession, args: Arguments, output: RunFolder) -> None:
    """Keep monthly error figures current from arriving price predictions."""
    _run_streaming_job(
        jobs.monitor_errors,
        PRICE_PREDICTIONS_SCHEMA,
        args,
        output,
        _load_input_tables(spark, args).transactions,
    )


# Maps each subcommand to its handler and options. A trailing "?" makes a required option optional.
_COMMANDS: dict[str, tuple[Command, str]] = {
    "validate": (_validate, "input manifest strict-hash"),
    "load": (_run_load, "input file-names"),
    "ingest": (_run_ingest, f"{_DELIVERY_OPTIONS} lodging-lag"),
    "master": (_run_master, f"{_TABLE_OPTIONS} lodging-lag"),
    "refresh": (_run_refresh, f"{_TABLE_OPTIONS} load-id"),
    "profile": (_run_profile, f"{_TABLE_OPTIONS} {_SPLIT_OPTIONS} as-of"),
    "discover": (_run_discover, "input date-columns as-of"),
    "train": (_train, f"{_TABLE_OPTIONS} task {_TRAINING_OPTIONS}"),
    "evaluate": (_run_evaluate, "run resamples seed label-quantile"),
    "score": (_score, f"run {_TABLE_OPTIONS}"),
    "robustness": (
        _run_robustness,
        "run input? csv file-names backtest-folds label-quantile",
    ),
    "study": (_run_study, f"{_DELIVERY_OPTIONS} {_TRAINING_OPTIONS} as-of resamples"),
    "stream-rents": (_run_stream_rents, _STREAM_OPTIONS),
    "stream-master": (
        _run_stream_master,
        f"{_STREAM_OPTIONS} {_TABLE_OPTIONS} lodging-lag first-year",
    ),
    "stream-prices": (
        _run_stream_prices,
        f"{_STREAM_OPTIONS} {_TABLE_OPTIONS} lodging-lag first-year model",
    ),
    "stream-errors": (_run_stream_errors, f"{_STREAM_OPTIONS} {_TABLE_OPTIONS}"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "parcelcast", description="Property-market analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("--output", required=True, help="folder for the results")
        subparser.add_argument(
            "--csv-copies", action="store_true", help="write result tables as CSV too"
        )
        for option in options.split():
            flag = option.rstrip("?")
            overrides = {"required": False} if "?" in option else {}
            subparser.add_argument(f"--{flag}", **_OPTION_SPECS[flag] | overrides)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    spark = spark or build_session()
    return (
        args.command(spark, args, RunFolder(spark, args.output, args.csv_copies)) or 0
    )
