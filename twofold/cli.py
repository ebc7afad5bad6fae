"""Command-line interface: ``python -m twofold baseline|tune|score ...``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from twofold.errors import InputError
from twofold.functions.columns import SEED
from twofold.learners.families import BASELINE_MODELS, MODEL_FAMILIES
from twofold.learners.training_data import MAX_BINS
from twofold.operators.scoring import score_rows
from twofold.operators.selection import SCORERS
from twofold.operators.splits import ROW_KEY_COLUMNS, Splits
from twofold.plans.baseline import run_baseline
from twofold.plans.csv_jobs import score_delivery
from twofold.plans.tuning import run_tuning
from twofold.sources.deliveries import read_csv_folders
from twofold.sources.model_store import load_model
from twofold.sources.reports import ReportStore


def _resolve_source(spark: SparkSession, options: argparse.Namespace) -> Splits | str:
    if options.csv:
        if options.val or options.test:
            raise InputError(
                "--val and --test go with --train; --csv names all three splits."
            )
        return options.csv
    paths = {name: getattr(options, name) for name in ROW_KEY_COLUMNS}
    split_dfs = {name: spark.read.parquet(path) for name, path in paths.items() if path}
    return Splits.of(options.label_column, **split_dfs)


def _get_training_options(options: argparse.Namespace) -> dict:
    names = (
        "out_dir",
        "model",
        "experiment",
        "explain_rows",
        "seed",
        "label_column",
        "max_bins",
    )
    return {name: getattr(options, name) for name in names}


def _run_baseline_command(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    return run_baseline(
        spark, _resolve_source(spark, options), **_get_training_options(options)
    )


def _run_tune_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    leaderboard, _ = run_tuning(
        spark,
        _resolve_source(spark, options),
        scoring=options.scoring,
        n_folds=options.cv,
        resume=options.resume,
        **_get_training_options(options),
    )
    return leaderboard


def _run_score_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    model = load_model(spark, options.model)
    reports = ReportStore(spark, options.out_dir)
    if options.csv:
        scored_df = score_delivery(read_csv_folders(spark, options.csv), model, reports)
        return scored_df.groupBy("prediction").count()
    scored_df = reports.table(
        "scored", score_rows(spark.read.parquet(options.table), model)
    )
    return scored_df.groupBy(scored_df.columns[-1]).count()


def _add_training_arguments(
    parser: argparse.ArgumentParser, models: Sequence[str], experiment: str
) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--csv", help="folder with train.csv, test.csv and perhaps val.csv"
    )
    source.add_argument("--train", help="Parquet table of training rows")
    parser.add_argument("--val", help="Parquet table of validation rows")
    parser.add_argument("--test", help="Parquet table of test rows")
    parser.add_argument(
        "--label", dest="label_column", help="default: target, else condition"
    )
    parser.add_argument(
        "--max-bins", type=int, default=MAX_BINS, help="values that trees tell apart"
    )
    parser.add_argument("--model", choices=["all", *models], default="all")
    parser.add_argument(
        "--experiment", default=experiment, help="name under which the run is recorded"
    )
    parser.add_argument(
        "--explain-rows", type=int, help="explain a sample of this size, not all rows"
    )
    parser.add_argument("--seed", type=int, default=SEED)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="twofold", description="Binary classification on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    baseline = subparsers.add_parser(
        "baseline", help="train the standard models and pick a winner"
    )
    _add_training_arguments(baseline, list(BASELINE_MODELS), "baseline")

    tune = subparsers.add_parser(
        "tune", help="search each family by cross-validation and rank them"
    )
    _add_training_arguments(tune, list(MODEL_FAMILIES), "tuning")
    tune.add_argument("--scoring", choices=sorted(SCORERS), default="f1")
    tune.add_argument("--cv", type=int, default=5, help="number of folds")
    tune.add_argument(
        "--resume", action="store_true", help="keep finished fits, and reuse them"
    )

    score = subparsers.add_parser("score", help="score new rows with a saved model")
    score.add_argument("--model", required=True, help="folder of a saved model")
    source = score.add_mutually_exclusive_group(required=True)
    source.add_argument("--csv", help="folder of CSV files")
    source.add_argument("--table", help="Parquet table")

    for subparser, handler in (
        (baseline, _run_baseline_command),
        (tune, _run_tune_command),
        (score, _run_score_command),
    ):
        subparser.add_argument(
            "--out-dir", required=True, help="folder for reports and models"
        )
        subparser.set_defaults(run=handler)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand in a SparkSession configured by ``spark-submit`` or the Spark defaults."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    spark = SparkSession.builder.appName("twofold").getOrCreate()
    try:
        options.run(spark, options).show(truncate=False)
    except InputError as error:
        parser.error(str(error))
