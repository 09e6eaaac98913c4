"""Command-line interface for the jobs. Each command writes its tables and previews its result."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast import schemas
from shelfcast.operators.backtesting import rolling_backtest
from shelfcast.operators.evaluation import evaluate, evaluation_runs
from shelfcast.operators.models import get_current_models
from shelfcast.operators.planning import preview
from shelfcast.operators.series import pack_sales
from shelfcast.plans import scoring
from shelfcast.plans.evaluation import evaluate_and_log
from shelfcast.plans.history_upkeep import history_table, merge_sales
from shelfcast.plans.model_upkeep import load_models, publish_models, refit_changed
from shelfcast.plans.quarantine import quarantine_bad_lines
from shelfcast.plans.submission import write_submission
from shelfcast.plans.training import train_and_forecast
from shelfcast.plans.workflow import Workflow
from shelfcast.queries.catalog import all_queries
from shelfcast.session import build_session
from shelfcast.settings import (
    ADDITIVE,
    DEFAULT_EXPERIMENT,
    DEFAULT_SETTINGS,
    HORIZON_DAYS,
    MULTIPLICATIVE,
    ModelSettings,
)
from shelfcast.sources.csv_files import read_sales, stream_records
from shelfcast.sources.forecast_store import read_forecasts
from shelfcast.sources.landing import land_folder
from shelfcast.sources.model_files import read_model_files
from shelfcast.sources.tables import read_parquet, overwrite_table, stream_parquet
from shelfcast.sources.tracker import DEFAULT_CONNECTIONS, export_runs, open_tracker
from shelfcast.streaming.files import FileIngestJob
from shelfcast.streaming.requests import ScoringJob, TrafficJob
from shelfcast.streaming.sales import (
    AccuracyJob,
    BreachAlertJob,
    DailyHistoryJob,
    ForecastRefreshJob,
)

Arguments = argparse.Namespace

# Streaming job name -> (job class, stream reader, input schema, lookup table argument).
_STREAMS = {
    "ingest": (FileIngestJob, stream_records, schemas.SALES, None),
    "history": (DailyHistoryJob, stream_parquet, schemas.SALES, None),
    "refresh": (ForecastRefreshJob, stream_parquet, schemas.SALES, None),
    "accuracy": (AccuracyJob, stream_parquet, schemas.SALES, "models"),
    "alerts": (BreachAlertJob, stream_parquet, schemas.SALES, "forecasts"),
    "score": (ScoringJob, stream_parquet, schemas.REQUESTS, "models"),
    "traffic": (TrafficJob, stream_parquet, schemas.REQUESTS, "models"),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"shelfcast {args.command}"
    )
    args.run(spark, args).show(truncate=False)


def _run_workflow(spark: SparkSession, args: Arguments) -> DataFrame:
    """Land the train, test and sample_submission files, then train, then evaluate. Resumable."""
    tracker = args.tracker and open_tracker(spark, args.tracker, args.connections)
    options = (
        args.run_date,
        args.cutoff,
        _build_model_settings(args),
        args.experiment,
        tracker,
    )
    workflow = Workflow(spark, args.source, args.lake, *options)
    workflow.start()
    return workflow.stage_report()


def _land_datasets(spark: SparkSession, args: Arguments) -> DataFrame:
    """Copy the three datasets into a landing directory, unless they already exist."""
    return land_folder(spark, args.source, args.landing)


def _train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fit one model per store and item, and write <output>/forecasts."""
    return train_and_forecast(
        spark,
        args.sales,
        args.output,
        args.run_date,
        save_models=args.save_models,
        settings=_build_model_settings(args),
        horizon_days=args.horizon_days,
        sales_format=args.format,
    )


def _evaluate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Evaluate a forecast table against historical actuals, write the results and log the runs."""
    return evaluate_and_log(
        spark, args.forecasts, args.output, args.cutoff, experiment=args.experiment
    )


def _backtest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train up to each cutoff, and write the holdout errors to <output>/backtest."""
    series = pack_sales(read_sales(spark, args.sales, args.format))
    errors = rolling_backtest(
        series, args.cutoffs, _build_model_settings(args), args.horizon_days
    )
    return overwrite_table(errors, f"{args.output}/backtest")


def _predict(spark: SparkSession, args: Arguments) -> DataFrame:
    """Predict one day of one series from saved models."""
    return scoring.score_single_request(
        load_models(spark, args.models), args.date, args.store, args.item
    )


def _score(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score a Parquet table of requests or raw form posts, and write <output>/answers."""
    score = scoring.score_form_posts if args.form_posts else scoring.score_requests
    schema = schemas.FORM_POSTS if args.form_posts else schemas.REQUESTS
    responses = score(
        read_parquet(spark, args.requests, schema), load_models(spark, args.models)
    )
    return overwrite_table(responses, f"{args.output}/answers")


def _preview(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the first rows of a forecast table."""
    return preview(read_forecasts(spark, args.forecasts))


def _validate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Parse sales CSV files into a typed table and quarantine invalid lines."""
    return quarantine_bad_lines(spark, args.sales, args.output)


def _submit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fill in the landed submission template."""
    return write_submission(
        spark, args.landing, args.output, _build_model_settings(args)
    )


def _merge(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge a batch of sales into the daily history table. Idempotent per batch number."""
    table = history_table(spark, args.history)
    merge_sales(table, read_sales(spark, args.sales, args.format), args.batch)
    if args.compact:
        table.compact()
        logging.getLogger(__name__).info(
            "no longer needed: %s", table.superseded_folders()
        )
    return table.read()


def _refit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update a model table incrementally, refitting only the series whose history changed."""
    series = pack_sales(read_sales(spark, args.sales, args.format))
    return refit_changed(
        series, args.folder, args.run_date, _build_model_settings(args)
    )


def _publish(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate models and upsert them into a registry's serving table."""
    return publish_models(load_models(spark, args.models), args.registry, args.in_bulk)


def _import_models(spark: SparkSession, args: Arguments) -> DataFrame:
    """Convert a directory of pickled forecasters into <output>/models."""
    table = overwrite_table(
        read_model_files(spark, args.files), f"{args.output}/models"
    )
    return table.groupBy("problem").count()


def _export_runs(spark: SparkSession, args: Arguments) -> DataFrame:
    """Send a forecast table's evaluation runs to a tracking server (URL) or a drop folder."""
    runs = evaluation_runs(evaluate(read_forecasts(spark, args.forecasts), args.cutoff))
    tracker = open_tracker(spark, args.tracker, args.connections)
    return export_runs(runs, tracker, args.experiment, args.deliveries)


def _stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a streaming job on the files that arrive in a directory."""
    job_class, reader, schema, lookup = _STREAMS[args.job]
    lookup_tables = []

    def read_models() -> DataFrame:
        return get_current_models(load_models(spark, args.models))

    if lookup and not getattr(args, lookup):
        raise SystemExit(f"the {args.job} job needs --{lookup}")
    if lookup == "models":
        lookup_tables.append(
            read_models() if job_class.needs_same_lookups else read_models
        )
    elif lookup == "forecasts":
        lookup_tables.append(read_forecasts(spark, args.forecasts))
    job = job_class(spark, args.folder, *lookup_tables)
    stream = reader(spark, args.inbox, schema)
    if args.every is None:
        return job.catch_up(stream, args.compact_every)
    with job.follow(stream, args.every, args.compact_every) as query:
        query.awaitTermination()
    return job.result()


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a predefined query on a data directory."""
    result = all_queries()[args.name](spark, args.data_dir)
    return (
        overwrite_table(result, f"{args.output}/{args.name}") if args.output else result
    )


def _build_model_settings(args: Arguments) -> ModelSettings:
    return ModelSettings(
        interval_width=args.interval_width,
        seasonality_mode=args.seasonality_mode,
        weekly_seasonality=not args.no_weekly,
        yearly_seasonality=not args.no_yearly,
        trim_outliers=args.trim_outliers,
    )


def _build_parser() -> argparse.ArgumentParser:
    date_arg = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    arg_specs = {
        "job": {"choices": _STREAMS},
        "name": {
            "choices": all_queries(),
            "metavar": "name",
            "help": "one of: %(choices)s",
        },
        "output": {"help": "the folder that the command writes its tables into"},
        "store": {"type": int},
        "item": {"type": int},
        "batch": {"type": int, "help": "0 for the first batch, then 1, 2, ..."},
        "cutoffs": {
            **date_arg,
            "nargs": "+",
            "help": "the first held-out day of each backtest",
        },
        "--run-date": {
            **date_arg,
            "default": date.today(),
            "help": "names the run (default: today)",
        },
        "--cutoff": {
            **date_arg,
            "help": "score only the history before this day (default: all)",
        },
        "--experiment": {"default": DEFAULT_EXPERIMENT},
        "--format": {
            "choices": ("csv", "parquet"),
            "default": "csv",
            "help": "of the sales",
        },
        "--horizon-days": {"type": int, "default": HORIZON_DAYS},
        "--interval-width": {"type": float, "default": DEFAULT_SETTINGS.interval_width},
        "--seasonality-mode": {
            "choices": (MULTIPLICATIVE, ADDITIVE),
            "default": MULTIPLICATIVE,
        },
        "--no-weekly": {"action": "store_true", "help": "fit no weekly pattern"},
        "--no-yearly": {"action": "store_true", "help": "fit no yearly pattern"},
        "--trim-outliers": {"action": "store_true", "help": "hide spikes from the fit"},
        "--save-models": {"action": "store_true", "help": "also write <output>/models"},
        "--form-posts": {
            "action": "store_true",
            "help": "the requests are form-encoded bodies",
        },
        "--every": {
            "help": "keep running, with a batch every e.g. '1 minute' (default: catch up)"
        },
        "--compact": {
            "action": "store_true",
            "help": "then combine all batches into one folder",
        },
        "--compact-every": {
            "type": int,
            "help": "combine the stored batches after so many",
        },
        "--in-bulk": {
            "action": "store_true",
            "help": "one folder for all training dates",
        },
        "--tracker": {
            "help": "also send the runs to this tracking server (URL) or drop folder"
        },
        "--connections": {
            "type": int,
            "default": DEFAULT_CONNECTIONS,
            "help": "to the server",
        },
    }
    model = (
        "--interval-width --seasonality-mode --no-weekly --no-yearly --trim-outliers"
    )
    tracking = "--cutoff --experiment --connections"
    parser = argparse.ArgumentParser(prog="shelfcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[SparkSession, Arguments], DataFrame], usage: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in usage.split():
            subparser.add_argument(argument, **arg_specs.get(argument, {}))

    add_command(
        "workflow",
        _run_workflow,
        f"source lake --run-date --tracker {tracking} {model}",
    )
    add_command("land", _land_datasets, "source landing")
    add_command(
        "train",
        _train,
        f"sales output --save-models --run-date --format --horizon-days {model}",
    )
    add_command("evaluate", _evaluate, "forecasts output --cutoff --experiment")
    add_command(
        "backtest", _backtest, f"sales output cutoffs --format --horizon-days {model}"
    )
    add_command("predict", _predict, "models date store item")
    add_command("score", _score, "models requests output --form-posts")
    add_command("preview", _preview, "forecasts")
    add_command("validate", _validate, "sales output")
    add_command("submit", _submit, f"landing output {model}")
    add_command("merge", _merge, "sales history batch --format --compact")
    add_command("refit", _refit, f"sales folder --run-date --format {model}")
    add_command("publish", _publish, "models registry --in-bulk")
    add_command("import-models", _import_models, "files output")
    add_command("export-runs", _export_runs, f"forecasts tracker deliveries {tracking}")
    add_command(
        "stream",
        _stream,
        "job inbox folder --models --forecasts --every --compact-every",
    )
    add_command("query", _query, "name data_dir --output")
    return parser
