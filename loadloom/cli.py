"""Command-line interface."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from loadloom.diagnostics.columns import ForecastColumns
from loadloom.diagnostics.horizons import review_origins
from loadloom.diagnostics.report import write_report
from loadloom.features.settings import STUDY, StudySettings
from loadloom.features.table import FeatureTable
from loadloom.models import experiments
from loadloom.models.experiments import MODELS
from loadloom.models.forecaster import Forecaster
from loadloom.operators.folds import Period
from loadloom.operators.grids import TimeGrid
from loadloom.plans.catalog import JOBS
from loadloom.plans.features import read_forecast_inputs, store_features
from loadloom.session import build_session
from loadloom.sources import load_exports, weather
from loadloom.sources.city_files import read_city_files
from loadloom.sources.holidays import french_holidays
from loadloom.sources.store import StoredTable
from loadloom.sources.tables import SCHEMAS, ZONE_ORIGINS, read_table
from loadloom.sources.upserts import DayPartitioning
from loadloom.stages import load_fitted, save_fitted
from loadloom.streaming import load_feed, weather_feed

STREAMS = {
    "load": load_feed.CURRENT_LOAD,
    "health": load_feed.FEED_HEALTH,
    "features": load_feed.LAG_FEATURES,
    "errors": load_feed.FORECAST_ERRORS,
    "weather": weather_feed.WEATHER_ARCHIVE,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command is None:
        for name, job in JOBS.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
    else:
        arguments.command(SparkSession.getActiveSession() or build_session(), arguments)


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a job and write its result to OUTPUT/result, or show the first rows."""
    job = JOBS[arguments.job]
    options = (
        {"output": arguments.output}
        if "output" in inspect.signature(job).parameters
        else {}
    )
    result = job(spark, arguments.data, **options)
    if arguments.output:
        StoredTable(spark, f"{arguments.output}/result").write(result)
    else:
        result.show()


def _ingest_weather(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Ingest weather data for the listed cities that are not yet in OUTPUT."""
    responses = spark.read.schema(SCHEMAS["weather_responses"]).parquet(
        arguments.responses
    )
    cities = spark.read.schema(SCHEMAS["cities"]).parquet(arguments.cities)
    weather.ingest_weather(responses, cities, arguments.output)


def _ingest_city_files(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Ingest weather_{city}.parquet files into one table, optionally filtered by city."""
    weather_df = read_city_files(spark, arguments.source, arguments.cities).distinct()
    StoredTable(spark, arguments.output).write(weather_df)


def _review_forecasts(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Write forecasts and observed load for the zones and origins listed in a Parquet table."""
    forecasts = read_table(spark, arguments.data, "horizon_forecasts")
    readings = read_table(spark, arguments.data, "load_readings")
    review_df = review_origins(
        forecasts, readings, spark.read.parquet(arguments.origins)
    )
    StoredTable(spark, arguments.output).write(review_df)


def _ingest_load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Ingest a directory of load exports into the hourly load table."""
    reader = (
        load_exports.read_landed if arguments.landed else load_exports.read_downloads
    )
    grid = TimeGrid(arguments.start, arguments.end)
    load_exports.ingest_exports(reader(spark, arguments.source), grid, arguments.output)


def _build_features(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Build and write the feature table from load downloads and weather_{city}.parquet files."""
    grid = TimeGrid(arguments.start, arguments.end)
    FeatureTable.build(
        load_exports.hourly_load(
            load_exports.read_downloads(spark, arguments.source), grid
        ),
        read_city_files(spark, arguments.source, arguments.cities),
        french_holidays(spark, grid.start.year, grid.end.year + 1),
        StudySettings(grid, tuple(arguments.cities)),
    ).write(arguments.output)


def _backtest(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Backtest a model on a stored feature table and write forecast diagnostics."""
    table = FeatureTable.read(spark, arguments.features)
    forecasts = experiments.run_backtest(table, arguments.model, arguments.output)
    columns = ForecastColumns(tie_break=tuple(ZONE_ORIGINS.columns))
    summary = write_report(forecasts, [], f"{arguments.output}/diagnostics", columns)
    summary.orderBy("fold_idx").show(truncate=False)


def _search(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Tune a model on a stored feature table by random search."""
    table = FeatureTable.read(spark, arguments.features)
    search = (
        experiments.run_nested_search if arguments.nested else experiments.run_search
    )
    result = search(
        table, arguments.model, arguments.output, arguments.candidates, arguments.seed
    )
    result.orderBy("fold_idx" if arguments.nested else "rank_no").show()


def _fit(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Fit a forecaster and save it with its feature settings."""
    table = store_features(spark, arguments.data)
    candidate = MODELS[arguments.model]()
    forecaster = Forecaster.fit(table, candidate, Period(end=arguments.before))
    save_fitted(spark, arguments.forecaster, forecaster)


def _describe(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """List the inputs and parameters of a saved forecaster."""
    forecaster = load_fitted(spark, arguments.forecaster)
    description = {"inputs": forecaster.inputs, "parameters": forecaster.parameters}
    print(json.dumps(description, indent=2, default=str))


def _score(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Forecast new origins from the raw tables with a saved forecaster."""
    forecaster = load_fitted(spark, arguments.forecaster)
    if arguments.live_until:
        forecaster = forecaster.live_until(arguments.live_until)
    tables = read_forecast_inputs(spark, arguments.data)
    StoredTable(spark, arguments.output).write(
        forecaster.predict(tables, Period(arguments.since))
    )


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Incrementally update a stored table from Parquet files arriving in INBOX/{table}."""
    job = STREAMS[arguments.stream]
    if arguments.period_days:
        job = replace(job, periods=DayPartitioning(arguments.period_days))
    job.start(
        spark, arguments.inbox, arguments.output, arguments.every
    ).awaitTermination()


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "loadloom", epilog="Times are ISO 8601, by default in UTC."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("jobs", help="List the jobs.").set_defaults(command=None)

    def add_command(
        name: str, command: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True)
        return subparser

    run = add_command("run", _run_job, "data")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--output")

    add_command("ingest-weather", _ingest_weather, "responses", "cities", "output")

    city_files = add_command(
        "ingest-city-files", _ingest_city_files, "source", "output"
    )
    city_files.add_argument("--cities", nargs="+")

    add_command("review", _review_forecasts, "data", "origins", "output")

    ingest_load = add_command("ingest-load", _ingest_load, "source", "output")
    ingest_load.add_argument(
        "--landed", action="store_true", help="SOURCE holds numbered lines"
    )

    build_features = add_command("build-features", _build_features, "source", "output")
    build_features.add_argument(
        "--cities", nargs="+", required=True, help="the largest first"
    )
    for subparser in (ingest_load, build_features):
        subparser.add_argument(
            "--start", type=_parse_timestamp, default=STUDY.grid.start
        )
        subparser.add_argument("--end", type=_parse_timestamp, default=STUDY.grid.end)

    backtest = add_command("backtest", _backtest, "features", "output")

    search = add_command("search", _search, "features", "output")
    search.add_argument("--candidates", type=int, default=experiments.N_CANDIDATES)
    search.add_argument("--seed", type=int, default=0)
    search.add_argument(
        "--nested", action="store_true", help="search inside every backtest fold"
    )

    fit = add_command("fit", _fit, "data", "forecaster")
    fit.add_argument(
        "--before", type=_parse_timestamp, default=Period().end, help="end of training"
    )
    for subparser in (backtest, search, fit):
        subparser.add_argument("--model", choices=MODELS, default="boosted")

    add_command("describe", _describe, "forecaster")

    score = add_command("score", _score, "data", "forecaster", "output")
    score.add_argument(
        "--since", type=_parse_timestamp, default=Period().start, help="first origin"
    )
    score.add_argument(
        "--live-until", type=_parse_timestamp, help="last origin, even without a target"
    )

    stream = add_command("stream", _stream, "inbox", "output")
    stream.add_argument("stream", choices=STREAMS)
    stream.add_argument(
        "--every", help="for example '5 minutes'; else stop when caught up"
    )
    stream.add_argument(
        "--period-days", type=int, help="days per part of the stored tables"
    )
    return parser
