"""Command-line interface with one subcommand per job."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillcast.columns import LABEL_COLUMNS
from tillcast.errors import InputError
from tillcast.forecasting.daily import HORIZONS, WITH_JITTER, ForecastOptions
from tillcast.forecasting.series import CATEGORY_AND_STATE, DEFAULT_HORIZON
from tillcast.models.dataset import SPLIT_DATE
from tillcast.models.formulas import CHAMPION
from tillcast.models.store import ModelStore
from tillcast.models.training import ALL_MODELS, ModelSettings
from tillcast.operators.cleaning import DEFAULT_RULES, CleaningRules
from tillcast.plans import (
    analysis,
    dashboard,
    explore,
    forecast,
    ingest,
    modelling,
    prepare,
)
from tillcast.plans.refresh import RefreshPipeline
from tillcast.plans.upserts import DailyTotalsTable, FeatureTable
from tillcast.session import build_session
from tillcast.sources import tables
from tillcast.sources.export_folder import read_export_files
from tillcast.sources.inputs import parsed_history, read_history
from tillcast.streaming import history, orders, predictions, preparation
from tillcast.streaming.ingest import ingest_folder
from tillcast.streaming.sinks import RunningJob, StreamOutput

log = logging.getLogger(__name__)

Handler = Callable[[SparkSession, Namespace], DataFrame | RunningJob]

ARGUMENTS = {
    "csv_files": {"help": "folder of raw CSV exports"},
    "export": {"help": "raw order lines"},
    "history": {"help": "typed order lines"},
    "views": {"help": "saved views, as Parquet or a .json file"},
    "weights": {"help": "Parquet table of saved linear models"},
    "requests": {"help": "what-if requests"},
    "predictions": {"help": "Parquet files of logged predictions"},
    "models": {"help": "the folder of models that train wrote"},
    "output": {"help": "folder that the job writes to"},
    "load_id": {"help": "name of this load; a name is applied only once"},
    "--quarantine": {"help": "folder for the dropped rows and their reasons"},
    "--categories": {"nargs": "+", "help": "keep only these categories"},
    "--ship-states": {"nargs": "+", "help": "keep only these states"},
    "--segments": {"nargs": "+", "help": "keep only these segments"},
    "--dates": {
        "nargs": 2,
        "type": date.fromisoformat,
        "default": (None, None),
        "metavar": ("FIRST", "LAST"),
    },
    "--split-date": {
        "type": date.fromisoformat,
        "default": SPLIT_DATE,
        "help": "first date of the held-out period (default: %(default)s)",
    },
    "--horizon": {
        "type": int,
        "choices": HORIZONS,
        "default": DEFAULT_HORIZON,
        "metavar": "DAYS",
        "help": f"days to forecast, {HORIZONS[0]} to {HORIZONS[-1]} (default: %(default)s)",
    },
    "--jitter": {
        "type": float,
        "default": WITH_JITTER.jitter,
        "help": "0 turns it off (default: %(default)s)",
    },
    "--by": {
        "nargs": "*",
        "choices": LABEL_COLUMNS,
        "default": CATEGORY_AND_STATE,
        "help": "series columns",
    },
    "--model": {
        "default": CHAMPION,
        "help": "saved model to use (default: %(default)s)",
    },
    "--interval": {
        "help": "keep running and look for input this often, like '1 minute'; else end when done"
    },
    "--state-partitions": {
        "type": int,
        "default": StreamOutput.state_partitions,
        "help": "parts of the job's state, fixed at its first start (default: %(default)s)",
    },
    "--models": {
        "nargs": "+",
        "default": ALL_MODELS,
        "help": f"default: {' '.join(ALL_MODELS)}",
    },
}

RULE_OPTIONS = {
    "--status-pattern": {
        "default": DEFAULT_RULES.status_pattern,
        "help": "fulfilled lines (default: %(default)s)",
    },
    "--date-formats": {
        "nargs": "+",
        "default": (),
        "help": "further date patterns to try, like yyyy-MM-dd",
    },
    "--fence-multiplier": {
        "type": float,
        "default": DEFAULT_RULES.fence_multiplier,
        "help": "interquartile ranges from the quartiles to the outlier fences (default: %(default)s)",
    },
}
FENCE_OPTIONS = {
    "--approximate-fences": {
        "action": "store_true",
        "help": "estimate the quartiles in one scan",
    }
}
MODEL_OPTIONS = {
    f"--{field.name.replace('_', '-')}": {
        "type": field.type,
        "default": field.default,
        "help": "default: %(default)s",
    }
    for field in fields(ModelSettings)
}
ARGUMENTS |= RULE_OPTIONS | FENCE_OPTIONS | MODEL_OPTIONS
RULES, FENCES, SETTINGS = map(
    " ".join, (RULE_OPTIONS, FENCE_OPTIONS, ["--split-date", *MODEL_OPTIONS])
)


def _rules(args: Namespace) -> CleaningRules:
    approximate = getattr(args, "approximate_fences", False)
    return CleaningRules(
        args.status_pattern,
        tuple(args.date_formats),
        args.fence_multiplier,
        approximate,
    )


def _build_model_settings(args: Namespace) -> ModelSettings:
    return ModelSettings(
        **{field.name: getattr(args, field.name) for field in fields(ModelSettings)}
    )


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load CSV exports into one raw table, setting aside files that lack columns."""
    return ingest.run(spark, args.csv_files, args.output)


def _prepare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean a Parquet or CSV export, add features, and store the prepared table."""
    return prepare.run(
        spark, args.export, args.output, _rules(args), args.quarantine
    ).table


def _analyze(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the exploratory tables of a Parquet history or a prepared table."""
    return analysis.run(spark, args.history, args.output)


def _run_slice(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract the lines that a filter selects, and show their KPIs."""
    return explore.extract_slice(
        read_history(spark, args.history),
        args.output,
        categories=args.categories,
        ship_states=args.ship_states,
        segments=args.segments,
        start_date=args.dates[0],
        end_date=args.dates[1],
    )


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and compare the four models."""
    return modelling.run(
        spark, args.history, args.output, args.split_date, _build_model_settings(args)
    )


def _run_what_if(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer what-if requests with the trained models."""
    requests = tables.WHATIF_REQUESTS.read(spark, args.requests)
    lines = read_history(spark, args.history)
    return explore.answer_what_if(
        requests, lines, ModelStore(spark, args.models), args.output
    )


def _run_compare_answers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer what-if requests with each of several models, training those that are not stored yet."""
    requests = tables.WHATIF_REQUESTS.read(spark, args.requests)
    lines = parsed_history(spark, args.history)
    store = ModelStore(spark, f"{args.output}/models")
    return explore.compare_answers(
        requests,
        lines,
        args.output,
        store,
        args.models,
        args.split_date,
        _build_model_settings(args),
    )


def _run_dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the revenue panels of every saved view."""
    views = tables.SAVED_VIEWS.read(spark, args.views)
    return dashboard.refresh_panels(
        read_history(spark, args.history), views, args.output
    )


def _run_model_panels(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the next-day predictions, the forecast and the leaderboard."""
    lines = parsed_history(spark, args.history)
    views = tables.SAVED_VIEWS.read(spark, args.views)
    store = ModelStore(spark, f"{args.output}/models")
    options = ForecastOptions(args.horizon, args.jitter)
    return dashboard.refresh_model_panels(
        lines,
        views,
        args.output,
        store,
        options,
        args.split_date,
        _build_model_settings(args),
    )


def _forecast(spark: SparkSession, args: Namespace) -> DataFrame:
    """Forecast the daily revenue of many series with a saved model."""
    lines = read_history(spark, args.history)
    weights = tables.MODEL_WEIGHTS.read(spark, args.weights)
    options = ForecastOptions(args.horizon, jitter=0.0)
    return forecast.forecast_series(
        lines, weights, args.output, args.by, args.model, options
    )


def _run_refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run everything from CSV exports to the dashboard, or resume such a run."""
    views = tables.SAVED_VIEWS.read(spark, args.views)
    options = (args.split_date, _build_model_settings(args), _rules(args))
    return RefreshPipeline(
        spark,
        lambda: read_export_files(spark, args.csv_files),
        views,
        args.output,
        *options,
    ).run()


def _run_merge_totals(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add a load of order lines to the stored daily totals."""
    totals = DailyTotalsTable(spark, args.output)
    totals.merge(read_history(spark, args.history), args.load_id)
    return totals.read()


def _run_merge_features(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge new and late order lines into the stored feature table."""
    return FeatureTable(spark, args.output).merge(read_history(spark, args.history))


def _build_stream_output(args: Namespace) -> StreamOutput:
    return StreamOutput(
        args.output,
        args.interval,
        getattr(args, "state_partitions", StreamOutput.state_partitions),
    )


def _run_stream_ingest(spark: SparkSession, args: Namespace) -> RunningJob:
    """Check, clean and log CSV exports as they arrive."""
    return ingest_folder(
        spark, args.csv_files, _build_stream_output(args), _rules(args)
    )


def _run_stream_clean(spark: SparkSession, args: Namespace) -> RunningJob:
    """Clean raw lines as they arrive."""
    return orders.clean_lines(
        tables.ORDER_EXPORT.stream(spark, args.export),
        _build_stream_output(args),
        _rules(args),
    )


def _run_stream_prepare(spark: SparkSession, args: Namespace) -> RunningJob:
    """Keep the prepared table current."""
    return preparation.prepare_sales(
        tables.ORDER_EXPORT.stream(spark, args.export),
        _build_stream_output(args),
        _rules(args),
    )


def _run_stream_revenue(spark: SparkSession, args: Namespace) -> RunningJob:
    """Keep daily revenue per segment current."""
    return orders.daily_revenue(
        tables.ORDER_EXPORT.stream(spark, args.export),
        _build_stream_output(args),
        _rules(args),
    )


def _run_stream_quality(spark: SparkSession, args: Namespace) -> RunningJob:
    """Count the rows that each cleaning test removes, per arrival day."""
    export = tables.ORDER_EXPORT.with_arrival().stream(spark, args.export)
    return orders.feed_quality(export, _build_stream_output(args), _rules(args))


def _run_stream_outliers(spark: SparkSession, args: Namespace) -> RunningJob:
    """Flag extreme amounts as they arrive."""
    export = tables.ORDER_EXPORT.stream(spark, args.export)
    return orders.flag_outliers(
        export,
        read_history(spark, args.history),
        _build_stream_output(args),
        _rules(args),
    )


def _run_stream_kpis(spark: SparkSession, args: Namespace) -> RunningJob:
    """Keep every saved view's KPIs current."""
    views = tables.SAVED_VIEWS.read(spark, args.views)
    return history.view_kpis(
        tables.ORDER_HISTORY.stream(spark, args.history),
        views,
        _build_stream_output(args),
    )


def _run_stream_inputs(spark: SparkSession, args: Namespace) -> RunningJob:
    """Keep the default model inputs current."""
    return history.default_inputs(
        tables.ORDER_HISTORY.stream(spark, args.history), _build_stream_output(args)
    )


def _run_stream_answers(spark: SparkSession, args: Namespace) -> RunningJob:
    """Answer what-if requests as they arrive."""
    requests = tables.WHATIF_REQUESTS.stream(spark, args.requests)
    weights = tables.MODEL_WEIGHTS.read(spark, args.weights)
    return predictions.answer_requests(
        requests, weights, read_history(spark, args.history), _build_stream_output(args)
    )


def _run_stream_metrics(spark: SparkSession, args: Namespace) -> RunningJob:
    """Track each model's daily accuracy."""
    prediction_log = tables.PREDICTION_LOG.with_arrival().stream(
        spark, args.predictions
    )
    return predictions.model_metrics(prediction_log, _build_stream_output(args))


COMMANDS: dict[str, tuple[Handler, str]] = {
    "ingest": (_ingest, "csv_files output"),
    "prepare": (_prepare, f"export output --quarantine {RULES} {FENCES}"),
    "analyze": (_analyze, "history output"),
    "slice": (
        _run_slice,
        "history output --categories --ship-states --segments --dates",
    ),
    "train": (_train, f"history output {SETTINGS}"),
    "what-if": (_run_what_if, "requests history models output"),
    "compare-answers": (
        _run_compare_answers,
        f"requests history output --models {SETTINGS}",
    ),
    "dashboard": (_run_dashboard, "history views output"),
    "model-panels": (
        _run_model_panels,
        f"history views output --horizon --jitter {SETTINGS}",
    ),
    "forecast": (_forecast, "history weights output --by --model --horizon"),
    "refresh": (_run_refresh, f"csv_files views output {RULES} {FENCES} {SETTINGS}"),
    "merge-totals": (_run_merge_totals, "history output load_id"),
    "merge-features": (_run_merge_features, "history output"),
    "stream-ingest": (_run_stream_ingest, f"csv_files output --interval {RULES}"),
    "stream-clean": (_run_stream_clean, f"export output --interval {RULES}"),
    "stream-prepare": (_run_stream_prepare, f"export output --interval {RULES}"),
    "stream-revenue": (
        _run_stream_revenue,
        f"export output --interval --state-partitions {RULES}",
    ),
    "stream-quality": (
        _run_stream_quality,
        f"export output --interval --state-partitions {RULES}",
    ),
    "stream-outliers": (
        _run_stream_outliers,
        f"export history output --interval {RULES}",
    ),
    "stream-kpis": (_run_stream_kpis, "history views output --interval"),
    "stream-inputs": (_run_stream_inputs, "history output --interval"),
    "stream-answers": (
        _run_stream_answers,
        "requests weights history output --interval",
    ),
    "stream-metrics": (
        _run_stream_metrics,
        "predictions output --interval --state-partitions",
    ),
}


def build_parser() -> ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = ArgumentParser(
        prog="tillcast", description="Sales analytics and forecasting on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand, show the first rows of its result, and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)
    try:
        result = args.handler(build_session(), args)
    except InputError as error:
        log.error("%s", error)
        return 1
    (result.wait() if isinstance(result, RunningJob) else result).show(truncate=30)
    return 0
