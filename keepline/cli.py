"""Run Keepline's jobs from the command line."""

import dataclasses
import inspect
import logging
import sys
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from keepline.errors import KeeplineError
from keepline.model.boosting import TrainingSettings
from keepline.model.churn_model import ChurnModel
from keepline.operators.economics import Campaign
from keepline.operators.sampling import SEED
from keepline.plans import ingest, score
from keepline.plans.clean import read_clean, run_cleaning
from keepline.plans.explain import explain_base
from keepline.plans.explore import run_exploration
from keepline.plans.features import run_features
from keepline.plans.metrics import run_evaluation
from keepline.plans.profile import run_profiling
from keepline.plans.refresh import run_refresh
from keepline.plans.retrain import run_retraining
from keepline.plans.study import run_retention_study
from keepline.plans.train import run_training
from keepline.queries import Query, all_queries
from keepline.schema import OUTCOME, PROBABILITY
from keepline.session import start_session
from keepline.sources.export_files import read_export_files
from keepline.sources.scratch import scratch_scope
from keepline.sources.storage import publish_table, read_table
from keepline.sources.synthetic import generate_customers
from keepline.streaming import exports, requests

Settings = TypeVar("Settings", TrainingSettings, Campaign)

PATH_ARG_HELP = {
    "exports": "the folder of CSV exports",
    "raw": "the raw customer table",
    "quarantine": "the table of rejected lines",
    "customers": "the stored table of one record per customer",
    "clean": "the clean table",
    "features": "the feature table with its encoders and scaler",
    "model": "the saved model",
    "scores": "the table of scores",
    "requests": "the Parquet files of submitted forms",
    "stream": "the output of a stream",
    "output": "where to write the result",
}
STREAM_RESULT_READERS = {
    "customers": exports.read_customers,
    "quarantine": exports.read_quarantine,
    "answers": requests.read_answers,
    "latest-risk": requests.read_latest_risk,
    "daily-counts": requests.read_daily_counts,
    "alerts": requests.read_alerts,
}


def _generate(spark: SparkSession, given: Namespace) -> None:
    """Write an invented raw customer table."""
    publish_table(generate_customers(spark, given.count, given.seed), given.raw)


def _ingest(spark: SparkSession, given: Namespace) -> None:
    """Load CSV exports as the raw table, and quarantine invalid lines."""
    ingest.ingest_exports(
        read_export_files(spark, given.exports), given.raw, given.quarantine
    )


def _store_customers(spark: SparkSession, given: Namespace) -> None:
    """Start the customer table from the raw table."""
    ingest.store_customers(
        read_table(spark, given.raw, "the raw table", made_by="ingest"), given.customers
    )


def _merge(spark: SparkSession, given: Namespace) -> None:
    """Add the new customers of CSV exports to the customer table."""
    ingest.merge_exports(
        read_export_files(spark, given.exports), given.customers, given.quarantine
    )
    if given.raw:
        ingest.publish_as_raw(ingest.read_customers(spark, given.customers), given.raw)


def _profile(spark: SparkSession, given: Namespace) -> None:
    """Report missing values, duplicates, inconsistent spellings and outliers in the raw table."""
    run_profiling(spark, given.raw, given.output)


def _clean(spark: SparkSession, given: Namespace) -> None:
    """Build the clean table from the raw table."""
    run_cleaning(spark, given.raw, given.clean, given.csv)


def _features(spark: SparkSession, given: Namespace) -> None:
    """Build the feature table from the clean table, and save the encoders and scaler."""
    run_features(spark, given.clean, given.features, given.csv)


def _train(spark: SparkSession, given: Namespace) -> None:
    """Train, evaluate, cross-validate and save a model."""
    run_training(
        spark,
        given.features,
        given.model,
        _settings(TrainingSettings, given),
        given.cross_validate,
    )


def _refresh(spark: SparkSession, given: Namespace) -> None:
    """Run every stage from CSV exports to scores, skipping completed stages unless forced."""
    run_refresh(
        spark,
        given.exports,
        given.output,
        _settings(TrainingSettings, given),
        given.force,
    )


def _retrain(spark: SparkSession, given: Namespace) -> None:
    """Merge CSV exports, retrain, and publish the better of the new and existing models with its scores."""
    lines = read_export_files(spark, given.exports)
    run_retraining(
        lines,
        given.customers,
        given.model,
        given.output,
        _settings(TrainingSettings, given),
    )


def _explore(spark: SparkSession, given: Namespace) -> None:
    """Write the summary table for each exploratory chart."""
    run_exploration(spark, given.clean, given.output)


def _study(spark: SparkSession, given: Namespace) -> None:
    """Train a model, and report its explanations, tiers and campaign value on held-out customers."""
    settings = _settings(TrainingSettings, given)
    campaign = _settings(Campaign, given)
    run_retention_study(
        spark,
        given.features,
        given.model,
        given.output,
        settings,
        campaign,
        given.cross_validate,
    )


def _score(spark: SparkSession, given: Namespace) -> None:
    """Score every customer in the clean table."""
    score.score_base(
        read_clean(spark, given.clean),
        ChurnModel.load(spark, given.model),
        given.scores,
    )


def _explain(spark: SparkSession, given: Namespace) -> None:
    """Write every customer's Shapley values, and the top contributing features for each High Risk score."""
    explain_base(
        read_clean(spark, given.clean),
        ChurnModel.load(spark, given.model),
        given.output,
    )


def _score_requests(spark: SparkSession, given: Namespace) -> None:
    """Batch-score submitted forms, and quarantine invalid ones."""
    requests = read_table(spark, given.requests, "the requests")
    score.score_forms(requests, ChurnModel.load(spark, given.model), given.output)


def _audiences(spark: SparkSession, given: Namespace) -> None:
    """Write the contact list for each retention programme."""
    scores = read_table(spark, given.scores, "the scores", made_by="score")
    score.publish_audiences(
        read_clean(spark, given.clean), scores, given.output, given.score_column
    )


def _evaluate(spark: SparkSession, given: Namespace) -> None:
    """Write evaluation metrics for a table of scores and outcomes."""
    scores = read_table(spark, given.scores, "the scores")
    run_evaluation(scores, given.output, given.score_column, given.outcome_column)


def _stream_exports(spark: SparkSession, given: Namespace) -> None:
    """Keep a customer table up to date from CSV exports as they land."""
    lines = exports.stream_export_files(spark, given.exports, given.files_per_batch)
    exports.start_ingest(lines, given.output, given.every).awaitTermination()


def _stream_answers(spark: SparkSession, given: Namespace) -> None:
    """Respond to each incoming scoring request exactly once."""
    model = ChurnModel.load(spark, given.model)
    requests.start_answers(
        _read_request_stream(spark, given), model, given.output, given.every
    ).awaitTermination()


def _stream_latest_risk(spark: SparkSession, given: Namespace) -> None:
    """Maintain each customer's churn risk based on their latest form."""
    model = ChurnModel.load(spark, given.model)
    requests.start_latest_risk(
        _read_request_stream(spark, given), model, given.output, given.every
    ).awaitTermination()


def _stream_daily_counts(spark: SparkSession, given: Namespace) -> None:
    """Maintain daily counts of forms by risk tier."""
    model = ChurnModel.load(spark, given.model)
    requests.start_daily_counts(
        _read_request_stream(spark, given), model, given.output, given.every
    ).awaitTermination()


def _stream_alerts(spark: SparkSession, given: Namespace) -> None:
    """Alert once when a form shows a known customer's satisfaction falling or complaints rising."""
    clean_df = read_clean(spark, given.clean)
    requests.start_alerts(
        _read_request_stream(spark, given), clean_df, given.output, given.every
    ).awaitTermination()


def _snapshot(spark: SparkSession, given: Namespace) -> None:
    """Publish a stream's current result as a compacted Parquet table. Safe to run while the stream is active."""
    publish_table(
        STREAM_RESULT_READERS[given.result](spark, given.stream).hint("rebalance"),
        given.output,
    )


def _query(spark: SparkSession, given: Namespace) -> None:
    """Run a predefined query over a directory of tables."""
    query = all_queries()[given.name]
    options = {
        name: (
            _settings(type(default), given)
            if dataclasses.is_dataclass(default)
            else getattr(given, name)
        )
        for name, default in _get_query_defaults(query).items()
    }
    result = query(spark, given.tables, **options)
    if given.output:
        publish_table(result, given.output)
    else:
        result.show(truncate=40)


def _read_request_stream(spark: SparkSession, given: Namespace) -> DataFrame:
    return requests.stream_requests(spark, given.requests, given.files_per_batch)


def _settings(settings_cls: type[Settings], given: Namespace) -> Settings:
    return settings_cls(
        **{
            field.name: getattr(given, field.name)
            for field in dataclasses.fields(settings_cls)
        }
    )


def _get_query_defaults(query: Query) -> dict[str, object]:
    """Return a query's optional parameters (those after the session and directory) with their defaults."""
    parameters = inspect.signature(query).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _add_options(command: ArgumentParser, **defaults: object) -> None:
    """Add an option for each default, inferring its type. Dataclasses expand to one option per field."""
    for name, default in defaults.items():
        option = "--" + name.replace("_", "-")
        if dataclasses.is_dataclass(default):
            _add_options(command, **dataclasses.asdict(default))
        elif isinstance(default, bool):
            command.add_argument(
                option,
                action=BooleanOptionalAction,
                default=default,
                help="default: %(default)s",
            )
        else:
            command.add_argument(
                option, type=type(default), default=default, help="default: %(default)s"
            )


def _add_query_subparsers(command: ArgumentParser) -> None:
    subparsers = command.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, query in all_queries().items():
        docstring = inspect.getdoc(query)
        parser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        parser.add_argument(
            "--tables",
            required=True,
            metavar="PATH",
            help="the folder of Parquet tables",
        )
        parser.add_argument(
            "--output",
            metavar="PATH",
            help="store the result here instead of showing its first rows",
        )
        _add_options(parser, **_get_query_defaults(query))


def build_parser() -> ArgumentParser:
    """Build a parser with one subcommand per job, taking its name and help text from the handler function."""
    parser = ArgumentParser(prog="keepline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(handler: Callable, *path_args: str, **defaults: object) -> ArgumentParser:
        command = subparsers.add_parser(
            handler.__name__.strip("_").replace("_", "-"), help=handler.__doc__
        )
        command.description = handler.__doc__
        command.set_defaults(run=handler)
        for path_arg in path_args:
            command.add_argument(
                f"--{path_arg}",
                required=True,
                metavar="PATH",
                help=PATH_ARG_HELP[path_arg],
            )
        _add_options(command, **defaults)
        return command

    add(_generate, "raw", count=7_000, seed=SEED)
    add(_ingest, "exports", "raw", "quarantine")
    add(_store_customers, "raw", "customers")
    merge = add(_merge, "exports", "customers", "quarantine")
    merge.add_argument(
        "--raw",
        metavar="PATH",
        help="also publish the merged customers here, as a raw table to clean",
    )
    add(_profile, "raw", "output")
    for stage in (add(_clean, "raw", "clean"), add(_features, "clean", "features")):
        stage.add_argument(
            "--csv", metavar="PATH", help="also export the resulting table as CSV here"
        )
    add(_train, "features", "model", settings=TrainingSettings(), cross_validate=True)
    add(_refresh, "exports", "output", settings=TrainingSettings(), force=False)
    add(
        _retrain, "exports", "customers", "model", "output", settings=TrainingSettings()
    )
    add(_explore, "clean", "output")
    add(
        _study,
        "features",
        "model",
        "output",
        settings=TrainingSettings(),
        campaign=Campaign(),
        cross_validate=False,
    )
    add(_score, "clean", "model", "scores")
    add(_explain, "clean", "model", "output")
    add(_score_requests, "requests", "model", "output")
    add(_audiences, "clean", "scores", "output", score_column=PROBABILITY)
    add(_evaluate, "scores", "output", score_column=PROBABILITY, outcome_column=OUTCOME)
    for stream in (
        add(_stream_exports, "exports", "output"),
        add(_stream_answers, "requests", "model", "output"),
        add(_stream_latest_risk, "requests", "model", "output"),
        add(_stream_daily_counts, "requests", "model", "output"),
        add(_stream_alerts, "requests", "clean", "output"),
    ):
        stream.add_argument(
            "--every", help='keep running, with a batch this often, such as "1 minute"'
        )
        stream.add_argument(
            "--files-per-batch", type=int, help="default: as many as suit the cluster"
        )
    add(_snapshot, "stream", "output").add_argument(
        "result", choices=STREAM_RESULT_READERS, help="what the stream keeps"
    )
    _add_query_subparsers(add(_query))
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code. Start a session if ``spark`` is not provided."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("keepline").setLevel(logging.INFO)
    spark = spark or start_session(f"keepline {args.command}")
    try:
        with scratch_scope(spark):
            args.run(spark, args)
    except KeeplineError as error:
        print(f"keepline: {error}", file=sys.stderr)
        return 1
    return 0
