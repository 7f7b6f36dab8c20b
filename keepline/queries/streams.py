"""Queries that run the streaming jobs until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from keepline.model.churn_model import ChurnModel
from keepline.queries import tables
from keepline.schema import KEY, PROBABILITY, REQUEST, SEGMENT
from keepline.sources.scratch import new_scratch_path
from keepline.streaming import exports, requests


def ingest_export_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest CSV exports as they land, keeping each customer's first record and counting the records received."""
    root = new_scratch_path(spark, "export-ingest")
    lines_df = exports.stream_export_lines(
        spark, tables.get_table_path(folder, "export_lines")
    )
    exports.start_ingest(lines_df, root).awaitTermination()
    return exports.read_customers(spark, root)


def score_request_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Score forms as they arrive, writing exactly one response per request."""
    model = ChurnModel.load(spark, folder)
    root = new_scratch_path(spark, "request-scoring")
    requests.start_answers(
        _read_request_stream(spark, folder), model, root
    ).awaitTermination()
    responses_df = requests.read_answers(spark, root)
    return responses_df.select(
        REQUEST,
        KEY,
        "status",
        "violations",
        PROBABILITY,
        SEGMENT,
        "next_action",
        "reasons",
    )


def latest_risk_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each customer's latest risk, rescoring whenever a newer request arrives."""
    model = ChurnModel.load(spark, folder)
    root = new_scratch_path(spark, "latest-risk")
    requests.start_latest_risk(
        _read_request_stream(spark, folder), model, root
    ).awaitTermination()
    return requests.read_latest_risk(spark, root)


def daily_risk_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain daily request counts per risk tier, updating past days for late-arriving requests."""
    model = ChurnModel.load(spark, folder)
    root = new_scratch_path(spark, "daily-counts")
    requests.start_daily_counts(
        _read_request_stream(spark, folder), model, root
    ).awaitTermination()
    return requests.read_daily_counts(spark, root)


def early_warning_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Alert the care team once when a known customer's satisfaction falls to 2 or below, or complaints reach 2."""
    profiles_df = tables.clean(spark, folder, requests.MONITORED_COLUMNS)
    root = new_scratch_path(spark, "early-warning")
    requests.start_alerts(
        _read_request_stream(spark, folder), profiles_df, root
    ).awaitTermination()
    return requests.read_alerts(spark, root)


def _read_request_stream(spark: SparkSession, folder: str) -> DataFrame:
    return requests.stream_requests(
        spark, tables.get_table_path(folder, "form_requests")
    )
