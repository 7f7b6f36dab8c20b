"""Streaming jobs that process submitted form requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from keepline.model.churn_model import ChurnModel
from keepline.operators import requests
from keepline.schema import (
    COMPLAINTS,
    KEY,
    PROBABILITY,
    REQUEST,
    REQUEST_TYPES,
    SATISFACTION,
    SEGMENT,
    to_ddl,
)
from keepline.sources.scratch import scratch_scope
from keepline.sources.storage import read_appended
from keepline.streaming.running import (
    read_aggregation,
    start,
    start_aggregation,
    stream_parquet,
)

# Field order matters: structs compare field by field, so the maximum is the latest request.
RISK_TYPES = {
    "requested_at": "timestamp",
    REQUEST: "bigint",
    PROBABILITY: "double",
    SEGMENT: "string",
    "next_action": "string",
}
DAY_TYPES = {
    "request_date": "date",
    SEGMENT: "string",
    "requests": "bigint",
    "late_requests": "bigint",
    "probability_sum": "double",
}
ALERT_TYPES = {
    KEY: "string",
    "alert": "string",
    REQUEST: "bigint",
    "stored_value": "int",
    "new_value": "int",
    "received_at": "timestamp",
}
MONITORED_COLUMNS = (KEY, SATISFACTION, COMPLAINTS)


def stream_requests(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream requests from the Parquet files at ``path``."""
    return stream_parquet(spark, path, REQUEST_TYPES, files_per_batch)


def start_answers(
    arrivals: DataFrame, model: ChurnModel, root: str, every: str | None = None
) -> StreamingQuery:
    """Write a response for every request exactly once.

    Scored responses are appended to ``answers/status=scored``, and invalid requests are quarantined in
    ``answers/status=rejected``. The file sink commits both atomically. There is no watermark, since
    one would drop late requests or emit duplicate responses for late redeliveries.

    Duplicates get the same response, so deduplication runs after scoring. This way forms are sent to Python only once,
    and valid ones are not shuffled.
    """
    responses_df = requests.deduplicate_requests(
        requests.build_response_records(arrivals, model)
    )
    writer = (
        responses_df.writeStream.format("parquet")
        .partitionBy("status")
        .option("path", f"{root}/answers")
    )
    return start(arrivals.sparkSession, writer, root, every)


def read_answers(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per processed request, scored or rejected."""
    return spark.read.schema(to_ddl(requests.RESPONSE_TYPES)).parquet(f"{root}/answers")


def start_latest_risk(
    arrivals: DataFrame, model: ChurnModel, root: str, every: str | None = None
) -> StreamingQuery:
    """Track each customer's churn risk based on their latest valid request.

    Selecting the latest row is idempotent and order-independent, so the result table is the only state
    needed. Partial aggregation shuffles only each task's latest request per customer, so hot keys do not cause skew.
    """
    valid_df = requests.validate_forms(arrivals).filter(
        f"is_valid AND {KEY} IS NOT NULL AND requested_at IS NOT NULL"
    )
    latest_df = (
        requests.build_responses(valid_df, model)
        .groupBy(KEY)
        .agg(F.max(struct(*RISK_TYPES)))
    )
    return start_aggregation(latest_df, root, every)


def read_latest_risk(spark: SparkSession, root: str) -> DataFrame:
    """Return the latest risk for each customer with a valid request."""
    state_df = read_aggregation(
        spark, root, {KEY: "string", "newest": f"struct<{to_ddl(RISK_TYPES)}>"}
    )
    return state_df.select(KEY, "newest.*").select(
        KEY, REQUEST, "requested_at", PROBABILITY, SEGMENT, "next_action"
    )


def start_daily_counts(
    arrivals: DataFrame, model: ChurnModel, root: str, every: str | None = None
) -> StreamingQuery:
    """Count requests by UTC day and risk tier. Late requests update their original day, with no lateness limit.

    Forms are scored map-side, so deduplication shuffles four numbers per request rather than the full form.
    """
    count_inputs_df = requests.select_daily_count_inputs(
        requests.build_responses(arrivals, model)
    )
    return start_aggregation(
        requests.aggregate_daily_counts(requests.deduplicate_requests(count_inputs_df)),
        root,
        every,
    )


def read_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Return the request count, late request count and mean probability per day and risk tier."""
    daily_df = read_aggregation(spark, root, DAY_TYPES)
    return daily_df.selectExpr(
        "*", "probability_sum / requests AS avg_probability"
    ).drop("probability_sum")


def start_alerts(
    arrivals: DataFrame, clean: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Raise one alert per customer and threshold when a request shows that the threshold was crossed.

    Every micro-batch is compared with the profiles in ``clean``, so it should be a materialized table.
    Requests never update it.
    """
    profiles_df = clean.select(*MONITORED_COLUMNS)

    @scratch_scope(arrivals.sparkSession)
    def append_alerts(batch_df: DataFrame, _: int) -> None:
        requests.detect_alerts(batch_df, profiles_df).write.mode("append").parquet(
            f"{root}/alerts"
        )

    monitored_df = arrivals.select(REQUEST, "received_at", *MONITORED_COLUMNS)
    return start(
        arrivals.sparkSession,
        monitored_df.writeStream.foreachBatch(append_alerts),
        root,
        every,
    )


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per customer and alert, with the first request that triggered it."""
    return requests.deduplicate_alerts(
        read_appended(spark, f"{root}/alerts", to_ddl(ALERT_TYPES))
    ).drop("received_at")
