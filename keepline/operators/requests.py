"""Validation, scoring and monitoring of requests submitted through the scoring form.

Requests are processed independently, except in the functions that deduplicate or aggregate by key.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    struct,
    when,
)

from keepline.errors import require_columns
from keepline.functions.features import TENURE_BUCKETS, derived_features
from keepline.functions.forms import ALLOWED_VALUES, violations
from keepline.functions.quota import parse_form_quota
from keepline.functions.rules import LOW_SATISFACTION, MANY_COMPLAINTS, reason_names
from keepline.functions.tiers import needs_escalation, next_action, risk_segment
from keepline.functions.values import finite_or_null, utc_date
from keepline.model.churn_model import ChurnModel
from keepline.operators.lookup import materialize_and_check_broadcast
from keepline.operators.rows import first_per_key
from keepline.schema import (
    COMPLAINTS,
    FEE,
    FORM_TYPES,
    KEY,
    PROBABILITY,
    REQUEST,
    SATISFACTION,
    SEGMENT,
    TENURE_GROUP,
    USAGE,
    to_ddl,
)

SCORED, REJECTED = "scored", "rejected"
LATENESS_THRESHOLD = "INTERVAL 1 HOUR"

RESPONSE_TYPES = {
    REQUEST: "bigint",
    KEY: "string",
    "violations": "string",
    PROBABILITY: "double",
    SEGMENT: "string",
    "prediction": "int",
    "next_action": "string",
    "escalate": "boolean",
    "reasons": "string",
    "form": f"struct<{to_ddl(FORM_TYPES)}>",
    "status": "string",
}

# Alert name -> (column, condition). An alert fires when a request meets the condition but the stored profile does not.
ALERT_RULES = {
    "low_satisfaction": (SATISFACTION, LOW_SATISFACTION),
    "second_complaint": (COMPLAINTS, MANY_COMPLAINTS),
}


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by request id. Rows with the same id are identical, so any one of them can be kept."""
    require_columns(requests, [REQUEST], "the requests")
    if requests.isStreaming:
        return deduplicate_within_batches(requests).dropDuplicates([REQUEST])
    return first_per_key(requests, [REQUEST], order_by=[REQUEST])


def deduplicate_within_batches(requests: DataFrame) -> DataFrame:
    """Deduplicate within each Arrow batch, without a shuffle. At least one row per request is kept.

    Streaming ``dropDuplicates`` shuffles all rows with the same id to one task, so a request
    that is redelivered indefinitely would cause severe skew.

    The flag is added as a column rather than used directly as a filter, so that Spark evaluates it
    in the same Python round trip as any scoring UDF applied to ``requests``.
    """

    @arrow_udf("boolean")
    def is_first_in_batch(ids: pa.Array) -> pa.Array:
        return pa.array(~ids.to_pandas(integer_object_nulls=True).duplicated())

    flagged = requests.withColumn(
        "_is_first", is_first_in_batch.asNondeterministic()(REQUEST)
    )
    return flagged.where("_is_first").drop("_is_first")


def validate_forms(requests: DataFrame) -> DataFrame:
    """Add ``violations``, which lists the form fields that fail validation, and ``is_valid``."""
    require_columns(requests, FORM_TYPES, "the requests")
    return requests.withColumn("violations", violations()).withColumn(
        "is_valid", expr("violations = ''")
    )


def add_form_features(requests: DataFrame) -> DataFrame:
    """Add the unscaled features derived from the form fields. No values are imputed or capped."""
    require_columns(requests, FORM_TYPES, "the requests")
    parsed = requests.withColumns(
        {**parse_form_quota(), FEE: finite_or_null(FEE), USAGE: finite_or_null(USAGE)}
    )
    return parsed.withColumns(derived_features())


def adapt_model_to_forms(model: ChurnModel) -> ChurnModel:
    """Restrict the model to the categories a valid form can contain, which avoids category lookup joins."""
    return model.limited_to({**ALLOWED_VALUES, TENURE_GROUP: TENURE_BUCKETS.labels})


def build_responses(requests: DataFrame, model: ChurnModel) -> DataFrame:
    """Add a ``status``, and either the ``violations`` or the probability, tier, action and reasons."""
    scored = adapt_model_to_forms(model).score(
        add_form_features(validate_forms(requests)), key=REQUEST
    )
    response_columns = {
        PROBABILITY: col(PROBABILITY),
        SEGMENT: col(SEGMENT),
        "prediction": col("prediction"),
        "next_action": next_action(),
        "escalate": needs_escalation(),
        "reasons": reason_names(),
    }
    is_valid = col("is_valid")
    return scored.withColumns(
        {"status": when(is_valid, SCORED).otherwise(REJECTED)}
        | {name: when(is_valid, value) for name, value in response_columns.items()}
    )


def build_response_records(requests: DataFrame, model: ChurnModel) -> DataFrame:
    """Return only the response columns. Rejected requests keep the submitted ``form`` so it can be corrected."""
    require_columns(requests, FORM_TYPES, "the requests")
    responses = build_responses(requests.withColumn("form", struct(*FORM_TYPES)), model)
    return responses.withColumn("form", expr("IF(is_valid, NULL, form)")).select(
        *RESPONSE_TYPES
    )


def count_requests(requests: DataFrame) -> DataFrame:
    """Count distinct ``requests`` per customer. Ids are deduplicated before the shuffle by customer."""
    distinct_requests = (
        requests.where(f"{KEY} IS NOT NULL").select(KEY, REQUEST).distinct()
    )
    return distinct_requests.groupBy(KEY).agg(expr("count(*) AS requests"))


def select_daily_count_inputs(responses: DataFrame) -> DataFrame:
    """Select the columns needed for the daily counts: request id, UTC date, late flag and probability."""
    return responses.select(
        REQUEST,
        utc_date(coalesce("requested_at", "received_at")).alias("request_date"),
        expr(f"received_at > requested_at + {LATENESS_THRESHOLD} AS is_late"),
        PROBABILITY,
    )


def aggregate_daily_counts(count_inputs: DataFrame) -> DataFrame:
    """Aggregate requests by day and tier. Rejected requests have no probability, so they form their own group."""
    tier = coalesce(risk_segment(), lit("Rejected")).alias(SEGMENT)
    return count_inputs.groupBy("request_date", tier).agg(
        expr("sum(1L) AS requests"),
        expr("sum(IF(is_late, 1L, 0L)) AS late_requests"),
        F.sum(PROBABILITY).alias("probability_sum"),
    )


def deduplicate_alerts(alerts: DataFrame) -> DataFrame:
    """Keep the earliest received row per customer and alert, breaking ties by lowest request id."""
    return first_per_key(alerts, [KEY, "alert"], order_by=["received_at", REQUEST])


def detect_alerts(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each customer's first request to breach a threshold that their stored profile does not.

    Requests are deduplicated by customer and alert before the join, so hot keys do not cause skew.
    If few remain, as in most micro-batches, they are broadcast to avoid shuffling the profiles.
    """
    stack_args = ", ".join(
        f"'{name}', IF({rule}, {column}, NULL)"
        for name, (column, rule) in ALERT_RULES.items()
    )
    candidates = requests.where(f"{KEY} IS NOT NULL").selectExpr(
        KEY,
        REQUEST,
        "received_at",
        f"stack({len(ALERT_RULES)}, {stack_args}) AS (alert, new_value)",
    )
    cases = " ".join(
        f"WHEN '{name}' THEN IF({rule}, NULL, {column})"
        for name, (column, rule) in ALERT_RULES.items()
    )
    earliest, is_small = materialize_and_check_broadcast(
        deduplicate_alerts(candidates.where("new_value IS NOT NULL"))
    )
    return (
        profiles.join(broadcast(earliest) if is_small else earliest, KEY)
        .selectExpr(
            KEY,
            "alert",
            REQUEST,
            f"CASE alert {cases} END AS stored_value",
            "new_value",
            "received_at",
        )
        .where("stored_value IS NOT NULL")
    )
