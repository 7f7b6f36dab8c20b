"""Batch scoring of the customer base and submitted forms, plus the contact lists built from customer scores."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import array, col, count, count_if, lit

from keepline.errors import require_columns
from keepline.functions.tiers import HIGH
from keepline.model.churn_model import ChurnModel
from keepline.operators.requests import (
    REJECTED,
    SCORED,
    build_response_records,
    validate_forms,
    deduplicate_requests,
)
from keepline.operators.retention import build_audiences
from keepline.schema import KEY, PROBABILITY, REQUEST, SCORE, SEGMENT
from keepline.sources.scratch import frees_scratch
from keepline.sources.storage import publish_table

logger = logging.getLogger(__name__)

WARNING_SCHEMA = "feature string, cause string, mapped_to string, customers bigint, high_risk bigint, share_pct double"


class ResponseTables(NamedTuple):
    """The scored and rejected partitions of a published response table."""

    scored: DataFrame
    rejected: DataFrame


class BatchScoringResult(NamedTuple):
    """The published scores and the number of customers affected by each value substitution."""

    scores: DataFrame
    warnings: DataFrame


@frees_scratch
def score_base(
    clean: DataFrame, model: ChurnModel, scores_path: str, source: str = ""
) -> BatchScoringResult:
    """Publish each customer's margin, probability, tier and prediction, and warn about substituted values.

    Unseen categories and tenures outside all bands are counted during the write.
    """
    substitutions = model.substitutions()
    observation = Observation()
    is_high_risk = col(SEGMENT) == HIGH.name
    observed = model.score_customers(clean).observe(
        observation,
        count(lit(1)).alias("everybody"),
        array(
            *[count_if(substitution.applies) for substitution in substitutions]
        ).alias("customers"),
        array(
            *[
                count_if(substitution.applies & is_high_risk)
                for substitution in substitutions
            ]
        ).alias("high_risk"),
    )
    output_df = observed.select(KEY, "margin", PROBABILITY, SEGMENT, "prediction")
    scores = publish_table(output_df, scores_path, source=source)

    total_count, affected_counts, high_risk_counts = observation.get.values()
    warnings = []
    for (feature, cause, mapped_to, _), affected_count, high_risk_count in zip(
        substitutions, affected_counts, high_risk_counts
    ):
        share_pct = 100 * affected_count / total_count if total_count else None
        warnings.append(
            (feature, cause, mapped_to, affected_count, high_risk_count, share_pct)
        )
        if affected_count:
            logger.warning(
                "%s of %d customers was taken as %.80r (%s)",
                feature,
                affected_count,
                mapped_to,
                cause,
            )
    return BatchScoringResult(
        scores, clean.sparkSession.createDataFrame(warnings, WARNING_SCHEMA)
    )


@frees_scratch
def publish_audiences(
    clean: DataFrame, scores: DataFrame, path: str, score: str = SCORE
) -> DataFrame:
    """Publish the ranked contact lists, partitioned by ``programme``."""
    require_columns(scores, [KEY, score], "the scores")
    audiences = build_audiences(clean, scores.select(KEY, col(score).alias(SCORE)))
    return publish_table(audiences, path, partition_by=["programme"])


def partition_requests_by_validity(requests: DataFrame, path: str) -> DataFrame:
    """Publish deduplicated requests with their validation errors, partitioned by ``is_valid``."""
    return publish_table(
        validate_forms(deduplicate_requests(requests)), path, partition_by=["is_valid"]
    )


def score_forms(requests: DataFrame, model: ChurnModel, path: str) -> ResponseTables:
    """Publish one response per request. The ``status=rejected`` partition serves as the quarantine."""
    responses = publish_table(
        build_response_records(deduplicate_requests(requests), model),
        path,
        partition_by=["status"],
    )
    return ResponseTables(
        scored=responses.filter(col("status") == SCORED).drop(
            "status", "violations", "form"
        ),
        rejected=responses.filter(col("status") == REJECTED).select(
            REQUEST, KEY, "violations", "form.*"
        ),
    )
