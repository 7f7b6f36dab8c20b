"""Explain the model's score for each customer, for analysts and call center agents."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from keepline.functions.tiers import HIGH
from keepline.model import explanations
from keepline.model.churn_model import CONTRIBUTIONS_COLUMN, INPUTS_COLUMN, ChurnModel
from keepline.schema import KEY, PROBABILITY, SEGMENT
from keepline.sources.scratch import frees_scratch, materialize
from keepline.sources.storage import publishing, write_reports


@frees_scratch
def explain_base(
    clean: DataFrame, model: ChurnModel, report_path: str
) -> dict[str, DataFrame]:
    """Publish per-customer Shapley values, per-feature summaries, and the drivers of each High Risk score.

    The Shapley values are materialized once and reused by every report.
    """
    explained = model.explain(model.score_customers(clean))
    shapley_df = materialize(
        explained.select(
            KEY,
            PROBABILITY,
            SEGMENT,
            "base_value",
            "margin",
            INPUTS_COLUMN,
            CONTRIBUTIONS_COLUMN,
        )
    )
    high_risk = shapley_df.filter(col(SEGMENT) == HIGH.name)
    reports = {
        "shapley_values": partial(
            explanations.contribution_columns, shapley_df, model.features
        ),
        "shapley_summary": partial(
            explanations.summarise_effects, shapley_df, model.features
        ),
        "shapley_by_input": partial(
            explanations.effects_by_input, shapley_df, model.features
        ),
        "high_risk_drivers": partial(
            explanations.strongest_pushes, high_risk, model.features
        ),
        "high_risk_waterfalls": partial(
            explanations.waterfalls, high_risk, model.features
        ),
    }
    with publishing(clean.sparkSession, report_path) as output_dir:
        return write_reports(clean.sparkSession, reports, output_dir)
