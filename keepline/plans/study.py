"""Retention study: train a model and estimate its value for a retention campaign."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, row_number

from keepline.model.boosting import TrainingSettings
from keepline.model.churn_model import assemble_inputs
from keepline.model.explanations import (
    get_highest_margin_customer,
    summarise_effects,
    waterfalls,
)
from keepline.operators.economics import (
    Campaign,
    net_impact_order,
    project_campaign,
    sweep_thresholds,
)
from keepline.operators.evaluation import select_valid_outcomes, precision_recall_curve
from keepline.operators.retention import check_tier_order, summarise_tiers
from keepline.plans.train import run_training
from keepline.schema import FEATURES, KEY, OUTCOME, PROBABILITY, SEGMENT
from keepline.sources.scratch import frees_scratch
from keepline.sources.storage import publishing, write_reports, write_table


@frees_scratch
def run_retention_study(
    spark: SparkSession,
    features_path: str,
    model_path: str,
    report_path: str,
    settings: TrainingSettings = TrainingSettings(),
    campaign: Campaign = Campaign(),
    cross_validate: bool = False,
) -> dict[str, DataFrame]:
    """Train and save a model, and publish its explanations, tiers and campaign value.

    All reports use only the test split, since training rows would overstate the model's performance.
    """
    with publishing(spark, report_path) as output_dir:
        test_path = f"{output_dir}/scored_test"

        def write_test_scores(held_out: DataFrame) -> DataFrame:
            return write_table(
                held_out.select(
                    KEY, *FEATURES, OUTCOME, "margin", PROBABILITY, SEGMENT
                ),
                test_path,
            )

        model = run_training(
            spark,
            features_path,
            model_path,
            settings,
            cross_validate,
            write_test_scores,
        ).model
        test_df = spark.read.parquet(test_path)
        outcomes = select_valid_outcomes(test_df, score=PROBABILITY)
        examples = assemble_inputs(test_df, model.features)
        reports = {
            "thresholds": lambda: _flag_best_threshold(
                sweep_thresholds(outcomes, campaign), test_df.count()
            ),
            "precision_recall": lambda: precision_recall_curve(outcomes),
            "shapley_summary": lambda: summarise_effects(
                model.explain(examples), model.features
            ),
            "shapley_waterfall": lambda: waterfalls(
                model.explain(get_highest_margin_customer(examples)), model.features
            ),
            "tiers": lambda: summarise_tiers(outcomes),
            "tier_order": lambda: check_tier_order(summarise_tiers(outcomes)),
            "impact": lambda: project_campaign(outcomes, campaign),
        }
        return {"scored_test": test_df, **write_reports(spark, reports, output_dir)}


def _flag_best_threshold(sweep: DataFrame, test_row_count: int) -> DataFrame:
    is_best = row_number().over(Window.orderBy(net_impact_order())) == 1
    count_columns = [
        expr(f"{test_row_count}L AS test_rows"),
        expr("tp + fn AS test_churners"),
    ]
    return sweep.select(
        "threshold",
        *count_columns,
        *sweep.drop("threshold").columns,
        is_best.alias("is_best"),
    )
