"""Retention queries on external churn scores: risk tiers, actions, audiences and campaign economics."""

from pyspark.sql import DataFrame, SparkSession

from keepline.functions.rules import RULE_COLUMNS
from keepline.operators import economics, retention
from keepline.plans.score import publish_audiences
from keepline.queries import tables
from keepline.schema import KEY, LABEL, OUTCOME, PROFILE_COLUMNS, SCORE
from keepline.sources.scratch import new_scratch_path


def attach_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Join each score, outcome and risk tier to the customer's cleaned profile."""
    return retention.join_profiles_with_scores(
        tables.clean(spark, folder, [KEY, *PROFILE_COLUMNS]),
        tables.scores(spark, folder),
    )


def customer_search(spark: SparkSession, folder: str, text: str = "042") -> DataFrame:
    """Return customers whose ID contains ``text``, with their profile and last known risk."""
    return retention.search_customers(
        tables.clean(spark, folder, [KEY, *PROFILE_COLUMNS]),
        tables.scores(spark, folder),
        text,
    )


def recommend_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a risk tier and retention action to each score, escalating at-risk new customers."""
    return retention.recommend(
        tables.scores(spark, folder), tables.customers(spark, folder)
    )


def top_risk_customers(spark: SparkSession, folder: str, count: int = 100) -> DataFrame:
    """Return the top ``count`` customers by descending churn score."""
    return retention.get_top_risk_scores(tables.scores(spark, folder), count).select(
        "risk_rank", KEY, SCORE, OUTCOME
    )


def campaign_audiences(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the audience for each retention programme, ranked by descending risk."""
    clean_df = tables.clean(spark, folder, [KEY, LABEL, *RULE_COLUMNS])
    return publish_audiences(
        clean_df, tables.scores(spark, folder), new_scratch_path(spark, "audiences")
    )


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each risk tier's size, actual churn rate and mean predicted probability."""
    return retention.summarise_tiers(tables.load_outcomes(spark, folder))


def segment_monotonicity(spark: SparkSession, folder: str) -> DataFrame:
    """Check that actual churn increases from the Low to the High tier before tiers are used to allocate spend."""
    return retention.check_tier_order(segment_summary(spark, folder))


def threshold_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compute campaign audience size, cost, saved revenue and payback period at six score thresholds."""
    return economics.sweep_thresholds(tables.load_outcomes(spark, folder))


def best_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most profitable campaign threshold, both on the standard grid and across all scores."""
    return economics.find_best_thresholds(tables.load_outcomes(spark, folder))


def impact_at_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Extrapolate a High Risk campaign's impact from the scored customers to a base of 100,000."""
    return economics.project_campaign(tables.load_outcomes(spark, folder))


def campaign_calculator(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a High Risk campaign's cost, saved revenue, ROI and payback period for each campaign plan."""
    return economics.project_plans(
        tables.load_outcomes(spark, folder),
        tables.read(spark, folder, "campaign_plans"),
    ).select(
        "plan_id",
        "targeted",
        "churners",
        "retained",
        "cost_promo",
        "monthly_saved",
        "revenue_saved",
        "net_impact",
        "roi_pct",
        "payback_months",
    )
