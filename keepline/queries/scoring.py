"""Scoring and explanation queries for customers and form requests, using the stored model or rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode_outer

from keepline.functions.rules import (
    RULE_COLUMNS,
    reason_names,
    rule_points,
    rule_probability,
)
from keepline.functions.tiers import HIGH, next_action
from keepline.model import explanations
from keepline.model.churn_model import ChurnModel
from keepline.operators.evaluation import select_model_outcomes
from keepline.operators.offers import rank_offers
from keepline.operators.perturbation import sample_bernoulli_label
from keepline.operators.requests import count_requests
from keepline.operators.retention import (
    build_agent_briefings,
    list_risk_factors,
    summarise_tiers,
)
from keepline.plans.score import score_base, score_forms
from keepline.queries import tables
from keepline.schema import (
    CLEAN_COLUMNS,
    KEY,
    PROBABILITY,
    PROFILE_COLUMNS,
    SCORE,
    SEGMENT,
    SEQUENCE,
)
from keepline.sources.scratch import new_scratch_path


def rule_score(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a rule-based churn score for each customer, as an interpretable baseline that needs no model."""
    clean_df = tables.clean(spark, folder, [KEY, *RULE_COLUMNS])
    return clean_df.select(
        KEY, rule_points().alias("points"), rule_probability().alias(SCORE)
    )


def bernoulli_label(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a synthetic label from each customer's rule score, to test training with known churn drivers."""
    return rule_score(spark, folder).select(
        KEY, SCORE, sample_bernoulli_label(col(SCORE)).alias("drawn_churn")
    )


def risk_factors(spark: SparkSession, folder: str) -> DataFrame:
    """List each customer's rule-based risk factors for agents to act on."""
    return list_risk_factors(tables.clean(spark, folder, [KEY, *RULE_COLUMNS]))


def score_customer_base(spark: SparkSession, folder: str) -> DataFrame:
    """Score every customer with the stored model, and write the probability, tier and prediction."""
    model, clean_df = tables.load_model_and_clean_table(spark, folder)
    return score_base(clean_df, model, new_scratch_path(spark, "scores")).scores


def scoring_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Score every customer, and count those with an unseen category or a tenure outside all bands."""
    model, clean_df = tables.load_model_and_clean_table(spark, folder)
    return score_base(clean_df, model, new_scratch_path(spark, "scores")).warnings


def base_segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise size and actual churn per stored-model risk tier over all labelled customers, for capacity planning."""
    model, clean_df = tables.load_model_and_clean_table(spark, folder)
    return summarise_tiers(select_model_outcomes(model.score_customers(clean_df)))


def score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probability, tier, action and reasons for each valid form, and quarantine invalid forms."""
    model = ChurnModel.load(spark, folder)
    return score_forms(
        tables.read(spark, folder, "form_requests"),
        model,
        new_scratch_path(spark, "answers"),
    ).scored


def customer_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Return the profile, risk, action and reasons for each known customer with a form request."""
    model, clean_df = tables.load_model_and_clean_table(spark, folder)
    requested_df = clean_df.join(
        count_requests(tables.read(spark, folder, "form_requests")), KEY
    )
    action_cols = [next_action().alias("next_action"), reason_names().alias("reasons")]
    return model.score_customers(requested_df).select(
        KEY, "requests", *PROFILE_COLUMNS, PROBABILITY, SEGMENT, *action_cols
    )


def agent_briefings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's recommended action and risk factors as agent-facing text."""
    model, clean_df = tables.load_model_and_clean_table(spark, folder)
    return build_agent_briefings(model.score_customers(clean_df))


def offer_what_if(spark: SparkSession, folder: str) -> DataFrame:
    """Rescore active customers as if they accepted each offer, and flag the one that lowers their risk most."""
    model, clean_df = tables.load_model_and_clean_table(spark, folder)
    return rank_offers(clean_df, model)


def stored_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored model's top 15 features by gain."""
    nodes_df = tables.read(spark, folder, "model_nodes")
    features_df = tables.read(spark, folder, "model_inputs")
    return explanations.rank_features_by_gain(nodes_df, features_df)


def shapley_values(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's contribution to each customer's log-odds under the stored model."""
    model, clean_df = tables.load_model_and_clean_table(spark, folder)
    return explanations.contribution_columns(
        model.explain(model.score_customers(clean_df)), model.features
    )


def shapley_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored model's top 12 features by mean effect size, with the direction of each effect."""
    model, clean_df = tables.load_model_and_clean_table(spark, folder)
    return explanations.summarise_effects(
        model.explain(model.score_customers(clean_df)), model.features
    )


def shapley_by_input(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feature's effect by input level, to show where the risk starts to increase."""
    model, clean_df = tables.load_model_and_clean_table(spark, folder)
    return explanations.effects_by_input(
        model.explain(model.score_customers(clean_df)), model.features
    )


def shapley_waterfall(spark: SparkSession, folder: str) -> DataFrame:
    """Build the highest-risk customer's score waterfall from the base value and the seven largest contributions."""
    model, clean_df = tables.load_model_and_clean_table(
        spark, folder, [*CLEAN_COLUMNS, SEQUENCE]
    )
    highest_risk_df = explanations.get_highest_margin_customer(
        model.score_customers(clean_df), tie_break=SEQUENCE
    )
    return explanations.waterfalls(model.explain(highest_risk_df), model.features)


def high_risk_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three features that increase each High Risk customer's score the most."""
    model, clean_df = tables.load_model_and_clean_table(spark, folder)
    # Exploding a single-element array blocks predicate pushdown, which would evaluate the trees twice.
    scored_df = model.score_customers(clean_df).withColumn(
        PROBABILITY, explode_outer(array(PROBABILITY))
    )
    high_risk_df = scored_df.filter(col(PROBABILITY) >= HIGH.floor)
    return explanations.strongest_pushes(model.explain(high_risk_df), model.features)
