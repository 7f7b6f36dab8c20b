"""Retention outputs built from churn scores: risk tiers, actions, risk factors and contact lists."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc,
    bround,
    contains,
    desc,
    expr,
    lit,
    lower,
    posexplode,
    split,
)

from keepline.functions.rules import (
    LOW_SATISFACTION,
    MANY_COMPLAINTS,
    NEW_CUSTOMER,
    PREPAID,
    observed_value,
    reason_names,
    reason_descriptions,
)
from keepline.functions.tiers import (
    HIGH,
    LOW,
    MEDIUM,
    TIERS,
    advice,
    is_probability,
    needs_escalation,
    next_action,
    probability_or_null,
    risk_segment,
)
from keepline.functions.values import percentage
from keepline.operators.ordering import OrderedRows
from keepline.operators.rows import rank_top_n
from keepline.schema import (
    BUNDLE,
    KEY,
    LABEL,
    OUTCOME,
    PROBABILITY,
    SCORE,
    SEGMENT,
    TENURE,
    WALLET,
)

# Eligibility condition for each retention programme.
PROGRAMMES = {
    "onboarding": NEW_CUSTOMER,
    "critical_care": f"{MANY_COMPLAINTS} AND {LOW_SATISFACTION}",
    "bundle_trial": f"{PREPAID} AND {BUNDLE} = 'No'",
    "wallet_link": f"{WALLET} = 'No'",
}


def assign_tiers(scores: DataFrame) -> DataFrame:
    """Add ``churn_probability`` and ``risk_segment`` to external scores. Both are null for invalid scores."""
    return scores.withColumn(PROBABILITY, probability_or_null(SCORE)).withColumn(
        SEGMENT, risk_segment()
    )


def join_profiles_with_scores(
    profiles: DataFrame, scores: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the outcome, probability and tier to each profile. Both inputs have one row per customer.

    Both sides grow with the customer count, so neither is broadcast. Tiers are assigned after the join
    to keep their string labels out of the shuffle.
    """
    return assign_tiers(
        profiles.join(scores.select(KEY, OUTCOME, SCORE), KEY, how)
    ).drop(SCORE)


def search_customers(profiles: DataFrame, scores: DataFrame, query: str) -> DataFrame:
    """Return customers whose id contains ``query`` (case-insensitive), with their last known risk."""
    matches = profiles.filter(contains(lower(KEY), lower(lit(query))))
    return join_profiles_with_scores(matches, scores, "left").drop(OUTCOME)


def recommend(scores: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the tier, next action and senior team escalation flag for each score."""
    tiered = assign_tiers(scores).join(
        customers.select(KEY, TENURE).filter(NEW_CUSTOMER), KEY, "left"
    )
    return tiered.select(
        KEY,
        SEGMENT,
        next_action().alias("next_action"),
        needs_escalation().alias("escalate"),
    )


def list_risk_factors(clean_df: DataFrame) -> DataFrame:
    """Return one row per customer and risk factor, with the value that triggered it."""
    exploded = clean_df.select(
        "*", posexplode(split(reason_names(), ",")).alias("place", "reason")
    )
    return exploded.select(
        KEY,
        "reason",
        expr("place + 1 AS reason_no"),
        observed_value("reason").alias("observed"),
    )


def build_agent_briefings(scored_profiles: DataFrame) -> DataFrame:
    """Build pre-call briefings for agents: churn risk, recommended action and risk factor descriptions."""
    return scored_profiles.select(
        KEY,
        PROBABILITY,
        SEGMENT,
        advice().alias("advice"),
        needs_escalation().alias("escalate"),
        reason_descriptions().alias("concerns"),
    )


def get_top_risk_scores(scores: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` highest valid scores with their ``risk_rank``."""
    return rank_top_n(
        scores.filter(is_probability(SCORE)), [desc(SCORE), asc(KEY)], n, "risk_rank"
    )


def summarise_tiers(outcomes: DataFrame) -> DataFrame:
    """Return each tier's size, churn rate and mean score from ``select_valid_outcomes``. Empty tiers get nulls."""
    sums = {
        "customers": "churners + stayers",
        "churners": "churners",
        "scores": f"{SCORE} * (churners + stayers)",
    }
    tier_structs = []
    for tier_no, tier in enumerate(TIERS, start=1):
        totals = (
            f"sum(IF(tier = '{tier.name}', {value}, NULL)) AS {name}"
            for name, value in sums.items()
        )
        tier_structs.append(
            f"struct('{tier.name}' AS {SEGMENT}, {tier_no} AS tier_no, {', '.join(totals)})"
        )
    aggregated = outcomes.withColumn("tier", risk_segment(SCORE)).selectExpr(
        f"array({', '.join(tier_structs)}) AS tiers",
        "sum(churners + stayers) AS everybody",
    )
    return aggregated.selectExpr("inline(tiers)", "everybody").select(
        SEGMENT,
        "tier_no",
        "customers",
        bround(percentage("churners", "customers"), 1).alias("actual_churn_pct"),
        expr("bround(scores / customers, 3) AS avg_probability"),
        bround(percentage("customers", "everybody"), 1).alias("population_pct"),
    )


def check_tier_order(tier_summary: DataFrame) -> DataFrame:
    """Return one row flagging whether actual churn is non-decreasing from Low to High (false if a tier is empty)."""
    rate_columns = {"low_pct": LOW, "medium_pct": MEDIUM, "high_pct": HIGH}
    pivoted = tier_summary.selectExpr(
        *[
            f"max(IF({SEGMENT} = '{tier.name}', actual_churn_pct, NULL)) AS {name}"
            for name, tier in rate_columns.items()
        ]
    )
    return pivoted.selectExpr(
        "*",
        "(low_pct <= medium_pct AND medium_pct <= high_pct) IS TRUE AS is_monotonic",
    )


def build_audiences(clean_df: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the eligible, non-churned customers for each programme, ranked by descending score."""
    eligible = clean_df.filter(f"NOT ({LABEL} <=> 1)").filter(
        " OR ".join(f"({rule})" for rule in PROGRAMMES.values())
    )
    scored = eligible.join(
        scores.select(KEY, probability_or_null(SCORE).alias(SCORE)), KEY, "left"
    )
    programmes = ", ".join(
        f"IF({rule}, '{name}', NULL)" for name, rule in PROGRAMMES.items()
    )
    members = scored.selectExpr(
        f"explode(array({programmes})) AS programme", KEY, SCORE
    ).filter("programme IS NOT NULL")
    return OrderedRows(
        members, [f"isnull({SCORE})", f"-{SCORE}", KEY], ["programme"]
    ).numbered("contact_rank")
