"""Risk tiers and their retention actions."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from keepline.functions.rules import NEW_CUSTOMER
from keepline.functions.values import quoted, translate
from keepline.schema import PROBABILITY, SEGMENT


class RiskTier(NamedTuple):
    """A range of churn probabilities from ``floor`` (inclusive) to the next tier's floor (exclusive)."""

    name: str
    floor: float
    action: str
    advice: str


HIGH = RiskTier(
    "High Risk",
    0.7,
    "priority_contact",
    "Call within 48 hours. Offer a 10 GB voucher and 20% off the next month.",
)
MEDIUM = RiskTier(
    "Medium Risk",
    0.4,
    "bundle_offer",
    "Push an offer of the streaming bundle, and watch the next satisfaction score.",
)
LOW = RiskTier(
    "Low Risk",
    0.0,
    "loyalty_points",
    "Enrol in loyalty points and suggest linking an e-wallet. Nothing is urgent.",
)
TIERS = (HIGH, MEDIUM, LOW)

# Customers at or above this probability are predicted to churn.
DECISION_THRESHOLD = 0.5


def is_probability(name: str) -> Column:
    """Check whether a score is in [0, 1]. False for NaN."""
    return col(name).between(0.0, 1.0)


def probability_or_null(name: str) -> Column:
    """Return an externally supplied score if it is a valid probability, otherwise null."""
    return when(is_probability(name), col(name))


def prediction() -> Column:
    """Return 1 if ``churn_probability`` is at or above the decision threshold, else 0."""
    return expr(f"int({PROBABILITY} >= {DECISION_THRESHOLD}D)")


def risk_segment(probability_col: str = PROBABILITY) -> Column:
    """Map a probability to its risk tier name, preserving nulls."""
    cases = " ".join(
        f"WHEN {quoted(probability_col)} >= {tier.floor}D THEN '{tier.name}'"
        for tier in TIERS
    )
    return expr(f"CASE {cases} END")


def next_action() -> Column:
    """Return the action code for a row's ``risk_segment``."""
    return translate(SEGMENT, {tier.name: tier.action for tier in TIERS})


def advice() -> Column:
    """Return the agent-facing instructions for a row's ``risk_segment``."""
    return translate(SEGMENT, {tier.name: tier.advice for tier in TIERS})


def needs_escalation() -> Column:
    """Flag new, high-risk customers for escalation to the senior retention team."""
    return expr(f"coalesce({SEGMENT} = '{HIGH.name}' AND {NEW_CUSTOMER}, false)")
