"""Business rules for churn: a baseline score and actionable risk reasons for agents.

Conditions are SQL predicates. Null values never match.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit

from keepline.schema import (
    BUNDLE,
    COMPLAINTS,
    LOGINS,
    PLAN,
    SATISFACTION,
    TENURE,
    UPGRADED,
    WALLET,
)

COMPLAINT_THRESHOLD = 2
SATISFACTION_THRESHOLD = 2

MANY_COMPLAINTS = f"{COMPLAINTS} >= {COMPLAINT_THRESHOLD}"
LOW_SATISFACTION = f"{SATISFACTION} <= {SATISFACTION_THRESHOLD}"
NEW_CUSTOMER = f"{TENURE} < 6"
PREPAID = f"{PLAN} = 'Prabayar'"
LOW_LOGIN_FREQUENCY = f"{LOGINS} < 2"

# Churn risk in percentage points: a base score plus an adjustment for each matching rule.
BASE_POINTS = 5
POINTS_BY_RULE = {
    MANY_COMPLAINTS: 25,
    LOW_SATISFACTION: 20,
    NEW_CUSTOMER: 15,
    PREPAID: 10,
    f"{BUNDLE} = 'Yes'": -10,
    f"{WALLET} = 'Yes'": -8,
    f"{UPGRADED} = 'Yes'": -5,
    LOW_LOGIN_FREQUENCY: 10,
}
RULE_COLUMNS = (
    COMPLAINTS,
    SATISFACTION,
    TENURE,
    PLAN,
    BUNDLE,
    WALLET,
    UPGRADED,
    LOGINS,
)


class RiskReason(NamedTuple):
    """A churn risk factor. ``wording`` is a template formatted with the ``observed`` column's value, if any."""

    name: str
    condition: str
    observed: str | None
    wording: str


REASONS = (
    RiskReason(
        "high_complaints", MANY_COMPLAINTS, COMPLAINTS, "Complaints in six months: %d"
    ),
    RiskReason(
        "low_satisfaction", LOW_SATISFACTION, SATISFACTION, "Satisfaction: %d out of 5"
    ),
    RiskReason("new_customer", NEW_CUSTOMER, TENURE, "Months as a customer: %d"),
    RiskReason("prepaid", PREPAID, None, "On a prepaid plan"),
    RiskReason(
        "no_bundle_or_wallet",
        f"{BUNDLE} = 'No' AND {WALLET} = 'No'",
        None,
        "No bundle and no e-wallet",
    ),
    RiskReason(
        "low_engagement", LOW_LOGIN_FREQUENCY, LOGINS, "App logins per week: %d"
    ),
)
NO_REASON = RiskReason("none", "false", None, "No risk factor stands out")


def rule_points() -> Column:
    """Return the base points plus the points of all matching rules. The total can be negative."""
    adjustments = " + ".join(
        f"IF({condition}, {points}, 0)" for condition, points in POINTS_BY_RULE.items()
    )
    return F.expr(f"{BASE_POINTS} + {adjustments}")


def rule_probability() -> Column:
    """Convert the rule points to a churn probability, clipped to [0, 1]."""
    return least(greatest(rule_points(), lit(0)), lit(100)) / 100


def reason_names() -> Column:
    """Return the comma-separated names of matching reasons, in ``REASONS`` order."""
    return _concat_matching_reasons(
        ",", [f"'{reason.name}'" for reason in REASONS], NO_REASON.name
    )


def reason_descriptions() -> Column:
    """Return human-readable descriptions of matching reasons, in ``REASONS`` order."""
    exprs = [
        f"format_string('{reason.wording}', int({reason.observed or 'NULL'}))"
        for reason in REASONS
    ]
    return _concat_matching_reasons("; ", exprs, NO_REASON.wording)


def observed_value(reason_col: str) -> Column:
    """Return the observed value for the reason named in ``reason_col``, or null if it has none."""
    cases = " ".join(
        f"WHEN '{reason.name}' THEN {reason.observed}"
        for reason in REASONS
        if reason.observed
    )
    return F.expr(f"CASE {reason_col} {cases} END")


def _concat_matching_reasons(separator: str, exprs: list[str], default: str) -> Column:
    matches = ", ".join(
        f"IF({reason.condition}, {expr}, NULL)" for reason, expr in zip(REASONS, exprs)
    )
    any_match = " OR ".join(f"({reason.condition})" for reason in REASONS)
    return F.expr(f"IF({any_match}, concat_ws('{separator}', {matches}), '{default}')")
