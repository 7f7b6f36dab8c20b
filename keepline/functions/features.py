"""Bucket definitions and the five features derived from a customer's profile."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, try_element_at

from keepline.functions.rules import LOW_SATISFACTION, MANY_COMPLAINTS
from keepline.functions.values import quoted
from keepline.schema import (
    COMPLAINT_FLAG,
    COMPLAINTS,
    ENGAGEMENT,
    FEE,
    LOGINS,
    SATISFACTION,
    SATISFACTION_FLAG,
    TENURE,
    TENURE_GROUP,
    USAGE,
    USAGE_PER_COST,
)


@dataclass(frozen=True)
class Buckets:
    """Labelled, right-inclusive buckets between ascending edges. The first also includes its lower edge."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def number(self, name: str) -> Column:
        """Return the column's 1-based bucket index, or null if the value is out of range."""
        value = quoted(name)
        cases = " ".join(
            f"WHEN {value} <= {edge} THEN {index}"
            for index, edge in enumerate(self.edges[1:], start=1)
        )
        return expr(f"CASE WHEN {value} < {self.edges[0]} THEN NULL {cases} END")

    def label(self, name: str, outside: str | None = None) -> Column:
        """Return the column's bucket label, or ``outside`` if no bucket matches."""
        return coalesce(
            try_element_at(lit(list(self.labels)), self.number(name)), lit(outside)
        )


# Tenure is in months; complaints are counted over six months.
TENURE_BUCKETS = Buckets(
    (0, 6, 12, 24, 48, 72), ("0-6", "6-12", "12-24", "24-48", "48-72")
)
COMPLAINT_BUCKETS = Buckets((0, 0, 1, 2, 100), ("0", "1", "2", "3+"))

# Engagement score weights per login, gigabyte and satisfaction point.
ENGAGEMENT_WEIGHTS = {LOGINS: 0.4, USAGE: 0.01, SATISFACTION: 2.0}

DERIVED_FEATURE_INPUTS = (TENURE, FEE, COMPLAINTS, SATISFACTION, USAGE, LOGINS)


def risk_flags() -> dict[str, Column]:
    """Return flags for repeated complaints and low satisfaction. Null inputs yield 0."""
    return {
        COMPLAINT_FLAG: expr(f"IF({MANY_COMPLAINTS}, 1, 0)"),
        SATISFACTION_FLAG: expr(f"IF({LOW_SATISFACTION}, 1, 0)"),
    }


def engagement_score() -> Column:
    """Return the weighted sum of logins, usage and satisfaction, or null if any input is null."""
    return expr(
        " + ".join(f"{name} * {weight}D" for name, weight in ENGAGEMENT_WEIGHTS.items())
    )


def derived_features() -> dict[str, Column]:
    """Return the unscaled derived features as a mapping for ``withColumns``."""
    return {
        TENURE_GROUP: TENURE_BUCKETS.label(TENURE, outside=TENURE_BUCKETS.labels[0]),
        USAGE_PER_COST: expr(f"try_divide({USAGE}, {FEE} + 1)"),
        **risk_flags(),
        ENGAGEMENT: engagement_score(),
    }
