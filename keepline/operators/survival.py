"""Customer survival analysis: Kaplan-Meier curves over tenure in months."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from keepline.operators.ordering import OrderedRows
from keepline.operators.rows import cast_to_strings, filter_labelled, unpivot_columns
from keepline.schema import CITY, LABEL, NETWORK, PLAN, TENURE

SURVIVAL_DIMENSIONS = (CITY, PLAN, NETWORK)

# Scale factor for summing logarithms as fixed-point integers. Integer sums are exact in any order,
# so rounding error cannot make a survival curve increase.
_LOG_SCALE = f"{2**56}D"


def kaplan_meier(
    customers: DataFrame, dimensions: Sequence[str] = SURVIVAL_DIMENSIONS
) -> DataFrame:
    """Estimate the probability of surviving past each observed tenure, overall and per dimension category.

    Churners are events at their tenure; non-churners are right-censored at theirs. Customers with no label, or with
    a null or negative tenure, are excluded. Customers are aggregated first, so only the counts are sorted.
    """
    observed = filter_labelled(customers).filter(f"{TENURE} >= 0")
    group_by = ["dimension", "category"]
    monthly_counts = (
        unpivot_columns(
            observed,
            {"all": lit("all"), **cast_to_strings(dimensions)},
            [TENURE, LABEL],
            *group_by,
        )
        .groupBy(*group_by, TENURE)
        .agg(
            expr(f"count_if({LABEL} = 1) AS churners"),
            expr(f"count_if({LABEL} = 0) AS censored"),
        )
    )
    risk_sets = OrderedRows(monthly_counts, [f"-{TENURE}"], group_by).accumulate(
        {"at_risk": "churners + censored"}
    )
    hazard_sql = "churners / at_risk AS hazard"
    hazards = risk_sets.selectExpr(
        *group_by, TENURE, "at_risk", "churners", "censored", hazard_sql
    )
    log_term_sql = f"IF(hazard < 1, bigint(log1p(-hazard) * {_LOG_SCALE}), 0L)"
    curves = OrderedRows(hazards, [TENURE], group_by).accumulate(
        {"log_survival": log_term_sql}
    )
    return curves.selectExpr(
        *hazards.columns,
        f"IF(hazard < 1, exp(log_survival / {_LOG_SCALE}), 0D) AS survival",
    )
