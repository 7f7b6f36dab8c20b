"""Retention campaign costs and savings. Amounts are in rupiah; input comes from ``select_valid_outcomes``."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, coalesce, desc, lit

from keepline.functions.tiers import HIGH
from keepline.functions.values import percentage
from keepline.operators.evaluation import (
    THRESHOLD_RULES,
    area_under_curve,
    confusion_counts_sql,
    count_where,
    precision_recall_curve,
)
from keepline.operators.rows import aggregate_to_rows, listed, unpivot_columns
from keepline.schema import SCORE

THRESHOLDS = (0.3, 0.4, 0.5, 0.6, 0.7, 0.8)

_PAYBACK = "IF(monthly_saved > 0, cost_promo / monthly_saved, double('Infinity'))"


@dataclass(frozen=True)
class Campaign:
    """Financial assumptions for a retention campaign.

    Each targeted customer incurs a one-time ``promo_cost``. Of the targeted churners,
    ``effectiveness_pct`` percent are retained, each generating monthly revenue of ``arpu`` for
    ``horizon_months``. Projections are scaled to ``customer_base`` customers.
    """

    arpu: int = 100_000
    promo_cost: int = 50_000
    effectiveness_pct: int = 40
    horizon_months: int = 6
    customer_base: int = 100_000

    def columns(self) -> dict[str, Column]:
        return {name: F.expr(f"{value}L") for name, value in asdict(self).items()}


def add_campaign_financials(
    counts_df: DataFrame, campaign: Campaign = Campaign()
) -> DataFrame:
    """Add cost, savings and payback columns from counts of targeted churners (``tp``) and non-churners (``fp``)."""
    saved_per_churner = campaign.arpu * campaign.effectiveness_pct / 100
    costs_df = counts_df.selectExpr(
        "*",
        "tp + fp AS n_targeted",
        f"(tp + fp) * {campaign.promo_cost}L AS cost_promo",
        f"tp * {saved_per_churner}D AS monthly_saved",
    )
    revenue_saved = f"monthly_saved * {campaign.horizon_months}"
    return costs_df.selectExpr(
        "*",
        f"{revenue_saved} AS revenue_saved",
        f"{revenue_saved} - cost_promo AS net_impact",
        f"{_PAYBACK} AS payback_months",
    )


def sweep_thresholds(
    outcomes: DataFrame,
    campaign: Campaign = Campaign(),
    thresholds: Sequence[float] = THRESHOLDS,
) -> DataFrame:
    """Compute the financials of targeting scores at or above each threshold, in a single aggregation."""
    threshold_structs = [
        F.expr(
            f"struct({threshold}D AS threshold, {confusion_counts_sql(f'{SCORE} >= {threshold}D')})"
        )
        for threshold in thresholds
    ]
    return add_campaign_financials(
        aggregate_to_rows(outcomes, threshold_structs), campaign
    ).selectExpr(
        "threshold",
        "n_targeted",
        "tp",
        "fp",
        "fn",
        "cost_promo",
        "revenue_saved",
        "net_impact",
        "payback_months",
        f"fn * {campaign.arpu}L AS revenue_lost_fn",
    )


def net_impact_order() -> list[Column]:
    """Return sort columns for descending net impact, breaking ties by the lowest threshold."""
    return [desc("net_impact"), asc("threshold")]


def find_best_thresholds(
    outcomes: DataFrame, campaign: Campaign = Campaign()
) -> DataFrame:
    """Return the most profitable threshold on the standard grid and the most profitable across all scores."""

    def select_best(candidate_set: str, financials_df: DataFrame) -> DataFrame:
        output_cols = ["threshold", "n_targeted", "tp", "net_impact", "payback_months"]
        return (
            financials_df.orderBy(net_impact_order())
            .limit(1)
            .select(lit(candidate_set).alias("candidates"), *output_cols)
        )

    all_scores_df = add_campaign_financials(precision_recall_curve(outcomes), campaign)
    return select_best("grid", sweep_thresholds(outcomes, campaign)).union(
        select_best("all_scores", all_scores_df)
    )


def count_high_risk(outcomes: DataFrame) -> DataFrame:
    """Return a single row of customer counts: ``scored``, ``high_risk`` and ``high_risk_churners``."""
    is_high_risk = f"{SCORE} >= {HIGH.floor}D"
    return outcomes.selectExpr(
        f"{count_where('churners + stayers')} AS scored",
        f"{count_where('churners + stayers', is_high_risk)} AS high_risk",
        f"{count_where('churners', is_high_risk)} AS high_risk_churners",
    )


def project_campaign(outcomes: DataFrame, campaign: Campaign = Campaign()) -> DataFrame:
    """Return a single row projecting a High Risk campaign from the scored customers to the full customer base."""
    assumptions = campaign.columns()
    return _add_projections(count_high_risk(outcomes).withColumns(assumptions)).drop(
        *assumptions
    )


def project_plans(
    outcomes: DataFrame, plans: DataFrame, defaults: Campaign = Campaign()
) -> DataFrame:
    """Like ``project_campaign``, for each row of ``plans``. Null settings fall back to ``defaults``."""
    customer_counts = {
        name: F.expr(f"{count}L")
        for name, count in count_high_risk(outcomes).first().asDict().items()
    }
    settings = {
        name: coalesce(name, default) for name, default in defaults.columns().items()
    }
    return _add_projections(plans.withColumns(customer_counts | settings))


def _add_projections(df: DataFrame) -> DataFrame:
    """Add projected counts and financials. Customer counts are truncated; decimals keep the products exact."""

    def scale_count(count: str, numerator: str, denominator: str) -> Column:
        return F.expr(
            f"IF({denominator} = 0, 0L, CAST({count} AS DECIMAL(19, 0)) * {numerator} div {denominator})"
        )

    projections = {
        "targeted": scale_count("high_risk", "customer_base", "scored"),
        "churners": scale_count("high_risk_churners", "customer_base", "scored"),
        "retained": scale_count("churners", "effectiveness_pct", "100"),
        "cost_promo": F.expr("targeted * promo_cost"),
        "monthly_saved": F.expr("retained * arpu"),
        "revenue_saved": F.expr("monthly_saved * horizon_months"),
        "annual_saved": F.expr("monthly_saved * 12"),
        "net_impact": F.expr("revenue_saved - cost_promo"),
        "roi_pct": percentage("net_impact", "cost_promo"),
        "payback_months": F.expr(_PAYBACK),
    }
    for name, expr in projections.items():
        df = df.withColumn(name, expr)
    return df


def compare_scores(
    outcomes: DataFrame, scorers: Mapping[str, Column], campaign: Campaign = Campaign()
) -> DataFrame:
    """Compare the AUC and campaign net impact of several scorers on the same customers."""
    scores_df = unpivot_columns(
        outcomes, scorers, ["churners", "stayers"], "scorer", SCORE
    )
    targeted_aggs = [
        F.expr(
            f"{count_where(count_col, THRESHOLD_RULES['at_least'])} AS targeted_{count_col}"
        )
        for count_col in ("churners", "stayers")
    ]
    metrics_df = area_under_curve(scores_df, ["scorer"], targeted_aggs).selectExpr(
        "scorer",
        "churners + stayers AS customers",
        "auc",
        "targeted_churners AS tp",
        "targeted_stayers AS fp",
    )
    all_scorers_df = listed(outcomes.sparkSession, "scorer", scorers).join(
        broadcast(metrics_df), "scorer", "left"
    )
    return add_campaign_financials(
        all_scorers_df.fillna(0, ["customers", "tp", "fp"]), campaign
    ).selectExpr(
        "scorer",
        "customers",
        "auc",
        "n_targeted",
        "tp",
        "bigint(net_impact) AS net_impact",
    )
