"""Churn rates, overall and by customer segment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from keepline.functions.features import COMPLAINT_BUCKETS, TENURE_BUCKETS, risk_flags
from keepline.functions.values import percentage
from keepline.operators.lookup import join_lookup
from keepline.operators.ordering import OrderedRows
from keepline.operators.rows import cast_to_strings, filter_labelled, unpivot_columns
from keepline.schema import (
    BUNDLE,
    CITY,
    COMPLAINTS,
    FEE,
    LABEL,
    NETWORK,
    PLAN,
    SATISFACTION,
    TENURE,
    UPGRADED,
    WALLET,
)
from keepline.sources.scratch import materialize, materialize_and_count

DIMENSIONS = (PLAN, NETWORK, BUNDLE, WALLET, UPGRADED, CITY, COMPLAINTS, SATISFACTION)
SATISFACTION_SCALE = (1, 2, 3, 4, 5)

# Maximum total number of categories for which each dimension is ranked in a single task.
MAX_WINDOW_ROWS = 250_000


def compute_kpis(clean: DataFrame) -> DataFrame:
    """Return one row with customer counts, churn rate, average fee in rupiah and average tenure in months."""
    return clean.agg(
        expr("count(*) AS customers"),
        expr(f"count_if({LABEL} = 1) AS churners"),
        expr(f"count_if({LABEL} = 0) AS stayers"),
        percentage(f"count_if({LABEL} = 1)", f"count_if({LABEL} IN (0, 1))").alias(
            "churn_rate_pct"
        ),
        expr(f"1000 * avg({FEE}) AS avg_fee_rupiah"),
        expr(f"avg({TENURE}) AS avg_tenure_months"),
    )


def class_shares(customers: DataFrame) -> DataFrame:
    """Return the count, percentage and frequency rank of each churn class."""
    class_counts_df = (
        filter_labelled(customers).groupBy(LABEL).agg(expr("count(*) AS customers"))
    )
    return class_counts_df.withColumns(
        {
            "share_pct": percentage("customers", "sum(customers) OVER ()"),
            "freq_rank": expr(f"row_number() OVER (ORDER BY customers DESC, {LABEL})"),
        }
    )


def churn_rate() -> Column:
    """Return ``churners`` as a percentage of ``customers``."""
    return percentage("churners", "customers").alias("churn_rate_pct")


def churn_rate_by_group(customers: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute the labelled customer count, churner count and churn rate per group."""
    grouped = filter_labelled(customers).groupBy(*group_cols)
    return grouped.agg(
        expr("count(*) AS customers"), expr(f"sum({LABEL}) AS churners")
    ).select("*", churn_rate())


def churn_by_tenure(customers: DataFrame) -> DataFrame:
    """Compute the churn rate per tenure bucket, excluding tenures outside all buckets."""
    bucketed_df = customers.withColumns(
        {
            "tenure_group": TENURE_BUCKETS.label(TENURE),
            "band_no": TENURE_BUCKETS.number(TENURE),
        }
    )
    return churn_rate_by_group(
        bucketed_df.filter("band_no IS NOT NULL"), "tenure_group", "band_no"
    )


def churn_rate_by_flags(clean: DataFrame) -> DataFrame:
    """Compute the churn rate for each combination of the two risk flags."""
    flags = risk_flags()
    return churn_rate_by_group(clean.withColumns(flags), *flags)


def rank_churn_rates(
    clean: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Rank the categories of each dimension by churn rate, and include the overall rate."""
    categories_df = unpivot_columns(
        clean, cast_to_strings(dimensions), [LABEL], "dimension", "category"
    )
    rates_df, row_count = materialize_and_count(
        churn_rate_by_group(categories_df, "dimension", "category")
    )
    if row_count <= MAX_WINDOW_ROWS:
        window = "OVER (PARTITION BY dimension)"
        overall_rate = percentage(f"sum(churners) {window}", f"sum(customers) {window}")
        rank = expr("rank() OVER (PARTITION BY dimension ORDER BY churn_rate_pct DESC)")
        return rates_df.withColumns(
            {"overall_rate_pct": overall_rate, "rate_rank": rank}
        )
    return _rank_high_cardinality_categories(rates_df)


def _rank_high_cardinality_categories(rates_df: DataFrame) -> DataFrame:
    """Rank the small set of distinct rates, then join the ranks back to the categories."""
    distinct_rates_df = rates_df.groupBy("dimension", "churn_rate_pct").agg(
        expr("count(*) AS tied"),
        expr("sum(customers) AS customers"),
        expr("sum(churners) AS churners"),
    )
    cumulative_df = OrderedRows(
        distinct_rates_df, ["-churn_rate_pct"], ["dimension"]
    ).accumulate(
        {"reached": "tied"},
        totals={"all_customers": "customers", "all_churners": "churners"},
    )
    join_key = struct("dimension", "churn_rate_pct").alias("rate")
    ranks_df = cumulative_df.select(
        join_key,
        percentage("all_churners", "all_customers").alias("overall_rate_pct"),
        expr("int(reached - tied + 1) AS rate_rank"),
    )
    return join_lookup(
        rates_df.select("*", join_key),
        materialize(ranks_df),
        "rate",
        spread_by=["category"],
    ).drop("rate")


def pivot_churn_rates(clean: DataFrame) -> DataFrame:
    """Pivot churn rates to one row per complaint bucket and one column per satisfaction score."""
    bucketed_df = filter_labelled(clean).withColumn(
        "complaint_band", COMPLAINT_BUCKETS.label(COMPLAINTS)
    )
    valid_df = bucketed_df.filter(
        f"complaint_band IS NOT NULL AND {SATISFACTION} IN {SATISFACTION_SCALE}"
    )
    agg_exprs = [
        f"100 * avg({LABEL}) FILTER (WHERE {SATISFACTION} = {n}) AS csat_{n}"
        for n in SATISFACTION_SCALE
    ]
    return valid_df.groupBy("complaint_band").agg(*map(expr, agg_exprs))
