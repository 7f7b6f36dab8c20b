"""Transform raw customer records into the clean table.

Deduplicates to the first record per customer, parses the quota as a number, imputes missing
satisfaction and usage with medians, and caps fee outliers. No customer is dropped.

Fitting the medians and bounds takes one pass over four columns. Applying them is a projection.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from keepline.errors import require_columns
from keepline.functions.quota import parse_export_quota
from keepline.functions.values import clip, iqr_bounds, finite_or_null, percentage
from keepline.operators.duplicates import deduplicate_by_key
from keepline.operators.frequencies import Frequencies
from keepline.operators.lookup import (
    MAX_INLINE_ENTRIES,
    InlineLookup,
    Lookup,
    TableLookup,
)
from keepline.operators.rows import unpivot_columns
from keepline.schema import (
    CLEAN_COLUMNS,
    FEE,
    KEY,
    PLAN,
    QUOTA,
    RAW_TYPES,
    SATISFACTION,
    UNLIMITED,
    USAGE,
)
from keepline.sources.scratch import materialize

FITTED_COLUMNS = (SATISFACTION, USAGE, FEE)

_ALSO_NEEDS = {SATISFACTION: PLAN, UNLIMITED: QUOTA}

# Maps each change type to the affected column and the SQL predicate that detects it.
_CHANGES = {
    "quota_unreadable": (QUOTA, f"raw_quota IS NOT NULL AND {QUOTA} IS NULL"),
    "csat_imputed": (
        SATISFACTION,
        f"raw_satisfaction IS NULL AND {SATISFACTION} IS NOT NULL",
    ),
    "usage_imputed": (USAGE, f"raw_usage IS NULL AND {USAGE} IS NOT NULL"),
    "fees_capped": (FEE, f"raw_fee != {FEE}"),
}


@dataclass(frozen=True)
class CleaningStatistics:
    """Fitted imputation medians and fee bounds. None means there were no values to fit on."""

    plan_satisfaction: Lookup = InlineLookup({})
    satisfaction: float | None = None
    usage: float | None = None
    lower_fee: float | None = None
    upper_fee: float | None = None


def deduplicate_customers(
    raw: DataFrame, columns: Collection[str] | None = None, store_wide: bool = False
) -> DataFrame:
    """Return each customer's first raw record, optionally only the key and ``columns``. See ``deduplicate_by_key``."""
    require_columns(raw, RAW_TYPES, "the raw table")
    return deduplicate_by_key(raw, columns, store_wide=store_wide)


def clean_customers(
    raw: DataFrame, columns: Sequence[str] = CLEAN_COLUMNS
) -> DataFrame:
    """Build the requested columns of the clean table, fitting only the statistics they need."""
    customers = deduplicate_customers(
        raw, {*columns, *(_ALSO_NEEDS[name] for name in columns if name in _ALSO_NEEDS)}
    )
    return apply_cleaning(customers, fit_cleaning(customers)).select(*columns)


def fit_cleaning(customers: DataFrame) -> CleaningStatistics:
    """Compute exact medians and fee bounds from deduplicated customers, skipping absent columns."""
    fit_cols = [name for name in FITTED_COLUMNS if name in customers.columns]
    if not fit_cols:
        return CleaningStatistics()
    summary_df = _summarise(customers, fit_cols).filter("n > 0")

    # Overall statistics have a null plan and sort first, so all are collected, as are all plans if there are few.
    rows = (
        summary_df.withColumns(iqr_bounds(floor_at_zero=True))
        .orderBy(PLAN)
        .take(len(fit_cols) + MAX_INLINE_ENTRIES + 1)
    )
    overall_stats = {row.column_name: row for row in rows if row[PLAN] is None}
    plan_medians = {row[PLAN]: row.q2 for row in rows if row[PLAN] is not None}
    if len(plan_medians) <= MAX_INLINE_ENTRIES:
        plan_lookup: Lookup = InlineLookup(plan_medians)
    else:
        plan_lookup = TableLookup(
            materialize(summary_df.filter(f"{PLAN} IS NOT NULL").select(PLAN, "q2"))
        )
    # If most fees are negative, the upper bound can fall below the zero floor. Swap the bounds in that case.
    fee_stats = overall_stats.get(FEE)
    lower_fee, upper_fee = (
        sorted([fee_stats.lower_bound, fee_stats.upper_bound])
        if fee_stats
        else (None, None)
    )
    return CleaningStatistics(
        plan_satisfaction=plan_lookup,
        satisfaction=(
            overall_stats[SATISFACTION].q2 if SATISFACTION in overall_stats else None
        ),
        usage=overall_stats[USAGE].q2 if USAGE in overall_stats else None,
        lower_fee=lower_fee,
        upper_fee=upper_fee,
    )


def _summarise(customers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute overall quartiles per column (rows with a null plan) and satisfaction quartiles per plan.

    Overall satisfaction quartiles are computed after imputing nulls with their plan's median. To avoid
    a second pass over the customers, each plan's null count is added to the frequency of its median.
    """
    group_by_plan = SATISFACTION in columns
    values_df = unpivot_columns(
        customers,
        {name: finite_or_null(name) for name in columns},
        keep=[PLAN] if group_by_plan else [],
    )
    plan = expr(
        f"IF(column_name = '{SATISFACTION}', {PLAN}, NULL)"
        if group_by_plan
        else "string(NULL)"
    )
    frequencies = Frequencies.count(
        values_df.withColumn(PLAN, plan), ["column_name", PLAN]
    )
    summary_df = frequencies.summary(
        expr("sum(IF(value IS NULL, occurrences, 0)) AS gaps")
    )
    if not group_by_plan:
        return summary_df
    non_null_df = frequencies.table.filter(
        f"column_name = '{SATISFACTION}' AND value IS NOT NULL"
    ).drop(PLAN)
    null_counts_df = summary_df.filter(f"{PLAN} IS NOT NULL AND gaps > 0")
    imputed_df = non_null_df.unionByName(
        null_counts_df.selectExpr("column_name", "q2 AS value", "gaps AS occurrences")
    )
    imputed_summary_df = frequencies.regroup(
        imputed_df, series=["column_name"]
    ).summary()
    filtered_summary_df = summary_df.filter(
        f"column_name != '{SATISFACTION}' OR {PLAN} IS NOT NULL"
    )
    return filtered_summary_df.unionByName(imputed_summary_df, allowMissingColumns=True)


def apply_cleaning(customers: DataFrame, statistics: CleaningStatistics) -> DataFrame:
    """Clean the columns present in ``customers``, adding the unlimited flag if there is a quota column."""
    df, cleaned_cols = customers, {}
    if QUOTA in customers.columns:
        cleaned_cols |= parse_export_quota()
    if SATISFACTION in customers.columns:
        df, plan_median = statistics.plan_satisfaction.find(df, PLAN, spread_by=[KEY])
        imputed = coalesce(
            finite_or_null(SATISFACTION), plan_median, lit(statistics.satisfaction)
        )
        cleaned_cols[SATISFACTION] = imputed.try_cast("int")
    if USAGE in customers.columns:
        cleaned_cols[USAGE] = coalesce(finite_or_null(USAGE), lit(statistics.usage))
    if FEE in customers.columns:
        cleaned_cols[FEE] = clip(
            finite_or_null(FEE), statistics.lower_fee, statistics.upper_fee
        )
    return df.withColumns(cleaned_cols).drop(
        *(set(df.columns) - set(customers.columns))
    )


def clean_with_audit(raw: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Return the cleaned rows with selected raw values, and the aggregate expressions for the audit metrics."""
    cleaned_df, statistics = _clean_with_raw_values(
        deduplicate_customers(raw, store_wide=True)
    )
    rows_before = raw.count()
    null_count_expr = " + ".join(f"int({name} IS NULL)" for name in CLEAN_COLUMNS)
    change_counts = {
        name: expr(f"count_if({predicate}) AS {name}")
        for name, (_, predicate) in _CHANGES.items()
    }
    return cleaned_df.withColumn("null_cells", expr(null_count_expr)), [
        expr(f"{rows_before}L AS rows_before"),
        expr("count(*) AS rows_after"),
        expr(f"{rows_before}L - count(*) AS duplicates_removed"),
        percentage(f"sum({UNLIMITED})", "count(*)").alias("unlimited_pct"),
        change_counts["quota_unreadable"],
        change_counts["csat_imputed"],
        change_counts["usage_imputed"],
        expr("coalesce(sum(null_cells), 0) AS nulls_left"),
        lit(statistics.lower_fee).cast("double").alias("lower_bound"),
        lit(statistics.upper_fee).cast("double").alias("upper_bound"),
        change_counts["fees_capped"],
    ]


def audit_cleaning(raw: DataFrame) -> DataFrame:
    """Return a one-row audit of removed duplicates, imputed and capped values, and remaining nulls."""
    cleaned_df, audit_exprs = clean_with_audit(raw)
    return cleaned_df.agg(*audit_exprs)


def list_changes(raw: DataFrame) -> DataFrame:
    """Return one row per value that the audit counts as unparseable, imputed or capped, with its cleaned value."""
    cleaned_df, _ = _clean_with_raw_values(
        deduplicate_customers(raw, [QUOTA, PLAN, *FITTED_COLUMNS])
    )
    stack_args = ", ".join(
        f"'{name}', {predicate}, double({column})"
        for name, (column, predicate) in _CHANGES.items()
    )
    return (
        cleaned_df.selectExpr(
            "*",
            f"stack({len(_CHANGES)}, {stack_args}) AS (change, happened, clean_value)",
        )
        .filter("happened")
        .selectExpr(
            KEY,
            "change",
            "IF(change = 'quota_unreadable', raw_quota, NULL) AS raw_quota",
            "IF(change = 'fees_capped', raw_fee, NULL) AS raw_fee",
            "clean_value",
        )
    )


def _clean_with_raw_values(
    customers: DataFrame,
) -> tuple[DataFrame, CleaningStatistics]:
    statistics = fit_cleaning(customers)
    raw_cols = {
        "raw_quota": col(QUOTA),
        "raw_satisfaction": finite_or_null(SATISFACTION),
        "raw_usage": finite_or_null(USAGE),
        "raw_fee": finite_or_null(FEE),
    }
    return apply_cleaning(customers.withColumns(raw_cols), statistics), statistics
