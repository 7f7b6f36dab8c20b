"""Overview page analyses, computed for all saved filters in a single pass over the customers.

A filter lists the allowed ``cities``, ``plans`` and ``networks``. A null or empty list matches
any value.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit

from keepline.functions.features import COMPLAINT_BUCKETS
from keepline.operators.churn_rates import churn_rate_by_group, churn_rate
from keepline.operators.correlation import correlations_by_group
from keepline.operators.lookup import join_lookup, materialize_and_check_broadcast
from keepline.operators.rows import cast_to_strings, unpivot_columns
from keepline.schema import (
    BUNDLE,
    CITY,
    COMPLAINTS,
    GENDER,
    KEY,
    NETWORK,
    PAYMENT,
    PLAN,
    SATISFACTION,
    WALLET,
)

FILTERED_COLUMNS = (CITY, PLAN, NETWORK)
ALLOWLIST_COLUMNS = ("cities", "plans", "networks")
OVERVIEW_DIMENSIONS = (GENDER, CITY, PLAN, NETWORK, PAYMENT, BUNDLE, WALLET)


def match_filters(
    df: DataFrame, filters: DataFrame, salt_columns: Sequence[str]
) -> DataFrame:
    """Return each row once per matching filter, with that filter's ``filter_id``.

    Filters are keyed by each of their cities, or by ``*`` if they allow any city. Each row is exploded
    to both its city key and the wildcard key, so the match can run as an equi-join.
    """
    city_keys = "IF(size(cities) > 0, transform(array_distinct(cities), city -> concat('=', city)), array('*'))"
    keyed_filters = filters.selectExpr(
        "filter_id", "plans", "networks", f"explode({city_keys}) AS city_key"
    )
    keyed_rows = df.selectExpr(
        "*",
        f"explode(array('*', coalesce(concat('=', {CITY}), 'no city'))) AS city_key",
    )
    return (
        join_lookup(keyed_rows, keyed_filters, "city_key", salt_columns, how="inner")
        .filter(f"IF(size(plans) > 0, array_contains(plans, {PLAN}), true)")
        .filter(f"IF(size(networks) > 0, array_contains(networks, {NETWORK}), true)")
        .select("filter_id", *df.columns)
    )


def overview_by_filter(clean_df: DataFrame, filters: DataFrame) -> DataFrame:
    """Return customer counts and churn per filter, overall and for each category of the overview dimensions."""
    matched = match_filters(
        churn_rate_by_group(clean_df, *OVERVIEW_DIMENSIONS),
        filters,
        OVERVIEW_DIMENSIONS,
    )
    dimensions = {"all": lit("all"), **cast_to_strings(OVERVIEW_DIMENSIONS)}
    counts = unpivot_columns(
        matched,
        dimensions,
        ["filter_id", "customers", "churners"],
        "dimension",
        "category",
    )
    zero_counts = filters.selectExpr(
        "filter_id",
        "'all' AS dimension",
        "'all' AS category",
        "0L AS customers",
        "0L AS churners",
    )
    return _aggregate_churn_counts(
        counts.unionByName(zero_counts), "filter_id", "dimension", "category"
    )


def heatmap_by_filter(clean_df: DataFrame, filters: DataFrame) -> DataFrame:
    """Return the churn rate per filter, complaint band and satisfaction score."""
    axes = ["complaint_band", SATISFACTION]
    banded = clean_df.withColumn(
        "complaint_band", COMPLAINT_BUCKETS.label(COMPLAINTS)
    ).dropna(subset=axes)
    matched = match_filters(
        churn_rate_by_group(banded, *FILTERED_COLUMNS, *axes),
        filters,
        [*FILTERED_COLUMNS, *axes],
    )
    return _aggregate_churn_counts(matched, "filter_id", *axes).drop("churners")


def correlations_by_filter(
    clean_df: DataFrame, filters: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the pairwise correlations of ``columns`` for each filter."""
    return correlations_by_group(
        _with_matching_filters(clean_df, filters), columns, filters.select("filter_id")
    )


def _with_matching_filters(customers: DataFrame, filters: DataFrame) -> DataFrame:
    """Add ``filter_id``, an array of the filters that match each customer.

    If there are too many filters to broadcast, return one row per customer and matching filter instead.
    """
    filters, is_small = materialize_and_check_broadcast(
        filters.select("filter_id", *ALLOWLIST_COLUMNS)
    )
    if not is_small:
        return match_filters(customers, filters, [KEY]).withColumn(
            "filter_id", array("filter_id")
        )
    predicate = " AND ".join(
        f"IF(size(saved.{allowlist}) > 0, array_contains(saved.{allowlist}, {column}), true)"
        for allowlist, column in zip(ALLOWLIST_COLUMNS, FILTERED_COLUMNS)
    )
    with_filters = customers.withColumn(
        "filter_id", filters.selectExpr("collect_list(struct(*))").scalar()
    )
    return with_filters.withColumn(
        "filter_id", expr(f"filter(filter_id, saved -> {predicate}).filter_id")
    )


def _aggregate_churn_counts(counts: DataFrame, *group_by: str) -> DataFrame:
    totals = counts.groupBy(*group_by).agg(
        expr("sum(customers) AS customers"), expr("sum(churners) AS churners")
    )
    return totals.select("*", churn_rate())
