"""Exploratory queries on the clean table: churn rates, distributions and correlations, overall and per saved filter."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from keepline.functions.features import ENGAGEMENT_WEIGHTS, engagement_score
from keepline.operators import (
    churn_rates,
    correlation,
    distributions,
    saved_filters,
    survival,
)
from keepline.plans import explore
from keepline.plans.clean import run_cleaning
from keepline.queries import tables
from keepline.schema import (
    CLEAN_NUMERIC_COLUMNS,
    COMPLAINTS,
    ENGAGEMENT,
    FEE,
    KEY,
    KEY_MEASURES,
    LABEL,
    SATISFACTION,
    TENURE,
)
from keepline.sources.scratch import new_scratch_path


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the dashboard KPIs: customer count, churn rate, average fee and average tenure."""
    return churn_rates.compute_kpis(tables.clean(spark, folder, [LABEL, FEE, TENURE]))


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count churned and retained customers to show the class imbalance."""
    return churn_rates.class_shares(tables.customers(spark, folder))


def tenure_stats_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean, median and standard deviation of tenure by churn class."""
    return explore.tenure_by_class(tables.customers(spark, folder))


def churn_by_tenure_band(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the churn rate per tenure band, to show how early customers churn."""
    return churn_rates.churn_by_tenure(tables.customers(spark, folder))


def survival_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate Kaplan-Meier survival curves over months of tenure, overall and by city, plan and network."""
    return survival.kaplan_meier(
        tables.customers(spark, folder, [*survival.SURVIVAL_DIMENSIONS, TENURE, LABEL])
    )


def churn_rate_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Rank churn rates by plan, network, add-ons, city, complaints and satisfaction."""
    return churn_rates.rank_churn_rates(
        tables.clean(spark, folder, [LABEL, *churn_rates.DIMENSIONS])
    )


def churn_by_risk_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Compute churn rates for the two risk flags, individually and combined, to check that they separate the classes."""
    return churn_rates.churn_rate_by_flags(
        tables.clean(spark, folder, [LABEL, COMPLAINTS, SATISFACTION])
    )


def churn_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot churn rates by complaint band and satisfaction, to find the highest-risk group."""
    return churn_rates.pivot_churn_rates(
        tables.clean(spark, folder, [LABEL, COMPLAINTS, SATISFACTION])
    )


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise Pearson correlations between all numeric columns."""
    return correlation.correlations(
        tables.clean(spark, folder, CLEAN_NUMERIC_COLUMNS), CLEAN_NUMERIC_COLUMNS
    )


def rank_target_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the numeric columns by the strength of their correlation with churn."""
    return correlation.rank_by_correlation(
        tables.clean(spark, folder, CLEAN_NUMERIC_COLUMNS), CLEAN_NUMERIC_COLUMNS, LABEL
    )


def numeric_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute equal-width histograms and means for the six key measures."""
    return distributions.histograms(
        tables.clean(spark, folder, KEY_MEASURES), KEY_MEASURES
    )


def engagement_histogram_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an engagement histogram for each churn class, using shared bins."""
    clean = tables.clean(spark, folder, [LABEL, *ENGAGEMENT_WEIGHTS])
    return distributions.histogram_by_class(
        clean.withColumn(ENGAGEMENT, engagement_score()), ENGAGEMENT
    )


def density_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate density curves for the six key measures, and for engagement by churn class."""
    return explore.key_densities(tables.clean(spark, folder, [LABEL, *KEY_MEASURES]))


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics for the six key measures by churn class."""
    return distributions.boxes_by_class(
        tables.clean(spark, folder, [LABEL, *KEY_MEASURES]), KEY_MEASURES
    )


def box_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return outliers beyond the box plot whiskers, to help distinguish data entry errors from heavy users."""
    return distributions.outliers_by_class(
        tables.clean(spark, folder, [LABEL, *KEY_MEASURES]), KEY_MEASURES
    )


def filtered_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Compute customer counts and churn by demographic and service columns for each saved filter."""
    return saved_filters.overview_by_filter(
        tables.customers(spark, folder), _read_filters(spark, folder)
    )


def filtered_churn_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the churn rate by complaint band and satisfaction for each saved filter."""
    clean = tables.clean(
        spark,
        folder,
        [LABEL, COMPLAINTS, SATISFACTION, *saved_filters.FILTERED_COLUMNS],
    )
    return saved_filters.heatmap_by_filter(clean, _read_filters(spark, folder))


def filtered_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations between numeric columns for each saved filter."""
    clean = tables.clean(
        spark, folder, [KEY, *saved_filters.FILTERED_COLUMNS, *CLEAN_NUMERIC_COLUMNS]
    )
    return saved_filters.correlations_by_filter(
        clean, _read_filters(spark, folder), CLEAN_NUMERIC_COLUMNS
    )


def exploration_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the table for each exploratory chart, and return the row and column counts read back from storage."""
    output_path = new_scratch_path(spark, "exploration")
    customer_count = run_cleaning(
        spark, tables.get_table_path(folder, "subscribers"), f"{output_path}/clean"
    ).audit["rows_after"]
    table_sizes = [
        table.selectExpr(
            f"'{name}' AS report_name",
            "count(*) AS row_count",
            f"{len(table.columns)} AS column_count",
            f"{customer_count}L AS customers",
        )
        for name, table in explore.run_exploration(
            spark, f"{output_path}/clean", f"{output_path}/report"
        ).items()
    ]
    return reduce(DataFrame.union, table_sizes)


def _read_filters(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read(spark, folder, "overview_filters")
