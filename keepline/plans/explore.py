"""Exploratory analysis of the clean table: churn rates, distributions and correlations."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from keepline.functions.features import engagement_score
from keepline.operators import churn_rates, correlation, distributions
from keepline.plans.clean import resolve_clean_path, read_clean
from keepline.schema import CLEAN_NUMERIC_COLUMNS, KEY_MEASURES, LABEL, TENURE
from keepline.sources.scratch import frees_scratch
from keepline.sources.storage import publishing, write_reports


def tenure_by_class(customers: DataFrame) -> DataFrame:
    """Return tenure statistics for churned and retained customers."""
    column_mapping = {stat: f"{stat}_tenure" for stat in ("mean", "median", "std")}
    return distributions.statistics_by_class(customers, TENURE).withColumnsRenamed(
        column_mapping
    )


def key_densities(clean: DataFrame) -> DataFrame:
    """Estimate density curves for the key measures, and for engagement by churn class."""
    return distributions.estimate_densities(
        clean.withColumn("engagement", engagement_score()), KEY_MEASURES, ["engagement"]
    )


EXPLORATION_TABLES: Mapping[str, Callable[[DataFrame], DataFrame]] = {
    "class_distribution": churn_rates.class_shares,
    "numeric_histograms": partial(distributions.histograms, columns=KEY_MEASURES),
    "density_curves": key_densities,
    "box_stats": partial(distributions.boxes_by_class, columns=KEY_MEASURES),
    "tenure_stats_by_class": tenure_by_class,
    "churn_by_tenure_band": churn_rates.churn_by_tenure,
    "churn_rate_by_dimension": churn_rates.rank_churn_rates,
    "correlation_matrix": partial(
        correlation.correlations, columns=CLEAN_NUMERIC_COLUMNS
    ),
    "rank_target_correlation": partial(
        correlation.rank_by_correlation, columns=CLEAN_NUMERIC_COLUMNS, target=LABEL
    ),
    "churn_pivot": churn_rates.pivot_churn_rates,
}


@frees_scratch
def run_exploration(
    spark: SparkSession, clean_path: str, report_path: str
) -> dict[str, DataFrame]:
    """Publish the data for each exploratory chart, computed from a single version of the clean table."""
    source_path = resolve_clean_path(spark, clean_path)
    clean = read_clean(spark, source_path)
    with publishing(spark, report_path, source_path) as output_dir:
        return write_reports(
            spark,
            {name: partial(build, clean) for name, build in EXPLORATION_TABLES.items()},
            output_dir,
        )
