"""Data quality report for a raw table, to be reviewed before cleaning."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from keepline.errors import require_columns
from keepline.operators import duplicates, profiling
from keepline.schema import (
    AGE,
    CATEGORICAL_COLUMNS,
    CITY,
    FEE,
    GENDER,
    KEY,
    LABEL,
    QUOTA,
    RAW_MEASURES,
    RAW_TYPES,
    RECORD_TYPES,
    TENURE,
)
from keepline.sources.scratch import frees_scratch
from keepline.sources.storage import resolve_input_path, publishing, write_reports


def column_shapes(raw: DataFrame) -> DataFrame:
    """Return the data type and non-missing count of each exported column."""
    return profiling.profile_columns(raw.select(*RECORD_TYPES))


def numeric_summary(raw: DataFrame) -> DataFrame:
    """Return summary statistics for the numeric measures and the label."""
    return profiling.describe_numbers(raw, [*RAW_MEASURES, LABEL])


def text_summary(raw: DataFrame) -> DataFrame:
    """Return the cardinality and mode of the key, quota and categorical columns."""
    return profiling.describe_text(raw, [KEY, QUOTA, *CATEGORICAL_COLUMNS])


def repeated_customers(raw: DataFrame) -> DataFrame:
    """Return rows with duplicate IDs, with enough attributes to tell whether they are the same customer."""
    return duplicates.list_duplicates(raw, shown=[GENDER, AGE, CITY, TENURE])


def spellings(raw: DataFrame) -> DataFrame:
    """List the distinct values of the quota and categorical columns."""
    return profiling.list_values(raw, [QUOTA, *CATEGORICAL_COLUMNS])


def extreme_fees(raw: DataFrame) -> DataFrame:
    """Report fee outliers using the interquartile range (IQR) rule."""
    return profiling.report_outliers(raw, FEE).withColumnRenamed("max_value", "max_fee")


PROFILE_TABLES: Mapping[str, Callable[[DataFrame], DataFrame]] = {
    "table_profile": column_shapes,
    "describe_numeric": numeric_summary,
    "describe_categorical": text_summary,
    "missing_report": profiling.missing_values,
    "duplicate_count": duplicates.count_repeats,
    "duplicate_rows": repeated_customers,
    "distinct_values": spellings,
    "outlier_report": extreme_fees,
}


@frees_scratch
def run_profiling(
    spark: SparkSession, raw_path: str, report_path: str
) -> dict[str, DataFrame]:
    """Publish the ``PROFILE_TABLES``, computed from a single version of the raw table."""
    source_path = resolve_input_path(spark, raw_path, "the raw table", made_by="ingest")
    raw = spark.read.parquet(source_path)
    require_columns(raw, RAW_TYPES, "the raw table")
    with publishing(spark, report_path, source_path) as output_dir:
        return write_reports(
            spark,
            {name: partial(build, raw) for name, build in PROFILE_TABLES.items()},
            output_dir,
        )
