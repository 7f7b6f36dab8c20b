"""Data profiling queries for the raw table, before cleaning."""

from pyspark.sql import DataFrame, SparkSession

from keepline.operators import duplicates, profiling, sketches
from keepline.plans import profile
from keepline.queries import tables
from keepline.schema import RAW_MEASURES, RECORD_TYPES


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the table's row and column counts, with each column's data type and non-null count."""
    return profile.column_shapes(tables.raw(spark, folder))


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    return profile.numeric_summary(tables.raw(spark, folder))


def describe_categorical(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count, distinct count and mode of each string column."""
    return profile.text_summary(tables.raw(spark, folder))


def missing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and percentage of missing values for each column that has any."""
    return profiling.missing_values(tables.raw(spark, folder))


def duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate rows by customer ID, excluding the first occurrence."""
    return duplicates.count_repeats(tables.raw(spark, folder))


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return all rows with a duplicated customer ID for review before deduplication."""
    return profile.repeated_customers(tables.raw(spark, folder))


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """List distinct values in the quota and categorical columns to reveal mixed types and unexpected values."""
    return profile.spellings(tables.raw(spark, folder))


def outlier_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count monthly fee outliers using the interquartile range (IQR) rule."""
    return profile.extreme_fees(tables.raw(spark, folder))


def approx_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the quartiles of each measure in a single pass with fixed memory."""
    return sketches.estimate_quartiles(tables.raw(spark, folder), RAW_MEASURES)


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct count of each column in a single pass with fixed memory."""
    return sketches.estimate_distinct(tables.raw(spark, folder).select(*RECORD_TYPES))
