"""Ingestion, cleaning and validation queries for customer data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from keepline.functions.csv_lines import OK
from keepline.operators.cleaning import (
    apply_cleaning,
    audit_cleaning,
    fit_cleaning,
    list_changes,
)
from keepline.operators.perturbation import nullify_random_values, append_duplicate_rows
from keepline.operators.sketches import cap_by_estimated_quartiles
from keepline.operators.validation import validate_clean_table
from keepline.plans.clean import run_cleaning
from keepline.plans.ingest import (
    ingest_exports,
    merge_exports,
    read_customers,
    store_customers,
)
from keepline.queries import tables
from keepline.schema import FEE, RAW_TYPES, RECORD_TYPES, SEQUENCE, to_ddl
from keepline.sources.csv_files import read_csv, write_csv
from keepline.sources.scratch import new_scratch_path
from keepline.sources.synthetic import NULL_RATES, DUPLICATE_ROW_COUNT


def ingest_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the CSV exports into raw and quarantine tables, and return each line with its status."""
    lines_df = tables.read(spark, folder, "export_lines")
    output_path = new_scratch_path(spark, "ingest")
    raw_df, quarantine_df = ingest_exports(
        lines_df, f"{output_path}/raw", f"{output_path}/quarantine"
    )
    valid_df = raw_df.select(
        col(SEQUENCE).alias("line_id"), lit(OK).alias("status"), *RECORD_TYPES
    )
    return valid_df.unionByName(
        quarantine_df.select("line_id", "status"), allowMissingColumns=True
    )


def merge_new_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Write deduplicated customers, insert new customers from later exports, and return the merged table."""
    output_path = new_scratch_path(spark, "merge")
    store_customers(tables.raw(spark, folder), f"{output_path}/customers")
    merge_exports(
        tables.read(spark, folder, "export_lines"),
        f"{output_path}/customers",
        f"{output_path}/quarantine",
    )
    return read_customers(spark, f"{output_path}/customers")


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw table to CSV and read it back to show that the export is lossless."""
    output_path = new_scratch_path(spark, "csv")
    write_csv(tables.raw(spark, folder).select(*RAW_TYPES), output_path)
    return read_csv(spark, output_path, to_ddl(RAW_TYPES))


def clean_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cleaning stage with its CSV export, and return the stored clean table."""
    output_path = new_scratch_path(spark, "clean")
    return run_cleaning(
        spark,
        tables.get_table_path(folder, "subscribers"),
        f"{output_path}/table",
        f"{output_path}/csv",
    ).table


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the duplicates removed, values imputed or capped, and nulls remaining after cleaning."""
    return audit_cleaning(tables.raw(spark, folder))


def cleaning_changes(spark: SparkSession, folder: str) -> DataFrame:
    """List unparseable quotas and imputed or capped values so they can be corrected upstream."""
    return list_changes(tables.raw(spark, folder))


def validate_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the clean table's completeness, key, quota, unlimited flag, fee cap and label before analysis."""
    customers_df = tables.customers(spark, folder)
    statistics = fit_cleaning(customers_df)
    return validate_clean_table(
        apply_cleaning(customers_df, statistics), statistics.upper_fee
    )


def approx_fee_capping(spark: SparkSession, folder: str) -> DataFrame:
    """Cap each customer's fee using approximate quartiles, which remain cheap to compute at high cardinality."""
    fees_df = tables.customers(spark, folder, [FEE]).withColumnRenamed(FEE, "raw_fee")
    return cap_by_estimated_quartiles(fees_df, "raw_fee", "capped_fee")


def inject_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw table with exactly 2% of CSAT and 1.5% of usage values set to null, to test imputation."""
    return nullify_random_values(tables.raw(spark, folder), NULL_RATES)


def append_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw table with ten duplicate rows appended, to test deduplication."""
    return append_duplicate_rows(tables.raw(spark, folder), DUPLICATE_ROW_COUNT)
