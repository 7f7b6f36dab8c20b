"""Loading CSV exports: as a new raw table, or into the stored customer table."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, monotonically_increasing_id

from keepline.errors import InvalidInputError
from keepline.functions.csv_lines import OK
from keepline.functions.values import nan_as_null
from keepline.operators.cleaning import deduplicate_customers
from keepline.operators.exports import (
    QUARANTINE_TYPES,
    accepted_records,
    validate_lines,
    new_customers,
    rejected_lines,
)
from keepline.schema import RAW_TYPES, RECORD_TYPES, SEQUENCE, to_ddl
from keepline.session import run_concurrently
from keepline.sources.scratch import frees_scratch, materialize
from keepline.sources.storage import (
    resolve_input_path,
    publish_table,
    read_appended,
    list_versions,
)

logger = logging.getLogger(__name__)

LINE_IDENTITY = ["file_name", "line_no", "line_text"]


class IngestResult(NamedTuple):
    """The raw and quarantine tables published by an ingestion run."""

    raw: DataFrame
    quarantine: DataFrame


class MergeCounts(NamedTuple):
    """The number of input lines added, ignored and rejected by a merge."""

    added: int
    ignored: int
    rejected: int


def ingest_exports(
    lines: DataFrame, raw_path: str, quarantine_path: str, source: str = ""
) -> IngestResult:
    """Publish valid lines as the raw table, sequenced by ``line_id``, and quarantine the rest.

    Each output filters at scan time, so every line is written once with no intermediate copy. As a result,
    ``lines`` is scanned twice and must be deterministic, as stored tables and line-numbered files are.
    """
    validated = validate_lines(lines)
    raw = (
        accepted_records(validated)
        .withColumnRenamed("line_id", SEQUENCE)
        .select(*RAW_TYPES)
    )
    outputs = [(raw, raw_path), (rejected_lines(validated), quarantine_path)]
    write_tasks = [
        partial(publish_table, df, path, source=source) for df, path in outputs
    ]
    return IngestResult(*run_concurrently(lines.sparkSession, write_tasks))


def read_customers(spark: SparkSession, path: str) -> DataFrame:
    """Read the customer table, which holds one raw record per customer along with its ``origin``."""
    return spark.read.parquet(_resolve_customer_path(spark, path))


def read_merge_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read the distinct lines rejected by all previous merges."""
    return read_appended(spark, path, to_ddl(QUARANTINE_TYPES))


@frees_scratch
def store_customers(raw: DataFrame, path: str) -> None:
    """Start the customer table with the first raw record of every customer."""
    spark = raw.sparkSession
    if (
        list_versions(spark, path)
        and not read_customers(spark, path).filter("origin = 'export'").isEmpty()
    ):
        raise InvalidInputError(
            f"Exports have been merged into the customer table at {path}. Choose a new location."
        )
    columns = [
        nan_as_null(name, data_type).alias(name)
        for name, data_type in RECORD_TYPES.items()
    ]
    publish_table(
        deduplicate_customers(raw).select(*columns, lit("stored").alias("origin")), path
    )


@frees_scratch
def merge_exports(lines: DataFrame, path: str, quarantine_path: str) -> MergeCounts:
    """Insert the first valid line for each customer not already in the table.

    The merge is insert-only: new customers are appended to the table, and rejected lines to the quarantine.
    Both writes skip existing rows, so the merge is idempotent and safe to retry after a failure at any point.
    Merges into the same table must not run concurrently.
    """
    spark = lines.sparkSession
    existing_customers = read_customers(spark, path)
    line_stats = Observation()
    insert_stats = Observation()
    status_counts = [
        count_if(col("status") == OK).alias("good"),
        count_if(col("status") != OK).alias("bad"),
    ]
    validated = materialize(validate_lines(lines).observe(line_stats, *status_counts))

    rejected = rejected_lines(validated).dropDuplicates(LINE_IDENTITY)
    quarantined = read_merge_quarantine(spark, quarantine_path)
    join_conditions = [
        rejected[name].eqNullSafe(quarantined[name]) for name in LINE_IDENTITY
    ]
    rejected.join(quarantined, join_conditions, "left_anti").write.mode(
        "append"
    ).parquet(quarantine_path)

    inserts = new_customers(accepted_records(validated), existing_customers).select(
        *RECORD_TYPES, lit("export").alias("origin")
    )
    observed_inserts = inserts.observe(insert_stats, count(lit(1)).alias("rows"))
    observed_inserts.write.mode("append").parquet(_resolve_customer_path(spark, path))
    counts = MergeCounts(
        insert_stats.get["rows"],
        line_stats.get["good"] - insert_stats.get["rows"],
        line_stats.get["bad"],
    )
    logger.info(
        "Merged exports: %d customers added, %d rows ignored, %d lines rejected",
        *counts,
    )
    return counts


def publish_as_raw(customers: DataFrame, raw_path: str) -> DataFrame:
    """Publish one record per customer as the raw table, so the cleaning stage can consume merge or stream output."""
    return publish_table(
        customers.withColumn(SEQUENCE, monotonically_increasing_id()).select(
            *RAW_TYPES
        ),
        raw_path,
    )


def _resolve_customer_path(spark: SparkSession, path: str) -> str:
    return resolve_input_path(
        spark, path, "the customer table", made_by="store-customers"
    )
