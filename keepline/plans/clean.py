"""Cleaning stage: transform the raw table into the clean table."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession

from keepline.operators.cleaning import clean_with_audit
from keepline.operators.validation import require_clean_schema
from keepline.schema import CLEAN_COLUMNS
from keepline.sources.csv_files import write_csv
from keepline.sources.scratch import frees_scratch
from keepline.sources.storage import resolve_input_path, publish_table

logger = logging.getLogger(__name__)


class Cleaned(NamedTuple):
    """The published clean table and the audit metrics describing what cleaning changed."""

    table: DataFrame
    audit: dict[str, float | None]


@frees_scratch
def run_cleaning(
    spark: SparkSession, raw_path: str, clean_path: str, csv_path: str | None = None
) -> Cleaned:
    """Publish the clean table, and a CSV copy if ``csv_path`` is given. Audit metrics are observed during the write."""
    source_path = resolve_input_path(spark, raw_path, "the raw table", made_by="ingest")
    clean_df, metrics = clean_with_audit(spark.read.parquet(source_path))
    audit = Observation()
    table = publish_table(
        clean_df.observe(audit, *metrics).select(*CLEAN_COLUMNS),
        clean_path,
        source=source_path,
    )
    if csv_path:
        write_csv(table, csv_path)

    counts = audit.get
    logger.info(
        "Cleaned %(rows_after)d customers: %(duplicates_removed)d repeated rows removed, %(csat_imputed)d "
        "satisfaction and %(usage_imputed)d usage values imputed, %(fees_capped)d fees capped",
        counts,
    )
    if counts["nulls_left"]:
        logger.warning(
            "%d values are still missing after imputing", counts["nulls_left"]
        )
    return Cleaned(table, counts)


def resolve_clean_path(spark: SparkSession, clean_path: str) -> str:
    """Return the directory of the current clean table."""
    return resolve_input_path(spark, clean_path, "the clean table", made_by="clean")


def read_clean(spark: SparkSession, clean_path: str) -> DataFrame:
    """Read the current clean table and validate its schema."""
    clean_df = spark.read.parquet(resolve_clean_path(spark, clean_path))
    require_clean_schema(clean_df)
    return clean_df
