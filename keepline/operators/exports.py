"""Parse CSV export lines into customer records and quarantine invalid lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from keepline.errors import require_columns
from keepline.functions.csv_lines import OK, line_status, split_fields, cast_fields
from keepline.operators.rows import first_per_key
from keepline.schema import KEY, LINE_TYPES, RECORD_TYPES

QUARANTINE_TYPES = {**LINE_TYPES, "status": "string"}


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Add a validation ``status`` to each line, dropping file headers and blank lines."""
    require_columns(lines_df, LINE_TYPES, "the export lines")
    data_lines_df = lines_df.filter("line_no != 1 AND line_text != ''")
    return data_lines_df.select(
        *LINE_TYPES, line_status(col("line_text")).alias("status")
    )


def accepted_records(validated_df: DataFrame) -> DataFrame:
    """Parse valid lines into typed records, keeping ``line_id`` and ``file_name``."""
    accepted_df = validated_df.filter(col("status") == OK)
    parsed_df = accepted_df.withColumn("fields", split_fields(col("line_text")))
    return parsed_df.withColumns(cast_fields("fields")).select(
        "line_id", "file_name", *RECORD_TYPES
    )


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return invalid lines with their source location, raw text and rejection reason."""
    return validated_df.filter(col("status") != OK)


def new_customers(records_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the first record for each customer not in ``existing_df``, from which only the key is read."""
    return first_per_key(records_df, order_by=["line_id"]).join(
        existing_df.select(KEY), KEY, "left_anti"
    )
