"""Streaming ingestion of CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by, struct
from pyspark.sql.streaming import StreamingQuery

from keepline.operators.exports import (
    QUARANTINE_TYPES,
    accepted_records,
    validate_lines,
    rejected_lines,
)
from keepline.schema import KEY, LINE_TYPES, RECORD_TYPES, to_ddl
from keepline.sources.export_files import number_lines, with_file_position
from keepline.sources.scratch import materialize, scratch_scope
from keepline.sources.storage import resolve_input_path, read_appended
from keepline.streaming.running import start, stream_parquet, create_stream_reader

CUSTOMER_TYPES = {
    **RECORD_TYPES,
    "line_id": "bigint",
    "file_name": "string",
    "deliveries": "bigint",
}

# Each micro-batch assigns CSV line IDs from its own range of this size.
LINE_IDS_PER_BATCH = 2**40


def stream_export_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream export lines that already have line IDs from the Parquet files at ``path``."""
    return stream_parquet(spark, path, LINE_TYPES, files_per_batch)


def stream_export_files(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw lines from the CSV files at ``path``. ``start_ingest`` assigns their line IDs."""
    return with_file_position(
        create_stream_reader(spark, files_per_batch).text(
            resolve_input_path(spark, path, "the export files")
        )
    )


def start_ingest(
    export_stream: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Ingest each customer's first valid line with a delivery count, and quarantine invalid lines."""
    spark = export_stream.sparkSession

    @scratch_scope(spark)
    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = (
            batch_df
            if "line_id" in batch_df.columns
            else number_lines(batch_df, batch_id * LINE_IDS_PER_BATCH + 1)
        )
        validated_df = materialize(validate_lines(lines_df))
        customers_df = _deduplicate_deliveries(
            accepted_records(validated_df).selectExpr("*", "1L AS deliveries")
        )
        _append(rejected_lines(validated_df), batch_id, f"{root}/quarantine")
        _append(customers_df, batch_id, f"{root}/customers")

    return start(
        spark, export_stream.writeStream.foreachBatch(ingest_batch), root, every
    )


def read_customers(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per ingested customer, merging the per-batch rows in a single shuffle."""
    batches_df = read_appended(
        spark, f"{root}/customers", f"{to_ddl(CUSTOMER_TYPES)}, batch bigint"
    )
    return _deduplicate_deliveries(
        batches_df.repartition(KEY).dropDuplicates([KEY, "batch"])
    )


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Return every rejected line with its file, line number, text and status."""
    return read_appended(
        spark, f"{root}/quarantine", to_ddl(QUARANTINE_TYPES)
    ).distinct()


def _append(rows: DataFrame, batch_id: int, path: str) -> None:
    rows.withColumn("batch", lit(batch_id).cast("bigint")).write.mode("append").parquet(
        path
    )


def _deduplicate_deliveries(records_df: DataFrame) -> DataFrame:
    line_struct = struct(
        *[name for name in CUSTOMER_TYPES if name not in (KEY, "deliveries")]
    )
    first_line = min_by(line_struct, "line_id").alias("line")
    delivery_count = F.sum("deliveries").alias("deliveries")
    return (
        records_df.groupBy(KEY)
        .agg(first_line, delivery_count)
        .select(KEY, "line.*", "deliveries")
    )
