"""Shared helpers for streaming jobs: file sources, query startup and state management."""

from collections.abc import Mapping
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from keepline.schema import to_ddl
from keepline.session import unless_configured
from keepline.sources.storage import Location, resolve_input_path

BATCH_BYTES_PER_CORE = 256 * 2**20

# Requests can be redelivered months later, so deduplication state never expires. RocksDB keeps it on
# disk rather than on the heap, and checkpoints only each batch's changes. Tracking the total row count
# would cost a second lookup for every new ID.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_settings_lock = Lock()


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a reader that limits each micro-batch by ``files_per_batch`` if set, otherwise by bytes."""
    if files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.option(
        "maxBytesPerTrigger",
        BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet folder or a single Parquet file with an explicit schema."""
    path = resolve_input_path(spark, path, "the files to stream")
    if Location(spark, path).is_file():
        # The file source requires a folder or a glob, so use a glob that matches only this file.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    return (
        create_stream_reader(spark, files_per_batch)
        .schema(to_ddl(column_types))
        .parquet(path)
    )


def start(
    spark: SparkSession, writer: DataStreamWriter, root: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint under ``root``."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    # A query copies the session config at startup, so these settings can be restored afterwards.
    with _settings_lock, unless_configured(spark, STATE_STORE_SETTINGS):
        return (
            writer.option("checkpointLocation", f"{root}/checkpoint")
            .trigger(**trigger)
            .start()
        )


def start_aggregation(
    aggregated_df: DataFrame, root: str, every: str | None
) -> StreamingQuery:
    """Start a streaming aggregation that uses Spark's state store as its result table, with one row per key.

    The store writes only the keys that a batch changed, commits them with the batch, and compacts automatically.
    """
    return start(
        aggregated_df.sparkSession,
        aggregated_df.writeStream.outputMode("update").format("noop"),
        root,
        every,
    )


def read_aggregation(
    spark: SparkSession, root: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read the last committed state of ``start_aggregation``. ``column_types`` lists the keys, then the aggregates.

    Each aggregate's buffer must equal its final value, which holds for sum and max but not for mean.
    """
    checkpoint_path = f"{root}/checkpoint"
    if not Location(spark, f"{checkpoint_path}/commits/[0-9]*").matches():
        return spark.createDataFrame([], to_ddl(column_types))
    state_df = spark.read.format("statestore").load(checkpoint_path)
    # The state schema names every sum "sum", so all would resolve to the same field. A cast renames by position.
    aggregate_types = dict(
        list(column_types.items())[len(state_df.schema["key"].dataType) :]
    )
    renamed_df = state_df.withColumn(
        "value", state_df["value"].cast(f"struct<{to_ddl(aggregate_types)}>")
    )
    return renamed_df.select("key.*", "value.*").toDF(*column_types)
