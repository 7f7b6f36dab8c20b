"""Read landed CSV exports as numbered lines, so that a malformed record can be traced to its file and line."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id

from keepline.operators.ordering import OrderedRows
from keepline.sources.scratch import materialize
from keepline.sources.storage import resolve_input_path


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` as one row per line: ``line_id, file_name, line_no, line_text``."""
    return number_lines(
        with_file_position(
            spark.read.text(resolve_input_path(spark, path, "the export files"))
        )
    )


def with_file_position(text_df: DataFrame) -> DataFrame:
    """Add the file path and the file split's start offset to each line of a text source."""
    return text_df.selectExpr(
        "_metadata.file_path", "_metadata.file_block_start", "value AS line_text"
    )


def number_lines(df: DataFrame, start_id: int = 1) -> DataFrame:
    """Assign per-file line numbers and global line IDs, ordering files by path.

    A large file is read by many tasks. Each numbers its own split, and only the per-split line counts
    are summed, which avoids sorting the lines themselves.
    """
    split_keys = ["file_path", "file_block_start"]
    lines_df = materialize(df.withColumn("read_no", monotonically_increasing_id()))
    split_sizes_df = lines_df.groupBy(split_keys).agg(
        expr("count(*) AS size"), expr("max(read_no) AS last_read_no")
    )
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    ordered_splits = OrderedRows(
        split_sizes_df.withColumn("last_line_no", F.sum("size").over(file_window)),
        order_by=split_keys,
    )
    # A plus sign is literal in a URI path, so escape it to stop url_decode from turning it into a space.
    file_name = expr(
        "url_decode(replace(substring_index(file_path, '/', -1), '+', '%2B'))"
    )
    splits_df = materialize(
        ordered_splits.accumulate({"lines_so_far": "size"}).withColumn(
            "file_name", file_name
        )
    )
    return lines_df.join(splits_df, split_keys).selectExpr(
        f"{start_id - 1}L + lines_so_far - (last_read_no - read_no) AS line_id",
        "file_name",
        "int(last_line_no - (last_read_no - read_no)) AS line_no",
        "line_text",
    )
