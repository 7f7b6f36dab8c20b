"""Read and write CSV files with headers, preserving values verbatim for exchange with other teams' tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif

from keepline.functions.values import nan_as_null
from keepline.sources.storage import resolve_input_path, publishing

# Quotes are escaped only by doubling, so backslash and NUL are treated as literals. Setting the
# line separator explicitly stops the reader from normalising line breaks inside a value.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}


def write_csv(df: DataFrame, path: str) -> str:
    """Publish ``df`` as CSV under ``path`` and return the output folder.

    CSV cannot distinguish null, NaN and the empty string, so all three are written as an empty field.
    """
    normalised_cols = {
        name: nullif(name, lit("")) if dtype == "string" else nan_as_null(name, dtype)
        for name, dtype in df.dtypes
    }
    writer = df.withColumns(normalised_cols).write.options(**_CSV_OPTIONS)
    with publishing(df.sparkSession, path) as folder:
        writer.csv(
            folder, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
        )
    return folder


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files with an explicit schema, failing on a mismatched header or malformed row.

    Values may contain line breaks, so files are not splittable and reads are parallelised per file.
    """
    folder = resolve_input_path(spark, path, "the CSV files")
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(folder, multiLine=True, enforceSchema=False, mode="FAILFAST")
