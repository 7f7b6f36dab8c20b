"""Helpers for identifying documents by key instead of by their full text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from keepline.functions.values import quoted, seeded_uniform
from keepline.operators.lookup import materialize_and_check_broadcast

ROW_KEY_COLUMNS = ["row_id", "row_digest"]
SEED = 42


def text_or_empty(column: str = "text") -> Column:
    """Return the text, or an empty string for null. Invalid UTF-8 bytes become replacement characters."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def text_bytes() -> Column:
    """Return the text as binary, or empty bytes for null."""
    return coalesce(col("text"), lit("")).cast("binary")


def row_key() -> list[Column]:
    """Return a composite key of two non-null longs that matches only for rows with the same ID and text."""
    return [
        coalesce(col("doc_id").cast("long"), lit(-1)).alias("row_id"),
        xxhash64("doc_id", text_bytes()).alias("row_digest"),
    ]


def row_as_struct(docs: DataFrame) -> Column:
    """Pack all columns into a ``document`` struct to avoid name collisions with temporary columns."""
    return struct(*map(quoted, docs.columns)).alias("document")


def full_row_hash(docs: DataFrame) -> Column:
    """Return a 128-bit hash that matches only for rows that are equal in every column."""
    hash_inputs = []
    for field in docs.schema:
        value = col(quoted(field.name))
        # Spark's hash skips nulls and rejects maps, so add a null flag and serialize nested values to JSON.
        is_nested = isinstance(field.dataType, ArrayType | MapType | StructType)
        hash_inputs += [value.isNull(), to_json(value) if is_nested else value]
    return struct(
        *[xxhash64(lit(half), *hash_inputs).alias(half) for half in ("high", "low")]
    )


def get_valid_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for documents labelled either 0 or 1 in ``label_column``, but not both."""
    valid = labels.select("doc_id", col(label_column).alias("label")).filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    label_ranges = valid.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.filter("label = highest").select("doc_id", "label")


def bounded_sample(df: DataFrame, n_rows: int, max_rows: int, salt: str) -> DataFrame:
    """Sample at most ``max_rows`` of ``n_rows`` rows by a hash of ``doc_id``. Pre-filtering keeps the shuffle small."""
    sample_key = seeded_uniform("doc_id", SEED, salt)
    candidates = df.filter(sample_key * n_rows <= 2 * max_rows + 100)
    return candidates.orderBy(sample_key, *map(quoted, df.columns)).limit(max_rows)


def exclude_by_row_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose row key is not in ``keys``."""
    return _join_on_row_key(docs, keys, "left_anti").select("document.*")


def select_one_row_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one document per row key in ``keys``, choosing deterministically if rows differ in other columns."""
    first_doc = min_by("document", to_json("document")).alias("document")
    return (
        _join_on_row_key(docs, keys, "left_semi")
        .groupBy(ROW_KEY_COLUMNS)
        .agg(first_doc)
        .select("document.*")
    )


def _join_on_row_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Join on the row key, broadcasting ``keys`` if their measured size allows and shuffling the texts once if not."""
    keys, can_broadcast = materialize_and_check_broadcast(keys.select(ROW_KEY_COLUMNS))
    return docs.select(*row_key(), row_as_struct(docs)).join(
        broadcast(keys) if can_broadcast else keys, ROW_KEY_COLUMNS, how
    )
