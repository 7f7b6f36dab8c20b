"""Count, list and remove rows with duplicate keys.

``sequence_col`` names a column of unique values that defines the arrival order.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from keepline.functions.values import quoted
from keepline.operators.lookup import join_lookup, materialize_and_check_broadcast
from keepline.operators.ordering import OrderedRows
from keepline.operators.rows import first_per_key
from keepline.schema import KEY, SEQUENCE
from keepline.sources.scratch import estimate_input_bytes, materialize

# Input sizes for which scanning for duplicate keys first is worthwhile. Smaller tables are faster to
# shuffle than to scan, and larger ones usually have too many duplicate keys to broadcast.
SEARCHED_BYTES = range(16 * 2**20, 2**30)
# Up to this many columns, materializing the deduplicated rows is cheaper than recomputing them.
MAX_PINNED_COLUMNS = 12


def deduplicate_by_key(
    rows: DataFrame,
    columns: Collection[str] | None = None,
    key: str = KEY,
    sequence_col: str = SEQUENCE,
    store_wide: bool = False,
) -> DataFrame:
    """Return the first row for each key, optionally selecting only the key and ``columns``.

    Duplicate keys are expected to be rare. If their measured size is small enough, they are broadcast
    and an anti join drops the later rows without a shuffle. Otherwise the rows are shuffled by key.
    Narrow shuffle results are materialized; wide ones stay lazy, so each consumer shuffles only the
    columns it needs. ``store_wide`` materializes wide results too, which helps when one of several
    consumers needs every row and column.
    """
    output_cols = [
        name
        for name in rows.columns
        if columns is None or name == key or name in columns
    ]
    if estimate_input_bytes(rows) in SEARCHED_BYTES:
        duplicate_keys, can_broadcast = materialize_and_check_broadcast(
            _find_duplicate_keys(rows, key, sequence_col).toDF("_key", "_first")
        )
        if can_broadcast:
            is_later_duplicate = expr(
                f"{quoted(key)} <=> _key AND {quoted(sequence_col)} > _first"
            )
            return rows.join(
                broadcast(duplicate_keys), is_later_duplicate, "left_anti"
            ).select(output_cols)
    deduplicated_df = first_per_key(rows, [key], [sequence_col]).select(output_cols)
    return (
        materialize(deduplicated_df)
        if store_wide or len(output_cols) <= MAX_PINNED_COLUMNS
        else deduplicated_df
    )


def count_repeats(rows: DataFrame, key: str = KEY) -> DataFrame:
    """Return a single row counting total rows, distinct keys, extra rows and duplicated keys."""
    key_counts = rows.groupBy(key).agg(expr("count(*) AS copies"))
    return key_counts.selectExpr(
        "coalesce(sum(copies), 0) AS row_count",
        "count(*) AS distinct_ids",
        "coalesce(sum(copies - 1), 0) AS extra_rows",
        "count_if(copies > 1) AS repeated_ids",
    )


def list_duplicates(
    rows: DataFrame, shown: Sequence[str], key: str = KEY, sequence_col: str = SEQUENCE
) -> DataFrame:
    """Return all rows whose key occurs more than once.

    ``id_rank`` ranks these keys by first occurrence and ``copy_no`` numbers the rows within each key.
    """
    ranked_keys = OrderedRows(
        _find_duplicate_keys(rows, key, sequence_col), ["first_seen"]
    ).numbered("id_rank")
    rank_lookup = materialize(ranked_keys.select(key, "id_rank"))
    duplicates_df = join_lookup(
        rows.select(sequence_col, key, *shown),
        rank_lookup,
        key,
        spread_by=[sequence_col],
        how="inner",
    )
    numbered_df = OrderedRows(
        duplicates_df, [sequence_col], partition_by=["id_rank"]
    ).numbered("copy_no")
    return numbered_df.select(sequence_col, key, "id_rank", "copy_no", *shown)


def _find_duplicate_keys(rows: DataFrame, key: str, sequence_col: str) -> DataFrame:
    key_stats = rows.groupBy(key).agg(
        expr("count(*) AS copies"), expr(f"min({quoted(sequence_col)}) AS first_seen")
    )
    return key_stats.filter("copies > 1").drop("copies")
