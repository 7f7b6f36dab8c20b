"""Helpers for filtering, deduplicating, ranking and reshaping DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from keepline.schema import KEY, LABEL, SEQUENCE


def first_per_key(
    df: DataFrame,
    keys: Sequence[str] = (KEY,),
    order_by: Sequence[Column | str] = (SEQUENCE,),
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by``.

    Spark runs this filter as a partial group limit before the shuffle, so each task emits at most
    one row per key, regardless of skew. Unused columns are pruned before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def filter_labelled(df: DataFrame) -> DataFrame:
    """Keep only customers with a known churn label (0 or 1)."""
    return df.filter(f"{LABEL} IN (0, 1)")


def unpivot_columns(
    df: DataFrame,
    values: Mapping[str, Column],
    keep: Sequence[str] = (),
    name_column: str = "column_name",
    value_column: str = "value",
) -> DataFrame:
    """Unpivot to one row per input row and named value, so a single aggregation can cover many columns."""
    id_aliases = {f"_kept_{index}": name for index, name in enumerate(keep)}
    wide_df = df.select(*keep, *values.values()).toDF(*id_aliases, *values)
    return wide_df.unpivot(
        list(id_aliases), None, name_column, value_column
    ).withColumnsRenamed(id_aliases)


def aggregate_to_rows(df: DataFrame, structs: Sequence[Column]) -> DataFrame:
    """Compute structs of aggregates in a single pass and return one row per struct, even if ``df`` is empty."""
    return df.agg(array(*structs).alias("structs")).selectExpr("inline(structs)")


def cast_to_strings(columns: Sequence[str]) -> dict[str, Column]:
    """Map each name to its column cast to string, for use with ``unpivot_columns``."""
    return {name: col(name).cast("string") for name in columns}


def listed(spark: SparkSession, name: str, values: Sequence) -> DataFrame:
    """Create a single-column DataFrame from ``values``, for reports that need rows even when there is no data."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(name)
    )


def rank_top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_column: str
) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. Each task emits only its local top ``n``."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn(
        rank_column, F.row_number().over(Window.orderBy(*order_by))
    )
