"""Data profiling: schema, missing values, summary statistics, value counts and outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, bround, count, expr, lit

from keepline.functions.values import iqr_bounds, nan_as_null, percentage
from keepline.operators.frequencies import ColumnFrequencies
from keepline.operators.rows import cast_to_strings, listed, unpivot_columns
from keepline.sources.scratch import materialize


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return each column's ordinal position, data type and count of non-null, non-NaN values."""
    dtypes = dict(rows.dtypes)
    stats = rows.agg(
        expr("count(*) AS row_count"),
        array(
            *[count(nan_as_null(name, dtype)) for name, dtype in dtypes.items()]
        ).alias("counts"),
        lit(list(dtypes)).alias("names"),
        lit(list(dtypes.values())).alias("types"),
    )
    return stats.selectExpr("*", "posexplode(counts) AS (place, filled)").selectExpr(
        "names[place] AS column_name",
        "place + 1 AS ordinal",
        "types[place] AS data_type",
        "row_count",
        "size(names) AS column_count",
        "filled",
    )


def missing_values(rows: DataFrame) -> DataFrame:
    """Return the count and percentage of null or NaN values for each column that has any."""
    counts = (
        profile_columns(rows)
        .withColumn("missing", expr("row_count - filled"))
        .filter("missing > 0")
    )
    return counts.select(
        "column_name",
        "missing",
        bround(percentage("missing", "row_count"), 2).alias("missing_pct"),
    )


def describe_numbers(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample stddev, min, max and exact quartiles of each column's finite values."""
    frequencies = ColumnFrequencies.of(rows, columns)
    stats = frequencies.with_deviation(frequencies.summary())
    return _fill_missing_columns(stats, columns, zeros=["n"]).select(
        "column_name",
        "n",
        "mean_value",
        "std_dev",
        "min_value",
        "q1",
        "q2",
        "q3",
        "max_value",
    )


def describe_text(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, exact distinct count and mode of each column.

    Ties for the mode resolve to the first value in code point order.
    """
    counts = _count_values(rows, columns).filter("category IS NOT NULL")
    stats = counts.groupBy("column_name").agg(
        expr("sum(row_count) AS n"),
        expr("count(*) AS n_distinct"),
        expr("min(struct(-row_count, category)).category AS top_value"),
        expr("max(row_count) AS top_count"),
    )
    return _fill_missing_columns(stats, columns, zeros=["n", "n_distinct"])


def list_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's value counts, including nulls, along with its cardinality."""
    counts = materialize(_count_values(rows, columns))
    cardinalities = counts.groupBy("column_name").agg(
        expr("count(category) AS n_distinct")
    )
    return counts.join(broadcast(cardinalities), "column_name")


def report_outliers(rows: DataFrame, column: str) -> DataFrame:
    """Return a one-row summary of values outside the IQR bounds, with the lower bound floored at zero."""
    frequencies = ColumnFrequencies.of(rows, [column])
    with_bounds = frequencies.beside(
        frequencies.summary().withColumns(iqr_bounds(floor_at_zero=True))
    )
    outlier_count_sql = (
        "sum(occurrences * int(value < lower_bound OR value > upper_bound))"
    )
    return with_bounds.agg(
        expr("max(q1) AS q1"),
        expr("max(q3) AS q3"),
        expr("max(q3 - q1) AS iqr"),
        expr("max(lower_bound) AS lower_bound"),
        expr("max(upper_bound) AS upper_bound"),
        expr(f"coalesce({outlier_count_sql}, 0) AS outliers"),
        percentage(outlier_count_sql, "sum(occurrences)").alias("outlier_pct"),
        expr("max(value) AS max_value"),
    )


def _count_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    unpivoted = unpivot_columns(rows, cast_to_strings(columns), value_column="category")
    return unpivoted.groupBy("column_name", "category").agg(
        expr("count(*) AS row_count")
    )


def _fill_missing_columns(
    stats: DataFrame, columns: Sequence[str], zeros: Sequence[str]
) -> DataFrame:
    names_df = listed(stats.sparkSession, "column_name", columns)
    return names_df.join(broadcast(stats), "column_name", "left").fillna(0, list(zeros))
