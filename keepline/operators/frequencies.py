"""Compute exact quartiles and moments from value counts.

Counting first reduces a column to its distinct values before the shuffle, so even a heavily
skewed value takes only one row. All downstream statistics read only the counts.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from keepline.functions.values import finite_or_null
from keepline.operators.ordering import OrderedRows
from keepline.operators.rows import filter_labelled, unpivot_columns
from keepline.schema import LABEL
from keepline.sources.scratch import materialize, materialize_and_count

# Spark's percentile holds every distinct value in one buffer, so it is only used up to this many values.
MAX_BUFFERED_VALUES = 250_000

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

_PRESENT = "IF(value IS NULL, 0L, occurrences)"


@dataclass(frozen=True)
class Frequencies:
    """A frequency ``table`` of at most ``size`` rows, with the ``series`` columns, ``value`` and ``occurrences``.

    Missing values are counted under a null ``value``.
    """

    table: DataFrame
    series: tuple[str, ...]
    size: int

    @classmethod
    def count(cls, values_df: DataFrame, series: Sequence[str]) -> Self:
        """Count the occurrences of each ``value`` within each series."""
        table, size = materialize_and_count(
            values_df.groupBy(*series, "value").agg(expr("count(*) AS occurrences"))
        )
        return cls(table, tuple(series), size)

    def regroup(self, counts_df: DataFrame, series: Sequence[str]) -> Self:
        """Re-aggregate ``counts_df`` by ``series`` and ``value``, summing all other columns.

        ``counts_df`` must not have more rows than this table.
        """
        sum_aggs = [
            F.sum(name).alias(name)
            for name in counts_df.columns
            if name not in (*series, "value")
        ]
        aggregated_df = (
            self._gathered_if_small(counts_df).groupBy(*series, "value").agg(*sum_aggs)
        )
        table, size = (
            (aggregated_df, self.size)
            if self.size <= MAX_BUFFERED_VALUES
            else materialize_and_count(aggregated_df)
        )
        return type(self)(table, tuple(series), size)

    def extent(self) -> DataFrame:
        """Return ``n``, ``min_value``, ``max_value`` and ``mean_value`` for each series."""
        return self._summarise(self._gathered_if_small(self.table))

    def summary(self, *extra_aggs: Column) -> DataFrame:
        """Return the ``extent`` columns, ``extra_aggs`` and linearly interpolated quartiles ``q1, q2, q3``."""
        if self.size > MAX_BUFFERED_VALUES:
            return materialize(self._summary_by_position(extra_aggs))
        quantiles_sql = ", ".join(f"{quantile}D" for quantile in QUARTILES.values())
        quartiles = expr(
            f"percentile(value, array({quantiles_sql}), occurrences) AS quartiles"
        )
        quartile_cols = {
            name: expr(f"quartiles[{index}]") for index, name in enumerate(QUARTILES)
        }
        summary_df = self._summarise(
            self._gathered_if_small(self.table), *extra_aggs, quartiles
        )
        return summary_df.withColumns(quartile_cols).drop("quartiles")

    def _summary_by_position(self, extra_aggs: Sequence[Column]) -> DataFrame:
        """Compute the summary, locating the quartiles from cumulative counts over each sorted series."""
        ordered = OrderedRows(self.table, order_by=["value"], partition_by=self.series)
        cumulative_df = ordered.accumulate(
            {"reached": _PRESENT}, totals={"total": _PRESENT}
        )
        quartiles = []
        for name, quantile in QUARTILES.items():
            position = f"{quantile}D * (total - 1)"
            lower = f"min(IF(reached > floor({position}), value, NULL))"
            upper = f"min(IF(reached > ceil({position}), value, NULL))"
            weight = f"max({position} - floor({position}))"
            interpolated = f"(1 - {weight}) * {lower} + {weight} * {upper}"
            quartiles.append(
                expr(f"IF({lower} = {upper}, {lower}, {interpolated}) AS {name}")
            )
        return self._summarise(cumulative_df, *extra_aggs, *quartiles)

    def _gathered_if_small(self, counts_df: DataFrame) -> DataFrame:
        """Coalesce a table known to be small to one partition, avoiding a shuffle when it is grouped."""
        return counts_df.coalesce(1) if self.size <= MAX_BUFFERED_VALUES else counts_df

    def _summarise(self, table: DataFrame, *extra_aggs: Column) -> DataFrame:
        # Clamp the mean to [min, max] so that it is exact for a constant series.
        mean = f"try_divide(sum(value * occurrences), sum({_PRESENT}))"
        return table.groupBy(*self.series).agg(
            expr(f"sum({_PRESENT}) AS n"),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
            expr(f"least(greatest({mean}, min(value)), max(value)) AS mean_value"),
            *extra_aggs,
        )


class ColumnFrequencies(Frequencies):
    """Frequencies with one series per column, or per column and churn class.

    The number of series does not depend on the data, so their statistics can be broadcast.
    """

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str], by_class: bool = False) -> Self:
        """Count the finite values of numeric columns in one pass."""
        label_cols = [LABEL] if by_class else []
        source_df = filter_labelled(df) if by_class else df
        values_df = unpivot_columns(
            source_df, {name: finite_or_null(name) for name in columns}, keep=label_cols
        )
        return cls.count(values_df, ["column_name", *label_cols])

    def beside(self, stats_df: DataFrame) -> DataFrame:
        """Broadcast join the per-series statistics in ``stats_df`` to the value counts."""
        return self.table.join(broadcast(stats_df), list(self.series))

    def extend(self, stats_df: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Extend ``stats_df`` with aggregates over the value counts, which may reference its columns."""
        return self.beside(stats_df).groupBy(stats_df.columns).agg(*extra_aggs)

    def with_deviation(self, stats_df: DataFrame) -> DataFrame:
        """Add the sample standard deviation ``std_dev`` to the result of ``extent`` or ``summary``."""
        sum_of_squares = (
            "sum(occurrences * (value - mean_value) * (value - mean_value))"
        )
        return self.extend(
            stats_df, expr(f"sqrt(try_divide({sum_of_squares}, n - 1)) AS std_dev")
        )
