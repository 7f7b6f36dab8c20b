"""Aggregations for histograms, density curves and box plots."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, when

from keepline.functions.values import iqr_bounds, finite_or_null, translate
from keepline.operators.frequencies import ColumnFrequencies
from keepline.operators.rows import unpivot_columns
from keepline.schema import LABEL
from keepline.sources.scratch import materialize

CURVE_POINTS = 200
# A density below this is reported as zero.
MIN_DENSITY = 1e-12
# Truncate kernels where their combined contribution cannot exceed this value, which is below
# the floating-point precision of any reported density.
_KERNEL_CUTOFF = MIN_DENSITY * 2.0**-53

# The number of bins: the larger of Sturges' rule and the Freedman-Diaconis rule, the latter capped
# at 2 * sqrt(n). The bit length of n - 1 gives ceil(log2(n)) exactly.
_BIN_COUNT = """
    IF(max_value = min_value, 1, int(greatest(
        length(bin(n - 1)) + 1,
        ceil(least(2 * sqrt(n), try_divide((max_value - min_value) * cbrt(n), 2 * (q3 - q1)))))))
"""
_IS_OUTLIER = "value < lower_bound OR value > upper_bound"


def histograms(
    rows: DataFrame, columns: Sequence[str], bins: int | None = None
) -> DataFrame:
    """Compute an equal-width histogram for each column, including empty bins and the column mean."""
    binned_df = _count_in_bins(
        ColumnFrequencies.of(rows, columns), {"customers": "occurrences"}, bins
    )
    return binned_df.select(
        "column_name", "bin_no", "bin_start", "bin_end", "customers", "mean_value"
    )


def histogram_by_class(
    rows: DataFrame, column: str, bins: int | None = None
) -> DataFrame:
    """Compute a histogram of one column for each churn class, using shared equal-width bins."""
    class_freqs = ColumnFrequencies.of(rows, [column], by_class=True)
    counts_df = class_freqs.table.selectExpr(
        "column_name", "value", "occurrences", f"occurrences * {LABEL} AS leavers"
    )
    combined_freqs = class_freqs.regroup(counts_df, ["column_name"])
    binned_df = _count_in_bins(
        combined_freqs,
        {"stayers": "occurrences - leavers", "churners": "leavers"},
        bins,
    )
    return binned_df.select("bin_no", "bin_start", "bin_end", "stayers", "churners")


def _count_in_bins(
    frequencies: ColumnFrequencies, count_exprs: Mapping[str, str], bins: int | None
) -> DataFrame:
    bin_params_df = frequencies.summary().filter("n > 0")
    bin_params_df = bin_params_df.selectExpr(
        "column_name",
        "mean_value",
        "min_value",
        "max_value - min_value AS span",
        f"{bins or _BIN_COUNT} AS bins",
    )
    bin_no = F.expr(
        "int(least(floor(try_divide((value - min_value) * bins, span)), bins - 1)) AS bin_no"
    )
    bin_counts_df = (
        frequencies.beside(bin_params_df)
        .filter("value IS NOT NULL")
        .groupBy("column_name", bin_no)
        .agg(*[F.expr(f"sum({expr}) AS {name}") for name, expr in count_exprs.items()])
    )
    edges = {
        "bin_start": F.expr("min_value + bin_no * span / bins"),
        "bin_end": F.expr("min_value + (bin_no + 1) * span / bins"),
    }
    all_bins_df = bin_params_df.selectExpr(
        "*", "explode(sequence(0, bins - 1)) AS bin_no"
    ).withColumns(edges)
    return all_bins_df.join(bin_counts_df, ["column_name", "bin_no"], "left").fillna(
        0, list(count_exprs)
    )


def estimate_densities(
    rows: DataFrame,
    columns: Sequence[str],
    by_class: Sequence[str] = (),
    num_points: int = CURVE_POINTS,
) -> DataFrame:
    """Compute Gaussian kernel density estimates on an evenly spaced grid, using Scott's rule for the bandwidth.

    Each column in ``by_class`` produces the series ``<column>_0`` and ``<column>_1`` on a shared grid.
    Each distinct value is evaluated once, and only at grid points within its kernel's cutoff radius.
    """
    axis_by_series = {name: name for name in columns}
    values = {name: finite_or_null(name) for name in columns}
    for name in by_class:
        for label in (0, 1):
            axis_by_series[f"{name}_{label}"] = name
            values[f"{name}_{label}"] = when(col(LABEL) == label, finite_or_null(name))
    frequencies = ColumnFrequencies.count(
        unpivot_columns(rows, values).filter("value IS NOT NULL"), ["column_name"]
    )
    curve_params_df = materialize(
        _compute_curve_parameters(frequencies, axis_by_series, num_points)
    )
    density = "kernel_sum / n * peak"
    return (
        curve_params_df.selectExpr(
            "*", f"explode(sequence(0, {num_points - 1})) AS point_no"
        )
        .join(
            broadcast(_sum_kernels(frequencies, curve_params_df, num_points)),
            ["column_name", "point_no"],
            "left",
        )
        .selectExpr(
            "column_name AS series",
            "point_no",
            "start + point_no * step AS x",
            f"IF({density} >= {MIN_DENSITY}D, {density}, 0D) AS density",
            "bandwidth",
        )
    )


def _compute_curve_parameters(
    frequencies: ColumnFrequencies, axis_by_series: Mapping[str, str], num_points: int
) -> DataFrame:
    """Compute the grid, kernel bandwidth and kernel ``peak`` for each non-constant series."""
    axis_window = Window.partitionBy(translate("column_name", axis_by_series))
    bandwidth = "std_dev * pow(n, -0.2D)"
    return (
        frequencies.with_deviation(frequencies.extent())
        .withColumns(
            {
                "start": F.min("min_value").over(axis_window),
                "stop": F.max("max_value").over(axis_window),
            }
        )
        .filter("min_value < max_value")
        .selectExpr(
            "column_name",
            "n",
            "start",
            f"(stop - start) / {num_points - 1} AS step",
            f"{bandwidth} AS bandwidth",
            f"1 / ({bandwidth} * sqrt(2 * pi())) AS peak",
        )
    )


def _sum_kernels(
    frequencies: ColumnFrequencies, curve_params_df: DataFrame, num_points: int
) -> DataFrame:
    """Sum kernels into at most one row per series and grid point, with map-side partial aggregation."""
    radius = f"bandwidth * sqrt(2 * greatest(ln(peak / {_KERNEL_CUTOFF}D), 0))"
    first_point = f"int(greatest(floor((value - {radius} - start) / step), 0))"
    last_point = (
        f"int(least(ceil((value + {radius} - start) / step), {num_points - 1}))"
    )
    distance = "((start + point_no * step - value) / bandwidth)"
    return (
        frequencies.beside(curve_params_df)
        .selectExpr("*", f"explode(sequence({first_point}, {last_point})) AS point_no")
        .groupBy("column_name", "point_no")
        .agg(
            F.expr(
                f"sum(occurrences * exp(-0.5D * {distance} * {distance})) AS kernel_sum"
            )
        )
    )


def boxes_by_class(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts per column and churn class."""
    frequencies = ColumnFrequencies.of(rows, columns, by_class=True)
    return frequencies.extend(
        _box_stats_with_bounds(frequencies),
        F.expr("least(min(IF(value >= lower_bound, value, NULL)), q1) AS whisker_low"),
        F.expr(
            "greatest(max(IF(value <= upper_bound, value, NULL)), q3) AS whisker_high"
        ),
        F.expr(f"sum(IF({_IS_OUTLIER}, occurrences, 0)) AS outliers"),
    ).drop("lower_bound", "upper_bound")


def outliers_by_class(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each value outside the whiskers of ``boxes_by_class``, with its customer count."""
    frequencies = ColumnFrequencies.of(rows, columns, by_class=True)
    outliers_df = frequencies.beside(_box_stats_with_bounds(frequencies)).filter(
        _IS_OUTLIER
    )
    return outliers_df.selectExpr(
        "column_name", LABEL, "value", "occurrences AS customers"
    )


def _box_stats_with_bounds(frequencies: ColumnFrequencies) -> DataFrame:
    quartiles_df = (
        frequencies.summary()
        .filter("n > 0")
        .select("column_name", LABEL, "n", "q1", "q2", "q3")
    )
    return quartiles_df.withColumns(iqr_bounds())


def statistics_by_class(rows: DataFrame, column: str) -> DataFrame:
    """Compute a column's count, mean, median and sample standard deviation per churn class, to two decimals."""
    frequencies = ColumnFrequencies.of(rows, [column], by_class=True)
    return frequencies.with_deviation(frequencies.summary()).selectExpr(
        LABEL,
        "n",
        "bround(mean_value, 2) AS mean",
        "bround(q2, 2) AS median",
        "bround(std_dev, 2) AS std",
    )
