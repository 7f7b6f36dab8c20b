"""Single-pass approximate aggregations that use bounded memory regardless of cardinality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from keepline.functions.values import clip, iqr_bounds, finite_or_null, nan_as_null
from keepline.operators.rows import aggregate_to_rows
from keepline.schema import SCORE

# The quantile sketch's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# The distinct count sketch keeps 2**14 hashes, for a relative standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# Number of evenly spaced quantiles used to approximate each class's score distribution.
POINTS_PER_CLASS = 2_000


def estimate_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return three rows per column, one per approximate quartile, with the exact count of finite values."""
    sketches = [
        struct(
            lit(name).alias("column_name"),
            count(finite_or_null(name)).alias("n"),
            _quantiles(finite_or_null(name), [0.25, 0.5, 0.75]).alias("estimates"),
        )
        for name in columns
    ]
    stats = aggregate_to_rows(df, sketches)
    return stats.selectExpr(
        "*", "posexplode(array(25, 50, 75)) AS (place, quantile_pct)"
    ).selectExpr("column_name", "quantile_pct", "n", "estimates[place] AS estimate")


def estimate_distinct(df: DataFrame) -> DataFrame:
    """Return each column's exact count of non-missing values and its approximate distinct count.

    A theta sketch keeps the smallest hashes it has seen, so its estimate is unaffected by input
    order or duplicates, and is exact as long as all distinct values fit in the sketch.
    """
    sketches = []
    for name, dtype in df.dtypes:
        value = nan_as_null(name, dtype)
        sketch = theta_sketch_agg(
            when(isnotnull(value), xxhash64(value)), DISTINCT_SKETCH_BITS
        )
        sketches.append(
            struct(
                lit(name).alias("column_name"),
                count(value).alias("n"),
                theta_sketch_estimate(sketch).alias("estimate"),
            )
        )
    return aggregate_to_rows(df, sketches)


def cap_by_estimated_quartiles(
    df: DataFrame, column: str, capped_column: str
) -> DataFrame:
    """Add a column's approximate ``q1`` and ``q3``, and its value clipped to the IQR bounds.

    The sketch depends on input order, so it is collected once and its results are used as literals.
    """
    df = df.withColumn(column, finite_or_null(column))
    sketch = df.agg(_quantiles(col(column), [0.25, 0.75]).alias("estimates"))
    quartiles = sketch.selectExpr("estimates[0] AS q1", "estimates[1] AS q3")
    stats = quartiles.withColumns(iqr_bounds(floor_at_zero=True)).first()
    return df.withColumns(
        {
            "q1": lit(stats.q1).cast("double"),
            "q3": lit(stats.q3).cast("double"),
            capped_column: clip(col(column), stats.lower_bound, stats.upper_bound),
        }
    )


def estimate_auc(outcomes: DataFrame) -> DataFrame:
    """Return the class sizes and ROC AUC, accurate to 0.001, from the output of ``select_valid_outcomes``.

    Each class is approximated by evenly spaced quantiles of its scores. The error in its CDF is at
    most 1 / (2 * POINTS_PER_CLASS) + 1 / QUANTILE_ACCURACY, regardless of score distribution or
    ties. The AUC error is at most the sum over both classes, 0.0009.
    """
    probabilities = [
        (index + 0.5) / POINTS_PER_CLASS for index in range(POINTS_PER_CLASS)
    ]
    sketches = outcomes.agg(
        expr("coalesce(sum(churners), 0) AS churners"),
        expr("coalesce(sum(stayers), 0) AS stayers"),
        _quantiles(expr(f"IF(churners = 1, {SCORE}, NULL)"), probabilities).alias(
            "churner_points"
        ),
        _quantiles(expr(f"IF(stayers = 1, {SCORE}, NULL)"), probabilities).alias(
            "stayer_points"
        ),
    )

    def build_rank_sum_sql(tie_break: int) -> str:
        """Build SQL for the churners' 0-based rank sum, ranking them above (1) or below (-1) tied non-churners."""
        churners = (
            f"transform(churner_points, s -> struct(s AS score, {tie_break} AS side))"
        )
        non_churners = "transform(stayer_points, s -> struct(s AS score, 0 AS side))"
        ranks = f"transform(sort_array(concat({churners}, {non_churners})), (p, place) -> abs(p.side) * place)"
        return f"aggregate({ranks}, 0L, (total, place) -> total + place)"

    min_rank_sum = POINTS_PER_CLASS * (POINTS_PER_CLASS - 1) // 2
    u_statistic = (
        f"({build_rank_sum_sql(1)} + {build_rank_sum_sql(-1)}) / 2 - {min_rank_sum}"
    )
    return sketches.selectExpr(
        "churners",
        "stayers",
        f"({u_statistic}) / {POINTS_PER_CLASS**2} AS auc_estimate",
    )


def _quantiles(value: Column, probabilities: Sequence[float]) -> Column:
    probability_array = expr(
        f"array({', '.join(f'{probability}D' for probability in probabilities)})"
    )
    return percentile_approx(value, probability_array, QUANTILE_ACCURACY)
