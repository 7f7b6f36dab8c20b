"""Feature drift against the baseline customer population, which is measurable before labels are available."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, isnull, lit, when

from keepline.functions.values import quoted
from keepline.operators.encoding import vocabulary_of
from keepline.operators.ordering import OrderedRows
from keepline.operators.rows import unpivot_columns
from keepline.sources.scratch import materialize

BINS = 10
# Lower bound on bin proportions, to avoid log(0) for empty bins.
MIN_SHARE = 0.0001


def psi_by_period(
    baseline_df: DataFrame,
    recent_df: DataFrame,
    model_inputs_df: DataFrame,
    period_col: str,
) -> DataFrame:
    """Compute ``row_count`` and the population stability index (PSI) per period and feature of ``recent_df``.

    Both tables hold the features in their original units. Numeric features are binned by the baseline's exact
    deciles. Categorical features get one bin per category known to the model and one for all other values.
    Nulls get a separate bin. ``psi`` is null if the baseline is empty.
    """
    is_categorical = dict(
        model_inputs_df.selectExpr("feature", "size(classes) > 0").collect()
    )
    baseline_df = materialize(baseline_df.select(*is_categorical))
    bin_edges = _deciles(
        baseline_df, [name for name in is_categorical if not is_categorical[name]]
    )
    expected_df = _bin_proportions(
        baseline_df, model_inputs_df, list(is_categorical), bin_edges, []
    ).toDF("feature", "bin", "base_rows", "p")
    actual_df = _bin_proportions(
        recent_df, model_inputs_df, list(is_categorical), bin_edges, [period_col]
    ).withColumnRenamed("share", "q")

    expected_df = (
        actual_df.select(period_col, "feature").distinct().join(expected_df, "feature")
    )
    p, q = (f"greatest({proportion}, {MIN_SHARE}D)" for proportion in "pq")
    return (
        actual_df.join(expected_df, [period_col, "feature", "bin"], "full")
        .groupBy(period_col, "feature")
        .agg(
            F.max("row_count").alias("row_count"),
            expr(
                f"IF(max(base_rows) > 0, sum(({q} - {p}) * ln({q} / {p})), NULL) AS psi"
            ),
        )
    )


def _deciles(df: DataFrame, columns: Sequence[str]) -> dict[str, list[float]]:
    """Compute each column's exact nearest-rank deciles. A column with no values maps to an empty list."""
    if not columns:
        return {}
    values_df = unpivot_columns(
        df, {name: col(name).cast("double") for name in columns}
    ).dropna()
    counts_df = values_df.groupBy("column_name", "value").agg(
        expr("count(*) AS occurrences")
    )
    ordered = OrderedRows(counts_df, ["value"], ["column_name"])
    cumulative_df = ordered.accumulate(
        {"reached": "occurrences"}, totals={"n": "occurrences"}
    )
    deciles = [
        expr(f"min(IF(reached * {BINS} >= {decile} * n, value, NULL))")
        for decile in range(1, BINS)
    ]
    return {name: [] for name in columns} | dict(
        cumulative_df.groupBy("column_name").agg(array(*deciles)).collect()
    )


def _bin_proportions(
    df: DataFrame,
    model_inputs_df: DataFrame,
    features: list[str],
    bin_edges: Mapping[str, list[float]],
    group_cols: list[str],
) -> DataFrame:
    """Return ``row_count`` and ``share`` per group, feature and bin, aggregating before the vocabulary join."""

    def get_bin_or_category(name: str) -> Column:
        if name not in bin_edges:
            return col(name).cast("string")
        bin_index = " + ".join(
            [
                "0",
                *(
                    f"int({quoted(name)} > double('{edge!r}'))"
                    for edge in bin_edges[name]
                ),
            ]
        )
        return expr(f"IF({quoted(name)} IS NULL, NULL, string({bin_index}))")

    values_df = unpivot_columns(
        df,
        {name: get_bin_or_category(name) for name in features},
        group_cols,
        "feature",
        "category",
    )
    encoded_df = (
        values_df.groupBy(values_df.columns)
        .count()
        .join(vocabulary_of(model_inputs_df), ["feature", "category"], "left")
    )
    bin_id = when(col("feature").isin(list(bin_edges)), col("category")).otherwise(
        col("code").cast("string")
    )
    bin_label = (
        when(isnull("category"), "null")
        .otherwise(coalesce(bin_id, lit("other")))
        .alias("bin")
    )
    binned_df = encoded_df.groupBy(*group_cols, "feature", bin_label).agg(
        F.sum("count").alias("in_bin")
    )
    row_count = f"sum(in_bin) OVER (PARTITION BY {', '.join([*map(quoted, group_cols), 'feature'])})"
    return materialize(
        binned_df.selectExpr(
            "* EXCEPT (in_bin)",
            f"{row_count} AS row_count",
            f"in_bin / {row_count} AS share",
        )
    )
