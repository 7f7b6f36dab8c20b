"""Pearson correlations between many columns, using pairwise-complete observations.

Each task reduces its partition to one set of moments per pair, using a few matrix products per Arrow
batch, and Spark merges the partial results. This is several times faster than one aggregate per
pair and, unlike ``corr``, distinguishes a constant column from a nearly constant one.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit

from keepline.functions.values import quoted
from keepline.operators.rows import listed, rank_top_n

# Correlations within this tolerance of zero are treated as floating-point error.
VARIANCE_TOLERANCE = 1e-9

_PAIR_KEYS = ("group_id", "column_a", "column_b")


class _Moments(NamedTuple):
    """Pairwise moments as square matrices. Entry [a, b] describes column a over rows where b is also present."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray


def correlations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``pair_rows`` and ``correlation`` for every ordered pair of columns.

    The correlation is null if either column is constant over the pair's rows.
    """
    single_group_df = listed(rows.sparkSession, "everything", [0])
    pairs_df = _correlate(
        rows.withColumn("everything", lit([0])), columns, single_group_df
    )
    symmetric_pairs = "array(struct(column_a, column_b), struct(column_b AS column_a, column_a AS column_b))"
    return pairs_df.selectExpr(
        f"inline(array_distinct({symmetric_pairs}))", "pair_rows", "correlation"
    )


def correlations_by_group(
    rows: DataFrame, columns: Sequence[str], groups_df: DataFrame
) -> DataFrame:
    """Compute ``correlations`` per group, including empty groups, for each unordered pair of distinct columns.

    ``groups_df`` has one integer column. The same-named column in ``rows`` holds each row's array of group IDs.
    Rows with identical membership are aggregated together, so a row is processed once however many groups it is in.
    """
    pairs_df = _correlate(rows, columns, groups_df).filter("column_a != column_b")
    denoised_df = pairs_df.withColumn(
        "correlation",
        expr(f"IF(abs(correlation) <= {VARIANCE_TOLERANCE}D, 0D, correlation)"),
    )
    return denoised_df.withColumnRenamed("group_id", groups_df.columns[0])


def rank_by_correlation(
    rows: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Rank the other columns by absolute correlation with ``target``, rounded so float error cannot break ties."""
    target_pairs_df = correlations(rows, columns).filter(
        (col("column_b") == target) & (col("column_a") != target)
    )
    sort_order = [F.round(F.abs("correlation"), 13).desc_nulls_last(), col("feature")]
    features_df = target_pairs_df.selectExpr("column_a AS feature", "correlation")
    return rank_top_n(features_df, sort_order, len(columns), "strength_rank")


def _correlate(
    rows: DataFrame, columns: Sequence[str], groups_df: DataFrame
) -> DataFrame:
    group_id = f"bigint({quoted(groups_df.columns[0])}) AS group_id"
    moments_schema = ", ".join(f"{name} array<double>" for name in _Moments._fields)
    membership = f"array_join({quoted(groups_df.columns[0])}::array<string>, ' ')"
    values_df = rows.selectExpr(
        membership, *[f"double({quoted(name)})" for name in columns]
    )
    moments_df = values_df.mapInArrow(
        _compute_partition_moments, f"group_id bigint, {moments_schema}"
    )
    all_groups_df = moments_df.unionByName(
        groups_df.selectExpr(group_id), allowMissingColumns=True
    )
    return _merge_partition_moments(_explode_pairs(all_groups_df, columns))


def _explode_pairs(moments_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode flattened matrices into one row per upper-triangle entry, including the diagonal."""
    num_cols = len(columns)
    names = lit(list(columns))
    pairs_df = moments_df.selectExpr("*", f"explode(sequence(0, {num_cols - 1})) AS a")
    pairs_df = pairs_df.selectExpr("*", f"explode(sequence(a, {num_cols - 1})) AS b")
    index = {"a": f"[a * {num_cols} + b]", "b": f"[b * {num_cols} + a]"}
    pair_stats = [f"{name}{index['a']} AS {name}" for name in ("n", "products")]
    col_stats = [
        f"{name}{index[x]} AS {name}_{x}"
        for name in ("mean", "squares", "lowest", "highest")
        for x in "ab"
    ]
    named_pairs_df = pairs_df.withColumns(
        {"column_a": get(names, "a"), "column_b": get(names, "b")}
    )
    return named_pairs_df.selectExpr(*_PAIR_KEYS, *pair_stats, *col_stats)


def _merge_partition_moments(moments_df: DataFrame) -> DataFrame:
    """Merge each pair's per-partition moments around the pooled mean and compute its correlation."""
    window = f"OVER (PARTITION BY {', '.join(_PAIR_KEYS)})"
    offsets = [
        f"mean_{x} - try_divide(sum(n * mean_{x}) {window}, sum(n) {window}) AS offset_{x}"
        for x in "ab"
    ]
    norm_a, norm_b = (
        f"sqrt(sum(squares_{x} + n * offset_{x} * offset_{x}))" for x in "ab"
    )
    corr = f"try_divide(sum(products + n * offset_a * offset_b), {norm_a} * {norm_b})"
    clamped_corr = f"IF(column_a = column_b OR abs({corr}) > 1, sign({corr}), {corr})"
    both_non_constant = (
        "min(lowest_a) < max(highest_a) AND min(lowest_b) < max(highest_b)"
    )
    return (
        moments_df.selectExpr("*", *offsets)
        .groupBy(*_PAIR_KEYS)
        .agg(
            expr("coalesce(bigint(sum(n)), 0) AS pair_rows"),
            expr(f"IF({both_non_constant}, {clamped_corr}, NULL) AS correlation"),
        )
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals: dict[int, _Moments] = {}
    for batch in batches:
        memberships = batch.column(0).dictionary_encode()
        values = np.stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns[1:]]
        )
        for index, group_ids in enumerate(memberships.dictionary.to_pylist()):
            moments = _compute_moments(
                values.compress(memberships.indices.to_numpy() == index, axis=1)
            )
            for group_id in map(int, group_ids.split()):
                totals[group_id] = (
                    _merge_moments(totals[group_id], moments)
                    if group_id in totals
                    else moments
                )
    for group_id, moments in totals.items():
        matrices = {
            name: [matrix.ravel()] for name, matrix in moments._asdict().items()
        }
        yield pa.record_batch({"group_id": [group_id], **matrices})


def _compute_moments(values: np.ndarray) -> _Moments:
    is_valid = np.isfinite(values)
    weights = is_valid.astype(float)
    # Centre on the median to avoid precision loss from a large offset or an outlier.
    medians = np.array(
        [
            [np.median(column[mask]) if mask.any() else 0.0]
            for column, mask in zip(values, is_valid)
        ]
    )
    centred = np.where(is_valid, values - medians, 0.0)
    n = weights @ weights.T
    sums = centred @ weights.T
    mean = sums / np.maximum(n, 1)
    products = centred @ centred.T - mean * mean.T * n
    squares = (centred * centred) @ weights.T - mean * sums
    return _Moments(
        n,
        medians + mean,
        squares,
        products,
        _pairwise_min(values, is_valid),
        -_pairwise_min(-values, is_valid),
    )


def _pairwise_min(values: np.ndarray, is_valid: np.ndarray) -> np.ndarray:
    """Compute pairwise minimums. Complete rows apply to every pair, so only incomplete rows are checked per pair."""
    is_complete = is_valid.all(axis=0)
    incomplete = values[:, ~is_complete]
    mask = is_valid[:, ~is_complete]
    pair_mins = np.where(
        mask[:, None] & mask[None, :], incomplete[:, None], np.inf
    ).min(axis=2, initial=np.inf)
    return np.minimum(
        pair_mins, values.min(axis=1, where=is_complete, initial=np.inf, keepdims=True)
    )


def _merge_moments(left: _Moments, right: _Moments) -> _Moments:
    n = left.n + right.n
    delta = right.mean - left.mean
    right_weight = right.n / np.maximum(n, 1)
    correction_factor = left.n * right_weight
    return _Moments(
        n,
        left.mean + delta * right_weight,
        left.squares + right.squares + delta * delta * correction_factor,
        left.products + right.products + delta * delta.T * correction_factor,
        np.minimum(left.lowest, right.lowest),
        np.maximum(left.highest, right.highest),
    )
