"""Model explanation reports, both global and per customer."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    desc,
    expr,
    get,
    lit,
    positive,
    sort_array,
    struct,
    zip_with,
)

from keepline.model.churn_model import CONTRIBUTIONS_COLUMN, INPUTS_COLUMN
from keepline.operators.rows import rank_top_n
from keepline.schema import KEY, PROBABILITY
from keepline.sources.scratch import materialize


def rank_features_by_gain(
    nodes_df: DataFrame, features: DataFrame, count: int = 15
) -> DataFrame:
    """Return the top features by mean split gain. Importances sum to 1 across all features."""
    gains_df = nodes_df.filter("NOT is_leaf").select("feature", "gain")
    importance_df = (
        gains_df.unionByName(features.select("feature"), allowMissingColumns=True)
        .groupBy("feature")
        .agg(expr("count(gain) AS splits"), expr("coalesce(avg(gain), 0) AS mean_gain"))
        .selectExpr(
            "*",
            "coalesce(try_divide(mean_gain, sum(mean_gain) OVER ()), 0) AS importance",
        )
    )
    ranked_df = rank_top_n(
        importance_df, [desc("importance"), asc("feature")], count, "importance_rank"
    )
    return ranked_df.select(
        "feature", "importance_rank", "splits", "mean_gain", "importance"
    )


def contribution_columns(explained: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each customer's base value and margin, with one ``phi_<feature>`` column per Shapley value."""
    phi_exprs = [
        f"{CONTRIBUTIONS_COLUMN}[{slot}] AS phi_{name}"
        for slot, name in enumerate(features)
    ]
    return explained.selectExpr(KEY, "base_value", "margin", *phi_exprs)


def summarise_effects(
    explained: DataFrame, features: Sequence[str], count: int = 12
) -> DataFrame:
    """Return the top features by mean absolute Shapley value.

    ``direction`` is 1 if the input correlates positively with risk, -1 if negatively, and 0 otherwise.
    """
    non_null_filter = "FILTER (WHERE input IS NOT NULL)"
    both_vary = f"min(input) < max(input) AND min(effect) {non_null_filter} < max(effect) {non_null_filter}"
    summary_df = (
        _explode_effects(explained)
        .groupBy("slot")
        .agg(
            expr("avg(abs(effect)) AS mean_abs_effect"),
            expr(
                f"IF({both_vary}, int(sign(covar_pop(input, effect))), 0) AS direction"
            ),
        )
        .withColumn("feature", get(lit(list(features)), "slot"))
    )
    ranked_df = rank_top_n(
        summary_df, [desc("mean_abs_effect"), asc("feature")], count, "effect_rank"
    )
    return ranked_df.select("feature", "effect_rank", "mean_abs_effect", "direction")


def effects_by_input(
    explained: DataFrame, features: Sequence[str], step: float = 0.25
) -> DataFrame:
    """Return the mean and range of each feature's Shapley value per input bin ``[input_from, input_from + step)``.

    The default step gives each category code or integer its own bin, and bins standardised features by
    quarter standard deviations. Null inputs are grouped in a separate row.
    """
    return (
        _explode_effects(explained)
        .groupBy("slot", expr(f"floor(input / {step}D) * {step}D AS input_from"))
        .agg(
            expr("count(*) AS customers"),
            expr("avg(effect) AS mean_effect"),
            expr("min(effect) AS min_effect"),
            expr("max(effect) AS max_effect"),
        )
        .select(get(lit(list(features)), "slot").alias("feature"), "*")
        .drop("slot")
    )


def get_highest_margin_customer(
    scored_df: DataFrame, tie_break: str = KEY
) -> DataFrame:
    """Return the highest-risk customer's key and inputs. Materializing the single row avoids a full sort."""
    return materialize(
        scored_df.orderBy(desc("margin"), tie_break).limit(1).select(KEY, INPUTS_COLUMN)
    )


def waterfalls(
    explained: DataFrame, features: Sequence[str], shown: int = 7
) -> DataFrame:
    """Return each customer's waterfall steps, from the base value through the largest contributions to the margin."""
    steps_sql = f"""
        concat(
            array(struct('base' AS feature, base_value AS contribution)),
            slice(ranked, 1, {shown}),
            array(struct('other' AS feature, {_sum_contributions_sql(f"slice(ranked, {shown + 1}, size(ranked))")} AS contribution)))
    """
    running_total_sql = (
        f"{_sum_contributions_sql('slice(steps, 1, step_no + 1)')} AS running_total"
    )
    return (
        _rank_contributions(explained, features, F.abs)
        .selectExpr(KEY, f"{steps_sql} AS steps")
        .selectExpr("*", "posexplode_outer(steps) AS (step_no, step)")
        .selectExpr(
            "step_no", KEY, "step.feature", "step.contribution", running_total_sql
        )
    )


def strongest_pushes(
    explained: DataFrame, features: Sequence[str], count: int = 3
) -> DataFrame:
    """Return the features with the largest positive contributions for each customer."""
    top_drivers_sql = (
        f"filter(slice(ranked, 1, {count}), push -> push.contribution > 0)"
    )
    return (
        _rank_contributions(explained, features, positive)
        .selectExpr(KEY, PROBABILITY, f"posexplode({top_drivers_sql}) AS (place, push)")
        .selectExpr(
            KEY,
            "place + 1 AS driver_rank",
            "push.feature",
            "push.contribution",
            PROBABILITY,
        )
    )


def _explode_effects(explained: DataFrame) -> DataFrame:
    """Explode to one row of ``slot``, ``effect`` and ``input`` per customer and feature."""
    effects_df = explained.selectExpr(
        INPUTS_COLUMN, f"posexplode_outer({CONTRIBUTIONS_COLUMN}) AS (slot, effect)"
    )
    return effects_df.selectExpr("slot", "effect", f"{INPUTS_COLUMN}[slot] AS input")


def _rank_contributions(
    explained: DataFrame, features: Sequence[str], sort_key: Callable[[Column], Column]
) -> DataFrame:
    """Add ``ranked``: contributions sorted by descending ``sort_key``, then by feature name. Needs no shuffle."""

    def to_sortable_struct(contribution: Column, feature: Column) -> Column:
        entry = struct(feature.alias("feature"), contribution.alias("contribution"))
        return struct(-sort_key(contribution), entry.alias("entry"))

    sorted_entries = sort_array(
        zip_with(CONTRIBUTIONS_COLUMN, lit(list(features)), to_sortable_struct)
    )
    return explained.withColumn("ranked", sorted_entries.getField("entry"))


def _sum_contributions_sql(steps_sql: str) -> str:
    return f"aggregate({steps_sql}, 0D, (total, entry) -> total + entry.contribution)"
