"""Model-agnostic evaluation metrics for churn scores.

The functions take *outcomes*: rows of ``score``, ``churners`` and ``stayers``. A row can represent either
one customer (from ``select_valid_outcomes``) or all customers with the same score (from ``count_by_score``).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from keepline.functions.tiers import DECISION_THRESHOLD, is_probability
from keepline.functions.values import ratio_or_zero, utc_date
from keepline.operators.ordering import OrderedRows
from keepline.operators.rows import aggregate_to_rows, cast_to_strings, unpivot_columns
from keepline.schema import LABEL, OUTCOME, PROBABILITY, SCORE

# Evaluation predicts churn strictly above the threshold; scoring predicts it at or above the threshold.
THRESHOLD_RULES = {
    "above": f"{SCORE} > {DECISION_THRESHOLD}D",
    "at_least": f"{SCORE} >= {DECISION_THRESHOLD}D",
}

_SCORE_DESCENDING = [f"-{SCORE}"]
_CUMULATIVE_COUNTS = {"tp": "churners", "fp": "stayers"}
_CLASS_TOTALS = {"all_churners": "churners", "all_stayers": "stayers"}


def select_valid_outcomes(
    scored_df: DataFrame, score: str = SCORE, outcome: str = OUTCOME
) -> DataFrame:
    """Return outcomes for the rows that have a valid probability score and a known outcome."""
    return select_model_outcomes(
        scored_df.filter(is_probability(score)), score, outcome
    )


def select_model_outcomes(
    scored_df: DataFrame, score: str = PROBABILITY, outcome: str = LABEL
) -> DataFrame:
    """Like ``select_valid_outcomes``, but skip validating model probabilities to avoid computing them twice."""
    churned = col(outcome).cast("bigint")
    labelled_df = scored_df.filter(col(outcome).isin(0, 1))
    return labelled_df.withColumns(
        {SCORE: col(score), "churners": churned, "stayers": 1 - churned}
    )


def count_by_score(outcomes: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Aggregate outcomes to one row per distinct score in each group, collapsing ties."""
    return outcomes.groupBy(*group_by, SCORE).agg(
        F.expr("sum(churners) AS churners"), F.expr("sum(stayers) AS stayers")
    )


def count_where(count_expr: str, condition: str = "true") -> str:
    """Build SQL that sums ``count_expr`` over rows matching ``condition``, returning 0 if none match."""
    return f"coalesce(sum(IF({condition}, {count_expr}, 0)), 0)"


def confusion_counts_sql(predicts_churn: str) -> str:
    """Build SQL for the ``tn, fp, fn, tp`` aggregates, given the SQL predicate ``predicts_churn``."""
    count_exprs = {
        "tn": count_where("stayers", f"NOT ({predicts_churn})"),
        "fp": count_where("stayers", predicts_churn),
        "fn": count_where("churners", f"NOT ({predicts_churn})"),
        "tp": count_where("churners", predicts_churn),
    }
    return ", ".join(f"{expr} AS {name}" for name, expr in count_exprs.items())


def confusion(outcomes: DataFrame) -> DataFrame:
    """Compute the confusion matrix for each of the two ``THRESHOLD_RULES``."""
    rule_structs = [
        F.expr(f"struct('{name}' AS cut_rule, {confusion_counts_sql(rule)})")
        for name, rule in THRESHOLD_RULES.items()
    ]
    return aggregate_to_rows(outcomes, rule_structs)


def class_report(outcomes: DataFrame) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus macro and weighted averages and accuracy."""
    class_metrics = {}
    for label, true_pos, false_pos, false_neg in (
        (0, "tn", "fn", "fp"),
        (1, "tp", "fp", "fn"),
    ):
        class_metrics |= {
            f"precision_{label}": ratio_or_zero(true_pos, f"{true_pos} + {false_pos}"),
            f"recall_{label}": ratio_or_zero(true_pos, f"{true_pos} + {false_neg}"),
            f"f1_{label}": ratio_or_zero(
                f"2 * {true_pos}", f"2 * {true_pos} + {false_pos} + {false_neg}"
            ),
        }
    # Every row of the report is a weighted average of the two classes.
    class_weights_sql = """
        stack(4, '0', 1L, 0L, tn + fp,
                 '1', 0L, 1L, fn + tp,
                 'macro', 1L, 1L, tn + fp + fn + tp,
                 'weighted', tn + fp, fn + tp, tn + fp + fn + tp) AS (row_name, weight_0, weight_1, support)
    """
    metrics_df = (
        confusion(outcomes).filter("cut_rule = 'above'").withColumns(class_metrics)
    )
    weighted_averages = [
        ratio_or_zero(
            f"weight_0 * {metric}_0 + weight_1 * {metric}_1", "weight_0 + weight_1"
        ).alias(metric)
        for metric in ("precision", "recall", "f1")
    ]
    accuracy = ratio_or_zero("tn + tp", "tn + fp + fn + tp").alias("accuracy")
    return metrics_df.selectExpr("*", class_weights_sql).select(
        "row_name", *weighted_averages, "support", accuracy
    )


def area_under_curve(
    outcomes: DataFrame, group_by: Sequence[str] = (), also: Sequence[Column] = ()
) -> DataFrame:
    """Compute ``churners``, ``stayers``, the exact ROC ``auc`` and any extra aggregates in ``also`` per group.

    AUC is the fraction of churner-stayer pairs in which the churner scores higher, with ties counting
    as half. It is null if either class is absent. A cumulative count avoids enumerating the pairs.
    """
    curve_df = OrderedRows(
        count_by_score(outcomes, group_by), _SCORE_DESCENDING, group_by
    ).accumulate({"tp": "churners"})
    return (
        curve_df.groupBy(*group_by)
        .agg(
            F.expr(f"{count_where('churners')} AS all_churners"),
            F.expr(f"{count_where('stayers')} AS all_stayers"),
            F.expr(
                "try_divide(sum(stayers * (tp - churners / 2)), double(sum(churners)) * sum(stayers)) AS auc"
            ),
            *also,
        )
        .withColumnsRenamed(_CLASS_TOTALS)
    )


def roc_curve(outcomes: DataFrame) -> DataFrame:
    """Return numbered ROC curve points, dropping intermediate points between identical steps."""
    step = "struct(churners, stayers)"
    points_df = OrderedRows(count_by_score(outcomes), _SCORE_DESCENDING).accumulate(
        _CUMULATIVE_COUNTS, _CLASS_TOTALS, {"next_step": step}
    )
    is_first = "tp + fp = churners + stayers"
    curve_df = points_df.filter(f"{is_first} OR NOT (next_step <=> {step})").selectExpr(
        f"{SCORE} AS threshold",
        "tp",
        "fp",
        "try_divide(tp, all_churners) AS tpr",
        "try_divide(fp, all_stayers) AS fpr",
    )
    ordered = OrderedRows(curve_df, ["-threshold"])
    origin_df = ordered.rows.selectExpr(
        "0L AS point_no",
        "double('Infinity') AS threshold",
        "0L AS tp",
        "0L AS fp",
        "IF(max(tp) > 0, 0D, NULL) AS tpr",
        "IF(max(fp) > 0, 0D, NULL) AS fpr",
    )
    return origin_df.unionByName(ordered.numbered("point_no"))


def precision_recall_curve(outcomes: DataFrame) -> DataFrame:
    """Compute precision and recall using each distinct score as the threshold."""
    points_df = OrderedRows(count_by_score(outcomes), _SCORE_DESCENDING).accumulate(
        _CUMULATIVE_COUNTS, {"all_churners": "churners"}
    )
    return points_df.selectExpr(
        f"{SCORE} AS threshold",
        "tp",
        "fp",
        "tp / (tp + fp) AS precision",
        "try_divide(tp, all_churners) AS recall",
    )


def auc_per_quarter(outcomes: DataFrame, timestamp_col: str = "scored_at") -> DataFrame:
    """Compute AUC per UTC quarter and its change from the previous quarter that has scores."""
    dated_df = outcomes.withColumn("day", utc_date(timestamp_col)).filter(
        "day IS NOT NULL"
    )
    quarters_df = dated_df.selectExpr(
        "*", "year(day) AS score_year", "quarter(day) AS quarter_no"
    )
    mean_score = F.expr(
        f"sum({SCORE} * (churners + stayers)) / sum(churners + stayers) AS avg_score"
    )
    return area_under_curve(
        quarters_df, ["score_year", "quarter_no"], [mean_score]
    ).selectExpr(
        "concat(score_year, '-Q', quarter_no) AS score_quarter",
        "churners + stayers AS customers",
        "churners",
        "avg_score",
        "auc",
        "auc - lag(auc) OVER (ORDER BY score_year, quarter_no) AS auc_change",
    )


def metrics_by_group(outcomes: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute precision, recall and AUC for every category of each dimension."""
    unpivoted_df = unpivot_columns(
        outcomes,
        cast_to_strings(dimensions),
        [SCORE, "churners", "stayers"],
        "dimension",
        "category",
    )
    true_pos = count_where("churners", THRESHOLD_RULES["above"])
    metric_aggs = [
        ratio_or_zero(
            true_pos, count_where("churners + stayers", THRESHOLD_RULES["above"])
        ).alias("precision"),
        ratio_or_zero(true_pos, "sum(churners)").alias("recall"),
    ]
    return area_under_curve(
        unpivoted_df, ["dimension", "category"], metric_aggs
    ).selectExpr(
        "dimension",
        "category",
        "churners + stayers AS customers",
        "churners",
        "precision",
        "recall",
        "auc",
    )
