"""DuckDB SQL equivalents of the ``evaluation`` queries, run against views named after the tables."""

from keepline.queries.preparation_sql import DEDUPLICATED_RECORDS
from keepline.queries.profiling_sql import union_per_column
from keepline.queries.scoring_sql import RULE_SCORE, SCORE_CUSTOMER_BASE

WITH_VALID_SCORES = "WITH usable AS (SELECT * FROM legacy_scores WHERE score BETWEEN 0 AND 1 AND actual_churn IN (0, 1))"

_CHURNERS = "count(*) FILTER (actual_churn = 1)"
_STAYERS = "count(*) FILTER (actual_churn = 0)"

# Rank-sum (Mann-Whitney U) formula for ROC AUC. Tied scores get their mean rank.
_AUC = f"""
    (sum(mean_rank * actual_churn) - {_CHURNERS} * ({_CHURNERS} + 1) / 2) / nullif({_CHURNERS} * {_STAYERS}, 0)
"""


def _mean_rank_sql(relation: str, partition_by: str = "1") -> str:
    tie_count = f"count(*) OVER (PARTITION BY {partition_by}, score)"
    return f"(SELECT *, rank() OVER (PARTITION BY {partition_by} ORDER BY score) + ({tie_count} - 1) / 2 AS mean_rank FROM {relation})"


def confusion_sql(predicted_churn: str) -> str:
    return f"""
    count(*) FILTER (actual_churn = 0 AND NOT {predicted_churn}) AS tn,
    count(*) FILTER (actual_churn = 0 AND {predicted_churn}) AS fp,
    count(*) FILTER (actual_churn = 1 AND NOT {predicted_churn}) AS fn,
    count(*) FILTER (actual_churn = 1 AND {predicted_churn}) AS tp
    """


def _ratio_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


CONFUSION_COUNTS = f"""{WITH_VALID_SCORES}
SELECT 'above' AS cut_rule, {confusion_sql("score > 0.5")} FROM usable
UNION ALL SELECT 'at_least', {confusion_sql("score >= 0.5")} FROM usable
"""

CLASS_METRICS_REPORT = f"""{WITH_VALID_SCORES}, counts AS (SELECT {confusion_sql("score > 0.5")} FROM usable), rates AS (
    SELECT '0' AS row_name, {_ratio_sql("tn", "tn + fn")} AS p, {_ratio_sql("tn", "tn + fp")} AS r, tn + fp AS n FROM counts
    UNION ALL SELECT '1', {_ratio_sql("tp", "tp + fp")}, {_ratio_sql("tp", "tp + fn")}, tp + fn FROM counts
), classes AS (SELECT *, {_ratio_sql("2 * p * r", "p + r")} AS f FROM rates)
SELECT *, (SELECT {_ratio_sql("tn + tp", "tn + fp + fn + tp")} FROM counts) AS accuracy FROM (
    SELECT row_name, p AS precision, r AS recall, f AS f1, n AS support FROM classes
    UNION ALL SELECT 'macro', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM classes
    UNION ALL SELECT 'weighted', {", ".join(_ratio_sql(f"sum({x} * n)", "sum(n)") for x in "prf")}, sum(n)::BIGINT
    FROM classes
)
"""

ROC_AUC = f"{WITH_VALID_SCORES} SELECT {_CHURNERS} AS churners, {_STAYERS} AS stayers, {_AUC} AS auc FROM {_mean_rank_sql('usable')}"

WITH_CURVE = f"""{WITH_VALID_SCORES}, curve AS (
    SELECT score AS threshold, {_CHURNERS} AS churners, {_STAYERS} AS stayers,
        (sum({_CHURNERS}) OVER (ORDER BY score DESC))::BIGINT AS tp,
        (sum({_STAYERS}) OVER (ORDER BY score DESC))::BIGINT AS fp
    FROM usable GROUP BY score
)
"""

ROC_POINTS = f"""{WITH_CURVE}, kept AS (
    SELECT threshold, tp, fp FROM curve
    WINDOW falling AS (ORDER BY threshold DESC)
    QUALIFY row_number() OVER falling = 1
        OR lead(churners) OVER falling IS DISTINCT FROM churners
        OR lead(stayers) OVER falling IS DISTINCT FROM stayers
    UNION ALL SELECT 'Infinity'::DOUBLE, 0, 0
)
SELECT row_number() OVER (ORDER BY threshold DESC) - 1 AS point_no, threshold, tp, fp,
    tp / nullif(max(tp) OVER (), 0) AS tpr, fp / nullif(max(fp) OVER (), 0) AS fpr
FROM kept
"""

PRECISION_RECALL_POINTS = f"""{WITH_CURVE}
SELECT threshold, tp, fp, tp / (tp + fp) AS precision, tp / nullif(max(tp) OVER (), 0) AS recall FROM curve
"""

METRICS_BUNDLE = f"""{WITH_VALID_SCORES}, counts AS (SELECT count(*) AS n, {confusion_sql("score > 0.5")} FROM usable)
SELECT
    unnest(['n_test', 'n_skipped', 'tn', 'fp', 'fn', 'tp', 'accuracy', 'precision', 'recall', 'f1', 'roc_auc',
            'roc_points']) AS metric,
    unnest([n, (SELECT count(*) FROM legacy_scores) - n, tn, fp, fn, tp, {_ratio_sql("tn + tp", "n")},
            {_ratio_sql("tp", "tp + fp")}, {_ratio_sql("tp", "tp + fn")}, {_ratio_sql("2 * tp", "2 * tp + fp + fn")},
            (SELECT auc FROM ({ROC_AUC})), (SELECT count(*) FROM ({ROC_POINTS}))]::DOUBLE[]) AS metric_value
FROM counts
"""

AUC_BY_QUARTER = f"""{WITH_VALID_SCORES}, dated AS (
    SELECT *, make_timestamp(epoch_us(scored_at)) AS utc, year(utc) || '-Q' || quarter(utc) AS score_quarter
    FROM usable WHERE scored_at IS NOT NULL
)
SELECT *, auc - lag(auc) OVER (ORDER BY score_quarter) AS auc_change FROM (
    SELECT score_quarter, count(*) AS customers, {_CHURNERS} AS churners, avg(score) AS avg_score, {_AUC} AS auc
    FROM {_mean_rank_sql("dated", "score_quarter")} GROUP BY score_quarter
)
"""

_BY_GROUP = union_per_column(
    ["kota", "paket", "jenis_jaringan"],
    "SELECT '{c}' AS dimension, {c} AS category, score, actual_churn FROM known",
)

PERFORMANCE_BY_GROUP = f"""{WITH_VALID_SCORES}, known AS (SELECT * FROM usable JOIN ({DEDUPLICATED_RECORDS}) USING (customer_id))
SELECT dimension, category, count(*) AS customers, {_CHURNERS} AS churners,
    coalesce(avg(actual_churn) FILTER (score > 0.5), 0) AS precision,
    coalesce(avg((score > 0.5)::INTEGER) FILTER (actual_churn = 1), 0) AS recall, {_AUC} AS auc
FROM {_mean_rank_sql(f"({_BY_GROUP})", "dimension, category")} GROUP BY dimension, category
"""

_SCORER_TEMPLATE = f"""
SELECT '{{c}}' AS scorer, count(*) AS customers, {_AUC} AS auc, count(*) FILTER (score >= 0.5) AS n_targeted,
    count(*) FILTER (score >= 0.5 AND actual_churn = 1) AS tp
FROM {_mean_rank_sql("(SELECT {c}_score AS score, actual_churn FROM known)")}
"""

COMPARE_SCORERS = f"""{WITH_VALID_SCORES}, known AS MATERIALIZED (
    SELECT actual_churn, usable.score AS legacy_score, churn_probability AS stored_model_score,
        rules.score AS rule_score
    FROM usable JOIN ({SCORE_CUSTOMER_BASE}) USING (customer_id) JOIN ({RULE_SCORE}) rules USING (customer_id)
)
SELECT *, tp * 240000 - n_targeted * 50000 AS net_impact
FROM ({union_per_column(["legacy", "stored_model", "rule"], _SCORER_TEMPLATE)})
"""
