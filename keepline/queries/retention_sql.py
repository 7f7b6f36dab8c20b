"""DuckDB SQL equivalents of the ``retention`` queries, run against views named after the input tables."""

from keepline.queries.evaluation_sql import WITH_CURVE, WITH_VALID_SCORES, confusion_sql
from keepline.queries.preparation_sql import CLEAN_SUBSCRIBERS, DEDUPLICATED_RECORDS
from keepline.queries.profiling_sql import union_per_column
from keepline.queries.scoring_sql import NEXT_ACTION, TIER, build_segment_summary_sql

TIERED_SCORES = f"""
SELECT customer_id, actual_churn, CASE WHEN score BETWEEN 0 AND 1 THEN score END AS churn_probability,
    {TIER} AS risk_segment
FROM legacy_scores
"""

ATTACH_SCORES = f"""
SELECT * EXCLUDE (churn, is_unlimited) FROM ({CLEAN_SUBSCRIBERS}) JOIN ({TIERED_SCORES}) USING (customer_id)
"""

CUSTOMER_SEARCH = f"""
SELECT * EXCLUDE (churn, is_unlimited, actual_churn)
FROM ({CLEAN_SUBSCRIBERS}) LEFT JOIN ({TIERED_SCORES}) USING (customer_id) WHERE contains(customer_id, '042')
"""

RECOMMEND_ACTIONS = f"""
SELECT customer_id, risk_segment, {NEXT_ACTION} AS next_action,
    coalesce(risk_segment = 'High Risk' AND tenure_bulan < 6, false) AS escalate
FROM ({TIERED_SCORES}) LEFT JOIN ({DEDUPLICATED_RECORDS}) USING (customer_id)
"""

TOP_RISK_CUSTOMERS = """
SELECT (row_number() OVER (ORDER BY score DESC, customer_id))::INTEGER AS risk_rank, customer_id, score, actual_churn
FROM legacy_scores WHERE score BETWEEN 0 AND 1 QUALIFY risk_rank <= 100
"""

CAMPAIGN_AUDIENCES = f"""
WITH current_customers AS (SELECT * FROM ({CLEAN_SUBSCRIBERS}) WHERE churn IS DISTINCT FROM 1), members AS (
    SELECT 'onboarding' AS programme, customer_id FROM current_customers WHERE tenure_bulan < 6
    UNION ALL SELECT 'critical_care', customer_id FROM current_customers
        WHERE jumlah_komplain_6bln >= 2 AND skor_kepuasan_csat <= 2
    UNION ALL SELECT 'bundle_trial', customer_id FROM current_customers
        WHERE paket = 'Prabayar' AND punya_streaming_bundle = 'No'
    UNION ALL SELECT 'wallet_link', customer_id FROM current_customers WHERE punya_ewallet_linked = 'No'
)
SELECT programme, customer_id, churn_probability AS score,
    row_number() OVER (PARTITION BY programme ORDER BY churn_probability DESC NULLS LAST, customer_id) AS contact_rank
FROM members LEFT JOIN ({TIERED_SCORES}) USING (customer_id)
"""

SEGMENT_SUMMARY = build_segment_summary_sql(
    f"{WITH_VALID_SCORES} SELECT score AS churn_probability, actual_churn FROM usable"
)

SEGMENT_MONOTONICITY = f"""
SELECT rates[3] AS low_pct, rates[2] AS medium_pct, rates[1] AS high_pct,
    coalesce(medium_pct BETWEEN low_pct AND high_pct, false) AS is_monotonic
FROM (SELECT list(actual_churn_pct ORDER BY tier_no) AS rates FROM ({SEGMENT_SUMMARY}))
"""

_THRESHOLD_GRID = union_per_column(
    ["0.3", "0.4", "0.5", "0.6", "0.7", "0.8"],
    f"SELECT {{c}}::DOUBLE AS threshold, {confusion_sql('score >= {c}')} FROM usable",
)
_NET_AND_PAYBACK = """
    (tp * 240000 - (tp + fp) * 50000)::DOUBLE AS net_impact,
    if(tp = 0, 'Infinity'::DOUBLE, (tp + fp) * 50000 / (tp * 40000)) AS payback_months
"""

THRESHOLD_IMPACT = f"""{WITH_VALID_SCORES}
SELECT threshold, tp + fp AS n_targeted, tp, fp, fn, (tp + fp) * 50000 AS cost_promo,
    (tp * 240000)::DOUBLE AS revenue_saved, {_NET_AND_PAYBACK}, fn * 100000 AS revenue_lost_fn
FROM ({_THRESHOLD_GRID})
"""

BEST_THRESHOLD = f"""{WITH_CURVE}
SELECT candidates, threshold, tp + fp AS n_targeted, tp, {_NET_AND_PAYBACK} FROM (
    SELECT 'grid' AS candidates, threshold, tp, fp FROM ({_THRESHOLD_GRID})
    UNION ALL SELECT 'all_scores', threshold, tp, fp FROM curve
) QUALIFY row_number() OVER (PARTITION BY candidates ORDER BY net_impact DESC, threshold) = 1
"""

_WITH_HIGH_RISK_COUNTS = f"""{WITH_VALID_SCORES}, reach AS (
    SELECT count(*) AS scored, count(*) FILTER (score >= 0.7) AS high_risk,
        count(*) FILTER (score >= 0.7 AND actual_churn = 1) AS high_risk_churners
    FROM usable
)
"""
_ROI_COLUMNS = """
    revenue_saved - cost_promo AS net_impact, 100 * net_impact / nullif(cost_promo, 0) AS roi_pct,
    if(monthly_saved > 0, cost_promo / monthly_saved, 'Infinity'::DOUBLE) AS payback_months
"""

IMPACT_AT_SCALE = f"""{_WITH_HIGH_RISK_COUNTS}
SELECT *, high_risk * 100000 // greatest(scored, 1) AS targeted,
    high_risk_churners * 100000 // greatest(scored, 1) AS churners, churners * 40 // 100 AS retained,
    targeted * 50000 AS cost_promo, retained * 100000 AS monthly_saved, monthly_saved * 6 AS revenue_saved,
    monthly_saved * 12 AS annual_saved, {_ROI_COLUMNS}
FROM reach
"""

CAMPAIGN_CALCULATOR = f"""{_WITH_HIGH_RISK_COUNTS}
SELECT plan_id, r.high_risk * coalesce(customer_base, 100000) // greatest(r.scored, 1) AS targeted,
    r.high_risk_churners * coalesce(customer_base, 100000) // greatest(r.scored, 1) AS churners,
    churners * coalesce(effectiveness_pct, 40) // 100 AS retained,
    targeted * coalesce(promo_cost, 50000) AS cost_promo, retained * coalesce(arpu, 100000) AS monthly_saved,
    monthly_saved * coalesce(horizon_months, 6) AS revenue_saved, {_ROI_COLUMNS}
FROM (SELECT *, (SELECT reach FROM reach) AS r FROM campaign_plans)
"""
