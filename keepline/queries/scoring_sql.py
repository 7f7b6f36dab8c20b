"""DuckDB SQL equivalents of the ``scoring`` queries, run against views named after the input tables."""

from keepline.queries.features_sql import (
    CUSTOMER_FEATURES,
    MODEL_INPUTS,
    REQUEST_FEATURES,
)
from keepline.queries.preparation_sql import CLEAN_SUBSCRIBERS
from keepline.queries.profiling_sql import union_per_column, round_half_even_sql
from keepline.schema import ENCODED_COLUMNS, PROFILE_COLUMNS

TIER = """
    CASE WHEN churn_probability >= 0.7 THEN 'High Risk' WHEN churn_probability >= 0.4 THEN 'Medium Risk'
         WHEN churn_probability IS NOT NULL THEN 'Low Risk' END
"""

NEXT_ACTION = """
    CASE risk_segment WHEN 'High Risk' THEN 'priority_contact' WHEN 'Medium Risk' THEN 'bundle_offer'
                      WHEN 'Low Risk' THEN 'loyalty_points' END
"""

_RISK_REASONS = """
    coalesce(nullif(concat_ws(',',
        CASE WHEN jumlah_komplain_6bln >= 2 THEN 'high_complaints' END,
        CASE WHEN skor_kepuasan_csat <= 2 THEN 'low_satisfaction' END,
        CASE WHEN tenure_bulan < 6 THEN 'new_customer' END,
        CASE WHEN paket = 'Prabayar' THEN 'prepaid' END,
        CASE WHEN punya_streaming_bundle = 'No' AND punya_ewallet_linked = 'No' THEN 'no_bundle_or_wallet' END,
        CASE WHEN frekuensi_login_app < 2 THEN 'low_engagement' END
    ), ''), 'none')
"""


def _build_scoring_sql(features_query: str, key: str) -> str:
    """Build a recursive query that scores each row by traversing every tree, one level per iteration."""
    return f"""
    WITH RECURSIVE subjects AS MATERIALIZED (
        SELECT *, [{", ".join(MODEL_INPUTS.values())}] AS inputs FROM ({features_query})
    ), inputs AS MATERIALIZED (
        SELECT {key}, unnest({list(MODEL_INPUTS)}) AS feature, unnest(inputs) AS input FROM subjects
    ), walk AS (
        SELECT {key}, unnest((SELECT list(node_id) FROM model_nodes WHERE node_depth = 0)) AS node_id FROM subjects
        UNION ALL
        SELECT {key}, CASE WHEN input IS NULL THEN missing_id WHEN input < threshold THEN yes_id ELSE no_id END
        FROM walk JOIN model_nodes USING (node_id) JOIN inputs USING ({key}, feature) WHERE NOT is_leaf
    ), margins AS (
        SELECT {key}, sum(leaf_value::DECIMAL(38, 20))::DOUBLE AS margin
        FROM walk JOIN model_nodes USING (node_id) WHERE is_leaf GROUP BY {key}
    )
    SELECT *, 1 / (1 + exp(-margin)) AS churn_probability, {TIER} AS risk_segment,
        (churn_probability >= 0.5)::INTEGER AS prediction, {NEXT_ACTION} AS next_action,
        coalesce(risk_segment = 'High Risk' AND tenure_bulan < 6, false) AS escalate, {_RISK_REASONS} AS reasons
    FROM subjects JOIN margins USING ({key})
    """


def build_segment_summary_sql(scores_query: str) -> str:
    """Build SQL summarising the three risk tiers for rows with a ``churn_probability`` and a known ``actual_churn``."""
    return f"""
    WITH tiers AS (
        SELECT risk_segment, count(*) AS customers,
            {round_half_even_sql("100 * sum(actual_churn)", "count(*)", 1)} AS actual_churn_pct,
            round_even(avg(churn_probability), 3) AS avg_probability,
            {round_half_even_sql("100 * count(*)", "sum(count(*)) OVER ()", 1)} AS population_pct
        FROM (SELECT *, {TIER} AS risk_segment FROM ({scores_query})) GROUP BY risk_segment
    )
    SELECT * FROM (VALUES ('High Risk', 1), ('Medium Risk', 2), ('Low Risk', 3)) names (risk_segment, tier_no)
    LEFT JOIN tiers USING (risk_segment)
    """


SCORED_CUSTOMERS = _build_scoring_sql(CUSTOMER_FEATURES, "customer_id")

SCORED_VALID_REQUESTS = _build_scoring_sql(
    f"SELECT * FROM ({REQUEST_FEATURES}) WHERE violations = ''", "request_id"
)

SCORE_CUSTOMER_BASE = f"""
SELECT customer_id, margin, churn_probability, risk_segment, prediction FROM ({SCORED_CUSTOMERS})
"""

_UNSEEN_CATEGORIES = """
    SELECT feature, 'unseen' AS cause, classes[1] AS mapped_to, risk_segment,
        customer_id IS NOT NULL AND NOT coalesce(list_contains(classes, {c}), false) AS concerned
    FROM model_inputs LEFT JOIN scored ON true WHERE feature = '{c}' AND len(classes) > 0
"""

SCORING_WARNINGS = f"""
WITH scored AS MATERIALIZED ({SCORED_CUSTOMERS})
SELECT feature, cause, mapped_to, count(*) FILTER (concerned) AS customers,
    count(*) FILTER (concerned AND risk_segment = 'High Risk') AS high_risk,
    100 * customers / nullif(count(risk_segment), 0) AS share_pct
FROM (
    {union_per_column(ENCODED_COLUMNS, _UNSEEN_CATEGORIES)}
    UNION ALL SELECT 'tenure_group', 'outside_bands', '0-6', risk_segment,
        customer_id IS NOT NULL AND NOT coalesce(tenure_bulan BETWEEN 0 AND 72, false)
    FROM (SELECT 1) LEFT JOIN scored ON true
) GROUP BY feature, cause, mapped_to
"""

BASE_SEGMENT_SUMMARY = build_segment_summary_sql(
    f"SELECT churn_probability, churn AS actual_churn FROM ({SCORED_CUSTOMERS}) WHERE churn IN (0, 1)"
)

SCORE_REQUESTS = f"""
SELECT request_id, customer_id, churn_probability, risk_segment, prediction, next_action, escalate, reasons
FROM ({SCORED_VALID_REQUESTS})
"""

CUSTOMER_DETAIL = f"""
SELECT customer_id, requests, {", ".join(PROFILE_COLUMNS)}, churn_probability, risk_segment, next_action, reasons
FROM ({SCORED_CUSTOMERS})
JOIN (SELECT customer_id, count(DISTINCT request_id) AS requests FROM form_requests GROUP BY ALL) USING (customer_id)
"""

_OFFER_VARIANTS = f"""
    SELECT customers.* REPLACE (
            if(offer = 'bundle_trial', 'Yes', punya_streaming_bundle) AS punya_streaming_bundle,
            if(offer = 'wallet_link', 'Yes', punya_ewallet_linked) AS punya_ewallet_linked,
            CASE offer WHEN 'to_postpaid' THEN 'Pascabayar' WHEN 'to_hybrid' THEN 'Hybrid' ELSE paket END AS paket
        ), offer, offer || ':' || customer_id AS variant
    FROM ({CUSTOMER_FEATURES}) customers, unnest([
        'none', if(punya_streaming_bundle = 'No', 'bundle_trial', NULL),
        if(punya_ewallet_linked = 'No', 'wallet_link', NULL),
        if(paket = 'Prabayar', 'to_postpaid', NULL), if(paket = 'Prabayar', 'to_hybrid', NULL)
    ]) offers (offer)
    WHERE churn IS DISTINCT FROM 1 AND offer IS NOT NULL
"""

OFFER_WHAT_IF = f"""
WITH scored AS MATERIALIZED ({_build_scoring_sql(_OFFER_VARIANTS, "variant")})
SELECT customer_id, taken.offer, own.churn_probability, taken.churn_probability AS offer_probability,
    taken.margin - own.margin AS margin_change,
    (row_number() OVER (PARTITION BY customer_id ORDER BY margin_change, taken.offer))::INTEGER AS offer_rank,
    offer_rank = 1 AND margin_change < 0 AS is_best
FROM scored taken JOIN scored own USING (customer_id) WHERE own.offer = 'none' AND taken.offer <> 'none'
"""

RULE_SCORE = f"""
SELECT customer_id,
    5 + if(jumlah_komplain_6bln >= 2, 25, 0) + if(skor_kepuasan_csat <= 2, 20, 0) + if(tenure_bulan < 6, 15, 0)
      + if(paket = 'Prabayar', 10, 0) + if(frekuensi_login_app < 2, 10, 0) - if(punya_streaming_bundle = 'Yes', 10, 0)
      - if(punya_ewallet_linked = 'Yes', 8, 0) - if(pernah_upgrade_paket = 'Yes', 5, 0) AS points,
    least(greatest(points / 100, 0), 1) AS score
FROM ({CLEAN_SUBSCRIBERS})
"""

RISK_FACTORS = f"""
SELECT customer_id, reason, list_position(reasons, reason) AS reason_no,
    CASE reason WHEN 'high_complaints' THEN jumlah_komplain_6bln WHEN 'low_satisfaction' THEN skor_kepuasan_csat
                WHEN 'new_customer' THEN tenure_bulan WHEN 'low_engagement' THEN frekuensi_login_app END AS observed
FROM (SELECT *, unnest(reasons) AS reason FROM (SELECT *, split({_RISK_REASONS}, ',') AS reasons FROM ({CLEAN_SUBSCRIBERS})))
"""

STORED_FEATURE_IMPORTANCE = """
WITH gains AS (
    SELECT feature, count(gain) AS splits, coalesce(avg(gain), 0) AS mean_gain
    FROM model_inputs LEFT JOIN (SELECT * FROM model_nodes WHERE NOT is_leaf) USING (feature) GROUP BY feature
), shares AS (
    SELECT *, coalesce(mean_gain / nullif(sum(mean_gain) OVER (), 0), 0) AS importance FROM gains
)
SELECT feature, (row_number() OVER (ORDER BY importance DESC, feature))::INTEGER AS importance_rank,
    splits, mean_gain, importance
FROM shares QUALIFY importance_rank <= 15
"""
