"""DuckDB SQL equivalents of the final ``streams`` results, run against views named after the input tables."""

from keepline.queries.features_sql import VALIDATED_REQUESTS
from keepline.queries.preparation_sql import CLEAN_SUBSCRIBERS, FIRST_EXPORT_RECORDS
from keepline.queries.scoring_sql import SCORE_REQUESTS, SCORED_VALID_REQUESTS

INGEST_EXPORT_STREAM = f"""
SELECT records.* EXCLUDE (deliveries), file_name, deliveries
FROM ({FIRST_EXPORT_RECORDS}) records JOIN export_lines USING (line_id)
"""

_REQUESTS_WITH_SCORES = (
    f"({VALIDATED_REQUESTS}) forms LEFT JOIN ({SCORE_REQUESTS}) USING (request_id)"
)

SCORE_REQUEST_STREAM = f"""
SELECT request_id, forms.customer_id, if(violations = '', 'scored', 'rejected') AS status, violations,
    churn_probability, risk_segment, next_action, reasons
FROM {_REQUESTS_WITH_SCORES}
"""

LATEST_RISK_STREAM = f"""
SELECT customer_id, request_id, requested_at, churn_probability, risk_segment, next_action
FROM ({SCORED_VALID_REQUESTS}) WHERE customer_id IS NOT NULL AND requested_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY requested_at DESC, request_id DESC) = 1
"""

DAILY_RISK_COUNTS_STREAM = f"""
SELECT make_timestamp(epoch_us(coalesce(requested_at, received_at)))::DATE AS request_date,
    coalesce(risk_segment, 'Rejected') AS risk_segment, count(*) AS requests,
    count(*) FILTER (epoch_us(received_at) - epoch_us(requested_at) > 3600000000) AS late_requests,
    avg(churn_probability) AS avg_probability
FROM {_REQUESTS_WITH_SCORES} GROUP BY ALL
"""

EARLY_WARNING_STREAM = f"""
WITH clean AS ({CLEAN_SUBSCRIBERS}), triggers AS (
    SELECT customer_id, 'low_satisfaction' AS alert, request_id, clean.skor_kepuasan_csat AS stored_value,
        form.skor_kepuasan_csat AS new_value, received_at
    FROM form_requests form JOIN clean USING (customer_id) WHERE new_value <= 2 AND stored_value > 2
    UNION ALL
    SELECT customer_id, 'second_complaint', request_id, clean.jumlah_komplain_6bln AS stored_value,
        form.jumlah_komplain_6bln AS new_value, received_at
    FROM form_requests form JOIN clean USING (customer_id) WHERE new_value >= 2 AND stored_value < 2
)
SELECT * EXCLUDE (received_at) FROM triggers
QUALIFY row_number() OVER (PARTITION BY customer_id, alert ORDER BY received_at, request_id) = 1
"""
