"""DuckDB SQL equivalents of the ``exploration`` queries, run against views named after the tables."""

from keepline.queries.features_sql import CUSTOMER_FEATURES
from keepline.queries.preparation_sql import DEDUPLICATED_RECORDS
from keepline.queries.profiling_sql import union_per_column, round_half_even_sql
from keepline.schema import CLEAN_NUMERIC_COLUMNS, KEY_MEASURES

_WITH_CLEAN = f"""
WITH clean AS (
    SELECT *,
        CASE WHEN jumlah_komplain_6bln BETWEEN 0 AND 2 THEN jumlah_komplain_6bln::VARCHAR
             WHEN jumlah_komplain_6bln BETWEEN 3 AND 100 THEN '3+' END AS complaint_band
    FROM ({CUSTOMER_FEATURES})
), labelled AS (SELECT * FROM clean WHERE churn IN (0, 1))
"""

_RATES = "count(*) AS customers, count(*) FILTER (churn = 1) AS churners, 100 * avg(churn) AS churn_rate_pct"

_COLUMN_VALUES_TEMPLATE = "SELECT customer_id, churn, '{c}' AS column_name, {c}::DOUBLE AS v FROM clean WHERE {c} IS NOT NULL"

KPI_SUMMARY = f"""{_WITH_CLEAN}
SELECT count(*) AS customers, count(*) FILTER (churn = 1) AS churners, count(*) FILTER (churn = 0) AS stayers,
    100 * avg(churn) FILTER (churn IN (0, 1)) AS churn_rate_pct, 1000 * avg(biaya_bulanan) AS avg_fee_rupiah,
    avg(tenure_bulan) AS avg_tenure_months
FROM clean
"""

CLASS_DISTRIBUTION = f"""{_WITH_CLEAN}
SELECT churn, count(*) AS customers, 100 * count(*) / (SELECT count(*) FROM labelled) AS share_pct,
    (row_number() OVER (ORDER BY count(*) DESC, churn))::INTEGER AS freq_rank
FROM labelled GROUP BY churn
"""

TENURE_STATS_BY_CLASS = f"""{_WITH_CLEAN}
SELECT churn, count(tenure_bulan) AS n, {round_half_even_sql("sum(tenure_bulan)", "count(tenure_bulan)", 2)} AS mean_tenure,
    median(tenure_bulan::DOUBLE) AS median_tenure, round_even(stddev_samp(tenure_bulan), 2) AS std_tenure
FROM labelled GROUP BY churn
"""

CHURN_BY_TENURE_BAND = f"""{_WITH_CLEAN}
SELECT tenure_group, list_position(['0-6', '6-12', '12-24', '24-48', '48-72'], tenure_group) AS band_no, {_RATES}
FROM labelled WHERE tenure_bulan BETWEEN 0 AND 72 GROUP BY tenure_group
"""

_RANKED_DIMENSIONS = """paket jenis_jaringan punya_streaming_bundle punya_ewallet_linked pernah_upgrade_paket kota
    jumlah_komplain_6bln skor_kepuasan_csat""".split()

CHURN_RATE_BY_DIMENSION = _WITH_CLEAN + union_per_column(
    _RANKED_DIMENSIONS,
    f"""SELECT '{{c}}' AS dimension, {{c}}::VARCHAR AS category, {_RATES},
        (SELECT 100 * avg(churn) FROM labelled) AS overall_rate_pct,
        (rank() OVER (ORDER BY sum(churn) / count(*) DESC))::INTEGER AS rate_rank
    FROM labelled GROUP BY {{c}}""",
)

CHURN_BY_RISK_FLAGS = f"{_WITH_CLEAN} SELECT high_complain_flag, low_csat_flag, {_RATES} FROM labelled GROUP BY ALL"

CHURN_PIVOT = f"""{_WITH_CLEAN}
SELECT complaint_band,
    {", ".join(f"100 * avg(churn) FILTER (skor_kepuasan_csat = {score}) AS csat_{score}" for score in range(1, 6))}
FROM labelled WHERE complaint_band IS NOT NULL AND skor_kepuasan_csat BETWEEN 1 AND 5 GROUP BY complaint_band
"""

_WITH_PAIRS = f"""{_WITH_CLEAN}, numbers AS ({union_per_column(CLEAN_NUMERIC_COLUMNS, _COLUMN_VALUES_TEMPLATE)}),
names AS (SELECT unnest({list(CLEAN_NUMERIC_COLUMNS)}) AS column_a, unnest(range(10)) AS a),
pairs AS (SELECT *, unnest({list(CLEAN_NUMERIC_COLUMNS)}) AS column_b, unnest(range(10)) AS b FROM names),
points AS (
    SELECT customer_id, a.column_name AS column_a, b.column_name AS column_b, a.v AS x, b.v AS y
    FROM numbers a JOIN numbers b USING (customer_id)
)
"""

_PEARSON = "CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END"

CORRELATION_MATRIX = f"""{_WITH_PAIRS}
SELECT column_a, column_b, count(x) AS pair_rows, {_PEARSON} AS correlation
FROM pairs LEFT JOIN points USING (column_a, column_b) GROUP BY column_a, column_b
"""

RANK_TARGET_CORRELATION = f"""
SELECT column_a AS feature, correlation,
    (row_number() OVER (ORDER BY round(abs(correlation), 12) DESC NULLS LAST, column_a))::INTEGER AS strength_rank
FROM ({CORRELATION_MATRIX}) WHERE column_b = 'churn' AND column_a <> 'churn'
"""

_BINS = """
spans AS (
    SELECT column_name, count(*) AS n, min(v) AS lo, max(v) - min(v) AS r, avg(v) AS mean_value,
        quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr
    FROM measures GROUP BY column_name
), layouts AS (
    SELECT *,
        CASE WHEN r = 0 THEN 1
             ELSE ceil(greatest(log2(n) + 1, least(2 * sqrt(n), r * cbrt(n) / (2 * nullif(iqr, 0)))))
        END::INTEGER AS k
    FROM spans
), bins AS (
    SELECT column_name, mean_value, bin_no::INTEGER AS bin_no, lo + bin_no * r / k AS bin_start,
        lo + (bin_no + 1) * r / k AS bin_end
    FROM (SELECT *, unnest(range(k)) AS bin_no FROM layouts)
), placed AS (
    SELECT column_name, churn, v, CASE WHEN r = 0 THEN 0 ELSE least(floor((v - lo) * k / r), k - 1) END AS bin_no
    FROM measures JOIN layouts USING (column_name)
)
"""

NUMERIC_HISTOGRAMS = f"""{_WITH_CLEAN}, measures AS ({union_per_column(KEY_MEASURES, _COLUMN_VALUES_TEMPLATE)}), {_BINS}
SELECT column_name, bins.bin_no, bin_start, bin_end, count(v) AS customers, mean_value
FROM bins LEFT JOIN placed USING (column_name, bin_no) GROUP BY ALL
"""

ENGAGEMENT_HISTOGRAM_BY_CLASS = f"""{_WITH_CLEAN},
measures AS (SELECT * FROM {union_per_column(["engagement_score"], _COLUMN_VALUES_TEMPLATE)} WHERE churn IN (0, 1)), {_BINS}
SELECT bins.bin_no, bin_start, bin_end, count(*) FILTER (churn = 0) AS stayers, count(*) FILTER (churn = 1) AS churners
FROM bins LEFT JOIN placed USING (column_name, bin_no) GROUP BY ALL
"""

DENSITY_CURVES = f"""{_WITH_CLEAN}, measures AS (
    SELECT column_name AS series, column_name AS axis, v FROM ({union_per_column(KEY_MEASURES, _COLUMN_VALUES_TEMPLATE)})
    UNION ALL
    SELECT 'engagement_' || churn, 'engagement', engagement_score FROM labelled WHERE engagement_score IS NOT NULL
), curves AS (
    SELECT series, count(*) AS n, count(DISTINCT v) AS different, stddev_samp(v) * pow(count(*), -0.2) AS h,
        min(min(v)) OVER (PARTITION BY axis) AS lo, max(max(v)) OVER (PARTITION BY axis) AS hi
    FROM measures GROUP BY series, axis
), points AS (
    SELECT *, lo + point_no * (hi - lo) / 199 AS x
    FROM (SELECT *, unnest(range(200))::INTEGER AS point_no FROM curves WHERE different > 1)
), estimates AS (
    SELECT series, point_no, x, h, sum(exp(-pow((x - v) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS estimate
    FROM points JOIN measures USING (series) GROUP BY series, point_no, x, h, n
)
SELECT series, point_no, x, if(estimate < 1e-12, 0, estimate) AS density, h AS bandwidth FROM estimates
"""

_WITH_BOXES = f"""{_WITH_CLEAN}, measures AS (
    SELECT *, quantile_cont(v, 0.25) OVER box AS q1, quantile_cont(v, 0.75) OVER box AS q3
    FROM ({union_per_column(KEY_MEASURES, _COLUMN_VALUES_TEMPLATE)}) WHERE churn IN (0, 1)
    WINDOW box AS (PARTITION BY column_name, churn)
)
"""

BOX_STATS = f"""{_WITH_BOXES}
SELECT column_name, churn, count(*) AS n, q1, median(v) AS q2, q3,
    least(q1, min(v) FILTER (v >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
    greatest(q3, max(v) FILTER (v <= q3 + 1.5 * (q3 - q1))) AS whisker_high,
    count(*) FILTER (v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM measures GROUP BY column_name, churn, q1, q3
"""

BOX_OUTLIERS = f"""{_WITH_BOXES}
SELECT column_name, churn, v AS value, count(*) AS customers
FROM measures WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1) GROUP BY ALL
"""

_MATCHES = """
matches AS (
    SELECT filter_id, clean.* FROM clean JOIN overview_filters
        ON (coalesce(len(cities), 0) = 0 OR list_contains(cities, kota))
        AND (coalesce(len(plans), 0) = 0 OR list_contains(plans, paket))
        AND (coalesce(len(networks), 0) = 0 OR list_contains(networks, jenis_jaringan))
)
"""

_BY_CATEGORY = union_per_column(
    "gender kota paket jenis_jaringan metode_bayar punya_streaming_bundle punya_ewallet_linked".split(),
    f"SELECT filter_id, '{{c}}', {{c}}, {_RATES} FROM matches WHERE churn IN (0, 1) GROUP BY filter_id, {{c}}",
)

FILTERED_OVERVIEW = f"""{_WITH_CLEAN}, {_MATCHES}
SELECT filter_id, 'all' AS dimension, 'all' AS category, count(churn) AS customers,
    count(*) FILTER (churn = 1) AS churners, 100 * avg(churn) AS churn_rate_pct
FROM overview_filters LEFT JOIN (SELECT * FROM matches WHERE churn IN (0, 1)) USING (filter_id) GROUP BY filter_id
UNION ALL {_BY_CATEGORY}
"""

FILTERED_CHURN_HEATMAP = f"""{_WITH_CLEAN}, {_MATCHES}
SELECT filter_id, complaint_band, skor_kepuasan_csat, count(*) AS customers, 100 * avg(churn) AS churn_rate_pct
FROM matches WHERE churn IN (0, 1) AND complaint_band IS NOT NULL AND skor_kepuasan_csat IS NOT NULL GROUP BY ALL
"""

FILTERED_CORRELATIONS = f"""{_WITH_PAIRS}, {_MATCHES}
SELECT filter_id, column_a, column_b, count(x) AS pair_rows,
    CASE WHEN abs({_PEARSON}) <= 1e-9 THEN 0 ELSE {_PEARSON} END AS correlation
FROM (SELECT filter_id, column_a, column_b FROM overview_filters JOIN pairs ON a < b)
LEFT JOIN (SELECT filter_id, points.* FROM matches JOIN points USING (customer_id))
    USING (filter_id, column_a, column_b)
GROUP BY filter_id, column_a, column_b
"""

_REPORTS = {
    "class_distribution": CLASS_DISTRIBUTION,
    "numeric_histograms": NUMERIC_HISTOGRAMS,
    "density_curves": DENSITY_CURVES,
    "box_stats": BOX_STATS,
    "tenure_stats_by_class": TENURE_STATS_BY_CLASS,
    "churn_by_tenure_band": CHURN_BY_TENURE_BAND,
    "churn_rate_by_dimension": CHURN_RATE_BY_DIMENSION,
    "correlation_matrix": CORRELATION_MATRIX,
    "rank_target_correlation": RANK_TARGET_CORRELATION,
    "churn_pivot": CHURN_PIVOT,
}

EXPLORATION_REPORT = "\nUNION ALL ".join(
    f"""SELECT '{name}' AS report_name, (SELECT count(*) FROM ({query})) AS row_count,
        (SELECT count(*)::INTEGER FROM (DESCRIBE SELECT * FROM ({query}))) AS column_count,
        (SELECT count(DISTINCT customer_id) FROM subscribers) AS customers"""
    for name, query in _REPORTS.items()
)

_BY_TENURE = "tenure_bulan, count(*) FILTER (churn = 1) AS churners, count(*) FILTER (churn = 0) AS censored FROM seen"

SURVIVAL_CURVES = f"""
WITH seen AS (SELECT * FROM ({DEDUPLICATED_RECORDS}) WHERE churn IN (0, 1) AND tenure_bulan >= 0), months AS (
    SELECT 'all' AS dimension, 'all' AS category, {_BY_TENURE} GROUP BY tenure_bulan
    UNION ALL {union_per_column(["kota", "paket", "jenis_jaringan"], "SELECT '{c}', {c}, " + _BY_TENURE + " GROUP BY ALL")}
)
SELECT *, product(1 - hazard) OVER (PARTITION BY dimension, category ORDER BY tenure_bulan) AS survival FROM (
    SELECT dimension, category, tenure_bulan,
        (sum(churners + censored) OVER (PARTITION BY dimension, category ORDER BY tenure_bulan DESC))::BIGINT
            AS at_risk,
        churners, censored, churners / at_risk AS hazard
    FROM months
)
"""
