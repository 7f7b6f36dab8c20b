"""DuckDB SQL equivalents of the ``features`` queries, run against views named after the tables."""

from keepline.queries.preparation_sql import CLEAN_SUBSCRIBERS
from keepline.queries.profiling_sql import union_per_column
from keepline.schema import ENCODED_COLUMNS, FEATURES, SCALED_COLUMNS

_DERIVED_COLUMNS = """
    CASE WHEN tenure_bulan BETWEEN 7 AND 12 THEN '6-12' WHEN tenure_bulan BETWEEN 13 AND 24 THEN '12-24'
         WHEN tenure_bulan BETWEEN 25 AND 48 THEN '24-48' WHEN tenure_bulan BETWEEN 49 AND 72 THEN '48-72'
         ELSE '0-6' END AS tenure_group,
    total_pemakaian_data_gb / nullif(biaya_bulanan + 1, 0) AS usage_per_cost,
    CASE WHEN jumlah_komplain_6bln >= 2 THEN 1 ELSE 0 END AS high_complain_flag,
    CASE WHEN skor_kepuasan_csat <= 2 THEN 1 ELSE 0 END AS low_csat_flag,
    frekuensi_login_app * 0.4::DOUBLE + total_pemakaian_data_gb * 0.01::DOUBLE + skor_kepuasan_csat * 2::DOUBLE
        AS engagement_score
"""

CUSTOMER_FEATURES = f"SELECT *, {_DERIVED_COLUMNS} FROM ({CLEAN_SUBSCRIBERS})"

DERIVE_FEATURES = f"SELECT customer_id, {_DERIVED_COLUMNS} FROM ({CLEAN_SUBSCRIBERS})"

CATEGORY_VOCABULARY = f"WITH customers AS ({CUSTOMER_FEATURES}) " + union_per_column(
    ENCODED_COLUMNS,
    """SELECT '{c}' AS feature, {c} AS category, (row_number() OVER (ORDER BY {c}) - 1)::INTEGER AS code
    FROM customers WHERE {c} IS NOT NULL GROUP BY {c}""",
)

SCALER_STATISTICS = f"WITH customers AS ({CUSTOMER_FEATURES}) " + union_per_column(
    SCALED_COLUMNS,
    """SELECT '{c}' AS feature, count({c}) AS n, avg({c}) AS center,
        CASE WHEN count(DISTINCT {c}) = 1 THEN 1 ELSE stddev_pop({c}) END AS spread
    FROM customers""",
)

_CATEGORY_CODES = [
    f"CASE WHEN {c} IS NULL THEN 0 ELSE dense_rank() OVER (ORDER BY {c} NULLS LAST) - 1 END::INTEGER AS {c}"
    for c in ENCODED_COLUMNS
]
_STANDARD_SCORES = [
    f"""CASE WHEN min({c}) OVER () = max({c}) OVER () THEN 0 * {c}
        ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}"""
    for c in SCALED_COLUMNS
]

BUILD_FEATURES = f"SELECT * REPLACE ({', '.join(_CATEGORY_CODES + _STANDARD_SCORES)}) FROM ({CUSTOMER_FEATURES})"

_COMPLETENESS_CHECK = (
    "SELECT '{c}' AS column_name, true AS is_numeric, count(*) - count({c}) AS missing"
)
_STANDARDISATION_CHECK = (
    "coalesce(abs(avg({c})) <= 1e-6 AND abs(stddev_pop({c}) - 1) <= 1e-6, false)"
)

VALIDATE_FEATURES = f"""
WITH features AS ({BUILD_FEATURES})
SELECT *, missing = 0 AND coalesce(is_standardised, true) AS passed FROM (
    {union_per_column(SCALED_COLUMNS, f"{_COMPLETENESS_CHECK}, {_STANDARDISATION_CHECK} AS is_standardised FROM features")}
    UNION ALL
    {union_per_column([c for c in (*FEATURES, "churn") if c not in SCALED_COLUMNS], f"{_COMPLETENESS_CHECK}, NULL FROM features")}
)
"""

DESCRIBE_SCALED_FEATURES = f"WITH features AS ({BUILD_FEATURES}) " + union_per_column(
    SCALED_COLUMNS,
    """SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean_value, stddev_samp({c}) AS std_dev,
        min({c}) AS min_value, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS q2,
        quantile_cont({c}, 0.75) AS q3, max({c}) AS max_value
    FROM features""",
)

VALIDATED_REQUESTS = """
SELECT *, concat_ws(',',
    if(gender IN ('Male', 'Female'), NULL, 'gender'),
    if(usia BETWEEN 18 AND 65, NULL, 'usia'),
    if(kota IN ('Jakarta', 'Surabaya', 'Bandung', 'Medan', 'Semarang', 'Makassar', 'Yogyakarta', 'Lainnya'),
       NULL, 'kota'),
    if(tenure_bulan BETWEEN 0 AND 72, NULL, 'tenure_bulan'),
    if(paket IN ('Prabayar', 'Pascabayar', 'Hybrid'), NULL, 'paket'),
    if(jenis_jaringan IN ('4G', '5G', 'Fiber'), NULL, 'jenis_jaringan'),
    if(kuota IN ('5 GB', '10 GB', '25 GB', '50 GB', '100 GB', 'Unlimited'), NULL, 'kuota'),
    if(biaya_bulanan BETWEEN 10 AND 500, NULL, 'biaya_bulanan'),
    if(punya_streaming_bundle IN ('Yes', 'No'), NULL, 'punya_streaming_bundle'),
    if(punya_ewallet_linked IN ('Yes', 'No'), NULL, 'punya_ewallet_linked'),
    if(metode_bayar IN ('E-Wallet', 'Transfer Bank', 'Auto-debit', 'Kartu Kredit'), NULL, 'metode_bayar'),
    if(jumlah_komplain_6bln BETWEEN 0 AND 10, NULL, 'jumlah_komplain_6bln'),
    if(skor_kepuasan_csat BETWEEN 1 AND 5, NULL, 'skor_kepuasan_csat'),
    if(pernah_upgrade_paket IN ('Yes', 'No'), NULL, 'pernah_upgrade_paket'),
    if(total_pemakaian_data_gb BETWEEN 0 AND 300, NULL, 'total_pemakaian_data_gb'),
    if(frekuensi_login_app BETWEEN 0 AND 30, NULL, 'frekuensi_login_app')
) AS violations
FROM (SELECT DISTINCT * FROM form_requests)
"""

VALIDATE_REQUESTS = f"SELECT request_id, violations = '' AS is_valid, violations FROM ({VALIDATED_REQUESTS})"

REQUEST_FEATURES = f"""
SELECT *, {_DERIVED_COLUMNS} FROM (
    SELECT * REPLACE (
            CASE WHEN isfinite(biaya_bulanan) THEN biaya_bulanan END AS biaya_bulanan,
            CASE WHEN isfinite(total_pemakaian_data_gb) THEN total_pemakaian_data_gb END AS total_pemakaian_data_gb
        ),
        split_part(ltrim(kuota, ' '), ' ', 1) AS first_word,
        CASE WHEN kuota = 'Unlimited' THEN 999
             WHEN regexp_full_match(first_word, '[0-9]{{1,9}}') THEN first_word::INTEGER END AS kuota_gb,
        CASE WHEN kuota = 'Unlimited' THEN 1 ELSE 0 END AS is_unlimited
    FROM ({VALIDATED_REQUESTS})
)
"""

MODEL_INPUTS = {
    c: f"""(SELECT CASE WHEN len(classes) > 0 THEN coalesce(list_position(classes, {c}::VARCHAR) - 1, 0)
                        ELSE (TRY_CAST({c} AS DOUBLE) - center) / spread END
            FROM model_inputs WHERE feature = '{c}')"""
    for c in FEATURES
}

TRANSFORM_REQUESTS = f"""
SELECT request_id, {", ".join(f"{expr} AS {c}" for c, expr in MODEL_INPUTS.items())} FROM ({REQUEST_FEATURES})
"""

UNSEEN_CATEGORY_REPORT = f"""
WITH forms AS ({REQUEST_FEATURES})
SELECT feature, category, count(*) AS requests, 100 * count(*) / (SELECT count(*) FROM forms) AS share_pct,
    min(classes[1]) AS mapped_to
FROM ({union_per_column(ENCODED_COLUMNS, "SELECT '{c}' AS feature, {c} AS category FROM forms")}) JOIN model_inputs USING (feature)
WHERE len(classes) > 0 AND NOT coalesce(list_contains(classes, category), false)
GROUP BY feature, category
"""

_UNPIVOT_COLUMNS = (
    "'{c}' AS feature, {c}::VARCHAR AS category, TRY_CAST({c} AS DOUBLE) AS number"
)

INPUT_DRIFT_REPORT = f"""
WITH customers AS MATERIALIZED ({CUSTOMER_FEATURES}), forms AS MATERIALIZED (
    SELECT *, make_timestamp(epoch_us(received_at)) AS utc, year(utc) || '-Q' || quarter(utc) AS period
    FROM ({REQUEST_FEATURES})
), cells AS MATERIALIZED (
    {union_per_column(FEATURES, "SELECT 'base' AS period, " + _UNPIVOT_COLUMNS + " FROM customers")}
    UNION ALL {union_per_column(FEATURES, "SELECT period, " + _UNPIVOT_COLUMNS + " FROM forms")}
), deciles AS (
    SELECT feature, list_transform(range(1, 10), lambda k: numbers[(k * len(numbers) + 9) // 10]) AS cuts FROM (
        SELECT feature, list(number ORDER BY number) AS numbers FROM cells
        WHERE period = 'base' AND number IS NOT NULL GROUP BY feature
    )
), shares AS MATERIALIZED (
    SELECT period, feature, bin, sum(count(*)) OVER (PARTITION BY period, feature) AS n, count(*) / n AS share FROM (
        SELECT period, feature,
            CASE WHEN category IS NULL THEN -1 WHEN len(classes) > 0 THEN coalesce(list_position(classes, category), 0)
                 ELSE coalesce(len(list_filter(cuts, lambda cut: cut < number)), 0) END AS bin
        FROM cells JOIN model_inputs USING (feature) LEFT JOIN deciles USING (feature)
    ) GROUP BY period, feature, bin
), compared AS (
    SELECT period, feature, size, greatest(own.share, 0.0001) AS q, greatest(base.share, 0.0001) AS p
    FROM (SELECT DISTINCT period, feature, n AS size FROM shares WHERE period <> 'base')
    JOIN (SELECT DISTINCT feature, bin FROM shares) USING (feature)
    LEFT JOIN shares own USING (period, feature, bin)
    LEFT JOIN (SELECT feature, bin, share FROM shares WHERE period = 'base') base USING (feature, bin)
)
SELECT period AS request_quarter, feature, size::BIGINT AS requests,
    CASE WHEN EXISTS (FROM customers) THEN sum((q - p) * ln(q / p)) END AS psi
FROM compared GROUP BY period, feature, size
"""
