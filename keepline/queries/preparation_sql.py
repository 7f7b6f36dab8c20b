"""DuckDB SQL equivalents of the ``preparation`` queries, run against views named after the tables."""

DEDUPLICATED_RECORDS = """
SELECT * FROM subscribers WHERE ingest_seq IN (SELECT min(ingest_seq) FROM subscribers GROUP BY customer_id)
"""

CLEANING_STEPS = rf"""
WITH parsed AS (
    SELECT *,
        CASE WHEN kuota_gb = 'Unlimited' THEN 999
             WHEN regexp_full_match(kuota_gb, ' *-?[0-9]+(\.[0-9]+)? *') THEN TRY_CAST(trim(kuota_gb) AS DOUBLE)
        END AS quota,
        CASE WHEN isfinite(skor_kepuasan_csat) THEN skor_kepuasan_csat END AS csat,
        CASE WHEN isfinite(total_pemakaian_data_gb) THEN total_pemakaian_data_gb END AS used,
        CASE WHEN isfinite(biaya_bulanan) THEN biaya_bulanan END AS fee
    FROM ({DEDUPLICATED_RECORDS})
), by_plan AS (
    SELECT *,
        coalesce(csat, CASE WHEN paket IS NOT NULL THEN median(csat) OVER (PARTITION BY paket) END) AS plan_csat,
        quantile_cont(fee, 0.25) OVER () AS q1,
        quantile_cont(fee, 0.75) OVER () AS q3
    FROM parsed
)
SELECT *,
    TRY_CAST(trunc(quota) AS INTEGER) AS clean_quota,
    TRY_CAST(trunc(coalesce(plan_csat, median(plan_csat) OVER ())) AS INTEGER) AS clean_csat,
    coalesce(used, median(used) OVER ()) AS clean_used,
    CASE WHEN q1 IS NOT NULL THEN greatest(0, q1 - 1.5 * (q3 - q1)) END AS floored_fence,
    least(floored_fence, q3 + 1.5 * (q3 - q1)) AS lower_bound,
    greatest(floored_fence, q3 + 1.5 * (q3 - q1)) AS upper_bound
FROM by_plan
"""

CLEAN_SUBSCRIBERS = f"""
SELECT customer_id, gender, usia, kota, tenure_bulan, paket, jenis_jaringan, clean_quota AS kuota_gb,
    CASE WHEN fee < lower_bound THEN lower_bound WHEN fee > upper_bound THEN upper_bound ELSE fee END AS biaya_bulanan,
    punya_streaming_bundle, punya_ewallet_linked, metode_bayar, jumlah_komplain_6bln,
    clean_csat AS skor_kepuasan_csat, pernah_upgrade_paket, clean_used AS total_pemakaian_data_gb,
    frekuensi_login_app, churn, CASE WHEN quota = 999 THEN 1 ELSE 0 END AS is_unlimited
FROM ({CLEANING_STEPS})
"""

NULL_CELL_COUNT = f"""
SELECT sum(nulls)::BIGINT FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM ({CLEAN_SUBSCRIBERS})) ON COLUMNS(*) INTO NAME name VALUE nulls
)
"""

CLEANING_AUDIT = f"""
SELECT (SELECT count(*) FROM subscribers) AS rows_before,
    count(*) AS rows_after,
    (SELECT count(*) FROM subscribers) - count(*) AS duplicates_removed,
    100 * avg(CASE WHEN quota = 999 THEN 1 ELSE 0 END) AS unlimited_pct,
    count(kuota_gb) - count(clean_quota) AS quota_unreadable,
    count(clean_csat) FILTER (csat IS NULL) AS csat_imputed,
    count(clean_used) FILTER (used IS NULL) AS usage_imputed,
    ({NULL_CELL_COUNT}) AS nulls_left,
    min(lower_bound) AS lower_bound,
    min(upper_bound) AS upper_bound,
    count(*) FILTER (fee < lower_bound OR fee > upper_bound) AS fees_capped
FROM ({CLEANING_STEPS})
"""

CLEANING_CHANGES = f"""
WITH steps AS ({CLEANING_STEPS})
SELECT customer_id, 'quota_unreadable' AS change, kuota_gb AS raw_quota, NULL::DOUBLE AS raw_fee,
    NULL::DOUBLE AS clean_value
FROM steps WHERE kuota_gb IS NOT NULL AND clean_quota IS NULL
UNION ALL
SELECT customer_id, 'csat_imputed', NULL, NULL, clean_csat FROM steps WHERE csat IS NULL AND clean_csat IS NOT NULL
UNION ALL
SELECT customer_id, 'usage_imputed', NULL, NULL, clean_used FROM steps WHERE used IS NULL AND clean_used IS NOT NULL
UNION ALL
SELECT customer_id, 'fees_capped', NULL, fee, if(fee < lower_bound, lower_bound, upper_bound)
FROM steps WHERE fee < lower_bound OR fee > upper_bound
"""

VALIDATE_CLEAN = f"""
WITH clean AS ({CLEAN_SUBSCRIBERS}), checks (check_name, observed) AS (
    SELECT 'no_missing', ({NULL_CELL_COUNT})
    UNION ALL SELECT 'unique_key', count(*) - count(DISTINCT customer_id) FROM clean
    UNION ALL SELECT 'quota_numeric', count(*) FROM clean WHERE kuota_gb IS NULL
    UNION ALL SELECT 'unlimited_flag', count(*) FROM clean WHERE coalesce(is_unlimited, -1) NOT IN (0, 1)
    UNION ALL SELECT 'label_binary', count(*) FROM clean WHERE coalesce(churn, -1) NOT IN (0, 1)
    UNION ALL SELECT 'fee_capped', count(*) FROM clean
        WHERE biaya_bulanan > (SELECT min(upper_bound) FROM ({CLEANING_STEPS}))
)
SELECT check_name, observed, observed = 0 AS passed FROM checks
"""

INGEST_EXPORT_FILES = r"""
WITH shaped AS (
    SELECT line_id,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){18}') AS well_shaped,
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda f: nullif(CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END, '')
        ) AS f
    FROM export_lines WHERE line_no <> 1 AND line_text <> ''
), judged AS (
    SELECT line_id, f,
        CASE WHEN NOT well_shaped THEN 'bad_shape'
             WHEN len(list_filter([f[3], f[5], f[13], f[17], f[18]],
                                  lambda x: NOT regexp_full_match(x, '-?[0-9]{1,9}'))) > 0 THEN 'bad_number'
             WHEN len(list_filter([f[9], f[14], f[16]],
                                  lambda x: NOT regexp_full_match(x, '-?[0-9]{1,9}(\.[0-9]+)?'))) > 0 THEN 'bad_number'
             WHEN f[1] IS NULL THEN 'no_key'
             ELSE 'ok'
        END AS status
    FROM shaped
)
SELECT line_id, status, f[1] AS customer_id, f[2] AS gender, f[3]::INTEGER AS usia, f[4] AS kota,
    f[5]::INTEGER AS tenure_bulan, f[6] AS paket, f[7] AS jenis_jaringan, f[8] AS kuota_gb,
    f[9]::DOUBLE AS biaya_bulanan, f[10] AS punya_streaming_bundle, f[11] AS punya_ewallet_linked,
    f[12] AS metode_bayar, f[13]::INTEGER AS jumlah_komplain_6bln, f[14]::DOUBLE AS skor_kepuasan_csat,
    f[15] AS pernah_upgrade_paket, f[16]::DOUBLE AS total_pemakaian_data_gb,
    f[17]::INTEGER AS frekuensi_login_app, f[18]::INTEGER AS churn
FROM (SELECT line_id, status, CASE WHEN status = 'ok' THEN f END AS f FROM judged)
"""

FIRST_EXPORT_RECORDS = f"""
SELECT * EXCLUDE (line_id, status), line_id, count(*) OVER (PARTITION BY customer_id) AS deliveries
FROM ({INGEST_EXPORT_FILES}) WHERE status = 'ok'
QUALIFY line_id = min(line_id) OVER (PARTITION BY customer_id)
"""

MERGE_NEW_EXPORTS = f"""
SELECT * EXCLUDE (ingest_seq) REPLACE (
        if(isnan(biaya_bulanan), NULL, biaya_bulanan) AS biaya_bulanan,
        if(isnan(skor_kepuasan_csat), NULL, skor_kepuasan_csat) AS skor_kepuasan_csat,
        if(isnan(total_pemakaian_data_gb), NULL, total_pemakaian_data_gb) AS total_pemakaian_data_gb
    ), 'stored' AS origin
FROM ({DEDUPLICATED_RECORDS})
UNION ALL
SELECT * EXCLUDE (line_id, deliveries), 'export' FROM ({FIRST_EXPORT_RECORDS})
WHERE customer_id NOT IN (SELECT customer_id FROM subscribers)
"""

CSV_ROUND_TRIP = """
SELECT ingest_seq, nullif(customer_id, '') AS customer_id, nullif(gender, '') AS gender, usia,
    nullif(kota, '') AS kota, tenure_bulan, nullif(paket, '') AS paket,
    nullif(jenis_jaringan, '') AS jenis_jaringan, nullif(kuota_gb, '') AS kuota_gb,
    if(isnan(biaya_bulanan), NULL, biaya_bulanan) AS biaya_bulanan,
    nullif(punya_streaming_bundle, '') AS punya_streaming_bundle,
    nullif(punya_ewallet_linked, '') AS punya_ewallet_linked, nullif(metode_bayar, '') AS metode_bayar,
    jumlah_komplain_6bln, if(isnan(skor_kepuasan_csat), NULL, skor_kepuasan_csat) AS skor_kepuasan_csat,
    nullif(pernah_upgrade_paket, '') AS pernah_upgrade_paket,
    if(isnan(total_pemakaian_data_gb), NULL, total_pemakaian_data_gb) AS total_pemakaian_data_gb,
    frekuensi_login_app, churn
FROM subscribers
"""
