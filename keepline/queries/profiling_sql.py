"""DuckDB SQL equivalents of the ``profiling`` queries, run against views named after the tables."""

from collections.abc import Iterable

from keepline.schema import CATEGORICAL_COLUMNS, RAW_MEASURES, RECORD_TYPES


def union_per_column(columns: Iterable[str], template: str) -> str:
    """Substitute each column for ``{c}`` in ``template`` and combine the queries with UNION ALL."""
    return "\nUNION ALL ".join(f"({template.replace('{c}', name)})" for name in columns)


def round_half_even_sql(numerator: str, denominator: str, decimals: int) -> str:
    """Build SQL that divides two integers and rounds half to even. Scaling before dividing keeps ties exact."""
    scale = 10**decimals
    return f"round_even(({numerator})::DOUBLE * {scale} / nullif({denominator}, 0), 0) / {scale}"


_NON_NULL_COUNTS = union_per_column(
    RECORD_TYPES,
    """SELECT '{c}' AS column_name, count(*) AS row_count,
        count({c}) FILTER (typeof({c}) <> 'DOUBLE' OR NOT isnan(TRY_CAST({c} AS DOUBLE))) AS filled
    FROM subscribers""",
)

TABLE_PROFILE = f"""
SELECT column_name, (ordinal_position - 1)::INTEGER AS ordinal,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE 'double' END AS data_type,
    row_count, 18 AS column_count, filled
FROM ({_NON_NULL_COUNTS}) JOIN information_schema.columns USING (column_name) WHERE table_name = 'subscribers'
"""

MISSING_REPORT = f"""
SELECT column_name, row_count - filled AS missing,
    {round_half_even_sql("100 * (row_count - filled)", "row_count", 2)} AS missing_pct
FROM ({_NON_NULL_COUNTS}) WHERE filled < row_count
"""

DESCRIBE_NUMERIC = union_per_column(
    [*RAW_MEASURES, "churn"],
    """SELECT '{c}' AS column_name, count(*) AS n, avg(x) AS mean_value, stddev_samp(x) AS std_dev,
        min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2,
        quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM (SELECT {c}::DOUBLE AS x FROM subscribers) WHERE isfinite(x)""",
)

DESCRIBE_CATEGORICAL = union_per_column(
    ["customer_id", "kuota_gb", *CATEGORICAL_COLUMNS],
    """SELECT '{c}' AS column_name, coalesce(sum(k), 0)::BIGINT AS n, count(*) AS n_distinct,
        first(x ORDER BY k DESC, x) AS top_value, max(k) AS top_count
    FROM (SELECT {c} AS x, count(*) AS k FROM subscribers WHERE {c} IS NOT NULL GROUP BY x)""",
)

DISTINCT_VALUES = union_per_column(
    ["kuota_gb", *CATEGORICAL_COLUMNS],
    """SELECT '{c}' AS column_name, {c} AS category, count(*) AS row_count,
        (SELECT count(DISTINCT {c}) FROM subscribers) AS n_distinct
    FROM subscribers GROUP BY {c}""",
)

DUPLICATE_COUNT = """
SELECT count(*) AS row_count, count(DISTINCT customer_id) AS distinct_ids,
    count(*) - count(DISTINCT customer_id) AS extra_rows,
    (SELECT count(*) FROM (SELECT 1 FROM subscribers GROUP BY customer_id HAVING count(*) > 1)) AS repeated_ids
FROM subscribers
"""

DUPLICATE_ROWS = """
SELECT ingest_seq, customer_id, dense_rank() OVER (ORDER BY first_seq) AS id_rank,
    row_number() OVER (PARTITION BY customer_id ORDER BY ingest_seq) AS copy_no, gender, usia, kota, tenure_bulan
FROM (
    SELECT *, min(ingest_seq) OVER (PARTITION BY customer_id) AS first_seq FROM subscribers
    QUALIFY count(*) OVER (PARTITION BY customer_id) > 1
)
"""

OUTLIER_REPORT = """
WITH fees AS (SELECT biaya_bulanan AS fee FROM subscribers WHERE isfinite(biaya_bulanan)),
quartiles AS (SELECT quantile_cont(fee, 0.25) AS q1, quantile_cont(fee, 0.75) AS q3, max(fee) AS max_fee FROM fees),
bounds AS (
    SELECT *, q3 - q1 AS iqr, q3 + 1.5 * (q3 - q1) AS upper_bound,
        CASE WHEN q1 IS NOT NULL THEN greatest(0, q1 - 1.5 * (q3 - q1)) END AS lower_bound
    FROM quartiles
), counted AS (
    SELECT *, (SELECT count(*) FROM fees WHERE fee < lower_bound OR fee > upper_bound) AS outliers FROM bounds
)
SELECT q1, q3, iqr, lower_bound, upper_bound, outliers,
    CASE WHEN q1 IS NOT NULL THEN 100 * outliers / (SELECT count(*) FROM subscribers) END AS outlier_pct, max_fee
FROM counted
"""
