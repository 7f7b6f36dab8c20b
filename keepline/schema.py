"""Column names, data types and column groups.

The telecom operator's exports use Indonesian column names. The constants provide English aliases.
"""

from collections.abc import Mapping

KEY = "customer_id"
SEQUENCE = "ingest_seq"
LABEL = "churn"
REQUEST = "request_id"

GENDER = "gender"
AGE = "usia"
CITY = "kota"
TENURE = "tenure_bulan"
PLAN = "paket"
NETWORK = "jenis_jaringan"
QUOTA = "kuota_gb"
FORM_QUOTA = "kuota"
FEE = "biaya_bulanan"
BUNDLE = "punya_streaming_bundle"
WALLET = "punya_ewallet_linked"
PAYMENT = "metode_bayar"
COMPLAINTS = "jumlah_komplain_6bln"
SATISFACTION = "skor_kepuasan_csat"
UPGRADED = "pernah_upgrade_paket"
USAGE = "total_pemakaian_data_gb"
LOGINS = "frekuensi_login_app"

UNLIMITED = "is_unlimited"
TENURE_GROUP = "tenure_group"
USAGE_PER_COST = "usage_per_cost"
COMPLAINT_FLAG = "high_complain_flag"
SATISFACTION_FLAG = "low_csat_flag"
ENGAGEMENT = "engagement_score"

SCORE = "score"
OUTCOME = "actual_churn"
PROBABILITY = "churn_probability"
SEGMENT = "risk_segment"

PROFILE_TYPES = {
    GENDER: "string",
    AGE: "int",
    CITY: "string",
    TENURE: "int",
    PLAN: "string",
    NETWORK: "string",
    QUOTA: "string",
    FEE: "double",
    BUNDLE: "string",
    WALLET: "string",
    PAYMENT: "string",
    COMPLAINTS: "int",
    SATISFACTION: "double",
    UPGRADED: "string",
    USAGE: "double",
    LOGINS: "int",
}
RECORD_TYPES = {KEY: "string", **PROFILE_TYPES, LABEL: "int"}
RAW_TYPES = {SEQUENCE: "bigint", **RECORD_TYPES}
CLEAN_TYPES = {**RECORD_TYPES, QUOTA: "int", SATISFACTION: "int", UNLIMITED: "int"}
FORM_TYPES = {
    FORM_QUOTA if name == QUOTA else name: dtype
    for name, dtype in {**PROFILE_TYPES, SATISFACTION: "int"}.items()
}
REQUEST_TYPES = {
    REQUEST: "bigint",
    KEY: "string",
    "requested_at": "timestamp",
    "received_at": "timestamp",
    **FORM_TYPES,
}
LINE_TYPES = {
    "line_id": "bigint",
    "file_name": "string",
    "line_no": "int",
    "line_text": "string",
}

PROFILE_COLUMNS = tuple(PROFILE_TYPES)
CLEAN_COLUMNS = tuple(CLEAN_TYPES)
DERIVED_FEATURES = (
    TENURE_GROUP,
    USAGE_PER_COST,
    COMPLAINT_FLAG,
    SATISFACTION_FLAG,
    ENGAGEMENT,
)
FEATURES = (*PROFILE_COLUMNS, UNLIMITED, *DERIVED_FEATURES)

CATEGORICAL_COLUMNS = (GENDER, CITY, PLAN, NETWORK, PAYMENT, BUNDLE, WALLET, UPGRADED)
ENCODED_COLUMNS = (*CATEGORICAL_COLUMNS, TENURE_GROUP)
SCALED_COLUMNS = (AGE, TENURE, FEE, USAGE, LOGINS, ENGAGEMENT, USAGE_PER_COST)
KEY_MEASURES = (TENURE, FEE, COMPLAINTS, SATISFACTION, USAGE, LOGINS)
RAW_MEASURES = (AGE, *KEY_MEASURES)
CLEAN_NUMERIC_COLUMNS = tuple(
    name for name, dtype in CLEAN_TYPES.items() if dtype != "string"
)


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
