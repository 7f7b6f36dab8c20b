"""Validation rules for the scoring form."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from keepline import schema

# Inclusive (min, max) range for each numeric field.
VALID_RANGES = {
    schema.AGE: (18, 65),
    schema.TENURE: (0, 72),
    schema.FEE: (10, 500),
    schema.COMPLAINTS: (0, 10),
    schema.SATISFACTION: (1, 5),
    schema.USAGE: (0, 300),
    schema.LOGINS: (0, 30),
}

# Allowed values for each categorical field.
ALLOWED_VALUES = {
    schema.GENDER: ("Male", "Female"),
    schema.CITY: (
        "Jakarta",
        "Surabaya",
        "Bandung",
        "Medan",
        "Semarang",
        "Makassar",
        "Yogyakarta",
        "Lainnya",
    ),
    schema.PLAN: ("Prabayar", "Pascabayar", "Hybrid"),
    schema.NETWORK: ("4G", "5G", "Fiber"),
    schema.FORM_QUOTA: ("5 GB", "10 GB", "25 GB", "50 GB", "100 GB", "Unlimited"),
    schema.BUNDLE: ("Yes", "No"),
    schema.WALLET: ("Yes", "No"),
    schema.PAYMENT: ("E-Wallet", "Transfer Bank", "Auto-debit", "Kartu Kredit"),
    schema.UPGRADED: ("Yes", "No"),
}


def violations() -> Column:
    """Return the comma-separated names of fields that fail validation, in form order.

    Null and NaN are always invalid. A valid form yields an empty string.
    """
    violation_exprs = ", ".join(
        f"IF({_is_allowed(name)}, NULL, '{name}')" for name in schema.FORM_TYPES
    )
    return expr(f"concat_ws(',', {violation_exprs})")


def _is_allowed(name: str) -> str:
    if name in VALID_RANGES:
        min_value, max_value = VALID_RANGES[name]
        return f"{name} >= {min_value} AND {name} <= {max_value}"
    options = ", ".join(f"'{option}'" for option in ALLOWED_VALUES[name])
    return f"{name} IN ({options})"
