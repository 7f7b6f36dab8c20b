"""Expressions for missing values, bounds, dates and deterministic pseudo-random values."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    create_map,
    date_from_unix_date,
    expr,
    floor,
    from_json,
    lit,
    shiftrightunsigned,
    try_element_at,
    unix_seconds,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

IQR_MULTIPLIER = 1.5


def quoted(name: str) -> str:
    """Quote a column name for use inside a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def finite_or_null(name: str) -> Column:
    """Cast the column to double, replacing NaN and infinities with null."""
    value = f"double({quoted(name)})"
    return expr(f"IF(abs({value}) < double('Infinity'), {value}, NULL)")


def nan_as_null(name: str, dtype: str) -> Column:
    """Replace NaN with null. Spark would otherwise sort NaN above every number."""
    value = quoted(name)
    return expr(
        f"IF(isnan({value}), NULL, {value})" if dtype in ("double", "float") else value
    )


def clip(value: Column, lower: float | None, upper: float | None) -> Column:
    """Clip a value to the bounds. Unlike ``greatest`` and ``least``, this preserves nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def iqr_bounds(floor_at_zero: bool = False) -> dict[str, Column]:
    """Compute the IQR outlier bounds ``lower_bound`` and ``upper_bound`` from columns ``q1`` and ``q3``."""
    lower = f"q1 - {IQR_MULTIPLIER}D * (q3 - q1)"
    return {
        "lower_bound": expr(
            f"IF({lower} < 0, 0D, {lower})" if floor_at_zero else lower
        ),
        "upper_bound": expr(f"q3 + {IQR_MULTIPLIER}D * (q3 - q1)"),
    }


def percentage(numerator: str, denominator: str) -> Column:
    """Return one SQL expression as a percentage of another, or null if the denominator is zero."""
    return expr(f"try_divide(100D * ({numerator}), {denominator})")


def ratio_or_zero(numerator: str, denominator: str) -> Column:
    """Return the ratio of two SQL expressions, or zero if the denominator is zero."""
    return expr(f"coalesce(try_divide(double({numerator}), {denominator}), 0D)")


def constant(value: object, dtype: str) -> Column:
    """Convert nested lists and dictionaries to a single literal of SQL type ``dtype``."""
    return parse_json_literal(json.dumps(value), dtype)


def parse_json_literal(text: str, dtype: DataType | str) -> Column:
    """Parse JSON into a literal. Uses FAILFAST because by default Spark silently turns malformed JSON into null."""
    return from_json(lit(text), dtype, {"mode": "FAILFAST"})


def translate(name: str, mapping: Mapping[str, int | float | str]) -> Column:
    """Look up a string column's value in ``mapping``, returning null for unmapped values."""
    if not mapping:
        return lit(None)
    return try_element_at(
        create_map(*[lit(item) for entry in mapping.items() for item in entry]), name
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def seeded_hash(key: str, seed: int, salt: str) -> Column:
    """Return a pseudo-random long for each key.

    Unlike ``rand``, it is deterministic across retries and repartitioning. Different salts give
    independent values.
    """
    return xxhash64(lit(f"{salt}:{seed}"), key)


def seeded_uniform(key: str, seed: int, salt: str) -> Column:
    """Return a pseudo-random double in the open interval (0, 1) for each key."""
    return (shiftrightunsigned(seeded_hash(key, seed, salt), 12) + 0.5) / float(2**52)
