"""Data quality checks between pipeline stages. Failed checks are returned as rows rather than raised."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, isnull, lit, struct
from pyspark.sql.types import NumericType

from keepline.errors import InvalidInputError, require_columns
from keepline.functions.values import nan_as_null, quoted
from keepline.operators.rows import aggregate_to_rows
from keepline.schema import (
    CLEAN_TYPES,
    FEE,
    KEY,
    LABEL,
    QUOTA,
    SCALED_COLUMNS,
    UNLIMITED,
)

# Maximum difference of a standardised column's mean from 0 and of its standard deviation from 1.
SCALING_TOLERANCE = 1e-6


def require_clean_schema(clean_df: DataFrame) -> None:
    """Raise an error if any column of the clean table is missing or has the wrong data type."""
    require_columns(clean_df, CLEAN_TYPES, "the clean table")
    actual = dict(clean_df.dtypes)
    errors = [
        f"{name} is {actual[name]}, not {dtype}"
        for name, dtype in CLEAN_TYPES.items()
        if actual[name] != dtype
    ]
    if errors:
        raise InvalidInputError(f"Wrong types in the clean table: {'; '.join(errors)}")


def validate_clean_table(clean_df: DataFrame, upper_fee: float | None) -> DataFrame:
    """Count the violations of each clean table constraint, returning ``check_name, observed, passed``."""
    require_clean_schema(clean_df)
    violations = {
        "no_missing": expr(
            "sum(" + " + ".join(f"int({name} IS NULL)" for name in CLEAN_TYPES) + ")"
        ),
        "unique_key": expr("count(*) - 1"),
        "quota_numeric": expr(f"count_if({QUOTA} IS NULL)"),
        "unlimited_flag": expr(f"count_if(({UNLIMITED} IN (0, 1)) IS NOT TRUE)"),
        "fee_capped": count_if(col(FEE) > upper_fee),
        "label_binary": expr(f"count_if(({LABEL} IN (0, 1)) IS NOT TRUE)"),
    }
    counts_by_key = clean_df.groupBy(KEY).agg(
        *[count.alias(name) for name, count in violations.items()]
    )
    checks = [
        expr(f"struct('{name}' AS check_name, coalesce(sum({name}), 0) AS observed)")
        for name in violations
    ]
    return aggregate_to_rows(counts_by_key, checks).selectExpr(
        "*", "observed = 0 AS passed"
    )


def validate_feature_table(
    features: DataFrame, scaled_columns: Sequence[str] = SCALED_COLUMNS
) -> DataFrame:
    """Check that each non-key column is numeric, has no missing values and is standardised where required."""
    checks = []
    for field in features.drop(KEY).schema:
        is_numeric = isinstance(field.dataType, NumericType)
        column = quoted(field.name)
        is_standardised = "boolean(NULL)"
        if field.name in scaled_columns:
            scaling_error = (
                f"greatest(abs(avg({column})), abs(stddev_pop({column}) - 1))"
            )
            is_standardised = (
                f"coalesce({scaling_error} <= {SCALING_TOLERANCE}D, false)"
                if is_numeric
                else "false"
            )
        checks.append(
            struct(
                lit(field.name).alias("column_name"),
                expr(f"{is_numeric} AS is_numeric"),
                count_if(
                    isnull(nan_as_null(field.name, field.dataType.simpleString()))
                ).alias("missing"),
                expr(f"{is_standardised} AS is_standardised"),
            )
        )
    results = aggregate_to_rows(features, checks)
    return results.selectExpr(
        "*", "is_numeric AND missing = 0 AND is_standardised IS NOT FALSE AS passed"
    )
