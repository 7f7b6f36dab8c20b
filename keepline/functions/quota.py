"""Parsing of the data quota, which is a string in both exports and forms."""

from pyspark.sql import Column
from pyspark.sql.functions import col, regexp_extract, when

from keepline.schema import FORM_QUOTA, QUOTA, UNLIMITED

# The label for an unlimited plan and its sentinel value in gigabytes.
UNLIMITED_TEXT = "Unlimited"
UNLIMITED_GB = 999

_EXPORT_NUMBER_PATTERN = r"\A *(-?[0-9]+(?:\.[0-9]+)?) *\z"
_FORM_NUMBER_PATTERN = r"\A *([0-9]{1,9})(?: |\z)"


def parse_export_quota() -> dict[str, Column]:
    """Parse an exported quota such as ``25`` or ``7.5`` into integer gigabytes and an unlimited flag.

    Unparseable values yield a null quota. A literal 999 in an export also means unlimited.
    """
    gigabytes = _parse_gigabytes(QUOTA, _EXPORT_NUMBER_PATTERN)
    return {
        QUOTA: gigabytes.try_cast("int"),
        UNLIMITED: gigabytes.eqNullSafe(UNLIMITED_GB).cast("int"),
    }


def parse_form_quota() -> dict[str, Column]:
    """Parse a form value such as ``25 GB`` into integer gigabytes and an unlimited flag."""
    return {
        QUOTA: _parse_gigabytes(FORM_QUOTA, _FORM_NUMBER_PATTERN).cast("int"),
        UNLIMITED: col(FORM_QUOTA).eqNullSafe(UNLIMITED_TEXT).cast("int"),
    }


def _parse_gigabytes(name: str, pattern: str) -> Column:
    number = regexp_extract(name, pattern, 1).try_cast("double")
    return when(col(name) == UNLIMITED_TEXT, float(UNLIMITED_GB)).otherwise(number)
