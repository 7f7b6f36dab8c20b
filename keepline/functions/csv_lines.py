"""Strict validation and parsing of CSV lines from a customer export.

``from_csv`` accepts stray quotes and numbers such as ``1e3``, and does not report why it rejected a line.
Quarantining needs strict checks and a rejection reason, so lines are matched against regexes built from the
raw schema. All quantifiers are possessive, which keeps matching linear in the length of the line.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, regexp_extract_all, split, when

from keepline.schema import RECORD_TYPES

OK = "ok"

_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_UNQUOTED_FIELD_PATTERN = '[^",]*+'
_INT_PATTERN = "-?[0-9]{1,9}+"
_DOUBLE_PATTERN = _INT_PATTERN + r"(?:\.[0-9]++)?+"
_FIELD_PATTERN_BY_TYPE = {
    "string": f'(?:"{_QUOTED_CONTENT_PATTERN}"|{_UNQUOTED_FIELD_PATTERN})',
    "int": f'(?:{_INT_PATTERN}|"(?:{_INT_PATTERN})?+")?+',
    "double": f'(?:{_DOUBLE_PATTERN}|"(?:{_DOUBLE_PATTERN})?+")?+',
}
_TYPED_LINE_PATTERN = (
    r"\A"
    + ",".join(_FIELD_PATTERN_BY_TYPE[dtype] for dtype in RECORD_TYPES.values())
    + r"\z"
)
_LINE_SHAPE_PATTERN = (
    r"\A" + ",".join([_FIELD_PATTERN_BY_TYPE["string"]] * len(RECORD_TYPES)) + r"\z"
)
_FIELD_CONTENT_PATTERN = (
    f'"?+((?<="){_QUOTED_CONTENT_PATTERN}|{_UNQUOTED_FIELD_PATTERN})"?+,'
)


def line_status(line: Column) -> Column:
    """Return ``ok`` or the line's first validation error: ``bad_shape``, ``bad_number`` or ``no_key``."""
    is_key_missing = line.startswith(",") | line.startswith('"",')
    return (
        when(
            line.rlike(_TYPED_LINE_PATTERN),
            when(is_key_missing, "no_key").otherwise(OK),
        )
        .when(line.rlike(_LINE_SHAPE_PATTERN), "bad_number")
        .otherwise("bad_shape")
    )


def split_fields(line: Column) -> Column:
    """Split a well-formed line into fields and strip enclosing quotes. Most lines need only a plain split."""
    regex_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_FIELD_CONTENT_PATTERN), 1
    )
    return when(line.contains('"'), regex_fields).otherwise(split(line, ","))


def cast_fields(fields_col: str) -> dict[str, Column]:
    """Convert the array column from ``split_fields`` to typed record columns. Empty fields become null."""
    columns = {}
    for index, (name, dtype) in enumerate(RECORD_TYPES.items()):
        raw_expr = f"nullif(get({fields_col}, {index}), '')"
        typed_expr = (
            f"""replace({raw_expr}, '""', '"')"""
            if dtype == "string"
            else f"try_cast({raw_expr} AS {dtype})"
        )
        columns[name] = expr(typed_expr)
    return columns
