"""Exceptions raised when a job's input is missing or invalid."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class KeeplineError(Exception):
    """Base class for errors with a user-facing message."""


class MissingInputError(KeeplineError, FileNotFoundError):
    """A table, directory or model artifact was not found at the given path."""


class InvalidInputError(KeeplineError, ValueError):
    """The input exists, but has the wrong columns, types or size."""


def require_columns(df: DataFrame, columns: Iterable[str], input_name: str) -> None:
    """Raise ``InvalidInputError`` if any ``columns`` are missing from ``df``, listing all that are."""
    existing = set(df.columns)
    missing = [name for name in columns if name not in existing]
    if missing:
        raise InvalidInputError(
            f"Columns missing from {input_name}: {', '.join(missing)}"
        )
