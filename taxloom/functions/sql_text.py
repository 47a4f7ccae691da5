"""Helpers for building Spark SQL literals."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quoted_array(values: Iterable[str]) -> str:
    """Return the values as a SQL array of string literals."""
    return f"array({', '.join(map(quoted, values))})"


def string_array_column(values: Iterable[str]) -> Column:
    """Return the values as a literal string array column."""
    return F.expr(quoted_array(values))
