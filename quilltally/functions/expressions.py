"""Helpers for building Spark SQL expressions."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

Constant = str | int | date | datetime


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert ``name="expression"`` pairs to columns for ``select``, ``groupBy`` or ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def literal(value: Constant) -> str:
    """Format a value as a SQL literal. Datetimes are independent of the session time zone."""
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def is_in(expression: str, values: Iterable[Constant]) -> str:
    return f"{expression} IN ({', '.join(map(literal, values))})"


def map_values(expression: str, mapping: Mapping[Constant, Constant]) -> str:
    """Build a CASE expression that looks up a value in ``mapping``. Unmapped values become null."""
    when_clauses = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in mapping.items()
    )
    return f"CASE {expression} {when_clauses} END"


def all_not_null(*columns: str) -> str:
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def value_if(condition: str, expression: str) -> str:
    """Return ``expression`` where ``condition`` is true, else null (which aggregates ignore)."""
    return f"IF({condition}, {expression}, NULL)"


def total(expression: str) -> str:
    """Build a sum that returns 0 instead of null for empty or all-null input."""
    return f"coalesce(sum({expression}), 0)"
