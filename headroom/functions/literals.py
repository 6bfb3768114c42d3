"""Format Python values as Spark SQL literals."""

from collections.abc import Iterable
from datetime import date, datetime


def literal(value: str | float | date | datetime) -> str:
    """Format `value` as a SQL literal. Floats become doubles, never decimals; strings are escaped."""
    if isinstance(value, datetime):
        return f"TIMESTAMP '{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"{float(value)!r}D"


def is_in(column: str, values: Iterable[str]) -> str:
    return f"{column} IN ({', '.join(map(literal, values))})"
