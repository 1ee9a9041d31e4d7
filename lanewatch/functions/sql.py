"""Helpers that render Python values and column lists as SQL."""

import datetime as dt
from collections.abc import Iterable


def literal(value: str | float | dt.date | None) -> str:
    """Render ``value`` as a SQL literal. Floats keep full precision; timestamps have no time zone."""
    match value:
        case None:
            return "NULL"
        case str():
            return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        case float():
            return f"double('{float(value)!r}')"
        case dt.datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
        case dt.date():
            return f"DATE '{value.isoformat()}'"
        case _:
            return f"{value:d}L"


def comma_separated(expressions: Iterable[str]) -> str:
    """Join the expressions with commas."""
    return ", ".join(expressions)


def struct(expressions: Iterable[str]) -> str:
    """Build a struct of the expressions, which sorts by its fields in order."""
    return f"struct({comma_separated(expressions)})"


def nulls_last(*columns: str) -> list[str]:
    """Return ascending sort keys that order each column's nulls last."""
    return [key for column in columns for key in (f"isnull({column})", column)]


def concat_matching_names(conditions: dict[str, str], separator: str = ",") -> str:
    """Join the names whose condition is true with ``separator``; an empty string if none match."""
    names = (
        f"IF({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"concat_ws({literal(separator)}, {comma_separated(names)})"
