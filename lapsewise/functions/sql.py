"""Helpers for rendering identifiers, literals and window clauses as Spark SQL."""

import datetime as dt
from collections.abc import Iterable, Sequence

FULL_PARTITION_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def quoted(name: str) -> str:
    """Backtick-quote a column name for safe use in an expression."""
    return "`" + name.replace("`", "``") + "`"


def quote_columns(names: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(quoted, names))


def literal(value: object) -> str:
    """Render a Python value as a SQL literal. Floats keep full precision, and sequences become arrays."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value)
        case float():
            return f"double('{float(value)!r}')"
        case str():
            return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        case dt.datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
        case dt.date():
            return f"DATE '{value.isoformat()}'"
        case list() | tuple() | range():
            return f"array({', '.join(map(literal, value))})"
    raise TypeError(f"No SQL literal for {type(value).__name__}")


def typed_literal(value: object, data_type: str) -> str:
    """Render a literal cast to `data_type`, so that it is typed even when null."""
    return f"CAST({literal(value)} AS {data_type})"


def over(partition_by: Sequence[str], order_by: str = "", frame: str = "") -> str:
    """Build the OVER clause of a window function."""
    parts = [
        f"PARTITION BY {quote_columns(partition_by)}" if partition_by else "",
        f"ORDER BY {order_by}" if order_by else "",
        frame,
    ]
    return f"OVER ({' '.join(filter(None, parts))})"
