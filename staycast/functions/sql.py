"""Quoting and escaping of identifiers and literals in Spark SQL expressions."""

import json
import math
from collections.abc import Iterable, Sequence

# Escape `$` so that data values never trigger `${variable}` substitution.
_TEXT_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quote(name: str) -> str:
    """Quote a column name, which may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> str:
    """Quote column names and join them with commas."""
    return ", ".join(map(quote, names))


def partition_by(names: Sequence[str]) -> str:
    """Build a window's `PARTITION BY` clause, or return an empty string if `names` is empty."""
    return f"PARTITION BY {quote_all(names)}" if names else ""


def literal(value: str | float | None) -> str:
    """Format a value as a SQL literal, preserving full float precision."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_TEXT_ESCAPES)}'"
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    return f"({value})"


def literals(values: Iterable[str | float | None]) -> str:
    """Format values as comma-separated SQL literals."""
    return ", ".join(map(literal, values))


def text_array(values: Iterable[str]) -> str:
    """Build an array literal that is typed as `array<string>` even when empty."""
    return f"CAST(array({literals(values)}) AS array<string>)"


def constant_array(values: Iterable[str | int], element_type: str) -> str:
    """Build a constant array that is a single node in the query plan, regardless of its length."""
    return f"from_json({literal(json.dumps(list(values)))}, 'array<{element_type}>')"
