"""Parsers for numbers, flags and ids stored as strings. Invalid input returns null instead of raising an error."""

from staycast.functions.sql import literal

DIGITS = "[0-9]+"
AMOUNT = rf"{DIGITS}(?:\.{DIGITS})?"
INTEGER = f"[+-]?{DIGITS}"
DECIMAL = f"[+-]?{AMOUNT}"
NUMBER = f"{DECIMAL}(?:[eE]{INTEGER})?"


def matches(text: str, pattern: str) -> str:
    """Check whether `text` fully matches `pattern`."""
    return f"({text} RLIKE {_anchor_pattern(pattern)})"


def parse_double(text: str, pattern: str = NUMBER) -> str:
    """Parse `text` as a double if it fully matches `pattern`."""
    return f"CAST(regexp_substr({text}, {_anchor_pattern(pattern)}) AS DOUBLE)"


def parse_long(text: str) -> str:
    """Parse a bigint without losing precision.

    Accepts values like `2.0`, which CSV writers emit for integer columns that contain nulls.
    """
    integer_pattern = literal(rf"\A{INTEGER}(?=(?:\.0+)?\z)")
    return f"try_cast(regexp_substr({text}, {integer_pattern}) AS BIGINT)"


def parse_money(text: str) -> str:
    """Parse a currency amount, e.g. `$1,234.50` as 1234.5."""
    return parse_double(f"replace(replace({text}, '$'), ',')", AMOUNT)


def parse_percent(text: str) -> str:
    """Parse a percentage as a fraction, e.g. `97%` as 0.97."""
    percent = parse_double(f"replace({text}, '%')", AMOUNT)
    return f"({percent} / 100)"


def first_digits(text: str) -> str:
    """Extract the first digit sequence as a number: 1 for `1.5 baths`, null for `Half-bath`."""
    return f"CAST(regexp_substr({text}, '{DIGITS}') AS DOUBLE)"


def parse_flag(text: str) -> str:
    """Map `t` to 1 and `f` to 0."""
    return f"CASE {text} WHEN 't' THEN 1 WHEN 'f' THEN 0 END"


def parse_id(text: str) -> str:
    """Parse a user-entered listing id: digits that fit in a bigint, with optional surrounding spaces."""
    return f"try_cast(regexp_substr(trim({text}), {_anchor_pattern(DIGITS)}) AS BIGINT)"


def _anchor_pattern(pattern: str) -> str:
    return literal(rf"\A{pattern}\z")
