"""Typed accessors for semi-structured JSON using Spark's variant type, which distinguishes `1`, `"1"` and `true`."""

from staycast.functions.parsing import DECIMAL, parse_double
from staycast.functions.sql import literal

_STRING_OR_NUMBER = r'"((?:[^"\\]++|\\.)*+)"|(-?[0-9][0-9.eE+-]*+)'


def parse_document(text: str) -> str:
    """Parse `text` as a JSON variant, returning null if it is malformed.

    Spark's parser stops after the first value, so the text is wrapped in a two-element array to reject trailing
    content. The second element is a sentinel: the text's own MD5 hash, which the input cannot forge.
    """
    items = f"""CAST(try_parse_json(concat('[', {text}, ',"', md5({text}), '"]')) AS array<variant>)"""
    is_fully_parsed = f"size(items) = 2 AND CAST(items[1] AS STRING) = md5({text})"
    return f"transform(array({items}), items -> CASE WHEN {is_fully_parsed} THEN items[0] END)[0]"


def raw_array_items(text: str, field: str) -> str:
    """Extract an array field from the well-formed JSON object `text`, with strings unquoted and numbers verbatim.

    Spark would normalize `1e2` to `100.0`, so numbers are read from a copy of the text in which they are quoted.
    """
    quoted = f"""regexp_replace({text}, {literal(_STRING_OR_NUMBER)}, '"$1$2"')"""
    parsed, verbatim = (
        f"from_json({source}, '{field} array<string>').{field}"
        for source in (text, quoted)
    )
    return f"zip_with({parsed}, {verbatim}, (item, spelling) -> IF(left(item, 1) IN ('[', '{{'), item, spelling))"


def as_type(value: str, sql_type: str, path: str = "$") -> str:
    """Extract `path` from `value` as `sql_type`, returning null if it cannot be cast."""
    return f"try_variant_get({value}, '{path}', '{sql_type}')"


def is_absent(value: str) -> str:
    """Check whether a field is missing or JSON null."""
    return f"({value} IS NULL OR is_variant_null({value}))"


def as_text(value: str) -> str:
    """Return the content of a JSON string, or null for any other value."""
    return f"CASE WHEN schema_of_variant({value}) = 'STRING' THEN CAST({value} AS STRING) END"


def as_integer(value: str) -> str:
    """Return a JSON integer that fits in a bigint, or null for any other value."""
    return f"CASE WHEN schema_of_variant({value}) = 'BIGINT' THEN CAST({value} AS BIGINT) END"


def as_number(value: str) -> str:
    """Return a JSON number or decimal string as a double, or null for any other value."""
    parsed_decimal = parse_double(f"CAST({value} AS STRING)", DECIMAL)
    return (
        f"CASE schema_of_variant({value}) WHEN 'STRING' THEN {parsed_decimal} WHEN 'BOOLEAN' THEN NULL "
        f"ELSE {as_type(value, 'double')} END"
    )
