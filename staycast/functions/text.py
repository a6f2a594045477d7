"""Cleaning and tokenization of listing text."""

import re
import string
from collections.abc import Sequence

from staycast.functions.parsing import matches
from staycast.functions.sql import literal, literals

# Placeholders for missing values in the raw store, matched against the entire value.
MISSING_MARKERS = ("", ".", "-", "N/A")

# Tags cannot span lines. An unclosed `<` is captured to the end of the line and restored by the replacement;
# otherwise every subsequent `<` would rescan the line.
_TAG = r"<[^>\n]*+>|(<[^>\n]*+)"
# Matches whitespace or non-ASCII. Excluded characters are listed individually, which matches faster than ranges.
_WHITESPACE = (
    "[^"
    + "".join(
        rf"\x{code:02X}" for code in range(128) if chr(code) not in string.whitespace
    )
    + "]"
)
# Matches any whitespace sequence except a single space, to avoid needless replacements between words.
_IRREGULAR_WHITESPACE = f"{_WHITESPACE}(?:{_WHITESPACE}++|(?<! ))"
_NON_SLUG_CHARS = "[^a-z0-9]+"
_LIST_PUNCTUATION = r"""[\[\]'"]"""


def null_if_missing(text: str, markers: Sequence[str] = MISSING_MARKERS) -> str:
    """Replace values that exactly match one of `markers` (case-sensitive) with null."""
    return f"CASE WHEN {text} NOT IN ({literals(markers)}) THEN {text} END"


def strip_markup(text: str) -> str:
    """Collapse HTML tags, non-ASCII characters and whitespace into single spaces, then trim the result."""
    untagged = f"IF(contains({text}, '<'), regexp_replace({text}, {literal(_TAG)}, {literal('$1 ')}), {text})"
    return f"trim(regexp_replace({untagged}, {literal(_IRREGULAR_WHITESPACE)}, ' '))"


def list_tokens(text: str) -> str:
    """Parse a stringified list such as `['email', 'phone']` into an array. Null returns an empty array."""
    return _split_and_trim(
        f"regexp_replace({strip_markup(text)}, {literal(_LIST_PUNCTUATION)}, '')", ","
    )


def word_tokens(text: str) -> str:
    """Split `text` into comma-separated phrases, keeping only ASCII letters and spaces. Null returns an empty array."""
    cleaned = f"regexp_replace({strip_markup(text)}, '[^A-Za-z ,]+', '')"
    return _split_and_trim(f"trim(regexp_replace({cleaned}, '  +', ' '))", ", ")


def slug(text: str) -> str:
    """Lowercase `text` and replace each sequence of characters outside a-z and 0-9 with one underscore."""
    return f"regexp_replace(lower({text}), '{_NON_SLUG_CHARS}', '_')"


def slug_of(value: str) -> str:
    """Slugify a Python string using the same rules as `slug`."""
    return re.sub(_NON_SLUG_CHARS, "_", value.lower())


def _split_and_trim(text: str, separator: str) -> str:
    return f"array_remove(transform(split(coalesce({text}, ''), '{separator}'), part -> trim(part)), '')"
