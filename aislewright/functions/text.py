"""SQL expression helpers for trimming, matching, number parsing and the ``NOT_FOUND`` sentinel."""

from collections.abc import Iterable

from aislewright.functions.expressions import quoted

NOT_FOUND = "N/A"

# The characters with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = (
    *range(9, 14),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE_CHARS = "".join(map(chr, _WHITESPACE_CODE_POINTS))

DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
EXPONENT_PATTERN = r"(?:[eE][+-]?[0-9]++)?"


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace; Spark's built-in ``trim`` removes only ASCII spaces."""
    return f"btrim({text}, {quoted(WHITESPACE_CHARS)})"


def found(text: str) -> str:
    """Replace the ``NOT_FOUND`` sentinel with null (exact match only)."""
    return f"nullif({text}, {quoted(NOT_FOUND)})"


def null_if_missing(text: str) -> str:
    """Replace empty strings and the ``NOT_FOUND`` sentinel with null."""
    return f"IF({text} IN ('', {quoted(NOT_FOUND)}), NULL, {text})"


def fill_not_found(text: str) -> str:
    """Replace null with the ``NOT_FOUND`` sentinel."""
    return f"coalesce({text}, {quoted(NOT_FOUND)})"


def contains_any(text: str, substrings: Iterable[str]) -> str:
    """Check whether ``text`` contains any of ``substrings``, ignoring word boundaries."""
    return (
        "("
        + " OR ".join(
            f"contains({text}, {quoted(substring)})" for substring in substrings
        )
        + ")"
    )


def matches(text: str, pattern: str) -> str:
    """Check whether ``text`` fully matches the regular expression ``pattern``."""
    anchored = quoted(rf"\A(?:{pattern})\z")
    return f"({text} RLIKE {anchored})"


def parse_double(text: str) -> str:
    """Parse ``text`` as a double. Unlike a cast, this returns null for 'NaN', 'Infinity' and '1d'."""
    return f"IF({matches(text, DECIMAL_PATTERN + EXPONENT_PATTERN)}, try_cast({text} AS DOUBLE), NULL)"
