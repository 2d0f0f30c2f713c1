"""Parse measure strings such as '3.5 mm' into SI values.

The catalogue parses leniently: it concatenates every digit and dot in a string and uses the first matching unit.
That handles '1,200mm' and 'about 5 Ltr', but parses '0.5 m3' as 0.53 and '40-49 mm' as 4.049. Stored values depend
on this behaviour, so it is preserved; ``parse_si_quantity`` is the strict parser that audits compare it against.
"""

from collections.abc import Mapping

from aislewright.functions.expressions import quoted, map_lookup
from aislewright.functions.text import WHITESPACE_CHARS, matches

# Conversion factors to metres, cubic metres and square metres. The first matching unit is used; the default is 1.
LENGTH_UNITS = {"mm": 0.001, "cm": 0.01, "m": 1.0, '"': 0.0254, "inch": 0.0254}
VOLUME_UNITS = {"ml": 0.000001, "ltr": 0.001, "liter": 0.001, "litre": 0.001}
AREA_UNITS = {"mm2": 0.000001, "cm2": 0.0001}

# Conversion factors for the strict parser, which treats everything after the number as the unit.
SI_FACTORS_BY_MEASURE = {
    "length": {
        "mm": 0.001,
        "cm": 0.01,
        "m": 1.0,
        "metres": 1.0,
        "inch": 0.0254,
        '"': 0.0254,
        "ft": 0.3048,
    },
    "volume": {
        "ml": 0.000001,
        "cm3": 0.000001,
        "l": 0.001,
        "ltr": 0.001,
        "liter": 0.001,
        "litre": 0.001,
        "litres": 0.001,
        "m3": 1.0,
    },
    "area": {"mm2": 0.000001, "cm2": 0.0001, "m2": 1.0, "sq m": 1.0},
}

# Keywords that identify a product as loose aggregate, and its assumed volume in cubic metres per kilogram.
AGGREGATE_WORDS = (
    "sand",
    "gravel",
    "aggregate",
    "ballast",
    "stone",
    "cobble",
    "pebble",
    "topsoil",
    "chippings",
    "bulk bag",
)
AGGREGATE_M3_PER_KG = 0.0006

_NON_NUMERIC_PATTERN = r"[^\p{Nd}⁰¹²³⁴⁵⁶⁷⁸⁹.]+"
_VALID_NUMBER_PATTERN = r"\p{Nd}++(?:\.\p{Nd}*+)?|\.\p{Nd}++"
_NUMBER_AND_UNIT_PATTERN = rf"(?s)\A([0-9]++(?:\.[0-9]++)?)[{WHITESPACE_CHARS}]*+(.*)"


def digits(text: str) -> str:
    """Remove everything except digits, superscript digits and dots from ``text``."""
    return f"regexp_replace({text}, {quoted(_NON_NUMERIC_PATTERN)}, '')"


def number(joined_digits: str) -> str:
    """Parse a ``digits`` result as a double; null if it has a superscript, multiple dots or no digits."""
    # Only the decimal cast supports non-ASCII digits.
    value = f"coalesce(try_cast({joined_digits} AS DOUBLE), DOUBLE(try_cast({joined_digits} AS DECIMAL(38, 18))))"
    return f"IF({matches(joined_digits, _VALID_NUMBER_PATTERN)}, {value}, NULL)"


def status(joined_digits: str) -> str:
    """Return the parse status of a ``digits`` result: 'ok' if valid, 'missing' if empty, 'error' if malformed."""
    is_valid = matches(joined_digits, _VALID_NUMBER_PATTERN)
    return f"""CASE WHEN {is_valid} THEN 'ok' WHEN {joined_digits} = '' THEN 'missing'
        WHEN {joined_digits} IS NOT NULL THEN 'error' END"""


def factor(text: str, units: Mapping[str, float]) -> str:
    """Return the conversion factor for the first of ``units`` found in ``text`` (case-insensitive), defaulting to 1."""
    cases = " ".join(
        f"WHEN contains(lower({text}), {quoted(unit)}) THEN {scale}D"
        for unit, scale in units.items()
    )
    return f"CASE {cases} ELSE 1D END"


def is_aggregate(name: str) -> str:
    """Check whether a product name contains any of ``AGGREGATE_WORDS``, ignoring case and word boundaries."""
    return f"lower({name}) RLIKE {quoted('|'.join(AGGREGATE_WORDS))}"


def find_aggregate_word(name: str) -> str:
    """Return the first of ``AGGREGATE_WORDS`` found in a product name (case-insensitive), or null."""
    cases = " ".join(
        f"WHEN contains(lower({name}), {quoted(word)}) THEN {quoted(word)}"
        for word in AGGREGATE_WORDS
    )
    return f"CASE {cases} END"


def parse_si_quantity(measure: str, text: str) -> str:
    """Parse ``text`` into an SI value; null unless it is exactly one number followed by a unit of ``measure``."""
    normalized = f"translate(lower({text}), '²³,', '23')"
    amount, unit = (
        f"regexp_extract({normalized}, {quoted(_NUMBER_AND_UNIT_PATTERN)}, {group})"
        for group in (1, 2)
    )
    cases = " ".join(
        f"WHEN {quoted(name)} THEN {map_lookup(unit, units)}"
        for name, units in SI_FACTORS_BY_MEASURE.items()
    )
    return f"try_cast({amount} AS DOUBLE) * CASE {measure} {cases} END"
