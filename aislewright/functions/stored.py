"""Format measures as the strings used in the store and snapshots, and parse those strings back to numbers."""

from aislewright.functions.expressions import quoted, map_lookup
from aislewright.functions.text import EXPONENT_PATTERN, matches

PRICE_TYPE = "DECIMAL(18, 4)"

# Maps each derived volume source to its number format and the label that follows 'm3'.
DERIVED_VOLUME_FORMATS = {
    "density": ("0.0000", "(Est. from density)"),
    "calculated": ("0.000000", "(Calculated)"),
}

# Kilograms per unit of weight.
WEIGHT_UNITS = {"kg": 1.0, "g": 0.001, "lb": 0.45359237}

_NUMBER_PATTERN = rf"[0-9]++(?:\.[0-9]++)?{EXPONENT_PATTERN}"
_LEADING_NUMBER_PATTERN = rf"\A{_NUMBER_PATTERN}"
_WEIGHT_PATTERN = rf"\A({_NUMBER_PATTERN}) *+({'|'.join(WEIGHT_UNITS)})\z"


def to_store_price(price: str) -> str:
    """Cast ``price`` to the store's decimal type, rounding half up to four places; null on overflow."""
    return f"try_cast({price} AS {PRICE_TYPE})"


def is_valid_price(price: str) -> str:
    """Check that a floating-point price is finite and positive. NaN fails because Spark sorts it above infinity."""
    return f"({price} > 0 AND {price} < double('inf'))"


def format_measure(value: str) -> str:
    """Format ``value`` as a string that round-trips, using scientific notation only for very small or large values."""
    fixed_point = f"regexp_replace(CAST(try_cast({value} AS DECIMAL(38, 22)) AS STRING), '(?<=[0-9])0+$', '')"
    return f"IF({value} >= 1e-4 AND {value} < 1e16, {fixed_point}, CAST({value} AS STRING))"


def format_volume(value: str, source: str) -> str:
    """Format a volume, adding a label if it was estimated or calculated rather than taken from the specification."""
    cases = " ".join(
        f"WHEN {quoted(name)} THEN concat(format_number({value}, {quoted(pattern)}), {quoted(f' m3 {label}')})"
        for name, (pattern, label) in DERIVED_VOLUME_FORMATS.items()
    )
    return f"CASE {source} {cases} ELSE {format_measure(value)} END"


def parse_measure(text: str) -> str:
    """Parse a stored measure; null unless the entire string is a number."""
    return f"IF({matches(text, _NUMBER_PATTERN)}, try_cast({text} AS DOUBLE), NULL)"


def parse_volume(text: str) -> str:
    """Parse the leading number of a stored volume."""
    return (
        f"try_cast(regexp_substr({text}, {quoted(_LEADING_NUMBER_PATTERN)}) AS DOUBLE)"
    )


def parse_volume_source(text: str) -> str:
    """Return 'density' or 'calculated' if a stored volume ends with the corresponding label, otherwise 'spec'."""
    cases = " ".join(
        f"WHEN endswith({text}, {quoted(label)}) THEN {quoted(name)}"
        for name, (_, label) in DERIVED_VOLUME_FORMATS.items()
    )
    return f"CASE {cases} ELSE 'spec' END"


def parse_weight_kg(text: str) -> str:
    """Parse a weight such as '1,250 g' into kilograms; null unless it is one number followed by a known unit."""
    normalized = f"lower(replace({text}, ',', ''))"
    amount, unit = (
        f"regexp_extract({normalized}, {quoted(_WEIGHT_PATTERN)}, {group})"
        for group in (1, 2)
    )
    return f"{map_lookup(unit, WEIGHT_UNITS)} * try_cast({amount} AS DOUBLE)"


def parse_count(text: str) -> str:
    """Parse a count such as '1,000'; null unless it is one to nine digits, ignoring commas."""
    normalized = f"replace({text}, ',', '')"
    return (
        f"IF({matches(normalized, '[0-9]{1,9}')}, try_cast({normalized} AS INT), NULL)"
    )
