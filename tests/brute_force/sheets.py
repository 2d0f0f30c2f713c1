"""Resolve product attributes from a specification sheet, one attribute at a time."""

import math
import re

from tests.brute_force.tables import first, na_to_none

LENGTH_FACTORS = {"mm": 1e-3, "cm": 1e-2, "m": 1, '"|inch': 0.0254}
VOLUME_FACTORS = {"ml": 1e-6, "ltr|liter|litre": 1e-3}
AREA_FACTORS = {"mm2": 1e-6, "cm2": 1e-4}
AGGREGATE_PATTERN = (
    "sand|gravel|aggregate|ballast|stone|cobble|pebble|topsoil|chippings|bulk bag"
)
SPEC_KEY_PATTERNS = (
    "volume",
    "pieces in pack",
    "length",
    "width",
    "thickness|depth|height",
    "weight",
    "product type|^type$",
    "coverage",
    "material",
)


def amount(text, factors):
    """Leniently parse ``text`` into base units. Return None if it has no numeric characters, or NaN if malformed."""
    digits = re.sub("[^0-9.⁰¹²³⁴⁵⁶⁷⁸⁹]", "", text)
    if not re.fullmatch(r"[0-9]+\.?[0-9]*|\.[0-9]+", digits):
        return math.nan if digits else None
    return float(digits) * first(
        (factor for unit, factor in factors.items() if re.search(unit, text.lower())), 1
    )


def parse_valid_amount(text, factors):
    value = amount(text or "", factors)
    return value if value == value else None


def resolve_attributes(rows, product_name):
    """Return the attributes and ``bad_measure`` flag for a list of (lowercase key, value) pairs."""
    invalid_values = []

    def rows_for(pattern):
        return [
            row
            for row in rows
            if first(p for p in SPEC_KEY_PATTERNS if re.search(p, row[0])) == pattern
        ]

    def get_last_text(candidates):
        return first(na_to_none(row[1]) for row in reversed(rows) if row in candidates)

    def resolve(candidates):
        selected = (None, None)
        for has_priority, value in candidates:
            if value != value:
                invalid_values.append(value)
            elif has_priority or selected[1] is None:
                selected = (has_priority, value)
        return selected

    def resolve_dimension(candidates):
        return resolve(
            ("(metric)" in key, amount(value, LENGTH_FACTORS))
            for key, value in candidates
        )[1]

    kg_rows = [row for row in rows_for("volume") if "kg" in row[1].lower()]
    is_aggregate = re.search(AGGREGATE_PATTERN, (product_name or "").lower())
    estimates = {
        row: parse_valid_amount(row[1], {"": 0.0006}) if is_aggregate else None
        for row in kg_rows
    }
    is_explicit, volume = resolve(
        (row not in kg_rows, estimates.get(row, amount(row[1], VOLUME_FACTORS)))
        for row in rows_for("volume")
    )
    dimensions = {
        "length_m": resolve_dimension(rows_for("length")),
        "width_m": resolve_dimension(rows_for("width")),
        "thickness_m": resolve_dimension(
            row
            for row in rows_for(SPEC_KEY_PATTERNS[4])
            if re.search(r"product|\(metric\)", row[0])
        ),
    }
    source = None if volume is None else "spec" if is_explicit else "density"
    if volume is None and all(dimensions.values()):
        volume = math.prod(dimensions.values())
        source = "calculated"
    return dimensions | {
        "coverage_m2": resolve(
            (True, amount(value, AREA_FACTORS)) for _, value in rows_for("coverage")
        )[1],
        "volume_m3": volume,
        "volume_source": source,
        "pieces_in_pack": get_last_text(rows_for("pieces in pack")),
        "weight_text": get_last_text(
            kg_rows
            + [
                row
                for row in rows_for("weight")
                if not re.search("shipping|package", row[0])
            ]
        ),
        "product_type": get_last_text(rows_for(SPEC_KEY_PATTERNS[6])),
        "material": get_last_text(rows_for("material")),
        "bad_measure": bool(invalid_values),
    }
