"""Convert specification rows to product attributes in SI units.

Each row is routed to a target by its key and may supply a candidate value (a ``claim``) for an attribute. A sheet's
candidates apply in row order: an override always sets the attribute, even to null, while a fallback applies only if
the attribute is still null. Text values, coverage, stated volumes and '(metric)' dimensions are overrides; plain
dimensions and density estimates are fallbacks.

``with_spec_attributes`` applies these rules within each page's row, without a shuffle. ``resolve_sheets`` applies them
to a table of specification rows, using aggregates that never collect a whole sheet in one place.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from aislewright.frames import (
    add,
    add_columns_without_inlining,
    to_select_exprs,
    aggregate_by,
    listed,
)
from aislewright.functions import units
from aislewright.functions.expressions import quoted, map_lookup
from aislewright.functions.text import contains_any, found, trim_whitespace
from aislewright.operators.keyed import last_per_key, lookup
from aislewright.sources.scratch import materialize, materialize_with_metric

DIMENSION_TARGETS = ("length", "width", "thickness")

# Output columns for each target's numeric and text values. A volume given in kilograms populates both.
MEASURE_COLUMN_BY_TARGET = {
    "length": "length_m",
    "width": "width_m",
    "thickness": "thickness_m",
    "coverage": "coverage_m2",
    "volume": "volume_m3",
    "volume_kg": "volume_m3",
}
TEXT_COLUMN_BY_TARGET = {
    "pieces": "pieces_in_pack",
    "weight": "weight_text",
    "volume_kg": "weight_text",
    "type": "product_type",
    "material": "material",
}
_MEASURE_ATTRIBUTES = tuple(dict.fromkeys(MEASURE_COLUMN_BY_TARGET.values()))
_TEXT_ATTRIBUTES = tuple(dict.fromkeys(TEXT_COLUMN_BY_TARGET.values()))
ATTRIBUTES = (*_MEASURE_ATTRIBUTES, "volume_source", *_TEXT_ATTRIBUTES)

# Each step derives columns from earlier ones. ``prefix`` is '' for table columns, or the lambda variable qualifier
# (such as 'spec.') for array elements.
ColumnExprs = dict[str, str]


def _target_exprs(prefix: str) -> ColumnExprs:
    """Build expressions that route a row to the target of the first rule matching its lowercase key."""

    def key_contains(*keywords: str) -> str:
        return contains_any(f"{prefix}spec_key", keywords)

    target = f"""CASE
        WHEN {key_contains("volume")} THEN IF(contains(lower({prefix}spec_value), 'kg'), 'volume_kg', 'volume')
        WHEN {key_contains("pieces in pack")} THEN 'pieces'
        WHEN {key_contains("length")} THEN 'length'
        WHEN {key_contains("width")} THEN 'width'
        WHEN {key_contains("thickness", "depth", "height")} THEN IF({key_contains("product", "(metric)")}, 'thickness', 'ignored')
        WHEN {key_contains("weight")} THEN IF({key_contains("shipping", "package")}, 'ignored', 'weight')
        WHEN {key_contains("product type")} OR {prefix}spec_key = 'type' THEN 'type'
        WHEN {key_contains("coverage")} THEN 'coverage'
        WHEN {key_contains("material")} THEN 'material'
        ELSE 'unmapped' END"""
    return {"target": target, "is_metric": key_contains("(metric)")}


def _digit_exprs(prefix: str) -> ColumnExprs:
    """Build the expression that extracts digits from values with a numeric target."""
    numeric_targets = listed(map(quoted, MEASURE_COLUMN_BY_TARGET))
    return {
        "digits": f"IF({prefix}target IN ({numeric_targets}), {units.digits(f'{prefix}spec_value')}, NULL)"
    }


def _amount_exprs(prefix: str) -> ColumnExprs:
    """Build the parse status and SI amount expressions. Volume is estimated from weight for loose aggregate only."""
    value = f"{prefix}spec_value"
    factor = f"""CASE {prefix}target
        WHEN 'volume' THEN {units.factor(value, units.VOLUME_UNITS)}
        WHEN 'coverage' THEN {units.factor(value, units.AREA_UNITS)}
        WHEN 'volume_kg' THEN IF({units.is_aggregate("product_name")}, {units.AGGREGATE_M3_PER_KG}D, NULL)
        ELSE {units.factor(value, units.LENGTH_UNITS)} END"""
    return {
        "status": units.status(f"{prefix}digits"),
        "amount": f"{units.number(f'{prefix}digits')} * {factor}",
    }


def _claim(prefix: str) -> ColumnExprs:
    """Build expressions for the attributes a row is a candidate for. An unparseable number sets no measure."""
    return {
        "measure": f"IF({prefix}status = 'error', NULL, {map_lookup(f'{prefix}target', MEASURE_COLUMN_BY_TARGET)})",
        "overrides": f"{prefix}target IN ('volume', 'coverage') OR ({prefix}is_metric AND {prefix}target <> 'volume_kg')",
        "text_field": map_lookup(f"{prefix}target", TEXT_COLUMN_BY_TARGET),
    }


def route(spec_rows: DataFrame) -> DataFrame:
    """Clean ``spec_key`` and ``spec_value`` and add ``target`` and ``is_metric``.

    ``target`` is null if the key or value is missing, 'unmapped' if no rule matches the key, and 'ignored' if a rule
    excludes it, as with a shipping weight.
    """
    cleaned = spec_rows.selectExpr(
        "* EXCEPT (spec_key, spec_value)",
        *to_select_exprs(
            spec_key=f"lower({trim_whitespace('spec_key')})",
            spec_value=trim_whitespace("spec_value"),
        ),
    )
    routing_exprs = _target_exprs("")
    routing_exprs["target"] = (
        f"IF(spec_key IS NOT NULL AND spec_value NOT IN ('', '-'), {routing_exprs['target']}, NULL)"
    )
    return add_columns_without_inlining(cleaned, **routing_exprs)


def read_amounts(routed: DataFrame) -> DataFrame:
    """Add ``status`` ('ok', 'missing' or 'error') and the SI ``amount`` to routed rows with a numeric target."""
    return add(routed, **_digit_exprs(""), **_amount_exprs(""))


def resolve_sheets(spec_rows: DataFrame, texts: bool = True) -> DataFrame:
    """Return one row per ``sheet_id`` with its ``ATTRIBUTES``. If ``texts`` is false, compute only the measures.

    The last override takes precedence, or else the first fallback, so one aggregation resolves nearly every sheet.
    A sheet needs a second pass only if its last override sets a measure to null and a fallback follows. Duplicate rows
    and input order do not affect the result.
    """

    def build_candidates(df: DataFrame) -> DataFrame:
        return add(read_amounts(route(df)), **_claim(""))

    def per_measure_exprs(suffix: str, template: str) -> ColumnExprs:
        return {
            f"{name}_{suffix}": template.replace("MEASURE", name)
            for name in _MEASURE_ATTRIBUTES
        }

    # Overrides rank by position. Fallbacks rank below all overrides, in reverse position order.
    precedence = (
        f"CASE WHEN overrides THEN pos WHEN amount IS NOT NULL THEN -{2**32} - pos END"
    )
    sheets = aggregate_by(
        add(build_candidates(spec_rows), precedence=precedence),
        ["sheet_id"],
        **per_measure_exprs(
            "claim", "max_by(amount, IF(measure = 'MEASURE', precedence, NULL))"
        ),
        **per_measure_exprs(
            "set_at", "max(IF(measure = 'MEASURE' AND overrides, pos, NULL))"
        ),
        **per_measure_exprs(
            "filled_at",
            "max(IF(measure = 'MEASURE' AND amount IS NOT NULL, pos, NULL))",
        ),
        **{
            f"{name}_claim": (
                f"max_by(spec_value, IF(text_field = '{name}', pos, NULL))"
                if texts
                else "STRING(NULL)"
            )
            for name in _TEXT_ATTRIBUTES
        },
    )
    needs_fallback = " OR ".join(
        per_measure_exprs(
            "", "MEASURE_claim IS NULL AND MEASURE_filled_at > MEASURE_set_at"
        ).values()
    )
    sheets = add(
        sheets,
        is_volume_stated="volume_m3_claim IS NOT NULL AND volume_m3_set_at IS NOT NULL",
        is_open=f"({needs_fallback}) IS TRUE",
    )
    sheets, n_unresolved = materialize_with_metric(sheets, "count_if(is_open)")
    if n_unresolved:
        unresolved = materialize(sheets.filter("is_open"))
        candidates = build_candidates(
            lookup(
                spec_rows,
                unresolved,
                ["sheet_id"],
                spread_by="pos DIV 1024",
                how="inner",
            )
        )
        is_fallback = (
            "measure = 'MEASURE' AND amount IS NOT NULL AND pos > MEASURE_set_at"
        )
        fallbacks = aggregate_by(
            candidates,
            ["sheet_id"],
            **per_measure_exprs(
                "refill", f"min_by(amount, IF({is_fallback}, pos, NULL))"
            ),
        )
        resolved_exprs = per_measure_exprs(
            "claim", "coalesce(MEASURE_claim, MEASURE_refill)"
        )
        columns = to_select_exprs(
            **{column: resolved_exprs.get(column, column) for column in sheets.columns}
        )
        sheets = sheets.filter("NOT is_open").unionByName(
            unresolved.join(fallbacks, "sheet_id").selectExpr(*columns)
        )
    return _with_attributes(sheets).selectExpr("sheet_id", *ATTRIBUTES)


def with_spec_attributes(pages: DataFrame) -> DataFrame:
    """Add the ``ATTRIBUTES`` and ``has_bad_measure`` to rows that have a ``name`` and an array of ``spec_rows``."""

    def project_structs(
        array_expr: str, retained_fields: str, new_fields: ColumnExprs
    ) -> str:
        fields = [
            *(f"spec.{name} AS {name}" for name in retained_fields.split()),
            *to_select_exprs(**new_fields),
        ]
        return f"transform({array_expr}, spec -> struct({listed(fields)}))"

    def filter_by_target(array_expr: str, targets: Iterable[str]) -> str:
        return f"filter({array_expr}, spec -> spec.target IN ({listed(map(quoted, targets))}))"

    def resolve_measure(measure: str) -> str:
        return f"""aggregate(claims, named_struct('overrides', false, 'amount', DOUBLE(NULL)), (held, claim) -> IF(
            claim.measure = '{measure}' AND (claim.overrides OR held.amount IS NULL),
            named_struct('overrides', claim.overrides, 'amount', claim.amount), held))"""

    def resolve_text(attribute: str) -> str:
        matches = filter_by_target(
            "routed",
            (
                target
                for target, column in TEXT_COLUMN_BY_TARGET.items()
                if column == attribute
            ),
        )
        return f"try_element_at({matches}, -1).spec_value"

    candidates = project_structs(
        filter_by_target("routed", MEASURE_COLUMN_BY_TARGET),
        "spec_value target is_metric",
        _digit_exprs("spec."),
    )
    candidates = project_structs(
        project_structs(candidates, "target is_metric", _amount_exprs("spec.")),
        "target status amount",
        _claim("spec."),
    )
    resolved = add(
        add(
            pages,
            product_name="name",
            routed=project_structs("spec_rows", "spec_value", _target_exprs("spec.")),
        ),
        claims=candidates,
        **{
            f"{name}_claim": f"{resolve_measure(name)}.amount"
            for name in _MEASURE_ATTRIBUTES
        },
        **{f"{name}_claim": resolve_text(name) for name in _TEXT_ATTRIBUTES},
        is_volume_stated=f"{resolve_measure('volume_m3')}.overrides",
        has_bad_measure="exists(claims, claim -> claim.status = 'error' AND claim.target <> 'volume_kg')",
    )
    return _with_attributes(resolved)


def get_sheet_read_times(spec_rows: DataFrame) -> DataFrame:
    """Return the latest ``read_at`` for each ``url`` and ``sheet_id``."""
    return aggregate_by(spec_rows, ["url", "sheet_id"], read_at="max(read_at)")


def get_latest_profiles(spec_rows: DataFrame) -> DataFrame:
    """Return each URL's ``sheets`` count and latest sheet's attributes. Nulls are never filled from older sheets."""
    latest_sheets = last_per_key(
        get_sheet_read_times(spec_rows),
        ["url"],
        ["read_at", "sheet_id"],
        sheets="count(*)",
    )
    latest_sheets = materialize(latest_sheets)
    latest_rows = lookup(
        spec_rows,
        latest_sheets.select("sheet_id"),
        ["sheet_id"],
        spread_by="pos DIV 1024",
        how="left_semi",
    )
    profiles = latest_sheets.join(resolve_sheets(latest_rows), "sheet_id")
    return profiles.selectExpr("url", "sheet_id", "read_at", "sheets", *ATTRIBUTES)


def _with_attributes(resolved: DataFrame) -> DataFrame:
    """Add attributes from the resolved candidates. A missing volume is calculated from three positive dimensions."""
    has_dimensions = "length_m > 0 AND width_m > 0 AND thickness_m > 0"
    return add(
        resolved,
        **{
            name: f"{name}_claim" for name in _MEASURE_ATTRIBUTES if name != "volume_m3"
        },
        volume_m3=f"coalesce(volume_m3_claim, IF({has_dimensions}, length_m * width_m * thickness_m, NULL))",
        volume_source=f"""CASE
            WHEN volume_m3_claim IS NOT NULL THEN IF(is_volume_stated, 'spec', 'density')
            WHEN {has_dimensions} THEN 'calculated' END""",
        **{name: found(f"{name}_claim") for name in _TEXT_ATTRIBUTES},
    )
