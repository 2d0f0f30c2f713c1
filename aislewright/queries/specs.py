"""Queries on specification sheets: key routing, unit conversion, conflict resolution and audits."""

from pyspark.sql import DataFrame, SparkSession

from aislewright.frames import listed
from aislewright.functions.expressions import quoted
from aislewright.learning.spec_keys import suggest_targets
from aislewright.operators import history, spec_audits, specs
from aislewright.sources.inputs import read_input
from aislewright.sources.scratch import scratch_path
from aislewright.sources.tables import Table


def spec_key_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each specification row to a target attribute using the first rule that matches its key."""
    routed = specs.route(
        _rows(spark, data_dir)
        .selectExpr("sheet_id", "pos", "spec_key", "spec_value")
        .distinct()
    )
    return routed.filter("target IS NOT NULL")


def length_to_metres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert length, width and thickness strings to metres, distinguishing missing from unparseable values."""
    return _convert_measures(spark, data_dir, specs.DIMENSION_TARGETS, "metres")


def volume_to_cubic_metres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert stated volume strings to cubic metres, distinguishing missing from unparseable values."""
    return _convert_measures(spark, data_dir, ("volume",), "cubic_metres").drop(
        "target"
    )


def area_to_square_metres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert coverage strings to square metres, distinguishing missing from unparseable values."""
    return _convert_measures(spark, data_dir, ("coverage",), "square_metres").drop(
        "target"
    )


def metric_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each sheet's length, width and thickness, preferring rows marked as metric."""
    sheets = specs.resolve_sheets(_rows(spark, data_dir), texts=False)
    return sheets.selectExpr("sheet_id", "length_m", "width_m", "thickness_m")


def spec_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each sheet's pack size, weight, type, material and coverage, using the last row for each attribute."""
    sheets = specs.resolve_sheets(_rows(spark, data_dir))
    return sheets.selectExpr(
        "sheet_id",
        "pieces_in_pack",
        "weight_text",
        "product_type",
        "material",
        "coverage_m2",
    )


def volume_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each sheet's volume: stated, estimated from an aggregate's weight, or computed from three dimensions."""
    sheets = specs.resolve_sheets(_rows(spark, data_dir), texts=False)
    return sheets.selectExpr("sheet_id", "volume_m3", "volume_source")


def product_spec_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's current specification profile in SI units from its latest sheet."""
    table = Table(spark, scratch_path(spark, "profiles"), key=["url"])
    return table.replace(specs.get_latest_profiles(_rows(spark, data_dir)))


def spec_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values added, removed or changed between consecutive versions of a product's sheet."""
    return history.detect_spec_changes(_rows(spark, data_dir))


def unmapped_spec_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmapped keys with their usage counts, to help choose new mapping rules."""
    return spec_audits.find_unmapped_keys(_rows(spark, data_dir))


def spec_key_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a target attribute for each unmapped key, learned from the values of the mapped keys."""
    return suggest_targets(specs.route(_rows(spark, data_dir)))


def unit_misread_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the simple measure strings that the conversion rules misparse or reject, with their correct values."""
    return spec_audits.find_misparsed_measures(_rows(spark, data_dir))


def approx_frequent_spec_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key-value pairs that account for at least 0.5% of all rows, as candidates for catalogue filters."""
    return spec_audits.find_frequent_values(_rows(spark, data_dir))


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "spec_rows")


def _convert_measures(
    spark: SparkSession, data_dir: str, targets: tuple[str, ...], unit: str
) -> DataFrame:
    routed = specs.route(_rows(spark, data_dir)).filter(
        f"target IN ({listed(map(quoted, targets))})"
    )
    columns = ("sheet_id", "pos", "target", "spec_value", "status", f"amount AS {unit}")
    return specs.read_amounts(routed).selectExpr(*columns).distinct()
