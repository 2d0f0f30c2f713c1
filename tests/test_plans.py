"""Tests for the physical plan properties that jobs rely on at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from aislewright.queries import all_queries
from tests.helpers import timestamp_at, write_inputs


@pytest.fixture
def plan_of(spread_out, data_root, capsys, monkeypatch):
    """Return a function that captures the physical plans of a query's intermediate writes and final result."""
    write_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        write_parquet(writer, *args, **kwargs)

    def explain(name, data_dir=f"{data_root}/sf0.001"):
        all_queries()[name](spread_out, data_dir).explain("formatted")
        return capsys.readouterr().out

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return explain


def steps(plan, operator):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name",
    [
        "description_assembly",
        "listing_cards",
        "markup_jsonld_conflicts",
        "category_links",
    ],
)
def test_pages_are_scanned_and_parsed_once_regardless_of_filters(plan_of, name):
    plan = plan_of(name)
    assert steps(plan, "ArrowEvalPython") == steps(plan, "Scan") == 1
    assert plan.count("parseJson") <= 1


def test_retry_deduplication_avoids_python_udfs_and_html_shuffle(plan_of):
    plan = plan_of("current_pages")
    assert "Python" not in plan and "partial_max_by" in plan
    assert [
        "html" in columns for columns in re.findall(r"\) Exchange\nInput (.*)", plan)
    ] == [False]


@pytest.mark.parametrize(
    "name", ["product_detail_extract", "stale_stored_products", "full_catalogue_run"]
)
def test_html_is_not_aggregated_sorted_or_shuffled(plan_of, name, monkeypatch):
    # Inputs this small would otherwise be repartitioned across all cores first.
    monkeypatch.setattr("aislewright.functions.html._SMALLEST_SPLIT_BYTES", 0)
    plan_nodes = re.findall(
        r"^\(\d+\) (?:\w*Aggregate|Sort|Exchange)\n(?:.+\n)+",
        plan_of(name),
        re.MULTILINE,
    )
    assert plan_nodes and not any("html#" in node for node in plan_nodes)


@pytest.mark.parametrize(("metric_value", "scans"), [("2 m", 1), ("unknown", 3)])
def test_sheets_are_rescanned_only_when_a_cleared_value_is_set_again(
    plan_of, tmp_path, metric_value, scans
):
    spec_pairs = [("width", "1 m"), ("width (metric)", metric_value), ("width", "3 m")]
    data_dir = write_inputs(
        tmp_path,
        {
            "spec_rows": [
                (1, pos, "u", timestamp_at(0), "", *pair)
                for pos, pair in enumerate(spec_pairs)
            ]
        },
    )
    assert (
        len(
            re.findall(
                "ReadSchema: struct<sheet_id:bigint,pos:int",
                plan_of("metric_dimensions", data_dir),
            )
        )
        == scans
    )


def test_profiles_resolve_only_latest_sheets(plan_of):
    assert re.search(
        r"(?s)Join type: LeftSemi.*partial_max_by\(amount",
        plan_of("product_spec_profile"),
    )


@pytest.mark.parametrize("name", ["per_category_cap", "cheapest_per_type"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "volume_resolution",
        "spec_last_wins",
        "listing_detail_merge",
        "unmapped_spec_keys",
    ],
)
def test_groups_are_not_collected_into_a_single_task(plan_of, name):
    assert not re.search(
        "Window|collect_list|collect_set|SinglePartition|Cartesian|NestedLoop",
        plan_of(name),
    )


def test_reports_prune_unused_columns(plan_of):
    read_schemas = re.findall("ReadSchema: (.*)", plan_of("image_manifest"))
    assert read_schemas == ["struct<id:bigint,url:string,all_images:string>"]
