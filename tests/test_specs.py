"""Tests for unit conversion and conflict resolution against hand-calculated values."""

import pytest

from aislewright.operators import specs
from tests.helpers import timestamp_at, make_df, collect_dicts, collect_sorted_tuples

MEASURE_CASES = [
    ("Length", "3.5 mm", 0.0035),
    ("Length", "1,200MM", 1.2),
    ("Length", "approx. 5mm", 0.0005),
    ("Length", "40-49 mm", 4.049),
    ("Length", '5"', 0.127),
    ("Length", "10 imperial", 10),
    ("Length", "٣ cm", 0.03),
    ("Length", "2.4 x 1.2m", "error"),
    ("Length", "N.A", "error"),
    ("Length", "N/A", "missing"),
    ("Volume", "500ml", 0.0005),
    ("Volume", "5Ltr", 0.005),
    ("Volume", "5L", 5),
    ("Volume", "0.5 m3", 0.53),
    ("Volume", "500 cm3", 5003),
    ("Volume", "5 m³", "error"),
    ("Coverage", "6.5 sq m", 6.5),
    ("Coverage", "6.5 m2", 6.52),
    ("Coverage", "3-5 sq m", 35),
    ("Coverage", "7.5 m²", "error"),
]
SPEC_SHEET_CASES = [
    ("Board", "length=5 inch; length (metric)=130 mm", {"length_m": 0.13}),
    ("Board", "length (metric)=130 mm; length=5 inch", {"length_m": 0.13}),
    ("Board", "width=1 m; width=2 m", {"width_m": 1}),
    ("Board", "width (metric)=1 m; width (metric)=2 m", {"width_m": 2}),
    ("Board", "width=1 m; width (metric)=abc; width=3 m; width=4 m", {"width_m": 3}),
    ("Board", "width=1 m; width (metric)=2.4 x 1.2m", {"width_m": 1}),
    ("Board", "height=40 mm; material thickness=40 mm", {}),
    ("Board", "coverage=5; coverage=varies; material=Oak; material=N/A", {}),
    ("Board", "weight=6 kg; shipping weight=9 kg", {"weight_text": "6 kg"}),
    ("Wall Paint", "volume=5 kg", {"weight_text": "5 kg"}),
    (None, "volume=5 kg", {"weight_text": "5 kg"}),
    (
        "SANDSTONE",
        "volume=800 kg",
        {"weight_text": "800 kg", "volume_m3": 0.48, "volume_source": "density"},
    ),
    (
        "Sand",
        "volume=800 kg; volume=5 ltr",
        {"weight_text": "800 kg", "volume_m3": 0.005, "volume_source": "spec"},
    ),
    (
        "Sand",
        "volume=5 ltr; volume=800 kg",
        {"weight_text": "800 kg", "volume_m3": 0.005, "volume_source": "spec"},
    ),
    (
        "Board",
        "length=10 m; width=0 m; product depth=3 mm",
        {"length_m": 10, "width_m": 0, "thickness_m": 0.003},
    ),
    (
        "Board",
        "length=10 m; width=1 m; product thickness=3.5 mm; volume=9; volume=unknown",
        {
            "length_m": 10,
            "width_m": 1,
            "thickness_m": 0.0035,
            "volume_m3": 0.035,
            "volume_source": "calculated",
        },
    ),
]


def test_measurements_are_parsed_leniently(spark):
    specs_df = make_df(
        spark,
        "spec_rows",
        [
            (1, pos, "u", timestamp_at(0), None, key, text)
            for pos, (key, text, _) in enumerate(MEASURE_CASES)
        ],
    )
    parsed_rows = collect_sorted_tuples(
        specs.read_amounts(specs.route(specs_df)), "pos", "status", "amount"
    )
    actual = [amount if status == "ok" else status for _, status, amount in parsed_rows]
    assert actual == pytest.approx([expected for _, _, expected in MEASURE_CASES])


@pytest.mark.parametrize("form", ["table", "page"])
def test_conflicting_rows_are_resolved_in_order(spark, form):
    sheets = [
        (n, name, [tuple(row.split("=")) for row in rows.split("; ")])
        for n, (name, rows, _) in enumerate(SPEC_SHEET_CASES)
    ]
    if form == "table":
        rows = [
            (n, pos, "u", timestamp_at(0), name, *row)
            for n, name, rows in sheets
            for pos, row in enumerate(rows)
        ]
        resolved_df = specs.resolve_sheets(
            make_df(spark, "spec_rows", rows[::-1] + rows)
        )
    else:
        schema = "sheet_id INT, name STRING, spec_rows ARRAY<STRUCT<spec_key: STRING, spec_value: STRING>>"
        resolved_df = specs.with_spec_attributes(make_df(spark, schema, sheets))
    actual = {
        row.pop("sheet_id"): row
        for row in collect_dicts(resolved_df.select("sheet_id", *specs.ATTRIBUTES))
    }
    for sheet_id, (_, rows, expected) in enumerate(SPEC_SHEET_CASES):
        assert actual[sheet_id] == pytest.approx(
            dict.fromkeys(specs.ATTRIBUTES) | expected
        ), rows
