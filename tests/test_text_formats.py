"""Tests for JSON parsing, CSV parsing and the store's text formats. All malformed inputs are synthetic."""

import re
from random import Random

from aislewright.functions import json_text, stored
from aislewright.functions.expressions import quoted
from aislewright.operators.saves import validate_saves
from aislewright.operators.snapshots import align_records
from aislewright.sources.csv_files import read_csv_files
from aislewright.sources.scratch import materialize
from tests.helpers import timestamp_at, evaluate_expr, make_df, collect_sorted_tuples

DEEPLY_NESTED_JSON = '[ {"x":' * 25 + "1.50" + "} ]" * 25


def test_special_characters_round_trip_through_sql_literal(spark):
    text = "it's \\n \\ ${env:HOME} {x} % \n •"
    assert evaluate_expr(spark, quoted(text), [""]) == [text]


def test_json_members_preserve_original_formatting(spark):
    cases = {
        '{"k": 0.00040}': "0.00040",
        '{"a": "}\\",", "b": [{"k": 1}], "k": 1E+3}': "1E+3",
        '{"k": [1.0,  {"x": "]"}]}': '[1.0,  {"x": "]"}]',
        ' {"k" :true}\n': "true",
        '{"\\u006b": "caf\\u00e9 1.0"}': "café 1.0",
        '{"k": 1, "k": 2.0}': "2.0",
        f'{{"a": {DEEPLY_NESTED_JSON}, "s": " :,", "k" : 0.00050 }}': "0.00050",
        f'{{"k": {DEEPLY_NESTED_JSON}}}': DEEPLY_NESTED_JSON,
        '{"k": "null"}': "null",
        '{"k": ""}': "",
        '{"k": null, "K": 1}': None,
        '{"a": "' + 'x\\"' * 100_000 + '", "k": 1.10}': "1.10",
    }
    member_expr = (
        json_text.get_member_texts(json_text.parse_object("text"), ["k"]) + "[0]"
    )
    assert evaluate_expr(spark, member_expr, cases) == list(cases.values())


def test_only_complete_valid_json_is_accepted(spark):
    malformed = [
        None,
        "",
        " ",
        "{",
        "{'k': 1}",
        '{"k": NaN}',
        '{"k": 01}',
        '{"k": 1,}',
        "{} x",
        "{}]",
        "{}, {}",
        "{}{}",
    ]
    malformed += ['{}, {"end_of_text": 1}', '{}, {"end_of_text": true}] x']
    for parse in (json_text.parse_object, json_text.parse_value):
        assert evaluate_expr(spark, f"{parse('text')} IS NULL", [*malformed, "{}"]) == [
            True
        ] * len(malformed) + [False]


def test_save_validation_reports_first_error(spark):
    cases = {
        "[{}]": ("bad_json", None),
        '{"Link": ["u"], "Price_Inc_VAT": "x"}': ("no_link", None),
        f'{{"a": {DEEPLY_NESTED_JSON}, "Link": 123}}': ("no_link", None),
        f'{{"a": {DEEPLY_NESTED_JSON}, "Link": "u", "Price_Inc_VAT": 0.0004}}': (
            "ok",
            "0.0004",
        ),
        '{"Link": "u", "Price_Inc_VAT": true}': ("bad_price", None),
        '{"Link": "u", "Price_Inc_VAT": [1]}': ("bad_price", None),
        '{"Link": "u", "Price_Inc_VAT": 1e400}': ("bad_price", None),
        '{"Link": "u", "Price_Inc_VAT": 99999999999999.99995}': ("bad_price", None),
        '{"Link": "u", "Price_Inc_VAT": 99999999999999.99994}': (
            "ok",
            "99999999999999.9999",
        ),
        '{"Link": "u", "Price_Inc_VAT": 1e-999999999}': ("ok", "0.0000"),
        '{"Link": "u", "Price_Inc_VAT": "-0.00005"}': ("ok", "-0.0001"),
    }
    saves_df = make_df(
        spark,
        "product_saves",
        [(n, 1, 1, timestamp_at(0), payload) for n, payload in enumerate(cases)],
    )
    validated_rows = collect_sorted_tuples(
        validate_saves(saves_df), "save_id", "status", "STRING(price)"
    )
    assert [row[1:] for row in validated_rows] == list(cases.values())


def test_malformed_csv_records_are_numbered_and_flagged(spark):
    content = 'link,"Name"\r\n\r\nu1,"a,""b""\r\nc"\r\nu2\r\nu3,x,y\r\n,\r\nu5,"never closed\r\nu6,lost\r\n'
    files_df = make_df(
        spark,
        "snapshot_files",
        [
            (1, "f", timestamp_at(0), content),
            (2, "f", timestamp_at(0), "\N{BYTE ORDER MARK}"),
        ],
    )
    assert collect_sorted_tuples(
        align_records(files_df), "record_no", "damage", "IF(damage IS NULL, name, url)"
    ) == [
        (1, None, 'a,"b"\r\nc'),
        (2, "too_few_cells", "u2"),
        (3, "too_many_cells", "u3"),
        (4, None, None),
        (5, "unclosed_quote", "u5"),
    ]


def test_csv_split_across_tasks_matches_whole_file_parse(spark, tmp_path):
    rng = Random(0)
    tokens = ["u", ",", '"', '""', ',"', '",', "\n", "\r\n", "\n\n", "é"]
    content = (
        "\N{BYTE ORDER MARK}\nLink,Name\r\n"
        + "".join(rng.choices(tokens, k=6000))
        + "end"
    )
    (tmp_path / "large.csv").write_bytes(content.encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    parts_df = read_csv_files(session, str(tmp_path), records_per_part=50)
    columns = (
        "record_no",
        "damage",
        "IF(damage IS NULL, concat(url, '|', name), NULL)",
    )
    whole_file_df = make_df(
        spark, "snapshot_files", [(1, "f", timestamp_at(0), content)]
    )
    assert parts_df.count() > 5
    assert collect_sorted_tuples(
        align_records(parts_df), *columns
    ) == collect_sorted_tuples(align_records(whole_file_df), *columns)


def test_csv_text_is_shuffled_once_even_when_records_exceed_block_size(
    spark, tmp_path, written_plans
):
    multiline_field = '"' + 'a line,""of"" text\n\n' * 30 + '"'
    records = "".join(f",u{n},{multiline_field * (n % 2)}\n" for n in range(9))
    contents = {
        "long.csv": "\n" * 300 + f"{multiline_field},Link,Name\n{records}",
        "short.csv": "Link,Name\nu,v",
        "header.csv": "Link,Name\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "250")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    parts_df = materialize(read_csv_files(session, str(tmp_path)))
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", "".join(written_plans))
    assert (
        sum(
            bool(re.search(r"\b(line|text|content)#|buf", columns))
            for columns in shuffle_inputs
        )
        == 1
    )
    whole_files_df = make_df(
        spark,
        "snapshot_files",
        [(1, name, timestamp_at(0), content) for name, content in contents.items()],
    )
    columns = ("file_name", "record_no", "damage", "url", "name")
    assert collect_sorted_tuples(
        align_records(parts_df), *columns
    ) == collect_sorted_tuples(align_records(whole_files_df), *columns)


def test_measurements_are_serialized_in_store_format(spark):
    values = [0.0, 2.0, 100.0, 0.00025, 0.1 + 0.2, 12.25 * 0.0006, 12345678.5]
    texts = list(map(repr, values))
    assert (
        evaluate_expr(spark, stored.format_volume("DOUBLE(text)", "'spec'"), texts)
        == texts
    )
    for source, template in (
        ("density", "{:.4f} m3 (Est. from density)"),
        ("calculated", "{:.6f} m3 (Calculated)"),
    ):
        formatted = evaluate_expr(
            spark, stored.format_volume("DOUBLE(text)", quoted(source)), texts
        )
        assert formatted == list(map(template.format, values))
    assert evaluate_expr(
        spark,
        stored.parse_measure(stored.format_measure("DOUBLE(text)")),
        ["1e-7", "3e20"],
    ) == [1e-7, 3e20]
