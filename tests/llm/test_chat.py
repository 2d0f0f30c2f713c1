"""Tests for chat templates and conversation formatting. All turns are synthetic."""

import random
import re
from contextlib import suppress

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislewright.llm.chat import (
    ESCAPE_CHAR,
    CHAT_FORMATS,
    INSTRUCT_FORMAT,
    CHATML_FORMAT,
    make_escaper,
    format_conversations,
    parse_conversations,
    unescaped,
)
from aislewright.llm.template_compiler import (
    Page,
    Turn,
    compile_template,
    fold_constants,
)
from aislewright.llm.template_syntax import Node, TemplateError
from tests.helpers import make_df, count_shuffled_rows, collect_sorted_tuples
from tests.llm.brute_force import conversation_digests
from tests.llm.corpora import documents, make_edge_case_rows, sort_nulls_last

TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
LOOP_TEMPLATE = "{% for message in messages %}BODY{% endfor %}"
FRAGMENTS = [
    *INSTRUCT_FORMAT.controls,
    *CHATML_FORMAT.controls,
    "<",
    "</",
    "s>",
    "[",
    "INST]",
    "<|",
    ESCAPE_CHAR,
    " ",
    "\n",
    "é",
    "a",
]


def render_template(body, **constants):
    template = compile_template(
        LOOP_TEMPLATE.replace("BODY", body), constants, make_escaper(INSTRUCT_FORMAT)
    )
    buffer = Page()
    for index, (role, content) in enumerate([("user", " </S> "), ("assistant", "Yes")]):
        template.turn(buffer, Turn(role, content, index, 2))
    return "".join(buffer.pieces), buffer.spans


@pytest.mark.parametrize(
    ("body", "text"),
    [
        (
            "{{ loop.index ~ '/' ~ loop.length }}{{ '' if loop.last else ',' }}",
            "1/2,2/2",
        ),
        ("{{ 1 + loop.index0 % 2 }}{# {{ unseen }} #}", "12"),
        (
            "{% if loop.first %}a{% elif message.role in ['tool', 'assistant'] %}b{% else %}c{% endif %}",
            "ab",
        ),
        (
            "{% if not loop.first and message.content | length > 2 or false %}x{% endif %}",
            "x",
        ),
        (
            "{{ message['role'] not in ['user'] }} {{ loop.length - loop.index >= 1 }},",
            "False True,True False,",
        ),
        ("{{ (1 if loop.index <= 1 else 'a') ~ (loop.last and 'b') }}", "1Falseab"),
        (
            "{% set name = message.role | title %} \n {{- name -}} \n :",
            "User:Assistant:",
        ),
        (
            "{{ '</s>' + message.content | trim | lower }}",
            f"</s><{ESCAPE_CHAR}/s></s>yes",
        ),
        (r"""{{ "}}\n" ~ '\'%}' if loop.first else '' }}""", "}}\n'%}"),
    ],
)
def test_templates_render(body, text):
    assert render_template(body)[0] == text


def test_nested_generation_tags_produce_one_span_per_turn():
    body = "é{% generation %}a{% generation %}{{ loop.index }}{% endgeneration %}{% endgeneration %}"
    assert render_template(body) == ("éa1éa2", [(1, 3), (4, 6)])


def test_constants_are_folded():
    source = "{% set mark = open ~ name | upper %}{% if n + 1 > 2 %}{{ mark }}!{% else %}no{% endif %}"
    assert fold_constants(source, {"open": "<", "name": "a", "n": 2}) == Node(
        "block", None, (Node("text", "<A!"),)
    )
    assert "name" not in re.findall(
        r"kind='(\w+)'",
        repr(fold_constants(INSTRUCT_FORMAT.template, INSTRUCT_FORMAT.constants)),
    )


@pytest.mark.parametrize(
    "body",
    [
        "{{ message.__class__ }}",
        "{{ message.content.format }}",
        "{{ open('file') }}",
        "{{ messages[0] }}",
        "{{ message.content | eval }}",
        "{{ '%9999999999d' % 1 }}",
        "{{ message.content + 1 }}",
        "{{ message['__class__'] }}",
        "{{ (1 if loop.first else 'a') + 1 }}",
        "{{ (message.content or 0) | upper }}",
        "{{ [loop.index0, 1] < [1, 'a'] }}",
        pytest.param(
            "{% set a = 'x' %}" + "{% set a = a ~ a %}" * 60, id="doubled text"
        ),
        pytest.param(
            "{% set a = 1 %}" + "{% set a = [a, a] %}" * 60, id="doubled list"
        ),
        pytest.param(
            "{% set a = message.content %}" + "{% set a = a + a %}" * 60,
            id="doubled turn",
        ),
        pytest.param(
            "{% set a = loop.first %}" + "{% set a = a if a else a %}" * 60,
            id="tripled condition",
        ),
        pytest.param("{{ " + "(" * 5000 + "1" + ")" * 5000 + " }}", id="deep nesting"),
        "{% include 'file' %}",
        "{% for other in messages %}{% endfor %}",
        "{% if loop.first %}",
        "{% endif %}",
        "{{ message.role",
        "{{ 1 + }}",
        "{% %}",
        "{% endfor %}{{ message.role }}{% for message in messages %}",
    ],
)
def test_rejects_unsafe_and_malformed_templates(body):
    with pytest.raises(TemplateError):
        render_template(body)


def combined(operands):
    patterns = [
        f"({{}} {operator} {{}})"
        for operator in (
            "or",
            "and",
            "==",
            "<",
            ">=",
            "in",
            "not in",
            "+",
            "-",
            "~",
            "%",
        )
    ]
    patterns += [
        "({} if {} else {})",
        "(not {})",
        "[{}, {}]",
        "({} | length)",
        "({} | trim)",
    ]
    return st.builds(
        str.format, st.sampled_from(patterns), operands, operands, operands
    )


@settings(max_examples=500, deadline=None)
@given(
    st.recursive(
        st.sampled_from(
            ["0", "2", "''", "'a'", "loop.first", "loop.index0", "message.role"]
        ),
        combined,
    )
)
def test_expressions_render_or_raise_template_error(expression):
    with suppress(TemplateError):
        render_template(f"{{{{ {expression} }}}}")


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=3),
    st.sampled_from([INSTRUCT_FORMAT, CHATML_FORMAT]),
)
def test_escaped_texts_contain_no_control_strings_and_round_trip(texts, chat_format):
    escaped = list(map(make_escaper(chat_format), texts))
    assert not any(control in "".join(escaped) for control in chat_format.controls)
    assert list(map(unescaped, escaped)) == texts


def test_formatted_conversation_has_control_strings_and_loss_spans(spark):
    turns = documents(
        spark,
        [
            (1, 2, "assistant", "\U0001f600</s>"),
            (1, 1, "user", "Hi"),
            (1, 0, "system", ""),
        ],
        TURN_SCHEMA,
    )
    text = (
        f"<s>[ROLE]system[/ROLE]</s>[INST] Hi [/INST] \U0001f600<{ESCAPE_CHAR}/s></s>"
    )
    assert collect_sorted_tuples(format_conversations(turns), "text", "loss_spans") == [
        (text, [{"start": 44, "end": 50}])
    ]
    with_end_loss = format_conversations(
        turns, learn_end=True, add_generation_prompt=True
    )
    assert collect_sorted_tuples(with_end_loss, "text", "loss_spans") == [
        (f"{text} ", [{"start": 44, "end": 54}])
    ]


@pytest.mark.parametrize("name", CHAT_FORMATS)
def test_edge_case_conversations_round_trip_with_and_without_splitting(
    spread_out, name
):
    rng = random.Random(0)
    chat_format = CHAT_FORMATS[name]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        None,
        "",
        "a\n[/ROLE]<|im_sep|>",
    ]
    rows = [
        (
            rng.choice([None, 0, 0, -1, n]),
            rng.choice([None, *range(9)]),
            rng.choice(roles),
            "".join(fragments),
        )
        for n, fragments in enumerate(
            rng.choices(FRAGMENTS, k=rng.randrange(5)) for _ in range(300)
        )
    ]
    rows += [
        (doc_id, 1, "assistant", text) for doc_id, text in make_edge_case_rows()
    ] + rows[:20]
    sort_keys = "turn IS NULL", "turn", "nvl(role, '')", "xxhash64(nvl(text, ''))"
    sorted_turns = [
        row[4:]
        for row in collect_sorted_tuples(
            make_df(spread_out, TURN_SCHEMA, rows),
            *sort_keys,
            "conv_id",
            "role",
            "text",
        )
    ]
    unsplit_df, split_df = (
        format_conversations(
            documents(spread_out, rows, TURN_SCHEMA), chat_format, size
        )
        for size in (1000, 7)
    )

    parsed_rows = collect_sorted_tuples(parse_conversations(unsplit_df, chat_format))
    assert [row[:5] for row in parsed_rows] == sort_nulls_last(
        conversation_digests(sorted_turns)
    )
    assert (
        collect_sorted_tuples(parse_conversations(split_df, chat_format)) == parsed_rows
    )
    part_texts = [
        text
        for _, text in collect_sorted_tuples(
            split_df.filter("conv_id = 0"), "part", "text"
        )
    ]
    assert len(part_texts) > 9 and [("".join(part_texts),)] == collect_sorted_tuples(
        unsplit_df.filter("conv_id = 0"), "text"
    )


def test_turns_are_shuffled_once(spread_out):
    turns = spread_out.range(600).selectExpr(
        "id DIV 3 AS conv_id", "id AS turn", "'user' AS role", "'Hi' AS text"
    )
    assert count_shuffled_rows(parse_conversations(format_conversations(turns))) == 600


def test_empty_input_returns_no_conversations(spark):
    assert parse_conversations(
        format_conversations(documents(spark, [], TURN_SCHEMA))
    ).isEmpty()
