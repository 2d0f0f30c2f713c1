"""Format conversations for training, with a loss mask, and parse the formatted text back.

A template is compiled once, and its closures are serialized to the tasks. Turns are shuffled once and streamed through
the closures in order. A very long conversation is split into parts that are rendered in parallel.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from aislewright.frames import add, aggregate_by
from aislewright.llm.batches import rebatch
from aislewright.llm.steps import written
from aislewright.llm.template_compiler import Page, Template, Turn, compile_template
from aislewright.operators.keyed import lookup, with_running_aggregates

TURNS_PER_PART = 4096
# Unicode SYMBOL FOR ESCAPE. Unlike a backslash it is rare, so escaping leaves nearly all texts unchanged.
ESCAPE_CHAR = "␛"


class ChatFormat(NamedTuple):
    """A chat template, its constants, the control strings to escape to prevent injection, and a regex to parse turns.

    ``turn_pattern`` captures either the groups ``role`` and ``content``, or a single group named after the role.
    """

    template: str
    constants: Mapping[str, Any]
    controls: tuple[str, ...]
    turn_pattern: str


INSTRUCT_FORMAT = ChatFormat(
    """
    {{- bos_token }}
    {%- for message in messages %}
        {%- if message.role == 'user' %}{{ '[INST] ' + message.content + ' [/INST]' }}
        {%- elif message.role == 'assistant' %}{{ ' ' }}
            {%- generation %}{{ message.content + (eos_token if learn_end else '') }}{% endgeneration %}
            {{- '' if learn_end else eos_token }}
        {%- else %}{{ '[ROLE]' + message.role + '[/ROLE]' + message.content + eos_token }}
        {%- endif %}
    {%- endfor %}
    {%- if add_generation_prompt %} {% endif -%}
    """,
    {
        "bos_token": "<s>",
        "eos_token": "</s>",
        "learn_end": False,
        "add_generation_prompt": False,
    },
    ("<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]"),
    r"\[INST\] (?P<user>.*?) \[/INST\]| (?P<assistant>.*?)</s>|\[ROLE\](?P<role>.*?)\[/ROLE\](?P<content>.*?)</s>",
)
CHATML_FORMAT = ChatFormat(
    """
    {%- set end = '<|im_end|>' %}
    {%- for message in messages %}
        {{- '<|im_start|>' + message.role + '<|im_sep|>' }}
        {%- if message.role == 'assistant' %}
            {%- generation %}{{ message.content + (end if learn_end else '') }}{% endgeneration %}
            {{- '' if learn_end else end }}
        {%- else %}{{ message.content + end }}
        {%- endif %}
    {%- endfor %}
    {%- if add_generation_prompt %}<|im_start|>assistant<|im_sep|>{% endif -%}
    """,
    {"learn_end": False, "add_generation_prompt": False},
    ("<|im_start|>", "<|im_sep|>", "<|im_end|>"),
    r"<\|im_start\|>(?P<role>.*?)<\|im_sep\|>(?P<content>.*?)<\|im_end\|>",
)
CHAT_FORMATS = {"instruct": INSTRUCT_FORMAT, "tagged": CHATML_FORMAT}

_CONVERSATION_KEY_COLUMNS = ["has_id", "id"]
_TURN_SORT_COLUMNS = ["is_unnumbered", "turn", "role", "digest"]
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_RENDERED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "loss_spans": _SPANS_TYPE,
    }
)
_PARSED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = INSTRUCT_FORMAT,
    turns_per_part: int = TURNS_PER_PART,
    **constants: Any,
) -> DataFrame:
    """Render ``turns`` (conv_id, turn, role, text) and return conv_id, part, text, loss_spans and is_whole.

    Each conversation produces one row, unless it has more than ``turns_per_part`` turns. It is then split into parts,
    numbered from 0, whose texts concatenate to the full text. ``loss_spans`` are (start, end) code point offsets into
    the row's text. ``constants`` override the format's defaults: ``learn_end`` includes the end-of-turn token in the
    loss mask, and ``add_generation_prompt`` appends the start of an assistant turn.

    A null text or role is treated as empty, and long texts are not truncated. Rows with a null conv_id form one
    conversation. A null turn sorts last, ties are broken by role and text hash, and duplicate rows are separate turns.
    Extra columns are ignored, and empty input returns no rows.
    """
    template = compile_template(
        chat_format.template,
        {**chat_format.constants, **constants},
        make_escaper(chat_format),
    )
    render = partial(_render_batches, template=template)
    normalized = turns.selectExpr(
        "INT(conv_id IS NOT NULL) AS has_id",
        "nvl(CAST(conv_id AS BIGINT), 0) AS id",
        "turn IS NULL AS is_unnumbered",
        "turn",
        "make_valid_utf8(nvl(role, '')) AS role",
        "make_valid_utf8(nvl(text, '')) AS text",
    )
    normalized = add(normalized, digest="xxhash64(text)")
    long_conversations = written(
        aggregate_by(normalized, _CONVERSATION_KEY_COLUMNS, length="count(*)").where(
            f"length > {turns_per_part}"
        )
    )

    def render_parts(
        df: DataFrame,
        partition_keys: list[str],
        sort_columns: list[str],
        is_whole: bool,
    ) -> DataFrame:
        sorted_turns = df.repartition(*partition_keys).sortWithinPartitions(
            *partition_keys, *sort_columns
        )
        render_input = sorted_turns.select(
            *_CONVERSATION_KEY_COLUMNS, "part", "before", "length", "role", "text"
        )
        return add(
            render_input.mapInArrow(render, from_arrow_schema(_RENDERED_SCHEMA)),
            is_whole=str(is_whole),
        )

    def render_unsplit(df: DataFrame) -> DataFrame:
        return render_parts(
            add(df, part="0L", before="0L", length="0L"),
            _CONVERSATION_KEY_COLUMNS,
            _TURN_SORT_COLUMNS,
            is_whole=True,
        )

    if long_conversations.isEmpty():
        return render_unsplit(normalized)
    numbered = written(add(normalized, row_no="monotonically_increasing_id()"))
    turns_to_split = lookup(
        numbered,
        long_conversations,
        _CONVERSATION_KEY_COLUMNS,
        spread_by="row_no",
        how="inner",
    )
    turns_to_split = with_running_aggregates(
        turns_to_split,
        _CONVERSATION_KEY_COLUMNS,
        [*_TURN_SORT_COLUMNS, "row_no"],
        sums={"before": "1"},
    )
    parts = render_parts(
        add(turns_to_split, part=f"before DIV {turns_per_part}"),
        [*_CONVERSATION_KEY_COLUMNS, "part"],
        ["before"],
        False,
    )
    return render_unsplit(
        lookup(
            numbered,
            long_conversations,
            _CONVERSATION_KEY_COLUMNS,
            spread_by="row_no",
            how="left_anti",
        )
    ).union(parts)


def parse_conversations(
    formatted: DataFrame, chat_format: ChatFormat = INSTRUCT_FORMAT
) -> DataFrame:
    """Parse the output of ``format_conversations`` to verify that no turn was lost, injected or masked incorrectly.

    For each conversation, return: n_turns; turns_sha256, over each turn's role and text, each followed by a newline;
    loss_chars and loss_sha256, over the unescaped text in the loss mask; and formatted_chars. SHA-256 must be computed
    sequentially, so the parts of a long conversation stream through a single task, one at a time. Unsplit
    conversations are not shuffled.
    """
    parse = partial(
        _parse_batches, pattern=re.compile(chat_format.turn_pattern, re.DOTALL)
    )
    parts = (
        formatted.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    schema = from_arrow_schema(_PARSED_SCHEMA)
    return (
        formatted.where("is_whole")
        .mapInArrow(parse, schema)
        .union(parts.mapInArrow(parse, schema))
    )


def make_escaper(chat_format: ChatFormat) -> partial[str]:
    """Return a function that escapes control strings by inserting ``ESCAPE_CHAR`` after their first character.

    A literal ``ESCAPE_CHAR`` is doubled. A control string prefix at the very end of a text is also escaped, since the
    text that follows could complete it.
    """
    if any(
        len(control) < 2 or ESCAPE_CHAR in control for control in chat_format.controls
    ):
        raise ValueError(
            "a control string needs two or more characters, none of them the escape symbol"
        )
    patterns = [ESCAPE_CHAR]
    for control in chat_format.controls:
        lookaheads = [
            re.escape(control[1:]),
            *(rf"{re.escape(control[1:end])}\Z" for end in range(1, len(control))),
        ]
        patterns.append(f"{re.escape(control[0])}(?={'|'.join(lookaheads)})")
    return partial(re.compile("|".join(patterns)).sub, rf"\g<0>{ESCAPE_CHAR}")


def unescaped(text: str) -> str:
    """Reverse the escaping applied by a ``make_escaper`` function."""
    return re.sub(f"(?s){ESCAPE_CHAR}(.?)", r"\1", text)


def _render_batches(
    batches: Iterable[pa.RecordBatch], template: Template
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, together=[*_CONVERSATION_KEY_COLUMNS, "part"]):
        parts = []
        for (has_id, conv_id, part), group in groupby(
            batch.to_pylist(), itemgetter(*_CONVERSATION_KEY_COLUMNS, "part")
        ):
            rows = list(group)
            buffer = Page()
            turn_offset = rows[0]["before"]
            total_turns = rows[0]["length"] or len(rows)
            if turn_offset == 0:
                template.opening(buffer, None)
            for index, row in enumerate(rows, turn_offset):
                template.turn(
                    buffer, Turn(row["role"], row["text"], index, total_turns)
                )
            if turn_offset + len(rows) == total_turns:
                template.closing(buffer, None)
            parts.append(
                (
                    conv_id if has_id else None,
                    part,
                    "".join(buffer.pieces),
                    buffer.spans,
                )
            )
        yield _to_record_batch(parts, _RENDERED_SCHEMA)


def _parse_batches(
    batches: Iterable[pa.RecordBatch], pattern: re.Pattern
) -> Iterator[pa.RecordBatch]:
    parsed_rows = []
    for conv_id, parts in groupby(
        (row for batch in rebatch(batches) for row in batch.to_pylist()),
        itemgetter("conv_id"),
    ):
        n_turns = 0
        turns_hash = sha256()
        loss_chars = 0
        loss_hash = sha256()
        formatted_chars = 0
        for text, spans in map(itemgetter("text", "loss_spans"), parts):
            formatted_chars += len(text)
            for turn in pattern.finditer(text):
                role = (
                    unescaped(turn["role"])
                    if turn.lastgroup == "content"
                    else turn.lastgroup
                )
                turns_hash.update(
                    f"{role}\n{unescaped(turn[turn.lastgroup])}\n".encode()
                )
                n_turns += 1
            for loss_text in (
                unescaped(text[span["start"] : span["end"]]) for span in spans
            ):
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
        parsed_rows.append(
            (
                conv_id,
                n_turns,
                turns_hash.hexdigest(),
                loss_chars,
                loss_hash.hexdigest(),
                formatted_chars,
            )
        )
        if len(parsed_rows) == 10_000:
            yield _to_record_batch(parsed_rows, _PARSED_SCHEMA)
            parsed_rows = []
    yield _to_record_batch(parsed_rows, _PARSED_SCHEMA)


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))
