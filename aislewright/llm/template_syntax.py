"""Parser and AST for chat templates: a small, sandboxed subset of Jinja with access to the current turn only.

    {{ expression }}   {# comment #}   {% set name = expression %}
    {% for message in messages %} ... {% endfor %}
    {% if expression %} ... {% elif expression %} ... {% else %} ... {% endif %}
    {% generation %} training target {% endgeneration %}

Expressions support strings, integers, true, false, lists, names, ``name.field`` or ``name['field']``,
``value | filter``, the operators below and ``a if condition else b``. Calls and other subscripts are not supported.
A '-' just inside a tag delimiter strips the whitespace on that side.
"""

import re
from collections import deque
from typing import Any, NamedTuple

# Operator precedence; higher binds tighter. In infix position, 'not' starts a 'not in'.
_COMPARISON_PRECEDENCE = dict.fromkeys(
    ("==", "!=", "<", "<=", ">", ">=", "in", "not"), 5
)
_PRECEDENCE = {
    "if": 1,
    "or": 2,
    "and": 3,
    **_COMPARISON_PRECEDENCE,
    "+": 6,
    "-": 6,
    "~": 7,
    "%": 8,
    "|": 9,
}
_NOT_PRECEDENCE = 4
_STRING_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_TAG_BODY_PATTERN = rf"""(?:{_STRING_PATTERN}|[^'"])*?"""
_TAG_PATTERN = re.compile(
    rf"(\{{#.*?#\}}|\{{\{{{_TAG_BODY_PATTERN}\}}\}}|\{{%{_TAG_BODY_PATTERN}%\}})",
    re.DOTALL,
)
_TOKEN_PATTERN = re.compile(
    rf"{_STRING_PATTERN}|\w+(?:\.\w+)*|[=!<>]=|\S", re.DOTALL | re.ASCII
)
_ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported feature."""


class Node(NamedTuple):
    """A statement (block, text, print, set, for, if, generation) or an expression (constant, name, apply, if)."""

    kind: str
    value: Any = None
    children: tuple["Node", ...] = ()


def parse(source: str) -> Node:
    """Parse template source into an AST."""
    segments = _TAG_PATTERN.split(source)
    for i in range(1, len(segments), 2):
        segments[i - 1] = (
            segments[i - 1].rstrip() if segments[i][2] == "-" else segments[i - 1]
        )
        segments[i + 1] = (
            segments[i + 1].lstrip() if segments[i][-3] == "-" else segments[i + 1]
        )
    if any(re.search(r"\{[{%#]", text) for text in segments[::2]):
        raise TemplateError("a tag is not closed")
    return _block(deque(segments))[0]


def _block(segments: deque[str], *end_tags: str) -> tuple[Node, deque[str]]:
    """Parse statements up to one of ``end_tags`` and return the block with that tag's tokens."""
    statements = []
    while segments:
        segment = segments.popleft()
        if not segment.startswith(("{{", "{%", "{#")):
            statements.append(Node("text", segment))
        elif not segment.startswith("{#"):
            tokens = deque(
                [
                    *_TOKEN_PATTERN.findall(
                        segment[2:-2].removeprefix("-").removesuffix("-")
                    ),
                    "",
                ]
            )
            if segment.startswith("{{"):
                statements.append(
                    Node("print", None, (_parse_final_expression(tokens),))
                )
            elif tokens[0] in end_tags:
                return Node("block", None, tuple(statements)), tokens
            else:
                statements.append(_parse_statement(tokens.popleft(), tokens, segments))
    if end_tags:
        raise TemplateError(f"'{end_tags[-1]}' is missing")
    return Node("block", None, tuple(statements)), deque()


def _parse_closed_block(segments: deque[str], end_tag: str) -> Node:
    body, tokens = _block(segments, end_tag)
    _expect(tokens, end_tag, "")
    return body


def _parse_statement(keyword: str, tokens: deque[str], segments: deque[str]) -> Node:
    if keyword == "if":
        condition = _parse_final_expression(tokens)
        body, tokens = _block(segments, "elif", "else", "endif")
        if (end_tag := tokens.popleft()) == "elif":
            return Node(
                "if", None, (condition, body, _parse_statement("if", tokens, segments))
            )
        _expect(tokens, "")
        return Node(
            "if",
            None,
            (
                condition,
                body,
                (
                    _parse_closed_block(segments, "endif")
                    if end_tag == "else"
                    else Node("block")
                ),
            ),
        )
    if keyword == "generation":
        _expect(tokens, "")
        return Node(
            "generation", None, (_parse_closed_block(segments, "endgeneration"),)
        )
    if keyword not in ("for", "set") or not (name := tokens.popleft()).isidentifier():
        raise TemplateError(f"cannot read the tag '{keyword}'")
    if keyword == "set":
        _expect(tokens, "=")
        return Node("set", name, (_parse_final_expression(tokens),))
    _expect(tokens, "in", "messages", "")
    return Node("for", name, (_parse_closed_block(segments, "endfor"),))


def _parse_final_expression(tokens: deque[str]) -> Node:
    expression = _parse_expression(tokens)
    _expect(tokens, "")
    return expression


def _parse_expression(tokens: deque[str], parent_precedence: int = 0) -> Node:
    """Parse an expression by precedence climbing, consuming only operators above ``parent_precedence``."""
    left = _parse_operand(tokens)
    while (precedence := _PRECEDENCE.get(tokens[0], 0)) > parent_precedence:
        operator = tokens.popleft()
        if operator == "|":
            left = Node("apply", f"|{_parse_operand(tokens).value}", (left,))
        elif operator == "if":
            condition = _parse_expression(tokens, precedence)
            _expect(tokens, "else")
            left = Node("if", None, (condition, left, _parse_expression(tokens)))
        elif operator == "not":
            _expect(tokens, "in")
            left = Node(
                "apply",
                "not",
                (Node("apply", "in", (left, _parse_expression(tokens, precedence))),),
            )
        else:
            left = Node(
                "apply", operator, (left, _parse_expression(tokens, precedence))
            )
    return left


def _parse_operand(tokens: deque[str]) -> Node:
    token = tokens.popleft()
    if token == "not":
        return Node("apply", "not", (_parse_expression(tokens, _NOT_PRECEDENCE),))
    if token in ("(", "["):
        items = [_parse_expression(tokens)]
        while token == "[" and tokens[0] == ",":
            tokens.popleft()
            items.append(_parse_expression(tokens))
        _expect(tokens, ")" if token == "(" else "]")
        return items[0] if token == "(" else Node("apply", "list", tuple(items))
    if re.fullmatch(_STRING_PATTERN, token, re.DOTALL):
        return Node(
            "constant",
            re.sub(
                r"(?s)\\(.)",
                lambda match: _ESCAPES.get(match[1], match[1]),
                token[1:-1],
            ),
        )
    if token.isdecimal() or token in ("true", "false"):
        return Node("constant", int(token) if token.isdecimal() else token == "true")
    if not token.partition(".")[0].isidentifier():
        raise TemplateError(f"expected a value but found '{token}'")
    if tokens[0] == "[" and re.fullmatch(_STRING_PATTERN, field := tokens[1]):
        _expect(tokens, "[", field, "]")
        return Node("name", f"{token}.{field[1:-1]}")
    return Node("name", token)


def _expect(tokens: deque[str], *wanted: str) -> None:
    """Consume the ``wanted`` tokens in order, raising on a mismatch. An empty string marks the end of the tag."""
    for expected in wanted:
        if (actual := tokens.popleft()) != expected:
            raise TemplateError(
                f"expected '{expected or 'the end of the tag'}' but found '{actual}'"
            )
