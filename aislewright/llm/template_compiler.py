"""Compile a chat template: resolve names, fold constants, and convert the remaining AST into Python closures.

Nothing is passed to ``eval``. Names, filters, types and sizes are validated at compile time, so a compiled template
cannot fail on any turn. Literal template text is written verbatim; values computed from a turn are escaped.
"""

import operator
from collections.abc import Callable, Mapping
from itertools import product
from typing import Any, NamedTuple

from aislewright.llm.template_syntax import Node, TemplateError, parse

# Each variable can reference the previous one twice, so without limits a few lines could exhaust memory.
MAX_EXPRESSION_NODES = 512
MAX_CONSTANT_CHARS = 2**20


class Turn(NamedTuple):
    """The conversation context exposed to a template: one turn, its zero-based index, and the total turn count."""

    role: str
    content: str
    index0: int
    length: int


class Page:
    """Rendered text and the (start, end) code point offsets of its generation blocks."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.spans: list[tuple[int, int]] = []
        self.length = 0

    def write(self, text: str) -> None:
        """Append ``text``."""
        self.pieces.append(text)
        self.length += len(text)


Renderer = Callable[[Page, Turn | None], None]


class Template(NamedTuple):
    """Renderers for the text before, inside and after the message loop. Any range of turns can be rendered alone."""

    opening: Renderer
    turn: Renderer
    closing: Renderer


class _Operation(NamedTuple):
    """An operator or filter implementation, with a mapping from accepted operand types to result type."""

    function: Callable[..., Any]
    signatures: Mapping[tuple, type]


_LIST_TYPE = list | tuple
_ORDERING_SIGNATURES = {(int, int): bool, (str, str): bool}
_OPERATIONS = {
    # These three accept any operands; ``_types`` special-cases their result types.
    "or": _Operation(lambda left, right: left or right, {}),
    "and": _Operation(lambda left, right: left and right, {}),
    "list": _Operation(lambda *items: items, {}),
    "not": _Operation(operator.not_, {(object,): bool}),
    "==": _Operation(operator.eq, {(object, object): bool}),
    "!=": _Operation(operator.ne, {(object, object): bool}),
    "<": _Operation(operator.lt, _ORDERING_SIGNATURES),
    "<=": _Operation(operator.le, _ORDERING_SIGNATURES),
    ">": _Operation(operator.gt, _ORDERING_SIGNATURES),
    ">=": _Operation(operator.ge, _ORDERING_SIGNATURES),
    "in": _Operation(
        lambda item, container: item in container,
        {(str, str): bool, (object, _LIST_TYPE): bool},
    ),
    "+": _Operation(
        operator.add,
        {(int, int): int, (str, str): str, (tuple, tuple): tuple, (list, list): list},
    ),
    "-": _Operation(operator.sub, {(int, int): int}),
    "~": _Operation(lambda left, right: f"{left}{right}", {(object, object): str}),
    "%": _Operation(
        lambda dividend, divisor: dividend % divisor if divisor else 0,
        {(int, int): int},
    ),
    "|length": _Operation(len, {(str | _LIST_TYPE,): int}),
    "|lower": _Operation(str.lower, {(str,): str}),
    "|title": _Operation(str.title, {(str,): str}),
    "|trim": _Operation(str.strip, {(str,): str}),
    "|upper": _Operation(str.upper, {(str,): str}),
}
_LOOP_FIELDS = {
    "first": lambda turn: turn.index0 == 0,
    "index": lambda turn: turn.index0 + 1,
    "index0": operator.attrgetter("index0"),
    "last": lambda turn: turn.index0 + 1 == turn.length,
    "length": operator.attrgetter("length"),
}
_FIELDS = _LOOP_FIELDS | {
    name: operator.attrgetter(name) for name in ("role", "content")
}
# Field types are the same in every turn, so one sample is enough for type inference.
_SAMPLE_TURN = Turn("user", "text", 0, 1)


def compile_template(
    source: str, constants: Mapping[str, Any], escape: Callable[[str], str]
) -> Template:
    """Compile a template into renderers. It must contain exactly one top-level loop over ``messages``."""
    statements = fold_constants(source, constants).children
    if (
        len(
            loop_indices := [
                i for i, node in enumerate(statements) if node.kind == "for"
            ]
        )
        != 1
    ):
        raise TemplateError("a template needs exactly one loop over messages")
    sections = (
        statements[: loop_indices[0]],
        statements[loop_indices[0]].children,
        statements[loop_indices[0] + 1 :],
    )
    return Template(
        *(_compile_statement(_block(section), escape) for section in sections)
    )


def fold_constants(source: str, constants: Mapping[str, Any]) -> Node:
    """Return the AST with ``constants`` folded, names resolved, dead branches removed and adjacent text merged."""
    try:
        return _fold(
            parse(source),
            {name: Node("constant", value) for name, value in constants.items()},
        )
    except RecursionError:
        raise TemplateError("the template is nested too deeply") from None


def _fold(node: Node, scope: dict[str, Node]) -> Node:
    match node:
        case ("name", name, _):
            if name not in scope:
                raise TemplateError(f"'{name}' is not available here")
            return scope[name]
        case ("set", name, (value,)):
            scope[name] = _validate_expression(_fold(value, scope))
            return Node("block")
        case ("block", _, statements):
            # Variables are block-scoped, so no state carries over between turns.
            block_scope = dict(scope)
            return _block(
                tuple(_fold(statement, block_scope) for statement in statements)
            )
        case ("for", name, (body,)):
            fields = {f"loop.{field}": Node("field", field) for field in _LOOP_FIELDS}
            fields |= {
                f"{name}.{field}": Node("field", field) for field in ("role", "content")
            }
            return Node("for", None, (_fold(body, scope | fields),))
    match node := node._replace(
        children=tuple(_fold(child, scope) for child in node.children)
    ):
        case ("if", _, (("constant", condition, _), then, otherwise)):
            return then if condition else otherwise
        case ("print", _, (value,)):
            return _printed(value)
        case ("apply", _, operands) if all(
            operand.kind == "constant" for operand in operands
        ):
            return _validate_expression(
                Node(
                    "constant",
                    _compile_expression(_validate_expression(node))(_SAMPLE_TURN),
                )
            )
        case ("apply", _, _):
            return _validate_expression(node)
    return node


def _validate_expression(expression: Node) -> Node:
    """Check that ``expression`` is within the size limits and well typed on every branch, then return it."""
    if (
        _count_nodes(expression) > MAX_EXPRESSION_NODES
        or len(str(expression.value)) > MAX_CONSTANT_CHARS
    ):
        raise TemplateError("an expression is too large")
    _types(expression)
    return expression


def _count_nodes(node: Node) -> int:
    return 1 + sum(map(_count_nodes, node.children))


def _types(expression: Node) -> set[type]:
    """Return all possible result types of an expression."""
    match expression:
        case ("constant" | "field", _, _):
            return {type(_compile_expression(expression)(_SAMPLE_TURN))}
        case ("if", _, (_, left, right)) | ("apply", "or" | "and", (left, right)):
            return _types(left) | _types(right)
        case ("apply", "list", _):
            return {tuple}
    return {
        _result_type(expression.value, arg_types)
        for arg_types in product(*map(_types, expression.children))
    }


def _result_type(name: str, arg_types: tuple[type, ...]) -> type:
    if name not in _OPERATIONS:
        raise TemplateError(f"there is no filter '{name[1:]}'")
    for accepted_types, return_type in _OPERATIONS[name].signatures.items():
        if all(map(issubclass, arg_types, accepted_types)):
            return return_type
    raise TemplateError(
        f"'{name}' cannot take {' and '.join(arg_type.__name__ for arg_type in arg_types)}"
    )


def _printed(value: Node) -> Node:
    """Split an output expression into literal text and computed values, since only the latter are escaped."""
    match value:
        case ("constant", constant, _):
            return Node("text", str(constant))
        case ("if", _, (condition, then, otherwise)):
            return Node("if", None, (condition, _printed(then), _printed(otherwise)))
        case ("apply", "~" | "+", operands) if _types(value) == {str}:
            return _block(tuple(map(_printed, operands)))
    return Node("print", None, (value,))


def _block(statements: tuple[Node, ...]) -> Node:
    merged: list[Node] = []
    for node in (
        child
        for stmt in statements
        for child in (stmt.children if stmt.kind == "block" else [stmt])
    ):
        if node.kind == "text" and merged and merged[-1].kind == "text":
            merged[-1] = Node("text", merged[-1].value + node.value)
        elif node != Node("text", ""):
            merged.append(node)
    return Node("block", None, tuple(merged))


def _compile_expression(expression: Node) -> Callable[[Turn], Any]:
    kind, value, children = expression
    operands = [_compile_expression(child) for child in children]
    if kind == "constant":
        return lambda turn: value
    if kind == "field":
        return _FIELDS[value]
    if kind == "if":
        condition, then, otherwise = operands
        return lambda turn: then(turn) if condition(turn) else otherwise(turn)
    function = _OPERATIONS[value].function
    return lambda turn: function(*[operand(turn) for operand in operands])


def _compile_statement(statement: Node, escape: Callable[[str], str]) -> Renderer:
    kind, text, children = statement
    if kind == "text":
        return lambda buffer, turn: buffer.write(text)
    if kind == "print":
        evaluate = _compile_expression(children[0])
        return lambda buffer, turn: buffer.write(escape(str(evaluate(turn))))
    if kind == "if":
        condition, then, otherwise = _compile_expression(children[0]), *(
            _compile_statement(child, escape) for child in children[1:]
        )
        return lambda buffer, turn: (then if condition(turn) else otherwise)(
            buffer, turn
        )
    if kind == "for":
        raise TemplateError("the loop over messages must be outside all other tags")
    renderers = [_compile_statement(child, escape) for child in children]

    def render(buffer: Page, turn: Turn | None) -> None:
        start = buffer.length
        n_prior_spans = len(buffer.spans)
        for renderer in renderers:
            renderer(buffer, turn)
        if kind == "generation":
            buffer.spans[n_prior_spans:] = [(start, buffer.length)]

    return render
