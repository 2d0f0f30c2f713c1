"""General-purpose builders for SQL expression strings."""

from collections.abc import Mapping, Sequence


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def record(**fields: str) -> str:
    """Build a struct from the named expressions."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``body`` with ``name`` bound to ``value``, computed once even where Spark inlines the result."""
    return f"transform(array({value}), {name} -> {body})[0]"


def map_lookup(text: str, mapping: Mapping[str, str | float]) -> str:
    """Look up ``text`` in ``mapping``, returning null if the key is missing."""
    when_clauses = (
        f"WHEN {quoted(key)} THEN {quoted(value) if isinstance(value, str) else f'{value}D'}"
        for key, value in mapping.items()
    )
    return f"CASE {text} {' '.join(when_clauses)} END"


def matching_condition_names(conditions: Mapping[str, str]) -> str:
    """Return an array of the names whose condition is true, in the order given."""
    name_exprs = ", ".join(
        f"IF({condition}, {quoted(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"array_compact(array({name_exprs}))"


def build_pushdown_filter(column: str, values: Sequence[int]) -> str:
    """Build a predicate that lets Parquet skip pages that cannot contain any of ``values``.

    Parquet evaluates each equality in an OR separately. With an IN list, it only skips pages outside the list's
    min/max range.
    """
    if len(values) < 2:
        return f"{column} = {values[0]}L" if values else "false"
    return f"({build_pushdown_filter(column, values[::2])} OR {build_pushdown_filter(column, values[1::2])})"
