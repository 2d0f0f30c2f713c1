"""Strict JSON parsing on top of Spark's parsers.

Spark stops at the end of the first value, so it accepts '{"a": 1} rest' as valid. Both parsers here therefore parse
the text as the first element of an array and accept it only if the second element is the sentinel they appended. The
sentinel contains a hash of the text, so the input cannot spoof it.
"""

from collections.abc import Iterable

from aislewright.functions.expressions import let, quoted

_SENTINEL_KEY = "end_of_text"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Matches the next member of a valid object unless its value is an array or object. Captures non-string values.
_SCALAR_MEMBER_PATTERN = (
    rf"\G\s*+[{{,]\s*+{_STRING_PATTERN}\s*+:\s*+(?:{_STRING_PATTERN}|([\w.+-]++))"
)
_TOKEN_PATTERN = rf'{_STRING_PATTERN}|[\[\]{{}},:]|[^"\[\]{{}},:]++'


def parse_value(text: str) -> str:
    """Parse ``text`` as a variant, returning null unless it is exactly one valid JSON value."""
    is_valid = f"try_variant_get(pair, '$[1].{_SENTINEL_KEY}', 'string') = {_sentinel_value(text)}"
    return let(
        "pair",
        f"try_parse_json({_append_sentinel(text)})",
        f"IF({is_valid}, variant_get(pair, '$[0]'), NULL)",
    )


def is_variant_type(variant: str, type_name: str) -> str:
    """Check whether ``variant`` has the given type ('OBJECT', 'ARRAY' or 'STRING'); false if it is null."""
    return f"(startswith(schema_of_variant({variant}), {quoted(type_name)}) IS TRUE)"


def parse_object(text: str) -> str:
    """Parse a JSON object into the arrays ``keys``, ``texts`` and ``literals``; return null for any other input.

    ``texts`` holds decoded strings, null for JSON nulls and all other values verbatim, since Spark would otherwise
    turn 0.0004 into '4.0E-4'. An entry in ``literals`` is empty if and only if the value is a string. Members are in
    reverse order, so looking up a duplicate key returns its last value.
    """
    parsed_pair = f"from_json({_append_sentinel(text)}, 'array<map<string, string>>', {_STRICT_JSON_OPTIONS})"
    members = let(
        "literals",
        let(
            "plain",
            f"regexp_extract_all({text}, {quoted(_SCALAR_MEMBER_PATTERN)}, 1)",
            f"IF(size(plain) < size(pair[0]), {_extract_nested_literals(text)}, plain)",
        ),
        """named_struct(
            'keys', reverse(map_keys(pair[0])),
            'texts', reverse(zip_with(map_values(pair[0]), literals,
                (parsed, literal) -> IF(parsed IS NOT NULL AND literal <> '', literal, parsed))),
            'literals', reverse(zip_with(map_keys(pair[0]), literals, (key, literal) -> coalesce(literal, ''))))""",
    )
    is_valid = f"get(pair, 0) IS NOT NULL AND try_element_at(get(pair, 1), '{_SENTINEL_KEY}') = {_sentinel_value(text)}"
    return let("pair", parsed_pair, f"IF({is_valid}, {members}, NULL)")


def get_member_texts(members: str, keys: Iterable[str]) -> str:
    """Return the array of texts for ``keys`` in a ``parse_object`` result, with null for missing keys or null values."""
    return get_member_texts_by_expr(members, f"array({', '.join(map(quoted, keys))})")


def get_member_texts_by_expr(members: str, keys_expr: str) -> str:
    """Like ``get_member_texts``, but take the keys as a SQL array expression."""
    return f"transform({keys_expr}, key -> get({members}.texts, {_key_index(members, 'key')}))"


def is_string_member(members: str, key: str) -> str:
    """Check whether the value for ``key`` in a ``parse_object`` result is a string."""
    return f"(get({members}.literals, {_key_index(members, quoted(key))}) <=> '')"


def _key_index(members: str, key: str) -> str:
    return f"INT(array_position({members}.keys, {key})) - 1"


def _sentinel_value(text: str) -> str:
    return f"STRING(xxhash64({text}))"


def _append_sentinel(text: str) -> str:
    return f"""concat('[', {text}, ', {{"{_SENTINEL_KEY}": "', {_sentinel_value(text)}, '"}}]')"""


def _extract_nested_literals(text: str) -> str:
    """Extract a valid object's values verbatim (empty for strings) by splitting on top-level colons and commas."""
    scan_state = """aggregate(tokens, named_struct('n', 1, 'depth', 0, 'cuts', CAST(array() AS ARRAY<INT>)),
        (scan, token) -> named_struct(
            'n', scan.n + 1,
            'depth', scan.depth + INT(token IN ('[', '{')) - INT(token IN (']', '}')),
            'cuts', IF(scan.depth = 1 AND token IN (':', ',', '}'), array_append(scan.cuts, scan.n), scan.cuts)))"""
    raw_value = r"btrim(array_join(slice(tokens, cuts[n] + 1, cuts[n + 1] - cuts[n] - 1), ''), ' \t\r\n')"
    literal = let("value", raw_value, """IF(startswith(value, '"'), '', value)""")
    literals = let(
        "cuts",
        f"{scan_state}.cuts",
        f"transform(sequence(0, size(cuts) - 2, 2), n -> {literal})",
    )
    return let(
        "tokens", f"regexp_extract_all({text}, {quoted(_TOKEN_PATTERN)}, 0)", literals
    )
