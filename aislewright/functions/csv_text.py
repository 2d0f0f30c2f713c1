"""Split CSV text stored in a column into records and cells.

Spark's CSV source only reads files and cannot number records, and ``from_csv`` takes one record with a known schema.
Snapshot schemas vary between files, so they are parsed with regular expressions instead.
"""

from aislewright.functions.expressions import quoted
from aislewright.functions.text import matches

_QUOTED_PREFIX_PATTERN = r'"(?:[^"]++|"")*+'
# A quote is special only at the start of a cell. An unclosed quote consumes the rest of the file.
_CELL_PATTERN = rf'(?:{_QUOTED_PREFIX_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = (
    rf"\G(?:\A\uFEFF)?+(?:\r?\n)*+(?!\z)({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)"
)
_QUOTED_CONTENT_PATTERN = r'\A"((?:[^"]++|"")*+)"'


def records(content: str) -> str:
    """Split CSV content into records, keeping the header and dropping the BOM, line terminators and empty lines."""
    return f"regexp_extract_all({content}, {quoted(_RECORD_PATTERN)}, 1)"


def cells(record: str) -> str:
    """Split a record into cells, preserving their quotes."""
    return (
        f"regexp_extract_all(concat(',', {record}), {quoted(f',({_CELL_PATTERN})')}, 1)"
    )


def has_unclosed_quote(cell: str) -> str:
    """Check whether ``cell`` has an opening quote but no closing quote."""
    return matches(cell, _QUOTED_PREFIX_PATTERN)


def unquote_cell(cell: str) -> str:
    """Strip the enclosing quotes from a quoted ``cell`` and unescape doubled quotes."""
    unquoted = f"regexp_replace({cell}, {quoted(_QUOTED_CONTENT_PATTERN)}, '$1')"
    return f"""IF(startswith({cell}, '"'), replace({unquoted}, '""', '"'), {cell})"""


def ends_inside_quotes(line: str) -> str:
    """Check whether a record's first line ends inside a quoted cell, making it a multiline record."""
    return matches(line, rf"(?:{_CELL_PATTERN},)*+{_QUOTED_PREFIX_PATTERN}")
