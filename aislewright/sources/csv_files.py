"""Read CSV files of any size and header in parallel, including files with multiline fields.

Whether a line starts a record depends on every preceding quote. However, a line or block of lines has only two possible
initial states: inside or outside a quoted field. Each block is therefore summarized for both states, and one pass over
the summaries resolves the actual state (see Ge et al., 2019). The text itself is shuffled only once.
"""

from pyspark.sql import DataFrame, SparkSession

from aislewright.frames import add, aggregate_by
from aislewright.functions.csv_text import ends_inside_quotes
from aislewright.operators.keyed import lookup_avoiding_shuffle
from aislewright.sources.scratch import materialize

_FILE_COLUMNS = ["file_id", "file_name", "written_at"]


def read_csv_files(
    spark: SparkSession, path: str | list[str], records_per_part: int = 2_000
) -> DataFrame:
    """Recursively read the CSV files under each ``path`` into the ``snapshot_files`` format, for importing exports.

    Files are split into parts of at most ``records_per_part`` records, each with the file's header and a
    ``records_before`` offset.
    """
    lines = spark.read.text(
        path, lineSep="\n", recursiveFileLookup=True, pathGlobFilter="*.csv"
    ).selectExpr(
        "xxhash64(_metadata.file_path) AS file_id",
        "_metadata.file_name",
        "_metadata.file_modification_time AS written_at",
        "_metadata.file_block_length < _metadata.file_size AS is_split",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line_no",
        "value AS line",
        r"value NOT IN ('', '\r') AS has_text",
    )
    lines = materialize(
        add(
            lines,
            opens=ends_inside_quotes("line"),
            stays_open=ends_inside_quotes("""concat('"', line)"""),
        )
    )
    with_offsets = lookup_avoiding_shuffle(
        lines,
        _compute_block_offsets(lines.filter("is_split")),
        ["file_id", "block"],
        spread_by="line_no",
    )
    # ``stretch`` groups the records that start in the same block. Its value is their record offset, header included.
    grouped_lines = add(
        with_offsets, stretch="nvl(IF(line_no >= first_start, earlier, previous), 0)"
    )
    parts = materialize(_assemble_parts(grouped_lines, records_per_part))
    headers = parts.filter("is_split AND records_before < 0").selectExpr(
        "file_id", "text AS file_header"
    )
    parts = lookup_avoiding_shuffle(
        parts.filter("records_before >= 0"),
        headers,
        ["file_id"],
        spread_by="records_before",
    )
    return parts.selectExpr(
        *_FILE_COLUMNS,
        "records_before",
        "concat(nvl(header, file_header), text) AS content",
    )


def _compute_block_offsets(lines: DataFrame) -> DataFrame:
    """Compute the offsets of every block except the first in each file.

    ``first_start`` is the first line that starts a record, ``earlier`` is the number of preceding records, and
    ``previous`` is the preceding ``stretch``.
    """
    in_quotes_exprs = {
        "out": _in_quotes_expr("file_id, block", "line_no", 0),
        "in": _in_quotes_expr("file_id, block", "line_no", 1),
    }
    summary_exprs = {
        f"from_{state}": f"""struct(
            count_if(has_text AND NOT inside_{state}) AS n_starts,
            min(line_no) FILTER (WHERE has_text AND NOT inside_{state}) AS first_start,
            max_by(IF(inside_{state}, stays_open, opens), line_no) AS ends_inside)"""
        for state in in_quotes_exprs
    }
    flags = add(
        lines.drop("line"), flips=_quote_toggle_count_expr("file_id, block", "line_no")
    )
    flags = add(
        flags, **{f"inside_{state}": expr for state, expr in in_quotes_exprs.items()}
    )
    blocks = aggregate_by(flags, ["file_id", "block"], **summary_exprs)
    blocks = add(blocks, opens="from_out.ends_inside", stays_open="from_in.ends_inside")
    blocks = add(blocks, flips=_quote_toggle_count_expr("file_id", "block"))
    blocks = add(
        blocks,
        summary=f"IF({_in_quotes_expr('file_id', 'block', 0)}, from_in, from_out)",
    )
    blocks = add(
        blocks,
        earlier=f"nvl(sum(summary.n_starts) {_preceding_rows_window('file_id', 'block')}, 0)",
    )
    blocks = add(
        blocks,
        previous=f"max(IF(summary.n_starts > 0, earlier, NULL)) {_preceding_rows_window('file_id', 'block')}",
    )
    return blocks.filter("block > 0").select(
        "file_id", "block", "summary.first_start", "earlier", "previous"
    )


def _assemble_parts(lines: DataFrame, records_per_part: int) -> DataFrame:
    """Concatenate the lines of each ``stretch`` into parts. The header is its own part, with ``records_before`` -1."""
    window_keys = "file_id, stretch", "block, line_no"
    lines = add(
        add(lines, flips=_quote_toggle_count_expr(*window_keys)),
        inside=_in_quotes_expr(*window_keys, 0),
    ).filter("inside OR has_text")
    lines = add(
        lines,
        record_no=f"stretch + nvl(sum(INT(NOT inside)) {_preceding_rows_window(*window_keys)}, 0) - INT(inside)",
    )
    offset_in_part = f"(record_no - greatest(stretch, 1)) % {records_per_part}"
    lines = add(
        lines, records_before=f"IF(record_no = 0, -1, record_no - 1 - {offset_in_part})"
    )
    text_expr = r"concat(array_join(sort_array(collect_list(struct(block, line_no, line))).line, '\n'), '\n')"
    parts = aggregate_by(
        lines, [*_FILE_COLUMNS, "is_split", "stretch", "records_before"], text=text_expr
    )
    return add(
        parts,
        header=f"max(IF(records_before < 0, text, NULL)) {_preceding_rows_window(window_keys[0], 'records_before')}",
    )


def _quote_toggle_count_expr(partition_by: str, order_by: str) -> str:
    return f"nvl(sum(INT(opens)) {_preceding_rows_window(partition_by, order_by)}, 0)"


def _in_quotes_expr(partition_by: str, order_by: str, initial_state: int) -> str:
    """Build a SQL predicate for whether a line or block starts inside a quoted field.

    ``initial_state`` is 1 if the window partition starts inside quotes, otherwise 0. Each line or block preserves,
    toggles or resets the state, so only toggles since the last reset count.
    """
    return f"(flips - nvl(max(IF(opens = stays_open, flips, NULL)) {_preceding_rows_window(partition_by, order_by)}, -{initial_state})) % 2 = 1"


def _preceding_rows_window(partition_by: str, order_by: str) -> str:
    return f"OVER (PARTITION BY {partition_by} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
