"""Validation and snapshot points for saves, the merged records that workers send to the store as JSON payloads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from aislewright.frames import (
    add,
    add_columns_without_inlining,
    to_select_exprs,
    aggregate_by,
    sql,
)
from aislewright.functions.json_text import (
    is_string_member,
    get_member_texts,
    parse_object,
)
from aislewright.functions.stored import to_store_price
from aislewright.functions.text import DECIMAL_PATTERN, matches
from aislewright.operators.graphs import follow_chains
from aislewright.operators.keyed import with_running_aggregates
from aislewright.sources.schemas import RECORD_KEYS, STORE_COLUMNS

# Number of new records that triggers a run's next cumulative snapshot.
SNAPSHOT_THRESHOLD = 20


def validate_saves(
    saves: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``save_id`` with ``saved_at``, ``status`` and the store columns (null unless status is 'ok').

    The store rejects saves with status 'bad_json', 'no_link' or 'bad_price'; these keep their raw ``payload``.
    ``passthrough_columns`` are returned unchanged.
    """
    parsed_df = add(
        saves.selectExpr(
            "save_id", "saved_at", "payload", *passthrough_columns
        ).distinct(),
        record=parse_object("payload"),
        texts=get_member_texts("record", RECORD_KEYS.values()),
    )
    url, price = (
        f"texts[{STORE_COLUMNS.index(column)}]" for column in ("url", "price")
    )
    is_non_numeric = f"{is_string_member('record', RECORD_KEYS['price'])} AND NOT {matches(price, DECIMAL_PATTERN)}"
    validated_df = add(
        parsed_df,
        # Rounding a number such as 1e-999999999 makes Spark fail, even in a try_cast.
        amount=to_store_price(
            f"IF(abs(try_cast({price} AS DOUBLE)) < 1e-9, '0', {price})"
        ),
        status=f"""CASE
            WHEN record IS NULL THEN 'bad_json'
            WHEN NOT {is_string_member("record", RECORD_KEYS["url"])} OR {url} = '' THEN 'no_link'
            WHEN {price} IS NOT NULL AND ({is_non_numeric} OR amount IS NULL) THEN 'bad_price'
            ELSE 'ok' END""",
        taken="IF(status = 'ok', texts, NULL)",
    )
    column_exprs = {
        column: f"taken[{index}]" for index, column in enumerate(STORE_COLUMNS)
    }
    column_exprs["price"] = "IF(status = 'ok', amount, NULL)"
    return validated_df.selectExpr(
        "save_id",
        "saved_at",
        *passthrough_columns,
        "status",
        *to_select_exprs(payload="IF(status = 'ok', NULL, payload)", **column_exprs),
    )


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the saves that passed validation."""
    return validated_df.filter("status = 'ok'").drop("status", "payload")


def refused(validated_df: DataFrame) -> DataFrame:
    """Return the saves that failed validation, as quarantine rows."""
    return validated_df.filter("status <> 'ok'").selectExpr(
        "save_id", "saved_at", "status", "payload"
    )


def save_records(saves: DataFrame) -> DataFrame:
    """Return the distinct saves whose ``payload`` is a JSON object, replacing it with the parsed ``record``.

    Snapshots include these records whether or not the store accepts them.
    """
    return (
        add_columns_without_inlining(saves.distinct(), record=parse_object("payload"))
        .filter("record IS NOT NULL")
        .drop("payload")
    )


def compute_snapshot_points(
    records: DataFrame, threshold: int = SNAPSHOT_THRESHOLD
) -> DataFrame:
    """Compute each run's snapshot points: after a batch brings pending records to ``threshold``, and at the end."""
    batch_sizes_df = aggregate_by(
        records, ["run_id", "batch_id"], size="count(*)", finished_at="max(saved_at)"
    )
    return snapshot_points_from_batches(
        with_running_aggregates(
            batch_sizes_df,
            ["run_id"],
            ["finished_at", "batch_id"],
            sums={"before": "size"},
        ),
        threshold,
    )


def snapshot_points_from_batches(
    batches: DataFrame, threshold: int = SNAPSHOT_THRESHOLD
) -> DataFrame:
    """Compute snapshot points from ``batches`` (run_id, batch_id, size, and the run's total ``before`` the batch).

    Each snapshot depends on the previous one, but only through its record total. Each batch therefore emits an edge
    from each of the few totals for which it would trigger the next snapshot, and a run's snapshots are the path that
    starts at total 0. See ``compute_snapshot_points``.
    """
    edges_df = sql(
        f"""
        SELECT struct(run_id, saved AS total) AS src, struct(run_id, before + size AS total) AS dst, batch_id
        FROM @batches LATERAL VIEW explode(sequence(greatest(before - {threshold - 1}, 0), before)) AS saved
        WHERE before + size - saved >= {threshold}
        """,
        batches=batches,
    )
    run_totals_df = aggregate_by(batches, ["run_id"], total="sum(size)")
    snapshots_df = follow_chains(
        run_totals_df.selectExpr("struct(run_id, 0L AS total) AS node"), edges_df
    )
    return sql(
        """
        SELECT node.run_id, CAST(steps + 1 AS INT) AS snapshot_no, batch_id, dst.total AS total_rows,
            dst.total - node.total AS new_rows, false AS is_final
        FROM @saves JOIN @successors ON src = node
        UNION ALL
        SELECT run_id, CAST(steps + 1 AS INT), NULL, total, total - saved, true
        FROM (SELECT node.run_id, max(steps) AS steps, max(node.total) AS saved FROM @saves GROUP BY node.run_id)
        JOIN @runs USING (run_id)
        """,
        saves=snapshots_df,
        successors=edges_df,
        runs=run_totals_df,
    )
