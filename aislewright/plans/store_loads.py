"""Jobs that load saved records and historical snapshots into the store."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame

from aislewright.operators import saves as save_rules
from aislewright.operators.catalogue import to_store_rows
from aislewright.operators.snapshots import (
    RECORD_COLUMNS,
    align_records,
    recover_products,
)
from aislewright.sources.scratch import materialize
from aislewright.sources.store import set_up_store
from aislewright.sources.tables import Table

LoadMode = Literal["upsert", "insert_new"]


def validate_and_quarantine_saves(
    saves: DataFrame, quarantine_path: str, carried: Sequence[str] = ()
) -> DataFrame:
    """Validate saves, quarantine the rejected ones with their payload, and return all saves with their status."""
    validated = materialize(save_rules.validate_saves(saves, carried))
    Table(saves.sparkSession, quarantine_path, key=["save_id"]).insert_new(
        save_rules.refused(validated)
    )
    return validated


def load_saves(
    saves: DataFrame, store_path: str, quarantine_path: str, mode: LoadMode = "upsert"
) -> int:
    """Apply the valid saves to the store in one atomic write, and return the number of rows written.

    Mode 'upsert' keeps the latest save per URL. Mode 'insert_new' inserts the earliest, and only for new URLs.
    """
    store = set_up_store(saves.sparkSession, store_path)
    apply_saves = {
        "upsert": store.apply_last_saves,
        "insert_new": store.insert_first_saves,
    }[mode]
    return apply_saves(
        save_rules.filter_accepted(
            validate_and_quarantine_saves(saves, quarantine_path)
        )
    )


def import_snapshots(
    snapshot_files: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Write the valid records of CSV snapshots to one table, quarantine the malformed ones, and return the table."""
    records = _read_snapshots(snapshot_files, quarantine_path, reason="damage")
    table = Table(snapshot_files.sparkSession, table_path, key=["file_id", "record_no"])
    return table.replace(
        records.filter("damage IS NULL").selectExpr(
            "file_id", "record_no", "layout", *RECORD_COLUMNS
        )
    )


def backfill_store(
    snapshot_files: DataFrame, store_path: str, quarantine_path: str
) -> DataFrame:
    """Insert products from CSV snapshots that are missing from the store, and return them as detail records."""
    records = _read_snapshots(
        snapshot_files,
        quarantine_path,
        reason="coalesce(damage, IF(url IS NULL, 'no_url', NULL))",
    )
    store = set_up_store(snapshot_files.sparkSession, store_path)
    recovered = materialize(store.without_stored(recover_products(records)))
    store.insert_products(to_store_rows(recovered))
    return recovered


def _read_snapshots(
    snapshot_files: DataFrame, quarantine_path: str, reason: str
) -> DataFrame:
    records = materialize(align_records(snapshot_files))
    records_with_reason = records.selectExpr(
        "file_id", "file_name", "record_no", f"{reason} AS reason", "text"
    )
    quarantine = Table(
        snapshot_files.sparkSession, quarantine_path, key=["file_id", "record_no"]
    )
    quarantine.insert_new(records_with_reason.filter("reason IS NOT NULL"))
    return records
