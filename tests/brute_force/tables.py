"""Load input tables as lists of rows."""

from collections import defaultdict
from types import SimpleNamespace

import pyarrow.parquet as pq


class InputTables:
    def __init__(self, data_dir, **overrides):
        self.data_dir, self.replaced = data_dir, overrides

    def rows(self, table_name):
        """Return the table's override if one was given, otherwise its deduplicated rows."""
        if table_name in self.replaced:
            return self.replaced[table_name]
        rows = {
            tuple(row.values()): row
            for row in pq.read_table(
                f"{self.data_dir}/{table_name}.parquet"
            ).to_pylist()
        }
        return [SimpleNamespace(**row) for row in rows.values()]

    def stored(self):
        return {row.url: row for row in self.rows("products")}


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def select_fields(record, names, **extra_fields):
    values = record if isinstance(record, dict) else vars(record)
    return {name: values[name] for name in names.split()} | extra_fields


def na_to_none(text):
    return None if text == "N/A" else text


def first(items, default=None):
    return next(iter(items), default)


def coalesce(*values):
    return first(value for value in values if value is not None)
