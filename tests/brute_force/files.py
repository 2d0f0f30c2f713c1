"""Reference implementations of the saved JSON record and CSV snapshot queries, using the standard library."""

import csv
import io
import json
import re
from collections import Counter

from tests.brute_force import sheets
from tests.brute_force.pages import to_store_price
from tests.brute_force.tables import (
    InputTables,
    first,
    group_by,
    na_to_none,
    select_fields,
)

CSV_KEYS = (
    "Name SKU Supplier All_Images Region Brand Quantity Pieces_in_Pack Coverage_M2 Volume_M3 Product_Length_M "
    "Product_Width Product_Thickness Product_Weight_Kg Product_Type Material description"
).split()
TEXT_KEYS = {
    key.lower().replace(" ", "_"): key
    for key in [*CSV_KEYS, "Select Task", "Material Unit"]
}
TEXT_KEYS["url"] = "Link"
STORE_FIELDS = " ".join([*TEXT_KEYS, "price"])
NUMBER_PATTERN = r"[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"


class RawJsonNumber(str):
    """The original text of a JSON number."""


class FileOracle(InputTables):
    def saves(self):
        saves = sorted(
            self.rows("product_saves"), key=lambda save: (save.saved_at, save.save_id)
        )
        for save in saves:
            try:
                value = json.loads(
                    save.payload or "",
                    parse_float=RawJsonNumber,
                    parse_int=RawJsonNumber,
                )
            except ValueError:
                value = None
            save.record = value if isinstance(value, dict) else None
        return saves

    def runs(self):
        return group_by(
            (save for save in self.saves() if save.record is not None),
            lambda save: save.run_id,
        )

    def save_record_validation(self):
        for save in self.saves():
            link, price = (
                (save.record or {}).get(key) for key in ("Link", "Price_Inc_VAT")
            )
            is_number = isinstance(price, RawJsonNumber) or re.fullmatch(
                r"-?[0-9]+(\.[0-9]+)?", str(price)
            )
            row = dict.fromkeys(STORE_FIELDS.split()) | {"save_id": save.save_id}
            if save.record is None:
                yield row | {"status": "bad_json"}
            elif type(link) is not str or not link:
                yield row | {"status": "no_link"}
            elif price is not None and (not is_number or to_store_price(price) is None):
                yield row | {"status": "bad_price"}
            else:
                text_fields = {
                    column: save.record.get(key) for column, key in TEXT_KEYS.items()
                }
                yield row | text_fields | {
                    "status": "ok",
                    "price": price and to_store_price(price),
                }

    def _loaded(self, overwrite):
        existing = self.stored()
        store = {
            url: select_fields(row, STORE_FIELDS, save_id=None, action="kept")
            for url, row in existing.items()
        }
        for save in self.save_record_validation():
            if save["status"] == "ok" and (overwrite or save["url"] not in store):
                store[save["url"]] = select_fields(
                    save,
                    f"{STORE_FIELDS} save_id",
                    action="updated" if save["url"] in existing else "inserted",
                )
        return store.values()

    def store_upsert(self):
        return self._loaded(overwrite=True)

    def store_insert_new(self):
        return self._loaded(overwrite=False)

    def store_keyed_lookup(self):
        store = {
            url: select_fields(row, "name sku price", save_id=None)
            for url, row in self.stored().items()
        }
        listings = group_by(self.rows("listing_records"), lambda row: row.run_id)
        saves = group_by(
            zip(self.saves(), self.save_record_validation(), strict=True),
            lambda pair: pair[0].run_id,
        )
        for run in sorted(
            self.rows("crawl_runs"), key=lambda run: (run.started_at, run.run_id)
        ):
            for link in {row.link for row in listings[run.run_id]}:
                result = store.get(
                    link, dict.fromkeys(["name", "sku", "price", "save_id"])
                )
                yield {
                    "run_id": run.run_id,
                    "link": link,
                    "found": link in store,
                } | result
            store |= {
                row["url"]: select_fields(row, "name sku price save_id")
                for _, row in saves[run.run_id]
                if row["url"]
            }

    def stream_store_upsert(self):
        return [
            select_fields(row, f"{STORE_FIELDS} save_id") for row in self.store_upsert()
        ]

    def snapshot_csv_export(self):
        keys = select_fields(
            TEXT_KEYS, "name all_images description", link="Link", price="Price_Inc_VAT"
        )
        for run_id, saves in self.runs().items():
            n_cols = len({key for save in saves for key in save.record})
            for save in saves:
                cells = {
                    column: save.record.get(key) or None for column, key in keys.items()
                }
                yield cells | {
                    "run_id": run_id,
                    "n_columns": n_cols,
                    "n_filled": sum(map(bool, save.record.values())),
                }

    def stream_snapshot_export(self):
        counts = Counter(
            (row["run_id"], row["link"] or "") for row in self.snapshot_csv_export()
        )
        return [
            {"run_id": run_id, "link": link, "n_records": count}
            for (run_id, link), count in counts.items()
        ]

    def incremental_snapshot_saves(self):
        for run_id, saves in self.runs().items():
            snapshots, total = [(None, 0)], 0
            batches = group_by(saves, lambda save: save.batch_id).values()
            for batch in sorted(
                batches, key=lambda batch: (batch[-1].saved_at, batch[0].batch_id)
            ):
                total += len(batch)
                if total >= snapshots[-1][1] + 20:
                    snapshots.append((batch[0].batch_id, total))
            snapshots.append((None, total))
            for snapshot_no, (batch_id, total) in enumerate(snapshots[1:], 1):
                row_counts = {
                    "total_rows": total,
                    "new_rows": total - snapshots[snapshot_no - 1][1],
                }
                yield row_counts | {
                    "run_id": run_id,
                    "snapshot_no": snapshot_no,
                    "batch_id": batch_id,
                    "is_final": batch_id is None,
                }

    def snapshot_csv_import(self):
        for file in sorted(
            self.rows("snapshot_files"),
            key=lambda file: (file.written_at, file.file_id),
        ):
            text = (file.content or "").encode().decode("utf-8-sig")
            records = filter(None, csv.reader(io.StringIO(text, newline="")))
            header = [name.lower() for name in next(records, [])]
            for record_no, record in enumerate(records, 1):
                if len(record) == len(header):
                    cells = {
                        name: na_to_none(cell) or None
                        for name, cell in zip(header, record, strict=True)
                    }
                    price = cells.get("price_inc_vat") or ""
                    is_old_layout = "quantity_per_pack" in cells
                    yield {key.lower(): cells.get(key.lower()) for key in CSV_KEYS} | {
                        "file_id": file.file_id,
                        "record_no": record_no,
                        "layout": "old" if is_old_layout else "current",
                        "url": cells.get("link"),
                        "price": (
                            float(price)
                            if re.fullmatch(NUMBER_PATTERN, price)
                            else None
                        ),
                        "quantity": cells.get(
                            "quantity_per_pack" if is_old_layout else "quantity"
                        ),
                    }

    def _newest_filed(self):
        return {row["url"]: row for row in self.snapshot_csv_import() if row["url"]}

    def snapshot_store_backfill(self):
        stored = self.stored()
        for row in (
            row for url, row in self._newest_filed().items() if url not in stored
        ):
            text = (row["volume_m3"] or "").strip()
            labels = {"(Calculated)": "calculated", "(Est. from density)": "density"}
            source = first(
                (source for label, source in labels.items() if text.endswith(label)),
                "spec",
            )
            is_raw = row["layout"] == "old" and source == "spec"
            volume = (
                sheets.parse_valid_amount(text, sheets.VOLUME_FACTORS)
                if is_raw
                else _match_to_float(re.match(NUMBER_PATTERN, text))
            )
            yield select_fields(row, "url file_id name sku brand price") | {
                "length_m": _parse_measure(
                    row, "product_length_m", sheets.LENGTH_FACTORS
                ),
                "width_m": _parse_measure(row, "product_width", sheets.LENGTH_FACTORS),
                "thickness_m": _parse_measure(
                    row, "product_thickness", sheets.LENGTH_FACTORS
                ),
                "coverage_m2": _parse_measure(row, "coverage_m2", sheets.AREA_FACTORS),
                "volume_m3": volume,
                "volume_source": None if volume is None else source,
            }

    def snapshot_store_reconcile(self):
        snapshot_rows = self._newest_filed()
        stored_rows = self.stored()
        for url in stored_rows.keys() - snapshot_rows.keys():
            yield {"url": url, "status": "store_only", "differing": [], "file_id": None}
        for url, row in snapshot_rows.items():
            differing = []
            if url in stored_rows:
                stored = vars(stored_rows[url])
                differing = [
                    col
                    for col in ("name", "sku", "brand")
                    if row[col] != (na_to_none(stored[col]) or None)
                ]
                prices = [
                    float(price)
                    for price in (row["price"], stored["price"])
                    if price is not None
                ]
                differing += ["price"] * (
                    len(prices) == 1
                    or max(prices, default=0) - min(prices, default=0) > 0.001
                )
            status = (
                "file_only"
                if url not in stored_rows
                else "differs" if differing else "same"
            )
            yield select_fields(row, "url file_id", status=status, differing=differing)


def _match_to_float(match):
    return match and float(match[0])


def _parse_measure(row, column, factors):
    if row["layout"] == "old":
        return sheets.parse_valid_amount(row[column], factors)
    return _match_to_float(re.fullmatch(NUMBER_PATTERN, (row[column] or "").strip()))
