"""The product store: one row per product URL."""

from pyspark.sql import DataFrame, SparkSession

from aislewright.frames import add
from aislewright.operators.keyed import first_per_key, last_per_key
from aislewright.sources import schemas
from aislewright.sources.tables import Table

# New rows get a surrogate key hashed from the URL. Unlike a sequence, it needs no coordination and is stable on retry.
_DERIVED_ID_EXPR = "shiftrightunsigned(xxhash64(url), 1)"
_SAVE_ORDER = ["saved_at", "save_id"]


class ProductStore(Table):
    """The product table, keyed by ``url``. Measurements are stored as strings, and 'N/A' marks missing values."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, key=["url"])

    def replace(self, rows: DataFrame, read_at: int | None = None) -> DataFrame:
        """Overwrite the store with ``rows``, compact it for lookups, and return the stored rows."""
        super().replace(rows, read_at)
        self.compact()
        return self.read()

    def load(self, products: DataFrame) -> int:
        """Import rows with new URLs from another product table, preserving their IDs."""
        return self.insert_new(first_per_key(products, ["url"], ["id"]))

    def insert_products(self, rows: DataFrame) -> int:
        """Insert the ``rows`` with new URLs, generating their IDs. The input must be unique by URL."""
        return self.insert_new(add(rows, id=_DERIVED_ID_EXPR))

    def append_products(self, rows: DataFrame, checked_version: int) -> int:
        """Like ``insert_products``, for URLs absent at ``checked_version``. Recheck only if the store has changed."""
        if self.version != checked_version:
            return self.insert_products(rows)
        return self.append(add(rows, id=_DERIVED_ID_EXPR), read_at=checked_version)

    def insert_first_saves(self, saves: DataFrame) -> int:
        """Insert the earliest save of each new URL. Existing rows are never updated."""
        return self.insert_products(first_per_key(saves, ["url"], _SAVE_ORDER))

    def apply_last_saves(self, saves: DataFrame, however_old: bool = False) -> int:
        """Upsert the latest save of each URL, replacing the whole row.

        Saves that are not newer than the stored row are skipped unless ``however_old`` is set.
        """
        version = self.version
        stored = self.covering(saves, ["id", *_SAVE_ORDER])
        stored = stored.selectExpr(
            "url", "id AS stored_id", "struct(saved_at, save_id) AS stored_save"
        )
        upsert_condition = f"{however_old} OR stored_save.save_id IS NULL OR struct(saved_at, save_id) > stored_save"
        updates = (
            last_per_key(saves, ["url"], _SAVE_ORDER)
            .join(stored, "url", "left")
            .filter(upsert_condition)
        )
        rows = add(updates, id=f"coalesce(stored_id, {_DERIVED_ID_EXPR})").drop(
            "stored_id", "stored_save"
        )
        return self.upsert(rows, read_at=version)


def set_up_store(spark: SparkSession, path: str) -> ProductStore:
    """Open or create the store at ``path``, adding any columns missing from an older schema."""
    store = ProductStore(spark, path)
    store.ensure_columns(schemas.STORE_SCHEMA)
    return store
