"""Build and maintain a product catalogue from a shop's fetched pages.

All jobs write their output under --home: store, pages, readings, snapshots, exports, tables/NAME, quarantine/NAME
and progress/NAME.
"""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from aislewright.operators.fetches import Pages
from aislewright.operators.saves import save_records
from aislewright.plans import discovery, enrichment, page_intake, store_loads
from aislewright.plans.archive_pruning import RETENTION_DAYS, prune_archive
from aislewright.plans.catalogue_run import run_catalogue
from aislewright.plans.snapshot_export import export_products, export_records
from aislewright.plans.store_lookups import lookup_urls
from aislewright.queries import all_queries
from aislewright.session import build_session, configure_session
from aislewright.shop import DEFAULT_SHOP, Shop
from aislewright.sources.archive import PageArchive
from aislewright.sources.csv_files import read_csv_files
from aislewright.sources.folders import CommitLog, Folder
from aislewright.sources.inputs import (
    ARCHIVE_PLACE,
    union_page_kinds,
    open_pages,
    read_input,
)
from aislewright.sources.scratch import materialize, scratch_scope
from aislewright.sources.store import ProductStore, set_up_store
from aislewright.sources.tables import Table
from aislewright.streaming import monitors, store_feeds
from aislewright.streaming.runner import BATCH_BYTES, read_input_stream, start


@dataclass(frozen=True)
class CommandContext:
    """The Spark session, parsed options and I/O helpers for one CLI invocation."""

    spark: SparkSession
    options: Namespace

    @property
    def shop(self) -> Shop:
        """The shop configuration built from the CLI options."""
        return Shop(self.options.base_url, self.options.supplier, self.options.region)

    def paths(self, *names: str) -> list[str]:
        """Resolve ``names`` to paths under --home."""
        return [f"{self.options.home}/{name}" for name in names]

    def table(self, name: str) -> DataFrame:
        """Read an input table."""
        return read_input(self.spark, self.options.input, name)

    def product_pages(self) -> Pages:
        """Open the product pages for jobs that read only selected fetches."""
        return open_pages(self.spark, self.options.input, "product")

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a file stream."""
        return read_input_stream(
            self.spark, self.options.input, name, self.options.batch_bytes
        )

    def page_stream(self) -> DataFrame:
        """Return the union of the category and product page streams."""
        return union_page_kinds(
            self.stream("category_pages"), self.stream("product_pages")
        )

    def keep(self, name: str, df: DataFrame) -> None:
        """Overwrite tables/``name`` with ``df`` and show the first rows."""
        Table(self.spark, *self.paths(f"tables/{name}")).replace(df).show()


def _run_pipeline(call: CommandContext) -> None:
    """Crawl all departments, store the new products and write their snapshot."""
    options = call.options
    stored_df = run_catalogue(
        call.spark,
        options.input,
        *call.paths("store", "snapshots", "quarantine/links"),
        run_id=options.run_id,
        max_products=options.max_products,
        readings_path=call.paths("readings")[0],
        worklist_path=call.paths(f"progress/run-{options.run_id}")[0],
        instalments=options.instalments,
        shop=call.shop,
    )
    print(f"stored {stored_df.count()} new products")


def _discover_links(call: CommandContext) -> None:
    """List every product link reachable from the departments."""
    paths = call.paths("tables/discovered_links", "quarantine/categories")
    links_df = discovery.discover_products(
        call.table("category_pages"), call.table("departments"), *paths, call.shop
    )
    print(f"found {links_df.count()} links")


def _list_link_changes(call: CommandContext) -> None:
    """List the product links added, removed or moved in the latest category fetches."""
    inputs = open_pages(call.spark, call.options.input, "category"), call.table(
        "departments"
    )
    call.keep(
        "link_changes",
        discovery.find_recent_changes(
            *inputs, *call.paths("readings"), call.options.days, call.shop
        ),
    )


def _scrape_listings(call: CommandContext) -> None:
    """List the products in the given categories (default: all), following pagination."""
    url_rows = [(url,) for url in call.options.start]
    start_urls_df = (
        call.spark.createDataFrame(url_rows, "url STRING") if url_rows else None
    )
    call.keep(
        "listed_products",
        discovery.scrape_listings(
            call.table("category_pages"), start_urls_df, call.shop
        ),
    )


def _enrich_products(call: CommandContext) -> None:
    """Extract and store new products from the queued listing records."""
    inputs = call.table("listing_records"), call.product_pages()
    call.keep(
        "outcomes",
        enrichment.enrich_listings(
            *inputs, *call.paths("store", "quarantine/links"), call.shop
        ),
    )


def _repair_missing_prices(call: CommandContext) -> None:
    """Re-extract products that were stored without a price."""
    repaired_df = enrichment.repair_failed(
        call.product_pages(), *call.paths("store"), call.shop
    )
    print(f"repaired {repaired_df.count()} products")


def _init_store(call: CommandContext) -> None:
    """Create the store or add missing columns to its schema, and import existing product tables."""
    store = set_up_store(call.spark, *call.paths("store"))
    for name in call.options.take_over:
        print(f"took over {store.load(call.table(name))} rows of {name}")


def _load_saved_records(call: CommandContext) -> None:
    """Load saved records into the store."""
    paths = call.paths("store", "quarantine/saves")
    print(
        f"wrote {store_loads.load_saves(call.table('product_saves'), *paths, call.options.mode)} rows"
    )


def _lookup_products(call: CommandContext) -> None:
    """Show whether each product URL is in the store, along with its name, code and price."""
    urls = call.options.url
    lookup_urls(call.spark, *call.paths("store"), urls).show(len(urls), truncate=False)


def _export_snapshots(call: CommandContext) -> None:
    """Export each run's saved records as a CSV snapshot."""
    snapshots = export_records(
        materialize(save_records(call.table("product_saves"))), *call.paths("snapshots")
    )
    for run_id, folders in sorted(snapshots.folders().items()):
        print(f"run {run_id}:", *folders)


def _export_store(call: CommandContext) -> None:
    """Export the entire store as CSV files."""
    products_df = ProductStore(call.spark, *call.paths("store")).read()
    print(
        *export_products(products_df, *call.paths("exports"), run_id=0)
        .folders()
        .get(0, [])
    )


def _backfill_products(call: CommandContext) -> None:
    """Backfill products missing from the store using CSV snapshots."""
    files_df = (
        read_csv_files(call.spark, call.options.csv)
        if call.options.csv
        else call.table("snapshot_files")
    )
    recovered_df = store_loads.backfill_store(
        files_df, *call.paths("store", "quarantine/snapshot_records")
    )
    print(f"recovered {recovered_df.count()} products")


def _load_pages(call: CommandContext) -> None:
    """Ingest JSON Lines files of fetched pages from a landing folder."""
    table_paths = call.paths(ARCHIVE_PLACE, "quarantine/page_lines")
    (checkpoint_path,) = call.paths("progress/load-pages")
    options = call.options
    page_intake.load_page_files(
        call.spark,
        options.landing,
        *table_paths,
        checkpoint_path,
        options.batch_bytes,
        options.buckets,
    )
    page_intake.build_ingestion_report(call.spark, *table_paths).show()


def _prune_pages(call: CommandContext) -> None:
    """Prune old, superseded fetches from the archive and list folders safe to delete once no reader uses them."""
    result = prune_archive(
        call.spark, *call.paths(ARCHIVE_PLACE), call.options.keep_days, call.shop
    )
    Table(call.spark, *call.paths("tables/pruning")).replace(result.verdicts)
    print(*result.unused_folders, sep="\n")


def _compact_pages(call: CommandContext) -> None:
    """Compact the archive's loads by day and list folders safe to delete once no reader uses them."""
    print(*PageArchive(call.spark, *call.paths(ARCHIVE_PLACE)).compact(), sep="\n")


def _compact_table(call: CommandContext) -> None:
    """Compact a table and list folders safe to delete once no reader uses them."""
    (path,) = call.paths(call.options.table)
    Table(call.spark, path).compact()
    print(*CommitLog(Folder(call.spark, path)).unused_folders(), sep="\n")


def _run_query(call: CommandContext) -> None:
    """Run a predefined query and save its result."""
    call.keep(
        call.options.name,
        all_queries()[call.options.name](call.spark, call.options.input),
    )


_STREAMING_JOBS: dict[str, Callable[[CommandContext], DataStreamWriter]] = {
    "pages": lambda call: store_feeds.ingest_pages(
        call.stream("product_pages"),
        *call.paths("store", "tables/ingested", "quarantine/fetches"),
        call.shop,
    ),
    "saves": lambda call: store_feeds.upsert_saves(
        call.stream("product_saves"), *call.paths("store", "quarantine/saves")
    ),
    "snapshots": lambda call: store_feeds.maintain_snapshots(
        call.stream("product_saves"), *call.paths("tables/save_records", "snapshots")
    ),
    "new-links": lambda call: store_feeds.queue_new_links(
        call.stream("listing_records"), *call.paths("store", "tables/link_queue")
    ),
    "backlog": lambda call: monitors.track_backlog(
        call.stream("listing_records"),
        call.stream("detail_records"),
        *call.paths("tables/backlog"),
    ),
    "block-rate": lambda call: monitors.track_block_rate(
        call.page_stream(), *call.paths("tables/block_rate")
    ),
    "outages": lambda call: monitors.track_outages(
        call.page_stream(), *call.paths("tables/blocked", "tables/outages")
    ),
    "price-moves": lambda call: monitors.alert_price_moves(
        call.stream("detail_records"),
        *call.paths("tables/price_alerts", "tables/latest_prices"),
    ),
}


def _run_stream(call: CommandContext) -> None:
    """Run a streaming job over the Parquet files arriving in --input/TABLE, resuming from its checkpoint."""
    name = call.options.name
    start(
        _STREAMING_JOBS[name](call), *call.paths(f"progress/{name}"), call.options.every
    ).awaitTermination()
    if name == "snapshots":
        store_feeds.publish_snapshots(
            call.spark, *call.paths("tables/save_records", "snapshots")
        )


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="aislewright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[CommandContext], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--input",
            default=".",
            help="the folder of the input tables (default: the current one)",
        )
        subparser.add_argument(
            "--home", required=True, help="the folder for everything that is written"
        )
        subparser.add_argument(
            "--base-url",
            default=DEFAULT_SHOP.base_url,
            help="where the shop's relative links point",
        )
        subparser.add_argument(
            "--supplier",
            default=DEFAULT_SHOP.supplier,
            help="the supplier to stamp on products",
        )
        subparser.add_argument(
            "--region",
            default=DEFAULT_SHOP.region,
            help="the region to stamp on products",
        )
        subparser.set_defaults(handle=handler)
        return subparser

    run_parser = add_command("run", _run_pipeline)
    run_parser.add_argument(
        "--run-id",
        type=int,
        required=True,
        help="a new number starts a run; a used one resumes it",
    )
    run_parser.add_argument(
        "--max-products", type=int, help="stop at so many new products"
    )
    run_parser.add_argument(
        "--instalments",
        type=int,
        help="store the products in so many steps (default: by their number)",
    )
    add_command("discover", _discover_links)
    add_command("changes", _list_link_changes).add_argument(
        "--days", type=int, default=7, help="how far to look back"
    )
    add_command("scrape", _scrape_listings).add_argument(
        "start", nargs="*", help="category addresses"
    )
    add_command("enrich", _enrich_products)
    add_command("repair", _repair_missing_prices)
    setup_parser = add_command("set-up-store", _init_store)
    setup_parser.add_argument(
        "--take-over", nargs="+", default=[], choices=["legacy_products", "products"]
    )
    add_command("load-saves", _load_saved_records).add_argument(
        "--mode", default="upsert", choices=["upsert", "insert_new"]
    )
    add_command("lookup", _lookup_products).add_argument(
        "url", nargs="+", help="product addresses"
    )
    add_command("export", _export_snapshots)
    add_command("export-store", _export_store)
    add_command("backfill", _backfill_products).add_argument(
        "--csv", help="read the CSV files in this folder, not the input table"
    )
    load_pages_parser = add_command("load-pages", _load_pages)
    load_pages_parser.add_argument("landing", help="the folder in which the files land")
    load_pages_parser.add_argument(
        "--buckets",
        type=int,
        help="of a new archive (default: one per shuffle partition)",
    )
    prune_parser = add_command("prune-pages", _prune_pages)
    prune_parser.add_argument(
        "--keep-days",
        type=int,
        default=RETENTION_DAYS,
        help="keep all fetches of the last so many days",
    )
    add_command("compact-pages", _compact_pages)
    add_command("compact", _compact_table).add_argument(
        "table", help="a table under --home, such as store"
    )
    add_command("query", _run_query).add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("name", choices=_STREAMING_JOBS)
    stream_parser.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '1 minute'",
    )
    for command_parser in (load_pages_parser, stream_parser):
        command_parser.add_argument(
            "--batch-bytes",
            type=int,
            default=BATCH_BYTES,
            help="the size of the files of one batch",
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and clean up its scratch folders."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("aislewright").setLevel(logging.INFO)
    spark = configure_session(spark or build_session())
    with scratch_scope(spark):
        options.handle(CommandContext(spark, options))
