"""Tests for batch job outputs, idempotency and crash recovery. All shop data is synthetic."""

import csv
import json
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest

from aislewright.cli import main
from aislewright.operators.saves import save_records
from aislewright.plans import (
    catalogue_run,
    discovery,
    enrichment,
    instalments,
    page_intake,
    store_loads,
)
from aislewright.plans.snapshot_export import export_records
from aislewright.queries import product_pages, runs
from aislewright.shop import Shop
from aislewright.sources.archive import PageArchive
from aislewright.sources.csv_files import read_csv_files
from aislewright.sources.folders import Folder
from aislewright.sources.inputs import read_input
from aislewright.sources.snapshots import SnapshotStore
from aislewright.sources.store import ProductStore, set_up_store
from aislewright.sources.tables import Table
from aislewright.sources.worklist import Worklist
from tests.helpers import (
    timestamp_at,
    find_executed_nodes,
    make_df,
    collect_sorted_tuples,
    write_inputs,
)

BASE_URL = "https://shop.example"
REJECTED_HTML = '<script type="application/ld+json">{"@type": "Product", "description": null}</script>'
PAGES = {
    "bad1": REJECTED_HTML,
    "sand": "<h1 itemprop=name>Sand</h1><span itemprop=price>£4.50</span><table><tr><td>Volume<td>850 kg</table>",
    "board": "<table><tr><td>Length<td>1 m<tr><td>Width<td>0.5 m<tr><td>Product Depth<td>25 mm</table>",
    "refused": "<title>Access Denied</title>",
    "empty": "",
    "stored": "<span itemprop=price>£2</span><table><tr><td>Width<td>5 mm</table>",
}


def make_product_links(*codes):
    return "".join(
        f"<a class=product-link href=/p/{code}>Listed {code}</a>" for code in codes
    )


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    listings = [
        make_product_links(*PAGES, "unfetched"),
        make_product_links("empty"),
        make_product_links("board"),
    ]
    tables = {
        "departments": [(i, "Yard", f"{BASE_URL}/c/cat{i}") for i in range(3)],
        "category_pages": [
            (i, f"{BASE_URL}/c/cat{i}", timestamp_at(0), html)
            for i, html in enumerate(listings)
        ],
        "product_pages": [
            (i, f"{BASE_URL}/p/{code}", timestamp_at(0), PAGES[code])
            for i, code in enumerate(PAGES)
        ],
        "listing_records": [
            (i, 1, 1, "c", timestamp_at(0), f"{BASE_URL}/p/{code}", code, code, "S")
            for i, code in enumerate(PAGES)
        ],
        "products": [
            {
                "id": 5,
                "url": f"{BASE_URL}/p/stored",
                "name": "Kept",
                "price": Decimal(0),
                "material": "N/A",
            }
        ],
    }
    return write_inputs(tmp_path_factory.mktemp("shop"), tables)


def collect_by_code(df, *columns):
    return collect_sorted_tuples(df, "substring_index(url, '/', -1) AS code", *columns)


def write_shop(folder, listings, pages):
    """Write shop input tables with one department per listing, where each listing is a list of product codes."""
    listing_pages = (make_product_links(*codes) for codes in listings)
    tables = {
        "departments": [
            (i, "Yard", f"{BASE_URL}/c/cat{i}") for i in range(len(listings))
        ],
        "category_pages": [
            (i, f"{BASE_URL}/c/cat{i}", timestamp_at(0), html)
            for i, html in enumerate(listing_pages)
        ],
        "product_pages": [
            (i, f"{BASE_URL}/p/{code}", timestamp_at(0), pages[code])
            for i, code in enumerate(pages)
        ],
    }
    return write_inputs(folder, tables)


def read_csv_records(folders):
    records = []
    for path in (path for folder in folders for path in Path(folder).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def test_run_stores_quarantines_and_exports_idempotently(spark, shop_dir, paths):
    output_paths = paths("store", "snapshots", "quarantine")
    store = Table(spark, output_paths[0])
    quarantine = Table(spark, output_paths[2])
    snapshots = SnapshotStore(spark, output_paths[1])
    catalogue_run.run_catalogue(spark, shop_dir, *output_paths)
    assert collect_by_code(
        store.read(), "name", "DOUBLE(price)", "volume_m3", "product_width"
    ) == [
        ("board", "Listed board", 0, "0.012500 m3 (Calculated)", "0.5"),
        ("refused", "Listed refused", 0, "N/A", "N/A"),
        ("sand", "Sand", 4.5, "0.5100 m3 (Est. from density)", "N/A"),
        ("stored", "Kept", 0, None, None),
    ]
    reasons = [
        ("bad1", "null_description"),
        ("empty", "no_content"),
        ("unfetched", "never_fetched"),
    ]
    assert collect_by_code(quarantine.read(), "reason") == reasons
    exported = {
        record["SKU"]: record for record in read_csv_records(snapshots.folders()[1])
    }
    assert exported.keys() == {"board", "refused", "sand"}
    assert list(exported["sand"].values())[:6] == [
        "Sand",
        f"{BASE_URL}/p/sand",
        "sand",
        "Example Trade",
        "4.5",
        "N/A",
    ]

    before = store.version, quarantine.version, snapshots.folders()
    assert catalogue_run.run_catalogue(
        spark, shop_dir, *output_paths, run_id=2
    ).isEmpty()
    assert (store.version, quarantine.version, snapshots.folders()) == before


def test_crashed_run_resumes_without_reextracting_stored_products(
    spark, tmp_path, paths, monkeypatch
):
    shop_dir = write_shop(
        tmp_path,
        [["bad1", "sand"], ["board", "unfetched"], ["empty", "refused", "sand"]],
        PAGES,
    )
    *output_paths, worklist = paths("store", "snapshots", "quarantine", "worklist")
    store = Table(spark, output_paths[0])
    original_append = ProductStore.append_products

    def append_then_crash(*args):
        if original_append(*args):
            raise ConnectionError
        return 0

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ProductStore, "append_products", append_then_crash)
        catalogue_run.run_catalogue(
            spark, shop_dir, *output_paths, worklist_path=worklist, instalments=3
        )
    stored_before_crash = set(collect_by_code(store.read()))
    assert (
        stored_before_crash == {("sand",)}
        and not SnapshotStore(spark, output_paths[1]).folders()
    )

    extracted = []
    original_extract = instalments.extract_listed

    def spy_extract(pages, shop):
        extracted.extend(collect_by_code(pages))
        return original_extract(pages, shop)

    monkeypatch.setattr(instalments, "extract_listed", spy_extract)
    catalogue_run.run_catalogue(spark, shop_dir, *output_paths, worklist_path=worklist)
    assert extracted and stored_before_crash.isdisjoint(extracted)
    assert collect_by_code(store.read()) == [("board",), ("refused",), ("sand",)]
    assert catalogue_run.run_catalogue(
        spark, shop_dir, *output_paths, worklist_path=worklist
    ).isEmpty()
    assert (
        len(read_csv_records(SnapshotStore(spark, output_paths[1]).folders()[1])) == 3
    )


def test_product_inserted_concurrently_between_batches_is_not_overwritten(
    spark, tmp_path, paths, monkeypatch
):
    output_paths = paths("store", "snapshots", "quarantine")
    original_mark_done = Worklist.mark_done
    store = ProductStore(spark, output_paths[0])
    concurrent_df = make_df(
        spark, "url STRING, name STRING", [(f"{BASE_URL}/p/b", "B")]
    )
    monkeypatch.setattr(
        Worklist,
        "mark_done",
        lambda *args: original_mark_done(*args) or store.insert_products(concurrent_df),
    )
    shop_dir = write_shop(tmp_path, [["a"], ["b"]], {"a": "fine", "b": "fine"})
    assert collect_by_code(
        catalogue_run.run_catalogue(spark, shop_dir, *output_paths, instalments=2)
    ) == [("a",)]
    assert collect_by_code(store.read(), "name") == [("a", "Listed a"), ("b", "B")]


def test_failed_pages_do_not_count_towards_max_products(spark, shop_dir, tmp_path):
    main(
        [
            "run",
            "--input",
            shop_dir,
            "--home",
            str(tmp_path),
            "--run-id",
            "4",
            "--max-products",
            "1",
        ],
        spark,
    )
    assert collect_by_code(Table(spark, tmp_path / "store").read()) == [
        ("board",),
        ("stored",),
    ]
    assert [
        record["SKU"]
        for record in read_csv_records(
            SnapshotStore(spark, tmp_path / "snapshots").folders()[4]
        )
    ] == ["board"]


def test_stop_after_leaves_remaining_product_for_resume(spark, tmp_path, paths):
    shop_dir = write_shop(tmp_path, [["a", "b", "c"]], {"a": "fine", "c": "fine"})
    *output_paths, worklist = paths("store", "snapshots", "quarantine", "worklist")
    run = partial(
        catalogue_run.run_catalogue,
        spark,
        shop_dir,
        *output_paths,
        worklist_path=worklist,
        instalments=2,
    )
    assert (collect_by_code(run(stop_after=1)), collect_by_code(run())) == (
        [("a",)],
        [("c",)],
    )


def test_resume_fails_when_input_pages_are_missing(spark, tmp_path, paths):
    *output_paths, worklist = paths("store", "snapshots", "quarantine", "worklist")
    listings = make_df(spark, "dept_id BIGINT, category_url STRING", [(1, "c")])
    Worklist(spark, worklist).plan(
        listings, listings.selectExpr("*", "'u' AS url", "7L AS fetch_id")
    )
    with pytest.raises(FileNotFoundError, match="start a new run"):
        catalogue_run.run_catalogue(
            spark, write_shop(tmp_path, [], {}), *output_paths, worklist_path=worklist
        )


def test_capped_run_publishes_incrementally_and_respects_limit_on_resume(
    spark, tmp_path, paths
):
    failing_codes = [f"bad{i}" for i in range(100)]
    listings = [
        ["unfetched", *failing_codes],
        *([f"{letter}{i}" for i in range(25)] for letter in "abcd"),
    ]
    pages = dict.fromkeys(failing_codes, REJECTED_HTML) | {
        code: "fine" for codes in listings[1:] for code in codes
    }
    *output_paths, worklist = paths("store", "snapshots", "quarantine", "worklist")
    run = partial(
        catalogue_run.run_catalogue,
        spark,
        write_shop(tmp_path, listings, pages),
        *output_paths,
    )
    store = Table(spark, output_paths[0])
    snapshots = SnapshotStore(spark, output_paths[1])

    run(worklist_path=worklist, max_products=60, instalments=4, stop_after=52)
    assert (store.read().count(), snapshots.sizes()) == (52, {1: 50})
    assert collect_by_code(run(worklist_path=worklist)) == [
        (f"c{i}",) for i in range(2, 10)
    ]
    assert len(read_csv_records(snapshots.folders()[1])) == store.read().count() == 60
    expected_quarantined = [
        ("unfetched", "never_fetched"),
        *((code, "null_description") for code in failing_codes[:59]),
    ]
    assert collect_by_code(Table(spark, output_paths[2]).read(), "reason") == sorted(
        expected_quarantined
    )


def test_large_run_publishes_incrementally_by_default_without_reading_store(
    spark, tmp_path, paths, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    listings = [[f"{letter}{i}" for i in range(20 * cores)] for letter in "abc"]
    shop_dir = write_shop(
        tmp_path, listings, {code: "fine" for codes in listings for code in codes}
    )
    sizes = []
    original_publish = SnapshotStore.publish
    monkeypatch.setattr("aislewright.sources.worklist.LINKS_PER_CORE", 20)
    monkeypatch.setattr(
        SnapshotStore,
        "publish",
        lambda self, *args: original_publish(self, *args) or sizes.append(self.sizes()),
    )
    monkeypatch.setattr(ProductStore, "read", None)
    catalogue_run.run_catalogue(
        spark, shop_dir, *paths("store", "snapshots", "quarantine")
    )
    assert sizes == [{1: n * 20 * cores} for n in (1, 2, 3)]


def test_default_batches_scan_only_their_own_page_files(
    spark, tmp_path, paths, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    shop_dir = tmp_path / "shop"
    codes = [str(i) for i in range(3 * cores)]
    write_shop(tmp_path, [codes], dict.fromkeys(codes, "fine"))
    for name in ("departments", "category_pages", "product_pages"):
        df = read_input(spark, tmp_path, name)
        df.repartition(3).write.parquet(f"{shop_dir}/{name}.parquet")
    scanned_file_counts = []
    original_extract = instalments.extract_listed

    def spy_extract(pages, shop):
        scans = (
            scan
            for scan in find_executed_nodes(pages, "Scan parquet")
            if "html" in scan.output().toString()
        )
        scanned_file_counts.extend(
            scan.metrics().apply("numFiles").value() for scan in scans
        )
        return original_extract(pages, shop)

    monkeypatch.setattr(instalments, "extract_listed", spy_extract)
    monkeypatch.setattr("aislewright.sources.worklist.LINKS_PER_CORE", 1)
    stored = catalogue_run.run_catalogue(
        spark, str(shop_dir), *paths("store", "snapshots", "quarantine")
    )
    assert scanned_file_counts == [1, 1, 1] and stored.count() == len(codes)


@pytest.mark.parametrize("no_limit", [0, None])
def test_uncapped_run_assigns_sequence_numbers_to_all_products(
    spark, shop_dir, no_limit
):
    assert collect_by_code(
        runs.capped_catalogue_run(spark, shop_dir, no_limit), "seq"
    ) == [
        ("board", 2),
        ("refused", 3),
        ("sand", 1),
    ]


def test_reports_unusable_pages_that_interrupt_pagination(spark, paths):
    first_page_urls = [f"{BASE_URL}/c/cat{i}" for i in range(4)]
    pages = [
        (
            url,
            make_product_links("a")
            + f"<a data-qaid=pagination-button-next href={url}?page=2>",
        )
        for url in first_page_urls
    ]
    pages += [
        (f"{url}?page=2", html)
        for url, html in zip(
            first_page_urls, ["fine", PAGES["refused"], ""], strict=False
        )
    ]
    fetches = make_df(
        spark,
        "category_pages",
        [(i, url, timestamp_at(0), html) for i, (url, html) in enumerate(pages)],
    )
    links_path, unusable_path = paths("links", "unusable")
    discovery.discover_products(
        fetches,
        make_df(spark, "departments", [(7, "", url) for url in first_page_urls]),
        links_path,
        unusable_path,
    )
    assert collect_by_code(
        Table(spark, unusable_path).read(), "reason", "dept_id", "depth"
    ) == [
        ("cat1?page=2", "blocked", 7, 0),
        ("cat2?page=2", "no_content", 7, 0),
        ("cat3?page=2", "never_fetched", 7, 0),
    ]


def test_query_configures_session_to_allow_duplicate_json_keys(spark, tmp_path):
    page = '<script type="application/ld+json">{"@type": "Product", "sku": "old", "sku": "new"}</script>'
    session = spark.newSession()
    session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    assert collect_sorted_tuples(
        product_pages.jsonld_overlay(session, write_shop(tmp_path, [], {"a": page})),
        "sku",
    ) == [("new",)]


def test_scrape_listings_uses_given_start_urls_and_shop(spark, shop_dir):
    start_urls = make_df(
        spark,
        "url STRING",
        [(f"{BASE_URL}/c/cat2",), (f"{BASE_URL}/c/cat2",), ("never fetched",)],
    )
    listings = discovery.scrape_listings(
        read_input(spark, shop_dir, "category_pages"),
        start_urls,
        Shop("http://b.test", "Bo's"),
    )
    assert collect_sorted_tuples(listings, "link", "supplier") == [
        ("http://b.test/p/board", "Bo's")
    ]


def test_enrichment_and_repair_are_idempotent(spark, shop_dir, paths):
    store_path, quarantine = paths("store", "quarantine")
    products, records, pages = (
        read_input(spark, shop_dir, name)
        for name in ("products", "listing_records", "product_pages")
    )
    store = set_up_store(spark, store_path)
    versions = []
    store.load(products)
    for _ in range(2):
        enrichment.enrich_listings(records, pages, store_path, quarantine)
        enrichment.repair_failed(pages, store_path)
        versions.append(store.version)
    assert versions[0] == versions[1] and store.read().count() == 4
    repaired = collect_by_code(
        store.read().filter("id = 5"),
        "name",
        "DOUBLE(price)",
        "product_width",
        "material",
        "brand",
    )
    assert repaired == [("stored", "Kept", 2, "0.005", "N/A", None)]


@pytest.mark.parametrize(
    ("mode", "name"), [("upsert", "newest"), ("insert_new", "middle")]
)
def test_replayed_and_late_arriving_saves_are_ignored(spark, paths, mode, name):
    def make_save(save_id, name):
        return (
            save_id,
            1,
            1,
            timestamp_at(save_id),
            json.dumps({"Link": "u", "Name": name}),
        )

    store, quarantine = paths("store", "quarantine")
    saves = [
        make_save(2, "middle"),
        make_save(3, "newest"),
        (4, 1, 1, timestamp_at(0), "{cut"),
    ]
    assert (
        store_loads.load_saves(
            make_df(spark, "product_saves", saves), store, quarantine, mode
        )
        == 1
    )
    saves.append(make_save(1, "late"))
    assert (
        store_loads.load_saves(
            make_df(spark, "product_saves", saves), store, quarantine, mode
        )
        == 0
    )
    assert collect_sorted_tuples(Table(spark, store).read(), "name", "id >= 0") == [
        (name, True)
    ]
    assert collect_sorted_tuples(
        Table(spark, quarantine).read(), "status", "payload"
    ) == [("bad_json", "{cut")]


def test_snapshots_round_trip_through_stdlib_csv_and_replace_previous_exports(
    spark, tmp_path
):
    def export(records):
        saves = [
            (save_id, run_id, 1, timestamp_at(0), json.dumps(record))
            for save_id, (run_id, record) in enumerate(records)
        ]
        return export_records(
            save_records(make_df(spark, "product_saves", saves)), tmp_path
        )

    edge_case_record = {
        "Name": ' a,"b"\r\nc\\ é ',
        "name": "\r",
        "odd, `key`.x": "#",
        "snapshot_run": "N/A",
    }
    export(
        [
            (1, {"Name": "superseded"}),
            (2, edge_case_record),
            (2, {}),
            (3, {"\ufeffName": "marked"}),
        ]
    )
    snapshots = export([(1, {"Link": None}), (1, {"Link": 1.5})])
    assert sorted(
        record["Link"] for record in read_csv_records(snapshots.folders()[1])
    ) == ["", "1.5"]
    assert sorted(
        read_csv_records(snapshots.folders()[2]), key=lambda r: r["Name"]
    ) == [dict.fromkeys(edge_case_record, ""), edge_case_record]
    assert snapshots.sizes() == {1: 2, 2: 2, 3: 1}
    assert collect_sorted_tuples(snapshots.files().filter("run_id = 3"), "content") == [
        ('"\ufeffName"\n"marked"\n',)
    ]


def test_runs_with_different_headers_export_together_with_header_in_each_part_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("aislewright.sources.snapshots.RECORDS_PER_FILE", 40)
    records = [
        (run_id, value)
        for run_id in range(-2, 28)
        for value in range(200 if run_id == 3 else 2)
    ]
    saves = [
        (save_id, run_id, 1, timestamp_at(0), json.dumps({f"key{run_id}": value}))
        for save_id, (run_id, value) in enumerate(records)
    ]
    folders = export_records(
        save_records(make_df(spark, "product_saves", saves)), tmp_path
    ).folders()
    assert len({Path(folder).parent for (folder,) in folders.values()}) == 1
    assert len(list(Path(*folders[3]).glob("*.csv"))) == 5
    actual = [
        (run_id, int(record[f"key{run_id}"]))
        for run_id in folders
        for record in read_csv_records(folders[run_id])
    ]
    assert sorted(actual) == records


def test_export_filesystem_calls_do_not_grow_with_part_file_count(
    spark, tmp_path, monkeypatch
):
    records = save_records(
        make_df(
            spark,
            "product_saves",
            [
                (save_id, 1, 1, timestamp_at(0), '{"Link": "a"}')
                for save_id in range(400)
            ],
        )
    )
    calls, resolve_path, results = [], Folder._at, []
    monkeypatch.setattr(
        Folder,
        "_at",
        lambda folder, name: calls.append(name) or resolve_path(folder, name),
    )
    for records_per_file in (400, 20):
        calls.clear()
        monkeypatch.setattr(
            "aislewright.sources.snapshots.RECORDS_PER_FILE", records_per_file
        )
        (folder,) = export_records(records, tmp_path / str(records_per_file)).folders()[
            1
        ]
        results.append((len(list(Path(folder).glob("*.csv"))), len(calls)))
    assert results == [(1, len(calls)), (20, len(calls))]


def test_legacy_csv_backfill_is_idempotent(spark, tmp_path, paths):
    (tmp_path / "exports").mkdir()
    text = "Link,Quantity_Per_Pack,Product_Width,Volume_M3\nu,2,40 mm,0.035000 m³ (Calculated)\nN/A,1,,\nshort\n"
    (tmp_path / "exports" / "old.csv").write_text(text, encoding="utf-8")
    folder, store, quarantine = paths("exports", "store", "quarantine")
    for expected_count in (1, 0):
        assert (
            store_loads.backfill_store(
                read_csv_files(spark, folder), store, quarantine
            ).count()
            == expected_count
        )
    stored = collect_sorted_tuples(
        Table(spark, store).read(), "quantity", "product_width", "volume_m3", "brand"
    )
    assert stored == [("2", "0.04", "0.035000 m3 (Calculated)", "N/A")]
    quarantined = collect_sorted_tuples(
        Table(spark, quarantine).read(), "reason", "text"
    )
    assert quarantined == [("no_url", "N/A,1,,"), ("too_few_cells", "short")]


def test_landing_records_are_loaded_or_quarantined_exactly_once(spark, tmp_path, paths):
    def make_json_line(fetch_id, **overrides):
        defaults = {
            "page_kind": "product",
            "url": "http://a",
            "fetched_at": "2025-03-03T23:59:59.999999Z",
            "html": 'é\n"',
        }
        return json.dumps(defaults | {"fetch_id": fetch_id} | overrides)

    lines = [
        make_json_line(1),
        make_json_line(1),
        make_json_line(2, html=""),
        make_json_line(3, url="ftp://a"),
        make_json_line(None),
        make_json_line(5, fetched_at="soon"),
        '{"cut',
    ]
    landing, table, quarantine, checkpoint = paths(
        "landing", "pages", "quarantine", "checkpoint"
    )
    Path(landing).mkdir()
    for filename in ("first.json", "again.json"):
        Path(landing, filename).write_text("\n".join(lines))
        page_intake.load_page_files(spark, landing, table, quarantine, checkpoint)
    loaded = collect_sorted_tuples(
        PageArchive(spark, table).read(), "html", "fetched_at", "STRING(fetch_day)"
    )
    assert loaded == [('é\n"', timestamp_at(86399.999999), "2025-03-03")]
    reasons = [
        reason
        for (reason,) in collect_sorted_tuples(
            Table(spark, quarantine).read(), "reason"
        )
    ]
    assert reasons == [
        "bad_url",
        "incomplete",
        "no_content",
        "unreadable",
        "unreadable",
    ]


def test_fetches_with_fatal_errors_are_quarantined_with_html(spark, shop_dir, tmp_path):
    page_intake.validate_pages(read_input(spark, shop_dir, "product_pages"), tmp_path)
    assert collect_by_code(Table(spark, tmp_path).read(), "html") == [
        ("bad1", REJECTED_HTML),
        ("empty", ""),
    ]
