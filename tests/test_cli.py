"""End-to-end CLI tests on synthetic shop data, from ingesting page files to querying the store."""

import json
from functools import partial
from pathlib import Path

from aislewright.cli import main
from aislewright.sources.tables import Table
from tests.helpers import timestamp_at, make_df, collect_sorted_tuples

BASE_URL = "https://tools.example"


def command(spark, home, line):
    main(
        [
            *line.split(),
            "--input",
            str(home),
            "--home",
            str(home),
            "--base-url",
            BASE_URL,
            "--supplier",
            "Tools",
        ],
        spark,
    )


def test_ingests_landed_pages_into_queryable_store(spark, tmp_path, capsys):
    run_cli = partial(command, spark, tmp_path)
    pages = [
        ("category", f"{BASE_URL}/c/cat1", "<a class=product-link href=/p/saw>Saw</a>"),
        (
            "product",
            f"{BASE_URL}/p/saw",
            "<span itemprop=price>£9</span><table><tr><td>Length<td>50 cm</table>",
        ),
    ]
    lines = [
        json.dumps(
            {
                "page_kind": kind,
                "fetch_id": 1,
                "url": url,
                "fetched_at": timestamp_at(0).isoformat(),
                "html": html,
            }
        )
        for kind, url, html in pages
    ]
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/pages.json").write_text("\n".join(lines))
    make_df(spark, "departments", [(1, "Tools", f"{BASE_URL}/c/cat1")]).write.parquet(
        str(tmp_path / "departments.parquet")
    )

    run_cli(f"load-pages {tmp_path}/landing")
    run_cli("prune-pages")
    run_cli("compact-pages")
    run_cli("run --run-id 1")
    run_cli("changes --days 1")
    assert collect_sorted_tuples(
        Table(spark, tmp_path / "tables/link_changes").read(), "name", "change"
    ) == [("Saw", "new")]
    capsys.readouterr()
    run_cli(f"lookup {BASE_URL}/p/saw")
    assert "|true |Saw" in capsys.readouterr().out
    run_cli("query unit_prices")
    assert collect_sorted_tuples(
        Table(spark, tmp_path / "store").read(), "name", "supplier"
    ) == [("Saw", "Tools")]
    assert collect_sorted_tuples(
        Table(spark, tmp_path / "tables/unit_prices").read(), "unit", "unit_price"
    ) == [("m", 18)]


def test_exported_saves_can_be_backfilled_and_then_applied(spark, tmp_path, capsys):
    run_cli = partial(command, spark, tmp_path)
    saves = make_df(
        spark,
        "product_saves",
        [(7, 1, 1, timestamp_at(0), '{"Link": "a", "Name": "Saw, \\"fine\\""}')],
    )
    saves.write.parquet(str(tmp_path / "product_saves.parquet"))
    store = Table(spark, tmp_path / "store")

    for line in ("set-up-store", "export", f"backfill --csv {tmp_path}/snapshots"):
        run_cli(line)
    assert collect_sorted_tuples(store.read(), "name", "save_id") == [
        ('Saw, "fine"', None)
    ]
    run_cli("load-saves")
    capsys.readouterr()
    run_cli("compact store")
    assert collect_sorted_tuples(store.read(), "name", "save_id") == [
        ('Saw, "fine"', 7)
    ]
    assert len(capsys.readouterr().out.split()) == 2
    run_cli("export-store")
    (csv_path,) = Path(capsys.readouterr().out.strip()).glob("*.csv")
    assert csv_path.read_text().splitlines()[1] == '"Saw, ""fine""",a' + "," * 17


def test_stream_processes_available_data_and_stops(spark, tmp_path):
    make_df(
        spark, "product_saves", [(1, 1, 1, timestamp_at(0), '{"Link": "a"}')]
    ).write.parquet(str(tmp_path / "product_saves"))
    command(spark, tmp_path, "stream saves")
    assert collect_sorted_tuples(
        Table(spark, tmp_path / "store").read(), "url", "save_id"
    ) == [("a", 1)]
