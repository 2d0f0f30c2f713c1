"""Tests for reading, pruning and compacting the page archive. All pages are synthetic."""

import shutil
from pathlib import Path

import pytest

from aislewright.operators.fetches import with_current_fetch, with_html
from aislewright.plans.archive_pruning import prune_archive
from aislewright.queries import runs
from aislewright.sources.archive import PageArchive
from aislewright.sources.folders import Folder
from aislewright.sources.inputs import read_all_pages
from aislewright.sources.schemas import PAGE_SCHEMA
from tests.brute_force import BruteForce
from tests.helpers import (
    assert_same_rows,
    timestamp_at,
    find_executed_nodes,
    make_df,
    collect_dicts,
    count_scanned_rows,
    collect_sorted_tuples,
)

SECONDS_PER_DAY = 24 * 3600


def build_archive(spark, path, *batches):
    archive = PageArchive(spark, path)
    archive.set_up(buckets=4)
    for batch in batches:
        archive.add(make_df(spark, f"page_kind STRING, {PAGE_SCHEMA}", batch))
    return archive


def list_page_files(path):
    return set(Path(path, "html").rglob("*.parquet"))


def test_fetch_selection_skips_html_and_extraction_reads_only_selected_partitions(
    spread_out, tmp_path, written_plans
):
    rows_by_day = [
        [
            (
                "product",
                100 * day + n,
                f"u{n}",
                timestamp_at(day * SECONDS_PER_DAY),
                f"day {day}",
            )
            for n in range(9)
        ]
        for day in range(3)
    ]
    blocked_row = (
        "product",
        7000,
        "u1",
        timestamp_at(9 * SECONDS_PER_DAY),
        "<title>403</title>",
    )
    category_row = ("category", 201, "u1", timestamp_at(2 * SECONDS_PER_DAY), "c")
    archive = build_archive(
        spread_out,
        tmp_path,
        rows_by_day[0],
        [
            *rows_by_day[0],
            *rows_by_day[1],
            *rows_by_day[2],
            blocked_row,
            blocked_row,
            category_row,
        ],
    )
    assert archive.fetches().count() == archive.read().count() == 29

    written_plans.clear()
    pages = archive.pages("product")
    result_df = with_html(
        with_current_fetch(make_df(spread_out, "url STRING", [("u1",), ("x",)]), pages),
        pages,
        0,
        0,
    )
    assert written_plans and "html#" not in "".join(written_plans)
    assert collect_sorted_tuples(result_df, "url", "html", "attempts") == [
        ("u1", "day 2", 4),
        ("x", None, None),
    ]
    scanned_partitions = {
        name.split("page_kind=")[1].rpartition("/")[0]
        for name in result_df.inputFiles()
        if "page_kind=" in name
    }
    assert scanned_partitions == {"product/fetch_day=2025-03-05"}
    assert [
        "html" in node.output().toString()
        for node in find_executed_nodes(result_df, "Exchange")
    ] == [False]


def test_small_lookup_avoids_full_partition_scan(spark, tmp_path):
    archive = build_archive(spark, tmp_path)
    columns = (
        "'product' page_kind",
        "id fetch_id",
        "STRING(id) url",
        "timestamp_seconds(0) fetched_at",
        "'fine' html",
    )
    archive.add(spark.range(20_000).selectExpr(*columns))
    result_df = with_html(
        make_df(spark, "fetch_id BIGINT", [(5,), (19_000,)]), archive.pages("product")
    )
    assert count_scanned_rows(result_df) < 2_000 and collect_sorted_tuples(
        result_df
    ) == [(5, "fine"), (19_000, "fine")]


def test_pruning_is_crash_safe_frees_space_and_preserves_other_loads(
    spark, tmp_path, monkeypatch
):
    category_link = "<a class=sub-cat href=/c/cat{}>".format
    old_rows = [
        ("category", n, "hub", timestamp_at(n), html)
        for n, html in enumerate(
            [category_link(1), category_link(1), category_link(2), None]
        )
    ]
    new_rows = [
        ("category", 4, "hub", timestamp_at(SECONDS_PER_DAY), ""),
        ("category", 5, "hub", timestamp_at(8 * SECONDS_PER_DAY), category_link(2)),
    ]
    archive = build_archive(
        spark, tmp_path / "pages", [*new_rows, ("product", 0, "p", timestamp_at(0), "")]
    )
    unaffected_files = list_page_files(tmp_path / "pages")
    archive.add(make_df(spark, f"page_kind STRING, {PAGE_SCHEMA}", old_rows))
    copy_path = shutil.copytree(tmp_path / "pages", tmp_path / "inherited")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "rename", lambda *_: 1 / 0)
        prune_archive(spark, tmp_path / "pages")
    assert archive.read().count() == 7

    verdicts_df, unused_folders = prune_archive(spark, tmp_path / "pages")
    expected = [
        "dropped",
        "links",
        "dropped",
        "dropped",
        "recent",
        "current",
        "current",
    ]
    assert [
        row[-1] for row in collect_sorted_tuples(verdicts_df)
    ] == expected and not unused_folders
    on_disk_df = spark.read.parquet(*map(str, list_page_files(tmp_path / "pages")))
    assert collect_sorted_tuples(on_disk_df, "fetch_id", "html") == [
        (0, ""),
        (1, category_link(1)),
        (4, ""),
        (5, category_link(2)),
    ]
    assert unaffected_files < list_page_files(tmp_path / "pages")
    assert (
        prune_archive(spark, tmp_path / "pages")
        .verdicts.filter("verdict = 'dropped'")
        .isEmpty()
    )

    copied_files = list_page_files(copy_path)
    assert len(
        prune_archive(spark, copy_path).unused_folders
    ) == 1 and copied_files < list_page_files(copy_path)


def test_removing_a_fetch_rewrites_only_its_day_partition(spark, tmp_path):
    rows = [
        ("product", n, f"u{n}", timestamp_at(n // 4 * SECONDS_PER_DAY), f"page {n}")
        for n in range(12)
    ]
    archive = build_archive(spark, tmp_path / "pages", rows)
    copy_path = shutil.copytree(tmp_path / "pages", tmp_path / "inherited")
    files_before = list_page_files(tmp_path / "pages")
    delete_keys_df = make_df(
        spark, "page_kind STRING, fetch_id BIGINT", [("product", 5)]
    )
    assert not archive.remove(delete_keys_df)
    assert files_before & list_page_files(tmp_path / "pages") == {
        path for path in files_before if "=2025-03-04" not in str(path)
    }
    assert collect_sorted_tuples(archive.read(), "fetch_id", "html") == [
        (n, f"page {n}") for n in range(12) if n != 5
    ]
    (superseded_dir,) = map(Path, PageArchive(spark, copy_path).remove(delete_keys_df))
    assert superseded_dir.name == "fetch_day=2025-03-04" and superseded_dir.exists()


def test_compaction_leaves_one_file_per_day_and_bucket(spread_out, tmp_path):
    batches = [
        [
            ("product", n, f"u{n}", timestamp_at(n), f"page {n}")
            for n in range(start_id, start_id + 20)
        ]
        for start_id in (0, 20)
    ]
    archive = build_archive(
        spread_out,
        tmp_path,
        [*batches[0], ("product", 40, "u40", timestamp_at(SECONDS_PER_DAY), "page 40")],
        batches[1],
    )
    next_day_files = {
        path for path in list_page_files(tmp_path) if "=2025-03-04" in str(path)
    }
    assert len(list_page_files(tmp_path)) == 9 and not archive.compact()
    assert (
        len(compacted_files := list_page_files(tmp_path)) == 5
        and next_day_files < compacted_files
    )
    result_df = with_html(
        spread_out.range(41).toDF("fetch_id"), archive.pages("product"), 0, 0
    )
    assert collect_sorted_tuples(result_df) == [(n, f"page {n}") for n in range(41)]
    assert not archive.compact() and list_page_files(tmp_path) == compacted_files


@pytest.mark.parametrize("slower", ["remove", "add"])
def test_conflicting_write_fails_and_preserves_concurrent_commit(
    spark, tmp_path, monkeypatch, slower
):
    first, second, third = [
        ("product", n, f"u{n}", timestamp_at(n), "fine") for n in range(3)
    ]
    archive = build_archive(spark, tmp_path, [first, second])
    write_load = archive._write_load

    def write_with_concurrent_commit(*args):
        load = write_load(*args)
        files_before_commit = list_page_files(tmp_path)
        assert (
            not PageArchive(spark, tmp_path).compact()
            and list_page_files(tmp_path) == files_before_commit
        )
        build_archive(spark, tmp_path, [third])
        return load

    monkeypatch.setattr(archive, "_write_load", write_with_concurrent_commit)
    with pytest.raises(FileExistsError, match="another job"):
        getattr(archive, slower)(
            make_df(spark, f"page_kind STRING, {PAGE_SCHEMA}", [first, third])
        )
    assert collect_sorted_tuples(archive.read(), "fetch_id") == [(0,), (1,), (2,)]


def test_pruning_preserves_catalogue_run_results(spark, data_root, tmp_path):
    sample_dir = f"{data_root}/sf0.01"
    for name in ("departments", "products"):
        shutil.copyfile(f"{sample_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    build_archive(spark, tmp_path / "pages").add(read_all_pages(spark, sample_dir))
    assert (
        not prune_archive(spark, tmp_path / "pages", keep_days=0)
        .verdicts.filter("verdict = 'dropped'")
        .isEmpty()
    )
    reference = BruteForce(sample_dir)
    assert_same_rows(
        collect_dicts(runs.full_catalogue_run(spark, str(tmp_path))),
        reference.full_catalogue_run(),
    )
    assert_same_rows(
        collect_dicts(runs.capped_catalogue_run(spark, str(tmp_path), 5)),
        reference.capped_catalogue_run(5),
    )
