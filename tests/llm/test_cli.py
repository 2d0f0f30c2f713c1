from pathlib import Path

import pytest

from aislewright.llm.cli import main
from tests.helpers import make_df, collect_sorted_tuples
from tests.llm.corpora import make_clean_prose


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command, source, *options):
        main([command, str(tmp_path / source), str(tmp_path / command), *options])
        return spark.read.parquet(str(tmp_path / command))

    return run_command


@pytest.fixture
def table(spark, tmp_path):
    def write_table(name, schema, rows):
        make_df(spark, schema, rows).coalesce(1).write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    return write_table


def test_chained_commands_convert_pages_to_sharded_sequences(spark, run, table):
    first_text = make_clean_prose(1)
    second_text = make_clean_prose(2)
    leaked_text = make_clean_prose(3, 25)
    texts = [
        first_text,
        "too short",
        f"{first_text} again",
        f"{make_clean_prose(4)} {leaked_text}",
        second_text,
    ]
    pages = [
        (n, None, f"<nav>Home</nav><article>{text}</article>")
        for n, text in enumerate(texts)
    ]
    table("pages", "page_id BIGINT, url STRING, html STRING", pages)
    benchmark_path = table(
        "benchmark", "item_id BIGINT, text STRING", [(1, leaked_text)]
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.iterdir())

    assert collect_sorted_tuples(run("text", "pages"), "doc_id", "text") == list(
        enumerate(texts)
    )
    assert collect_sorted_tuples(run("quality", "text", "--policy", "1"), "doc_id") == [
        (0,),
        (2,),
        (3,),
        (4,),
    ]
    assert collect_sorted_tuples(
        run("near-duplicates", "quality", "--shingle-words", "3"), "doc_id"
    ) == [(0,), (3,), (4,)]
    assert collect_sorted_tuples(
        run("decontaminate", "near-duplicates", "--benchmark", benchmark_path), "doc_id"
    ) == [(0,), (4,)]
    sequences = run("pack", "decontaminate", "--window", "64")
    assert set(collect_sorted_tuples(sequences, "length(ids)")) == {(4 * 64,)}
    sharded = run("shard", "pack", "--shards", "2", "--keys", "sequence_id")
    assert collect_sorted_tuples(
        sharded, "sequence_id", "ids"
    ) == collect_sorted_tuples(sequences, "sequence_id", "ids")
    assert set(checkpoint_dir.iterdir()) == checkpoints_before


def test_report_and_deduplication_commands(run, table):
    # This password is a fake test value.
    shared_text = make_clean_prose(1)
    credential = "password=MadeUp42"
    rows = [
        (1, shared_text, "xx", "team"),
        (2, f"{shared_text}\n{credential}", None, "team"),
    ]
    table("docs", "doc_id BIGINT, text STRING, lang STRING, author STRING", rows)

    assert collect_sorted_tuples(run("languages", "docs"), "lang_pred") == [
        ("xx",),
        ("xx",),
    ]
    assert collect_sorted_tuples(run("ledger", "docs"), "n_words") == [(60,), (61,)]
    assert set(collect_sorted_tuples(run("ablations", "ledger"), "n_kept")) == {(2,)}
    assert collect_sorted_tuples(
        run("secrets", "docs", "--owner", "author"), "doc_id", "verdict"
    ) == [(2, "live")]
    assert collect_sorted_tuples(run("lines", "docs"), "doc_id", "text") == [
        (1, shared_text),
        (2, credential),
    ]
    assert collect_sorted_tuples(run("repeats", "docs"), "doc_id", "string(kept)") == [
        (1, shared_text),
        (2, f"\n{credential}"),
    ]
    assert collect_sorted_tuples(run("repeat-groups", "docs"), "doc_id", "length") == [
        (1, len(shared_text)),
        (2, len(shared_text)),
    ]


def test_manifest_index_and_chat_commands(spark, run, table, tmp_path):
    table(
        "docs",
        "doc_id BIGINT, source STRING, lang STRING, n_chars BIGINT, text STRING",
        [(1, "a", "en", 3, "saw")],
    )
    table("items", "item_id BIGINT, text STRING", [(7, "A saw")])
    # This turn is synthetic test data.
    table(
        "turns",
        "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
        [(1, 0, "user", "Hi")],
    )
    for command in ("manifest", "index"):
        main([command, str(tmp_path / "docs"), str(tmp_path / command)])
    assert collect_sorted_tuples(
        run("verify", "docs", "--manifest", str(tmp_path / "manifest")), "verified"
    ) == [(True,)]
    spark.read.parquet(f"{tmp_path}/docs").limit(0).write.parquet(f"{tmp_path}/emptied")
    main(
        [
            "verify",
            f"{tmp_path}/emptied",
            f"{tmp_path}/lost",
            "--manifest",
            f"{tmp_path}/manifest",
            "--whole",
        ]
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/lost"), "doc_id", "n_found"
    ) == [(1, 0)]
    assert collect_sorted_tuples(
        run("search", "items", "--index", str(tmp_path / "index")), "item_id", "doc_id"
    ) == [(7, 1)]
    assert collect_sorted_tuples(run("chat", "turns"), "text") == [
        ("<s>[INST] Hi [/INST]",)
    ]


def test_fails_fast_if_output_path_exists(run, tmp_path, capsys):
    (tmp_path / "lines").mkdir()
    with pytest.raises(SystemExit):
        run("lines", "absent")
    assert "exists already" in capsys.readouterr().err
