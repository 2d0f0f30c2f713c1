"""Run one corpus operator from a Parquet table to a new Parquet folder."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from aislewright.llm import quality
from aislewright.llm.chat import CHAT_FORMATS, format_conversations
from aislewright.llm.decontamination import DOUBT_REASONS, drop_contaminated
from aislewright.llm.jaccard_join import drop_near_duplicates
from aislewright.llm.language import identify_languages, learn_languages
from aislewright.llm.line_dedup import drop_repeated_lines
from aislewright.llm.main_text import extract_main_text
from aislewright.llm.manifest import (
    miscounted_rows,
    read_manifest,
    verify_documents,
    write_manifest,
)
from aislewright.llm.packing import pack_documents, build_training_sequences
from aislewright.llm.queries import default_tokenizer
from aislewright.llm.repeats import remove_repeats, repeat_groups
from aislewright.llm.search import ranked_search, read_index, write_index
from aislewright.llm.secret_scan import find_secrets
from aislewright.llm.sharding import assign_shards, make_shard_names, write_shards
from aislewright.llm.steps import written
from aislewright.session import build_session
from aislewright.sources.folders import Folder
from aislewright.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and clean up its intermediate files. Omitted options use the operator's defaults."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = build_session(f"aislewright-{args.command}")
    if Folder(spark, args.output).has("."):
        parser.error(f"{args.output} exists already")
    with scratch_scope(spark):
        args.write(
            args.operator(spark.read.parquet(args.input), **_get_command_options(args)),
            args.output,
        )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m aislewright.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str,
        operator: Callable[..., DataFrame],
        description: str,
        write: Callable = written,
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument("input", help="Parquet table to read")
        subparser.add_argument("output", help="new folder to write")
        subparser.set_defaults(operator=operator, write=write)
        return subparser.add_argument

    add_command("text", _extract_documents, "turn web pages into documents")
    add_option = add_command(
        "languages", _detect_languages, "name the language of each document"
    )
    add_option(
        "--labelled",
        help="table with a column lang to learn from; by default the input",
    )
    add_option = add_command(
        "quality",
        quality.drop_low_quality,
        "keep the documents that a quality policy accepts",
    )
    add_option(
        "--policy",
        dest="version",
        type=int,
        choices=quality.POLICIES,
        help="by default the latest",
    )
    add_command(
        "ledger",
        quality.quality_ledger,
        "measure each document and note the quality rules that it fails",
    )
    add_command(
        "ablations",
        quality.rule_ablations,
        "say from a ledger what each rule does in each policy",
    )
    add_option = add_command(
        "secrets", find_secrets, "list credentials, and whether they look live"
    )
    add_option("--owner", help="column that names a document's owner")
    add_option("--repository", help="column that names a document's repository")
    add_option(
        "--max-owners", type=int, help="a value that more owners hold is an example"
    )
    add_option = add_command(
        "lines", drop_repeated_lines, "remove lines that nearly repeat an earlier one"
    )
    add_option("--percent", type=int, help="least Jaccard similarity of two lines")
    add_option(
        "--policy",
        type=int,
        choices=quality.POLICIES,
        help="drop remnants, and changed texts that it rejects",
    )
    add_option = add_command(
        "near-duplicates",
        drop_near_duplicates,
        "keep the first document of each group of near copies",
    )
    add_option("--shingle-words", type=int, help="words in a shingle")
    add_option("--percent", type=int, help="least Jaccard similarity of two documents")
    add_option = add_command(
        "repeats", remove_repeats, "cut out passages that occur earlier"
    )
    add_option("--min-bytes", type=int, help="length of the shortest passage")
    add_option = add_command(
        "repeat-groups", repeat_groups, "list all occurrences of repeated passages"
    )
    add_option("--min-bytes", type=int, help="length of the shortest passage")
    add_option = add_command(
        "decontaminate", _decontaminate, "drop the documents that hold a benchmark item"
    )
    add_option("--benchmark", required=True, help="table with item_id and text")
    add_option(
        "--count",
        nargs="+",
        choices=DOUBT_REASONS,
        help="doubtful matches that count as leaks too",
    )
    add_option = add_command(
        "pack",
        _build_sequences,
        "tokenize documents and pack them into padded sequences",
    )
    add_option(
        "--tokenizer",
        help="vocabulary file; by default word_bpe_49k.json in TOKENIZER_DIR",
    )
    add_option("--window", type=int, help="tokens in a sequence")
    add_option = add_command(
        "shard", _shard_rows, "write rows to one subfolder per shard", write_shards
    )
    add_option("--shards", type=int, required=True, help="number of shards")
    add_option("--keys", nargs="+", help="columns that decide a row's shard")
    add_command(
        "manifest", _identity, "write the Merkle manifest of a dataset", write_manifest
    )
    add_option = add_command(
        "verify", _verify_against_manifest, "hold each document against a manifest"
    )
    add_option("--manifest", required=True, help="folder of the manifest")
    add_option(
        "--whole",
        action="store_true",
        help="list the rows that are lost, doubled, changed or added instead",
    )
    add_option = add_command(
        "chat",
        _format_chat,
        "format conversations, with a mask over what is to be learnt",
    )
    add_option(
        "--format",
        dest="name",
        choices=CHAT_FORMATS,
        default="instruct",
        help="the template",
    )
    add_option(
        "--learn-end",
        action="store_true",
        help="put the end mark of each answer under the mask",
    )
    add_command(
        "index", _identity, "write the search index of the documents", write_index
    )
    add_option = add_command(
        "search", _search_index, "rank the indexed documents for each item of the input"
    )
    add_option("--index", required=True, help="folder of the index")
    add_option("-k", type=int, help="documents per item")
    return parser


def _get_command_options(args: Namespace) -> dict[str, object]:
    common_args = ("command", "input", "output", "operator", "write")
    return {
        name: value
        for name, value in vars(args).items()
        if name not in common_args and value is not None
    }


def _extract_documents(pages: DataFrame) -> DataFrame:
    return extract_main_text(pages).selectExpr("page_id AS doc_id", "url", "text")


def _detect_languages(docs: DataFrame, labelled: str | None = None) -> DataFrame:
    return identify_languages(
        docs,
        learn_languages(docs.sparkSession.read.parquet(labelled) if labelled else docs),
    )


def _decontaminate(
    docs: DataFrame, benchmark: str, **count: Sequence[str]
) -> DataFrame:
    return drop_contaminated(docs, docs.sparkSession.read.parquet(benchmark), **count)


def _build_sequences(
    docs: DataFrame, tokenizer: str | None = None, **size: int
) -> DataFrame:
    return build_training_sequences(
        pack_documents(docs, tokenizer or default_tokenizer(), **size), **size
    )


def _shard_rows(rows: DataFrame, shards: int, **keys: Sequence[str]) -> DataFrame:
    return assign_shards(rows, make_shard_names(shards), **keys)


def _identity(docs: DataFrame) -> DataFrame:
    return docs


def _verify_against_manifest(docs: DataFrame, manifest: str, whole: bool) -> DataFrame:
    return (miscounted_rows if whole else verify_documents)(
        read_manifest(docs.sparkSession, manifest), docs
    )


def _format_chat(turns: DataFrame, name: str, learn_end: bool) -> DataFrame:
    return format_conversations(turns, CHAT_FORMATS[name], learn_end=learn_end)


def _search_index(items: DataFrame, index: str, **k: int) -> DataFrame:
    return ranked_search(read_index(items.sparkSession, index), items, **k)
